"""Mixing documents to target weights of domains they belong to in part.

Labels name the domain of some documents.  One classifier per domain, learned
from them, gives every document a posterior over the domains.  Projected gradients
then fit a rate per document, nonnegative, so that the expected tokens of each domain
come near its target in the least squares.  The rates start from 1.  A step moves each
of them by what its domains miss, so the steps are a few numbers, and each pass over the
documents computes the rates anew from them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewright.llm import quality
from slicewright.llm.tables import read_table, written
from slicewright.llm.tokens import by_size
from slicewright.llm.words import hash_words

# Of the tokens that each domain has, the share that the mix should have.
TARGETS = {"good": 1.0, "poor": 0.25, "toxic": 0.0}
STEPS = 60  # passes over the documents, at most
CLOSE = 0.001  # how far a domain may be off its target, as a share of its own tokens


def fit_domains(labelled: DataFrame, domains: list[str], text: str = "text", domain: str = "domain") -> list[quality.FactorisationMachine]:
    """A classifier for each domain against the others."""
    return [quality.fit(labelled.withColumn("_label", (F.col(domain) == name).cast("int")), text, "_label") for name in domains]


def posteriors(documents: DataFrame, models: list[quality.FactorisationMachine], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``doc_id``, ``tokens`` and ``posterior``, whose values sum to 1."""
    shared = documents.sparkSession.sparkContext.broadcast(models)
    documents = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            inputs = quality.inputs_of(batch["text"])
            scores = np.stack([model.score(inputs) for model in shared.value], axis=1) + 1e-9
            scores /= scores.sum(axis=1, keepdims=True)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(hash_words(batch["text"]).offsets), pa.int64()), pa.array(list(scores), pa.list_(pa.float64()))],
                names=["doc_id", "tokens", "posterior"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(classify, f"doc_id {kind}, tokens long, posterior array<double>")


def rate(steps: list[np.ndarray], most: float = math.inf) -> F.Column:
    """The rate after these steps from 1; each takes off its part for every domain and keeps the rate from 0 to ``most``."""
    now = F.lit(min(1.0, most))
    for step in steps:
        off = sum((F.col("posterior")[d] * float(part) for d, part in enumerate(step)), F.lit(0.0))
        now = F.least(F.lit(float(most)), F.greatest(F.lit(0.0), now - off))
    return now


def fit_rates(classified: DataFrame, targets: list[float], max_steps: int = STEPS, most: float = math.inf) -> F.Column:
    """The rate with which each domain's expected tokens are ``targets`` times what they are now.

    Projected gradients find the rates from 0 to ``most`` with the least squares of what
    the domains miss.  The square of a domain is divided by its own tokens, so small
    domains come as near to their targets as large ones, and so a step may have the
    gradient's full length.  Every step is one pass over the documents, which only sums
    up.  Where the targets contradict each other, the rates are a compromise.  Without
    tokens every rate is 1.
    """
    def tokens(steps: list[np.ndarray]) -> np.ndarray:
        kept = classified.select("posterior", (F.col("tokens") * rate(steps, most)).alias("kept"))
        return np.array([x or 0.0 for x in kept.agg(*(F.sum(F.col("posterior")[d] * F.col("kept")) for d in range(len(targets)))).first()])

    size = tokens([]) / min(1.0, most)
    if not size.any():
        return F.lit(1.0)
    steps: list[np.ndarray] = []
    while len(steps) < max_steps:
        missed = tokens(steps) / np.maximum(size, 1e-12 * size.sum()) - targets
        if (np.abs(missed) < CLOSE).all() or len(steps) > 1 and np.abs(missed - steps[-1]).max() < CLOSE / 2:
            break
        steps.append(missed)
    return rate(steps, most)


def labelled_domains(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled texts with the domain that their quality and toxicity make."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").otherwise("poor")
    return documents.select("doc_id", "text").join(labels.select("doc_id", domain.alias("domain")), "doc_id").select("text", "domain")


def mix(documents: DataFrame, labelled: DataFrame, targets: dict[str, float] = TARGETS,
        doc_id: str = "doc_id", most: float = math.inf) -> DataFrame:
    """One row per document: its id, ``tokens``, ``posterior`` by domain and ``rate``.

    ``targets`` gives for each domain the share of its present tokens to keep; over
    1 repeats documents.  No rate is over ``most``.  Null and empty texts have no
    tokens and weigh nothing.
    """
    domains = sorted(targets)
    classified = written(posteriors(documents, fit_domains(labelled, domains), doc_id), "domains")
    fitted = fit_rates(classified, [targets[name] for name in domains], most=most)
    named = F.map_from_arrays(F.array(*map(F.lit, domains)), "posterior")
    return classified.withColumn("rate", fitted).select(
        F.col("doc_id").alias(doc_id), "tokens", named.alias("posterior"), "rate")


def mixing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rate of every document for a mix of good, poor and toxic text."""
    documents = read_table(spark, tables_dir, "documents")
    return mix(documents, labelled_domains(documents, read_table(spark, tables_dir, "labels")))
