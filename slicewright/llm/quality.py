"""A quality classifier: a factorisation machine over words and structure.

Inputs are hashed words, weighted by their share of the text, and a few numbers
about the text's structure and size.  Besides a weight, each input has a short
vector; the products of these vectors weigh pairs of inputs.  The sum over all
pairs is half of (sum of vectors) squared less the sum of squared vectors, so
scoring takes time in proportion to the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewright.llm.tables import read_table
from slicewright.llm.words import SPACES, Words, hash_words

WORD_BITS = 13
RANK = 8
TRAINING_ROWS = 12_000  # at most about so many labelled texts are learned from
EPOCHS = 12
BATCH = 256
STEPS = 400  # at least, for small tables
GOOD = 0.7

# shares of bytes or words, unless named otherwise
STRUCTURE = ("is empty", "log of bytes", "capitals", "digits", "punctuation", "line ends", "bytes beyond ASCII",
             "bytes per word", "distinct words", "words that repeat the last", "commonest symbol", "any capital after a small letter")
INPUTS = (1 << WORD_BITS) + len(STRUCTURE)


class Inputs(NamedTuple):
    """Sparse rows: text ``i`` owns ``index`` and ``value`` from ``offsets[i]`` to ``offsets[i + 1]``."""

    index: np.ndarray
    value: np.ndarray
    offsets: np.ndarray


class FactorisationMachine(NamedTuple):
    bias: float
    weights: np.ndarray  # one per input
    vectors: np.ndarray  # RANK per input

    def score(self, inputs: Inputs) -> np.ndarray:
        """The probability of a good text, between 0 and 1."""
        starts, value = inputs.offsets[:-1], inputs.value
        factors = self.vectors[inputs.index] * value[:, None]
        sums = np.add.reduceat(factors, starts)
        squares = np.add.reduceat((factors * factors).sum(axis=1), starts)
        linear = np.add.reduceat(self.weights[inputs.index] * value, starts)
        return sigmoid(self.bias + linear + ((sums * sums).sum(axis=1) - squares) / 2)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def inputs_of(texts: pa.Array) -> Inputs:
    """The inputs of each text; null counts as empty, which is an input of its own."""
    words = hash_words(texts, SPACES)
    bucket = (words.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    pairs, counts = np.unique((owner << WORD_BITS) | bucket, return_counts=True)
    owner, bucket = pairs >> WORD_BITS, pairs & ((1 << WORD_BITS) - 1)
    value = counts / np.maximum(np.diff(words.offsets), 1)[owner]
    places = np.arange(len(STRUCTURE)) + (1 << WORD_BITS)
    numbers = structure(texts, words)
    owner = np.concatenate([owner, np.repeat(np.arange(len(texts)), len(STRUCTURE))])
    order = np.argsort(owner, kind="stable")
    return Inputs(np.concatenate([bucket, np.tile(places, len(texts))])[order],
                  np.concatenate([np.sqrt(value), numbers.ravel()]).astype(np.float32)[order],
                  np.searchsorted(owner[order], np.arange(len(texts) + 1)))


def structure(texts: pa.Array, words: Words) -> np.ndarray:
    """The numbers named in ``STRUCTURE``, a row per text."""
    kinds = np.zeros(256, np.int64)
    kinds[65:91], kinds[97:123], kinds[48:58], kinds[128:], kinds[[10, 13]], kinds[[32, 9]] = 1, 2, 3, 4, 5, 6
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    rows = np.zeros((len(texts), len(STRUCTURE)))
    for i, text in enumerate(texts):
        data = np.frombuffer(text.as_buffer(), np.uint8)
        n, own = max(1, len(data)), words.of(i)
        if not len(data):
            rows[i, 0] = 1
            continue
        bytes_ = np.bincount(data, minlength=256)
        kind = np.bincount(kinds, weights=bytes_, minlength=7)
        symbols = bytes_[:128][kinds[:128] == 0]
        n_words = max(1, len(own))
        ordered = np.sort(own)
        distinct = 1 + np.count_nonzero(ordered[1:] != ordered[:-1]) if len(own) else 0
        repeats = np.count_nonzero(own[1:] == own[:-1])
        mixed = kind[1] > 0 and kind[2] > 0
        rows[i] = (0, np.log(n) / 12, kind[1] / n, kind[3] / n, kind[0] / n, kind[5] / n, kind[4] / n,
                   min(n / n_words / 20, 2), distinct / n_words, repeats / n_words, symbols.max() / n, mixed)
    return rows


def fit(labelled: DataFrame, text: str = "text", label: str = "label", rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Learn from about ``rows`` labelled texts, drawn by a hash of the text.

    Labels are 0 or 1; rows with others or none do not count, rows without text
    do.  Without any label every score is one half.
    """
    labelled = labelled.select(F.coalesce(text, F.lit("")).alias("text"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    share = min(1.0, rows / max(1, labelled.count()))
    drawn = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = inputs_of(batch["text"])
            lists = lambda values: pa.ListArray.from_arrays(pa.array(found.offsets, pa.int32()), pa.array(values))
            yield pa.RecordBatch.from_arrays([batch["label"], lists(found.index.astype(np.int32)), lists(found.value)],
                                             names=["label", "index", "value"])

    table = drawn.mapInArrow(extract, "label int, index array<int>, value array<float>").toArrow().combine_chunks()
    if not len(table):
        return FactorisationMachine(0.0, np.zeros(INPUTS), np.zeros((INPUTS, RANK)))
    index, value = table["index"].combine_chunks(), table["value"].combine_chunks()
    return train(Inputs(index.flatten().to_numpy(), value.flatten().to_numpy(), index.offsets.to_numpy()),
                 table["label"].to_numpy())


def train(inputs: Inputs, labels: np.ndarray, rate: float = 0.05, shrink: float = 1e-5, seed: int = 1) -> FactorisationMachine:
    """Logistic loss, lowered with Adagrad steps over small batches in random order."""
    draw = np.random.default_rng(seed)
    share = np.clip(labels.mean(), 0.01, 0.99)
    bias, weights = float(np.log(share / (1 - share))), np.zeros(INPUTS, np.float32)
    vectors = draw.normal(0, 0.01, (INPUTS, RANK)).astype(np.float32)
    seen_weights, seen_vectors = np.full(INPUTS, 1e-6, np.float32), np.full((INPUTS, RANK), 1e-6, np.float32)
    for _ in range(max(EPOCHS, STEPS // max(1, len(labels) // BATCH))):
        order = draw.permutation(len(labels))
        for rows in np.array_split(order, max(1, len(order) // BATCH)):
            x = np.zeros((len(rows), INPUTS), np.float32)
            for k, row in enumerate(rows):
                own = slice(inputs.offsets[row], inputs.offsets[row + 1])
                x[k, inputs.index[own]] = inputs.value[own]
            sums, squares = x @ vectors, x * x
            raw = bias + x @ weights + ((sums * sums).sum(axis=1) - (squares @ (vectors * vectors)).sum(axis=1)) / 2
            error = (sigmoid(raw) - labels[rows]).astype(np.float32) / len(rows)
            to_weights = x.T @ error + shrink * weights
            to_vectors = x.T @ (error[:, None] * sums) - (squares.T @ error)[:, None] * vectors + shrink * vectors
            seen_weights += to_weights ** 2
            seen_vectors += to_vectors ** 2
            weights -= rate * to_weights / np.sqrt(seen_weights)
            vectors -= rate * to_vectors / np.sqrt(seen_vectors)
            bias -= rate * float(error.sum())
    return FactorisationMachine(bias, weights, vectors)


def score(documents: DataFrame, model: FactorisationMachine, text: str = "text") -> DataFrame:
    """Add ``quality_score``, from 0 to 1; null and empty texts have one too."""
    documents = documents.drop("quality_score")
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text))
            found = shared.value.score(inputs_of(texts)) if len(batch) else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], names=[*batch.schema.names, "quality_score"])

    return documents.mapInArrow(add, documents.select("*", F.lit(0.0).alias("quality_score")).schema)


def held_out(doc_id: str = "doc_id", parts: int = 4, part: int = 2) -> F.Column:
    """Whether a document is kept for testing; a null id is not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts == part, F.lit(False))


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learned from labels that are not held out."""
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    model = fit(documents.select("doc_id", "text").join(labels, "doc_id"))
    scored = score(documents.select("doc_id", held_out().alias("held_out"), "text"), model)
    return scored.select("doc_id", "held_out", F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= GOOD).cast("int").alias("predicted"))
