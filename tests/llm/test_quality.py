"""The quality classifier: its scoring formula, odd texts and held-out accuracy."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from slicewright.llm import quality


def test_score_equals_the_sum_over_all_pairs():
    draw = np.random.default_rng(0)
    model = quality.FactorisationMachine(0.3, draw.normal(0, 1, quality.INPUTS), draw.normal(0, 0.5, (quality.INPUTS, quality.RANK)))
    inputs = quality.inputs_of(pa.array(["One two, two THREE!", None, "", "five\nsix"]))
    for i, got in enumerate(model.score(inputs)):
        own = range(inputs.offsets[i], inputs.offsets[i + 1])
        index, value = inputs.index, inputs.value.astype(float)
        raw = model.bias + sum(model.weights[index[a]] * value[a] for a in own)
        raw += sum(model.vectors[index[a]] @ model.vectors[index[b]] * value[a] * value[b] for a, b in itertools.combinations(own, 2))
        assert np.isclose(got, quality.sigmoid(raw), atol=1e-5)


def test_odd_texts_and_labels(spark):
    table = spark.createDataFrame([(None, 1), ("", 0), ("a b", 1), ("c", None), ("d", 7)], "text string, label int")
    for labelled in (table, table.limit(0)):
        scored = quality.score(table.withColumn("quality_score", F.lit("old")), quality.fit(labelled)).collect()
        assert len(scored) == 5 and all(0 <= r.quality_score <= 1 for r in scored)


def test_held_out_accuracy(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = quality.quality_job(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    good, bad = ([r.score for r in rows if r.quality == label] for label in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.97
    assert np.mean([g >= quality.GOOD for g in good]) > 0.97
