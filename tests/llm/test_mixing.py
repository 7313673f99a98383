"""Mixing: fitted rates reach their targets, and odd texts have a rate."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from slicewright.llm import mixing


def test_rates_reach_the_targets(spark):
    draw = np.random.default_rng(3)
    parts = draw.dirichlet([0.3, 0.3], 300)
    table = spark.createDataFrame([(int(draw.integers(1, 90)), p.tolist()) for p in parts], "tokens long, posterior array<double>").coalesce(1)
    rows = table.withColumn("rate", mixing.fit_rates(table, [1.3, 0.2], 60)).collect()
    tokens, rates = np.array([r.tokens for r in rows]), np.array([r.rate for r in rows])
    weights = np.array([r.posterior for r in rows]) * tokens[:, None]
    assert rates.min() >= 0
    assert np.allclose((weights * rates[:, None]).sum(axis=0), weights.sum(axis=0) * [1.3, 0.2], atol=0.002 * tokens.sum())


def test_small_domains_reach_their_targets(spark):
    """One document in 200 is toxic, one in 2,000 is poor."""
    kinds = [[0.998, 0.001, 0.001]] * 1989 + [[0.0, 0.0, 1.0]] * 10 + [[0.0, 1.0, 0.0]]
    table = spark.createDataFrame([(10, p) for p in kinds], "tokens long, posterior array<double>").coalesce(1)
    sure = spark.createDataFrame([(10, [float(x > 0.5) for x in p]) for p in kinds], "tokens long, posterior array<double>").coalesce(1)
    exact = {tuple(r.posterior): r.rate for r in sure.withColumn("rate", mixing.fit_rates(sure, [1.0, 0.25, 0.0])).collect()}
    assert np.allclose([exact[1, 0, 0], exact[0, 1, 0], exact[0, 0, 1]], [1, 0.25, 0], atol=0.01)
    rates = [r.rate for r in table.withColumn("rate", mixing.fit_rates(table, [1.0, 0.25, 0.0])).collect()]
    assert max(rates[1989:1999]) < 0.01 and min(rates[:1989]) > 0.9


def test_contradicting_targets_get_the_least_squares(spark):
    """A plain solver with many short steps, which keeps every rate."""
    draw = np.random.default_rng(8)
    parts, tokens = draw.dirichlet([1, 1, 1], 60), draw.integers(1, 90, 60)
    targets, size = np.array([0.0, 2.5, 0.1]), (parts * tokens[:, None]).sum(axis=0)
    rates = np.ones(60)
    for _ in range(20_000):
        missed = (parts * (tokens * rates)[:, None]).sum(axis=0) / size - targets
        rates = np.clip(rates - 0.3 * parts @ missed, 0, 1.5)
    table = spark.createDataFrame([(int(n), p.tolist()) for n, p in zip(tokens, parts, strict=True)], "tokens long, posterior array<double>").coalesce(1)
    rows = table.withColumn("rate", mixing.fit_rates(table, targets.tolist(), most=1.5)).collect()
    found = sum(np.array(r.posterior) * r.tokens * r.rate for r in rows) / size - targets
    assert (size * found ** 2).sum() < 1.01 * (size * missed ** 2).sum() and np.abs(missed).max() > 0.1


def test_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (1, ""), (None, "a b"), (2, "bad bad")], "doc_id long, text string")
    labelled = spark.createDataFrame([("fine words", "good"), ("bad", "toxic"), (None, "poor"), ("x", None)], "text string, domain string")
    rows = mixing.mix(docs, labelled).collect()
    assert len(rows) == 4 and all(r.rate >= 0 and abs(sum(r.posterior.values()) - 1) < 1e-6 for r in rows)
    assert mixing.mix(docs.limit(0), labelled).count() == 0


def test_good_documents_keep_their_rate(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rates = mixing.mixing_job(spark, sf001).join(labels.where("quality = 1 and toxic = 0"), "doc_id")
    assert rates.agg(F.avg((F.col("rate") >= 0.5).cast("int"))).first()[0] > 0.97
