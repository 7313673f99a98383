"""Stages of the corpus: the mix that comes out, and which of repeated rows stay."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from slicewright.llm import mixing
from slicewright.llm.tables import BATCH_BYTES, READ_ROWS, small_batches


def test_each_domain_keeps_its_target(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").otherwise("poor")
    labels = labels.select("doc_id", domain.alias("domain"))
    tokens = lambda table: {r.domain: r.n for r in table.join(labels, "doc_id").groupBy("domain").agg(
        F.sum(F.size(F.split("text", " "))).alias("n")).collect()}
    before, after = tokens(docs), tokens(corpus_pipeline.mixed(spark, docs, folder))
    assert {name: after.get(name, 0) / before[name] for name in before} == pytest.approx(mixing.TARGETS, abs=0.06)


def test_one_row_of_each_group_stays(spark):
    """Rows repeated whole, null ids, and two texts that share an id."""
    one, two, three = (" ".join(f"{name}{i}" for i in range(40)) for name in "abc")
    rows = [(1, one), (1, one), (2, one), (2, two), (None, three), (None, three), (None, two), (3, None), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.distinct(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, one), (2, two), (None, three), (3, None), (3, None), (4, "")], key=str)


def test_long_texts_go_to_python_in_small_batches(spark):
    """Made-up texts of 30 kB; a limit that the session has already stays."""
    docs = spark.range(0, 2000, 1, 1).selectExpr("id as doc_id", "repeat('some words ', 2700) as text", "'en' as lang")
    sizes = lambda batches: (pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"]) for batch in batches)
    before = spark.conf.get(BATCH_BYTES, None)
    try:
        spark.conf.unset(BATCH_BYTES)
        corpus_pipeline.identified(spark, docs, "")
        assert max(row.size for row in docs.mapInArrow(sizes, "size long").collect()) < 5_000_000
        spark.conf.set(BATCH_BYTES, "1000000")
        corpus_pipeline.identified(spark, docs, "")
        assert spark.conf.get(BATCH_BYTES) == "1000000"
    finally:
        spark.conf.set(BATCH_BYTES, before) if before else spark.conf.unset(BATCH_BYTES)


def test_texts_are_read_and_sent_about_a_megabyte_at_a_time(spark):
    """Made-up texts of 30 kB; limits that the session has already stay."""
    docs = spark.range(0, 500, 1, 1).selectExpr("id as doc_id", "repeat('some words ', 2700) as text")
    sizes = lambda batches: (pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"]) for batch in batches)
    before = {name: spark.conf.get(name, None) for name in (BATCH_BYTES, READ_ROWS)}
    try:
        for name in before:
            spark.conf.unset(name)
        small_batches(spark)
        assert max(row.size for row in docs.mapInArrow(sizes, "size long").collect()) < 1_500_000
        assert int(spark.conf.get(READ_ROWS)) <= 512
        spark.conf.set(READ_ROWS, "100")
        small_batches(spark)
        assert spark.conf.get(READ_ROWS) == "100"
    finally:
        for name, value in before.items():
            spark.conf.set(name, value) if value else spark.conf.unset(name)
