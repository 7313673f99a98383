"""Preparing a training corpus from the table of documents, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewright.llm import decontamination, language, mixing, sharding, similarity
from slicewright.llm.tables import read_table, written


def identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Only documents in a language that the corpus' own labels describe."""
    return language.keep_identified(docs, language.fit(docs))


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with a ``_row`` that tells even equal rows apart.

    They are written once, so that the numbers stay the same whenever they are read.
    """
    return written(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id, null ids last."""
    rows = numbered(docs)
    groups = similarity.near_duplicates(rows, "_row")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    firsts = (groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id")
              .agg(F.min(order).alias("first")).select("first._row"))
    return rows.join(firsts, "_row", "left_semi").select(docs.columns)


def decontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages of benchmark items."""
    return decontamination.remove_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document at most once, with its rate in the mix as the probability.

    A hash of the document decides, so the same documents stay each time.
    """
    rows = numbered(docs)
    labelled = mixing.labelled_domains(docs, read_table(spark, tables_dir, "labels"))
    rates = mixing.mix(rows, labelled, doc_id="_row", most=1.0).select("_row", "rate")
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / (1 << 30)
    return rows.withColumn("_draw", draw).join(rates, "_row").where("_draw < rate").select(docs.columns)


def sharded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with the shard they go to."""
    return sharding.assign_shards(docs).drop("cell", "parts")


STAGES = [
    ("language", identified),
    ("near duplicates", distinct),
    ("decontamination", decontaminated),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus after all stages."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
