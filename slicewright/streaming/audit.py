"""Continuous auditing: file verdicts and batch progress kept up to date.

Both streams aggregate in Spark's state store (checkpointed) in update mode;
each micro-batch's changed groups are upserted into keyed Parquet tables by
``foreachBatch``.  Upserts replace rows by key, so replaying a micro-batch
after a failure gives the same tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slicewright.functions import is_success_status, ntz_micros
from slicewright.functions.flags import FAILED, SUCCESS
from slicewright.session import new_run_folder
from slicewright.sources.fs import FileSystem
from slicewright.sources.keyed import KeyedTable
from slicewright.streaming.sources import stream_from_folder


VERDICT_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("status", T.StringType()),
    T.StructField("conf_id", T.LongType()), T.StructField("items", T.LongType()),
    T.StructField("failed_items", T.LongType())])

STATE_SCHEMA = T.StructType([
    T.StructField("batch_id", T.StringType()), T.StructField("file_id", T.LongType()),
    T.StructField("data_source", T.StringType()), T.StructField("updated_us", T.LongType()),
    T.StructField("log_id", T.LongType()), T.StructField("load_status", T.StringType())])

PROGRESS_SCHEMA = T.StructType([
    T.StructField("batch_id", T.StringType()), T.StructField("loaded", T.LongType()),
    T.StructField("failed", T.LongType()), T.StructField("pending", T.LongType())])

# Result stated in SQL: the final tables once the whole input has been read.
STREAM_OUTCOME_VERDICTS_SQL = """
WITH o AS (SELECT *, coalesce(upper(trim(status)) = 'SUCCESS', false) AS ok FROM outcome_log)
SELECT file_id,
       CASE WHEN count(*) FILTER (WHERE NOT ok) > 0 THEN 'FAILED' ELSE 'SUCCESS' END AS status,
       CASE WHEN count(*) FILTER (WHERE NOT ok) > 0 THEN min(conf_id) FILTER (WHERE NOT ok)
            ELSE min(conf_id) FILTER (WHERE ok) END AS conf_id,
       count(*) AS items, count(*) FILTER (WHERE NOT ok) AS failed_items
FROM o GROUP BY file_id"""

STREAM_BATCH_PROGRESS_SQL = """
WITH s AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, file_id, data_source
                                 ORDER BY updated_at DESC, log_id DESC) AS rn
    FROM ingest_ledger) WHERE rn = 1)
SELECT batch_id, count(*) FILTER (WHERE trim(load_status) = 'SUCCESS') AS loaded,
       count(*) FILTER (WHERE trim(load_status) = 'FAILED') AS failed,
       count(*) FILTER (WHERE coalesce(trim(load_status) NOT IN ('SUCCESS', 'FAILED'), true))
         AS pending
FROM s GROUP BY batch_id"""


# --------------------------------------------------------------------------
# File verdicts
# --------------------------------------------------------------------------
def outcome_verdict_updates(outcomes: DataFrame) -> DataFrame:
    """Streaming per-file aggregates from which a verdict follows; the result
    does not depend on arrival order."""
    ok = is_success_status("status")
    return (outcomes.groupBy("file_id")
            .agg(F.count(F.lit(1)).alias("items"),
                 F.count_if(~ok).alias("failed_items"),
                 F.min(F.when(~ok, F.col("conf_id"))).alias("_min_failed"),
                 F.min(F.when(ok, F.col("conf_id"))).alias("_min_ok")))


def verdict_rows(updates: DataFrame) -> DataFrame:
    failed = F.col("failed_items") > 0
    return updates.select(
        "file_id", F.when(failed, F.lit(FAILED)).otherwise(F.lit(SUCCESS)).alias("status"),
        F.when(failed, F.col("_min_failed")).otherwise(F.col("_min_ok")).alias("conf_id"),
        "items", "failed_items")


def run_outcome_verdict_stream(spark: SparkSession, outcomes: DataFrame, root: str,
                               buckets: int = 64) -> DataFrame:
    """Maintain ``<root>/verdicts`` (keyed by file id) from an outcome stream
    until all available records are processed; returns the verdict table.

    A micro-batch rewrites only the hash buckets its files fall in; choose
    ``buckets`` so that one bucket stays a modest file size for the expected
    number of files.
    """
    table = KeyedTable(spark, f"{root}/verdicts", ["file_id"], buckets=buckets,
                       schema=VERDICT_SCHEMA)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.upsert(verdict_rows(batch))

    query = (outcome_verdict_updates(outcomes).writeStream.outputMode("update")
             .foreachBatch(upsert).option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return table.read()


def stream_outcome_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file verdicts maintained by the streaming job over the outcome log."""
    return run_outcome_verdict_stream(spark, stream_from_folder(spark, tables_dir, "outcome_log"),
                                      new_run_folder(spark, "stream_outcome_verdicts"))


# --------------------------------------------------------------------------
# Batch progress
# --------------------------------------------------------------------------
def latest_ledger_states(ledger: DataFrame) -> DataFrame:
    """Streaming latest record per (batch, file, data source): greatest
    ``updated_at``, then greatest ``log_id``."""
    best = F.max(F.struct(ntz_micros("updated_at").alias("updated_us"), F.col("log_id"),
                          F.col("load_status")))
    return (ledger.groupBy("batch_id", "file_id", "data_source").agg(best.alias("_s"))
            .select("batch_id", "file_id", "data_source", "_s.updated_us", "_s.log_id",
                    "_s.load_status"))


def progress_of(states: DataFrame) -> DataFrame:
    """Loaded, failed and pending current states per batch."""
    status = F.trim(F.col("load_status"))
    loaded = F.coalesce(status == F.lit("SUCCESS"), F.lit(False))
    failed = F.coalesce(status == F.lit("FAILED"), F.lit(False))
    return (states.groupBy("batch_id")
            .agg(F.count_if(loaded).alias("loaded"), F.count_if(failed).alias("failed"),
                 F.count_if(~loaded & ~failed).alias("pending")))


def run_batch_progress_stream(spark: SparkSession, ledger: DataFrame, root: str,
                              buckets: int = 64) -> DataFrame:
    """Maintain the current ledger states and ``<root>/progress`` (keyed by
    batch) from a stream of ledger change records; returns the progress.

    Current states are bucketed by batch, so a micro-batch, whose records
    belong to a few recent batches, rewrites and re-counts only those batches'
    buckets.
    """
    states = KeyedTable(spark, f"{root}/states", ["batch_id", "file_id", "data_source"],
                        bucket_by=["batch_id"], buckets=buckets, schema=STATE_SCHEMA)
    progress = KeyedTable(spark, f"{root}/progress", ["batch_id"], schema=PROGRESS_SCHEMA)

    fs = FileSystem(spark)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # Materialise the micro-batch once; it is read twice below.
        path = f"{root}/micro_batches/{batch_id}-{uuid.uuid4().hex[:8]}"
        batch.write.parquet(path)
        changed = spark.read.schema(STATE_SCHEMA).parquet(path)
        states.upsert(changed)
        progress.upsert(progress_of(states.read_matching(changed.select("batch_id"))))
        fs.delete_own(path)

    query = (latest_ledger_states(ledger).writeStream.outputMode("update")
             .foreachBatch(upsert).option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return progress.read()


def stream_batch_progress_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-batch load progress maintained by the streaming job over the ledger."""
    return run_batch_progress_stream(spark, stream_from_folder(spark, tables_dir, "ingest_ledger"),
                                     new_run_folder(spark, "stream_batch_progress"))
