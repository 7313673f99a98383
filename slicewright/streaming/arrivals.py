"""Hourly file arrivals per source system, in event time.

Arrivals are counted in hourly windows of ``received_at``.  A watermark that
trails the latest arrival by ``delay`` closes windows: once it passes a
window's end the window's count is final and appended to the output, and
later arrivals for a closed window are left out by design.  The state kept
is bounded by the windows still open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slicewright.functions import instant_to_ntz, ntz_to_instant
from slicewright.session import new_run_folder
from slicewright.streaming.sources import stream_from_folder

ARRIVAL_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("source_system", T.StringType()), T.StructField("arrivals", T.LongType())])


# Result stated in SQL once the whole file log has been read in one pass: the
# hourly windows that the final watermark (latest arrival minus two hours) has
# closed.
STREAM_ARRIVAL_WINDOWS_SQL = """
WITH wm AS (SELECT max(received_at) - INTERVAL 2 HOUR AS watermark FROM file_log),
counts AS (
  SELECT time_bucket(INTERVAL 1 HOUR, received_at) AS window_start, source_system,
         count(*) AS arrivals
  FROM file_log WHERE received_at IS NOT NULL GROUP BY ALL)
SELECT c.window_start, c.window_start + INTERVAL 1 HOUR AS window_end, c.source_system,
       c.arrivals
FROM counts c, wm WHERE c.window_start + INTERVAL 1 HOUR <= wm.watermark"""


def arrival_windows(files: DataFrame, window: str = "1 hour", delay: str = "2 hours") -> DataFrame:
    """Streaming arrival counts per (hourly window, source system)."""
    events = (files.select(ntz_to_instant("received_at").alias("_t"), "source_system")
              .withWatermark("_t", delay))
    counts = events.groupBy(F.window("_t", window).alias("_w"), "source_system").count()
    return counts.select(instant_to_ntz("_w.start").alias("window_start"),
                         instant_to_ntz("_w.end").alias("window_end"), "source_system",
                         F.col("count").alias("arrivals"))


def run_arrival_windows(spark: SparkSession, files: DataFrame, root: str,
                        window: str = "1 hour", delay: str = "2 hours") -> DataFrame:
    """Append closed windows to ``<root>/arrivals`` until all available
    records are processed; returns the windows closed so far."""
    query = (arrival_windows(files, window, delay).writeStream.format("parquet")
             .outputMode("append").option("path", f"{root}/arrivals")
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(ARRIVAL_SCHEMA).parquet(f"{root}/arrivals")


def stream_arrival_windows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly arrivals per source system from the file log, as a stream."""
    return run_arrival_windows(spark, stream_from_folder(spark, tables_dir, "file_log"),
                               new_run_folder(spark, "stream_arrival_windows"))
