"""Publishing rows to a target table as they arrive.

Each micro-batch is one load of the target, named by the stream and the micro-batch's
number.  The number stays the same when a stopped stream repeats the micro-batch, so the
target takes its rows once.  The first rows of a batch replace what earlier attempts
left of it; later rows join them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewright.plans.payload_jobs import catalog_target
from slicewright.plans.spec import DEFAULT_SLICE
from slicewright.sources.catalog import CatalogTable
from slicewright.sources.folder import TableFolder
from slicewright.streaming.sources import stream_from_folder

STREAM_PUBLISH_CLAIMS_SQL = """
SELECT * FROM wh_claim_lines WHERE NOT coalesce(data_src_nm = 'east' AND batch_id IN (
  SELECT batch_id FROM pub_claim_lines WHERE data_src_nm = 'east' AND batch_id IS NOT NULL), false)
UNION ALL SELECT * FROM pub_claim_lines WHERE data_src_nm = 'east' AND batch_id IS NOT NULL"""


def publish_stream(arriving: DataFrame, target: CatalogTable, slice_value: str, checkpoint: str, name: str = "stream") -> None:
    """Publish one slice of a stream until all available rows are in the target.

    ``checkpoint`` keeps the stream's progress and belongs to this ``name`` and target.
    Rows without a batch are left out.
    """
    rows = arriving.where((F.col(target.slice_col) == slice_value) & F.col(target.batch_col).isNotNull())

    def publish(micro_batch: DataFrame, number: int) -> None:
        target.append(micro_batch, f"{name}-{number}", family=f"{name}-")

    rows.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def stream_publish_claims_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The claim-line target after slice ``east`` of the published lines has streamed in."""
    target = catalog_target(spark, TableFolder(spark, tables_dir), "wh_claim_lines", "stream_publish_claims")
    publish_stream(stream_from_folder(spark, tables_dir, "pub_claim_lines"), target, DEFAULT_SLICE, f"{target.location()}/_progress")
    return target.read()
