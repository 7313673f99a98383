"""Reading the text tables of a folder and writing intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewright.session import new_run_folder

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
READ_ROWS = "spark.sql.parquet.columnarReaderBatchSize"
MARKS = 1 << 24  # bits that tell most ids apart; they take a few MB however many ids there are


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, label: str) -> DataFrame:
    """The same rows, read back from a table in the shared work folder.

    This cuts the lineage: a later step, or one repeated after an executor was
    lost, reads the table and does not compute the rows anew.
    """
    folder = new_run_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def small_batches(spark: SparkSession) -> None:
    """Let texts be read and go to Python about 1 MB at a time, unless the session has limits of its own.

    Spark's usual batches hold 4,096 rows of a file and up to 64 MB for Python.  Each
    task keeps its batches several times, in and outside the heap.
    """
    for name, limit in ((BATCH_BYTES, 1 << 20), (READ_ROWS, 512)):
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, str(limit))


def likely_among(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """The rows whose ``column`` is in the first column of ``ids``, and a few others.

    A join by id would move all rows, with their texts, to keep a few of them.  Here
    each id sets a bit, and only the bits go to the rows.  A join that follows has
    little left to move.
    """
    def mark(name: str) -> F.Column:
        return F.pmod(F.xxhash64(name), F.lit(MARKS))

    marks = ids.select(mark(ids.columns[0]).alias("mark")).groupBy(F.expr("mark div 64").alias("_word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(mark % 64 as int))")).alias("_bits"))
    found = rows.withColumn("_mark", mark(column)).join(F.broadcast(marks), F.expr("_mark div 64 = _word"))
    return found.where("shiftrightunsigned(_bits, cast(_mark % 64 as int)) & 1 = 1").select(rows.columns)
