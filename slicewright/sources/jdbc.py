"""Reading control tables from a relational database in parallel.

A plain JDBC read is a single task.  Large logs (file log, ledger) are split
by ranges of a numeric key so each executor reads one range; the column list
and filters given as a subquery are evaluated by the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slicewright.sources.schemas import DECLARED


def key_bounds(spark: SparkSession, url: str, table: str, key: str,
               properties: dict[str, str]) -> tuple[int, int] | None:
    """Smallest and largest key, read with one small query (None if empty)."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def read_by_key_range(spark: SparkSession, url: str, table: str, key: str,
                      properties: dict[str, str], partitions: int,
                      bounds: tuple[int, int] | None = None) -> DataFrame:
    """Read ``table`` (a name or an aliased subquery) in ``partitions``
    parallel key ranges; rows outside the bounds still land in the first or
    last range, so nothing is lost."""
    bounds = bounds or key_bounds(spark, url, table, key, properties)
    if bounds is None or partitions <= 1:
        return spark.read.jdbc(url, table, properties=properties)
    lo, hi = bounds
    return spark.read.jdbc(url, table, column=key, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=partitions, properties=properties)


def read_control_table(spark: SparkSession, url: str, name: str, key: str,
                       properties: dict[str, str], partitions: int = 1) -> DataFrame:
    """A control table read in key ranges and cast to its declared schema, so
    ids are 64-bit and batch ids stay text whatever the database types are."""
    df = read_by_key_range(spark, url, name, key, properties, partitions)
    schema = DECLARED[name]
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema])
