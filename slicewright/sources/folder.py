"""Reading control and payload tables from a folder of Parquet files.

A ``TableFolder`` maps a table name to ``<root>/<name>.parquet`` and reads it
with its declared schema when one is known, so that Catalyst can push filters
and column pruning into the Parquet scan and no type is ever inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slicewright.sources.schemas import DECLARED


class TableFolder:
    """Tables stored as ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read
        schema = DECLARED.get(name)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    # Short names for the relations every job uses.
    def file_log(self) -> DataFrame:
        return self.read("file_log")

    def ledger(self) -> DataFrame:
        return self.read("ingest_ledger")

    def config(self) -> DataFrame:
        return self.read("object_config")

    def rules(self) -> DataFrame:
        return self.read("replicate_rules")

    def outcome_log(self) -> DataFrame:
        return self.read("outcome_log")


class SourceCatalog:
    """Published tables by qualified name (``schema.table``).

    A table is either a DataFrame registered here or, when ``use_session`` is
    set, any table the session catalog knows (``spark.table``).  A name that
    resolves to nothing raises ``LookupError``, which fails the items of that
    table without stopping other loads.
    """

    def __init__(self, spark: SparkSession, tables: dict[str, DataFrame] | None = None,
                 use_session: bool = False):
        self.spark = spark
        self.tables = dict(tables or {})
        self.use_session = use_session

    @classmethod
    def lake_from_folder(cls, spark: SparkSession, folder: TableFolder,
                         schema: str = "lake",
                         names: tuple[str, ...] = ("pub_claim_lines", "pub_member_profiles")
                         ) -> "SourceCatalog":
        """A catalog whose ``schema`` holds the named tables of a folder."""
        return cls(spark, {f"{schema}.{n}": folder.read(n) for n in names})

    def names(self) -> list[str]:
        return sorted(self.tables)

    def has(self, name: str) -> bool:
        if name in self.tables:
            return True
        return self.use_session and self.spark.catalog.tableExists(name)

    def get(self, name: str) -> DataFrame:
        if name in self.tables:
            return self.tables[name]
        if self.use_session and self.spark.catalog.tableExists(name):
            return self.spark.table(name)
        raise LookupError(f"source table {name} does not exist")
