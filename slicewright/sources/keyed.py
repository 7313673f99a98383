"""A Parquet table that is upserted by key, for streaming results.

Rows live in hash buckets (``_bucket`` partitions) of some of the key columns.
An upsert rewrites only the buckets its rows touch: the current rows of those
buckets whose key is not in the update, plus the update, are staged and then
swapped in with a dynamic partition overwrite.  Replaying the same update
gives the same table, so a streaming ``foreachBatch`` that is re-run after a
failure never double counts.  Keys compare NULL-safely (NULL is a key value).
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slicewright.sources.fs import FileSystem

BUCKET = "_bucket"


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, key: list[str],
                 bucket_by: list[str] | None = None, buckets: int = 64,
                 schema: T.StructType | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self.bucket_by = list(bucket_by or key)
        self.buckets = buckets
        self.fs = FileSystem(spark)
        self._schema: T.StructType | None = None
        if schema is not None and not self.fs.exists(self._schema_file):
            self.fs.write_text(self._schema_file, schema.json())

    @property
    def _schema_file(self) -> str:
        return f"{self.path}/_table/schema.json"

    def schema(self) -> T.StructType | None:
        if self._schema is None and self.fs.exists(self._schema_file):
            self._schema = T.StructType.fromJson(json.loads(self.fs.read_text(self._schema_file)))
        return self._schema

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(*[F.col(c) for c in self.bucket_by]), F.lit(self.buckets))

    def _read_all(self, schema: T.StructType) -> DataFrame:
        full = T.StructType(list(schema.fields) + [T.StructField(BUCKET, T.IntegerType())])
        return self.spark.read.schema(full).option("basePath", self.path).parquet(self.path)

    def recover(self) -> None:
        """Finish every update whose merged buckets were complete when it stopped."""
        for token in self.fs.list_dirs(f"{self.path}/_staging"):
            stage = f"{self.path}/_staging/{token}"
            if self.fs.exists(f"{stage}/merged/_SUCCESS") and not self.fs.exists(f"{stage}/_PROMOTED"):
                self._promote(stage)

    def _promote(self, stage: str) -> None:
        schema = T.StructType([*self.schema().fields, T.StructField(BUCKET, T.IntegerType())])
        staged = (self.spark.read.schema(schema).option("basePath", f"{stage}/merged")
                  .parquet(f"{stage}/merged"))
        (staged.hint("rebalance", BUCKET).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BUCKET).parquet(self.path))
        self.fs.write_text(f"{stage}/_PROMOTED", "")

    def read(self) -> DataFrame:
        self.recover()
        schema = self.schema()
        if schema is None:
            raise LookupError(f"table {self.path} does not exist")
        return self._read_all(schema).select(*schema.names)

    def upsert(self, rows: DataFrame) -> None:
        """Insert or replace ``rows`` by key (keys must be unique in ``rows``)."""
        self.recover()
        schema = self.schema()
        if schema is None:
            self.fs.write_text(self._schema_file, rows.schema.json())
            schema = self._schema = rows.schema
        update = rows.select(*schema.names).withColumn(BUCKET, self._bucket())
        stage = f"{self.path}/_staging/{uuid.uuid4().hex}"
        update.write.mode("errorifexists").parquet(f"{stage}/update")
        update = self.spark.read.schema(update.schema).parquet(f"{stage}/update")
        touched = [r[0] for r in update.select(BUCKET).distinct().collect()]
        if not touched:
            self.fs.delete_own(stage)
            return
        current = self._read_all(schema).where(F.col(BUCKET).isin(*touched))
        keys = update.select(*[F.col(k).alias(f"_u_{k}") for k in self.key])
        cond = None
        for k in self.key:
            c = current[k].eqNullSafe(keys[f"_u_{k}"])
            cond = c if cond is None else cond & c
        kept = current.join(keys, cond, "left_anti")
        merged = kept.unionByName(update)
        merged.hint("rebalance", BUCKET).write.mode("errorifexists").partitionBy(BUCKET) \
            .parquet(f"{stage}/merged")
        self._promote(stage)
        self.fs.delete_own(stage)

    def read_matching(self, values: DataFrame) -> DataFrame:
        """Rows whose bucket columns equal (NULL-safely) a row of ``values``,
        reading only the buckets those values hash to."""
        self.recover()
        schema = self.schema()
        if schema is None:
            raise LookupError(f"table {self.path} does not exist")
        vals = values.select(*self.bucket_by).distinct().withColumn(BUCKET, self._bucket())
        buckets = [r[0] for r in vals.select(BUCKET).distinct().collect()]
        current = self._read_all(schema).where(F.col(BUCKET).isin(*buckets))
        v = vals.select(*[F.col(c).alias(f"_v_{c}") for c in self.bucket_by])
        cond = None
        for c in self.bucket_by:
            term = current[c].eqNullSafe(v[f"_v_{c}"])
            cond = term if cond is None else cond & term
        return current.join(v, cond, "left_semi").select(*schema.names)
