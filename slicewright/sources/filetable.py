"""Parquet tables partitioned by slice and batch, with staged replacement.

A target table lives in a folder laid out as
``<path>/<slice_col>=<value>/<batch_col>=<value>/part-*.parquet`` plus a hidden
``_table/schema.json`` that declares its schema, so batch ids are always read
back as text and NULL slices as NULL.

Replacing part of a table follows one recipe, whatever the write mode:

1. **Stage**: the complete new contents of the affected scope (one slice, or
   some batches of one slice) are written to ``_staging/<token>/data`` together
   with a ``scope.json`` that says which scope they replace.
2. **Promote**: the staged rows overwrite the scope in the table: a static
   overwrite of the slice folder when the whole slice is in scope, otherwise a
   dynamic partition overwrite of the batches present plus an empty overwrite
   of the batches that end up empty.
3. **Mark** the staging as promoted and remove it.

If a run dies during promotion the old scope may be half gone, but the staging
is complete; the next write to the table first promotes every complete,
unpromoted staging in creation order (``recover``).  A staging that never
finished is ignored and the table was never touched.  Promotion rewrites only
the scope, so the cost follows the slice or batch being replaced, not the
table.  One writer per table is assumed.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slicewright.sources.evolution import widened
from slicewright.sources.fs import FileSystem

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Characters Spark writes as %XX in partition folder names: the control
# characters U+0001 to U+001F, then " # % ' * / : = ? \ U+007F { [ ] ^
_ESCAPED = frozenset(
    [chr(code) for code in range(0x01, 0x20)]
    + ['"', "#", "%", "'", "*", "/", ":", "=", "?", "\\", "\x7f", "{", "[", "]", "^"])


def escape_partition_value(value: str | None) -> str:
    """The folder-name form of a partition value, as Spark writes it."""
    if value is None or value == "":
        return NULL_PARTITION
    return "".join(f"%{ord(ch):02X}" if ch in _ESCAPED else ch for ch in value)


def unescape_partition_value(text: str) -> str | None:
    """The partition value of a folder name (inverse of the escaping)."""
    if text == NULL_PARTITION:
        return None
    return unquote(text)


def rebalanced(df: DataFrame, *cols: str) -> DataFrame:
    """Ask adaptive execution to size the write tasks by these partition
    columns: each partition value goes to few tasks (few files), small ones
    are coalesced and skewed ones split, so a hot slice or batch never lands
    in one task."""
    return df.hint("rebalance", *cols)


def aligned(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """The rows with the columns of ``schema`` in its order and types."""
    missing = [name for name in schema.names if name not in df.columns]
    extra = [name for name in df.columns if name not in schema.names]
    if missing or extra:
        raise ValueError(f"rows do not match table {table}: missing {missing}, unexpected {extra}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])


def new_token() -> str:
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:10]}"


class FileTable:
    """A Parquet table partitioned by (slice, batch) at ``path``."""

    def __init__(self, spark: SparkSession, path: str, slice_col: str = "data_src_nm",
                 batch_col: str = "batch_id", schema: T.StructType | None = None,
                 seed: DataFrame | None = None, by_slice: bool = False):
        """``seed``, when given, holds the table's contents until its first
        write: reads come from it, and the first write copies it in.  With
        ``by_slice`` each slice stays in the seed until it is replaced itself;
        the table then needs the same, unchanged seed whenever it is opened."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.slice_col = slice_col
        self.batch_col = batch_col
        self.fs = FileSystem(spark)
        self._schema = schema
        self._seed = seed
        self._by_slice = by_slice and seed is not None

    # ------------------------------------------------------------------ layout
    @property
    def _schema_file(self) -> str:
        return f"{self.path}/_table/schema.json"

    @property
    def _staging_root(self) -> str:
        return f"{self.path}/_staging"

    def slice_path(self, slice_value: str | None) -> str:
        return f"{self.path}/{self.slice_col}={escape_partition_value(slice_value)}"

    def partition_path(self, slice_value: str | None, batch: str | None) -> str:
        return f"{self.slice_path(slice_value)}/{self.batch_col}={escape_partition_value(batch)}"

    # ------------------------------------------------------------------ schema
    def exists(self) -> bool:
        return (self._schema is not None or self._seed is not None
                or self.fs.exists(self._schema_file))

    def _written(self) -> bool:
        return self.fs.exists(self._schema_file)

    @property
    def _copied_root(self) -> str:
        return f"{self.path}/_table/copied"

    def _left_in_seed(self) -> DataFrame:
        """The seed's rows of the slices that were not copied yet."""
        copied = [unescape_partition_value(name) for name in self.fs.list_dirs(self._copied_root)]
        return self._seed.where(~F.coalesce(self._of_slices(copied), F.lit(False))) if copied else self._seed

    def _of_slices(self, slices: list[str | None]) -> Column:
        """Whether a row of the seed lies in these slices; an empty name and NULL share a folder."""
        named = F.col(self.slice_col).isin([value for value in slices if value])
        return named if all(slices) else F.coalesce(named, F.lit(False)) | (F.coalesce(self.slice_col, F.lit("")) == F.lit(""))

    def _copy_slice(self, slice_value: str) -> None:
        """Copy one slice of the seed in; a copy that was interrupted is written again."""
        marker = f"{self._copied_root}/{escape_partition_value(slice_value)}/done"
        if not self.fs.exists(marker):
            self._write_partitions(aligned(self._seed.where(self._of_slices([slice_value])), self.schema(), self.path))
            self.fs.write_text(marker, "")

    def _write_partitions(self, df: DataFrame) -> None:
        (rebalanced(df, self.slice_col, self.batch_col).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(self.slice_col, self.batch_col).parquet(self.path))

    def _materialize(self) -> None:
        """Copy the seed in before the first write, or only declare the table if slices are copied one by one."""
        if self._by_slice:
            if not self._written():
                self._write_schema(self.schema())
            return
        if self._seed is not None and not self._written():
            seed, self._seed = self._seed, None
            self.create(seed.select(*(self._schema or seed.schema).names))
        self._seed = None

    def schema(self) -> T.StructType:
        if self._schema is None and self._seed is not None:
            self._schema = self._seed.schema
        if self._schema is None:
            if not self.fs.exists(self._schema_file):
                raise LookupError(f"table {self.path} does not exist")
            self._schema = T.StructType.fromJson(json.loads(self.fs.read_text(self._schema_file)))
        return self._schema

    def _write_schema(self, schema: T.StructType) -> None:
        for name in (self.slice_col, self.batch_col):
            if name not in schema.names:
                raise ValueError(f"a target table needs a {name} column")
        self.fs.write_text(self._schema_file, schema.json())
        self._schema = schema

    def ensure(self, schema: T.StructType) -> None:
        """Declare an empty table with ``schema`` unless the table exists."""
        self._materialize()
        if not self.fs.exists(self._schema_file):
            self._write_schema(schema)

    def widen(self, schema: T.StructType) -> T.StructType:
        """Add the columns and struct fields of ``schema`` that the table lacks.

        Only the declared schema changes: rows written before have NULL there.  Returns
        the new schema.
        """
        self.ensure(schema)
        wide = widened(self.schema(), schema)
        if wide != self.schema():
            self._write_schema(wide)
        return wide

    # ------------------------------------------------------------ read, write
    def read(self) -> DataFrame:
        schema = self.schema()
        if self._seed is not None and not self._written():
            return self._seed.select(*schema.names)
        df = (self.spark.read.schema(schema).option("basePath", self.path)
              .parquet(self.path))
        if self._by_slice:
            df = df.unionByName(aligned(self._left_in_seed(), schema, self.path))
        return df.select(*schema.names)

    def read_scope(self, slice_value: str, batches: list[str | None] | None = None) -> DataFrame:
        """The rows of a slice, or of some batches of it; only their folders are read."""
        rows = self.read().where(F.col(self.slice_col) == F.lit(slice_value))
        if batches is None:
            return rows
        named = F.col(self.batch_col).isin([batch for batch in batches if batch is not None])
        return rows.where(named | F.col(self.batch_col).isNull() if None in batches else named)

    def create(self, df: DataFrame) -> None:
        """Write a new table; fails if the table already exists.

        The schema comes last and makes the table exist, so a copy that was
        interrupted is written again over its own partitions.
        """
        if self._written():
            raise ValueError(f"table {self.path} already exists")
        self._write_partitions(df)
        self._write_schema(df.schema)

    def append(self, df: DataFrame) -> None:
        if self._by_slice:
            raise ValueError(f"table {self.path} takes replaced slices only")
        self._materialize()
        self.ensure(df.schema)
        (rebalanced(aligned(df, self.schema(), self.path), self.slice_col, self.batch_col).write.mode("append")
         .partitionBy(self.slice_col, self.batch_col).parquet(self.path))

    # ------------------------------------------------------------ replacement
    def replace(self, new_rows: DataFrame, slice_value: str,
                batches: list[str | None] | None = None) -> None:
        """Make ``new_rows`` the whole contents of a scope of the table.

        The scope is slice ``slice_value`` and, when ``batches`` is given, only
        those batches of it.  ``new_rows`` must lie within the scope.
        """
        if slice_value is None:
            raise ValueError("a NULL slice cannot be replaced")
        self._materialize()
        if self._by_slice:
            self._copy_slice(slice_value)
        self.recover()
        stage = f"{self._staging_root}/{new_token()}"
        scope = {"slice": slice_value, "batches": None if batches is None else list(batches)}
        self.fs.write_text(f"{stage}/scope.json", json.dumps(scope))
        data_cols = [c for c in self.schema().names if c != self.slice_col]
        (rebalanced(aligned(new_rows, self.schema(), self.path).select(*data_cols), self.batch_col)
         .write.mode("errorifexists").partitionBy(self.batch_col).parquet(f"{stage}/data"))
        self._promote(stage, scope)
        self.fs.write_text(f"{stage}/_PROMOTED", "")
        self.fs.delete_own(stage)

    def _promote(self, stage: str, scope: dict) -> None:
        staged_schema = T.StructType([f for f in self.schema() if f.name != self.slice_col])
        # the staged files are arranged by batch already, so their rows are not shuffled again
        staged = self.spark.read.schema(staged_schema).option("basePath", f"{stage}/data").parquet(f"{stage}/data")
        slice_value = scope["slice"]
        target = self.slice_path(slice_value)
        if scope["batches"] is None:
            (staged.write.mode("overwrite").option("partitionOverwriteMode", "static")
             .partitionBy(self.batch_col).parquet(target))
            return
        prefix = f"{self.batch_col}="
        present = {unescape_partition_value(name[len(prefix):])
                   for name in self.fs.list_dirs(f"{stage}/data") if name.startswith(prefix)}
        if present:
            (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(self.batch_col).parquet(target))
        leaf_schema = T.StructType([f for f in staged_schema if f.name != self.batch_col])
        for batch in scope["batches"]:
            leaf = self.partition_path(slice_value, batch)
            if batch not in present and self.fs.exists(leaf):
                (self.spark.createDataFrame([], leaf_schema).write.mode("overwrite")
                 .option("partitionOverwriteMode", "static").parquet(leaf))

    def stagings(self) -> list[dict]:
        """Every staging left in the table: its token, scope, whether it is
        complete and whether it was promoted.  A complete, unpromoted staging
        is an interrupted replacement that the next write will finish."""
        found = []
        for token in self.fs.list_dirs(self._staging_root):
            stage = f"{self._staging_root}/{token}"
            has_scope = self.fs.exists(f"{stage}/scope.json")
            found.append({
                "token": token,
                "scope": json.loads(self.fs.read_text(f"{stage}/scope.json")) if has_scope else None,
                "complete": has_scope and self.fs.exists(f"{stage}/data/_SUCCESS"),
                "promoted": self.fs.exists(f"{stage}/_PROMOTED"),
            })
        return found

    def recover(self) -> list[str]:
        """Finish every complete staging that was never promoted, oldest first."""
        finished = []
        for token in self.fs.list_dirs(self._staging_root):
            stage = f"{self._staging_root}/{token}"
            if self.fs.exists(f"{stage}/_PROMOTED"):
                continue
            if not (self.fs.exists(f"{stage}/scope.json")
                    and self.fs.exists(f"{stage}/data/_SUCCESS")):
                continue
            self._promote(stage, json.loads(self.fs.read_text(f"{stage}/scope.json")))
            self.fs.write_text(f"{stage}/_PROMOTED", "")
            finished.append(token)
        return finished


class Warehouse:
    """Target tables addressed as ``[database.]schema.table`` under one root."""

    def __init__(self, spark: SparkSession, root: str, slice_col: str = "data_src_nm",
                 batch_col: str = "batch_id", seeds: dict[str, DataFrame] | None = None, by_slice: bool = False):
        """``seeds`` gives the current contents of tables kept elsewhere; each
        is copied in when the table is first written, or with ``by_slice`` each
        slice when it is first replaced (see ``FileTable``)."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.slice_col = slice_col
        self.batch_col = batch_col
        self.seeds = dict(seeds or {})
        self.by_slice = by_slice

    def table(self, name: str) -> FileTable:
        parts = name.split(".")
        if len(parts) not in (2, 3) or not all(parts) or any(
                "/" in p or p in (".", "..") for p in parts):
            raise ValueError(f"target name {name!r} is not [database.]schema.table")
        return FileTable(self.spark, "/".join([self.root, *parts]), self.slice_col,
                         self.batch_col, seed=self.seeds.get(name), by_slice=self.by_slice)
