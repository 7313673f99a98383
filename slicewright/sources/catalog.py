"""Tables of the session catalog, replaced slice by slice and batch by batch.

A ``CatalogTable`` is an external Parquet table that anyone can read by its name.  After
its own columns it has three that partition it: ``slice_key`` and ``batch_key``, the text
of the slice or batch behind a ``=``, or ``null``, since a folder name alone could not tell
an empty text from NULL; and ``load_key``, which names the load that appended the rows.

The catalog knows where the files of each partition lie, and every write makes use of
that: new rows go to a folder of their own, and only when they are complete does the
catalog take them in.  So every row is written once, and a load that fails leaves the
table as it was.  A journal entry is written before the catalog is changed; if a run
ends in between, the next write to the table finishes the change.  The entry also tells
that an append was made, so one that is repeated adds nothing.

Files of replaced partitions stay where they are, since readers may still use them;
``stale_folders`` lists those that no partition needs.  As long as they are there, a slice
can be put back to what it held before a load (``restore``).  One writer per table is assumed.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slicewright.sources.filetable import aligned, new_token, rebalanced
from slicewright.sources.fs import FileSystem

SLICE_KEY = "slice_key"
BATCH_KEY = "batch_key"
LOAD_KEY = "load_key"
Partition = tuple[str, str, str]
KEYS = [SLICE_KEY, BATCH_KEY, LOAD_KEY]
WHOLE = "whole"  # the load key of rows that came as the whole contents of their slice or batch


def key_text(value: str | None) -> str:
    return "null" if value is None else f"={value}"


def key_column(name: str) -> Column:
    """``key_text`` of a column."""
    return F.coalesce(F.concat(F.lit("="), F.col(name)), F.lit("null"))


def with_keys(rows: DataFrame, slice_col: str, batch_col: str, load: str = WHOLE) -> DataFrame:
    """The rows with the columns that partition a catalog table."""
    return (rows.withColumn(SLICE_KEY, key_column(slice_col)).withColumn(BATCH_KEY, key_column(batch_col))
            .withColumn(LOAD_KEY, F.lit(load)))


def sql_text(text: str) -> str:
    """A text literal of Spark SQL."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def unescaped(spark: SparkSession, folder: str) -> str:
    """The value in a partition's folder name, such as ``batch_key=%3D1``."""
    names = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    return names.unescapePathName(folder.split("=", 1)[1])


def spec(part: Partition) -> str:
    return "PARTITION (" + ", ".join(f"{key} = {sql_text(value)}" for key, value in zip(KEYS, part, strict=True)) + ")"


class CatalogTable:
    """A table named ``schema.table``, with the same methods as a ``FileTable``."""

    def __init__(self, spark: SparkSession, name: str, slice_col: str = "data_src_nm", batch_col: str = "batch_id",
                 location: str | None = None):
        """``location`` is the folder of a table that does not exist yet."""
        if not all(name.split(".")) or "`" in name:
            raise ValueError(f"{name!r} is not the name of a table")
        self.spark = spark
        self.name = name
        self.slice_col = slice_col
        self.batch_col = batch_col
        self.fs = FileSystem(spark)
        self._location = location
        self._quoted = ".".join(f"`{part}`" for part in name.split("."))

    # ------------------------------------------------------------ description
    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def schema(self) -> T.StructType:
        return self.read().schema

    def location(self) -> str:
        if self._location is None:
            rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self._quoted}").where("col_name = 'Location'")
            self._location = rows.first()["data_type"].rstrip("/")
        return self._location

    # ------------------------------------------------------------------ reads
    def read(self) -> DataFrame:
        return self.spark.table(self.name).drop(*KEYS)

    def read_scope(self, slice_value: str, batches: list[str | None] | None = None) -> DataFrame:
        """The rows of a slice, or of some batches of it, from their partitions only."""
        rows = self.spark.table(self.name).where(F.col(SLICE_KEY) == key_text(slice_value))
        if batches is not None:
            rows = rows.where(F.col(BATCH_KEY).isin([key_text(batch) for batch in batches]))
        return rows.drop(*KEYS)

    # ----------------------------------------------------------------- writes
    def _keyed(self, rows: DataFrame, load: str = WHOLE) -> DataFrame:
        return with_keys(rows, self.slice_col, self.batch_col, load)

    def create(self, rows: DataFrame) -> None:
        """Make the table with these rows; fails if it exists."""
        if self._location is None:
            raise ValueError(f"the new table {self.name} needs a location")
        for name in (self.slice_col, self.batch_col):
            if name not in rows.columns:
                raise ValueError(f"a target table needs a {name} column")
        (rebalanced(self._keyed(rows), *KEYS).write.format("parquet").mode("errorifexists").partitionBy(*KEYS)
         .option("path", self._location).saveAsTable(self.name))

    def ensure(self, schema: T.StructType) -> None:
        """Declare an empty table unless the table exists."""
        if not self.exists():
            self.create(self.spark.createDataFrame([], schema))

    def replace(self, new_rows: DataFrame, slice_value: str, batches: list[str | None] | None = None) -> None:
        """Make ``new_rows`` the whole contents of a slice, or of these batches of it.

        The rows must lie within that scope.
        """
        if slice_value is None:
            raise ValueError("a NULL slice cannot be replaced")
        self.recover()
        scope = key_text(slice_value), None if batches is None else {key_text(batch) for batch in batches}
        old = [part for part in self.partitions() if part[0] == scope[0] and (scope[1] is None or part[1] in scope[1])]
        self._change(self._keyed(aligned(new_rows, self.schema(), self.name)), new_token(), old)

    def append(self, rows: DataFrame, load: str, family: str | None = None) -> bool:
        """Add rows, unless ``load`` was appended before; returns whether it was new.

        With ``family``, the start of the names of related loads, the rows take the place
        of all others in their batches but those of the family.
        """
        if not load.replace("-", "").replace("_", "").isalnum() or load == WHOLE:
            raise ValueError(f"{load!r} cannot be the name of a load")
        self.recover()
        if self.fs.exists(f"{self._journal}/{load}/DONE"):
            return False
        replaced = None if family is None else lambda part: not part[2].startswith(family)
        self._change(self._keyed(aligned(rows, self.schema(), self.name), load), load, [], replaced)
        return True

    def merge_loads(self, family: str, slice_value: str) -> None:
        """Write the small files of many appended loads anew, as one load of their family."""
        self.recover()
        token = f"{family}-{new_token()}"
        old = [part for part in self.partitions() if part[0] == key_text(slice_value) and part[2].startswith(family)]
        rows = self.spark.table(self.name).where((F.col(SLICE_KEY) == key_text(slice_value)) & F.col(LOAD_KEY).startswith(family)).drop(*KEYS)
        self._change(self._keyed(rows, token), token, old)

    def _change(self, rows: DataFrame, token: str, old: list[Partition], replaced: Callable[[Partition], bool] | None = None) -> None:
        """Write the rows, then put their partitions in place of ``old`` ones, and of those ``replaced`` in the same batches."""
        time = new_token()
        folder = f"{self.location()}/version-{time}"
        rebalanced(rows, *KEYS).write.mode("errorifexists").partitionBy(*KEYS).parquet(folder)
        new = self._written(folder)
        if replaced:
            batches = {part[:2] for part in new}
            old = [part for part in self.partitions() if part[:2] in batches and replaced(part)]
        self._commit(token, time, new, old)

    def _commit(self, token: str, time: str, new: dict[Partition, str], old: list[Partition]) -> None:
        """Note a change with the partitions that it replaces, then make it."""
        touched = {part[0] for part in [*new, *old]}
        there = {part: path for key in touched for part, path in self.locations(key).items()}
        before = {part: there[part] for part in [*new, *old] if part in there}
        change = {"time": time, "new": list(new.items()), "before": list(before.items())}
        self.fs.write_text(f"{self._journal}/{token}/change.json", json.dumps(change))
        self._switch(change)
        self.fs.write_text(f"{self._journal}/{token}/DONE", "")

    # ---------------------------------------------------------------- history
    def _changes(self, slice_value: str | None) -> list[tuple[str, dict, dict]]:
        """Load, new and former partitions of every change of a slice, oldest first."""
        found = []
        for token in self.fs.list_dirs(self._journal):
            if self.fs.exists(f"{self._journal}/{token}/DONE"):
                change = json.loads(self.fs.read_text(f"{self._journal}/{token}/change.json"))
                new, before = ({tuple(part): path for part, path in change[side] if part[0] == key_text(slice_value)} for side in ("new", "before"))
                if new or before:
                    found.append((change["time"], token, new, before))
        return [change[1:] for change in sorted(found, key=lambda change: change[0])]

    def loads(self, slice_value: str | None) -> list[str]:
        """The names of all loads that changed a slice, oldest first; restoring counts as one."""
        self.recover()
        return [token for token, _, _ in self._changes(slice_value)]

    def restore(self, slice_value: str | None, load: str) -> bool:
        """Put a slice back to what it held just before ``load``; returns whether that changed it.

        The partitions read their former files again, so no row is read or written, and
        other slices keep what they received since.  An appended load stays known by its
        name, so its correction needs another one.
        """
        self.recover()
        changes = self._changes(slice_value)
        if load not in [token for token, _, _ in changes]:
            raise LookupError(f"no load {load!r} changed slice {slice_value!r} of {self.name}")
        now = self.locations(key_text(slice_value))
        then = dict(now)
        for token, new, before in reversed(changes):
            then = {part: path for part, path in then.items() if part not in new} | before
            if token == load:
                break
        if then == now:
            return False
        missing = [path for part, path in then.items() if now.get(part) != path and not self.fs.exists(path)]
        if missing:
            raise LookupError(f"{len(missing)} folders of the former slice are gone, such as {missing[0]}")
        token = new_token()
        self._commit(token, token, then, [part for part in now if part not in then])
        return True

    @property
    def _journal(self) -> str:
        return f"{self.location()}/_changes"

    def recover(self) -> list[str]:
        """Finish the change of a run that ended while the catalog was being changed."""
        finished = []
        for token in self.fs.list_dirs(self._journal):
            entry = f"{self._journal}/{token}"
            if self.fs.exists(f"{entry}/DONE") or not self.fs.exists(f"{entry}/change.json"):
                continue
            self._switch(json.loads(self.fs.read_text(f"{entry}/change.json")))
            self.fs.write_text(f"{entry}/DONE", "")
            finished.append(token)
        return finished

    def _switch(self, change: dict) -> None:
        """Take in the new partitions of a change and drop the former ones that they don't replace."""
        new, there = {tuple(part): path for part, path in change["new"]}, set(self.partitions())
        for part in new.keys() & there:
            self.spark.sql(f"ALTER TABLE {self._quoted} {spec(part)} SET LOCATION {sql_text(new[part])}")
        self._add({part: path for part, path in new.items() if part not in there})
        gone = [spec(part) for part, _ in change["before"] if tuple(part) in there and tuple(part) not in new]
        if gone:
            self.spark.sql(f"ALTER TABLE {self._quoted} DROP IF EXISTS {', '.join(gone)}")
        self.spark.catalog.refreshTable(self.name)

    def _add(self, folders: dict[Partition, str]) -> None:
        if folders:
            added = [f"{spec(part)} LOCATION {sql_text(path)}" for part, path in sorted(folders.items())]
            self.spark.sql(f"ALTER TABLE {self._quoted} ADD {' '.join(added)}")

    def attach(self, folder: str) -> None:
        """Add the partitions written under ``folder``, by ``KEYS``, where they are."""
        self._add(self._written(folder))

    def _written(self, folder: str) -> dict[Partition, str]:
        """The folder of each partition written under ``folder``."""
        found = {(): folder}
        for key in KEYS:
            found = {(*part, unescaped(self.spark, name)): f"{path}/{name}" for part, path in found.items()
                     for name in self.fs.list_dirs(path) if name.startswith(f"{key}=")}
        return found

    def partitions(self) -> list[Partition]:
        """The slice, batch and load keys of all partitions."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self._quoted}").collect()  # a row per partition
        return [tuple(unescaped(self.spark, part) for part in row[0].split("/")) for row in rows]

    def locations(self, slice_key: str) -> dict[Partition, str]:
        """The folder of every partition of a slice, as the catalog has it."""
        jvm, session = self.spark.sparkContext._jvm, self.spark._jsparkSession
        name = session.sessionState().sqlParser().parseTableIdentifier(self._quoted)
        wanted = jvm.scala.Option.apply(jvm.org.apache.spark.api.python.PythonUtils.toScalaMap({SLICE_KEY: slice_key}))
        found = session.sessionState().catalog().listPartitions(name, wanted)
        parts = [found.apply(i) for i in range(found.size())]
        return {tuple(part.spec().apply(key) for key in KEYS): jvm.org.apache.hadoop.fs.Path(part.location()).toString() for part in parts}

    def stale_folders(self) -> list[str]:
        """Folders of former versions that no partition reads from any more.

        Without them, ``restore`` cannot go back to the loads that wrote them.
        """
        used = {path.split("/version-")[1].split("/")[0] for row in
                self.spark.table(self.name).select("_metadata.file_path").distinct().collect() for path in [row[0]] if "/version-" in path}
        return [name for name in self.fs.list_dirs(self.location()) if name.startswith("version-") and name[len("version-"):] not in used]
