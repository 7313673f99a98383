"""Publishing one slice of a published table to a target table.

Three write modes, with slice ``v`` and batch ``b``; the new target is the
old target minus the rows whose delete predicate is TRUE (a NULL predicate
keeps the row) plus the inserted rows, duplicates kept and no key merged:

=====  ============================================  ========================
Mode   Deleted from the target                       Inserted from the source
=====  ============================================  ========================
FULL   ``slice = v``                                 slice ``v``, every batch
BATCH  ``slice = v AND batch = b``                   slice ``v``, batch ``b``
PURGE  ``slice = v AND (del_flg = '1' OR batch = b)``  slice ``v``, batch ``b``
=====  ============================================  ========================

``publish_result`` states this as a pure DataFrame expression (used for dry
runs and as the specification in tests).  ``publish_to_table`` does the same
to a partitioned ``FileTable`` while rewriting only what changes: FULL
rewrites the slice from the source alone, BATCH one (slice, batch) partition,
and PURGE only the batch partitions of the slice that hold tombstones plus the
current batch.  Every write is staged first (see ``FileTable.replace``).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewright.functions.flags import BATCH, FULL, MODES, PURGE
from slicewright.sources.catalog import CatalogTable
from slicewright.sources.evolution import fitted
from slicewright.sources.filetable import FileTable, escape_partition_value

TOMBSTONE = "1"


def delete_predicate(mode: str, slice_value: str, batch: str | None,
                     slice_col: str = "data_src_nm", batch_col: str = "batch_id") -> Column:
    """The rows a mode removes from the target (three-valued)."""
    in_slice = F.col(slice_col) == F.lit(slice_value)
    if mode == FULL:
        return in_slice
    this_batch = F.col(batch_col) == F.lit(batch)
    if mode == BATCH:
        return in_slice & this_batch
    if mode == PURGE:
        return in_slice & ((F.col("del_flg") == F.lit(TOMBSTONE)) | this_batch)
    raise ValueError(f"unknown write mode {mode!r}")


def delete_where(target: DataFrame, predicate: Column) -> DataFrame:
    """Remove the rows for which ``predicate`` is TRUE; NULL keeps the row."""
    return target.where(~F.coalesce(predicate, F.lit(False)))


def filter_slice(source: DataFrame, slice_value: str, slice_col: str = "data_src_nm") -> DataFrame:
    return source.where(F.col(slice_col) == F.lit(slice_value))


def filter_batch(df: DataFrame, batch: str, batch_col: str = "batch_id") -> DataFrame:
    return df.where(F.col(batch_col) == F.lit(batch))


def incoming_rows(slice_rows: DataFrame, mode: str, batch: str | None,
                  batch_col: str = "batch_id") -> DataFrame:
    """The rows a mode inserts: the whole slice (FULL) or its current batch."""
    return slice_rows if mode == FULL else filter_batch(slice_rows, batch, batch_col)


def project_columns(spark: SparkSession, source: DataFrame, select_list: str,
                    slice_value: str | None = None, slice_col: str = "data_src_nm") -> DataFrame:
    """Apply a rule's select list (trusted SQL: ``*``, aliases, expressions with
    commas) to one slice of a published table.

    The slice is a literal filter on the source's own column, pushed into the
    scan; only the select list is parsed as SQL, over a temporary view that is
    dropped once the projection is analysed.
    """
    rows = source if slice_value is None else filter_slice(source, slice_value, slice_col)
    view = f"slicewright_src_{uuid.uuid4().hex}"
    rows.createOrReplaceTempView(view)
    try:
        return spark.sql(f"SELECT {select_list} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


@dataclass(frozen=True)
class ScopeCheck:
    has_slice: bool
    has_batch: bool
    ok: bool


def scope_check(projected: DataFrame, mode: str | None, slice_col: str = "data_src_nm",
                batch_col: str = "batch_id") -> ScopeCheck:
    """Whether a projection keeps the columns later replacements rely on:
    the slice always, and the batch outside FULL mode."""
    names = {c.lower() for c in projected.columns}
    has_slice = slice_col.lower() in names
    has_batch = batch_col.lower() in names
    return ScopeCheck(has_slice, has_batch, has_slice and (has_batch or mode == FULL))


def publish_result(target: DataFrame, slice_rows: DataFrame, mode: str, slice_value: str,
                   batch: str | None, slice_col: str = "data_src_nm",
                   batch_col: str = "batch_id") -> DataFrame:
    """The target after publishing, as a pure DataFrame (no write)."""
    kept = delete_where(target, delete_predicate(mode, slice_value, batch, slice_col, batch_col))
    return kept.unionByName(incoming_rows(slice_rows, mode, batch, batch_col))


def publish_impact(source: DataFrame, target: DataFrame, slice_value: str, batch: str,
                   slice_col: str = "data_src_nm", batch_col: str = "batch_id") -> DataFrame:
    """Dry run: per mode, what publishing would delete, insert and leave.

    Both tables are tagged, unioned and aggregated in one pass; the three
    modes are then unfolded from the single result row.
    """
    def flag(c: Column) -> Column:
        return F.coalesce(c, F.lit(False)).cast("long")

    in_slice = F.col(slice_col) == F.lit(slice_value)
    this_batch = F.col(batch_col) == F.lit(batch)
    zero = F.lit(0).cast("long")
    t = target.select(
        F.lit(1).cast("long").alias("_t_rows"),
        *[flag(delete_predicate(m, slice_value, batch, slice_col, batch_col)).alias(f"_del_{m}")
          for m in MODES],
        zero.alias("_s_slice"), zero.alias("_s_batch"))
    s = source.select(
        zero.alias("_t_rows"), *[zero.alias(f"_del_{m}") for m in MODES],
        flag(in_slice).alias("_s_slice"), flag(in_slice & this_batch).alias("_s_batch"))
    totals = t.unionByName(s).agg(*[F.sum(c).alias(c) for c in t.columns])

    def mode_row(m: str) -> Column:
        inserted = F.col("_s_slice") if m == FULL else F.col("_s_batch")
        return F.struct(F.lit(m).alias("mode"), F.col("_s_slice").alias("publish_count"),
                        F.col(f"_del_{m}").alias("deleted"), inserted.alias("inserted"),
                        (F.col("_t_rows") - F.col(f"_del_{m}") + inserted).alias("rows_after"))

    unfolded = totals.select(F.explode(F.array(*[mode_row(m) for m in MODES])).alias("_m"))
    return unfolded.select(*[F.coalesce(F.col(f"_m.{c}"), F.lit(0)).cast("long").alias(c)
                             if c != "mode" else F.col("_m.mode").alias("mode")
                             for c in ["mode", "publish_count", "deleted", "inserted",
                                       "rows_after"]])


def publish_to_table(table: FileTable | CatalogTable, slice_rows: DataFrame, mode: str, slice_value: str,
                     batch: str | None, count_rows: bool = True) -> int | None:
    """Publish the projected slice rows to ``table`` in ``mode``; returns the
    number of rows inserted (an exact count, or None with ``count_rows`` off).

    The previous contents survive any failure: rows are staged before the
    scope is replaced, and a later write promotes a complete staging first.
    """
    if mode not in MODES:
        raise ValueError(f"unknown write mode {mode!r}")
    if slice_value is None:
        raise ValueError("the slice value is NULL")
    if mode != FULL and batch is None:
        raise ValueError(f"{mode} mode needs a batch")
    sc, bc = table.slice_col, table.batch_col
    incoming = incoming_rows(slice_rows, mode, batch, bc)
    table.ensure(slice_rows.schema)
    table.recover()  # a purge reads the table before it replaces a scope
    if mode == FULL:
        table.replace(incoming, slice_value, None)
    elif mode == BATCH:
        table.replace(incoming, slice_value, [batch])
    else:
        tomb_batches = [r[0] for r in table.read_scope(slice_value)
                        .where(F.col("del_flg") == F.lit(TOMBSTONE)).select(bc).distinct().collect()]
        scope = sorted(set(tomb_batches) | {batch}, key=lambda x: (x is not None, x or ""))
        kept = delete_where(table.read_scope(slice_value, scope),
                            delete_predicate(PURGE, slice_value, batch, sc, bc))
        table.replace(kept.unionByName(incoming), slice_value, scope)
    return incoming.count() if count_rows else None


@dataclass(frozen=True)
class PublishReport:
    publish_count: int   # source rows of the slice, every batch
    rows_written: int    # rows inserted into the target


def publish_slice(spark: SparkSession, source: DataFrame, table: FileTable | CatalogTable, select_list: str,
                  mode: str, slice_value: str, batch: str | None, widen: bool = False) -> PublishReport:
    """Project a slice of ``source`` with a rule's select list, check its
    scope columns, count it and publish it to ``table``.

    With ``widen``, which needs a ``FileTable``, the columns may differ from the
    table's: new ones are added to it, and missing ones are NULL in the new rows.

    Both counts come from one narrow aggregate over the projection (only the
    batch column is read): the slice's rows in every batch, and the rows this
    mode inserts.  Counting with an aggregate rather than write-time metrics
    keeps the numbers exact when tasks are re-run.
    """
    if slice_value is None:
        raise ValueError("the slice value is NULL")
    projected = project_columns(spark, source, select_list, slice_value, table.slice_col)
    check = scope_check(projected, mode, table.slice_col, table.batch_col)
    if not check.ok:
        missing = [n for n, ok in ((table.slice_col, check.has_slice),
                                   (table.batch_col, check.has_batch)) if not ok]
        raise ValueError(f"select list drops scope column(s) {', '.join(missing)}")
    if widen:
        projected = fitted(projected, table.widen(projected.schema))
    inserted = (F.count(F.lit(1)) if mode == FULL
                else F.count_if(F.coalesce(F.col(table.batch_col) == F.lit(batch), F.lit(False))))
    counts = projected.agg(F.count(F.lit(1)).alias("n"), inserted.alias("inserted")).first()
    publish_to_table(table, projected, mode, slice_value, batch, count_rows=False)
    return PublishReport(int(counts["n"]), int(counts["inserted"]))


def _batch_in_range(batch_col: str, first: str, last: str) -> Column:
    return (F.col(batch_col) >= F.lit(first)) & (F.col(batch_col) <= F.lit(last))


def backfill_batches(table: FileTable, slice_rows: DataFrame, slice_value: str, first: str,
                     last: str) -> int:
    """Reload batches ``first``..``last`` (text order) of one slice in
    incremental mode: each batch's target rows become its published rows.

    One staged write covers the whole range; promotion overwrites exactly the
    batch partitions of the range (and clears those with no published rows),
    so the result does not depend on batch order and a repeat changes
    nothing.  Returns the rows inserted.
    """
    bc = table.batch_col
    in_range = _batch_in_range(bc, first, last)
    incoming = slice_rows.where(in_range)
    table.ensure(slice_rows.schema)
    table.recover()  # the batches of an interrupted load count too
    old = [r[0] for r in table.read_scope(slice_value).where(in_range)
           .select(bc).distinct().collect()]
    new = [r[0] for r in incoming.select(bc).distinct().collect()]
    table.replace(incoming, slice_value, sorted(set(old) | set(new)))
    return incoming.count()


def replay_purge_batches(table: FileTable, slice_rows: DataFrame, slice_value: str,
                         batches: list[str], progress_dir: str) -> list[str]:
    """Publish ``batches`` one after another in PURGE mode.

    The target is written after every batch and a marker records each
    finished batch under ``progress_dir``; a restarted replay skips the
    batches already marked, since replaying an earlier batch after a later
    one would purge the later batch's tombstones.  Returns the batches
    published by this call.
    """
    done = []
    for batch in batches:
        marker = f"{progress_dir}/{escape_partition_value(batch)}"
        if table.fs.exists(marker):
            continue
        publish_to_table(table, slice_rows, PURGE, slice_value, batch, count_rows=False)
        table.fs.write_text(marker, batch)
        done.append(batch)
    return done
