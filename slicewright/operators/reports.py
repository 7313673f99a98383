"""Reports over the ledger, the outcomes and the payload tables.

Every report is a grouped aggregation with map-side partial aggregation, so a
hot key (a busy slice, a member holding a tenth of all rows) is combined in
every map task before the shuffle.  Where a report needs a per-row
statistic of its group, the small per-group result is joined back instead of
running a window over a possibly huge group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewright.functions import batch_date, is_success_status, strip_whitespace, utc_date


def _count_if(cond) -> F.Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


# --------------------------------------------------------------------------
# Ledger reports
# --------------------------------------------------------------------------
def batch_status_summary(ledger: DataFrame) -> DataFrame:
    """Per (batch, data source): files, and rows loaded, failed and pending."""
    status = F.trim(F.col("load_status"))
    loaded = status == F.lit("SUCCESS")
    failed = status == F.lit("FAILED")
    return (ledger.groupBy("batch_id", "data_source")
            .agg(F.countDistinct("file_id").alias("files"),
                 _count_if(loaded).alias("loaded_rows"),
                 _count_if(failed).alias("failed_rows"),
                 _count_if(~F.coalesce(loaded | failed, F.lit(False))).alias("pending_rows"),
                 F.coalesce(F.sum(F.when(loaded, F.col("load_record_count"))), F.lit(0))
                 .cast("long").alias("records")))


def daily_load_volume(ledger: DataFrame) -> DataFrame:
    """Per (load date, location): files, loads and records of successful loads."""
    ok = ledger.where(F.trim(F.col("load_status")) == F.lit("SUCCESS"))
    return (ok.groupBy("load_date", "load_location")
            .agg(F.countDistinct("file_id").alias("files"),
                 F.count(F.lit(1)).alias("loads"),
                 F.sum("load_record_count").cast("long").alias("records")))


def ledger_latest_state(ledger: DataFrame) -> DataFrame:
    """The latest record per (batch, file, data source): greatest
    ``updated_at``, then greatest ``log_id``."""
    cols = ledger.columns
    rest = [c for c in cols if c not in ("updated_at", "log_id")]
    best = F.max(F.struct(F.col("updated_at"), F.col("log_id"), *[F.col(c) for c in rest]))
    agg = (ledger.groupBy(F.col("batch_id").alias("_b"), F.col("file_id").alias("_f"),
                          F.col("data_source").alias("_d"))
           .agg(best.alias("_best")))
    return agg.select(*[F.col(f"_best.{c}").alias(c) for c in cols])


def record_count_outliers(ledger: DataFrame, min_rows: int = 10,
                          threshold: float = 3.0) -> DataFrame:
    """Successful loads whose record count is far (|z| > 3 on ln(1 + count))
    from the usual count of their target location (groups of 10 or more)."""
    rows = (ledger.where((F.trim(F.col("load_status")) == F.lit("SUCCESS"))
                         & F.col("load_record_count").isNotNull())
            .withColumn("_x", F.log1p(F.col("load_record_count").cast("double"))))
    stats = (rows.groupBy(F.col("load_location").alias("_loc"))
             .agg(F.count(F.lit(1)).alias("_n"), F.avg("_x").alias("_m"),
                  F.stddev_pop("_x").alias("_s"))
             .where((F.col("_n") >= min_rows) & (F.col("_s") > 0)))
    joined = rows.join(stats, rows["load_location"].eqNullSafe(stats["_loc"]), "inner")
    z = (F.col("_x") - F.col("_m")) / F.col("_s")
    return (joined.withColumn("z", z).where(F.abs(F.col("z")) > threshold)
            .select("log_id", "load_location", "load_record_count", "z"))


def approx_load_count_quantiles(ledger: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of recorded load sizes per data source,
    from a mergeable quantile sketch (rank error about 1/accuracy)."""
    rows = ledger.where((F.trim(F.col("load_status")) == F.lit("SUCCESS"))
                        & F.col("load_record_count").isNotNull())
    q = F.percentile_approx("load_record_count", [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("data_source").agg(F.count(F.lit(1)).alias("loads"), q.alias("_q"))
    return agg.select("data_source", "loads", F.col("_q")[0].cast("long").alias("p50"),
                      F.col("_q")[1].cast("long").alias("p90"),
                      F.col("_q")[2].cast("long").alias("p99"))


# --------------------------------------------------------------------------
# Outcome reports
# --------------------------------------------------------------------------
def failure_reasons(outcomes: DataFrame) -> DataFrame:
    """Failed outcomes per (target table, message): items, files, configurations."""
    failed = outcomes.where(~is_success_status("status"))
    return (failed.groupBy("target_table", "message")
            .agg(F.count(F.lit(1)).alias("items"), F.countDistinct("file_id").alias("files"),
                 F.countDistinct("conf_id").alias("configurations")))


# --------------------------------------------------------------------------
# File log reports
# --------------------------------------------------------------------------
def late_files(file_log: DataFrame, min_days: int = 2) -> DataFrame:
    """Files received ``min_days`` or more after the date of their batch."""
    days = F.datediff(utc_date("received_at"), batch_date("parent_batch_id"))
    return (file_log.withColumn("days_late", days.cast("int"))
            .where(F.col("days_late") >= min_days)
            .select("file_id", "parent_batch_id", "received_at", "days_late"))


# --------------------------------------------------------------------------
# Payload reports
# --------------------------------------------------------------------------
def late_published_rows(published: DataFrame, slice_col: str = "data_src_nm",
                        batch_col: str = "batch_id") -> DataFrame:
    """Per (slice, batch): rows published after the day of their batch."""
    days = F.datediff(utc_date("published_at"), batch_date(batch_col))
    late = published.withColumn("_days", days).where(F.col("_days") > 0)
    return (late.groupBy(slice_col, batch_col)
            .agg(F.count(F.lit(1)).alias("late_rows"),
                 F.max("_days").cast("int").alias("max_days_late")))


def slice_count(published: DataFrame, batch: str, slice_col: str = "data_src_nm",
                batch_col: str = "batch_id") -> DataFrame:
    """Per slice: all rows (the recorded publish count), rows of the batch
    and tombstones."""
    return (published.groupBy(slice_col)
            .agg(F.count(F.lit(1)).alias("publish_count"),
                 _count_if(F.col(batch_col) == F.lit(batch)).alias("batch_rows"),
                 _count_if(F.col("del_flg") == F.lit("1")).alias("tombstones")))


def pending_tombstones(target: DataFrame, key: str = "claim_line_id",
                       slice_col: str = "data_src_nm", batch_col: str = "batch_id") -> DataFrame:
    """Per (slice, batch): tombstones a purge of the slice would remove."""
    tombs = target.where(F.col("del_flg") == F.lit("1"))
    return (tombs.groupBy(slice_col, batch_col)
            .agg(F.count(F.lit(1)).alias("tombstones"), F.countDistinct(key).alias("keys")))


def reconcile_slice_counts(source: DataFrame, target: DataFrame, slice_col: str = "data_src_nm",
                           batch_col: str = "batch_id") -> DataFrame:
    """Published against warehouse rows per (slice, batch).

    One shuffle: both sides are tagged and unioned, then grouped, so NULL
    slices and batches group naturally and no outer join is needed.
    """
    s = source.select(slice_col, batch_col, F.lit(1).alias("_s"), F.lit(0).alias("_t"))
    t = target.select(slice_col, batch_col, F.lit(0).alias("_s"), F.lit(1).alias("_t"))
    agg = (s.unionByName(t).groupBy(slice_col, batch_col)
           .agg(F.sum("_s").cast("long").alias("source_rows"),
                F.sum("_t").cast("long").alias("target_rows")))
    diff = F.col("target_rows") - F.col("source_rows")
    return agg.select(slice_col, batch_col, "source_rows", "target_rows",
                      diff.alias("difference"), (diff == 0).alias("matched"))


def slice_value_variants(tables: dict[str, DataFrame], slice_col: str = "data_src_nm") -> DataFrame:
    """Slice values that differ from another value of the same table only by
    case or surrounding whitespace, with their row counts."""
    parts = []
    for name, df in tables.items():
        counts = (df.where(F.col(slice_col).isNotNull()).groupBy(slice_col)
                  .agg(F.count(F.lit(1)).alias("row_count"))
                  .withColumn("canonical", F.lower(strip_whitespace(slice_col)))
                  .withColumn("table_name", F.lit(name)))
        parts.append(counts)
    allv = parts[0]
    for p in parts[1:]:
        allv = allv.unionByName(p)
    groups = (allv.groupBy(F.col("table_name").alias("_t"), F.col("canonical").alias("_c"))
              .agg(F.count(F.lit(1)).alias("_variants")).where(F.col("_variants") >= 2))
    joined = allv.join(groups, (allv["table_name"] == groups["_t"])
                       & (allv["canonical"] == groups["_c"]), "left_semi")
    return joined.select("table_name", F.col(slice_col).alias("data_src_nm"), "canonical",
                         "row_count")


def target_key_versions(target: DataFrame, key: str = "claim_line_id") -> DataFrame:
    """Keys held in several versions: rows, batches, tombstones and exact repeats.

    Rows are told apart by a digest of all their columns, so whole rows are
    never shuffled.  Rows without a key are left out.
    """
    micros = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    digest = F.sha2(F.to_json(F.struct(*target.columns), {
        "ignoreNullFields": "false", "timestampFormat": micros, "timestampNTZFormat": micros}), 256)
    versions = (target.where(F.col(key).isNotNull()).groupBy(key, "batch_id", digest.alias("_row"))
                .agg(F.count(F.lit(1)).alias("_n"),
                     _count_if(F.col("del_flg") == F.lit("1")).alias("_tombstones")))
    return (versions.groupBy(key)
            .agg(F.sum("_n").alias("row_count"), F.countDistinct("batch_id").alias("batches"),
                 F.sum("_tombstones").alias("tombstones"),
                 (F.sum("_n") - F.count(F.lit(1))).alias("exact_repeats"))
            .where(F.col("row_count") > 1))


def current_view(target: DataFrame, key: str, batch_col: str = "batch_id") -> DataFrame:
    """The latest version of each key, without deleted keys.

    The version with the greatest batch (NULL lowest), then the latest
    ``published_at``, then a tombstone before any other row wins; keys whose
    winner is a tombstone are dropped.  Found with one partial aggregation
    (``max`` of a struct) per key.
    """
    cols = target.columns
    tomb = F.coalesce(F.col("del_flg") == F.lit("1"), F.lit(False)).cast("int")
    best = F.max(F.struct(F.col(batch_col).alias("_k0"), F.col("published_at").alias("_k1"),
                          tomb.alias("_k2"), *[F.col(c) for c in cols]))
    agg = target.groupBy(F.col(key).alias("_key")).agg(best.alias("_best"))
    return (agg.where(F.col("_best._k2") == 0)
            .select(*[F.col(f"_best.{c}").alias(c) for c in cols]))


def approx_distinct_members_by_slice(published: DataFrame, slice_col: str = "data_src_nm",
                                     rsd: float = 0.01) -> DataFrame:
    """Distinct members per slice from a HyperLogLog++ sketch, with exact
    row counts."""
    return (published.groupBy(slice_col)
            .agg(F.approx_count_distinct("member_id", rsd).alias("distinct_members"),
                 F.count(F.lit(1)).alias("row_count")))


def heavy_members(published: DataFrame, share: float, total_rows: int) -> DataFrame:
    """Members holding at least ``share`` of ``total_rows`` rows.

    An exact per-member count: partial aggregation collapses even the
    hottest member to one row per map task before the shuffle.
    """
    return (published.groupBy("member_id").agg(F.count(F.lit(1)).alias("lines"))
            .where(F.col("lines") >= F.lit(share * total_rows)))
