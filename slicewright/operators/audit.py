"""Auditing: roll load outcomes up to file verdicts and record them.

Rollups use partial aggregation (``min`` of an ordering struct) instead of
window sorts, so a file with very many outcome rows is combined map-side and
never gathered in one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicewright.functions import is_success_status, ledger_message, mixed_status, ntz_micros
from slicewright.functions.flags import FAILED, SUCCESS
from slicewright.operators.planning import pending_ledger_condition

LEDGER_COLUMNS = [
    "log_id", "batch_id", "file_id", "data_source", "curated_status", "published_status",
    "published_location", "load_status", "load_location", "load_date", "load_record_count",
    "load_message", "updated_at",
]

def _asc_nulls_last(c: Column) -> list[Column]:
    return [c.isNull(), c]


def _desc_nulls_last(c: Column, micros: bool = False) -> list[Column]:
    value = ntz_micros(c) if micros else c
    return [c.isNull(), -value]


# --------------------------------------------------------------------------
# Rollups
# --------------------------------------------------------------------------
def status_groups(outcomes: DataFrame) -> DataFrame:
    """Per (file, raw status): the lowest configuration, and ``status_new``
    from the size of the group's status set.

    Because the status is part of the grouping key, the set has at most one
    member, so ``status_new`` always equals the status; this is the per-status
    report, not the file verdict (see ``file_verdict``).
    """
    return (outcomes.groupBy("file_id", "status")
            .agg(F.min("conf_id").alias("conf_id"),
                 mixed_status(F.collect_set("status"), F.col("status")).alias("status_new")))


def outcome_detail(outcomes: DataFrame) -> DataFrame:
    """The per-status rollup joined back to the outcomes on (configuration,
    file), ignoring status, so repeats and several statuses multiply rows."""
    groups = status_groups(outcomes).select(
        F.col("file_id").alias("_g_file_id"), F.col("conf_id").alias("_g_conf_id"), "status_new")
    o = outcomes.select("conf_id", "file_id", "publish_count", "path", "file_name", "message",
                        "target_table")
    joined = groups.join(o, (groups["_g_conf_id"] == o["conf_id"])
                         & (groups["_g_file_id"] == o["file_id"]), "inner")
    return joined.select("publish_count", F.col("_g_file_id").alias("file_id"),
                         F.col("_g_conf_id").alias("conf_id"), "status_new", "path", "file_name",
                         "message", "target_table")


def _verdict_key(outcomes: DataFrame, extra: list[str]) -> Column:
    """Ordering struct whose minimum is the deciding item of a file.

    Failed items sort before succeeded ones; then lowest ``conf_id``, latest
    ``reported_at``, largest ``publish_count``, smallest ``target_table`` and
    smallest ``message``, NULLs last; the remaining fields ride along.
    """
    ok = is_success_status("status")
    keys = [F.when(ok, F.lit(1)).otherwise(F.lit(0)).alias("_rank")]
    keys += _asc_nulls_last(F.col("conf_id"))
    if "reported_at" in outcomes.columns:
        keys += _desc_nulls_last(F.col("reported_at"), micros=True)
    keys += _desc_nulls_last(F.col("publish_count"))
    keys += _asc_nulls_last(F.col("target_table"))
    keys += _asc_nulls_last(F.col("message"))
    named = [k.alias(f"_k{i}") for i, k in enumerate(keys)]
    payload = [F.col(c) for c in ["conf_id", "publish_count", "target_table", "message"] + extra]
    return F.struct(*named, *payload)


def file_verdict(outcomes: DataFrame) -> DataFrame:
    """One verdict per file: FAILED if any item failed, else SUCCESS, with the
    details of the deciding item, whether the file had mixed outcomes, and
    its number of items."""
    extra = [c for c in ["file_name"] if c in outcomes.columns]
    ok = is_success_status("status")
    agg = (outcomes.groupBy("file_id")
           .agg(F.min(_verdict_key(outcomes, extra)).alias("_best"),
                F.max(ok.cast("int")).alias("_any_ok"),
                F.max((~ok).cast("int")).alias("_any_failed"),
                F.count(F.lit(1)).alias("items")))
    return agg.select(
        "file_id",
        F.when(F.col("_any_failed") == 1, F.lit(FAILED)).otherwise(F.lit(SUCCESS)).alias("status"),
        F.col("_best.conf_id").alias("conf_id"),
        F.col("_best.publish_count").alias("publish_count"),
        F.col("_best.target_table").alias("target_table"),
        F.col("_best.message").alias("message"),
        *[F.col(f"_best.{c}").alias(c) for c in extra],
        ((F.col("_any_ok") == 1) & (F.col("_any_failed") == 1)).alias("mixed"),
        "items")


def batch_verdicts(outcomes: DataFrame, batch: str | None = None) -> DataFrame:
    """File verdicts over the outcomes of one batch (all outcomes if None)."""
    if batch is not None and "batch_id" in outcomes.columns:
        outcomes = outcomes.where(F.col("batch_id") == F.lit(batch))
    return file_verdict(outcomes)


# --------------------------------------------------------------------------
# Outcome records
# --------------------------------------------------------------------------
OUTCOME_RECORD_COLUMNS = ["conf_id", "file_id", "batch_id", "status", "publish_count",
                          "rows_written", "file_name", "path", "message", "target_table",
                          "reported_at"]


def outcome_records(outcome_log: DataFrame, file_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed, de-duplicated outcomes of known files, and the quarantined
    reports of unknown files (same columns plus ``raw_status``)."""
    distinct = outcome_log.distinct()
    files = file_log.select(F.col("file_id").alias("_f_file_id"))
    cond = distinct["file_id"] == files["_f_file_id"]
    known = distinct.join(files, cond, "left_semi")
    unknown = distinct.join(files, cond, "left_anti")

    def typed(df: DataFrame, keep_raw: bool) -> DataFrame:
        cols = []
        for c in OUTCOME_RECORD_COLUMNS:
            if c == "status":
                cols.append(F.when(is_success_status("status"), F.lit(SUCCESS))
                            .otherwise(F.lit(FAILED)).alias("status"))
            elif c == "path":
                cols.append(F.coalesce(F.col("path"), F.lit("")).alias("path"))
            else:
                cols.append(F.col(c))
        if keep_raw:
            cols.append(F.col("status").alias("raw_status"))
        return df.select(*cols)

    return typed(known, False), typed(unknown, True)


# --------------------------------------------------------------------------
# Ledger
# --------------------------------------------------------------------------
def ledger_update(ledger: DataFrame, verdicts: DataFrame, batch: str, source_system: str,
                  run_date: _dt.date, message_from_outcome: bool = True) -> DataFrame:
    """The ledger with one run's verdicts recorded; never inserts.

    A row is updated when its batch is the run's batch, its ``data_source``
    is the run's source system and its file has a verdict.  Status, location
    (the verdict's target table), date, count and message are set; failures
    get the fixed failure message.  With ``message_from_outcome`` off, the
    success message is the standard one instead of the outcome's.
    """
    v = verdicts.select(F.col("file_id").alias("_v_file_id"), F.col("status").alias("_v_status"),
                        F.col("target_table").alias("_v_target"),
                        F.col("publish_count").alias("_v_count"),
                        F.col("message").alias("_v_message"))
    cond = ((ledger["file_id"] == v["_v_file_id"]) & (ledger["batch_id"] == F.lit(batch))
            & (ledger["data_source"] == F.lit(source_system)))
    joined = ledger.join(v, cond, "left")
    hit = F.col("_v_file_id").isNotNull()
    success_message = (F.col("_v_message") if message_from_outcome
                       else F.lit("File processed successfully"))
    updates = {
        "load_status": F.col("_v_status"),
        "load_location": F.col("_v_target"),
        "load_date": F.lit(run_date),
        "load_record_count": F.col("_v_count"),
        "load_message": ledger_message(F.col("_v_status"), success_message),
    }
    cols = [F.when(hit, updates[c]).otherwise(F.col(c)).alias(c) if c in updates else F.col(c)
            for c in LEDGER_COLUMNS]
    return joined.select(*cols)


def unmatched_verdicts(verdicts: DataFrame, ledger: DataFrame, batch: str,
                       source_system: str) -> DataFrame:
    """Verdicts that match no ledger row of the batch and source system."""
    rows = (ledger.where((F.col("batch_id") == F.lit(batch))
                         & (F.col("data_source") == F.lit(source_system)))
            .select(F.col("file_id").alias("_l_file_id")))
    return (verdicts.join(rows, verdicts["file_id"] == rows["_l_file_id"], "left_anti")
            .select("file_id", "status"))


def stuck_ledger_rows(file_log: DataFrame, ledger: DataFrame) -> DataFrame:
    """Pending ledger rows whose data source is NULL or differs from the
    file's source system, so no run can ever mark them done."""
    led = ledger.where(pending_ledger_condition())
    f = file_log.select(F.col("file_id").alias("_f_file_id"),
                        F.col("parent_batch_id").alias("_f_batch"),
                        F.col("source_system").alias("file_source_system"))
    joined = led.join(f, (led["batch_id"] == f["_f_batch"]) & (led["file_id"] == f["_f_file_id"]))
    return (joined.where(~F.coalesce(F.col("data_source") == F.col("file_source_system"),
                                     F.lit(False)))
            .select("log_id", "batch_id", "file_id", "data_source", "file_source_system"))


def orphan_ledger_rows(ledger: DataFrame, file_log: DataFrame) -> DataFrame:
    """Ledger rows whose file is missing from the file log (any batch)."""
    f = file_log.select(F.col("file_id").alias("_f_file_id"))
    return (ledger.join(f, ledger["file_id"] == f["_f_file_id"], "left_anti")
            .select("log_id", "batch_id", "file_id", "data_source"))


LOAD_FIELDS = ["load_status", "load_location", "load_date", "load_record_count", "load_message"]


def ledger_changes(before: DataFrame, after: DataFrame, batch: str,
                   source_system: str) -> DataFrame:
    """Ledger rows whose load fields a run changed, with old and new values.

    Only rows of the run's batch and source system can change, so both sides
    are filtered to that partition before they are joined on ``log_id``.
    """
    def scope(df: DataFrame) -> DataFrame:
        return df.where((F.col("batch_id") == F.lit(batch))
                        & (F.col("data_source") == F.lit(source_system)))

    old = scope(before).select("log_id", *[F.col(c).alias(f"old_{c}") for c in LOAD_FIELDS])
    new = scope(after).select("log_id", "batch_id", "file_id", "data_source",
                              *[F.col(c).alias(f"new_{c}") for c in LOAD_FIELDS])
    joined = new.join(old, "log_id", "inner")
    changed = None
    for c in LOAD_FIELDS:
        diff = ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
        changed = diff if changed is None else changed | diff
    return joined.where(changed).select(
        "log_id", "batch_id", "file_id", "data_source",
        *[x for c in LOAD_FIELDS for x in (f"old_{c}", f"new_{c}")])
