"""Auditing and ledger reports over a folder of tables.

Each ``*_job(spark, tables_dir)`` rolls up the recorded load outcomes or
reports on the ingest ledger; ``*_SQL`` states the same result in plain SQL.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewright.operators import audit, reports
from slicewright.plans.runs import BatchRun
from slicewright.plans.spec import DEFAULT_RUN
from slicewright.session import new_run_folder
from slicewright.sources.fs import FileSystem
from slicewright.sources.folder import TableFolder

log = logging.getLogger(__name__)

# --------------------------------------------------------------------------
# Results stated in SQL (run parameters: batch '2026012801', system 'crm', 2026-01-29)
# --------------------------------------------------------------------------
_OK = "coalesce(upper(trim(status)) = 'SUCCESS', false)"

_VERDICT_ORDER = ("o.conf_id NULLS LAST, o.reported_at DESC NULLS LAST, "
                  "o.publish_count DESC NULLS LAST, o.target_table NULLS LAST, "
                  "o.message NULLS LAST, o.file_name NULLS FIRST")


def _verdicts_cte(where: str) -> str:
    return f"""
o AS (SELECT *, {_OK} AS ok FROM outcome_log {where}),
f AS (SELECT file_id, bool_or(NOT ok) AS any_failed, bool_or(ok) AS any_ok,
             count(*) AS items FROM o GROUP BY file_id),
v AS (SELECT * FROM (
        SELECT o.*, f.any_failed, f.any_ok, f.items,
               row_number() OVER (PARTITION BY o.file_id ORDER BY {_VERDICT_ORDER}) AS rn
        FROM o JOIN f USING (file_id) WHERE o.ok = NOT f.any_failed) WHERE rn = 1)"""


STATUS_GROUPS_SQL = """
SELECT file_id, status, min(conf_id) AS conf_id, status AS status_new
FROM outcome_log GROUP BY file_id, status"""

FILE_VERDICT_SQL = f"""
WITH {_verdicts_cte("")}
SELECT file_id, CASE WHEN any_failed THEN 'FAILED' ELSE 'SUCCESS' END AS status, conf_id,
       publish_count, target_table, message, file_name, any_ok AND any_failed AS mixed, items
FROM v"""

OUTCOME_DETAIL_SQL = """
WITH g AS (SELECT file_id, status, min(conf_id) AS conf_id FROM outcome_log
           GROUP BY file_id, status)
SELECT o.publish_count, g.file_id, g.conf_id, g.status AS status_new, o.path, o.file_name,
       o.message, o.target_table
FROM g JOIN outcome_log o ON o.conf_id = g.conf_id AND o.file_id = g.file_id"""

OUTCOME_RECORDS_SQL = f"""
SELECT conf_id, file_id, batch_id,
       CASE WHEN {_OK} THEN 'SUCCESS' ELSE 'FAILED' END AS status, publish_count,
       rows_written, file_name, coalesce(path, '') AS path, message, target_table, reported_at
FROM (SELECT DISTINCT * FROM outcome_log) o
WHERE o.file_id IN (SELECT file_id FROM file_log)"""

_PENDING = ("l.published_status = 'SUCCESS' AND trim(l.curated_status) = 'SUCCESS' "
            "AND (l.load_status IS NULL OR trim(l.load_status) <> 'SUCCESS')")

STUCK_LEDGER_ROWS_SQL = f"""
SELECT l.log_id, l.batch_id, l.file_id, l.data_source, f.source_system AS file_source_system
FROM ingest_ledger l JOIN file_log f ON l.batch_id = f.parent_batch_id AND l.file_id = f.file_id
WHERE {_PENDING} AND (l.data_source IS NULL OR l.data_source <> f.source_system)"""

UNMATCHED_VERDICTS_SQL = f"""
WITH {_verdicts_cte("WHERE batch_id = '2026012801'")}
SELECT file_id, CASE WHEN any_failed THEN 'FAILED' ELSE 'SUCCESS' END AS status FROM v
WHERE NOT EXISTS (SELECT 1 FROM ingest_ledger l WHERE l.batch_id = '2026012801'
                  AND l.data_source = 'crm' AND l.file_id = v.file_id)"""

LEDGER_UPDATE_SQL = f"""
WITH {_verdicts_cte("WHERE batch_id = '2026012801'")}
SELECT l.log_id, l.batch_id, l.file_id, l.data_source, l.curated_status, l.published_status,
       l.published_location,
       CASE WHEN v.file_id IS NULL THEN l.load_status
            WHEN v.any_failed THEN 'FAILED' ELSE 'SUCCESS' END AS load_status,
       CASE WHEN v.file_id IS NULL THEN l.load_location ELSE v.target_table END AS load_location,
       CASE WHEN v.file_id IS NULL THEN l.load_date ELSE DATE '2026-01-29' END AS load_date,
       CASE WHEN v.file_id IS NULL THEN l.load_record_count ELSE v.publish_count END
         AS load_record_count,
       CASE WHEN v.file_id IS NULL THEN l.load_message
            WHEN v.any_failed THEN 'File processing failed' ELSE v.message END AS load_message,
       l.updated_at
FROM ingest_ledger l
LEFT JOIN v ON l.batch_id = '2026012801' AND l.data_source = 'crm' AND l.file_id = v.file_id"""

ORPHAN_LEDGER_ROWS_SQL = """
SELECT log_id, batch_id, file_id, data_source FROM ingest_ledger l
WHERE NOT EXISTS (SELECT 1 FROM file_log f WHERE f.file_id = l.file_id)"""

BATCH_STATUS_SUMMARY_SQL = """
SELECT batch_id, data_source, count(DISTINCT file_id) AS files,
       count(*) FILTER (WHERE trim(load_status) = 'SUCCESS') AS loaded_rows,
       count(*) FILTER (WHERE trim(load_status) = 'FAILED') AS failed_rows,
       count(*) FILTER (WHERE coalesce(trim(load_status) NOT IN ('SUCCESS', 'FAILED'), true))
         AS pending_rows,
       CAST(coalesce(sum(load_record_count) FILTER (WHERE trim(load_status) = 'SUCCESS'), 0)
            AS BIGINT) AS records
FROM ingest_ledger GROUP BY batch_id, data_source"""

FAILURE_REASONS_SQL = f"""
SELECT target_table, message, count(*) AS items, count(DISTINCT file_id) AS files,
       count(DISTINCT conf_id) AS configurations
FROM outcome_log WHERE NOT {_OK} GROUP BY target_table, message"""

DAILY_LOAD_VOLUME_SQL = """
SELECT load_date, load_location, count(DISTINCT file_id) AS files, count(*) AS loads,
       CAST(sum(load_record_count) AS BIGINT) AS records
FROM ingest_ledger WHERE trim(load_status) = 'SUCCESS' GROUP BY load_date, load_location"""

LEDGER_LATEST_STATE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id, file_id, data_source
                               ORDER BY updated_at DESC, log_id DESC) AS rn
  FROM ingest_ledger) WHERE rn = 1"""

RECORD_COUNT_OUTLIERS_SQL = """
WITH r AS (SELECT log_id, load_location, load_record_count, ln(1 + load_record_count) AS x
           FROM ingest_ledger
           WHERE trim(load_status) = 'SUCCESS' AND load_record_count IS NOT NULL),
s AS (SELECT load_location, count(*) AS n, avg(x) AS m, stddev_pop(x) AS sd
      FROM r GROUP BY load_location)
SELECT r.log_id, r.load_location, r.load_record_count, (r.x - s.m) / s.sd AS z
FROM r JOIN s ON r.load_location IS NOT DISTINCT FROM s.load_location
WHERE s.n >= 10 AND s.sd > 0 AND abs((r.x - s.m) / s.sd) > 3"""

LATE_FILES_SQL = """
WITH d AS (
  SELECT *, CASE WHEN regexp_full_match(substr(parent_batch_id, 1, 8), '[0-9]{8}')
                 THEN CAST(try_strptime(substr(parent_batch_id, 1, 8), '%Y%m%d') AS DATE)
            END AS batch_date
  FROM file_log)
SELECT file_id, parent_batch_id, received_at,
       CAST(date_diff('day', batch_date, CAST(received_at AS DATE)) AS INTEGER) AS days_late
FROM d WHERE batch_date IS NOT NULL
  AND date_diff('day', batch_date, CAST(received_at AS DATE)) >= 2"""


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------
def status_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (file, raw status) rollup of the recorded outcomes."""
    return audit.status_groups(TableFolder(spark, tables_dir).outcome_log())


def file_verdict_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One verdict per file over every recorded outcome."""
    return audit.file_verdict(TableFolder(spark, tables_dir).outcome_log())


def outcome_detail_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-status rollup joined back to the outcomes."""
    return audit.outcome_detail(TableFolder(spark, tables_dir).outcome_log())


def outcome_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, de-duplicated outcomes of known files; both the outcome table and
    the quarantine of unknown files are written under the shared folder."""
    t = TableFolder(spark, tables_dir)
    known, unknown = audit.outcome_records(t.outcome_log(), t.file_log())
    root = new_run_folder(spark, "outcome_records")
    known.write.parquet(f"{root}/outcomes")
    unknown.write.parquet(f"{root}/quarantine")
    return spark.read.schema(known.schema).parquet(f"{root}/outcomes")


def stuck_ledger_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending ledger rows whose data source no run will ever match."""
    t = TableFolder(spark, tables_dir)
    return audit.stuck_ledger_rows(t.file_log(), t.ledger())


def _default_verdicts(t: TableFolder) -> DataFrame:
    return audit.batch_verdicts(t.outcome_log(), DEFAULT_RUN.batch)


def unmatched_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts of the default run's batch that match no ledger row."""
    t = TableFolder(spark, tables_dir)
    return audit.unmatched_verdicts(_default_verdicts(t), t.ledger(), DEFAULT_RUN.batch,
                                    DEFAULT_RUN.source_system)


def ledger_update_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger after recording the default batch's verdicts.

    The ledger is kept as a table partitioned by (batch, data source); only
    the run's partition is rewritten.  The number of verdicts that matched no
    ledger row is written next to it and logged.
    """
    t = TableFolder(spark, tables_dir)
    s = DEFAULT_RUN
    root = new_run_folder(spark, "ledger_update")
    ledger = BatchRun.ledger_table(spark, f"{root}/ingest_ledger")
    ledger.create(t.ledger())
    verdicts = _default_verdicts(t)
    current = ledger.read().where((F.col("batch_id") == F.lit(s.batch))
                                  & (F.col("data_source") == F.lit(s.source_system)))
    unmatched = audit.unmatched_verdicts(verdicts, current, s.batch, s.source_system).count()
    updated = audit.ledger_update(current, verdicts, s.batch, s.source_system, s.run_date)
    ledger.replace(updated, s.batch, [s.source_system])
    FileSystem(spark).write_text(f"{root}/report.json", json.dumps({"unmatched_verdicts": unmatched}))
    log.info("ledger update: %d verdicts matched no ledger row", unmatched)
    return ledger.read()


def orphan_ledger_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows that refer to files missing from the file log."""
    t = TableFolder(spark, tables_dir)
    return audit.orphan_ledger_rows(t.ledger(), t.file_log())


def batch_status_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch and data source: files loaded, failed and pending."""
    return reports.batch_status_summary(TableFolder(spark, tables_dir).ledger())


def failure_reasons_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed outcomes per target table and error message."""
    return reports.failure_reasons(TableFolder(spark, tables_dir).outcome_log())


def daily_load_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily volume of successful loads per target location."""
    return reports.daily_load_volume(TableFolder(spark, tables_dir).ledger())


def ledger_latest_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest record per (batch, file, data source) of the ledger."""
    return reports.ledger_latest_state(TableFolder(spark, tables_dir).ledger())


def record_count_outliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful loads whose record count is unusual for their location."""
    return reports.record_count_outliers(TableFolder(spark, tables_dir).ledger())


def approx_load_count_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of recorded load sizes per data source."""
    return reports.approx_load_count_quantiles(TableFolder(spark, tables_dir).ledger())


def late_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files received two or more days after the date of their batch."""
    return reports.late_files(TableFolder(spark, tables_dir).file_log())
