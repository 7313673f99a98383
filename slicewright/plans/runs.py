"""Running loads and whole batches.

``run_loads`` turns a load plan into one outcome per work item:

1. Items that must fail before any load (no rule, NULL file name, location or
   slice, no write mode, missing source table) are marked by a DataFrame
   expression; only valid items can trigger a load or inherit its result.
2. The distinct tables to load are collected.  This is the only data that
   reaches the Spark driver, and it is bounded by the number of active
   replication rules, not by the number of files.
3. Each table is loaded exactly once: project the slice with the rule's
   select list, check that it keeps the slice and batch columns, count the
   slice, and publish it to the target through a staged write.  Loads of
   different targets run concurrently; loads of one target run in turn.  A
   failing load fails its own items and the others go on, and so does one that
   takes longer than the time limit.
4. The per-table results are joined back to every work item.

``run_batch`` plans the work from the control tables, materialises the plan,
runs the loads, writes the typed outcome table, rolls outcomes up to file
verdicts and only then rewrites the ledger partition of the run's (batch,
source system).  All steps are idempotent, so a run that stopped anywhere can
simply be started again.
"""

from __future__ import annotations

import concurrent.futures as _futures
import datetime as _dt
import json
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slicewright.functions import SUCCESS
from slicewright.functions.flags import FAILED, SUCCESS_MESSAGE, database_name
from slicewright.operators import audit, planning
from slicewright.operators.publish import publish_slice
from slicewright.plans.control_jobs import LOAD_PLAN_SQL
from slicewright.plans.spec import DEFAULT_RUN, RunSpec
from slicewright.session import new_run_folder, tagged_jobs
from slicewright.sources.filetable import FileTable, Warehouse
from slicewright.sources.fs import FileSystem
from slicewright.sources.folder import SourceCatalog, TableFolder
from slicewright.sources.schemas import INGEST_LEDGER, OUTCOMES

log = logging.getLogger(__name__)

REASON_MESSAGES = {
    "null_file_name": "file name is NULL",
    "null_location": "published location is NULL",
    "null_slice": "the rule names no slice (partition_column is NULL)",
    "no_mode": "the rule's flags give no write mode",
    "missing_table": "source table does not exist",
}

# Outcomes of the default run, for select lists that keep the slice and the batch.
# Every failure with a message has the text 'a reason'.
LOAD_OUTCOMES_SQL = f"""
WITH plan AS ({LOAD_PLAN_SQL}),
published AS (
  SELECT 'pub_claim_lines' AS source_table, data_src_nm, batch_id FROM pub_claim_lines
  UNION ALL SELECT 'pub_member_profiles', data_src_nm, batch_id FROM pub_member_profiles),
counts AS (SELECT source_table, data_src_nm, count(*) AS whole, count(*) FILTER (WHERE batch_id = '2026012801') AS batch
           FROM published WHERE data_src_nm IS NOT NULL GROUP BY ALL),
checked AS (
  SELECT p.*, whole, batch, rule_id IS NOT NULL AND file_stem IS NOT NULL AND location IS NOT NULL AS placed,
         placed AND slice IS NOT NULL AND mode IS NOT NULL AND source_schema = 'lake'
           AND p.source_table IN (SELECT source_table FROM published) AS loaded
  FROM plan p LEFT JOIN counts c ON c.source_table = p.source_table AND c.data_src_nm = p.slice)
SELECT configuration_id AS conf_id, file_id, CASE WHEN loaded THEN 'SUCCESS' ELSE 'FAILED' END AS status,
       CASE WHEN loaded THEN coalesce(whole, 0) ELSE 0 END AS publish_count,
       CASE WHEN NOT loaded THEN 0 WHEN mode = 'FULL' THEN coalesce(whole, 0) ELSE coalesce(batch, 0) END AS rows_written,
       file_stem AS file_name, '' AS path,
       CASE WHEN rule_id IS NULL THEN '' WHEN loaded THEN 'File processed successfully' ELSE 'a reason' END AS message,
       CASE WHEN placed THEN split_part(target_name, '.', -1) ELSE '' END AS target_table
FROM checked"""

_RESULT_SCHEMA = T.StructType([
    T.StructField("_r_table", T.StringType()), T.StructField("_r_status", T.StringType()),
    T.StructField("_r_publish_count", T.LongType()), T.StructField("_r_rows_written", T.LongType()),
    T.StructField("_r_message", T.StringType())])


@dataclass(frozen=True)
class TableLoad:
    publish_tablename: str
    source_schema: str
    source_table: str
    target_name: str
    slice_value: str
    select_list: str
    mode: str


def _error_text(exc: BaseException) -> str:
    return str(exc).strip() or type(exc).__name__


def load_one(spark: SparkSession, load: TableLoad, catalog: SourceCatalog, warehouse: Warehouse,
             batch: str, time_limit: float | None = None) -> tuple:
    """Load one published table; returns its result row, never raises.

    A load stopped while its rows replace the old ones is finished by the next write to the
    target, like any other that ends there.
    """
    try:
        with tagged_jobs(spark, f"load {load.publish_tablename}", time_limit):
            source = catalog.get(f"{load.source_schema}.{load.source_table}")
            report = publish_slice(spark, source, warehouse.table(load.target_name),
                                   load.select_list, load.mode, load.slice_value, batch)
        return (load.publish_tablename, SUCCESS, report.publish_count, report.rows_written,
                SUCCESS_MESSAGE)
    except Exception as exc:  # a failing table fails its items only
        return (load.publish_tablename, FAILED, 0, 0, _error_text(exc))


def _run_table_loads(spark: SparkSession, loads: list[TableLoad], catalog: SourceCatalog,
                     warehouse: Warehouse, batch: str, parallelism: int,
                     time_limit: float | None) -> list[tuple]:
    by_target: dict[str, list[TableLoad]] = {}
    for load in sorted(loads, key=lambda x: x.publish_tablename):
        by_target.setdefault(load.target_name, []).append(load)

    def run_group(group: list[TableLoad]) -> list[tuple]:
        return [load_one(spark, load, catalog, warehouse, batch, time_limit) for load in group]

    if parallelism <= 1 or len(by_target) <= 1:
        return [r for group in by_target.values() for r in run_group(group)]
    with _futures.ThreadPoolExecutor(max_workers=parallelism) as pool:
        return [r for rs in pool.map(run_group, by_target.values()) for r in rs]


def run_loads(spark: SparkSession, plan: DataFrame, catalog: SourceCatalog, warehouse: Warehouse,
              batch: str, parallelism: int = 4, time_limit: float | None = None) -> DataFrame:
    """One outcome per planned work item (see the module docstring).

    ``time_limit`` is the most seconds that one table's load may take.

    ``plan`` is a ``planning.load_plan`` result; it should be materialised,
    because it is read twice (distinct loads, then the join back).
    """
    known = catalog.names()
    checked = plan.withColumn("_reason", planning.invalid_reason(known)
                              if not catalog.use_session else _reason_without_table_check())
    valid = checked.where(F.col("_reason").isNull())
    load_rows = (valid.select("publish_tablename", "source_schema", "source_table",
                              "target_name", "slice", "select_list", "mode")
                 .distinct().collect())
    loads = [TableLoad(*row) for row in load_rows]
    results = _run_table_loads(spark, loads, catalog, warehouse, batch, parallelism, time_limit)
    result_df = spark.createDataFrame(results, _RESULT_SCHEMA)
    joined = checked.join(result_df, checked["publish_tablename"] == result_df["_r_table"], "left")
    reason = F.col("_reason")
    no_target = reason.isin("no_rule", "null_file_name", "null_location")
    reason_text = F.lit(None).cast("string")
    for key, text in REASON_MESSAGES.items():
        reason_text = F.when(reason == F.lit(key), F.lit(text)).otherwise(reason_text)
    missing_text = F.concat(F.lit("source table "), F.col("source_schema"), F.lit("."),
                            F.col("source_table"), F.lit(" does not exist"))
    message = (F.when(reason == F.lit("no_rule"), F.lit(""))
               .when(reason == F.lit("missing_table"), missing_text)
               .when(reason.isNotNull(), reason_text)
               .otherwise(F.col("_r_message")))
    status = F.when(reason.isNotNull(), F.lit(FAILED)).otherwise(F.col("_r_status"))
    zero = F.lit(0).cast("long")
    return joined.select(
        F.col("configuration_id").alias("conf_id"), "file_id", status.alias("status"),
        F.when(reason.isNotNull(), zero).otherwise(F.col("_r_publish_count")).alias("publish_count"),
        F.when(reason.isNotNull(), zero).otherwise(F.col("_r_rows_written")).alias("rows_written"),
        F.col("file_stem").alias("file_name"), F.lit("").alias("path"), message.alias("message"),
        F.when(no_target, F.lit("")).otherwise(F.col("target_table")).alias("target_table"))


def _reason_without_table_check():
    # With a session catalog, table existence is checked at load time.
    return (F.when(F.col("rule_id").isNull(), F.lit("no_rule"))
            .when(F.col("file_name").isNull(), F.lit("null_file_name"))
            .when(F.col("published_location").isNull(), F.lit("null_location"))
            .when(F.col("slice").isNull(), F.lit("null_slice"))
            .when(F.col("mode").isNull(), F.lit("no_mode")))


# --------------------------------------------------------------------------
# Whole batch
# --------------------------------------------------------------------------
@dataclass
class BatchRun:
    """Where a batch run keeps its state."""

    spark: SparkSession
    control: TableFolder          # file_log, object_config, replicate_rules
    ledger: FileTable             # the living ingest ledger
    catalog: SourceCatalog        # published tables
    warehouse: Warehouse          # target tables
    run_root: str                 # plan and outcome tables of each run

    @staticmethod
    def ledger_table(spark: SparkSession, path: str, seed: DataFrame | None = None) -> FileTable:
        """The ledger as a table partitioned by (batch, data source), so a run
        rewrites only the partition of its own batch and source system."""
        return FileTable(spark, path, slice_col="batch_id", batch_col="data_source",
                         schema=INGEST_LEDGER, seed=seed)


def plan_batch(run: BatchRun, spec: RunSpec) -> DataFrame:
    """The load plan of one run, materialised under the run folder."""
    work = planning.pending_work(run.control.file_log(), run.ledger.read(), run.control.config(),
                                 spec.source_system, spec.batch)
    plan = planning.load_plan(work, run.control.rules(), spec.source_system,
                              spec.base_database, spec.environment)
    path = f"{run.run_root}/plan"
    plan.write.mode("errorifexists").parquet(path)
    return run.spark.read.schema(plan.schema).parquet(path)


def publish_batch(run: BatchRun, spec: RunSpec, parallelism: int = 4, time_limit: float | None = None) -> DataFrame:
    """Plan and run the loads of one batch; writes every target and the typed
    outcome table, but not the ledger.  Returns the outcome table."""
    plan = plan_batch(run, spec)
    outcomes = run_loads(run.spark, plan, run.catalog, run.warehouse, spec.batch, parallelism, time_limit)
    path = f"{run.run_root}/outcomes"
    outcomes.write.mode("errorifexists").parquet(path)
    return run.spark.read.schema(OUTCOMES).parquet(path)


def record_verdicts(run: BatchRun, spec: RunSpec, outcomes: DataFrame) -> int:
    """Rewrite the ledger partition of the run's (batch, source system) with
    the file verdicts recorded.  Errors propagate.

    Returns the number of verdicts that match no ledger row of that partition
    (they would otherwise be lost silently); the number is also logged and
    written to ``report.json`` in the run folder.
    """
    run.ledger.recover()  # before it is read, or rows of an interrupted update would be lost
    verdicts = audit.file_verdict(outcomes)
    current = (run.ledger.read().where((F.col("batch_id") == F.lit(spec.batch))
                                       & (F.col("data_source") == F.lit(spec.source_system))))
    unmatched = audit.unmatched_verdicts(verdicts, current, spec.batch,
                                         spec.source_system).count()
    updated = audit.ledger_update(current, verdicts, spec.batch, spec.source_system,
                                  spec.run_date, message_from_outcome=False)
    run.ledger.replace(updated, spec.batch, [spec.source_system])
    FileSystem(run.spark).write_text(f"{run.run_root}/report.json",
                                     json.dumps({"unmatched_verdicts": unmatched}))
    log.info("batch %s of %s: %d verdicts matched no ledger row", spec.batch,
             spec.source_system, unmatched)
    return unmatched


def run_batch(run: BatchRun, spec: RunSpec, parallelism: int = 4, time_limit: float | None = None) -> DataFrame:
    """Publish one batch end to end; returns the ledger as it stands after.

    A run with no work items writes nothing.  Running it again with the same
    parameters changes neither the ledger nor any target.
    """
    run.ledger.recover()
    outcomes = publish_batch(run, spec, parallelism, time_limit)
    if not outcomes.isEmpty():
        record_verdicts(run, spec, outcomes)
    return run.ledger.read()


# --------------------------------------------------------------------------
# Entry points over a folder of tables
# --------------------------------------------------------------------------
def prepare_run(spark: SparkSession, tables_dir: str, spec: RunSpec = DEFAULT_RUN,
                label: str = "run") -> BatchRun:
    """A fresh warehouse under the shared folder whose ``<db>.mart.wh_*``
    targets start as the folder's warehouse tables (each slice copied in when
    it is first replaced) and whose living ledger starts as the folder's ingest
    ledger (copied in on its first write); the folder's published tables form
    the lake."""
    folder = TableFolder(spark, tables_dir)
    root = new_run_folder(spark, label)
    db = database_name(spec.base_database, spec.environment)
    seeds = {f"{db}.mart.{name}": folder.read(name)
             for name in ("wh_claim_lines", "wh_member_profiles")}
    warehouse = Warehouse(spark, f"{root}/warehouse", seeds=seeds, by_slice=True)
    ledger = BatchRun.ledger_table(spark, f"{root}/control/ingest_ledger", seed=folder.ledger())
    catalog = SourceCatalog.lake_from_folder(spark, folder, spec.lake_schema, spec.lake_tables)
    return BatchRun(spark, folder, ledger, catalog, warehouse, f"{root}/runs")


def _next_run_root(run: BatchRun, label: str) -> BatchRun:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return BatchRun(run.spark, run.control, run.ledger, run.catalog, run.warehouse,
                    f"{run.run_root}/{label}-{stamp}")


def load_outcomes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes of loading the default run's batch (targets written, ledger not)."""
    run = _next_run_root(prepare_run(spark, tables_dir, DEFAULT_RUN, "load_outcomes"), "r")
    return publish_batch(run, DEFAULT_RUN)


def run_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger after publishing the default run's batch end to end."""
    run = prepare_run(spark, tables_dir, DEFAULT_RUN, "run_batch")
    return run_batch(_next_run_root(run, "r"), DEFAULT_RUN)


def outcome_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed outcome table that the default batch run writes: one row per
    work item, equal ones kept, with the whole error text of each failure."""
    run = _next_run_root(prepare_run(spark, tables_dir, DEFAULT_RUN, "outcome_table"), "r")
    run_batch(run, DEFAULT_RUN)
    return spark.read.schema(OUTCOMES).parquet(f"{run.run_root}/outcomes").select(
        "conf_id", "publish_count", "file_id", "status", "file_name", "path", "message",
        "target_table")


def rerun_after_stop_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A run that stopped after its target writes and before its ledger
    update, restarted from the control tables and finished."""
    run = prepare_run(spark, tables_dir, DEFAULT_RUN, "rerun_after_stop")
    publish_batch(_next_run_root(run, "stopped"), DEFAULT_RUN)
    return run_batch(_next_run_root(run, "restart"), DEFAULT_RUN)


def run_all_systems_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger after publishing the default batch for every source system
    that has files in it, one system after another."""
    run = prepare_run(spark, tables_dir, DEFAULT_RUN, "run_all_systems")
    systems = sorted(r[0] for r in run.control.file_log()
                     .where(F.col("parent_batch_id") == F.lit(DEFAULT_RUN.batch))
                     .where(F.col("source_system").isNotNull())
                     .select("source_system").distinct().collect())
    for system in systems:
        spec = RunSpec(source_system=system, batch=DEFAULT_RUN.batch,
                       environment=DEFAULT_RUN.environment,
                       base_database=DEFAULT_RUN.base_database, run_date=DEFAULT_RUN.run_date)
        run_batch(_next_run_root(run, system), spec)
    return run.ledger.read()


def ledger_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What publishing the default batch changes in the ledger: each changed
    row with its old and new load fields."""
    run = prepare_run(spark, tables_dir, DEFAULT_RUN, "ledger_changes")
    before = run.control.ledger()
    after = run_batch(_next_run_root(run, "r"), DEFAULT_RUN)
    return audit.ledger_changes(before, after, DEFAULT_RUN.batch, DEFAULT_RUN.source_system)
