"""Planning and control-data checks over a folder of tables.

Each ``*_job(spark, tables_dir)`` reads the control tables of a folder with
their declared schemas and returns the result of one planning step or check
for the default run (``spec.DEFAULT_RUN``).  The ``*_SQL`` constants state the
same results in plain SQL over the tables, for cross-checking with an
independent engine.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewright.operators import planning
from slicewright.operators.publish import project_columns, scope_check
from slicewright.plans.spec import DEFAULT_RUN
from slicewright.session import new_run_folder
from slicewright.sources.folder import SourceCatalog, TableFolder
from slicewright.sources.schemas import CONTROL_KEYS

# --------------------------------------------------------------------------
# Results stated in SQL (run parameters: system 'crm', batch '2026012801', 'DWH_DEV')
# --------------------------------------------------------------------------
_PENDING = ("l.published_status = 'SUCCESS' AND trim(l.curated_status) = 'SUCCESS' "
            "AND (l.load_status IS NULL OR trim(l.load_status) <> 'SUCCESS')")

_CONFIG_COLS = ("source_object_name, configuration_id, file_name, domain, sub_domain, "
                "curated_tablename, publish_tablename, source_system, primary_key, "
                "full_or_incremental_load, publish_path, curated_path")

_RULE_ORDER = ("target_schema NULLS FIRST, target_table NULLS FIRST, "
               "partition_column NULLS FIRST, truncate_load_flag NULLS FIRST, "
               "del_flg NULLS FIRST, source_columns NULLS FIRST, source_schema NULLS FIRST, "
               "rule_id NULLS FIRST")

_MODE = ("CASE WHEN upper(r.truncate_load_flag) = 'Y' THEN 'FULL' "
         "WHEN r.truncate_load_flag IS NULL THEN NULL "
         "WHEN upper(r.del_flg) = 'Y' THEN 'PURGE' "
         "WHEN r.del_flg IS NOT NULL THEN 'BATCH' END")

_WORK_CTE = f"""
cfg AS (
  SELECT DISTINCT {_CONFIG_COLS} FROM object_config
  WHERE source_system = 'crm' AND active_flag = 'A'),
ranked AS (
  SELECT *, CAST(row_number() OVER (
      PARTITION BY source_object_name, file_name
      ORDER BY configuration_id, domain NULLS FIRST, sub_domain NULLS FIRST,
               curated_tablename NULLS FIRST, publish_tablename NULLS FIRST,
               primary_key NULLS FIRST, full_or_incremental_load NULLS FIRST,
               publish_path NULLS FIRST, curated_path NULLS FIRST) AS INTEGER) AS row_num
  FROM cfg),
work AS (
  SELECT trim(f.file_name) AS file_name, f.file_id, f.parent_batch_id,
         trim(c.domain) AS domain, trim(c.sub_domain) AS sub_domain, c.source_object_name,
         trim(c.curated_tablename) AS src_curated_tablename, c.primary_key,
         c.publish_tablename, c.source_system, c.file_name AS pt_file_name,
         c.configuration_id, c.full_or_incremental_load, c.row_num, c.publish_path,
         c.curated_path, l.published_location
  FROM file_log f
  JOIN ingest_ledger l ON l.batch_id = f.parent_batch_id AND l.file_id = f.file_id
  JOIN ranked c ON c.source_system = f.source_system AND c.source_object_name = f.pattern_name
  WHERE f.source_system = 'crm' AND f.parent_batch_id = '2026012801' AND {_PENDING})"""

_WIN_CTE = f"""
win AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source_table ORDER BY {_RULE_ORDER}) AS rn
    FROM replicate_rules WHERE source_system = 'crm' AND data_load_flag = 'A') WHERE rn = 1)"""

PENDING_WORK_SQL = f"WITH {_WORK_CTE}\nSELECT * FROM work"

PENDING_WORK_ALL_SQL = f"""
WITH cfg AS (SELECT DISTINCT {_CONFIG_COLS} FROM object_config WHERE active_flag = 'A')
SELECT f.source_system, f.parent_batch_id, f.file_id, l.log_id, c.configuration_id,
       c.publish_tablename, l.published_location
FROM file_log f
JOIN ingest_ledger l ON l.batch_id = f.parent_batch_id AND l.file_id = f.file_id
JOIN cfg c ON c.source_system = f.source_system AND c.source_object_name = f.pattern_name
WHERE {_PENDING}"""

_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"

LOAD_PLAN_SQL = f"""
WITH {_WORK_CTE}, {_WIN_CTE}
SELECT w.file_id, w.configuration_id, w.publish_tablename, r.rule_id, r.source_schema,
       r.source_table, 'DWH_DEV.' || r.target_schema || '.' || r.target_table AS target_name,
       r.partition_column AS slice, r.source_columns AS select_list, {_MODE} AS mode,
       split_part(trim(w.file_name), '.', 1) AS file_stem,
       trim(w.published_location, {_WS}) AS location
FROM work w LEFT JOIN win r ON r.source_table = w.publish_tablename"""

WINNING_RULES_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source_system, source_table
                               ORDER BY {_RULE_ORDER}) AS rn,
         count(*) OVER (PARTITION BY source_system, source_table) AS active_rules
  FROM replicate_rules WHERE data_load_flag = 'A')
SELECT source_system, source_table, rule_id, target_schema, target_table, partition_column,
       active_rules
FROM ranked WHERE rn = 1"""

UNMAPPED_WORK_SQL = f"""
WITH {_WORK_CTE}
SELECT w.file_id, w.configuration_id, w.publish_tablename, 'FAILED' AS status,
       CAST(0 AS BIGINT) AS publish_count, '' AS target_table, '' AS message
FROM work w
WHERE NOT EXISTS (SELECT 1 FROM replicate_rules r WHERE r.source_system = 'crm'
                  AND r.data_load_flag = 'A' AND r.source_table = w.publish_tablename)"""

DISTINCT_LOADS_SQL = f"""
WITH {_WORK_CTE}, {_WIN_CTE}
SELECT w.publish_tablename, r.rule_id, {_MODE} AS mode, count(*) AS work_items,
       count(DISTINCT w.file_id) AS files
FROM work w JOIN win r ON r.source_table = w.publish_tablename
GROUP BY w.publish_tablename, r.rule_id, r.truncate_load_flag, r.del_flg"""

RULE_LOAD_MODE_SQL = f"""
SELECT r.rule_id, r.truncate_load_flag, r.del_flg, {_MODE} AS mode FROM replicate_rules r"""

TARGET_NAMES_SQL = """
SELECT r.rule_id, e.environment, e.database_name,
       e.database_name || '.' || r.target_schema || '.' || r.target_table AS target_name
FROM replicate_rules r,
     (VALUES ('prod', 'DWH'), ('dev', 'DWH_DEV'), ('PROD', 'DWH_PROD'), ('qa', 'DWH_QA'))
       AS e(environment, database_name)"""

FILE_STEMS_SQL = """
SELECT file_id, trim(file_name) AS trimmed, split_part(trim(file_name), '.', 1) AS file_stem
FROM file_log"""

CLEAN_LOCATIONS_SQL = f"""
SELECT log_id, trim(published_location, {_WS}) AS location,
       trim(published_location, {_WS}) <> published_location AS changed
FROM ingest_ledger"""

_KNOWN = "('lake.pub_claim_lines', 'lake.pub_member_profiles')"

INVALID_WORK_ITEMS_SQL = f"""
WITH {_WORK_CTE}, {_WIN_CTE},
checked AS (
  SELECT w.file_id, w.configuration_id, w.publish_tablename,
         CASE WHEN r.rule_id IS NULL THEN 'no_rule'
              WHEN w.file_name IS NULL THEN 'null_file_name'
              WHEN w.published_location IS NULL THEN 'null_location'
              WHEN r.partition_column IS NULL THEN 'null_slice'
              WHEN ({_MODE}) IS NULL THEN 'no_mode'
              WHEN coalesce(r.source_schema || '.' || r.source_table IN {_KNOWN}, false) = false
                THEN 'missing_table' END AS reason
  FROM work w LEFT JOIN win r ON r.source_table = w.publish_tablename)
SELECT * FROM checked WHERE reason IS NOT NULL"""

LOAD_BACKLOG_SQL = f"""
WITH cfg AS (SELECT DISTINCT * FROM object_config WHERE active_flag = 'A'),
pairs AS (
  SELECT f.source_system, f.parent_batch_id, f.file_id, f.pattern_name
  FROM file_log f
  JOIN ingest_ledger l ON l.batch_id = f.parent_batch_id AND l.file_id = f.file_id
  WHERE {_PENDING}),
counted AS (
  SELECT p.*, (SELECT count(*) FROM cfg c WHERE c.source_system = p.source_system
                 AND c.source_object_name = p.pattern_name) AS n
  FROM pairs p)
SELECT source_system, parent_batch_id AS batch_id, count(DISTINCT file_id) AS eligible_files,
       sum(n) AS work_items, count(DISTINCT CASE WHEN n = 0 THEN file_id END) AS files_without_config
FROM counted GROUP BY source_system, parent_batch_id"""

FILES_WITHOUT_CONFIG_SQL = f"""
SELECT f.file_id, f.source_system, f.parent_batch_id, f.pattern_name
FROM file_log f
WHERE EXISTS (SELECT 1 FROM ingest_ledger l WHERE l.batch_id = f.parent_batch_id
              AND l.file_id = f.file_id AND {_PENDING})
  AND NOT EXISTS (SELECT 1 FROM object_config c WHERE c.active_flag = 'A'
                  AND c.source_system = f.source_system
                  AND c.source_object_name = f.pattern_name)"""

CONFIG_WITHOUT_RULE_SQL = """
SELECT DISTINCT c.configuration_id, c.source_system, c.publish_tablename
FROM object_config c
WHERE c.active_flag = 'A'
  AND NOT EXISTS (SELECT 1 FROM replicate_rules r WHERE r.data_load_flag = 'A'
                  AND r.source_system = c.source_system
                  AND r.source_table = c.publish_tablename)"""

CONFIG_DUPLICATES_SQL = """
WITH counts AS (SELECT configuration_id, count(*) AS row_count FROM object_config
                GROUP BY configuration_id HAVING count(*) > 1),
distinct_rows AS (SELECT configuration_id, count(*) AS distinct_rows
                  FROM (SELECT DISTINCT * FROM object_config) GROUP BY configuration_id)
SELECT c.configuration_id, c.row_count, d.distinct_rows, d.distinct_rows > 1 AS conflicting
FROM counts c JOIN distinct_rows d USING (configuration_id)"""

RULE_CONFLICTS_SQL = """
SELECT source_system, source_table, count(*) AS active_rules,
       list_sort(list_distinct(list(target_schema || '.' || target_table)
                 FILTER (WHERE target_schema || '.' || target_table IS NOT NULL))) AS targets,
       list_sort(list_distinct(list(partition_column)
                 FILTER (WHERE partition_column IS NOT NULL))) AS slices
FROM replicate_rules WHERE data_load_flag = 'A'
GROUP BY source_system, source_table HAVING count(*) >= 2"""

INVALID_RULES_SQL = f"""
WITH p AS (
  SELECT r.rule_id, r.source_system, r.source_table,
         list_sort(list_filter([
           CASE WHEN ({_MODE}) IS NULL THEN 'no_mode' END,
           CASE WHEN r.partition_column IS NULL THEN 'null_slice' END,
           CASE WHEN coalesce(r.source_schema || '.' || r.source_table IN {_KNOWN}, false) = false
                THEN 'missing_source' END,
           CASE WHEN coalesce(r.target_schema, '') = '' OR coalesce(r.target_table, '') = ''
                THEN 'no_target' END], lambda x: x IS NOT NULL)) AS problems
  FROM replicate_rules r WHERE r.data_load_flag = 'A')
SELECT * FROM p WHERE len(problems) > 0"""

CONTROL_SNAPSHOT_SQL = """
SELECT 'file_log' AS relation, count(*) AS row_count,
       count(*) FILTER (WHERE file_id IS NULL) AS rejected FROM file_log
UNION ALL
SELECT 'ingest_ledger', count(*), count(*) FILTER (WHERE log_id IS NULL OR batch_id IS NULL)
FROM ingest_ledger
UNION ALL
SELECT 'object_config', count(*), count(*) FILTER (WHERE configuration_id IS NULL)
FROM object_config
UNION ALL
SELECT 'replicate_rules', count(*), count(*) FILTER (WHERE rule_id IS NULL)
FROM replicate_rules"""


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------
def _work(t: TableFolder) -> DataFrame:
    s = DEFAULT_RUN
    return planning.pending_work(t.file_log(), t.ledger(), t.config(), s.source_system, s.batch)


def _plan(t: TableFolder) -> DataFrame:
    s = DEFAULT_RUN
    return planning.load_plan(_work(t), t.rules(), s.source_system, s.base_database,
                              s.environment)


def pending_work_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work items of the default run: eligible files x active configurations."""
    return _work(TableFolder(spark, tables_dir))


def pending_work_all_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work items of every source system and batch, as a planning backlog."""
    t = TableFolder(spark, tables_dir)
    return planning.pending_work_all(t.file_log(), t.ledger(), t.config())


def load_plan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each work item with its rule, source, target, slice, select list and mode."""
    return _plan(TableFolder(spark, tables_dir)).select(*planning.LOAD_PLAN_COLUMNS)


def winning_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single active rule of each (source system, published table)."""
    w = planning.winning_rules(TableFolder(spark, tables_dir).rules())
    return w.select("source_system", "source_table", "rule_id", "target_schema", "target_table",
                    "partition_column", "active_rules")


def unmapped_work_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work items of the default run whose published table has no active rule."""
    t = TableFolder(spark, tables_dir)
    return planning.unmapped_work(_work(t), t.rules(), DEFAULT_RUN.source_system)


def distinct_loads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tables the default run loads, each once, with the items sharing it."""
    t = TableFolder(spark, tables_dir)
    return planning.distinct_loads(_work(t), t.rules(), DEFAULT_RUN.source_system)


def rule_load_mode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The write mode of every replication rule."""
    return planning.rule_load_mode(TableFolder(spark, tables_dir).rules())


def target_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rule's qualified target in the prod, dev, PROD and qa environments."""
    return planning.target_names(TableFolder(spark, tables_dir).rules(),
                                 DEFAULT_RUN.base_database, ["prod", "dev", "PROD", "qa"])


def file_stems_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reported file name (stem) of every received file."""
    return planning.file_stems(TableFolder(spark, tables_dir).file_log())


def clean_locations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every published location of the ledger without surrounding whitespace."""
    return planning.clean_locations(TableFolder(spark, tables_dir).ledger())


def invalid_work_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work items of the default run that must fail before any load, with the
    first reason; the quarantine is written under the shared folder."""
    bad = planning.invalid_work_items(_plan(TableFolder(spark, tables_dir)),
                                      DEFAULT_RUN.known_sources)
    path = f"{new_run_folder(spark, 'invalid_work_items')}/quarantine"
    bad.write.parquet(path)
    return spark.read.schema(bad.schema).parquet(path)


def load_backlog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source system and batch: files awaiting a load, their work items and
    files without configuration."""
    t = TableFolder(spark, tables_dir)
    return planning.load_backlog(t.file_log(), t.ledger(), t.config())


def files_without_config_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible files that no active configuration matches."""
    t = TableFolder(spark, tables_dir)
    return planning.files_without_config(t.file_log(), t.ledger(), t.config())


def config_without_rule_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active configurations whose published table has no active rule."""
    t = TableFolder(spark, tables_dir)
    return planning.config_without_rule(t.config(), t.rules())


def config_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Configuration ids on several rows: exact copies or conflicting versions."""
    return planning.config_duplicates(TableFolder(spark, tables_dir).config())


def rule_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published tables with several active rules for one source system."""
    return planning.rule_conflicts(TableFolder(spark, tables_dir).rules())


def invalid_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active rules with problems; the rejected list is written under the
    shared folder."""
    bad = planning.invalid_rules(TableFolder(spark, tables_dir).rules(), DEFAULT_RUN.known_sources)
    path = f"{new_run_folder(spark, 'invalid_rules')}/rejected"
    bad.write.parquet(path)
    return spark.read.schema(bad.schema).parquet(path)


def select_list_scope_checks(spark: SparkSession, rules: DataFrame,
                             catalog: SourceCatalog) -> DataFrame:
    """For each active rule over a known source: does its select list keep the
    slice and batch columns?  Select lists are only analysed, never run."""
    active = (planning.active_rules(rules)
              .select("rule_id", "source_schema", "source_table", "source_columns",
                      "truncate_load_flag", "del_flg",
                      planning.load_mode("truncate_load_flag", "del_flg").alias("mode"))
              .collect())
    rows = []
    for r in active:
        name = f"{r.source_schema}.{r.source_table}"
        if not catalog.has(name):
            continue
        try:
            check = scope_check(project_columns(spark, catalog.get(name), r.source_columns),
                                r.mode)
            rows.append((r.rule_id, check.has_slice, check.has_batch, check.ok))
        except AnalysisException:
            rows.append((r.rule_id, False, False, False))
    return spark.createDataFrame(
        rows, "rule_id bigint, has_slice boolean, has_batch boolean, ok boolean")


def select_list_scope_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each active rule's select list keeps the slice and batch columns."""
    t = TableFolder(spark, tables_dir)
    catalog = SourceCatalog.lake_from_folder(spark, t, DEFAULT_RUN.lake_schema,
                                             DEFAULT_RUN.lake_tables)
    return select_list_scope_checks(spark, t.rules(), catalog)


def control_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the four control relations read with declared schemas,
    and rows rejected by key checks (quarantined under the shared folder)."""
    t = TableFolder(spark, tables_dir)
    root = new_run_folder(spark, "control_snapshot")
    parts = []
    for name, key in CONTROL_KEYS.items():
        df = t.read(name)
        bad = F.col(key).isNull()
        if name == "ingest_ledger":
            bad = bad | F.col("batch_id").isNull()
        df.where(bad).write.parquet(f"{root}/rejected/{name}")
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"),
                            F.coalesce(F.sum(bad.cast("long")), F.lit(0)).cast("long").alias("rejected"))
                     .select(F.lit(name).alias("relation"), "row_count", "rejected"))
    allrows = parts[0]
    for p in parts[1:]:
        allrows = allrows.unionByName(p)
    return allrows
