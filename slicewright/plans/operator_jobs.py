"""Single operators of the publishing flow, each run on its own over a folder.

Every ``*_job(spark, tables_dir)`` applies one building block (a scan, filter,
join, aggregation, window or column function) to the folder's tables for the
default run, so each step can be inspected and checked in isolation.  The
``*_SQL`` constants state each result in plain SQL over the tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewright.functions import ledger_message, mixed_status
from slicewright.functions.flags import PURGE
from slicewright.operators import audit, planning, publish
from slicewright.plans.control_jobs import _CONFIG_COLS, _PENDING, _RULE_ORDER, _WORK_CTE
from slicewright.plans.spec import DEFAULT_RUN, DEFAULT_SLICE
from slicewright.sources.folder import SourceCatalog, TableFolder

# Columns of an active rule as the publishing flow reads them, in order.
RULE_COLUMNS = ["source_schema", "source_table", "target_schema", "target_table",
                "spectrum_flag", "lake_location", "data_load_flag", "source_system",
                "sub_domain", "partition_column", "truncate_load_flag", "conditions",
                "frequency", "overwrite_flag", "deepcopy_flag", "source_columns", "del_flg"]

# --------------------------------------------------------------------------
# Results stated in SQL (system 'crm', batch '2026012801', slice 'east')
# --------------------------------------------------------------------------
SCAN_PUBLISHED_SQL = "SELECT * FROM pub_claim_lines"

FILTER_SLICE_SQL = "SELECT * FROM pub_claim_lines WHERE data_src_nm = 'east'"

FILTER_BATCH_SQL = """
SELECT * FROM pub_claim_lines WHERE data_src_nm = 'east' AND batch_id = '2026012801'"""

DELETE_WHERE_SQL = """
SELECT * FROM wh_claim_lines
WHERE NOT coalesce(data_src_nm = 'east' AND (del_flg = '1' OR batch_id = '2026012801'), false)"""

ACTIVE_CONFIG_SQL = """
SELECT source_object_name, configuration_id, file_name AS pt_file_name, domain, sub_domain,
       curated_tablename, publish_tablename, source_system, primary_key,
       full_or_incremental_load, publish_path, curated_path
FROM object_config WHERE source_system = 'crm' AND active_flag = 'A'"""

DISTINCT_CONFIG_SQL = f"""
SELECT DISTINCT {_CONFIG_COLS} FROM object_config
WHERE source_system = 'crm' AND active_flag = 'A'"""

RANK_CONFIG_SQL = f"""
WITH cfg AS (SELECT DISTINCT {_CONFIG_COLS} FROM object_config
             WHERE source_system = 'crm' AND active_flag = 'A')
SELECT *, CAST(row_number() OVER (
    PARTITION BY source_object_name, file_name
    ORDER BY configuration_id, domain NULLS FIRST, sub_domain NULLS FIRST,
             curated_tablename NULLS FIRST, publish_tablename NULLS FIRST,
             primary_key NULLS FIRST, full_or_incremental_load NULLS FIRST,
             publish_path NULLS FIRST, curated_path NULLS FIRST) AS INTEGER) AS row_num
FROM cfg"""

ELIGIBLE_FILES_SQL = f"""
SELECT f.*, l.log_id, l.data_source, l.published_location
FROM file_log f
JOIN ingest_ledger l ON l.batch_id = f.parent_batch_id AND l.file_id = f.file_id
WHERE f.source_system = 'crm' AND f.parent_batch_id = '2026012801' AND {_PENDING}"""

ACTIVE_RULES_SQL = f"""
SELECT {", ".join(RULE_COLUMNS)} FROM replicate_rules
WHERE source_system = 'crm' AND data_load_flag = 'A'"""

JOIN_FILE_LEDGER_SQL = """
SELECT f.file_id, f.file_name, f.parent_batch_id, f.source_system, f.pattern_name, l.log_id,
       l.data_source, l.curated_status, l.published_status, l.published_location, l.load_status
FROM file_log f
JOIN ingest_ledger l ON l.batch_id = f.parent_batch_id AND l.file_id = f.file_id"""

JOIN_FILE_CONFIG_SQL = f"""
WITH cfg AS (SELECT DISTINCT {_CONFIG_COLS} FROM object_config
             WHERE source_system = 'crm' AND active_flag = 'A')
SELECT f.file_id, l.log_id, f.source_system, f.pattern_name, c.configuration_id,
       c.publish_tablename
FROM file_log f
JOIN ingest_ledger l ON l.batch_id = f.parent_batch_id AND l.file_id = f.file_id
JOIN cfg c ON c.source_system = f.source_system AND c.source_object_name = f.pattern_name
WHERE f.source_system = 'crm' AND f.parent_batch_id = '2026012801' AND {_PENDING}"""

JOIN_RULE_SQL = f"""
WITH {_WORK_CTE},
win AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source_table ORDER BY {_RULE_ORDER}) AS rn
    FROM replicate_rules WHERE source_system = 'crm' AND data_load_flag = 'A') WHERE rn = 1)
SELECT w.file_id, w.configuration_id, w.publish_tablename, r.rule_id, r.source_schema,
       r.target_schema, r.target_table, r.partition_column
FROM work w LEFT JOIN win r ON r.source_table = w.publish_tablename"""

PENDING_COUNT_SQL = f"WITH {_WORK_CTE}\nSELECT count(*) AS work_items FROM work"

TRIM_FIELDS_SQL = f"""
WITH cfg AS (SELECT DISTINCT {_CONFIG_COLS} FROM object_config
             WHERE source_system = 'crm' AND active_flag = 'A')
SELECT f.file_id, c.configuration_id, trim(f.file_name) AS file_name,
       trim(c.domain) AS domain, trim(c.sub_domain) AS sub_domain,
       trim(c.curated_tablename) AS src_curated_tablename,
       trim(l.curated_status) AS curated_status, trim(l.load_status) AS load_status
FROM file_log f
JOIN ingest_ledger l ON l.batch_id = f.parent_batch_id AND l.file_id = f.file_id
JOIN cfg c ON c.source_system = f.source_system AND c.source_object_name = f.pattern_name
WHERE f.source_system = 'crm' AND f.parent_batch_id = '2026012801' AND {_PENDING}"""

MIXED_STATUS_SQL = """
SELECT file_id,
       coalesce(list_sort(list_distinct(list(status) FILTER (WHERE status IS NOT NULL))),
                CAST([] AS VARCHAR[])) AS statuses,
       CASE WHEN count(DISTINCT status) > 1 THEN 'FAILED' ELSE max(status) END AS status
FROM outcome_log GROUP BY file_id"""

LEDGER_MESSAGE_SQL = """
WITH o AS (SELECT *, coalesce(upper(trim(status)) = 'SUCCESS', false) AS ok FROM outcome_log
           WHERE batch_id = '2026012801'),
f AS (SELECT file_id, bool_or(NOT ok) AS any_failed FROM o GROUP BY file_id),
v AS (SELECT * FROM (
        SELECT o.file_id, f.any_failed, o.message,
               row_number() OVER (PARTITION BY o.file_id ORDER BY o.conf_id NULLS LAST,
                 o.reported_at DESC NULLS LAST, o.publish_count DESC NULLS LAST,
                 o.target_table NULLS LAST, o.message NULLS LAST) AS rn
        FROM o JOIN f USING (file_id) WHERE o.ok = NOT f.any_failed) WHERE rn = 1)
SELECT file_id, CASE WHEN any_failed THEN 'FAILED' ELSE 'SUCCESS' END AS status,
       CASE WHEN any_failed THEN 'File processing failed' ELSE message END AS message
FROM v"""

OUTCOME_VIEW_SQL = """
WITH g AS (SELECT file_id, status, min(conf_id) AS conf_id FROM outcome_log
           GROUP BY file_id, status)
SELECT o.publish_count, g.file_id, g.conf_id, g.status AS status_new, o.path, o.file_name,
       o.message, o.target_table
FROM g JOIN outcome_log o ON o.conf_id = g.conf_id AND o.file_id = g.file_id"""


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------
def _lake(spark: SparkSession, t: TableFolder) -> SourceCatalog:
    return SourceCatalog.lake_from_folder(spark, t, DEFAULT_RUN.lake_schema,
                                          DEFAULT_RUN.lake_tables)


def scan_published_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published table that a rule of ``pub_claim_lines`` names, read
    through the source catalog.

    Rules may name a schema that lacks the table, so the first active rule whose
    table exists counts; those of the default source system come first."""
    t = TableFolder(spark, tables_dir)
    catalog, name = _lake(spark, t), F.concat_ws(".", "source_schema", "source_table")
    rule = (planning.active_rules(t.rules())
            .where((F.col("source_table") == F.lit("pub_claim_lines")) & name.isin(catalog.names()))
            .orderBy(F.col("source_system") != F.lit(DEFAULT_RUN.source_system), *planning.RULE_ORDER)
            .select(name.alias("name")).first())
    if rule is None:
        raise LookupError("no active rule names a published table pub_claim_lines")
    return catalog.get(rule.name)


def filter_slice_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slice ``east`` of the published claim lines (filter pushed to the scan)."""
    return publish.filter_slice(TableFolder(spark, tables_dir).read("pub_claim_lines"),
                                DEFAULT_SLICE)


def filter_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current batch of slice ``east``, filtered after the select list."""
    t = TableFolder(spark, tables_dir)
    projected = publish.project_columns(spark, t.read("pub_claim_lines"), "*", DEFAULT_SLICE)
    return publish.filter_batch(projected, DEFAULT_RUN.batch)


def delete_where_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The claim-line target without the rows a purge of slice ``east`` deletes;
    rows whose predicate is NULL stay."""
    target = TableFolder(spark, tables_dir).read("wh_claim_lines")
    return publish.delete_where(
        target, publish.delete_predicate(PURGE, DEFAULT_SLICE, DEFAULT_RUN.batch))


def active_config_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active configurations of the source system, before de-duplication."""
    c = (TableFolder(spark, tables_dir).config()
         .where((F.col("source_system") == F.lit(DEFAULT_RUN.source_system))
                & (F.col("active_flag") == F.lit("A"))))
    return c.select(*[F.col(x).alias("pt_file_name") if x == "file_name" else F.col(x)
                      for x in planning.CONFIG_COLUMNS])


def distinct_config_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active configurations of the source system."""
    return planning.active_configs(TableFolder(spark, tables_dir).config(),
                                   DEFAULT_RUN.source_system)


def rank_config_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active configurations numbered within (object, file pattern)."""
    ranked = planning.ranked_configs(planning.active_configs(
        TableFolder(spark, tables_dir).config(), DEFAULT_RUN.source_system))
    return ranked.withColumn("row_num", F.col("row_num").cast("int"))


def eligible_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files of the run with a published, curated, not yet loaded ledger row."""
    t = TableFolder(spark, tables_dir)
    return planning.eligible_pairs(t.file_log(), t.ledger(), DEFAULT_RUN.source_system,
                                   DEFAULT_RUN.batch)


def active_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active replication rules of the source system."""
    return planning.active_rules(TableFolder(spark, tables_dir).rules(),
                                 DEFAULT_RUN.source_system).select(*RULE_COLUMNS)


def join_file_ledger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file joined to its ledger rows on (batch, file id)."""
    t = TableFolder(spark, tables_dir)
    f = t.file_log().select("file_id", "file_name", "parent_batch_id", "source_system",
                            "pattern_name")
    led = t.ledger().select(F.col("batch_id").alias("_l_batch"),
                            F.col("file_id").alias("_l_file"), "log_id", "data_source",
                            "curated_status", "published_status", "published_location",
                            "load_status")
    joined = f.join(led, (f["parent_batch_id"] == led["_l_batch"])
                    & (f["file_id"] == led["_l_file"]), "inner")
    return joined.drop("_l_batch", "_l_file")


def join_file_config_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible (file, ledger row) pairs joined to every active configuration
    of the file's object."""
    t = TableFolder(spark, tables_dir)
    pairs = planning.eligible_pairs(t.file_log(), t.ledger(), DEFAULT_RUN.source_system,
                                    DEFAULT_RUN.batch)
    cfg = planning.active_configs(t.config(), DEFAULT_RUN.source_system).select(
        F.col("source_system").alias("_c_system"), F.col("source_object_name").alias("_c_object"),
        "configuration_id", "publish_tablename")
    joined = pairs.join(cfg, (pairs["source_system"] == cfg["_c_system"])
                        & (pairs["pattern_name"] == cfg["_c_object"]), "inner")
    return joined.select("file_id", "log_id", "source_system", "pattern_name",
                         "configuration_id", "publish_tablename")


def join_rule_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each work item with its winning rule (NULL when its table has none)."""
    t = TableFolder(spark, tables_dir)
    s = DEFAULT_RUN
    work = planning.pending_work(t.file_log(), t.ledger(), t.config(), s.source_system, s.batch)
    return planning.attach_rules(work, t.rules(), s.source_system).select(
        "file_id", "configuration_id", "publish_tablename", "rule_id", "source_schema",
        "target_schema", "target_table", "partition_column")


def pending_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of work items of the run (a run with none writes nothing)."""
    t = TableFolder(spark, tables_dir)
    s = DEFAULT_RUN
    work = planning.pending_work(t.file_log(), t.ledger(), t.config(), s.source_system, s.batch)
    return work.agg(F.count(F.lit(1)).alias("work_items"))


def trim_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Space-trimmed names and statuses of the run's (file, configuration)
    pairs; tabs and other whitespace stay."""
    t = TableFolder(spark, tables_dir)
    led = t.ledger().where(planning.pending_ledger_condition()) \
        .where(F.col("batch_id") == F.lit(DEFAULT_RUN.batch)) \
        .select(F.col("batch_id").alias("_l_batch"), F.col("file_id").alias("_l_file"),
                "curated_status", "load_status")
    f = t.file_log().where((F.col("source_system") == F.lit(DEFAULT_RUN.source_system))
                           & (F.col("parent_batch_id") == F.lit(DEFAULT_RUN.batch)))
    pairs = f.join(led, (f["parent_batch_id"] == led["_l_batch"]) & (f["file_id"] == led["_l_file"]))
    cfg = planning.active_configs(t.config(), DEFAULT_RUN.source_system).select(
        F.col("source_system").alias("_c_system"), F.col("source_object_name").alias("_c_object"),
        "configuration_id", F.col("domain").alias("_domain"),
        F.col("sub_domain").alias("_sub_domain"), "curated_tablename")
    joined = pairs.join(cfg, (pairs["source_system"] == cfg["_c_system"])
                        & (pairs["pattern_name"] == cfg["_c_object"]))
    return joined.select("file_id", "configuration_id", F.trim("file_name").alias("file_name"),
                         F.trim("_domain").alias("domain"), F.trim("_sub_domain").alias("sub_domain"),
                         F.trim("curated_tablename").alias("src_curated_tablename"),
                         F.trim("curated_status").alias("curated_status"),
                         F.trim("load_status").alias("load_status"))


def mixed_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, the set of raw statuses and FAILED when it has more than one
    member (the per-file status the set-size rule gives)."""
    o = TableFolder(spark, tables_dir).outcome_log()
    agg = o.groupBy("file_id").agg(F.array_sort(F.collect_set("status")).alias("statuses"),
                                   F.max("status").alias("_status"))
    return agg.select("file_id", "statuses", mixed_status("statuses", "_status").alias("status"))


def ledger_message_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message the ledger records for each verdict of the default batch."""
    t = TableFolder(spark, tables_dir)
    v = audit.batch_verdicts(t.outcome_log(), DEFAULT_RUN.batch)
    return v.select("file_id", "status", ledger_message("status", "message").alias("message"))


def outcome_view_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rolled-up outcomes exposed to SQL under a view name and read back
    through ``spark.sql``."""
    detail = audit.outcome_detail(TableFolder(spark, tables_dir).outcome_log())
    view = f"outcome_rollup_{uuid.uuid4().hex[:12]}"
    detail.createOrReplaceTempView(view)
    try:
        return spark.sql(f"SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
