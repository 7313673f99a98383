"""Publishing and payload reports over a folder of tables.

The publishing jobs copy the folder's warehouse table into a fresh partitioned
target table under the shared folder, publish one slice of the folder's
published table to it, and return the target as it stands after the write.
``*_SQL`` states each result in plain SQL over the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewright.functions.flags import BATCH, FULL, PURGE
from slicewright.operators import publish, reports
from slicewright.plans.spec import DEFAULT_BATCH_RANGE, DEFAULT_RUN, DEFAULT_SLICE
from slicewright.session import new_run_folder
from slicewright.sources.catalog import CatalogTable
from slicewright.sources.filetable import FileTable
from slicewright.sources.folder import TableFolder

# Select list used by the projection job: an alias and an expression whose
# comma is not a separator.
PROJECTION = ("claim_line_id, member_id AS member, concat(claim_id, ',', provider_code) "
              "AS claim_provider, data_src_nm, batch_id, del_flg")

# --------------------------------------------------------------------------
# Results stated in SQL (slice 'east', batch '2026012801', range '2026012001'..)
# --------------------------------------------------------------------------
PUBLISH_FULL_CLAIMS_SQL = """
SELECT * FROM wh_claim_lines WHERE data_src_nm IS DISTINCT FROM 'east'
UNION ALL SELECT * FROM pub_claim_lines WHERE data_src_nm = 'east'"""

PUBLISH_BATCH_CLAIMS_SQL = """
SELECT * FROM wh_claim_lines
WHERE NOT coalesce(data_src_nm = 'east' AND batch_id = '2026012801', false)
UNION ALL SELECT * FROM pub_claim_lines WHERE data_src_nm = 'east' AND batch_id = '2026012801'"""

PUBLISH_PURGE_CLAIMS_SQL = """
SELECT * FROM wh_claim_lines
WHERE NOT coalesce(data_src_nm = 'east' AND (del_flg = '1' OR batch_id = '2026012801'), false)
UNION ALL SELECT * FROM pub_claim_lines WHERE data_src_nm = 'east' AND batch_id = '2026012801'"""

PUBLISH_BATCH_MEMBERS_SQL = """
SELECT * FROM wh_member_profiles
WHERE NOT coalesce(data_src_nm = 'east' AND batch_id = '2026012801', false)
UNION ALL
SELECT * FROM pub_member_profiles WHERE data_src_nm = 'east' AND batch_id = '2026012801'"""

PUBLISH_PURGE_MEMBERS_SQL = """
SELECT * FROM wh_member_profiles
WHERE NOT coalesce(data_src_nm = 'east' AND (del_flg = '1' OR batch_id = '2026012801'), false)
UNION ALL
SELECT * FROM pub_member_profiles WHERE data_src_nm = 'east' AND batch_id = '2026012801'"""

PUBLISH_FULL_MEMBERS_SQL = """
SELECT * FROM wh_member_profiles WHERE data_src_nm IS DISTINCT FROM 'east'
UNION ALL SELECT * FROM pub_member_profiles WHERE data_src_nm = 'east'"""

PUBLISH_SCHEMA_CHANGE_SQL = """
SELECT * REPLACE (
  CASE WHEN procedure_detail IS NOT NULL
       THEN {'code': procedure_detail.code, 'modifier': procedure_detail.modifier, 'units': CAST(NULL AS INTEGER)} END AS procedure_detail,
  CAST(NULL AS VARCHAR) AS line_note)
FROM wh_claim_lines WHERE NOT coalesce(data_src_nm IN ('east', 'west'), false)
UNION ALL SELECT * FROM pub_claim_lines WHERE data_src_nm = 'east'
UNION ALL SELECT * REPLACE (CAST(NULL AS VARCHAR[]) AS diagnosis_codes) FROM pub_claim_lines WHERE data_src_nm = 'west'"""

SINK_APPEND_SQL = """
SELECT * FROM wh_claim_lines
UNION ALL SELECT * FROM pub_claim_lines WHERE batch_id = '2026012801'"""

PROJECT_COLUMNS_SQL = """
SELECT claim_line_id, member_id AS member, claim_id || ',' || provider_code AS claim_provider,
       data_src_nm, batch_id, del_flg
FROM pub_claim_lines WHERE data_src_nm = 'east'"""

PAYLOAD_ROUNDTRIP_SQL = "SELECT * FROM wh_claim_lines"

PUBLISH_IMPACT_SQL = """
WITH t AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE data_src_nm = 'east') AS d_full,
         count(*) FILTER (WHERE data_src_nm = 'east' AND batch_id = '2026012801') AS d_batch,
         count(*) FILTER (WHERE data_src_nm = 'east'
                          AND (del_flg = '1' OR batch_id = '2026012801')) AS d_purge
  FROM wh_claim_lines),
s AS (
  SELECT count(*) FILTER (WHERE data_src_nm = 'east') AS s_slice,
         count(*) FILTER (WHERE data_src_nm = 'east' AND batch_id = '2026012801') AS s_batch
  FROM pub_claim_lines)
SELECT 'FULL' AS mode, s_slice AS publish_count, d_full AS deleted, s_slice AS inserted,
       n - d_full + s_slice AS rows_after FROM t, s
UNION ALL
SELECT 'BATCH', s_slice, d_batch, s_batch, n - d_batch + s_batch FROM t, s
UNION ALL
SELECT 'PURGE', s_slice, d_purge, s_batch, n - d_purge + s_batch FROM t, s"""

BACKFILL_BATCH_RANGE_SQL = """
SELECT * FROM wh_claim_lines
WHERE NOT coalesce(data_src_nm = 'east' AND batch_id BETWEEN '2026012001' AND '2026012801', false)
UNION ALL
SELECT * FROM pub_claim_lines
WHERE data_src_nm = 'east' AND batch_id BETWEEN '2026012001' AND '2026012801'"""

# Replaying purges b1 < ... < bn of a slice leaves: the old rows no purge
# removes, the non-tombstone published rows of b1..b(n-1), and every
# published row of bn.
REPLAY_BATCHES_SQL = """
WITH b AS (SELECT DISTINCT batch_id FROM pub_claim_lines
           WHERE batch_id BETWEEN '2026012001' AND '2026012801'),
last AS (SELECT max(batch_id) AS bn FROM b)
SELECT w.* FROM wh_claim_lines w
WHERE NOT coalesce(w.data_src_nm = 'east'
                   AND (w.del_flg = '1' OR w.batch_id IN (SELECT batch_id FROM b)), false)
UNION ALL
SELECT p.* FROM pub_claim_lines p, last
WHERE p.data_src_nm = 'east' AND p.batch_id IN (SELECT batch_id FROM b)
  AND (p.batch_id = last.bn OR p.del_flg IS DISTINCT FROM '1')"""

SLICE_COUNT_SQL = """
SELECT data_src_nm, count(*) AS publish_count,
       count(*) FILTER (WHERE batch_id = '2026012801') AS batch_rows,
       count(*) FILTER (WHERE del_flg = '1') AS tombstones
FROM pub_claim_lines GROUP BY data_src_nm"""

PENDING_TOMBSTONES_SQL = """
SELECT data_src_nm, batch_id, count(*) AS tombstones, count(DISTINCT claim_line_id) AS keys
FROM wh_claim_lines WHERE del_flg = '1' GROUP BY data_src_nm, batch_id"""

RECONCILE_SLICE_COUNTS_SQL = """
WITH s AS (SELECT data_src_nm, batch_id, count(*) AS n FROM pub_claim_lines GROUP BY ALL),
t AS (SELECT data_src_nm, batch_id, count(*) AS n FROM wh_claim_lines GROUP BY ALL)
SELECT coalesce(s.data_src_nm, t.data_src_nm) AS data_src_nm,
       coalesce(s.batch_id, t.batch_id) AS batch_id,
       coalesce(s.n, 0) AS source_rows, coalesce(t.n, 0) AS target_rows,
       coalesce(t.n, 0) - coalesce(s.n, 0) AS difference,
       coalesce(t.n, 0) = coalesce(s.n, 0) AS matched
FROM s FULL OUTER JOIN t ON s.data_src_nm IS NOT DISTINCT FROM t.data_src_nm
                        AND s.batch_id IS NOT DISTINCT FROM t.batch_id"""

LATE_PUBLISHED_ROWS_SQL = """
WITH d AS (
  SELECT *, date_diff('day', CASE WHEN regexp_full_match(substr(batch_id, 1, 8), '[0-9]{8}')
                 THEN CAST(try_strptime(substr(batch_id, 1, 8), '%Y%m%d') AS DATE) END,
                 CAST(published_at AS DATE)) AS days
  FROM pub_claim_lines)
SELECT data_src_nm, batch_id, count(*) AS late_rows, CAST(max(days) AS INTEGER) AS max_days_late
FROM d WHERE days > 0 GROUP BY data_src_nm, batch_id"""

TARGET_KEY_VERSIONS_SQL = """
WITH k AS (SELECT claim_line_id, count(*) AS row_count, count(DISTINCT batch_id) AS batches,
                  count(*) FILTER (WHERE del_flg = '1') AS tombstones
           FROM wh_claim_lines GROUP BY claim_line_id HAVING count(*) > 1),
d AS (SELECT claim_line_id, count(*) AS n FROM (SELECT DISTINCT * FROM wh_claim_lines)
      GROUP BY claim_line_id)
SELECT k.claim_line_id, k.row_count, k.batches, k.tombstones, k.row_count - d.n AS exact_repeats
FROM k JOIN d USING (claim_line_id)"""

SLICE_VALUE_VARIANTS_SQL = """
WITH v AS (
  SELECT 'pub_claim_lines' AS table_name, data_src_nm, count(*) AS row_count
  FROM pub_claim_lines WHERE data_src_nm IS NOT NULL GROUP BY data_src_nm
  UNION ALL
  SELECT 'pub_member_profiles', data_src_nm, count(*) FROM pub_member_profiles
  WHERE data_src_nm IS NOT NULL GROUP BY data_src_nm
  UNION ALL
  SELECT 'wh_claim_lines', data_src_nm, count(*) FROM wh_claim_lines
  WHERE data_src_nm IS NOT NULL GROUP BY data_src_nm
  UNION ALL
  SELECT 'wh_member_profiles', data_src_nm, count(*) FROM wh_member_profiles
  WHERE data_src_nm IS NOT NULL GROUP BY data_src_nm),
c AS (SELECT *, lower(trim(data_src_nm, ' ' || chr(9) || chr(10) || chr(13) || chr(11)
                                          || chr(12))) AS canonical FROM v)
SELECT table_name, data_src_nm, canonical, row_count FROM c
WHERE (table_name, canonical) IN (SELECT table_name, canonical FROM c
                                  GROUP BY table_name, canonical HAVING count(*) >= 2)"""

APPROX_HEAVY_MEMBERS_SQL = """
SELECT member_id, count(*) AS lines FROM pub_claim_lines GROUP BY member_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM pub_claim_lines)"""


# --------------------------------------------------------------------------
# Publishing jobs
# --------------------------------------------------------------------------
def _seeded_target(spark: SparkSession, t: TableFolder, name: str, label: str) -> FileTable:
    table = FileTable(spark, f"{new_run_folder(spark, label)}/target")
    table.create(t.read(name))
    return table


def catalog_target(spark: SparkSession, t: TableFolder, name: str, label: str) -> CatalogTable:
    """The folder's table as a new table of the session catalog, in a schema of its own."""
    folder = new_run_folder(spark, label)
    schema = f"{label}_{folder.rsplit('-', 1)[1]}"
    spark.sql(f"CREATE DATABASE `{schema}` LOCATION '{folder}/{schema}'")
    table = CatalogTable(spark, f"{schema}.{name}", location=f"{folder}/target")
    table.create(t.read(name))
    return table


def _publish_job(spark: SparkSession, tables_dir: str, source: str, target: str, mode: str,
                 label: str) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    table = _seeded_target(spark, t, target, label)
    publish.publish_slice(spark, t.read(source), table, "*", mode, DEFAULT_SLICE,
                          DEFAULT_RUN.batch)
    return table.read()


def publish_full_claims_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full refresh of slice ``east`` of the claim-line target."""
    return _publish_job(spark, tables_dir, "pub_claim_lines", "wh_claim_lines", FULL,
                        "publish_full_claims")


def publish_batch_claims_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the current batch's rows of slice ``east`` of the claim lines."""
    return _publish_job(spark, tables_dir, "pub_claim_lines", "wh_claim_lines", BATCH,
                        "publish_batch_claims")


def publish_purge_claims_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the current batch of slice ``east`` and purge its tombstones."""
    return _publish_job(spark, tables_dir, "pub_claim_lines", "wh_claim_lines", PURGE,
                        "publish_purge_claims")


def publish_full_members_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full refresh of slice ``east`` of the member-profile target."""
    return _publish_job(spark, tables_dir, "pub_member_profiles", "wh_member_profiles", FULL,
                        "publish_full_members")


def publish_batch_members_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the current batch's rows of slice ``east`` of the member profiles."""
    return _publish_job(spark, tables_dir, "pub_member_profiles", "wh_member_profiles", BATCH,
                        "publish_batch_members")


def publish_purge_members_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the current batch of slice ``east`` of the member profiles and
    purge the slice's soft-deleted members."""
    return _publish_job(spark, tables_dir, "pub_member_profiles", "wh_member_profiles", PURGE,
                        "publish_purge_members")


def publish_schema_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two full loads into a claim-line target that is older than some source columns.

    The target starts without notes and units; the second load's select list leaves out
    the diagnosis codes.
    """
    t = TableFolder(spark, tables_dir)
    lines, published = t.read("wh_claim_lines"), t.read("pub_claim_lines")
    table = FileTable(spark, f"{new_run_folder(spark, 'publish_schema_change')}/target")
    table.create(lines.drop("line_note").withColumn("procedure_detail", F.col("procedure_detail").dropFields("units")))
    without_codes = ", ".join(name for name in published.columns if name != "diagnosis_codes")
    for slice_value, select_list in ((DEFAULT_SLICE, "*"), ("west", without_codes)):
        publish.publish_slice(spark, published, table, select_list, FULL, slice_value, None, widen=True)
    return table.read().select(lines.columns)


def sink_append_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the current batch's published claim lines to the warehouse table.

    The append is named for its batch, so repeating it after a stop adds nothing.
    """
    t = TableFolder(spark, tables_dir)
    table = catalog_target(spark, t, "wh_claim_lines", "sink_append")
    table.append(publish.filter_batch(t.read("pub_claim_lines"), DEFAULT_RUN.batch), f"batch-{DEFAULT_RUN.batch}")
    return table.read()


def project_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A select list with an alias and an expression, over slice ``east``."""
    t = TableFolder(spark, tables_dir)
    return publish.project_columns(spark, t.read("pub_claim_lines"), PROJECTION, DEFAULT_SLICE)


def payload_roundtrip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The claim-line warehouse table written partitioned by slice and batch,
    then read back with its declared schema."""
    t = TableFolder(spark, tables_dir)
    return _seeded_target(spark, t, "wh_claim_lines", "payload_roundtrip").read()


def publish_impact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry run of publishing slice ``east`` and the current batch in each mode."""
    t = TableFolder(spark, tables_dir)
    return publish.publish_impact(t.read("pub_claim_lines"), t.read("wh_claim_lines"),
                                  DEFAULT_SLICE, DEFAULT_RUN.batch)


def backfill_batch_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload a range of batches of slice ``east`` in incremental mode."""
    t = TableFolder(spark, tables_dir)
    table = _seeded_target(spark, t, "wh_claim_lines", "backfill_batch_range")
    rows = publish.filter_slice(t.read("pub_claim_lines"), DEFAULT_SLICE)
    publish.backfill_batches(table, rows, DEFAULT_SLICE, *DEFAULT_BATCH_RANGE)
    return table.read()


def replay_batches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the published batches of a range in purge mode, in order."""
    t = TableFolder(spark, tables_dir)
    root = new_run_folder(spark, "replay_batches")
    table = FileTable(spark, f"{root}/target")
    table.create(t.read("wh_claim_lines"))
    source = t.read("pub_claim_lines").where(F.col("batch_id").between(*DEFAULT_BATCH_RANGE))
    batches = sorted(r[0] for r in source.select("batch_id").distinct().collect())
    # one copy by batch, so that replaying a batch reads that batch only
    by_batch = FileTable(spark, f"{root}/published")
    by_batch.create(publish.filter_slice(source, DEFAULT_SLICE))
    publish.replay_purge_batches(table, by_batch.read(), DEFAULT_SLICE, batches, f"{root}/progress")
    return table.read()


# --------------------------------------------------------------------------
# Payload reports
# --------------------------------------------------------------------------
def slice_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per slice of the published claim lines: rows, current-batch rows, tombstones."""
    t = TableFolder(spark, tables_dir)
    return reports.slice_count(t.read("pub_claim_lines"), DEFAULT_RUN.batch)


def pending_tombstones_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tombstones in the claim-line target per slice and batch."""
    return reports.pending_tombstones(TableFolder(spark, tables_dir).read("wh_claim_lines"))


def reconcile_slice_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published against warehouse claim-line rows per slice and batch."""
    t = TableFolder(spark, tables_dir)
    return reports.reconcile_slice_counts(t.read("pub_claim_lines"), t.read("wh_claim_lines"))


def late_published_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published claim lines that arrived after the day of their batch."""
    return reports.late_published_rows(TableFolder(spark, tables_dir).read("pub_claim_lines"))


def target_key_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim lines the warehouse holds in several versions."""
    return reports.target_key_versions(TableFolder(spark, tables_dir).read("wh_claim_lines"))


def current_claim_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current view of the claim-line target."""
    return reports.current_view(TableFolder(spark, tables_dir).read("wh_claim_lines"),
                                "claim_line_id")


def current_member_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current view of the member-profile target."""
    return reports.current_view(TableFolder(spark, tables_dir).read("wh_member_profiles"),
                                "member_id")


def slice_value_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slice values differing from another only by case or whitespace."""
    t = TableFolder(spark, tables_dir)
    names = ["pub_claim_lines", "pub_member_profiles", "wh_claim_lines", "wh_member_profiles"]
    return reports.slice_value_variants({n: t.read(n) for n in names})


def approx_distinct_members_by_slice_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct members per slice of the published claim lines."""
    return reports.approx_distinct_members_by_slice(
        TableFolder(spark, tables_dir).read("pub_claim_lines"))


def approx_heavy_members_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members holding at least 1% of the published claim lines."""
    rows = TableFolder(spark, tables_dir).read("pub_claim_lines")
    return reports.heavy_members(rows, 0.01, rows.count())
