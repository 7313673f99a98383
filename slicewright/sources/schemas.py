"""Declared schemas of the control and payload tables.

Control data is read with these schemas, never inferred: ids are 64-bit, flags
and batch ids are text (batch ``'2026012801'`` must never turn into a number),
and times are timestamps without time zone, as stored.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


FILE_LOG = _struct(
    ("file_id", L), ("file_name", S), ("parent_batch_id", S), ("source_system", S),
    ("pattern_name", S), ("received_at", T.TimestampNTZType()), ("file_size_bytes", L))

INGEST_LEDGER = _struct(
    ("log_id", L), ("batch_id", S), ("file_id", L), ("data_source", S),
    ("curated_status", S), ("published_status", S), ("published_location", S),
    ("load_status", S), ("load_location", S), ("load_date", T.DateType()),
    ("load_record_count", L), ("load_message", S), ("updated_at", T.TimestampNTZType()))

OBJECT_CONFIG = _struct(
    ("configuration_id", L), ("source_system", S), ("active_flag", S),
    ("source_object_name", S), ("file_name", S), ("domain", S), ("sub_domain", S),
    ("curated_tablename", S), ("publish_tablename", S), ("primary_key", S),
    ("full_or_incremental_load", S), ("publish_path", S), ("curated_path", S))

REPLICATE_RULES = _struct(
    ("rule_id", L), ("source_schema", S), ("source_table", S), ("target_schema", S),
    ("target_table", S), ("spectrum_flag", S), ("lake_location", S), ("data_load_flag", S),
    ("source_system", S), ("sub_domain", S), ("partition_column", S),
    ("truncate_load_flag", S), ("conditions", S), ("frequency", S), ("overwrite_flag", S),
    ("deepcopy_flag", S), ("source_columns", S), ("del_flg", S))

OUTCOME_LOG = _struct(
    ("conf_id", L), ("publish_count", L), ("file_id", L), ("status", S), ("file_name", S),
    ("path", S), ("message", S), ("target_table", S), ("rows_written", L), ("batch_id", S),
    ("reported_at", T.TimestampNTZType()))

CLAIM_LINES = _struct(
    ("claim_line_id", L), ("claim_id", S), ("member_id", L), ("provider_code", S),
    ("service_date", T.DateType()), ("billed_amount", T.DecimalType(12, 2)),
    ("paid_amount", T.DecimalType(12, 2)), ("diagnosis_codes", T.ArrayType(S, True)),
    ("procedure_detail", _struct(("code", S), ("modifier", S), ("units", T.IntegerType()))),
    ("line_note", S), ("data_src_nm", S), ("batch_id", S), ("del_flg", S),
    ("published_at", T.TimestampNTZType()))

MEMBER_PROFILES = _struct(
    ("member_id", L), ("member_ref", S), ("plan_code", S), ("birth_year", T.IntegerType()),
    ("postal_prefix", S), ("contact", _struct(("channel", S), ("opt_in", T.BooleanType()))),
    ("tags", T.ArrayType(S, True)), ("data_src_nm", S), ("batch_id", S), ("del_flg", S),
    ("published_at", T.TimestampNTZType()))

STAGING_LOG = _struct(
    ("event_id", L), ("staging_id", L), ("event", S), ("target_schema", S), ("target_table", S),
    ("data_src_nm", S), ("batch_id", S), ("row_count", L), ("event_at", T.TimestampNTZType()))

# Load outcomes: one row per work item.  Ids and counts are 64-bit.
OUTCOMES = _struct(
    ("conf_id", L), ("file_id", L), ("status", S), ("publish_count", L), ("rows_written", L),
    ("file_name", S), ("path", S), ("message", S), ("target_table", S))

DECLARED = {
    "file_log": FILE_LOG,
    "ingest_ledger": INGEST_LEDGER,
    "object_config": OBJECT_CONFIG,
    "replicate_rules": REPLICATE_RULES,
    "outcome_log": OUTCOME_LOG,
    "staging_log": STAGING_LOG,
    "pub_claim_lines": CLAIM_LINES,
    "wh_claim_lines": CLAIM_LINES,
    "pub_member_profiles": MEMBER_PROFILES,
    "wh_member_profiles": MEMBER_PROFILES,
}

# Key column of each control relation: rows with a NULL key are rejected.
CONTROL_KEYS = {
    "file_log": "file_id",
    "ingest_ledger": "log_id",
    "object_config": "configuration_id",
    "replicate_rules": "rule_id",
}
