"""Column functions, mode selection and outcome rollups on small rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from slicewright.functions import (
    batch_date,
    database_name,
    file_stem,
    load_mode,
    ntz_micros,
    strip_whitespace,
    target_name,
)
from slicewright.operators import audit, planning


def test_load_mode_cases(spark):
    rows = [("Y", None, "FULL"), ("y", "N", "FULL"), ("N", "Y", "PURGE"), ("N", "y", "PURGE"),
            ("N", "N", "BATCH"), ("N", "1", "BATCH"), ("N", "", "BATCH"), (" Y", "N", "BATCH"),
            ("n", "Y", "PURGE"), ("N", None, None), (None, "Y", None), (None, None, None)]
    df = spark.createDataFrame(rows, "t string, d string, want string")
    got = df.select(load_mode("t", "d").alias("m"), "want").collect()
    assert all(r.m == r.want for r in got)


def test_database_and_target_names(spark):
    assert [database_name("DWH", e) for e in ("prod", "dev", "PROD", "qa")] == [
        "DWH", "DWH_DEV", "DWH_PROD", "DWH_QA"]
    df = spark.createDataFrame([("mart", "t"), (None, "t"), ("mart", None)], "s string, t string")
    got = [r.n for r in df.select(target_name("DWH", "dev", "s", "t").alias("n")).collect()]
    assert got == ["DWH_DEV.mart.t", None, None]


def test_file_stem_and_location_cleaning(spark):
    rows = [(" a.b.csv ", "a"), (".h", ""), ("noext", "noext"), (None, None),
            ("\tx.csv", "\tx"), ("Zürich_01.csv.gz", "Zürich_01")]
    df = spark.createDataFrame(rows, "n string, want string")
    assert all(r.s == r.want for r in df.select(file_stem("n").alias("s"), "want").collect())
    locs = spark.createDataFrame([(" \t/a b\n\r\x0b\x0c",), ("   ",), (None,)], "l string")
    got = [r.c for r in locs.select(strip_whitespace("l").alias("c")).collect()]
    assert got == ["/a b", "", None]


def test_batch_date_skips_bad_ids(spark):
    df = spark.createDataFrame([("2026012801",), ("20260132xx",), ("B2",), (None,)], "b string")
    got = [r.d for r in df.select(batch_date("b").alias("d")).collect()]
    assert got == [dt.date(2026, 1, 28), None, None, None]


def test_ntz_micros_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 8, 2, 30, 0, 123456),)], "t timestamp_ntz")
    want = int((dt.datetime(2026, 3, 8, 2, 30, 0, 123456) - dt.datetime(1970, 1, 1))
               / dt.timedelta(microseconds=1))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert df.select(ntz_micros("t")).first()[0] == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


OUTCOMES = "conf_id long, file_id long, status string, publish_count long, target_table string, " \
           "message string, file_name string"


def test_rollup_golden_cases(spark):
    rows = [(1, 10, "SUCCESS", 5, "t", "ok", "f10"), (2, 10, "SUCCESS", 5, "t", "ok", "f10"),
            (1, 11, "SUCCESS", 5, "t", "ok", "f11"), (3, 11, "FAILED", 0, "u", "boom", "f11"),
            (4, 12, "FAILED", 0, "", "", "f12")]
    df = spark.createDataFrame(rows, OUTCOMES)
    groups = {(r.file_id, r.conf_id, r.status_new) for r in audit.status_groups(df).collect()}
    assert groups == {(10, 1, "SUCCESS"), (11, 1, "SUCCESS"), (11, 3, "FAILED"), (12, 4, "FAILED")}
    verdicts = {r.file_id: (r.conf_id, r.status, r.mixed, r.items)
                for r in audit.file_verdict(df).collect()}
    assert verdicts == {10: (1, "SUCCESS", False, 2), 11: (3, "FAILED", True, 2),
                        12: (4, "FAILED", False, 1)}


def test_verdict_counts_dirty_statuses_as_failures(spark):
    rows = [(1, 20, " SUCCESS", 5, "t", "ok", "a"), (2, 20, "success", 5, "t", "ok", "a"),
            (1, 21, None, 0, "", "", "b"), (2, 21, " SUCCESS ", 5, "t", "ok", "b"),
            (5, 22, "failed", 0, "t", "x", "c"), (5, 22, "failed", 0, "t", "x", "c")]
    df = spark.createDataFrame(rows, OUTCOMES)
    verdicts = {r.file_id: (r.status, r.conf_id, r.items) for r in audit.file_verdict(df).collect()}
    assert verdicts == {20: ("SUCCESS", 1, 2), 21: ("FAILED", 1, 2), 22: ("FAILED", 5, 2)}


def test_winning_rule_orders_nulls_first(spark):
    rows = [(1, "crm", "A", "pub", "mart", "t2", "east"), (2, "crm", "A", "pub", None, "t9", "east"),
            (3, "crm", "I", "pub", None, "t0", "east"), (4, "erp", "A", "pub", "mart", "t1", None)]
    df = spark.createDataFrame(rows, "rule_id long, source_system string, data_load_flag string, "
                                     "source_table string, target_schema string, "
                                     "target_table string, partition_column string")
    for c in ("truncate_load_flag", "del_flg", "source_columns", "source_schema"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    got = {(r.source_system, r.rule_id, r.active_rules)
           for r in planning.winning_rules(df).collect()}
    assert got == {("crm", 2, 2), ("erp", 4, 1)}
