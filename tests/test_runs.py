"""Batch runs end to end: failure isolation, idempotence and restarts."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from slicewright.operators import audit
from slicewright.plans import runs
from slicewright.plans.operator_jobs import scan_published_job
from slicewright.plans.spec import DEFAULT_RUN, RunSpec
from slicewright.sources.filetable import Warehouse
from slicewright.sources.folder import SourceCatalog
from slicewright.sources.schemas import DECLARED
from tests.helpers import assert_same_bag

TS = dt.datetime(2026, 1, 5, 8, 0, 0)


def write_table(spark, folder, name, rows):
    schema = DECLARED[name]
    full = [tuple(r.get(f.name) for f in schema) for r in rows]
    spark.createDataFrame(full, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def small_folder(spark, tmp_path_factory):
    """A tiny control folder for source system crm, batch B1."""
    folder = str(tmp_path_factory.mktemp("tables"))
    files = [
        dict(file_id=1, file_name=" a_01.csv.gz", pattern_name="objA"),
        dict(file_id=2, file_name=None, pattern_name="objA"),          # NULL file name
        dict(file_id=3, file_name="b_01.csv", pattern_name="objB"),    # NULL location below
        dict(file_id=4, file_name="c_01.csv", pattern_name="OBJC"),    # no configuration
        dict(file_id=5, file_name="d_01.csv", pattern_name="objD"),    # missing source table
    ]
    for f in files:
        f.update(parent_batch_id="B1", source_system="crm", received_at=TS)
    write_table(spark, folder, "file_log", files)
    ledger = [dict(log_id=100 + f["file_id"], batch_id="B1", file_id=f["file_id"],
                   data_source="crm", curated_status=" SUCCESS", published_status="SUCCESS",
                   published_location=None if f["file_id"] == 3 else " /lake/p ",
                   updated_at=TS) for f in files]
    ledger.append(dict(log_id=200, batch_id="B0", file_id=1, data_source="crm",
                       curated_status="SUCCESS", published_status="SUCCESS",
                       load_status="SUCCESS", updated_at=TS))
    write_table(spark, folder, "ingest_ledger", ledger)
    config = [
        dict(configuration_id=1, source_system="crm", active_flag="A", source_object_name="objA",
             file_name="a_*.csv.gz", publish_tablename="pub_claim_lines"),
        dict(configuration_id=2, source_system="crm", active_flag="A", source_object_name="objB",
             file_name="b_*.csv", publish_tablename="pub_claim_lines"),
        dict(configuration_id=3, source_system="crm", active_flag="A", source_object_name="objD",
             file_name="d_*.csv", publish_tablename="pub_missing"),
        dict(configuration_id=3, source_system="crm", active_flag="A", source_object_name="objD",
             file_name="d_*.csv", publish_tablename="pub_missing"),   # exact repeat
        dict(configuration_id=4, source_system="crm", active_flag="I", source_object_name="objA",
             file_name="a_*.csv.gz", publish_tablename="pub_claim_lines"),
    ]
    write_table(spark, folder, "object_config", config)
    rules = [
        dict(rule_id=10, source_schema="lake", source_table="pub_claim_lines", target_schema="mart",
             target_table="t_claims", data_load_flag="A", source_system="crm",
             partition_column="east", truncate_load_flag="N", del_flg="Y", source_columns="*"),
        dict(rule_id=11, source_schema="lake", source_table="pub_missing", target_schema="mart",
             target_table="t_missing", data_load_flag="A", source_system="crm",
             partition_column="east", truncate_load_flag="Y", del_flg="N", source_columns="*"),
    ]
    write_table(spark, folder, "replicate_rules", rules)
    claims = [dict(claim_line_id=i, data_src_nm=s, batch_id=b, del_flg=d, published_at=TS)
              for i, s, b, d in [(1, "east", "B1", "0"), (2, "east", "B0", "0"),
                                 (3, "east", "B1", "1"), (4, "west", "B1", "0"),
                                 (5, None, "B1", "0"), (6, "East", "B1", "0")]]
    write_table(spark, folder, "pub_claim_lines", claims)
    write_table(spark, folder, "wh_claim_lines", claims[:2])
    write_table(spark, folder, "pub_member_profiles", [])
    write_table(spark, folder, "wh_member_profiles", [])
    return folder


SPEC = RunSpec(source_system="crm", batch="B1", run_date=dt.date(2026, 1, 6))


def test_failures_stay_with_their_items(spark, small_folder):
    run = runs._next_run_root(runs.prepare_run(spark, small_folder, SPEC, "t"), "r")
    outcomes = {r.file_id: r for r in runs.publish_batch(run, SPEC).collect()}
    assert set(outcomes) == {1, 2, 3, 5}
    ok = outcomes[1]
    assert (ok.status, ok.publish_count, ok.rows_written, ok.target_table, ok.file_name,
            ok.message) == ("SUCCESS", 3, 2, "t_claims", "a_01", "File processed successfully")
    assert (outcomes[2].status, outcomes[2].target_table, outcomes[2].message) == (
        "FAILED", "", "file name is NULL")
    assert (outcomes[3].status, outcomes[3].target_table) == ("FAILED", "")
    missing = outcomes[5]
    assert (missing.status, missing.publish_count, missing.target_table) == ("FAILED", 0, "t_missing")
    assert "pub_missing" in missing.message
    target = run.warehouse.table("DWH_DEV.mart.t_claims").read()
    assert sorted(r.claim_line_id for r in target.collect()) == [1, 3]


def test_equal_work_items_have_an_outcome_each(spark, small_folder):
    run = runs._next_run_root(runs.prepare_run(spark, small_folder, SPEC, "t"), "r")
    plan = runs.plan_batch(run, SPEC)
    outcomes = runs.run_loads(spark, plan.union(plan), run.catalog, run.warehouse, SPEC.batch)
    assert {r.file_id: r["count"] for r in outcomes.groupBy("file_id").count().collect()} == {
        1: 2, 2: 2, 3: 2, 5: 2}


def test_ledger_records_verdicts_and_keeps_other_rows(spark, small_folder):
    run = runs._next_run_root(runs.prepare_run(spark, small_folder, SPEC, "t"), "r")
    ledger = {r.log_id: r for r in runs.run_batch(run, SPEC).collect()}
    report = spark.read.json(f"{run.run_root}/report.json").first()
    assert report.unmatched_verdicts == 0
    assert len(ledger) == 6
    assert (ledger[101].load_status, ledger[101].load_location, ledger[101].load_record_count,
            ledger[101].load_message, ledger[101].load_date) == (
        "SUCCESS", "t_claims", 3, "File processed successfully", dt.date(2026, 1, 6))
    for log_id in (102, 103, 105):
        assert ledger[log_id].load_status == "FAILED"
        assert ledger[log_id].load_message == "File processing failed"
    assert ledger[104].load_status is None          # no configuration, no verdict
    assert ledger[200].load_status == "SUCCESS"     # another batch is untouched
    assert ledger[200].load_date is None


def _snapshot(run, names):
    tables = {}
    for name in names:
        table = run.warehouse.table(name)
        if table.exists():
            tables[name] = sorted(repr(tuple(r)) for r in table.read().collect())
    return tables


def _targets(run):
    plan = run.spark.read.parquet(f"{run.run_root}/plan")
    return sorted({r[0] for r in plan.select("target_name").where(F.col("target_name").isNotNull())
                   .distinct().collect()})


def test_second_run_changes_nothing(spark, sf001):
    base = runs.prepare_run(spark, sf001, DEFAULT_RUN, "twice")
    first_run = runs._next_run_root(base, "one")
    first = sorted(repr(tuple(r)) for r in runs.run_batch(first_run, DEFAULT_RUN).collect())
    names = _targets(first_run)
    targets = _snapshot(base, names)
    second = sorted(repr(tuple(r)) for r in
                    runs.run_batch(runs._next_run_root(base, "two"), DEFAULT_RUN).collect())
    assert second == first
    assert _snapshot(base, names) == targets


def test_restart_after_stop_equals_one_run(spark, sf001):
    whole = runs.prepare_run(spark, sf001, DEFAULT_RUN, "whole")
    whole_run = runs._next_run_root(whole, "r")
    ledger_whole = sorted(repr(tuple(r)) for r in runs.run_batch(whole_run, DEFAULT_RUN).collect())
    stopped = runs.prepare_run(spark, sf001, DEFAULT_RUN, "stopped")
    runs.publish_batch(runs._next_run_root(stopped, "stop"), DEFAULT_RUN)
    ledger_restart = sorted(repr(tuple(r)) for r in
                            runs.run_batch(runs._next_run_root(stopped, "again"),
                                           DEFAULT_RUN).collect())
    assert ledger_restart == ledger_whole
    names = _targets(whole_run)
    assert _snapshot(stopped, names) == _snapshot(whole, names)


def test_scan_passes_over_rules_whose_table_is_missing(spark, tmp_path):
    rule = lambda number, schema, system: {"rule_id": number, "source_schema": schema, "source_table": "pub_claim_lines", "target_schema": "mart",
                                           "target_table": f"t{number}", "data_load_flag": "A", "source_system": system}
    tables = {"replicate_rules": [rule(1, "lake_stage", "crm"), rule(2, "lake", "erp")], "pub_member_profiles": [],
              "pub_claim_lines": [{"claim_line_id": 7}, {"claim_line_id": 7}]}
    for name, rows in tables.items():
        write_table(spark, tmp_path, name, rows)
    assert [r.claim_line_id for r in scan_published_job(spark, str(tmp_path)).collect()] == [7, 7]


def test_ledger_changes_lists_exactly_the_changed_rows(spark, small_folder):
    run = runs.prepare_run(spark, small_folder, SPEC, "changes")
    before = run.control.ledger()
    before_rows = {r.log_id: r for r in before.collect()}
    after = runs.run_batch(runs._next_run_root(run, "r"), SPEC)
    changes = {r.log_id: r for r in
               audit.ledger_changes(before, after, SPEC.batch, SPEC.source_system).collect()}
    fields = audit.LOAD_FIELDS
    want = {r.log_id for r in after.collect()
            if any(getattr(r, f) != getattr(before_rows[r.log_id], f) for f in fields)}
    assert set(changes) == want == {101, 102, 103, 105}
    assert changes[101].old_load_status is None
    assert changes[101].new_load_status == "SUCCESS"


def test_run_all_systems_keeps_every_ledger_row(spark, sf0001):
    before = {r.log_id: r for r in runs.TableFolder(spark, sf0001).ledger().collect()}
    after = {r.log_id: r for r in runs.run_all_systems_job(spark, sf0001).collect()}
    assert set(after) == set(before)
    changed = [after[i] for i in after if after[i] != before[i]]
    assert changed
    assert all(r.batch_id == DEFAULT_RUN.batch and r.load_date == DEFAULT_RUN.run_date
               for r in changed)


def test_outcomes_on_full_tables(spark, sf001, duck_sf001):
    outcomes = runs.load_outcomes_job(spark, sf001)
    failed_alike = F.when((F.col("status") == "FAILED") & (F.col("message") != ""), "a reason").otherwise(F.col("message"))
    assert_same_bag(outcomes.withColumn("message", failed_alike), duck_sf001, runs.LOAD_OUTCOMES_SQL)


def test_a_load_over_its_time_limit_fails_alone(spark, tmp_path):
    def stuck(batches):
        time.sleep(600)
        yield from batches

    rows = spark.createDataFrame([(1, "east", "B1", "0")], "v long, data_src_nm string, batch_id string, del_flg string")
    catalog = SourceCatalog(spark, {"lake.good": rows, "lake.stuck": rows.coalesce(1).mapInArrow(stuck, rows.schema)})
    warehouse = Warehouse(spark, str(tmp_path))
    loads = [runs.TableLoad(name, "lake", name, f"mart.{name}", "east", "*", "FULL") for name in ("good", "stuck")]
    started = time.monotonic()
    results = {r[0]: r[1:] for r in runs._run_table_loads(spark, loads, catalog, warehouse, "B1", 2, 20)}
    assert results == {"good": ("SUCCESS", 1, 1, "File processed successfully"), "stuck": ("FAILED", 0, 0, "stopped after 20 seconds")}
    assert time.monotonic() - started < 120 and warehouse.table("mart.good").read().count() == 1
