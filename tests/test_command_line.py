"""The command line plans and publishes a batch; repeating a run changes nothing."""

from __future__ import annotations

import datetime as dt

from slicewright.__main__ import main
from slicewright.plans.control_jobs import load_plan_job
from slicewright.plans.runs import BatchRun


def test_plan_writes_every_work_item(spark, sf0001, tmp_path, capsys):
    assert main(["plan", "--tables", sf0001, "--output", f"{tmp_path}/plan"]) == 0
    items = spark.read.parquet(f"{tmp_path}/plan").count()
    assert items == load_plan_job(spark, sf0001).count() and f"{items} work items" in capsys.readouterr().out


def test_run_batch_twice_keeps_the_ledger(spark, sf0001, tmp_path):
    args = ["run-batch", "--tables", sf0001, "--warehouse", str(tmp_path),
            "--run-date", "2026-01-29"]
    ledger = BatchRun.ledger_table(spark, f"{tmp_path}/control/ingest_ledger")
    assert main(args) == 0
    first = sorted(repr(tuple(r)) for r in ledger.read().collect())
    assert main(args) == 0
    assert sorted(repr(tuple(r)) for r in ledger.read().collect()) == first
    assert ledger.read().where(f"load_date = DATE'{dt.date(2026, 1, 29)}'").count() > 0
