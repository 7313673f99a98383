"""A write that stops half-way loses nothing: the next run finishes it first."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest

from slicewright.__main__ import main
from slicewright.operators import publish, reports
from slicewright.plans.runs import BatchRun, _error_text
from slicewright.sources.filetable import FileTable
from slicewright.sources.keyed import KeyedTable


class Stopped(Exception):
    pass


def test_ledger_update_that_stops_after_removing_the_old_rows(spark, sf0001, tmp_path, monkeypatch):
    args = ["run-batch", "--tables", sf0001, "--warehouse", str(tmp_path), "--run-date", "2026-01-29"]
    ledger = lambda: BatchRun.ledger_table(spark, f"{tmp_path}/control/ingest_ledger")
    assert main(args) == 0
    expected = sorted(repr(tuple(r)) for r in ledger().read().collect())

    def stop(self, stage, scope):
        shutil.rmtree(self.slice_path(scope["slice"]))
        raise Stopped

    with monkeypatch.context() as patch:
        patch.setattr(FileTable, "_promote", stop)
        table = ledger()
        rows = table.read().where("batch_id = '2026012801'")
        with pytest.raises(Stopped):
            table.replace(rows, "2026012801")
    assert main(args) == 0
    assert sorted(repr(tuple(r)) for r in ledger().read().collect()) == expected


def test_first_copy_that_stops_before_the_schema(spark, tmp_path, monkeypatch):
    seed = spark.createDataFrame([("east", "1", 1), ("west", "1", 2)], "data_src_nm string, batch_id string, v int")
    table = lambda: FileTable(spark, f"{tmp_path}/t", "data_src_nm", "batch_id", seed=seed)

    def stop(self, schema):
        raise Stopped

    with monkeypatch.context() as patch:
        patch.setattr(FileTable, "_write_schema", stop)
        with pytest.raises(Stopped):
            table().replace(seed.where("v = 1"), "east")
    table().replace(seed.where("v = 1"), "east")
    assert sorted(r.v for r in table().read().collect()) == [1, 2]


def test_only_replaced_slices_are_copied(spark, tmp_path, monkeypatch):
    seed = spark.createDataFrame([("east", "1", 1), ("east", "2", 2), ("we st", "1", 3), (None, "1", 4)],
                                 "data_src_nm string, batch_id string, v int")
    table = lambda: FileTable(spark, f"{tmp_path}/t", seed=seed, by_slice=True)
    values = lambda: sorted(r.v for r in table().read().collect())
    new = spark.createDataFrame([("east", "2", 5)], seed.schema)

    def stop(self, stage, scope):
        raise Stopped

    with monkeypatch.context() as patch:
        patch.setattr(FileTable, "_promote", stop)
        with pytest.raises(Stopped):
            table().replace(new, "east", ["2"])
    assert values() == [1, 2, 3, 4]
    table().recover()
    assert values() == [1, 3, 4, 5]
    assert [x for x in table().fs.list_dirs(f"{tmp_path}/t") if "=" in x] == ["data_src_nm=east"]
    table().replace(new.limit(0), "we st")
    assert values() == [1, 4, 5]


def test_promotion_does_not_shuffle_staged_rows(spark, tmp_path, monkeypatch):
    table, plans = FileTable(spark, f"{tmp_path}/t"), []
    rows = spark.createDataFrame([("east", str(i % 3), i) for i in range(30)], "data_src_nm string, batch_id string, v int")
    table.ensure(rows.schema)
    monkeypatch.setattr("slicewright.sources.filetable.rebalanced", lambda df, *cols: plans.append(cols) or df.hint("rebalance", *cols))
    table.replace(rows, "east")
    assert len(plans) == 1 and sorted(r.v for r in table.read().collect()) == list(range(30))


def test_upsert_that_stops_while_buckets_are_replaced(spark, tmp_path, monkeypatch):
    table = lambda: KeyedTable(spark, f"{tmp_path}/t", ["k"], buckets=2)
    table().upsert(spark.createDataFrame([(i, 0) for i in range(9)], "k int, v int"))

    def stop(self, stage):
        for bucket in tmp_path.glob("t/*=*"):
            shutil.rmtree(bucket)
        raise Stopped

    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "_promote", stop)
        with pytest.raises(Stopped):
            table().upsert(spark.createDataFrame([(i, 1) for i in range(8)], "k int, v int"))
    assert sorted(map(tuple, table().read().collect())) == [*((i, 1) for i in range(8)), (8, 0)]


def test_error_texts_are_whole():
    assert _error_text(ValueError("first line\ncause")) == "first line\ncause"


def test_backfill_after_a_load_that_stopped_half_way(spark, tmp_path, monkeypatch):
    """The stopped load brought a batch of the range that no longer is published."""
    schema = "v int, data_src_nm string, batch_id string"
    table = FileTable(spark, str(tmp_path / "t"))
    table.create(spark.createDataFrame([(1, "east", "1")], schema))
    with monkeypatch.context() as patch:
        patch.setattr(FileTable, "_promote", lambda self, stage, scope: (_ for _ in ()).throw(Stopped))
        with pytest.raises(Stopped):
            table.replace(spark.createDataFrame([(2, "east", "2"), (3, "east", "9")], schema), "east")
    publish.backfill_batches(table, spark.createDataFrame([(4, "east", "1")], schema), "east", "1", "3")
    assert sorted(map(tuple, table.read().collect())) == [(3, "east", "9"), (4, "east", "1")]


def test_rows_a_microsecond_apart_are_no_repeats(spark):
    at = dt.datetime(2026, 1, 28, 5, 0, 0, 1000)
    rows = [(1, "b", "0", at), (1, "b", "0", at + dt.timedelta(microseconds=1)), (2, "b", "0", at), (2, "b", "0", at)]
    for kind in ("timestamp", "timestamp_ntz"):
        table = spark.createDataFrame(rows, f"claim_line_id long, batch_id string, del_flg string, published_at {kind}")
        assert {r.claim_line_id: r.exact_repeats for r in reports.target_key_versions(table).collect()} == {1: 0, 2: 1}
