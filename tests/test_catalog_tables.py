"""Catalog tables: write modes by name, NULL and empty text apart, and writes that stop half-way."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from slicewright.functions.flags import BATCH, FULL, PURGE
from slicewright.operators.publish import publish_result, publish_slice
from slicewright.sources.catalog import CatalogTable
from slicewright.streaming import publishing

SCHEMA = "v long, data_src_nm string, batch_id string, del_flg string"
# made-up rows with awkward slice and batch texts
OLD = [(1, "east", "b1", "0"), (2, "east", "b2", "1"), (3, "east", "b2", None), (3, "east", "b2", None), (4, "east", None, "1"), (5, "east", "", "0"),
       (6, "west", "b1", "1"), (7, None, "b1", "1"), (8, "", "b1", "1"), (9, "East", "b1", None), (10, "it's a/b=c\\d %2F", "b'1", "1"), (11, "null", "null", None)]
NEW = [(20, "east", "b1", "1"), (21, "east", "b3", None), (21, "east", "b3", None), (22, "east", None, None), (23, "east", "", None), (24, "west", "b1", None),
       (25, "it's a/b=c\\d %2F", "b'1", "1"), (26, "it's a/b=c\\d %2F", "b2", "1")]


def bag(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture
def target(spark, tmp_path):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS catalog_tests LOCATION '{tmp_path}/db'")
    table = CatalogTable(spark, "catalog_tests.target", location=f"{tmp_path}/target")
    table.create(spark.createDataFrame(OLD, SCHEMA))
    yield CatalogTable(spark, "catalog_tests.target")
    spark.sql("DROP TABLE catalog_tests.target")


@pytest.mark.parametrize(("mode", "slice_value", "batch"), [
    (FULL, "east", "b1"), (BATCH, "east", "b1"), (BATCH, "east", "b3"), (PURGE, "east", "b3"), (FULL, "not there", "b1"),
    (BATCH, "it's a/b=c\\d %2F", "b2"), (PURGE, "it's a/b=c\\d %2F", "b2"), (PURGE, "west", "b9")])
def test_modes_equal_their_definition(spark, target, mode, slice_value, batch):
    source = spark.createDataFrame(NEW, SCHEMA)
    expected = bag(publish_result(spark.createDataFrame(OLD, SCHEMA), source.where(F.col("data_src_nm") == slice_value), mode, slice_value, batch))
    for _ in range(2):
        publish_slice(spark, source, target, "*", mode, slice_value, batch)
        assert bag(spark.table("catalog_tests.target").drop("slice_key", "batch_key", "load_key")) == expected


def test_a_failed_write_keeps_the_old_slice(spark, target):
    rows = spark.createDataFrame(NEW, SCHEMA).where("data_src_nm = 'east'")
    with pytest.raises(Exception, match="broken row"):
        target.replace(rows.withColumn("v", F.when(F.col("v") < 22, F.col("v")).otherwise(F.raise_error(F.lit("broken row")))), "east")
    assert target.recover() == [] and bag(target.read()) == Counter(OLD)


def test_a_switch_that_stops_half_way_is_finished_by_the_next_write(spark, target, monkeypatch):
    rows = spark.createDataFrame(NEW, SCHEMA)
    with monkeypatch.context() as patch:
        statements = iter(range(2))
        sql = type(spark).sql

        def stopping(self, text, *args, **kwargs):
            if text.startswith("ALTER") and next(statements, None) is None:
                raise KeyboardInterrupt
            return sql(self, text, *args, **kwargs)

        patch.setattr(type(spark), "sql", stopping)
        with pytest.raises(KeyboardInterrupt):
            target.replace(rows.where("data_src_nm = 'east'"), "east")
    CatalogTable(spark, "catalog_tests.target").replace(rows.where("data_src_nm = 'west'"), "west")
    assert bag(target.read()) == Counter([r for r in OLD if r[1] not in ("east", "west")] + [r for r in NEW if r[1] in ("east", "west")])
    assert target.recover() == []


def test_only_the_partitions_of_a_scope_are_read(spark, target):
    plan = target.read_scope("east", ["b2"])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(slice_key" in plan and len(target.read_scope("east", ["b2"]).inputFiles()) == 1


def test_stale_folders_are_those_without_a_reader(spark, target):
    rows = spark.createDataFrame(NEW, SCHEMA).where("data_src_nm = 'west'")
    target.replace(rows, "west")
    assert target.stale_folders() == []
    target.replace(rows, "west")
    assert len(target.stale_folders()) == 1 and bag(target.read_scope("west")) == Counter([NEW[5]])


def test_an_append_is_made_once(spark, target, monkeypatch):
    rows = spark.createDataFrame(NEW, SCHEMA)
    assert target.append(rows, "run-1") and not target.append(rows, "run-1")
    assert bag(target.read()) == Counter(OLD + NEW)
    with monkeypatch.context() as patch:
        patch.setattr(CatalogTable, "_switch", lambda self, change: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            target.append(rows, "run-2")
    assert bag(target.read()) == Counter(OLD + NEW)
    target.append(rows, "run-2")
    assert bag(target.read()) == Counter(OLD + NEW + NEW)


def test_streamed_rows_join_their_batch_once(spark, target, tmp_path, monkeypatch):
    parts = [[NEW[0], NEW[5]], [NEW[1], NEW[3]], [NEW[0], NEW[2], NEW[4]]]  # a batch and a repeated row arrive again later
    for number, part in enumerate(parts):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "arriving"))
        (tmp_path / "arriving" / "_SUCCESS").unlink()
        with monkeypatch.context() as patch:
            done = CatalogTable.append
            if number == 1:  # stops after the rows are in the target, before the stream notes its progress
                def append(self, *args, **kwargs):
                    done(self, *args, **kwargs)
                    raise ValueError("stopped")
                patch.setattr(CatalogTable, "append", append)
            run = lambda: publishing.publish_stream(spark.readStream.schema(SCHEMA).parquet(str(tmp_path / "arriving")), target, "east", str(tmp_path / "progress"))
            if number == 1:
                with pytest.raises(Exception, match="stopped"):
                    run()
            else:
                run()
    streamed = [r for part in parts for r in part if r[1] == "east" and r[2] is not None]
    batches = {r[2] for r in streamed}
    expected = Counter([r for r in OLD if r[1] != "east" or r[2] not in batches] + streamed)
    assert bag(target.read()) == expected
    target.merge_loads("stream-", "east")
    assert bag(target.read()) == expected and len({load for part, _, load in target.partitions() if part == "=east"}) == 2
    spark.createDataFrame([NEW[1]], SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "arriving"))
    run()
    assert bag(target.read()) == expected + Counter([NEW[1]])


def test_a_slice_is_restored_without_the_loads_since(spark, target, monkeypatch):
    rows = spark.createDataFrame(NEW, SCHEMA)
    for mode, batch in ((BATCH, "b1"), (PURGE, "b3"), (FULL, None)):
        publish_slice(spark, rows, target, "*", mode, "east", batch)
        if mode == BATCH:
            good = bag(target.read_scope("east"))
    target.append(rows.where("data_src_nm in ('east', 'west')"), "more")
    others = bag(target.read().where("not data_src_nm <=> 'east'"))
    bad = target.loads("east")[1]
    assert len(target.loads("east")) == 4 and target.loads("west") == ["more"]
    with monkeypatch.context() as patch:  # stops after the restore is noted, before the catalog knows
        patch.setattr(CatalogTable, "_switch", lambda self, change: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            target.restore("east", bad)
    assert bag(target.read_scope("east")) != good
    assert not target.restore("east", bad)  # the change that was noted is finished first
    assert bag(target.read_scope("east")) == good and bag(target.read().where("not data_src_nm <=> 'east'")) == others
    assert target.restore("east", target.loads("east")[-1]) and bag(target.read_scope("east")) != good  # a restore can be undone
    assert target.restore("east", target.loads("east")[0]) and bag(target.read()) == others + Counter([r for r in OLD if r[1] == "east"])
    with pytest.raises(LookupError):
        target.restore("west", bad)
