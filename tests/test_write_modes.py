"""Write modes on small hand-built tables: each case names what it tests.

Slice ``east``, batch ``B2``.  Source rows carry ``origin = 'src'`` and target
rows ``origin = 'tgt'`` so the checks can tell an incoming row from an old row
with the same id.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from slicewright.functions.flags import BATCH, FULL, PURGE
from slicewright.operators import publish
from slicewright.plans.control_jobs import select_list_scope_checks
from slicewright.sources.filetable import FileTable, escape_partition_value
from slicewright.sources.folder import SourceCatalog

SCHEMA = "id long, origin string, del_flg string, data_src_nm string, batch_id string"

SOURCE = [
    (1, "src", "0", "east", "B1"),   # earlier batch
    (2, "src", "0", "east", "B2"),   # current batch
    (3, "src", "1", "east", "B2"),   # incoming tombstone is inserted
    (4, "src", "0", "west", "B2"),   # other slice
]
TARGET = [
    (2, "tgt", "0", "east", "B1"),   # same id as an incoming row: no upsert
    (5, "tgt", "1", "east", "B1"),   # old tombstone
    (6, "tgt", "0", "east", "B2"),   # left by an earlier attempt
    (7, "tgt", None, "east", None),  # NULL predicate keeps the row
    (8, "tgt", "1", "west", "B2"),   # other slice
    (9, "tgt", "1", None, "B2"),     # NULL slice
]

EXPECTED = {
    FULL: {(1, "src"), (2, "src"), (3, "src"), (8, "tgt"), (9, "tgt")},
    BATCH: {(2, "src"), (3, "src"), (2, "tgt"), (5, "tgt"), (7, "tgt"), (8, "tgt"), (9, "tgt")},
    PURGE: {(2, "src"), (3, "src"), (2, "tgt"), (7, "tgt"), (8, "tgt"), (9, "tgt")},
}
ROWS_WRITTEN = {FULL: 3, BATCH: 2, PURGE: 2}


def ids(df):
    return {(r.id, r.origin) for r in df.select("id", "origin").collect()}


@pytest.fixture()
def frames(spark):
    return spark.createDataFrame(SOURCE, SCHEMA), spark.createDataFrame(TARGET, SCHEMA)


def new_table(spark, tmp_path, target) -> FileTable:
    table = FileTable(spark, str(tmp_path / "target"))
    table.create(target)
    return table


@pytest.mark.parametrize("mode", [FULL, BATCH, PURGE])
def test_pure_result(frames, mode):
    source, target = frames
    result = publish.publish_result(target, publish.filter_slice(source, "east"), mode, "east", "B2")
    assert ids(result) == EXPECTED[mode]
    assert result.count() == len(EXPECTED[mode])


@pytest.mark.parametrize("mode", [FULL, BATCH, PURGE])
def test_table_publish_matches_pure_result(spark, tmp_path, frames, mode):
    source, target = frames
    table = new_table(spark, tmp_path, target)
    report = publish.publish_slice(spark, source, table, "*", mode, "east", "B2")
    assert report.publish_count == 3
    assert report.rows_written == ROWS_WRITTEN[mode]
    after = table.read()
    assert ids(after) == EXPECTED[mode]
    assert after.count() == len(EXPECTED[mode])
    assert after.columns == target.columns


@pytest.mark.parametrize("mode", [FULL, BATCH, PURGE])
def test_repeated_publish_changes_nothing(spark, tmp_path, frames, mode):
    source, target = frames
    table = new_table(spark, tmp_path, target)
    publish.publish_slice(spark, source, table, "*", mode, "east", "B2")
    first = sorted(map(tuple, table.read().collect()), key=repr)
    publish.publish_slice(spark, source, table, "*", mode, "east", "B2")
    assert sorted(map(tuple, table.read().collect()), key=repr) == first


def test_full_with_empty_source_clears_the_slice(spark, tmp_path, frames):
    _, target = frames
    table = new_table(spark, tmp_path, target)
    empty = spark.createDataFrame([], SCHEMA)
    report = publish.publish_slice(spark, empty, table, "*", FULL, "east", "B2")
    assert report.publish_count == 0 and report.rows_written == 0
    assert ids(table.read()) == {(8, "tgt"), (9, "tgt")}


def test_target_that_starts_empty(spark, tmp_path, frames):
    source, _ = frames
    table = FileTable(spark, str(tmp_path / "fresh"))
    publish.publish_slice(spark, source, table, "*", PURGE, "east", "B2")
    assert ids(table.read()) == {(2, "src"), (3, "src")}


def test_slice_value_with_quote_is_data(spark, tmp_path):
    rows = [(1, "src", "0", "ea'st", "B2"), (2, "src", "0", "east", "B2")]
    source = spark.createDataFrame(rows, SCHEMA)
    table = FileTable(spark, str(tmp_path / "quoted"))
    publish.publish_slice(spark, source, table, "*", BATCH, "ea'st", "B2")
    assert {(r.id, r.data_src_nm) for r in table.read().collect()} == {(1, "ea'st")}


def test_select_list_that_drops_batch_fails_outside_full(spark, tmp_path, frames):
    source, target = frames
    table = new_table(spark, tmp_path, target)
    with pytest.raises(ValueError, match="batch_id"):
        publish.publish_slice(spark, source, table, "id, origin, del_flg, data_src_nm", BATCH,
                              "east", "B2")
    assert ids(table.read()) == {(r[0], r[1]) for r in TARGET}


def test_select_list_with_alias_and_comma_expression(spark, frames):
    source, _ = frames
    projected = publish.project_columns(
        spark, source, "id AS key, concat(origin, ',', del_flg) AS tag, data_src_nm, batch_id",
        "east")
    assert projected.columns == ["key", "tag", "data_src_nm", "batch_id"]
    assert {r.tag for r in projected.collect()} == {"src,0", "src,1"}


def test_staging_recovers_a_failed_promotion(spark, tmp_path, frames, monkeypatch):
    source, target = frames
    path = str(tmp_path / "target")
    table = new_table(spark, tmp_path, target)

    def crash(*_args, **_kwargs):
        raise RuntimeError("promotion interrupted")

    monkeypatch.setattr(FileTable, "_promote", crash)
    with pytest.raises(RuntimeError):
        publish.publish_slice(spark, source, table, "*", FULL, "east", "B2")
    monkeypatch.undo()
    # The old slice is still there; the complete staging is promoted on restart.
    assert ids(table.read()) == {(r[0], r[1]) for r in TARGET}
    restarted = FileTable(spark, path)
    [pending] = restarted.stagings()
    assert pending["complete"] and not pending["promoted"]
    assert pending["scope"] == {"slice": "east", "batches": None}
    assert len(restarted.recover()) == 1
    assert restarted.stagings()[0]["promoted"]
    assert ids(restarted.read()) == EXPECTED[FULL]
    assert restarted.recover() == []


def test_failed_staging_leaves_target_untouched(spark, tmp_path, frames):
    _, target = frames
    table = new_table(spark, tmp_path, target)
    bad = spark.createDataFrame([(1, "src", "0", "east", "B2")], SCHEMA).withColumn(
        "id", F.raise_error(F.lit("source read failed")))
    with pytest.raises(Exception):
        publish.publish_to_table(table, bad, FULL, "east", "B2")
    assert ids(FileTable(spark, table.path).read()) == {(r[0], r[1]) for r in TARGET}


def test_partition_folder_names_match_spark(spark, tmp_path):
    values = ["east", " east", "a'b", "x/y", "p=q", "c:d", "h#i", "50%", "unié", "tab\tx",
              "{b}", "[a]", "^c", "st*r", "q?", 'dq"', "bs\\"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, s string")
    df.write.partitionBy("s").parquet(str(tmp_path / "t"))
    written = {n for n in os.listdir(tmp_path / "t") if n.startswith("s=")}
    assert written == {f"s={escape_partition_value(v)}" for v in values}


def test_replay_resumes_after_the_last_finished_batch(spark, tmp_path):
    rows = [(1, "src", "1", "east", "B1"), (2, "src", "0", "east", "B1"),
            (3, "src", "1", "east", "B2"), (4, "src", "0", "east", "B3"),
            (5, "src", None, "east", "B3")]
    source = spark.createDataFrame(rows, SCHEMA)
    target = spark.createDataFrame(TARGET, SCHEMA)

    def replay(name, batches_per_call):
        table = FileTable(spark, str(tmp_path / name / "target"))
        table.create(target)
        progress = str(tmp_path / name / "progress")
        done = [publish.replay_purge_batches(table, source, "east", batches, progress)
                for batches in batches_per_call]
        return table, done

    whole, _ = replay("whole", [["B1", "B2", "B3"]])
    resumed, done = replay("resumed", [["B1", "B2"], ["B1", "B2", "B3"]])
    assert done == [["B1", "B2"], ["B3"]]
    assert sorted(map(tuple, resumed.read().collect()), key=repr) == \
        sorted(map(tuple, whole.read().collect()), key=repr)
    # Only the last batch's tombstones remain in the slice; earlier ones were purged.
    assert {r.id for r in whole.read().where("data_src_nm = 'east'").collect()} == {2, 4, 5, 7}


def test_select_list_scope_checks(spark, frames):
    source, _ = frames
    rules = spark.createDataFrame(
        [(1, "lake", "src", "*", "N", "Y", "A"),
         (2, "lake", "src", "id, data_src_nm, batch_id AS batch_id", "N", "N", "A"),
         (3, "lake", "src", "id, DATA_SRC_NM, Batch_Id", "N", "N", "A"),
         (4, "lake", "src", "id, data_src_nm", "Y", "N", "A"),      # FULL needs no batch
         (5, "lake", "src", "id, data_src_nm", "N", "N", "A"),      # BATCH does
         (6, "lake", "src", "id, no_such_column", "N", "N", "A"),   # does not analyse
         (7, "lake", "src", "*", "N", "N", "I"),                    # inactive: not checked
         (8, "lake", "absent", "*", "N", "N", "A")],                # unknown table: skipped
        "rule_id long, source_schema string, source_table string, source_columns string, "
        "truncate_load_flag string, del_flg string, data_load_flag string")
    got = {r.rule_id: (r.has_slice, r.has_batch, r.ok) for r in
           select_list_scope_checks(spark, rules, SourceCatalog(spark, {"lake.src": source}))
           .collect()}
    assert got == {1: (True, True, True), 2: (True, True, True), 3: (True, True, True),
                   4: (True, False, True), 5: (True, False, False), 6: (False, False, False)}
