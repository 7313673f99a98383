"""Surrogates for identifiers, and targets whose columns change."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from slicewright.functions.flags import BATCH, FULL
from slicewright.operators.masking import LIMIT, masked
from slicewright.operators.publish import publish_slice
from slicewright.plans.masking import REVEALING, refresh_test_environment
from slicewright.sources.filetable import FileTable
from slicewright.sources.folder import TableFolder


def test_surrogates_are_distinct_stable_and_no_identifiers(spark):
    ids = [*range(-2000, 2000), LIMIT - 1, -LIMIT, 1 << 40, None, None]
    rows = spark.createDataFrame([(i, i, "A. Person") for i in ids], "member_id long, given long, note string")  # a made-up name
    first, again, other = ({r.given: r.member_id for r in masked(rows, ["member_id"], ["note"], secret).where("note is null").collect()}
                           for secret in ("one", "one", "two"))
    assert first == again and first.pop(None) is None and len(set(first.values())) == len(ids) - 2
    assert min(first.values()) >= LIMIT and sum(first[i] == other[i] for i in first) == 0
    with pytest.raises(Exception, match="too large"):
        masked(spark.createDataFrame([(LIMIT,)], "member_id long"), ["member_id"], [], "one").collect()


def test_copies_keep_everything_but_who(spark, sf0001, tmp_path):
    tables = {name: TableFolder(spark, sf0001).read(name) for name in REVEALING}
    copies = refresh_test_environment(spark, tables, REVEALING, "masking_tests", str(tmp_path), "made up for this test")
    joined = []
    for rows in (tables, {name: copy.read() for name, copy in copies.items()}):
        joined.append(rows["wh_claim_lines"].join(rows["wh_member_profiles"], "member_id").count())
    assert joined[0] == joined[1] > 0
    for name, emptied in REVEALING.items():
        given, copy = tables[name], copies[name].read()
        kept = [c for c in given.columns if c not in ("member_id", *emptied)]
        assert copy.schema.names == given.schema.names and copy.where(F.col(emptied[0]).isNotNull()).count() == 0
        assert given.select(kept).exceptAll(copy.select(kept)).count() == 0 and given.count() == copy.count()
        assert copy.join(given, "member_id", "left_semi").count() == 0


def test_columns_and_fields_come_and_go(spark, tmp_path):
    table = FileTable(spark, str(tmp_path / "target"))
    table.create(spark.sql("SELECT 1 AS v, named_struct('a', 1) AS s, array(named_struct('x', 'old')) AS l, 'other' AS data_src_nm, 'b1' AS batch_id"))
    source = spark.sql("""
        SELECT * FROM VALUES (2L, 'n', named_struct('b', 5, 'A', 6), array(named_struct('y', 1, 'x', 'new')), 'b1', 'east'),
                             (3L, 'n', NULL, NULL, 'b1', 'east'), (4L, 'n', named_struct('b', NULL, 'A', NULL), array(), 'b2', 'east')
        AS t(V, note, s, l, batch_id, data_src_nm)""")
    for _ in range(2):
        publish_slice(spark, source, table, "*", FULL, "east", None, widen=True)
        publish_slice(spark, source, table, "note, batch_id, data_src_nm", BATCH, "east", "b2", widen=True)
        found = {(r.v, r.data_src_nm): r for r in FileTable(spark, table.path).read().collect()}
        assert len(found) == 4 and table.read().columns == ["v", "s", "l", "data_src_nm", "batch_id", "note"]
        old, new, empty, short = found[1, "other"], found[2, "east"], found[3, "east"], found[None, "east"]
        assert old.s.asDict() == {"a": 1, "b": None} and old.l[0].asDict() == {"x": "old", "y": None} and old.note is None
        assert new.s.asDict() == {"a": 6, "b": 5} and new.l[0].asDict() == {"x": "new", "y": 1} and new.note == "n"
        assert empty.s is None and empty.l is None and short.s is None and short.note == "n"


def test_a_failed_load_keeps_the_old_slice(spark, tmp_path):
    table = FileTable(spark, str(tmp_path / "target"))
    table.create(spark.sql("SELECT 1 AS v, 'east' AS data_src_nm, 'b1' AS batch_id"))
    source = spark.sql("SELECT 2 AS v, 'east' AS data_src_nm, 'b1' AS batch_id, 'x' AS note")
    with pytest.raises(Exception, match="broken row"):
        publish_slice(spark, source, table, "data_src_nm, batch_id, note, if(v = 2, raise_error('broken row'), v) AS v", FULL, "east", None, widen=True)
    assert [tuple(r) for r in table.read().select("v", "note").collect()] == [(1, None)]
