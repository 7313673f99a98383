"""A new environment: which rules load, what the targets then hold, and loads that fail on their own."""

from __future__ import annotations

from collections import Counter

from slicewright.plans import environment
from slicewright.sources.folder import SourceCatalog
from slicewright.sources.schemas import DECLARED

# made-up rules: id, system, source table, target schema, target table, slice, select list, active flag
RULES = [
    (1, "crm", "lines", "mart", "lines", "east", "*", "A"),
    (2, "erp", "lines", "mart", "lines", "east", "v * 2 AS v, data_src_nm, batch_id", "A"),  # the same slice, from a greater id
    (3, "labs", "lines", "mart", "lines", "west", "data_src_nm, concat(note, ',') AS note", "A"),  # lacks some columns
    (4, "hr", "lines", "mart", "copy", "east", "*", "A"),
    (5, "crm", "people", "mart", "lines", "north", "name, v, data_src_nm, batch_id", "A"),  # v is text here
    (6, "erp", "people", "mart", "people", "north", "no_such_column, data_src_nm", "A"),
    (7, "labs", "people", "mart", "people", "north", "name, v", "A"),
    (8, "hr", "people", "mart", "", "north", "*", "A"),
    (9, "ops", "people", "mart", "people", None, "*", "A"),
    (10, "ops", "gone", "mart", "people", "north", "*", "A"),
    (11, "it", "people", "mart", "people", "nowhere", "*", "A"),
    (12, "qa", "people", "mart", "people", "north", "*", "I"),
    (13, "qa2", "people", "mart", "people", "north", None, "A"),
]


def test_rules_fill_their_targets(spark, tmp_path):
    columns = ["rule_id", "source_system", "source_table", "target_schema", "target_table", "partition_column", "source_columns", "data_load_flag"]
    rules = spark.createDataFrame(
        [tuple(dict(zip(columns, rule, strict=True), source_schema="lake").get(name) for name in DECLARED["replicate_rules"].names) for rule in RULES],
        DECLARED["replicate_rules"])
    lines = spark.createDataFrame([(1, "a", "east", "b1"), (1, "a", "east", "b1"), (2, None, "west", None), (3, "c", None, "b1"), (4, "d", "East", "b1")],
                                  "v int, note string, data_src_nm string, batch_id string")
    people = spark.createDataFrame([("Ann", "x", "north", "")], "name string, v string, data_src_nm string, batch_id string")
    catalog = SourceCatalog(spark, {"lake.lines": lines, "lake.people": people})
    tables, unloaded = environment.initial_load(spark, rules, catalog, str(tmp_path), "initial_load_test")
    assert set(tables) == {("mart", "lines"), ("mart", "copy")}
    rows = tables["mart", "lines"].read().select("v", "note", "name", "data_src_nm", "batch_id").collect()
    assert Counter(map(tuple, rows)) == Counter(
        [("2", None, None, "east", "b1")] * 2 + [(None, None, None, "west", None), ("x", None, "Ann", "north", "")])
    assert sorted(map(tuple, environment.held_rows(spark, tables).collect())) == [
        ("mart", "copy", "east", 2), ("mart", "lines", "east", 2), ("mart", "lines", "north", 1), ("mart", "lines", "west", 1)]
    reasons = dict(map(tuple, unloaded.collect()))
    assert set(reasons) == {1, 6, 7, 8, 9, 10, 11, 13}
    assert "greater id" in reasons[1] and "no_such_column" in reasons[6] and "drops data_src_nm" in reasons[7]
    assert environment.held_rows(spark, {}).count() == 0


def test_each_source_is_read_once(spark, sf0001):
    from slicewright.sources.folder import TableFolder
    tables = TableFolder(spark, sf0001)
    loads, _ = environment.choose_loads(tables.rules(), SourceCatalog.lake_from_folder(spark, tables))
    own = {rule: columns for rule, columns in loads.items() if rule.source == "lake.pub_member_profiles"}
    rows = environment.rows_for_targets(tables.read("pub_member_profiles"), own, environment.common_types(list(own.values())), "data_src_nm")
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert own and plan.count("FileScan parquet") == 1 and "BroadcastHashJoin" in plan
