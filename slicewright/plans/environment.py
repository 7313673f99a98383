"""Filling the empty targets of a new environment from all replication rules.

Each published table is read once, however many targets it feeds: every row is paired
with the rules that load its slice, gets the columns of their select lists, and all
targets are written together, partitioned by target.  The catalog tables of the targets
then take over the written partitions where they are.

Only the rules reach the driver; there is at most one for each published table of a
source system.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slicewright.operators.planning import winning_rules
from slicewright.session import new_run_folder
from slicewright.sources.catalog import KEYS, CatalogTable, unescaped, with_keys
from slicewright.sources.filetable import rebalanced
from slicewright.sources.fs import FileSystem
from slicewright.sources.folder import SourceCatalog, TableFolder

INITIAL_LOAD_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source_system, source_table ORDER BY
    target_schema NULLS FIRST, target_table NULLS FIRST, partition_column NULLS FIRST, truncate_load_flag NULLS FIRST,
    del_flg NULLS FIRST, source_columns NULLS FIRST, source_schema NULLS FIRST, rule_id NULLS FIRST) AS place
  FROM replicate_rules WHERE data_load_flag = 'A'),
loads AS (
  SELECT DISTINCT target_schema, target_table, source_table, partition_column AS data_src_nm FROM ranked
  WHERE place = 1 AND source_schema = 'lake' AND target_schema <> '' AND target_table <> ''),
held AS (
  SELECT 'pub_claim_lines' AS source_table, data_src_nm, count(*) AS row_count FROM pub_claim_lines GROUP BY ALL
  UNION ALL SELECT 'pub_member_profiles', data_src_nm, count(*) FROM pub_member_profiles GROUP BY ALL)
SELECT target_schema, target_table, data_src_nm, row_count FROM loads JOIN held USING (source_table, data_src_nm)"""


@dataclass(frozen=True)
class Rule:
    rule_id: int
    source: str
    target_schema: str | None
    target_table: str | None
    slice_value: str | None
    select_list: str | None

    @property
    def target(self) -> tuple[str | None, str | None]:
        return self.target_schema, self.target_table


def selected(source: DataFrame, select_list: str) -> T.StructType:
    """The columns that a select list gives; raises if it cannot be used."""
    return source.select(F.expr(f"struct({select_list})").alias("row")).schema["row"].dataType


def choose_loads(rules: DataFrame, catalog: SourceCatalog, slice_col: str = "data_src_nm"
                 ) -> tuple[dict[Rule, T.StructType], list[tuple[int, str]]]:
    """The rules to load with the columns of each, and the other chosen rules' ids with the reason.

    A slice that several rules bring to one target comes from the greatest rule id; a
    rule whose slice has no rows brings none.
    """
    chosen = [Rule(r.rule_id, f"{r.source_schema}.{r.source_table}", r.target_schema, r.target_table, r.partition_column, r.source_columns)
              for r in winning_rules(rules).collect()]
    loads: dict[Rule, T.StructType] = {}
    unloaded = []
    slices = {name: {row[0] for row in catalog.get(name).select(slice_col).distinct().collect()}
              for name in {rule.source for rule in chosen} if catalog.has(name)}
    taken = set()
    for rule in sorted(chosen, key=lambda rule: rule.rule_id, reverse=True):
        if not (rule.target_schema and rule.target_table):
            reason = "the rule names no target"
        elif rule.slice_value is None:
            reason = "the rule names no slice"
        elif rule.source not in slices:
            reason = f"source table {rule.source} does not exist"
        else:
            try:
                columns = selected(catalog.get(rule.source), rule.select_list or "")
            except (AnalysisException, ParseException) as problem:
                reason = f"the select list fails: {str(problem).splitlines()[0]}"
            else:
                if slice_col not in columns.names:
                    reason = f"the select list drops {slice_col}"
                elif rule.slice_value not in slices[rule.source]:
                    reason = "the slice has no rows"
                elif (rule.target, rule.slice_value) in taken:
                    reason = "a rule with a greater id loads this slice of the target"
                else:
                    taken.add((rule.target, rule.slice_value))
                    loads[rule] = columns
                    continue
        unloaded.append((rule.rule_id, reason))
    return loads, unloaded


def common_types(schemas: list[T.StructType]) -> dict[str, T.DataType]:
    """The type of each column; one that has different types in the schemas is text."""
    types: dict[str, T.DataType] = {}
    for field in (field for schema in schemas for field in schema):
        same = types.get(field.name, field.dataType) == field.dataType
        types[field.name] = field.dataType if same else T.StringType()
    return types


def rows_for_targets(source: DataFrame, loads: dict[Rule, T.StructType], types: dict[str, T.DataType], slice_col: str) -> DataFrame:
    """The rows of each load in one frame, with ``_target`` and NULL for columns that its select list lacks."""
    lists = sorted({rule.select_list for rule in loads})
    schemas = {rule.select_list: columns for rule, columns in loads.items()}
    wanted = source.sparkSession.createDataFrame(
        [(rule.slice_value, ".".join(rule.target), lists.index(rule.select_list)) for rule in loads], "_slice string, _target string, _list int")
    # a row per rule at most, so it can always be broadcast
    paired = source.join(F.broadcast(wanted), F.col(slice_col) == F.col("_slice"))
    rows = paired.select("_target", "_list", *[F.expr(f"struct({text})").alias(f"_row{i}") for i, text in enumerate(lists)])

    def value(name: str) -> F.Column:
        found = F.lit(None).cast(types[name])
        for i, text in enumerate(lists):
            if name in schemas[text].names:
                found = F.when(F.col("_list") == i, F.col(f"_row{i}").getField(name).cast(types[name])).otherwise(found)
        return found.alias(name)

    return rows.select("_target", *[value(name) for name in types])


def initial_load(spark: SparkSession, rules: DataFrame, catalog: SourceCatalog, folder: str, environment: str,
                 slice_col: str = "data_src_nm", batch_col: str = "batch_id") -> tuple[dict[tuple[str, str], CatalogTable], DataFrame]:
    """Load every target of all active rules, as tables ``<environment>_<schema>.<table>`` with files in ``folder``.

    Returns the tables by target schema and name, and the rules that loaded nothing with the reason.
    """
    loads, unloaded = choose_loads(rules, catalog, slice_col)
    types = common_types(list(loads.values())) | {batch_col: T.StringType()}
    written = []
    for number, name in enumerate(sorted({rule.source for rule in loads})):
        own = {rule: columns for rule, columns in loads.items() if rule.source == name}
        used = {c: t for c, t in types.items() if c == batch_col or any(c in columns.names for columns in own.values())}
        rows = rows_for_targets(catalog.get(name), own, used, slice_col)
        rows = with_keys(rows, slice_col, batch_col)
        written.append(f"{folder}/rows-{number}")
        rebalanced(rows, "_target", *KEYS).write.partitionBy("_target", *KEYS).parquet(written[-1])
    tables, fs = {}, FileSystem(spark)
    for target in sorted({rule.target for rule in loads}):
        columns = {c for rule, schema in loads.items() if rule.target == target for c in schema.names} | {batch_col}
        schema, name = target
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{environment}_{schema}` LOCATION '{folder}/{schema}'")
        table = CatalogTable(spark, f"{environment}_{schema}.{name}", slice_col, batch_col, location=f"{folder}/{schema}/{name}")
        table.create(spark.createDataFrame([], T.StructType([T.StructField(c, t) for c, t in types.items() if c in columns])))
        for path in written:
            for part in fs.list_dirs(path):
                if unescaped(spark, part) == ".".join(target):
                    table.attach(f"{path}/{part}")
        tables[target] = table
    reasons = spark.createDataFrame(unloaded, "rule_id long, reason string")
    reasons.write.parquet(f"{folder}/unloaded-rules")
    return tables, reasons


def held_rows(spark: SparkSession, tables: dict[tuple[str, str], CatalogTable]) -> DataFrame:
    """How many rows of each slice every target holds."""
    counts = [table.read().groupBy(table.slice_col).count().select(
        F.lit(schema).alias("target_schema"), F.lit(name).alias("target_table"), table.slice_col, F.col("count").alias("row_count"))
        for (schema, name), table in tables.items()]
    none = spark.createDataFrame([], "target_schema string, target_table string, data_src_nm string, row_count long")
    return reduce(DataFrame.union, counts, none)


def initial_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill a new environment from the rules of every source system; returns what its targets hold."""
    folder = new_run_folder(spark, "initial_load")
    tables = TableFolder(spark, tables_dir)
    environment = "new_" + folder.rsplit("-", 1)[1]
    loaded, _ = initial_load(spark, tables.rules(), SourceCatalog.lake_from_folder(spark, tables), folder, environment)
    return held_rows(spark, loaded)
