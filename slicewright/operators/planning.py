"""Planning: which files await a load, with which configuration and rule.

A file is *eligible* when a ledger row of its batch says it was published
(``published_status`` exactly ``SUCCESS``) and curated (``SUCCESS`` once
space-trimmed) but not yet loaded (load status NULL or, trimmed, not
``SUCCESS``).  Each eligible (file, ledger row) pair becomes one *work item*
per distinct active configuration of the file's object.  Each work item then
gets the winning active replication rule of its published table, and from it a
source, a target, a slice, a select list and a write mode.

The work list is one DataFrame plan: the file log joins the ledger on
(batch, file id) and the small, de-duplicated configuration relation is
joined by (source system, object name), which Spark broadcasts when its
measured size is under the broadcast threshold and shuffles otherwise.  Hot
objects (one object may receive a quarter of all files) therefore never
concentrate in one task on the broadcast path, and adaptive skew-join
splitting covers the shuffled one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slicewright.functions import (
    database_name,
    file_stem,
    load_mode,
    strip_whitespace,
    target_name,
)
from slicewright.functions.flags import FAILED

# Configuration columns that identify a distinct configuration (all but the
# active flag), in the order the work list reports them.
CONFIG_COLUMNS = [
    "source_object_name", "configuration_id", "file_name", "domain", "sub_domain",
    "curated_tablename", "publish_tablename", "source_system", "primary_key",
    "full_or_incremental_load", "publish_path", "curated_path",
]

# Order that picks the single winning rule of a published table.
RULE_ORDER = [
    "target_schema", "target_table", "partition_column", "truncate_load_flag", "del_flg",
    "source_columns", "source_schema", "rule_id",
]

PENDING_WORK_COLUMNS = [
    "file_name", "file_id", "parent_batch_id", "domain", "sub_domain", "source_object_name",
    "src_curated_tablename", "primary_key", "publish_tablename", "source_system",
    "pt_file_name", "configuration_id", "full_or_incremental_load", "row_num",
    "publish_path", "curated_path", "published_location",
]


# --------------------------------------------------------------------------
# Eligibility
# --------------------------------------------------------------------------
def pending_ledger_condition() -> Column:
    """Published, curated and not yet loaded, as the ledger records it."""
    load = F.col("load_status")
    return ((F.col("published_status") == F.lit("SUCCESS"))
            & (F.trim(F.col("curated_status")) == F.lit("SUCCESS"))
            & (load.isNull() | (F.trim(load) != F.lit("SUCCESS"))))


def eligible_pairs(file_log: DataFrame, ledger: DataFrame, source_system: str | None = None,
                   batch: str | None = None) -> DataFrame:
    """(file, pending ledger row) pairs, joined on batch and file id.

    Keeps every file-log column and adds ``log_id``, ``data_source`` and
    ``published_location`` of the ledger row.  The system and batch filters
    reach both Parquet scans.
    """
    f = file_log
    led = ledger.where(pending_ledger_condition())
    if source_system is not None:
        f = f.where(F.col("source_system") == F.lit(source_system))
    if batch is not None:
        f = f.where(F.col("parent_batch_id") == F.lit(batch))
        led = led.where(F.col("batch_id") == F.lit(batch))
    led = led.select(F.col("batch_id").alias("_l_batch_id"), F.col("file_id").alias("_l_file_id"),
                     "log_id", "data_source", "published_location")
    joined = f.join(led, (f["parent_batch_id"] == led["_l_batch_id"])
                    & (f["file_id"] == led["_l_file_id"]), "inner")
    return joined.drop("_l_batch_id", "_l_file_id")


def eligible_files(file_log: DataFrame, ledger: DataFrame, source_system: str | None = None,
                   batch: str | None = None) -> DataFrame:
    """File-log rows with at least one pending ledger row (each file once)."""
    f = file_log
    led = ledger.where(pending_ledger_condition())
    if source_system is not None:
        f = f.where(F.col("source_system") == F.lit(source_system))
    if batch is not None:
        f = f.where(F.col("parent_batch_id") == F.lit(batch))
        led = led.where(F.col("batch_id") == F.lit(batch))
    led = led.select(F.col("batch_id").alias("_l_batch_id"), F.col("file_id").alias("_l_file_id"))
    return f.join(led, (f["parent_batch_id"] == led["_l_batch_id"])
                  & (f["file_id"] == led["_l_file_id"]), "left_semi")


# --------------------------------------------------------------------------
# Configurations
# --------------------------------------------------------------------------
def active_configs(config: DataFrame, source_system: str | None = None) -> DataFrame:
    """Distinct active configurations (``active_flag`` exactly ``A``), compared
    over every column but the flag, before any trimming."""
    c = config.where(F.col("active_flag") == F.lit("A"))
    if source_system is not None:
        c = c.where(F.col("source_system") == F.lit(source_system))
    return c.select(*CONFIG_COLUMNS).distinct()


def ranked_configs(configs: DataFrame) -> DataFrame:
    """Number configurations 1..n within (object, file pattern) by id.

    Configurations sharing an id are ordered by their remaining columns so
    that the numbering is deterministic.
    """
    order = [F.col("configuration_id")] + [
        F.col(c).asc_nulls_first() for c in CONFIG_COLUMNS
        if c not in ("source_object_name", "configuration_id", "file_name", "source_system")]
    w = Window.partitionBy("source_object_name", "file_name").orderBy(*order)
    return configs.withColumn("row_num", F.row_number().over(w))


def _config_side(configs: DataFrame) -> DataFrame:
    return configs.select(
        F.col("source_object_name"), F.col("configuration_id"),
        F.col("file_name").alias("pt_file_name"), F.col("domain").alias("_c_domain"),
        F.col("sub_domain").alias("_c_sub_domain"), F.col("curated_tablename"),
        F.col("publish_tablename"), F.col("source_system").alias("_c_source_system"),
        F.col("primary_key"), F.col("full_or_incremental_load"), F.col("publish_path"),
        F.col("curated_path"), *([F.col("row_num")] if "row_num" in configs.columns else []))


def _pair_with_configs(pairs: DataFrame, configs: DataFrame) -> DataFrame:
    cfg = _config_side(configs)
    return pairs.join(cfg, (pairs["source_system"] == cfg["_c_source_system"])
                      & (pairs["pattern_name"] == cfg["source_object_name"]), "inner")


# --------------------------------------------------------------------------
# Work items
# --------------------------------------------------------------------------
def pending_work(file_log: DataFrame, ledger: DataFrame, config: DataFrame,
                 source_system: str, batch: str, with_log_id: bool = False) -> DataFrame:
    """The work items of one run, in the 17 reported columns.

    One row per (eligible file, pending ledger row, distinct active
    configuration of the file's object).  Files without configuration drop
    out.  File name, domain, sub-domain and curated table are space-trimmed.
    """
    pairs = eligible_pairs(file_log, ledger, source_system, batch)
    work = _pair_with_configs(pairs, ranked_configs(active_configs(config, source_system)))
    cols = [
        F.trim(F.col("file_name")).alias("file_name"), F.col("file_id"),
        F.col("parent_batch_id"), F.trim(F.col("_c_domain")).alias("domain"),
        F.trim(F.col("_c_sub_domain")).alias("sub_domain"), F.col("source_object_name"),
        F.trim(F.col("curated_tablename")).alias("src_curated_tablename"),
        F.col("primary_key"), F.col("publish_tablename"),
        F.col("_c_source_system").alias("source_system"), F.col("pt_file_name"),
        F.col("configuration_id"), F.col("full_or_incremental_load"),
        F.col("row_num").cast("int").alias("row_num"), F.col("publish_path"),
        F.col("curated_path"), F.col("published_location"),
    ]
    if with_log_id:
        cols.append(F.col("log_id"))
    return work.select(*cols)


def pending_work_all(file_log: DataFrame, ledger: DataFrame, config: DataFrame) -> DataFrame:
    """Work items of every source system and batch at once (bulk backlog)."""
    pairs = eligible_pairs(file_log, ledger)
    work = _pair_with_configs(pairs, active_configs(config))
    return work.select("source_system", "parent_batch_id", "file_id", "log_id",
                       "configuration_id", "publish_tablename", "published_location")


def load_backlog(file_log: DataFrame, ledger: DataFrame, config: DataFrame) -> DataFrame:
    """Per (source system, batch): eligible files, work items, and eligible
    files without any configuration.

    Work items are counted without materialising the file x configuration
    product: each pair joins the number of configurations of its object.
    """
    pairs = eligible_pairs(file_log, ledger)
    counts = (active_configs(config).groupBy("source_system", "source_object_name")
              .agg(F.count(F.lit(1)).alias("_n_configs"))
              .withColumnRenamed("source_system", "_c_source_system"))
    joined = pairs.join(counts, (pairs["source_system"] == counts["_c_source_system"])
                        & (pairs["pattern_name"] == counts["source_object_name"]), "left")
    return (joined.groupBy(F.col("source_system"), F.col("parent_batch_id").alias("batch_id"))
            .agg(F.countDistinct("file_id").alias("eligible_files"),
                 F.sum(F.coalesce(F.col("_n_configs"), F.lit(0))).cast("long").alias("work_items"),
                 F.countDistinct(F.when(F.col("_n_configs").isNull(), F.col("file_id")))
                 .alias("files_without_config")))


def files_without_config(file_log: DataFrame, ledger: DataFrame, config: DataFrame) -> DataFrame:
    """Eligible files that no active configuration matches, so planning drops
    them silently (upper-cased or unknown patterns)."""
    files = eligible_files(file_log, ledger)
    keys = (config.where(F.col("active_flag") == F.lit("A"))
            .select(F.col("source_system").alias("_c_system"),
                    F.col("source_object_name").alias("_c_object")).distinct())
    missing = files.join(keys, (files["source_system"] == keys["_c_system"])
                         & (files["pattern_name"] == keys["_c_object"]), "left_anti")
    return missing.select("file_id", "source_system", "parent_batch_id", "pattern_name")


# --------------------------------------------------------------------------
# Rules
# --------------------------------------------------------------------------
def active_rules(rules: DataFrame, source_system: str | None = None) -> DataFrame:
    r = rules.where(F.col("data_load_flag") == F.lit("A"))
    if source_system is not None:
        r = r.where(F.col("source_system") == F.lit(source_system))
    return r


def winning_rules(rules: DataFrame, source_system: str | None = None) -> DataFrame:
    """One active rule per (source system, published table).

    The winner is the smallest by ``RULE_ORDER`` with NULLs first, found with
    a partial aggregation (``min`` of a struct) rather than a sort of every
    group.  Also reports how many active rules the pair has.
    """
    r = active_rules(rules, source_system)
    best = F.min(F.struct(*[F.col(c) for c in RULE_ORDER])).alias("_best")
    agg = (r.groupBy("source_system", "source_table")
           .agg(best, F.count(F.lit(1)).alias("active_rules")))
    return agg.select("source_system", "source_table",
                      *[F.col(f"_best.{c}").alias(c) for c in RULE_ORDER], "active_rules")


def rule_conflicts(rules: DataFrame) -> DataFrame:
    """Published tables with two or more active rules for one source system."""
    r = active_rules(rules)
    target = F.concat(F.col("target_schema"), F.lit("."), F.col("target_table"))
    return (r.groupBy("source_system", "source_table")
            .agg(F.count(F.lit(1)).alias("active_rules"),
                 F.array_sort(F.collect_set(target)).alias("targets"),
                 F.array_sort(F.collect_set(F.col("partition_column"))).alias("slices"))
            .where(F.col("active_rules") >= 2))


def rule_load_mode(rules: DataFrame) -> DataFrame:
    """The write mode of every rule (NULL: the rule cannot be loaded)."""
    return rules.select("rule_id", "truncate_load_flag", "del_flg",
                        load_mode("truncate_load_flag", "del_flg").alias("mode"))


def target_names(rules: DataFrame, base: str, environments: list[str]) -> DataFrame:
    """Each rule's qualified target name in several environments."""
    envs = F.array(*[F.struct(F.lit(e).alias("environment"),
                              F.lit(database_name(base, e)).alias("database_name"))
                     for e in environments])
    exploded = rules.select("rule_id", "target_schema", "target_table",
                            F.explode(envs).alias("_env"))
    return exploded.select(
        "rule_id", F.col("_env.environment").alias("environment"),
        F.col("_env.database_name").alias("database_name"),
        F.concat(F.col("_env.database_name"), F.lit("."), F.col("target_schema"), F.lit("."),
                 F.col("target_table")).alias("target_name"))


def _blank(name: str) -> Column:
    return F.col(name).isNull() | (F.col(name) == F.lit(""))


def invalid_rules(rules: DataFrame, known_sources: list[str]) -> DataFrame:
    """Active rules with problems that would make their loads fail."""
    r = active_rules(rules)
    source = F.concat(F.col("source_schema"), F.lit("."), F.col("source_table"))
    problems = F.array(
        F.when(load_mode("truncate_load_flag", "del_flg").isNull(), F.lit("no_mode")),
        F.when(F.col("partition_column").isNull(), F.lit("null_slice")),
        F.when(~F.coalesce(source.isin(*known_sources), F.lit(False)), F.lit("missing_source")),
        F.when(_blank("target_schema") | _blank("target_table"), F.lit("no_target")))
    kept = F.array_sort(F.filter(problems, lambda p: p.isNotNull()))
    return (r.select("rule_id", "source_system", "source_table", kept.alias("problems"))
            .where(F.size("problems") > 0))


def config_without_rule(config: DataFrame, rules: DataFrame) -> DataFrame:
    """Active configurations whose published table has no active rule for
    their source system (a NULL table never matches and is reported)."""
    cfg = (config.where(F.col("active_flag") == F.lit("A"))
           .select("configuration_id", "source_system", "publish_tablename").distinct())
    r = active_rules(rules).select(F.col("source_system").alias("_r_system"),
                                   F.col("source_table").alias("_r_table"))
    return cfg.join(r, (cfg["source_system"] == r["_r_system"])
                    & (cfg["publish_tablename"] == r["_r_table"]), "left_anti")


def config_duplicates(config: DataFrame) -> DataFrame:
    """Configuration ids occurring in several rows: exact copies or conflicts.

    Distinct rows are counted with a two-level aggregation (distinct, then
    count), which treats NULLs as equal and never gathers a group in one task.
    """
    counts = config.groupBy("configuration_id").agg(F.count(F.lit(1)).alias("row_count"))
    distinct_rows = (config.distinct().groupBy("configuration_id")
                     .agg(F.count(F.lit(1)).alias("distinct_rows")))
    return (counts.where(F.col("row_count") > 1).join(distinct_rows, "configuration_id")
            .select("configuration_id", "row_count", "distinct_rows",
                    (F.col("distinct_rows") > 1).alias("conflicting")))


# --------------------------------------------------------------------------
# Load plan
# --------------------------------------------------------------------------
def attach_rules(work: DataFrame, rules: DataFrame, source_system: str) -> DataFrame:
    """Left-join each work item to its winning rule (NULL rule columns when
    its published table has none)."""
    win = winning_rules(rules, source_system)
    win = win.select(*[F.col(c).alias(f"rule_{c}") if c in ("source_system", "del_flg") else F.col(c)
                       for c in win.columns])
    return work.join(win, (work["source_system"] == win["rule_source_system"])
                     & (work["publish_tablename"] == win["source_table"]), "left")


def load_plan(work: DataFrame, rules: DataFrame, source_system: str, base: str,
              environment: str) -> DataFrame:
    """Each work item with its rule, source, target, slice, select list, mode,
    file stem and cleaned location."""
    planned = attach_rules(work, rules, source_system)
    return planned.select(
        "file_id", "configuration_id", "publish_tablename", "rule_id", "source_schema",
        "source_table",
        target_name(base, environment, "target_schema", "target_table").alias("target_name"),
        F.col("partition_column").alias("slice"), F.col("source_columns").alias("select_list"),
        load_mode("truncate_load_flag", "rule_del_flg").alias("mode"),
        file_stem("file_name").alias("file_stem"),
        strip_whitespace("published_location").alias("location"),
        F.col("target_table"), F.col("file_name"), F.col("published_location"))


LOAD_PLAN_COLUMNS = ["file_id", "configuration_id", "publish_tablename", "rule_id",
                     "source_schema", "source_table", "target_name", "slice", "select_list",
                     "mode", "file_stem", "location"]


def invalid_reason(known_sources: list[str]) -> Column:
    """First reason that fails a planned item before any load, or NULL."""
    source = F.concat(F.col("source_schema"), F.lit("."), F.col("source_table"))
    return (F.when(F.col("rule_id").isNull(), F.lit("no_rule"))
            .when(F.col("file_name").isNull(), F.lit("null_file_name"))
            .when(F.col("published_location").isNull(), F.lit("null_location"))
            .when(F.col("slice").isNull(), F.lit("null_slice"))
            .when(F.col("mode").isNull(), F.lit("no_mode"))
            .when(~F.coalesce(source.isin(*known_sources), F.lit(False)), F.lit("missing_table")))


def invalid_work_items(plan: DataFrame, known_sources: list[str]) -> DataFrame:
    """Planned items that must fail before any load, with the first reason."""
    return (plan.withColumn("reason", invalid_reason(known_sources))
            .where(F.col("reason").isNotNull())
            .select("file_id", "configuration_id", "publish_tablename", "reason"))


def unmapped_work(work: DataFrame, rules: DataFrame, source_system: str) -> DataFrame:
    """Work items whose published table has no active rule: FAILED with count
    0 and empty target and message.  Repeated items stay repeated."""
    r = active_rules(rules, source_system).select(F.col("source_table").alias("_r_table"))
    missing = work.join(r, work["publish_tablename"] == r["_r_table"], "left_anti")
    return missing.select("file_id", "configuration_id", "publish_tablename",
                          F.lit(FAILED).alias("status"), F.lit(0).cast("long").alias("publish_count"),
                          F.lit("").alias("target_table"), F.lit("").alias("message"))


def distinct_loads(work: DataFrame, rules: DataFrame, source_system: str) -> DataFrame:
    """The published tables a run must load, each once, with its winning
    rule, mode and the number of work items and files sharing the result."""
    planned = attach_rules(work, rules, source_system).where(F.col("rule_id").isNotNull())
    return (planned.groupBy("publish_tablename")
            .agg(F.first("rule_id").alias("rule_id"),
                 F.first(load_mode("truncate_load_flag", "rule_del_flg")).alias("mode"),
                 F.count(F.lit(1)).alias("work_items"),
                 F.countDistinct("file_id").alias("files")))


def file_stems(file_log: DataFrame) -> DataFrame:
    return file_log.select("file_id", F.trim("file_name").alias("trimmed"),
                           file_stem("file_name").alias("file_stem"))


def clean_locations(ledger: DataFrame) -> DataFrame:
    loc = strip_whitespace("published_location")
    return ledger.select("log_id", loc.alias("location"),
                         (loc != F.col("published_location")).alias("changed"))
