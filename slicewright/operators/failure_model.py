"""Predicting whether a work item's load will fail, before running it.

Features come only from facts known before a load: the received file (source
system, name, lateness, size), the configuration (published table, flags) and
the winning replication rule of its published table (present, write mode,
known source, slice).  Nothing from the outcome other than the label is used.

A logistic regression (Spark ML) over one-hot categorical and numeric
features gives calibrated probabilities; training and scoring are ordinary
distributed DataFrame jobs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewright.functions import batch_date, is_success_status, load_mode, utc_date
from slicewright.operators.planning import winning_rules

CATEGORICAL = ["f_system", "c_conf", "c_table", "c_active", "c_load_type", "r_mode",
               "r_target"]
NUMERIC = ["f_name_null", "f_size_null", "f_days_late", "f_pattern_match", "r_has_rule",
           "r_known_source", "r_slice_null"]


def _one_config_per_id(config: DataFrame) -> DataFrame:
    """One configuration row per id (the smallest), so duplicate and
    near-duplicate rows do not multiply outcomes."""
    cols = ["source_system", "active_flag", "source_object_name", "publish_tablename",
            "full_or_incremental_load"]
    best = F.min(F.struct(*[F.col(c) for c in cols])).alias("_c")
    return (config.groupBy("configuration_id").agg(best)
            .select("configuration_id", *[F.col(f"_c.{c}").alias(c) for c in cols]))


def _flag(cond: F.Column) -> F.Column:
    return F.coalesce(cond, F.lit(False)).cast("double")


def item_features(items: DataFrame, file_log: DataFrame, config: DataFrame, rules: DataFrame,
                  known_sources: list[str]) -> DataFrame:
    """Features of (conf_id, file_id) items; other columns of ``items`` are kept."""
    f = file_log.select(
        F.col("file_id").alias("_f_file_id"), F.col("source_system").alias("_f_system"),
        F.col("file_name").alias("_f_name"), F.col("pattern_name").alias("_f_pattern"),
        F.col("file_size_bytes").alias("_f_size"),
        F.datediff(utc_date("received_at"), batch_date("parent_batch_id")).alias("_f_late"))
    c = _one_config_per_id(config)
    win = winning_rules(rules).select(
        F.col("source_system").alias("_r_system"), F.col("source_table").alias("_r_table"),
        F.col("rule_id").alias("_r_id"),
        load_mode("truncate_load_flag", "del_flg").alias("_r_mode"),
        F.concat(F.col("source_schema"), F.lit("."), F.col("source_table")).alias("_r_source"),
        F.col("partition_column").alias("_r_slice"),
        F.concat(F.col("target_schema"), F.lit("."), F.col("target_table")).alias("_r_target"))
    x = items.join(f, items["file_id"] == f["_f_file_id"], "left")
    x = x.join(c, x["conf_id"] == c["configuration_id"], "left")
    x = x.join(win, (x["source_system"] == win["_r_system"])
               & (x["publish_tablename"] == win["_r_table"]), "left")
    return x.select(
        *items.columns,
        F.coalesce(F.col("_f_system"), F.lit("?")).alias("f_system"),
        F.col("conf_id").cast("string").alias("c_conf"),
        F.coalesce(F.col("publish_tablename"), F.lit("?")).alias("c_table"),
        F.coalesce(F.col("active_flag"), F.lit("?")).alias("c_active"),
        F.coalesce(F.col("full_or_incremental_load"), F.lit("?")).alias("c_load_type"),
        F.coalesce(F.col("_r_mode"), F.lit("none")).alias("r_mode"),
        F.coalesce(F.col("_r_target"), F.lit("none")).alias("r_target"),
        _flag(F.col("_f_name").isNull()).alias("f_name_null"),
        _flag(F.col("_f_size").isNull()).alias("f_size_null"),
        # the logarithm keeps the order of long delays and files that came early
        (F.signum(F.coalesce(F.col("_f_late"), F.lit(0)).cast("double"))
         * F.log1p(F.abs(F.coalesce(F.col("_f_late"), F.lit(0))).cast("double"))).alias("f_days_late"),
        _flag(F.col("_f_pattern") == F.col("source_object_name")).alias("f_pattern_match"),
        _flag(F.col("_r_id").isNotNull()).alias("r_has_rule"),
        _flag(F.col("_r_source").isin(*known_sources)).alias("r_known_source"),
        _flag(F.col("_r_id").isNotNull() & F.col("_r_slice").isNull()).alias("r_slice_null"))


def failure_label(outcomes: DataFrame) -> DataFrame:
    return outcomes.withColumn("label", (~is_success_status("status")).cast("double"))


def weighted_rows(features: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Collapse labelled rows to one row per distinct (features, label) with
    its count as weight.  The number of distinct combinations is bounded by
    the feature space, not by the outcome log, so training cost stops
    growing with the data while the fitted model stays the same."""
    return (features.groupBy(*extra, *CATEGORICAL, *NUMERIC, "label")
            .agg(F.count(F.lit(1)).cast("double").alias("weight")))


def feature_encoder(rows: DataFrame) -> PipelineModel:
    """Index and one-hot the categorical features and assemble the vector."""
    index = [f"{c}_ix" for c in CATEGORICAL]
    onehot = [f"{c}_oh" for c in CATEGORICAL]
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=index, handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=index, outputCols=onehot, handleInvalid="keep")
    assembler = VectorAssembler(inputCols=onehot + NUMERIC, outputCol="features")
    return Pipeline(stages=[indexer, encoder, assembler]).fit(rows)


def _regression(reg_param: float) -> LogisticRegression:
    return LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                              regParam=reg_param, elasticNetParam=0.0, maxIter=25)


def log_loss(scored: DataFrame, eps: float = 1e-15) -> float:
    """Mean log loss of ``p_fail`` against ``label`` (weighted when the rows
    carry a ``weight``)."""
    p = F.least(F.greatest(F.col("p_fail"), F.lit(eps)), F.lit(1 - eps))
    y = F.col("label")
    w = F.col("weight") if "weight" in scored.columns else F.lit(1.0)
    loss = -(y * F.log(p) + (1 - y) * F.log(1 - p))
    return scored.agg(F.sum(w * loss) / F.sum(w)).first()[0]


@dataclass
class FailureModel:
    """Feature encoders plus the fitted logistic-regression weights.

    Scoring applies the weights with built-in array expressions, so tasks
    never carry the fitted estimator (or anything it references).
    """

    encoder: PipelineModel
    coefficients: list[float]
    intercept: float

    @classmethod
    def of(cls, encoder: PipelineModel, fitted: LogisticRegressionModel) -> "FailureModel":
        return cls(encoder, [float(c) for c in fitted.coefficients.toArray()],
                   float(fitted.intercept))

    def probability(self, features: F.Column) -> F.Column:
        weights = F.array(*[F.lit(c) for c in self.coefficients])
        products = F.zip_with(vector_to_array(features), weights, lambda x, w: x * w)
        margin = F.aggregate(products, F.lit(self.intercept), lambda acc, v: acc + v)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def fit_with_validation(labelled: DataFrame, is_validation: F.Column,
                        grid: tuple[float, ...] = (0.01, 0.1, 1.0, 100.0)) -> FailureModel:
    """Choose the regularisation with the lowest log loss on the validation
    rows, then refit on all labelled rows.

    Rows are collapsed to weighted feature combinations and encoded once;
    only the regression is refitted per candidate.  The strongest candidate
    is close to the constant base rate, which wins when no feature carries
    signal.
    """
    weighted = weighted_rows(labelled.withColumn("_valid", is_validation), ("_valid",)).cache()
    try:
        encoder = feature_encoder(weighted)
        # Few rows (one per feature combination): one partition keeps each
        # optimiser iteration to a single task.
        encoded = (encoder.transform(weighted).select("_valid", "features", "label", "weight")
                   .coalesce(1).cache())
        train, valid = encoded.where(~F.col("_valid")), encoded.where(F.col("_valid"))

        def validation_loss(reg: float) -> float:
            candidate = FailureModel.of(encoder, _regression(reg).fit(train))
            return log_loss(valid.withColumn("p_fail", candidate.probability(F.col("features"))))

        best = min(grid, key=validation_loss)
        model = FailureModel.of(encoder, _regression(best).fit(encoded))
        encoded.unpersist()
        return model
    finally:
        weighted.unpersist()


def score(model: FailureModel, features: DataFrame) -> DataFrame:
    """``p_fail`` for each feature row."""
    encoded = model.encoder.transform(features)
    return encoded.withColumn("p_fail", model.probability(F.col("features")))
