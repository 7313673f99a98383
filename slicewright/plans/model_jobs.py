"""Failure model over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewright.operators import failure_model
from slicewright.plans.spec import DEFAULT_RUN
from slicewright.sources.folder import TableFolder


def is_held_out(file_id: F.Column) -> F.Column:
    """Files held out for evaluation: every fifth file id."""
    return F.pmod(file_id, F.lit(5)) == 0


def load_failure_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the outcomes of four files in five; return the failure
    probability of each (configuration, file) pair of the held-out fifth."""
    t = TableFolder(spark, tables_dir)
    outcomes = failure_model.failure_label(t.outcome_log())
    feats = failure_model.item_features(outcomes, t.file_log(), t.config(), t.rules(),
                                        DEFAULT_RUN.known_sources)
    train = feats.where(~is_held_out(F.col("file_id")))
    # One training file in four validates the choice of regularisation.
    validating = F.pmod(F.col("file_id"), F.lit(5)) == 1
    model = failure_model.fit_with_validation(train, validating)
    test_items = (outcomes.where(is_held_out(F.col("file_id")))
                  .select("conf_id", "file_id").distinct())
    test = failure_model.item_features(test_items, t.file_log(), t.config(), t.rules(),
                                       DEFAULT_RUN.known_sources)
    return failure_model.score(model, test).select("conf_id", "file_id", "p_fail")
