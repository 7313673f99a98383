"""Physical plans, approximate reports and the current views."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from slicewright.operators import planning, publish, reports
from slicewright.plans import audit_jobs, control_jobs, model_jobs, payload_jobs
from slicewright.sources.folder import TableFolder


def plan_text(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    spark = df.sparkSession
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_filters_and_columns_reach_the_scan(spark, sf001):
    t = TableFolder(spark, sf001)
    work = planning.pending_work(t.file_log(), t.ledger(), t.config(), "crm", "2026012801")
    text = plan_text(work)
    assert "EqualTo(source_system,crm)" in text
    assert "EqualTo(parent_batch_id,2026012801)" in text
    assert "EqualTo(batch_id,2026012801)" in text
    assert "EqualTo(active_flag,A)" in text
    counted = publish.filter_slice(t.read("pub_claim_lines"), "east").select("data_src_nm")
    assert "ReadSchema: struct<data_src_nm:string>" in plan_text(counted)


def test_no_python_udf_in_any_query_plan(spark, sf001):
    jobs = [control_jobs.load_plan_job, control_jobs.load_backlog_job, audit_jobs.file_verdict_job,
            audit_jobs.record_count_outliers_job, payload_jobs.publish_impact_job,
            payload_jobs.current_claim_lines_job, payload_jobs.reconcile_slice_counts_job]
    for job in jobs:
        text = plan_text(job(spark, sf001))
        assert "PythonUDF" not in text and "EvalPython" not in text


def test_distinct_members_estimate_within_five_percent(spark, sf001):
    claims = TableFolder(spark, sf001).read("pub_claim_lines")
    est = {r.data_src_nm: (r.distinct_members, r.row_count)
           for r in reports.approx_distinct_members_by_slice(claims).collect()}
    exact = {r.data_src_nm: (r.d, r.n) for r in claims.groupBy("data_src_nm").agg(
        F.countDistinct("member_id").alias("d"), F.count(F.lit(1)).alias("n")).collect()}
    assert est.keys() == exact.keys()
    for k, (d, n) in exact.items():
        assert est[k][1] == n
        assert abs(est[k][0] - d) <= 0.05 * d


def test_quantiles_are_observed_values_within_one_percent_rank(spark, sf001):
    ledger = TableFolder(spark, sf001).ledger()
    got = audit_jobs.approx_load_count_quantiles_job(spark, sf001).collect()
    rows = ledger.where((F.trim("load_status") == "SUCCESS") & F.col("load_record_count").isNotNull())
    for r in got:
        cond = (F.col("data_source").isNull() if r.data_source is None
                else F.col("data_source") == r.data_source)
        values = sorted(x[0] for x in rows.where(cond).select("load_record_count").collect())
        n = len(values)
        assert r.loads == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_heavy_members_match_brute_force(spark, sf001):
    claims = TableFolder(spark, sf001).read("pub_claim_lines")
    n = claims.count()
    counts = {r.member_id: r[1] for r in claims.groupBy("member_id").count().collect()}
    want = {m: c for m, c in counts.items() if c >= 0.01 * n}
    got = {r.member_id: r.lines for r in payload_jobs.approx_heavy_members_job(spark, sf001).collect()}
    assert got == want


def brute_force_current(rows, key):
    """Per key, every version tied for latest by the documented order
    (greatest batch with NULL lowest, latest time, tombstone first); keys
    whose winners are tombstones are dropped."""
    def rank(r):
        return (r["batch_id"] is not None, r["batch_id"] or "", r["published_at"],
                r["del_flg"] == "1")
    best = {}
    for r in rows:
        top = best.get(r[key])
        if top is None or rank(r) > rank(top[0]):
            best[r[key]] = [r]
        elif rank(r) == rank(top[0]):
            top.append(r)
    return {k: v for k, v in best.items() if v[0]["del_flg"] != "1"}


def test_current_view_matches_brute_force(spark):
    random.seed(7)
    rows = []
    for i in range(400):
        rows.append({"member_id": random.randint(1, 60),
                     "batch_id": random.choice(["B1", "B2", "B3", None]),
                     "published_at": random.choice([1, 2, 3]),
                     "del_flg": random.choice(["0", "1", None, "Y"]),
                     "note": f"n{i}"})
    df = spark.createDataFrame(rows, "member_id long, batch_id string, published_at long, "
                                     "del_flg string, note string")
    got = {r.member_id: r for r in reports.current_view(df, "member_id").collect()}
    want = brute_force_current(rows, "member_id")
    assert set(got) == set(want)
    for k, tied in want.items():
        assert got[k].note in {r["note"] for r in tied}


def test_failure_model_beats_the_quality_bar(spark, sf001):
    t = TableFolder(spark, sf001)
    # A publish first, as in a batch run sharing the session with the model.
    payload_jobs.publish_batch_members_job(spark, sf001).count()
    p = model_jobs.load_failure_model_job(spark, sf001)
    labelled = t.outcome_log().withColumn(
        "y", (~F.coalesce(F.upper(F.trim("status")) == "SUCCESS", F.lit(False))).cast("double"))
    held = model_jobs.is_held_out(F.col("file_id"))
    train_rate = labelled.where(~held).agg(F.avg("y")).first()[0]
    test = labelled.where(held).join(p, ["conf_id", "file_id"])
    pairs = labelled.where(held).select("conf_id", "file_id").distinct().count()
    assert p.count() == pairs
    assert p.where((F.col("p_fail") < 0) | (F.col("p_fail") > 1)).count() == 0
    eps = 1e-15
    pf = F.least(F.greatest(F.col("p_fail"), F.lit(eps)), F.lit(1 - eps))
    stats = test.select(
        F.avg("y").alias("rate"), F.avg("p_fail").alias("mean_p"),
        F.avg(-(F.col("y") * F.log(pf) + (1 - F.col("y")) * F.log(1 - pf))).alias("ll"),
        F.avg(-(F.col("y") * math.log(train_rate) + (1 - F.col("y")) * math.log(1 - train_rate)))
        .alias("ll0")).first()
    assert stats.ll <= stats.ll0 + 0.01
    assert abs(stats.mean_p - stats.rate) <= 0.02


@pytest.mark.parametrize("job", [payload_jobs.current_claim_lines_job,
                                 payload_jobs.current_member_profiles_job])
def test_current_views_keep_one_row_per_key(spark, sf001, job):
    df = job(spark, sf001)
    key = df.columns[0]
    assert df.count() == df.select(key).distinct().count()
    assert df.where(F.col("del_flg") == "1").count() == 0
