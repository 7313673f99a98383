"""Property: the per-file verdict equals a brute-force rollup in Python.

Random outcome rows with dirty statuses, NULLs and ties; the deciding item is
the lowest conf_id, then latest reported_at, largest publish_count, smallest
target_table and smallest message, NULLs last, among items with the verdict's
status.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from slicewright.operators import audit

SCHEMA = ("conf_id long, file_id long, status string, publish_count long, target_table string, "
          "message string, file_name string, reported_at timestamp_ntz")

T0 = dt.datetime(2026, 1, 28, 12, 0, 0)
row = st.tuples(
    st.integers(1, 4), st.integers(1, 3),
    st.sampled_from(["SUCCESS", " SUCCESS", "success ", "FAILED", "failed", None]),
    st.one_of(st.none(), st.integers(0, 3)),
    st.sampled_from(["t1", "t2", "", None]), st.sampled_from(["ok", "boom", "", None]),
    st.sampled_from(["f", None]),
    st.one_of(st.none(), st.integers(0, 2).map(lambda m: T0 + dt.timedelta(minutes=m))))


def brute_force(rows):
    files = {}
    for r in rows:
        files.setdefault(r[1], []).append(r)
    out = {}
    for file_id, items in files.items():
        ok = [r[2] is not None and r[2].strip(" ").upper() == "SUCCESS" for r in items]
        failed = not all(ok)
        pool = [r for r, good in zip(items, ok) if good != failed]

        def key(r):
            conf, _, _, count, table, message, _, at = r
            return ((conf is None, conf or 0), (at is None, -(at - T0).total_seconds() if at else 0),
                    (count is None, -(count or 0)), (table is None, table or ""),
                    (message is None, message or ""))

        best = min(pool, key=key)
        out[file_id] = ("FAILED" if failed else "SUCCESS", best[0], best[3], best[4], best[5],
                        any(ok) and not all(ok), len(items))
    return out


@settings(max_examples=25, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(rows=st.lists(row, min_size=1, max_size=15))
def test_file_verdict_equals_brute_force(spark, rows):
    got = {r.file_id: (r.status, r.conf_id, r.publish_count, r.target_table, r.message, r.mixed,
                       r.items)
           for r in audit.file_verdict(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == brute_force(rows)
