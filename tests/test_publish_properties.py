"""Property: publishing to a partitioned table equals the pure definition.

Random small source and target tables (NULL slices, batches and flags,
repeated rows) are published in every mode; the table read back must equal,
as a bag, the target minus the deleted rows plus the inserted rows, and the
reported row count must equal the inserted rows.
"""

from __future__ import annotations

import itertools
import uuid
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from slicewright.functions.flags import BATCH, FULL, PURGE
from slicewright.operators import publish
from slicewright.sources.filetable import FileTable

SCHEMA = "id long, del_flg string, data_src_nm string, batch_id string"

slices = st.sampled_from(["east", "west", "East", " east", None])
batches = st.sampled_from(["B1", "B2", "B3", None])
flags = st.sampled_from(["0", "1", "Y", None])
rows = st.lists(st.tuples(st.integers(1, 6), flags, slices, batches), max_size=12)

_ids = itertools.count()


@settings(max_examples=6, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(source=rows, target=rows, mode=st.sampled_from([FULL, BATCH, PURGE]))
def test_table_publish_equals_definition(spark, tmp_path, source, target, mode):
    src = spark.createDataFrame(source, SCHEMA)
    tgt = spark.createDataFrame(target, SCHEMA)
    want = Counter(tuple(r) for r in publish.publish_result(
        tgt, publish.filter_slice(src, "east"), mode, "east", "B2").collect())
    table = FileTable(spark, str(tmp_path / f"t{next(_ids)}-{uuid.uuid4().hex[:6]}"))
    table.create(tgt)
    written = publish.publish_to_table(table, publish.filter_slice(src, "east"), mode, "east",
                                       "B2")
    got = Counter(tuple(r) for r in table.read().collect())
    assert got == want
    inserted = [r for r in source if r[2] == "east" and (mode == FULL or r[3] == "B2")]
    assert written == len(inserted)
