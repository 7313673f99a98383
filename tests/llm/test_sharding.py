"""Shards: the cuts against a search of all cuts, and the numbering of documents."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from slicewright.llm import sharding


def test_runs_have_the_smallest_capacity():
    pick = random.Random(2)
    for _ in range(200):
        sizes = [pick.choice([0, 1, 2, 5, 9, 30]) for _ in range(pick.randrange(1, 9))]
        shards = pick.randrange(1, 5)
        largest = lambda starts: max(sum(sizes[a:b]) for a, b in zip(starts, [*starts[1:], len(sizes)], strict=True))
        best = min(largest([0, *cuts]) for n in range(min(shards, len(sizes))) for cuts in combinations(range(1, len(sizes)), n))
        starts = sharding.runs(sizes, shards)
        assert starts == sorted(starts) and len(starts) <= shards and largest(starts) == best
    assert sharding.cut([], 3) == []


def test_large_groups_do_not_starve_the_rest():
    found = sharding.cut([10] * 50 + [900] + [10] * 50, 11)
    totals = [found.count(shard) for shard in range(11)]
    assert found[50] == 0 and totals == [1] + [10] * 10


def test_copies_stay_together_and_slots_have_no_gaps(spark):
    rows = [(i, "copy" if i % 3 else f"text {i}") for i in range(600)] + [(None, None), (7, ""), (7, "x"), (7, "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("shard", F.lit("old"))
    got = sharding.with_slots(sharding.assign_shards(table, shards=5, cells=64)).collect()
    assert len(got) == len(rows) and len({r.shard for r in got if r.text == "copy"}) == 1
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert set(slots) <= set(range(5)) and all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert sharding.with_slots(sharding.assign_shards(table.limit(0))).count() == 0


def test_job_balances_bytes(spark, sf001):
    rows = sharding.sharding_job(spark, sf001).collect()
    texts = defaultdict(list)
    for r in spark.read.parquet(f"{sf001}/documents.parquet").collect():
        texts[r.doc_id].append((r.text or "").encode())
    sizes, groups = defaultdict(int), defaultdict(int)
    for r in rows:
        assert any((r.size, r.text_crc32) == (len(t) + 16, zlib.crc32(t)) for t in texts[r.doc_id])
        sizes[r.shard] += r.size
        groups[r.text_crc32] += r.size
    assert len(rows) == sum(map(len, texts.values())) and set(sizes) == set(range(40))
    assert max(sizes.values()) <= sum(sizes.values()) / 40 + max(groups.values())
