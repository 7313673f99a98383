"""Vector codes against plain clustering that compares every part with every entry each round."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from slicewright.llm import codes


def plain_codes(rows, parts=4, entries=256, rounds=4):
    """Rows of (id, label, vector) with whole results in plain integers."""
    kept = [(i, label, [math.floor(1024 * x) for x in v]) for i, label, v in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][2]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, _, v in kept]
    first = sorted(range(len(kept)), key=lambda i: (kept[i][0] is None, kept[i][0] or 0, kept[i][2]))[:entries]
    books = [[cut[i][p] for i in first] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members = defaultdict(list)
            for vector in cut:
                members[nearest(vector[p], books[p])[1]].append(vector[p])
            for k, own in members.items():
                books[p][k] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    found = [[nearest(vector[p], books[p]) for p in range(parts)] for vector in cut]
    return [(i, [k for _, k in f], [d for d, _ in f]) for (i, _, _), f in zip(kept, found, strict=True)], books


def test_active_entries_give_what_a_whole_comparison_gives():
    draw = np.random.default_rng(3)
    for _ in range(200):
        points, old = draw.integers(-3, 4, (60, 2)), draw.integers(-3, 4, (9, 2))
        code, distance = np.zeros(60, np.int64), np.zeros(60, np.int64)
        codes.reassign(points, old, np.ones(9, bool), code, distance)
        new = np.where(draw.random((9, 1)) < 0.4, draw.integers(-3, 4, (9, 2)), old)
        codes.reassign(points, new, (new != old).any(axis=1), code, distance)
        whole = ((points[:, None] - new) ** 2).sum(axis=2)
        assert (code == whole.argmin(axis=1)).all() and (distance == whole.min(axis=1)).all()


def test_large_numbers_stay_exact():
    points, entries = np.array([[2 ** 28 + 1, 5]]), np.array([[-2 ** 28, 5], [2 ** 28, 4]])
    assert codes.squared_distances(points, entries).tolist() == [[(2 ** 29 + 1) ** 2, 2]]


def test_odd_rows_equal_the_plain_result(spark):
    pick = random.Random(5)
    rows = [(i, i % 3, [pick.choice([-0.5, -0.001, 0.0, 0.25, pick.random()]) for _ in range(8)]) for i in range(400)]
    rows += [(500 + i, None, [0.1] * 8) for i in range(300)]  # copies
    rows += [(900, 1, None), (901, 1, [None] + [0.0] * 7), (902, 1, [math.nan] * 8), (903, 1, [math.inf] * 8), (None, 2, [0.3] * 8), (7, 2, [0.9] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").repartition(5)
    exact = [(r.vec_id, r.label, r.embedding) for r in table.collect()]
    short = spark.createDataFrame([(-1, 1, [0.1]), (-2, 1, [])], table.schema)
    state, books = codes.learn_codes(table.union(short).withColumn("codes", F.lit("old")), entries=20)
    expected, expected_books = plain_codes(exact, entries=20)
    assert [book.tolist() for book in books] == expected_books
    assert Counter(map(repr, ((r.vec_id, r.codes, r.distances) for r in state.collect()))) == Counter(map(repr, expected))
    state, books = codes.learn_codes(table.limit(0))
    assert state.count() == 0 and books == []


def test_job_equals_the_plain_result(spark, sf0001):
    rows = [(r.vec_id, r.label, r.embedding) for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()]
    expected, books = plain_codes(rows)
    labels, errors = {i: label for i, label, _ in rows}, Counter()
    for i, _, distances in expected:
        errors[labels[i]] += sum(distances)
    sha = codes.digest([np.array(book) for book in books])
    assert sorted(map(tuple, codes.codes_job(spark, sf0001).collect())) == sorted(
        (i, bytes(code).hex(), sum(distances), errors[labels[i]], sha) for i, code, distances in expected)
