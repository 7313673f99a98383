"""Benchmark passages: the automaton against a brute-force search, and the cleaned texts."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from pyspark.sql import functions as F

from slicewright.llm import decontamination as d

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def words_of(text):
    return WORDS.findall((text or "").translate(LOWER))


def brute_force(text, items, window):
    words, hit, named = words_of(text), set(), set()
    for name, item in items:
        item = words_of(item)
        size = min(window, len(item))
        passages = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else set()
        for at in range(len(words) - size + 1):
            if tuple(words[at:at + size]) in passages:
                hit |= set(range(at, at + size))
                named.add(str(name))
    return len(words), len(hit), sorted(named)


def made_up_tables(spark, seed=3):
    """Invented texts over few words, so that passages repeat and overlap."""
    pick = random.Random(seed)
    text = lambda n: " ".join(pick.choice(["a", "B", "c-d", "é", "7"]) for _ in range(n))
    items = [(i, text(pick.choice([0, 1, 3, 4, 5, 9]))) for i in range(2, 9)] + [(9, None), (2, "B é 7 7 a")]
    docs = [(i, text(pick.choice([0, 1, 4, 30, 80]))) for i in range(60)] + [(60, None), (61, ""), (61, "a"), (None, "a b c")]
    return (spark.createDataFrame(docs, "doc_id long, text string"),
            spark.createDataFrame(items, "item_id long, text string"), docs, items)


@pytest.mark.parametrize("window,block_bytes", [(4, 10**6), (2, 10**6), (4, 40)])
def test_hits_equal_brute_force(spark, window, block_bytes):
    documents, benchmark, docs, items = made_up_tables(spark)
    rows = d.find_leaks(documents, benchmark, window=window, block_bytes=block_bytes).collect()
    got = sorted((str(r.doc_id), r.n_words, sum(b - a + 1 for a, b in r.spans), r["items"]) for r in rows)
    assert got == sorted((str(i), *brute_force(text, items, window)) for i, text in docs)


def test_long_items_only_skip_unknown_pairs(spark):
    item = " ".join(f"w{i}" for i in range(30))
    docs = [(1, f"x {item} y"), (2, item.replace("w15", "z")), (3, " ".join(item.split()[:9])), (4, "w9 " * 50)]
    rows = d.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                        spark.createDataFrame([(5, item)], "item_id long, text string")).collect()
    assert {r.doc_id: r.spans for r in rows} == {1: [[1, 30]], 2: [[0, 14], [16, 29]], 3: [], 4: []}


def test_cleaned_documents(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = [(1, f"Keep this, {item.upper()}! And that stays too, with more words here and there.", 5, "x"),
            (2, item, 5, None), (3, "clean", 5, "y"), (4, None, None, None),
            (5, "here one two three four five " + item + " six seven eight nine ten there and so on", 1, "z")]
    table = spark.createDataFrame(docs, "doc_id long, text string, n_chars long, items string")
    cleaned = d.remove_leaks(table, spark.createDataFrame([(1, item)], "item_id long, text string"))
    rows = {r.doc_id: r for r in cleaned.collect()}
    assert cleaned.columns == table.columns and set(rows) == {1, 3, 4, 5}
    assert rows[1].text == "Keep this, ! And that stays too, with more words here and there."
    assert rows[1].n_chars == len(rows[1].text) and rows[3] == table.where("doc_id = 3").first()
    assert rows[5].text == "here  there and so on"


def test_the_division_of_the_items_changes_nothing(spark):
    """Made-up documents: one nearly all of two items, and one in which a cut brings parts of another item together."""
    first, second = (" ".join(f"{name}{i}" for i in range(20)) for name in "ab")
    docs = [(1, f"{first} own words here {second}", 9), (2, "b0 b1 b2 b3 b4 b5 b6 " + first + " " + " ".join(f"b{i}" for i in range(7, 20)) + " more " * 80, 9),
            (3, "clean", 5), (4, None, None), (5, "", 0)]
    table = spark.createDataFrame(docs, "doc_id long, text string, n_chars long").withColumn("_cut", F.lit("old"))
    items = spark.createDataFrame([(1, first), (2, second)], "item_id long, text string")
    results = [sorted(map(tuple, d.remove_leaks(table, items, block_bytes=size).collect())) for size in (1_000_000, 100, 10)]
    assert results[0] == results[1] == results[2] and [r[0] for r in results[0]] == [2, 3, 4, 5]
    assert "a5" not in results[0][0][1] and "b9" not in results[0][0][1] and results[0][0][2] == len(results[0][0][1])


def test_short_items_leave_clean_texts_alone(spark):
    items = ["Yes", "New York", "one two three four five six seven eight"]
    docs = ["Yes, they moved to New York in May, and yes, they stayed.", "New York!", "yes no", "Yes", "New York is big",
            "they count one two three four five six seven eight and then start again"]
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    cleaned = d.remove_leaks(table, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {r.doc_id: r.text for r in cleaned.collect()} == {
        0: docs[0], 2: docs[2], 4: docs[4], 5: "they count  and then start again"}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert d.find_leaks(docs, none).first().spans == []
    assert d.find_leaks(docs.limit(0), none).count() == 0
    assert d.remove_leaks(docs, none).count() == 1


def test_job_digests_the_items(spark, sf0001):
    rows = d.contamination_job(spark, sf0001).collect()
    items = [tuple(r) for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect()]
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    assert len(rows) == len(texts) and any(r.contaminated for r in rows)
    for r in rows:
        n_words, n_hit, names = brute_force(texts[r.doc_id], items, 10)
        digest = hashlib.sha256(",".join(names).encode()).hexdigest()
        assert tuple(r) == (r.doc_id, n_words, n_hit, len(names), digest, n_hit > 0)
