"""Language identification: held-out accuracy, undecided texts and the filter itself."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from slicewright.llm import language


def small(spark):
    """Made-up texts of two languages without common letters."""
    rows = [(f"abcd bcda cdab {'abcd ' * i}", "one") for i in range(5)] + [(f"éfgh fghé {'ghéf ' * i}", "two") for i in range(4)]
    return language.fit(spark.createDataFrame([*rows, (None, "one"), ("zzzz", None)], "text string, lang string"))


def test_undecided_and_odd_texts(spark):
    texts = [None, "", "12 34 !?", "ABCD!", "fghé " * 3, "a", "é", "qqqq wwww", "abcd " * 300_000]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, lang_pred string")
    rows = language.identify(table, small(spark)).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows] == ["und", "und", "und", "one", "two", "one", "one", "one", "one"]
    assert [r.lang_score for r in rows[:3]] == [0, 0, 0] and all(0 <= r.lang_score <= 1 for r in rows)
    assert rows[8].lang_share > 0.99 and rows[5].lang_share is None


def test_digits_of_any_kind_are_no_letters(spark):
    texts = ["10²", "½ 3/4", "٣٤", "Ⅷ", "é"]
    rows = language.identify(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), small(spark)).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in rows] == [True] * 4 + [False]


def test_rejected_documents_go(spark):
    rows = [(1, "abcd bcda", None), (2, "77", "one"), (3, None, "one"), (4, "qqqqwwww" * 5, "two"), (5, "fghé", "two"), (5, "fghé", "two")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = language.keep_identified(table, small(spark))
    assert kept.columns == table.columns
    assert sorted(map(tuple, kept.collect())) == [(1, "abcd bcda", "one"), rows[4], rows[5]]


def test_shares_do_not_depend_on_pieces(spark, monkeypatch):
    known, texts = small(spark), pa.array(["abcd bcda fghé " * 40, None, "éfgh", "cdab " * 9])
    whole = language.shares(texts, known)
    monkeypatch.setattr(language, "PIECE", 37)
    for a, b in zip(whole, language.shares(texts, known), strict=True):
        assert np.allclose(a, b)


def test_many_languages(spark):
    """Seventy made-up languages, each with letters of its own."""
    texts = ["".join(chr(0x4E00 + 50 * i + k) for k in range(20)) for i in range(70)]
    table = spark.createDataFrame([(f"{text} {'x' * n}", f"l{i:02}") for i, text in enumerate(texts) for n in range(2)], "text string, lang string")
    rows = language.identify(table, language.fit(table)).collect()
    assert len(rows) == 140 and all(r.lang_pred == r.lang and r.lang_share > 0.9 for r in rows)


def test_no_language(spark):
    table = spark.createDataFrame([(1, "abcd", None), (2, None, None)], "doc_id long, text string, lang string")
    for labelled in (table, table.limit(0)):
        known = language.fit(labelled)
        assert [tuple(r)[3:] for r in language.identify(table, known).collect()] == [("und", 0.0, None)] * 2
        assert language.keep_identified(table, known).count() == 0


def test_held_out_accuracy(spark, sf001):
    result = language.language_job(spark, sf001).where("held_out")
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    right = result.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98
