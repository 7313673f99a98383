"""Language identification with a bit-sliced Bloom filter of letter sequences.

The filter has one row of bits per slot and one bit per language in it, in as many
words of 64 bits as the languages need.  The
slots of a sequence, combined with AND, give all languages that contain it at
once.  A text counts, for each language, how many of its sequences the language
contains; the share expected from false positives is taken off, and the largest
share decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewright.llm.tables import read_table, small_batches
from slicewright.llm.tokens import by_size
from slicewright.llm.words import BASE, PIECE, PUNCTUATION, mix

GRAM = 4  # bytes
HASHES = 3
SLOT_BITS = 20
TEXTS_PER_LANGUAGE = 2_000  # about as many are learned from
MIN_TEXTS = 2  # a sequence belongs to a language if so many of its texts hold it
MIN_SHARE = 0.2
UNKNOWN = "und"


class LanguageFilter(NamedTuple):
    languages: list[str]  # the first is the most frequent
    slots: np.ndarray  # uint64; row i // 64 has bit i % 64 for language i

    def false_positives(self) -> np.ndarray:
        """Of each language, the share of unknown sequences that it seems to contain."""
        return np.array([bit_of(self.slots, i).mean() ** HASHES for i in range(len(self.languages))])


def bit_of(rows: np.ndarray, language: int) -> np.ndarray:
    return (rows[language // 64] >> np.uint64(language % 64)) & np.uint64(1)


def _letters() -> np.ndarray:
    """Bytes of letters, in lower case; all others are zero."""
    table = np.arange(256, dtype=np.uint64)
    table[65:91] += np.uint64(32)
    table[PUNCTUATION] = 0
    table[48:58] = 0
    return table


def grams(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the sequences of letters; they may begin or end beside a word."""
    data = _letters()[data]
    if len(data) < GRAM:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    n = len(data) - GRAM + 1
    whole, inner = np.zeros(n, np.uint64), np.ones(n, bool)
    for k in range(GRAM):
        part = data[k:k + n]
        whole |= part << np.uint64(8 * k)
        if 0 < k < GRAM - 1:
            inner &= part > 0
    at = np.flatnonzero(inner)
    return at, mix(whole[at] * np.uint64(BASE))


def slots_of(hashes: np.ndarray) -> list[np.ndarray]:
    return [(hashes >> np.uint64(SLOT_BITS * k)) & np.uint64((1 << SLOT_BITS) - 1) for k in range(HASHES)]


def _text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one buffer with a space before and after each, and where each begins."""
    none, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    texts = pc.binary_join_element_wise(none, pc.fill_null(texts.cast(pa.large_string()), ""), none, space)
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2], np.uint8), ends


def fit(texts: DataFrame, text: str = "text", lang: str = "lang",
        texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageFilter:
    """Learn the languages of labelled texts from about so many texts of each.

    Rows without text or language do not count.  If none is left, the filter knows
    no language.  The sample is drawn by a hash
    of the text, so it is the same each time.
    """
    small_batches(texts.sparkSession)
    texts = texts.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counts = {r.lang: r["count"] for r in texts.groupBy("lang").count().collect()}
    if not counts:
        return LanguageFilter([], np.zeros((0, 1 << SLOT_BITS), np.uint64))
    languages = sorted(counts, key=lambda name: (-counts[name], name))
    share = F.create_map(*(F.lit(x) for name in languages for x in (name, min(1.0, texts_per_language / counts[name]))))
    drawn = texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    bit = F.create_map(*(F.lit(x) for i, name in enumerate(languages) for x in (name, i)))

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                data, _ = _text_bytes(batch["text"].slice(i, 1))
                found = np.unique(grams(data)[1]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), batch["language"][i].as_py(), np.int32)), pa.array(found)],
                    names=["language", "gram"])

    known = (drawn.select("text", bit[F.col("lang")].alias("language"))
             .mapInArrow(distinct, "language int, gram long")
             .groupBy("language", "gram").count().where(F.col("count") >= MIN_TEXTS))
    places = [F.shiftrightunsigned("gram", SLOT_BITS * k).bitwiseAND(F.lit((1 << SLOT_BITS) - 1)) for k in range(HASHES)]
    filled = (known.select("language", F.explode(F.array(*places)).alias("slot"))
              .groupBy(F.expr("language div 64").alias("row"), "slot")
              .agg(F.bit_or(F.expr("shiftleft(1L, language % 64)")).alias("languages")))
    rows = filled.toPandas()  # for 64 languages, a row per slot at most
    slots = np.zeros((-(-len(languages) // 64), 1 << SLOT_BITS), np.uint64)
    slots[rows["row"].to_numpy(np.int64), rows["slot"].to_numpy(np.int64)] = rows["languages"].to_numpy(np.int64).view(np.uint64)
    return LanguageFilter(languages, slots)


def shares(texts: pa.Array, known: LanguageFilter) -> tuple[np.ndarray, np.ndarray]:
    """Of each text, the number of sequences and the share that each language contains."""
    data, ends = _text_bytes(texts)
    total = np.zeros(len(texts))
    hits = np.zeros((len(known.languages), len(texts)))
    for start in range(0, int(ends[-1]), PIECE):
        at, hashes = grams(data[start:start + PIECE + GRAM - 1])
        first_slot, *others = slots_of(hashes)
        found = known.slots[:, first_slot]
        for slot in others:
            found &= known.slots[:, slot]
        first, last = np.searchsorted(ends, [start, start + PIECE])
        first = max(0, first - 1)
        edges = np.searchsorted(at + start, ends[first:last + 1])
        total[first:last] += np.diff(edges)
        for i in range(len(known.languages)):
            sums = np.concatenate([[0], np.cumsum(bit_of(found, i).astype(np.int64))])
            hits[i, first:last] += np.diff(sums[edges])
    wrong = known.false_positives()[:, None]
    share = (hits / np.maximum(total, 1) - wrong) / np.maximum(1 - wrong, 1e-9)
    return total, np.clip(share, 0, 1)


def identify(documents: DataFrame, known: LanguageFilter, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, its ``lang_score`` against the other languages and ``lang_share``.

    ``lang_share`` is the share of the text's letter sequences that the language
    contains, null if it has no sequence.  Texts that are null or without a letter
    are ``und`` with a score of 0, and so are all if no language is known; their
    share is then null.  Ties, and texts without a sequence, go to the
    language with more learned texts.  Input columns named like the new ones are
    replaced.
    """
    small_batches(documents.sparkSession)
    documents = documents.drop("lang_pred", "lang_score", "lang_share")
    shared = documents.sparkSession.sparkContext.broadcast(known)
    schema = documents.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("lang_score"), F.lit(None).cast("double").alias("lang_share")).schema

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, text):
            column = batch.column(batch.schema.get_field_index(text))
            if not shared.value.languages:
                nothing = [pa.array([UNKNOWN] * len(batch), pa.string()), pa.array(np.zeros(len(batch))), pa.nulls(len(batch), pa.float64())]
                yield pa.RecordBatch.from_arrays([*batch.columns, *nothing], names=[*batch.schema.names, "lang_pred", "lang_score", "lang_share"])
                continue
            total, share = shares(column, shared.value)
            best = share.argmax(axis=0)
            top, of_all = share.max(axis=0), share.sum(axis=0)
            lettered = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            score = np.where(lettered, np.where(of_all > 0, top / np.maximum(of_all, 1e-9), 1 / len(share)), 0.0)
            names = [shared.value.languages[i] if known else UNKNOWN for i, known in zip(best, lettered, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(score), pa.array(top, mask=total == 0)],
                names=[*batch.schema.names, "lang_pred", "lang_score", "lang_share"])

    return documents.mapInArrow(predict, schema)


def keep_identified(documents: DataFrame, known: LanguageFilter, text: str = "text", lang: str = "lang",
                    min_share: float = MIN_SHARE) -> DataFrame:
    """The documents in a known language, with the columns they came with.

    Rejected are texts without a letter and texts of whose letter sequences the
    best language contains less than ``min_share``; without a known language, all are.  A null ``lang`` is filled in.
    """
    columns = documents.columns
    kept = identify(documents, known, text).where(
        (F.col("lang_pred") != UNKNOWN) & F.coalesce(F.col("lang_share") >= min_share, F.lit(True)))
    return kept.select([F.coalesce(lang, "lang_pred").alias(lang) if name == lang else name for name in columns])


def held_out(doc_id: str = "doc_id", parts: int = 3, part: int = 1) -> F.Column:
    """Whether a document is kept for testing; a null id is not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts == part, F.lit(False))


def language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    documents = read_table(spark, tables_dir, "documents")
    known = fit(documents.where(~held_out()))
    return identify(documents.select("doc_id", held_out().alias("held_out"), "text"), known).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"), "lang_share")
