"""Aligning the tokens of two tokenizers over the same texts.

A walk with one pointer into each token list finds where tokens of both end at the
same byte.  All texts of a batch walk at the same time: one step moves the pointers
of every text, as operations on whole arrays, and texts that are through drop out.
Long texts walk as several stretches, cut between words, where both tokenizers always
end a token; so a long text takes no more steps than others.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from slicewright.llm.tables import read_table, written
from slicewright.llm.tokens import BETWEEN_WORDS, Lists, WordBook, by_size

STRETCH = 64  # words that one pair of pointers walks over
PAIR = 1 << 32  # a pair of ids is one number: the first times this, plus the second


class Vocabulary(NamedTuple):
    """A tokenizer for words that follow a space, and the bytes of each of its ids."""

    encode: Callable[[list[str]], list[list[int]]]
    tokens: pa.Array

    def sizes(self) -> np.ndarray:
        return np.diff(np.frombuffer(self.tokens.buffers()[1], np.int32))


def byte_alphabet() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable ones are themselves, others follow 255."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(code): byte for code, byte in [*zip(plain, plain, strict=True), *enumerate(others, 256)]}


@lru_cache(maxsize=2)
def byte_level(path: str) -> Vocabulary:
    """A byte-level BPE of the tokenizers library; strings of special tokens are plain text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    tokenizer, alphabet = Tokenizer.from_file(path), byte_alphabet()
    tokenizer.encode_special_tokens = True
    entries = sorted((number, entry) for entry, number in tokenizer.get_vocab(with_added_tokens=False).items())
    tokens = [b""] * (entries[-1][0] + 1)
    for number, entry in entries:
        tokens[number] = bytes(alphabet.get(c, 0) for c in entry)
    return Vocabulary(lambda words: [x.ids for x in tokenizer.encode_batch_fast([" " + w for w in words], add_special_tokens=False)],
                      pa.array(tokens, pa.binary()))


@lru_cache(maxsize=2)
def pieces(path: str) -> Vocabulary:
    """A model of the sentencepiece library, which puts the space before a word itself."""
    model = SentencePieceProcessor(model_file=path)
    tokens = [bytes([int(piece[3:-1], 16)]) if model.is_byte(number) else piece.replace("▁", " ").encode()
              for number, piece in enumerate(map(model.id_to_piece, range(model.get_piece_size())))]
    return Vocabulary(lambda words: model.encode(words, num_threads=1), pa.array(tokens, pa.binary()))


def walk(a_ends: np.ndarray, b_ends: np.ndarray, a_starts: np.ndarray, b_starts: np.ndarray) -> np.ndarray:
    """For each A token, the B token that ends at the same byte, or -1.

    Stretch ``i`` owns the tokens from ``a_starts[i]`` and ``b_starts[i]`` up to the next; the
    ends count bytes, and both sides of a stretch end at the same byte.
    """
    partner = np.full(len(a_ends), -1, np.int64)
    a, b, stop = a_starts[:-1], b_starts[:-1], a_starts[1:]
    while True:
        going = a < stop
        if not going.all():  # compact the state to the stretches that go on
            a, b, stop = a[going], b[going], stop[going]
        if not len(a):
            return partner
        behind = a_ends[a] - b_ends[b]
        met = behind == 0
        partner[a[met]] = b[met]
        a, b = a + (behind <= 0), b + (behind >= 0)


@lru_cache(maxsize=2)
def spelled_ids(size: int) -> pa.Array:
    """The ids below ``size`` in decimals, each followed by a comma, a bar, a semicolon or nothing."""
    return pa.array([f"{number}{mark}" for number in range(size) for mark in (",", "|", ";", "")])


def spell_groups(a: np.ndarray, b: np.ndarray, partner: np.ndarray, a_offsets: np.ndarray, b_offsets: np.ndarray) -> list[memoryview]:
    """The groups of each text: ``a1,a2|b1;a3|b2,b3``."""
    a_last = np.flatnonzero(partner >= 0)
    b_last = partner[a_last]
    a_marks, b_marks = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    a_marks[a_last], b_marks[b_last] = 1, 2
    b_marks[b_offsets[1:][np.diff(b_offsets) > 0] - 1] = 3
    # a group's A tokens come after the B tokens of earlier groups, its B tokens after its A tokens
    group_of_a = np.searchsorted(a_last, np.arange(len(a)))
    group_of_b = np.searchsorted(b_last, np.arange(len(b)))
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + np.concatenate([[0], b_last + 1])[group_of_a]] = a * 4 + a_marks
    order[np.arange(len(b)) + (a_last + 1)[group_of_b]] = b * 4 + b_marks
    ids = spelled_ids(1 << int(max(a.max(initial=0), b.max(initial=0)) + 1).bit_length())
    text = ids.take(pa.array(order))
    places = np.frombuffer(text.buffers()[1], np.int32)[a_offsets + b_offsets].tolist()
    data = memoryview(text.buffers()[2] or b"")
    return [data[start:end] for start, end in zip(places, places[1:], strict=False)]


def same_bytes(words: list[str], ids: Lists, tokens: pa.Array) -> np.ndarray:
    """Which words have exactly these tokens, with a space before them."""
    text = tokens.take(pa.array(ids.values))
    places = np.frombuffer(text.buffers()[1], np.int32)[ids.offsets].tolist()
    data = (text.buffers()[2] or pa.py_buffer(b"")).to_pybytes()
    return np.array([data[start:end] == b" " + word.encode() for word, start, end in zip(words, places, places[1:], strict=False)], bool)


@lru_cache(maxsize=1)
def word_book(byte_level_file: str, pieces_file: str) -> WordBook:
    """The ids of words by both tokenizers; a word that one of them changes has none."""
    vocabularies = byte_level(byte_level_file), pieces(pieces_file)

    def encode(words: list[str]) -> tuple[Lists, Lists]:
        ids = [Lists.of(v.encode(words)) for v in vocabularies]
        same = np.logical_and(*(same_bytes(words, own, v.tokens) for own, v in zip(ids, vocabularies, strict=True)))
        return tuple(Lists(own.values[np.repeat(same, own.sizes())], np.concatenate([[0], np.cumsum(own.sizes() * same)])) for own in ids)

    return WordBook(lambda text: BETWEEN_WORDS.split(text) if text else [], encode)


def align(documents: DataFrame, byte_level_file: str, pieces_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its tokens, groups and links between the two tokenizers.

    Every text gets a space before it.  A token of one tokenizer links to that of the
    other which ends at the same byte, and the tokens up to there are a group.
    Columns are ``n_a``, ``n_b``, ``n_groups``, ``n_links``, the SHA-256 of the groups as text,
    and ``links``, the linked pairs in order.  Null and empty texts have no tokens, nor do
    texts that a tokenizer changes.  Equal rows stay apart, and other columns are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies, book = (byte_level(byte_level_file), pieces(pieces_file)), word_book(byte_level_file, pieces_file)
        for batch in by_size(batches):
            spelled = book.spell([value or "" for value in batch["text"].to_pylist()])
            changed = np.concatenate([[0], np.cumsum(book.ids[0].sizes()[spelled.values] == 0)])[spelled.offsets]
            sizes = np.where(np.diff(changed) > 0, 0, spelled.sizes())
            used = spelled.values[np.repeat(sizes > 0, spelled.sizes())]
            text_starts = np.concatenate([[0], np.cumsum(sizes)])
            a, b = (ids.take(used) for ids in book.ids)
            ends = [np.cumsum(v.sizes()[ids.values]) for ids, v in zip((a, b), vocabularies, strict=True)]
            edges = np.unique(np.concatenate([text_starts, np.arange(0, len(used), STRETCH)]))
            partner = walk(*ends, a.offsets[edges], b.offsets[edges])
            a_offsets, b_offsets = a.offsets[text_starts], b.offsets[text_starts]
            linked = np.flatnonzero(partner >= 0)
            link_offsets = np.searchsorted(linked, a_offsets)
            count = pa.array(np.diff(link_offsets))
            digests = [hashlib.sha256(x).hexdigest() if len(x) else "" for x in spell_groups(a.values, b.values, partner, a_offsets, b_offsets)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(a_offsets)), pa.array(np.diff(b_offsets)), count, count, pa.array(digests, pa.string()),
                 pa.ListArray.from_arrays(pa.array(link_offsets, pa.int32()), pa.array(a.values[linked] * PAIR + b.values[partner[linked]]))],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])

    kind = documents.select(doc_id).schema[0].dataType.simpleString()
    documents = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    return documents.mapInArrow(run, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links array<long>")


def count_links(aligned: DataFrame) -> DataFrame:
    """Aligned documents with what their links count in all of them.

    A pair's count is how many links hold it.  ``n_best`` says how many links of a
    document have the highest count that their B id has with any A id; ``count_sum`` adds
    up the counts of all its links.
    """
    aligned = written(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    counts = aligned.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count("*").alias("count"))
    highest = F.max("count").over(Window.partitionBy(F.col("pair") % PAIR))  # rows for the ids of one vocabulary at most
    counts = written(counts.select("pair", "count", (F.col("count") == highest).cast("long").alias("best")), "link-counts")
    kept = [c for c in aligned.columns if c != "links"]
    return (aligned.select(*kept, F.explode_outer("links").alias("pair")).join(counts, "pair", "left").groupBy(*kept)
            .agg(F.coalesce(F.sum("best"), F.lit(0)).alias("n_best"), F.coalesce(F.sum("count"), F.lit(0)).alias("count_sum")).drop("_row"))


def alignment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece vocabulary line up in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align(read_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    return count_links(aligned).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
