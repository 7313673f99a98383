"""Packing documents into sequences of a fixed number of tokens.

How many pieces there are of each length is all that the plan needs: best fit puts
whole counts of equal lengths into sequences with the same room left, so it costs
the same for any number of documents.  Each piece then takes the planned place of
its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from slicewright.llm.tables import read_table, written
from slicewright.llm.tokens import Lists, WordBook, by_size, joined

CAPACITY = 2048
END = 0  # the id that ends every document
TOGETHER = 200  # words that are encoded as one line, which is cheaper than one by one
MARK = "\x01"  # stands between the words of a line
AFTER_WORD = re.compile(r"[.,;:!?](?<=[^\W_].)")  # punctuation right after a letter or digit


class Run(NamedTuple):
    """Pieces of one length, by rank from ``first`` on, that fill sequences alike."""

    length: int
    first: int
    sequence: int  # the first of the sequences, which have consecutive numbers
    each: int  # pieces that every sequence takes
    offset: int  # where the first of them begins


def best_fit(counts: dict[int, int], capacity: int = CAPACITY) -> list[Run]:
    """Places for ``counts[length]`` pieces of each length, the longest first.

    A piece goes where the least room is left that is enough.  Sequences with equal
    room are handled together, so there are a few runs per length, however many
    pieces there are.
    """
    room_left = [[] for _ in range(capacity + 1)]  # (first sequence, how many) by room
    runs, sequences = [], 0
    for length in sorted(counts, reverse=True):
        left, first, room = counts[length], 0, length
        while left:
            while room < capacity and not room_left[room]:
                room += 1
            each = room // length
            if not room_left[room]:
                new = -(-left // each)
                room_left[room].append((sequences, new))
                sequences += new
            sequence, many = room_left[room].pop()
            many_full = min(many, left // each)
            if not many_full:  # the last few pieces
                each, many_full = left, 1
            runs.append(Run(length, first, sequence, each, capacity - room))
            room_left[room - each * length].append((sequence, many_full))
            if many > many_full:
                room_left[room].append((sequence + many_full, many - many_full))
            first += each * many_full
            left -= each * many_full
    return runs


@lru_cache(maxsize=1)
def word_book(path: str) -> WordBook:
    """The ids of words by a tokenizer that drops white space and never joins letters or digits with punctuation."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    tokenizer = Tokenizer.from_file(path)
    (mark,) = tokenizer.encode(MARK, add_special_tokens=False).ids

    def encode(words: list[str]) -> tuple[Lists]:
        parts = []
        groups = [words[at:at + TOGETHER] for at in range(0, len(words), TOGETHER)]
        lines = [f" {MARK} ".join([*group, ""]) for group in groups]
        for group, line in zip(groups, tokenizer.encode_batch_fast(lines, add_special_tokens=False), strict=True):
            ids = np.array(line.ids, np.int64)
            ends = np.flatnonzero(ids == mark)
            if len(ends) == len(group):
                offsets = np.concatenate([[0], ends - np.arange(len(ends))])
                parts.append(Lists(ids[ids != mark], offsets))
            else:  # the mark is in a word too
                parts.append(Lists.of([tokenizer.encode(word, add_special_tokens=False).ids for word in group]))
        return joined(parts),

    return WordBook(lambda text: AFTER_WORD.sub(r" \g<0>", text.replace("\n", " ")).split(" "), encode)


def cut_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of every document, with a ``rank`` among those of its length in the same ``task``.

    The ranks hold for one reading of the documents only, so the pieces must be written before use.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book, seen = word_book(tokenizer_file), np.zeros(capacity + 1, np.int64)
        for batch in by_size(batches):
            texts = [text or "" for text in batch["text"].to_pylist()]
            spelled = book.spell(texts)
            ids = book.ids[0].take(spelled.values)
            ends = ids.offsets[spelled.offsets[1:]]
            values = np.insert(ids.values, ends, END).astype("<u4")
            ends = ends + np.arange(1, len(ends) + 1)
            sizes = np.diff(ends, prepend=0)
            pieces = -(-sizes // capacity)
            row = np.repeat(np.arange(len(batch)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(capacity, sizes[row] - start)
            at = (ends - sizes)[row] + start
            crc = [zlib.crc32(values[a:b]) for a, b in zip(at.tolist(), (at + length).tolist(), strict=True)]
            order = np.argsort(length, kind="stable")
            rank = np.empty(len(row), np.int64)
            rank[order] = np.arange(len(row)) - np.searchsorted(length[order], length[order])
            rank += seen[length]
            seen += np.bincount(length, minlength=capacity + 1)
            kept = batch.select(["doc_id", "task"]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays(
                [kept["doc_id"], pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(crc, pa.int64()), kept["task"], pa.array(rank)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string").alias("text"), F.spark_partition_id().alias("task")).mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, task int, rank long")


def pack(documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: its document, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.

    A document is the ids of its text and ``END``; a null text counts as empty, so it
    has one id.  Only documents of more than ``capacity`` ids are cut.  Equal rows
    are packed one by one, and other columns are left out.
    """
    documents = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    pieces = written(cut_pieces(documents, tokenizer_file, capacity), "pieces")
    counts = written(pieces.groupBy("length", "task").count(), "lengths")
    before = F.sum("count").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    before = written(counts.select("length", "task", F.coalesce(before, F.lit(0)).alias("before")), "ranks")
    histogram = dict(tuple(row) for row in counts.groupBy("length").agg(F.sum("count")).collect())  # a row per length at most
    runs = np.array(best_fit(histogram, capacity), np.int64).reshape(-1, len(Run._fields))
    runs = documents.sparkSession.sparkContext.broadcast(runs[np.lexsort((runs[:, 1], runs[:, 0]))])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = runs.value[:, 0] << 48 | runs.value[:, 1]
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            run = runs.value[np.searchsorted(starts, length << 48 | rank, "right") - 1]
            turn, slot = np.divmod(rank - run[:, 1], run[:, 3])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(run[:, 2] + turn), pa.array(run[:, 4] + slot * length)],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    ranked = pieces.join(before, ["length", "task"]).select(*columns, (F.col("rank") + F.col("before")).alias("rank"))
    kinds = ", ".join(f"{name} {ranked.schema[name].dataType.simpleString()}" for name in columns)
    return ranked.mapInArrow(place, f"{kinds}, sequence_id long, offset long").withColumnRenamed("doc_id", doc_id)


def packing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in sequences of 2048 tokens, by the tokenizer with word ends."""
    return pack(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
