"""Packing: the plan on random counts, and the pieces of every document against the whole text's ids."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import zip_longest

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from slicewright.llm import packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def best_fit_one_by_one(lengths: list[int], capacity: int) -> int:
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        fitting = [room for room in rooms if room >= length]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append(min(fitting, default=capacity) - length)
    return len(rooms)


def test_plan_equals_best_fit_of_single_pieces():
    pick = random.Random(1)
    for _ in range(300):
        capacity = pick.choice([1, 7, 20, 64])
        lengths = [pick.randint(1, capacity) for _ in range(pick.choice([0, 1, 5, 200]))] + [1] * pick.choice([0, 300])
        runs = packing.best_fit(Counter(lengths), capacity)
        used = defaultdict(list)
        ends = {length: 0 for length in lengths}
        for run, following in zip_longest(runs, runs[1:]):
            assert run.first == ends[run.length]
            last = following is None or following.length != run.length
            count = (Counter(lengths)[run.length] if last else following.first) - run.first
            ends[run.length] += count
            for i in range(count):
                used[run.sequence + i // run.each].append((run.offset + i % run.each * run.length, run.length))
        assert ends == Counter(lengths)
        for places in used.values():
            places.sort()
            assert [a for a, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1]]
            assert sum(n for _, n in places) <= capacity
        assert len(used) == best_fit_one_by_one(lengths, capacity)


def test_plan_stays_small_for_any_number_of_pieces():
    runs = packing.best_fit({length: 10 ** 9 + 7919 * length for length in range(1, 2049)})
    assert len(runs) < 50_000


def check_places(rows, texts, capacity):
    """All ids of all documents are there once, and the sequences have no gaps."""
    tokenizer = Tokenizer.from_file(FILE)
    expected = []
    for doc_id, text in texts:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        expected += [(doc_id, i, at, len(ids[at:at + capacity]), zlib.crc32(ids[at:at + capacity])) for i, at in enumerate(range(0, len(ids), capacity))]
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == Counter(expected)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1]] and sum(n for _, n in places) <= capacity
    return len(sequences)


def test_odd_documents(spark):
    # made-up texts: white space of all kinds, marks, special tokens as text, one very long word, many copies
    odd = [None, "", " ", "It's  Ünï\tcode\n\nand　more ́x", "a<|endoftext|>b <|startoftext|>", "ΣΑΣ ΟΔΟΣ 12345 ...!", "x" * 30_000,
           "one two three " * 3_000]
    texts = [(i, text) for i, text in enumerate(odd)] + [(None, "no id"), (3, "same id"), (3, "same id")] + [(100 + i, "a copy") for i in range(500)]
    table = spark.createDataFrame(texts, "doc_id long, text string").withColumn("task", F.lit("old")).withColumn("length", F.lit(1)).repartition(5)
    rows = packing.pack(table, FILE, capacity=64).collect()
    assert check_places(rows, texts, 64) <= -(-sum(r.length for r in rows) // 64) + 1
    assert packing.pack(table.limit(0), FILE).count() == 0


def test_job_packs_all_documents_tightly(spark, sf001):
    rows = packing.packing_job(spark, sf001).collect()
    texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    assert check_places(rows, texts, 2048) <= 1.01 * sum(r.length for r in rows) / 2048 + 1
