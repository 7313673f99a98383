"""Finding and removing benchmark passages in training documents.

The test items become one generalised suffix automaton over words.  Documents
stream through it word by word; the automaton gives the length of the longest
passage ending at each word that occurs in some item.  A word is hit if it lies
in ``window`` consecutive words of an item, or in a whole item of fewer words.

Items are few and short next to the documents, but nothing relies on it: they
are taken in blocks of at most ``BLOCK_BYTES`` of text, which bounds the
automaton, and the documents pass once for each block.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slicewright.llm.tables import read_table, written
from slicewright.llm.tokens import by_size
from slicewright.llm.words import Words, hash_words, windows

WINDOW = 10
MAX_COVERAGE = 0.8
MIN_CUT = 8  # words; shorter items are everyday phrases too, and cutting them would harm clean texts
BLOCK_BYTES = 1_000_000
PAIR_BITS = 22

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SPANS = T.ArrayType(T.ArrayType(T.LongType()))


class PassageAutomaton:
    """Suffix automaton of the items' words that knows which items own a passage."""

    def __init__(self, items: Iterable[tuple[str | None, np.ndarray]], window: int = WINDOW):
        items = [(name, words) for name, words in items if len(words)]
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words.tolist():
                last = self._extend(last, word)
        self._own(items)
        self.shortest = min([window, *(len(words) for _, words in items)])
        self.pairs = np.zeros(1 << PAIR_BITS, bool)
        for _, words in items:
            self.pairs[windows(words, 2) >> np.uint64(64 - PAIR_BITS)] = True

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, known, word)
        new = self._state(self.length[last] + 1, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last < 0:
            self.link[new] = 0
            return new
        known = self.next[last][word]
        exact = self.length[known] == self.length[last] + 1
        self.link[new] = known if exact else self._split(last, known, word)
        return new

    def _state(self, length: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(0)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, last: int, known: int, word: int) -> int:
        """Give the passages of ``known`` that also end elsewhere a state of their own."""
        part = self._state(self.length[last] + 1, dict(self.next[known]))
        self.link[part], self.link[known] = self.link[known], part
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = part
            last = self.link[last]
        return part

    def _own(self, items: list[tuple[str | None, np.ndarray]]) -> None:
        """Note the items behind each full window, and the short items that end in each state."""
        order = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        self.full = [0] * len(self.next)  # the state that holds the passage's last ``window`` words
        for state in order:
            if self.length[state] >= self.window:
                up = self.link[state]
                self.full[state] = self.full[up] or state
        self.owners: dict[int, set[str | None]] = {}
        short: dict[int, list[tuple[int, str | None]]] = {}
        for name, words in items:
            state = 0
            for at, word in enumerate(words.tolist(), 1):
                state = self.next[state][word]
                if at >= self.window:
                    self.owners.setdefault(self.full[state], set()).add(name)
            if len(words) < self.window:
                short.setdefault(state, []).append((len(words), name))
        self.short: list[tuple] = [()] * len(self.next)
        for state in order:
            up = self.short[self.link[state]]
            self.short[state] = (*short[state], *up) if state in short else up

    def search(self, words: list[int], least: int = 1) -> tuple[list[list[int]], set[str | None]]:
        """The spans [first, last] of hit words and the items, of ``least`` words or more, that hit them."""
        following, link, length, short = self.next, self.link, self.length, self.short
        state = size = 0
        spans: list[list[int]] = []
        items: set[str | None] = set()
        for at, word in enumerate(words):
            while word not in following[state]:
                if not state:
                    size = 0
                    break
                state = link[state]
                size = length[state]
            else:
                state = following[state][word]
                size += 1
            if size >= self.window:
                items |= self.owners[self.full[state]]
                _cover(spans, at - size + 1, at)
            for n, name in short[state]:
                if least <= n <= size:
                    items.add(name)
                    _cover(spans, at - n + 1, at)
        return spans, items

    def search_all(self, words: Words, least: np.ndarray | None = None) -> Iterator[tuple[list[list[int]], set[str | None]]]:
        """``search`` of each text, over the stretches whose word pairs all occur in items.

        ``least`` gives for each text how many words an item must have to count.
        """
        runs: dict[int, list[tuple[int, int]]] = {}
        if self.shortest < 2:
            runs = {i: [(a, b)] for i, (a, b) in enumerate(zip(words.offsets, words.offsets[1:], strict=False))}
        elif len(words.hashes) > 1:
            known = self.pairs[windows(words.hashes, 2) >> np.uint64(64 - PAIR_BITS)]
            inner = words.offsets[(words.offsets > 0) & (words.offsets < len(words.hashes))]
            known[inner - 1] = False  # pairs across two texts
            turns = np.flatnonzero(np.diff(np.concatenate([[False], known, [False]]).astype(np.int8)))
            begin, end = turns[::2], turns[1::2] + 1
            long = end - begin >= self.shortest
            begin, end = begin[long], end[long]
            for text, a, b in zip(np.searchsorted(words.offsets, begin, "right") - 1, begin, end, strict=True):
                runs.setdefault(int(text), []).append((int(a), int(b)))
        for text in range(len(words.offsets) - 1):
            spans: list[list[int]] = []
            items: set[str | None] = set()
            for a, b in runs.get(text, ()):
                found, names = self.search(words.hashes[a:b].tolist(), 1 if least is None else int(least[text]))
                shift = int(a - words.offsets[text])
                spans += [[first + shift, last + shift] for first, last in found]
                items |= names
            yield spans, items


def _cover(spans: list[list[int]], first: int, last: int) -> None:
    """Add a span that ends at or after all others, joined with those it meets."""
    while spans and spans[-1][1] >= first - 1:
        first = min(first, spans.pop()[0])
    spans.append([first, last])


def item_blocks(items: DataFrame, item_id: str = "item_id", text: str = "text",
                block_bytes: int = BLOCK_BYTES) -> Iterator[list[tuple[str | None, np.ndarray]]]:
    """The items' names and words, in blocks of about ``block_bytes`` of text."""
    items = items.select(F.col(item_id).cast("string").alias("name"), F.col(text).alias("text")).where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_bytes))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        words = hash_words(pa.array([row.text for row in rows], pa.string()))
        yield [(row.name, words.of(i)) for i, row in enumerate(rows)]


def find_leaks(documents: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
               window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: its id, ``n_words``, the hit ``spans`` and the ``items``.

    Spans are [first, last] word numbers from 0.  A null or empty text has no
    words and no hit.  Items without text hit nothing; an item without an id
    hits but is not named.  Repeated items count once, repeated documents each
    have a row.
    """
    key = documents.select(F.col(doc_id).alias(doc_id)).schema[0]
    found = documents.select(F.col(doc_id).alias("key"), F.col(text).cast("string").alias("text"),
                             F.lit(0).cast("long").alias("n_words"), F.lit(None).cast(SPANS).alias("spans"),
                             F.lit(None).cast("array<string>").alias("items"))
    blocks = item_blocks(items, text=text, block_bytes=block_bytes)
    block = next(blocks)
    while block is not None:
        following = next(blocks, None)
        automaton = documents.sparkSession.sparkContext.broadcast(PassageAutomaton(block, window))
        found = found.mapInArrow(_finder(automaton, keep_text=following is not None), found.schema)
        if following is not None:  # the spans found so far come along with the texts
            found = written(found, "leaks")
        block = following
    return found.select(F.col("key").alias(key.name), "n_words", "spans", "items")


def _finder(automaton, keep_text: bool):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            words = hash_words(batch["text"])
            spans, items = [], []
            for i, (hit, names) in enumerate(automaton.value.search_all(words)):
                earlier = batch["spans"][i].as_py() or []
                if earlier:
                    hit = merged(earlier + hit)
                spans.append(hit)
                items.append(sorted({*names, *(batch["items"][i].as_py() or [])} - {None}))
            yield pa.RecordBatch.from_arrays([
                batch["key"], batch["text"] if keep_text else pa.nulls(len(batch), pa.string()),
                pa.array(np.diff(words.offsets), pa.int64()),
                pa.array(spans, pa.list_(pa.list_(pa.int64()))), pa.array(items, pa.list_(pa.string()))],
                names=["key", "text", "n_words", "spans", "items"])
    return find


def merged(spans: list[list[int]]) -> list[list[int]]:
    """The same words in as few spans as possible."""
    joined: list[list[int]] = []
    for first, last in sorted(spans):
        if joined and first <= joined[-1][1] + 1:
            joined[-1][1] = max(joined[-1][1], last)
        else:
            joined.append([first, last])
    return joined


def remove_leaks(documents: DataFrame, items: DataFrame, text: str = "text", n_chars: str = "n_chars",
                 window: int = WINDOW, max_coverage: float = MAX_COVERAGE,
                 block_bytes: int = BLOCK_BYTES, min_cut: int = MIN_CUT) -> DataFrame:
    """The documents without the hit words, with the columns they came with.

    A document of which more than ``max_coverage`` of the words are hit goes as
    a whole.  An item of fewer than ``min_cut`` words is never cut out; it only
    counts where it alone makes up so much of a document.  All items are found before
    anything is cut, in however many blocks they come.  Cutting goes on until nothing is
    hit, since the words around a cut become neighbours.  ``n_chars``, if there is such a
    column, follows the text.  Documents without hits, empty and null texts included,
    stay as they are.  Input columns named ``_spans`` or ``_cut`` are left out of the result.
    """
    columns = [name for name in documents.columns if name not in ("_spans", "_cut")]
    left, clean = documents.select(*columns, F.lit(None).cast(SPANS).alias("_spans"), F.lit(False).alias("_cut")), []
    while True:
        blocks, number = item_blocks(items, text=text, block_bytes=block_bytes), 0
        for number, block in enumerate(blocks, 1):
            if number > 1:
                left = written(left, "leaks")
            automaton = documents.sparkSession.sparkContext.broadcast(PassageAutomaton(block, window))
            left = left.mapInArrow(_marker(automaton, text, max_coverage, min_cut), left.schema)
        left = left.mapInArrow(_cutter(text, n_chars, max_coverage), left.schema)
        left = written(left, "cleaned")
        clean.append(left.where("not _cut").select(columns))
        left = left.where("_cut")
        if left.isEmpty():
            return reduce(DataFrame.union, clean)


def _marker(automaton, text: str, max_coverage: float, min_cut: int):
    """Adds the hit spans to ``_spans``; of a text that was cut before, only those of items that are cut out."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, text):
            words = hash_words(batch[text])
            most = np.floor(max_coverage * np.diff(words.offsets)).astype(np.int64) + 1
            least = np.where(batch["_cut"].to_numpy(zero_copy_only=False), min_cut, np.minimum(most, min_cut))
            found = [merged((old or []) + spans) if spans else old for old, (spans, _) in
                     zip(batch["_spans"].to_pylist(), automaton.value.search_all(words, least), strict=True)]
            yield _with(batch, {"_spans": found})
    return mark


def _cutter(text: str, n_chars: str, max_coverage: float):
    """Cuts ``_spans`` out and sets ``_cut`` where there were some; leaves out whole documents that are hit too much."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, text):
            spans, texts, again = batch["_spans"].to_pylist(), batch[text].to_pylist(), batch["_cut"].to_pylist()
            keep = np.ones(len(batch), bool)
            sizes = batch[n_chars].to_pylist() if n_chars in batch.schema.names else None
            for i, hit in enumerate(spans):
                if hit:
                    places = [m.span() for m in WORD.finditer(texts[i])]
                    keep[i] = again[i] or sum(last - first + 1 for first, last in hit) <= max_coverage * len(places)
                    texts[i] = _without(texts[i], hit, places)
                    if sizes:
                        sizes[i] = len(texts[i])
            new = {text: texts, "_spans": [None] * len(batch), "_cut": [bool(hit) for hit in spans]} | ({n_chars: sizes} if sizes else {})
            yield (_with(batch, new) if any(spans) else _with(batch, {"_cut": new["_cut"]})).filter(pa.array(keep))
    return cut


def _with(batch: pa.RecordBatch, columns: dict[str, list]) -> pa.RecordBatch:
    """The batch with new values in some of its columns."""
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[field.name], field.type) if field.name in columns else batch[field.name] for field in batch.schema], schema=batch.schema)


def _without(text: str, spans: list[list[int]], places: list[tuple[int, int]]) -> str:
    kept, at = [], 0
    for first, last in spans:
        kept.append(text[at:places[first][0]])
        at = places[last][1]
    return "".join([*kept, text[at:]])


def contamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and a digest of the items it holds."""
    leaks = find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span[1] - span[0] + 1)
    return leaks.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
