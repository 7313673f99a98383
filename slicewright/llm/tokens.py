"""Token ids of whole text columns, each distinct stretch of a text encoded once.

Tokenizers never join a word with the space before the next one, so a text's ids
are those of its words in turn.  Natural text repeats its words, which makes it
several times cheaper to encode the distinct ones.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain, count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20  # of text that a task works on at once
BOOK_WORDS = 1 << 18
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")  # the single spaces that separate two words


def by_size(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, whose texts hold about ``limit`` bytes.

    A text that is longer than that has no more than ``limit`` bytes of others with it.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        block = (np.cumsum(sizes) - sizes) // limit
        edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(batch)]
        for start, end in zip(edges, edges[1:], strict=False):
            if end > start:
                yield batch.slice(start, end - start)


class Lists(NamedTuple):
    """Lists of numbers end to end; list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, lists: list[list[int]]) -> Lists:
        offsets = np.cumsum([0, *map(len, lists)])
        return cls(np.fromiter(chain.from_iterable(lists), np.int64, offsets[-1]), offsets)

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, which: np.ndarray) -> Lists:
        """The lists with these numbers, in this order."""
        sizes = self.sizes()[which]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        places = np.arange(offsets[-1]) + np.repeat(self.offsets[which] - offsets[:-1], sizes)
        return Lists(self.values[places], offsets)


def joined(parts: list[Lists]) -> Lists:
    """The lists of all parts in turn."""
    sizes = np.concatenate([np.zeros(0, np.int64), *(part.sizes() for part in parts)])
    return Lists(np.concatenate([np.zeros(0, np.int64), *(part.values for part in parts)]), np.concatenate([[0], np.cumsum(sizes)]))


class WordBook:
    """The words met so far and their ids, so that each is encoded once.

    ``split`` divides a text into words whose ids don't depend on each other, and
    ``encode`` gives the ids of a list of words, by one tokenizer or several.  The book
    starts anew when it holds over ``most`` words.
    """

    def __init__(self, split: Callable[[str], list[str]], encode: Callable[[list[str]], tuple[Lists, ...]], most: int = BOOK_WORDS):
        self.split, self.encode, self.most = split, encode, most
        self.numbers: dict[str, int] = defaultdict(count().__next__)
        self.ids = encode([])

    def spell(self, texts: list[str]) -> Lists:
        """The numbers of each text's words, which are places in ``ids``."""
        if len(self.numbers) > self.most:
            self.__init__(self.split, self.encode, self.most)
        known = len(self.numbers)
        spelled = Lists.of([[self.numbers[word] for word in self.split(text)] for text in texts])
        new = list(islice(self.numbers, known, None))
        self.ids = tuple(joined([old, ids]) for old, ids in zip(self.ids, self.encode(new), strict=True))
        return spelled
