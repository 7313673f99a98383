"""Hashing the words of whole Arrow text columns without a Python loop per word.

A word is a run of bytes that are not separators; A-Z count as a-z.  Both
separator sets hold ASCII bytes only, so UTF-8 letters are never cut.  Every
word becomes a 64-bit polynomial hash, and windows of words are combined from
those hashes.  Texts are read in pieces of about ``PIECE`` bytes, so a very long
text takes little more memory than a short one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE = 1 << 20
MASK = (1 << 64) - 1
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64


def separators(spec: bytes) -> np.ndarray:
    """A table of 256 flags, set for the bytes that separate words."""
    table = np.zeros(256, bool)
    table[np.frombuffer(spec, np.uint8)] = True
    return table


SPACES = separators(b" \t\n\x0b\x0c\r")
# everything in ASCII but digits and letters
PUNCTUATION = separators(bytes(b for b in range(128) if not chr(b).isalnum()))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over the whole word."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _byte_values(breaks: np.ndarray) -> np.ndarray:
    values = mix(mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))) | np.uint64(1)
    values[65:91] = values[97:123]
    values[breaks] = 0
    return values


class Words(NamedTuple):
    """Word hashes of a column; text ``i`` owns ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    def of(self, i: int) -> np.ndarray:
        return self.hashes[self.offsets[i]:self.offsets[i + 1]]


def hash_words(texts: pa.Array, breaks: np.ndarray = PUNCTUATION) -> Words:
    """The words of each text, in order; a null text has none."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    values, size = _byte_values(breaks), int(min(PIECE * 2, ends[-1] - ends[0] + 1)) or 1
    up, down = _powers(BASE, size), _powers(pow(BASE, -1, 1 << 64), size)
    hashes, starts, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], int(ends[0])
    while at < ends[-1]:
        stop = _cut(data, ends, breaks, at)
        if stop - at > len(up):  # one word longer than two pieces
            up, down = _powers(BASE, stop - at), _powers(pow(BASE, -1, 1 << 64), stop - at)
        piece = data[at:stop]
        inside = ~breaks[piece]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        edges = ends[np.searchsorted(ends, at, "right"):np.searchsorted(ends, stop)] - at
        first[edges] = inside[edges]
        begin = np.flatnonzero(first)
        if len(begin):
            sums = np.add.reduceat(values[piece] * up[:len(piece)], begin)
            hashes.append(mix(sums * down[begin]))
            starts.append(begin + at)
        at = stop
    return Words(np.concatenate(hashes), np.searchsorted(np.concatenate(starts), ends))


def _cut(data: np.ndarray, ends: np.ndarray, breaks: np.ndarray, at: int) -> int:
    """Where the piece that begins at ``at`` may end without cutting a word."""
    stop = at + PIECE
    if stop >= ends[-1]:
        return int(ends[-1])
    edge = int(ends[np.searchsorted(ends, stop)])
    while stop < edge:
        gap = np.flatnonzero(breaks[data[stop:min(edge, stop + 4096)]])
        if len(gap):
            return stop + int(gap[0])
        stop += 4096
    return edge


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words; none if there are fewer."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = (total ^ hashes[k:k + n]) * np.uint64(BASE)
        total ^= total >> np.uint64(29)
    return mix(total)


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Of each text, the distinct windows, sorted.

    A text with fewer words than ``size`` has one window of all its words; a
    text without words has none.
    """
    every, sets = windows(words.hashes, size), []
    for start, end in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist(), strict=True):
        if end - start >= size:
            found = np.sort(every[start:end - size + 1])
            distinct = np.ones(len(found), bool)
            np.not_equal(found[1:], found[:-1], out=distinct[1:])
            sets.append(found[distinct])
        else:
            short = words.hashes[start:end]
            sets.append(windows(short, len(short)) + np.uint64(len(short)) if len(short) else short)
    return sets
