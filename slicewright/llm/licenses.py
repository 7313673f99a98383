"""Finding licence notices in documents.

A notice is described by a template: the words that must be there, ``[optional
words]`` and ``{n}`` for up to ``n`` words that may differ, such as a version or a
name.  Each template becomes an automaton over words and accepts a passage only
if the mandatory wording is there exactly.  Some licences share their opening and
differ only later, so an opening without the rest is a partial notice.  Besides,
the bare names of common licences are looked up everywhere.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewright.llm.tables import read_table
from slicewright.llm.words import Words, hash_words, windows

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

MIT_OPENING = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
               "documentation files (the {2}), to deal in the Software without restriction")
MIT_RIGHTS = (", including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
              "copies of the Software, and to permit persons to whom the Software is furnished to do so")
MIT_NOTICE = (", subject to the following conditions: The above copyright notice and this permission notice [(including the next "
              "paragraph)] shall be included in all copies or substantial portions of the Software. ")
MIT_WARRANTY = ("THE SOFTWARE IS PROVIDED AS IS, WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE "
                "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL {12} BE "
                "LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING "
                "FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE")
BSD_OPENING = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
               "following conditions are met")
BSD_REST = (": {1} Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
            "disclaimer. {1} Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
            "the following disclaimer in the documentation and/or other materials provided with the distribution. [{1} All "
            "advertising materials mentioning features or use of this software must display the following acknowledgement: This "
            "product includes software developed by {20}] [{1} Neither the name of {20} may be used to endorse or promote products "
            "derived from this software without specific prior written permission.] THIS SOFTWARE IS PROVIDED BY {20} AS IS AND ANY "
            "EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR "
            "A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL {20} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, "
            "EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF "
            "USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, "
            "STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN "
            "IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE")
ISC_OPENING = ("Permission to use, copy, modify, [and/or] distribute this software for any purpose with or without fee is hereby "
               "granted")
ISC_NOTICE = ", provided that the above copyright notice and this permission notice appear in all copies"
ISC_WARRANTY = (". THE SOFTWARE IS PROVIDED AS IS AND {12} DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED "
                "WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL {12} BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR "
                "CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF "
                "CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS "
                "SOFTWARE")

# Openings that several licences share, by the label of the best known one.
OPENINGS = [("mit", MIT_OPENING), ("bsd", BSD_OPENING), ("isc", ISC_OPENING)]

# Wording of common notices, by label; templates begin with two mandatory words.
TEMPLATES = [
    ("mit", "under the MIT license"),
    ("mit", MIT_OPENING + MIT_RIGHTS + MIT_NOTICE + MIT_WARRANTY),
    ("mit-0", MIT_OPENING + MIT_RIGHTS + ". " + MIT_WARRANTY),
    ("json", MIT_OPENING + MIT_RIGHTS + MIT_NOTICE + "The Software shall be used for Good, not Evil. " + MIT_WARRANTY),
    ("apache-2.0", "licensed under the Apache License, Version 2.0 [(the License); you may not use this file except in "
                   "compliance with the License]"),
    ("gpl", "licensed under the GNU General Public License[, version {2}]"),
    ("gpl", "under the terms of the GNU General Public License as published by the Free Software Foundation[, either] "
            "version {2} of the License"),
    ("cc-by", "licensed under [a] [Creative Commons] CC BY 4.0"),
    ("cc-by-nc", "licensed under [a] [Creative Commons] CC BY-NC {2}"),
    ("bsd", BSD_OPENING + BSD_REST),
    ("isc", ISC_OPENING + ISC_NOTICE + ISC_WARRANTY),
    ("0bsd", ISC_OPENING + ISC_WARRANTY),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
]

NOTICES = "array<struct<label: string, first: long, last: long>>"


class TemplateAutomaton:
    """States are numbered in reading order; the last one accepts."""

    def __init__(self, label: str, template: str):
        self.label = label
        self.steps: list[dict[int | None, int]] = [{}]  # by word, or None for any word
        self.skips: list[list[int]] = [[]]  # states reached without a word
        opened: list[int] = []
        for token in re.findall(r"\[|\]|\{\d+\}|[^\[\]{}]+", template):
            if token == "[":
                opened.append(len(self.steps) - 1)
            elif token == "]":
                self.skips[opened.pop()].append(len(self.steps) - 1)
            elif token[0] == "{":
                first, count = len(self.steps) - 1, int(token[1:-1])
                for _ in range(count):
                    self._step(None)
                for state in range(first, first + count):
                    self.skips[state].append(first + count)
            else:
                for word in hash_words(pa.array([token])).hashes.tolist():
                    self._step(word)
        self.anchor = list(self.steps[0]) + list(self.steps[1])

    def _step(self, word: int | None) -> None:
        self.steps[-1][word] = len(self.steps)
        self.steps.append({})
        self.skips.append([])

    def _reached(self, states: set[int]) -> set[int]:
        waiting = list(states)
        while waiting:
            for state in self.skips[waiting.pop()]:
                if state not in states:
                    states.add(state)
                    waiting.append(state)
        return states

    def accept(self, words: np.ndarray) -> int:
        """How many of the first words make up the longest notice; 0 for none."""
        states, found = self._reached({0}), 0
        for at, word in enumerate(words, 1):
            word = int(word)
            states = self._reached({self.steps[s][w] for s in states for w in (word, None) if w in self.steps[s]})
            if not states:
                break
            if len(self.steps) - 1 in states:
                found = at
        return found


class Place(NamedTuple):
    text: int
    first: int
    last: int
    label: str


def places(words: Words, passage: np.ndarray, pairs: dict[int, np.ndarray]) -> Iterator[tuple[int, int]]:
    """Text and position, in all words, of each place where the passage stands within one text."""
    size = len(passage)
    if size not in pairs:
        pairs[size] = windows(words.hashes, size)
    at = np.flatnonzero(pairs[size] == windows(passage, size)[0])
    text = np.searchsorted(words.offsets, at, "right") - 1
    inside = at + size <= words.offsets[text + 1]
    return zip(text[inside].tolist(), at[inside].tolist(), strict=True)


def find_notices(words: Words, phrases: dict[str, str], automata: list[TemplateAutomaton],
                 openings: list[TemplateAutomaton]) -> tuple[list[Place], list[Place], list[Place]]:
    """The places of the phrases, of whole notices and of openings without the rest."""
    named, whole, partial, pairs = [], [], [], {}
    for phrase, label in phrases.items():
        passage = hash_words(pa.array([phrase])).hashes
        for text, at in places(words, passage, pairs):
            first = at - int(words.offsets[text])
            named.append(Place(text, first, first + len(passage) - 1, label))
    for found, group in ((whole, automata), (partial, openings)):
        for automaton in group:
            for text, at in places(words, np.array(automaton.anchor, np.uint64), pairs):
                length = automaton.accept(words.hashes[at:words.offsets[text + 1]])
                if length:
                    first = at - int(words.offsets[text])
                    found.append(Place(text, first, first + length - 1, automaton.label))
    begun = {(place.text, place.first) for place in whole}
    return named, whole, [place for place in partial if (place.text, place.first) not in begun]


def scan_licenses(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  phrases: dict[str, str] = PHRASES, templates: list[tuple[str, str]] = TEMPLATES,
                  openings: list[tuple[str, str]] = OPENINGS) -> DataFrame:
    """One row per document: its id, ``n_words``, the licences it ``named``, and its whole ``notices`` and ``partial`` ones.

    The lists give label, first and last word, counted from 0, in order.  Null and
    empty texts have no words and hold nothing.
    """
    automata, begun = ([TemplateAutomaton(*template) for template in group] for group in (templates, openings))
    documents = documents.select(F.col(doc_id).alias("key"), F.col(text).cast("string").alias("text"))
    kind = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = hash_words(batch["text"])
            lists = []
            for found in find_notices(words, phrases, automata, begun):
                rows: list[list[dict]] = [[] for _ in range(len(batch))]
                for place in sorted(found):
                    rows[place.text].append({"label": place.label, "first": place.first, "last": place.last})
                lists.append(pa.array(rows, kind))
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(np.diff(words.offsets), pa.int64()), *lists],
                                             names=["key", "n_words", "named", "notices", "partial"])

    key = documents.schema["key"].dataType.simpleString()
    found = documents.mapInArrow(scan, f"key {key}, n_words long, named {NOTICES}, notices {NOTICES}, partial {NOTICES}")
    return found.withColumnRenamed("key", doc_id)


def license_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences of every document: 1 for a whole notice, a half for a partial one or a bare name, else 0."""
    found = scan_licenses(read_table(spark, tables_dir, "documents"))
    labels = lambda *columns: F.concat_ws(",", F.array_sort(F.array_distinct(F.concat(*(F.col(f"{c}.label") for c in columns)))))
    return found.select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"), F.array_min("named.first").alias("first_word"),
        F.array_max("named.first").alias("last_word"), labels("named").alias("base_labels"), labels("named", "notices", "partial").alias("labels"),
        F.when(F.size("notices") > 0, 1.0).when((F.size("named") > 0) | (F.size("partial") > 0), 0.5).otherwise(0.0).alias("score"))
