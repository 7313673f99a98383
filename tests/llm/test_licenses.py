"""Licence notices: templates accept exact wording only, names are found everywhere."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest

from slicewright.llm import licenses
from slicewright.llm.words import hash_words


@pytest.mark.parametrize("text,length", [
    ("granted to Bob under v 2", 6), ("granted to Bob Q Smith, under v 2 now", 8), ("granted to under v 2", 5),
    ("granted to A B C D under v 2", 0), ("granted to Bob under v", 0), ("granted to Bob v 2", 0),
    ("granted to Bob, kindly and freely under V 2 or later. End", 11), ("granted to Bob kindly under v 2", 7), ("granted", 0)])
def test_template(text, length):
    automaton = licenses.TemplateAutomaton("x", "Granted to {3} [kindly and freely] under v 2 [or later]")
    assert automaton.accept(hash_words(pa.array([text])).hashes) == length


def test_labels_of_documents(spark):
    docs = [(1, "Released under the MIT License."), (2, "the mit\nLICENSE, an Apache licence, MIT-license"), (3, None), (4, ""),
            (5, "Licensed under CC BY-NC 4.0."), (6, "general public"), (6, "license mit"), (None, "license"),
            (7, "x " * 50_000 + "licensed under the GNU General Public License, version 3")]
    rows = licenses.scan_licenses(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)).collect()
    short = [(r.doc_id, [(x.label, x.first) for x in r.named], {(x.label, x.first, x.last) for x in r.notices}) for r in rows]
    assert short == [
        (1, [("mit", 3)], {("mit", 1, 4)}), (2, [("mit", 1), ("mit", 6)], set()), (3, [], set()), (4, [], set()),
        (5, [], {("cc-by-nc", 0, 6)}), (6, [], set()), (6, [], set()), (None, [], set()),
        (7, [("gpl", 50_004)], {("gpl", 50_000, 50_008)})]


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify,
merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished
to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE
FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION
WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR
ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS
ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in
   the documentation and/or other materials provided with the distribution.
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def test_whole_wording_tells_licences_apart(spark):
    mit_0 = MIT[:MIT.index(", subject to")] + "." + MIT[MIT.index("\n\nTHE SOFTWARE"):]
    json = MIT.replace("\n\nTHE SOFTWARE", "\n\nThe Software shall be used for Good, not Evil.\n\nTHE SOFTWARE")
    zero = ISC.replace(",\nprovided that the above copyright notice and this permission notice appear in all copies.", ".")
    two = BSD[:BSD.index("3. ")] + BSD[BSD.index("THIS SOFTWARE IS"):]
    texts = {"mit": MIT, "mit-0": mit_0, "json": json, "isc": ISC, "0bsd": zero, "bsd": BSD}
    docs = [*texts.items(), ("bsd", two), *((f"part {name}", texts[name][:300]) for name in ("mit", "isc", "bsd"))]
    for r in licenses.scan_licenses(spark.createDataFrame(docs, "doc_id string, text string")).collect():
        whole, partial = [x.label for x in r.notices], [x.label for x in r.partial]
        assert (whole, partial) == (([], [r.doc_id[5:]]) if r.doc_id.startswith("part ") else ([r.doc_id], []))


def test_job_counts_every_place(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    for r in licenses.license_job(spark, sf001).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts[r.doc_id].translate({c: c + 32 for c in range(65, 91)}))
        at = {i: label for i in range(len(words)) for phrase, label in licenses.PHRASES.items()
              if words[i:i + phrase.count(" ") + 1] == phrase.split()}
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(at), min(at, default=None), max(at, default=None))
        assert r.base_labels == ",".join(sorted(set(at.values()))) and set(r.base_labels.split(",")) - {""} <= set(r.labels.split(","))
