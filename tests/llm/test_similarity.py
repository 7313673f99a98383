"""Near duplicates against a comparison of all pairs, and components against a simple search."""

from __future__ import annotations

import random
import re

import pytest

from slicewright.llm import components as components_module
from slicewright.llm import similarity
from slicewright.llm.components import components
from slicewright.llm.tables import likely_among

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def smallest_reachable(names, links):
    group = {name: name for name in names}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            if group[a] != low or group[b] != low:
                group[a] = group[b] = low
                changed = True
    return group


def brute_force(docs, size, percent):
    """Rows (id, shingles, component); ids must be distinct."""
    sets = {}
    for name, text in docs:
        found = WORD.findall((text or "").translate(LOWER))
        n = min(size, len(found))
        sets[name] = {tuple(found[i:i + n]) for i in range(len(found) - n + 1)} if n else set()
    names = sorted(sets)
    links = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]
             if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    group = smallest_reachable(names, links)
    return sorted((name, len(sets[name]), group[name]) for name in names)


def chains(seed):
    """Made-up texts: each group starts from one text that is changed a word at a time."""
    pick, docs = random.Random(seed), []
    for group in range(8):
        text = [f"w{pick.randrange(400)}" for _ in range(pick.choice([3, 6, 20, 60, 140]))]
        for _ in range(pick.choice([1, 2, 12, 40])):
            if pick.random() < 0.8:
                text = list(text)
                text[pick.randrange(len(text))] = pick.choice(["X", "y", f"z{group}"])
            docs.append((len(docs) * 7 % 1009, " ".join(text)))
    return [*docs, (2000, None), (2001, ""), (2002, " \n"), (2003, "One"), (2004, "oNE"), (2005, "one two")]


@pytest.mark.parametrize("seed,words,percent,at_once", [(1, 4, 85, 10), (2, 5, 80, 10), (3, 2, 60, 0), (4, 1, 80, 0)])
def test_groups_equal_all_pairs(spark, monkeypatch, seed, words, percent, at_once):
    monkeypatch.setattr(components_module, "PAIRS_PER_ROW", at_once)
    docs = chains(seed)
    got = similarity.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), words=words, percent=percent)
    assert sorted(map(tuple, got.collect())) == brute_force(docs, words, percent)


def test_repeated_and_missing_ids(spark):
    text = " ".join(f"w{i}" for i in range(40))
    docs = [(5, text), (5, text), (5, None), (None, text + " end"), (None, "alone"), (3, text)]
    rows = similarity.near_duplicates(spark.createDataFrame(docs, "id long, body string"), "id", "body").collect()
    assert sorted((str(r.id), r.n_shingles, r.component_id) for r in rows if r.n_shingles > 1) == [
        ("3", 36, 3), ("5", 36, 3), ("5", 36, 3), ("None", 37, 3)]
    assert sorted(str(r.component_id) for r in rows if r.n_shingles < 2) == ["5", "None"]
    assert similarity.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_long_paths_and_stars(spark):
    pick = random.Random(5)
    path = list(range(100, 160))
    pick.shuffle(path)
    links = [*zip(path, path[1:]), *((7, i) for i in range(8, 40)), (3, 3), (1, 2), (2, 1)]
    got = components(spark.createDataFrame([*links, (None, 4)], "a long, b long"))
    named = {x for a, b in links for x in (a, b)} - {3}
    assert sorted(map(tuple, got.collect())) == sorted(smallest_reachable(named, [x for x in links if x != (3, 3)]).items())


def test_job_equals_all_pairs(spark, sf0001):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    assert sorted(map(tuple, similarity.near_duplicates_job(spark, sf0001).collect())) == brute_force(docs, 4, 85)


@pytest.mark.parametrize("kind", ["long", "string"])
def test_rows_that_no_id_names_are_left_out_before_the_join(spark, kind):
    rows = spark.range(20_000).selectExpr(f"cast(nullif(id, 7) as {kind}) as doc_id", "id as text")
    ids = spark.range(0, 20_000, 100).selectExpr(f"cast(id as {kind}) as wanted").union(spark.sql(f"select cast(null as {kind})"))
    found = likely_among(rows, "doc_id", ids)
    texts = {r.text for r in found.collect()}
    assert found.columns == rows.columns and {7, *range(0, 20_000, 100)} <= texts and len(texts) < 220
    assert likely_among(rows, "doc_id", ids.limit(0)).count() == 0


def test_only_documents_of_possible_pairs_are_read_again(spark, monkeypatch):
    """Made-up texts, two of them alike."""
    moved = []
    monkeypatch.setattr(similarity, "likely_among", lambda *given: moved.append(likely_among(*given)) or moved[-1])
    docs = [(i, " ".join(f"w{i}-{k}" for k in range(30))) for i in range(300)]
    docs.append((300, docs[5][1] + " end"))
    got = {r.doc_id: r.component_id for r in similarity.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == {**{i: i for i in range(300)}, 300: 5}
    assert sum(rows.count() for rows in moved) < 10
