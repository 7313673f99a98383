"""Near-duplicate documents: an exact Jaccard join of word shingles.

Documents with equal shingle sets are one node.  Two sets that are similar share
most shingles, so they also share some in the first part of any common order, the
prefix.  The order puts frequent shingles last.  Rare shingles of the prefix are
indexed one by one.  Frequent ones would bring many documents together that share
no more than a passage, so they are indexed in pairs: they are divided into
classes, and the prefix is longer by one shingle per class, so that two similar
sets share a rare shingle or two frequent ones of the same class.

Documents that share an index key are compared with the smallest of them first.
Most large groups become one component that way, and only nodes that are still in
different components are compared further.  No pair that may be similar is left
out, and no group is expanded into all its pairs unless they may all be new links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewright.llm.components import link_by_keys
from slicewright.llm.tables import likely_among, read_table, small_batches, written
from slicewright.llm.tokens import by_size
from slicewright.llm.words import BASE, SPACES, hash_words, mix, shingle_sets, windows

SHINGLE_WORDS = 5
PERCENT = 80
COUNTER_BITS = 20
COUNTER_PARTS = 64
SKETCH = 8  # numbers of 64 bits


def frequency_levels(documents: DataFrame, words: int) -> np.ndarray:
    """How frequent the shingles of each counter are: 0 for the usual, else the higher the more.

    All shingles of all documents are counted in ``2**COUNTER_BITS`` counters.
    They only decide order and classes, so a rare shingle that shares a counter
    with a frequent one costs nothing but some speed.
    """
    size = (1 << COUNTER_BITS) // COUNTER_PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in by_size(batches):
            found = hash_words(batch["text"], SPACES)
            total += np.bincount((windows(found.hashes, words) >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), minlength=len(total))
        yield rows_of({part: total[part * size:(part + 1) * size] for part in range(COUNTER_PARTS)})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"], strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        yield rows_of(sums)

    def rows_of(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(parts), pa.int32()), pa.array([x.tobytes() for x in parts.values()], pa.binary())],
                                          names=["part", "counts"])

    schema = "part int, counts binary"
    parts = documents.select("text").mapInArrow(count, schema).repartition(COUNTER_PARTS, "part").mapInArrow(add, schema).collect()
    if not parts:
        return np.zeros(1 << COUNTER_BITS, np.uint8)
    counts = np.concatenate([np.frombuffer(row.counts, np.int64) for row in sorted(parts)])
    usual = np.median(counts)
    above = (counts - usual) / (4 * np.sqrt(usual) + 8)
    return np.where(above >= 1, 1 + np.log2(np.maximum(above, 1)), 0).astype(np.uint8)


def index_keys(shingles: np.ndarray, levels: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two sets share at least one if their similarity reaches ``percent``.

    The number of classes grows with the sets.  Sets near the next power of two
    have keys for both sizes.
    """
    n = len(shingles)
    level = levels[(shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]
    order = np.argsort(level, kind="stable")  # shingles come sorted, so ties keep one common order
    keys, size = [], 1 << (n.bit_length() - 1)
    for scale in [size, 2 * size] if 100 * n >= percent * 2 * size else [size]:
        classes = max(1, scale // 32)
        first = order[:n - (percent * n + 99) // 100 + 1 + classes]
        rare, often = shingles[first[level[first] == 0]], shingles[first[level[first] > 0]]
        keys.append(mix(rare + np.uint64(scale)))
        if len(often) > 1:
            own = (often * np.uint64(BASE) >> np.uint64(32)) % np.uint64(classes)
            order_ = np.argsort(own, kind="stable")
            own, often, step = own[order_], mix(often[order_]), 1
            while (same := np.flatnonzero(own[step:] == own[:-step])).size:
                keys.append(mix((often[same] + often[same + step]) ^ np.uint64(scale)))
                step += 1
    return np.concatenate(keys)


def parities(shingles: np.ndarray) -> np.ndarray:
    """At least as many bits as shingles: whether an odd number of them falls on each."""
    size = max(64 * SKETCH, 1 << (len(shingles) - 1).bit_length()) if len(shingles) else 64 * SKETCH
    counts = np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.uint64)


def folded(bits: np.ndarray, size: int) -> np.ndarray:
    """The parities on fewer bits; ``size`` counts numbers of 64 bits."""
    return np.bitwise_xor.reduce(bits.reshape(-1, size), axis=0)


def may_be_similar(percent: int) -> F.Column:
    """Whether the sizes and sketches of ``a`` and ``b`` allow the similarity.

    Each bit in which two sketches differ takes a shingle that only one set has.
    """
    a, b = F.col("a"), F.col("b")
    differ = sum((F.bit_count(a.sketch[i].bitwiseXOR(b.sketch[i])) for i in range(SKETCH)), F.lit(0))
    return ((100 * F.least(a.n, b.n) >= percent * F.greatest(a.n, b.n))
            & ((100 + percent) * differ <= (100 - percent) * (a.n + b.n)))


def node_of(shingles: np.ndarray) -> int:
    """A number for the set, the same for equal sets."""
    if not len(shingles):
        return 0
    spread = mix(shingles * np.uint64(BASE))
    return int(mix(np.array([spread.sum() ^ np.bitwise_xor.reduce(mix(spread))]))[0].view(np.int64))


def near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    Two documents link if the Jaccard similarity of their sets of ``words``-word
    shingles is at least ``percent`` of 100; the component id is the smallest
    document id that links reach.  A text of fewer words is one shingle.  Null and
    empty texts have no shingle and link with nothing.  Documents that share an id
    keep a row each.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must be over 50 and at most 100")
    documents = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    small_batches(documents.sparkSession)
    context = documents.sparkSession.sparkContext
    levels = context.broadcast(frequency_levels(documents, words))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            sets = shingle_sets(hash_words(batch["text"], SPACES), words)
            keys = [index_keys(x, levels.value, percent) if len(x) else x for x in sets]
            ends, bits = np.cumsum([0, *map(len, keys)]), [parities(x) for x in sets]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([node_of(x) for x in sets], pa.int64()), pa.array([len(x) for x in sets], pa.int64()),
                 pa.array([x.tobytes() for x in bits], pa.binary()), pa.array([folded(x, SKETCH).view(np.int64) for x in bits], pa.list_(pa.int64())),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.uint64), *keys]).view(np.int64)))],
                names=["doc_id", "node", "n_shingles", "bits", "sketch", "keys"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    signed = written(documents.mapInArrow(sign, f"doc_id {kind}, node long, n_shingles long, bits binary, sketch array<long>, keys array<long>"), "shingles")
    member = (node_components(documents, signed, words, percent).withColumnRenamed("node", "linked"))
    rows = signed.select("doc_id", "node", "n_shingles").join(member, F.col("node") == F.col("linked"), "left")
    rows = rows.withColumn("group", F.coalesce("component", "node")).select("doc_id", "n_shingles", "group")
    smallest = rows.where("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("members")).where("members > 1")
    return (rows.join(smallest.select("group", "component_id"), "group", "left")
            .select(F.col("doc_id").alias(doc_id), "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id")).alias("component_id")))


def node_components(documents: DataFrame, signed: DataFrame, words: int, percent: int) -> DataFrame:
    """The component of every node that links to another."""
    nodes = signed.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("bits").alias("bits"),
        F.first("sketch").alias("sketch"))
    nodes = written(nodes, "nodes")
    return link_by_keys(signed.select(F.explode("keys").alias("key"), "node"), nodes.select("node", "n", "sketch"),
                        may_be_similar(percent), lambda pairs: similar(documents, nodes, pairs, words, percent))


def similar(documents: DataFrame, nodes: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Of the pairs of nodes ``a`` and ``b``, those whose sets are similar enough.

    As many parity bits as there are shingles rule out nearly all others before
    whole sets are moved.  The sets come from the texts again, of the documents in
    pairs only.
    """
    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(len(batch), bool)
            total = batch["n_a"].to_numpy() + batch["n_b"].to_numpy()
            for i, (a, b) in enumerate(zip(batch["bits_a"], batch["bits_b"], strict=True)):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                size = min(len(a), len(b))
                differ = int(np.bitwise_count(folded(a, size) ^ folded(b, size)).sum())
                keep[i] = (100 + percent) * differ <= (100 - percent) * total[i]
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    for side in "ab":
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("n").alias(f"n_{side}"), F.col("bits").alias(f"bits_{side}")), side)
    pairs = pairs.select("a", "b", "n_a", "n_b", "bits_a", "bits_b").mapInArrow(possible, "a long, b long")
    pairs = written(pairs, "candidates")
    needed = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct().join(nodes, "node").select(F.col("doc_id").alias("wanted")).distinct()
    needed = written(needed, "needed")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            found = shingle_sets(hash_words(batch["text"], SPACES), words)
            yield pa.RecordBatch.from_arrays([pa.array([node_of(x) for x in found], pa.int64()), pa.array([x.tobytes() for x in found], pa.binary())],
                                             names=["node", "shingles"])

    wanted = likely_among(documents, "doc_id", needed).join(needed, F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi")
    found = written(wanted.select("text").mapInArrow(sets, "node long, shingles binary"), "sets")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(len(batch), bool)
            for i, (a, b) in enumerate(zip(batch["shingles_a"], batch["shingles_b"], strict=True)):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([a, b]), kind="stable")
                shared = np.count_nonzero(both[1:] == both[:-1])
                keep[i] = 100 * shared >= percent * (len(both) - shared)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    for side in "ab":
        pairs = pairs.join(found.select(F.col("node").alias(side), F.col("shingles").alias(f"shingles_{side}")), side)
    return written(pairs.mapInArrow(compare, "a long, b long"), "similar")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document: 4-word shingles, similarity of 0.85 or more."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), words=4, percent=85)
