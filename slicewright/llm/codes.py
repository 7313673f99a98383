"""Compressing vectors to short codes: each part of a vector becomes the index of a learned entry.

The codebooks are learned from all vectors, in whole numbers, so results are exact.
After a round, most entries no longer move.  A part whose own entry stayed where it was
keeps its stored distance and is compared with the moved entries only; all other parts
are compared with the whole codebook.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewright.llm.tables import read_table, written

SCALE = 1024
PARTS = 4
ENTRIES = 256  # at most, as a code has one byte for each part
ROUNDS = 4
BLOCK = 4_096  # vectors that one comparison takes
REDUCERS = 16  # of each part, the entries are added up in so many groups
EXACT = 1 << 53  # doubles hold all whole numbers up to here


def whole_numbers(vectors: DataFrame, embedding: str, scale: int, parts: int) -> DataFrame:
    """The rows whose vector can be used, with ``vector`` as whole numbers ``floor(scale * x)``.

    Vectors that are null, empty or hold a null or non-finite component are left out, and
    so are those of another length than most.  Larger numbers than distances can be
    exact for are cut to the largest that they can.
    """
    vector = F.col(embedding).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = vectors.where(F.coalesce(finite & (F.size(vector) > 0), F.lit(False))).withColumn("vector", vector)
    lengths = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    length = lengths["n"] if lengths else parts
    most = float(int((2 ** 61 / -(-length // parts)) ** 0.5))
    cut = F.transform("vector", lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(most)), F.lit(-most))))
    return usable.where(F.size("vector") == length).withColumn("vector", cut)


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances, as whole numbers, of each point to each entry."""
    largest = max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0))
    kind = np.float64 if 4 * float(largest) ** 2 * points.shape[1] < EXACT else np.int64
    if kind is np.int64:  # the products below might not fit
        return np.stack([((points - entry) ** 2).sum(axis=1) for entry in entries], axis=1)
    points, entries = points.astype(kind), entries.astype(kind)
    return ((points ** 2).sum(axis=1)[:, None] - 2 * points @ entries.T + (entries ** 2).sum(axis=1)).astype(np.int64)


def reassign(points: np.ndarray, entries: np.ndarray, moved: np.ndarray, code: np.ndarray, distance: np.ndarray) -> None:
    """Update the nearest entry of each point in place, given that of the last round.

    Ties go to the lower index.  Entries that did not move are no nearer than before,
    so only the moved ones can take over a point whose own entry stayed.
    """
    lost = moved[code]
    if lost.any():
        between = squared_distances(points[lost], entries)
        code[lost] = between.argmin(axis=1)
        distance[lost] = between.min(axis=1)
    kept, active = np.flatnonzero(~lost), np.flatnonzero(moved)
    if len(kept) and len(active):
        between = squared_distances(points[kept], entries[active])
        best, least = active[between.argmin(axis=1)], between.min(axis=1)
        better = (least < distance[kept]) | (least == distance[kept]) & (best < code[kept])
        code[kept[better]], distance[kept[better]] = best[better], least[better]


def assign(state: DataFrame, books: list[np.ndarray], moved: list[np.ndarray]) -> DataFrame:
    """The state with each part's nearest entry and its exact distance after the entries have moved."""
    shared = state.sparkSession.sparkContext.broadcast((books, moved))  # ENTRIES vectors at most
    names = state.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books, moved = shared.value
        for whole in batches:
            for start in range(0, len(whole), BLOCK):
                batch = whole.slice(start, BLOCK)
                points = np.split(matrix(batch["vector"]), splits(books), axis=1)
                codes, distances = matrix(batch["codes"]).copy(), matrix(batch["distances"]).copy()
                for part, (entries, active) in enumerate(zip(books, moved, strict=True)):
                    reassign(points[part], entries, active, codes[:, part], distances[:, part])
                yield pa.RecordBatch.from_arrays([*batch.select(names[:-2]).columns, lists(codes), lists(distances)], names=names)

    return state.mapInArrow(run, state.schema)


def matrix(column: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of an array."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))


def splits(books: list[np.ndarray]) -> np.ndarray:
    """Where in a vector the second and all later parts begin."""
    return np.cumsum([book.shape[1] for book in books])[:-1]


def totals(state: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """For each part and entry, the sum of the parts assigned to it, and last their number.

    Tasks add up their own vectors first; the sums of all tasks are then added by
    groups of entries.
    """
    breaks, entries = splits(books), len(books[0])
    schema = "part int, block int, sums array<long>"
    groups = np.array_split(np.arange(entries), REDUCERS)

    def rows(sums: dict[tuple[int, int], np.ndarray]) -> pa.RecordBatch:
        keys = list(sums)
        return pa.RecordBatch.from_arrays(
            [pa.array([part for part, _ in keys], pa.int32()), pa.array([block for _, block in keys], pa.int32()),
             pa.array([sums[key].ravel() for key in keys], pa.list_(pa.int64()))], names=["part", "block", "sums"])

    def add_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((entries, book.shape[1] + 1), np.int64) for book in books]
        for batch in batches:
            codes = matrix(batch["codes"])
            for part, points in enumerate(np.split(matrix(batch["vector"]), breaks, axis=1)):
                order = np.argsort(codes[:, part], kind="stable")
                used, first = np.unique(codes[order, part], return_index=True)
                counted = np.concatenate([points[order], np.ones((len(order), 1), np.int64)], axis=1)
                if len(used):
                    sums[part][used] += np.add.reduceat(counted, first)
        yield rows({(part, block): own[group] for part, own in enumerate(sums) for block, group in enumerate(groups)})

    def add_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for part, block, own in zip(batch["part"].to_pylist(), batch["block"].to_pylist(), batch["sums"], strict=True):
                sums[part, block] = sums.get((part, block), 0) + own.values.to_numpy()
        yield rows(sums)

    added = (state.select("vector", "codes").mapInArrow(add_vectors, schema)
             .repartition(len(books) * REDUCERS, "part", "block").mapInArrow(add_tasks, schema).collect())
    found = {(row.part, row.block): np.array(row.sums, np.int64) for row in added}
    return [np.concatenate([found[part, block] for block in range(REDUCERS)]).reshape(entries, -1) for part in range(len(books))]


def learn_codes(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", scale: int = SCALE, parts: int = PARTS,
                entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, list[np.ndarray]]:
    """The usable rows with ``codes`` and ``distances``, one of each per part, and the codebook of each part.

    A codebook starts as that part of the vectors with the smallest ids.  Each round moves
    every entry to the mean of its parts, rounded down; entries without parts stay.  The
    columns of the input stay, but ``vector``, ``codes`` and ``distances`` are replaced.
    Without any usable vector the codebooks are empty.
    """
    if not 1 <= entries <= 256:
        raise ValueError("entries must be 1 to 256")
    usable = whole_numbers(vectors.drop("vector", "codes", "distances") if embedding != "vector" else vectors, embedding, scale, parts)
    none = F.array_repeat(F.lit(0).cast("long"), parts)
    state = written(usable.drop(embedding if embedding != "vector" else "").withColumn("codes", none).withColumn("distances", none), "vectors")
    first = [row.vector for row in state.orderBy(F.col(vec_id).asc_nulls_last(), "vector").limit(entries).select("vector").collect()]
    if not first:
        return state, []
    books = np.array_split(np.array(first, np.int64), parts, axis=1)
    moved = [np.ones(len(book), bool) for book in books]
    for turn in range(rounds + 1):
        state = written(assign(state, books, moved), "codes")
        if turn < rounds:
            sums = totals(state, books)
            new = [np.where(own[:, -1:] > 0, own[:, :-1] // np.maximum(own[:, -1:], 1), book) for own, book in zip(sums, books, strict=True)]
            moved = [(a != b).any(axis=1) for a, b in zip(new, books, strict=True)]
            books = new
    return state, books


def digest(books: list[np.ndarray]) -> str:
    """The SHA-256 of all entries' components in decimals, joined by commas."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()


def codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every vector, its error, and the total error of all vectors with the same label."""
    state, books = learn_codes(read_table(spark, tables_dir, "embeddings"))
    error = F.aggregate("distances", F.lit(0).cast("long"), lambda total, x: total + x)
    coded = state.select("vec_id", "label", F.lower(F.concat_ws("", F.transform("codes", lambda x: F.lpad(F.hex(x), 2, "0")))).alias("code"),
                         error.alias("error"))
    labels = written(coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(labels, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256"))
