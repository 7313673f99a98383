"""Dividing documents into shards of nearly equal size, with DataFrame operations only.

Documents with equal texts stay together.  Texts are put in order by a hash, and
neighbours in that order form cells, whose number does not grow with the data.
The shards are runs of cells: the smallest capacity is searched with which a
greedy pass needs no more shards than there are, and the runs are cut within it.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slicewright.llm.tables import read_table

SHARDS = 40
CELLS = 1 << 14
ROW_BYTES = 16


def cut(sizes: list[int], shards: int) -> list[int]:
    """The shard of each size, so that shards are runs and the largest is as small as can be.

    A size over the average of what is left has a shard of its own, and the runs
    close up around it; all others then share the remaining shards evenly.
    """
    own, total, alone = {}, sum(sizes), sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    for i in alone:
        if len(own) == shards - 1 or sizes[i] * (shards - len(own)) <= total:
            break
        own[i] = len(own)
        total -= sizes[i]
    rest = [i for i in range(len(sizes)) if i not in own]
    starts = runs([sizes[i] for i in rest], shards - len(own))
    found = [own.get(i, 0) for i in range(len(sizes))]
    for place, i in enumerate(rest):
        found[i] = len(own) + bisect_right(starts, place) - 1
    return found


def runs(sizes: list[int], shards: int) -> list[int]:
    """Where each run starts if at most ``shards`` runs have the smallest capacity."""
    sums = [0, *accumulate(sizes)]

    def needed(capacity: int) -> list[int]:
        """How many runs the sizes from each place on take."""
        counts = [0] * len(sums)
        for i in range(len(sizes) - 1, -1, -1):
            counts[i] = 1 + counts[bisect_right(sums, sums[i] + capacity) - 1]
        return counts

    low, high = max([0, *sizes, -(-sums[-1] // shards)]), sums[-1]
    while low < high:
        middle = (low + high) // 2
        if needed(middle)[0] <= shards:
            high = middle
        else:
            low = middle + 1
    counts, starts = needed(high), [0]
    for left in range(shards - 1, 0, -1):
        start = starts[-1]
        if start >= len(sizes):
            break
        end = bisect_right(sums, sums[start] + high) - 1
        average = sums[start] + (sums[-1] - sums[start]) / (left + 1)
        best = min(end, max(start + 1, bisect_right(sums, average)))
        if best > start + 1 and average - sums[best - 1] < sums[best] - average:
            best -= 1
        while counts[best] > left:
            best += 1
        starts.append(best)
    return starts


def assign_shards(documents: DataFrame, text: str = "text", shards: int = SHARDS, cells: int = CELLS) -> DataFrame:
    """Add ``shard``, and the columns ``cell`` and ``parts`` by which ``with_slots`` numbers its rows.

    A document's size is that of its UTF-8 text plus ``ROW_BYTES``; null counts as
    empty.  Columns with these names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    documents = documents.drop("shard", "cell", "parts").withColumn("cell", F.pmod(F.xxhash64(body), F.lit(cells)).cast("int"))
    sizes = sorted(tuple(r) for r in documents.groupBy("cell").agg(
        F.sum(F.octet_length(body) + ROW_BYTES), F.count("*")).collect())  # a row per cell at most
    usual = max(1, sum(rows for _, _, rows in sizes) // cells)
    plan = [(cell, shard, 1 + rows // (4 * usual)) for (cell, _, rows), shard in zip(
        sizes, cut([size for _, size, _ in sizes], shards), strict=True)]
    plan = documents.sparkSession.createDataFrame(plan, "cell int, shard int, parts int")
    # the plan has a row per cell at most, so it can always be broadcast
    return documents.join(F.broadcast(plan), "cell", "left")


def with_slots(documents: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Number the rows of each shard from 0 without gaps, by the columns of ``assign_shards``.

    Rows are numbered in each part of a cell, and parts in their shard.  Large
    cells, such as those of many copies, have several parts.
    """
    documents = documents.withColumn("part", F.pmod(F.xxhash64(doc_id, F.lit(1)), "parts"))
    parts = documents.groupBy("shard", "cell", "part").count()
    before = Window.partitionBy("shard").orderBy("cell", "part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("cell", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    rank = F.row_number().over(Window.partitionBy("cell", "part").orderBy(doc_id))
    return (documents.withColumn("rank", rank).join(parts, ["cell", "part"])
            .withColumn("slot", F.col("before") + F.col("rank") - 1).drop("rank", "before", "cell", "part", "parts"))


def sharding_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document and its place there; shards have nearly equal bytes."""
    body = F.coalesce("text", F.lit(""))
    documents = assign_shards(read_table(spark, tables_dir, "documents")).select(
        "doc_id", (F.octet_length(body) + ROW_BYTES).cast("long").alias("size"), F.crc32(body).alias("text_crc32"),
        "shard", "cell", "parts")
    return with_slots(documents).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
