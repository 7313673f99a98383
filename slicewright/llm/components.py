"""Groups of linked nodes, with DataFrame operations only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slicewright.llm.tables import written

PAIRS_PER_ROW = 1  # up to so many pairs for each row of the index, comparing all costs less than another round
EARLIER_KEYS = 4


def components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest node that links reach, for every linked node.

    Each round links all larger neighbours of a node to the smallest one, then
    all smaller ones.  The links become stars around the smallest nodes, in a
    number of rounds that grows with the logarithm of the longest path.  Links
    with a null end, and those of a node to itself, do not count.
    """
    links = links.where(f"{left} != {right}").select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
    links = written(links.distinct(), "links")
    before, state = None, _state(links)
    while state != before:
        links = written(_link_smaller(_link_larger(links)), "links")
        before, state = state, _state(links)
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return ends.union(links.select("b", "b").distinct())


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def _link_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _link_smaller(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    others = links.join(smallest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return others.union(smallest).distinct()


def link_by_keys(index: DataFrame, nodes: DataFrame, possible: F.Column, confirm: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Components of nodes that share a ``key`` of ``index`` and are confirmed to link.

    ``possible`` is a cheap condition on ``a`` and ``b``, rows of ``nodes``;
    ``confirm`` keeps the true links of a table of pairs ``a``, ``b``.  The nodes of
    a key are compared with the smallest first.  That makes one component of most
    large groups, and only nodes in different components are compared further.
    """
    by_key = Window.partitionBy("key").orderBy("node")
    index = (index.select("key", "node", F.first("node").over(by_key).alias("hub"), F.lag("node").over(by_key).alias("previous"))
             .where("node != hub and node != previous").select("key", "hub", "node"))
    index = written(index, "index")
    links = confirm(_hub_pairs(index, nodes, possible))
    index, before = index.select("key", "node"), float("inf")
    while True:
        known = components(links)
        index = written(_in_several(index, known), "index")
        sizes = index.groupBy("key", "component").count().groupBy("key").agg(
            F.sum("count").alias("all"), F.sum(F.col("count") * F.col("count")).alias("linked"))
        rows, pairs = sizes.agg(F.sum("all"), F.sum((F.col("all") * F.col("all") - F.col("linked")) / 2)).first()
        if not rows:
            return known
        last = pairs <= PAIRS_PER_ROW * rows or pairs > before / 2
        if last:
            found = _open_pairs(index, nodes, possible)
        else:  # one more node of each key is compared with all others, and is then done
            # each key picks its own, so that keys of one large group try many of its nodes at once
            hubs = index.groupBy("key").agg(F.min_by(F.struct("node", "component"), F.xxhash64("key", "node")).alias("first"))
            marked = index.join(hubs, "key").where("node != first.node")
            found = _hub_pairs(marked.where("component != first.component").select(F.col("first.node").alias("hub"), "node"), nodes, possible)
            index = marked.select("key", "node")
        before = pairs
        links = confirm(found).union(known.where("node != component"))
        if last:
            return components(links)


def _in_several(index: DataFrame, known: DataFrame) -> DataFrame:
    """The rows of keys whose nodes are in more than one component, with the component."""
    index = index.select("key", "node").join(known, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
    several = index.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return index.join(several.select("key"), "key")


def _hub_pairs(index: DataFrame, nodes: DataFrame, possible: F.Column) -> DataFrame:
    """Pairs ``a``, ``b`` of a hub and a node that may link."""
    pairs = index.select("hub", "node").distinct()
    for name, column in (("hub", "a"), ("node", "b")):
        pairs = pairs.join(nodes.select(F.col("node").alias(name), F.struct(*nodes.columns).alias(column)), name)
    return pairs.where(possible).select("a.node", "b.node").toDF("a", "b")


def _open_pairs(index: DataFrame, nodes: DataFrame, possible: F.Column) -> DataFrame:
    """All pairs ``a``, ``b`` that share a key, may link and are in different components.

    Nodes outside a key's largest component meet all its nodes, so the largest
    component is never joined with itself.  Two nodes that share many keys would meet
    at each of them, so every row carries the keys just before its own: nodes that have
    one of those in common have met already, and at their first common key none can be.
    """
    sizes = index.groupBy("key", "component").count()
    largest = sizes.groupBy("key").agg(F.max_by("component", F.struct("count", "component")).alias("largest"))
    earlier = Window.partitionBy("node").orderBy("key").rowsBetween(-EARLIER_KEYS, -1)
    index = index.withColumn("earlier", F.collect_list("key").over(earlier)).join(nodes, "node").join(largest, "key")
    index = index.select("key", "largest", F.struct("component", "earlier", *nodes.columns).alias("a"))
    others = index.where("a.component != largest").select("key", F.col("a").alias("b"))
    pairs = index.join(others, "key").where(
        "a.component != b.component and (a.component = largest or a.component < b.component)")
    pairs = pairs.where(possible & ~F.arrays_overlap("a.earlier", "b.earlier"))
    return pairs.select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct()
