"""Connected components of a link table, by alternating star contraction.

Each round hangs a node's neighbours on its smallest neighbour: first the
larger ones, then the smaller ones.  The links end as stars around the smallest
node of each component.  Rounds are joins and grouped minimums, which keep no
list of a node's links; but all links of one node are joined in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from commentpulse.llm.common import remove_stored, stored


def _hang(links: DataFrame, among: DataFrame) -> DataFrame:
    """``links`` (a, b) with b replaced by the smallest neighbour of a in ``among``, or a itself if smaller."""
    low = among.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    return links.join(low, links.a == low.node).select("a", "b", F.least("a", "low").alias("low"))


def _round(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    larger = _hang(both, both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    smaller = _hang(larger, larger)
    return (smaller.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(smaller.select("a", F.col("low").alias("b"))).where("a > b").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for each node that is not itself a root.

    ``links`` has two bigint columns ``a`` and ``b``, in any order; self-links and repeated links are ignored.
    """
    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    now = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "links")
    seen = state(now)
    while seen[0]:
        before, now = now, stored(_round(now), "links")
        remove_stored(before)
        if (new := state(now)) == seen:
            break
        seen = new
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
