"""Connected components of links between ids, as repeated joins and minima.

Each round lets every node pass the smallest id in its neighbourhood to its
larger neighbours, then to its smaller ones, until every node points at the
smallest id of its component.  The rounds needed grow with the logarithm of the
longest chain, and no component is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _towards_least(pairs: DataFrame) -> DataFrame:
    """For pairs (node, other): link each other to the smallest id known at the node."""
    least = pairs.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("m", "node").alias("least"))
    return pairs.join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))


def components(links: DataFrame) -> DataFrame:
    """From links (a, b) in any direction: every linked id with its component's smallest id.

    The result has columns ``id`` and ``component``; the smallest ids themselves are left out.
    Links of an id to itself are allowed and mean nothing.
    """
    now = _ordered(links).checkpoint()
    state = _state(now)
    while state[0]:
        both = now.select(F.col("a").alias("node"), F.col("b").alias("other")).union(
            now.select(F.col("b").alias("node"), F.col("a").alias("other"))
        )
        larger = _ordered(_towards_least(both).where("a > b"))
        down = larger.select(F.col("a").alias("node"), F.col("b").alias("other"))
        down = down.union(down.select("node", F.col("node").alias("other")))
        now = _ordered(_towards_least(down)).checkpoint()
        last, state = state, _state(now)
        if state == last:
            break
    return now.select(F.col("a").alias("id"), F.col("b").alias("component"))


def _ordered(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(links: DataFrame) -> tuple:
    """Number of links and a hash over them; equal when a round changed nothing."""
    row = links.agg(
        F.count(F.lit(1)), F.sum(F.shiftright(F.xxhash64("a", "b"), 20)), F.sum(F.shiftright(F.xxhash64("b", "a"), 20))
    ).first()
    return tuple(row)
