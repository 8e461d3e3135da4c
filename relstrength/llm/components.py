"""Connected components of a graph given as links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relstrength.functions.lineage import Workspace


def _linked_to_least(pairs: DataFrame) -> DataFrame:
    """Each (u, v) with the least node beside or at u."""
    least = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    return pairs.join(least, "u")


def components(links: DataFrame, work: Workspace) -> DataFrame:
    """(node, component) for every node of ``links`` (u, v) but the least of each component.

    Each round links the neighbours of every node to the least of them, larger
    ones first, then smaller ones. No round makes more links than there were,
    and their number falls to one for each node in a few rounds, a logarithm of
    the component's size squared at worst.
    """
    down = links.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    now, state, step = work.save(down, "links_0"), None, 0
    while True:
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _linked_to_least(both).filter("v > u and v <> least").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        small = _linked_to_least(large)
        small = small.select(F.col("v").alias("u"), F.col("least").alias("v")).union(small.select("u", F.col("least").alias("v")))
        step += 1
        now = work.save(small.filter("u <> v").distinct(), f"links_{step}")
        work.drop(f"links_{step - 1}")
        before, state = state, tuple(now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if state == before:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component"))
