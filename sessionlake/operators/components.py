"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlake.sources.workdir import saved


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every linked node but the roots themselves.

    ``links`` has two columns of one type, ``a`` and ``b``. The root is the
    smallest node of the component. Nodes are tied to their smallest neighbour in
    turn from above and from below until every component is a star; the number of
    rounds grows with the logarithm of the component's size. Links are joined by
    shuffling both sides: each round's tables would otherwise pass through the
    driver, which keeps those of many rounds.
    """
    pairs = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node > root")
    pairs = saved(pairs.distinct(), "links")
    before = _state(pairs)
    while True:
        pairs = saved(_small_star(_large_star(pairs)), "links")
        after = _state(pairs)
        if after == before:
            return pairs
        before = after


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def _large_star(pairs: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest of all its neighbours."""
    both = pairs.union(pairs.select("root", "node")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return both.where("other > node").join(least.hint("merge"), "node").select(F.col("other").alias("node"), F.col("least").alias("root"))


def _small_star(pairs: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    least = pairs.groupBy("node").agg(F.min("root").alias("least"))
    moved = pairs.join(least.hint("merge"), "node").where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.union(least.select("node", F.col("least").alias("root"))).distinct()
