"""Placing documents in shards by descending a weighted tree of hash draws.

The tree has regions, racks and shards. At each level every child draws a
number from the row's key and the child's name, scaled by the child's weight,
and the smallest wins, so a child is chosen in proportion to its weight and a
key's draws for one child never depend on the others. Changing weights
therefore moves rows only between subtrees whose weights change. A shard added
as a region of its own only ever takes rows, from everywhere alike, into itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlake.llm.tables import numbered

#: region -> rack -> shard number -> weight
Tree = dict[str, dict[str, dict[int, float]]]


def even_tree(regions: int, racks: int, shards: int) -> Tree:
    """Equal weights; shards numbered from 0 through all racks."""
    return {
        f"region{r}": {
            f"rack{r}.{k}": {(r * racks + k) * shards + s: 1.0 for s in range(shards)} for k in range(racks)
        }
        for r in range(regions)
    }


def with_new_region(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own."""
    return tree | {f"region-of-{shard}": {f"rack-of-{shard}": {shard: weight}}}


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard that ``key``, a 64-bit hash, descends to. Weights must be positive."""
    racks = {region: {rack: sum(s.values()) for rack, s in below.items()} for region, below in tree.items()}
    region = _draw(key, {r: sum(w.values()) for r, w in racks.items()})
    rack = _by_parent(region, {r: _draw(key, w) for r, w in racks.items()})
    shards = {rack: _draw(key, s) for below in tree.values() for rack, s in below.items()}
    return _by_parent(rack, shards)


def _draw(key: Column, weights: dict) -> Column:
    """The child with the smallest exponential draw; the rate is its weight."""
    if len(weights) == 1:
        return F.lit(next(iter(weights)))

    def draw(child, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(str(child))), 11) + F.lit(0.5)) / F.lit(2.0**53)
        return F.struct((-F.log(uniform) / F.lit(float(weight))).alias("draw"), F.lit(child).alias("child"))

    return F.least(*[draw(child, weight) for child, weight in weights.items()])["child"]


def _by_parent(parent: Column, choices: dict) -> Column:
    (first, choice), *rest = choices.items()
    return reduce(lambda c, x: c.when(parent == x[0], x[1]), rest, F.when(parent == first, choice))


def place_in_shards(docs: DataFrame, tree: Tree, grown: Tree | None = None) -> DataFrame:
    """One row per row of ``docs`` with its shard and its place there.

    Columns: doc_id, size (UTF-8 bytes of the text plus 8), text_crc32, shard,
    slot (gapless from 0 in each shard) and grown_shard, the shard in the tree
    ``grown``. The doc_id alone decides the shard; rows without one are placed
    by their text. A NULL text has no bytes.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id")).alias("key"),
    )
    placed = rows.select(
        "doc_id",
        "size",
        "text_crc32",
        shard_of(F.col("key"), tree).alias("shard"),
        (shard_of(F.col("key"), grown) if grown else F.lit(None).cast("int")).alias("grown_shard"),
    )
    return numbered(placed, "shard", ["doc_id", "text_crc32", "size"], "slot")
