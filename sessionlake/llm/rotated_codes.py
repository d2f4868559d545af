"""Nearest-neighbour search over one-bit codes of randomly rotated vectors.

Each vector is taken relative to the nearest of a few centres, rotated at
random and reduced to the signs of its components, packed into bits. Two
numbers kept beside the code, its length and how well the signs point its way,
turn the product of the signs and a rotated query into an estimate of the
distance with an error bound. A query's exact distances are then computed only
for vectors whose lower bound is no larger than its k-th smallest upper bound.

Queries and codes are dealt into blocks, every pair of blocks is one piece of
work of bounded size, and only the small codes are sent around.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlake.sources.workdir import saved

CENTRES = 16
CENTRE_SAMPLE = 5000
CODES_IN_BLOCK = 50_000
QUERIES_IN_BLOCK = 500
#: Bits of a code for each component. Vectors are rotated in a space so many times
#: larger, where signs lose less.
BITS_EACH = 8
#: Half-width of the error bound in standard deviations of the estimate.
BOUND = 1.5


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding (doubles), without vectors that have no direction.

    Vectors that are NULL, empty or zero, or hold NULL or non-finite
    components, take no part, nor do rows without an id or vectors of another
    dimension than most. An id's repeated rows count once, the smallest vector.
    """
    wide = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    good = wide.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    sizes = good.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    good = good.where(F.size("embedding") == (sizes["size"] if sizes else 0))
    return good.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def centres(sample: np.ndarray, n: int, seed: int) -> np.ndarray:
    """A few rounds of k-means."""
    random = np.random.default_rng(seed)
    found = sample[random.choice(len(sample), min(n, len(sample)), replace=False)]
    for _ in range(8):
        nearest = _squared(sample, found).argmin(axis=1)
        found = np.array([sample[nearest == c].mean(axis=0) if (nearest == c).any() else found[c] for c in range(len(found))])
    return found


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1)[None] - 2 * a @ b.T, 0)


def _codes(vectors: DataFrame, rotated_centres: np.ndarray, rotation: np.ndarray) -> DataFrame:
    """vec_id, centre, packed signs, distance from the centre and alignment of the signs."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turned = _matrix(batch.column("embedding")) @ rotation
            centre = _squared(turned, rotated_centres).argmin(axis=1)
            rest = turned - rotated_centres[centre]
            norm = np.sqrt((rest**2).sum(axis=1))
            aligned = np.abs(rest).sum(axis=1) / np.sqrt(rest.shape[1]) / np.where(norm > 0, norm, 1)
            signs = [row.tobytes() for row in np.packbits(rest > 0, axis=1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(centre, pa.int32()), pa.array(signs, pa.binary()), pa.array(norm), pa.array(aligned)],
                ["vec_id", "centre", "signs", "norm", "aligned"],
            )

    return vectors.mapInArrow(encode, "vec_id long, centre int, signs binary, norm double, aligned double")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _candidates(queries: pd.DataFrame, codes: pd.DataFrame, rotated_centres: np.ndarray, rotation: np.ndarray, k: int) -> pd.DataFrame:
    """For each query of a block, the codes that may be among its ``k`` nearest in this block."""
    size = rotation.shape[1]
    signs = np.unpackbits(np.frombuffer(b"".join(codes["signs"]), np.uint8).reshape(len(codes), -1), axis=1)[:, :size]
    signs = (signs * 2.0 - 1) / np.sqrt(size)
    centre, norm = codes["centre"].to_numpy(), codes["norm"].to_numpy()
    aligned = np.where(codes["aligned"] > 0, codes["aligned"], 1)
    ids, found = codes["vec_id"].to_numpy(), []
    width = BOUND * np.sqrt(np.maximum(1 - aligned**2, 0)) / aligned / np.sqrt(max(size - 1, 1))
    offsets = (signs * rotated_centres[centre]).sum(axis=1)
    for query, vector in zip(queries["vec_id"], queries["embedding"], strict=True):
        turned = vector @ rotation
        far = np.sqrt(((turned - rotated_centres) ** 2).sum(axis=1))[centre]
        estimate = norm**2 + far**2 - 2 * norm * (signs @ turned - offsets) / aligned
        error = 2 * norm * far * width
        others = ids != query
        upper = np.where(others, estimate + error, np.inf)
        limit = np.partition(upper, k - 1)[k - 1] if len(upper) > k else np.inf
        kept = np.flatnonzero(others & (estimate - error <= limit))
        found.append(pd.DataFrame({"query_id": query, "vec_id": ids[kept], "lower": (estimate - error)[kept], "upper": upper[kept]}))
    return pd.concat(found)


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, seed: int = 0) -> DataFrame:
    """The ``k`` vectors nearest to each query by Euclidean distance.

    ``vectors`` has vec_id and embedding; ``is_query``, a condition on vec_id,
    picks the queries. Columns: query_id, rank from 1, vec_id and score, the
    exact distance. Ties go to the smaller id. See ``usable`` for rows that
    take no part. The bounds hold with high probability, not always, so a
    neighbour can be missed now and then.
    """
    good = saved(usable(vectors), "vectors")
    sample = good.orderBy(F.xxhash64("vec_id")).limit(CENTRE_SAMPLE).toPandas()
    if sample.empty:
        return good.select(
            F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")
        )
    points = np.stack(sample["embedding"])
    bits = points.shape[1] * BITS_EACH
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(bits, bits)))[0][: points.shape[1]]
    turned_centres = centres(points, CENTRES, seed) @ rotation

    # Of equal vectors only the k + 1 smallest ids can be among anyone's k nearest.
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    searched = good.withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy")
    codes = saved(_codes(searched, turned_centres, rotation), "codes")
    queries = good.where(is_query)
    code_blocks = codes.count() // CODES_IN_BLOCK + 1
    query_blocks = queries.count() // QUERIES_IN_BLOCK + 1

    def blocks(df: DataFrame, own: str, n: int, other: str, others: int) -> DataFrame:
        own_block = F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias(own)
        every = F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))
        return df.select("*", own_block, F.explode(every).alias(other))

    def search(queries: pd.DataFrame, codes: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or codes.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "lower": [], "upper": []})
        return _candidates(queries, codes, turned_centres, rotation, k)

    pair = ["query_block", "code_block"]
    asked = blocks(queries, "query_block", query_blocks, "code_block", code_blocks).groupBy(*pair)
    held = blocks(codes, "code_block", code_blocks, "query_block", query_blocks).groupBy(*pair)
    found = saved(
        asked.cogroup(held).applyInPandas(search, "query_id long, vec_id long, lower double, upper double"), "candidates"
    )
    by_upper = F.row_number().over(Window.partitionBy("query_id").orderBy("upper"))
    limits = found.withColumn("n", by_upper).where(F.col("n") <= k).groupBy("query_id").agg(
        F.when(F.count("*") == k, F.max("upper")).otherwise(float("inf")).alias("limit")
    )
    chosen = found.join(limits, "query_id").where("lower <= limit").select("query_id", "vec_id")
    origin = queries.select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("origin"))
    squares = F.zip_with("embedding", "origin", lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))
    ranked = chosen.join(good, "vec_id").join(origin, "query_id").select("query_id", "vec_id", distance.alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return ranked.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
