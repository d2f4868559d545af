"""Grouping documents whose 64-bit SimHash fingerprints almost agree.

A fingerprint bit is set if it is set in over half of the hashes of the
document's word shingles. To find fingerprints at most ``distance`` bits apart
without comparing all pairs, each is cut into so few segments that one of them
differs in at most one bit. Leaving out each bit of each segment in turn gives
its signatures; two such fingerprints share one, so equal signatures give the
candidates.

Pairing off all that share a signature would grow with the square of their number.
Instead each candidate is noted under every value that lies up to half of
``distance`` bits away from it. Two fingerprints have such a value in common just
when they are close enough, so all that are noted under a value are linked to the
first of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlake.llm.tables import in_small_batches
from sessionlake.operators.components import component_roots
from sessionlake.sources.workdir import saved

BITS = 64
HASH_SEED = 42
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str, shingle: int) -> int:
    """The fingerprint as a signed 64-bit number; 0 for a text without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)
    hashes = np.fromiter((digest(joined[s:e], HASH_SEED) for s, e in spans), np.dtype("<u8"), n)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, n, HASHES_AT_ONCE):
        octets = hashes[at : at + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id, digest (a hash of the text) and fingerprint of every row; NULL text counts as empty."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text.as_py(), shingle) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("digest"), pa.array(values, pa.int64())],
                ["doc_id", "digest", "fingerprint"],
            )

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("digest"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return in_small_batches(texts).mapInArrow(of_batches, "doc_id long, digest long, fingerprint long")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """One row per row of ``docs``: doc_id, digest, fingerprint, root and component_id.

    Documents are in one component if a chain of fingerprints, each at most
    ``distance`` bits from the next, joins them. ``root`` is the smallest
    fingerprint there and tells components apart; component_id is the smallest
    doc_id. Rows without a doc_id take part but never name a component (NULL if
    no row of it has an id), and components that share a doc_id can share a name.
    All tables grow with ``docs``, so none is broadcast from the driver.
    """
    rows = saved(fingerprints(docs, shingle), "fingerprints")
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = component_roots(close_fingerprints(distinct.select("fingerprint"), distance))
    root = F.coalesce("root", "fingerprint").alias("root")
    members = distinct.join(roots.hint("merge"), distinct["fingerprint"] == roots["node"], "left").select("fingerprint", "first_id", root)
    names = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = members.join(names.hint("merge"), "root").select("fingerprint", "root", "component_id")
    return rows.join(named.hint("merge"), "fingerprint").select("doc_id", "digest", "fingerprint", "root", "component_id")


def one_of_each_group(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """The rows of ``docs`` but for all near-duplicates after the first by doc_id.

    Rows that repeat both doc_id and text are one document and stay or go together.
    """
    groups = near_duplicates(docs, shingle, distance)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")
    first = groups.groupBy("root").agg(F.min(order).alias("first")).select("first.doc_id", "first.digest")
    same = first["doc_id"].eqNullSafe(docs["doc_id"]) & (first["digest"] == F.xxhash64(docs["text"]))
    return docs.join(first, same, "left_semi")


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def _masked(fingerprints: DataFrame, masks: list[int]) -> DataFrame:
    """Each fingerprint under each mask."""
    numbered = F.posexplode(F.lit([_signed(m) for m in masks])).alias("mask_no", "mask")
    return fingerprints.select("fingerprint", numbered).select(
        "fingerprint", "mask_no", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("rest")
    )


def _segment_masks(distance: int) -> list[int]:
    """For each bit, its segment without it."""
    segments = distance // 2 + 1
    bounds = [BITS * s // segments for s in range(segments + 1)]
    return [
        sum(1 << b for b in range(low, high) if b != left_out)
        for low, high in zip(bounds, bounds[1:], strict=False)
        for left_out in range(low, high)
    ]


def close_fingerprints(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints at most ``distance`` bits apart.

    Every close pair is linked, directly or through fingerprints close to both.
    """
    signatures = _masked(_spread_out(fingerprints), _segment_masks(distance))
    shared = signatures.groupBy("mask_no", "rest").agg(F.count("*").alias("n")).where("n > 1")
    alike = signatures.join(shared.hint("merge"), ["mask_no", "rest"], "left_semi").select("fingerprint").distinct()
    noted = _spread_out(alike).select("fingerprint", F.explode(_halfway_values(distance)).alias("value"))
    first = noted.groupBy("value").agg(F.min("fingerprint").alias("a"), F.count("*").alias("n")).where("n > 1")
    return noted.join(first.hint("merge"), "value").select("a", F.col("fingerprint").alias("b")).where("a != b").distinct()


def _spread_out(fingerprints: DataFrame) -> DataFrame:
    """Deal few rows that are about to become many to all tasks.

    They are dealt by a hash of their own, as Spark would keep rows that it has
    already grouped by fingerprint in the few tasks that they fill.
    """
    tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return fingerprints.repartition(tasks, F.xxhash64("fingerprint"))


def _halfway_values(distance: int) -> Column:
    """The values up to half of ``distance`` bits away from a fingerprint.

    An odd distance has no half: each value is then noted 64 times, without one
    of its bits, next to the number of that bit.
    """
    flips = [sum(1 << b for b in bits) for n in range(distance // 2 + 1) for bits in combinations(range(BITS), n)]
    flipped = F.transform(F.lit([_signed(f) for f in flips]), lambda flip: F.col("fingerprint").bitwiseXOR(flip))
    if distance % 2 == 0:
        return F.transform(flipped, lambda value: F.struct(F.lit(-1).alias("left_out"), value.alias("rest")))
    masks = F.lit([_signed((1 << BITS) - 1 - (1 << b)) for b in range(BITS)])
    without = F.transform(flipped, lambda value: F.transform(masks, lambda m, b: F.struct(b.alias("left_out"), value.bitwiseAND(m).alias("rest"))))
    return F.array_distinct(F.flatten(without))
