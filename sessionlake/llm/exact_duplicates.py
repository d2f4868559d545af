"""Finding exact copies of documents, very frequent texts apart from the rest.

A Misra-Gries summary (Spark's ``freqItems``) names every digest that could
make up more than a given share of the rows. Their exact counts and winners
come from one aggregation, are bounded in number by that share, and are
broadcast, so rows of a hugely repeated text are settled where they are read
and never meet in one task. All other digests are shuffled; by then no group
is larger than that share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlake.sources.workdir import saved

FREQUENT_SHARE = 0.001


def exact_duplicates(docs: DataFrame, frequent_share: float = FREQUENT_SHARE) -> DataFrame:
    """One row per row of ``docs``: which document stays for its text.

    Columns: doc_id, keep_id (the largest doc_id with this text), group_size,
    kept and text_sha256. A NULL text counts as empty. Rows that repeat a
    doc_id and its text are the same document: all of them count in
    group_size and share one answer. A NULL doc_id stays only where no row of
    the group has an id.
    """
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    rows = saved(docs.select("doc_id", digest.alias("text_sha256")), "text-digests")
    winners = _frequent_winners(rows, frequent_share)
    settled = rows.join(F.broadcast(winners), "text_sha256")
    same_text = Window.partitionBy("text_sha256")
    others = rows.join(F.broadcast(winners.select("text_sha256")), "text_sha256", "left_anti").select(
        "text_sha256",
        "doc_id",
        F.max("doc_id").over(same_text).alias("keep_id"),
        F.count("*").over(same_text).alias("group_size"),
    )
    return settled.unionByName(others).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def _frequent_winners(rows: DataFrame, share: float) -> DataFrame:
    """Digest, keep_id and group_size of each text with over ``share`` of all rows.

    The summary holds at most 1 / share candidates, some of them false; the
    exact count throws those out.
    """
    candidates = rows.freqItems(["text_sha256"], share).select(
        F.explode("text_sha256_freqItems").alias("text_sha256")
    )
    least = rows.count() * share
    return (
        rows.join(F.broadcast(candidates), "text_sha256")
        .groupBy("text_sha256")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where(F.col("group_size") > least)
    )
