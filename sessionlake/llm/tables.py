"""Helpers that the corpus operations share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other character alone."""
    return F.translate(text, UPPER, UPPER.lower())


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, with its session set to hand rows to Python a few MB at a time.

    Texts differ so much in length that a number of rows bounds no memory.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
    return df


BLOCK_BYTES = 16_000_000
NUMBERING_PARTS = 256


def in_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """block, doc_id and packed text (NULL as empty) of every row, dealt at random
    into blocks of about ``block_bytes`` of text, small enough for one task's memory.

    Texts are compressed, as they are about to be shuffled; ``unpacked`` reads them.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            texts = pa.array([compress(text.as_py().encode()) for text in batch.column("text")], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("block"), batch.column("doc_id"), texts], batch.schema.names)

    text = F.coalesce("text", F.lit("")).alias("text")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(total // block_bytes + 1)).cast("int")
    rows = docs.select(block.alias("block"), F.col("doc_id").cast("long").alias("doc_id"), text)
    return in_small_batches(rows).mapInArrow(pack, "block int, doc_id long, text binary")


def unpacked(block: pa.Table) -> Iterator[str]:
    """The texts of a block, one after another."""
    decompress = zstandard.ZstdDecompressor().decompress
    return (decompress(text.as_py()).decode() for text in block.column("text"))


def numbered(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps.

    A group is numbered in many parts at once, each starting after those before
    it, so a group with most of the rows doesn't end up in one task.
    """
    parts = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(NUMBERING_PARTS)))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.groupBy(group, "_part").agg(F.count("*").alias("_n"))
    starts = starts.select(group, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order)) - 1
    return (
        parts.withColumn("_place", place)
        .join(starts, [group, "_part"])
        .select(*df.columns, (F.col("_start") + F.col("_place")).alias(name))
    )
