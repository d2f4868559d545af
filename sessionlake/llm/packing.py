"""Packing tokenised documents into training sequences of a fixed length.

How pieces can be combined depends on their lengths alone, and there are no
more lengths than tokens in a sequence. So the plan is made from the number of
pieces of each length: pieces longer than a third of a sequence go at most two
to a sequence, each longest one with the longest that still fits beside it;
shorter ones, longest first, fill the tightest gap that takes them. Steps of
the plan cover runs of pieces, so its size depends on the sequence length and
not on the corpus. Joining it to the pieces, numbered within their length,
places them all.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlake.llm.bpe import Ranks, WordIds
from sessionlake.llm.tables import in_small_batches, numbered
from sessionlake.sources.workdir import saved

PIECES = "doc_id long, piece int, start long, length long, ids binary"
BATCH_BYTES = 2_000_000


def token_pieces(docs: DataFrame, ranks: Ranks, capacity: int, end_id: int = 0) -> DataFrame:
    """Every document's ids, then ``end_id``, in pieces of at most ``capacity`` ids.

    Columns: doc_id, piece (from 0), start, length and ids (little-endian
    32-bit numbers). Only longer documents are cut; all pieces but the first
    are full. A NULL or empty text is the end id alone.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids = WordIds(ranks)
        rows, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                ids = word_ids.encode(text.as_py()) + end
                total = len(ids) // 4
                bounds = [0, *range(total % capacity or capacity, total + 1, capacity)]
                for piece, (start, stop) in enumerate(zip(bounds, bounds[1:], strict=False)):
                    rows.append((doc_id.as_py(), piece, start, stop - start, ids[start * 4 : stop * 4]))
                held += len(ids)
                if held >= BATCH_BYTES:
                    yield _piece_batch(rows)
                    rows, held = [], 0
        yield _piece_batch(rows)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return in_small_batches(texts).mapInArrow(cut, PIECES)


def _piece_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
    columns = zip(*rows, strict=True) if rows else [[] for _ in kinds]
    return pa.RecordBatch.from_arrays(
        [pa.array(values, kind) for values, kind in zip(columns, kinds.values(), strict=True)], list(kinds)
    )


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Steps (length, first piece, pieces, first sequence, offset).

    Each puts a run of pieces of one length, numbered within it from 0, into
    as many consecutive sequences, all at the same offset.
    """
    left, placed, steps, sequences = dict(counts), Counter(), [], 0
    gaps: list[int] = []
    by_gap: dict[int, list[tuple[int, int]]] = {}

    def place(length: int, n: int, sequence: int, offset: int) -> None:
        steps.append((length, placed[length], n, sequence, offset))
        placed[length] += n
        left[length] -= n

    def leave(gap: int, sequence: int, n: int) -> None:
        if gap and n:
            if gap not in by_gap:
                by_gap[gap] = []
                insort(gaps, gap)
            by_gap[gap].append((sequence, n))

    large = sorted(length for length, n in counts.items() if 3 * length > capacity and n)
    while large:
        longest = large.pop()
        while left[longest]:
            fits = bisect_right(large, capacity - longest)
            if 2 * longest <= capacity and left[longest] > 1:
                partner, n = longest, left[longest] // 2
            elif fits:
                partner = large[fits - 1]
                n = min(left[longest], left[partner])
            else:
                partner, n = 0, left[longest]
            place(longest, n, sequences, 0)
            if partner:
                place(partner, n, sequences, longest)
                if partner != longest and not left[partner]:
                    large.remove(partner)
            leave(capacity - longest - partner, sequences, n)
            sequences += n

    for length in sorted((length for length, n in left.items() if n), reverse=True):
        while left[length]:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                n = -(-left[length] // (capacity // length))
                leave(capacity, sequences, n)
                sequences += n
                continue
            gap = gaps[at]
            sequence, room = by_gap[gap].pop()
            if not by_gap[gap]:
                del by_gap[gap], gaps[at]
            n = min(room, -(-left[length] // (gap // length)))
            place(length, n, sequence, capacity - gap)
            leave(gap, sequence + n, room - n)
            leave(gap - length, sequence, n)
    return steps


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with sequence_id and offset, its place in that sequence.

    Needs doc_id, piece and length (1 to ``capacity``). Sequences are filled
    from offset 0 without gaps.
    """
    counts = {row["length"]: row["n"] for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = pieces.sparkSession.createDataFrame(
        packing_plan(counts, capacity), "length long, first long, n long, sequence long, offset long"
    )
    order = ["doc_id", "piece", *[c for c in pieces.columns if c not in ("doc_id", "piece", "length")]]
    ranked = numbered(pieces, "length", order, "_rank").alias("p")
    step = F.broadcast(plan).alias("s")
    here = (F.col("p.length") == F.col("s.length")) & F.col("_rank").between(
        F.col("s.first"), F.col("s.first") + F.col("s.n") - 1
    )
    return ranked.join(step, here).select(
        *[F.col(f"p.{c}") for c in pieces.columns],
        (F.col("s.sequence") + F.col("_rank") - F.col("s.first")).alias("sequence_id"),
        F.col("s.offset").alias("offset"),
    )


def packed_documents(docs: DataFrame, ranks: Ranks, capacity: int = 2048) -> DataFrame:
    """The pieces of all documents, a checksum of each one's ids, and their places."""
    pieces = token_pieces(docs, ranks, capacity).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
    )
    return pack(saved(pieces, "pieces"), capacity)
