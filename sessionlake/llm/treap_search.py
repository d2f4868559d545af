"""Finding the best documents for texts of a benchmark, by the words they share.

Documents are searched in tiles of a few thousand. A tile is a grid of terms and
documents whose points are impacts: what a term adds to a document's score before
it is weighted. The grid is kept as a K2-treap: a quadtree without its empty cells,
each holding the greatest impact below it. An item's terms are rows of the grid.
Their cells over the same documents together bound the score of those documents,
so the search descends all rows at once, the most promising documents first, and
stops when nothing left can reach the best ones found.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from sessionlake.llm.tables import UPPER, in_small_batches
from sessionlake.sources.workdir import saved

ITEM_BLOCK_BYTES = 4_000_000
TILE_DOCUMENTS = 1 << 14
RANGES_AT_ONCE = 512

_TERM_BYTES = (UPPER + UPPER.lower() + "0123456789").encode()
_PREPARED = bytes(b if b in _TERM_BYTES or b >= 0x80 else 0x20 for b in range(256)).translate(
    bytes.maketrans(UPPER.encode(), UPPER.lower().encode())
)
_ONES = np.array([n.bit_count() for n in range(16)])


def terms(text: str) -> list[bytes]:
    """The runs of letters, digits and characters beyond ASCII, A to Z lower-cased."""
    return text.encode().translate(_PREPARED).split()


@dataclass(frozen=True)
class Treap:
    """The cells of all levels in one row, finest first.

    ``children`` has a bit for each quarter of a cell that isn't empty and
    ``first`` is the place of the first of them. The last cell is an empty one.
    """

    levels: int
    peak: np.ndarray
    children: np.ndarray
    first: np.ndarray

    @property
    def empty(self) -> int:
        return len(self.peak) - 1


def _spread(numbers: np.ndarray) -> np.ndarray:
    """The bits of each number with a 0 before every bit."""
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        numbers = (numbers | numbers << shift) & mask
    return numbers


def build_treap(rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray) -> Treap:
    """The treap of a grid with at least one point; no two points share a place."""
    levels = int(max(rows.max(), columns.max())).bit_length()
    cells = _spread(rows.astype(np.int64)) << 1 | _spread(columns.astype(np.int64))
    order = np.argsort(cells)
    cells, peaks = cells[order], impacts[order]
    peak, children, first, placed = [peaks], [np.zeros(len(cells), np.uint8)], [np.zeros(len(cells), np.int64)], 0
    for _ in range(levels):
        parents, starts = np.unique(cells >> 2, return_index=True)
        quarters = np.left_shift(1, cells & 3).astype(np.uint8)
        peaks = np.maximum.reduceat(peaks, starts)
        peak.append(peaks)
        children.append(np.bitwise_or.reduceat(quarters, starts))
        first.append(starts + placed)
        placed += len(cells)
        cells = parents
    nothing = np.zeros(1, np.int64)
    return Treap(levels, *(np.concatenate([*parts, nothing.astype(parts[0].dtype)]) for parts in (peak, children, first)))


def search(treap: Treap, rows: np.ndarray, weights: np.ndarray, k: int, at_least: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Columns and scores of the ``k`` best columns with a score of ``at_least``.

    A column's score is the weighted sum of the item's rows in it. The best come
    first, ties in the order of the columns.
    """
    inside = rows < 1 << treap.levels
    rows, weights = rows[inside], weights[inside]
    cells = np.full((1, len(rows)), treap.empty - 1)
    bounds = treap.peak[cells] @ weights
    column, level = np.zeros(1, np.int64), np.full(1, treap.levels)
    best_columns, best_scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    while len(bounds) and bounds.max() >= at_least:
        if len(bounds) > RANGES_AT_ONCE:
            chosen = np.zeros(len(bounds), bool)
            chosen[np.argpartition(bounds, -RANGES_AT_ONCE)[-RANGES_AT_ONCE:]] = True
        else:
            chosen = np.ones(len(bounds), bool)
        single = chosen & (level == 0)
        if single.any():
            best_columns = np.concatenate([best_columns, column[single]])
            best_scores = np.concatenate([best_scores, bounds[single]])
            best = np.lexsort((best_columns, -best_scores))[:k]
            best_columns, best_scores = best_columns[best], best_scores[best]
            if len(best) == k:
                at_least = max(at_least, int(best_scores[-1]))
        split = chosen & (level > 0)
        parents, below = cells[split], level[split] - 1
        lower_half = (rows >> below[:, None] & 1) << 1
        halves = []
        for right in (0, 1):
            quarter = lower_half | right
            children = treap.children[parents]
            place = treap.first[parents] + _ONES[children & (1 << quarter) - 1]
            halves.append(np.where(children >> quarter & 1, place, treap.empty))
        new_cells = np.concatenate(halves)
        new_bounds = treap.peak[new_cells] @ weights
        columns = np.concatenate([column[split] << 1, column[split] << 1 | 1])
        bounds = np.concatenate([bounds[~chosen], new_bounds])
        open_ones = bounds >= at_least
        bounds = bounds[open_ones]
        cells = np.concatenate([cells[~chosen], new_cells])[open_ones]
        column = np.concatenate([column[~chosen], columns])[open_ones]
        level = np.concatenate([level[~chosen], below, below])[open_ones]
    return best_columns, best_scores


def _postings(docs: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """doc_id, n_terms and, of the numbered terms, which each document holds how often."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, sizes, found, times = [], [0], [], []
            for text in batch.column("text"):
                words = terms(text.as_py())
                counts = Counter(number[w] for w in words if w in number)
                lengths.append(len(words))
                found.extend(counts.keys())
                times.extend(counts.values())
                sizes.append(len(found))
            offsets = pa.array(sizes, pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(v, pa.int32())) for v in (found, times)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths, pa.int64()), *lists], names)

    names = ["doc_id", "n_terms", "terms", "times"]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return in_small_batches(texts).mapInArrow(read, "doc_id long, n_terms long, terms array<int>, times array<int>")


def _search_block(docs: DataFrame, items: list[tuple[int, list[bytes]]], k: int) -> DataFrame:
    """item (its number), doc_id and score of each item's best documents of every tile."""
    vocabulary = sorted({word for _, words in items for word in words})
    postings = saved(_postings(docs, {word: n for n, word in enumerate(vocabulary)}), "postings")
    n_docs, n_terms = postings.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    frequency = np.zeros(len(vocabulary), np.int64)
    for term, count in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[term] = count
    weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in frequency]
    # Frequent terms share cells, so that they don't raise the bounds of rare ones.
    row = np.empty(len(vocabulary), np.int64)
    row[np.argsort(-frequency, kind="stable")] = np.arange(len(vocabulary))
    number = {word: n for n, word in enumerate(vocabulary)}
    asked = []
    for item, words in items:
        counts = Counter(number[w] for w in words)
        asked.append((item, row[list(counts)], np.array([weight[t] * times for t, times in counts.items()], np.int64)))

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached = dict.fromkeys((item for item, _, _ in asked), 1)
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= TILE_DOCUMENTS:
                yield search_tile(pa.Table.from_batches(held), reached)
                held = []
        if held:
            yield search_tile(pa.Table.from_batches(held), reached)

    def search_tile(tile: pa.Table, reached: dict[int, int]) -> pa.RecordBatch:
        tile = tile.sort_by("doc_id").combine_chunks()
        found_items, found_docs, found_scores = [], [], []
        lists = tile.column("terms").combine_chunks()
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
        if sizes.sum():
            length = tile.column("n_terms").to_numpy()
            times = tile.column("times").combine_chunks().flatten().to_numpy().astype(np.int64)
            column = np.repeat(np.arange(len(tile)), sizes)
            spread = 75 + np.array([25 * int(n) * n_docs // n_terms for n in length], np.int64)
            impact = 1_000_000_000 * times // (1000 * times + 12 * spread[column])
            treap = build_treap(row[lists.flatten().to_numpy()], column, impact)
            for item, rows, weights in asked:
                columns, scores = search(treap, rows, weights, k, reached[item])
                if len(scores) == k:
                    reached[item] = max(reached[item], int(scores[-1]))
                found_items += [item] * len(columns)
                found_docs.append(columns)
                found_scores.append(scores)
        places = np.concatenate([np.zeros(0, np.int64), *found_docs])
        scores = np.concatenate([np.zeros(0, np.int64), *found_scores])
        ids = tile.column("doc_id").take(pa.array(places)).combine_chunks()
        return pa.RecordBatch.from_arrays([pa.array(found_items, pa.int32()), ids, pa.array(scores)], ["item", "doc_id", "score"])

    return postings.mapInArrow(search_tiles, "item int, doc_id long, score long")


def _in_blocks(rows: Iterator[Row]) -> Iterator[list[Row]]:
    """Items in blocks of a bounded size."""
    block, size = [], 0
    for row in rows:
        block.append(row)
        size += len(row["text"] or "") + 100
        if size >= ITEM_BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def best_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """item_id, rank, doc_id and score of each item's ``k`` best documents.

    Items are searched in blocks of bounded size, each against all documents.
    Items and documents without terms (NULL or empty texts) find and add nothing;
    rows that repeat an item_id are ranked each on their own. Equal scores are
    ranked by doc_id, rows without one last.
    """
    results = [docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")]
    for block in _in_blocks(items.select("item_id", "text").toLocalIterator()):
        asked = [(n, words) for n, row in enumerate(block) if (words := terms(row["text"] or ""))]
        if not asked:
            continue
        found = saved(_search_block(docs, asked, k), "found")
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ids = docs.sparkSession.createDataFrame([(n, row["item_id"]) for n, row in enumerate(block)], "item int, item_id long")
        best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        results.append(best.join(ids, "item").select("item_id", "rank", "doc_id", "score"))
    union = results[0]
    for result in results[1:]:
        union = union.union(result)
    return union
