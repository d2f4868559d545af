"""Mining phrases whose words occur together more often than apart.

Every prefix of one or two words keys a stripe: a counter of the words that
follow it. Tasks count the stripes of a few million words at a time and stripes
of the same prefix are merged by adding them up. A merged stripe gives the number
of times the prefix occurs (its total), the counts of the phrases that are one
word longer (its entries) and the largest of them, which tells whether a longer
phrase makes the prefix superfluous.
"""

from __future__ import annotations

import itertools
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlake.llm.tables import UPPER, in_small_batches
from sessionlake.sources.workdir import saved

PIECE_ENDS = ".,;:!?\n\v\f\r"
END = b"\xff"  # no UTF-8 text holds this byte
WORDS_AT_ONCE = 4_000_000
BLOCK_BYTES = 16_000_000
NO_LANGUAGE = "und"

STRIPES = "lang string, block int, prefix array<string>, entries array<int>, next array<string>, n array<long>"
PHRASES = "lang string, phrase string, words int, f long, longer long"

_PREPARED = bytes.maketrans(
    (UPPER + PIECE_ENDS).encode(), UPPER.lower().encode() + END * len(PIECE_ENDS)
)


def tokens(text: str) -> list[bytes]:
    """The words of a text, with END after every piece."""
    return (text.encode().translate(_PREPARED) + END).replace(END, b" " + END + b" ").split()


def _stripes(lang: str, numbers: np.ndarray, words: list[bytes], blocks: int) -> pa.RecordBatch:
    """The stripes of a run of numbered words (0: END), one row for each block they are dealt to."""
    first, second, third = numbers[:-2], numbers[1:-1], numbers[2:]
    single, singles = np.unique(first[first > 0], return_counts=True)
    paired = (first > 0) & (second > 0)
    pairs, of_pair = np.unique(first[paired] << 32 | second[paired], return_inverse=True)
    digests = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    pair_block = (digests[pairs >> 32] * np.uint64(0x9E3779B97F4A7C15) + digests[pairs & 0xFFFFFFFF]) % np.uint64(blocks)
    entries, counts = np.unique(of_pair << 32 | third[paired], return_counts=True)

    # One-word prefixes have a single entry without a next word: their total.
    text = pa.array(words, pa.binary()).cast(pa.string())
    pair_text = pc.binary_join_element_wise(text.take(pairs >> 32), text.take(pairs & 0xFFFFFFFF), " ")
    prefix = pa.concat_arrays([pair_text, text.take(single)])
    block = np.concatenate([pair_block, digests[single] % np.uint64(blocks)]).astype(np.int64)
    sizes = np.concatenate([np.bincount(entries >> 32, minlength=len(pairs)), np.ones(len(single), np.int64)])
    following = np.concatenate([entries & 0xFFFFFFFF, np.zeros(len(single), np.int64)])
    following_text = text.take(pa.array(following, mask=following == 0))
    by_block = np.argsort(block, kind="stable")
    entry_by_block = np.argsort(np.repeat(block, sizes), kind="stable")
    found, starts = np.unique(block[by_block], return_index=True)
    prefix_offsets = np.append(starts, len(block))
    entry_offsets = np.append(0, np.add.reduceat(sizes[by_block], starts).cumsum())

    def lists(values: pa.Array, offsets: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)

    return pa.RecordBatch.from_arrays(
        [
            pa.array([lang] * len(found)),
            pa.array(found, pa.int32()),
            lists(prefix.take(by_block), prefix_offsets),
            lists(pa.array(sizes[by_block], pa.int32()), prefix_offsets),
            lists(following_text.take(entry_by_block), entry_offsets),
            lists(pa.array(np.concatenate([counts, singles])[entry_by_block], pa.int64()), entry_offsets),
        ],
        ["lang", "block", "prefix", "entries", "next", "n"],
    )


def counted_stripes(docs: DataFrame, blocks: int) -> DataFrame:
    """The stripes of all texts, merged within a few million words each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> Iterator[pa.RecordBatch]:
            words = [b"", *itertools.islice(numbers, 1, None)]
            for lang, runs in by_lang.items():
                run = np.concatenate([*runs, np.zeros(2, np.int64)])
                if run.any():
                    yield _stripes(lang, run, words, blocks)

        numbers, by_lang, held = _numbering(), defaultdict(list), 0
        for batch in batches:
            for lang, text in zip(batch.column("lang"), batch.column("text"), strict=True):
                found = tokens(text.as_py())
                by_lang[lang.as_py()].append(np.fromiter(map(numbers.__getitem__, found), np.int64, len(found)))
                held += len(found)
                if held >= WORDS_AT_ONCE:
                    yield from flush()
                    numbers, by_lang, held = _numbering(), defaultdict(list), 0
        yield from flush()

    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return in_small_batches(texts).mapInArrow(count, STRIPES)


def _numbering() -> defaultdict[bytes, int]:
    """Numbers words as they are looked up; END is 0."""
    numbers = defaultdict(itertools.count().__next__)
    numbers[END]
    return numbers


def merged_phrases(stripes: DataFrame, least: int) -> DataFrame:
    """Add up the stripes and read all phrases of one to three words off them (``PHRASES``).

    Only phrases that occur ``least`` times are returned. ``longer`` is the count
    of the commonest phrase that continues a phrase of two words. An empty phrase
    of no words stands for all words of a block.
    """

    def merge(block: pa.Table) -> pa.Table:
        lang = block.column("lang")[0].as_py()
        sizes = pc.list_flatten(block.column("entries")).to_numpy()
        prefix = pc.list_flatten(block.column("prefix")).combine_chunks().take(np.repeat(np.arange(len(sizes)), sizes))
        entries = pa.table(
            {"prefix": prefix, "next": pc.list_flatten(block.column("next")), "n": pc.list_flatten(block.column("n"))}
        )
        merged = entries.group_by(["prefix", "next"]).aggregate([("n", "sum")])
        extends = pc.is_valid(merged["next"])
        merged = merged.append_column("extension", pc.if_else(extends, merged["n_sum"], 0))
        totals = merged.group_by("prefix").aggregate([("n_sum", "sum"), ("extension", "max")])
        one_word = pc.invert(pc.match_substring(totals["prefix"], " "))
        all_words = pc.sum(totals["n_sum_sum"].filter(one_word)).as_py() or 0
        totals = totals.filter(pc.greater_equal(totals["n_sum_sum"], least))
        longest = merged.filter(pc.and_(extends, pc.greater_equal(merged["n_sum"], least)))
        phrase = pc.binary_join_element_wise(longest["prefix"], longest["next"], " ")
        found = pa.table({"phrase": totals["prefix"], "f": totals["n_sum_sum"], "longer": totals["extension_max"]})
        longer = pa.array(np.zeros(len(longest), np.int64))
        found = pa.concat_tables(
            [
                found,
                pa.table({"phrase": phrase, "f": longest["n_sum"], "longer": longer}),
                pa.table({"phrase": [""], "f": [all_words], "longer": [0]}),
            ]
        )
        words = pc.if_else(pc.equal(found["phrase"], ""), 0, pc.add(pc.count_substring(found["phrase"], " "), 1))
        langs = pa.array([lang] * len(found), pa.string())
        return found.add_column(0, "lang", langs).add_column(2, "words", words.cast(pa.int32()))

    return stripes.groupBy("lang", "block").applyInArrow(merge, PHRASES)


def _exact(*factors: Column) -> Column:
    """The product of whole numbers, exact up to 38 digits."""
    product = factors[0].cast("decimal(38,0)")
    for factor in factors[1:]:
        product = (product * factor.cast("decimal(38,0)")).cast("decimal(38,0)")
    return product


def collocations(docs: DataFrame, least: int = 10, covered_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two or three words of every language, best first.

    Words are cut at spaces and tabs; phrases don't cross punctuation or line
    breaks; A to Z are lower-cased. Rows without a language are taken together
    as ``und``; NULL and empty texts add nothing. A phrase scores by its weakest
    cut in two: a million times the square of its count ``a``, divided by the
    counts ``l`` and ``r`` of the parts. It is left out if a longer phrase around
    it occurs at least ``covered_percent`` as often. ``n`` counts the language's words.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    phrases = saved(merged_phrases(counted_stripes(docs, size // BLOCK_BYTES + 1), least), "phrases")
    n = phrases.where("words = 0").groupBy("lang").agg(F.sum("f").alias("n"))

    parts = F.split("phrase", " ")
    cuts = phrases.where("words > 1").select(
        "lang", "phrase", "words", F.col("f").alias("a"), "longer", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")
    )
    cuts = cuts.withColumns(
        {
            "left": F.array_join(F.slice(parts, F.lit(1), F.col("k")), " "),
            "right": F.array_join(F.slice(parts, F.col("k") + 1, F.col("words") - F.col("k")), " "),
        }
    )
    left = phrases.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l"))
    right = phrases.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r"))
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"])
    score = F.call_function("div", _exact(F.lit(1_000_000), F.col("a"), F.col("a")), _exact(F.col("l"), F.col("r")))
    weakest = scored.groupBy("lang", "phrase", "words", "a", "longer").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    )
    # What precedes a phrase isn't in its own stripe, but in those of phrases ending in it.
    endings = phrases.where("words = 3").groupBy("lang", F.substring_index("phrase", " ", -2).alias("phrase")).agg(F.max("f").alias("preceded"))
    longer = F.greatest("longer", F.coalesce("preceded", F.lit(0)))
    kept = weakest.join(endings, ["lang", "phrase"], "left").where(
        (longer < least) | (longer * 100 < F.col("a") * covered_percent)
    )
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(n, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
