"""Telling natural text from junk by comparing it with its language as a whole.

For every language of the corpus two histograms are taken over all its text: of
kinds of characters and of its commonest words. A document is compared with the
references of all languages and judged by the closest one, in Jensen-Shannon
distance (0: alike, 1: nothing in common). A short text strays from any
reference by chance, so each distance only counts from a minimum length on.

Plain counts of words, symbols, repeated lines and repeated passages come first;
a text that is too short or repeats too much fails on those alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlake.llm.tables import in_small_batches
from sessionlake.sources.workdir import saved

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = b"#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Kinds of characters, told apart by their first byte in UTF-8.
KINDS = {
    "vowels": "aeiou",
    "consonants": "bcdfghjklmnpqrstvwxyz",
    "capitals": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": "0123456789",
    "sentence marks": ".,;:?'\"()-",
}
OTHER_ASCII, BEYOND_ASCII = len(KINDS), len(KINDS) + 1

COMMON_WORDS = 100
MIN_LANGUAGE_SHARE = 0.01
MIN_CHARS_TO_JUDGE = 200
MIN_WORDS_TO_JUDGE = 50
MAX_KIND_DISTANCE = 0.35
MAX_WORD_DISTANCE = 0.5

RESULT = """doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, kind_distance double, word_distance double"""


@dataclass(frozen=True)
class References:
    """What the languages look like: a row for each, every row summing to 1.

    ``words`` holds each language's commonest words; the last column of
    ``word_shares`` stands for all its other words.
    """

    kind_shares: np.ndarray
    words: list[list[bytes]]
    word_shares: np.ndarray


def _kind_of_byte() -> np.ndarray:
    """A matrix that turns counts of byte values into counts of kinds of characters."""
    kinds = np.zeros((256, len(KINDS) + 2), np.int64)
    kinds[0x21:0x80, OTHER_ASCII] = 1
    kinds[0xC0:, BEYOND_ASCII] = 1  # the bytes from 0x80 to 0xBF continue a character
    for n, chars in enumerate(KINDS.values()):
        kinds[list(chars.encode())] = np.eye(len(KINDS) + 2, dtype=np.int64)[n]
    kinds[:0x09, OTHER_ASCII] = kinds[0x0E:0x20, OTHER_ASCII] = 1
    return kinds


def references(docs: DataFrame) -> References:
    """The references of all languages with at least 1% of all words, from all their text.

    This bounds their number, whatever ``lang`` holds. Rows without a language
    are left out; they are judged like all others.
    """
    words = docs.where("lang is not null").select("lang", F.explode(F.regexp_extract_all("text", F.lit(WORD), 0)).alias("word"))
    counts = saved(words.groupBy("lang", "word").agg(F.count("*").alias("n")), "word-counts")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    large = totals.where(F.col("total") >= F.lit(MIN_LANGUAGE_SHARE) * totals.agg(F.sum("total")).scalar())
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    common = counts.withColumn("place", F.row_number().over(by_count)).where(F.col("place") <= COMMON_WORDS)
    tops = common.join(large, "lang").groupBy("lang").agg(F.first("total"), F.collect_list(F.struct("n", "word"))).collect()
    chars = [F.sum(F.regexp_count("word", F.lit(f"[{_escaped(chars)}]")) * F.col("n")) for chars in KINDS.values()]
    ascii_chars = F.sum(F.regexp_count("word", F.lit(r"[\x00-\x7F]")) * F.col("n"))
    kinds = {r[0]: r[1:] for r in counts.groupBy("lang").agg(*chars, ascii_chars, F.sum(F.length("word") * F.col("n"))).collect()}

    kind_shares, top_words = np.zeros((len(tops), len(KINDS) + 2)), []
    word_shares = np.zeros((len(tops), COMMON_WORDS + 1))
    for row, (lang, total, top) in enumerate(tops):
        *named, in_ascii, all_chars = kinds[lang]
        kind_shares[row] = np.array([*named, in_ascii - sum(named), all_chars - in_ascii]) / all_chars
        word_shares[row, : len(top)] = [n / total for n, _ in top]
        word_shares[row, -1] = 1 - word_shares[row].sum()
        top_words.append([word.encode() for _, word in top])
    return References(kind_shares, top_words, word_shares.clip(0))


def _escaped(chars: str) -> str:
    return "".join(f"\\x{ord(c):02x}" for c in chars)


def distances(counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """The Jensen-Shannon distance of histograms from references, over the last axis."""
    own = counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)
    middle = (own + shares) / 2

    def divergence(p: np.ndarray) -> np.ndarray:
        return (p * np.log2(np.where(p > 0, p, 1) / np.where(middle > 0, middle, 1))).sum(axis=-1)

    return np.sqrt(((divergence(own) + divergence(shares)) / 2).clip(0, 1))


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in windows of eight words that the text has twice or more."""
    if len(words) <= WINDOW:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    if len(numbers) == len(words):
        return 0
    for span in (1, 2, 4):  # equal numbers stand for equal stretches of 2, 4 and 8 words
        _, ids = np.unique(ids[:-span] * len(words) + ids[span:], return_inverse=True)
    starts = np.flatnonzero(np.bincount(ids)[ids] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int((edges.cumsum() > 0).sum())


def judged(docs: DataFrame, known: References | None = None) -> DataFrame:
    """Every document's counts and whether it is kept (``RESULT``); NULL text counts as empty.

    ``docs`` needs doc_id, lang and text; an empty text is not kept. Distances
    are those from the closest language, NULL below their minimum length or
    without any reference, and don't count then.
    """
    known = known or references(docs)
    flat = sorted({word for words in known.words for word in words})
    number = {word: n for n, word in enumerate(flat)}
    columns = np.full((len(known.words), COMMON_WORDS), len(flat))
    for row, words in enumerate(known.words):
        columns[row, : len(words)] = [number[w] for w in words]
    kind_of_byte = _kind_of_byte()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plain = np.zeros((batch.num_rows, 5), np.int64)
            kinds = np.zeros((batch.num_rows, 1, kind_of_byte.shape[1]), np.int64)
            common = np.zeros((batch.num_rows, len(flat) + 1), np.int64)
            for row, text in enumerate(batch.column("text")):
                data = text.as_py().encode()
                words = data.split()
                octets = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
                lines = [line for line in data.split(b"\n") if line.strip()]
                kinds[row, 0] = octets @ kind_of_byte
                found = [number[w] for w in words if w in number]
                common[row] = np.bincount(np.array(found, np.int64), minlength=len(flat) + 1)
                symbols = octets[list(SYMBOLS)].sum()
                plain[row] = len(words), kinds[row].sum(), symbols, len(lines) - len(set(lines)), repeated_words(words)
            n_words, n_chars, repeated = plain[:, 0], plain[:, 1], plain[:, 4]
            failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
            of_language = common[:, columns]
            others = n_words[:, None, None] - of_language.sum(axis=2, keepdims=True)
            by_word = distances(np.concatenate([of_language, others], axis=2), known.word_shares)
            by_kind = distances(kinds, known.kind_shares)
            rows = np.arange(batch.num_rows)
            if known.words:
                closest = by_word.argmin(axis=1)
                by_word, by_kind = by_word[rows, closest], by_kind[rows, closest]
            else:
                by_word = by_kind = np.zeros(batch.num_rows)
            no_kind = (n_chars < MIN_CHARS_TO_JUDGE) | (not known.words)
            no_word = (n_words < MIN_WORDS_TO_JUDGE) | (not known.words)
            alike = (no_kind | (by_kind <= MAX_KIND_DISTANCE)) & (no_word | (by_word <= MAX_WORD_DISTANCE))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    *(pa.array(column) for column in plain.T),
                    pa.array(failed),
                    pa.array(~failed & alike),
                    pa.array(by_kind, mask=no_kind),
                    pa.array(by_word, mask=no_word),
                ],
                names,
            )

    names = [field.split()[0] for field in RESULT.split(",")]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return in_small_batches(texts).mapInArrow(judge, RESULT)
