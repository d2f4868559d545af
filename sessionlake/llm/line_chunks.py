"""Removing multi-line passages that repeat anywhere in a corpus.

A passage is two or more neighbouring lines with at least ``min_words`` words
together. From every line the shortest passage that starts there and the
shortest that ends there are looked up in the whole corpus. Any repeated
passage, however long or short, is covered from end to end by such shortest
ones inside it, and they repeat with it; so exactly the lines of repeated
passages are found, wherever the passages stand and whatever is around them.

Blank lines have no words. Those inside a passage belong to it; at its edge one
counts only where it makes a single line of enough words a passage.

A shortest passage whose hash occurs more than once is a candidate. Its text is
then compared byte by byte. The first occurrence, by doc_id and line, stays and
the lines of every later one go, but for those it shares with the first. Each
removed line has an equal line earlier in that order, so at least one copy of
every line survives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlake.sources.workdir import saved

MIN_WORDS = 8


def drop_repeated_chunks(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with the same columns and rows, repeated passages cut from ``text``.

    Needs ``doc_id`` and ``text``; other columns pass through untouched.
    Repeated passages of fewer than ``min_words`` words stay. A NULL text stays
    NULL, a document made only of repeated passages keeps its row with an empty
    text, and rows that repeat both doc_id and text are one document and end up
    alike. NULL ids sort first.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    keyed = docs.select(
        F.col("doc_id").alias("id"),
        F.xxhash64("text").alias("digest"),
        F.col("text").alias("body"),
        *([F.struct(*others).alias("others")] if others else []),
    )
    repeated = _repeated_lines(keyed, min_words)
    joined = _with_lines(keyed.join(repeated, _same_document(keyed, repeated), "left").select(keyed["*"], "gone"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    text = F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")
    columns = {"doc_id": F.col("id"), "text": F.when(F.col("gone").isNull(), F.col("body")).otherwise(text)}
    columns |= {c: F.col("others").getField(c) for c in others}
    return joined.select(*[columns[c].alias(c) for c in docs.columns])


def _same_document(left: DataFrame, right: DataFrame) -> Column:
    return (left["digest"] == right["digest"]) & left["id"].eqNullSafe(right["id"])


def _with_lines(df: DataFrame) -> DataFrame:
    """Add ``lines``. Exploding a one-element array makes Spark split each text
    once, not again for every element of the arrays computed from it."""
    return df.select("*", F.explode(F.array(F.split(F.coalesce("body", F.lit("")), "\n"))).alias("lines"))


def _shortest(counts: Column, k: Column, step: int, min_words: int) -> Column:
    """How many lines from the k-th on, ``step`` by ``step``, make a passage; NULL if too few are left."""
    words, size = F.get(counts, k) + F.get(counts, k + step), F.when(F.lit(False), 0)
    for n in range(2, max(min_words, 2) + 1):
        size = size.when(words >= min_words, n)
        words = words + F.get(counts, k + n * step)
    return size


def _chunks(keyed: DataFrame, min_words: int) -> DataFrame:
    """One row per shortest passage: the document, first line, lines and hash.

    ``filled`` has the numbers of the lines with words and ``counts`` their
    words. Every array is made once for a document, by the same means as lines.
    """
    lined = _with_lines(keyed.where(F.col("body").contains("\n")).select("id", "digest", "body"))
    hashes = F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes")
    words = F.transform("lines", lambda line: F.regexp_count(line, F.lit(r"\S+"))).alias("words")
    counted = lined.select("id", "digest", F.inline(F.array(F.struct(hashes, words))))
    filled = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.get("words", i) > 0).alias("filled")
    counts = F.filter("words", lambda n: n > 0).alias("counts")
    counted = counted.select("*", F.inline(F.array(F.struct(filled, counts))))
    onward = F.transform("counts", lambda _, k: _shortest(F.col("counts"), k, 1, min_words))
    counted = counted.select("*", F.explode(F.array(onward)).alias("onward"))

    def span(first: Column, last: Column) -> Column:
        return F.struct(first.alias("start"), (last - first + 1).alias("size"))

    def back(k: Column) -> Column:
        size = _shortest(F.col("counts"), k, -1, min_words)
        return F.when(F.get("onward", k - size + 1) != size, span(F.get("filled", k - size + 1), F.get("filled", k)))

    def beside_blank(k: Column, step: int) -> Column:
        line = F.get("filled", k)
        alone = (F.get("counts", k) >= min_words) & (F.get("words", line + step) == 0)
        return F.when(alone, span(F.least(line, line + step), F.greatest(line, line + step)))

    spans = F.concat(
        F.transform("onward", lambda n, k: F.when(n.isNotNull(), span(F.get("filled", k), F.get("filled", k + n - 1)))),
        F.transform("counts", lambda _, k: back(k)),
        F.transform("counts", lambda _, k: beside_blank(k, 1)),
        F.transform("counts", lambda _, k: beside_blank(k, -1)),
    )
    hashed = F.transform(
        F.filter(spans, lambda s: s.isNotNull()),
        lambda s: F.struct(
            s["start"].alias("start"),
            s["size"].alias("size"),
            F.xxhash64(F.slice("hashes", s["start"] + 1, s["size"])).alias("chunk"),
        ),
    )
    return counted.select("id", "digest", F.inline(hashed))


def _repeated_lines(keyed: DataFrame, min_words: int) -> DataFrame:
    """Per document with repeated passages, the numbers of the lines to remove.

    Only numbers are stored. Candidates' texts are cut out of the documents in the
    same job that removes lines from them, so Spark can shuffle the documents once
    for both.
    """
    chunks = _chunks(keyed, min_words)
    frequent = chunks.groupBy("chunk").agg(F.count("*").alias("n")).where("n > 1").select("chunk")
    spans = chunks.join(frequent, "chunk").groupBy("id", "digest").agg(
        F.collect_set(F.struct("chunk", "start", "size")).alias("spans")
    )
    spans = saved(spans, "repeated-chunks")
    bodies = keyed.select("id", "digest", "body")
    texts = _with_lines(bodies.join(spans, _same_document(bodies, spans)).select(bodies["*"], "spans"))

    def passage(s: Column) -> Column:
        text = F.array_join(F.slice("lines", s["start"] + 1, s["size"]), "\n")
        return F.struct(s["chunk"].alias("chunk"), s["start"].alias("start"), s["size"].alias("size"), text.alias("chunk_text"))

    place = F.struct("id", "digest", "start")
    first = (
        texts.select("id", "digest", F.inline(F.transform("spans", passage)))
        .groupBy("chunk")
        .agg(F.min(place).alias("first"), F.min("chunk_text").alias("low"), F.max("chunk_text").alias("high"))
        .where("low = high")
        .select("chunk", "first")
    )
    same = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("digest") == F.col("first.digest"))
    start = F.when(same, F.greatest("start", F.col("first.start") + F.col("size"))).otherwise(F.col("start"))
    return (
        spans.select("id", "digest", F.inline("spans"))
        .join(first, "chunk")
        .where(~place.eqNullSafe(F.col("first")))
        .groupBy("id", "digest")
        .agg(F.flatten(F.collect_set(F.sequence(start, F.col("start") + F.col("size") - 1))).alias("gone"))
    )
