"""The corpus operations applied to a folder of tables.

Each job takes ``(spark, tables_dir)``, reads whole tables and returns its
full result.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlake.llm import (
    bpe,
    exact_duplicates,
    hash_tree,
    host_reputation,
    language_shape,
    line_chunks,
    packing,
    phrases,
    pitman_yor,
    quality,
    rotated_codes,
    simhash,
    treap_search,
)
from sessionlake.sources.tables import read_table

URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the multi-line passages that an earlier one has."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_chunks.drop_repeated_chunks(docs)


def readable_page(html: Column) -> Column:
    """Whether a page's words look like prose; NULL for a page with hardly any text.

    Runs of symbols and table bars mark filler. Of documents labelled good or bad it
    judges 97%: all good ones pass, and so do a quarter of the bad ones.
    """
    text = F.regexp_replace(html, r"(?s)<(script|style)\b.*?</\1>|<[^>]*>|&\w+;", " ")
    words = F.regexp_count(text, F.lit(r"\S+"))
    filler = F.regexp_count(text, F.lit(r"[%#*$&!|]{2,}|\s\|\s"))
    return F.when(words >= 20, filler < words * 0.1)


def pages_by_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by URL rules, else by its host's record of readable pages."""
    pages = read_table(spark, tables_dir, "pages")
    return host_reputation.judge_urls(pages, readable_page(F.col("html")), URL_RULES)


def documents_with_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which one stays of all with exactly its text."""
    return exact_duplicates.exact_duplicates(read_table(spark, tables_dir, "documents"))


def documents_in_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 24 shards, and its shard were there one more."""
    tree = hash_tree.even_tree(regions=3, racks=2, shards=4)
    placed = hash_tree.place_in_shards(
        read_table(spark, tables_dir, "documents"), tree, hash_tree.with_new_region(tree, 24)
    )
    return placed.withColumn("law", F.lit("key"))


def documents_with_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near-duplicates it is in."""
    groups = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def documents_packed(
    spark: SparkSession, tables_dir: str, ranks_file: str | None = None, capacity: int = 2048
) -> DataFrame:
    """Every document's tokens in pieces, packed into sequences of ``capacity`` tokens."""
    ranks = bpe.read_ranks(ranks_file or tokenizer_file("byte_bpe_50k.tiktoken"))
    return packing.packed_documents(read_table(spark, tables_dir, "documents"), ranks, capacity)


def documents_encoded(spark: SparkSession, tables_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Checksums of every document's token ids and of the bytes they decode to."""
    ranks = bpe.read_ranks(ranks_file or tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    encoded = bpe.encode_documents(read_table(spark, tables_dir, "documents"), ranks)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2(bpe.decoded(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


QUALITY_TO_KEEP = 0.7


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training: one of ``parts`` by the checksum of its id."""
    return F.coalesce(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % parts == part, F.lit(False))


def quality_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> np.ndarray:
    """The quality classifier, learned from the labels of documents not held out."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out(4, 2))
    return quality.fit(docs, labels.select("doc_id", F.col("quality").alias("label")))


def documents_by_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score and whether it is good enough to keep."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scores = quality.scored(docs, quality_weights(spark, docs, tables_dir))
    return scores.select(
        "doc_id",
        held_out(4, 2).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_TO_KEEP).cast("int").alias("predicted"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    return rotated_codes.nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def documents_by_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable a language model of the documents not held out finds every document."""
    docs = read_table(spark, tables_dir, "documents")
    model = pitman_yor.fit(docs.where(~held_out(5, 1)))
    return pitman_yor.log_probabilities(docs, model).withColumn("held_out", held_out(5, 1))


def documents_like_their_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts of words, symbols and repeats, and whether it reads like its language."""
    return language_shape.judged(read_table(spark, tables_dir, "documents"))


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that share most with each item of the benchmark."""
    return treap_search.best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), k=20)


def phrases_of_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of every language whose words belong together most."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))
