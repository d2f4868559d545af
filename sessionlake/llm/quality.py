"""A text quality classifier: logistic regression on hashed word n-grams.

Runs of letters and digits and runs of other characters are words. Words and
pairs of neighbouring words are hashed into a fixed number of buckets, so the
model's size doesn't depend on the vocabulary. It is trained one document at a
time by follow-the-regularised-leader updates, which leave buckets that don't
help at exactly 0. A document's score is the sparse dot product of its n-grams
with the weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlake.llm.tables import in_small_batches

WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^\s0-9A-Za-z\x80-\xff]+")
BUCKET_BITS = 20
REPEATED = 0x5BD1E995
MAX_TRAINING_DOCS = 6000


@dataclass(frozen=True)
class Training:
    """Step size and regularisation of the updates, and passes over the sample."""

    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.05
    passes: int = 4


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text's words and word pairs, and their values.

    A value is the logarithm of the count, scaled so that the squares sum to 1.
    A word right after itself counts as a repetition, whatever the word.
    """
    words = np.fromiter(map(crc32, WORD.findall(text.encode())), np.uint64)
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0)
    after = np.where(words[1:] == words[:-1], np.uint64(REPEATED), words[1:])
    before = np.where(words[1:] == words[:-1], np.uint64(REPEATED), words[:-1])
    pairs = (before * np.uint64(0x9E3779B97F4A7C15)) ^ (after * np.uint64(0xC2B2AE3D27D4EB4F))
    mixed = np.concatenate((words * np.uint64(0x9E3779B97F4A7C15), pairs))
    buckets, counts = np.unique((mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), return_counts=True)
    values = np.log1p(counts)
    return buckets, values / np.sqrt(values @ values)


def train(samples: list[tuple[np.ndarray, np.ndarray, int]], how: Training, seed: int = 0) -> np.ndarray:
    """The weights, one for each bucket and last the bias, from (buckets, values, label)."""
    z, n = np.zeros((1 << BUCKET_BITS) + 1), np.zeros((1 << BUCKET_BITS) + 1)

    def weights(at) -> np.ndarray:
        size = (how.beta + np.sqrt(n[at])) / how.alpha + how.l2
        return np.where(np.abs(z[at]) <= how.l1, 0.0, (np.sign(z[at]) * how.l1 - z[at]) / size)

    shuffled = np.random.default_rng(seed)
    for _ in range(how.passes):
        for i in shuffled.permutation(len(samples)):
            buckets, values, label = samples[i]
            at, x = np.append(buckets, 1 << BUCKET_BITS), np.append(values, 1.0)
            w = weights(at)
            gradient = (_sigmoid(w @ x) - label) * x
            grown = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / how.alpha * w
            n[at] = grown
    return weights(np.arange(len(z)))


def _sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))


def fit(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS, how: Training = Training()) -> np.ndarray:
    """Weights learned from ``labels`` (doc_id, label 0 or 1) and the texts of ``docs``.

    At most ``max_docs`` labelled ids, the first in the order of a hash, are
    used, so the driver holds that many documents' n-grams. Without labels the
    weights are all 0 and every score is 0.5.
    """
    named = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").groupBy("doc_id").agg(F.max("label").alias("label"))
    sample = named.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [ngrams(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("label"),
                    pa.array([b.astype(np.int32) for b, _ in found], pa.list_(pa.int32())),
                    pa.array([v.astype(np.float32) for _, v in found], pa.list_(pa.float32())),
                ],
                ["doc_id", "label", "buckets", "shares"],
            )

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(sample), "doc_id")
    rows = in_small_batches(texts).select(F.col("doc_id").cast("long"), F.col("label").cast("int"), "text").mapInArrow(
        counted, "doc_id long, label int, buckets array<int>, shares array<float>"
    ).toArrow().sort_by("doc_id")
    samples = [
        (buckets.values.to_numpy(), shares.values.to_numpy(), label.as_py())
        for buckets, shares, label in zip(rows["buckets"], rows["shares"], rows["label"], strict=True)
    ]
    return train(samples, how)


def scored(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with a column ``score``, the probability of label 1.

    A NULL or empty text gets the score of the bias alone. A column named
    score is replaced.
    """
    weights = weights.astype(np.float32)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for text in batch.column("text"):
                buckets, values = ngrams(text.as_py() or "")
                scores.append(_sigmoid(weights[buckets] @ values + weights[-1]))
            kept = [c for c in batch.schema.names if c != "score"]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(scores, pa.float64())], [*kept, "score"])

    return in_small_batches(docs).mapInArrow(score, docs.drop("score").withColumn("score", F.lit(0.0)).schema)
