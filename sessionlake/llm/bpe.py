"""Byte-level BPE encoding that works out each distinct word once, and decoding.

Documents are dealt into blocks. Every block sends each of its distinct words
to the one task that encodes that word for the whole corpus, gets the ids back
and puts them in place of its documents' words. Only distinct words travel,
however often they occur.

A word here is text from one space up to the next. The split pattern always
starts a match at a space with something other than white space behind it, so
cutting there changes no match. Where white space follows a space, or a text ends
in one, only that stretch stays with the words beside it.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlake.llm.tables import in_blocks, unpacked

#: The vocabularies' pattern for texts; each match is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SPACE_BEFORE_SPACE = re.compile(r" (?:\s|\Z)")
SINGLE_SPACE = re.compile(r"(?<!\s)(?= \S)")
WORDS_KEPT = 150_000
LONGEST_WORD_KEPT = 60

Ranks = dict[bytes, int]


def read_ranks(path: str) -> Ranks:
    """The vocabulary of a rank file: a token in base64 and its id on each line."""
    pairs = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def words_of(text: str) -> list[str]:
    """The text cut before its spaces; joined, the words give the text again."""
    if SPACE_BEFORE_SPACE.search(text):
        return SINGLE_SPACE.split(text)
    first, *rest = text.split(" ")
    return [first, *[" " + word for word in rest]]


class WordIds(dict):
    """Each word's ids as little-endian 32-bit numbers, encoded when first asked for."""

    def __init__(self, ranks: Ranks):
        super().__init__()
        self.encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.encoding.encode_ordinary(word), "<u4").tobytes()
        if len(word) <= LONGEST_WORD_KEPT:
            if len(self) >= WORDS_KEPT:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, words_of(text)))


def encode_documents(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """doc_id and ids, an array of token ids, of every row; a NULL text has none."""
    blocks = in_blocks(docs)
    groups = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = "<u2" if len(ranks) <= 1 << 16 else "<u4"

    def ask(block: pa.Table) -> pa.Table:
        words = _distinct_words(block, groups)
        return pa.table(
            {
                "block": pa.array([block.column("block")[0].as_py()] * len(words), pa.int32()),
                "word_group": pa.array(list(words), pa.int32()),
                "words": pa.array([_packed(pa.array(w)) for w in words.values()], pa.binary()),
            }
        )

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids = WordIds(ranks)
        for batch in batches:
            ids, sizes = [], []
            for words in batch.column("words"):
                found = [word_ids[word] for word in _unpacked(words).to_pylist()]
                ids.append(_packed(pa.array(np.frombuffer(b"".join(found), "<u4").astype(kind))))
                sizes.append(_packed(pa.array(np.fromiter(map(len, found), "<u4"))))
            columns = [batch.column("block"), batch.column("word_group"), pa.array(ids), pa.array(sizes)]
            yield pa.RecordBatch.from_arrays(columns, ["block", "word_group", "ids", "sizes"])

    def put_in_place(block: pa.Table, answers: pa.Table) -> pa.Table:
        words, ids = _distinct_words(block, groups), {}
        for group, found, sizes in zip(*(answers.column(c) for c in ("word_group", "ids", "sizes")), strict=True):
            joined = _unpacked(found).to_numpy().astype("<u4").tobytes()
            ends = np.cumsum(_unpacked(sizes).to_numpy()).tolist()
            for word, start, end in zip(words.pop(group.as_py()), [0, *ends], ends, strict=False):
                ids[word] = joined[start:end]
        texts = [b"".join(map(ids.__getitem__, words_of(text))) for text in unpacked(block)]
        ends = np.cumsum([0, *[len(text) // 4 for text in texts]], dtype=np.int32)
        values = pa.array(np.frombuffer(b"".join(texts), "<i4"))
        return pa.table({"doc_id": block.column("doc_id"), "ids": pa.ListArray.from_arrays(pa.array(ends), values)})

    asked = blocks.groupBy("block").applyInArrow(ask, "block int, word_group int, words binary")
    answered = asked.repartition("word_group").mapInArrow(answer, "block int, word_group int, ids binary, sizes binary")
    return blocks.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(put_in_place, "doc_id long, ids array<int>")


def _distinct_words(block: pa.Table, groups: int) -> dict[int, list[str]]:
    """A block's words in order, by the group in which each is encoded."""
    found: set[str] = set()
    for text in unpacked(block):
        found.update(words_of(text))
    dealt: dict[int, list[str]] = {}
    for word in sorted(found):
        dealt.setdefault(xxhash.xxh32_intdigest(word) % groups, []).append(word)
    return dealt


def _packed(values: pa.Array) -> bytes:
    """An array as compressed Arrow data, for one cell of a shuffled row."""
    sink, batch = pa.BufferOutputStream(), pa.RecordBatch.from_arrays([values], ["values"])
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(cell: pa.BinaryScalar) -> pa.Array:
    return pa.ipc.open_stream(cell.as_buffer()).read_next_batch().column(0)


def decoded(ids: Column, ranks: Ranks) -> Column:
    """The bytes that an array of token ids stands for.

    The table of tokens, no larger than the vocabulary, is part of the plan.
    """
    by_rank = {rank: token.hex() for token, rank in ranks.items()}
    tokens = F.split(F.lit(",".join(by_rank.get(rank, "") for rank in range(max(by_rank, default=0) + 1))), ",")
    return F.unhex(F.array_join(F.transform(ids, lambda i: F.get(tokens, i)), ""))
