"""A hierarchical Pitman-Yor language model, sampled and applied over a corpus.

Each word is drawn in the restaurant of the word before it; every word has one.
Every table opened there sends a customer to the parent restaurant, which all
contexts share, and whose own tables draw words from a uniform base.

Gibbs sampling moves one word's customers of one restaurant at a time: all
leave and are seated again, each at a new table or an old one with the odds
that the rest of the seating gives. The customers of a word in all restaurants
are in one partition. Totals over all words, which change little in a sweep,
are estimated there from the partition's share of the vocabulary. The
predictive probabilities are averaged over the sweeps after the first ones. Each
uses its sweep's exact totals over all partitions, so they sum to 1.

A context gives a word its own customers there, less the discount for their tables,
and a share of what the parent gives. Only that share is a product of two sampled
numbers. So pairs need only their tables of all sweeps together, and words keep
those of every sweep.

What was learned is kept for each word and for each pair of neighbouring words,
however many there are. Their hashes would hardly compress as single rows, so they
are sorted, dealt to buckets by their range and packed, many to a row. Documents
are scored in blocks: a block sends its distinct words and pairs to the buckets,
which answer in the same order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlake.llm.tables import in_blocks, in_small_batches, unpacked
from sessionlake.sources.workdir import saved

END = np.uint64(xxhash.xxh64_intdigest(b" "))
TOKENS_AT_ONCE = 2_000_000
PART_BYTES = 8_000_000
PAIRING = np.uint64(0x9E3779B97F4A7C15)
PAIR_BITS = np.uint64(0xFFFFFFFFFFFFFF00)
CELLS = "part int, words binary, contexts binary, n binary"
# Packed keys of a bucket with what is known of each; a column that says nothing of them is NULL.
KNOWN = "paired boolean, bucket int, keys binary, customers binary, sent binary, tables binary, parent_tables binary"
COLUMNS = ["customers", "sent", "tables", "parent_tables"]


@dataclass(frozen=True)
class Prior:
    """Discount and strength of the context restaurants and of their parent."""

    discount: float = 0.8
    strength: float = 50.0
    parent_discount: float = 0.6
    parent_strength: float = 10.0


@dataclass(frozen=True)
class Sampling:
    """How many sweeps are left out and how many after them are averaged."""

    burn_in: int = 4
    samples: int = 6
    seed: int = 0


def token_hashes(text: str) -> np.ndarray:
    """A hash of each word, A to Z in lower case, and of the end of the text."""
    words = text.encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    return np.append(hashes, END)


def packed(numbers: np.ndarray) -> bytes:
    """Numbers of eight bytes, compressed with bytes of the same place next to each other."""
    octets = np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, 8)
    return zstandard.ZstdCompressor(level=1).compress(octets.T.tobytes())


def numbers_of(data: bytes, kind: type = np.int64) -> np.ndarray:
    """What ``packed`` was given, as numbers of ``kind``."""
    octets = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(octets.reshape(8, -1).T).view(kind).ravel()


def packed_keys(keys: np.ndarray) -> bytes:
    """Sorted hashes, packed as their distances."""
    return packed(np.diff(keys, prepend=np.uint64(0)))


def keys_of(data: bytes) -> np.ndarray:
    """What ``packed_keys`` was given."""
    return numbers_of(data, np.uint64).cumsum(dtype=np.uint64)


def _dealt(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, slice]]:
    """The bucket of every run of sorted keys; each bucket has an equal range of hashes."""
    bucket = (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    found, starts = np.unique(bucket, return_index=True)
    for number, start, end in zip(found.tolist(), starts, np.append(starts[1:], len(keys)), strict=True):
        yield number, slice(start, end)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
    return (text.as_py() for batch in batches for text in batch.column("text"))


def _slabs(source: Iterator[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The tokens of many texts at a time and where each text starts."""
    texts, held = [], 0
    for text in source:
        texts.append(token_hashes(text))
        held += len(texts[-1])
        if held >= TOKENS_AT_ONCE:
            yield np.concatenate(texts), np.cumsum([0, *map(len, texts[:-1])])
            texts, held = [], 0
    if texts:
        yield np.concatenate(texts), np.cumsum([0, *map(len, texts[:-1])])


def _before(tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The word before each token; the end mark before the first of a text."""
    before = np.roll(tokens, 1)
    before[starts] = END
    return before


def _pairs(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One hash for each pair of a word and the one before it.

    Of its bits 56 are used: among a trillion known pairs, one new pair in 70,000 is
    then taken for a known one, and each pair takes a byte less wherever it is stored.
    """
    return context * PAIRING + word & PAIR_BITS


def _distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order; sorting finds them faster than a hash table."""
    ordered = np.sort(values)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)]]


def _places(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Where each value is among sorted keys; equal values are looked up once."""
    different, place = np.unique(values, return_inverse=True)
    return np.searchsorted(keys, different)[place]


def _cells(texts: DataFrame, parts: int) -> DataFrame:
    """How often each word follows each other word, counted for parts of the corpus.

    Words are dealt to ``parts`` by their hash.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, starts in _slabs(_texts(batches)):
            words, word = np.unique(tokens, return_inverse=True)
            context = np.searchsorted(words, _before(tokens, starts))
            cells, counts = np.unique(word * len(words) + context, return_counts=True)
            word, context = np.divmod(cells, len(words))
            part = (words % np.uint64(parts)).astype(np.int32)[word]
            order = np.argsort(part, kind="stable")
            found, first = np.unique(part[order], return_index=True)
            rows = np.split(order, first[1:])
            columns = [[packed(values[row]) for row in rows] for values in (words[word], words[context], counts)]
            yield pa.RecordBatch.from_arrays([pa.array(found), *map(pa.array, columns)], ["part", "words", "contexts", "n"])

    return texts.mapInArrow(count, CELLS)


def seat(customers: np.ndarray, new_table: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Seat each dish's customers one after another; the number of tables they take.

    ``new_table`` is the weight of a new table, against the number of customers
    already seated less the discount for each of their tables. After the first
    few, customers are seated in runs of an eighth of those before them, whose
    odds hardly change meanwhile.
    """
    tables = np.minimum(customers, 1)
    active, seated = np.flatnonzero(customers > 1), 1
    while len(active):
        run = np.minimum(max(1, seated // 8), customers[active] - seated)
        weight = new_table[active]
        tables[active] += random.binomial(run, weight / (weight + seated - discount * tables[active]))
        seated += max(1, seated // 8)
        active = active[customers[active] > seated]
    return tables


def sample_seating(
    word: np.ndarray, context: np.ndarray, customers: np.ndarray, part: float, prior: Prior, how: Sampling
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The tables of each cell in all samples together, and three arrays with a row for
    each sample: tables of each context, customers that each word sends to the parent
    restaurant, and its tables there.

    ``word`` and ``context`` number those of this partition from 0; ``part`` is
    its share of the vocabulary. A cell's own tables are known and only those of
    the context's other words are scaled up, so that a context with few words
    isn't taken for a large one where it occurs.
    """
    random = np.random.default_rng([how.seed, len(word)])
    n_words = int(word.max()) + 1
    tables, parent_tables = np.ones_like(customers), np.ones(n_words, np.int64)
    all_tables, seatings = np.zeros_like(customers), []
    base = part / (n_words + part)
    for sweep in range(how.burn_in + how.samples):
        sent = np.bincount(word, tables, n_words)
        all_sent, all_parent_tables = sent.sum() / part, parent_tables.sum() / part
        new = prior.parent_strength + prior.parent_discount * all_parent_tables
        others = sent[word] - tables
        others_excess = others - prior.parent_discount * np.minimum(parent_tables[word], others)
        share = (others_excess + new * base) / (prior.parent_strength + all_sent)
        of_context = tables + (np.bincount(context, tables)[context] - tables) / part
        tables = seat(customers, (prior.strength + prior.discount * of_context) * share, prior.discount, random)
        sent = np.bincount(word, tables, n_words).astype(np.int64)
        parent_tables = seat(sent, np.full(n_words, new * base), prior.parent_discount, random)
        if sweep >= how.burn_in:
            all_tables += tables
            seatings.append((np.bincount(context, tables).astype(np.int64), sent, parent_tables))
    return all_tables, *map(np.stack, zip(*seatings, strict=True))


def _rows(paired: bool, keys: np.ndarray, buckets: int, **columns: np.ndarray) -> list[dict]:
    """What is known of sorted keys, a row for each bucket (``KNOWN``).

    A column has a number for each key, or a row of them for each sample.
    """
    return [
        {"paired": paired, "bucket": bucket, "keys": packed_keys(keys[run])}
        | {name: packed(columns[name][..., run]) if name in columns else None for name in COLUMNS}
        for bucket, run in _dealt(keys, buckets)
    ]


def _table(rows: list[dict]) -> pa.Table:
    kinds = [("paired", pa.bool_()), ("bucket", pa.int32()), *((c, pa.binary()) for c in ("keys", *COLUMNS))]
    return pa.Table.from_pylist(rows, pa.schema(kinds))


def _seated(cells: DataFrame, parts: int, buckets: int, prior: Prior, how: Sampling) -> DataFrame:
    """What the seating of each part tells of pairs, of words, and of words as contexts."""

    def sample(part: pa.Table) -> pa.Table:
        def column(name: str, kind: type) -> np.ndarray:
            return np.concatenate([numbers_of(data.as_py(), kind) for data in part.column(name)])

        words, word = np.unique(column("words", np.uint64), return_inverse=True)
        contexts, context = np.unique(column("contexts", np.uint64), return_inverse=True)
        cells, cell = np.unique(word * len(contexts) + context, return_inverse=True)
        customers = np.bincount(cell, column("n", np.int64)).astype(np.int64)
        word, context = np.divmod(cells, len(contexts))
        tables, of_contexts, sent, parent_tables = sample_seating(word, context, customers, 1 / parts, prior, how)

        pairs = _pairs(contexts[context], words[word])
        order = np.argsort(pairs)
        of_words = np.bincount(word, customers).astype(np.int64)
        return _table(
            _rows(True, pairs[order], buckets, customers=customers[order], tables=tables[order])
            + _rows(False, words, buckets, customers=of_words, sent=sent, parent_tables=parent_tables)
            + _rows(False, contexts, buckets, tables=of_contexts)
        )

    return cells.groupBy("part").applyInArrow(sample, KNOWN)


def _depth(name: str, samples: int) -> int:
    """How many numbers a column has for each key; customers don't change between samples."""
    return 1 if name == "customers" else samples


def _known(rows: pa.Table, samples: int) -> dict[str, np.ndarray]:
    """All keys of some rows in order, and the sum of what the rows say of each.

    ``samples`` is 1 for pairs, whose samples were added up.
    """
    found = [keys_of(data.as_py()) for data in rows.column("keys")]
    keys, place = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_inverse=True)
    known, starts = {"keys": keys}, np.cumsum([0, *map(len, found)])
    for name in COLUMNS:
        known[name] = np.zeros((_depth(name, samples), len(keys)), np.int64)
        for start, end, data in zip(starts, starts[1:], rows.column(name), strict=False):
            if data.is_valid:  # a row has each key once
                known[name][:, place[start:end]] += numbers_of(data.as_py()).reshape(len(known[name]), -1)
    return known


@dataclass(frozen=True)
class Totals:
    """Sums over the vocabulary that every probability needs; those of tables for each sample."""

    customers: int
    words: int
    tables: list[int]
    parent_tables: list[int]

    @property
    def samples(self) -> int:
        return len(self.tables)


@dataclass(frozen=True)
class Model:
    """``known`` has the packed counts of words and, where ``paired``, of pairs.

    A word follows as many tokens as it precedes, so ``customers`` are also
    those of its own restaurant, and ``tables`` the tables there, for each sample.
    The ``tables`` of a pair are those of all samples together.
    """

    known: DataFrame
    buckets: int
    totals: Totals
    prior: Prior


def fit(docs: DataFrame, prior: Prior = Prior(), how: Sampling = Sampling()) -> Model:
    """Learn from the whole text of every row of ``docs``; a NULL text is an empty one.

    The numbers of parts and buckets grow with the text, so that each fits a task.
    """
    texts = in_small_batches(docs.select(F.coalesce("text", F.lit("")).alias("text")))
    parts = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1
    seated = saved(_seated(_cells(texts, parts), parts, parts, prior, how), "seating")

    def merge(bucket: pa.Table) -> pa.Table:
        known = _known(bucket, how.samples)
        keys = known.pop("keys")
        row, *_ = _rows(False, keys, 1, **known)
        row["bucket"] = bucket.column("bucket")[0].as_py()
        sums = [len(keys), *(int(n) for name in summed for n in known[name].sum(axis=1))]
        return _table([row]).append_column("sums", pa.array([sums], pa.list_(pa.int64())))

    summed = ("customers", "tables", "parent_tables")
    words = saved(seated.where("NOT paired").groupBy("bucket").applyInArrow(merge, f"{KNOWN}, sums array<long>"), "words")
    sums = words.agg(*[F.coalesce(F.sum(F.get("sums", F.lit(i))), F.lit(0)) for i in range(2 + 2 * how.samples)]).first()
    n_words, customers, *tables = sums
    known = seated.where("paired").union(words.select(*seated.columns))
    return Model(known, parts, Totals(customers, n_words, tables[: how.samples], tables[how.samples :]), prior)


def log_probabilities(docs: DataFrame, model: Model) -> DataFrame:
    """How probable the model finds every row's whole text.

    Columns: doc_id, n_tokens (words and the end), n_known (those seen in
    training), train_tokens, base_score (add-half unigram model) and score,
    both sums of log10 probabilities. ``perplexity`` is that of the score. All
    unseen words together have the probability of one.
    """
    blocks, buckets, totals, prior = in_blocks(docs), model.buckets, model.totals, model.prior

    def distinct(slabs: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        words, pairs = [], []
        for tokens, starts in slabs:
            words.append(_distinct(tokens))
            pairs.append(_distinct(_pairs(_before(tokens, starts), tokens)))
        return _distinct(np.concatenate(words)), _distinct(np.concatenate(pairs))

    def ask(block: pa.Table) -> pa.Table:
        number = block.column("block")[0].as_py()
        rows = [
            {"paired": paired, "bucket": bucket, "block": number, "keys": packed_keys(keys[run])}
            for paired, keys in zip((False, True), distinct(_slabs(unpacked(block))), strict=True)
            for bucket, run in _dealt(keys, buckets)
        ]
        return pa.Table.from_pylist(rows, asked_schema)

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        if not len(asked):
            return pa.Table.from_pylist([], answer_schema)
        held, rows = _known(known, samples_of[asked.column("paired")[0].as_py()]), []
        known_keys = held.pop("keys")
        n, known_keys = len(known_keys), np.append(known_keys, np.uint64(0))
        held = {name: np.pad(values, ((0, 0), (0, 1))) for name, values in held.items()}
        for row in asked.to_pylist():
            keys = keys_of(row.pop("keys"))
            at = np.searchsorted(known_keys[:n], keys)
            at[known_keys[at] != keys] = n  # the last place stands for what isn't known
            rows.append(row | {name: packed(values[:, at]) for name, values in held.items()})
        return pa.Table.from_pylist(rows, answer_schema)

    def joined(name: str, paired: bool, runs: pa.ChunkedArray) -> np.ndarray:
        depth = _depth(name, samples_of[paired])
        return np.concatenate([numbers_of(run.as_py()).reshape(depth, -1) for run in runs], axis=1)

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(block):
            return pa.Table.from_pylist([], score_schema)
        answers = answers.sort_by([("paired", "ascending"), ("bucket", "ascending")])
        found, slabs = [], list(_slabs(unpacked(block)))
        for paired, keys in zip((False, True), distinct(slabs), strict=True):
            rows = answers.filter(pc.equal(answers["paired"], paired))
            found.append({"keys": keys} | {c: joined(c, paired, rows.column(c)) for c in COLUMNS})
        scores = [_scores(tokens, starts, *found, totals, prior) for tokens, starts in slabs]
        return pa.table([block.column("doc_id"), *map(np.concatenate, zip(*scores, strict=True))], schema=score_schema)

    samples_of = {True: 1, False: totals.samples}
    key = [("paired", pa.bool_()), ("bucket", pa.int32()), ("block", pa.int32())]
    asked_schema = pa.schema([*key, ("keys", pa.binary())])
    answer_schema = pa.schema([*key, *((name, pa.binary()) for name in COLUMNS)])
    counted = [("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64())]
    score_schema = pa.schema([*counted, ("base_score", pa.float64()), ("score", pa.float64())])

    asked = blocks.groupBy("block").applyInArrow(ask, "paired boolean, bucket int, block int, keys binary")
    answers = asked.groupBy("paired", "bucket").cogroup(model.known.groupBy("paired", "bucket")).applyInArrow(
        answer, "paired boolean, bucket int, block int, customers binary, sent binary, tables binary, parent_tables binary"
    )
    scored = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, "doc_id long, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(totals.customers).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def _scores(
    tokens: np.ndarray, starts: np.ndarray, words: dict[str, np.ndarray], pairs: dict[str, np.ndarray], totals: Totals, prior: Prior
) -> tuple[np.ndarray, ...]:
    """Tokens, known tokens, base score and score of each text; ``words`` and ``pairs`` hold all of theirs."""
    at = _places(words["keys"], tokens)
    context = np.roll(at, 1)
    context[starts] = np.searchsorted(words["keys"], END)
    pair = _places(pairs["keys"], _pairs(_before(tokens, starts), tokens))
    own = pairs["customers"][0][pair] - prior.discount * pairs["tables"][0][pair] / totals.samples
    customers, backed_off = words["customers"][0][at], np.zeros(len(tokens))
    for sample, (all_tables, all_parent_tables) in enumerate(zip(totals.tables, totals.parent_tables, strict=True)):
        base_new = (prior.parent_strength + prior.parent_discount * all_parent_tables) / (totals.words + 1)
        excess = words["sent"][sample] - prior.parent_discount * words["parent_tables"][sample]
        parent = (excess + base_new) / (prior.parent_strength + all_tables)
        new = prior.strength + prior.discount * words["tables"][sample]
        backed_off += new[context] * parent[at]
    probability = (own + backed_off / totals.samples) / (prior.strength + words["customers"][0][context])
    base = (customers + 0.5) / (totals.customers + 0.5 * (totals.words + 1))
    return (
        np.diff(np.append(starts, len(tokens))),
        np.add.reduceat((customers > 0).astype(np.int64), starts),
        np.add.reduceat(np.log10(base), starts),
        np.add.reduceat(np.log10(probability), starts),
    )
