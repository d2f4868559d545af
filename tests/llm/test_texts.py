"""Tokenising, packing, scoring and the quality classifier. All texts here are made up."""

import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.compute as pc
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sessionlake.llm import bpe, jobs, packing, pitman_yor, quality

DOCS = "doc_id long, text string, ids string"
TEXTS = [None, "", " ", "Hello  world \n it's 12", "a b c ", "no", "<|endoftext|> é  x", "tail\n", "word " * 3000, "x" * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "") for i, t in enumerate(TEXTS)] + [(None, "no", ""), (5, "no", "")], DOCS)


def ranks(name: str) -> bpe.Ranks:
    return bpe.read_ranks(jobs.tokenizer_file(name))


def test_encoding_matches_the_library_and_decodes(docs):
    vocabulary = ranks("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("t", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens={})
    encoded = bpe.encode_documents(docs, vocabulary)
    rows = encoded.select("doc_id", "ids", bpe.decoded(F.col("ids"), vocabulary).alias("text")).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        text = TEXTS[row.doc_id if row.doc_id is not None else 5] or ""
        assert row.ids == library.encode_ordinary(text)
        assert bytes(row.text).decode() == text
    assert bpe.encode_documents(docs.limit(0), vocabulary).count() == 0


def test_only_wide_spaces_keep_words_together():
    assert bpe.words_of("one two  three four five ") == ["one", " two  three", " four", " five "]
    word_ids, draw = bpe.WordIds(ranks("byte_bpe_multi_50k.tiktoken")), np.random.default_rng(2)
    for _ in range(3000):
        text = "".join(draw.choice(list("   \n\t\u00a0\x1cab1.'sé"), 20))
        assert "".join(bpe.words_of(text)) == text
        assert word_ids.encode(text) == np.array(word_ids.encoding.encode_ordinary(text), "<u4").tobytes()


def test_pieces_match_the_library_and_fill_sequences(docs):
    library = Tokenizer.from_file(jobs.tokenizer_file("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    rows = packing.packed_documents(docs.where("doc_id IS NOT NULL").distinct(), ranks("byte_bpe_50k.tiktoken"), 64).collect()
    sequences = defaultdict(list)
    for row in rows:
        ids = np.array([*library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids, 0], "<u4")
        assert row.ids_crc32 == zlib.crc32(ids[row.start : row.start + row.length].tobytes())
        assert row.length == 64 or row.piece == 0
        sequences[row.sequence_id].append((row.offset, row.length))
    for places in sequences.values():
        ends = np.cumsum([0, *[length for _, length in sorted(places)]])
        assert [offset for offset, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 64


@pytest.mark.parametrize("capacity", [10, 97, 2048])
def test_plan_places_every_piece_once(capacity):
    draw = np.random.default_rng(capacity)
    counts = Counter(np.minimum(draw.geometric(3 / capacity, 3000), capacity).tolist())
    fill, placed = Counter(), Counter()
    for length, first, n, sequence, offset in packing.packing_plan(counts, capacity):
        assert first == placed[length]
        placed[length] += n
        for s in range(sequence, sequence + n):
            assert fill[s] == offset
            fill[s] += length
    assert placed == counts and max(fill.values()) <= capacity
    assert len(fill) <= 1.05 * sum(k * n for k, n in counts.items()) / capacity + 1


def test_probabilities_sum_to_one(spark):
    draw = np.random.default_rng(1)
    texts = [" ".join(f"w{x}" for x in draw.zipf(1.5, 30) % 50) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS)
    model = pitman_yor.fit(docs)
    seen = sorted({w for t in texts for w in t.split()})
    asked = spark.createDataFrame([(i, f"{c} {w}", "") for c in ("w1", "w49") for i, w in enumerate([*seen, "never"])], DOCS)
    pairs = pitman_yor.log_probabilities(asked, model).count()
    assert pairs == 2 * (len(seen) + 1)
    rows = model.known.toArrow()
    words, paired = (
        pitman_yor._known(rows.filter(pc.equal(rows["paired"], kind)), samples)
        for kind, samples in ((False, model.totals.samples), (True, 1))
    )

    def padded(known, wanted):
        """What is known of the wanted keys, zeros for those never seen."""
        keys = np.unique(np.concatenate([known["keys"], wanted]))
        seen = np.isin(keys, known["keys"])
        found = {"keys": keys}
        for name in pitman_yor.COLUMNS:
            found[name] = np.zeros((len(known[name]), len(keys)))
            found[name][:, seen] = known[name]
        return found

    every = np.append(words["keys"], np.uint64(12345))
    for context in ("w1", "w2", "w49", "never"):
        before = pitman_yor.token_hashes(context)[:1]
        tokens = np.stack([np.repeat(before, len(every)), every], axis=1).ravel()
        pairs = np.concatenate([pitman_yor._pairs(before, every), pitman_yor._pairs(np.array([pitman_yor.END]), before)])
        known = padded(words, np.append(before, every)), padded(paired, pairs)
        both = pitman_yor._scores(tokens, np.arange(0, len(tokens), 2), *known, model.totals, model.prior)[3]
        first = pitman_yor._scores(before, np.array([0]), *known, model.totals, model.prior)[3]
        assert np.sum(10 ** (both - first)) == pytest.approx(1, abs=1e-5)


def test_score_is_the_mean_probability_of_all_samples(spark):
    draw = np.random.default_rng(4)
    texts = [" ".join(f"w{x}" for x in draw.zipf(1.4, 40) % 60) for _ in range(150)]
    prior, how = pitman_yor.Prior(), pitman_yor.Sampling(samples=3)
    model = pitman_yor.fit(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS), prior, how)

    tokens = [[int(t) for t in pitman_yor.token_hashes(text)] for text in texts]
    pairs = Counter(p for text in tokens for p in zip([int(pitman_yor.END), *text], text, strict=False))
    vocabulary = sorted({w for _, w in pairs})
    number = {w: i for i, w in enumerate(vocabulary)}
    cells = sorted(pairs, key=lambda p: (p[1], p[0]))
    word, context = (np.array([number[p[place]] for p in cells]) for place in (1, 0))
    customers = np.array([pairs[p] for p in cells])

    def single(samples):
        """Tables of each pair in the last of so many samples, and what the others tell there."""
        seated = [pitman_yor.sample_seating(word, context, customers, 1.0, prior, pitman_yor.Sampling(samples=n)) for n in (samples, samples - 1) if n]
        before = seated[1][0] if samples > 1 else 0
        return dict(zip(cells, seated[0][0] - before, strict=True)), *(values[-1] for values in seated[0][1:])

    seatings = [single(n + 1) for n in range(how.samples)]
    of_context = Counter()
    for (before, _), n in pairs.items():
        of_context[before] += n

    def probability(before, word):
        found = []
        for tables, context_tables, sent, parent_tables in seatings:
            base = (prior.parent_strength + prior.parent_discount * parent_tables.sum()) / (len(vocabulary) + 1)
            parent = base
            if word in number:
                parent += sent[number[word]] - prior.parent_discount * parent_tables[number[word]]
            parent /= prior.parent_strength + sent.sum()
            own = pairs[before, word] - prior.discount * tables.get((before, word), 0)
            open_tables = context_tables[number[before]] if before in number else 0
            found.append((own + (prior.strength + prior.discount * open_tables) * parent) / (prior.strength + of_context[before]))
        return sum(found) / len(found)

    asked = [*texts[:5], "w1 never w2 w1", ""]
    scores = pitman_yor.log_probabilities(spark.createDataFrame([(i, t, "") for i, t in enumerate(asked)], DOCS), model)
    for row in scores.collect():
        text = [int(t) for t in pitman_yor.token_hashes(asked[row.doc_id])]
        plain = sum(math.log10(probability(*p)) for p in zip([int(pitman_yor.END), *text], text, strict=False))
        assert row.score == pytest.approx(plain)


def test_counts_and_base_score_match_their_formula(docs, monkeypatch):
    monkeypatch.setattr(pitman_yor, "PART_BYTES", 2_000)
    monkeypatch.setattr(pitman_yor, "TOKENS_AT_ONCE", 700)

    def tokens(text):
        return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), None]

    learned = TEXTS[:7]
    counts = Counter(t for text in learned for t in tokens(text))
    n, v = counts.total(), len(counts)
    found = pitman_yor.log_probabilities(docs.where("doc_id IS NOT NULL").distinct(), pitman_yor.fit(docs.where("doc_id < 7").dropDuplicates(["doc_id"])))
    rows = [r for r in found.collect() if r.doc_id != 5]
    assert len(rows) == len(TEXTS) - 1
    for r in rows:
        own = tokens(TEXTS[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in counts for t in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 0.5) / (n + 0.5 * (v + 1))) for t in own))


def test_packed_numbers_come_back():
    keys = np.unique(np.random.default_rng(0).integers(0, 2**64, 999, np.uint64))
    for numbers in (keys, keys[:0], keys[:1]):
        assert (pitman_yor.keys_of(pitman_yor.packed_keys(numbers)) == numbers).all()
    assert {b for b, _ in pitman_yor._dealt(keys, 7)} == set(range(7))


def test_rare_words_are_contexts_too(spark):
    texts = [f"a{i} b{i}" for i in range(3000)]
    model = pitman_yor.fit(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts * 4)], DOCS))
    asked = spark.createDataFrame([(0, "a7 b7", ""), (1, "a7 b8", "")], DOCS)
    scores = {r.doc_id: r.score for r in pitman_yor.log_probabilities(asked, model).collect()}
    assert scores[0] > scores[1] + 1


def test_language_model_beats_word_counts_on_held_out_texts(spark, tables):
    scores = jobs.documents_by_likelihood(spark, tables).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert scores[0] > 0.98 * scores[1]


def test_language_model_of_odd_rows(docs):
    rows = pitman_yor.log_probabilities(docs, pitman_yor.fit(docs)).collect()
    assert sorted(r.n_tokens for r in rows if r.doc_id in (0, 1, 2)) == [1, 1, 1]
    assert all(r.n_known == r.n_tokens and r.score < 0 for r in rows)
    unseen = pitman_yor.log_probabilities(docs, pitman_yor.fit(docs.limit(0))).collect()
    assert len(unseen) == len(rows) and all(r.n_known == 0 for r in unseen)


def test_quality_on_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    scored = jobs.documents_by_quality(spark, tables).where("held_out").join(labels, "doc_id").toPandas()
    assert (scored.predicted == scored.quality).mean() > 0.97
    assert scored.predicted[scored.quality == 1].mean() > 0.99


def test_quality_of_odd_rows(docs, spark):
    labels = spark.createDataFrame([(3, 1), (4, 0), (4, None), (None, 1), (99, 1)], "doc_id long, label int")
    scored = quality.scored(docs.withColumn("score", F.lit("old")), quality.fit(docs, labels)).collect()
    assert len(scored) == len(TEXTS) + 2 and all(0 <= r.score <= 1 for r in scored)
    assert {r.score for r in quality.scored(docs, quality.fit(docs, labels.limit(0))).collect()} == {0.5}


def test_vocabulary_folder_is_a_setting():
    assert jobs.tokenizer_file("x") == os.path.join(os.environ["TOKENIZER_DIR"], "x")
