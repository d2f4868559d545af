"""Language shape, phrases and benchmark search against plain versions. All texts here are made up."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from sessionlake.llm import language_shape, phrases, treap_search

DOCS = "doc_id long, lang string, text string, score string, word string"
CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD = [None, "", " \t\n", "...", "É É", "one", "a\x00b a\x00b", "İ K", "x" * 200_000, "so it is " * 30_000]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Random texts over few words, so that phrases and scores repeat and tie, and odd ones."""
    draw = np.random.default_rng(5)
    words = ["The", "the", "of", "ten,", "ten", "hot.", "Tea", "tea\n", "\ttea", "and!", "été", "12"]
    texts = [" ".join(draw.choice(words, draw.integers(1, 80))) for _ in range(300)]
    langs = draw.choice(["en", "fr", ""], 300).tolist()
    made = [(i, lang or None, text) for i, (lang, text) in enumerate(zip(langs, texts, strict=True))]
    made += [(1000 + i, "en", text) for i, text in enumerate(ODD)] + [(7, "en", texts[7]), (None, None, texts[3])]
    return [(*row, "clash", "clash") for row in made]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def counted_phrases(rows: list[tuple], least: int, top: int) -> list[tuple]:
    n, found, result = Counter(), {}, []
    for _, lang, text, *_ in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(CAPITALS)):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            counts = found.setdefault(lang or "und", Counter())
            for size in (1, 2, 3):
                counts.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, f in found.items():
        likely = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in likely.items():
            around = [b for q, b in likely.items() if len(q) > len(p) and p in (q[:2], q[1:])]
            if not any(100 * b >= 50 * a for b in around):
                score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(result)


@pytest.mark.parametrize(("least", "top", "at_once"), [(10, 2000, 4_000_000), (3, 7, 500)])
def test_phrases_match_plain_counting(docs, rows, monkeypatch, least, top, at_once):
    monkeypatch.setattr(phrases, "WORDS_AT_ONCE", at_once)
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 100_000)
    found = phrases.collocations(docs, least=least, top=top)
    assert sorted(map(tuple, found.collect())) == counted_phrases(rows, least, top)
    assert phrases.collocations(docs.limit(0)).count() == 0


def ranked_documents(rows: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    texts = [(doc_id, Counter(term.findall((text or "").translate(CAPITALS)))) for doc_id, _, text, *_ in rows]
    texts = [(doc_id, counts) for doc_id, counts in texts if counts]
    held = Counter(t for _, counts in texts for t in counts)
    every, result = sum(c.total() for _, c in texts), []
    for item_id, text in items:
        scores = []
        for doc_id, counts in texts:
            m = 75 + 25 * counts.total() * len(texts) // every
            score = 0
            for t in term.findall((text or "").translate(CAPITALS)):
                w = math.floor(1000 * math.log((2 * len(texts) + 2) / (2 * held[t] + 1)))
                score += w * (10**9 * counts[t] // (1000 * counts[t] + 12 * m))
            scores.append((-score, doc_id is None, doc_id))
        best = sorted(s for s in scores if s[0] < 0)[:k]
        result += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(best, 1)]
    return sorted(result, key=str)


ITEMS = [(1, "The tea of ten."), (2, None), (3, "été ÉTÉ 12 12 unseen"), (4, "unseen"), (1, "A\x00B; one"), (5, "so is it tea")]


@pytest.mark.parametrize(("tile", "at_once", "item_bytes"), [(1 << 14, 512, 4_000_000), (40, 3, 150)])
def test_benchmark_search_finds_exactly_the_best(spark, docs, rows, monkeypatch, tile, at_once, item_bytes):
    monkeypatch.setattr(treap_search, "ITEM_BLOCK_BYTES", item_bytes)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    # Tasks see the module as it is when they are sent, so these bounds reach them too.
    monkeypatch.setattr(treap_search, "TILE_DOCUMENTS", tile)
    monkeypatch.setattr(treap_search, "RANGES_AT_ONCE", at_once)
    found = treap_search.best_documents(docs, items, k=20)
    assert sorted(map(tuple, found.collect()), key=str) == ranked_documents(rows, ITEMS, 20)
    assert treap_search.best_documents(docs.limit(0), items).count() == 0
    assert treap_search.best_documents(docs, items.limit(0)).count() == 0


def test_treap_cells_hold_the_greatest_impact_below():
    draw = np.random.default_rng(1)
    points = draw.choice(32 * 32, 90, replace=False)
    impacts = draw.integers(1, 1000, 90)
    treap = treap_search.build_treap(points // 32, points % 32, impacts)
    grid = np.zeros((32, 32), np.int64)
    grid[points // 32, points % 32] = impacts
    assert treap.peak[treap.empty - 1] == impacts.max() and treap.peak[treap.empty] == 0
    rows, weights = np.array([3, 17, 31, 40]), np.array([5, 1, 2, 9])
    columns, scores = treap_search.search(treap, rows, weights, 32)
    expected = grid[rows[:3]].T @ weights[:3]
    assert dict(zip(columns.tolist(), scores.tolist(), strict=True)) == {c: s for c, s in enumerate(expected.tolist()) if s}
    assert scores.tolist() == sorted(scores.tolist(), reverse=True)


def plain_counts(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered.update(range(i, i + 8))
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_counts_of_words_symbols_and_repeats(spark, docs, rows):
    odd = ["|a <b> #1\n" * 3 + "z", "w1 w2 w3 w4 w5 w6 w7 w8 " * 2, "n " * 9, " ".join(map(str, range(30))) * 2, "\x01\x7f é ü x"]
    more = [(5000 + i, "en", text, "", "") for i, text in enumerate(odd)]
    found = language_shape.judged(docs.union(spark.createDataFrame(more, DOCS))).collect()
    assert sorted((tuple(r)[:6] for r in found), key=str) == sorted(((r[0], *plain_counts(r[2])) for r in rows + more), key=str)
    for r in found:
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.kept and r.base_failed)
    assert language_shape.judged(docs.limit(0)).count() == 0


def test_texts_unlike_any_language_go(spark):
    draw = np.random.default_rng(3)
    words = ["the", "a", "of", "sun", "rises", "over", "quiet", "hills", "and", "rivers"] + [f"{a}{b}a" for a in "bcdfg" for b in "aeiou"]
    natural = [(i, "en", " ".join(draw.choice(words, 120)) + ".") for i in range(60)]
    junk = [(100, "en", " ".join(draw.choice(["%%", "||", "9#"], 120))), (101, None, " ".join(draw.permutation(words * 4)).upper())]
    short = [(102, "en", " ".join(map(str, range(30))))]
    docs = spark.createDataFrame(natural + junk + short, "doc_id long, lang string, text string")
    kept = {r.doc_id: r.kept or r.base_failed for r in language_shape.judged(docs).collect()}
    assert all(kept[i] for i in range(60)) and not kept[100] and not kept[101]
    assert kept[102], "too short to be judged by its distance"
    assert language_shape.judged(docs.drop("lang").withColumn("lang", docs["text"].substr(1, 0).cast("string"))).count() == 63


def test_distance_of_histograms():
    alike, apart, half = language_shape.distances(np.array([[2, 2, 0], [0, 0, 7], [4, 0, 0]]), np.array([0.5, 0.5, 0.0]))
    assert alike == pytest.approx(0) and apart == pytest.approx(1) and 0 < half < 1


def test_labelled_junk_is_told_from_good_text(spark, tables):
    judged = language_shape.judged(spark.read.parquet(f"{tables}/documents.parquet")).where("not base_failed")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    share = {r[0]: r[1] for r in judged.join(labels, "doc_id").selectExpr("quality", "double(kept) as kept").groupBy("quality").avg("kept").collect()}
    assert share[1] >= 0.99 and share[0] <= 0.15
