"""Exact, near and passage duplicates. All texts here are made up."""

import random

import pytest
from pyspark.sql import functions as F

from sessionlake.llm import exact_duplicates, jobs, line_chunks, reference_sql, simhash
from sessionlake.operators import components
from tests.compare import differences

DOCS = "doc_id long, text string, lang string"


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(n))


def lines(seed: int, n: int) -> list[str]:
    return [words(seed * 1000 + i, 12) for i in range(n)]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_exact_copies_match_sql(spark, data_root, folder):
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data_root}/{folder}/documents.parquet')")
    cursor = con.execute(reference_sql.DOCUMENTS_WITH_COPIES)
    found = jobs.documents_with_copies(spark, f"{data_root}/{folder}")
    names = [c[0] for c in cursor.description]
    assert not differences(found.collect(), found.columns, cursor.fetchall(), names, False)


def test_exact_copies_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a", ""), (3, "a", ""), (3, "a", ""), (4, None, ""), (None, "", ""), (None, "b", "")], DOCS)
    for share in (0.001, 0.3):  # with and without frequent texts
        rows = exact_duplicates.exact_duplicates(docs, share).collect()
        got = sorted((r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in rows if r.keep_id)
        assert got == [(0, 4, 2, False), (1, 3, 3, False), (3, 3, 3, True), (3, 3, 3, True), (4, 4, 2, True)]
        assert [r.kept for r in rows if r.keep_id is None] == [True]
    assert exact_duplicates.exact_duplicates(docs.limit(0)).count() == 0


def test_repeated_passages_go_and_the_rest_stays(spark):
    passages = [lines(900 + p, 2 + p % 5) for p in range(20)]
    texts = {i: lines(i, 10) for i in range(60)}
    for i in range(40):
        texts[i][i % 9 : i % 9] = passages[i % 20]
    docs = spark.createDataFrame([(i, "\n".join(t), "x") for i, t in texts.items()], DOCS)
    after = {r.doc_id: (r.text or "").split("\n") for r in line_chunks.drop_repeated_chunks(docs).collect()}
    assert all(after[i] == texts[i] for i in [*range(20), *range(40, 60)])
    own = {i: set(texts[i]) - set(passages[i % 20]) for i in range(20, 40)}
    assert all(own[i] <= set(after[i]) for i in own)
    left = sum(len(set(after[i]) & set(passages[i % 20])) for i in own)
    assert left == 0


def test_repeated_passages_of_short_lines(spark):
    menu, short = [f"item{i}" for i in range(30)], ["a b", "c d", "e f"]
    spaced, row = [words(1, 9), "", words(2, 9)], words(3, 9)
    texts = [
        [*lines(1, 2), *menu, *lines(2, 2), *short, *lines(3, 1), *spaced, *lines(4, 1)],
        [*lines(5, 2), *menu, *lines(6, 2), *short, *lines(7, 1), *spaced, *lines(8, 1)],
        [*lines(9, 2), spaced[0], "", *lines(10, 1), *menu[3:11], *lines(11, 1), *menu[3:10]],
        [row] * 5,
    ]
    docs = spark.createDataFrame([(i, "\n".join(t), "x") for i, t in enumerate(texts)], DOCS)
    after = {r.doc_id: r.text.split("\n") for r in line_chunks.drop_repeated_chunks(docs).collect()}
    assert after[0] == texts[0]
    assert after[1] == [*lines(5, 2), *lines(6, 2), *short, *lines(7, 1), *lines(8, 1)]
    assert after[2] == [*lines(9, 2), *lines(10, 1), *lines(11, 1), *menu[3:10]]
    assert after[3] == [row] * 2


@pytest.mark.parametrize("seed", range(3))
def test_repeated_passages_match_comparing_them_all(spark, seed):
    draw = random.Random(seed)
    stock = [words(500 + i, 1 + i % 5) for i in range(25)]
    texts = [[draw.choice(stock) for _ in range(draw.randint(1, 14))] for _ in range(30)]
    for _ in range(20):  # passages taken from one text into another
        source, target = draw.choice(texts), draw.choice(texts)
        start = draw.randrange(len(source))
        target[len(target) // 2 : len(target) // 2] = source[start : start + draw.randint(2, 8)]
    first, gone = {}, {i: set() for i in range(len(texts))}
    for i, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + 2, len(text) + 1):
                passage = "\n".join(text[start:end])
                if len(passage.split()) >= 8:
                    doc, place = first.setdefault(passage, (i, start))
                    if (doc, place) != (i, start):
                        gone[i].update(range(max(start, place + end - start) if doc == i else start, end))
    docs = spark.createDataFrame([(i, "\n".join(t), "x") for i, t in enumerate(texts)], DOCS)
    after = {r.doc_id: r.text for r in line_chunks.drop_repeated_chunks(docs).collect()}
    assert any(gone.values())
    assert after == {i: "\n".join(line for k, line in enumerate(t) if k not in gone[i]) for i, t in enumerate(texts)}


def test_repeated_passages_of_odd_rows(spark):
    copy = "\n".join(lines(1, 8))
    rows = [(1, copy, "a"), (1, copy, "a"), (2, None, "b"), (3, "", "c"), (4, "\n\n\n", "d"), (5, "\n\n\n", "e"), (None, "one line", "f")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("lines", F.lit(7)).withColumn("gone", F.lit(8))
    after = line_chunks.drop_repeated_chunks(docs)
    assert after.columns == docs.columns
    assert sorted(map(str, after.collect())) == sorted(map(str, docs.collect()))
    assert line_chunks.drop_repeated_chunks(docs.limit(0)).count() == 0


def plain_fingerprint(text: str, shingle: int) -> int:
    import xxhash

    found = text.encode().lower().split()
    if not found:
        return 0
    parts = [b" ".join(found[i : i + shingle]) for i in range(max(1, len(found) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    bits = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    return bits - (1 << 64) if bits >> 63 else bits


@pytest.mark.parametrize("text", ["", " \n", "One", "one TWO", "é É a b", words(1, 300), "a " * 50])
def test_fingerprint(text):
    assert simhash.fingerprint(text, 3) == plain_fingerprint(text, 3)


@pytest.mark.parametrize("distance", [1, 2])
def test_close_fingerprints_are_all_joined(spark, distance):
    draw = random.Random(5)
    values = {0}
    for copies in [2, 4, 12] * 15:
        value = draw.getrandbits(64)
        for _ in range(copies):
            values.add(value)
            for _ in range(draw.randint(1, 3)):
                value ^= 1 << draw.randrange(64)
    values = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    group = {v: v for v in values}

    def find(v):
        while group[v] != v:
            v = group[v]
        return v

    for a in values:
        for b in values:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= distance:
                low, high = sorted((find(a), find(b)))
                group[high] = low
    links = simhash.close_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"), distance)
    roots = {r.node: r.root for r in simhash.component_roots(links).collect()}
    assert {v: roots.get(v, v) for v in values} == {v: find(v) for v in values}


def test_near_copies_are_joined_without_broadcasts(spark):
    docs = spark.createDataFrame([(i, words(i % 3, 50), "") for i in range(9)], DOCS)
    links = spark.createDataFrame([(2, 1), (3, 2)], "node long, root long")
    found = [
        simhash.near_duplicates(docs),
        simhash.close_fingerprints(links.select(F.col("node").alias("fingerprint")), 2),
        components._large_star(links),
        components._small_star(links),
    ]
    assert not [df for df in found if "Broadcast" in df._jdf.queryExecution().executedPlan().toString()]


def test_near_copies_of_odd_rows(spark):
    text = words(3, 400)
    docs = spark.createDataFrame([(5, text, ""), (2, text.upper() + " ", ""), (9, None, ""), (8, " ", ""), (None, text, ""), (7, words(4, 50), "")], DOCS)
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert found == {5: 2, 2: 2, None: 2, 9: 8, 8: 8, 7: 7}
    assert sorted(r.doc_id for r in simhash.one_of_each_group(docs).collect()) == [2, 7, 8]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_unrelated_texts_stay_whatever_their_ids(spark):
    unnamed = [(None, words(seed, 60), "") for seed in range(10, 16)]
    shared_id = [(1, words(seed, 60), "") for seed in range(20, 24)]
    docs = spark.createDataFrame([*unnamed, *shared_id, (None, unnamed[0][1].upper(), "")], DOCS)
    kept = [r.text.lower() for r in simhash.one_of_each_group(docs).collect()]
    assert sorted(kept) == sorted(text for _, text, _ in [*unnamed, *shared_id])
