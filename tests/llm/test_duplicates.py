"""Exact dedup, line dedup and SimHash near-dedup against plain Python on small rows."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hoopcast.llm import lines, simhash
from hoopcast.llm.components import components
from hoopcast.llm.exact import exact_duplicates

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def frame(spark, texts, ids=None):
    rows = [(i, t, "en", "a", None if t is None else len(t)) for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, DOCS)


def test_exact_groups(spark):
    texts = ["a", None, "", "a", "a ", "b", "a", "é" * 70_000, "é" * 70_000]
    got = {r["doc_id"]: r for r in exact_duplicates(frame(spark, texts)).collect()}
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    for text, ids in groups.items():
        for i in ids:
            assert got[i].asDict() == {"doc_id": i, "keep_id": max(ids), "group_size": len(ids), "kept": i == max(ids),
                                       "text_sha256": hashlib.sha256(text.encode()).hexdigest()}


def test_exact_repeated_and_missing_ids(spark):
    rows = exact_duplicates(frame(spark, ["x", "x", "y", "y"], [5, 5, None, 7])).collect()
    assert sorted((r["doc_id"] or -1, r["keep_id"], r["kept"], r["group_size"]) for r in rows) == [
        (-1, 7, False, 2), (5, 5, True, 2), (5, 5, True, 2), (7, 7, True, 2)]
    assert exact_duplicates(frame(spark, [])).count() == 0


def expected_lines(texts):
    table = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(table)
    holders = defaultdict(set)
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    return {i: [x for x in (t or "").split("\n") if not (len(key(x)) >= 20 and len(holders[key(x)]) >= 3 and max(holders[key(x)]) != i)]
            for i, t in enumerate(texts)}


def test_lines_match_plain_python(spark):
    random.seed(3)
    common = ["A line that many documents share", "É" * 19, "é" * 20, " \ta LINE that many documents share\r", "short", ""]
    texts = [None, "", "\n\n"] + ["\n".join(random.choice(common + [f"line number {random.random()} of its own"]) for _ in range(random.randint(1, 9))) for _ in range(80)]
    got = {r["doc_id"]: r for r in lines.dedup_lines(frame(spark, texts)).collect()}
    for i, kept in expected_lines(texts).items():
        assert got[i]["text"] == "\n".join(kept)
        assert (got[i]["n_lines"], got[i]["n_dropped"]) == (len((texts[i] or "").split("\n")), len((texts[i] or "").split("\n")) - len(kept))


def test_lines_keep_columns_and_odd_rows(spark):
    docs = frame(spark, ["one line in all of them here\nb"] * 4, [1, 2, 3, None]).withColumn("n_lines", F.lit("x")).withColumn("_drop_", F.lit(1))
    out = lines.without_repeated_lines(docs)
    assert out.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in out.collect()} == {1: "b", 2: "b", 3: docs.first()["text"], None: docs.first()["text"]}
    assert lines.dedup_lines(frame(spark, [])).count() == 0


def test_rows_of_one_id_lose_only_their_own_lines(spark):
    shared = "a line that four documents share"
    texts = [f"{shared}\nfirst", f"text of its own, and long enough\n{shared}", shared, shared, f"{shared}\n{shared}\nlast", "last"]
    got = lines.dedup_lines(frame(spark, texts, [1, 1, 2, 3, 4, 4])).collect()
    assert sorted((r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in got) == [
        (1, "first", 2, 1), (1, "text of its own, and long enough", 2, 1), (2, "", 1, 1), (3, "", 1, 1),
        (4, texts[4], 3, 0), (4, "last", 1, 0)]
    # Three rows of one id are one document.
    assert [r["n_dropped"] for r in lines.dedup_lines(frame(spark, [shared, shared + " ", shared + "\n", shared], [1, 1, 1, 2])).collect()] == [0] * 4


def test_runs_are_merged_and_dropped(spark):
    runs = lines.LineRuns(spark)
    for last in (30, 20, 10, 5, 1):
        runs.add(spark.createDataFrame([(7, 7, 1, last), (last, 0, 1, last)], "_h1 long, _h2 long, _docs long, _last long"))
    assert max(map(len, runs.levels)) < lines.RUNS_PER_LEVEL
    assert [tuple(r) for r in runs.frequent(3).collect()] == [(7, 7, 30)]
    names = runs._tables()
    runs.drop()
    assert not any(spark.catalog.tableExists(n) for n in names)


def test_simhash_of_few_words():
    import xxhash

    assert simhash.simhash(None) == simhash.simhash(" \n") == 0
    assert simhash.simhash("One  TWO") == xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash.simhash("a b c") == xxhash.xxh64_intdigest(b"a b c", 42)


@pytest.mark.parametrize("max_bits,flips", [(3, 4), (1, 2), (5, 7)])
def test_trie_join_finds_all_groups(spark, monkeypatch, max_bits, flips):
    rng = random.Random(max_bits)
    values = {0, (1 << 64) - 1}
    for _ in range(40):
        centre = rng.getrandbits(64)
        for _ in range(12):
            values.add(centre)
            for _ in range(rng.randint(0, flips)):
                centre ^= 1 << rng.randrange(64)
    values = sorted(values)
    parent = {v: v for v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for i, a in enumerate(values):
        for b in values[:i]:
            if (a ^ b).bit_count() <= max_bits:
                parent[root(a)] = root(b)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    for split in (20_000, 2):  # also with every slice value split into pairs of nodes
        monkeypatch.setattr(simhash, "SPLIT_ROWS", split)
        links = simhash.near_links(spark.createDataFrame(list(zip(signed, range(len(signed)))), "_print long, _first long"), max_bits)
        got = {r["node"]: r["component"] for r in components(links).collect()}
        same = defaultdict(set)
        for i, v in enumerate(values):
            same[root(v)].add(i)
        for group in same.values():
            assert {got.get(i, i) for i in group} == {min(group)}


def test_near_duplicates_of_odd_rows(spark):
    base = " ".join(f"word{i}" for i in range(400))
    docs = frame(spark, [None, base, "", base + " more", "something else", base], [4, 9, 2, 7, 1, 9])
    got = sorted((r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs).collect())
    assert got == [(1, 1), (2, 2), (4, 2), (7, 7), (9, 7), (9, 7)]
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 7]
    assert simhash.near_duplicates(frame(spark, [])).count() == 0


def test_one_row_of_each_group_without_or_with_repeated_ids(spark):
    base, other = (" ".join(f"{w}{i}" for i in range(400)) for w in ("word", "term"))
    docs = frame(spark, [base, base, base + " more", other, other, "alone", "alone too"], [3, 3, None, None, None, None, 5])
    kept = simhash.one_of_each_group(docs.repartition(3))
    assert kept.columns == docs.columns
    assert sorted((r["text"], r["doc_id"]) for r in kept.collect()) == sorted([(base, 3), (other, None), ("alone", None), ("alone too", 5)])


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    assert {r["node"]: r["component"] for r in components(chain).collect()} == {i: 0 for i in range(1, 61)} | {101: 100}
