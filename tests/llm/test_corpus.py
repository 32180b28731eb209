"""Source mix, quality filter, web archives and top-k search on small rows."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hoopcast.llm import mixing, neighbours, quality, warc

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_mix_meets_targets(spark):
    rng = random.Random(5)
    rows = [(i, "w " * rng.choice([1, 3, 10, 40, 200]), "en", rng.choice(["a", "b", "c", "d", None]), 0) for i in range(900)]
    rows += [(1000, None, "en", "a", 0), (1001, "", None, "only empty", 0), (1002, "w", "en", "z", 0)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("copies", F.lit("clash"))
    got = [r.asDict() for r in mixing.mix(docs).orderBy("doc_id").collect()]
    assert len(got) == len(rows) and got == [r.asDict() for r in mixing.mix(docs.repartition(7)).orderBy("doc_id").collect()]
    taken, target = Counter(), {}
    for (_, text, _, source, _), r in zip(rows, got):
        assert r["size"] == len((text or "").split()) and 0 <= r["copies"] <= 3
        taken[source] += r["copies"] * r["size"]
        target[source] = r["target"]
        assert r["target"] <= 3 * r["source_size"] + 1e-6
    assert sum(target.values()) == pytest.approx(sum(len((t or "").split()) for _, t, *_ in rows))
    assert all(abs(taken[s] - t) <= 1 + 0.002 * t for s, t in target.items())
    assert mixing.mixed(docs).columns == docs.columns
    assert mixing.mix(spark.createDataFrame([], DOCS)).count() == 0


def test_language_model_sums_to_one(spark):
    texts = spark.createDataFrame([("a b a c a b",), ("b a b",), (None,), ("c c d",)], "text string")
    model = quality.train(texts)
    contexts, words = ("a b", "c c", "d x"), ["a", "b", "c", "d", "unknown"]
    rows = [(10 * n + i, f"{context} {w}".strip(), "en", "s", 0) for n, context in enumerate(contexts) for i, w in enumerate([*words, ""])]
    surprise = {r["doc_id"]: r["surprise"] for r in quality.surprises(spark.createDataFrame(rows, DOCS), model).collect()}
    for n, context in enumerate(contexts):
        # Every known word and one unknown; a repeated word counts as unknown, so it is left out of the sum's check.
        p = {w: float(np.exp(surprise[10 * n + 5] - surprise[10 * n + i])) for i, w in enumerate(words)}
        assert all(0 < x < 1 for x in p.values())
        assert sum(x for w, x in p.items() if w != context[-1]) <= 1 + 1e-3


def test_all_trusted_text_trains_the_model(spark):
    docs = spark.range(8_000).selectExpr("id as doc_id", "concat('only', id, ' here', id) as text", "'en' as lang")
    labels = docs.selectExpr("doc_id", "1 as quality", "0 as toxic")
    got = quality.judge(docs, labels).groupBy(F.pmod(F.xxhash64("doc_id"), F.lit(2)).alias("half")).agg(F.max("perplexity").alias("most"), F.min("perplexity").alias("least"))
    most, least = ({r["half"]: r[c] for r in got.collect()} for c in ("most", "least"))
    assert most[0] < least[1]  # every document of the training half is known to the model


def test_quality_filter_rejects_noise(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(60)]
    good = [(i, " ".join(rng.choices(words, k=rng.randint(30, 90))), "en", "s", 0) for i in range(500)]
    bad = [(1000 + i, " ".join(f"#{rng.random()}" for _ in range(50)), "en", "s", 0) for i in range(50)]
    loops = [(2000, "w1 " * 80, "en", "s", 0), (2001, None, None, None, None), (2002, "", "xx", "s", 0)]
    docs = spark.createDataFrame(good + bad + loops, DOCS)
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 500, 2)] + [(1, 1, None), (1000, 0, 0), (None, 1, 0)], "doc_id long, quality int, toxic int")
    kept = {r["doc_id"]: r["kept"] for r in quality.judge(docs, labels).collect()}
    assert len(kept) == docs.count()
    assert sum(kept[i] for i in range(500)) >= 480 and not any(kept[1000 + i] for i in range(50))
    assert not kept[2000] and kept[2001] and kept[2002]
    out = quality.good_documents(docs, labels.limit(0))  # nothing is trusted, so nothing is rejected
    assert out.columns == docs.columns and out.count() == docs.count()
    assert quality.judge(docs.limit(0), labels).count() == 0


def test_language_without_trusted_text_is_kept(spark):
    rng = random.Random(2)
    texts = {lang: [" ".join(rng.choices([f"{lang}{i}" for i in range(60)], k=60)) for _ in range(300)] for lang in ("en", "de")}
    rows = [(1000 * n + i, t, lang, "s", 0) for n, lang in enumerate(texts) for i, t in enumerate(texts[lang])]
    rows += [(5000, texts["de"][0], None, "s", 0), (5001, texts["de"][0], "en", "s", 0)]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(250)], "doc_id long, quality int, toxic int")
    got = {r["doc_id"]: r for r in quality.judge(spark.createDataFrame(rows, DOCS), labels).collect()}
    assert all(got[1000 + i]["kept"] and got[1000 + i]["threshold"] is None for i in range(300))
    assert got[5000]["kept"] and not got[5001]["kept"]


def test_archives_have_a_record_for_every_row(spark, scratch):
    long = "<p>text</p>" * 200
    rows = [(None, "u1", "no id"), (None, "u2", long), (7, "u3", "first"), (7, "u4", "second, longer" * 90), (7, "u3", "first"), (8, "u5", long), (None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    chunks = warc.read_archives(warc.write_archives(pages.repartition(3), scratch, chunk_bytes=500)).where("last").collect()
    assert len({r["record"] for r in chunks}) == len(rows)
    expected = Counter((i, u, hashlib.sha1((h or "").encode()).hexdigest()) for i, u, h in rows)
    assert Counter((r["id"], r["url"], r["payload_digest"]) for r in chunks) == expected
    revisit, = (r for r in chunks if r["record_type"] == "revisit")
    assert (revisit["url"], revisit["refers_to"]) == ("u2", 8)
    assert revisit["refers_to_record"] == next(r["record"] for r in chunks if r["id"] == 8)


def test_archives_round_trip(spark, scratch):
    big, long = "<p>é</p>" * 300, "0123456789" * 5000
    html = {1: big, 2: "small", 3: None, 4: big, 5: "small", 6: long, 7: long + "x", 8: big, 9: "a\r\n\r\nWARC/1.1\r\n" * 90}
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://x.org/a b\n{i}", h, 0) for i, h in html.items()], "page_id long, url string, html string, id int")
    archives = warc.write_archives(pages.repartition(3), scratch, chunk_bytes=1000)
    assert sum(r["records"] for r in archives.collect()) == len(html)
    chunks = warc.read_archives(archives, chunk_bytes=777).orderBy("id", "chunk").collect()
    assert max(len(r["data"]) for r in chunks) <= 777
    for i, text in html.items():
        own, payload = [r for r in chunks if r["id"] == i], (text or "").encode()
        last = own[-1]
        assert (last["payload_bytes"], last["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (last["record_type"], last["refers_to"]) == (("revisit", 8) if i in (1, 4) else ("response", None))
        assert b"".join(r["data"] for r in own) == (b"" if i in (1, 4) else payload)
        assert [r["last"] for r in own] == [False] * (len(own) - 1) + [True]
    empty = warc.write_archives(pages.limit(0), scratch)
    assert warc.read_archives(empty).count() == 0


@pytest.mark.parametrize("task_vectors,group_queries", [(50_000, 2_000), (60, 7)])
def test_top_k_equals_all_pairs(spark, monkeypatch, task_vectors, group_queries):
    monkeypatch.setattr(neighbours, "TASK_VECTORS", task_vectors)
    monkeypatch.setattr(neighbours, "GROUP_QUERIES", group_queries)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8))
    vectors = {i: (centres[i % 6] + 0.05 * rng.normal(size=8)).tolist() for i in range(300)}
    vectors |= {i: vectors[0] for i in range(300, 340)}  # ties
    odd = {900: None, 950: [float("nan")] * 8, 1000: [None] * 8, 1050: [float("inf")] * 8}
    table = spark.createDataFrame([(i, v) for i, v in (vectors | odd).items()], "id long, v array<double>").select("id", neighbours.scaled(F.col("v")).alias("vector"))
    got = sorted(tuple(r) for r in neighbours.top_k(table, table.where("id % 10 = 0")).collect())
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors.items()}
    want = []
    for q in [i for i in whole if i % 10 == 0]:
        best = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert got == sorted(want)
    assert neighbours.top_k(table.limit(0), table).count() == 0


def test_top_k_answers_repeated_queries_one_by_one(spark):
    table = spark.createDataFrame([(0, [1, 0]), (0, [0, 1]), (7, [5, 1]), (8, [4, 3]), (9, [1, 9])], "id long, vector array<long>")
    got = sorted((r["rank"], r["vec_id"], r["score"]) for r in neighbours.top_k(table, table.where("id = 0"), 2).collect())
    assert got == [(1, 7, 5), (1, 9, 9), (2, 8, 3), (2, 8, 4)]


def plain_kneser_ney(texts):
    """log p(w | u v) of an interpolated trigram model with modified Kneser-Ney
    discounts, straight from its definition."""
    from math import log

    padded = [["<s>", "<s>", *t.split()] for t in texts]
    three = Counter(tuple(t[i : i + 3]) for t in padded for i in range(len(t) - 2))
    two = Counter(g[1:] for g in three)
    one = Counter(g[1:] for g in two)

    def smoothed(counts, below):
        seen = Counter(counts.values())
        n = [max(seen[i], 1) for i in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1])
        off = [min(max(i - (i + 1) * y * n[i] / n[i - 1], 0.1), i - 0.1) for i in (1, 2, 3)]
        total, left = Counter(), Counter()
        for gram, c in counts.items():
            total[gram[:-1]] += c
            left[gram[:-1]] += off[min(c, 3) - 1]

        def p(gram):
            context = gram[:-1]
            if not total[context]:
                return below(gram[1:])
            own = (counts[gram] - off[min(counts[gram], 3) - 1]) / total[context] if gram in counts else 0
            return own + left[context] / total[context] * below(gram[1:])

        return p

    p = smoothed(three, smoothed(two, smoothed(one, lambda _: 1 / (len(one) + 1))))
    return lambda text: -sum(log(p(tuple((["<s>", "<s>"] + text.split())[i : i + 3]))) for i in range(len(text.split())))


def test_language_model_matches_its_definition(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(12)]

    def text():  # no word follows itself, which the filter scores by a rule of its own
        out = []
        for _ in range(rng.randint(1, 15)):
            out.append(rng.choice([w for w in words if w != (out or [""])[-1]]))
        return " ".join(out)

    train = [text() for _ in range(60)]
    asked = [text() for _ in range(40)] + ["w1 new w2 newer", "new", "w3 w4 new", ""]
    model, expected = quality.train(spark.createDataFrame([(t,) for t in train], "text string")), plain_kneser_ney(train)
    rows = [(i, t, "en", "s", 0) for i, t in enumerate(asked)]
    got = {r["doc_id"]: r["surprise"] for r in quality.surprises(spark.createDataFrame(rows, DOCS), model).collect()}
    assert [got[i] for i in range(len(asked))] == pytest.approx([expected(t) for t in asked], rel=1e-4, abs=1e-3)


def test_rows_of_one_id_are_judged_by_their_own_text(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(60)]
    fluent = lambda: " ".join(rng.choices(words, k=60))
    good = [(i, fluent(), "en", "s", 0) for i in range(400)]
    noise = " ".join(f"#{rng.random()}" for _ in range(50))
    odd = [(1000, fluent(), "en", "s", 0), (1000, noise, "en", "s", 0), (None, fluent(), "en", "s", 0), (None, noise, "en", "s", 0)]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(400)], "doc_id long, quality int, toxic int")
    kept = quality.good_documents(spark.createDataFrame(good + odd, DOCS), labels).where("doc_id is null or doc_id = 1000").collect()
    assert sorted((str(r["doc_id"]), r["text"]) for r in kept) == sorted((str(i), t) for i, t, *_ in odd if t != noise)


def test_mix_takes_rows_without_ids_by_their_source(spark):
    rows = [(None if i % 2 else i % 5, "w " * (1 + i % 7), "en", "ab"[i % 3 == 0], i) for i in range(400)]
    docs = spark.createDataFrame(rows, DOCS)
    target = {r["source"]: r["target"] for r in mixing.mix(docs.withColumn("doc_id", F.col("n_chars"))).join(docs.select(F.col("n_chars").alias("doc_id"), "source"), "doc_id").collect()}
    words = Counter()
    for r in mixing.mixed(docs).collect():
        words[r["source"]] += len(r["text"].split())
    assert all(abs(words[s] - t) <= 4 for s, t in target.items()) and len(target) == 2
