"""Hard negatives against a search of all rows."""

import numpy as np
from pyspark.sql import functions as F

from hoopcast.llm import negatives

ROWS = "id long, label int, vector array<long>, query string"


def all_rows(rows, is_anchor):
    """Expected result: every anchor scored with every row."""
    rows = [(i, l, np.array(v)) for i, l, v, _ in rows if i is not None and l is not None and v is not None]
    out = []
    for i, label, v in rows:
        if not is_anchor(i):
            continue
        scored = sorted((-int(v @ w), j, m) for j, m, w in rows)
        for p, j, _ in [x for x in scored if x[2] == label and x[1] != i][:5]:
            fits = [x for x in scored if x[2] != label and 80 * -p <= 100 * -x[0] <= 100 * -p]
            out += [(i, j, rank, n, -p, -s) for rank, (s, n, _) in enumerate(fits[:5], 1)]
    return sorted(out)


def made_up(seed, n, ends=(-9, 10)):
    rng = np.random.default_rng(seed)
    rows = [(i, int(rng.integers(0, 4)), [int(x) for x in rng.integers(*ends, 6)], "clash") for i in range(n)]
    return rows + [(n, None, [1] * 6, ""), (n + 1, 1, None, ""), (None, 1, [9] * 6, ""), (0, 2, [5, 4, 3, 2, 1, 0], ""), rows[10], (n + 2, 9, [3] * 6, "")]


def mined(spark, rows, every):
    got = negatives.hard_negatives(spark.createDataFrame(rows, ROWS).repartition(3), F.col("id") % every == 0)
    return sorted(tuple(r) for r in got.collect())


def test_negatives_match_a_full_search(spark):
    rows = made_up(1, 400)
    want = all_rows(rows, lambda i: i % 10 == 0)
    assert len(want) > 300 and mined(spark, rows, 10) == want
    assert mined(spark, [], 10) == []


def test_many_tiles_and_ties(spark, monkeypatch):
    monkeypatch.setattr(negatives, "TILE", 20)
    rows = made_up(2, 500, (0, 3)) + [(1000 + i, i % 2, [1, 1, 1, 0, 0, 0], "") for i in range(150)]
    tiles = negatives.packed(spark.createDataFrame(rows, ROWS).where("vector is not null")).groupBy("tile").agg(F.count("*").alias("n"), F.count_distinct("label").alias("labels"))
    most, labels, n = tiles.agg(F.max("n"), F.max("labels"), F.count("*")).first()
    assert most < 80 and labels == 1 and n > 15
    assert mined(spark, rows, 25) == all_rows(rows, lambda i: i % 25 == 0)


def test_leaves_are_searched_by_their_boxes():
    rng = np.random.default_rng(3)
    ids, vectors = np.arange(3000), rng.integers(-50, 50, (3000, 3))
    tree, v = negatives.Tree(ids, vectors), np.array([3, -2, 1])
    assert len(tree.leaves) > 5 and sorted(np.concatenate([i for i, _ in tree.leaves])) == list(ids)
    scores = vectors @ v
    for least, most, own in ((-(2**62), 2**62, 7), (50, 90, None), (90, 50, None)):
        order = [i for i in np.lexsort((ids, -scores)) if least <= scores[i] <= most and i != own][:5]
        found, found_scores = tree.search(v, own, least, most, 5)
        assert list(found) == order and list(found_scores) == list(scores[order])
