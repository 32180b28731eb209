"""The shingle join against a comparison of all pairs."""

import random

import pytest

from hoopcast.llm import jaccard

DOCS = "doc_id long, text string, n_shingles string"


def all_pairs(rows, percent=80):
    """Expected (id, size, component) with every two rows compared; rows without an id aside."""
    sets = [jaccard.shingles(t) for _, t, _ in rows]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]) and label[i] != label[j]:
                label = [label[j] if x == label[i] else x for x in label]
    smallest = {}
    for (i, *_), part in zip(rows, label):
        if i is not None:
            smallest[part] = min(i, smallest.get(part, i))
    return sorted((str(i), len(s), smallest.get(part)) for (i, *_), s, part in zip(rows, sets, label))


def texts():
    """Made-up texts: unrelated ones, edited copies of a few, and a passage that many share."""
    rng = random.Random(11)
    words = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    passage, out = words(60), [None, "", " \n", "one", "ONE", "one two three", "a b c d e", "A b c d e", "a b c d e f", "É b c d e", "é b c d e"]
    for size in (5, 6, 9, 12, 25, 40, 80, 200, 600):
        for _ in range(3):
            base = words(size)
            out.append(" ".join(base))
            for _ in range(6):
                copy = list(base)
                for _ in range(rng.randint(0, max(1, size // 25))):
                    copy[rng.randrange(len(copy))] = f"w{rng.randrange(5000)}"
                out.append(" ".join(copy[rng.randint(0, 2) :]))
    return out + [" ".join(words(20) + passage + words(10)) for _ in range(60)] + [" ".join(passage)]


def test_join_matches_all_pairs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(texts())]
    rows += [(3, "one", "x"), (None, "a b c d e", "x"), (None, "alone without an id at all", "x"), (7, "another text of a repeated id", "x"), (20, None, "x")]
    got = jaccard.similar_documents(spark.createDataFrame(rows, DOCS).repartition(5)).collect()
    assert sorted((str(r["doc_id"]), r["n_shingles"], r["component_id"]) for r in got) == all_pairs(rows)
    assert jaccard.similar_documents(spark.createDataFrame([], DOCS)).count() == 0


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    rng = random.Random(2)
    base = [f"w{i}" for i in range(50)]
    copies = [" ".join(base[: rng.randint(40, 50)] + [f"v{rng.randrange(9)}"]) for _ in range(150)]
    rows = [(i, t, "") for i, t in enumerate(copies + [" ".join(base[:25] + [f"u{i}-{j}" for j in range(25)]) for i in range(40)])]
    monkeypatch.setattr(jaccard, "BLOCK", 20)
    got = jaccard.similar_documents(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((str(r["doc_id"]), r["n_shingles"], r["component_id"]) for r in got) == all_pairs(rows)


@pytest.mark.parametrize("percent", [50, 80, 95])
def test_linked_sets_share_a_signature(percent):
    import numpy as np

    rng, bands = np.random.default_rng(percent), jaccard.Bands(percent)
    for _ in range(300):
        a = rng.integers(0, 2**63, rng.integers(1, 300)).astype(np.uint64)
        # The farthest set that is still linked: some shingles gone, others in their place.
        gone = int(rng.integers(0, len(a) * (100 - percent) // 100 + 1))
        added = (100 * (len(a) - gone)) // percent - len(a)
        b = np.concatenate([a[gone:], rng.integers(0, 2**63, max(added, 0)).astype(np.uint64)])
        band = bands.of(max(len(a), len(b)))
        assert bands.of(min(len(a), len(b))) in (band, band - 1)
        assert set(bands.signatures(a, band)) & set(bands.signatures(b, band))
        sketches = [np.frombuffer(bands.sketch(x, band), np.uint64) for x in (a, b)]
        assert np.bitwise_count(sketches[0] ^ sketches[1]).sum() <= bands.differences(len(a) + len(b))
