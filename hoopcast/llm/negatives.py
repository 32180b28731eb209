"""Mining hard negatives: rows of other labels that score almost as high with an
anchor as its positives do.

The rows of each label are packed into tiles by Sort-Tile-Recursive: cut into
slabs of about equal numbers by one coordinate, each slab by the next. A tile's
bounding box gives an interval for its rows' inner products with any vector, so
a query is sent only to tiles whose interval meets its window of scores. A task
packs a tile's rows further into leaves and takes these from a queue, highest
possible score first, until none can reach the window or the k-th best so far.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopcast.llm.common import stored

#: Rows of a tile and of a leaf.
TILE, LEAF = 20_000, 256
#: Coordinates by which tiles are cut, and slabs that one cut gives at most.
CUTS, SLABS = 2, 64
#: Groups over which tiles are dealt when queries are compared with their boxes.
DEALT = 16
FOUND = "query long, id long, score long"
ROWS = ["tile", "query", "id", "vector", "least", "most"]


def packed(rows: DataFrame) -> DataFrame:
    """``rows`` (id, label, vector) with the ``tile`` of each."""
    grid = [i / SLABS for i in range(1, SLABS)]
    rows = rows.withColumn("tile", F.xxhash64("label"))
    for cut in range(CUTS):
        along = F.get("vector", F.lit(cut))
        # As many slabs as leave tiles of the wanted size after the cuts still to come.
        wanted = F.least(F.lit(SLABS), F.ceil(F.pow(F.count(F.lit(1)) / TILE, F.lit(1 / (CUTS - cut)))))
        slabs = rows.groupBy("tile").agg(F.percentile_approx(along, grid, 1000).alias("_cuts"), wanted.alias("_slabs"))
        slab = F.floor(F.size(F.filter("_cuts", lambda x: x <= along)) * F.col("_slabs") / SLABS)
        rows = rows.join(slabs, "tile").withColumn("tile", F.when(F.col("_slabs") > 1, F.xxhash64("tile", slab)).otherwise(F.col("tile"))).drop("_cuts", "_slabs")
    # Equal vectors share a tile however many they are, so a large one is dealt over several.
    parts = rows.groupBy("tile").agg(F.ceil(F.count(F.lit(1)) / (2 * TILE)).alias("_parts"))
    part = F.pmod(F.xxhash64("id", F.monotonically_increasing_id()), F.col("_parts"))
    return rows.join(parts, "tile").withColumn("tile", F.when(F.col("_parts") > 1, F.xxhash64("tile", part)).otherwise(F.col("tile"))).drop("_parts")


def boxes(rows: DataFrame, width: int) -> DataFrame:
    """(tile, label, low, high): the smallest and largest value of each coordinate."""
    ends = [F.array(*[end(F.get("vector", F.lit(i))) for i in range(width)]).alias(name) for end, name in ((F.min, "low"), (F.max, "high"))]
    return rows.groupBy("tile").agg(F.first("label").alias("label"), *ends)


def _extreme(vector: Column, low: Column, high: Column, largest: bool) -> Column:
    """The largest or smallest inner product of ``vector`` with anything in a box."""
    ends = [F.zip_with(vector, end, lambda x, y: x * y) for end in (low, high)]
    products = F.zip_with(*ends, lambda x, y: F.greatest(x, y) if largest else F.least(x, y))
    return F.aggregate(products, F.lit(0).cast("long"), lambda total, x: total + x)


def _leaves(vectors: np.ndarray, rows: np.ndarray, cut: int = 0) -> list[np.ndarray]:
    """Row numbers of each leaf, cut by one coordinate after the other."""
    if len(rows) <= LEAF:
        return [rows]
    rows = rows[np.argsort(vectors[rows, cut % vectors.shape[1]], kind="stable")]
    slabs = max(2, round((len(rows) / LEAF) ** 0.5))
    return [leaf for slab in np.array_split(rows, slabs) for leaf in _leaves(vectors, slab, cut + 1)]


class Tree:
    """The rows of one tile in leaves with bounding boxes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.leaves = [(ids[rows], vectors[rows]) for rows in _leaves(vectors, np.arange(len(ids)))]
        self.low, self.high = (np.stack([end(v, axis=0) for _, v in self.leaves]) for end in (np.min, np.max))

    def search(self, vector: np.ndarray, own: int | None, least: int, most: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows that score from ``least`` to ``most``, without the id ``own``."""
        up, down = np.maximum(vector, 0), np.minimum(vector, 0)
        upper, lower = self.high @ up + self.low @ down, self.low @ up + self.high @ down
        queue = [(-int(upper[i]), int(i)) for i in np.flatnonzero((upper >= least) & (lower <= most))]
        heapq.heapify(queue)
        ids = scores = np.zeros(0, np.int64)
        while queue:
            highest, leaf = heapq.heappop(queue)
            if len(ids) == k and -highest < scores[-1]:
                break
            leaf_ids, vectors = self.leaves[leaf]
            found = vectors @ vector
            fits = (found >= max(least, scores[-1] if len(ids) == k else least)) & (found <= most)
            if own is not None:
                fits &= leaf_ids != own
            if fits.any():
                ids, scores = np.r_[ids, leaf_ids[fits]], np.r_[scores, found[fits]]
                order = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[order], scores[order]
        return ids, scores


def _searched(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Answers to the queries of each tile, which follow its rows."""
    tile, held, tree = None, [], None
    for batch in batches:
        tiles, queries, ids, vectors, least, most = (batch.column(c) for c in ROWS)
        tiles, data = tiles.to_numpy(), queries.is_null().to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.r_[True, (tiles[1:] != tiles[:-1]) | (data[1:] != data[:-1])]) if len(tiles) else []
        out = [], [], []
        for start, end in zip(starts, [*starts[1:], len(tiles)]):
            part = vectors.slice(start, end - start)
            matrix = part.flatten().to_numpy().reshape(len(part), -1)
            if tiles[start] != tile:
                tile, held, tree = tiles[start], [], None
            if data[start]:
                held.append((ids.slice(start, end - start).to_numpy(), matrix))
                continue
            tree = tree or Tree(*(np.concatenate(x) for x in zip(*held)))
            for row, vector in zip(range(start, end), matrix):
                found, scores = tree.search(vector, ids[row].as_py(), least[row].as_py(), most[row].as_py(), k)
                for column, values in zip(out, (np.full(len(found), queries[row].as_py()), found, scores)):
                    column.append(values)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c) if c else [], pa.int64()) for c in out], ["query", "id", "score"])


def best_in_window(tiles: DataFrame, boxed: DataFrame, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
    """(query, id, score, rank): for each of ``queries`` (query, id, label, vector,
    least, most) its k best rows of the same or of other labels."""
    group = F.pmod(F.col("tile"), F.lit(DEALT))
    asked = queries.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(DEALT - 1))))
    near = boxed.select(group.cast("int").alias("group"), "tile", F.col("label").alias("_label"), "low", "high")
    label = (F.col("label") == F.col("_label")) if same_label else (F.col("label") != F.col("_label"))
    meets = (_extreme(F.col("vector"), F.col("low"), F.col("high"), True) >= F.col("least")) & (_extreme(F.col("vector"), F.col("low"), F.col("high"), False) <= F.col("most"))
    sent = asked.join(near, "group").where(label & meets).select(*ROWS)
    none = F.lit(None).cast("long")
    data = tiles.join(sent.select("tile").distinct(), "tile", "left_semi").select("tile", none.alias("query"), "id", "vector", none.alias("least"), none.alias("most"))
    rows = data.unionByName(sent).repartition("tile").sortWithinPartitions("tile", F.col("query").isNotNull())
    found = rows.mapInArrow(partial(_searched, k=k), FOUND)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, share: int = 80) -> DataFrame:
    """For each row of ``rows`` (id, label, vector of integers) that ``anchors``
    holds for, and each of its ``positives`` best-scoring other rows of the same
    label, the ``negatives`` best rows of other labels that score no higher than
    the positive and at least ``share`` percent of it.

    Scores are inner products; ties go to the smaller id. Returns anchor_id,
    positive_id, rank from 1, negative_id, positive_score, negative_score.
    Rows without an id, label or vector take no part; shorter vectors count as
    filled up with zeros. Anchors that repeat an id are mined one by one, and no
    row with an anchor's id is its positive. A positive without such negatives
    has no rows, nor has one with a negative score, whose window is empty.
    """
    rows = rows.select(F.col("id").cast("long").alias("id"), "label", "vector").where("id is not null and label is not null and vector is not null")
    width = max(rows.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))))
    tiles = stored(packed(rows))
    boxed = stored(boxes(tiles, width))

    ends = [F.lit(x).cast("long").alias(name) for x, name in ((-(2**62), "least"), (2**62, "most"))]
    asked = stored(tiles.where(anchors).select(F.monotonically_increasing_id().alias("query"), "id", "label", "vector", *ends))
    best = best_in_window(tiles, boxed, asked, positives, True).select("query", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    least = F.ceil(F.col("positive_score") * share / 100)
    pairs = stored(best.join(asked.drop("least", "most"), "query").select(
        F.monotonically_increasing_id().alias("query"), F.col("id").alias("anchor_id"), "positive_id", "positive_score", "label", "vector"))
    windows = pairs.where("positive_score >= 0").select("query", F.lit(None).cast("long").alias("id"), "label", "vector", least.alias("least"), F.col("positive_score").alias("most"))
    found = best_in_window(tiles, boxed, windows, negatives, False).select("query", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return found.join(pairs, "query").select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
