"""Exact top-k search by inner product as a Voronoi join.

An added coordinate gives all vectors one length, so that the largest inner
product is the smallest distance. Vectors fall into the cells of their nearest
pivots. From a small summary of each cell (how many vectors lie how far from
the pivot) follows how far the k-th neighbour of any query of a cell can be at
most, and so which distances to which pivots can matter to it. Only such
vectors are sent to a group of queries, spread over several tasks, which score
them exactly; the best of all tasks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoopcast.llm.common import read_table, stored

SCALE = 256
#: The pivots: vectors in the order of a hash.
PIVOTS = 64
#: Rings around a pivot in its cell's summary.
RINGS = 64
#: Queries of a group, and vectors that one task scores for a group.
GROUP_QUERIES, TASK_VECTORS = 2_000, 50_000


def scaled(vector: Column, scale: int = SCALE) -> Column:
    """floor(scale * x) of every component; null where a vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(float) if len(column) else np.zeros((0, 1))


def _placed(batches: Iterator[pa.RecordBatch], pivots: np.ndarray, longest: float) -> Iterator[pa.RecordBatch]:
    """Adds each vector's cell and distance to its pivot; queries have no added coordinate."""
    for batch in batches:
        vectors, query = _matrix(batch.column(1)), batch.column(2).to_numpy(zero_copy_only=False)
        squares = (vectors**2).sum(axis=1)
        added = np.where(query, 0.0, np.sqrt(np.maximum(longest - squares, 0)))
        to = np.hstack([vectors, added[:, None]])
        apart = (to**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * to @ pivots.T
        cell = apart.argmin(axis=1) if len(to) else np.zeros(0, int)
        distance = np.linalg.norm(to - pivots[cell], axis=1)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32)), pa.array(distance)], ["id", "vector", "query", "row", "cell", "distance"])


def needed_distances(pivots: np.ndarray, reach: np.ndarray, rings: pd.DataFrame, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each cell of queries and each cell of vectors, the smallest and largest
    distance to the pivot at which a vector can be among the k nearest.

    ``reach`` is the largest distance of a query to its pivot (negative: no
    query), ``rings`` (cell, far, vectors) how many vectors lie within ``far``.
    """
    between = np.sqrt(np.maximum(((pivots[:, None] - pivots[None]) ** 2).sum(axis=2), 0))
    low, high = np.full_like(between, np.inf), np.full_like(between, -np.inf)
    for i in np.flatnonzero(reach >= 0):
        bound = reach[i] + between[i, rings["cell"]] + rings["far"].to_numpy()
        order = np.argsort(bound)
        at = np.searchsorted(np.cumsum(rings["vectors"].to_numpy()[order]), k)
        kth = bound[order][at] if at < len(order) else np.inf
        slack = 1e-6 * (1 + between[i]) + 1e-3  # for rounding
        low[i], high[i] = between[i] - reach[i] - kth - slack, between[i] + reach[i] + kth + slack
    return low, high


def _best(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best vectors of one task for each query of its group."""
    queries, data = rows[rows["query"]], rows[~rows["query"]]
    out = []
    if len(queries) and len(data):
        kind = float if max(np.abs(np.stack(rows["vector"])).max(initial=0), 1) ** 2 * len(rows["vector"].iloc[0]) < 2**53 else np.int64
        vectors, ids = np.stack(data["vector"]).astype(kind), data["id"].to_numpy()
        for start in range(0, len(queries), 128):
            part = queries.iloc[start : start + 128]
            own = part["id"].to_numpy()
            scores = (np.stack(part["vector"]).astype(kind) @ vectors.T).astype(np.int64)
            scores[own[:, None] == ids] = np.iinfo(np.int64).min
            least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(part), np.iinfo(np.int64).min + 1)
            q, v = np.nonzero(scores >= np.maximum(least, np.iinfo(np.int64).min + 1)[:, None])
            order = np.lexsort((ids[v], -scores[q, v], q))
            q, v = q[order], v[order]
            top = np.arange(len(q)) - np.searchsorted(q, q) < k
            out.append(pd.DataFrame({"row": part["row"].to_numpy()[q[top]], "query_id": own[q[top]], "vec_id": ids[v[top]], "score": scores[q[top], v[top]]}))
    return pd.concat(out) if out else pd.DataFrame({"row": [], "query_id": [], "vec_id": [], "score": []}, dtype="int64")


def top_k(data: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k rows of ``data`` with the largest inner product for each row of
    ``queries``, both (id, vector of integers): query_id, rank from 1, vec_id,
    score. Ties go to the smaller id; a query's own id is left out.

    Null vectors take no part. Shorter vectors count as filled up with zeros.
    Rows of ``data`` that repeat an id are all ranked; rows of ``queries`` that
    do are answered one by one, each with its own ranks. Queries without any
    other vector have no rows.
    """
    every = data.select("id", "vector", F.lit(False).alias("query")).unionByName(queries.select("id", "vector", F.lit(True).alias("query")))
    every = every.where("id is not null and vector is not null")
    width = max(every.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    every = stored(every.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))).withColumn("row", F.monotonically_increasing_id()))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    n_data, n_queries, longest = every.agg(F.count_if(~F.col("query")), F.count_if("query"), F.max(F.when(~F.col("query"), square))).first()
    chosen = every.where("not query").orderBy(F.xxhash64("id"), "id").limit(PIVOTS).select("vector").collect()
    pivots = np.array([r[0] for r in chosen], float).reshape(len(chosen), width)
    pivots = np.hstack([pivots, np.sqrt(np.maximum((longest or 0) - (pivots**2).sum(axis=1), 0))[:, None]])
    if not n_data or not n_queries:
        return data.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    placed = stored(every.mapInArrow(partial(_placed, pivots=pivots, longest=longest), "id long, vector array<long>, query boolean, row long, cell int, distance double"))

    # PIVOTS x RINGS rows at most.
    ring = F.floor(F.col("distance") * RINGS / (2 * longest**0.5 + 1))
    rings = placed.where("not query").groupBy("cell", ring.alias("ring")).agg(F.max("distance").alias("far"), F.count(F.lit(1)).alias("vectors")).toPandas()
    asked = placed.where("query").groupBy("cell").agg(F.max("distance").alias("far"), F.count(F.lit(1)).alias("n")).toPandas().set_index("cell")
    reach = asked["far"].reindex(range(len(pivots)), fill_value=-1.0).to_numpy()
    low, high = needed_distances(pivots, reach, rings, k + 1)  # one more, as a query's own vector does not count

    # Neighbouring cells of queries form groups; a large cell is dealt over several.
    near = [int(c) for c in np.argsort(((pivots - pivots[0]) ** 2).sum(axis=1)) if c in asked.index]
    first, groups, filled = {}, [[]], 0
    for cell in near:
        n = int(asked["n"][cell])
        if filled and filled + n > GROUP_QUERIES:
            groups, filled = [*groups, []], 0
        first[cell], filled = len(groups) - 1, filled + n
        groups[-1].append(cell)
        for _ in range((filled - 1) // GROUP_QUERIES if n > GROUP_QUERIES else 0):
            groups.append([cell])
    spans = {c: sum(c in g for g in groups) for c in near}
    table = data.sparkSession.createDataFrame(
        [(g, int(c), float(min(low[i, c] for i in cells)), float(max(high[i, c] for i in cells))) for g, cells in enumerate(groups) for c in range(len(pivots))],
        "group int, cell int, low double, high double")
    tasks = n_data // TASK_VECTORS + 1
    slot = F.pmod(F.xxhash64("id"), F.lit(tasks))
    # (groups x pivots) rows.
    sent = placed.where("not query").join(F.broadcast(table), "cell").where("distance between low and high").select("group", slot.alias("slot"), "id", "vector", "query", "row")
    home = data.sparkSession.createDataFrame([(c, first[c], spans[c]) for c in near], "cell int, first int, span int")
    group = (F.col("first") + F.pmod(F.xxhash64("id"), F.col("span"))).cast("int")
    ask = placed.where("query").join(F.broadcast(home), "cell").select(
        group.alias("group"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(tasks - 1).cast("long"))).alias("slot"), "id", "vector", "query", "row")
    scored = sent.unionByName(ask).groupBy("group", "slot").applyInPandas(partial(_best, k=k), "row long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "vec_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, tables_dir: str, every: int = 50) -> DataFrame:
    """The five most similar vectors for each one whose id is divisible by ``every``."""
    vectors = read_table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), scaled(F.col("embedding")).alias("vector"))
    return top_k(vectors, vectors.where(F.col("id") % every == 0))
