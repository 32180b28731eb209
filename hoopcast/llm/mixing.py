"""Mixing sources to target weights by entropy balancing.

Each source gets a target number of words. Among all ways to repeat or leave
out documents that meet the targets, entropy balancing takes the one closest
to using every document once: a document of n words gets the rate
``3 / (1 + 2 exp(-t n))``, at most three copies, with one tilt ``t`` for each
source. The tilts solve a convex dual problem. Newton steps find them for all
sources together; each step is one join and one grouping over the numbers of
documents of each source and size, and never touches a text. The rates are then
rounded to whole copies so that each source comes within a few words of its
target.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoopcast.llm.common import free_name, read_table, stored, with_columns_of, written

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
#: Documents of one source and size that are rounded together.
SLOT_ROWS = 2_000
#: A tilt of this many units of one over the mean size stands for a rate of all or nothing.
STEEPEST = 1e6
NEWTON_STEPS = 200
RATE = f"{MAX_COPIES} / (1 + {MAX_COPIES - 1} * exp(-tilt * size / mean))"


def repeating_weights(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``sources`` with a ``weight``: the given ones in turn, by the code points
    of the source's name, a missing name last. One row for each source."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    each = F.array(*[F.lit(w) for w in weights])
    return sources.withColumn("weight", F.get(each, F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))))


def share_targets(sources: DataFrame, share: float = 1.0) -> DataFrame:
    """``sources`` (source_size, weight) with a ``target``: ``share`` of all words
    dealt out by weight. No target exceeds three times its source's size; what is
    over goes to the other sources by weight."""
    most, full, level = MAX_COPIES * F.col("source_size"), F.lit(False), None
    while True:
        total, taken, weight = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, most).otherwise(0)), F.sum(F.when(full, 0).otherwise(F.col("weight")))
        ).first()
        now = (total * share - taken) / weight if weight else level
        if not now or now == level:
            return sources.withColumn("target", F.least(most.cast("double"), F.col("weight") * F.lit(float(now or 0))))
        level, full = now, most < F.col("weight") * now


def tilts(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """(source_key, mean, tilt): the tilt with which the documents of each source,
    given as (source_key, size, docs), add up to the source's target.

    Terms are summed as decimals, so that reruns agree to the last digit.
    """
    cap = MAX_COPIES * F.col("source_size")
    edge = F.when(F.col("target") >= cap, STEEPEST).when(F.col("target") <= 0, -STEEPEST)
    state = stored(sources.where("source_size > 0").select(
        "source_key", "target", (F.col("source_size") / F.col("n_docs")).alias("mean"), F.coalesce(edge, F.lit(0.0)).alias("tilt"),
        F.lit(None).cast("double").alias("low"), F.lit(None).cast("double").alias("high"), edge.isNotNull().alias("done")))
    exact = "cast({} as decimal(30, 6))"
    for _ in range(NEWTON_STEPS):
        open_ = state.where("not done")
        if open_.isEmpty():
            break
        words = f"docs * size * ({RATE})"
        slope = f"{words} * (1 - ({RATE}) / {MAX_COPIES}) * size / mean"
        sums = sizes.join(open_.select("source_key", "mean", "tilt"), "source_key").groupBy("source_key").agg(
            F.expr(f"cast(sum({exact.format(words)}) as double)").alias("words"),
            F.expr(f"cast(sum({exact.format(slope)}) as double)").alias("slope"))
        moved = state.join(sums, "source_key", "left").selectExpr(
            "source_key", "target", "mean", "tilt", "done", "words - target as over", "slope",
            "if(words < target, tilt, low) as low", "if(words > target, tilt, high) as high")
        # A Newton step of limited length, or halfway between the closest tilts on either side if it leaves them.
        step = "tilt - greatest(-4 - abs(tilt), least(4 + abs(tilt), over / greatest(slope, 1e-6)))"
        inside = f"({step}) > coalesce(low, -1e300) and ({step}) < coalesce(high, 1e300)"
        settled = "done or abs(over) <= 1e-9 * target or high - low <= 1e-15 * abs(tilt)"
        state = stored(moved.selectExpr(
            "source_key", "target", "mean", f"if({settled}, tilt, if({inside}, {step}, (low + high) / 2)) as tilt", "low", "high", f"coalesce({settled}, false) as done"))
    return state.select("source_key", "mean", "tilt")


def whole_copies(rates: pd.DataFrame) -> pd.DataFrame:
    """Round one source's rates (size, slot, docs, rate) to numbers of copies,
    largest sizes first, each making up for the words the last left over."""
    rates = rates.sort_values(["size", "slot"], ascending=False)
    copies, over = [], 0.0
    for size, docs, rate in zip(rates["size"], rates["docs"], rates["rate"]):
        want = docs * rate + over / size
        copies.append(int(min(max(round(want), 0), MAX_COPIES * docs)))
        over = (want - copies[-1]) * size
    return rates.assign(copies=copies)[["source_key", "size", "slot", "docs", "copies"]]


def mix(docs: DataFrame, sources: DataFrame | None = None, share: float = 1.0, id_col: str = "doc_id") -> DataFrame:
    """How often the mix takes each row of ``docs`` (``id_col``, text, source):
    the id, ``size`` in words, ``source_size``, ``target`` and ``copies``.

    ``sources`` (source, weight) gives the weights, each source once; without
    it they are 5, 2 and 1 in turn. Sources without a weight get no words. A
    null source is a source of its own. Null texts and texts without words have
    size 0, are taken once and change no sum. An id may repeat or be null; every row
    counts. The work per source is bounded by its number of different sizes,
    which grows at most as the square root of its words.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("null"))
    sized = stored(docs.select(
        F.col(f"`{id_col}`").alias("_id"), F.col("source"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    ).withColumn("source_key", key))
    sizes = stored(sized.groupBy("source_key", "source", "size").agg(F.count(F.lit(1)).alias("docs")))
    found = sizes.groupBy("source_key", "source").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"), F.sum("docs").alias("n_docs"))
    if sources is None:
        weighed = repeating_weights(found)
    else:
        given = sources.select(F.col("source").alias("_name"), "weight")
        weighed = found.join(given, F.col("source").eqNullSafe(F.col("_name")), "left").drop("_name").fillna(0, ["weight"])
    targets = stored(share_targets(stored(weighed), share)).drop("source")
    filled = sizes.where("size > 0").select("source_key", "size", "docs")
    tilt = tilts(filled, targets)
    # Large groups of one source and size are dealt over slots, so that none has to be ranked in one task.
    slot = F.pmod(F.xxhash64("_id"), F.ceil(F.col("docs") / SLOT_ROWS)).alias("slot")
    slotted = stored(sized.select("_id", "source_key", "size").join(sizes.select("source_key", "size", "docs"), ["source_key", "size"]).select("_id", "source_key", "size", slot))
    rates = slotted.where("size > 0").groupBy("source_key", "size", "slot").agg(F.count(F.lit(1)).alias("docs")).join(tilt, "source_key")
    rounded = rates.selectExpr("source_key", "size", "slot", "docs", f"{RATE} as rate").groupBy("source_key").applyInPandas(
        whole_copies, "source_key string, size long, slot long, docs long, copies long")
    rank = F.row_number().over(Window.partitionBy("source_key", "size", "slot").orderBy(F.xxhash64(F.lit(1), "_id"), "_id"))
    dealt = slotted.withColumn("rank", rank).join(rounded, ["source_key", "size", "slot"], "left").join(targets, "source_key")
    copies = F.expr("case when size = 0 then 1 else copies div docs + if(rank <= copies % docs, 1, 0) end").cast("long")
    return dealt.select(F.col("_id").alias(id_col), "size", "source_size", "target", copies.alias("copies"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that the mix takes from every document, beside its source's size and target."""
    taken = mix(read_table(spark, tables_dir, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def mixed(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: repeated or left out, same columns. Rows that
    repeat an id, or have none, are taken one by one."""
    # Rows are told apart by a number, written with them so that it stays the same.
    row, copies = free_name(docs, "_row"), free_name(docs, "copies")
    rows = written(docs.withColumn(row, F.monotonically_increasing_id()))
    taken = mix(rows, id_col=row).where("copies > 0").select(F.col(row).alias("_taken"), F.col("copies").alias(copies))
    joined = rows.join(taken, F.col(row) == F.col("_taken"))
    return with_columns_of(joined.withColumn(copies, F.explode(F.sequence(F.lit(1).cast("long"), F.col(copies)))), docs)
