"""Exact deduplication of whole texts.

Two passes with a Bloom filter keep texts that occur once out of every
shuffle of rows. The first pass counts how many rows fall on each cell of a
large sparse filter; tasks send one small count for each cell. Cells hit more
than once are folded into a Bloom filter of fixed size. The second pass tests
every row against that filter where the row lies. Only rows that may be
repeated are shuffled and compared by their SHA-256; the rest pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopcast.llm.common import read_table, stored

#: Cells of the first pass, kept as (cell, count) rows.
CELLS = 1 << 40
#: 64-bit words of the filter that every task receives: 16 MB at most. A fuller
#: filter lets more rows through to the exact comparison and loses none.
FILTER_WORDS = 1 << 20


#: The filter word of a cell, and three of its bits, taken from digits that do not choose the word.
WORD = f"pmod(_cell, {FILTER_WORDS})"
MASK = " | ".join(f"shiftleft(1L, cast(pmod(shiftright(_cell, {digit}), 64) as int))" for digit in (20, 26, 32))


def repeat_filter(cells: DataFrame) -> DataFrame:
    """The filter words (_word, _bits) of cells that more than one row hit."""
    repeated = cells.groupBy("_cell").count().where("count > 1")
    return repeated.groupBy(F.expr(WORD).alias("_word")).agg(F.bit_or(F.expr(MASK)).alias("_bits"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of equal texts, one row per row of ``docs``: the id, ``keep_id``
    (the largest id of the group, whose row stays), ``group_size``, ``kept``
    and ``text_sha256``.

    A null text equals an empty one. Rows that repeat an id with an equal text
    all count, and share its fate. A null id is never a ``keep_id`` unless its
    whole group has none; then no row of the group can be told apart and all
    are kept. Other columns of ``docs`` are not read.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    digests = stored(docs.select(
        F.col(f"`{id_col}`").alias("_id"),
        F.unhex(F.sha2(text, 256)).alias("_sha"),
        F.pmod(F.xxhash64(text), F.lit(CELLS)).alias("_cell"),
    ))
    repeats = repeat_filter(digests.select("_cell"))
    # At most FILTER_WORDS rows of two longs.
    tested = digests.withColumn("_word", F.expr(WORD)).join(F.broadcast(repeats), "_word", "left")
    tested = tested.withColumn("_maybe", F.expr(f"coalesce((_bits & ({MASK})) = ({MASK}), false)"))
    again = tested.where("_maybe").select("_id", "_sha")
    # Stored, so that both sides of the join are plain shuffles, which Spark can split where one text fills a partition.
    groups = stored(again.groupBy("_sha").agg(F.max("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    once = tested.where("not _maybe").select("_id", "_sha", F.col("_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    every = again.join(groups, "_sha").select("_id", "_sha", "keep_id", "group_size").unionByName(once)
    return every.select(
        F.col("_id").alias(id_col), "keep_id", "group_size",
        F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("_sha")).alias("text_sha256"),
    )


def exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
