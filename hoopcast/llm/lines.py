"""Dropping lines that many documents repeat.

The hashes of lines seen so far lie in levelled runs: tables bucketed and
sorted by hash, each hash in one run only. Documents arrive in batches, the
largest ids first. A batch is summed to one row per line, merge-joined with
the runs, and what no run holds becomes a run of its own. When a level is
full, its runs are merged into one of the next level, so a batch meets few
runs however many came before. Lines that were known already go to a log of
counts. The document that brought a line into the runs is the one that keeps
it, since no later batch has a larger id.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopcast.llm.common import SPACES, lower_ascii, read_table, stored, with_columns_of

BATCHES = 4
#: Runs of one level that are merged into one of the next.
RUNS_PER_LEVEL = 2
KEY = ["_h1", "_h2"]


class LineRuns:
    """The line hashes seen so far: ``_h1, _h2`` (128 bits of hash), the number
    of documents ``_docs`` and the largest id ``_last`` of the first batch that
    had the line. The tables belong to this object and go with ``drop``."""

    def __init__(self, spark: SparkSession):
        self.spark, self.buckets = spark, int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]
        self.again: list[DataFrame] = []

    def _write(self, run: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        by_hash = run.repartition(self.buckets, *KEY)
        by_hash.write.bucketBy(self.buckets, *KEY).sortBy(*KEY).saveAsTable(name)
        return name

    def _tables(self) -> list[str]:
        return [name for level in self.levels for name in level]

    def add(self, batch: DataFrame) -> None:
        """Take in one batch of (_h1, _h2, _docs, _last), a row per line."""
        batch, known = stored(batch), []
        for name in self._tables():
            run = self.spark.table(name).select(*KEY)
            known.append(batch.join(run, KEY, "left_semi"))
            batch = batch.join(run, KEY, "left_anti")
        self.levels[0].append(self._write(batch))
        self.again += known
        self._compact()

    def _compact(self) -> None:
        level = 0
        while len(self.levels[level]) >= RUNS_PER_LEVEL:
            merged, full = self._union(self.levels[level]), self.levels[level]
            if level + 1 == len(self.levels):
                self.levels.append([])
            # Counts of known lines still point at runs by name; settle them before their tables go.
            self.again = [stored(self._again())] if self.again else []
            self.levels[level + 1].append(self._write(merged))
            self.levels[level] = []
            for name in full:
                self.spark.sql(f"DROP TABLE {name}")
            level += 1

    def _union(self, names: list[str]) -> DataFrame:
        out = self.spark.table(names[0])
        for name in names[1:]:
            out = out.unionByName(self.spark.table(name))
        return out

    def _again(self) -> DataFrame:
        out = self.again[0]
        for more in self.again[1:]:
            out = out.unionByName(more)
        return out.groupBy(*KEY).agg(F.sum("_docs").alias("_docs"), F.max("_last").alias("_last"))

    def frequent(self, min_docs: int) -> DataFrame:
        """Lines of at least ``min_docs`` documents, and the largest id that has each."""
        every = self._union(self._tables())
        if self.again:
            every = every.unionByName(self._again())
        total = every.groupBy(*KEY).agg(F.sum("_docs").alias("_docs"), F.max("_last").alias("_last"))
        return stored(total.where(F.col("_docs") >= min_docs).select(*KEY, "_last"))

    def drop(self) -> None:
        for name in self._tables():
            self.spark.sql(f"DROP TABLE {name}")
        self.levels = [[]]


def text_mark(text: Column) -> Column:
    """A hash of the text in the upper half of a long. With a line's number in the
    lower half it names a place, also where rows of one id have different texts."""
    return F.shiftleft(F.xxhash64(text), 32)


def _long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """(_id, _h1, _h2, _at): a document's line keys of at least ``min_chars``
    code points, each with the places it has in the document's texts."""
    lines = docs.select("_id", text_mark(F.col("_text")).alias("_mark"), F.posexplode(F.split("_text", "\n")).alias("_pos", "_line"))
    keyed = lines.select("_id", F.col("_mark").bitwiseOR(F.col("_pos")).alias("_pos"), lower_ascii(F.btrim("_line", F.lit(SPACES))).alias("_key"))
    hashed = keyed.where(F.length("_key") >= min_chars).select(
        "_id", "_pos", F.xxhash64("_key").alias("_h1"), F.xxhash64(F.lit(1), "_key").alias("_h2")
    )
    return hashed.groupBy("_id", *KEY).agg(F.collect_list("_pos").alias("_at"))


def repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, batches: int = BATCHES) -> DataFrame:
    """(_id, _drop): the places (``text_mark`` and line number) of the lines that
    each document of (_id, _text) loses."""
    spark = docs.sparkSession
    lines = stored(_long_lines(docs, min_chars))
    # Batches of about equal numbers of lines by descending id.
    cuts = lines.agg(F.percentile_approx("_id", [i / batches for i in range(batches + 1)], 1000)).first()[0] or []
    runs = LineRuns(spark)
    edges = sorted(set(cuts[1:-1]), reverse=True)
    try:
        for high, low in zip([None, *edges], [*edges, None]):
            part = lines
            if high is not None:
                part = part.where(F.col("_id") <= high)
            if low is not None:
                part = part.where(F.col("_id") > low)
            runs.add(part.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_docs"), F.max("_id").alias("_last")))
        frequent = runs.frequent(min_docs)
    finally:
        runs.drop()
    lost = lines.join(frequent, KEY).where(F.col("_id") != F.col("_last"))
    return lost.groupBy("_id").agg(F.flatten(F.collect_list("_at")).alias("_drop"))


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` with each repeated line left only in the largest id that has it,
    and the columns ``n_lines`` (before) and ``n_dropped``.

    Lines are compared without white space at their ends and with A-Z
    lower-cased. Keys shorter than ``min_chars`` code points or found in fewer
    than ``min_docs`` documents stay everywhere. A null text is one empty line
    and becomes an empty text. Rows that repeat an id count as one document, so
    all of them keep a line if it is the largest id that has it; each loses lines
    of its own text only. Rows without an id keep all lines. Columns of ``docs`` named ``n_lines`` or ``n_dropped`` are replaced.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    keys = docs.select(F.col(f"`{id_col}`").alias("_id"), text.alias("_text")).where("_id is not null")
    lost = repeated_lines(keys, min_chars, min_docs).select(F.col("_id").alias("_lost_id"), "_drop")
    joined = docs.join(lost, F.col(f"`{id_col}`") == F.col("_lost_id"), "left")
    lines = F.split(text, "\n")
    # A document's places in the text of this row.
    mark = text_mark(text)
    drop = F.array_distinct(F.filter("_drop", lambda at: at.bitwiseAND(F.lit(-1 << 32)) == mark))
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.transform(drop, lambda at: at.bitwiseAND(F.lit((1 << 32) - 1)).cast("int")))
    kept = F.transform(stay, lambda i: F.get(lines, i))
    # Documents that lose nothing keep their text as it is, without a split.
    new = F.when(F.col("_drop").isNull(), text).otherwise(F.array_join(kept, "\n"))
    counts = {
        "n_lines": (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long"),
        "n_dropped": F.when(F.col("_drop").isNull(), 0).otherwise(F.size(drop)).cast("long"),
        text_col: new,
    }
    plain = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in {"n_lines", "n_dropped", text_col.lower()}]
    return joined.select(*plain, *[value.alias(name) for name, value in counts.items()])


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the lines it had and lost, and the hash of the text that is left."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return dedup_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines dropped and ``n_chars`` counted anew; same columns."""
    out = dedup_lines(docs)
    return with_columns_of(out.withColumn("n_chars", F.length("text").cast("long")), docs)
