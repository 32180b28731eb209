"""Keeping derived tables current while source rows stream in.

Rows may arrive late, repeated and in any order. Two patterns are used:

* Season-partitioned rebuilds (feed results, training table). Every derived
  value depends only on rows of the same season (the season start, the
  point-in-time windows), so each micro-batch

  1. stages its rows in a folder of its own, and
  2. recomputes the derived table from all staged rows of exactly the seasons
     it touches, and replaces those partitions (dynamic partition overwrite).

  Replaying a batch after a failure rewrites its own folder and the same
  partitions, and leaves earlier batches alone, so the Structured Streaming checkpoint plus idempotent overwrites give
  exactly-once results; a late row that moves a season's start or changes
  earlier features revises every affected row of that season.

* Stateful aggregation (season means): Spark's streaming de-duplication and
  aggregation keep a hash of each distinct row and per-team sums and counts in
  the state store, and each trigger writes the complete (teams x seasons) result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopcast.operators import feed as fd
from hoopcast.operators.features import training_rows
from hoopcast.operators.games import TRAINING_SEASONS, mirror_results, row_hashes
from hoopcast.schemas import FEED_RESULTS_DDL, GAME_RESULTS_DDL, TEAM_BOXSCORES_DDL, mean_names
from hoopcast.session import fresh_path, shared_dir, table_path
from hoopcast.sources.sinks import replace_partitions


def source_stream(spark: SparkSession, folder: str, ddl: str, files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of the Parquet files landing in ``folder`` with a fixed schema."""
    reader = spark.readStream.schema(ddl)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def _stage(batch: DataFrame, folder: str, parts: list[str]) -> list[tuple]:
    """Write a batch's rows to a folder of its own; returns the partition
    values it touched. A batch that runs again replaces only its own rows."""
    batch.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*parts).parquet(folder)
    touched = batch.sparkSession.read.schema(batch.schema).parquet(folder).select(*parts).distinct()
    return [tuple(r) for r in touched.collect()]


def _rebuild(spark: SparkSession, staged_path: str, ddl: str, parts: list[str], touched: list, key: list[str] | None,
             out_path: str, build: Callable[[DataFrame], DataFrame]) -> None:
    """Compute the touched partitions anew from the distinct staged rows of all batches."""
    cond = F.lit(False)
    for values in touched:
        same = F.lit(True)
        for name, v in zip(parts, values):
            same = same & F.col(name).eqNullSafe(F.lit(v))
        cond = cond | same
    rows = spark.read.schema(ddl).parquet(staged_path).where(cond).drop("batch")
    rows = rows.dropDuplicates(key) if key else rows.dropDuplicates()
    replace_partitions(build(rows), out_path, parts)


def run_partition_refresh(
    stream: DataFrame,
    staged_path: str,
    out_path: str,
    ddl: str,
    parts: list[str],
    key: list[str] | None,
    build: Callable[[DataFrame], DataFrame],
    checkpoint: str,
) -> None:
    """Run the stream to the end of its available input (resumable from
    ``checkpoint``), staging and rebuilding per batch."""
    spark = stream.sparkSession
    shared_dir(spark)

    def each(batch: DataFrame, batch_id: int) -> None:
        touched = _stage(batch.where(F.col("season").isNotNull()), f"{staged_path}/batch={batch_id}", parts)
        if touched:
            _rebuild(spark, staged_path, ddl, parts, touched, key, out_path, build)

    query = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def feed_results_stream(spark: SparkSession, source: str, base: str | None = None, files_per_trigger: int | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Keep the feed-derived results table current from a stream of
    box-score files; returns the table after the available input."""
    base = base or table_path(spark, "stream_feed_to_results")
    out_path = f"{base}/results"

    def build(rows: DataFrame) -> DataFrame:
        return fd.feed_to_results(rows)

    # Staging sorts its rows by season; names, colours and links would be most of them.
    rows = source_stream(spark, source, TEAM_BOXSCORES_DDL, files_per_trigger).select(*fd.RESULT_SOURCES)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    run_partition_refresh(
        rows, f"{base}/staged", out_path, ddl, ["season"], ["game_id", "team_id"], build,
        checkpoint or f"{base}/_checkpoint",
    )
    cols = [f.split(" ")[0] for f in FEED_RESULTS_DDL.split(", ")]
    return spark.read.parquet(out_path).select(*cols)


def training_refresh_stream(spark: SparkSession, source: str, gender: str = "M", min_day: int = 70,
                            base: str | None = None, files_per_trigger: int | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    """Keep the tournament model's training table of one gender current from a stream
    of results files; returns the table after the available input."""
    base = base or table_path(spark, f"stream_training_refresh_{gender}")
    out_path = f"{base}/training"
    seasons = TRAINING_SEASONS[gender]
    stream = source_stream(spark, source, GAME_RESULTS_DDL, files_per_trigger).where(
        (F.col("gender") == gender) & F.col("season").isin(seasons)
    )

    def build(rows: DataFrame) -> DataFrame:
        return training_rows(mirror_results(rows), ["gender", "season"], open_ended=False, min_day=min_day)

    run_partition_refresh(
        stream, f"{base}/staged", out_path, GAME_RESULTS_DDL, ["gender", "season"], None, build,
        checkpoint or f"{base}/_checkpoint",
    )
    from hoopcast.operators.features import TRAINING_FEATURES, TRAINING_HEAD

    return spark.read.parquet(out_path).select("gender", *TRAINING_HEAD, *TRAINING_FEATURES)


def season_means_stream(spark: SparkSession, source: str, gender: str = "M", base: str | None = None,
                        files_per_trigger: int | None = None, checkpoint: str | None = None) -> DataFrame:
    """Maintain each team's season means and distinct game count from a
    stream of results files, with exact repeats counted once. The state store
    keeps the sums and counts, and of each distinct row only a 128-bit hash."""
    base = base or table_path(spark, f"stream_season_means_{gender}")
    out_path = f"{base}/means"
    rows = source_stream(spark, source, GAME_RESULTS_DDL, files_per_trigger).where(F.col("gender") == gender)
    hashes = row_hashes(rows)
    mirrored = mirror_results(rows.withColumns(hashes).dropDuplicates(list(hashes)).drop(*hashes))
    aggregated = (
        mirrored.where(F.col("t1_teamid").isNotNull())
        .groupBy("season", "t1_teamid")
        .agg(F.count(F.lit(1)).alias("games"), *_mean_aggs())
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    shared_dir(spark)
    query = (
        aggregated.writeStream.outputMode("complete").foreachBatch(each)
        .option("checkpointLocation", checkpoint or f"{base}/_checkpoint")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return spark.read.parquet(out_path).select("season", "t1_teamid", "games", *mean_names("t1"))


def _mean_aggs() -> list:
    from hoopcast.schemas import OPP_MEAN_STATS, OWN_MEAN_STATS

    aggs = [F.avg(f"t1_{s}").alias(f"t1_{s}mean") for s in OWN_MEAN_STATS]
    aggs.append(F.avg("pointdiff").alias("t1_pointdiffmean"))
    aggs += [F.avg(f"t2_{s}").alias(f"t1_opponent_{s}mean") for s in OPP_MEAN_STATS]
    return aggs


# ---------------------------------------------------------------------------
# Jobs over a folder of source tables.


def _table(tables_dir: str, name: str) -> str:
    """A table's path as a pattern that only it matches: a stream takes a plain
    path for a folder, but a table may also be a single file."""
    return f"{tables_dir}/{name}.parque[t]"


def stream_feed_to_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the box-score feed into the per-game results table."""
    return feed_results_stream(spark, _table(tables_dir, "team_boxscores"), base=fresh_path(spark, "stream_feed_to_results"))


def stream_season_means(spark: SparkSession, tables_dir: str, gender: str = "M") -> DataFrame:
    """Stream results into per-team season means and game counts."""
    return season_means_stream(spark, _table(tables_dir, "game_results"), gender, base=fresh_path(spark, "stream_season_means"))


def stream_training_refresh(spark: SparkSession, tables_dir: str, gender: str = "M") -> DataFrame:
    """Stream results into the tournament model's training table."""
    return training_refresh_stream(spark, _table(tables_dir, "game_results"), gender, base=fresh_path(spark, "stream_training_refresh"))


# ---------------------------------------------------------------------------
# Expected results stated in SQL (DuckDB): a stream's final table equals the batch result.


def _season_means_sql() -> str:
    from hoopcast.plans.history import MIRROR_SQL
    from hoopcast.schemas import OPP_MEAN_STATS, OWN_MEAN_STATS

    own = ", ".join(f"AVG(t1_{s})::DOUBLE AS t1_{s}mean" for s in OWN_MEAN_STATS)
    opp = ", ".join(f"AVG(t2_{s})::DOUBLE AS t1_opponent_{s}mean" for s in OPP_MEAN_STATS)
    return f"""
SELECT season, t1_teamid, count(*) AS games, {own}, AVG(pointdiff)::DOUBLE AS t1_pointdiffmean, {opp}
FROM ({MIRROR_SQL}) WHERE gender = 'M' AND t1_teamid IS NOT NULL GROUP BY season, t1_teamid
"""


STREAM_SEASON_MEANS_SQL = _season_means_sql()
