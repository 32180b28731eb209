"""Operators over the per-team box-score feed and the schedule feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.functions.columns import calendar_daynum, elapsed_daynum, nan_to_null, venue_letter
from hoopcast.schemas import (
    BOX_STATS,
    FEED_PCT_COLUMNS,
    FEED_STAT_COLUMNS,
    FIRST_SEASON_WITH_NEW_COLUMNS,
    NEW_FEED_COLUMNS,
)


def season_starts(df: DataFrame, time_col: str, name: str = "season_start") -> DataFrame:
    """Earliest value of ``time_col`` per non-NULL season."""
    return df.where(F.col("season").isNotNull()).groupBy("season").agg(F.min(time_col).alias(name))


def with_season_start(df: DataFrame, starts: DataFrame, how: str = "inner") -> DataFrame:
    """Attach the season start. The starts table has one row per season, a
    size bounded by the calendar rather than the data, so it is broadcast."""
    return df.join(F.broadcast(starts), "season", how)


def clean_boxscores(feed: DataFrame) -> DataFrame:
    """One row per (game_id, team_id) (rows equal on that key are copies of one
    load), the three columns the older vintage lacks set to NULL before the
    season they appear, and NaN percentages turned into NULL."""
    old_vintage = F.col("season").isNull() | (F.col("season") < FIRST_SEASON_WITH_NEW_COLUMNS)
    replaced = {c: F.when(old_vintage, F.lit(None).cast("int")).otherwise(F.col(c)) for c in NEW_FEED_COLUMNS}
    replaced.update({c: nan_to_null(c) for c in FEED_PCT_COLUMNS})
    return feed.dropDuplicates(["game_id", "team_id"]).withColumns(replaced).select(*feed.columns)


#: The feed's columns that the results are made of.
RESULT_SOURCES = ["game_id", "season", "game_date", "team_id", "team_score", "team_winner", "team_home_away", *[FEED_STAT_COLUMNS[s] for s in BOX_STATS]]


def feed_to_results(feed: DataFrame) -> DataFrame:
    """Pivot the per-team feed into one winner/loser row per (game_id, season,
    daynum), where daynum is calendar days from the season's first game date.

    Winner columns are the largest value over the group's rows with
    team_winner true, loser columns over rows with team_winner false; rows with
    an unknown winner feed neither side. The pivot is a single hash aggregate
    keyed by game, so a pooled opponent id holding many rows is no hot key.
    """
    rows = feed.where(F.col("season").isNotNull())
    starts = season_starts(rows, "game_date")
    rows = with_season_start(rows, starts).withColumn(
        "daynum", calendar_daynum("game_date", "season_start")
    )
    won = F.col("team_winner")
    lost = ~F.col("team_winner")
    sources = [("teamid", "team_id"), ("score", "team_score")] + [
        (s, FEED_STAT_COLUMNS[s]) for s in BOX_STATS
    ]
    aggs = {}
    for short, src in sources:
        aggs[f"w{short}"] = F.max(F.when(won, F.col(src))).alias(f"w{short}")
        aggs[f"l{short}"] = F.max(F.when(lost, F.col(src))).alias(f"l{short}")
    aggs["wloc"] = F.max(F.when(won, venue_letter("team_home_away"))).alias("wloc")
    grouped = rows.groupBy("game_id", "season", "daynum").agg(*aggs.values())
    order = (
        ["game_id", "season", "daynum", "wteamid", "wscore", "lteamid", "lscore", "wloc"]
        + [F.lit(0).alias("numot")]
        + [f"w{s}" for s in BOX_STATS]
        + [f"l{s}" for s in BOX_STATS]
    )
    return grouped.select(*order)


def boxscore_anomalies(feed: DataFrame) -> DataFrame:
    """Games whose distinct team rows are not exactly one winner and one loser.
    One exchange by game serves both the de-duplication and the per-game
    counts."""
    per_game = (
        feed.repartition("game_id")
        .dropDuplicates(["game_id", "team_id"])
        .groupBy("game_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(F.col("team_winner"), 1)).alias("n_winners"),
            F.count(F.when(~F.col("team_winner"), 1)).alias("n_losers"),
            F.count(F.when(F.col("team_winner").isNull(), 1)).alias("n_unknown"),
        )
    )
    reason = (
        F.when(F.col("n_rows") != 2, "row_count")
        .when(F.col("n_unknown") > 0, "winner_unknown")
        .when(F.col("n_winners") == 0, "two_losers")
        .otherwise("two_winners")
    )
    clean = (F.col("n_rows") == 2) & (F.col("n_winners") == 1) & (F.col("n_losers") == 1)
    return per_game.where(~clean).withColumn("reason", reason)


# Order of schedule snapshots of one game: a completed snapshot supersedes
# everything; a postponed or canceled one supersedes the pre-game snapshot.
def _snapshot_rank():
    return F.struct(
        F.coalesce(F.col("status_type_completed"), F.lit(False)).alias("completed"),
        (F.col("status_type_id") != 1).alias("past_pregame"),
        F.col("status_type_id"),
    )


def latest_snapshots(schedule: DataFrame) -> DataFrame:
    """One row per game id: its most advanced snapshot. A single aggregate
    (with a map-side combine) keyed by id."""
    cols = schedule.columns
    return (
        schedule.groupBy("id")
        .agg(F.max_by(F.struct(*cols), _snapshot_rank()).alias("r"))
        .select(*[F.col(f"r.{c}").alias(c) for c in cols])
    )


def prepare_schedule(schedule: DataFrame) -> DataFrame:
    """Latest snapshot per game, with the season's first tip-off over all
    snapshots (``season_start_date``) and ``daynum``, whole 24-hour periods
    since it. Seasons without a start keep NULL for both."""
    starts = season_starts(schedule, "start_date", "season_start_date")
    latest = latest_snapshots(schedule)
    return with_season_start(latest, starts, "left").select(
        *schedule.columns,
        "season_start_date",
        elapsed_daynum("start_date", "season_start_date").alias("daynum"),
    )
