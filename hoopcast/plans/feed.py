"""Jobs over the per-team box-score feed: loading, conversion to the results
layout, the daily model's training table and what is derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopcast.operators import asof
from hoopcast.operators import feed as fd
from hoopcast.operators.features import training_rows
from hoopcast.operators.games import mirror_results
from hoopcast.schemas import BOX_STATS, FEED_STAT_COLUMNS, MODEL_FEATURES
from hoopcast.session import table_path
from hoopcast.sources.sinks import replace_partitions, replace_table
from hoopcast.sources.tables import read_team_boxscores

MODEL_MIN_DAY = 90
AS_OF_SEASON = 2024
AS_OF_DAY = 100


def load_team_boxscores(
    spark: SparkSession, tables_dir: str, seasons: list[int] | None = None, out_path: str | None = None
) -> DataFrame:
    """Load the feed for chosen seasons (all rows, NULL seasons included, when
    None) into the box-score table: one row per team and game, the older
    vintage's missing columns NULL, NaN percentages NULL. The table is
    partitioned by season; a load of chosen seasons replaces their partitions
    and returns their rows, a load of all replaces the table."""
    rows = fd.clean_boxscores(of_seasons(read_team_boxscores(spark, tables_dir), seasons))
    return write_seasons(rows, out_path or table_path(spark, "team_boxscores"), seasons)


def of_seasons(rows: DataFrame, seasons: list[int] | None) -> DataFrame:
    """The rows of the given seasons, or all when None."""
    return rows if seasons is None else rows.where(F.col("season").isin([int(s) for s in seasons]))


def write_seasons(rows: DataFrame, path: str, seasons: list[int] | None) -> DataFrame:
    """Write a table by season: the whole table when ``seasons`` is None, else only
    their partitions. Returns the rows written."""
    write = replace_table if seasons is None else replace_partitions
    return of_seasons(write(rows, path, ["season"]), seasons)


def feed_results(spark: SparkSession, tables_dir: str, seasons: list[int] | None = None) -> DataFrame:
    """The feed pivoted into the results layout (not written), for the given
    seasons or all. A season's rows determine its start date, so selecting
    seasons first changes nothing for them and the filter reaches the scan."""
    return fd.feed_to_results(of_seasons(read_team_boxscores(spark, tables_dir), seasons))


def feed_to_results(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the feed-derived results table (partitioned by season, replaced
    on rerun) and return it."""
    path = out_path or table_path(spark, "feed_results")
    return replace_table(feed_results(spark, tables_dir), path, ["season"])


def season_start_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest feed game date and earliest schedule tip-off per season."""
    from hoopcast.functions.columns import utc_date
    from hoopcast.sources.tables import read_game_schedule

    box = fd.season_starts(read_team_boxscores(spark, tables_dir), "game_date", "start_date").select(
        F.lit("boxscores").alias("source"), "season", "start_date", F.lit(None).cast("timestamp").alias("start_ts")
    )
    sched = fd.season_starts(read_game_schedule(spark, tables_dir), "start_date", "start_ts").select(
        F.lit("schedule").alias("source"), "season", utc_date("start_ts").alias("start_date"), "start_ts"
    )
    return box.unionByName(sched)


def boxscore_game_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed games that are not one winner row and one loser row."""
    return fd.boxscore_anomalies(read_team_boxscores(spark, tables_dir))


def feed_training(spark: SparkSession, tables_dir: str, open_ended: bool = True, seasons: list[int] | None = None) -> DataFrame:
    """The daily model's point-in-time training table from the feed (not written):
    mirrored feed results keyed by game, season-to-date means and, by default,
    the open-ended win ratio. Features never cross seasons, so ``seasons``
    limits what is read."""
    mirrored = mirror_results(feed_results(spark, tables_dir, seasons))
    return training_rows(mirrored, ["season"], open_ended=open_ended, lead=["game_id"])


def build_training_data(
    spark: SparkSession,
    tables_dir: str,
    open_ended: bool = True,
    out_dir: str | None = None,
    seasons: list[int] | None = None,
) -> DataFrame:
    """The daily model's feature job. Writes the feed-derived results table, the
    mirrored table and the training table (partitioned by season), each
    replaced on rerun, and returns the training table.

    Every table is computed before its earlier rows are replaced, and a restart
    rewrites each season once: no day appears twice. With ``seasons`` only those season
    partitions are rebuilt (features never cross seasons), which is what an
    in-season daily run needs.
    """
    base = out_dir or table_path(spark, "build_training_data")
    results = write_seasons(feed_results(spark, tables_dir, seasons), f"{base}/feed_results", seasons)
    mirrored = write_seasons(mirror_results(results), f"{base}/feed_mirrored", seasons)
    training = training_rows(mirrored, ["season"], open_ended=open_ended, lead=["game_id"])
    return write_seasons(training, f"{base}/training", seasons)


def model_inputs_from(training: DataFrame, min_day: int = MODEL_MIN_DAY) -> DataFrame:
    """The 42 model inputs in fixed order with the margin label."""
    return training.where(F.col("daynum") >= min_day).select(
        "game_id",
        "t1_teamid",
        *MODEL_FEATURES,
        (F.col("t1_score") - F.col("t2_score")).cast("double").alias("label"),
    )


def model_inputs(spark: SparkSession, tables_dir: str, min_day: int = MODEL_MIN_DAY) -> DataFrame:
    """Training rows from day ``min_day`` on as model inputs and label."""
    return model_inputs_from(feed_training(spark, tables_dir), min_day)


def training_example_count(spark: SparkSession, tables_dir: str, min_day: int = MODEL_MIN_DAY) -> DataFrame:
    """Training examples per season after the day cut, plus a total row with
    NULL season."""
    rows = feed_training(spark, tables_dir).where(F.col("daynum") >= min_day)
    return rows.rollup("season").agg(F.count(F.lit(1)).alias("examples"))


def last_game_day_before(
    spark: SparkSession, tables_dir: str, season: int = AS_OF_SEASON, day: int = AS_OF_DAY
) -> DataFrame:
    """Each team's latest training day of a season strictly before ``day``."""
    return asof.last_day_before(feed_training(spark, tables_dir), season, day)


def team_features_as_of(
    spark: SparkSession, tables_dir: str, season: int = AS_OF_SEASON, day: int = AS_OF_DAY
) -> DataFrame:
    """Each team's latest point-in-time features strictly before ``day``."""
    return asof.features_as_of(feed_training(spark, tables_dir), season, day)


# ---------------------------------------------------------------------------
# Expected results stated in SQL (DuckDB) over the source tables registered as views.

_PIVOT_SIDES = [("teamid", "team_id"), ("score", "team_score")] + [(s, FEED_STAT_COLUMNS[s]) for s in BOX_STATS]


def _pivot_cols(prefix: str, cond: str) -> list[str]:
    return [f"max(CASE WHEN {cond} THEN {src} END) AS {prefix}{short}" for short, src in _PIVOT_SIDES]


def _q(name: str) -> str:
    return '"last"' if name == "last" else name


_W = dict(zip([f"w{s}" for s, _ in _PIVOT_SIDES], _pivot_cols("w", "team_winner")))
_L = dict(zip([f"l{s}" for s, _ in _PIVOT_SIDES], _pivot_cols("l", "NOT team_winner")))

FEED_TO_RESULTS_SQL = f"""
WITH b AS (SELECT * FROM team_boxscores WHERE season IS NOT NULL),
s AS (SELECT season, min(game_date) AS start FROM b GROUP BY season),
x AS (SELECT b.*, CAST(date_diff('day', s.start, b.game_date) AS INTEGER) AS daynum FROM b JOIN s USING (season))
SELECT game_id, season, daynum, {_W['wteamid']}, {_W['wscore']}, {_L['lteamid']}, {_L['lscore']},
  max(CASE WHEN team_winner THEN CASE team_home_away WHEN 'home' THEN 'H' WHEN 'away' THEN 'A' ELSE 'N' END END) AS wloc,
  0 AS numot,
  {", ".join(_W[f"w{s}"] for s in BOX_STATS)},
  {", ".join(_L[f"l{s}"] for s in BOX_STATS).replace(" AS last", ' AS "last"')}
FROM x GROUP BY game_id, season, daynum
"""


def _feed_mirror_select(t1: str, t2: str, sign: str) -> str:
    stats2 = ", ".join(f"{_q(t2 + s)} AS t2_{s}" for s in BOX_STATS)
    stats1 = ", ".join(f"{_q(t1 + s)} AS t1_{s}" for s in BOX_STATS)
    return (
        f"SELECT game_id, season, daynum, {t2}teamid AS t2_teamid, {t2}score AS t2_score, "
        f"{t1}teamid AS t1_teamid, {t1}score AS t1_score, "
        f"{sign}(CASE wloc WHEN 'H' THEN 1 WHEN 'A' THEN -1 WHEN 'N' THEN 0 END) AS location, numot, "
        f"{stats2}, {stats1}, {t1}score - {t2}score AS pointdiff FROM fr"
    )


FEED_MIRROR_SQL = (
    f"WITH fr AS ({FEED_TO_RESULTS_SQL}) "
    + _feed_mirror_select("w", "l", "")
    + " UNION ALL "
    + _feed_mirror_select("l", "w", "-")
)


def _feed_training_sql(open_ended: bool, min_day: int | None = None) -> str:
    from hoopcast.plans.history import training_table_sql

    bound = "h.daynum >= d.daynum - 14" if open_ended else "h.daynum BETWEEN d.daynum - 14 AND d.daynum - 1"
    return training_table_sql(FEED_MIRROR_SQL, "TRUE", ["season"], ["game_id"], bound, min_day)


BUILD_TRAINING_DATA_SQL = _feed_training_sql(True)

MODEL_INPUTS_SQL = f"""
SELECT game_id, t1_teamid, {", ".join(MODEL_FEATURES)}, CAST(t1_score - t2_score AS DOUBLE) AS label
FROM ({_feed_training_sql(True)}) WHERE daynum >= 90
"""

TRAINING_EXAMPLE_COUNT_SQL = f"""
SELECT season, count(*) AS examples FROM ({_feed_training_sql(True)}) WHERE daynum >= 90
GROUP BY ROLLUP (season)
"""

LAST_GAME_DAY_BEFORE_SQL = f"""
SELECT season, t1_teamid, max(daynum) AS last_daynum FROM ({_feed_training_sql(True)})
WHERE season = 2024 AND daynum < 100 AND t1_teamid IS NOT NULL GROUP BY season, t1_teamid
"""

TEAM_FEATURES_AS_OF_SQL = f"""
WITH t AS (SELECT * FROM ({_feed_training_sql(True)}) WHERE season = 2024 AND daynum < 100 AND t1_teamid IS NOT NULL),
last AS (SELECT t1_teamid, max(daynum) AS d FROM t GROUP BY t1_teamid)
SELECT DISTINCT t.season, t.daynum, t.t1_teamid, {", ".join("t." + c for c in asof.TEAM_FEATURES)}
FROM t JOIN last ON t.t1_teamid = last.t1_teamid AND t.daynum = last.d
"""

BOXSCORE_GAME_ANOMALIES_SQL = """
WITH d AS (SELECT DISTINCT ON (game_id, team_id) * FROM team_boxscores),
g AS (SELECT game_id, count(*) AS n_rows,
             count(*) FILTER (WHERE team_winner) AS n_winners,
             count(*) FILTER (WHERE NOT team_winner) AS n_losers,
             count(*) FILTER (WHERE team_winner IS NULL) AS n_unknown
      FROM d GROUP BY game_id)
SELECT *, CASE WHEN n_rows <> 2 THEN 'row_count' WHEN n_unknown > 0 THEN 'winner_unknown'
               WHEN n_winners = 0 THEN 'two_losers' ELSE 'two_winners' END AS reason
FROM g WHERE NOT (n_rows = 2 AND n_winners = 1 AND n_losers = 1)
"""

SEASON_START_DATES_SQL = """
SELECT 'boxscores' AS source, season, min(game_date) AS start_date, CAST(NULL AS TIMESTAMPTZ) AS start_ts
FROM team_boxscores WHERE season IS NOT NULL GROUP BY season
UNION ALL
SELECT 'schedule', season, CAST(timezone('UTC', min(start_date)) AS DATE), min(start_date)
FROM game_schedule WHERE season IS NOT NULL GROUP BY season
"""

_NEW = ", ".join(
    f"CASE WHEN season IS NULL OR season < 2024 THEN NULL ELSE {c} END AS {c}"
    for c in ["fast_break_points", "points_in_paint", "turnover_points"]
)

LOAD_TEAM_BOXSCORES_SQL = f"""
SELECT * REPLACE ({_NEW},
  CASE WHEN isnan(field_goal_pct) THEN NULL ELSE field_goal_pct END AS field_goal_pct,
  CASE WHEN isnan(free_throw_pct) THEN NULL ELSE free_throw_pct END AS free_throw_pct,
  CASE WHEN isnan(three_point_field_goal_pct) THEN NULL ELSE three_point_field_goal_pct END AS three_point_field_goal_pct)
FROM (SELECT DISTINCT * FROM team_boxscores)
"""
