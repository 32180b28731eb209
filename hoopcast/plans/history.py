"""Jobs over the historical results files: mirroring, game days, point-in-time
features, the tournament model's training table and end-of-season snapshots.

Each job takes the session and the folder holding the source tables, plus its
own parameters, and returns a DataFrame. The ``*_SQL`` constants state the same
results in plain SQL over the source tables (DuckDB dialect), written without
windows so they check the window logic independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoopcast.functions.columns import win_flag
from hoopcast.operators import features as feat
from hoopcast.operators.games import (
    TRAINING_SEASONS,
    distinct_rows,
    mirror_results,
    of_gender,
    select_seasons,
)
from hoopcast.schemas import BOX_STATS, OPP_MEAN_STATS, OWN_MEAN_STATS, mean_names
from hoopcast.session import table_path
from hoopcast.sources.sinks import replace_table
from hoopcast.sources.tables import read_game_results

SNAPSHOT_SEASON = 2024


def mirrored_results(spark: SparkSession, tables_dir: str, gender: str | None = None) -> DataFrame:
    """Distinct results of one gender (all when None), mirrored."""
    return mirror_results(distinct_rows(of_gender(read_game_results(spark, tables_dir), gender)))


def reciprocal_results(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the mirrored results table (two rows per distinct game, partitioned
    by season, replaced on rerun) and return it."""
    path = out_path or table_path(spark, "reciprocal_results")
    return replace_table(mirrored_results(spark, tables_dir), path, ["season"])


def game_days(spark: SparkSession, tables_dir: str, gender: str = "M") -> DataFrame:
    """Distinct (season, daynum) with games for one gender, numbered 0.. in
    chronological order. Each season is numbered on its own (a partition per
    season, at most one row per calendar day), then shifted by the day counts
    of earlier seasons, which is a table with one row per season."""
    days = (
        of_gender(read_game_results(spark, tables_dir), gender)
        .where(F.col("daynum").isNotNull())
        .select("season", "daynum")
        .distinct()
    )
    per_season = days.groupBy("season").agg(F.count(F.lit(1)).alias("n"))
    offsets = per_season.select(
        "season",
        (F.sum("n").over(Window.orderBy("season").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("offset"),
    ).fillna(0, ["offset"])
    numbered = days.withColumn(
        "local_index", F.row_number().over(Window.partitionBy("season").orderBy("daynum")) - 1
    )
    return numbered.join(F.broadcast(offsets), "season").select(
        "season", "daynum", (F.col("offset") + F.col("local_index")).cast("int").alias("day_index")
    )


def season_to_date_means(spark: SparkSession, tables_dir: str, gender: str = "M") -> DataFrame:
    """Per team and game day, the 19 means over strictly earlier days."""
    return feat.season_to_date_means(mirrored_results(spark, tables_dir, gender))


def recent_form_14d(spark: SparkSession, tables_dir: str, gender: str = "M") -> DataFrame:
    """Per team and game day, the share of games won in days d-14 .. d-1."""
    return feat.win_ratio_14d(mirrored_results(spark, tables_dir, gender), open_ended=False)


def recent_form_open_ended(spark: SparkSession, tables_dir: str, gender: str = "M") -> DataFrame:
    """Per team and game day, the share of games won from d-14 to the season's
    end, including the day itself (the daily model's definition)."""
    return feat.win_ratio_14d(mirrored_results(spark, tables_dir, gender), open_ended=True)


def create_training_data(
    spark: SparkSession,
    tables_dir: str,
    gender: str = "M",
    min_day: int = 70,
    seasons: list[int] | None = None,
) -> DataFrame:
    """The tournament model's training table for one gender: both phases, the gender's
    training seasons, point-in-time means and the 14-day win ratio computed
    over all days, then only days >= ``min_day`` kept."""
    results = select_seasons(
        of_gender(read_game_results(spark, tables_dir), gender),
        seasons if seasons is not None else TRAINING_SEASONS[gender],
    )
    mirrored = mirror_results(distinct_rows(results))
    return feat.training_rows(mirrored, ["gender", "season"], open_ended=False, min_day=min_day)


def season_last_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last day with games per gender and season, both phases."""
    return (
        read_game_results(spark, tables_dir)
        .where(F.col("daynum").isNotNull())
        .groupBy("gender", "season")
        .agg(F.max("daynum").alias("last_daynum"))
    )


def team_season_summary(mirrored: DataFrame, keys: list[str] | None = None, days: int = feat.RECENT_DAYS) -> DataFrame:
    """Per ``keys`` (default: season) and team, in one pass over the rows: the
    19 means over all the team's rows (rows without a day count too) and the
    closing win ratio over the last ``days`` + 1 days of the season, counted
    back from the season's last game day (not the team's own).

    Rows are reduced to team-days first; each team then carries its game days
    (at most one entry per calendar day of a season) and the season's last day
    comes from a window over the season's teams, so the rows are read once."""
    keys = keys or ["season"]
    per_day = []
    for name, c in feat.series():
        per_day.append(F.sum(c).alias(f"s_{name}"))
        per_day.append(F.count(c).alias(f"n_{name}"))
    team_days = (
        mirrored.where(F.col("t1_teamid").isNotNull())
        .groupBy(*keys, "t1_teamid", "daynum")
        .agg(*per_day, F.count(F.lit(1)).alias("games"), F.sum(win_flag("pointdiff")).alias("wins"))
    )
    day_record = F.when(F.col("daynum").isNotNull(), F.struct("daynum", "games", "wins"))
    teams = team_days.groupBy(*keys, "t1_teamid").agg(
        *[F.try_divide(F.sum(f"s_{name}"), F.sum(f"n_{name}")).alias(f"t1_{name}") for name, _ in feat.series()],
        F.max("daynum").alias("team_last"),
        F.collect_list(day_record).alias("days"),
    )
    last = F.max("team_last").over(Window.partitionBy(*keys))
    in_window = F.filter("days", lambda d: (d["daynum"] >= F.col("_last") - days) & (d["daynum"] <= F.col("_last")))
    won = F.aggregate(F.col("_in"), F.lit(0).cast("long"), lambda acc, d: acc + d["wins"])
    played = F.aggregate(F.col("_in"), F.lit(0).cast("long"), lambda acc, d: acc + d["games"])
    return (
        teams.withColumn("_last", last)
        .withColumn("_in", in_window)
        .select(*keys, "t1_teamid", *mean_names("t1"), F.try_divide(won, played).alias("win_ratio_14d"))
    )


def snapshot_means(mirrored: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Each team's means over all its rows of a season, per ``keys``."""
    keys = keys or ["season"]
    return team_season_summary(mirrored, keys).select(*keys, "t1_teamid", *mean_names("t1"))


def season_means_snapshot(
    spark: SparkSession, tables_dir: str, gender: str = "M", season: int = SNAPSHOT_SEASON
) -> DataFrame:
    """End-of-season means per team for one gender and season."""
    mirrored = mirror_results(
        distinct_rows(select_seasons(of_gender(read_game_results(spark, tables_dir), gender), [season]))
    )
    return snapshot_means(mirrored)


def closing_form(mirrored: DataFrame, days: int = feat.RECENT_DAYS, keys: list[str] | None = None) -> DataFrame:
    """Share of games won over the season's last ``days`` + 1 days, counted
    back from the last game day of the whole season (not the team's own);
    teams without games in that window are left out."""
    keys = keys or ["season"]
    summary = team_season_summary(mirrored, keys, days)
    return summary.where(F.col("win_ratio_14d").isNotNull()).select(*keys, "t1_teamid", "win_ratio_14d")


def closing_form_14d(
    spark: SparkSession, tables_dir: str, gender: str = "M", season: int = SNAPSHOT_SEASON
) -> DataFrame:
    """Each team's win share over the last 15 days of one gender's season."""
    mirrored = mirror_results(
        distinct_rows(select_seasons(of_gender(read_game_results(spark, tables_dir), gender), [season]))
    )
    return closing_form(mirrored)


# ---------------------------------------------------------------------------
# Expected results stated in SQL (DuckDB) over the source tables registered as views.


def _mirror_select(t1: str, t2: str, sign: str) -> str:
    stats2 = ", ".join(f'{t2}{s} AS t2_{s}' for s in BOX_STATS).replace(" last ", ' "last" ')
    stats1 = ", ".join(f'{t1}{s} AS t1_{s}' for s in BOX_STATS).replace(" last ", ' "last" ')
    return (
        f"SELECT season, daynum, {t2}teamid AS t2_teamid, {t2}score AS t2_score, "
        f"{t1}teamid AS t1_teamid, {t1}score AS t1_score, "
        f"{sign}(CASE wloc WHEN 'H' THEN 1 WHEN 'A' THEN -1 WHEN 'N' THEN 0 END) AS location, numot, "
        f"{stats2}, {stats1}, {t1}score - {t2}score AS pointdiff, gender, phase FROM g"
    )


# Mirrored distinct results: the winner's row, then the loser's row.
MIRROR_SQL = (
    "WITH g AS (SELECT DISTINCT * FROM game_results) "
    + _mirror_select("w", "l", "")
    + " UNION ALL "
    + _mirror_select("l", "w", "-")
)

RECIPROCAL_RESULTS_SQL = MIRROR_SQL

GAME_DAYS_SQL = """
SELECT season, daynum,
       CAST(row_number() OVER (ORDER BY season, daynum) - 1 AS INTEGER) AS day_index
FROM (SELECT DISTINCT season, daynum FROM game_results WHERE gender = 'M' AND daynum IS NOT NULL)
"""

_OWN_AVGS = ", ".join(f"AVG(h.t1_{s})::DOUBLE AS t1_{s}mean" for s in OWN_MEAN_STATS)
_OPP_AVGS = ", ".join(f"AVG(h.t2_{s})::DOUBLE AS t1_opponent_{s}mean" for s in OPP_MEAN_STATS)

# Season-to-date means as a range join: every earlier row of the team's season.
SEASON_TO_DATE_MEANS_SQL = f"""
WITH m AS ({MIRROR_SQL}),
mg AS (SELECT * FROM m WHERE gender = 'M' AND daynum IS NOT NULL AND t1_teamid IS NOT NULL),
d AS (SELECT DISTINCT season, t1_teamid, daynum FROM mg)
SELECT d.season, d.t1_teamid, d.daynum, {_OWN_AVGS}, AVG(h.pointdiff)::DOUBLE AS t1_pointdiffmean, {_OPP_AVGS}
FROM d LEFT JOIN mg h ON h.season = d.season AND h.t1_teamid = d.t1_teamid AND h.daynum < d.daynum
GROUP BY d.season, d.t1_teamid, d.daynum
"""

RECENT_FORM_14D_SQL = f"""
WITH m AS ({MIRROR_SQL}),
mg AS (SELECT * FROM m WHERE gender = 'M' AND daynum IS NOT NULL AND t1_teamid IS NOT NULL),
d AS (SELECT DISTINCT season, t1_teamid, daynum FROM mg)
SELECT d.season, d.t1_teamid, d.daynum,
       AVG(CASE WHEN h.t1_teamid IS NULL THEN NULL WHEN h.pointdiff > 0 THEN 1.0 ELSE 0.0 END)::DOUBLE AS win_ratio_14d
FROM d LEFT JOIN mg h ON h.season = d.season AND h.t1_teamid = d.t1_teamid
     AND h.daynum BETWEEN d.daynum - 14 AND d.daynum - 1
GROUP BY d.season, d.t1_teamid, d.daynum
"""

RECENT_FORM_OPEN_ENDED_SQL = f"""
WITH m AS ({MIRROR_SQL}),
mg AS (SELECT * FROM m WHERE gender = 'M' AND daynum IS NOT NULL AND t1_teamid IS NOT NULL),
d AS (SELECT DISTINCT season, t1_teamid, daynum FROM mg)
SELECT d.season, d.t1_teamid, d.daynum,
       AVG(CASE WHEN h.t1_teamid IS NULL THEN NULL WHEN h.pointdiff > 0 THEN 1.0 ELSE 0.0 END)::DOUBLE AS win_ratio_14d
FROM d LEFT JOIN mg h ON h.season = d.season AND h.t1_teamid = d.t1_teamid
     AND h.daynum >= d.daynum - 14
GROUP BY d.season, d.t1_teamid, d.daynum
"""


def training_table_sql(mirror_sql: str, where: str, keys: list[str], lead: list[str], ratio_bound: str, min_day: int | None) -> str:
    """SQL for a point-in-time training table from a mirrored-rows query:
    features by range joins, then two left joins, then the day cut."""
    key_eq = " AND ".join(f"h.{k} = d.{k}" for k in keys)
    key_sel = ", ".join(f"d.{k}" for k in keys)
    t1_feats = ", ".join(f"f1.{c}" for c in mean_names("t1"))
    t2_feats = ", ".join(f"f2.{c} AS t2{c[2:]}" for c in mean_names("t1"))
    key_f1 = " AND ".join(f"f1.{k} = g.{k}" for k in keys)
    key_f2 = " AND ".join(f"f2.{k} = g.{k}" for k in keys)
    lead_sel = "".join(f"g.{c}, " for c in lead)
    head = ", ".join(f"g.{c}" for c in keys) + ", g.daynum, g.location, g.t1_teamid, g.t1_score, g.t2_teamid, g.t2_score"
    cut = f"WHERE g.daynum >= {min_day}" if min_day is not None else ""
    return f"""
WITH m AS ({mirror_sql}),
mg AS (SELECT * FROM m WHERE {where} AND daynum IS NOT NULL AND t1_teamid IS NOT NULL),
d AS (SELECT DISTINCT {", ".join(keys)}, t1_teamid, daynum FROM mg),
means AS (
  SELECT {key_sel}, d.t1_teamid, d.daynum, {_OWN_AVGS}, AVG(h.pointdiff)::DOUBLE AS t1_pointdiffmean, {_OPP_AVGS}
  FROM d LEFT JOIN mg h ON {key_eq} AND h.t1_teamid = d.t1_teamid AND h.daynum < d.daynum
  GROUP BY ALL),
ratio AS (
  SELECT {key_sel}, d.t1_teamid, d.daynum,
         AVG(CASE WHEN h.t1_teamid IS NULL THEN NULL WHEN h.pointdiff > 0 THEN 1.0 ELSE 0.0 END)::DOUBLE AS t1_win_ratio_14d
  FROM d LEFT JOIN mg h ON {key_eq} AND h.t1_teamid = d.t1_teamid AND {ratio_bound}
  GROUP BY ALL),
f AS (SELECT * FROM means JOIN ratio USING ({", ".join(keys)}, t1_teamid, daynum))
SELECT {lead_sel}{head}, {t1_feats}, {t2_feats}, f1.t1_win_ratio_14d, f2.t1_win_ratio_14d AS t2_win_ratio_14d
FROM mg g
LEFT JOIN f f1 ON {key_f1} AND f1.t1_teamid = g.t1_teamid AND f1.daynum = g.daynum
LEFT JOIN f f2 ON {key_f2} AND f2.t1_teamid = g.t2_teamid AND f2.daynum = g.daynum
{cut}
"""


CREATE_TRAINING_DATA_SQL = training_table_sql(
    MIRROR_SQL,
    "gender = 'M' AND season BETWEEN 2003 AND 2024 AND season <> 2020",
    ["gender", "season"],
    [],
    "h.daynum BETWEEN d.daynum - 14 AND d.daynum - 1",
    70,
)

SEASON_LAST_DAY_SQL = """
SELECT gender, season, max(daynum) AS last_daynum FROM game_results
WHERE daynum IS NOT NULL GROUP BY gender, season
"""

_SNAP_OWN = ", ".join(f"AVG(t1_{s})::DOUBLE AS t1_{s}mean" for s in OWN_MEAN_STATS)
_SNAP_OPP = ", ".join(f"AVG(t2_{s})::DOUBLE AS t1_opponent_{s}mean" for s in OPP_MEAN_STATS)

SEASON_MEANS_SNAPSHOT_SQL = f"""
WITH m AS ({MIRROR_SQL})
SELECT season, t1_teamid, {_SNAP_OWN}, AVG(pointdiff)::DOUBLE AS t1_pointdiffmean, {_SNAP_OPP}
FROM m WHERE gender = 'M' AND season = 2024 AND t1_teamid IS NOT NULL
GROUP BY season, t1_teamid
"""

CLOSING_FORM_14D_SQL = f"""
WITH m AS (SELECT * FROM ({MIRROR_SQL}) WHERE gender = 'M' AND season = 2024),
last AS (SELECT max(daynum) AS d FROM m)
SELECT season, t1_teamid, AVG(CASE WHEN pointdiff > 0 THEN 1.0 ELSE 0.0 END)::DOUBLE AS win_ratio_14d
FROM m, last WHERE daynum BETWEEN last.d - 14 AND last.d AND t1_teamid IS NOT NULL
GROUP BY season, t1_teamid
"""
