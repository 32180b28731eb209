"""Point-in-time team features as window passes over a team-day table.

A team's feature row for day d must only see games of the same season with a
smaller day. Instead of re-aggregating history once per day, the mirrored
games are first reduced to one row per (team, season, day) holding per-day
sums and non-NULL counts. That pre-aggregation has a map-side combine, so a
team with a huge share of the rows (a pooled opponent id) is collapsed before
the shuffle, and each window partition holds at most one row per day of a
season. Range frames over the day then give:

* season-to-date means over strictly earlier days,
* the 14-day win ratio over days d-14 .. d-1,
* the open-ended ratio from d-14 to the end of the season.

Games on the same day never see each other, and several games on one day all
count from the next day on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopcast.functions.columns import win_flag
from hoopcast.schemas import OPP_MEAN_STATS, OWN_MEAN_STATS, mean_names

RECENT_DAYS = 14


def series() -> list[tuple[str, Column]]:
    """The 19 averaged series of one team-perspective row, named by the mean
    column they feed (without the side prefix)."""
    out = [(f"{s}mean", F.col(f"t1_{s}")) for s in OWN_MEAN_STATS]
    out.append(("pointdiffmean", F.col("pointdiff")))
    out += [(f"opponent_{s}mean", F.col(f"t2_{s}")) for s in OPP_MEAN_STATS]
    return out


def team_days(mirrored: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys`` + (t1_teamid, daynum) with per-day sums, non-NULL
    counts, games and wins. Rows with a NULL team or day are left out: a
    window would pool them into one fake team."""
    aggs = []
    for name, c in series():
        aggs.append(F.sum(c).alias(f"s_{name}"))
        aggs.append(F.count(c).alias(f"n_{name}"))
    aggs.append(F.count(F.lit(1)).alias("games"))
    aggs.append(F.sum(win_flag("pointdiff")).alias("wins"))
    return (
        mirrored.where(F.col("t1_teamid").isNotNull() & F.col("daynum").isNotNull())
        .groupBy(*keys, "t1_teamid", "daynum")
        .agg(*aggs)
    )


def _window(keys: list[str]):
    return Window.partitionBy(*keys, "t1_teamid").orderBy("daynum")


def season_to_date(days: DataFrame, keys: list[str]) -> list[Column]:
    """The 19 means over strictly earlier days of the season."""
    prior = _window(keys).rangeBetween(Window.unboundedPreceding, -1)
    return [
        F.try_divide(F.sum(f"s_{name}").over(prior), F.sum(f"n_{name}").over(prior)).alias(f"t1_{name}")
        for name, _ in series()
    ]


def recent_form(keys: list[str], open_ended: bool = False, days: int = RECENT_DAYS) -> Column:
    """Share of games won from ``days`` days before to the day before, or, when
    ``open_ended``, from ``days`` days before to the season's end (which
    includes the day's own games and later ones). NULL without games."""
    w = _window(keys)
    frame = w.rangeBetween(-days, Window.unboundedFollowing) if open_ended else w.rangeBetween(-days, -1)
    return F.try_divide(F.sum("wins").over(frame), F.sum("games").over(frame)).alias("t1_win_ratio_14d")


def team_day_features(
    mirrored: DataFrame, keys: list[str], open_ended: bool = False, with_ratio: bool = True
) -> DataFrame:
    """Per team and game day: the 19 season-to-date means and the win ratio."""
    days = team_days(mirrored, keys)
    cols = season_to_date(days, keys)
    if with_ratio:
        cols.append(recent_form(keys, open_ended))
    return days.select(*keys, "t1_teamid", "daynum", *cols)


def season_to_date_means(mirrored: DataFrame) -> DataFrame:
    """Season-to-date means per (season, team, game day)."""
    feats = team_day_features(mirrored, ["season"], with_ratio=False)
    return feats.select("season", "t1_teamid", "daynum", *mean_names("t1"))


def win_ratio_14d(mirrored: DataFrame, open_ended: bool = False) -> DataFrame:
    """The 14-day win ratio per (season, team, game day)."""
    days = team_days(mirrored, ["season"])
    return days.select(
        "season", "t1_teamid", "daynum",
        recent_form(["season"], open_ended).alias("win_ratio_14d"),
    )


def attach_features(games: DataFrame, features: DataFrame, keys: list[str]) -> DataFrame:
    """Attach each side's team-day features to mirrored game rows. A game
    without history, or with a NULL team id, keeps NULL features.

    Team 1's features come from one left join on (keys, t1_teamid, daynum).
    Team 2's features are team 1's features of the game's mirrored row, so
    instead of a second join against the feature table they are read from the
    partner row with a window keyed by the game (two rows per game; teams
    playing each other twice on one day share the same day features, so
    any partner row with the right team serves)."""
    feat_cols = mean_names("t1") + ["t1_win_ratio_14d"]
    t1 = features.select(*keys, "t1_teamid", "daynum", *feat_cols)
    with_t1 = games.join(t1, [*keys, "t1_teamid", "daynum"], "left")
    pair = Window.partitionBy(*keys, "daynum", F.least("t1_teamid", "t2_teamid"), F.greatest("t1_teamid", "t2_teamid"))
    own = F.struct(F.col("t1_teamid").alias("team"), F.struct(*feat_cols).alias("f"))
    partner = (
        F.when(F.col("t1_teamid") < F.col("t2_teamid"), F.max_by(own, F.col("t1_teamid")).over(pair))
        .otherwise(F.min_by(own, F.col("t1_teamid")).over(pair))
    )
    found = with_t1.withColumn("_partner", partner)
    matched = F.col("_partner.team") == F.col("t2_teamid")
    return found.withColumns(
        {"t2" + c[2:]: F.when(matched, F.col(f"_partner.f.{c}")) for c in feat_cols}
    ).drop("_partner")


TRAINING_HEAD = ["season", "daynum", "location", "t1_teamid", "t1_score", "t2_teamid", "t2_score"]
TRAINING_FEATURES = mean_names("t1") + mean_names("t2") + ["t1_win_ratio_14d", "t2_win_ratio_14d"]


def training_rows(
    mirrored: DataFrame,
    keys: list[str],
    open_ended: bool = False,
    min_day: int | None = None,
    lead: list[str] | None = None,
) -> DataFrame:
    """The point-in-time training table: each mirrored game row (with a day and
    a team 1) with both teams' features as of that day. The warm-up cut is
    applied after the windows, so early games still feed later features."""
    keep = F.col("daynum").isNotNull() & F.col("t1_teamid").isNotNull()
    for k in keys:
        keep = keep & F.col(k).isNotNull()
    games = mirrored.where(keep)
    features = team_day_features(games, keys, open_ended)
    rows = attach_features(games, features, keys)
    if min_day is not None:
        rows = rows.where(F.col("daynum") >= min_day)
    return rows.select(*(lead or []), *keys, *[c for c in TRAINING_HEAD if c not in keys], *TRAINING_FEATURES)
