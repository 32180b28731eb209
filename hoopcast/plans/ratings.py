"""Season-level ratings from the results: team quality adjusted for opponents, and
how well each team statistic carries over to the next season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoopcast.operators.games import distinct_rows, mirror_results
from hoopcast.plans.history import snapshot_means
from hoopcast.schemas import mean_names
from hoopcast.session import shared_dir
from hoopcast.sources.tables import read_game_results

GROUP = ["gender", "season"]
#: Steps of the solver between two looks at its error, and looks at most.
STEPS, LOOKS = 4, 100
#: The error, in points, at which the solver stops.
TOLERANCE = 1e-4


def pair_margins(results: DataFrame) -> DataFrame:
    """Per team and opponent of a season: ``games`` and ``margin``, the sum of the
    team's margins. A game of a team with itself says nothing and is left out."""
    sides = F.array(
        F.struct(F.col("wteamid").alias("team"), F.col("lteamid").alias("opponent"), (F.col("wscore") - F.col("lscore")).alias("margin")),
        F.struct(F.col("lteamid").alias("team"), F.col("wteamid").alias("opponent"), (F.col("lscore") - F.col("wscore")).alias("margin")))
    rows = results.where("wteamid != lteamid").select(*GROUP, F.inline(sides))
    return rows.groupBy(*GROUP, "team", "opponent").agg(F.count(F.lit(1)).alias("games"), F.sum("margin").alias("margin"))


def adjusted_quality(pairs: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """(gender, season, team, games, quality) for ``pairs`` as ``pair_margins`` gives them.

    The qualities of a season minimise the squared error of all its margins,
    each predicted as the difference of two qualities, plus the sum of squared
    qualities. That is one sparse linear system for each season, all solved at
    once by conjugate gradients. A step is one join of the pairs with the teams
    and one grouping. The system's smallest eigenvalue is at least 1, so the
    length of the residual bounds the error of every quality.
    """
    shared_dir(pairs.sparkSession)
    teams = pairs.groupBy(*GROUP, "team").agg(F.sum("games").alias("games"), F.sum("margin").cast("double").alias("r"))
    # A team's own row holds the diagonal, and brings the team's state along.
    own = teams.select(*GROUP, "team", F.col("team").alias("opponent"), (F.col("games") + 1.0).alias("weight"))
    matrix = pairs.select(*GROUP, "team", "opponent", (-F.col("games")).cast("double").alias("weight")).unionByName(own).checkpoint()
    season = Window.partitionBy(*GROUP)
    state = teams.select(*GROUP, "team", "games", F.lit(0.0).alias("x"), "r", F.col("r").alias("p"), F.sum(F.col("r") * F.col("r")).over(season).alias("rr")).checkpoint()
    carried = ["games", "x", "r", "p", "rr"]
    for _ in range(LOOKS):
        if (state.agg(F.max("rr")).first()[0] or 0.0) ** 0.5 <= tolerance:
            return state.select(*GROUP, "team", "games", F.col("x").alias("quality"))
        for _ in range(STEPS):
            product = matrix.join(state.withColumnRenamed("team", "opponent"), [*GROUP, "opponent"]).groupBy(*GROUP, "team").agg(
                F.sum(F.col("weight") * F.col("p")).alias("ap"), *[F.max(F.when(F.col("team") == F.col("opponent"), F.col(c))).alias(c) for c in carried])
            # A season that is solved has no direction left and stays as it is.
            ahead = F.coalesce(F.try_divide(F.col("rr"), F.sum(F.col("p") * F.col("ap")).over(season)), F.lit(0.0))
            moved = product.withColumn("_a", ahead).withColumns({"x": F.expr("x + _a * p"), "r": F.expr("r - _a * ap")})
            moved = moved.withColumn("_rr", F.sum(F.col("r") * F.col("r")).over(season))
            state = moved.select(*GROUP, "team", "games", "x", "r", (F.col("r") + F.coalesce(F.try_divide("_rr", "rr"), F.lit(0.0)) * F.col("p")).alias("p"), F.col("_rr").alias("rr"))
        state = state.checkpoint()
    raise ValueError(f"team qualities did not settle within {LOOKS * STEPS} steps")


def team_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every team's quality per regular season, in points against an average team."""
    results = distinct_rows(read_game_results(spark, tables_dir).where("phase = 'regular'"))
    rated = adjusted_quality(pair_margins(results))
    return rated.select(*GROUP, F.col("team").alias("teamid"), "games", "quality")


def season_stat_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season and team statistic, the correlation of the teams' means with
    those of the season before, over teams that have both. It is null for fewer
    than three teams and where all means of one season are equal."""
    means, names = snapshot_means(mirror_results(distinct_rows(read_game_results(spark, tables_dir))), GROUP), mean_names("t1")
    before = means.select("gender", (F.col("season") + 1).alias("season"), "t1_teamid", *[F.col(n).alias(f"before_{n}") for n in names])
    both = means.join(before, [*GROUP, "t1_teamid"])

    def carried_over(name: str):
        now, then = (F.when(F.col(name).isNotNull() & F.col(f"before_{name}").isNotNull(), F.col(c)) for c in (name, f"before_{name}"))
        varies = (F.count(now) >= 3) & (F.min(now) < F.max(now)) & (F.min(then) < F.max(then))
        alike = F.try_divide(F.covar_pop(now, then), F.stddev_pop(now) * F.stddev_pop(then))
        return F.struct(F.lit(name).alias("statistic"), F.count(now).alias("teams"), F.when(varies, alike).alias("correlation"))

    # One row for each season, with all its statistics, before they become rows.
    seasons = both.groupBy(*GROUP).agg(F.array(*[carried_over(n) for n in names]).alias("_all"))
    return seasons.select(*GROUP, F.inline("_all")).where("teams > 0")


# ---------------------------------------------------------------------------
# Expected results stated in SQL (DuckDB) over the source tables registered as views.


def _stability_sql() -> str:
    from hoopcast.plans.history import MIRROR_SQL
    from hoopcast.schemas import OPP_MEAN_STATS, OWN_MEAN_STATS

    columns = {f"t1_{s}mean": f"t1_{s}" for s in OWN_MEAN_STATS} | {"t1_pointdiffmean": "pointdiff"} | {f"t1_opponent_{s}mean": f"t2_{s}" for s in OPP_MEAN_STATS}
    each = " UNION ALL ".join(f"SELECT gender, season, t1_teamid, '{n}' AS statistic, avg({c})::DOUBLE AS v FROM m WHERE t1_teamid IS NOT NULL GROUP BY ALL" for n, c in columns.items())
    return f"""
WITH m AS ({MIRROR_SQL}), s AS ({each})
SELECT a.gender, a.season, a.statistic, count(*) AS teams,
       CASE WHEN count(*) >= 3 AND min(a.v) < max(a.v) AND min(b.v) < max(b.v) THEN corr(a.v, b.v) END AS correlation
FROM s a JOIN s b ON a.gender = b.gender AND a.season = b.season + 1 AND a.t1_teamid = b.t1_teamid AND a.statistic = b.statistic
WHERE a.v IS NOT NULL AND b.v IS NOT NULL GROUP BY a.gender, a.season, a.statistic
"""


SEASON_STAT_STABILITY_SQL = _stability_sql()
