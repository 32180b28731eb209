"""Keeping the feeds and the prediction log honest: box scores against final
results, the history of logged predictions, and each model's track record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoopcast.sources.tables import read_game_schedule, read_prediction_log, read_team_boxscores

FINAL = 3  # status_type_id of a finished game


def boxscore_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teams of games whose box score and final result disagree, with the first issue that applies.

    ``missing_boxscore``: a final game's team has no box score; ``not_final``: a
    box score belongs to no team of a final game; ``score`` and ``winner``: the
    two sides differ. A null differs from any value, but not from a null."""
    games = read_game_schedule(spark, tables_dir).where(F.col("status_type_id") == FINAL)
    side = lambda s: F.struct(F.col(f"{s}_id").alias("team_id"), F.col(f"{s}_score").alias("schedule_score"), F.col(f"{s}_winner").alias("schedule_winner"))
    teams = games.select(F.col("id").alias("game_id"), F.inline(F.array(side("home"), side("away")))).distinct().withColumn("_final", F.lit(True))
    box = read_team_boxscores(spark, tables_dir).select(
        "game_id", "team_id", F.col("team_score").alias("feed_score"), F.col("team_winner").alias("feed_winner")).distinct().withColumn("_box", F.lit(True))
    issue = (
        F.when(F.col("_box").isNull(), "missing_boxscore")
        .when(F.col("_final").isNull(), "not_final")
        .when(~F.col("schedule_score").eqNullSafe(F.col("feed_score")), "score")
        .when(~F.col("schedule_winner").eqNullSafe(F.col("feed_winner")), "winner")
    )
    return teams.join(box, ["game_id", "team_id"], "full").withColumn("issue", issue).where("issue is not null").select(
        "game_id", "team_id", "issue", "schedule_score", "feed_score", "schedule_winner", "feed_winner")


def with_attempts(log: DataFrame) -> DataFrame:
    """Logged predictions, one row for each run and game, with ``attempt`` (which run
    of this slate date it was for the game, from 1), ``spread_change`` since the
    attempt before, and ``is_latest`` for the last run that scored the game at all."""
    # One exchange by game serves the removal of retried appends and both windows.
    rows = log.repartition("id").dropDuplicates(["run_id", "id"])
    order = ["run_time", "run_id"]
    slate = Window.partitionBy("id", "slate_date").orderBy(*order)
    game = Window.partitionBy("id").orderBy(*[F.desc(c) for c in order])
    return rows.select(
        *log.columns,
        F.row_number().over(slate).alias("attempt"),
        (F.col("pred_spread") - F.lag("pred_spread").over(slate)).alias("spread_change"),
        (F.row_number().over(game) == 1).alias("is_latest"),
    )


def predictions_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predictions of all daily runs, telling reruns of a date from new dates."""
    return with_attempts(read_prediction_log(spark, tables_dir))


def prediction_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season and model, how its last forecasts before tip-off compare with the results."""
    games = read_game_schedule(spark, tables_dir).where(F.col("status_type_id") == FINAL)
    games = games.select("id", "season", "start_date", (F.col("home_score") - F.col("away_score")).alias("result")).where("result is not null").distinct()
    log = read_prediction_log(spark, tables_dir).where("pred_spread is not null").select("id", "model_id", "run_time", "run_id", "pred_spread")
    known = log.join(games, "id").where("run_time < start_date")
    # The latest run is a running maximum, so it is found before rows are exchanged.
    last = known.groupBy("id", "model_id").agg(
        F.max(F.struct("run_time", "run_id", "pred_spread")).getField("pred_spread").alias("spread"), F.max("season").alias("season"), F.max("result").alias("result"))
    miss = F.col("spread") - F.col("result")
    return last.groupBy("season", "model_id").agg(
        F.count(F.lit(1)).alias("games"), F.avg(F.abs(miss)).alias("mae"), F.avg(F.abs("result").cast("double")).alias("baseline_mae"), F.avg(miss).alias("bias"),
        F.avg(F.when(F.col("spread") * F.col("result") > 0, 1.0).otherwise(0.0)).alias("winner_share"))


# ---------------------------------------------------------------------------
# Expected results stated in SQL (DuckDB) over the source tables registered as views.

BOXSCORE_RECONCILIATION_SQL = """
WITH s AS (
  SELECT DISTINCT id AS game_id, home_id AS team_id, home_score AS score, home_winner AS winner FROM game_schedule WHERE status_type_id = 3
  UNION SELECT id, away_id, away_score, away_winner FROM game_schedule WHERE status_type_id = 3),
b AS (SELECT DISTINCT game_id, team_id, team_score, team_winner FROM team_boxscores),
missing AS (SELECT game_id, team_id, 'missing_boxscore' AS issue, score, NULL::INT, winner, NULL::BOOLEAN FROM s
            WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.game_id = s.game_id AND b.team_id = s.team_id)),
early AS (SELECT game_id, team_id, 'not_final', NULL::INT, team_score, NULL::BOOLEAN, team_winner FROM b
          WHERE NOT EXISTS (SELECT 1 FROM s WHERE b.game_id = s.game_id AND b.team_id = s.team_id)),
differ AS (SELECT s.game_id, s.team_id, CASE WHEN score IS DISTINCT FROM team_score THEN 'score' ELSE 'winner' END, score, team_score, winner, team_winner
           FROM s JOIN b ON b.game_id = s.game_id AND b.team_id = s.team_id
           WHERE score IS DISTINCT FROM team_score OR winner IS DISTINCT FROM team_winner)
SELECT game_id, team_id, issue, score AS schedule_score, "NULL::INT" AS feed_score, winner AS schedule_winner, "NULL::BOOLEAN" AS feed_winner
FROM (SELECT * FROM missing UNION ALL SELECT * FROM early UNION ALL SELECT * FROM differ)
  AS u(game_id, team_id, issue, score, "NULL::INT", winner, "NULL::BOOLEAN")
"""

PREDICTIONS_HISTORY_SQL = """
WITH p AS (SELECT DISTINCT ON (run_id, id) * FROM prediction_log)
SELECT p.*, CAST(1 + (SELECT count(*) FROM p q WHERE q.id = p.id AND q.slate_date = p.slate_date
                      AND (q.run_time < p.run_time OR q.run_time = p.run_time AND q.run_id < p.run_id)) AS INTEGER) AS attempt,
       pred_spread - nullif((SELECT arg_max(coalesce(q.pred_spread, 'nan'), (q.run_time, q.run_id)) FROM p q WHERE q.id = p.id AND q.slate_date = p.slate_date
                      AND (q.run_time < p.run_time OR q.run_time = p.run_time AND q.run_id < p.run_id)), 'nan'::DOUBLE) AS spread_change,
       NOT EXISTS (SELECT 1 FROM p q WHERE q.id = p.id AND (q.run_time > p.run_time OR q.run_time = p.run_time AND q.run_id > p.run_id)) AS is_latest
FROM p
"""

PREDICTION_SCORECARD_SQL = """
WITH g AS (SELECT DISTINCT id, season, start_date, home_score - away_score AS result FROM game_schedule
           WHERE status_type_id = 3 AND home_score IS NOT NULL AND away_score IS NOT NULL),
f AS (SELECT DISTINCT ON (l.id, l.model_id) l.model_id, g.season, l.pred_spread AS p, g.result AS r
      FROM prediction_log l JOIN g ON g.id = l.id AND l.run_time < g.start_date
      WHERE l.pred_spread IS NOT NULL ORDER BY l.id, l.model_id, l.run_time DESC, l.run_id DESC)
SELECT season, model_id, count(*) AS games, avg(abs(p - r)) AS mae, avg(abs(r)) AS baseline_mae, avg(p - r) AS bias,
       avg(CASE WHEN p > 0 AND r > 0 OR p < 0 AND r < 0 THEN 1.0 ELSE 0.0 END)::DOUBLE AS winner_share
FROM f GROUP BY season, model_id
"""
