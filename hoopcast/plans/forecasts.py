"""Model-backed jobs: the daily spread model and the tournament
probability model.

Daily model: inputs from the feed's training table (day >= 90) train a
three-member boosted margin model (CV with up to 800 rounds), which scores a
date's scheduled games as the home team's expected margin.

Tournament model: per gender, the results-based training table (day >= 70) is
cross-validated with up to 3,000 rounds; out-of-fold margins fit one cubic
calibrator per repeat; members refitted on all rows score every tournament
pair; calibrated probabilities feed the bracket sampler.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopcast.functions.columns import clip
from hoopcast.operators import brackets as br
from hoopcast.operators import metrics
from hoopcast.operators.games import TRAINING_SEASONS, combine
from hoopcast.plans import modeling as md
from hoopcast.plans import schedule, tournament
from hoopcast.plans.evaluation import labelled
from hoopcast.plans.feed import feed_training, model_inputs_from, of_seasons
from hoopcast.plans.history import create_training_data, mirrored_results
from hoopcast.schemas import MODEL_FEATURES, PREDICTIONS_DDL
from hoopcast.session import shared_dir, table_path
from hoopcast.sources.sinks import append_by_name, read_if_present, replace_table

ID_COLUMNS = ["gender", "season", "daynum", "t1_teamid", "t2_teamid", "t1_score", "t2_score"]
TIE_ORDER = ["season", "daynum", "t1_teamid", "t2_teamid", "t1_score"]
OOF_CLIP = {"M": 25.0, "W": 30.0}
PAIR_MARGIN_CLIP = {"M": 19.0, "W": 23.0}


def daily_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily model's inputs and label."""
    return model_inputs_from(feed_training(spark, tables_dir))


def fold_assignment(spark: SparkSession, tables_dir: str, gender: str = "M", seed: int = 0) -> DataFrame:
    """Every training row in one of five folds for each of three repeats,
    a game's two mirrored rows always together."""
    rows = create_training_data(spark, tables_dir, gender).select(*ID_COLUMNS)
    return md.assign_folds(rows, seed=seed).select(*ID_COLUMNS, "repeat", "fold")


def _daily_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    settings = md.settings_key(md.DAILY_MAX_ROUNDS)
    with md.computed_once(md.model_rows(daily_rows(spark, tables_dir))) as rows:
        root = f"{md.registry_root(spark)}/{md.data_key(rows, settings)}"
        return md.cached(spark, f"{root}/cv_curves", lambda: md.cross_validation(rows, md.DAILY_MAX_ROUNDS, keep=f"{root}/folds")[0])


def cross_validation_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out MAE per repeat, fold and round of the daily margin model."""
    return _daily_curves(spark, tables_dir).select("repeat", "fold", "round", "mae")


def cv_round_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each repeat's best round, its MAE and the refit round count."""
    return md.select_rounds(_daily_curves(spark, tables_dir))


def train_margin_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validate, fit and save three members under one run id, and log
    one training_runs row per member."""
    return md.train_ensemble(spark, daily_rows(spark, tables_dir))


def _score_games(spark: SparkSession, tables_dir: str, features: DataFrame, model_id: str | None) -> DataFrame:
    members = md.latest_members(spark, daily_rows(spark, tables_dir), model_id=model_id)
    scored = md.predict_members(features, members)
    return scored.withColumn("pred_spread", metrics.ensemble_mean([f"pred_{i}" for i in range(len(members))]))


def predict_slate(
    spark: SparkSession,
    tables_dir: str,
    date: str = schedule.SLATE_DATE,
    model_id: str | None = None,
    predictions_path: str | None = None,
    training: DataFrame | None = None,
) -> DataFrame:
    """Score one date's scheduled games with a saved three-member model (the
    given run, or the latest trained on the current feed) and append the
    spreads to the predictions table. Games are matched by id. Features come from
    ``training``, a feed training table, if it is given, else from the feed."""
    sched = schedule.schedule_rows(spark, tables_dir)
    games = schedule.games_on(sched, date)
    seasons = schedule.seasons_of(date)
    known = feed_training(spark, tables_dir, seasons=seasons) if training is None else of_seasons(training, seasons)
    features = schedule.game_features(games, known)
    scored = _score_games(spark, tables_dir, features, model_id)
    names = games.select("id", "home_display_name", "away_display_name")
    out = scored.join(names, "id").select(
        "t1_teamid", "t2_teamid", "pred_spread", "season", "daynum", "id", "game_id",
        "home_display_name", "away_display_name",
    )
    path = predictions_path or f"{md.registry_root(spark)}/predictions"
    # Scored once: the appended rows and the returned rows are the same.
    out = out.checkpoint()
    append_by_name(out, path, PREDICTIONS_DDL)
    return out


def backtest_daily_spreads(spark: SparkSession, tables_dir: str, season: int = schedule.SCHEDULE_SEASON,
                           model_id: str | None = None) -> DataFrame:
    """As-of features for every completed game of a season, the model's
    spread and the actual home margin."""
    sched = schedule.schedule_rows(spark, tables_dir).where(F.col("season") == season)
    done = sched.where(F.col("status_type_completed"))
    features = schedule.game_features(schedule.as_games(done), feed_training(spark, tables_dir, seasons=[season]))
    scored = _score_games(spark, tables_dir, features, model_id)
    actual = done.select("id", (F.col("home_score") - F.col("away_score")).alias("actual_margin"))
    return scored.join(actual, "id").select(
        "id", "season", "daynum", "t1_teamid", "t2_teamid", "pred_spread", "actual_margin"
    )


# ---------------------------------------------------------------------------
# Tournament model


def tournament_rows(spark: SparkSession, tables_dir: str, gender: str) -> DataFrame:
    return md.model_rows(labelled(create_training_data(spark, tables_dir, gender)), keep=ID_COLUMNS)


def _tournament_root(spark: SparkSession, rows: DataFrame, k: int = md.FOLDS) -> str:
    """Where everything trained on ``rows`` with ``k`` folds is kept."""
    settings = md.settings_key(md.TOURNAMENT_MAX_ROUNDS) + (f"|{k}" if k != md.FOLDS else "")
    return f"{md.registry_root(spark)}/{md.data_key(rows, settings)}"


def _cross_validated(spark: SparkSession, rows: DataFrame, gender: str, root: str, k: int = md.FOLDS) -> tuple[DataFrame, DataFrame]:
    """The tournament model's curves and out-of-fold margins. One
    cross-validation gives both: each fold's model, cut back to the best
    number of rounds, scores the rows it did not see."""
    curves, scored = read_if_present(spark, f"{root}/cv_curves"), read_if_present(spark, f"{root}/oof")
    if curves is None or scored is None:
        folded = md.prepared_rows(md.assign_folds(rows, k))
        curves, models = md.cross_validation(rows, md.TOURNAMENT_MAX_ROUNDS, k=k, keep=f"{root}/folds", dealt=folded)
        best = {r["repeat"]: max(1, r["best_round"]) for r in md.select_rounds(curves).collect()}
        bound, out = OOF_CLIP[gender], None
        for (r, f), model in sorted(models.items()):
            held_out = folded.where((F.col("repeat") == r) & (F.col("fold") == f))
            part = md.first_trees(model, best[r]).transform(held_out).select(*ID_COLUMNS, "label", "repeat", clip("pred", -bound, bound).alias("pred"))
            out = part if out is None else out.unionByName(part)
        replace_table(out, f"{root}/oof")
        replace_table(curves, f"{root}/cv_curves")
        folded.unpersist()
        curves, scored = spark.read.parquet(f"{root}/cv_curves"), spark.read.parquet(f"{root}/oof")
    return curves, scored


def out_of_fold_predictions(spark: SparkSession, tables_dir: str, gender: str = "M") -> DataFrame:
    """Each training row's clipped margin from the fold model that did not
    see it, for three repeats."""
    with md.computed_once(tournament_rows(spark, tables_dir, gender)) as rows:
        scored = _cross_validated(spark, rows, gender, _tournament_root(spark, rows))[1]
    return scored.withColumn("daynum", F.col("daynum").cast("int")).select(*ID_COLUMNS, "label", "repeat", "pred")


def calibrators(oof: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per repeat: calibration points and the least-squares cubic."""
    scored = oof.withColumns({"member": F.col("repeat"), "won": F.when(F.col("label") > 0, 1).otherwise(0)})
    points = metrics.calibration_points(scored, TIE_ORDER)
    return points, metrics.fit_cubic(points)


def fit_calibrators(spark: SparkSession, tables_dir: str, gender: str = "M") -> DataFrame:
    """Per repeat, the cubic mapping out-of-fold margins to win probability
    and its clipped log loss on the calibration points."""
    points, fits = calibrators(out_of_fold_predictions(spark, tables_dir, gender))
    loss = metrics.log_loss_by_member(points, fits)
    return fits.join(loss.select("member", F.col("log_loss_clipped").alias("log_loss")), "member").select(
        F.col("member").cast("int").alias("repeat"), "c0", "c1", "c2", "c3", "n_points", "log_loss"
    )


def tournament_model(spark: SparkSession, rows: DataFrame, gender: str, k: int = md.FOLDS) -> tuple[list[md.PipelineModel], DataFrame]:
    """Three members fitted on ``rows`` and the cubic of each, from margins of rows
    that their models did not see. Kept for the same rows and settings."""
    with md.computed_once(rows):
        root = _tournament_root(spark, rows, k)
        curves, held_out = _cross_validated(spark, rows, gender, root, k)
        rounds = {c["repeat"]: max(1, c["final_rounds"]) for c in md.select_rounds(curves).collect()}
        paths = {r: f"{root}/members/member_{r}" for r in sorted(rounds)}
        # A mark follows each finished save, so a run that stopped while saving is fitted again.
        missing = {r: rounds[r] for r, path in paths.items() if read_if_present(spark, f"{path}_saved") is None}
        for r, model in (md.fit_members(rows, missing) if missing else {}).items():
            model.write().overwrite().save(paths[r])
            spark.range(1).write.mode("overwrite").parquet(f"{paths[r]}_saved")
    fits = calibrators(held_out.withColumn("daynum", F.col("daynum").cast("int")))[1]
    return [md.PipelineModel.load(path) for path in paths.values()], fits.withColumn("member", F.col("member").cast("int"))


def model_probability(games: DataFrame, keys: list[str], model: tuple[list[md.PipelineModel], DataFrame], gender: str) -> DataFrame:
    """``keys`` of each of ``games`` and ``pred``, the calibrated P(t1 beats t2)."""
    members, fits = model
    scored = md.predict_members(games, members)
    margins = F.array(*[F.struct(F.lit(i).alias("member"), F.col(f"pred_{i}").alias("margin")) for i in range(len(members))])
    return metrics.win_probability(scored.select(*keys, F.inline(margins)), fits, keys, PAIR_MARGIN_CLIP[gender])


def past_tournament_games(spark: SparkSession, tables_dir: str, gender: str) -> DataFrame:
    """The gender's tournament games, the smaller team id as team 1, with the
    model's inputs as of the game's day, ``t1_won`` and a number for each game."""
    mirrored = mirrored_results(spark, tables_dir, gender).where("phase = 'tourney' and daynum is not null and t1_teamid < t2_teamid")
    games = mirrored.where(F.col("season").isin(TRAINING_SEASONS[gender])).select(
        "gender", "season", "daynum", "t1_teamid", "t2_teamid", "location", F.when(F.col("pointdiff") > 0, 1).otherwise(0).alias("t1_won"))
    keys = ["season", "daynum", "t1_teamid", "t2_teamid"]
    # Teams that meet twice on one day have the same features in both games.
    known = create_training_data(spark, tables_dir, gender, min_day=0).select(*keys, *[c for c in MODEL_FEATURES if c not in ("daynum", "location")])
    return games.withColumn("game", F.monotonically_increasing_id()).checkpoint().join(known.dropDuplicates(keys), keys, "left")


def tournament_backtest(spark: SparkSession, tables_dir: str, parts: int = 2, k: int = 2, summary_path: str | None = None) -> DataFrame:
    """Every past tournament game's win probability beside its outcome, from models
    that saw no game of its season.

    Seasons are dealt over ``parts``. Each part is scored by a model of the other
    parts' seasons alone: its round counts, members and cubics all come from a
    ``k``-fold cross-validation within them. Also writes the number of games and
    the mean log loss of each gender and season to ``summary_path``."""
    shared_dir(spark)
    with ExitStack() as kept:
        inputs = {g: [kept.enter_context(md.computed_once(f(spark, tables_dir, g))) for f in (past_tournament_games, tournament_rows)] for g in ("M", "W")}

        def predicted(gender: str, part: int) -> DataFrame | None:
            (games, rows), held_out = inputs[gender], F.pmod(F.col("season").cast("int"), F.lit(parts)) == part
            scored = games.where(held_out)
            if scored.isEmpty():
                return None
            pred = model_probability(scored, ["game"], tournament_model(spark, rows.where(~held_out), gender, k), gender)
            return scored.join(pred, "game").select("gender", "season", "daynum", "t1_teamid", "t2_teamid", "t1_won", F.col("pred").alias("prob"))

        out = []
        with ThreadPoolExecutor(2) as pool:
            for part in range(parts):
                out += [p for p in pool.map(lambda g: predicted(g, part), inputs) if p is not None]
        result = combine(*out).checkpoint()
    loss = -F.log(F.when(F.col("t1_won") == 1, F.col("prob")).otherwise(1 - F.col("prob")))
    replace_table(result.groupBy("gender", "season").agg(F.count(F.lit(1)).alias("games"), F.avg(loss).alias("log_loss")),
                  summary_path or table_path(spark, "tournament_backtest"))
    return result


def pair_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calibrated P(t1 beats t2) for every pair of both fields. Both genders'
    models are trained at the same time. The result is kept under a fingerprint
    of the training rows, the pairs and the settings."""
    with ExitStack() as kept, ThreadPoolExecutor(3) as pool:
        inputs = [*(tournament_rows(spark, tables_dir, g) for g in ("M", "W")), tournament.matchup_features(spark, tables_dir)]
        men, women, pairs = [kept.enter_context(md.computed_once(rows)) for rows in inputs]
        key = "-".join(pool.map(lambda rows: md.data_key(rows, md.settings_key(md.TOURNAMENT_MAX_ROUNDS)), (men, women, pairs)))

        def of_gender(gender: str, rows: DataFrame) -> DataFrame:
            model = tournament_model(spark, rows, gender)
            return model_probability(pairs.where(F.col("tournament") == gender), ["tournament", "id", "t1_teamid", "t2_teamid"], model, gender)

        return md.cached(spark, f"{md.registry_root(spark)}/pairs/{key}", lambda: combine(*pool.map(of_gender, ("M", "W"), (men, women))))


def tournament_pair_predictions(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Calibrated probability that the first team wins, for every pair, in
    submission form; also written as a CSV file with header."""
    probs = pair_probabilities(spark, tables_dir)
    out = probs.select("tournament", F.col("id").alias("ID"), F.col("pred").alias("Pred"))
    out.orderBy("tournament", "ID").coalesce(1).write.mode("overwrite").option("header", True).csv(
        out_path or table_path(spark, "pair_predictions_csv")
    )
    return out


def tournament_submission(spark: SparkSession, tables_dir: str, n: int = 100_000, seed: int = 0,
                          out_path: str | None = None) -> DataFrame:
    """Train per gender, score all pairs, sample n brackets per tournament and
    write the submission file."""
    probs = pair_probabilities(spark, tables_dir)
    forward = probs.select("tournament", "t1_teamid", "t2_teamid", F.col("pred").alias("p"))
    return tournament.resolve_submission(
        spark, tables_dir, br.symmetrize(forward), n, seed, out_path or table_path(spark, "submission_csv")
    )


def next_slate_date(spark: SparkSession, tables_dir: str) -> str | None:
    """The first UTC date with a scheduled game that has not been played."""
    from hoopcast.functions.columns import utc_date

    pending = schedule.schedule_rows(spark, tables_dir).where(~F.col("status_type_completed") & (F.col("status_type_id") == 1))
    first = pending.agg(F.min(utc_date("start_date"))).first()[0]
    return first.isoformat() if first else None


def daily_refresh(
    spark: SparkSession,
    tables_dir: str,
    date: str | None = None,
    retrain_after_days: int = 7,
    warehouse: str | None = None,
) -> DataFrame:
    """In-season daily job: reload the current season's feed rows, rebuild its
    training rows, retrain when this warehouse's latest run is older than
    ``retrain_after_days`` (or there is none), and predict the next slate. The
    first run in a warehouse loads every season. Models and features both come
    from the warehouse's training table.

    Returns the predictions appended for that date (none when no games are
    left)."""
    import datetime as dt

    from hoopcast.plans import feed as fp
    from hoopcast.schemas import TRAINING_RUNS_DDL

    base = warehouse or table_path(spark, "daily_refresh")
    seasons = None
    if read_if_present(spark, f"{base}/features/training") is not None:
        seasons = [schedule.schedule_rows(spark, tables_dir).agg(F.max("season")).first()[0]]
    fp.load_team_boxscores(spark, tables_dir, seasons=seasons, out_path=f"{base}/team_boxscores")
    fp.build_training_data(spark, tables_dir, out_dir=f"{base}/features", seasons=seasons)
    training = spark.read.parquet(f"{base}/features/training")
    runs = read_if_present(spark, f"{base}/training_runs", TRAINING_RUNS_DDL)
    latest = runs.agg(F.max("trainingtimestamp")).first()[0] if runs is not None else None
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if latest is None or now - latest > dt.timedelta(days=retrain_after_days):
        # A run that the registry has for exactly these rows serves as well as a new one.
        run = md.latest_run(spark, model_inputs_from(training))
        append_by_name(run, f"{base}/training_runs", TRAINING_RUNS_DDL)
    else:
        run = runs.where(F.col("trainingtimestamp") == latest)
    model_id = run.first()["filelocation"].rstrip("/").split("/")[-2]
    date = date or next_slate_date(spark, tables_dir)
    if date is None:
        return spark.createDataFrame([], PREDICTIONS_DDL)
    return predict_slate(spark, tables_dir, date, model_id=model_id, predictions_path=f"{base}/predictions", training=training)
