"""Run one job over a folder of source tables and write its result.

    python -m hoopcast JOB TABLES_DIR OUTPUT [--format parquet|csv] [--param name=value ...]
    python -m hoopcast --list

The output path must not exist yet; jobs that keep their own tables (loads,
model runs, streams) also write those under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from hoopcast.plans import audits, evaluation, feed, forecasts, history, loads, ratings, schedule, tournament
from hoopcast.session import build_session
from hoopcast.streaming import refresh

JOBS = {
    "load_game_results": loads.load_game_results,
    "load_team_boxscores": feed.load_team_boxscores,
    "load_game_schedule": schedule.load_game_schedule,
    "load_tourney_seeds": loads.load_tourney_seeds,
    "initialize_datasets": loads.initialize_datasets,
    "load_delivered_files": loads.load_delivered_files,
    "source_quality_report": schedule.source_quality_report,
    "reciprocal_results": history.reciprocal_results,
    "game_days": history.game_days,
    "season_to_date_means": history.season_to_date_means,
    "recent_form_14d": history.recent_form_14d,
    "recent_form_open_ended": history.recent_form_open_ended,
    "create_training_data": history.create_training_data,
    "season_last_day": history.season_last_day,
    "season_means_snapshot": history.season_means_snapshot,
    "closing_form_14d": history.closing_form_14d,
    "feed_to_results": feed.feed_to_results,
    "season_start_dates": feed.season_start_dates,
    "boxscore_game_anomalies": feed.boxscore_game_anomalies,
    "build_training_data": feed.build_training_data,
    "model_inputs": feed.model_inputs,
    "training_example_count": feed.training_example_count,
    "last_game_day_before": feed.last_game_day_before,
    "team_features_as_of": feed.team_features_as_of,
    "games_on_date": schedule.games_on_date,
    "slate_features": schedule.slate_features,
    "schedule_features_as_of": schedule.schedule_features_as_of,
    "daynum_alignment": schedule.daynum_alignment,
    "tournament_field": tournament.tournament_field,
    "all_pairs": tournament.all_pairs,
    "matchup_features": tournament.matchup_features,
    "main_draw_slots": tournament.main_draw_slots,
    "team_quality": ratings.team_quality,
    "season_stat_stability": ratings.season_stat_stability,
    "boxscore_reconciliation": audits.boxscore_reconciliation,
    "predictions_history": audits.predictions_history,
    "prediction_scorecard": audits.prediction_scorecard,
    "margin_summary": evaluation.margin_summary,
    "margin_quantiles_approx": evaluation.margin_quantiles_approx,
    "fold_assignment": forecasts.fold_assignment,
    "cross_validation_curves": forecasts.cross_validation_curves,
    "cv_round_selection": forecasts.cv_round_selection,
    "train_margin_models": forecasts.train_margin_models,
    "predict_slate": forecasts.predict_slate,
    "backtest_daily_spreads": forecasts.backtest_daily_spreads,
    "out_of_fold_predictions": forecasts.out_of_fold_predictions,
    "fit_calibrators": forecasts.fit_calibrators,
    "tournament_pair_predictions": forecasts.tournament_pair_predictions,
    "tournament_submission": forecasts.tournament_submission,
    "tournament_backtest": forecasts.tournament_backtest,
    "daily_refresh": forecasts.daily_refresh,
    "stream_feed_to_results": refresh.stream_feed_to_results,
    "stream_season_means": refresh.stream_season_means,
    "stream_training_refresh": refresh.stream_training_refresh,
}


def _value(text: str):
    if "," in text:
        return [_value(part) for part in text.split(",") if part]
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m hoopcast", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--param", action="append", default=[], help="name=value passed to the job; commas separate the values of a list, as in seasons=2023,2024")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.tables_dir or not args.output:
        parser.error("give a known JOB, TABLES_DIR and OUTPUT (see --list)")
    params = dict(p.split("=", 1) for p in args.param)
    values = {k: _value(v) for k, v in params.items()}
    if isinstance(values.get("seasons"), int):
        values["seasons"] = [values["seasons"]]
    spark = build_session(f"hoopcast-{args.job}")
    df = JOBS[args.job](spark, args.tables_dir, **values)
    writer = df.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
