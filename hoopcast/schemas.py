"""Fixed schemas and the statistic lists every feature job is generated from.

Sources are always read with these schemas (never inferred), so a drifted
file fails at read time instead of silently changing a column type.
"""

from __future__ import annotations

# Box statistics of one side of a game, in results-file order.
BOX_STATS = ["fgm", "fga", "fgm3", "fga3", "ftm", "fta", "or", "dr", "ast", "to", "stl", "blk", "pf"]

# Statistics averaged for the team itself and for what its opponents made.
# Own means include fouls but not blocks; opponent means the reverse.
OWN_MEAN_STATS = ["fgm", "fga", "fgm3", "fga3", "or", "ast", "to", "stl", "pf"]
OPP_MEAN_STATS = ["fgm", "fga", "fgm3", "fga3", "or", "ast", "to", "stl", "blk"]

# Feed column behind each short statistic name.
FEED_STAT_COLUMNS = {
    "fgm": "field_goals_made",
    "fga": "field_goals_attempted",
    "fgm3": "three_point_field_goals_made",
    "fga3": "three_point_field_goals_attempted",
    "ftm": "free_throws_made",
    "fta": "free_throws_attempted",
    "or": "offensive_rebounds",
    "dr": "defensive_rebounds",
    "ast": "assists",
    "to": "turnovers",
    "stl": "steals",
    "blk": "blocks",
    "pf": "fouls",
}

# Feed columns that the older vintage (before the 2024 season) lacks.
NEW_FEED_COLUMNS = ["fast_break_points", "points_in_paint", "turnover_points"]
FIRST_SEASON_WITH_NEW_COLUMNS = 2024

FEED_PCT_COLUMNS = ["field_goal_pct", "free_throw_pct", "three_point_field_goal_pct"]


def mean_names(prefix: str) -> list[str]:
    """The 19 point-in-time mean columns of one side, in training-table order:
    own means, the point-margin mean, then opponent means."""
    return (
        [f"{prefix}_{s}mean" for s in OWN_MEAN_STATS]
        + [f"{prefix}_pointdiffmean"]
        + [f"{prefix}_opponent_{s}mean" for s in OPP_MEAN_STATS]
    )


def model_mean_names(prefix: str) -> list[str]:
    """The same 19 means in model-input order: point-margin mean last."""
    return (
        [f"{prefix}_{s}mean" for s in OWN_MEAN_STATS]
        + [f"{prefix}_opponent_{s}mean" for s in OPP_MEAN_STATS]
        + [f"{prefix}_pointdiffmean"]
    )


# The 42 model inputs in their fixed order.
MODEL_FEATURES = (
    model_mean_names("t1")
    + model_mean_names("t2")
    + ["t1_win_ratio_14d", "t2_win_ratio_14d", "daynum", "location"]
)

_RESULT_STATS_DDL = ", ".join(f"w{s} INT" for s in BOX_STATS) + ", " + ", ".join(
    f"l{s} INT" for s in BOX_STATS
)

# Historical results: one row per game, winner and loser side by side.
GAME_RESULTS_DDL = (
    "season INT, daynum INT, wteamid INT, wscore INT, lteamid INT, lscore INT, wloc STRING, numot INT, "
    + _RESULT_STATS_DDL
    + ", gender STRING, phase STRING"
)

# Results layout produced from the per-team feed (keeps the game key).
FEED_RESULTS_DDL = (
    "game_id BIGINT, season INT, daynum INT, wteamid INT, wscore INT, lteamid INT, lscore INT, "
    "wloc STRING, numot INT, " + _RESULT_STATS_DDL
)

_TEAM_TEXT = [
    "uid", "slug", "location", "name", "abbreviation", "display_name",
    "short_display_name", "color", "alternate_color", "logo",
]

# Per-team box-score feed: one row per team and game.
TEAM_BOXSCORES_DDL = ", ".join(
    [
        "game_id BIGINT", "season INT", "season_type INT", "game_date DATE",
        "game_date_time TIMESTAMP_NTZ", "team_id INT",
    ]
    + [f"team_{c} STRING" for c in _TEAM_TEXT]
    + [
        "team_home_away STRING", "team_score INT", "team_winner BOOLEAN", "assists INT",
        "blocks INT", "defensive_rebounds INT", "fast_break_points INT", "field_goal_pct DOUBLE",
        "field_goals_made INT", "field_goals_attempted INT", "flagrant_fouls INT", "fouls INT",
        "free_throw_pct DOUBLE", "free_throws_made INT", "free_throws_attempted INT",
        "largest_lead STRING", "offensive_rebounds INT", "points_in_paint INT", "steals INT",
        "team_turnovers INT", "technical_fouls INT", "three_point_field_goal_pct DOUBLE",
        "three_point_field_goals_made INT", "three_point_field_goals_attempted INT",
        "total_rebounds INT", "total_technical_fouls INT", "total_turnovers INT",
        "turnover_points INT", "turnovers INT", "opponent_team_id INT",
    ]
    + [f"opponent_team_{c} STRING" for c in _TEAM_TEXT]
    + ["opponent_team_score INT"]
)

_SIDE = (
    "id INT, uid STRING, location STRING, name STRING, abbreviation STRING, display_name STRING, "
    "short_display_name STRING, color STRING, alternate_color STRING, is_active BOOLEAN, "
    "venue_id INT, logo STRING, conference_id INT, score INT, winner BOOLEAN, "
    "current_rank DOUBLE, linescores STRING, records STRING"
)


def _side(prefix: str) -> str:
    return ", ".join(f"{prefix}_{part.strip()}" for part in _SIDE.split(","))


# Schedule feed: one row per game snapshot (85 columns as delivered).
GAME_SCHEDULE_DDL = ", ".join(
    [
        "id BIGINT, uid STRING, date STRING, attendance DOUBLE, time_valid BOOLEAN, "
        "neutral_site BOOLEAN, conference_competition BOOLEAN, play_by_play_available BOOLEAN, "
        "recent BOOLEAN, start_date TIMESTAMP, notes_type STRING, notes_headline STRING, "
        "broadcast_market STRING, broadcast_name STRING, type_id INT, type_abbreviation STRING, "
        "venue_id INT, venue_full_name STRING, venue_address_city STRING, "
        "venue_address_state STRING, venue_capacity DOUBLE, venue_indoor BOOLEAN, "
        "status_clock DOUBLE, status_display_clock STRING, status_period DOUBLE, "
        "status_type_id INT, status_type_name STRING, status_type_state STRING, "
        "status_type_completed BOOLEAN, status_type_description STRING, "
        "status_type_detail STRING, status_type_short_detail STRING, "
        "format_regulation_periods DOUBLE",
        _side("home"),
        _side("away"),
        "game_id BIGINT, season INT, season_type INT, status_type_alt_detail STRING, "
        "tournament_id INT, groups_id INT, groups_name STRING, groups_short_name STRING, "
        "groups_is_conference BOOLEAN, game_json BOOLEAN, game_json_url STRING, "
        "game_date_time TIMESTAMP, game_date DATE, pbp BOOLEAN, team_box BOOLEAN, "
        "player_box BOOLEAN",
    ]
)

TOURNEY_SEEDS_DDL = "tournament STRING, seed STRING, teamid INT, pos INT"
TOURNEY_SLOTS_DDL = "season INT, slot STRING, strongseed STRING, weakseed STRING"

TRAINING_RUNS_DDL = (
    "trainingtimestamp TIMESTAMP_NTZ, filelocation STRING, iterationcounts INT, valmae DOUBLE, "
    "trainingexamples INT"
)
PREDICTIONS_DDL = (
    "t1_teamid INT, t2_teamid INT, pred_spread DOUBLE, season INT, daynum BIGINT, id BIGINT, "
    "game_id BIGINT, home_display_name STRING, away_display_name STRING"
)

# The log that daily prediction runs append to: the run, then the predictions table's columns.
PREDICTION_LOG_DDL = "run_id BIGINT, run_time TIMESTAMP, model_id STRING, slate_date DATE, " + PREDICTIONS_DDL

SOURCE_SCHEMAS = {
    "game_results": GAME_RESULTS_DDL,
    "team_boxscores": TEAM_BOXSCORES_DDL,
    "game_schedule": GAME_SCHEDULE_DDL,
    "tourney_seeds": TOURNEY_SEEDS_DDL,
    "tourney_slots": TOURNEY_SLOTS_DDL,
    "prediction_log": PREDICTION_LOG_DDL,
}
