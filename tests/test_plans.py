"""Physical plans stay in the JVM, keep windows partitioned and push filters
to the scan."""

import pytest

from hoopcast.plans import feed, history


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark, sf001):
    plan = physical(history.create_training_data(spark, sf001, "W"))
    assert "PushedFilters: [IsNotNull(gender), EqualTo(gender,W)" in plan


def test_feature_windows_are_partitioned_by_team_season(spark, sf001):
    plan = physical(history.season_to_date_means(spark, sf001))
    assert "windowspecdefinition(season" in plan and "t1_teamid" in plan


def test_anomalies_shuffle_once(spark, sf001):
    plan = physical(feed.boxscore_game_anomalies(spark, sf001))
    assert plan.count("Exchange") == 1
