"""Model jobs with few boosting rounds: columns, keys and reuse of what was trained."""

import pytest

from hoopcast.plans import forecasts, loads

GAME_DAY = "2024-02-19"  # two games


def test_folds_do_not_follow_the_shuffle_setting(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    first = forecasts.fold_assignment(spark, sf001).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        assert sorted(map(str, forecasts.fold_assignment(spark, sf001).collect())) == sorted(map(str, first))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
