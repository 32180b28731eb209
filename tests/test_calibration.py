"""Calibrated probabilities and the reliability table against values worked out by hand."""

import pytest

from hoopcast.operators import metrics

FITS = [(0, 0.5, 0.02, 0.0, 0.0, 9), (1, 0.5, 0.01, 0.001, 0.0, 9)]


@pytest.fixture()
def fits(spark):
    return spark.createDataFrame(FITS, "member int, c0 double, c1 double, c2 double, c3 double, n_points long")


def test_win_probability_clips_each_member_before_the_mean(spark, fits):
    margins = spark.createDataFrame(
        [("a", 0, 10.0), ("a", 1, 10.0), ("b", 0, 40.0), ("b", 1, -40.0), ("c", 0, -30.0), ("c", 1, 0.0)], "id string, member int, margin double")
    got = {r["id"]: r["pred"] for r in metrics.win_probability(margins, fits, ["id"], 25).collect()}
    assert got == {
        "a": pytest.approx((0.7 + 0.7) / 2),
        # 0.5 + 0.02 * 25 is 1.0, clipped to 0.975; 0.5 - 0.25 + 0.625 is 0.875.
        "b": pytest.approx((0.975 + 0.875) / 2),
        "c": pytest.approx((0.025 + 0.5) / 2),
    }


def test_reliability_by_member_and_bucket(spark, fits):
    scored = spark.createDataFrame(
        [(0, 5.0, 1), (0, 5.0, 0), (0, 5.0, 1), (0, -5.0, 0), (1, 5.0, 0), (0, 30.0, 1)], "member int, pred double, won int")
    rows = metrics.reliability(scored, fits).collect()
    got = sorted((r["member"], round(r["mean_prob"], 9), round(r["win_rate"], 9), r["n"]) for r in rows)
    assert got == [(0, 0.4, 0.0, 1), (0, 0.6, 0.666666667, 3), (0, 0.975, 1.0, 1), (1, 0.575, 0.0, 1)]
    assert len({r["bucket"] for r in rows if r["member"] == 0}) == 3
