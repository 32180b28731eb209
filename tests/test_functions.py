import datetime as dt

import pytest

from hoopcast.functions import columns as c
from hoopcast.operators import metrics


def one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_day_numbers_cross_midnight(spark):
    rows = [(dt.datetime(2023, 11, 6, 16, 0, tzinfo=dt.timezone.utc), dt.datetime(2023, 11, 7, 1, 0, tzinfo=dt.timezone.utc))]
    df = spark.createDataFrame(rows, "start timestamp, game timestamp")
    r = df.select(
        c.calendar_daynum(c.utc_date("game"), c.utc_date("start")).alias("cal"),
        c.elapsed_daynum("game", "start").alias("el"),
    ).first()
    assert (r["cal"], r["el"]) == (1, 0)


def test_location_and_flags(spark):
    assert one(spark, c.schedule_location("n"), "n boolean", [(None,), (True,), (False,)]) == [1, 0, 1]
    assert one(spark, c.win_flag("m"), "m int", [(0,), (None,), (3,), (-2,)]) == [0, 0, 1, 0]
    assert one(spark, c.venue_letter("h"), "h string", [("home",), ("away",), ("neutral",), (None,)]) == ["H", "A", "N", "N"]


def test_clip_bucket_rounds(spark):
    assert one(spark, c.clip("x", -25, 25), "x double", [(None,), (-40.0,), (40.0,), (3.5,)]) == [None, -25.0, 25.0, 3.5]
    assert one(spark, c.margin_bucket("x"), "x double", [(-1.7,), (-0.9,), (0.9,), (1.7,)]) == [-1, 0, 0, 1]
    assert one(spark, c.final_rounds("b"), "b int", [(0,), (19,), (20,), (100,)]) == [0, 19, 21, 105]


def test_cauchy_terms(spark):
    df = spark.createDataFrame([(0.0, 0.0), (100.0, 0.0)], "p double, l double")
    r = df.select(c.cauchy_gradient("p", "l").alias("g"), c.cauchy_hessian("p", "l").alias("h")).collect()
    assert r[0]["g"] == 0 and r[0]["h"] == pytest.approx(1.0)
    assert r[1]["g"] == pytest.approx(99.960016, abs=1e-6) and r[1]["h"] == pytest.approx(0.998801, abs=1e-6)


def test_hashed_draw_matches_known_key(spark):
    df = spark.createDataFrame([("0", "M", 1, "R1W1")], "k string, t string, b int, s string")
    u = df.select(c.uniform_draw("k", "t", "b", "s")).first()[0]
    assert u == pytest.approx(4220947942 / 2**32)
    assert round(u, 6) == 0.982766


def test_matchup_id_round_trip(spark):
    df = spark.createDataFrame([(2024, 1101, 1345)], "s int, a int, b int")
    r = df.select(c.matchup_id("s", "a", "b").alias("id")).select(*c.split_matchup_id("id")).first()
    assert tuple(r) == (2024, 1101, 1345)
    assert df.select(c.matchup_id("s", "a", "b")).first()[0] == "2024_1101_1345"


def test_margin_summary_interpolates(spark):
    df = spark.createDataFrame([("M", float(v)) for v in (1, 2, 3, 4)], "gender string, label double")
    r = metrics.margin_summary(df, ["gender"]).first()
    assert (r["q25"], r["q50"], r["q75"]) == (1.75, 2.5, 3.25)
    assert r["n"] == 4 and r["std"] == pytest.approx(1.2909944)


def test_log_loss_example(spark):
    points = spark.createDataFrame([(0, 0.0, 1), (0, 1.0, 0)], "member int, pred double, won int")
    fits = spark.createDataFrame([(0, 0.8, -0.4, 0.0, 0.0, 2)], "member int, c0 double, c1 double, c2 double, c3 double, n_points bigint")
    r = metrics.log_loss_by_member(points, fits).first()
    assert r["log_loss_raw"] == pytest.approx(0.366985, abs=1e-6)


def test_calibration_points_keep_last_tied_label(spark):
    rows = [(0, 25.0, 1, 1), (0, 25.0, 1, 2), (0, 25.0, 0, 3)]
    df = spark.createDataFrame(rows, "member int, pred double, won int, ord int")
    r = metrics.calibration_points(df, ["ord"]).collect()
    assert len(r) == 1 and r[0]["won"] == 0 and r[0]["n_tied"] == 3


def test_cubic_fit_matches_least_squares(spark):
    import numpy as np

    xs = np.linspace(-25, 25, 41)
    ys = (xs > 3).astype(int)
    rows = [(1, float(x), int(y)) for x, y in zip(xs, ys)]
    fit = metrics.fit_cubic(spark.createDataFrame(rows, "member int, pred double, won int")).first()
    want = np.polyfit(xs, ys, 3)[::-1]
    got = [fit["c0"], fit["c1"], fit["c2"], fit["c3"]]
    assert got == pytest.approx(list(want), rel=1e-6, abs=1e-9)
    few = spark.createDataFrame([(2, 1.0, 1), (2, 2.0, 0), (2, 3.0, 1)], "member int, pred double, won int")
    assert metrics.fit_cubic(few).first()["c0"] is None


def test_combine_and_sort_helpers(spark):
    from hoopcast.operators.games import combine, preview, tag_and_combine

    a = spark.createDataFrame([(1, 2)], "x int, y int")
    b = spark.createDataFrame([(3,)], "x int")
    both = combine(a, b).orderBy("x").collect()
    assert [tuple(r) for r in both] == [(1, 2), (3, None)]
    tagged = tag_and_combine({"M": b, "W": b}).orderBy("tournament").collect()
    assert [r["tournament"] for r in tagged] == ["M", "W"]
    scored = spark.createDataFrame([(2.0, 1), (1.0, 2), (2.0, 0)], "pred double, k int")
    assert [r["k"] for r in metrics.by_prediction(scored, ["k"]).collect()] == [2, 0, 1]
    assert [r["k"] for r in preview(scored, ["pred", "k"], 2).collect()] == [2, 0]
