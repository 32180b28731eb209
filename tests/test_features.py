import pytest
from pyspark.sql import functions as F
from hoopcast.operators import features as feat
from hoopcast.operators.games import mirror_results, reciprocal_results
from hoopcast.plans.history import closing_form, snapshot_means

from helpers import FIVE_GAMES, results_frame


def team1(df):
    return {r["daynum"]: r for r in df.where("t1_teamid = 1").collect()}


def test_mirror_doubles_rows_and_balances(spark):
    games = results_frame(spark, FIVE_GAMES + [FIVE_GAMES[0]])  # one exact repeat
    m = reciprocal_results(games)
    assert m.count() == 10
    sums = m.groupBy("season", "daynum", F.least("t1_teamid", "t2_teamid"), F.greatest("t1_teamid", "t2_teamid")).agg(
        F.sum("pointdiff").alias("d"), F.sum("location").alias("l")
    )
    assert sums.where("d <> 0 or l <> 0").count() == 0


def test_location_codes_and_unknown_venue(spark):
    odd = results_frame(spark, [dict(season=2000, daynum=3, wteamid=7, wscore=60, lteamid=8, lscore=50, wloc="X"),
                                dict(season=2000, daynum=4, wteamid=7, wscore=60, lteamid=8, lscore=50, wloc="h"),
                                dict(season=2000, daynum=5, wteamid=7, wscore=60, lteamid=8, lscore=50, wloc="A")])
    rows = {(r["daynum"], r["t1_teamid"]): r["location"] for r in mirror_results(odd).collect()}
    assert rows[(3, 7)] is None and rows[(3, 8)] is None
    assert rows[(4, 7)] is None
    assert rows[(5, 7)] == -1 and rows[(5, 8)] == 1


def test_season_to_date_and_form_windows(spark):
    m = mirror_results(results_frame(spark, FIVE_GAMES))
    means = team1(feat.season_to_date_means(m))
    assert means[1]["t1_fgmmean"] is None and means[1]["t1_pointdiffmean"] is None
    assert means[5]["t1_fgmmean"] == 25 and means[5]["t1_pointdiffmean"] == 10
    assert means[19]["t1_fgmmean"] == 26 and means[19]["t1_pointdiffmean"] == 2.5
    assert means[20]["t1_fgmmean"] == 25 and means[20]["t1_pointdiffmean"] == pytest.approx(2.25)
    recent = team1(feat.win_ratio_14d(m))
    assert recent[1]["win_ratio_14d"] is None
    assert recent[5]["win_ratio_14d"] == 1.0
    assert recent[19]["win_ratio_14d"] == 0.0
    assert recent[20]["win_ratio_14d"] == 0.5
    open_ended = team1(feat.win_ratio_14d(m, open_ended=True))
    assert open_ended[1]["win_ratio_14d"] == pytest.approx(0.6)
    assert open_ended[5]["win_ratio_14d"] == pytest.approx(0.6)
    assert open_ended[19]["win_ratio_14d"] == pytest.approx(0.5)
    assert open_ended[20]["win_ratio_14d"] == pytest.approx(2 / 3)


def test_training_rows_keep_every_game_and_share_day_features(spark):
    m = mirror_results(results_frame(spark, FIVE_GAMES))
    rows = feat.training_rows(m, ["gender", "season"])
    assert rows.count() == 10
    day19 = rows.where("t1_teamid = 1 and daynum = 19").collect()
    assert len(day19) == 2
    assert {r["location"] for r in day19} == {0, -1}
    assert all(r["t1_fgmmean"] == 26 for r in day19)


def test_warmup_cut_after_windows(spark):
    m = mirror_results(results_frame(spark, FIVE_GAMES))
    rows = feat.training_rows(m, ["gender", "season"], min_day=20)
    r = rows.where("t1_teamid = 1").collect()
    assert len(r) == 1 and r[0]["t1_fgmmean"] == 25


def test_null_team_and_day_rows(spark):
    games = FIVE_GAMES + [dict(season=2000, daynum=None, wteamid=1, wscore=99, lteamid=2, lscore=1, wloc="H")]
    m = mirror_results(results_frame(spark, games))
    rows = feat.training_rows(m, ["gender", "season"])
    assert rows.count() == 10
    snap = {r["t1_teamid"]: r for r in snapshot_means(m).collect()}
    assert snap[1]["t1_pointdiffmean"] == pytest.approx((10 - 5 + 6 - 2 + 40 + 98) / 6)


def test_snapshot_and_closing_form(spark):
    m = mirror_results(results_frame(spark, FIVE_GAMES))
    snap = {r["t1_teamid"]: r for r in snapshot_means(m).collect()}
    assert snap[1]["t1_fgmmean"] == 27
    assert snap[1]["t1_pointdiffmean"] == pytest.approx(9.8)
    form = {r["t1_teamid"]: r["win_ratio_14d"] for r in closing_form(m).collect()}
    assert form[1] == pytest.approx(2 / 3)


def test_features_do_not_depend_on_later_games(spark):
    base = mirror_results(results_frame(spark, FIVE_GAMES))
    more = mirror_results(results_frame(spark, FIVE_GAMES + [
        dict(season=2000, daynum=19, wteamid=1, wscore=100, lteamid=4, lscore=40, wloc="H")]))
    a = team1(feat.team_day_features(base, ["season"]))
    b = team1(feat.team_day_features(more, ["season"]))
    for d in (1, 5, 19):
        assert a[d]["t1_fgmmean"] == b[d]["t1_fgmmean"]
        assert a[d]["t1_win_ratio_14d"] == b[d]["t1_win_ratio_14d"]
