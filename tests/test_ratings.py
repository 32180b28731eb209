import numpy as np
import pytest

from hoopcast.plans import ratings

from helpers import results_frame


def solved(games):
    """Qualities of one season by a dense solver."""
    teams = sorted({t for w, l, _ in games for t in (w, l)})
    at, a, b = {t: i for i, t in enumerate(teams)}, np.eye(len(teams)), np.zeros(len(teams))
    for w, l, margin in games:
        w, l = at[w], at[l]
        if w != l:
            a[[w, l], [w, l]] += 1
            a[[w, l], [l, w]] -= 1
            b[[w, l]] += margin, -margin
    return dict(zip(teams, np.linalg.solve(a, b)))


def made_up_season(rng, teams, n):
    return [(int(w), int(l), int(rng.integers(1, 40))) for w, l in (rng.choice(teams, 2, replace=False) for _ in range(n))]


def test_quality_solves_each_season(spark, scratch):
    rng = np.random.default_rng(4)
    seasons = {
        2001: made_up_season(rng, np.arange(60), 700),
        # Two groups that never meet, a chain, and a pair with a single game won by nine.
        2002: made_up_season(rng, np.arange(10), 40) + made_up_season(rng, np.arange(20, 50), 90) + [(i, i + 1, 20) for i in range(100, 130)] + [(200, 201, 9)],
    }
    games = [dict(season=s, daynum=i if i % 9 else None, wteamid=w, wscore=60 + m, lteamid=l, lscore=60, wloc="H", numot=i % 3, wfgm=i)
             for s, played in seasons.items() for i, (w, l, m) in enumerate(played)]
    folder = f"{scratch}/tables"
    (results_frame(spark, games + games[:5])).write.parquet(f"{folder}/game_results.parquet")
    got = ratings.team_quality(spark, folder).collect()
    for season, played in seasons.items():
        want, rows = solved(played), {r["teamid"]: r for r in got if r["season"] == season}
        assert rows.keys() == want.keys()
        assert {t: r["quality"] for t, r in rows.items()} == pytest.approx(want, abs=1e-3)
        assert all(r["games"] == sum(t in game[:2] for game in played) for t, r in rows.items())
    assert next(r["quality"] for r in got if r["teamid"] == 200) == pytest.approx(3, abs=1e-3)


def test_quality_of_no_games(spark):
    assert ratings.adjusted_quality(ratings.pair_margins(results_frame(spark, []))).count() == 0


def test_stability_is_null_for_few_teams_and_equal_means(spark, scratch):
    # Teams 1 to 4 meet twice in two seasons; field goals follow the team, other statistics never vary.
    games = [dict(season=s, daynum=d, wteamid=w, wscore=70 + w + s % 2, lteamid=l, lscore=60, wloc="N", wfgm=20 + w, lfgm=20 + l)
             for s in (2000, 2001) for d, (w, l) in enumerate([(1, 2), (3, 4), (1, 3), (2, 4)])]
    results_frame(spark, games + [dict(season=2002, daynum=1, wteamid=1, wscore=70, lteamid=2, lscore=60, wloc="N")]).write.parquet(f"{scratch}/game_results.parquet")
    got = {(r["season"], r["statistic"]): r for r in ratings.season_stat_stability(spark, scratch).collect()}
    assert {season for season, _ in got} == {2001, 2002}
    assert got[2001, "t1_fgmmean"]["correlation"] == pytest.approx(1) and got[2001, "t1_fgmmean"]["teams"] == 4
    assert got[2002, "t1_fgmmean"]["teams"] == 2 and got[2002, "t1_fgmmean"]["correlation"] is None
