"""The training table equals a brute-force computation on random small
results tables, including double-headers, NULL days, unknown venues and
exact repeats."""

import math

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from hoopcast.operators.features import TRAINING_FEATURES, training_rows
from hoopcast.operators.games import mirror_results, distinct_rows
from hoopcast.schemas import OPP_MEAN_STATS, OWN_MEAN_STATS

from helpers import results_frame

game = st.builds(
    lambda teams, day, scores, loc, fgm: dict(
        season=2001, daynum=day, wteamid=teams[0], lteamid=teams[1],
        wscore=max(scores), lscore=min(scores), wloc=loc, wfgm=fgm[0], lfgm=fgm[1],
    ),
    st.lists(st.integers(1, 5), min_size=2, max_size=2, unique=True),
    st.one_of(st.none(), st.integers(0, 40)),
    st.lists(st.integers(40, 100), min_size=2, max_size=2),
    st.sampled_from(["H", "A", "N", "X", None]),
    st.lists(st.one_of(st.none(), st.integers(10, 40)), min_size=2, max_size=2),
)


def brute_force(games):
    rows = []
    seen = set()
    for g in games:
        key = tuple(sorted(g.items(), key=lambda kv: kv[0]))
        if key in seen:
            continue
        seen.add(key)
        code = {"H": 1, "A": -1, "N": 0}.get(g["wloc"])
        for t1, t2, s1, s2, f1, f2, loc in (
            (g["wteamid"], g["lteamid"], g["wscore"], g["lscore"], g["wfgm"], g["lfgm"], code),
            (g["lteamid"], g["wteamid"], g["lscore"], g["wscore"], g["lfgm"], g["wfgm"], None if code is None else -code),
        ):
            rows.append(dict(day=g["daynum"], t1=t1, t2=t2, s1=s1, s2=s2, f1=f1, f2=f2, loc=loc))
    rows = [r for r in rows if r["day"] is not None]

    def feats(team, day):
        hist = [r for r in rows if r["t1"] == team and r["day"] < day]
        fg = [r["f1"] for r in hist if r["f1"] is not None]
        pd = [r["s1"] - r["s2"] for r in hist]
        opp = [r["f2"] for r in hist if r["f2"] is not None]
        recent = [r for r in rows if r["t1"] == team and day - 14 <= r["day"] <= day - 1]
        ratio = sum(1 for r in recent if r["s1"] > r["s2"]) / len(recent) if recent else None
        mean = lambda xs: sum(xs) / len(xs) if xs else None
        return mean(fg), mean(pd), mean(opp), ratio

    out = []
    for r in rows:
        out.append((r["day"], r["loc"], r["t1"], r["t2"], r["s1"], r["s2"]) + feats(r["t1"], r["day"]) + feats(r["t2"], r["day"]))
    return sorted(out, key=repr)


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow],
          phases=[Phase.explicit, Phase.reuse, Phase.generate], database=None)
@given(st.lists(game, min_size=1, max_size=12).flatmap(lambda gs: st.just(gs + gs[:1])))
def test_training_rows_match_brute_force(spark, games):
    df = results_frame(spark, games)
    got = training_rows(mirror_results(distinct_rows(df)), ["gender", "season"]).collect()
    mine = sorted(
        (
            (r["daynum"], r["location"], r["t1_teamid"], r["t2_teamid"], r["t1_score"], r["t2_score"],
             r["t1_fgmmean"], r["t1_pointdiffmean"], r["t1_opponent_fgmmean"], r["t1_win_ratio_14d"],
             r["t2_fgmmean"], r["t2_pointdiffmean"], r["t2_opponent_fgmmean"], r["t2_win_ratio_14d"])
            for r in got
        ),
        key=repr,
    )
    want = brute_force(games)
    assert len(mine) == len(want)
    for a, b in zip(sorted(mine, key=lambda t: repr(t[:6])), sorted(want, key=lambda t: repr(t[:6]))):
        assert a[:6] == b[:6]
        assert all(close(x, y) for x, y in zip(a[6:], b[6:])), (a, b)
    assert set(TRAINING_FEATURES) >= {f"t1_{s}mean" for s in OWN_MEAN_STATS}
    assert set(TRAINING_FEATURES) >= {f"t1_opponent_{s}mean" for s in OPP_MEAN_STATS}
