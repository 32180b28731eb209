"""Small results tables built by the tests."""

from hoopcast.schemas import BOX_STATS, GAME_RESULTS_DDL

COLUMNS = [c.split(" ")[0] for c in GAME_RESULTS_DDL.split(", ")]


def results_frame(spark, games):
    """games: dicts with season, daynum, wteamid, wscore, lteamid, lscore,
    wloc and optional wfgm / lfgm; other statistics are fixed values."""
    rows = []
    for g in games:
        row = {c: None for c in COLUMNS}
        row.update({"numot": 0, "gender": "M", "phase": "regular"})
        for s in BOX_STATS:
            row[f"w{s}"] = 10
            row[f"l{s}"] = 5
        row.update(g)
        rows.append(tuple(row[c] for c in COLUMNS))
    return spark.createDataFrame(rows, GAME_RESULTS_DDL)


# Five games in one season; team 1 plays twice on day 19, and day 5 sits
# exactly on day 19's 14-day boundary.
FIVE_GAMES = [
    dict(season=2000, daynum=1, wteamid=1, wscore=70, lteamid=2, lscore=60, wloc="H", wfgm=25, lfgm=20),
    dict(season=2000, daynum=5, wteamid=3, wscore=80, lteamid=1, lscore=75, wloc="A", wfgm=30, lfgm=27),
    dict(season=2000, daynum=19, wteamid=1, wscore=66, lteamid=3, lscore=60, wloc="N", wfgm=23, lfgm=22),
    dict(season=2000, daynum=19, wteamid=2, wscore=72, lteamid=1, lscore=70, wloc="H", wfgm=26, lfgm=25),
    dict(season=2000, daynum=20, wteamid=1, wscore=90, lteamid=2, lscore=50, wloc="H", wfgm=35, lfgm=18),
]
