"""Streaming jobs end with the batch result whatever the arrival order, and a
restart from the checkpoint neither loses nor doubles rows."""

import os

import pyarrow.parquet as pq

from hoopcast.plans import feed, history
from hoopcast.streaming import refresh
from hoopcast.testing import normalized


def same_rows(a, b):
    return normalized([tuple(r) for r in a.collect()]) == normalized([tuple(r) for r in b.select(*a.columns).collect()])


def split_into(src, folder, parts, start, stop, repeat_first=True):
    """Write row slices of a table as separate files, in reversed order, the
    first slice also repeated (a reload)."""
    table = pq.read_table(src)
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    for i in range(start, stop):
        k = parts - 1 - i
        piece = table.slice(bounds[k], bounds[k + 1] - bounds[k])
        pq.write_table(piece, os.path.join(folder, f"part-{i:03d}.parquet"))
        if repeat_first and i == start:
            pq.write_table(piece, os.path.join(folder, f"part-{i:03d}-again.parquet"))


def test_feed_stream_with_restart(spark, sf001, scratch):
    src = os.path.join(sf001, "team_boxscores.parquet")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    base = os.path.join(scratch, "out")
    split_into(src, landing, 6, 0, 3)
    refresh.feed_results_stream(spark, landing, base=base, files_per_trigger=1)
    split_into(src, landing, 6, 3, 6)
    out = refresh.feed_results_stream(spark, landing, base=base, files_per_trigger=1)
    assert same_rows(out, feed.feed_results(spark, sf001))
    # Sorting whole feed rows by season takes several times the memory.
    staged = spark.read.parquet(f"{base}/staged").columns
    assert "team_score" in staged and not {"team_logo", "team_display_name", "opponent_team_name"} & set(staged)


def test_training_stream_with_restart(spark, sf001, scratch):
    src = os.path.join(sf001, "game_results.parquet")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    base = os.path.join(scratch, "out")
    split_into(src, landing, 5, 0, 2)
    refresh.training_refresh_stream(spark, landing, base=base, files_per_trigger=1)
    split_into(src, landing, 5, 2, 5)
    out = refresh.training_refresh_stream(spark, landing, base=base, files_per_trigger=2)
    assert same_rows(out, history.create_training_data(spark, sf001))


def test_season_means_stream_with_restart(spark, sf001, scratch):
    src = os.path.join(sf001, "game_results.parquet")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    base = os.path.join(scratch, "out")
    split_into(src, landing, 4, 0, 2)
    refresh.season_means_stream(spark, landing, base=base, files_per_trigger=1)
    split_into(src, landing, 4, 2, 4)
    out = refresh.season_means_stream(spark, landing, base=base, files_per_trigger=1)
    snap = out.where("season = 2024").drop("games")
    assert same_rows(snap, history.season_means_snapshot(spark, sf001))
    # Of the rows seen so far, the state holds hashes only.
    seen = spark.read.format("statestore").option("operatorId", 1).load(f"{base}/_checkpoint")
    assert seen.select("key.*").columns == ["row_hash_1", "row_hash_2"]
    games = spark.read.parquet(src).where("gender = 'M'").distinct()
    assert seen.count() == games.count()


def test_row_hashes_tell_nulls_apart(spark):
    rows = spark.createDataFrame([(1, None, 2), (1, 2, None), (None, 1, 2), (1, 2, 2), (None, None, None), (1, 2, None)], "a int, b int, c int")
    assert rows.select(*refresh.row_hashes(rows).values()).distinct().count() == 5
