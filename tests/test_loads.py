import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from hoopcast.plans import loads

from helpers import FIVE_GAMES, results_frame


def test_results_load_quarantines_and_replaces(spark, scratch):
    games = FIVE_GAMES + [FIVE_GAMES[0],
                          dict(season=2000, daynum=7, wteamid=5, wscore=60, lteamid=6, lscore=60, wloc="H"),
                          dict(season=2000, daynum=8, wteamid=5, wscore=70, lteamid=5, lscore=60, wloc="H")]
    folder = os.path.join(scratch, "tables")
    results_frame(spark, games).write.parquet(os.path.join(folder, "game_results.parquet"))
    out, quarantine = os.path.join(scratch, "results"), os.path.join(scratch, "quarantine")
    first = loads.load_game_results(spark, folder, out, quarantine).count()
    second = loads.load_game_results(spark, folder, out, quarantine).count()
    assert first == second == 5
    assert spark.read.parquet(quarantine).count() == 2


def test_results_load_from_delivered_files(spark, sf001, scratch):
    from hoopcast.sources.files import RESULTS_FILES
    from hoopcast.sources.tables import read_game_results

    delivery = os.path.join(scratch, "delivery")
    for name, (gender, phase) in RESULTS_FILES.items():
        part = read_game_results(spark, sf001).where((F.col("gender") == gender) & (F.col("phase") == phase))
        part.drop("gender", "phase").write.option("header", True).csv(os.path.join(delivery, name))
    from_files = loads.load_game_results(spark, scratch, os.path.join(scratch, "a"), os.path.join(scratch, "qa"), csv_dir=delivery)
    from_table = loads.load_game_results(spark, sf001, os.path.join(scratch, "b"), os.path.join(scratch, "qb"))
    assert from_files.count() == from_table.count() > 0
    assert from_files.exceptAll(from_table).isEmpty()


def delivery(folder, results, seeds=("M,W01,1101", "M,X01,1102"), slots=("2023,R1W1,W01,W16",)):
    """Write a made-up delivery; ``results`` are lines of the men's regular seasons."""
    from hoopcast.sources import files

    head = ",".join(part.split()[0] for part in files.RESULTS_FILE_DDL.split(", "))
    os.makedirs(folder)
    for name in files.RESULTS_FILES:
        with open(os.path.join(folder, name), "w") as out:
            out.write("\n".join([head, *(results if name.startswith("MRegular") else [])]) + "\n")
    for name, head, lines in ((files.SEEDS_FILE, "Tournament,Seed,TeamID", seeds), (files.SLOTS_FILE, "Season,Slot,StrongSeed,WeakSeed", slots)):
        with open(os.path.join(folder, name), "w") as out:
            out.write("\n".join([head, *lines]) + "\n")


def test_malformed_lines_are_kept_apart(spark, scratch):
    line = lambda season, day, stats=",".join(["7"] * 26): f"{season},{day},1101,80,1102,70,H,0,{stats}"
    good = [line(2022, 1), line(2022, 1), line(2023, ""), line(2023, 5, "," * 25)]
    bad = [line(2022, 2) + ",9", line(2022, 3)[:-2], line(2022, "x"), line(2022, 4, "7.5," + ",".join(["7"] * 25)), line("20 22", 1)]
    first, base = os.path.join(scratch, "first"), os.path.join(scratch, "tables")
    delivery(first, good + bad, seeds=["M,W01,1101", "M,W02,x", "M,W03,1103"], slots=["2023,R1W1,W01,W16", "2023,R1W2,W02"])
    loaded = loads.load_delivered_files(spark, first, warehouse=base)
    assert sorted((r["season"], r["daynum"], r["wfgm"]) for r in loaded.collect() if r["daynum"]) == [(2022, 1, 7), (2023, 5, None)] and loaded.count() == 3
    kept = [tuple(r) for r in spark.read.parquet(f"{base}/malformed_lines").collect()]
    assert sorted(kept) == sorted([("game_results", x) for x in bad] + [("tourney_seeds", "M,W02,x"), ("tourney_slots", "2023,R1W2,W02")])
    assert sorted((r["seed"], r["pos"]) for r in spark.read.parquet(f"{base}/tourney_seeds").collect()) == [("W01", 0), ("W03", 2)]
    assert spark.read.parquet(f"{base}/tourney_slots").count() == 1

    # What is malformed does not depend on the columns that a query reads.
    from hoopcast.sources import files

    men = files.read_results_csv(spark, f"{first}/MRegularSeasonDetailedResults.csv", "M", "regular")
    assert men.count() == men.select("season").count() == len(men.select("lpf").collect()) == len(good)

    # A later delivery replaces only the seasons that are named.
    second = os.path.join(scratch, "second")
    delivery(second, [line(2022, 50), line(2023, 60), line(2024, 70)])
    assert {r["season"] for r in loads.load_delivered_files(spark, second, " 2022, 2024", base).collect()} == {2022, 2024}
    assert sorted((r["season"], r["daynum"] or 0) for r in spark.read.parquet(f"{base}/game_results").collect()) == [(2022, 50), (2023, 0), (2023, 5), (2024, 70)]
    assert loads.load_game_results(spark, scratch, f"{base}/a", f"{base}/qa", csv_dir=first).count() == 3
    assert spark.read.parquet(f"{base}/qa_lines").count() == len(bad)


@pytest.mark.parametrize("text", ["2022-2023", "all", "", "2022,", "20.5", "²"])
def test_seasons_must_be_whole_numbers(text):
    with pytest.raises(ValueError):
        loads.seasons_named(text)
    assert loads.seasons_named(" 2022, 2023") == loads.seasons_named([2022, 2023]) == [2022, 2023] and loads.seasons_named(2024) == [2024]


def test_initialize_twice_gives_same_tables(spark, sf001, scratch):
    warehouse = os.path.join(scratch, "warehouse")
    a = {r["table_name"]: r["row_count"] for r in loads.initialize_datasets(spark, sf001, warehouse).collect()}
    b = {r["table_name"]: r["row_count"] for r in loads.initialize_datasets(spark, sf001, warehouse).collect()}
    assert a == b and a["training_runs"] == 0
    assert a["game_results"] == spark.read.parquet(os.path.join(warehouse, "game_results")).count()


def test_repeated_slot_fails(spark, scratch):
    from hoopcast.schemas import TOURNEY_SEEDS_DDL, TOURNEY_SLOTS_DDL

    folder = os.path.join(scratch, "tables")
    # Made-up seed and slot lines: the slot R1W1 is named twice.
    spark.createDataFrame([("M", "W01", 1, 0)], TOURNEY_SEEDS_DDL).write.parquet(os.path.join(folder, "tourney_seeds.parquet"))
    slots = [(2023, "R1W1", "W01", "W16"), (2023, "R1W1", "W02", "W15")]
    spark.createDataFrame(slots, TOURNEY_SLOTS_DDL).write.parquet(os.path.join(folder, "tourney_slots.parquet"))
    with pytest.raises(PySparkException):
        loads.load_tourney_seeds(spark, folder)


def test_feature_job_rebuilds_only_given_seasons(spark, sf001, scratch):
    from hoopcast.plans import feed

    out = os.path.join(scratch, "features")
    full = feed.build_training_data(spark, sf001, out_dir=out)
    before = {r["season"]: r["count"] for r in full.groupBy("season").count().collect()}
    part = feed.build_training_data(spark, sf001, out_dir=out, seasons=[2024])
    assert {r["season"] for r in part.select("season").distinct().collect()} == {2024}
    after = spark.read.parquet(os.path.join(out, "training"))
    assert {r["season"]: r["count"] for r in after.groupBy("season").count().collect()} == before
    again = spark.read.parquet(os.path.join(out, "training")).where("season = 2024")
    assert again.count() == before[2024]
