import os

from pyspark.sql import functions as F

from hoopcast.sources import files, query, sinks
from hoopcast.sources.tables import read_game_results, read_tourney_seeds, read_tourney_slots
from hoopcast.testing import normalized


def test_results_csv_round_trip(spark, sf001, scratch):
    results = read_game_results(spark, sf001).where("gender = 'W' and phase = 'regular'")
    path = os.path.join(scratch, "results_csv")
    results.drop("gender", "phase").write.option("header", True).csv(path)
    back = files.read_results_csv(spark, path, "W", "regular")
    assert normalized(back.collect()) == normalized(results.collect())


def test_seed_csv_keeps_line_order(spark, sf001, scratch):
    seeds = read_tourney_seeds(spark, sf001).where("tournament = 'M'").orderBy("pos")
    path = os.path.join(scratch, "seeds_csv")
    seeds.select("seed", "teamid").coalesce(1).write.option("header", True).csv(path)
    back = files.read_seeds_csv(spark, path, "M")
    assert [tuple(r) for r in back.orderBy("pos").collect()] == [tuple(r) for r in seeds.collect()]


def test_slots_csv_round_trip(spark, sf001, scratch):
    slots = read_tourney_slots(spark, sf001)
    path = os.path.join(scratch, "slots_csv")
    slots.write.option("header", True).csv(path)
    assert normalized(files.read_slots_csv(spark, path).collect()) == normalized(slots.collect())


def test_create_and_append_by_name(spark, scratch):
    path = os.path.join(scratch, "runs")
    ddl = "trainingtimestamp TIMESTAMP_NTZ, filelocation STRING, iterationcounts INT, valmae DOUBLE, trainingexamples INT"
    assert sinks.create_table(spark, path, ddl).count() == 0
    sinks.append_by_name(spark.createDataFrame([("a", 3)], "filelocation string, iterationcounts int"), path, ddl)
    sinks.create_table(spark, path, ddl)
    rows = spark.read.parquet(path).collect()
    assert len(rows) == 1 and rows[0]["valmae"] is None and rows[0]["iterationcounts"] == 3


def test_parameterised_query(spark, sf001):
    query.register_sources(spark, sf001)
    n = query.query(spark, "SELECT count(*) AS n FROM IDENTIFIER(:t) WHERE season = :s", t="game_results", s=2024).first()["n"]
    assert n == read_game_results(spark, sf001).where(F.col("season") == 2024).count()
