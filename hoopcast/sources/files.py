"""Reading delivered CSV files with fixed schemas.

Results files carry no gender or phase column: the file they came from names
both, so the reader adds them. Seed files are ordered (a field's pairs follow
the order of its lines), so the reader keeps each line's 0-based position.

A line with a wrong number of fields or a field of the wrong type is never
loaded with NULLs in its place: ``delivered_lines`` marks it as malformed, for
loading jobs to put into quarantine, and the readers leave it out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoopcast.schemas import GAME_RESULTS_DDL, TOURNEY_SLOTS_DDL

# The delivered results files, each with the gender and phase of its games.
RESULTS_FILES = {
    "MRegularSeasonDetailedResults.csv": ("M", "regular"),
    "MNCAATourneyDetailedResults.csv": ("M", "tourney"),
    "WRegularSeasonDetailedResults.csv": ("W", "regular"),
    "WNCAATourneyDetailedResults.csv": ("W", "tourney"),
}

# Results file columns in file order (the loaded table adds gender and phase).
RESULTS_FILE_DDL = GAME_RESULTS_DDL.rsplit(", gender STRING", 1)[0]


SEEDS_FILE, SLOTS_FILE = "TourneySeeds.csv", "TourneySlots.csv"
MALFORMED = "malformed_line"


def delivered_lines(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Every line of a CSV file with a header row: the columns of ``ddl``, and
    the line as it was delivered in ``malformed_line`` if it does not fit them."""
    options = {"header": True, "enforceSchema": False, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": MALFORMED, "columnPruning": False}
    lines = spark.read.schema(f"{ddl}, {MALFORMED} STRING").options(**options).csv(path)
    # Spark checks only the fields that a query needs. The hash needs them all, so a line is malformed for every query or for none.
    fields = F.hash(*[c for c in lines.columns if c != MALFORMED])
    return lines.withColumn(MALFORMED, F.when(fields <= 2**31 - 1, F.col(MALFORMED)))


def well_formed(lines: DataFrame) -> DataFrame:
    return lines.where(F.col(MALFORMED).isNull()).drop(MALFORMED)


def results_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of a delivery's four results files; a missing file is an error."""
    parts = [delivered_lines(spark, f"{folder.rstrip('/')}/{name}", RESULTS_FILE_DDL).withColumns({"gender": F.lit(gender), "phase": F.lit(phase)})
             for name, (gender, phase) in RESULTS_FILES.items()]
    return reduce(DataFrame.unionByName, parts)


def seed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of a seed file (Tournament,Seed,TeamID) with its 0-based position.
    A field has at most 68 teams, so numbering the lines in one window is bounded
    by the format."""
    lines = delivered_lines(spark, path, "tournament STRING, seed STRING, teamid INT").withColumn("_line", F.monotonically_increasing_id())
    return lines.withColumn("pos", (F.row_number().over(Window.orderBy("_line")) - 1).cast("int")).drop("_line")


def read_results_csv(spark: SparkSession, path: str, gender: str, phase: str) -> DataFrame:
    """One results file (header row, 34 columns) with its gender ('M'/'W')
    and phase ('regular'/'tourney')."""
    return well_formed(delivered_lines(spark, path, RESULTS_FILE_DDL)).withColumns({"gender": F.lit(gender), "phase": F.lit(phase)})


def read_seeds_csv(spark: SparkSession, path: str, tournament: str) -> DataFrame:
    """A seed file (Seed,TeamID) with the tournament and each line's 0-based
    position. A seed file has one line per team of a field (at most 68), so
    numbering its lines in one window is bounded by the format."""
    raw = delivered_lines(spark, path, "seed STRING, teamid INT")
    ordered = well_formed(raw.withColumn("_line", F.monotonically_increasing_id()))
    return ordered.select(
        F.lit(tournament).alias("tournament"), "seed", "teamid",
        (F.row_number().over(Window.orderBy("_line")) - 1).cast("int").alias("pos"),
    )


def read_slots_csv(spark: SparkSession, path: str) -> DataFrame:
    """A slot file (Season,Slot,StrongSeed,WeakSeed)."""
    return well_formed(delivered_lines(spark, path, TOURNEY_SLOTS_DDL))
