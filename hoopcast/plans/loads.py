"""Loading jobs: the results files, the seed file and the entry point that
creates and fills the five typed tables.

Loads replace what an earlier run wrote (whole tables or the loaded season
partitions), so a rerun never appends repeats, and any error fails the job.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopcast.operators import tournament as tn
from hoopcast.operators.games import combine, distinct_rows
from hoopcast.plans import feed, schedule
from hoopcast.plans.modeling import registry_root
from hoopcast.schemas import PREDICTIONS_DDL, TOURNEY_SLOTS_DDL, TRAINING_RUNS_DDL
from hoopcast.session import table_path
from hoopcast.sources.files import MALFORMED, SEEDS_FILE, SLOTS_FILE, delivered_lines, results_lines, seed_lines, well_formed
from hoopcast.sources.sinks import create_table, replace_partitions, replace_table
from hoopcast.sources.tables import read_game_results, read_tourney_seeds, read_tourney_slots


def valid_result():
    """A results row is valid when the winner outscored the loser and the two
    team ids differ; a row where either test is unknown is not valid."""
    return F.coalesce((F.col("wscore") > F.col("lscore")) & (F.col("wteamid") != F.col("lteamid")), F.lit(False))


def seasons_named(text) -> list[int] | None:
    """Seasons as typed, "2024" or "2022, 2023", as a list; None stands for all.
    Anything but whole numbers is an error."""
    if text is None:
        return None
    parts = [str(part).strip() for part in (text if isinstance(text, (list, tuple)) else str(text).split(","))]
    if not all(part.isascii() and part.isdigit() for part in parts):
        raise ValueError(f"seasons must be whole numbers, separated by commas: {text!r}")
    return [int(part) for part in parts]


def store_results(rows: DataFrame, path: str, quarantine_path: str, seasons: list[int] | None = None) -> DataFrame:
    """Write results: exact repeats once, invalid rows to a quarantine table with
    the same columns, valid ones partitioned by season. Replaces the whole table,
    or only ``seasons`` if they are given. Returns the rows as loaded."""
    columns = rows.columns
    # Both writes read the same distinct rows; keep them instead of
    # de-duplicating twice (lost blocks are recomputed from the lineage).
    rows = distinct_rows(rows).withColumn("_valid", valid_result()).persist(StorageLevel.MEMORY_AND_DISK)
    replace_table(rows.where(~F.col("_valid")).select(*columns), quarantine_path)
    valid = rows.where(F.col("_valid")).select(*columns)
    loaded = replace_table(valid, path, ["season"]) if seasons is None else replace_partitions(valid, path, ["season"]).where(F.col("season").isin(seasons))
    rows.unpersist()
    return loaded


def load_game_results(
    spark: SparkSession, tables_dir: str, out_path: str | None = None, quarantine_path: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load all results, from the four CSV files in ``csv_dir`` if it is given, else
    from the ``game_results`` table (both with the fixed 36-column schema), into
    the results table: exact repeats once, invalid rows written to a
    quarantine table with the same columns instead, the table partitioned by
    season and replaced as a whole. Returns the loaded table."""
    path = out_path or table_path(spark, "game_results")
    qpath = quarantine_path or table_path(spark, "game_results_quarantine")
    if not csv_dir:
        return store_results(read_game_results(spark, tables_dir), path, qpath)
    lines = results_lines(spark, csv_dir)
    keep_malformed({"game_results": lines}, f"{qpath}_lines")
    return store_results(well_formed(lines), path, qpath)


def keep_malformed(tables: dict[str, DataFrame], path: str) -> None:
    """Write the malformed lines of each table's files to ``path``: (table_name, malformed_line)."""
    parts = [lines.where(F.col(MALFORMED).isNotNull()).select(F.lit(name).alias("table_name"), MALFORMED) for name, lines in tables.items()]
    replace_table(combine(*parts), path)


def load_delivered_files(spark: SparkSession, csv_dir: str, seasons=None, warehouse: str | None = None) -> DataFrame:
    """Load a delivery of CSV files into the tables ``game_results``,
    ``tourney_seeds`` and ``tourney_slots`` below ``warehouse``.

    ``seasons`` names the seasons whose results are replaced, as text such as
    "2022, 2023"; others stay as they are, and so does a named one that the
    delivery has no valid result of. Lines that do not fit their table go to
    ``malformed_lines``, results that cannot be to ``game_results_quarantine``.
    Returns the loaded results."""
    chosen, base, folder = seasons_named(seasons), warehouse or table_path(spark, "delivered"), csv_dir.rstrip("/")
    results, seeds = results_lines(spark, folder), seed_lines(spark, f"{folder}/{SEEDS_FILE}")
    slots = delivered_lines(spark, f"{folder}/{SLOTS_FILE}", TOURNEY_SLOTS_DDL)
    keep_malformed({"game_results": results, "tourney_seeds": seeds, "tourney_slots": slots}, f"{base}/malformed_lines")
    replace_table(well_formed(seeds), f"{base}/tourney_seeds")
    replace_table(well_formed(slots), f"{base}/tourney_slots")
    rows = well_formed(results)
    if chosen is not None:
        rows = rows.where(F.col("season").isin(chosen))
    return store_results(rows, f"{base}/game_results", f"{base}/game_results_quarantine", chosen)


def load_tourney_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seed file with its line positions, split labels and checks: the
    job fails on a malformed or repeated seed label. The slot file is read
    with its fixed schema and checked (no slot named twice in a season) in the
    same job, so a bad delivery of either file stops it."""
    load_tourney_slots(spark, tables_dir).agg(F.count("slot")).collect()
    seeds = tn.checked_seeds(read_tourney_seeds(spark, tables_dir))
    seeds.agg(F.count("seed")).collect()  # a later count or selection need not evaluate the check
    return seeds


def load_tourney_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The slot file with its fixed schema; fails on a slot named twice in a
    season."""
    from pyspark.sql import Window

    slots = read_tourney_slots(spark, tables_dir)
    repeats = F.count(F.lit(1)).over(Window.partitionBy("season", "slot"))
    return slots.select(
        "season",
        F.when(repeats > 1, F.raise_error(F.concat(F.lit("repeated slot: "), F.col("slot"))))
        .otherwise(F.col("slot")).alias("slot"),
        "strongseed",
        "weakseed",
    )


def initialize_datasets(spark: SparkSession, tables_dir: str, warehouse: str | None = None, csv_dir: str | None = None) -> DataFrame:
    """Create the five typed tables and load the results files, the box-score
    feed and the schedule into them, replacing earlier loads. Returns one row
    per table with its row count. Without a ``warehouse``, runs and predictions
    are the tables that training and prediction jobs append to. With
    ``csv_dir`` the results come from the delivered CSV files there."""
    base = warehouse or table_path(spark, "warehouse")
    logs = warehouse or registry_root(spark)
    results = load_game_results(spark, tables_dir, f"{base}/game_results", f"{base}/game_results_quarantine", csv_dir)
    box = feed.load_team_boxscores(spark, tables_dir, out_path=f"{base}/team_boxscores")
    sched = schedule.load_game_schedule(spark, tables_dir, out_path=f"{base}/game_schedule")
    runs = create_table(spark, f"{logs}/training_runs", TRAINING_RUNS_DDL)
    preds = create_table(spark, f"{logs}/predictions", PREDICTIONS_DDL)
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in [
            ("game_results", results), ("team_boxscores", box), ("game_schedule", sched),
            ("training_runs", runs), ("predictions", preds),
        ]
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# ---------------------------------------------------------------------------
# Expected results stated in SQL (DuckDB) over the source tables registered as views.

LOAD_GAME_RESULTS_SQL = """
SELECT DISTINCT * FROM game_results
WHERE coalesce(wscore > lscore AND wteamid <> lteamid, false)
"""

LOAD_TOURNEY_SEEDS_SQL = """
SELECT tournament, seed, teamid, pos, substr(seed, 1, 1) AS region,
       CAST(substr(seed, 2, 2) AS INTEGER) AS seed_rank, regexp_matches(seed, '[ab]$') AS play_in
FROM tourney_seeds
"""
