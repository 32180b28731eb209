"""Reading the raw source tables with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopcast.schemas import SOURCE_SCHEMAS


def source_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one source table (``game_results``, ``team_boxscores``,
    ``game_schedule``, ``tourney_seeds``, ``tourney_slots`` or ``prediction_log``) from a folder of
    Parquet files, with its fixed schema rather than an inferred one."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(source_path(tables_dir, name))


def read_game_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_source(spark, tables_dir, "game_results")


def read_team_boxscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_source(spark, tables_dir, "team_boxscores")


def read_game_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_source(spark, tables_dir, "game_schedule")


def read_tourney_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_source(spark, tables_dir, "tourney_seeds")


def read_tourney_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_source(spark, tables_dir, "tourney_slots")


def read_prediction_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_source(spark, tables_dir, "prediction_log")
