"""Parameterised SQL over the source tables.

Registers the source tables as temporary views and runs SQL with named
parameters (``:season``, ``IDENTIFIER(:table)``), so values are bound by Spark
rather than pasted into the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopcast.sources.tables import read_source

SOURCE_TABLES = ["game_results", "team_boxscores", "game_schedule", "tourney_seeds", "tourney_slots"]


def register_sources(spark: SparkSession, tables_dir: str) -> None:
    for name in SOURCE_TABLES:
        read_source(spark, tables_dir, name).createOrReplaceTempView(name)


def query(spark: SparkSession, sql: str, **params) -> DataFrame:
    """``spark.sql`` with named parameters."""
    return spark.sql(sql, args=params or None)
