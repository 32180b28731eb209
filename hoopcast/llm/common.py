"""Helpers that the corpus operators share."""

from __future__ import annotations

import gc

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopcast.session import fresh_path, shared_dir

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so later
    steps neither repeat its work nor depend on the executors that did it."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """Like ``stored``, but as a compressed table, which takes a fraction of the
    disk where most columns are numbers."""
    path = fresh_path(df.sparkSession, "kept")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Compressed tables that one job needs for a while. Each is deleted as soon as
    it has served, so that the disk holds a few of them at a time."""

    def __init__(self, spark: SparkSession):
        self.spark, self.paths = spark, {}

    def write(self, df: DataFrame, *folders: str) -> DataFrame:
        """``df`` as a table, with a folder for each value of the columns ``folders``."""
        path = fresh_path(self.spark, "scratch")
        df.write.option("compression", "zstd").partitionBy(*folders).parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(table)] = table, path
        return table

    def path(self, table: DataFrame) -> str:
        return self.paths[id(table)][1]

    def clear(self, but: DataFrame | None = None) -> None:
        """Delete the tables that this object wrote, except one, and let Spark delete what was exchanged for them."""
        for key in [k for k in self.paths if k != id(but)]:
            delete_folder(self.paths.pop(key)[1])
        free_exchanges(self.spark)


def delete_folder(path: str) -> None:
    """Delete a folder that the same run made by ``fresh_path``."""
    from pyarrow import fs

    system, folder = fs.FileSystem.from_uri(path)
    system.delete_dir(folder)


def free_exchanges(spark: SparkSession) -> None:
    """Spark deletes the files of an exchange once nothing in the driver refers to
    it, which a collection of garbage finds out."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def with_columns_of(result: DataFrame, docs: DataFrame) -> DataFrame:
    """``result`` with exactly the columns of ``docs``, in their order."""
    return result.select(*[F.col(f"`{c}`") for c in docs.columns])


def free_name(df: DataFrame, base: str) -> str:
    """A column name starting with ``base`` that ``df`` does not have yet."""
    taken, name = {c.lower() for c in df.columns}, base
    while name.lower() in taken:
        name += "_"
    return name
