"""Writing tables: whole replacement, per-partition replacement and appends.

A table that exists is only touched once its new rows are computed in full, so
a job that fails leaves the earlier rows; rerunning replaces rather than appends.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from hoopcast.session import shared_dir


def _ready(df: DataFrame, path: str) -> DataFrame:
    """``df``, computed in full if the write will replace rows at ``path``:
    overwriting removes them before the new ones are computed."""
    if read_if_present(df.sparkSession, path) is None:
        return df
    shared_dir(df.sparkSession)
    return df.checkpoint()


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` replacing whatever was there, and return the
    table read back, so later stages start from the written files instead of
    recomputing the lineage."""
    writer = _ready(df, path).write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return read_back(df.sparkSession, path, df.columns)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> DataFrame:
    """Replace only the partitions present in ``df`` (dynamic overwrite), so a
    rerun for some seasons leaves the other seasons untouched."""
    (
        _ready(df, path).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return read_back(df.sparkSession, path, df.columns)


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows by column name to a Parquet table."""
    df.write.mode("append").parquet(path)


def read_back(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a written table with its columns in the original order (partition
    columns come back last from Parquet folders)."""
    return spark.read.parquet(path).select(*columns)


def read_if_present(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there."""
    try:
        reader = spark.read.schema(schema) if schema else spark.read
        df = reader.parquet(path)
        df.limit(0).collect()
        return df
    except AnalysisException:
        return None


def create_table(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Create an empty typed table at ``path`` unless one exists; an existing
    table keeps its rows."""
    existing = read_if_present(spark, path, ddl)
    if existing is not None:
        return existing
    from pyspark.sql.types import StructType

    spark.createDataFrame([], StructType.fromDDL(ddl)).write.mode("errorifexists").parquet(path)
    return spark.read.schema(ddl).parquet(path)


def append_by_name(df: DataFrame, path: str, ddl: str) -> None:
    """Append rows to a typed table matching columns by name: columns the
    frame lacks become NULL, extra columns are an error."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import StructType

    target = StructType.fromDDL(ddl)
    extra = set(df.columns) - set(target.fieldNames())
    if extra:
        raise ValueError(f"columns not in the table: {sorted(extra)}")
    cols = [
        (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in target.fields
    ]
    df.select(*cols).write.mode("append").parquet(path)
