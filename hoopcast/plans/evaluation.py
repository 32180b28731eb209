"""Summaries of the point-margin label over the tournament model's training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopcast.operators import metrics
from hoopcast.plans.history import create_training_data


def labelled(training: DataFrame) -> DataFrame:
    """Training rows with label = t1 margin and won = 1 when positive."""
    label = F.col("t1_score") - F.col("t2_score")
    return training.withColumns(
        {"label": label.cast("double"), "won": F.when(label > 0, 1).otherwise(0)}
    )


def margin_summary(spark: SparkSession, tables_dir: str, gender: str = "M") -> DataFrame:
    """Count, mean, sample std, extremes and exact quartiles of the margin
    label over one gender's training rows."""
    return metrics.margin_summary(labelled(create_training_data(spark, tables_dir, gender)), ["gender"])


def margin_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate margin percentiles per gender and season, both genders."""
    rows = labelled(create_training_data(spark, tables_dir, "M")).unionByName(
        labelled(create_training_data(spark, tables_dir, "W"))
    )
    return metrics.approx_quantiles(rows, ["gender", "season"])


def _summary_sql() -> str:
    from hoopcast.plans.history import CREATE_TRAINING_DATA_SQL

    return f"""
SELECT gender, count(*) AS n, avg(l) AS mean, stddev_samp(l) AS std, min(l) AS min,
       quantile_cont(l, 0.25) AS q25, quantile_cont(l, 0.5) AS q50, quantile_cont(l, 0.75) AS q75,
       max(l) AS max
FROM (SELECT gender, CAST(t1_score - t2_score AS DOUBLE) AS l FROM ({CREATE_TRAINING_DATA_SQL}))
GROUP BY gender
"""


MARGIN_SUMMARY_SQL = _summary_sql()
