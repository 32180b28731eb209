"""Evaluation and calibration of point-margin predictions.

Scored rows carry ``member`` (ensemble member or CV repeat), ``pred`` (the
predicted margin), ``label`` (the actual margin) and ``won`` (label > 0).
Everything here is an aggregate with a map-side combine, keyed by member and
bucket or point, so it scales with the number of scored rows; the only Python
is solving each member's 4x4 normal equations from its aggregated sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopcast.functions.columns import bounded_log_loss_term, cauchy_gradient, cauchy_hessian, clip, cubic, margin_bucket

PROB_CLIP = (0.025, 0.975)


def ensemble_mean(member_cols: list[str]) -> Column:
    """Mean of the members' predictions in one row."""
    total = F.col(member_cols[0])
    for c in member_cols[1:]:
        total = total + F.col(c)
    return total / F.lit(float(len(member_cols)))


def mae_by_fold(scored: DataFrame) -> DataFrame:
    """MAE per (member, fold), plus one row per member with NULL fold holding
    the unweighted mean of its fold MAEs."""
    per_fold = scored.groupBy("member", "fold").agg(F.avg(F.abs(F.col("pred") - F.col("label"))).alias("mae"))
    overall = per_fold.groupBy("member").agg(F.avg("mae").alias("mae")).select(
        "member", F.lit(None).cast(per_fold.schema["fold"].dataType).alias("fold"), "mae"
    )
    return per_fold.unionByName(overall)


def win_rate_by_bucket(scored: DataFrame) -> DataFrame:
    """Observed win rate and row count per whole-point bucket of pred."""
    return scored.groupBy("member", margin_bucket("pred").alias("bucket")).agg(
        F.avg(F.col("won").cast("double")).alias("win_rate"), F.count(F.lit(1)).alias("n")
    )


def by_prediction(scored: DataFrame, order: list[str]) -> DataFrame:
    """Rows sorted by predicted margin, ties kept in ``order`` (a stable sort
    made explicit, since Spark has no row order of its own)."""
    return scored.orderBy("pred", *order)


def calibration_points(scored: DataFrame, order: list[str]) -> DataFrame:
    """One point per (member, distinct pred): the outcome of the last tied row
    in ``order`` (the fitted curve keeps the last label among ties) and the
    number of tied rows."""
    return scored.groupBy("member", "pred").agg(
        F.max_by(F.col("won"), F.struct(*order)).cast("int").alias("won"),
        F.count(F.lit(1)).alias("n_tied"),
    )


# Margins are divided by this scale before fitting, which keeps the
# normal equations well conditioned; coefficients are scaled back after.
_SCALE = 25.0


def fit_cubic(points: DataFrame) -> DataFrame:
    """Per member, the least-squares cubic p(x) = c0 + c1 x + c2 x^2 + c3 x^3
    through the (pred, won) points, each weighing 1.

    One distributed aggregate builds each member's normal equations (power
    sums of x up to x^6 and of x^k * won); only those eleven numbers per
    member reach the driver, where the 4x4 system is solved. Margins are
    divided by 25 first for conditioning and the coefficients scaled back.
    Fewer than four points give NULL coefficients."""
    import numpy as np

    spark = points.sparkSession
    x = F.col("pred") / F.lit(_SCALE)
    y = F.col("won").cast("double")
    sums = [F.sum(F.pow(x, k)).alias(f"sx{k}") for k in range(7)]
    sums += [F.sum(F.pow(x, k) * y).alias(f"sxy{k}") for k in range(4)]
    rows = []
    for r in points.groupBy("member").agg(F.count(F.lit(1)).alias("n_points"), *sums).collect():
        coef = [None] * 4
        if r["n_points"] >= 4:
            a = np.array([[r[f"sx{i + j}"] for j in range(4)] for i in range(4)], dtype=float)
            b = np.array([r[f"sxy{i}"] for i in range(4)], dtype=float)
            z = np.linalg.solve(a, b)
            coef = [float(z[k]) / _SCALE**k for k in range(4)]
        rows.append((r["member"], *coef, int(r["n_points"])))
    member_type = points.schema["member"].dataType.simpleString()
    schema = f"member {member_type}, c0 double, c1 double, c2 double, c3 double, n_points bigint"
    return spark.createDataFrame(rows, schema)


def calibrated(x: Column | str, fits_prefix: str = "") -> Column:
    """The member's cubic evaluated at x (columns c0..c3 joined beside it)."""
    p = fits_prefix
    return cubic(x, f"{p}c0", f"{p}c1", f"{p}c2", f"{p}c3")


def log_loss_by_member(points: DataFrame, fits: DataFrame) -> DataFrame:
    """Binary log loss of each member's cubic on its calibration points, with
    p bounded to [1e-15, 1 - 1e-15] (raw) and clipped to [0.025, 0.975]."""
    # One row per member: bounded by the ensemble size.
    scored = points.join(F.broadcast(fits.drop("n_points")), "member").withColumn("p", calibrated("pred"))
    return scored.groupBy("member").agg(
        (-F.avg(bounded_log_loss_term("p", "won"))).alias("log_loss_raw"),
        (-F.avg(bounded_log_loss_term(clip("p", *PROB_CLIP), "won"))).alias("log_loss_clipped"),
        F.count(F.lit(1)).alias("n_points"),
    )


def reliability(scored: DataFrame, fits: DataFrame) -> DataFrame:
    """Mean calibrated probability beside the observed win rate per member and
    margin bucket."""
    with_p = scored.join(F.broadcast(fits.drop("n_points")), "member").withColumn(
        "prob", clip(calibrated("pred"), *PROB_CLIP)
    )
    return with_p.groupBy("member", margin_bucket("pred").alias("bucket")).agg(
        F.avg("prob").alias("mean_prob"),
        F.avg(F.col("won").cast("double")).alias("win_rate"),
        F.count(F.lit(1)).alias("n"),
    )


def cauchy_terms(scored: DataFrame) -> DataFrame:
    """Gradient and curvature of the Cauchy loss for every scored row."""
    return scored.withColumns({"grad": cauchy_gradient("pred", "label"), "hess": cauchy_hessian("pred", "label")})


def win_probability(margins: DataFrame, fits: DataFrame, keys: list[str], margin_bound: Column | float) -> DataFrame:
    """Per key: clip each member's margin to +-margin_bound, evaluate the
    member's cubic, clip to [0.025, 0.975], then average over members."""
    bound = margin_bound if isinstance(margin_bound, Column) else F.lit(float(margin_bound))
    m = F.col("margin")
    clipped = F.when(m < -bound, -bound).when(m > bound, bound).otherwise(m)
    scored = margins.join(F.broadcast(fits.drop("n_points")), "member").withColumn(
        "p", clip(calibrated(clipped), *PROB_CLIP)
    )
    return scored.groupBy(*keys).agg(F.avg("p").alias("pred"))


def margin_summary(rows: DataFrame, keys: list[str], value: str = "label") -> DataFrame:
    """Count, mean, sample std, min, quartiles (linear interpolation at
    0-based position (n - 1) q) and max per group.

    The quartiles are exact without gathering a group's values in one place:
    margins are whole numbers, so the values are first counted per distinct
    value (a small table), cumulative counts locate the ranks floor and ceil
    of (n - 1) q, and the two neighbouring values are interpolated."""
    v = F.col(value).cast("double")
    basic = rows.groupBy(*keys).agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max"),
    )
    freq = rows.where(F.col(value).isNotNull()).groupBy(*keys, v.alias("v")).agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy(*keys).orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = freq.withColumn("upto", F.sum("c").over(w)).withColumn("n", F.sum("c").over(Window.partitionBy(*keys)))
    aggs = []
    for q, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
        pos = (F.col("n") - 1) * F.lit(q)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs.append(F.min(F.when(F.col("upto") > lo, F.col("v"))).alias(f"{name}_lo"))
        aggs.append(F.min(F.when(F.col("upto") > hi, F.col("v"))).alias(f"{name}_hi"))
        aggs.append(F.first(pos - lo).alias(f"{name}_frac"))
    quart = cum.groupBy(*keys).agg(*aggs)
    out = basic.join(quart, keys, "left")
    for name in ("q25", "q50", "q75"):
        out = out.withColumn(
            name, F.col(f"{name}_lo") + F.col(f"{name}_frac") * (F.col(f"{name}_hi") - F.col(f"{name}_lo"))
        )
    return out.select(*keys, "n", "mean", "std", "min", "q25", "q50", "q75", "max")


QUANTILES = [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]


def approx_quantiles(rows: DataFrame, keys: list[str], value: str = "label", accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles per group from a mergeable sketch (rank error
    about 1 / accuracy of the group size); every value is an actual label."""
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    sketch = rows.groupBy(*keys).agg(
        F.percentile_approx(F.col(value).cast("double"), qs, accuracy).alias("vals")
    )
    return sketch.select(*keys, F.posexplode("vals").alias("i", "value")).select(
        *keys, F.element_at(qs, F.col("i") + 1).alias("q"), "value"
    )
