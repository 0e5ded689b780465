"""Diagnostic tables behind the residual, actual-vs-predicted and sample views.

Bounds are one-row aggregates read back as two scalars; the bucketing itself is
a projection and a grouped count, so nothing but the scalars reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def equal_width_bucket(v: Column, lo: float, hi: float, n: int) -> Column:
    """floor(n (v - lo) / (hi - lo)) + 1, the maximum in bucket n, all in 1 when hi = lo."""
    if lo is None or hi is None or hi == lo:
        return F.lit(1).cast("int")
    raw = F.floor(F.lit(float(n)) * (v - F.lit(float(lo))) / F.lit(float(hi - lo))) + 1
    return F.greatest(F.least(raw, F.lit(n)), F.lit(1)).cast("int")


def prediction_bounds(df: DataFrame, prediction: str) -> tuple[float, float]:
    row = df.agg(F.min(prediction).alias("lo"), F.max(prediction).alias("hi")).first()
    return row["lo"], row["hi"]


def joint_bounds(df: DataFrame, actual: str = "y_true", prediction: str = "y_pred") -> tuple[float, float]:
    """Least and greatest of actual and predicted: the ends of the perfect-fit line."""
    row = df.agg(F.least(F.min(actual), F.min(prediction)).alias("lo"),
                 F.greatest(F.max(actual), F.max(prediction)).alias("hi")).first()
    return row["lo"], row["hi"]


def residuals_by_bucket(df: DataFrame, prediction: str = "y_pred", residual: str = "residual",
                        buckets: int = 10) -> DataFrame:
    """Per equal-width prediction bucket: rows, mean and population spread of residuals."""
    lo, hi = prediction_bounds(df, prediction)
    b = equal_width_bucket(F.col(prediction), lo, hi, buckets)
    return df.select(b.alias("bucket"), residual).groupBy("bucket").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.avg(residual).alias("mean_residual"),
        F.coalesce(F.stddev_pop(residual), F.lit(0.0)).alias("sd_residual"))


def actual_vs_predicted(df: DataFrame, actual: str = "y_true", prediction: str = "y_pred",
                        buckets: int = 10) -> DataFrame:
    """Counts on an n-by-n grid over one joint range of actual and predicted values."""
    lo, hi = joint_bounds(df, actual, prediction)
    return df.groupBy(
        equal_width_bucket(F.col(actual), lo, hi, buckets).alias("actual_bucket"),
        equal_width_bucket(F.col(prediction), lo, hi, buckets).alias("predicted_bucket"),
    ).agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
        "actual_bucket", "predicted_bucket", "rows",
        F.lit(lo).cast("double").alias("lo"), F.lit(hi).cast("double").alias("hi"))


def first_rows(df: DataFrame, order: str, n: int = 10) -> DataFrame:
    """The n rows with the smallest ``order`` value (a bounded top-n)."""
    return df.orderBy(order).limit(n)
