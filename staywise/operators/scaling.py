"""Standardisation with train-only statistics (population deviation)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.operators.encoders import qcol


@dataclass
class ScalerModel:
    features: list[str]
    mean: list[float]
    scale: list[float]

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(list(zip(self.features, self.mean, self.scale)),
                                     "feature string, mean double, scale double")

    def transform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Standardise the features in one projection, keeping names and ``keep`` columns."""
        cols = [qcol(k) for k in keep]
        cols += [((F.coalesce(qcol(f).cast("double"), F.lit(0.0)) - F.lit(m)) / F.lit(s)).alias(f)
                 for f, m, s in zip(self.features, self.mean, self.scale)]
        return df.select(cols)


def fit_scaler(df: DataFrame, features: Sequence[str]) -> ScalerModel:
    """Mean and population deviation per feature (null as 0); deviation 0 gives scale 1."""
    aggs = []
    for i, f in enumerate(features):
        x = F.coalesce(qcol(f).cast("double"), F.lit(0.0))
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    means, scales = [], []
    for i in range(len(features)):
        m, s = row[f"m{i}"], row[f"s{i}"]
        means.append(float(m) if m is not None else 0.0)
        scales.append(float(s) if s not in (None, 0.0) and s > 0 else 1.0)
    return ScalerModel(list(features), means, scales)
