"""Row-level cleaning: deduplication, label filtering, backfills and outliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from staywise.functions import first_number
from staywise.operators.encoders import qcol

NIGHT_COLUMNS = [
    "minimum_nights", "maximum_nights", "minimum_minimum_nights", "maximum_minimum_nights",
    "minimum_maximum_nights", "maximum_maximum_nights", "minimum_nights_avg_ntm",
    "maximum_nights_avg_ntm",
]
LABEL_REQUIRED = ["first_review", "last_review", "review_scores_rating"]


def row_digest(columns: Sequence[str], df: DataFrame) -> Column:
    """128 hashed bits of a row's values and the places of its nulls, which the hashes pass over."""
    # Adding 0.0 turns -0.0, which equals 0.0, into the same bits.
    values = [qcol(f.name) + F.lit(0.0) if isinstance(f.dataType, (DoubleType, FloatType)) else qcol(f.name)
              for f in df.schema.fields if f.name in set(columns)]
    nulls = F.concat(*(F.when(v.isNull(), "1").otherwise("0") for v in values))
    return F.struct(F.xxhash64(nulls, *values).alias("a"), F.xxhash64(*values[::-1], nulls, F.lit(1)).alias("b"))


def dedupe_keep_first(df: DataFrame, key: str = "id", copies: str | None = None,
                      keep: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per group of rows equal in every column but ``key``: the lowest key.

    Nulls compare equal and text compares exactly.  The aggregate is partial on
    the map side, so a group holding a large share of the rows is folded before
    the shuffle.  With ``copies`` the group size is added under that name.  With
    ``keep`` only those columns come back, and a digest of each row is shuffled
    in place of its texts.
    """
    others = [c for c in df.columns if c != key]
    if keep is not None:
        df = df.select(key, *keep, row_digest(others, df).alias("_digest"))
        others = ["_digest", *keep]
    aggs = [F.min(key).alias(key)]
    if copies:
        aggs.append(F.count(F.lit(1)).alias(copies))
    out = df.groupBy(*others).agg(*aggs)
    return out.select(key, *(others if keep is None else keep), *([copies] if copies else []))


def drop_unlabelled(df: DataFrame, required: Sequence[str] = LABEL_REQUIRED) -> DataFrame:
    """Drop rows with a null in any of the required columns."""
    return df.na.drop(how="any", subset=list(required))


def backfill_from_text(df: DataFrame, target: str = "bathrooms", text: str = "bathrooms_text",
                       drop_text: bool = True) -> DataFrame:
    """Stored number wins; otherwise the first number found in the text column."""
    out = df.withColumn(target, F.coalesce(F.col(target).cast("double"), first_number(text)))
    return out.drop(text) if drop_text else out


def null_above(c: str | Column, limit: float = 365.0) -> Column:
    """The value as a double when at most ``limit``; null when above it or null."""
    c = F.col(c) if isinstance(c, str) else c
    value = c.cast("double")
    return F.when(value <= F.lit(limit), value).otherwise(F.lit(None).cast("double"))


def null_outliers(df: DataFrame, columns: Sequence[str] = NIGHT_COLUMNS,
                  limit: float = 365.0) -> DataFrame:
    """Null out values above ``limit`` in the given columns; rows are kept."""
    return df.withColumns({c: null_above(c, limit) for c in columns})


def keep_numeric(df: DataFrame) -> DataFrame:
    """Keep only the numeric columns (booleans, text and dates are left out)."""
    return df.select([qcol(f.name) for f in df.schema.fields if isinstance(f.dataType, NumericType)])


def fill_zero(df: DataFrame) -> DataFrame:
    """Fill every remaining null (and NaN) in numeric columns with 0."""
    return df.na.fill(0)
