"""Exact, seeded, layout-independent train/test splits.

A row's place in the shuffle is a seeded hash of its key.  The test set is the
``ceil(ratio * n)`` rows with the smallest (hash, key).  Finding that cut needs
no global sort: rows are counted per hash bucket (top bits of the hash, a table
of at most 2**bucket_bits rows), the bucket holding the cut is found from the
running counts, and only that bucket's rows are ranked.  The assignment itself
is then a narrow projection with three literals.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staywise.functions import unit_hash


def holdout_count(n: int, ratio: float) -> int:
    """ceil(ratio * n) with the product taken in double precision."""
    return int(math.ceil(float(ratio) * float(n)))


def _hash(seed: int, salt: str, key: str) -> Column:
    return unit_hash(seed, salt, F.col(key))


def share_cut(df: DataFrame, ratio: float, seed: int, salt: str, key: str = "id",
              bucket_bits: int = 16) -> tuple[tuple[int, int, int] | None, int]:
    """(bucket, hash, key) of the last of the first ceil(ratio * n) rows by (hash, key), and n.

    The cut is None if no row is taken.
    """
    shift = 63 - bucket_bits
    hashed = df.select(F.col(key).alias("_k"), _hash(seed, salt, key).alias("_h"))
    counts = sorted((r["_b"], r["_n"]) for r in hashed.groupBy(
        F.shiftright("_h", shift).alias("_b")).agg(F.count(F.lit(1)).alias("_n")).collect())
    rows = sum(n for _, n in counts)
    take = holdout_count(rows, ratio)
    if take <= 0:
        return None, rows
    before = 0
    for bucket, n in counts:
        if before + n >= take:
            need = take - before
            ranked = (hashed.where(F.shiftright("_h", shift) == bucket)
                      .withColumn("_r", F.row_number().over(
                          Window.partitionBy(F.shiftright("_h", shift)).orderBy("_h", "_k"))))
            row = ranked.where(F.col("_r") == need).select("_h", "_k").first()
            return (bucket, row["_h"], row["_k"]), rows
        before += n
    return (counts[-1][0], None, None), rows  # everything falls below the cut


def in_first(cut: tuple[int, int, int] | None, seed: int, salt: str, key: str = "id") -> Column:
    """True for rows at or before the cut in (hash, key) order."""
    if cut is None:
        return F.lit(False)
    _, h_cut, k_cut = cut
    if h_cut is None:
        return F.lit(True)
    h = _hash(seed, salt, key)
    return (h < F.lit(h_cut)) | ((h == F.lit(h_cut)) & (F.col(key) <= F.lit(k_cut)))


def assign_split(df: DataFrame, ratio: float = 0.2, seed: int = 42, key: str = "id",
                 column: str = "split", first: str = "test", rest: str = "train",
                 salt: str = "split") -> DataFrame:
    """Add ``column``: exactly ceil(ratio * n) rows get ``first``, the others ``rest``."""
    cut, _ = share_cut(df, ratio, seed, salt, key)
    return df.withColumn(column, F.when(in_first(cut, seed, salt, key), F.lit(first))
                         .otherwise(F.lit(rest)))


def three_way_split(df: DataFrame, test_ratio: float = 0.2, val_ratio: float = 0.2,
                    seed: int = 42, key: str = "id", column: str = "split") -> DataFrame:
    """Test as in ``assign_split``; then ceil(val_ratio * t) of the t train rows
    become ``validation`` with an independent draw (salted differently)."""
    first = assign_split(df, test_ratio, seed, key, column)
    train = first.where(F.col(column) == "train")
    cut, _ = share_cut(train, val_ratio, seed, "validation", key)
    return first.withColumn(column, F.when(
        (F.col(column) == "train") & in_first(cut, seed, "validation", key),
        F.lit("validation")).otherwise(F.col(column)))
