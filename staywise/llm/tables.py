"""Shared pieces of the document operators: stored tables, word counts, running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staywise.session import fresh_workspace

#: A word is a run of anything but the six ASCII white-space characters.
SPACES = r"[\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    Later steps then start from files every executor can reach, so a lost executor
    costs a task and not the whole history of the table.
    """
    spark = df.sparkSession
    path = fresh_workspace(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """The name with as many underscores in front as keep it apart from the columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def words_of(text: Column) -> Column:
    """The words of a text as an array; null and blank texts have none."""
    parts = F.split(F.coalesce(text, F.lit("")), SPACES)
    return F.filter(parts, lambda part: part != "")


def word_count(text: Column) -> Column:
    """Number of words in a text, without keeping the words."""
    trimmed = F.regexp_replace(F.coalesce(text, F.lit("")), f"^{SPACES}", "")
    parts = F.size(F.split(trimmed, SPACES))
    # A text that ends in white space has one empty part more.
    return (parts - F.when(trimmed == "", 1)
            .when(trimmed.rlike(r"[\x20\x09-\x0D]\z"), 1).otherwise(0)).cast("long")


def slices_for(rows: int, rows_per_slice: int = 50_000) -> int:
    """How many slices keep each one near ``rows_per_slice`` rows."""
    return max(1, min(65_536, -(-rows // rows_per_slice)))


def slice_of(hashed: Column, slices: int) -> Column:
    """The slice of a 64-bit hash when its upper 16 bits are cut into equal ranges."""
    return F.floor(F.shiftrightunsigned(hashed, 48) * F.lit(slices) / F.lit(65_536)).cast("int")


def running_total(rows: DataFrame, group: str, piece: str, order: list[Column | str],
                  value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's earlier rows, own row excluded.

    Rows are ordered by ``piece`` (a non-null number), then by ``order``. Only one piece of a
    group is ever sorted in one task; the pieces' sums are added up apart, so a group that
    holds most of the table is spread like any other.
    """
    sums = rows.groupBy(group, piece).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(group).orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(F.col(group).alias("_of_group"), F.col(piece).alias("_of_piece"),
                         F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(group, piece).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    joined = rows.join(before, (F.col(group) == F.col("_of_group"))
                       & (F.col(piece) == F.col("_of_piece")))
    return (joined.withColumn(name, F.col("_before") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .drop("_of_group", "_of_piece", "_before"))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
