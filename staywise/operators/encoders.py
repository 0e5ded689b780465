"""Categorical and list encoders: vocabularies, top-k, rare folding, one/multi-hot.

Fitting collects only the encoder state (levels and vocabularies: each level becomes
a feature, so the state is as wide as the feature table); applying it is a single projection.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OTHER = "Other"


def list_labels(df: DataFrame, list_col: str) -> list[str]:
    """Every distinct element of an array column, in code-point order."""
    labels = (df.select(F.explode(list_col).alias("label")).where(F.col("label").isNotNull())
              .distinct().orderBy("label"))
    return [r["label"] for r in labels.collect()]


def top_k_elements(df: DataFrame, list_col: str, k: int = 50, key: str = "id") -> DataFrame:
    """The k most frequent elements of an array column, counting every occurrence.

    Ties go to the element seen first: lower ``key`` (a whole number), then earlier position.
    Returns ``rank, item, occurrences``.  The count is a partial aggregate and
    the cut a bounded top-k, so no step holds more than k rows per task.
    """
    # Key and position as one number: a minimum of numbers is kept in a hash table, while that of
    # structs would sort all elements.
    start = F.col(key).cast("decimal(20,0)") * F.lit(2**31).cast("decimal(10,0)")
    # Nulls are dropped in the generator; a filter would make Spark parse the lists once more for it.
    items = df.select(start.alias("start"), F.posexplode(F.array_compact(list_col)).alias("pos", "item"))
    counted = items.groupBy("item").agg(
        F.count(F.lit(1)).alias("occurrences"), F.min(F.col("start") + F.col("pos")).alias("first"))
    top = counted.orderBy(F.desc("occurrences"), F.asc("first")).limit(k)
    return top.select(
        F.row_number().over(_rank_window()).cast("int").alias("rank"),
        "item", F.col("occurrences").cast("long").alias("occurrences"))


def _rank_window():
    from pyspark.sql import Window
    return Window.orderBy(F.desc("occurrences"), F.asc("first"))


def category_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per non-null value of a column (exact text)."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).cast("long").alias("listings")))


def frequent_levels(df: DataFrame, column: str, threshold: int = 1000) -> list[str]:
    """Values held by at least ``threshold`` rows; at most rows / threshold of them."""
    kept = category_counts(df, column).where(F.col("listings") >= threshold).select(column)
    return sorted(r[column] for r in kept.collect())


def fold_rare(c: str | Column, frequent: Sequence[str], other: str = OTHER) -> Column:
    """Keep a frequent value, replace any other non-null value by ``other``."""
    c = F.col(c) if isinstance(c, str) else c
    if not frequent:
        return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.lit(other))
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        c.isin(list(frequent)), c).otherwise(F.lit(other))


def distinct_levels(df: DataFrame, column: str) -> list[str]:
    """Distinct non-null values in code-point order."""
    levels = df.where(F.col(column).isNotNull()).select(column).distinct().orderBy(column)
    return [r[column] for r in levels.collect()]


def used_levels(df: DataFrame, columns: Sequence[str], list_columns: Sequence[str] = (),
                rare: Mapping[str, int] | None = None) -> dict[str, list[str | None]]:
    """Distinct non-null values of text and list columns in code-point order, from one pass.

    Values of a column in ``rare`` that fewer rows hold than it says come back as one None at the end.
    """
    def pair(column: str, value: Column) -> Column:
        return F.struct(F.lit(column).alias("column"), value.alias("value"))

    pairs = F.concat(F.array(*(pair(c, F.col(c)) for c in columns)),
                     *(F.transform(F.coalesce(c, F.array().cast("array<string>")), partial(pair, c)) for c in list_columns))
    counts = df.select(F.inline(pairs)).where("value is not null").groupBy("column", "value").count()
    few = F.lit(False)
    for column, least in (rare or {}).items():
        few |= (F.col("column") == column) & (F.col("count") < least)
    found: dict[str, list[str | None]] = {c: [] for c in (*columns, *list_columns)}
    for r in counts.select("column", F.when(~few, F.col("value")).alias("value")).distinct().collect():
        found[r["column"]].append(r["value"])
    return {c: sorted(levels, key=lambda v: (v is None, v)) for c, levels in found.items()}


def restrict_to(c: str | Column, vocabulary: Sequence[str]) -> Column:
    """Keep only vocabulary elements of an array, preserving order and repeats."""
    c = F.col(c) if isinstance(c, str) else c
    vocab = F.lit(list(vocabulary)).cast("array<string>")
    return F.filter(c, lambda x: F.array_contains(vocab, x))


def count_in(c: str | Column, vocabulary: Sequence[str], inside: bool = True) -> Column:
    """Elements of an array inside (or outside) a vocabulary, repeats counted."""
    c = F.col(c) if isinstance(c, str) else c
    vocab = F.lit(list(vocabulary)).cast("array<string>")
    if inside:
        return F.size(F.filter(c, lambda x: F.array_contains(vocab, x))).cast("int")
    return F.size(F.filter(c, lambda x: ~F.array_contains(vocab, x))).cast("int")


@dataclass
class Encoding:
    """One encoded feature: the source column, the level and the feature name."""
    encoder: str
    level: str
    feature: str
    dropped: bool = False


@dataclass
class EncoderState:
    """Fitted state of the listing encoders."""
    multi_hot: dict[str, list[str]] = field(default_factory=dict)   # list column -> labels
    one_hot: dict[str, list[str]] = field(default_factory=dict)     # column -> sorted levels
    frequent: dict[str, list[str]] = field(default_factory=dict)    # column -> kept values

    def encodings(self) -> list[Encoding]:
        out = []
        for col, labels in self.multi_hot.items():
            out += [Encoding(col, lab, f"{col}_{lab}") for lab in labels]
        for col, levels in self.one_hot.items():
            out += [Encoding(col, lev, f"{col}_{lev}", dropped=(i == 0))
                    for i, lev in enumerate(levels)]
        return out

    def feature_names(self) -> list[str]:
        return [e.feature for e in self.encodings() if not e.dropped]


def multi_hot_columns(list_col: str, labels: Sequence[str]) -> dict[str, Column]:
    """0/1 column per label: 1 when the array holds the label (repeats still 1)."""
    arr = F.coalesce(F.col(list_col), F.array().cast("array<string>"))
    return {f"{list_col}_{lab}": F.array_contains(arr, F.lit(lab)).cast("int") for lab in labels}


def multi_hot_array(list_col: str, labels: Sequence[str]) -> Column:
    """``multi_hot_columns`` as one array in the order of the labels."""
    held = F.coalesce(F.col(list_col), F.array().cast("array<string>"))
    wanted = F.lit(list(labels)).cast("array<string>")
    # The list is bound to a variable, or Spark may make it anew (parse its text) for every label.
    return F.get(F.transform(F.array(held), lambda own: F.transform(
        wanted, lambda label: F.array_contains(own, label).cast("int"))), F.lit(0))


def multi_hot_long(df: DataFrame, ids: Sequence[str], list_col: str, labels: Sequence[str]) -> DataFrame:
    """One row (ids..., feature, value) per row and label, as ``multi_hot_columns`` names and fills them."""
    names = F.lit([f"{list_col}_{label}" for label in labels]).cast("array<string>")
    return df.select(*map(qcol, ids), F.inline(F.arrays_zip(
        names.alias("feature"), multi_hot_array(list_col, labels).alias("value"))))


def one_hot_columns(column: str, levels: Sequence[str], drop_first: bool = True) -> dict[str, Column]:
    """0/1 column per level (first level dropped); null gives 0 everywhere."""
    keep = list(levels)[1:] if drop_first else list(levels)
    return {f"{column}_{lev}": F.col(column).eqNullSafe(F.lit(lev)).cast("int") for lev in keep}


def to_long(df: DataFrame, ids: Sequence[str], columns: Sequence[str], name: str = "feature",
            value: str = "value") -> DataFrame:
    """Unpivot wide feature columns into (ids..., name, value) rows."""
    if not columns:
        return df.select(*ids, F.lit(None).cast("string").alias(name),
                         F.lit(None).cast("double").alias(value)).where(F.lit(False))
    return df.unpivot([qcol(i) for i in ids], [qcol(c) for c in columns], name, value)


def to_long_features(df: DataFrame, ids: Sequence[str], features: dict[str, Column]) -> DataFrame:
    """One row (ids..., feature, value) per row and feature.

    Feature names are data here and not column names, so any text may be one, in either case.
    """
    if not features:
        return to_long(df, ids, [])
    pairs = F.array(*(F.struct(F.lit(name).alias("feature"), value.alias("value"))
                      for name, value in features.items()))
    return df.select(*map(qcol, ids), F.inline(pairs))


def qcol(name: str) -> Column:
    """A column by its exact name, even when the name holds dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")
