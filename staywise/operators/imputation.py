"""Hot-deck imputation: fill nulls with draws from the column's observed values.

Every non-null row is one ticket, so a value held by a share p of the observed
rows is drawn with probability p.  Draws are seeded hashes of a row key, so the
same rows and seed give the same fills whatever the partitioning.

A fitted column is an alias table (Walker, 1974) over its distinct values: each
value has a slot of equal width, shared with at most one other value.  A draw
looks at one slot, whatever the number of values, and needs no join.  The table
has one entry per distinct value, so the imputed columns should be categorical,
as the encoded ones are.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.functions import unit_hash

HOST_COLUMNS = ["host_response_rate", "host_response_time", "host_acceptance_rate"]


@dataclass
class ColumnDonors:
    """Alias table of one column: slot i gives values[i] below own[i], else values[other[i]]."""
    column: str
    width: int                  # of a slot: the number of observed rows
    values: list[str]
    own: list[int]
    other: list[int]

    @classmethod
    def of_counts(cls, column: str, counts: Sequence[tuple[str, int]]) -> ColumnDonors:
        width = sum(n for _, n in counts)
        left = [n * len(counts) for _, n in counts]
        own, other = [width] * len(counts), list(range(len(counts)))
        short = [i for i, n in enumerate(left) if n < width]
        long = [i for i, n in enumerate(left) if n >= width]
        while short:
            i, giver = short.pop(), long[-1]
            own[i], other[i] = left[i], giver
            left[giver] -= width - left[i]
            if left[giver] < width:
                short.append(long.pop())
        return cls(column, width, [v for v, _ in counts], own, other)

    def draw(self, seed: int, key: Column) -> Column:
        def at(items: list, kind: str, i: Column) -> Column:
            return F.element_at(F.lit(items).cast(f"array<{kind}>"), (i + 1).cast("int"))

        ticket = F.pmod(unit_hash(seed, "impute:" + self.column, key), F.lit(self.width * len(self.values)))
        # A whole multiple of the width, so rounding gives the exact slot.
        within = F.pmod(ticket, F.lit(self.width))
        slot = F.round((ticket - within) / F.lit(self.width)).cast("bigint")
        chosen = F.when(within < at(self.own, "bigint", slot), slot).otherwise(
            at(self.other, "bigint", slot))
        return at(self.values, "string", chosen)


@dataclass
class HotDeckModel:
    """Fitted hot-deck imputer for several columns."""
    seed: int
    columns: list[ColumnDonors] = field(default_factory=list)


def _stacked(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])))


def fit_hot_deck(df: DataFrame, columns: Sequence[str] = HOST_COLUMNS, seed: int = 42) -> HotDeckModel:
    """Fit donors for each column; a column with no observed value is an error."""
    counts: dict[str, list[tuple[str, int]]] = {c: [] for c in columns}
    for r in (_stacked(df, columns).where(F.col("value").isNotNull()).groupBy("column", "value")
              .agg(F.count("*").alias("n")).orderBy("column", "value").collect()):
        counts[r["column"]].append((r["value"], r["n"]))
    for c, found in counts.items():
        if not found:
            raise ValueError(f"cannot impute {c}: the column has no observed value")
    return HotDeckModel(seed, [ColumnDonors.of_counts(c, found) for c, found in counts.items()])


def transform_hot_deck(df: DataFrame, model: HotDeckModel,
                       draw_key: Column | None = None, key: str = "id") -> DataFrame:
    """Fill nulls of the fitted columns; other rows and columns are unchanged."""
    draw_key = F.col(key) if draw_key is None else draw_key
    return df.withColumns({
        d.column: F.coalesce(F.col(d.column), d.draw(model.seed, draw_key).cast(df.schema[d.column].dataType))
        for d in model.columns})


def impute_report(df: DataFrame, model: HotDeckModel, key: str = "id") -> DataFrame:
    """Per (column, observed value): rows holding it before filling and nulls that got it."""
    columns = [d.column for d in model.columns]
    marked = df.select(key, *columns, *[F.col(c).isNull().alias(f"_was_{c}") for c in columns])
    stacked = transform_hot_deck(marked, model, key=key).select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"),
                 F.col(f"_was_{c}").alias("was_null")) for c in columns])))
    return stacked.groupBy("column", "value").agg(F.count_if(~F.col("was_null")).alias("observed"),
                                                  F.count_if("was_null").alias("imputed"))
