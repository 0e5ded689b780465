"""Change histories: the versions a record went through, built and extended from dated snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEEN = "seen"


def build_versions(records: DataFrame, keys: Sequence[str], at: str, row_id: str = "id") -> DataFrame:
    """One row per version: the keys, ``version`` from 1, valid_from, valid_to, ``seen`` and the values.

    Of several records of one key and date the one with the lowest ``row_id`` counts; a key's window
    holds one row per date. Records are shuffled once, by key. A record opens a version if any other
    column differs from the record before it (null equals null). ``seen`` keeps the dates and row ids
    behind a version, so that records can still be added between them. ``at`` is ISO date text.
    """
    values = [c for c in records.columns if c not in (*keys, at, row_id)]
    dated = records.repartition(*keys).groupBy(*keys, at).agg(
        F.min(row_id).alias(row_id), F.min_by(F.struct(*values), row_id).alias("_values"))
    by_date = Window.partitionBy(*keys).orderBy(at)
    opens = F.row_number().over(by_date).eqNullSafe(1) | ~F.col("_values").eqNullSafe(F.lag("_values").over(by_date))
    versions = (dated.withColumn("_opens", opens)
                .withColumn("version", F.sum(F.col("_opens").cast("int")).over(by_date).cast("int"))
                .groupBy(*keys, "version").agg(
                    F.min(at).alias("_from"), F.min_by("_values", at).alias("_values"),
                    F.sort_array(F.collect_list(F.struct(at, row_id))).alias(SEEN)))
    following = F.lead("_from").over(Window.partitionBy(*keys).orderBy("version"))
    return versions.withColumn("_to", following).select(
        *keys, "version", F.col("_from").cast("date").alias("valid_from"), F.col("_to").cast("date").alias("valid_to"),
        SEEN, "_values.*")


def merge_versions(history: DataFrame, records: DataFrame, keys: Sequence[str], at: str,
                   row_id: str = "id") -> DataFrame:
    """The history that all records so far and the new ones give together, late and repeated ones included.

    Only keys with new records are built anew.
    """
    touched = records.select(*keys).distinct()
    known = (history.join(touched, list(keys), "left_semi")
             .withColumn("_seen", F.explode(SEEN)).select("*", "_seen.*").select(records.columns))
    rest = history.join(touched, list(keys), "left_anti")
    return rest.unionByName(build_versions(known.unionByName(records), keys, at, row_id))
