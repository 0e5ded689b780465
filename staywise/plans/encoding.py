"""Encoder jobs: list vocabularies, top amenities, rare folding, one- and multi-hot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.functions import parse_list
from staywise.plans.columns import LISTINGS_WITH_IDS_SQL, clean_token_sql
from staywise.operators.cleaning import dedupe_keep_first, drop_unlabelled
from staywise.operators.encoders import (category_counts, count_in, distinct_levels,
                                         fold_rare, frequent_levels, list_labels,
                                         multi_hot_long, one_hot_columns, restrict_to,
                                         to_long_features, top_k_elements)
from staywise.plans.listings import (CATEGORY_COLUMNS, RARE_THRESHOLD, TOP_AMENITIES,
                                     fit_listing_encoders, parse_lists)
from staywise.sources.listings import LA, NY, read_listings


def _amenities(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_listings(spark, sf_dir).select("id", "city", parse_list("amenities").alias("amenities"))


def top_amenities(spark: SparkSession, sf_dir: str, k: int = TOP_AMENITIES) -> DataFrame:
    """The k most frequent amenity labels by occurrences; first seen wins ties."""
    return top_k_elements(_amenities(spark, sf_dir), "amenities", k).select(
        "rank", F.col("item").alias("amenity"), "occurrences")


def approx_top_amenities(spark: SparkSession, sf_dir: str, k: int = TOP_AMENITIES,
                         max_items_tracked: int = 20_000) -> DataFrame:
    """Frequent amenity labels from a bounded-size frequent-items sketch.

    Each task keeps at most ``max_items_tracked`` counters and sketches merge
    on the way to one result, so memory does not grow with the data; the
    count error is a small fraction of all elements (about 3.5 / tracked).
    """
    items = _amenities(spark, sf_dir).select(F.explode("amenities").alias("amenity"))
    top = items.agg(F.expr(f"approx_top_k(amenity, {int(k)}, {int(max_items_tracked)})").alias("t"))
    return top.select(F.explode("t").alias("e")).select(
        F.col("e.item").alias("amenity"), F.col("e.count").cast("long").alias("approx_occurrences"))


def restrict_amenities_to_top(spark: SparkSession, sf_dir: str, k: int = TOP_AMENITIES) -> DataFrame:
    df = _amenities(spark, sf_dir)
    vocab = [r["item"] for r in top_k_elements(df, "amenities", k).collect()]
    return df.select("id", restrict_to("amenities", vocab).alias("amenities"))


def amenity_multi_hot(spark: SparkSession, sf_dir: str, k: int = TOP_AMENITIES) -> DataFrame:
    df = _amenities(spark, sf_dir)
    vocab = sorted(r["item"] for r in top_k_elements(df, "amenities", k).collect())
    return multi_hot_long(df, ["id"], "amenities", vocab)


def verification_multi_hot(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = read_listings(spark, sf_dir).select(
        "id", parse_list("host_verifications").alias("host_verifications"))
    labels = list_labels(df, "host_verifications")
    return multi_hot_long(df, ["id"], "host_verifications", labels)


def property_type_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return category_counts(read_listings(spark, sf_dir, ids=False), "property_type")


def fold_rare_property_types(spark: SparkSession, sf_dir: str,
                             threshold: int = RARE_THRESHOLD) -> DataFrame:
    df = read_listings(spark, sf_dir)
    frequent = frequent_levels(df, "property_type", threshold)
    return df.select("id", fold_rare("property_type", frequent).alias("property_type"))


def one_hot_categories(spark: SparkSession, sf_dir: str, threshold: int = RARE_THRESHOLD) -> DataFrame:
    df = read_listings(spark, sf_dir)
    frequent = frequent_levels(df, "property_type", threshold)
    folded = df.select("id", fold_rare("property_type", frequent).alias("property_type"),
                       "room_type", "city")
    cols = {}
    for c in CATEGORY_COLUMNS:
        cols.update(one_hot_columns(c, distinct_levels(folded, c)))
    return to_long_features(folded, ["id"], cols)


def fitted_vocabularies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encoder state fitted on the deduplicated, labelled rows, with feature names."""
    rows = drop_unlabelled(dedupe_keep_first(read_listings(spark, sf_dir)))
    parsed = parse_lists(rows).persist()
    enc = fit_listing_encoders(parsed)
    parsed.unpersist()
    out = []
    for e in enc.state.encodings():
        out.append((e.encoder, e.level, e.feature, e.dropped))
    return spark.createDataFrame(out, "encoder string, level string, feature string, dropped boolean")


def encode_with_foreign_vocabulary(spark: SparkSession, sf_dir: str,
                                   threshold: int = RARE_THRESHOLD, k: int = TOP_AMENITIES) -> DataFrame:
    """Fit encoders on Los Angeles rows, apply them to New York rows."""
    df = read_listings(spark, sf_dir).select(
        "id", "city", "property_type", parse_list("amenities").alias("amenities"),
        parse_list("host_verifications").alias("host_verifications"))
    la = df.where(F.col("city") == LA)
    ny = df.where(F.col("city") == NY)
    frequent = frequent_levels(la, "property_type", threshold)
    top = [r["item"] for r in top_k_elements(la, "amenities", k).collect()]
    labels = list_labels(la, "host_verifications")
    return ny.select("id", fold_rare("property_type", frequent).alias("property_type"),
                     count_in("amenities", top).alias("amenities_kept"),
                     count_in("host_verifications", labels, inside=False).alias("verifications_unseen"))




# --- reference SQL (DuckDB, over views named listings_la and listings_ny) -------------

PROPERTY_TYPE_COUNTS_SQL = LISTINGS_WITH_IDS_SQL + f"""
SELECT pt AS property_type, count(*) AS listings
FROM (SELECT {clean_token_sql('property_type')} AS pt FROM listings) WHERE pt IS NOT NULL GROUP BY pt"""

FOLDED_PROPERTY_TYPES_SQL = LISTINGS_WITH_IDS_SQL + f"""
, typed AS (SELECT id, {clean_token_sql('property_type')} AS pt FROM listings),
  counts AS (SELECT pt, count(*) AS n FROM typed WHERE pt IS NOT NULL GROUP BY pt)
SELECT id, CASE WHEN typed.pt IS NULL THEN NULL WHEN n >= 1000 THEN typed.pt ELSE 'Other' END
       AS property_type
FROM typed LEFT JOIN counts ON typed.pt = counts.pt"""
