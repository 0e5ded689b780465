"""Jobs over listings through time and across the market: change history, effects of amenities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staywise.functions import parse_list
from staywise.operators.cleaning import LABEL_REQUIRED, dedupe_keep_first, drop_unlabelled
from staywise.operators.history import build_versions, merge_versions
from staywise.plans.columns import ALL_COLUMNS_SQL, LISTINGS_WITH_IDS_SQL, clean_token_sql
from staywise.plans.listings import LABEL
from staywise.session import fresh_workspace
from staywise.sources.listings import read_listings
from staywise.sources.store import current, new_write, publish

LISTING_KEY = ["city", "listing_id"]
HISTORY = "history"


def add_to_history(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    """Merge typed listing rows into the history stored under ``root`` and return the new history.

    The order in which snapshots arrive does not matter, nor whether one arrives twice. The merged
    history is written beside the old one and then replaces it.
    """
    try:
        known = spark.read.parquet(f"{current(spark, root, HISTORY).path}/versions")
        merged = merge_versions(known, rows, LISTING_KEY, "last_scraped")
    except FileNotFoundError:
        merged = build_versions(rows, LISTING_KEY, "last_scraped")
    path = new_write(root, HISTORY)
    merged.write.parquet(f"{path}/versions")
    publish(spark, path)
    return spark.read.parquet(f"{path}/versions")


def listing_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each listing looked like when: its versions, with the dates between which each held."""
    history = add_to_history(spark, fresh_workspace(spark, "listing_history"), read_listings(spark, sf_dir))
    return history.select(*LISTING_KEY, "version", "valid_from", "valid_to", "price", "estimated_occupancy_l365d", LABEL)


def amenity_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which amenities go with better ratings and more booked nights, among listings alike.

    Alike are listings of one city, room type and size. In each such group holders of an amenity are
    compared with the others; the differences are averaged by the number of holders. A label of null
    stands for the whole group, so rows and totals come from one pass.
    """
    alike = ["city", "room_type", "accommodates"]
    outcomes = {"rating_effect": LABEL, "occupancy_effect": "estimated_occupancy_l365d"}
    rows = drop_unlabelled(dedupe_keep_first(read_listings(spark, sf_dir), keep=[
        *alike, "amenities", outcomes["occupancy_effect"], *LABEL_REQUIRED]))
    labels = F.array_distinct(F.array_compact(parse_list("amenities")))
    everyone = F.array(F.lit(None).cast("string"))
    sums = rows.select(*alike, *outcomes.values(), F.explode(F.concat(everyone, labels)).alias("amenity")) \
        .groupBy(*alike, "amenity").agg(F.count(F.lit(1)).alias("n"), *(F.sum(c).alias(c) for c in outcomes.values()))
    group = Window.partitionBy(*alike)

    def total(column: str):
        return F.max(F.when(F.col("amenity").isNull(), F.col(column))).over(group)

    compared = sums.withColumns({"others": total("n") - F.col("n"), **{
        name: total(c) - F.col(c) for name, c in outcomes.items()}}).where("amenity is not null")
    # A group without others gives no difference.
    gaps = {name: F.col(c) - F.col("n") * F.try_divide(F.col(name), F.col("others")) for name, c in outcomes.items()}
    holders = F.sum(F.when(F.col("others") > 0, F.col("n")).otherwise(0))
    return compared.groupBy("amenity").agg(
        F.sum("n").alias("holders"), holders.alias("compared"),
        *(F.round(F.try_divide(F.sum(gap), holders), 10).alias(name) for name, gap in gaps.items()))


# --- reference SQL (DuckDB, over views named listings_la and listings_ny) -------------

_VALUES_SQL = ALL_COLUMNS_SQL.replace(clean_token_sql("last_scraped") + ", ", "")
LISTING_HISTORY_SQL = LISTINGS_WITH_IDS_SQL + f"""
, dated AS (SELECT city, listing_id, last_scraped, price, estimated_occupancy_l365d, review_scores_rating,
                   md5(CAST(row({_VALUES_SQL}) AS VARCHAR)) AS content
            FROM listings QUALIFY row_number() OVER (PARTITION BY city, listing_id, last_scraped ORDER BY id) = 1),
  changes AS (SELECT * FROM dated QUALIFY content IS DISTINCT FROM
                     lag(content) OVER (PARTITION BY city, listing_id ORDER BY last_scraped))
SELECT city, listing_id, CAST(row_number() OVER listing AS INTEGER) AS version, CAST(last_scraped AS DATE) AS valid_from,
       CAST(lead(last_scraped) OVER listing AS DATE) AS valid_to, {clean_token_sql('price')} AS price,
       estimated_occupancy_l365d, review_scores_rating
FROM changes WINDOW listing AS (PARTITION BY city, listing_id ORDER BY last_scraped)"""

AMENITY_EFFECTS_SQL = LISTINGS_WITH_IDS_SQL + f"""
, firsts AS (SELECT min(id) AS id FROM listings GROUP BY {ALL_COLUMNS_SQL}),
  labelled AS (SELECT id, city, {clean_token_sql('room_type')} AS kind, accommodates AS size, review_scores_rating AS rating,
                      estimated_occupancy_l365d AS nights,
                      CASE WHEN json_valid(amenities) THEN list_distinct(from_json(amenities, '["VARCHAR"]')) END AS labels
               FROM listings SEMI JOIN firsts USING (id)
               WHERE {clean_token_sql('first_review')} IS NOT NULL AND {clean_token_sql('last_review')} IS NOT NULL
                 AND review_scores_rating IS NOT NULL AND NOT isnan(review_scores_rating)),
  everyone AS (SELECT city, kind, size, count(*) AS n, sum(rating) AS rating, sum(nights) AS nights FROM labelled GROUP BY ALL),
  holding AS (SELECT city, kind, size, amenity, count(*) AS n, sum(rating) AS rating, sum(nights) AS nights
              FROM (SELECT *, unnest(labels) AS amenity FROM labelled) GROUP BY city, kind, size, amenity),
  gaps AS (SELECT amenity, h.n, e.n > h.n AS fair,
                  CASE WHEN fair THEN h.rating / h.n - (e.rating - h.rating) / (e.n - h.n) END AS by_rating,
                  CASE WHEN fair THEN h.nights / h.n - (e.nights - h.nights) / (e.n - h.n) END AS by_nights
           FROM holding h JOIN everyone e ON h.city = e.city AND h.size = e.size AND h.kind IS NOT DISTINCT FROM e.kind)
SELECT amenity, CAST(sum(n) AS BIGINT) AS holders, CAST(coalesce(sum(n) FILTER (fair), 0) AS BIGINT) AS compared,
       round(sum(n * by_rating) / sum(n) FILTER (fair), 10) AS rating_effect,
       round(sum(n * by_nights) / sum(n) FILTER (fair), 10) AS occupancy_effect
FROM gaps GROUP BY amenity"""
