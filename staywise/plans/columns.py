"""Per-column jobs over the typed listing table: reading, tokens, conversions, cleaning.

Every job takes a data folder holding ``listings_la`` and ``listings_ny`` and
returns a DataFrame keyed by the dense row id.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staywise.functions import (MISSING_TOKENS, first_number, flag_to_number,
                                is_valid_date_text, is_valid_number_text, parse_list,
                                parse_money, parse_percent, response_time_code)
from staywise.operators.cleaning import (NIGHT_COLUMNS, backfill_from_text, dedupe_keep_first,
                                         drop_unlabelled, null_above)
from staywise.operators.encoders import to_long
from staywise.operators.imputation import fit_hot_deck, impute_report
from staywise.plans.listings import (DATE_COLUMNS, FLAG_COLUMNS, IMPUTED_COLUMNS, LABEL,
                                     LIST_COLUMNS, NUMERIC_COLUMNS, RATE_COLUMNS,
                                     convert_dates, days_since_name)
from staywise.sources.listings import (city_tables, read_listing_tables, read_listings)
from staywise.session import fresh_workspace, path_exists


def read_listing_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Both snapshots as one typed table: id, city and every snapshot column."""
    return read_listings(spark, sf_dir)


def number_listing_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dense id in source-then-file order, with city and the source listing id."""
    return read_listing_tables(spark, city_tables(sf_dir), clean=False).select("id", "city", "listing_id")


def normalize_missing_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per city and text column: token values, and nulls once tokens are nulled."""
    parts = []
    for city, path in city_tables(sf_dir):
        if not path_exists(spark, path):
            raise FileNotFoundError(f"listing table not found: {path}")
        raw = spark.read.parquet(path)
        text = [f.name for f in raw.schema.fields if isinstance(f.dataType, T.StringType)]
        aggs = []
        for c in text:
            is_token = F.col(c).isin(MISSING_TOKENS)
            aggs += [F.sum(F.when(is_token, 1).otherwise(0)).cast("long").alias(f"t:{c}"),
                     F.sum(F.when(is_token | F.col(c).isNull(), 1).otherwise(0)).cast("long").alias(f"n:{c}")]
        row = raw.agg(*aggs).first()
        parts += [(city, c, int(row[f"t:{c}"] or 0), int(row[f"n:{c}"] or 0)) for c in text]
    return spark.createDataFrame(parts, "city string, column string, token_values bigint, nulls_after bigint")


def date_day_offsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whole-day offsets of the four date columns from 2024-01-01."""
    df = convert_dates(read_listings(spark, sf_dir).select("id", *DATE_COLUMNS))
    return df.select("id", *[days_since_name(c) for c in DATE_COLUMNS])


def flag_columns_to_numbers(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = read_listings(spark, sf_dir)
    return df.select("id", *[flag_to_number(c).alias(c) for c in FLAG_COLUMNS])


def response_time_ordinal(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = read_listings(spark, sf_dir)
    return df.select("id", response_time_code("host_response_time").alias("host_response_time"))


def rate_percent_to_fraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = read_listings(spark, sf_dir)
    return df.select("id", *[parse_percent(c, what=c).alias(c) for c in RATE_COLUMNS])


def parse_price(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_listings(spark, sf_dir).select("id", parse_money("price").alias("price"))


def cast_numeric_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The eighteen numeric columns as doubles, one row per listing and column."""
    df = read_listings(spark, sf_dir).select(
        "id", *[F.col(c).cast("double").alias(c) for c in NUMERIC_COLUMNS])
    return to_long(df, ["id"], NUMERIC_COLUMNS, "column", "value")


def parse_list_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = read_listings(spark, sf_dir).select("id", *[parse_list(c).alias(c) for c in LIST_COLUMNS])
    return to_long(df, ["id"], LIST_COLUMNS, "column", "items")


def numeric_feature_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Columns stored as numbers (but id and label) as features, nulls as 0, in long form."""
    df = read_listings(spark, sf_dir)
    numeric = [f.name for f in df.schema.fields
               if isinstance(f.dataType, T.NumericType) and f.name not in ("id", LABEL)]
    wide = df.select("id", F.coalesce(F.col(LABEL), F.lit(0.0)).alias("label"),
                     *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in numeric])
    return to_long(wide, ["id", "label"], numeric, "feature", "value").select(
        "id", "feature", "value", "label")


def split_convertible(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose dates, prices and rates all convert, and the failing cells of the others.

    A failing cell comes as id, city, column and raw_value, its text unchanged.
    """
    checks = [F.when(F.col(c).isNotNull() & ~is_valid_date_text(c),
                     F.struct(F.lit(c).alias("column"), F.col(c).alias("raw_value")))
              for c in ["host_since", "last_scraped", "first_review", "last_review"]]
    checks += [F.when(F.col(c).isNotNull() & ~is_valid_number_text(c),
                      F.struct(F.lit(c).alias("column"), F.col(c).alias("raw_value")))
               for c in ["price", "host_response_rate", "host_acceptance_rate"]]
    bad = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return df.where(F.size(bad) == 0), df.select("id", "city", F.inline(bad))


def validate_listing_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the cells that cannot be converted to a quarantine table with the run's time.

    The rows without such a cell are written beside it, ready for preprocessing.
    """
    root = fresh_workspace(spark, "validate_listing_rows")
    clean, failing = split_convertible(read_listings(spark, sf_dir))
    failing.withColumn("quarantined_at", F.current_timestamp()).write.parquet(f"{root}/quarantine")
    clean.write.parquet(f"{root}/clean")
    return spark.read.parquet(f"{root}/quarantine").drop("quarantined_at")


def dedupe_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per group of repeated rows: lowest id, city and group size."""
    return dedupe_keep_first(read_listings(spark, sf_dir), copies="copies", keep=["city"])


def impute_host_columns(spark: SparkSession, sf_dir: str, seed: int = 42) -> DataFrame:
    """Observed and imputed counts per host column and value, cities pooled."""
    df = read_listings(spark, sf_dir).select("id", *IMPUTED_COLUMNS)
    model = fit_hot_deck(df, IMPUTED_COLUMNS, seed=seed)
    return impute_report(df, model)


def drop_unlabelled_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return drop_unlabelled(read_listings(spark, sf_dir)).select("id", "city")


def bath_count_from_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = read_listings(spark, sf_dir)
    return df.select("id", "bathrooms_text", first_number("bathrooms_text").alias("baths"))


def backfill_bathrooms(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = backfill_from_text(read_listings(spark, sf_dir).select("id", "bathrooms", "bathrooms_text"))
    return df.select("id", "bathrooms")


def null_night_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = read_listings(spark, sf_dir).select("id", *[null_above(c).alias(c) for c in NIGHT_COLUMNS])
    return to_long(df, ["id"], NIGHT_COLUMNS, "column", "value")


# --- reference SQL (DuckDB, over views named listings_la and listings_ny) -------------
# Each statement states what the job of the same name returns; tests compare them.

_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def clean_token_sql(column: str) -> str:
    """SQL expression nulling missing-value tokens of a text column."""
    return f"CASE WHEN {column} IN ({_TOKENS_SQL}) THEN NULL ELSE {column} END"


LISTINGS_WITH_IDS_SQL = """
WITH la AS (SELECT *, NULL::VARCHAR AS license_, 'Los Angeles' AS city,
                   row_number() OVER () - 1 AS id FROM listings_la),
     ny AS (SELECT *, license AS license_, 'New York' AS city,
                   (SELECT count(*) FROM listings_la) + row_number() OVER () - 1 AS id FROM listings_ny),
     listings AS (
        SELECT id, city, listing_id, name, description, host_id, host_since, host_response_time,
               host_response_rate, host_acceptance_rate, host_is_superhost, host_listings_count,
               host_total_listings_count, host_verifications, host_has_profile_pic, neighbourhood,
               latitude, longitude, property_type, room_type, accommodates, bathrooms, bathrooms_text,
               bedrooms, beds, amenities, price, minimum_nights, maximum_nights, minimum_minimum_nights,
               maximum_minimum_nights, minimum_maximum_nights, maximum_maximum_nights,
               minimum_nights_avg_ntm, maximum_nights_avg_ntm, estimated_occupancy_l365d, last_scraped,
               first_review, last_review, review_scores_rating, instant_bookable, license_ AS license
        FROM la UNION ALL BY NAME
        SELECT id, city, listing_id, name, description, host_id, host_since, host_response_time,
               host_response_rate, host_acceptance_rate, host_is_superhost, host_listings_count,
               host_total_listings_count, host_verifications, host_has_profile_pic, neighbourhood,
               latitude, longitude, property_type, room_type, accommodates, bathrooms, bathrooms_text,
               bedrooms, beds, amenities, price, minimum_nights, maximum_nights, minimum_minimum_nights,
               maximum_minimum_nights, minimum_maximum_nights, maximum_maximum_nights,
               minimum_nights_avg_ntm, maximum_nights_avg_ntm, estimated_occupancy_l365d, last_scraped,
               first_review, last_review, review_scores_rating, instant_bookable, license_ AS license
        FROM ny)
"""

ROW_NUMBERS_SQL = LISTINGS_WITH_IDS_SQL + "SELECT id, city, listing_id FROM listings"

DAY_OFFSETS_SQL = LISTINGS_WITH_IDS_SQL + "SELECT id, " + ", ".join(
    f"CAST(CAST({clean_token_sql(c)} AS DATE) - DATE '2024-01-01' AS INTEGER) AS {c}_days_since"
    for c in DATE_COLUMNS) + " FROM listings"

FLAG_NUMBERS_SQL = LISTINGS_WITH_IDS_SQL + "SELECT id, " + ", ".join(
    f"CASE {c} WHEN 't' THEN 1.0::DOUBLE WHEN 'f' THEN 0.0::DOUBLE END AS {c}"
    for c in FLAG_COLUMNS) + " FROM listings"

RESPONSE_TIME_CODES_SQL = LISTINGS_WITH_IDS_SQL + """
SELECT id, CASE host_response_time WHEN 'within an hour' THEN 0.0::DOUBLE
    WHEN 'within a few hours' THEN 1.0 WHEN 'within a day' THEN 2.0
    WHEN 'a few days or more' THEN 3.0 END AS host_response_time FROM listings"""


def _money_sql(column: str) -> str:
    stripped = f"replace(replace(replace({clean_token_sql(column)}, '$', ''), ',', ''), '%', '')"
    return f"CAST(NULLIF({stripped}, '') AS DOUBLE)"


RATE_FRACTIONS_SQL = LISTINGS_WITH_IDS_SQL + "SELECT id, " + ", ".join(
    f"{_money_sql(c)} / 100 AS {c}" for c in RATE_COLUMNS) + " FROM listings"

PRICES_SQL = LISTINGS_WITH_IDS_SQL + f"SELECT id, {_money_sql('price')} AS price FROM listings"

BATH_COUNTS_SQL = LISTINGS_WITH_IDS_SQL + f"""
SELECT id, {clean_token_sql('bathrooms_text')} AS bathrooms_text,
       CAST(NULLIF(regexp_extract({clean_token_sql('bathrooms_text')}, '(\\d+\\.?\\d*)', 1), '') AS DOUBLE) AS baths
FROM listings"""

BACKFILLED_BATHROOMS_SQL = LISTINGS_WITH_IDS_SQL + f"""
SELECT id, coalesce(CASE WHEN isnan(bathrooms) THEN NULL ELSE bathrooms END,
       CAST(NULLIF(regexp_extract({clean_token_sql('bathrooms_text')}, '(\\d+\\.?\\d*)', 1), '') AS DOUBLE))
       AS bathrooms
FROM listings"""

LABELLED_ROWS_SQL = LISTINGS_WITH_IDS_SQL + f"""
SELECT id, city FROM listings
WHERE {clean_token_sql('first_review')} IS NOT NULL AND {clean_token_sql('last_review')} IS NOT NULL
  AND review_scores_rating IS NOT NULL AND NOT isnan(review_scores_rating)"""

NIGHT_VALUES_SQL = LISTINGS_WITH_IDS_SQL + " UNION ALL ".join(
    f"SELECT id, '{c}' AS \"column\", CASE WHEN CAST({c} AS DOUBLE) <= 365 THEN CAST({c} AS DOUBLE) END "
    f"AS value FROM listings" for c in NIGHT_COLUMNS)

ALL_COLUMNS_SQL = ", ".join(
    clean_token_sql(c) if c in ("name", "description", "host_since", "host_response_time",
                           "host_response_rate", "host_acceptance_rate", "host_is_superhost",
                           "host_verifications", "host_has_profile_pic", "neighbourhood",
                           "property_type", "room_type", "bathrooms_text", "amenities", "price",
                           "last_scraped", "first_review", "last_review", "instant_bookable", "license")
    else c for c in ["city", "listing_id", "name", "description", "host_id", "host_since",
                     "host_response_time", "host_response_rate", "host_acceptance_rate",
                     "host_is_superhost", "host_listings_count", "host_total_listings_count",
                     "host_verifications", "host_has_profile_pic", "neighbourhood", "latitude",
                     "longitude", "property_type", "room_type", "accommodates", "bathrooms",
                     "bathrooms_text", "bedrooms", "beds", "amenities", "price", "minimum_nights",
                     "maximum_nights", "minimum_minimum_nights", "maximum_minimum_nights",
                     "minimum_maximum_nights", "maximum_maximum_nights", "minimum_nights_avg_ntm",
                     "maximum_nights_avg_ntm", "estimated_occupancy_l365d", "last_scraped",
                     "first_review", "last_review", "review_scores_rating", "instant_bookable",
                     "license"])

REPEAT_GROUPS_SQL = LISTINGS_WITH_IDS_SQL + f"""
SELECT min(id) AS id, any_value(city) AS city, count(*) AS copies
FROM listings GROUP BY {ALL_COLUMNS_SQL}"""
