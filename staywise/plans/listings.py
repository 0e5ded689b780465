"""The listing recipe: column roles, type conversion and encoders of the rating jobs.

This module holds every listing-specific name and constant; the operators it
uses take column names and thresholds as parameters.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.functions import (day_offset, flag_to_number, parse_list, parse_money,
                                parse_percent, response_time_code)
from staywise.operators.cleaning import NIGHT_COLUMNS
from staywise.operators.encoders import (OTHER, EncoderState, fold_rare, multi_hot_array,
                                         one_hot_columns, qcol, top_k_elements, used_levels)

LABEL = "review_scores_rating"
DATE_COLUMNS = ["last_scraped", "host_since", "first_review", "last_review"]
FLAG_COLUMNS = ["host_is_superhost", "host_has_profile_pic", "instant_bookable"]
RATE_COLUMNS = ["host_response_rate", "host_acceptance_rate"]
LIST_COLUMNS = ["host_verifications", "amenities"]
# Texts that no feature is made of.
UNUSED_TEXTS = ["name", "description", "neighbourhood", "license"]
CATEGORY_COLUMNS = ["property_type", "room_type", "city"]
# The eighteen listing columns read as plain doubles.
NUMERIC_COLUMNS = [
    "host_listings_count", "host_total_listings_count", "latitude", "longitude", "accommodates",
    "bathrooms", "bedrooms", "beds", "minimum_nights", "maximum_nights", "minimum_minimum_nights",
    "maximum_minimum_nights", "minimum_maximum_nights", "maximum_maximum_nights",
    "minimum_nights_avg_ntm", "maximum_nights_avg_ntm", "estimated_occupancy_l365d",
    "review_scores_rating",
]
# The ten numeric features of the single-city model jobs.
MODEL_FEATURES = [
    "accommodates", "bedrooms", "beds", "latitude", "longitude", "minimum_nights",
    "maximum_nights", "estimated_occupancy_l365d", "host_listings_count",
    "host_total_listings_count",
]
IMPUTED_COLUMNS = ["host_response_rate", "host_response_time", "host_acceptance_rate"]
ANCHOR_DATE = "2024-01-01"
RARE_THRESHOLD = 1000
TOP_AMENITIES = 50


def days_since_name(c: str) -> str:
    return f"{c}_days_since"


def convert_dates(df: DataFrame, anchor: str = ANCHOR_DATE) -> DataFrame:
    """Each date column becomes ``<column>_days_since``; the text column goes."""
    out = df.withColumns({days_since_name(c): day_offset(c, anchor, what=c) for c in DATE_COLUMNS})
    return out.drop(*DATE_COLUMNS)


def convert_scalars(df: DataFrame) -> DataFrame:
    """Flags, response time, rates, price and the plain numeric columns to doubles."""
    conv: dict[str, Column] = {}
    conv.update({c: flag_to_number(c) for c in FLAG_COLUMNS})
    conv["host_response_time"] = response_time_code("host_response_time")
    conv.update({c: parse_percent(c, what=c) for c in RATE_COLUMNS})
    conv["price"] = parse_money("price", what="price")
    conv.update({c: F.col(c).cast("double") for c in NUMERIC_COLUMNS if c in df.columns})
    return df.withColumns(conv)


def convert_types(df: DataFrame) -> DataFrame:
    return convert_scalars(convert_dates(df))


def parse_lists(df: DataFrame) -> DataFrame:
    return df.withColumns({c: parse_list(c) for c in LIST_COLUMNS})


@dataclass
class ListingEncoders:
    """Fitted encoder state of the listing recipe, with data-safe column names."""
    state: EncoderState = field(default_factory=EncoderState)
    top_amenities: list[str] = field(default_factory=list)

    def column_names(self) -> dict[str, str]:
        """Feature name -> column name; a case-insensitive clash gets a ``#n`` suffix."""
        taken: set[str] = set()
        out = {}
        for feature in self.state.feature_names():
            name, n = feature, 1
            while name.lower() in taken:
                n += 1
                name = f"{feature}#{n}"
            taken.add(name.lower())
            out[feature] = name
        return out


def fit_listing_encoders(parsed: DataFrame, key: str = "id",
                         rare_threshold: int = RARE_THRESHOLD, top_k: int = TOP_AMENITIES
                         ) -> ListingEncoders:
    """Fit verification labels, the top-k amenities, frequent property types and levels."""
    levels = used_levels(parsed, CATEGORY_COLUMNS, ["host_verifications"], {"property_type": rare_threshold})
    top = [r["item"] for r in top_k_elements(parsed, "amenities", top_k, key).collect()]
    frequent = [v for v in levels["property_type"] if v is not None]
    folded = {OTHER if v is None else v for v in levels["property_type"]}
    return ListingEncoders(EncoderState(
        {"host_verifications": levels["host_verifications"], "amenities": sorted(top)},
        {c: sorted(folded) if c == "property_type" else levels[c] for c in CATEGORY_COLUMNS},
        {"property_type": frequent}), top)


def apply_listing_encoders(parsed: DataFrame, enc: ListingEncoders) -> DataFrame:
    """Replace list and category columns by their 0/1 feature columns."""
    st = enc.state
    names = enc.column_names()
    # Each list becomes one array of 0 and 1 first, so that it is searched in one place and not per column.
    df = parsed.withColumns({"property_type": fold_rare("property_type", st.frequent["property_type"]),
                             **{c: multi_hot_array(c, labels) for c, labels in st.multi_hot.items()}})
    cols: dict[str, Column] = {}
    for c, labels in st.multi_hot.items():
        for i, label in enumerate(labels):
            cols[names[f"{c}_{label}"]] = F.get(c, F.lit(i))
    for c, levels in st.one_hot.items():
        for feat, expr in one_hot_columns(c, levels).items():
            cols[names[feat]] = expr
    keep = [qcol(c) for c in df.columns if c not in LIST_COLUMNS + CATEGORY_COLUMNS]
    return df.select(*keep, *[e.alias(n) for n, e in cols.items()])


def null_night_outliers(df: DataFrame, limit: float = 365.0) -> DataFrame:
    from staywise.operators.cleaning import null_outliers
    return null_outliers(df, NIGHT_COLUMNS, limit)


def model_features(df: DataFrame) -> DataFrame:
    """The ten numeric model features as doubles with null as 0, beside id, city and label."""
    return df.select("id", "city", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                                     for c in MODEL_FEATURES], F.col(LABEL).alias("label"))


def rated(df: DataFrame) -> DataFrame:
    return df.where(F.col(LABEL).isNotNull())
