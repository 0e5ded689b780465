"""Reference SQL per job name, gathered from the modules that hold the jobs."""

from staywise.plans import columns, encoding, market, modeling

ORACLE_SQL = {
    "number_listing_rows": columns.ROW_NUMBERS_SQL,
    "date_day_offsets": columns.DAY_OFFSETS_SQL,
    "flag_columns_to_numbers": columns.FLAG_NUMBERS_SQL,
    "response_time_ordinal": columns.RESPONSE_TIME_CODES_SQL,
    "rate_percent_to_fraction": columns.RATE_FRACTIONS_SQL,
    "parse_price": columns.PRICES_SQL,
    "bath_count_from_text": columns.BATH_COUNTS_SQL,
    "backfill_bathrooms": columns.BACKFILLED_BATHROOMS_SQL,
    "drop_unlabelled_listings": columns.LABELLED_ROWS_SQL,
    "null_night_outliers": columns.NIGHT_VALUES_SQL,
    "dedupe_listings": columns.REPEAT_GROUPS_SQL,
    "property_type_counts": encoding.PROPERTY_TYPE_COUNTS_SQL,
    "fold_rare_property_types": encoding.FOLDED_PROPERTY_TYPES_SQL,
    "rating_by_segment": modeling.RATING_BY_SEGMENT_SQL,
    "listing_history": market.LISTING_HISTORY_SQL,
    "amenity_effects": market.AMENITY_EFFECTS_SQL,
}
