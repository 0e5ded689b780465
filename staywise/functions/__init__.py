"""Column expressions used by the listing jobs (all JVM-side, no Python UDFs)."""

from staywise.functions.columns import (
    MISSING_TOKENS,
    NUMBER_PATTERN,
    RESPONSE_TIME_ORDER,
    day_offset,
    first_number,
    flag_to_number,
    is_valid_date_text,
    is_valid_number_text,
    nan_to_null,
    null_missing_tokens,
    parse_list,
    parse_money,
    parse_percent,
    response_time_code,
    strip_money_marks,
    uniform_draw,
    unit_hash,
)

__all__ = [
    "MISSING_TOKENS",
    "NUMBER_PATTERN",
    "RESPONSE_TIME_ORDER",
    "day_offset",
    "first_number",
    "flag_to_number",
    "is_valid_date_text",
    "is_valid_number_text",
    "nan_to_null",
    "null_missing_tokens",
    "parse_list",
    "parse_money",
    "parse_percent",
    "response_time_code",
    "strip_money_marks",
    "uniform_draw",
    "unit_hash",
]
