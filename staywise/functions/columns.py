"""Scalar column functions: text cleaning, typed parsing and seeded hashing.

Everything here returns a ``Column`` built from Spark SQL built-ins, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that mean "missing" when a listing file is read (the usual CSV
# reader's default set), compared exactly: case-sensitive, no trimming.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# Host response time levels, fastest first; the code is the position.
RESPONSE_TIME_ORDER = [
    "within an hour",
    "within a few hours",
    "within a day",
    "a few days or more",
]

# A decimal number: optional sign, digits, optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# A bracketed list of quoted strings (single or double quotes, backslash
# escapes inside), nothing else.  Possessive quantifiers keep the Java regex
# engine from recursing per character on long texts.
_SQ = r"'(?:[^'\\]++|\\.)*+'"
_DQ = r'"(?:[^"\\]++|\\.)*+"'
_ITEM = f"(?:{_SQ}|{_DQ})"
LIST_PATTERN = rf"^\s*+\[\s*+(?:{_ITEM}\s*+(?:,\s*+{_ITEM}\s*+)*+)?\]\s*+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_missing_tokens(c: str | Column) -> Column:
    """Text equal to a missing-value token becomes null; other text is kept as is."""
    c = _col(c)
    return F.when(c.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null, so one missing concept remains."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def strip_money_marks(c: str | Column) -> Column:
    """Remove every ``$``, ``,`` and ``%``; an empty remainder becomes null."""
    stripped = F.translate(_col(c), "$,%", "")
    return F.when(stripped == "", F.lit(None).cast("string")).otherwise(stripped)


def is_valid_number_text(c: str | Column) -> Column:
    """True when the text, after stripping money marks, is empty or a decimal number."""
    stripped = strip_money_marks(c)
    return stripped.isNull() | stripped.rlike(NUMBER_PATTERN)


def _strict_number(text: Column, what: str) -> Column:
    return (F.when(text.isNull(), F.lit(None).cast("double"))
            .when(text.rlike(NUMBER_PATTERN), text.cast("double"))
            .otherwise(F.raise_error(F.concat(F.lit(f"cannot read {what} as a number: "), text))
                       .cast("double")))


def parse_money(c: str | Column, what: str = "price") -> Column:
    """``$1,250.00`` -> 1250.0; ``$`` -> null; text that is not a number raises."""
    return _strict_number(strip_money_marks(c), what)


def parse_percent(c: str | Column, what: str = "rate") -> Column:
    """``95%`` -> 0.95; ``%`` -> null; text that is not a number raises."""
    return _strict_number(strip_money_marks(c), what) / F.lit(100.0)


def flag_to_number(c: str | Column) -> Column:
    """Exactly ``t`` -> 1.0, exactly ``f`` -> 0.0, anything else -> null."""
    c = _col(c)
    return F.when(c == "t", F.lit(1.0)).when(c == "f", F.lit(0.0)).otherwise(F.lit(None).cast("double"))


def response_time_code(c: str | Column, order: list[str] = RESPONSE_TIME_ORDER) -> Column:
    """Ordinal code of a level in ``order`` (0.0 fastest); unknown text -> null."""
    c = _col(c)
    expr = None
    for code, level in enumerate(order):
        expr = (F.when(c == level, F.lit(float(code))) if expr is None
                else expr.when(c == level, F.lit(float(code))))
    return expr.otherwise(F.lit(None).cast("double"))


def is_valid_date_text(c: str | Column) -> Column:
    """True when the text is a real calendar date written ``yyyy-MM-dd``."""
    c = _col(c)
    return c.rlike(DATE_PATTERN) & F.try_to_date(c, "yyyy-MM-dd").isNotNull()


def day_offset(c: str | Column, anchor: str = "2024-01-01", what: str = "date") -> Column:
    """Whole days from ``anchor`` to the date text (negative before it).

    Null stays null; non-null text that is not a ``yyyy-MM-dd`` date raises.
    """
    c = _col(c)
    parsed = F.when(c.isNull(), F.lit(None).cast("date")).when(
        is_valid_date_text(c), F.try_to_date(c, "yyyy-MM-dd")
    ).otherwise(F.raise_error(F.concat(F.lit(f"cannot read {what} as a date: "), c)).cast("date"))
    return F.datediff(parsed, F.to_date(F.lit(anchor))).cast("int")


def first_number(c: str | Column) -> Column:
    """First unsigned number in a text (``1.5 shared baths`` -> 1.5), else null."""
    found = F.regexp_extract(_col(c), r"(\d+\.?\d*)", 1)
    return F.when(found == "", F.lit(None).cast("double")).otherwise(found.cast("double"))


def parse_list(c: str | Column) -> Column:
    """Parse list text such as ``['a', 'b']`` or ``["a, b"]`` into array<string>.

    Only a bracketed list of quoted strings is accepted; null, empty, ``[]`` and
    anything malformed (unbalanced brackets or quotes, non-string elements) give
    an empty array.
    """
    c = _col(c)
    quoted = F.regexp_extract_all(c, F.lit(f"({_ITEM})"), F.lit(1))
    items = F.transform(quoted, lambda q: _unescape(F.substring(q, F.lit(2), F.length(q) - 2)))
    # The JSON reader takes both quotes and is faster, but has escapes of its own.
    as_json = F.when(~c.rlike(r"\\[^u\"\\]"), F.from_json(c, "array<string>", {"allowUnquotedControlChars": "true"}))
    return F.when(c.rlike(LIST_PATTERN), F.coalesce(as_json, items)).otherwise(F.array().cast("array<string>"))


def _unescape(text: Column) -> Column:
    r"""Decode ``\"``, ``\'``, ``\\`` and ``\uXXXX``; any other text stays as it is."""
    codes = r"(?:\\u[0-9a-fA-F]{4})+"
    parts = F.regexp_extract_all(text, F.lit(rf"({codes}|\\[\"'\\]|[^\\]+|\\)"), F.lit(1))

    def decoded(part: Column) -> Column:
        return (F.when(part.rlike(f"^{codes}$"), F.get(F.from_json(
                    F.concat(F.lit('["'), part, F.lit('"]')), "array<string>"), 0))
                .when(part.rlike(r"^\\[\"'\\]$"), F.substring(part, 2, 1)).otherwise(part))

    return F.when(text.contains("\\"), F.array_join(F.transform(parts, decoded), "")).otherwise(text)


def unit_hash(seed: int, salt: str, *keys: str | Column) -> Column:
    """A seeded 63-bit non-negative hash of the keys; equal keys, equal hash."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *[_col(k) for k in keys])
    return h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def uniform_draw(seed: int, salt: str, *keys: str | Column) -> Column:
    """A seeded uniform number in [0, 1) from the keys, independent of partitioning."""
    return (unit_hash(seed, salt, *keys).bitwiseAND(F.lit((1 << 53) - 1)).cast("double")
            / F.lit(float(1 << 53)))
