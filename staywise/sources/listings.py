"""Reading raw listing snapshots into one typed table with a dense row id.

Each city arrives as its own table (Parquet or CSV).  Columns bind by name,
every row is tagged with its city, missing-value tokens become null and each
row gets a dense 64-bit ``id`` in source-then-file order, without funnelling
rows through one partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staywise.functions import nan_to_null, null_missing_tokens
from staywise.session import path_exists

LA = "Los Angeles"
NY = "New York"

# Declared schema of a raw listing snapshot, in the order the typed table uses.
LISTING_FIELDS: list[tuple[str, T.DataType]] = [
    ("listing_id", T.LongType()),
    ("name", T.StringType()),
    ("description", T.StringType()),
    ("host_id", T.LongType()),
    ("host_since", T.StringType()),
    ("host_response_time", T.StringType()),
    ("host_response_rate", T.StringType()),
    ("host_acceptance_rate", T.StringType()),
    ("host_is_superhost", T.StringType()),
    ("host_listings_count", T.DoubleType()),
    ("host_total_listings_count", T.DoubleType()),
    ("host_verifications", T.StringType()),
    ("host_has_profile_pic", T.StringType()),
    ("neighbourhood", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("property_type", T.StringType()),
    ("room_type", T.StringType()),
    ("accommodates", T.LongType()),
    ("bathrooms", T.DoubleType()),
    ("bathrooms_text", T.StringType()),
    ("bedrooms", T.DoubleType()),
    ("beds", T.DoubleType()),
    ("amenities", T.StringType()),
    ("price", T.StringType()),
    ("minimum_nights", T.LongType()),
    ("maximum_nights", T.LongType()),
    ("minimum_minimum_nights", T.DoubleType()),
    ("maximum_minimum_nights", T.DoubleType()),
    ("minimum_maximum_nights", T.DoubleType()),
    ("maximum_maximum_nights", T.DoubleType()),
    ("minimum_nights_avg_ntm", T.DoubleType()),
    ("maximum_nights_avg_ntm", T.DoubleType()),
    ("estimated_occupancy_l365d", T.LongType()),
    ("last_scraped", T.StringType()),
    ("first_review", T.StringType()),
    ("last_review", T.StringType()),
    ("review_scores_rating", T.DoubleType()),
    ("instant_bookable", T.StringType()),
    ("license", T.StringType()),
]
LISTING_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LISTING_FIELDS])
LISTING_COLUMNS = [n for n, _ in LISTING_FIELDS]
TEXT_COLUMNS = [n for n, t in LISTING_FIELDS if isinstance(t, T.StringType)]

# Columns that a city's snapshots may lack.
OPTIONAL_COLUMNS = {LA: ("license",)}

# Columns of the typed table: id and city first, then the snapshot columns.
TYPED_COLUMNS = ["id", "city"] + LISTING_COLUMNS


def city_tables(sf_dir: str) -> list[tuple[str, str]]:
    """The two city snapshots of a data folder, Los Angeles first."""
    base = sf_dir.rstrip("/")
    return [(LA, f"{base}/listings_la.parquet"), (NY, f"{base}/listings_ny.parquet")]


def _require(spark: SparkSession, path: str) -> None:
    if not path_exists(spark, path):
        raise FileNotFoundError(f"listing table not found: {path}")


def clean_columns(df: DataFrame) -> DataFrame:
    """Missing-value tokens in text columns and NaN in double columns become null."""
    out = []
    for field in df.schema.fields:
        if field.name in ("id", "city"):
            out.append(F.col(field.name))
        elif isinstance(field.dataType, T.StringType):
            out.append(null_missing_tokens(field.name).alias(field.name))
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            out.append(nan_to_null(field.name).alias(field.name))
        else:
            out.append(F.col(field.name))
    return df.select(out)


def _require_columns(present: Sequence[str], path: str, city: str) -> None:
    """A missing or renamed column is an error, not a column of nulls."""
    missing = [c for c in LISTING_COLUMNS if c not in present and c not in OPTIONAL_COLUMNS.get(city, ())]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")


def _scan_parquet(spark: SparkSession, path: str, source: int, city: str) -> DataFrame:
    _require_columns(spark.read.parquet(path).columns, path, city)
    raw = spark.read.schema(LISTING_SCHEMA).parquet(path)
    return raw.select(
        F.lit(source).alias("_source"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
        F.lit(city).alias("city"),
        *LISTING_COLUMNS,
    )


def assign_row_ids(rows: DataFrame) -> DataFrame:
    """Dense ``id`` from 0 in (source, file, row-in-file) order.

    Per-file row counts form a table with one row per file; its running sums are
    the offsets, broadcast back (the table grows with the number of files, not rows;
    joined otherwise, every row would be shuffled with its texts).  Each row's id is
    its file offset plus its position in the file, so no step orders the full table.  Rows of a file that is read in blocks carry
    ``_block``, the place where theirs starts, and any ascending ``_row`` in it.
    """
    parts = [c for c in ("_source", "_file", "_block") if c in rows.columns]
    first = F.min("_row") if "_block" in parts else F.lit(0)
    counts = rows.groupBy(*parts).agg(F.count(F.lit(1)).alias("_n"), first.alias("_first"))
    before = Window.orderBy(*parts).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *parts, (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_offset"))
    return (rows.join(F.broadcast(offsets), parts)
            .select((F.col("_offset") + F.col("_row")).cast("long").alias("id"),
                    *[c for c in rows.columns if not c.startswith("_")]))


def read_listing_tables(spark: SparkSession, tables: Sequence[tuple[str, str]],
                        clean: bool = True, ids: bool = True) -> DataFrame:
    """Read city snapshots (``[(city, parquet_path), ...]``) as one typed table.

    Columns bind by name against the declared schema; a column absent from a
    source (``license`` in Los Angeles) is null there.  A missing table is an
    error.  ``clean`` turns missing-value tokens and NaN into null.  Without
    ``ids`` there is no ``id`` column and each file is read once.
    """
    for _, path in tables:
        _require(spark, path)
    scans = [_scan_parquet(spark, path, i, city) for i, (city, path) in enumerate(tables)]
    rows = reduce(DataFrame.unionByName, scans)
    typed = assign_row_ids(rows).select(TYPED_COLUMNS) if ids else rows.select(TYPED_COLUMNS[1:])
    return clean_columns(typed) if clean else typed


def read_listings(spark: SparkSession, sf_dir: str, clean: bool = True, ids: bool = True) -> DataFrame:
    """Both city snapshots of a data folder as one typed table (LA rows first)."""
    return read_listing_tables(spark, city_tables(sf_dir), clean=clean, ids=ids)


def read_listing_csv(spark: SparkSession, tables: Sequence[tuple[str, str]],
                     multi_line: bool = True) -> DataFrame:
    """Read city snapshots stored as CSV with a header.

    Every cell is read as text (quoted fields, doubled-quote escapes and, with
    ``multi_line``, embedded newlines), bound by header name, tokens nulled and
    then cast to the declared types.  Ids follow file then line order.
    """
    scans = []
    for i, (city, path) in enumerate(tables):
        _require(spark, path)
        raw = (spark.read.option("header", "true").option("escape", '"')
               .option("multiLine", str(multi_line).lower()).option("inferSchema", "false")
               .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
               .csv(path))
        present = set(raw.columns)
        _require_columns(raw.columns, path, city)
        cols = []
        for name, dtype in LISTING_FIELDS:
            if name in present:
                text = null_missing_tokens(F.col(f"`{name}`"))
                cols.append((text if isinstance(dtype, T.StringType) else text.cast(dtype)).alias(name))
            else:
                cols.append(F.lit(None).cast(dtype).alias(name))
        scans.append(raw.select(
            F.lit(i).alias("_source"), F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_row"), F.lit(city).alias("city"), *cols))
    return clean_columns(assign_row_ids(reduce(DataFrame.unionByName, scans)).select(TYPED_COLUMNS))
