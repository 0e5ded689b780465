"""Preprocessing entry point: raw city snapshots to a versioned numeric feature table.

Stages, in order (each can be switched off): drop repeated rows keeping the
first; fill the host response columns by hot-deck draws and drop unlabelled
rows; convert and encode columns; null out stay-length outliers; keep numeric
columns and fill nulls with 0; split 80/20 and write the version.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from staywise.operators.cleaning import (backfill_from_text, dedupe_keep_first,
                                         drop_unlabelled, fill_zero, keep_numeric)
from staywise.operators.encoders import EncoderState, qcol
from staywise.operators.imputation import (ColumnDonors, HotDeckModel, fit_hot_deck,
                                           transform_hot_deck)
from staywise.operators.splitting import in_first, share_cut
from staywise.plans.listings import (DATE_COLUMNS, FLAG_COLUMNS, IMPUTED_COLUMNS, LABEL, LIST_COLUMNS,
                                     RATE_COLUMNS, UNUSED_TEXTS, ListingEncoders, days_since_name,
                                     apply_listing_encoders, convert_types,
                                     fit_listing_encoders, null_night_outliers, parse_lists)
from staywise.sources.listings import city_tables, read_listing_csv, read_listing_tables
from staywise.sources.store import SPLITS, Published, new_write, publish, write_data


@dataclass
class PreprocessConfig:
    version: str = "v1"
    test_ratio: float = 0.2
    seed: int = 42
    drop_duplicate_rows: bool = True
    handle_missing_values: bool = True
    handle_column_types: bool = True
    handle_outliers: bool = True


@dataclass
class FittedPreprocessing:
    """Everything preprocessing fits, enough to convert new raw rows the same way."""
    config: PreprocessConfig
    imputer: HotDeckModel | None
    encoders: ListingEncoders | None
    features: list[str] = field(default_factory=list)


@dataclass
class PreprocessResult:
    write: Published
    stages: list[tuple[str, int, int]]      # name, rows, columns
    fitted: FittedPreprocessing


def convert_and_encode(df: DataFrame, cfg: PreprocessConfig, encoders: ListingEncoders | None
                       ) -> tuple[DataFrame, ListingEncoders | None]:
    """Numbers and 0/1 features from rows with parsed lists; fits the encoders unless given."""
    if cfg.handle_column_types:
        df = convert_types(df)
        encoders = encoders or fit_listing_encoders(df)
        df = apply_listing_encoders(df, encoders)
    if cfg.handle_outliers and "minimum_nights" in df.columns:
        df = null_night_outliers(df)
    return df, encoders


def preprocess(spark: SparkSession, tables: Sequence[tuple[str, str]], root: str,
               cfg: PreprocessConfig = PreprocessConfig()) -> PreprocessResult:
    """Run every stage and publish version ``cfg.version`` under ``root``, in place of an earlier one.

    ``tables`` names each city's snapshot; those ending in ``.csv`` are read as CSV with a header.
    The deduplicated rows are cached once, without the texts that no feature uses; what is fitted and
    written afterwards starts from them. Rows are counted as they pass. A stage's columns are those of
    its table, read or not.
    """
    as_csv = {path.rstrip("/").endswith(".csv") for _, path in tables}
    if len(as_csv) > 1:
        raise ValueError("snapshots must be all CSV or all Parquet")
    raw = read_listing_csv(spark, tables) if as_csv == {True} else read_listing_tables(spark, tables)
    width = len(raw.columns)
    loaded, unique = Observation("loaded"), Observation("deduplicated")
    df = raw.observe(loaded, F.count(F.lit(1)).alias("rows"))
    if cfg.drop_duplicate_rows:
        df = dedupe_keep_first(df, keep=[c for c in raw.columns if c not in ("id", *UNUSED_TEXTS)]) \
            .observe(unique, F.count(F.lit(1)).alias("rows"))
    cached = df = (parse_lists(df) if cfg.handle_column_types else df).persist()
    imputer = None
    if cfg.handle_missing_values:
        imputer = fit_hot_deck(df, IMPUTED_COLUMNS, seed=cfg.seed)
        df = backfill_from_text(drop_unlabelled(transform_hot_deck(df, imputer)))
    cut, rows = share_cut(df, cfg.test_ratio, cfg.seed, "split")
    df, encoders = convert_and_encode(df, cfg, None)
    final = fill_zero(keep_numeric(df))
    features = [c for c in final.columns if c not in ("id", LABEL)]
    in_test = in_first(cut, cfg.seed, "split")
    path = new_write(root, cfg.version)
    sizes = write_data(final.select("id", *map(qcol, features), LABEL,
                                    F.when(in_test, "test").otherwise("train").alias("split")), path)
    cached.unpersist()
    fitted = FittedPreprocessing(cfg, imputer, encoders, features)
    save_fitted(spark, fitted, f"{path}/state")
    if encoders is not None:
        spark.createDataFrame(feature_schema(features, encoders), FEATURE_SCHEMA).write.parquet(f"{path}/schema")
    stages = [("loaded", loaded.get["rows"], width)]
    if cfg.drop_duplicate_rows:
        stages.append(("deduplicated", unique.get["rows"], width))
    if cfg.handle_missing_values:
        stages.append(("labelled", rows, width - 1))
    return PreprocessResult(publish(spark, path, sizes), [*stages, *((s, *sizes[s]) for s in SPLITS)], fitted)


FEATURE_SCHEMA = "feature string, source_column string, encoder string, level string, column_name string"


def feature_schema(columns: Sequence[str], encoders: ListingEncoders) -> list[tuple]:
    """Where each column of the processed table comes from: one row of FEATURE_SCHEMA per column."""
    names = encoders.column_names()
    encoded = {names[e.feature]: (e.feature, e.encoder, "multi_hot" if e.encoder in LIST_COLUMNS else "one_hot",
                                  e.level, names[e.feature])
               for e in encoders.state.encodings() if not e.dropped}
    kinds = {"price": "price", "host_response_time": "ordinal"} | dict.fromkeys(RATE_COLUMNS, "percent") \
        | dict.fromkeys(FLAG_COLUMNS, "flag")
    dates = {days_since_name(c): c for c in DATE_COLUMNS}
    return [encoded.get(c) or (c, dates.get(c, c), "days_since" if c in dates else kinds.get(c, "number"), None, c)
            for c in columns]


def preprocess_folder(spark: SparkSession, sf_dir: str, root: str,
                      cfg: PreprocessConfig = PreprocessConfig()) -> PreprocessResult:
    return preprocess(spark, city_tables(sf_dir), root, cfg)


# --- fitted state persistence -------------------------------------------------------

def fitted_to_json(fitted: FittedPreprocessing) -> str:
    meta = {"config": fitted.config.__dict__, "features": fitted.features}
    if fitted.imputer is not None:
        meta["imputer"] = {"seed": fitted.imputer.seed}
        meta["imputer"]["columns"] = [asdict(d) for d in fitted.imputer.columns]
    if fitted.encoders is not None:
        st = fitted.encoders.state
        meta["encoders"] = {"multi_hot": st.multi_hot, "one_hot": st.one_hot,
                            "frequent": st.frequent, "top_amenities": fitted.encoders.top_amenities}
    return json.dumps(meta)


def fitted_from_json(text: str) -> FittedPreprocessing:
    meta = json.loads(text)
    cfg = PreprocessConfig(**meta["config"])
    imputer = None
    if "imputer" in meta:
        imputer = HotDeckModel(meta["imputer"]["seed"], [ColumnDonors(**d) for d in meta["imputer"]["columns"]])
    encoders = None
    if "encoders" in meta:
        m = meta["encoders"]
        encoders = ListingEncoders(EncoderState(m["multi_hot"], m["one_hot"], m["frequent"]),
                                   m["top_amenities"])
    return FittedPreprocessing(cfg, imputer, encoders, meta["features"])


def save_fitted(spark: SparkSession, fitted: FittedPreprocessing, path: str) -> None:
    """Write the fitted state as a small table under the new folder ``path``."""
    spark.createDataFrame([(fitted_to_json(fitted),)], "state string").coalesce(1).write.parquet(f"{path}/meta")


def load_fitted(spark: SparkSession, path: str) -> FittedPreprocessing:
    """Read a fitted state written by ``save_fitted``."""
    return fitted_from_json(spark.read.parquet(f"{path}/meta").first()["state"])


def row_fingerprint(columns: Sequence[str] = ("city", "listing_id", "host_id", "last_scraped")):
    """A hash of what names a raw row: equal rows draw equal imputed values."""
    return F.xxhash64(*[F.col(c) for c in columns])


def transform_raw(raw: DataFrame, fitted: FittedPreprocessing, keep=()) -> DataFrame:
    """Convert raw typed rows (id, city, snapshot columns) into the feature columns.

    Nothing is dropped: unlabelled, repeated and stale rows all stay.  Values
    outside the fitted vocabularies add nothing, rare property types become
    ``Other`` and nulls end as 0.
    """
    cfg = fitted.config
    df = raw.withColumns({"_city": F.col("city"), **{f"_keep_{k}": F.col(k) for k in keep}})
    if cfg.handle_missing_values and fitted.imputer is not None:
        df = transform_hot_deck(df, fitted.imputer, draw_key=row_fingerprint())
        df = backfill_from_text(df)
    df, _ = convert_and_encode(parse_lists(df) if cfg.handle_column_types else df, cfg, fitted.encoders)
    present = set(df.columns)
    cols = [F.col("id"), F.col("_city").alias("city"), *[F.col(f"_keep_{k}") for k in keep]]
    cols += [F.coalesce(qcol(f).cast("double"), F.lit(0.0)).alias(f) if f in present
             else F.lit(0.0).alias(f) for f in fitted.features]
    return df.select(*cols)
