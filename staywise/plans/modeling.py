"""Model and evaluation jobs: splits, scaling, least squares, metrics, reports.

Jobs that need a written version run preprocessing into a fresh workspace under
the session's storage root first, so each job stands on its own.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.functions import parse_money
from staywise.operators.cleaning import LABEL_REQUIRED, dedupe_keep_first, drop_unlabelled
from staywise.operators.diagnostics import (actual_vs_predicted, first_rows, joint_bounds,
                                            residuals_by_bucket)
from staywise.operators.encoders import qcol, to_long, to_long_features
from staywise.operators.linear import fit_least_squares
from staywise.operators.metrics import metrics_summary as summarise, regression_metrics
from staywise.operators.ranks import rank_correlations
from staywise.operators.scaling import fit_scaler
from staywise.operators.splitting import assign_split, three_way_split
from staywise.plans.columns import ALL_COLUMNS_SQL, LISTINGS_WITH_IDS_SQL, clean_token_sql
from staywise.plans.listings import IMPUTED_COLUMNS, LABEL, model_features, rated
from staywise.plans.preprocess import PreprocessConfig, preprocess, preprocess_folder
from staywise.plans.pipeline import score_raw, scoring_pipeline
from staywise.plans.training import BASELINE, feature_columns, fit_linear_on, load_pipeline, train_linear_baseline
from staywise.session import fresh_workspace
from staywise.sources.listings import LA, NY, read_listings
from staywise.sources.store import (current, new_write, publish, read_data, read_dataset, read_runs,
                                    split_alignment, write_data)


# --- the stand-in model: mean rating per room type, fitted on Los Angeles ----------

def room_type_prediction(la_rated: DataFrame) -> Column:
    """Mean LA rating of a row's room type, the overall LA mean for unseen types.

    The means are a lookup of a few room types inside the expression, so scoring needs no join.
    """
    overall = la_rated.agg(F.avg(LABEL)).first()[0]
    means = la_rated.where("room_type IS NOT NULL").groupBy("room_type").agg(F.avg(LABEL).alias("mean")).collect()
    known = F.create_map(*[F.lit(x) for r in means for x in (r["room_type"], r["mean"])]) if means \
        else F.lit(None).cast("map<string,double>")
    return F.coalesce(F.try_element_at(known, F.col("room_type")), F.lit(overall).cast("double"))


def stand_in_residuals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """id, city, y_true, y_pred, residual for every rated row of both cities."""
    rows = rated(read_listings(spark, sf_dir)).select("id", "city", "room_type", LABEL)
    pred = room_type_prediction(rows.where(F.col("city") == LA))
    return rows.select(
        "id", "city", F.col(LABEL).alias("y_true"), pred.alias("y_pred"),
        (F.col(LABEL) - pred).alias("residual"))


def residual_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stand_in_residuals(spark, sf_dir)


def residuals_by_prediction_bucket(spark: SparkSession, sf_dir: str) -> DataFrame:
    return residuals_by_bucket(stand_in_residuals(spark, sf_dir))


def actual_vs_predicted_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    return actual_vs_predicted(stand_in_residuals(spark, sf_dir))


def metrics_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """rmse, mae, r2 of the stand-in model; train = LA rated rows, test = NY rated rows."""
    res = stand_in_residuals(spark, sf_dir).withColumn(
        "split", F.when(F.col("city") == LA, "train").otherwise("test"))
    return summarise(res)


def prediction_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    res = stand_in_residuals(spark, sf_dir).where(F.col("city") == NY)
    return first_rows(res, "id", 10).select(
        "id", F.col("y_true").alias("actual"), F.col("y_pred").alias("predicted"),
        F.col("residual").alias("difference"))


def baseline_metrics_by_city(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mean-rating yardstick: predict the pooled mean rating, evaluate per city."""
    rows = rated(read_listings(spark, sf_dir)).select("id", "city", F.col(LABEL).alias("y_true"))
    mean = rows.agg(F.avg("y_true")).first()[0]
    return regression_metrics(rows.withColumn("y_pred", F.lit(mean).cast("double")), by=["city"]) \
        .select("city", "rows", "mse", "rmse", "mae", "r2")


# --- splits, scaling and least squares on the ten model features ------------------

def train_test_split(spark: SparkSession, sf_dir: str, ratio: float = 0.2, seed: int = 42) -> DataFrame:
    return assign_split(read_listings(spark, sf_dir).select("id"), ratio, seed)


def validation_split(spark: SparkSession, sf_dir: str, ratio: float = 0.2, seed: int = 42) -> DataFrame:
    return three_way_split(read_listings(spark, sf_dir).select("id"), ratio, ratio, seed)


def _la_training(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rated(model_features(read_listings(spark, sf_dir))).where(F.col("city") == LA)


def fit_standard_scaler(spark: SparkSession, sf_dir: str) -> DataFrame:
    from staywise.plans.listings import MODEL_FEATURES
    return fit_scaler(_la_training(spark, sf_dir), MODEL_FEATURES).table(spark)


def apply_standard_scaler(spark: SparkSession, sf_dir: str) -> DataFrame:
    from staywise.plans.listings import MODEL_FEATURES
    scaler = fit_scaler(_la_training(spark, sf_dir), MODEL_FEATURES)
    ny = model_features(read_listings(spark, sf_dir)).where(F.col("city") == NY)
    return to_long(scaler.transform(ny, keep=["id"]), ["id"], MODEL_FEATURES, "feature", "value")


def _la_linear(spark: SparkSession, sf_dir: str):
    from staywise.plans.listings import MODEL_FEATURES
    train = _la_training(spark, sf_dir)
    scaler = fit_scaler(train, MODEL_FEATURES)
    model = fit_least_squares(scaler.transform(train, keep=["label"]), MODEL_FEATURES, "label")
    return scaler, model


def fit_linear_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    _, model = _la_linear(spark, sf_dir)
    return model.table(spark)


def score_linear_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    scaler, model = _la_linear(spark, sf_dir)
    ny = rated(model_features(read_listings(spark, sf_dir))).where(F.col("city") == NY)
    scored = scaler.transform(ny, keep=["id", "label"]).select(
        "id", F.col("label").alias("y_true"), model.prediction().alias("y_pred"))
    return scored.withColumn("residual", F.col("y_true") - F.col("y_pred"))


def price_only_baseline(spark: SparkSession, sf_dir: str, ratio: float = 0.2, seed: int = 42) -> DataFrame:
    """How well price alone predicts the rating, after dedupe and the label drop."""
    rows = drop_unlabelled(dedupe_keep_first(read_listings(spark, sf_dir), keep=["price", *LABEL_REQUIRED]))
    path = f"{fresh_workspace(spark, 'price_only_baseline')}/rows"
    rows.select("id", F.coalesce(parse_money("price"), F.lit(0.0)).alias("price"),
                F.col(LABEL).alias("y_true")).write.parquet(path)
    split = assign_split(spark.read.parquet(path), ratio, seed)
    train = split.where(F.col("split") == "train")
    model = fit_least_squares(train, ["price"], "y_true")
    pred = split.withColumn("y_pred", model.prediction())
    return regression_metrics(pred, by=["split"]).select("split", "rows", "rmse", "mae", "r2")


# --- jobs over a written version ----------------------------------------------------

def _preprocessed(spark: SparkSession, sf_dir: str, name: str, version: str = "v1"):
    root = fresh_workspace(spark, name)
    result = preprocess_folder(spark, sf_dir, root, PreprocessConfig(version=version))
    return root, result


def preprocess_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run preprocessing (version v1) and report rows and columns per stage."""
    _, result = _preprocessed(spark, sf_dir, "preprocess_listings")
    return spark.createDataFrame(result.stages, "stage string, rows bigint, columns int")


def export_versioned_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the version a second time, which replaces the first, and report what reading it back gives."""
    root, result = _preprocessed(spark, sf_dir, "export_versioned_split")
    path = new_write(root, "v1")
    publish(spark, path, write_data(read_data(spark, result.write), path))
    return dataset_sizes(spark, root, "v1")


def dataset_sizes(spark: SparkSession, root: str, version: str) -> DataFrame:
    """Rows and columns of each dataset of a version, read back and checked against what was written."""
    write = current(spark, root, version)
    found = {}
    for name, size in write.datasets().items():
        table = read_dataset(spark, write, name, LABEL)
        found[name] = table.count(), len(table.columns)
        if found[name] != size:
            raise ValueError(f"{name} of {write.path} holds {found[name]} rows and columns, written were {size}")
    return spark.createDataFrame([(d, *size) for d, size in found.items()], "dataset string, rows bigint, columns int")


def read_versioned_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    root, _ = _preprocessed(spark, sf_dir, "read_versioned_split")
    return split_alignment(spark, current(spark, root, "v1"), LABEL)


def train_linear_baseline_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    root, _ = _preprocessed(spark, sf_dir, "train_linear_baseline")
    return train_linear_baseline(spark, root, "v1").metrics


def run_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    root, _ = _preprocessed(spark, sf_dir, "run_log")
    train_linear_baseline(spark, root, "v1")
    return read_runs(spark, root).select("run_name", "model", "version", "params", "metrics")


def processed_feature_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The written processed table in long form, without the randomly imputed columns."""
    _, result = _preprocessed(spark, sf_dir, "processed_feature_table")
    processed = read_dataset(spark, result.write, "processed", LABEL)
    features = [c for c in processed.columns if c not in ("id", LABEL, *IMPUTED_COLUMNS)]
    # A column may carry a suffix where two features differ only in case.
    names = {column: feature for feature, column in result.fitted.encoders.column_names().items()}
    return to_long_features(processed.withColumn("label", F.col(LABEL)), ["id", "label"], {
        names.get(c, c): qcol(c).cast("double") for c in features}).select("id", "feature", "value", "label")


def feature_rank_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What moves with the rating, and which features repeat each other: rank correlation of every pair."""
    _, result = _preprocessed(spark, sf_dir, "feature_rank_correlations")
    processed = read_dataset(spark, result.write, "processed", LABEL).drop(*IMPUTED_COLUMNS)
    names = {column: feature for feature, column in result.fitted.encoders.column_names().items()}
    return rank_correlations(processed, {names.get(c, c): qcol(c) for c in processed.columns if c != "id"})


def processed_feature_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The schema kept with a version: source column, encoder and level of every feature."""
    _, result = _preprocessed(spark, sf_dir, "processed_feature_schema")
    return spark.read.parquet(f"{result.write.path}/schema")


def column_profile(processed: DataFrame, names: dict[str, str]) -> DataFrame:
    """Non-zero rows and mean of every column but id; ``names`` maps columns to feature names."""
    values = {names.get(c, c): qcol(c).cast("double") for c in processed.columns if c != "id"}
    return to_long_features(processed, [], values).groupBy(F.col("feature").alias("column")).agg(
        F.count_if(F.col("value") != 0).alias("nonzero"), F.avg("value").alias("mean"))


def profile_snapshots(spark: SparkSession, tables: Sequence[tuple[str, str]], root: str) -> DataFrame:
    """Preprocess city snapshots into version v1 under ``root`` and profile the processed table.

    The host columns that are filled by random draws are left out.
    """
    result = preprocess(spark, tables, root, PreprocessConfig(version="v1"))
    names = {column: feature for feature, column in result.fitted.encoders.column_names().items()}
    return column_profile(read_dataset(spark, result.write, "processed", LABEL).drop(*IMPUTED_COLUMNS), names)


def rating_by_segment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ratings, prices and occupancy by city, neighbourhood and room type, with subtotals.

    Rows are counted per group and price first, so that an exact median needs no group's rows together.
    """
    groups = ["city", "neighbourhood", "room_type"]
    rows = drop_unlabelled(dedupe_keep_first(read_listings(spark, sf_dir), keep=[
        *groups, "price", "estimated_occupancy_l365d", *LABEL_REQUIRED]))
    by_price = rows.groupBy(*groups, parse_money("price").alias("price")).agg(
        F.count("*").alias("n"), F.sum(LABEL).alias("ratings"),
        F.sum("estimated_occupancy_l365d").alias("nights"), F.count("estimated_occupancy_l365d").alias("known"))
    level = F.lit(3) - F.bit_count(F.grouping_id())
    return by_price.rollup(*groups).agg(
        level.cast("int").alias("level"), F.sum("n").alias("listings"),
        (F.sum("ratings") / F.sum("n")).alias("mean_rating"),
        F.percentile("price", 0.5, F.col("n")).alias("median_price"),
        F.try_divide(F.sum("nights"), F.sum("known")).alias("mean_occupancy"),
    ).select("level", *groups, "listings", "mean_rating", "median_price", "mean_occupancy")


@dataclass
class LinearReport:
    metrics: DataFrame
    coefficients: DataFrame
    sample: DataFrame
    bounds: tuple[float, float]


def linear_report(processed: DataFrame, ratio: float = 0.2, seed: int = 42) -> LinearReport:
    """Own seeded split, standardised least squares and test-set summaries; writes nothing."""
    spark = processed.sparkSession
    data = assign_split(processed, ratio, seed)
    features = feature_columns(data)
    _, model, pred = fit_linear_on(data, features)
    test = pred.where(F.col("split") == "test")
    m = regression_metrics(test).first()
    metrics = spark.createDataFrame([(k, float(m[k])) for k in ("mse", "rmse", "mae", "r2")],
                                    "metric string, value double")
    sample = first_rows(test, "id", 10).select(
        F.col("y_true").alias("Actual"), F.col("y_pred").alias("Predicted"),
        (F.col("y_true") - F.col("y_pred")).alias("Difference"))
    return LinearReport(metrics, model.table(spark), sample, joint_bounds(test))


def linear_regression_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    _, result = _preprocessed(spark, sf_dir, "linear_regression_report")
    report = linear_report(read_dataset(spark, result.write, "processed", LABEL))
    report.coefficients.count()
    report.sample.count()
    return report.metrics


def _trained_version(spark: SparkSession, sf_dir: str, name: str):
    root, _ = _preprocessed(spark, sf_dir, name)
    train_linear_baseline(spark, root, "v1", log_run=False)
    return root


def score_new_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every raw row with the saved v1 pipeline and write the predictions."""
    root = _trained_version(spark, sf_dir, "score_new_listings")
    scored = score_raw(read_listings(spark, sf_dir), load_pipeline(spark, root, "v1"))
    out = f"{new_write(root, 'scored')}/rows"
    scored.write.parquet(out)
    return spark.read.parquet(out)


def model_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score with the fitted pipeline and with the same reloaded in a fresh session."""
    root = fresh_workspace(spark, "model_round_trip")
    result = preprocess_folder(spark, sf_dir, root, PreprocessConfig(version="v1"))
    data = read_data(spark, result.write)
    features = feature_columns(data)
    scaler, model, _ = fit_linear_on(data, features)
    base = new_write(result.write.path, BASELINE)
    before = scoring_pipeline(result.fitted, scaler, model)
    before.save(f"{base}/pipeline")
    publish(spark, base)
    fresh = spark.newSession()
    after = load_pipeline(fresh, root, "v1")
    reloaded_out = f"{base}/scored_after_reload"
    score_raw(read_listings(fresh, sf_dir), after).write.parquet(reloaded_out)
    saved = score_raw(read_listings(spark, sf_dir), before).select(
        "id", F.col("prediction").alias("prediction_saved"))
    loaded = spark.read.parquet(reloaded_out).select(
        "id", F.col("prediction").alias("prediction_loaded"))
    return saved.join(loaded, "id")


# --- reference SQL (DuckDB, over views named listings_la and listings_ny) -------------

_PRICE_SQL = f"replace(replace({clean_token_sql('price')}, '$', ''), ',', '')"
RATING_BY_SEGMENT_SQL = LISTINGS_WITH_IDS_SQL + f"""
, firsts AS (SELECT min(id) AS id FROM listings GROUP BY {ALL_COLUMNS_SQL}),
  labelled AS (SELECT city, neighbourhood, room_type, review_scores_rating AS rating,
                      CAST(NULLIF({_PRICE_SQL}, '') AS DOUBLE) AS price, estimated_occupancy_l365d AS nights
               FROM listings SEMI JOIN firsts USING (id)
               WHERE {clean_token_sql('first_review')} IS NOT NULL AND {clean_token_sql('last_review')} IS NOT NULL
                 AND review_scores_rating IS NOT NULL AND NOT isnan(review_scores_rating))
SELECT CAST(3 - bit_count(GROUPING(city, neighbourhood, room_type)) AS INTEGER) AS level,
       city, neighbourhood, room_type, count(*) AS listings, avg(rating) AS mean_rating,
       median(price) AS median_price, avg(nights) AS mean_occupancy
FROM labelled GROUP BY ROLLUP (city, neighbourhood, room_type)"""
