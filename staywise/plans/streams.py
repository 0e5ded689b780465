"""Streaming jobs over a data folder: bronze ingestion, dedupe and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staywise.plans.modeling import _trained_version
from staywise.plans.training import load_pipeline
from staywise.session import fresh_workspace
from staywise.sources.listings import city_tables
from staywise.streaming.listings import dedupe_stream, ingest, score_stream


def ingest_listing_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ingest(spark, city_tables(sf_dir), fresh_workspace(spark, "ingest_listing_stream"))


def stream_dedupe_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dedupe_stream(spark, city_tables(sf_dir), fresh_workspace(spark, "stream_dedupe_listings"))


def stream_score_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    root = _trained_version(spark, sf_dir, "stream_score_listings")
    return score_stream(spark, city_tables(sf_dir), f"{root}/stream", load_pipeline(spark, root, "v1")).select(
        "city", "listing_id", "prediction")
