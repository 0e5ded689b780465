"""Streams that are cut into batches and stopped between them, against one pass."""

import pytest
from pyspark.sql import functions as F

from staywise.sources.listings import LA, LISTING_SCHEMA, NY
from staywise.streaming.listings import dedupe_stream, ingest, ingest_batch


def arrive(spark, sf_small, folder, parts):
    """Put some of the snapshots' rows into the watched folders, as files of their own."""
    tables = []
    for city, name in ((LA, "la"), (NY, "ny")):
        rows = spark.read.schema(LISTING_SCHEMA).parquet(f"{sf_small}/listings_{name}.parquet")
        for part in parts:
            own = rows.where(F.pmod(F.xxhash64("listing_id", "price"), F.lit(3)) == part)
            own.coalesce(1).write.mode("append").parquet(f"{folder}/{name}")
        tables.append((city, f"{folder}/{name}"))
    return tables


@pytest.mark.parametrize("job", [ingest, dedupe_stream])
def test_stopped_and_cut_streams_give_the_same_table(spark, sf_small, tmp_path, job):
    watched = str(tmp_path / "watched")
    job(spark, arrive(spark, sf_small, watched, [0, 1]), str(tmp_path / "stopped"))
    tables = arrive(spark, sf_small, watched, [2])
    resumed = job(spark, tables, str(tmp_path / "stopped"))
    whole = job(spark, tables, str(tmp_path / "whole"))
    assert sorted(map(repr, resumed.collect())) == sorted(map(repr, whole.collect()))
    assert whole.count() > 500


def test_prices_with_other_marks_go_to_quarantine(spark, tmp_path):
    # Made-up prices and dates.
    cells = [("$1,250.00", "2025-01-01"), ("50%", "2025-01-01"), ("$", "2025-01-01"), (None, "2025-01-01"), ("$9", "2025-02-30")]
    blank = [F.lit(None).cast(f.dataType).alias(f.name) for f in LISTING_SCHEMA if f.name not in ("price", "last_scraped")]
    rows = spark.createDataFrame(cells, "price string, last_scraped string").select("*", *blank)
    rows.select(*LISTING_SCHEMA.names).coalesce(1).write.parquet(str(tmp_path / "la"))
    kept = ingest(spark, [(LA, str(tmp_path / "la"))], str(tmp_path / "out"), files_per_trigger=1)
    assert sorted((r["price"] or 0) for r in kept.collect()) == [0, 1250.0]
    apart = spark.read.parquet(str(tmp_path / "out/quarantine"))
    assert sorted((r["column"], r["raw_value"]) for r in apart.collect()) == [
        ("last_scraped", "2025-02-30"), ("price", "$"), ("price", "50%")]


def test_ingestion_leaves_texts_that_it_does_not_write_unread(spark, tmp_path):
    # A made-up listing whose description cannot be read.
    one = spark.createDataFrame([("$9", "2025-01-01")], "price string, last_scraped string").select(
        "*", F.lit(LA).alias("city"), F.raise_error(F.lit("was read")).cast("string").alias("description"),
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in LISTING_SCHEMA
          if f.name not in ("price", "last_scraped", "description")])
    ingest_batch(one, str(tmp_path / "bronze"), str(tmp_path / "quarantine"), 0)
    assert [r["price"] for r in spark.read.parquet(str(tmp_path / "bronze/batch=0")).collect()] == [9.0]
