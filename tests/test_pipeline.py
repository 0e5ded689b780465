"""End-to-end properties: stages, version round trips, and streams against batch jobs."""

import math

import pytest
from pyspark.sql import functions as F

from staywise.plans import columns, modeling, streams
from staywise.plans.listings import LABEL
from staywise.sources.store import current, read_dataset


def test_preprocess_stages(spark, sf_small):
    stages = {r["stage"]: (r["rows"], r["columns"])
              for r in modeling.preprocess_listings(spark, sf_small).collect()}
    assert stages["loaded"] == (605, 42)
    assert stages["deduplicated"][1] == 42 and stages["labelled"][1] == 41
    labelled = stages["labelled"][0]
    assert stages["train"][0] + stages["test"][0] == labelled
    assert stages["test"][0] == math.ceil(0.2 * labelled)


def test_written_version_lines_up(spark, sf_small):
    for r in modeling.read_versioned_split(spark, sf_small).collect():
        assert r["rows"] == r["labels"] == r["matched"] > 0


def test_model_round_trip_is_exact(spark, sf_small):
    rows = modeling.model_round_trip(spark, sf_small).collect()
    assert len(rows) == 605
    assert all(r["prediction_saved"] == r["prediction_loaded"] for r in rows)


def test_stream_scoring_equals_batch_scoring(spark, sf_small):
    batch = modeling.score_new_listings(spark, sf_small).join(
        columns.number_listing_rows(spark, sf_small), ["id", "city"])
    b = sorted((r["city"], r["listing_id"], round(r["prediction"], 9)) for r in batch.collect())
    s = sorted((r["city"], r["listing_id"], round(r["prediction"], 9))
               for r in streams.stream_score_listings(spark, sf_small).collect())
    assert b == s


def test_stream_dedupe_matches_batch_groups(spark, sf_small):
    batch = columns.dedupe_listings(spark, sf_small)
    stream = streams.stream_dedupe_listings(spark, sf_small)
    assert stream.count() == batch.count()
    assert stream.agg(F.sum("copies")).first()[0] == 605
    assert sorted(r["copies"] for r in stream.collect()) == sorted(r["copies"] for r in batch.collect())


def test_ingest_keeps_every_clean_row(spark, sf_small):
    bronze = streams.ingest_listing_stream(spark, sf_small)
    bad = columns.validate_listing_rows(spark, sf_small).where(
        F.col("column").isin("last_scraped", "first_review", "last_review", "price"))
    assert bronze.count() == 605 - bad.select("id").distinct().count()


def _csv_snapshots(spark, folder, out):
    tables = []
    for city, name in [("Los Angeles", "la"), ("New York", "ny")]:
        path = str(out / f"{name}.csv")
        (spark.read.parquet(f"{folder}/listings_{name}.parquet").coalesce(1).write
         .option("header", "true").option("escape", '"').option("ignoreLeadingWhiteSpace", "false")
         .option("ignoreTrailingWhiteSpace", "false").csv(path))
        tables.append((city, path))
    return tables


def test_csv_snapshots_read_like_parquet(spark, sf_small, tmp_path):
    from staywise.sources.listings import read_listing_csv, read_listings
    parquet = read_listings(spark, sf_small)
    from_csv = read_listing_csv(spark, _csv_snapshots(spark, sf_small, tmp_path))
    assert from_csv.columns == parquet.columns
    assert sorted(map(repr, from_csv.collect())) == sorted(map(repr, parquet.collect()))


def test_csv_and_parquet_give_the_same_features(spark, sf_small, tmp_path):
    from staywise.sources.listings import city_tables
    profiles = [modeling.profile_snapshots(spark, tables, str(tmp_path / kind)).collect() for kind, tables in
                [("from_csv", _csv_snapshots(spark, sf_small, tmp_path)), ("from_parquet", city_tables(sf_small))]]
    a, b = ({r["column"]: (r["nonzero"], round(r["mean"], 9)) for r in rows} for rows in profiles)
    assert a == b and len(a) > 60
    write = current(spark, str(tmp_path / "from_csv"), "v1")
    written = read_dataset(spark, write, "X_train", LABEL).columns
    schema = spark.read.parquet(f"{write.path}/schema").collect()
    assert sorted(r["column_name"] for r in schema) == sorted(set(written) - {"id"})
    assert len({r["column_name"].lower() for r in schema}) == len(schema)


def test_csv_ids_follow_lines_when_a_file_is_read_in_blocks(spark, sf_small, tmp_path):
    from staywise.sources.listings import read_listing_csv
    rows = spark.read.parquet(f"{sf_small}/listings_ny.parquet").drop("description", "name").withColumns(
        {"description": F.lit("x"), "name": F.lit("y"), "listing_id": F.monotonically_increasing_id()})
    path = str(tmp_path / "ny.csv")
    rows.coalesce(1).write.option("header", "true").option("escape", '"').csv(path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        read = read_listing_csv(spark, [("New York", path)], multi_line=False)
        found = sorted((r["listing_id"], r["id"]) for r in read.select("id", "listing_id").collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [i for _, i in found] == list(range(rows.count()))


def test_a_renamed_column_is_an_error(spark, sf_small, tmp_path):
    from staywise.sources.listings import read_listing_tables
    path = str(tmp_path / "ny.parquet")
    spark.read.parquet(f"{sf_small}/listings_ny.parquet").withColumnRenamed("price", "cost").write.parquet(path)
    with pytest.raises(ValueError, match="price"):
        read_listing_tables(spark, [("New York", path)])


def test_unconvertible_cells_are_set_apart(spark):
    # Made-up rows with a bad date and a bad price.
    names = ["host_since", "last_scraped", "first_review", "last_review", "price", "host_response_rate",
             "host_acceptance_rate"]
    good = ["2020-01-31", "2025-01-01", None, None, "$1,250.00", "95%", None]
    rows = [(0, "c", *good), (1, "c", "2020-02-31", *good[1:]), (2, "c", *good[:4], "cheap", *good[5:])]
    clean, failing = columns.split_convertible(spark.createDataFrame(
        rows, "id long, city string, " + ", ".join(f"{n} string" for n in names)))
    assert [r["id"] for r in clean.collect()] == [0]
    assert sorted(map(tuple, failing.collect())) == [(1, "c", "host_since", "2020-02-31"), (2, "c", "price", "cheap")]


def test_row_ids_never_shuffle_the_listings(spark, sf_small):
    from staywise.sources.listings import read_listings
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = read_listings(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
