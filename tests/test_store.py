"""Published writes: one stored copy, pruned reads, and whole versions when a write fails."""

import pytest
from pyspark.sql import functions as F

from staywise.plans.modeling import dataset_sizes
from staywise.sources.store import (append_run, current, new_write, publish, read_data, read_dataset, read_runs,
                                    read_split, split_alignment, write_data)


def table(spark, n, offset=0.0):
    split = F.when(F.col("id") % 5 == 0, "test").otherwise("train")
    return spark.range(n).select("id", (F.col("id") + offset).alias("a.b"), F.lit(1.0).alias("review_scores_rating"),
                                 split.alias("split"))


def write(spark, root, rows):
    path = new_write(root, "v1")
    return publish(spark, path, write_data(rows, path))


def test_a_new_write_replaces_the_version(spark, tmp_path):
    root = str(tmp_path)
    write(spark, root, table(spark, 100))
    newest = write(spark, root, table(spark, 50, 0.5))
    assert current(spark, root, "v1") == newest
    assert newest.sizes == {"train": (40, 3), "test": (10, 3)}
    assert read_split(spark, root, "v1").agg(F.count("*"), F.max("`a.b`")).first() == (50, 49.5)
    assert {r["dataset"]: (r["rows"], r["columns"]) for r in dataset_sizes(spark, root, "v1").collect()} == {
        "X_train": (40, 2), "X_test": (10, 2), "y_train": (40, 2), "y_test": (10, 2), "processed": (50, 3)}


def test_a_write_that_fails_half_way_leaves_the_old_version_whole(spark, tmp_path):
    root = str(tmp_path)
    old = write(spark, root, table(spark, 100))
    before = sorted(read_split(spark, root, "v1").collect())

    broken = F.when(F.col("id") == 777, F.raise_error(F.lit("disk full"))).otherwise(F.col("id")).cast("long")
    path = new_write(root, "v1")
    with pytest.raises(Exception, match="disk full"):
        write_data(table(spark, 800).withColumn("id", broken), path)
    assert current(spark, root, "v1") == old

    # Data without a published table do not count either.
    write_data(table(spark, 10), new_write(root, "v1"))
    assert current(spark, root, "v1") == old
    assert sorted(read_split(spark, root, "v1").collect()) == before


def test_reading_one_split_reads_only_its_folder(spark, tmp_path, capsys):
    newest = write(spark, str(tmp_path), table(spark, 100))
    read_dataset(spark, newest, "X_train", "review_scores_rating").explain("formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(split" in plan and "Join" not in plan and "review_scores_rating" not in plan
    files = read_data(spark, newest).where("split = 'test'").select("_metadata.file_path").distinct().collect()
    assert files and all("/split=test/" in r[0] for r in files)


def test_alignment_counts_repeated_and_missing_labels(spark, tmp_path):
    rows = table(spark, 10).unionByName(table(spark, 1)).withColumn(
        "review_scores_rating", F.when(F.col("id") != 7, F.col("review_scores_rating")))
    found = split_alignment(spark, write(spark, str(tmp_path), rows), "review_scores_rating").collect()
    assert {r["split"]: tuple(r)[1:] for r in found} == {"train": (8, 7, 7), "test": (3, 3, 1)}


def test_missing_versions_and_datasets_are_errors(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="v9"):
        current(spark, str(tmp_path), "v9")
    with pytest.raises(ValueError, match="X_valid"):
        read_dataset(spark, write(spark, str(tmp_path), table(spark, 5)), "X_valid", "review_scores_rating")


def test_the_run_log_only_grows(spark, tmp_path):
    root = str(tmp_path)
    assert read_runs(spark, root).count() == 0
    append_run(spark, root, "first", "linear", "v1", {"epochs": 3}, {"rmse": 0.5})
    append_run(spark, root, "second", "linear", "v2", {}, {"rmse": 1})
    rows = {r["run_name"]: r for r in read_runs(spark, root).collect()}
    assert rows["first"]["params"] == {"epochs": "3"} and rows["first"]["metrics"] == {"rmse": 0.5}
    assert rows["second"]["version"] == "v2" and rows["second"]["logged_at"] >= rows["first"]["logged_at"]
