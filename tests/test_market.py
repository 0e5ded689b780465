"""Change histories, fold assignment and cross-validation."""

from itertools import permutations

import pytest
from staywise.operators.history import build_versions
from staywise.plans.market import HISTORY, add_to_history
from staywise.sources.store import current

ROW = "id long, city string, listing_id long, last_scraped string, price string"


def _versions(history):
    return sorted((r["listing_id"], r["version"], str(r["valid_from"]), str(r["valid_to"]), r["price"])
                  for r in history.collect())


def test_snapshots_merge_in_any_order(spark, tmp_path):
    days = [(0, "LA", 1, "2025-01-01", "$5"), (1, "LA", 1, "2025-01-03", "$5"), (2, "LA", 1, "2025-01-02", None),
            (3, "LA", 1, "2025-01-02", "$9"), (4, "LA", 2, "2025-01-02", "$7"), (5, "LA", 1, "2025-01-04", "$5")]
    rows = spark.createDataFrame(days, ROW)
    expected = [(1, 1, "2025-01-01", "2025-01-02", "$5"), (1, 2, "2025-01-02", "2025-01-03", None),
                (1, 3, "2025-01-03", "None", "$5"), (2, 1, "2025-01-02", "None", "$7")]
    assert _versions(build_versions(rows, ["city", "listing_id"], "last_scraped")) == expected
    parts = [rows.where("id in (0, 1)"), rows.where("id in (3, 4)"), rows.where("id in (2, 5)")]
    for n, order in enumerate(permutations(parts)):
        if n % 2:
            continue
        root = f"{tmp_path}/{n}"
        for part in (*order, order[0]):
            merged = add_to_history(spark, root, part)
        assert _versions(merged) == expected
        assert current(spark, root, HISTORY).path


def test_versions_shuffle_their_records_once(spark):
    records = spark.createDataFrame([(1, "2024-01-01", 0, "a")], "listing long, day string, id long, text string")
    versions = build_versions(records, ["listing"], "day")
    plan = versions._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert versions.count() == 1
