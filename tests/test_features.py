"""Feature names, list texts and evaluation tables, by value on small rows."""

import math

import pytest
from pyspark.sql import functions as F

from staywise.functions import parse_list
from staywise.operators.cleaning import fill_zero, keep_numeric
from staywise.operators.diagnostics import actual_vs_predicted, first_rows, residuals_by_bucket
from staywise.operators.encoders import (distinct_levels, list_labels, multi_hot_array, multi_hot_columns,
                                         multi_hot_long, one_hot_columns, restrict_to, to_long_features,
                                         top_k_elements)
from staywise.operators.scaling import fit_scaler


def test_features_that_differ_only_in_case_or_hold_a_dot(spark):
    df = spark.createDataFrame([(1, "Loft"), (2, "loft"), (3, "a.b"), (4, None)], "id int, kind string")
    columns = one_hot_columns("kind", distinct_levels(df, "kind"), drop_first=False)
    found = {(r["id"], r["feature"]) for r in to_long_features(df, ["id"], columns).where("value = 1").collect()}
    assert found == {(1, "kind_Loft"), (2, "kind_loft"), (3, "kind_a.b")}


def test_multi_hot_and_restriction(spark):
    df = spark.createDataFrame([(1, ["Wifi", "wifi", "Wifi"]), (2, None)], "id int, l array<string>")
    columns = multi_hot_columns("l", list_labels(df, "l"))
    rows = sorted(tuple(r) for r in to_long_features(df, ["id"], columns).collect())
    assert rows == [(1, "l_Wifi", 1), (1, "l_wifi", 1), (2, "l_Wifi", 0), (2, "l_wifi", 0)]
    assert df.select(restrict_to("l", ["Wifi"])).first()[0] == ["Wifi", "Wifi"]


def test_numeric_columns_with_dots_are_kept_and_filled(spark):
    df = spark.createDataFrame([(1, 2.5, "x")], ["id", "a.b", "t"])
    assert keep_numeric(df).columns == ["id", "a.b"]
    plain = spark.createDataFrame([(1, None), (2, 3.0)], "id int, v double")
    assert [r["v"] for r in fill_zero(plain).orderBy("id").collect()] == [0.0, 3.0]


@pytest.mark.parametrize(("text", "items"), [
    (r"""['a\'b', "c, \"d\"", 'tab	in']""", ["a'b", 'c, "d"', "tab\tin"]),
    (r"""["é😀z", "x\xe9", "a\\n", "\n"]""", ["é😀z", r"x\xe9", r"a\n", r"\n"]),
    ('["a, b", "a, b", ""]', ["a, b", "a, b", ""]),
    ("['a', b]", []), ("['a'", []), ("[]", []), (None, []),
])
def test_list_text_is_kept_exactly(spark, text, items):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_list("t")).first()[0] == items


def scored(spark):
    rows = [(1, "train", 1.0, 2.0), (2, "train", 3.0, 2.0), (3, "test", 5.0, 5.0), (4, "test", 1.0, 4.0)]
    return spark.createDataFrame(rows, "id int, split string, y_true double, y_pred double").withColumn(
        "residual", F.col("y_true") - F.col("y_pred"))


def test_diagnostic_tables(spark):
    df = scored(spark)
    buckets = {r["bucket"]: (r["rows"], r["mean_residual"], r["sd_residual"]) for r in residuals_by_bucket(df).collect()}
    assert buckets == {1: (2, 0.0, 1.0), 7: (1, -3.0, 0.0), 10: (1, 0.0, 0.0)}
    grid = {(r["actual_bucket"], r["predicted_bucket"]): (r["rows"], r["lo"], r["hi"])
            for r in actual_vs_predicted(df).collect()}
    assert grid == {(1, 3): (1, 1.0, 5.0), (6, 3): (1, 1.0, 5.0), (10, 10): (1, 1.0, 5.0), (1, 8): (1, 1.0, 5.0)}
    assert [r["id"] for r in first_rows(df, "id", 2).collect()] == [1, 2]


def test_scaler_is_fitted_on_one_set_and_applied_to_another(spark):
    train = spark.createDataFrame([(1.0, 7.0), (3.0, 7.0)], "a double, b double")
    other = spark.createDataFrame([(9, 5.0, 8.0)], "id int, a double, b double")
    assert tuple(fit_scaler(train, ["a", "b"]).transform(other, keep=["id"]).first()) == (9, 3.0, 1.0)


def test_top_elements_are_counted_without_sorting_them(spark):
    df = spark.createDataFrame([(2**40, ["a"]), (7, [None, "c", "b"]), (9, ["c", "b"])], "id long, l array<string>")
    top = top_k_elements(df, "l", 3)
    assert [tuple(r) for r in top.collect()] == [(1, "c", 2), (2, "b", 2), (3, "a", 1)]
    assert "SortAggregate" not in top._jdf.queryExecution().executedPlan().toString()


def test_multi_hot_makes_each_list_once(spark):
    df = spark.createDataFrame([(1, "b,a,b"), (2, None), (3, "c")], "id long, t string").select(
        "id", F.split("t", ",").alias("l"))
    long = multi_hot_long(df, ["id"], "l", ["a", "b"])
    assert sorted(tuple(r) for r in long.collect()) == [
        (1, "l_a", 1), (1, "l_b", 1), (2, "l_a", 0), (2, "l_b", 0), (3, "l_a", 0), (3, "l_b", 0)]
    flags = df.select(multi_hot_array("l", ["a", "b"]))
    assert "array_contains(lambda" in flags._jdf.queryExecution().optimizedPlan().toString()
