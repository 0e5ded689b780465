"""Edge cases of the column functions and row operators, on rows built here."""

import math

import pytest
from pyspark.sql import functions as F

from staywise.functions import (day_offset, first_number, flag_to_number, parse_list,
                                parse_money, parse_percent, response_time_code, uniform_draw)
from staywise.operators.cleaning import dedupe_keep_first, null_above
from staywise.operators.encoders import (fold_rare, frequent_levels, multi_hot_columns,
                                         one_hot_columns, top_k_elements)
from staywise.operators.scaling import fit_scaler
from staywise.operators.splitting import assign_split, holdout_count, three_way_split


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_first_number(spark):
    df = one_col(spark, ["1.5 shared baths", "Half-bath", ".5 bath", None, "2. baths", "0 baths"])
    got = [r[0] for r in df.select(first_number("x")).collect()]
    assert got == [1.5, None, 5.0, None, 2.0, 0.0]


def test_day_offset(spark):
    df = one_col(spark, ["2023-12-31", "2024-01-01", "2024-03-01", None])
    assert [r[0] for r in df.select(day_offset("x")).collect()] == [-1, 0, 60, None]


def test_day_offset_rejects_bad_dates(spark):
    with pytest.raises(Exception):
        one_col(spark, ["2024-02-30"]).select(day_offset("x")).collect()


def test_flags(spark):
    df = one_col(spark, ["t", "f", "T", None, " t", "true"])
    assert [r[0] for r in df.select(flag_to_number("x")).collect()] == [1.0, 0.0, None, None, None, None]


def test_response_time(spark):
    df = one_col(spark, ["within an hour", "a few days or more", "never", "Within an hour", None])
    assert [r[0] for r in df.select(response_time_code("x")).collect()] == [0.0, 3.0, None, None, None]


def test_percent_and_money(spark):
    df = one_col(spark, ["95%", "100%", "%", None])
    assert [r[0] for r in df.select(parse_percent("x")).collect()] == [0.95, 1.0, None, None]
    df = one_col(spark, ["$1,250.00", "$", "$10,500.50"])
    assert [r[0] for r in df.select(parse_money("x")).collect()] == [1250.0, None, 10500.5]
    with pytest.raises(Exception):
        one_col(spark, ["free"]).select(parse_money("x")).collect()


def test_parse_list(spark):
    # Made-up list texts for the test, including malformed ones.
    df = one_col(spark, ["['a', 'b']", '["a, b"]', "[]", "", "[bad", None, "[1, 2]",
                         "['it\\'s']", '["x\\u2013y"]', "['a'] tail", "[['a']]"])
    got = [r[0] for r in df.select(parse_list("x")).collect()]
    assert got == [["a", "b"], ["a, b"], [], [], [], [], [], ["it's"], ["x–y"], [], []]


def test_null_above(spark):
    df = one_col(spark, [365.0, 366.0, -1.0, None], "double")
    assert [r[0] for r in df.select(null_above("x")).collect()] == [365.0, None, -1.0, None]


def test_dedupe_keeps_lowest_id_and_city_counts(spark):
    rows = [(3, "LA", "a", None), (7, "LA", "a", None), (5, "NY", "a", None), (1, "LA", "b", 1.0)]
    df = spark.createDataFrame(rows, "id long, city string, t string, v double")
    got = sorted(tuple(r) for r in dedupe_keep_first(df, copies="n").select("id", "city", "n").collect())
    assert got == [(1, "LA", 1), (3, "LA", 2), (5, "NY", 1)]


def test_top_k_counts_occurrences_and_first_seen_wins(spark):
    df = spark.createDataFrame([(0, ["a", "a", "a"]), (1, ["b"]), (2, ["b"])], "id long, l array<string>")
    assert [r["item"] for r in top_k_elements(df, "l", 1).collect()] == ["a"]
    df = spark.createDataFrame([(0, ["z"]), (1, ["a"])], "id long, l array<string>")
    assert [r["item"] for r in top_k_elements(df, "l", 1).collect()] == ["z"]


def test_multi_hot_and_one_hot(spark):
    df = spark.createDataFrame([(["b", "a", "a"], "a"), ([], "b"), (None, "c"), (["a"], None)],
                               "l array<string>, c string")
    mh = multi_hot_columns("l", ["a", "b"])
    assert [tuple(r) for r in df.select(*mh.values()).collect()] == [(1, 1), (0, 0), (0, 0), (1, 0)]
    oh = one_hot_columns("c", ["a", "b", "c"])
    assert list(oh) == ["c_b", "c_c"]
    assert [tuple(r) for r in df.select(*oh.values()).collect()] == [(0, 0), (1, 0), (0, 1), (0, 0)]


def test_fold_rare_threshold_is_inclusive(spark):
    rows = [("keep",)] * 1000 + [("rare",)] * 999 + [(None,)]
    df = spark.createDataFrame(rows, "t string")
    frequent = frequent_levels(df, "t", 1000)
    assert frequent == ["keep"]
    got = {r[0] for r in df.select(fold_rare("t", frequent)).collect()}
    assert got == {"keep", "Other", None}


def test_split_is_exact_and_layout_independent(spark):
    df = spark.range(11).withColumnRenamed("id", "id")
    split = assign_split(df, 0.2, 42)
    assert split.where("split = 'test'").count() == 3
    assert holdout_count(100, 0.07) == 8
    a = {r["id"]: r["split"] for r in assign_split(spark.range(1000).repartition(7), 0.2, 42).collect()}
    b = {r["id"]: r["split"] for r in assign_split(spark.range(1000).coalesce(1), 0.2, 42).collect()}
    assert a == b and sum(v == "test" for v in a.values()) == 200
    c = {r["id"]: r["split"] for r in assign_split(spark.range(1000), 0.2, 7).collect()}
    assert c != a


def test_three_way_split_sizes(spark):
    three = three_way_split(spark.range(1000), 0.2, 0.2, 42)
    counts = {r["split"]: r["count"] for r in three.groupBy("split").count().collect()}
    assert counts == {"test": 200, "validation": 160, "train": 640}


def test_scaler_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (4.0, 5.0)], "x double, c double")
    s = fit_scaler(df, ["x", "c"])
    assert s.mean[0] == 2.5 and math.isclose(s.scale[0], 1.118034, rel_tol=1e-6)
    assert s.scale[1] == 1.0


def test_hot_deck_draws_follow_frequencies(spark):
    from staywise.operators.imputation import fit_hot_deck, impute_report, transform_hot_deck
    rows = [(i, "a" if i % 4 != 3 else "b") for i in range(400)] + [(400 + i, None) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, c string")
    model = fit_hot_deck(df, ["c"], seed=42)
    rep = {r["value"]: (r["observed"], r["imputed"]) for r in impute_report(df, model).collect()}
    assert rep["a"][0] == 300 and rep["b"][0] == 100
    assert rep["a"][1] + rep["b"][1] == 2000
    n, p = 2000, 0.75
    assert abs(rep["a"][1] - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1
    filled = {r["id"]: r["c"] for r in transform_hot_deck(df, model).collect()}
    filled2 = {r["id"]: r["c"] for r in transform_hot_deck(df.repartition(5), model).collect()}
    assert filled == filled2 and None not in filled.values()


def test_hot_deck_with_many_values(spark):
    from staywise.operators.imputation import fit_hot_deck, transform_hot_deck
    rows = [(i, f"v{i}") for i in range(300)] + [(300 + i, None) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, c string")
    model = fit_hot_deck(df, ["c"], seed=1)
    out = transform_hot_deck(df, model).collect()
    assert len(out) == 600 and all(r["c"] is not None and r["c"].startswith("v") for r in out)


def test_alias_table_gives_each_value_its_share():
    from staywise.operators.imputation import ColumnDonors
    counts = [("a", 1), ("b", 70), ("c", 4), ("d", 25), ("e", 1)]
    table = ColumnDonors.of_counts("c", counts)
    share = dict.fromkeys(table.values, 0)
    for i, own in enumerate(table.own):
        share[table.values[i]] += own
        share[table.values[table.other[i]]] += table.width - own
    assert share == {v: n * len(counts) for v, n in counts}


def test_hot_deck_empty_column_is_an_error(spark):
    from staywise.operators.imputation import fit_hot_deck
    df = spark.createDataFrame([(1, None), (2, None)], "id long, c string")
    with pytest.raises(ValueError):
        fit_hot_deck(df, ["c"])


def test_uniform_draw_range(spark):
    vals = [r[0] for r in spark.range(2000).select(uniform_draw(42, "t", F.col("id"))).collect()]
    assert all(0.0 <= v < 1.0 for v in vals) and 0.45 < sum(vals) / len(vals) < 0.55
