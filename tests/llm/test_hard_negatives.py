"""Mined negatives against full inner products, with equal vectors, ties and odd rows."""

from operator import mul

import numpy as np
import pytest
from pyspark.sql import functions as F

from staywise.llm.hard_negatives import SuffixIndex, hard_negatives, usable

SCHEMA = "id long, label long, vector array<double>, score int"


def made_rows():
    n, width = 240, 40
    random = np.random.default_rng(5)
    vectors = np.floor(random.normal(0, 30, (n, width)))
    vectors[:80] = vectors[0]                       # a third of all rows share one vector
    vectors[80:84] = 0
    vectors[100:110] = vectors[0] + np.floor(random.normal(0, 2, (10, width)))
    labels = random.integers(0, 3, n)
    labels[200] = 7                                 # alone with its label
    return [(int(i), int(lab), v.tolist(), 1) for i, lab, v in zip(random.permutation(n), labels, vectors, strict=True)]


def slow(rows, anchors, closeness=(80, 100)):
    out = []
    for a, label, v, _ in anchors:
        scored = sorted((-int(sum(map(mul, v, w))), i, lab) for i, lab, w, _ in rows if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            close = [s for s in scored if s[2] != label and closeness[0] * -p <= closeness[1] * -s[0] <= closeness[1] * -p]
            out += [(a, positive, k, i, -p, -s) for k, (s, i, _) in enumerate(close[:5], 1)]
    return sorted(out)


@pytest.mark.parametrize("at_once", [1000, 7])
def test_same_as_all_products(spark, at_once):
    rows = made_rows()
    odd = [(900, 1, None, 1), (901, None, [1.0] * 40, 1), (None, 1, [1.0] * 40, 1), (902, 1, [50.0, 3.0], 1), (903, 2, [], 1)]
    table = spark.createDataFrame(rows + odd, SCHEMA).repartition(4)
    found = hard_negatives(table, table.where("id % 11 = 0"), anchors_at_once=at_once)
    known = rows + odd[3:]
    assert sorted(map(tuple, found.collect())) == slow(known, [r for r in known if r[0] % 11 == 0])


def test_left_out_dimensions_lose_no_pair():
    random = np.random.default_rng(2)
    rows = np.floor(random.normal(0, 50, (300, 64)) * np.geomspace(1, 0.01, 64)).astype(np.float32)
    scores = rows[:9] @ rows.T
    for share in (0.2, 0.9):
        least = share * scores.max(1)
        query, row, score = SuffixIndex(rows).above(rows[:9], least.astype(np.float32))
        assert set(zip(query, row, strict=True)) == set(zip(*np.nonzero(scores >= least[:, None]), strict=True))
        assert np.allclose(score, scores[query, row])


def test_empty_tables_and_unusable_vectors(spark):
    rows = spark.createDataFrame(made_rows()[:20], SCHEMA)
    assert hard_negatives(rows.limit(0), rows.limit(0)).count() == 0
    assert hard_negatives(rows, rows.limit(0)).count() == 0
    odd = spark.createDataFrame([([1.0, float("nan")],), ([float("-inf")],), ([None, 1.0],), (None,), ([],), ([2.0],)], "v array<double>")
    assert odd.where(usable(F.col("v"))).count() == 2
