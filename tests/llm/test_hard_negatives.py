"""Mined negatives against a full sort of every anchor's scores; all vectors are made up."""

import math

import numpy as np
from pyspark.sql import functions as F

from rangekit.llm.hard_negatives import inner_products, mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, positive_id string"


def expected(rows, percent=80, k=5):
    good = {(i, l, tuple(v)) for i, l, v, _ in rows if None not in (i, l, v)
            and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    whole = lambda v: [math.floor(256 * x) for x in v]
    for i, label, v in good:
        if i % 100:
            continue
        scored = sorted((-sum(a * b for a, b in zip(whole(v), whole(w))), j, l) for j, l, w in good)
        for p, j, _ in [s for s in scored if s[2] == label and s[1] != i][:k]:
            near = [s for s in scored if s[2] != label and percent * -p <= 100 * -s[0] <= 100 * -p][:k]
            out += [(i, j, rank, n, -p, -s) for rank, (s, n, _) in enumerate(near, 1)]
    return sorted(out)


def test_equals_a_full_sort(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(12, 6))
    rows = [(i, int(draw.integers(0, 4)), (centres[draw.integers(0, 12)] + 0.3 * draw.normal(size=6)).tolist(), "x")
            for i in range(1200)]
    rows[200:600] = [(i, i % 4, rows[200][2], "x") for i in range(200, 600)]  # many ties
    rows += [rows[300], rows[201], (2000, None, [1.0] * 6, "x"), (2100, 1, None, "x"), (2200, 1, [math.nan] * 6, "x"),
             (2300, 1, [None] + [1.0] * 5, "x"), (None, 1, [1.0] * 6, "x"), (2400, 1, [2.0, 1.0], "x"), (2500, 1, [], "x"),
             (2600, 9, [1.0] * 6, None), (-100, 2, [0.5] * 6, "x")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for block in (4096, 4):
        found = mine_hard_negatives(table, F.col("id") % 100 == 0, block_anchors=block)
        assert sorted(map(tuple, found.collect())) == expected(rows)


def test_without_anchors_or_negatives(spark):
    table = spark.createDataFrame([(1, 1, [1.0], "x"), (100, 1, [1.0], "x"), (2, 1, [1.0], "x")], SCHEMA)
    assert mine_hard_negatives(table, F.col("id") == 7).count() == 0
    assert mine_hard_negatives(table, F.col("id") == 100).count() == 0
    assert mine_hard_negatives(table.limit(0), F.col("id") == 100).count() == 0


def test_large_components_stay_exact():
    big = np.array([[2.0 ** 40, 3.0], [-(2.0 ** 60), 0.0]])
    assert inner_products(big, np.array([[2.0 ** 20, 1.0], [2.0 ** 20, 0.0]])).tolist() == [
        [2 ** 60 + 3, 2 ** 60], [-(2 ** 63), -(2 ** 63)]]
