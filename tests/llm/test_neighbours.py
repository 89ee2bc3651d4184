"""Vectors found in learned partitions, against a search of all vectors."""

import numpy as np
from pyspark.sql import functions as F

from rangekit.llm.neighbours import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, rank int"


def exact(rows, k):
    good = {i: np.array(v, float) for i, v, _ in rows if i is not None and v and len(v) == 16
            and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    ids = np.array(sorted(good))
    matrix = np.array([good[i] for i in ids])
    out = {}
    for q in ids[ids % 20 == 0]:
        scores = (matrix * good[q]).sum(axis=1)
        order = [j for j in np.lexsort([ids, -scores]) if ids[j] != q][:k]
        out[int(q)] = [(int(ids[j]), float(scores[j])) for j in order]
    return out


def test_recall_and_order(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(40, 16))
    vectors = (centres[draw.integers(0, 40, 3000)] + 0.4 * draw.normal(size=(3000, 16))).astype(np.float32)
    vectors[100:400] = vectors[100]  # a large group of copies
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    rows += [rows[20], (5000, None, 0), (5020, [0.0] * 16, 0), (5040, [float("nan")] * 16, 0),
             (5060, [None] + [1.0] * 15, 0), (5080, [1.0], 0), (None, [1.0] * 16, 0)]
    found = {}
    for r in nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    expected = exact(rows, 10)
    assert found.keys() == expected.keys() and {len(f) for f in found.values()} == {10}
    hits = [len({i for i, _ in found[q]} & {i for i, _ in expected[q]}) for q in expected]
    assert sum(hits) / (10 * len(hits)) >= 0.9
    assert found[120] == expected[120]
    assert all(f == sorted(f, key=lambda m: (-m[1], m[0])) for f in found.values())


def test_few_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], 0), (1, [0.5, 0.0], 0)], SCHEMA)
    assert [tuple(r) for r in nearest_vectors(table, F.col("id") == 0).collect()] == [(0, 1, 1, 0.5)]
    assert nearest_vectors(table.limit(0), F.col("id") == 0).count() == 0
