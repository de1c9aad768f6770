"""Nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from joblake.llm import neighbours


def test_neighbours_are_exact_with_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "VECTORS_PER_BLOCK", 60)
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 340)]  # equal vectors tie
    odd = [None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [float("inf")] * 8]
    rows += [(340 + i, v) for i, v in enumerate(odd)] + [(360, [1.0, 2.0]), (361, [1e-300] * 8), (380, [1e30] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found: dict = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 20 == 0, 5).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["id"], r["score"]))
    good = {i: np.array(v) for i, v in rows if v and len(v) == 8 and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    want = {q: sorted(((i, float((good[q] * v).sum())) for i, v in good.items() if i != q), key=lambda x: (-x[1], x[0]))[:5] for q in good if q % 20 == 0}
    assert {q: [i for i, _ in v] for q, v in found.items()} == {q: [i for i, _ in v] for q, v in want.items()}
    assert all(np.allclose([s for _, s in found[q]], [s for _, s in want[q]], rtol=1e-12) for q in want)


def test_no_vectors(spark):
    assert neighbours.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True), 5).count() == 0
