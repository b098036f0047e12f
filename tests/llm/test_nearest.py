"""Nearest neighbours against brute force."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from adtrail.llm import nearest as module
from adtrail.llm.nearest import hilbert_keys, nearest


def test_curve_visits_neighbouring_cells():
    for dims, bits in ((2, 4), (3, 3)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dims)))
        keys = hilbert_keys(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


@pytest.mark.parametrize("clustered", [False, True])
def test_recall(spark, monkeypatch, clustered):
    monkeypatch.setattr(module, "BLOCK", 256)
    r = np.random.default_rng(5)
    x = r.normal(size=(3000, 16))
    if clustered:
        x = np.repeat(r.normal(size=(60, 16)) * 3, 50, axis=0) + x * 0.2
    x = r.permutation(x).astype(np.float32)
    x[100:160] = x[40]
    rows = [(i, [float(c) for c in v], 3) for i, v in enumerate(x)]
    rows += [(5000, None, 1), (5020, [0.0] * 16, 1), (5040, [float("nan")] * 16, 1), (5060, [None] * 16, 1), (5080, [1.0, 2.0], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, block int").repartition(4)
    got = nearest(frame, F.col("vec_id") % 20 == 0, 20).collect()
    x = x.astype(float)
    right = 0
    for q in range(0, 3000, 20):
        product = x @ x[q]
        order = [i for i in np.lexsort((np.arange(3000), -np.round(product, 9))) if i != q][:20]
        mine = sorted((g for g in got if g.query_id == q), key=lambda g: g.rank)
        assert [g.rank for g in mine] == list(range(1, 21))
        assert all(g.score == pytest.approx(product[g.vec_id], rel=1e-9) for g in mine)
        assert [(-g.score, g.vec_id) for g in mine] == sorted((-g.score, g.vec_id) for g in mine)
        right += len(set(order) & {g.vec_id for g in mine})
    assert len(got) == 150 * 20 and right >= 0.95 * len(got)


def test_few_rows(spark):
    frame = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(3)], "vec_id long, embedding array<float>")
    assert [(r.query_id, r.rank, r.vec_id) for r in nearest(frame, F.col("vec_id") == 0).collect()] == [(0, 1, 1), (0, 2, 2)]
    assert nearest(frame.limit(0), F.col("vec_id") == 0).count() == 0
