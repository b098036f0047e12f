"""Mixing: targets against repeated resharing, copies against their bounds."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from adtrail.llm.mixing import mixed, with_copies


def reshare(sizes: dict, weights: dict, limit: float = 3.0) -> dict:
    """Share by weight, fix sources above their limit, share the rest again."""
    fixed: dict = {}
    while True:
        free = [s for s in sizes if s not in fixed]
        left, weight = sum(sizes.values()) - sum(fixed.values()), sum(weights[s] for s in free)
        share = {s: left * weights[s] / weight for s in free}
        over = [s for s in free if share[s] > limit * sizes[s]]
        if not over:
            return fixed | share
        fixed |= {s: limit * sizes[s] for s in over}


def test_targets_and_copies(spark):
    r = random.Random(2)
    names = [None, "", "a", "B", "é", "z", "tiny", "=", "bare"]
    counts = dict(zip(names, (300, 200, 3000, 150, 100, 400, 3, 90, 5), strict=True))
    rows = [(i, s, 0 if s == "bare" else int(r.paretovariate(1.5) * 40)) for i, s in enumerate(x for x in names for _ in range(counts[x]))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long").repartition(7)
    got = with_copies(docs).collect()
    again = with_copies(docs.repartition(3)).collect()
    assert sorted((x.doc_id, x.copies) for x in got) == sorted((x.doc_id, x.copies) for x in again)
    assert len(got) == len(rows)

    order = sorted((x for x in names if x is not None), key=lambda x: x.encode()) + [None]
    sizes = {s: sum(x[2] for x in rows if x[1] == s) for s in order}
    aims = reshare(sizes, {s: i % 3 + 1 for i, s in enumerate(order)})
    taken: dict = defaultdict(int)
    for x in got:
        assert x.source_size == sizes[x.source] and x.target == pytest.approx(aims[x.source])
        assert x.copies in (int(x.target // max(x.source_size, 1)), int(x.target // max(x.source_size, 1)) + 1) and x.copies <= 3
        taken[x.source] += x.copies * x.size
    for s in order:
        if s not in ("tiny", "bare"):
            assert taken[s] == pytest.approx(aims[s], rel=0.02)


def test_documents_of_the_mix(spark):
    rows = [(1, "a b c", "s", 5), (1, "a b c", "s", 5), (2, None, None, None), (3, "", "t", 0), (4, "d e", "t", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target int")
    out = mixed(docs)
    assert out.columns == ["doc_id", "text", "source", "target"] and {r.doc_id for r in out.collect()} <= {1, 3, 4}
    assert mixed(docs.limit(0)).count() == 0
