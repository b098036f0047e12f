"""Near-duplicate vectors against all cosines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adtrail.llm import near_vectors as module
from adtrail.llm.near_vectors import near_vectors
from adtrail.llm.small_world import SmallWorld
from adtrail.session import stage_table


def brute_force(rows):
    ok = {i: np.array(v, float) for i, v, label in rows
          if label is not None and v and None not in v and np.isfinite(np.array(v, float)).all() and np.any(np.array(v, float))}
    label = {i: x for i, _, x in rows}
    keys = sorted(ok)
    unit = np.array([ok[i] / np.linalg.norm(ok[i]) for i in keys])
    linked = (unit @ unit.T >= 0.93) & (np.array([label[i] for i in keys])[:, None] == np.array([label[i] for i in keys]))
    np.fill_diagonal(linked, False)
    root = {i: i for i, *_ in rows}
    changed = True
    while changed:
        changed = False
        for a, i in enumerate(keys):
            low = min([root[i], *(root[keys[b]] for b in np.flatnonzero(linked[a]))])
            changed |= low < root[i]
            root[i] = low
    return {i: (int(linked[keys.index(i)].sum()) if i in ok else 0, root[i], root[i] == i) for i, *_ in rows}


@pytest.mark.parametrize("shard", [4096, 150])
def test_equals_all_cosines(spark, monkeypatch, shard):
    monkeypatch.setattr(module, "SHARD", shard)
    r = np.random.default_rng(7)
    vectors = [r.normal(size=24) for _ in range(350)]
    for _ in range(12):
        centre = r.normal(size=24)
        vectors += [centre + r.normal(size=24) * s for s in r.uniform(0.05, 0.35, r.integers(2, 60))]
    vectors += [vectors[0]] * 5 + [vectors[1] * 40]
    rows = [(i, [float(x) for x in v], int(r.integers(0, 2))) for i, v in enumerate(r.permutation(np.array(vectors)))]
    n = len(rows)
    rows += [(n, None, 1), (n + 1, [0.0] * 24, 1), (n + 2, [float("nan")] * 24, 0), (n + 3, [None] + [1.0] * 23, 0),
             (n + 4, rows[0][1], None), (n + 5, rows[0][1], None), (n + 6, [float("inf")] + [1.0] * 23, 1), (n + 7, [], 1)]
    frame = spark.createDataFrame([(*x, 1) for x in rows], "vec_id long, embedding array<float>, label int, id int").repartition(5)
    got = {x.vec_id: (x.n_links, x.component_id, x.kept) for x in near_vectors(frame).collect()}
    assert got == brute_force([(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], g) for i, v, g in rows])


def test_no_beam_visits_more_than_its_shard_holds(monkeypatch):
    """A shard whose vectors don't find themselves is looked through as a whole, which then finds all links."""
    tried = []

    class Watched(SmallWorld):
        def nearest(self, queries, beam):
            tried.append(beam)
            return super().nearest(queries, beam)

    monkeypatch.setattr(module, "SmallWorld", Watched)
    monkeypatch.setattr(module, "AUDIT", 1.1)
    vectors = np.random.default_rng(2).normal(1, 0.1, (3000, 16))
    graph = module._graph(pa.table({"id": range(3000), "embedding": list(vectors), "part": ["1"] * 3000, "shard": [0] * 3000}))
    assert tried == [48, 96] and graph["beam"].to_pylist() == [3000]
    asking = graph.set_column(graph.schema.get_field_index("graph"), "graph", pa.array([None], pa.list_(pa.binary())))
    found = module._query(pa.concat_tables([graph, asking]))
    assert tried == [48, 96] and set(found["id"].to_pylist()) == set(range(3000))


def test_each_shard_of_a_large_label_has_a_task_of_its_own(spark, monkeypatch):
    graphs = []

    def watched(session, rows, job):
        if job == "graphs":
            graphs.extend(rows.select("part", F.spark_partition_id().alias("task")).collect())
        return stage_table(session, rows, job)

    monkeypatch.setattr(module, "SHARD", 100)
    monkeypatch.setattr(module, "stage_table", watched)
    r = np.random.default_rng(6)
    rows = [(i, r.normal(size=8).tolist(), 1 if i < 1200 else i) for i in range(1500)]
    assert near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).count() == 1500
    large, small = ([x.task for x in graphs if (x.part == "1:8") == is_large] for is_large in (True, False))
    assert len(large) == len(set(large)) == 12
    assert len(small) == 300 and len(set(small)) < 30


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_graph_finds_near_vectors():
    r = np.random.default_rng(3)
    x = r.normal(size=(4000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x[:400] + r.normal(size=(400, 64)) * 0.02
    found, _ = SmallWorld(x).nearest(near / np.linalg.norm(near, axis=1, keepdims=True), 48)
    assert (found == np.arange(400)[:, None]).any(1).mean() > 0.97
