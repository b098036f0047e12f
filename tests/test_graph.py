"""Connected components and identity merging against brute-force answers."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from adtrail.operators import graph
from adtrail.operators.graph import connected_components
from adtrail.operators.identity import merge_records, name_components
from adtrail.sources.identities import parse_tagged_identities


def union_find(pairs, nodes=()):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for n in nodes:
        find(n)
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in list(parent)}


def test_friend_graph(spark):
    people = range(10, 22)
    links = [(10, 15), (15, 12), (12, 20), (21, 20), (13, 14), (14, 13), (16, 16), (17, 18), (18, 19), (19, 99)]
    v = spark.createDataFrame([(k,) for k in people], "id bigint")
    e = spark.createDataFrame(links, "src bigint, dst bigint")
    got = {r.id: r.component for r in connected_components(e, v).collect()}
    groups = [(10, 12, 15, 20, 21), (11,), (13, 14), (16,), (17, 18, 19, 99)]
    assert got == {n: g[0] for g in groups for n in g}


@pytest.mark.parametrize("portion", [1_000_000, 1])
def test_random_graphs_match_union_find(spark, monkeypatch, portion):
    monkeypatch.setattr(graph, "PORTION", portion)  # at 1, edges are left to the rounds
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", min(portion, 10_000))
    rng = random.Random(3)
    for trial in range(3):
        n = 300
        pairs = [(rng.randrange(n), rng.randrange(n)) for _ in range(200)]
        pairs += [(i, i + 1) for i in range(400, 470)]  # a long chain
        pairs += [(7, 7), (8, 9), (9, 8), (8, 9)]           # self-link and repeats
        nodes = list(range(0, n, 7))
        e = spark.createDataFrame(pairs, "src bigint, dst bigint")
        v = spark.createDataFrame([(x,) for x in nodes], "id bigint")
        got = {r.id: r.component for r in connected_components(e, v).collect()}
        assert got == union_find(pairs, nodes)
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_string_ids(spark):
    pairs = [("b", "a"), ("c", "b"), ("x", "y"), ("Z", "y")]
    e = spark.createDataFrame(pairs, "src string, dst string")
    got = {r.id: r.component for r in connected_components(e).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "x": "Z", "y": "Z", "Z": "Z"}


def test_labels_are_one_grouping(spark):
    """Joining nodes with labels they have anyway takes hundreds of tasks on large graphs, each of which reports to the driver."""
    e = spark.createDataFrame([(1, 2), (2, 3), (5, 5)], "src bigint, dst bigint")
    v = spark.createDataFrame([(3,), (5,), (8,), (8,), (None,)], "id bigint")
    labels = connected_components(e, v)
    assert sorted(map(tuple, labels.collect())) == [(1, 1), (2, 1), (3, 1), (5, 5), (8, 8)]
    plan = labels._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.count("Aggregate") == 1


def test_identity_merge(spark):
    # Made-up identity lines; tabs separate tokens.
    lines = ["a\tb\tnews:2\tsport:1", "b\tc\tnews:3", "d\tgame:1\tgame:4", "Aa\tx:1", "BB\ty:1", "orphan:9",
             "a\tbad:x\t\tnews:1", "e\te\tq:1"]
    records = parse_tagged_identities(spark.createDataFrame([(x,) for x in lines], "value string"))
    parsed = [(r.names, [(t.tag, t.weight) for t in r.tags], r.bad_entries) for r in records.collect()]
    assert parsed[6] == (["a"], [("news", 1)], 1)
    assert parsed[5] == ([], [("orphan", 9)], 0)
    merged = {r.component: (r.names, [(t.tag, t.weight) for t in r.tags]) for r in merge_records(records).collect()}
    assert merged == {
        "a": ("a-b-c", [("news", 6), ("sport", 1)]),
        "d": ("d", [("game", 5)]),
        "Aa": ("Aa", [("x", 1)]),
        "BB": ("BB", [("y", 1)]),
        "e": ("e", [("q", 1)]),
    }
    comps = {r.name: r.component for r in name_components(records).collect()}
    assert comps["c"] == "a" and comps["BB"] == "BB"


def test_total_weight_is_conserved(spark, sf01):
    from adtrail.plans.identity import parsed_tagged_identities
    records = parsed_tagged_identities(spark, sf01)
    named = records.where(F.size("names") > 0).select(F.explode("tags").alias("t")).agg(F.sum("t.weight")).first()[0]
    merged = merge_records(records).select(F.explode("tags").alias("t")).agg(F.sum("t.weight")).first()[0]
    assert named == merged


def test_no_table_of_nodes_is_broadcast(spark):
    """A broadcast passes through Spark's driver, so none may grow with the graph, however small this one is."""
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 60) if i % 6], "src long, dst long")
    stars = edges.select(F.col("dst").alias("hi"), F.col("src").alias("lo"))
    labelled = connected_components(edges, spark.range(70))
    for rows in (labelled, graph.large_star(stars, graph.neighbourhoods(stars))):
        assert rows.count() and "Broadcast" not in rows._jdf.queryExecution().executedPlan().toString()
