"""Connected components on DataFrames, by alternating large-star and small-star rounds.

This follows Kiveris et al., "Connected Components in MapReduce and
Beyond" (SoCC 2014). Each round is two grouped minimums and two joins, so
the work is spread by node over the cluster; the number of rounds grows
with the logarithm of the graph size rather than with its diameter, so long
chains converge quickly. Every round's edge set is checkpointed to the
shared checkpoint folder (as Parquet, written once), which cuts lineage
and lets a lost executor's work be recomputed from the last round rather
than from the start. A round's folder is removed once the next round has
been written.

Before the first round, each task joins the edges it holds by itself, which
solves small graphs and shrinks large ones.

A node with a huge degree (a placeholder id shared by many devices) costs
one grouped minimum, combined on the map side, and one join. The minimums are
written out before the join; only then can adaptive execution split the
node's edges. All joins are merge joins: both sides grow with the graph, and a
broadcast would pass one of them whole through Spark's driver in every round.

Edges are kept as (hi, lo) pairs with hi > lo. The loop stops when the
edges form stars: every node has at most one smaller neighbour and no
star centre has a smaller neighbour of its own. Then each node's label is
its centre, the smallest id of its component.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.session import drop_stage, stage_table

#: Edges that a task joins in memory at a time.
PORTION = 1_000_000


def _oriented(edges: DataFrame, src: str, dst: str) -> DataFrame:
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    return e.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()


def contracted(e: DataFrame) -> DataFrame:
    """Edges with the same components, but only one for each node and portion of PORTION edges.

    A task joins the edges it holds by union-find and passes on stars. What fits one task is
    solved here; of a larger graph, fewer edges and rounds remain. A node that is only linked with itself keeps that link.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict = {}

        def root(x):
            while (up := parent.setdefault(x, x)) != x:
                parent[x] = x = parent[up]
            return x

        def stars(schema: pa.Schema) -> pa.RecordBatch:
            found = [(x, root(x)) for x in parent]
            inner = {b for a, b in found if a != b}
            hi, lo = zip(*((a, b) for a, b in found if a != b or a not in inner), strict=True)
            parent.clear()
            return pa.RecordBatch.from_arrays([pa.array(hi, schema.types[0]), pa.array(lo, schema.types[1])], names=schema.names)

        held = 0
        for batch in batches:
            for a, b in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                a, b = root(a), root(b)
                parent[max(a, b)] = min(a, b)
            held += batch.num_rows
            if held >= PORTION:
                yield stars(batch.schema)
                held = 0
        if held:
            yield stars(batch.schema)

    return e.mapInArrow(join, e.schema)


def neighbourhoods(e: DataFrame) -> DataFrame:
    """Per node u: mv, its smallest neighbour, and whether it breaks the stars.

    It does if it has two smaller neighbours, or both a smaller and a larger one.
    """
    n = e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(e.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    up, down = F.count_if(F.col("v") < F.col("u")), F.count_if(F.col("v") > F.col("u"))
    return n.groupBy("u").agg(F.min("v").alias("mv"), ((up > 1) | ((up > 0) & (down > 0))).alias("unfinished"))


def large_star(e: DataFrame, mins: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest id of its neighbourhood (mins: the stored neighbourhoods)."""
    linked = e.join(mins.hint("merge"), e["lo"] == mins["u"])
    return linked.select("hi", F.least("lo", "mv").alias("lo")).distinct()


def small_star(e: DataFrame, folders: list[str]) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    e, edges = stage_table(e.sparkSession, e, "large-stars")
    mins, folder = stage_table(e.sparkSession, e.groupBy("hi").agg(F.min("lo").alias("m")), "minimums")
    folders += [edges, folder]
    spokes = (e.join(mins.hint("merge"), "hi").where(F.col("lo") != F.col("m"))
              .select(F.col("lo").alias("hi"), F.col("m").alias("lo")))
    centre = mins.select("hi", F.col("m").alias("lo"))
    return spokes.unionByName(centre).distinct()


def connected_components(edges: DataFrame, vertices: DataFrame | None = None, src: str = "src", dst: str = "dst",
                         id_col: str = "id") -> DataFrame:
    """(id, component) for every endpoint of `edges` and every `vertices` id.

    Direction, repeated edges and self-links do not matter. component is the
    smallest id of the connected component; an isolated vertex labels
    itself. Ids of any orderable type work.
    """
    spark = edges.sparkSession
    every, _ = stage_table(spark, contracted(_oriented(edges, src, dst)), "edges")  # the only reading of `edges`
    e, before = every.where(F.col("hi") != F.col("lo")), []
    while True:
        mins, folder = stage_table(spark, neighbourhoods(e), "minimums")
        if mins.where("unfinished").limit(1).count() == 0:
            drop_stage(spark, folder)
            break
        folders = [folder]
        e, folder = stage_table(spark, small_star(large_star(e, mins), folders), "components")
        for done in [*folders, *before]:
            drop_stage(spark, done)
        before = [folder]
    # Every node with a link to another node is still on a star edge: leaves
    # carry their centre, the smallest id. All other labels are a node's own id,
    # which is never smaller, so the least label of each node is its component.
    own = e.select(F.col("lo").alias(id_col)).unionByName(every.where(F.col("hi") == F.col("lo")).select(F.col("hi").alias(id_col)))
    if vertices is not None:
        own = own.unionByName(vertices.select(F.col(id_col)).where(F.col(id_col).isNotNull()))
    labels = e.select(F.col("hi").alias(id_col), F.col("lo").alias("component")).unionByName(own.withColumn("component", F.col(id_col)))
    return labels.groupBy(id_col).agg(F.min("component").alias("component"))
