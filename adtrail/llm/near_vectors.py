"""Near-duplicate embeddings within a label, by small-world graphs.

1. Equal vectors of a label are one class; only its first one is compared.
2. A label's vectors are dealt into shards of about SHARD, and each shard gets a
   hierarchical navigable small-world graph. Every vector of the label queries every
   shard. A shard's beam is audited first: its own vectors must find themselves. It is
   doubled until AUDIT of them do. A wider beam visits up to 2 * DEGREE vectors for each of its places; once
   that is as many as the shard has, as in dense clusters, all queries look through the whole shard instead.
   So do queries whose whole beam is linked, as they may have more links.
3. Found pairs join vectors into groups. Within a group all cosines are verified in
   double precision and every vector's links counted, in blocks; see `linking`.

The number of searches grows with a label's vectors times its shards.

Defined cases: vectors that are null, zero or hold null or non-finite components,
and those with a null label, are linked with nothing; vectors of different lengths
are not compared; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.llm.linking import classes, links_in_groups, local_labels
from adtrail.llm.small_world import DEGREE, SmallWorld, layer_sizes
from adtrail.llm.vectors import comparable, directions, matrix
from adtrail.operators.graph import connected_components
from adtrail.session import stage_table

THRESHOLD = 0.93
SHARD = 4096
BEAM = 48
AUDIT = 0.999
#: Queries that advance together.
TOGETHER = 512


def _graph(shard: pa.Table) -> pa.Table:
    """One row for a shard: its ids, unit vectors and graph, and the beam that passed the audit."""
    shard = shard.take(pa.array(np.random.default_rng(0).permutation(len(shard)))) if len(shard) > 1 else shard
    vectors = directions(matrix(shard.column("embedding")))
    world, beam = SmallWorld(vectors), BEAM
    sample = np.arange(0, len(vectors), max(1, len(vectors) // TOGETHER))
    while beam < len(vectors) and (world.nearest(vectors[sample], beam)[0] == sample[:, None]).any(1).mean() < AUDIT:
        beam = 2 * beam if 2 * beam * 2 * DEGREE < len(vectors) else len(vectors)
    return pa.table({"part": shard.column("part")[:1], "shard": shard.column("shard")[:1],
                     "ids": [np.asarray(shard.column("id")).tobytes()], "vectors": [world.vectors.tobytes()],
                     "graph": [[x.tobytes() for x in world.layers]], "beam": pa.array([beam], pa.int64())})


def _query(rows: pa.Table) -> pa.Table:
    """Search one shard's graph for the vectors of another; (id, label) of those with links."""
    shard, block = (next(r for r in rows.to_pylist() if (r["graph"] is None) == asks) for asks in (False, True))
    ids, others = (np.frombuffer(r["ids"], np.int64) for r in (shard, block))
    vectors, queries = (np.frombuffer(r["vectors"], np.float32).reshape(len(i), -1) for r, i in ((shard, ids), (block, others)))
    world = SmallWorld(vectors, [np.frombuffer(g, np.int32).reshape(c, -1) for g, c in zip(
        shard["graph"], layer_sizes(len(vectors)), strict=True)])
    found_a, found_b = [others[:0]], [others[:0]]
    for start in range(0, len(queries), TOGETHER):
        part, own = queries[start:start + TOGETHER], others[start:start + TOGETHER]
        linked = np.zeros((len(part), len(ids)), bool)
        full = np.arange(len(part))
        if shard["beam"] < len(ids):
            near, score = world.nearest(part, shard["beam"])
            row, column = np.nonzero((score >= THRESHOLD - 1e-5) & (near >= 0))
            linked[row, near[row, column]] = True
            full = np.flatnonzero(score.min(1) >= THRESHOLD - 1e-5)
        linked[full] = part[full] @ vectors.T >= THRESHOLD - 1e-5
        linked &= own[:, None] != ids[None, :]
        a, b = local_labels(linked, own, ids)
        found_a += [own[linked.any(1)], ids[linked.any(0)]]
        found_b += [a[linked.any(1)], b[linked.any(0)]]
    return pa.table({"id": np.concatenate(found_a), "label": np.concatenate(found_b)})


def _alike(a: pa.Table, b: pa.Table) -> np.ndarray:
    return directions(matrix(a.column("embedding"))) @ directions(matrix(b.column("embedding"))).T >= THRESHOLD


def near_vectors(embeddings: DataFrame) -> DataFrame:
    """Per row: vec_id, n_links, component_id (smallest vec_id that links reach) and kept."""
    spark = embeddings.sparkSession
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), "label")
    usable = comparable("embedding") & F.col("label").isNotNull()
    part = F.concat_ws(":", F.col("label").cast("string"), F.size("embedding").cast("string"))
    keyed = rows.where(usable).select("vec_id", "embedding", part.alias("part"), F.xxhash64("embedding", "label").alias("one"),
                                      F.xxhash64(F.lit(5), "label", "embedding").alias("two"))
    copies, _ = stage_table(spark, keyed.groupBy("one", "two").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("part").alias("part"), F.first("embedding").alias("embedding")), "vector-classes")

    shards, _ = stage_table(spark, copies.groupBy("part").agg(F.ceil(F.count("*") / SHARD).alias("shards")), "shards")
    dealt = copies.join(shards, "part").withColumn("shard", F.pmod(F.xxhash64("id"), F.col("shards")))
    # By ranges, each large shard gets a task of its own and small ones share; hashes would put several large ones together.
    tasks = copies.count() // (SHARD // 4) + 1
    apart = dealt.select("id", "embedding", "part", "shard").repartitionByRange(tasks, "part", "shard")
    graphs, _ = stage_table(spark, apart.groupBy("part", "shard").applyInArrow(
        _graph, "part string, shard long, ids binary, vectors binary, graph array<binary>, beam long"), "graphs")
    every = graphs.join(shards, "part").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)))
    asked = every.select("part", F.col("shard").alias("i"), F.col("other").alias("j"), "ids", "vectors", "graph", "beam")
    asking = every.select("part", F.col("other").alias("i"), F.col("shard").alias("j"), "ids", "vectors",
                          F.lit(None).cast("array<binary>").alias("graph"), "beam")
    found, _ = stage_table(spark, asked.unionByName(asking).groupBy("part", "i", "j").applyInArrow(_query, "id long, label long"), "found")

    groups = connected_components(found, src="id", dst="label").withColumnRenamed("component", "group")
    members = copies.join(groups, "id").select("id", "group", "copies", "embedding", F.lit(1).alias("weight"))
    linked, _ = stage_table(spark, links_in_groups(members, _alike, SHARD), "vector-links")
    known, _ = stage_table(spark, copies.select("one", "two", "id", "copies").join(classes(copies, linked), "id", "left"), "linked-vectors")
    judged = keyed.select("vec_id", "one", "two").join(known, ["one", "two"]).select(
        "vec_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("class_id", "id").alias("component_id"))
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return judged.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
