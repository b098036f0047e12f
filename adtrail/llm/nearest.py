"""Approximate nearest neighbours along shifted space-filling curves.

Vectors are projected to a few dimensions and ordered along a Hilbert curve, several
times with other projections and shifts. Spark sorts each ordering by ranges; a
query meets the rows within a window around its own position, and the finds of all
orderings are merged and ranked by exact inner products.

How wide the window must be depends on the data, so it is measured: for AUDITED
queries the true neighbours are found by brute force, and their distance along each
curve tells which number of orderings and which window catch RECALL of them for the
fewest comparisons. Clustered vectors need narrow windows. Vectors without structure
need windows as wide as the table; the search is then complete and each query
meets all rows, in blocks.

Equal vectors: a query's result can only hold the first k of them (k + 1, if it is
one of them), so the others are left out before the search.

Defined cases: vectors that are null, zero or hold null or non-finite components take no
part, nor do those of another length than most; ties go to the smaller id; a query with fewer
candidates than asked for gets all of them; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adtrail.llm.positions import with_positions
from adtrail.llm.vectors import comparable, directions, matrix
from adtrail.session import stage_table

ORDERINGS = 4
DIMENSIONS, BITS = 6, 10
AUDITED = 100
RECALL = 0.98
#: Rows compared with queries at once, and queries in one task.
BLOCK, QUERIES = 8192, 4096


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of cells given by their coordinates (one row each).

    Follows Skilling, "Programming the Hilbert curve" (2004): undo the curve's
    turns from the coarsest bit on, then read the coordinates' bits in turn.
    """
    x = cells.astype(np.uint64).T.copy()
    one = np.uint64(1)
    for bit in range(bits - 1, 0, -1):
        q = one << np.uint64(bit)
        for i in range(len(x)):
            turned = (x[i] & q) > 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & (q - one)).astype(np.uint64)
            x[0] ^= np.where(turned, q - one, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros(x.shape[1], np.uint64)
    for bit in range(bits - 1, 0, -1):
        q = one << np.uint64(bit)
        flip ^= np.where((x[-1] & q) > 0, q - one, 0).astype(np.uint64)
    x ^= flip
    key = np.zeros(x.shape[1], np.uint64)
    for bit in range(bits - 1, -1, -1):
        for row in x:
            key = (key << one) | ((row >> np.uint64(bit)) & one)
    return key.view(np.int64)


def _orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row once per ordering, with its key there."""
    for batch in batches:
        if not len(batch):
            continue
        unit = directions(matrix(batch.column("embedding")))
        for t in range(ORDERINGS):
            r = np.random.default_rng(t)
            axes = np.linalg.qr(r.normal(size=(unit.shape[1], min(DIMENSIONS, unit.shape[1]))))[0]
            spread = 1 / (1 + np.exp(-1.7 * np.sqrt(unit.shape[1]) * (unit @ axes)))  # about even over 0 to 1
            cells = ((spread + r.uniform(size=axes.shape[1])) / 2 * (1 << BITS)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(batch), t, np.int32)), pa.array(hilbert_keys(cells, BITS))],
                                             names=[*batch.schema.names, "ordering", "key"])


def best(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[list[dict]]:
    """The k rows of largest inner product for each query, but for itself: (lower, id) with lower = -product."""
    product = queries @ rows.T
    product[query_ids[:, None] == ids[None, :]] = -np.inf
    least = np.partition(product, -k, axis=1)[:, -k] if k < len(ids) else np.full(len(queries), -np.inf)
    slack = 1e-9 * (1 + np.abs(np.where(np.isfinite(least), least, 0)))
    q, r = np.nonzero((product >= (least - slack)[:, None]) & (product > -np.inf))
    exact = np.concatenate([np.zeros(0), *((queries[q[s:s + 65536]] * rows[r[s:s + 65536]]).sum(1) for s in range(0, len(q), 65536))])
    order = np.lexsort((ids[r], -exact, q))
    q, r, exact = q[order], r[order], exact[order]
    begin = np.searchsorted(q, np.arange(len(queries) + 1))
    return [[{"lower": -e, "id": i} for e, i in zip(exact[a:min(a + k, b)].tolist(), ids[r[a:min(a + k, b)]].tolist(), strict=True)]
            for a, b in zip(begin[:-1], begin[1:], strict=True)]


FOUND = "query_id long, found array<struct<lower: double, id: long>>"


def _merged(found: DataFrame, k: int) -> DataFrame:
    return found.groupBy("query_id").agg(F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("found")))), 1, k).alias("found"))


def _window(placed: DataFrame, rows: DataFrame, queries: DataFrame, total: int, k: int) -> tuple[int, int]:
    """(orderings, half-width in rows) that catch RECALL of the audited queries' true neighbours most cheaply."""
    audited = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(AUDITED).toArrow()
    query_ids, vectors = np.asarray(audited.column("vec_id")), matrix(audited.column("embedding"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = best(np.asarray(batch.column("vec_id")), matrix(batch.column("embedding")), query_ids, vectors, k)
                yield pa.RecordBatch.from_arrays([pa.array(query_ids), pa.array(found, pa.list_(pa.struct({"lower": pa.float64(), "id": pa.int64()})))],
                                                 names=["query_id", "found"])

    true = _merged(rows.mapInArrow(scan, FOUND), k).select("query_id", F.explode("found.id").alias("id"))
    apart = (true.join(placed.where("not asks").selectExpr("vec_id AS id", "ordering", "position"), "id")
             .join(placed.where("asks").selectExpr("vec_id AS query_id", "ordering", "position AS own"), ["query_id", "ordering"]))
    far = apart.groupBy("query_id", "id").agg(F.array_sort(F.collect_list(F.struct("ordering", F.abs(F.col("position") - F.col("own")).alias("d")))).alias("far"))
    far = np.array([[x["d"] for x in r.far] for r in far.collect()]).reshape(-1, ORDERINGS)
    if not len(far):
        return 1, total
    widths = np.quantile(np.minimum.accumulate(far, axis=1), RECALL, axis=0)
    costs = np.minimum(1, 2 * widths / total) * np.arange(1, ORDERINGS + 1)
    t = int(costs.argmin())
    return t + 1, int(widths[t]) + 1


def nearest(embeddings: DataFrame, is_query: F.Column, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score) of the k nearest rows found for each query row, by inner product."""
    spark = embeddings.sparkSession
    usable = embeddings.where(comparable("embedding")).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("asks"), F.size("embedding").alias("length"))
    length = usable.groupBy("length").count().orderBy(F.desc("count"), "length").limit(1).select("length")
    usable = usable.join(F.broadcast(length), "length").drop("length")  # one row
    queries, _ = stage_table(spark, usable.where("asks").select("vec_id", "embedding"), "queries")
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    rows, _ = stage_table(spark, usable.select("vec_id", "embedding").withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy"), "candidates")
    total = rows.count()

    both = rows.withColumn("asks", F.lit(False)).unionByName(queries.withColumn("asks", F.lit(True)))
    placed, parts = with_positions(both.mapInArrow(_orders, "vec_id long, embedding array<double>, asks boolean, ordering int, key long"),
                                   "ordering", "key", "vec_id", "asks")
    placed = placed.join(parts, ["ordering", "_part"]).withColumn("position", F.col("_row") + F.col("_before")).drop("_part", "_row", "_before")
    span = total + queries.count()
    orderings, width = _window(placed, rows, queries, span, k)
    used = placed.where(F.col("ordering") < orderings)
    last = (span - 1) // BLOCK

    portions = queries.count() // QUERIES + 1
    held = (used.where("not asks").withColumn("block", F.floor(F.col("position") / BLOCK))
            .withColumn("portion", F.explode(F.sequence(F.lit(0), F.lit(portions - 1)))))
    asked = (used.where("asks").withColumn("portion", F.pmod(F.xxhash64("vec_id"), F.lit(portions)).cast("int"))
             .withColumn("block", F.explode(F.sequence(F.greatest(F.lit(0).cast("long"), F.floor((F.col("position") - width) / BLOCK)),
                                                       F.least(F.lit(last).cast("long"), F.floor((F.col("position") + width) / BLOCK))))))

    def compare(block: pa.Table, asking: pa.Table) -> pa.Table:
        query_ids = np.asarray(asking.column("vec_id"))
        found = [[]] * len(query_ids) if not len(block) or not len(asking) else best(
            np.asarray(block.column("vec_id")), matrix(block.column("embedding")), query_ids, matrix(asking.column("embedding")), k)
        return pa.table([pa.array(query_ids, pa.int64()), pa.array(found, pa.list_(pa.struct({"lower": pa.float64(), "id": pa.int64()})))],
                        names=["query_id", "found"])

    key = ["ordering", "block", "portion"]
    held, asked = (side.select(*key, "vec_id", "embedding").toDF(*key, "vec_id", "embedding") for side in (held, asked))
    found = held.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(compare, FOUND)
    ranked = _merged(found, k).select("query_id", F.posexplode("found").alias("place", "one"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), F.col("one.id").alias("vec_id"), (-F.col("one.lower")).alias("score"))
