"""Whitening of vectors: their coordinates along the main axes of spread, each with variance 1.

Vectors are first rounded to whole steps, so that sums over them are exact. The axes are fitted on
each distinct vector once, since copies would pull them. They are the largest eigenvectors of the
covariance, found by the Jacobi-Davidson method: Spark holds the vectors, and a product of the
covariance with a block of directions is one pass over them, in which each is centred before it is
multiplied. The covariance itself is never built. The driver keeps only numbers per dimension and direction.

Defined cases: vectors that are null or hold null or non-finite components are left out, as are those
with a component of over MOST steps (17 billion) and those shorter than the longest; repeated rows and ids are returned as often as they
occur; directions without spread are no components, so a table whose vectors are all equal has no result; other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.llm.jacobi_davidson import largest_eigenpairs
from adtrail.session import stage_table

#: Steps to a unit, and what is added to each number of steps.
STEPS, OFFSET = 64, 1_000_000
#: Steps of the largest component that a vector may have; sums over all vectors then fit a long.
MOST = 2.0 ** 40
#: Components returned.
COMPONENTS = 16
#: Spread below this share of the largest is rounding.
LEAST = 1e-12

WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def in_steps(vector: str) -> F.Column:
    """A vector as whole numbers of steps; null where a component is null, not finite or too large."""
    odd = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c.cast("double")) * STEPS >= MOST))
    return F.when(~odd, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS) + OFFSET))


def steps_of(batch: pa.RecordBatch) -> np.ndarray:
    """A batch's vectors of steps as a matrix of integers."""
    return np.asarray(batch.column("steps").flatten(), np.int64).reshape(batch.num_rows, -1)


def summed(rows: DataFrame, partial: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of `partial` over all vectors: within tasks, then within groups of tasks, then here."""

    def sums(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = sum(blocks, np.zeros(1))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["total"])

    groups = math.isqrt(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))) + 1
    tasks = rows.mapInArrow(lambda batches: sums(partial(steps_of(b)).ravel() for b in batches if b.num_rows), "total binary")
    grouped = tasks.repartition(groups).mapInArrow(
        lambda batches: sums(np.frombuffer(t.as_py()) for b in batches for t in b.column("total")), "total binary")
    return sum((np.frombuffer(r.total) for r in grouped.collect()), np.zeros(1))


def whitened(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component, with the columns of WHITENED.

    n: the distinct vectors. deviation: the squared length of n * steps - sum of steps, exact (null where
    it doesn't fit a long). explained: the component's share of the whole variance. identity_error:
    how far the covariance of the results is from the identity, at most.
    """
    spark = vectors.sparkSession
    steps, _ = stage_table(spark, vectors.select(F.col("vec_id").cast("long").alias("vec_id"), in_steps(vector).alias("steps"))
                           .where(F.size("steps") > 0), "vectors-in-steps")
    dims = steps.agg(F.max(F.size("steps"))).first()[0]
    if dims is None:
        return spark.createDataFrame([], WHITENED)
    steps = steps.where(F.size("steps") == dims)
    fit, _ = stage_table(spark, steps.select("steps").distinct(), "distinct-vectors")
    n = fit.count()
    sums = np.array(fit.select(F.posexplode("steps")).groupBy("pos").agg(F.sum("col").alias("sum")).orderBy("pos").toPandas()["sum"], np.int64)
    # n * steps - sums in whole numbers, and then divided, loses nothing to the offset
    spread = summed(fit, lambda x: np.square((n * x - sums) / n).sum(0)) / n

    def product(directions: np.ndarray) -> np.ndarray:
        def pulled(x: np.ndarray) -> np.ndarray:
            centred = (n * x - sums) / n
            return centred.T @ (centred @ directions)
        return (summed(fit, pulled) / n).reshape(directions.shape)

    if not spread.any():
        return spark.createDataFrame([], WHITENED)
    values, axes = largest_eigenpairs(product, dims, components)
    real = values > LEAST * values[0]
    values, scaled = values[real], axes[:, real] / np.sqrt(values[real])
    explained = values / spread.sum()
    error = float(np.abs(scaled.T @ product(scaled) - np.eye(len(values))).max())
    k = len(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            off = n * steps_of(batch) - sums
            fits = np.square(off.astype(float)).sum(1) < 2.0 ** 62
            deviation = pa.array(np.square(np.where(fits[:, None], off, 0)).sum(1), mask=~fits)
            each = np.repeat(np.arange(batch.num_rows), k)
            m = len(each)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), batch.num_rows)),
                pa.array(np.full(m, n)), deviation.take(pa.array(each)), pa.array((off / n @ scaled).ravel()),
                pa.array(np.tile(explained, batch.num_rows)), pa.array(np.full(m, error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return steps.mapInArrow(project, WHITENED)
