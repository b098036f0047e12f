"""Counting links inside groups of look-alikes, in blocks.

A cheap search puts rows that may be alike into one group; whether two rows of
a group are linked is then decided for all its pairs. A group may hold a large part of
all rows, so it is cut into blocks, and each pair of blocks is a task of its own.
A task compares its rows as matrices and returns one row for each linked row: how
many links it has and one label to join it to its neighbours. Pairs themselves are
never listed, so results stay in proportion to the rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.operators.graph import connected_components
from adtrail.session import stage_table

#: Decides for two tables of rows which rows of the first are linked to which of the second.
Alike = Callable[[pa.Table, pa.Table], np.ndarray]


def local_labels(linked: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that links reach from each row, within one matrix of links."""
    none = np.iinfo(np.int64).max
    while True:
        new_b = np.minimum(b, np.where(linked, a[:, None], none).min(0, initial=none))
        new_a = np.minimum(a, np.where(linked, new_b[None, :], none).min(1, initial=none))
        if np.array_equal(new_a, a) and np.array_equal(new_b, b):
            return a, b
        a, b = new_a, new_b


def links_in_groups(members: DataFrame, alike: Alike, block: int) -> DataFrame:
    """(id, links, label): each linked row's links, counting a linked row `copies` times, one row per task.

    members: id, group, copies, weight (its share of a task's memory) and what
    `alike` compares. block: about how much weight a block may have.
    """
    sizes, _ = stage_table(members.sparkSession, members.groupBy("group").agg(F.ceil(F.sum("weight") / block).alias("blocks")), "group-sizes")
    dealt = (members.drop("weight").join(sizes, "group").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")).drop("other", "blocks"))

    def compare(rows: pa.Table) -> pa.Table:
        own = np.asarray(rows.column("own"))
        i, j = rows.column("i")[0].as_py(), rows.column("j")[0].as_py()
        first = rows if i == j else rows.filter(pa.array(own == i))
        second = rows if i == j else rows.filter(pa.array(own == j))
        linked = alike(first, second)
        if i == j:
            np.fill_diagonal(linked, False)
        a, b = np.asarray(first.column("id")), np.asarray(second.column("id"))
        label_a, label_b = local_labels(linked, a, b)
        links_a, links_b = linked @ np.asarray(second.column("copies")), np.asarray(first.column("copies")) @ linked
        if i == j:
            out = a, links_a, np.minimum(label_a, label_b)
        else:
            out = tuple(map(np.concatenate, ((a, b), (links_a, links_b), (label_a, label_b))))
        kept = out[1] > 0
        return pa.table([pa.array(x[kept].astype(np.int64)) for x in out], names=["id", "links", "label"])

    return dealt.groupBy("group", "i", "j").applyInArrow(compare, "id long, links long, label long")


def classes(copies: DataFrame, linked: DataFrame) -> DataFrame:
    """(id, links, class_id) for every linked representative, from the rows of `links_in_groups`."""
    reached = connected_components(linked, src="id", dst="label").withColumnRenamed("component", "class_id")
    counts = linked.groupBy("id").agg(F.sum("links").alias("links"))
    return copies.select("id").join(reached, "id").join(counts, "id")
