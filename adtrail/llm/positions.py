"""Positions of rows in an order, without bringing the rows of a group together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adtrail.session import stage_table


def with_positions(rows: DataFrame, group: str, *order: str) -> tuple[DataFrame, DataFrame]:
    """`rows` sorted and written out, with their place; and where each group's rows begin.

    Rows are dealt to tasks by ranges of (group, order), so a large group
    spreads over many tasks. The first table has the columns of `rows`, `_part`
    and `_row`; the second has one row per group and task: group, `_part` and
    `_before`, which added to `_row` gives a row's position in its group from 0.
    The second table has at most as many rows as there are tasks and groups.
    """
    spark = rows.sparkSession
    placed = (rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
              .withColumn("_row", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_row", 33)))
    placed, _ = stage_table(spark, placed, "positions")
    parts = placed.groupBy(group, "_part").agg(F.min("_row").alias("first"), F.count("*").alias("rows"))
    earlier = F.sum("rows").over(Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    return placed, parts.select(group, "_part", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("_before"))
