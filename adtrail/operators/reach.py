"""Reach over any span of days, from stored daily summaries.

A summary holds the impressions of an advertiser on one day and a sketch of the users who saw them. Sketches merge,
so users who return on another day of the span count once, and no span needs the log again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.functions.dates import event_day
from adtrail.operators.funnel import is_impression
from adtrail.operators.profiles import identified_rows

#: Logarithm of a sketch's number of registers; the standard error is about 0.8 / sqrt(registers).
SKETCH_BITS = 14


def daily_reach(log: DataFrame) -> DataFrame:
    """(advertisersid, day, impressions, users): what to store of a log. users is a sketch."""
    seen = identified_rows(log.where(is_impression())).withColumn("day", event_day("requestdate")).where("day IS NOT NULL")
    return seen.groupBy("advertisersid", "day").agg(
        F.count(F.lit(1)).alias("impressions"), F.hll_sketch_agg("user_key", SKETCH_BITS).alias("users"))


def reach_of_spans(summaries: DataFrame) -> DataFrame:
    """Impressions and estimated users per advertiser and span between two of its days.

    summaries: daily_reach of one or several parts of the log; a day may stand in several of them.
    Each span adds one day to the span before it, so the work is one merge for each span.
    """
    days = summaries.groupBy("advertisersid", "day").agg(
        F.sum("impressions").alias("impressions"), F.hll_union_agg("users").alias("users"))
    first = days.select("advertisersid", F.col("day").alias("first_day"))
    so_far = (Window.partitionBy("advertisersid", "first_day").orderBy("day")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return first.join(days, "advertisersid").where("first_day <= day").select(
        "advertisersid", "first_day", F.col("day").alias("last_day"), F.sum("impressions").over(so_far).alias("impressions"),
        F.hll_sketch_estimate(F.hll_union_agg("users").over(so_far)).alias("users_estimate"))
