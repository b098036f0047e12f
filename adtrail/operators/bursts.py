"""Click bursts: the most clicks that a device or an address makes within any stretch of time.

Clicks of one source and second are counted before they are sorted, and each day is searched by itself, together with the
clicks that follow within the stretch. So even an address behind which a whole network hides is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400


def click_peaks(clicks: DataFrame, seconds: int = 3600) -> DataFrame:
    """(kind, source, clicks, peak_clicks, peak_start) from one row (kind, source, at) for each click.

    at: seconds since 1970. The peak is the largest number of clicks in the `seconds` from one of them on, and starts at the earliest such click.
    seconds: at most a day.
    """
    if not 0 < seconds <= DAY:
        raise ValueError("seconds must be from 1 to 86400")
    counts = clicks.groupBy("kind", "source", "at").agg(F.count(F.lit(1)).alias("n"))
    # The last day to which a click belongs is its own; it may also follow clicks of the day before.
    day = F.floor(F.col("at") / DAY)
    placed = counts.select("*", day.alias("own"), F.explode(F.array_distinct(F.array(day, F.floor((F.col("at") - seconds + 1) / DAY)))).alias("day"))
    ahead = Window.partitionBy("kind", "source", "day").orderBy("at").rangeBetween(Window.currentRow, seconds - 1)
    from_here = placed.withColumn("peak", F.sum("n").over(ahead)).where("own = day")
    best = from_here.groupBy("kind", "source").agg(
        F.sum("n").alias("clicks"), F.max(F.struct("peak", (-F.col("at")).alias("before"))).alias("best"))
    return best.select("kind", "source", "clicks", F.col("best.peak").alias("peak_clicks"), (-F.col("best.before")).alias("peak_start"))


def sources(user_key: Column, address: Column) -> Column:
    """The sources of a click: its device and its address, as far as they are known."""
    known = [F.when(source.isNotNull() & (source != ""), F.struct(F.lit(kind).alias("kind"), source.alias("source")))
             for kind, source in (("device", user_key), ("address", address))]
    return F.array_compact(F.array(*known))
