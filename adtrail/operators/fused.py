"""Taking apart people whom a shared placeholder id has fused into one.

A key's circle is the key itself and all keys that share an event with it. The keys of one device have
much the same circle. A placeholder's circle holds the keys of many devices, of which each device
knows only its own. So a link is kept if the two circles overlap enough, and cut otherwise.

Circles can only overlap by the size of the smaller one, so most links of a placeholder are cut by size alone.
Only the others have their circles compared, starting from the smaller one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.operators.graph import connected_components
from adtrail.session import stage_table


def key_circles(identified: DataFrame) -> DataFrame:
    """(key, other): each key with every key of its circle, itself included."""
    pairs = identified.select(F.explode("keys").alias("key"), "keys").select("key", F.explode("keys").alias("other"))
    return pairs.distinct()


def close_links(circles: DataFrame, share: float) -> DataFrame:
    """(src, dst): linked keys whose common circle is at least `share` of their joint one. circles: a stored table."""
    spark = circles.sparkSession
    # Stored, so that adaptive execution can split a placeholder's links.
    sizes, _ = stage_table(spark, circles.groupBy("key").agg(F.count(F.lit(1)).alias("size")), "circle-sizes")
    links = (circles.where("key < other").join(sizes.withColumnRenamed("size", "own"), "key")
             .join(sizes.select(F.col("key").alias("other"), F.col("size").alias("others")), "other"))
    ends = F.when(F.col("own") <= F.col("others"), F.struct(F.col("key").alias("src"), F.col("other").alias("dst"))).otherwise(
        F.struct(F.col("other").alias("src"), F.col("key").alias("dst")))
    likely = links.where(F.least("own", "others") / F.greatest("own", "others") >= share).select(
        ends.alias("ends"), (F.col("own") + F.col("others")).alias("both")).select("ends.*", "both")
    likely, _ = stage_table(spark, likely, "likely-links")
    reached = likely.join(circles.select(F.col("key").alias("src"), "other"), "src")
    common = (reached.join(circles.withColumnRenamed("key", "dst"), ["dst", "other"])
              .groupBy("src", "dst", "both").agg(F.count(F.lit(1)).alias("common")))
    return common.where(F.col("common") / (F.col("both") - F.col("common")) >= share).select("src", "dst")


def split_people(identified: DataFrame, share: float = 0.2) -> DataFrame:
    """(key, component, person) for every key: the person by all links, and by close links only.

    Both are named for their smallest key. A key without close links is a person of its own.
    """
    circles, _ = stage_table(identified.sparkSession, key_circles(identified), "key-circles")
    # An event's first key links all its keys; their pairs would only add to what is exchanged.
    links = identified.select(F.get("keys", F.lit(0)).alias("src"), F.explode("keys").alias("dst"))
    fused = connected_components(links, id_col="key")
    people = connected_components(close_links(circles, share), circles.select("key"), id_col="key")
    return fused.join(people.withColumnRenamed("component", "person"), "key")
