"""Geography: coordinate work lists, map cells and the business-area dictionary.

The business-area dictionary maps an 8-character geohash cell to an area
name. It is refreshed from stored reverse-geocoder replies for the log's
distinct in-bounds coordinates, and looked up by exact cell (no
neighbouring cells). Lookups are joins on the cell; Spark broadcasts the
dictionary while its size estimate is small and shuffles otherwise, and
adaptive execution splits a hot cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.functions.geo import CHINA_BOX, in_box, in_world, with_geohash_of_text
from adtrail.functions.replies import area_list_name, poi_fallback_name
from adtrail.session import stage_table

CELL_PRECISION = 8


def with_located_cell(df: DataFrame, lat: str = "lat", long: str = "long", out: str = "geohash",
                      precision: int = CELL_PRECISION) -> DataFrame:
    """df plus the row's cell when its coordinates are in the service's box, else null."""
    return with_geohash_of_text(df, lat, long, out, precision, box=CHINA_BOX)


def coordinate_work_list(log: DataFrame) -> DataFrame:
    """Distinct in-bounds (lat, long) texts: what still has to be geocoded at most once."""
    return log.where(in_box("lat", "long")).select("lat", "long").distinct()


def geo_cells(log: DataFrame, precision: int = CELL_PRECISION) -> DataFrame:
    """Each distinct readable (lat, long) text pair with its geohash cell."""
    coords = log.where(in_world("lat", "long")).select("lat", "long").distinct()
    return with_geohash_of_text(coords, "lat", "long", "geohash", precision)


def reply_names(replies: DataFrame, rule: str = "area_list", min_areas: int = 2) -> DataFrame:
    """replies plus business_area read by the area-list or the point-of-interest rule."""
    if rule == "area_list":
        name = area_list_name("status", "body", min_areas)
    elif rule == "poi_fallback":
        name = poi_fallback_name("status", "body")
    else:
        raise ValueError("rule must be 'area_list' or 'poi_fallback'")
    return replies.withColumn("business_area", name)


def business_areas_per_cell(coordinates: DataFrame, named_replies: DataFrame,
                            precision: int = CELL_PRECISION) -> DataFrame:
    """One name per cell of the coordinates: the largest name their replies give.

    Replies are reduced to distinct (lat, long, name) before the join, so a
    coordinate asked many times costs one row per distinct answer.
    """
    names = (named_replies.where(F.col("business_area").isNotNull())
             .select("lat", "long", "business_area").distinct())
    joined = coordinates.select("lat", "long").join(names, ["lat", "long"])
    return (with_geohash_of_text(joined, "lat", "long", "geohash", precision)
            .groupBy("geohash").agg(F.max("business_area").alias("business_area")))


def upsert_business_areas(current: DataFrame, updates: DataFrame) -> DataFrame:
    """The dictionary after a run: a cell's new name replaces the old one, other cells stay."""
    cur = current.select("geohash", F.col("business_area").alias("_old"))
    new = updates.select("geohash", F.col("business_area").alias("_new"))
    return (cur.join(new, "geohash", "full")
            .select("geohash", F.coalesce("_new", "_old").alias("business_area")))


def attach_business_area(log: DataFrame, areas: DataFrame, precision: int = CELL_PRECISION) -> DataFrame:
    """log plus geohash (null unless in bounds) and the dictionary's business_area (exact cell).

    The dictionary is made unique on its cell first, so the row count never changes.
    Unlocated rows all carry a null cell. The dictionary is written out before the
    join, so that adaptive execution can split that (or any other) hot partition
    of the log when the dictionary is too big to broadcast.
    """
    dictionary, _ = stage_table(log.sparkSession, areas.groupBy(F.col("geohash").alias("_cell")).agg(
        F.max("business_area").alias("business_area")), "area_names")
    with_cell = with_located_cell(log, "lat", "long", "geohash", precision)
    return (with_cell.join(dictionary, with_cell["geohash"] == dictionary["_cell"], "left").drop("_cell"))
