"""The nearest known map cell of each cell, by growing rings.

Cells are points on the unit sphere, sorted into cubes of space, so neither the poles nor the date line need a rule of
their own. A cell looks for known cells in its own cube and the 26 around it. What it finds is the nearest if it is closer than a
cube is wide; else the cell goes on with wider cubes. Most cells end early, and those that go on have few known cells around them.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.functions.geo import GEOHASH_ALPHABET, with_cell_centre
from adtrail.session import stage_table

EARTH_RADIUS = 6_371_000.0
#: Width of the first cubes in metres, and how much wider each next ring is.
FIRST_RING, GROWTH = 100.0, 4


def on_sphere(cells: DataFrame) -> DataFrame:
    """cells plus x, y and z of their centre on the unit sphere."""
    placed = with_cell_centre(cells, "geohash", "_lat", "_long")
    la, lo = F.radians("_lat"), F.radians("_long")
    return (placed.withColumn("x", F.cos(la) * F.cos(lo)).withColumn("y", F.cos(la) * F.sin(lo)).withColumn("z", F.sin(la))
            .drop("_lat", "_long"))


def nearest_known_cells(cells: DataFrame, areas: DataFrame) -> DataFrame:
    """(geohash, known_cell, business_area, distance_m) for each distinct cell; nulls if no cell is known.

    areas: geohash and business_area; cells without a name or with a malformed geohash don't count. Distances are whole metres
    between centres, and of equally near cells the smallest geohash is taken.
    """
    spark = cells.sparkSession
    named = areas.where(F.col("geohash").rlike(f"^[{GEOHASH_ALPHABET}]{{8}}\\z") & (F.col("business_area") != ""))
    known, _ = stage_table(spark, on_sphere(named.groupBy("geohash").agg(F.max("business_area").alias("business_area"))), "known-cells")
    rest, _ = stage_table(spark, on_sphere(cells.select("geohash").where("geohash IS NOT NULL").distinct()), "cells")
    found, width = [], FIRST_RING / EARTH_RADIUS
    while not rest.isEmpty():
        cube = [F.floor(F.col(c) / width) for c in "xyz"]
        around = [F.explode(F.sequence(c - 1, c + 1)).alias(name) for c, name in zip(cube, "abc", strict=True)]
        near = rest
        for c in around:
            near = near.select("*", c)
        there = known.select(F.col("geohash").alias("known_cell"), "business_area", *[F.col(c).alias(f"known_{c}") for c in "xyz"],
                             *[c.alias(name) for c, name in zip(cube, "abc", strict=True)])
        chord = F.sqrt(sum((F.col(c) - F.col(f"known_{c}")) ** 2 for c in "xyz"))
        distance = F.round(2 * EARTH_RADIUS * F.asin(F.least(chord / 2, F.lit(1.0)))).cast("long")
        nearest = (near.join(there, ["a", "b", "c"], "left").groupBy("geohash", "x", "y", "z").agg(
            F.min(F.when(F.col("known_cell").isNotNull(), F.struct(distance.alias("distance_m"), "known_cell", "business_area"))).alias("best")))
        nearest, _ = stage_table(spark, nearest, "nearest-cells")
        # The sphere is two wide, so nothing lies beyond wider cubes. One metre covers the rounding.
        sure = F.lit(width > 2) | F.coalesce(F.col("best.distance_m") + 1 <= width * EARTH_RADIUS, F.lit(False))
        found.append(nearest.where(sure).select("geohash", "best.known_cell", "best.business_area", "best.distance_m"))
        rest, width = nearest.where(~sure).select("geohash", "x", "y", "z"), width * GROWTH
    empty = spark.createDataFrame([], "geohash string, known_cell string, business_area string, distance_m long")
    return functools.reduce(DataFrame.unionByName, found, empty)
