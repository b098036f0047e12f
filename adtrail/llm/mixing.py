"""Mixing sources to target weights by systematic sampling.

Each source gets a share of all words by its weight, but no more than LIMIT
times its own words; what a source can't take goes to the others by weight. Every
document of a source is expected target / size times. These expected copies are
summed in order along the source, one random offset is added, and the document
is taken once for each whole number its sum crosses. So a document is taken its
expected number of times, rounded down or up, and never more than LIMIT times.

Documents stand in order of length, which spreads long and short ones evenly over
the draws. The offset is drawn DRAWS times per source, from a seed, and the draw
whose mix comes nearest to the target is used: in a small source a single long
document would otherwise decide how near it comes.

Defined cases: a null source is a source of its own; null and empty texts have no
words and are taken as the others of their source, but never if their source has
no words at all; repeated rows count separately; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adtrail.llm.positions import with_positions
from adtrail.llm.words import WORD
from adtrail.session import stage_table

LIMIT = 3
DRAWS = 32


def words_in(text: str) -> F.Column:
    """Number of words of a text; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... over the sources by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    return sources.withColumn("weight", ((place - 1) % 3 + 1).cast("double"))


def targets(sources: DataFrame, limit: float = LIMIT) -> DataFrame:
    """Add `target` to (source, source_size, weight): the words to take from each source.

    Sources that reach their limit first are settled first; all others share
    what is left at one level of words per unit of weight.
    """
    most = F.col("source_size") * F.lit(float(limit))
    by_need = Window.orderBy("_full_at", F.asc_nulls_last("source"))
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(before), F.lit(0.0))
    weights = F.sum("weight").over(by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (sources.withColumn("_most", most).withColumn("_full_at", F.col("_most") / F.col("weight"))
             .withColumn("_level", left / weights))
    settled = F.min(F.when(F.col("_level") <= F.col("_full_at"), F.struct("_place", "_level"))).over(everything)
    level = level.withColumn("_place", F.row_number().over(by_need)).withColumn("_level", settled["_level"])
    return level.withColumn("target", F.least("_most", F.col("_level") * F.col("weight"))).drop("_most", "_full_at", "_level", "_place")


def with_copies(docs: DataFrame, weigh=cyclic_weights, seed: int = 0) -> DataFrame:
    """Every row of `docs` with source_size, target and copies.

    docs: has source, size and doc_id, and no column of another name that is used here.
    weigh: a function that adds `weight` to a table with one row per source.
    """
    spark = docs.sparkSession
    # Sources are grouped by a text that keeps a null apart from every name.
    placed, parts = with_positions(docs.withColumn("_of", F.concat(F.lit("="), "source")).fillna("", "_of"),
                                   "_of", "size", "doc_id")
    sizes = placed.groupBy("_of").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    aims = targets(weigh(sizes)).drop("source", "weight")
    parts, _ = stage_table(spark, parts.join(aims, "_of"), "source-parts")  # its size is then known to the planner

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    ranked = (placed.join(parts, ["_of", "_part"]).withColumn("_at", F.col("_row") + F.col("_before")).withColumn("_rate", rate))

    def taken(offset):
        return (F.floor((F.col("_at") + 1) * F.col("_rate") + offset) - F.floor(F.col("_at") * F.col("_rate") + offset))

    def draw(k: int):  # a multiple of 1 / 1024, so that whole rates stay exact
        return F.pmod(F.xxhash64("_of", F.lit(seed), F.lit(k)), F.lit(1024)) / 1024

    tried = ranked.groupBy("_of").agg(F.first("target").alias("aim"), *[
        F.sum(taken(draw(k)) * F.col("size")).alias(f"t{k}") for k in range(DRAWS)])
    best = F.array_min(F.array(*[F.struct(F.abs(F.col(f"t{k}") - F.col("aim")), draw(k).alias("offset")) for k in range(DRAWS)]))
    offsets, _ = stage_table(spark, tried.select("_of", best["offset"].alias("_offset")), "source-offsets")
    return (ranked.join(offsets, "_of").withColumn("copies", taken(F.col("_offset")).cast("long"))
            .drop("_of", "_part", "_row", "_before", "_at", "_rate", "_offset"))


def mixed(docs: DataFrame, weigh=cyclic_weights, seed: int = 0) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with the columns of `docs`."""
    sized = docs.select("doc_id", "source", words_in("text").alias("size"), F.struct(*docs.columns).alias("row"))
    return (with_copies(sized, weigh, seed).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))
