"""User tag profiles: per user key, how many of the user's events carry each tag.

A row's user key is its first device key (see adtrail.functions.keys); its
other keys are aliases, recorded as tags of weight 0 so that later jobs can
link them. Profiles are kept in long form (user_key, tag, weight): the
aggregate is partial on the map side, so a placeholder key shared by a
large share of the rows never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.functions.keys import has_identity, identity_keys
from adtrail.operators.tags import FAMILIES, tag_rows
from adtrail.session import stage_table


def identified_rows(log: DataFrame, id_columns: list[str] | None = None) -> DataFrame:
    """Rows with at least one device id, plus keys (in priority order) and user_key."""
    return (log.where(has_identity(id_columns)).withColumn("keys", identity_keys())
            .withColumn("user_key", F.get(F.col("keys"), 0)))


def profile_weights(identified: DataFrame, apps: DataFrame, stop_words: DataFrame, areas: DataFrame,
                    row_weight: Column | None = None, **tag_options) -> DataFrame:
    """(user_key, tag, weight): the summed row weight of the user's rows carrying each tag.

    row_weight defaults to 1 per row (a count, bigint); aliases are added
    with weight 0 in the same pass over the log.
    """
    weight = F.lit(1).cast("long") if row_weight is None else row_weight
    # The weight becomes a column first: it may hold a scalar subquery, which
    # cannot sit inside the array functions that build the tag items.
    rows = identified.withColumn("_row_weight", weight)
    aliases = F.slice("keys", 2, F.size("keys"))
    tags = tag_rows(rows, ["user_key"], FAMILIES, apps, stop_words, areas, weight=F.col("_row_weight"),
                    zero_weight_tags=aliases, **tag_options)
    return tags.groupBy("user_key", "tag").agg(F.sum("weight").alias("weight"))


def user_profiles(log: DataFrame, apps: DataFrame, stop_words: DataFrame, areas: DataFrame,
                  **tag_options) -> DataFrame:
    """Per (user_key, tag) the number of the user's rows carrying it; aliases at weight 0."""
    return profile_weights(identified_rows(log), apps, stop_words, areas, **tag_options)


def decay_profiles(previous: DataFrame, current: DataFrame, factor: float) -> DataFrame:
    """factor * previous weight + current weight per (user_key, tag); a missing side is 0.

    Repeated previous rows for a pair are summed before scaling. Both sides
    meet in one shuffle on (user_key, tag).
    """
    if factor is None or not 0.0 <= float(factor) <= 1.0:
        raise ValueError("factor is required and must be from 0 to 1")
    prev = previous.select("user_key", "tag", F.col("weight").cast("double").alias("_prev"),
                           F.lit(None).cast("double").alias("_cur"))
    cur = current.select("user_key", "tag", F.lit(None).cast("double").alias("_prev"),
                         F.col("weight").cast("double").alias("_cur"))
    return prev.unionByName(cur).groupBy("user_key", "tag").agg(
        (F.coalesce(F.sum("_prev"), F.lit(0.0)) * F.lit(float(factor))
         + F.coalesce(F.sum("_cur"), F.lit(0.0))).alias("weight"))


def decayed_user_profiles(log: DataFrame, apps: DataFrame, stop_words: DataFrame, areas: DataFrame,
                          previous: DataFrame, factor: float, **tag_options) -> DataFrame:
    """decay_profiles(previous, user_profiles(log, ...), factor) with a single shuffle.

    The log's tag rows and the previous profile rows meet in one aggregate on
    (user_key, tag) instead of the current profile being aggregated first.
    """
    if factor is None or not 0.0 <= float(factor) <= 1.0:
        raise ValueError("factor is required and must be from 0 to 1")
    rows = identified_rows(log)
    cur = tag_rows(rows, ["user_key"], FAMILIES, apps, stop_words, areas, weight=F.lit(1.0),
                   zero_weight_tags=F.slice("keys", 2, F.size("keys")), **tag_options)
    both = (cur.select("user_key", "tag", F.lit(None).cast("double").alias("_prev"), F.col("weight").alias("_cur"))
            .unionByName(previous.select("user_key", "tag", F.col("weight").cast("double").alias("_prev"),
                                         F.lit(None).cast("double").alias("_cur"))))
    return both.groupBy("user_key", "tag").agg(
        (F.coalesce(F.sum("_prev"), F.lit(0.0)) * F.lit(float(factor))
         + F.coalesce(F.sum("_cur"), F.lit(0.0))).alias("weight"))


def profile_maps(profiles: DataFrame) -> DataFrame:
    """One row per user: tags as a map from tag to weight, and tag_count."""
    return profiles.groupBy("user_key").agg(
        F.map_from_entries(F.collect_list(F.struct("tag", "weight"))).alias("tags"),
        F.count(F.lit(1)).cast("int").alias("tag_count"))


def tag_audience_sizes(profiles: DataFrame) -> DataFrame:
    """Per tag: users carrying it and the events behind them (alias rows left out)."""
    return (profiles.where(F.col("weight") != 0).groupBy("tag")
            .agg(F.count(F.lit(1)).alias("users"), F.sum("weight").cast("long").alias("events")))


def click_scores(profiles: DataFrame, clicked: DataFrame) -> DataFrame:
    """(user_key, clicked, score): how much each user's tags resemble those of users who clicked.

    profiles: user_key, tag, weight > 0; clicked: user_key, clicked. A tag's rate
    is the share of clickers among its carriers, each counted by the part that
    the tag has in their profile. A user's score is the mean rate of their tags
    by weight. This is one step from users to tags and back, so the clickers'
    mean score is above the others' whenever their tags differ on average. Sums
    are exact decimals: equal profiles get equal scores in whatever order rows meet.
    """
    totals = profiles.groupBy("user_key").agg(F.sum("weight").alias("_total"))
    users, _ = stage_table(profiles.sparkSession, totals.join(clicked, "user_key"), "profile_totals")
    part = (F.col("weight") / F.col("_total")).cast("decimal(19,18)")
    rates = profiles.join(users, "user_key").groupBy("tag").agg(
        (F.coalesce(F.sum(F.when(F.col("clicked"), part)), F.lit(0)).cast("double") / F.sum(part).cast("double"))
        .cast("decimal(19,18)").alias("_rate"))
    # Written out, so that adaptive execution can split the rows of a tag that nearly all users carry.
    rates, _ = stage_table(profiles.sparkSession, rates, "tag_click_rates")
    points = profiles.join(rates, "tag").groupBy("user_key").agg(
        F.sum(F.col("weight").cast("decimal(18,0)") * F.col("_rate")).alias("_points"))
    return points.join(users, "user_key").select(
        "user_key", "clicked", (F.col("_points").cast("double") / F.col("_total")).alias("score"))
