"""Identity resolution: linking device keys that belong to one person.

Two inputs give links. Tagged identity records list a person's names (keys)
with tag weights; a record links its first name to each of its names. The
ad log links all the keys seen on one event. Either way the person is the
connected component, labelled by its smallest key.

Results stay in long form until the last step, so a component fused by a
placeholder key (one shared by many devices) is aggregated with map-side
combining rather than gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.functions.text import non_empty
from adtrail.operators.graph import connected_components
from adtrail.schema import HASHED_ID_PREFIXES, PLAIN_ID_PREFIXES
from adtrail.session import stage_table


def record_edges(records: DataFrame) -> DataFrame:
    """(src, dst): each record's first name linked to each of its names, itself included."""
    named = records.where(F.size("names") > 0)
    return named.select(F.get(F.col("names"), 0).alias("src"), F.explode("names").alias("dst")).distinct()


def name_components(records: DataFrame) -> DataFrame:
    """(name, component) for every name of a record."""
    comps = connected_components(record_edges(records), src="src", dst="dst", id_col="name")
    return comps


def merge_records(records: DataFrame, components: DataFrame | None = None) -> DataFrame:
    """One row per component: names joined with '-' (ascending) and tags with summed weights.

    A record's entries count once; a repeated record counts again.
    """
    named = records.where(F.size("names") > 0)
    comps = components if components is not None else name_components(records)
    first = comps.select(F.col("name").alias("_first"), "component")
    weights = (named.select(F.get(F.col("names"), 0).alias("_first"), F.explode("tags").alias("t"))
               .join(first, "_first")
               .groupBy("component", F.col("t.tag").alias("tag"))
               .agg(F.sum(F.col("t.weight")).cast("long").alias("weight")))
    tag_lists = weights.groupBy("component").agg(
        F.sort_array(F.collect_list(F.struct("tag", "weight"))).alias("tags"))
    name_lists = comps.groupBy("component").agg(
        F.array_join(F.sort_array(F.collect_list("name")), "-").alias("names"))
    empty = F.array().cast("array<struct<tag:string,weight:bigint>>")
    return (name_lists.join(tag_lists, "component", "left")
            .select("component", "names", F.coalesce("tags", empty).alias("tags")))


def person_profiles(records: DataFrame, profiles: DataFrame) -> DataFrame:
    """(person, tag, weight): the tags of a person's identity records and of the stored profiles of all its keys.

    A profile whose key is in no record is a person of its own. Rows of weight 0 only name other keys, and are left out.
    Weights are summed per key first, so a key shared by many devices meets its person as one row for each tag.
    """
    components, _ = stage_table(records.sparkSession, name_components(records), "name-components")
    tagged = (records.where(F.size("names") > 0).select(F.get("names", F.lit(0)).alias("name"), F.explode("tags").alias("t"))
              .select("name", "t.tag", F.col("t.weight").cast("double").alias("weight")))
    stored = profiles.where(F.col("weight") != 0).select(F.col("user_key").alias("name"), "tag", F.col("weight").cast("double").alias("weight"))
    per_key = tagged.unionByName(stored).groupBy("name", "tag").agg(F.sum("weight").alias("weight"))
    return (per_key.join(components, "name", "left").groupBy(F.coalesce("component", "name").alias("person"), "tag")
            .agg(F.sum("weight").alias("weight")))


def event_key_edges(identified: DataFrame) -> DataFrame:
    """(src, dst): each event's user key linked to each of its keys."""
    return identified.select(F.col("user_key").alias("src"), F.explode("keys").alias("dst")).distinct()


def key_components(identified: DataFrame) -> DataFrame:
    """(key, component) for every key seen on an identified event."""
    return connected_components(event_key_edges(identified), src="src", dst="dst", id_col="key")


def merge_profiles(profiles: DataFrame) -> DataFrame:
    """(component, tag, weight): user profiles merged over keys seen on one event.

    `profiles` is the long form with aliases as weight-0 tags; keys and tags
    have disjoint prefixes, so the weight-0 rows are exactly the links
    between a user key and its aliases. Pass a staged (written) profile: it
    is read twice, for the key graph and for the tag counts, instead of
    scanning the log twice.
    """
    links = profiles.where(F.col("weight") == 0).select(F.col("user_key").alias("src"), F.col("tag").alias("dst"))
    users = profiles.select(F.col("user_key").alias("key")).distinct()
    comps = connected_components(links, users, src="src", dst="dst", id_col="key")
    tagged = profiles.where(F.col("weight") != 0)
    return (tagged.join(comps.select(F.col("key").alias("user_key"), "component"), "user_key")
            .groupBy("component", "tag").agg(F.sum("weight").cast("long").alias("weight")))


def _distinct_ids(log: DataFrame, prefixes: list[tuple[str, str]]) -> DataFrame:
    """Distinct (prefix, id) of the named id columns, ids exactly as stored."""
    ids = F.array(*[F.struct(F.lit(prefix).alias("prefix"), F.col(column).alias("id")) for column, prefix in prefixes])
    return log.select(F.inline(ids)).where(non_empty("id")).distinct()


def hashed_key_links(log: DataFrame) -> DataFrame:
    """(hashed_key, plain_key): each id logged as an MD5 or SHA-1 hash, and the plain id of its kind that it stands for.

    Ids are made distinct before they meet, so a placeholder id joins as one row.
    A hash column's prefix is that of the plain column plus M or S.
    """
    plain = _distinct_ids(log, PLAIN_ID_PREFIXES).select(
        F.concat("prefix", F.upper("id")).alias("plain_key"),
        F.explode(F.array(F.concat("prefix", F.lit("M"), F.upper(F.md5("id"))),
                          F.concat("prefix", F.lit("S"), F.upper(F.sha1("id"))))).alias("hashed_key"))
    hashed = _distinct_ids(log, HASHED_ID_PREFIXES).select(F.concat("prefix", F.upper("id")).alias("hashed_key")).distinct()
    return hashed.join(plain, "hashed_key").select("hashed_key", "plain_key")
