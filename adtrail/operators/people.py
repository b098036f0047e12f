"""Person ids that stay current: each new log updates the stored ids instead of linking all keys again.

Stored ids already say which keys belong together, so it is enough to link each known key of the new log
with its person. The graph to solve is then as small as the new log, however much has been
stored. Stored ids are only looked up, and read once more to rename persons that have grown together.
They are looked up by merge joins, so that no table of keys passes through Spark's driver.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.operators.graph import connected_components
from adtrail.operators.identity import event_key_edges
from adtrail.session import finished_tables, stage_table

DAY = timedelta(days=1)


def updated_people(people: DataFrame, edges: DataFrame) -> DataFrame:
    """(key, component) after the links `edges` (src, dst) are added to the stored `people`.

    Equals the components of all links so far: a person's id is the smallest of its keys.
    """
    spark = people.sparkSession
    edges, _ = stage_table(spark, edges.select("src", "dst"), "new-links")
    keys = edges.select(F.explode(F.array("src", "dst")).alias("key")).distinct()
    met, _ = stage_table(spark, keys.join(people.withColumnRenamed("component", "person").hint("merge"), "key", "left"), "met-keys")
    links = edges.unionByName(met.where("person IS NOT NULL").select(F.col("key").alias("src"), F.col("person").alias("dst")))
    merged, _ = stage_table(spark, connected_components(links, id_col="key"), "merged-people")

    renamed = merged.where("key <> component").select(F.col("key").alias("component"), F.col("component").alias("now"))
    known = people.join(renamed.hint("merge"), "component", "left").select("key", F.coalesce("now", "component").alias("component"))
    new = met.where("person IS NULL").select("key").join(merged.hint("merge"), "key")
    return known.unionByName(new)


def keep_people(identified: DataFrame, arrived: str, folder: str) -> DataFrame:
    """Bring the person ids stored under `folder` up to date with a log, day by day, and return them.

    identified: event rows with keys and user_key. arrived: the column with the time a row arrived; rows
    without one are left out. Each day's ids are a table of their own, named for the day. Days up to the last finished one are
    not read again, so a run that was ended goes on from there; older tables may be deleted.
    """
    spark = identified.sparkSession
    done = finished_tables(spark, folder)
    people = spark.read.parquet(f"{folder}/{done[-1]}") if done else None
    later = identified.where(F.col(arrived) >= F.lit(date.fromisoformat(done[-1]) + DAY)) if done else identified
    days = later.select(F.to_date(arrived).alias("day")).where("day IS NOT NULL").distinct().orderBy("day")
    for (day,) in days.collect():
        edges = event_key_edges(identified.where((F.col(arrived) >= F.lit(day)) & (F.col(arrived) < F.lit(day + DAY))))
        people = updated_people(people, edges) if people is not None else connected_components(edges, id_col="key")
        people.write.parquet(f"{folder}/{day}")
        people = spark.read.parquet(f"{folder}/{day}")
    return people if people is not None else spark.createDataFrame([], "key string, component string")


#: Length of a time written with microseconds, with which the names of aged keys begin.
TIME_LENGTH = 26


def aged(key: str, since: str) -> Column:
    """A key's name with the time since when it is known in front, so that older keys sort first."""
    time = F.col(since).cast("string")
    return F.concat(F.rpad(F.when(F.length(time) < 20, F.concat(time, F.lit("."))).otherwise(time), TIME_LENGTH, "0"), F.col(key))


def with_known_ages(links: DataFrame, people: DataFrame | None) -> DataFrame:
    """(src, dst) as aged keys, from links (user_key, key, at). Known keys keep the age they have in `people`."""
    spark = links.sparkSession
    links, _ = stage_table(spark, links, "timed-links")
    names = links.groupBy("key").agg(F.min("at").alias("at")).withColumn("name", aged("key", "at"))
    if people is not None:
        known = people.select(F.substr("key", F.lit(TIME_LENGTH + 1)).alias("key"), F.col("key").alias("known"))
        names = names.join(known.hint("merge"), "key", "left").withColumn("name", F.coalesce("known", "name"))
    names, _ = stage_table(spark, names.select("key", "name"), "aged-keys")
    return (links.join(names.withColumnRenamed("name", "dst").hint("merge"), "key")
            .join(names.select(F.col("key").alias("user_key"), F.col("name").alias("src")).hint("merge"), "user_key").select("src", "dst"))


def keep_oldest_ids(identified: DataFrame, arrived: str, folder: str, files: int = 4) -> DataFrame:
    """(key, person_id, first_landed) of every key, kept under `folder` as log files land.

    A person's id is its oldest key, so it stays when a newer person turns out to be the same. Rows that arrived at the
    same time are one file. A run reads the stored ids and the files that landed since, `files` of them at a time;
    how many makes no difference to the ids. Each update is a table of its own, named for the last file in it.
    """
    spark = identified.sparkSession
    done = finished_tables(spark, folder)
    people = spark.read.parquet(f"{folder}/{done[-1]}") if done else None
    landed = F.col(arrived).cast("timestamp_ntz")

    def time(name: str) -> Column:
        return F.to_timestamp_ntz(F.lit(name), F.lit("yyyy-MM-dd'T'HH-mm-ss.SSSSSS"))

    later = identified.where(landed > time(done[-1])) if done else identified
    times = sorted(r.at for r in later.select(landed.alias("at")).where("at IS NOT NULL").distinct().collect())  # one for each file
    names = [f"{t:%Y-%m-%dT%H-%M-%S.%f}" for t in times]
    for start in range(0, len(names), files):
        first, last = names[start], names[start:start + files][-1]
        rows = identified.where(landed.between(time(first), time(last)))
        links = rows.select("user_key", F.explode("keys").alias("key"), landed.alias("at")).groupBy("user_key", "key").agg(F.min("at").alias("at"))
        edges = with_known_ages(links, people)
        people = updated_people(people, edges) if people is not None else connected_components(edges, id_col="key")
        people.write.parquet(f"{folder}/{last}")
        people = spark.read.parquet(f"{folder}/{last}")
    if people is None:
        return spark.createDataFrame([], "key string, person_id string, first_landed timestamp_ntz")
    bare = F.lit(TIME_LENGTH + 1)
    return people.select(F.substr("key", bare).alias("key"), F.substr("component", bare).alias("person_id"),
                         F.left("key", F.lit(TIME_LENGTH)).cast("timestamp_ntz").alias("first_landed"))
