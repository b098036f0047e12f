"""Frequency caps while log files land: which impressions came after too many others.

Each file is one step. Besides its impressions it needs how often each user saw each advertiser in every recent second,
which the step before has stored. Counts that no later impression can reach are left out, so what is kept depends
on the last days only. A placeholder user with a large share of the impressions is at most one count for each second.

A step's tables carry its place in the stream. After a stop, steps that had ended are not done again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.functions.dates import event_time
from adtrail.operators.funnel import is_impression
from adtrail.operators.profiles import identified_rows
from adtrail.session import drop_stage, finished_tables, stage_table
from adtrail.streaming.jobs import run_folder, stream_landed_events

#: How long after its time an impression may land, and how far back a cap looks, in hours.
LATEST, WITHIN = 72, 24

BREACHES = ("landed_at timestamp_ntz, sessionid string, requestdate string, user_key string, advertisersid int, "
            "earlier bigint, over_cap boolean")


def timely_impressions(log: DataFrame) -> DataFrame:
    """Impressions with a user and a time that is at most LATEST hours before their file landed."""
    timed = identified_rows(log.where(is_impression())).withColumn("at", event_time("requestdate"))
    timely = F.col("at").between(F.col("landed_at") - F.expr(f"INTERVAL {LATEST} HOURS"), F.col("landed_at"))
    return timed.where(timely).select("landed_at", "sessionid", "requestdate", "user_key", "advertisersid", "at")


def recent_counts(new: DataFrame, before: DataFrame | None) -> DataFrame:
    """(user_key, advertisersid, at, n, earlier): impressions in each second, and in the WITHIN hours before it."""
    counts = new.groupBy("user_key", "advertisersid", "at").agg(F.count(F.lit(1)).alias("n"))
    if before is not None:
        counts = (counts.unionByName(before.select("user_key", "advertisersid", "at", "n"))
                  .groupBy("user_key", "advertisersid", "at").agg(F.sum("n").alias("n")))
    earlier = F.expr(f"""sum(n) OVER (PARTITION BY user_key, advertisersid ORDER BY at
        RANGE BETWEEN INTERVAL {WITHIN * 3600} SECONDS PRECEDING AND INTERVAL 1 SECOND PRECEDING)""")
    return counts.withColumn("earlier", F.coalesce(earlier, F.lit(0)).cast("long"))


def check_file(new: DataFrame, folder: str, step: str, cap: int) -> None:
    """Write the impressions of one landed file with their earlier ones, unless an earlier run has done so."""
    spark = new.sparkSession
    length = len(step)
    if any(name[:length] == step for name in finished_tables(spark, f"{folder}/rows")):
        return
    landed = F.lit(str(new.select("landed_at").first()[0])).cast("timestamp_ntz")
    kept = [name for name in finished_tables(spark, f"{folder}/recent") if name[:length] < step][-1:]
    before = spark.read.parquet(f"{folder}/recent/{kept[0]}") if kept else None
    if before is not None:
        before = before.where(F.col("at") >= landed - F.expr(f"INTERVAL {LATEST + WITHIN} HOURS"))
    name = f"{step}-{uuid.uuid4().hex}"
    recent_counts(new, before).write.parquet(f"{folder}/recent/{name}")
    counted = spark.read.parquet(f"{folder}/recent/{name}").drop("n")
    rows = new.join(counted, ["user_key", "advertisersid", "at"]).withColumn("over_cap", F.col("earlier") >= cap)
    rows.select("landed_at", "sessionid", "requestdate", "user_key", "advertisersid", "earlier", "over_cap").write.parquet(
        f"{folder}/rows/{name}")


def frequency_cap_breaches(spark: SparkSession, data_dir: str, cap: int = 3, max_files_per_trigger: int | None = None,
                           folder: str | None = None) -> DataFrame:
    """Every impression of the landing log with the number that its user had seen of that advertiser in the day before.

    over_cap: whether these were `cap` or more. Rows with the same landed_at are one file, and must arrive together.
    Later files never change a row. folder: where progress, counts and results are kept between runs.
    """
    folder = folder or run_folder(spark, "frequency_cap_breaches", data_dir)

    def take(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        seen, staged = stage_table(session, batch, "landed-impressions")
        times = sorted(r.landed_at for r in seen.select("landed_at").distinct().collect())
        for number, time in enumerate(times):
            check_file(seen.where(F.col("landed_at") == F.lit(str(time)).cast("timestamp_ntz")), folder, f"{batch_id:012d}.{number:06d}", cap)
        drop_stage(session, staged)

    impressions = timely_impressions(stream_landed_events(spark, data_dir, max_files_per_trigger))
    (impressions.writeStream.option("checkpointLocation", f"{folder}/progress").foreachBatch(take)
     .trigger(availableNow=True).start().awaitTermination())
    # Where a step was repeated after a stop, its first whole table counts.
    steps = {name.rpartition("-")[0]: name for name in reversed(finished_tables(spark, f"{folder}/rows"))}
    return spark.read.schema(BREACHES).parquet(*[f"{folder}/rows/{name}" for name in steps.values()]) if steps else spark.createDataFrame([], BREACHES)
