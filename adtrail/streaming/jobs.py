"""Streaming jobs over log rows as they land.

A job keeps its progress, running state and output in one folder. Started again
with that folder, by the same application or a later one, it goes on where it
stopped. Without one it uses a folder that depends on the job and its source.

Aggregating jobs publish each micro-batch's changed rows as a table of their own.
A batch repeated after a failure publishes the same rows once more, which changes
nothing: the report is the latest row of each key. When a run has caught up it
writes the whole report as a snapshot, so the next one reads that and later changes only.
Older snapshots and changes stay until somebody clears them away.

Stateless enrichment appends to a Parquet folder through the file sink,
which records committed batches in its own log and so never duplicates
rows after a restart.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from adtrail.functions.dates import event_instant, instant_to_wall_clock
from adtrail.functions.text import as_text
from adtrail.operators.apps import resolve_app_names, rows_with_app
from adtrail.operators.funnel import funnel
from adtrail.operators.geo import attach_business_area
from adtrail.operators.profiles import identified_rows
from adtrail.operators.tags import FAMILIES, tag_rows
from adtrail.plans.geo import read_business_areas
from adtrail.plans.reports import REGION_METRICS
from adtrail.schema import LOG_SCHEMA
from adtrail.session import finished_tables, stable_folder
from adtrail.sources.dictionaries import app_dictionary_entries, read_app_dictionary, read_stop_words


def stream_table(spark: SparkSession, data_dir: str, name: str, schema: str | StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table as a stream: new files of the table are picked up as they land."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    table = f"{data_dir.rstrip('/')}/{name}.parquet"
    local = table[len("file:"):] if table.startswith("file:") else table
    if "://" not in table and not os.path.isdir(local):
        # A table stored as one file: watch its folder for that file name.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(table)


def stream_ad_events(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The typed log as a stream."""
    return stream_table(spark, data_dir, "ad_events", LOG_SCHEMA, max_files_per_trigger)


def stream_landed_events(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The log as it landed, with the time landed_at of each file, as a stream."""
    schema = StructType([StructField("landed_at", TimestampNTZType()), *LOG_SCHEMA.fields])
    return stream_table(spark, data_dir, "landed_events", schema, max_files_per_trigger)


def run_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    # One folder per job and source, stable across restarts of the job.
    source = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    source = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{stable_folder(spark, job)}/{source}"


def publish_changes(changed: DataFrame, folder: str, available_now: bool = True) -> StreamingQuery:
    """Run an update-mode aggregate, writing each batch's changed rows to a table under folder/changed."""
    run = uuid.uuid4().hex

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.parquet(f"{folder}/changed/{batch_id:012d}-{run}")

    writer = (changed.writeStream.outputMode("update").option("checkpointLocation", f"{folder}/progress")
              .foreachBatch(write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_rows(spark: SparkSession, folder: str, key: list[str]) -> DataFrame | None:
    """The latest published row of each key, with its batch_id; None before the first batch."""
    snapshots = finished_tables(spark, f"{folder}/snapshots")[-1:]
    covered = snapshots[0][:12] if snapshots else ""
    tables = [f"{folder}/snapshots/{s}" for s in snapshots] + [
        f"{folder}/changed/{c}" for c in finished_tables(spark, f"{folder}/changed") if c[:12] > covered]
    if len(tables) < 2:
        return spark.read.parquet(*tables) if tables else None
    rows = spark.read.parquet(*tables)
    latest = rows.groupBy(*key).agg(F.max_by(F.struct(*[c for c in rows.columns if c not in key]), "batch_id").alias("_v"))
    return latest.select(*key, "_v.*")


def catch_up(changed: DataFrame, folder: str, key: list[str]) -> DataFrame:
    """Process what has landed since the last run, write a snapshot of the report and return it."""
    spark = changed.sparkSession
    _run_to_end(publish_changes(changed, folder))
    rows, batches = current_rows(spark, folder, key), finished_tables(spark, f"{folder}/changed")
    if rows is None:
        return spark.createDataFrame([], changed.schema)
    if batches[-1][:12] > max(finished_tables(spark, f"{folder}/snapshots"), default="")[:12]:
        snapshot = f"{folder}/snapshots/{batches[-1][:12]}-{uuid.uuid4().hex}"
        rows.write.parquet(snapshot)
        rows = spark.read.parquet(snapshot)
    return rows.select(*changed.columns)


def _run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()


def streaming_region_funnel(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                            folder: str | None = None) -> DataFrame:
    """The regional funnel kept current over the streaming log; returns the report after catching up."""
    log = stream_ad_events(spark, data_dir, max_files_per_trigger)
    keys = ["provincename", "cityname"]
    report = funnel(log, [as_text("provincename").alias("provincename"), as_text("cityname").alias("cityname")],
                    "independent", REGION_METRICS)
    return catch_up(report, folder or run_folder(spark, "streaming_region_funnel", data_dir), keys)


def streaming_app_funnel(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                         folder: str | None = None) -> DataFrame:
    """The media report kept current over the streaming log (dictionary as stored)."""
    entries = app_dictionary_entries(read_app_dictionary(spark, data_dir))
    rows = resolve_app_names(rows_with_app(stream_ad_events(spark, data_dir, max_files_per_trigger)), entries)
    report = funnel(rows, ["app_name"], "exclusive")
    return catch_up(report, folder or run_folder(spark, "streaming_app_funnel", data_dir), ["app_name"])


def streaming_user_profiles(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                            folder: str | None = None) -> DataFrame:
    """User profiles kept current over the streaming log (side tables as stored)."""
    apps = app_dictionary_entries(read_app_dictionary(spark, data_dir))
    stop, areas = read_stop_words(spark, data_dir), read_business_areas(spark, data_dir)
    rows = identified_rows(stream_ad_events(spark, data_dir, max_files_per_trigger))
    tags = tag_rows(rows, ["user_key"], FAMILIES, apps, stop, areas, weight=F.lit(1).cast("long"),
                    zero_weight_tags=F.slice("keys", 2, F.size("keys")))
    profiles = tags.groupBy("user_key", "tag").agg(F.sum("weight").alias("weight"))
    return catch_up(profiles, folder or run_folder(spark, "streaming_user_profiles", data_dir), ["user_key", "tag"])


def streaming_event_enrichment(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                               folder: str | None = None) -> DataFrame:
    """Every streamed row with app name, cell and business area, appended to a Parquet folder."""
    entries = app_dictionary_entries(read_app_dictionary(spark, data_dir))
    log = stream_ad_events(spark, data_dir, max_files_per_trigger).select("sessionid", "requestdate", "appid", "appname", "lat", "long")
    enriched = attach_business_area(resolve_app_names(log, entries), read_business_areas(spark, data_dir))
    out = enriched.select("sessionid", "requestdate", "app_name", "geohash", "business_area")
    folder = folder or run_folder(spark, "streaming_event_enrichment", data_dir)
    query = (out.writeStream.format("parquet").option("path", f"{folder}/rows")
             .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    _run_to_end(query)
    return spark.read.parquet(f"{folder}/rows")


def streaming_hourly_funnel(spark: SparkSession, data_dir: str, lateness: str = "1 hour",
                            max_files_per_trigger: int | None = None, folder: str | None = None) -> DataFrame:
    """Hourly funnel windows that close once the event time passes them by `lateness`.

    Rows arriving after their hour has closed are dropped, as are rows whose
    time text is unreadable. Closed hours are appended to a Parquet folder.
    """
    log = stream_ad_events(spark, data_dir, max_files_per_trigger).withColumn("event_time", event_instant("requestdate"))
    windows = funnel(log.where(F.col("event_time").isNotNull()).withWatermark("event_time", lateness),
                     [F.window("event_time", "1 hour").alias("w")], "independent")
    out = windows.select(instant_to_wall_clock(F.col("w.start")).alias("hour"),
                         *[c for c in windows.columns if c != "w"])
    folder = folder or run_folder(spark, "streaming_hourly_funnel", data_dir)
    query = (out.writeStream.outputMode("append").format("parquet").option("path", f"{folder}/hours")
             .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    _run_to_end(query)
    return spark.read.parquet(f"{folder}/hours")
