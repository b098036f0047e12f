"""Click attribution while the log streams in.

Clicks and impressions are two streams of the same log, joined on their session where the impression
came at most `within` before the click. Both have a watermark, so an impression leaves the state
once no click can reach it any more: state holds the impressions of `within` and of the allowed lateness, not of the whole log.

A click can meet several impressions, some of them in later batches. Each meeting is appended as it happens, and
the report takes the latest impression of each click. Clicks are appended by a query of their own, so a
click is reported at once and its impression follows; nothing waits for a watermark to be known as unmatched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtrail.functions.dates import event_instant, instant_to_wall_clock
from adtrail.functions.text import non_empty
from adtrail.operators.funnel import is_click, is_impression
from adtrail.streaming.jobs import run_folder, stream_ad_events


def attributed_clicks(log: DataFrame, within: str, lateness: str) -> DataFrame:
    """(sessionid, requestdate, shown) for each click of a streamed log and each earlier impression of its session."""
    timed = log.select("sessionid", "requestdate", event_instant("requestdate").alias("at"), is_click().alias("click"),
                       is_impression().alias("impression")).where(non_empty("sessionid") & F.col("at").isNotNull())
    clicks = timed.where("click").select("sessionid", "requestdate", F.col("at").alias("clicked")).withWatermark("clicked", lateness)
    # A repeated impression changes nothing, and would meet every click again.
    shown = (timed.where("impression").select(F.col("sessionid").alias("session"), F.col("at").alias("shown"))
             .withWatermark("shown", lateness).dropDuplicates(["session", "shown"]))
    near = F.col("shown").between(F.col("clicked") - F.expr(f"INTERVAL {within}"), F.col("clicked"))
    return clicks.join(shown, (F.col("sessionid") == F.col("session")) & near).select("sessionid", "requestdate", "shown")


def append_to(rows: DataFrame, folder: str) -> StreamingQuery:
    """Append a stream to Parquet files under `folder` until it has caught up."""
    return (rows.writeStream.format("parquet").option("path", f"{folder}/rows").option("checkpointLocation", f"{folder}/progress")
            .trigger(availableNow=True).start())


def streaming_click_attribution(spark: SparkSession, data_dir: str, within: str = "1 day", lateness: str = "2 days",
                                max_files_per_trigger: int | None = None, folder: str | None = None) -> DataFrame:
    """Every click so far with the latest impression of its session that is not after it, and the delay.

    The same report as the batch job's, if no row is later than `lateness` and no click follows its impression by more than `within`.
    """
    log = stream_ad_events(spark, data_dir, max_files_per_trigger)
    folder = folder or run_folder(spark, "streaming_click_attribution", data_dir)
    running = [append_to(log.where(is_click()).select("sessionid", "requestdate"), f"{folder}/clicks"),
               append_to(attributed_clicks(log, within, lateness), f"{folder}/meetings")]
    for query in running:
        query.awaitTermination()
    clicks, meetings = (spark.read.parquet(f"{folder}/{name}/rows") for name in ("clicks", "meetings"))
    latest = meetings.groupBy("sessionid", "requestdate").agg(F.max("shown").alias("shown"))
    return clicks.join(latest, ["sessionid", "requestdate"], "left").select(
        "sessionid", "requestdate", instant_to_wall_clock(F.col("shown")).alias("impression_time"),
        (F.unix_seconds(event_instant("requestdate")) - F.unix_seconds("shown")).alias("delay_seconds"))
