"""Streaming jobs: the result after catching up equals the batch result, and a restart adds nothing."""

from __future__ import annotations

import os
import shutil
import subprocess
import sys
from pathlib import Path

from adtrail.plans import audience, reports
from adtrail.streaming import jobs
from adtrail.streaming.attribution import streaming_click_attribution
from helpers import log_rows
from oracle import normalized


def _copy_tables(src: str, dst: str, names: list[str]) -> None:
    for n in names:
        shutil.copy(f"{src}/{n}.parquet", f"{dst}/{n}.parquet")


def test_region_funnel_stream_equals_batch_and_survives_restart(spark, sf001, scratch_dir):
    _copy_tables(sf001, scratch_dir, ["ad_events"])
    first = normalized(jobs.streaming_region_funnel(spark, scratch_dir).collect())
    again = normalized(jobs.streaming_region_funnel(spark, scratch_dir).collect())
    batch = normalized(reports.region_funnel(spark, scratch_dir).collect())
    assert first == batch
    assert again == batch


def test_enrichment_keeps_every_row_once(spark, sf001, scratch_dir):
    _copy_tables(sf001, scratch_dir, ["ad_events", "app_dictionary", "business_areas"])
    out = jobs.streaming_event_enrichment(spark, scratch_dir)
    n = spark.read.parquet(f"{scratch_dir}/ad_events.parquet").count()
    assert out.count() == n
    assert jobs.streaming_event_enrichment(spark, scratch_dir).count() == n


def _split_log(spark, src: str, dst: str, parts: int) -> list:
    """Write ad_events as a folder of `parts` files; return the rows of each part (for later landing)."""
    log = spark.read.parquet(f"{src}/ad_events.parquet")
    chunks = log.randomSplit([1.0] * parts, seed=11)
    return chunks


def test_state_carries_across_batches_and_new_files(spark, sf01, scratch_dir):
    from adtrail.plans import profiles
    _copy_tables(sf01, scratch_dir, ["app_dictionary", "stop_words", "business_areas"])
    chunks = _split_log(spark, sf01, scratch_dir, 4)
    table = f"{scratch_dir}/ad_events.parquet"
    for c in chunks[:3]:
        c.write.mode("append").parquet(table)
    jobs.streaming_region_funnel(spark, scratch_dir, max_files_per_trigger=1)
    jobs.streaming_user_profiles(spark, scratch_dir, max_files_per_trigger=1)
    chunks[3].write.mode("append").parquet(table)          # a new file lands after a stop
    region = normalized(jobs.streaming_region_funnel(spark, scratch_dir, max_files_per_trigger=1).collect())
    prof = normalized(jobs.streaming_user_profiles(spark, scratch_dir, max_files_per_trigger=1).collect())
    assert region == normalized(reports.region_funnel(spark, scratch_dir).collect())
    assert prof == normalized(profiles.user_profiles(spark, scratch_dir).collect())


def test_closed_hours_equal_batch_hours_when_nothing_is_late(spark, sf01, scratch_dir):
    _copy_tables(sf01, scratch_dir, ["ad_events"])
    # Rows arrive up to two days late, so a three-day allowance drops nothing.
    stream = {r.hour: tuple(r) for r in jobs.streaming_hourly_funnel(spark, scratch_dir, lateness="3 days").collect()}
    batch = {r.hour: tuple(r) for r in reports.hourly_funnel(spark, scratch_dir).collect() if r.hour is not None}
    assert stream, "some hours close once the stream has passed them by three days"
    assert set(stream) <= set(batch)
    for hour, row in stream.items():
        assert normalized([row]) == normalized([batch[hour]])


def test_app_funnel_stream_equals_batch(spark, sf001, scratch_dir):
    _copy_tables(sf001, scratch_dir, ["ad_events", "app_dictionary"])
    stream = jobs.streaming_app_funnel(spark, scratch_dir, folder=f"{scratch_dir}/job")
    assert normalized(stream.collect()) == normalized(reports.app_funnel(spark, scratch_dir).select(*stream.columns).collect())


def test_a_row_later_than_allowed_is_dropped(spark, scratch_dir):
    for hour, name in ((10, "a"), (15, "b"), (15, "c"), (10, "late"), (20, "d")):  # one file each, in this order
        event = {"sessionid": name, "requestdate": f"2026-03-07 {hour}:30:00", "requestmode": 1, "processnode": 3}
        log_rows(spark, [event]).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/ad_events.parquet")
    for place, file in enumerate(sorted(Path(scratch_dir, "ad_events.parquet").glob("part-*"), key=lambda f: f.stat().st_mtime_ns)):
        os.utime(file, (1_700_000_000 + 60 * place,) * 2)
    hours = jobs.streaming_hourly_funnel(spark, scratch_dir, "1 hour", max_files_per_trigger=1, folder=f"{scratch_dir}/job")
    assert sorted(r.ad_requests for r in hours.collect()) == [1, 2]


APPLICATION = """
import sys
from pyspark.sql import SparkSession
from adtrail.streaming.jobs import streaming_region_funnel
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.checkpoint.dir", sys.argv[1] + "/checkpoints").getOrCreate())
streaming_region_funnel(spark, sys.argv[1], max_files_per_trigger=1, folder=sys.argv[1] + "/job").count()
"""


def test_a_new_application_reads_only_new_files(spark, sf001, scratch_dir):
    first, second, third = _split_log(spark, sf001, scratch_dir, 3)

    def batches_after(*landed) -> int:
        for rows in landed:
            rows.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/ad_events.parquet")
        root = str(Path(__file__).resolve().parents[1])
        subprocess.run([sys.executable, "-c", APPLICATION, scratch_dir], check=True, cwd=root, env=os.environ | {"PYTHONPATH": root})
        return len(list(Path(scratch_dir, "job/changed").iterdir()))

    assert batches_after(first, second) == 2
    assert batches_after(third) == 3
    report = jobs.current_rows(spark, f"{scratch_dir}/job", ["provincename", "cityname"]).drop("batch_id")
    assert normalized(report.collect()) == normalized(reports.region_funnel(spark, scratch_dir).select(*report.columns).collect())


def test_clicks_meet_impressions_of_earlier_and_later_files(spark, scratch_dir):
    def land(*events):
        rows = [{"requestmode": m, "iseffective": 1, "sessionid": s, "requestdate": f"2026-03-07 {t}"} for m, s, t in events]
        log_rows(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/ad_events.parquet")
        return {(r.sessionid, r.requestdate[11:], r.delay_seconds) for r in streaming_click_attribution(
            spark, scratch_dir, "1 hour", "1 hour", folder=f"{scratch_dir}/job").collect()}

    first = land((2, "a", "10:00:00"), (3, "a", "10:00:05"), (3, "b", "10:00:05"), (2, "c", "10:00:00"), (3, "", "10:00:00"))
    assert first == {("a", "10:00:05", 5), ("b", "10:00:05", None), ("", "10:00:00", None)}
    # A later file holds a nearer impression, a click on an earlier one, and one more than an hour after its impression.
    second = land((2, "a", "10:00:04"), (2, "a", "10:00:06"), (3, "c", "10:30:00"), (2, "b", "09:55:00"), (2, "d", "10:00:00"), (3, "d", "11:30:00"))
    assert second == {("a", "10:00:05", 1), ("b", "10:00:05", 305), ("", "10:00:00", None), ("c", "10:30:00", 1800), ("d", "11:30:00", None)}


def test_streamed_attribution_equals_the_batch_job(spark, sf01, scratch_dir):
    chunks = _split_log(spark, sf01, scratch_dir, 3)
    for rows in chunks:
        rows.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/ad_events.parquet")
    streamed = streaming_click_attribution(spark, scratch_dir, "10 days", "10 days", max_files_per_trigger=1)
    assert normalized(streamed.collect()) == normalized(audience.click_attribution(spark, scratch_dir).collect())
