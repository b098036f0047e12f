"""Reach over spans of days, and frequency caps on a log that is still landing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adtrail.operators.reach import daily_reach, reach_of_spans
from adtrail.plans import audience
from adtrail.streaming.capping import frequency_cap_breaches
from helpers import log_rows
from oracle import assert_same, duckdb_rows, normalized


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reach_is_close_in_every_span(spark, data_root, folder):
    data_dir = str(data_root / folder)
    exact = {tuple(r[:4]): r[4] for r in duckdb_rows(data_dir, audience.REACH_BY_DAY_SPAN_SQL)[1]}
    found = {tuple(r[:4]): r[4] for r in audience.reach_by_day_span(spark, data_dir).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= max(1, 0.05 * n) for k, n in exact.items())


def test_many_users_return_on_several_days(spark):
    log = log_rows(spark, [{"requestmode": 2, "iseffective": 1, "advertisersid": 7}])
    copies = log.withColumn("id", F.explode(F.sequence(F.lit(0), F.lit(59_999))))
    days = copies.withColumn("imei", F.concat(F.lit("u"), F.col("id") % 40_000)).withColumn(
        "requestdate", F.format_string("2026-03-0%d 00:00:00", F.col("id") % 3 + 1))
    # The log in two parts: their summaries merge.
    parts = [daily_reach(days.where(F.crc32("imei") % 2 == k)) for k in (0, 1)]
    whole = {(r.first_day.day, r.last_day.day): r for r in reach_of_spans(parts[0].unionByName(parts[1])).collect()}
    assert len(whole) == 6 and whole[1, 3].impressions == 60_000
    assert abs(whole[1, 3].users_estimate - 40_000) < 2_000 and abs(whole[2, 2].users_estimate - 20_000) < 1_000


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_caps_match_reference_sql(spark, data_root, scratch_dir, folder):
    data_dir = str(data_root / folder)
    assert_same(frequency_cap_breaches(spark, data_dir, folder=scratch_dir), data_dir, audience.FREQUENCY_CAP_BREACHES_SQL)


def test_caps_go_on_after_a_stop(spark, sf001, scratch_dir):
    """Half of the files land after a first run; a later run takes only those."""
    log = spark.read.parquet(f"{sf001}/landed_events.parquet")
    middle = log.agg(F.percentile_approx(F.unix_seconds(F.col("landed_at").cast("timestamp")), 0.5)).first()[0]
    late = F.unix_seconds(F.col("landed_at").cast("timestamp")) > middle
    target = f"{scratch_dir}/landed_events.parquet"
    log.where(~late).coalesce(1).write.parquet(target)
    before = normalized(frequency_cap_breaches(spark, scratch_dir, folder=f"{scratch_dir}/state").collect())
    log.where(late).coalesce(1).write.mode("append").parquet(target)
    after = normalized(frequency_cap_breaches(spark, scratch_dir, folder=f"{scratch_dir}/state").collect())
    assert set(before) <= set(after) and len(before) < len(after)
    assert after == normalized(duckdb_rows(sf001, audience.FREQUENCY_CAP_BREACHES_SQL)[1])
    assert normalized(frequency_cap_breaches(spark, scratch_dir, folder=f"{scratch_dir}/state").collect()) == after
