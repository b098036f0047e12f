"""Rules that are easy to lose: tiny amounts, strict replies, real times, shared ids, hot keys."""

from __future__ import annotations

import json

import pytest
from helpers import log_rows
from pyspark.sql import functions as F

from adtrail.functions.dates import event_hour
from adtrail.functions.replies import area_list_name, poi_fallback_name
from adtrail.operators.apps import resolve_app_names
from adtrail.operators.funnel import money_sum
from adtrail.operators.tags import tag_rows
from adtrail.plans.identity import placeholder_device_ids
from adtrail.session import stable_folder


@pytest.mark.parametrize("prices", [[4e-7] * 3, [1e15, 0.25], [0.1] * 10])
def test_money_keeps_every_amount(spark, prices):
    df = spark.createDataFrame([(p,) for p in prices], "winprice double")
    assert df.agg(money_sum("winprice", F.lit(True))).first()[0] == pytest.approx(sum(prices) / 1000, rel=1e-12)


def _areas(name) -> str:
    return json.dumps({"regeocode": {"addressComponent": {"businessAreas": [{"name": name}, {"name": "b"}]}}})


def test_only_strings_of_one_json_value_are_names(spark):
    bodies = [_areas("a"), _areas([]), _areas(7), _areas({"x": 1}), _areas(""), _areas("a") + " junk", _areas("a") + ",1", "", None]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert [r[0] for r in df.select(area_list_name(F.lit(200), "body")).collect()] == ["a"] + [None] * 8
    poi = lambda business: json.dumps({"result": {"business": business, "pois": [{"tag": "t"}]}})
    bodies = [poi("a"), poi([]), poi(""), f"renderReverse&&renderReverse({poi('a')})", f"renderReverse&&renderReverse({poi('a')});"]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert [r[0] for r in df.select(poi_fallback_name(F.lit(200), "body")).collect()] == ["a", "t", "t", "a", None]


def test_a_minute_has_sixty_seconds(spark):
    df = spark.createDataFrame([("2026-03-01 10:59:59",), ("2026-03-01 10:59:60",)], "t string")
    assert [r[0] is None for r in df.select(event_hour("t")).collect()] == [False, True]


def test_whole_field_stop_words_are_trimmed(spark):
    rows = log_rows(spark, [{"keywords": " news "}, {"keywords": "sports"}])
    stop = spark.createDataFrame([("news",)], "word string")
    tags = tag_rows(rows, ["sessionid"], families=["keyword"], stop_words=stop, stop_scope="field")
    assert [r.tag for r in tags.collect()] == ["Ksports"]


def test_shared_ids_are_found_as_user_key_and_alias(spark, scratch_dir):
    # Made-up devices that share an all-zero imei and one mac.
    rows = [{"imei": "0" * 15, "mac": "02:00:00:00:00:00", "openudid": f"DEVICE{i}"} for i in range(200)]
    log_rows(spark, rows).write.parquet(f"{scratch_dir}/ad_events.parquet")
    found = {r.key: (r.other_keys, r.rows) for r in placeholder_device_ids(spark, scratch_dir).collect()}
    assert len(found) == 2 and set(found.values()) == {(201, 200)}


def test_rows_of_a_popular_app_are_split(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        log = spark.range(0, 60_000, 1, 8).select(F.when(F.col("id") % 10 < 7, "hot").otherwise(F.col("id").cast("string")).alias("appid"),
                                                  F.lit("").alias("appname"), F.sha2(F.col("id").cast("string"), 256).alias("other"))
        entries = log.groupBy("appid").agg(F.max("appid").alias("app_name"))
        joined = resolve_app_names(log, entries)
        assert joined.where("app_name = 'hot'").count() == 42_000
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_streams_keep_their_folder_across_applications(spark):
    own = spark.sparkContext.getCheckpointDir().rstrip("/").rpartition("/")[2]
    assert own not in stable_folder(spark, "job") and stable_folder(spark, "job").endswith("/adtrail-output/job")
