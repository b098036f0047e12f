"""Tags and user profiles on a hand-worked event, and the decay rules."""

from __future__ import annotations

from pyspark.sql import functions as F

from adtrail.operators.profiles import decay_profiles, profile_maps, tag_audience_sizes, user_profiles
from adtrail.operators.tags import FAMILIES, tag_rows
from adtrail.plans import profiles as jobs
from adtrail.sources.dictionaries import app_dictionary_entries
from helpers import areas, dictionary_lines, log_rows, words
from oracle import assert_same

# A made-up event, fed twice.
EVENT = dict(imei="ab1", mac="cd2", adspacetype=3, adspacetypename="banner", appname="Alpha", channelid="7",
             client=1, networkmannername="Wifi", ispname="联通", provincename="P1", cityname="C1",
             keywords="news|tv|the|news|basketball", lat="39.92324", long="116.3906")
EXPECTED_TAGS = {"LC03", "LNbanner", "APPAlpha", "CH7", "Android D00010001", "WIFI D00020001", " D00030002",
                 "ZPP1", "ZCC1", "Knews", "BS王府井"}


def _side(spark):
    return (app_dictionary_entries(dictionary_lines(spark, ["1\tBeta\t\t\ta2"])), words(spark, ["the"]),
            areas(spark, [("wx4g0ec1", "王府井")]))


def _profile(spark, events, **options):
    apps, stop, area = _side(spark)
    rows = user_profiles(log_rows(spark, events), apps, stop, area, **options).collect()
    return {(r.user_key, r.tag): r.weight for r in rows}


def test_profile_of_a_repeated_event(spark):
    prof = _profile(spark, [EVENT, EVENT])
    assert prof == {**{("IMAB1", t): 2 for t in EXPECTED_TAGS}, ("IMAB1", "MCCD2"): 0}


def test_variations(spark):
    assert ("IMAB1", "Kthe") in _profile(spark, [EVENT], stop_scope="field")
    per_char = _profile(spark, [EVENT], per_character=True)
    assert {t for _, t in per_char if t.startswith("BS")} == {"BS王", "BS府", "BS井"}
    for slot, tag in ((0, None), (10, "LC10"), (100, "LC100")):
        tags = {t for _, t in _profile(spark, [dict(EVENT, adspacetype=slot)]) if t.startswith("LC")}
        assert tags == ({tag} if tag else set())
    assert not any(t.startswith("BS") for _, t in _profile(spark, [dict(EVENT, lat="")]))
    only_mac = {k for k, _ in _profile(spark, [EVENT, dict(imei="", mac="cd2")])}
    assert only_mac == {"IMAB1", "MCCD2"}
    assert {k for k, _ in _profile(spark, [dict(macsha1="ef3")])} == {"MCSEF3"}


def test_every_row_gets_app_and_device_tags(spark, sf01):
    from adtrail.plans.profiles import event_tags
    from adtrail.sources.log import read_ad_events
    tags = event_tags(spark, sf01)
    per_row = tags.groupBy("sessionid", "requestdate").agg(F.count_if(F.col("tag").startswith("APP")).alias("apps"))
    assert per_row.where("apps = 0").count() == 0
    assert read_ad_events(spark, sf01).select("sessionid", "requestdate").distinct().count() == per_row.count()


def test_decay(spark):
    prev = spark.createDataFrame([("u", "t", 3.0), ("u", "t", 1.0), ("u", "old", 2.0)], "user_key string, tag string, weight double")
    cur = spark.createDataFrame([("u", "t", 2), ("u", "new", 1)], "user_key string, tag string, weight bigint")
    got = {r.tag: r.weight for r in decay_profiles(prev, cur, 0.5).collect()}
    assert got == {"t": 4.0, "old": 1.0, "new": 1.0}
    assert {r.tag: r.weight for r in decay_profiles(prev, cur, 0.0).collect()}["old"] == 0.0


def test_maps_and_audiences(spark):
    prof = spark.createDataFrame([("u1", "a", 2), ("u1", "k", 0), ("u2", "a", 1)], "user_key string, tag string, weight bigint")
    maps = {r.user_key: (r.tags, r.tag_count) for r in profile_maps(prof).collect()}
    assert maps == {"u1": ({"a": 2, "k": 0}, 2), "u2": ({"a": 1}, 1)}
    assert [tuple(r) for r in tag_audience_sizes(prof).collect()] == [("a", 2, 3)]


def test_tag_rows_counts_each_tag_once_per_row(spark):
    apps, stop, area = _side(spark)
    rows = tag_rows(log_rows(spark, [EVENT]), ["imei"], FAMILIES, apps, stop, area).collect()
    tags = [r.tag for r in rows]
    assert sorted(tags) == sorted(EXPECTED_TAGS)


def test_rules_of_the_caller_join_the_tags(spark):
    rule = F.array(F.concat(F.lit("PRICE"), F.col("winprice").cast("int").cast("string")), F.lit("LC03"))
    rows = tag_rows(log_rows(spark, [EVENT | {"winprice": 5.0}]), ["imei"], ["slot"], extra_rules=[rule]).collect()
    assert sorted(r.tag for r in rows) == ["LC03", "LNbanner", "PRICE5"]


def test_profile_job_writes_one_line_for_each_user(spark, sf001, scratch_dir):
    rows = jobs.user_profiles_job(spark, sf001, f"{scratch_dir}/lines")
    assert_same(rows, sf001, jobs.USER_PROFILES_SQL)
    assert spark.read.text(f"{scratch_dir}/lines").count() == rows.select("user_key").distinct().count()
