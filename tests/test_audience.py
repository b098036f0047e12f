"""Frequency, attribution and click scores, by hand and against reference SQL."""

from __future__ import annotations

import datetime

import pytest

from adtrail.operators.identity import hashed_key_links
from adtrail.operators.profiles import click_scores
from adtrail.plans import approx, audience, identity, reports
from helpers import log_rows
from oracle import assert_same, duckdb_rows

JOBS = [
    (audience.advertiser_reach_frequency, audience.ADVERTISER_REACH_FREQUENCY_SQL),
    (audience.click_attribution, audience.CLICK_ATTRIBUTION_SQL),
    (identity.hashed_device_id_links, identity.HASHED_DEVICE_ID_LINKS_SQL),
    (reports.app_region_daily_funnel, reports.APP_REGION_DAILY_FUNNEL_SQL),
]


@pytest.mark.parametrize("job, sql", JOBS)
def test_matches_reference_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("job, sql", JOBS)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_click_takes_the_latest_impression_before_it(spark, scratch_dir):
    def row(mode, session, time):
        return {"requestmode": mode, "iseffective": 1, "sessionid": session, "requestdate": time}

    log_rows(spark, [
        row(2, "a", "2026-03-07 10:00:00"), row(2, "a", "2026/03/07 10:00:05"), row(2, "a", "2026-03-07 10:00:09"),
        row(3, "a", "2026-03-07 10:00:05"), row(3, "a", "2026-03-07 10:00:05"),
        row(3, "a", "2026-03-07 09:59:59"), row(3, "a", "soon"), row(2, "", "2026-03-07 10:00:00"),
        row(3, "", "2026-03-07 10:00:01"),
    ]).write.parquet(f"{scratch_dir}/ad_events.parquet")
    found = sorted(map(tuple, audience.click_attribution(spark, scratch_dir).collect()), key=repr)
    shown = datetime.datetime(2026, 3, 7, 10, 0, 5)
    assert found == sorted([
        ("a", "2026-03-07 10:00:05", shown, 0), ("a", "2026-03-07 10:00:05", shown, 0),
        ("a", "2026-03-07 09:59:59", None, None), ("a", "soon", None, None), ("", "2026-03-07 10:00:01", None, None),
    ], key=repr)


def test_hashes_link_to_the_id_as_stored(spark):
    log = log_rows(spark, [
        {"imei": "ab"}, {"imeimd5": "187ef4436122d1cc2f40dc2b92f0eba0"},      # MD5 of "ab"
        {"imeisha1": "DA23614E02469A0D7C7BD1BDAB5C9C474B1904DC"},               # SHA-1 of "ab", in capitals
        {"macmd5": "187ef4436122d1cc2f40dc2b92f0eba0"},                         # another kind of id
    ])
    assert sorted(map(tuple, hashed_key_links(log).collect())) == [
        ("IMM187EF4436122D1CC2F40DC2B92F0EBA0", "IMAB"), ("IMSDA23614E02469A0D7C7BD1BDAB5C9C474B1904DC", "IMAB")]


def _scores(spark, profiles, clickers):
    users = sorted({u for u, _, _ in profiles})
    clicked = spark.createDataFrame([(u, u in clickers) for u in users], "user_key string, clicked boolean")
    frame = spark.createDataFrame(profiles, "user_key string, tag string, weight bigint")
    return {r.user_key: r.score for r in click_scores(frame, clicked).collect()}


def test_click_scores_of_small_profiles(spark):
    profiles = [("a", "x", 3), ("a", "y", 1), ("b", "x", 3), ("b", "y", 1), ("c", "y", 2), ("d", "z", 7)]
    scores = _scores(spark, profiles, {"a"})
    assert scores["a"] == scores["b"] > scores["c"] > scores["d"] == 0
    assert set(_scores(spark, profiles, set()).values()) == {0.0}
    assert set(_scores(spark, profiles, set("abcd")).values()) == {1.0}


def test_clickers_score_higher(spark, sf01):
    rows = audience.click_propensity(spark, sf01).collect()
    groups = [[r.score for r in rows if r.clicked is c] for c in (True, False)]
    assert all(0 <= r.score <= 1 for r in rows) and all(groups)
    assert sum(groups[0]) / len(groups[0]) > sum(groups[1]) / len(groups[1])


@pytest.mark.parametrize("job, sql", [(approx.approx_users_per_app, approx.APPROX_USERS_PER_APP_SQL),
                                      (approx.approx_users_per_region, approx.APPROX_USERS_PER_REGION_SQL)])
def test_reach_is_within_five_percent_in_every_group(spark, data_root, job, sql):
    data_dir = str(data_root / "sf0.1")
    exact = {tuple(r[:-1]): r[-1] for r in duckdb_rows(data_dir, sql)[1]}
    found = {tuple(r)[:-1]: r.users_estimate for r in job(spark, data_dir).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
