"""Funnel reports: a hand-worked case and agreement with the reference SQL on stored tables."""

from __future__ import annotations

import pytest

from adtrail.operators.apps import resolve_app_names, rows_with_app
from adtrail.operators.funnel import funnel, order_by_region, region_counts
from adtrail.plans import approx, identity, reports
from adtrail.plans.reports import REGION_METRICS
from adtrail.sources.dictionaries import app_dictionary_entries
from helpers import dictionary_lines, log_rows
from oracle import assert_same

# Eight made-up events: rows 3 and 4 separate the two rule sets, row 6 misses
# the dictionary, row 7 names no app and row 8 is not effective.
CASE = [
    dict(provincename="P1", cityname="C1", appid="a1", appname="Alpha", requestmode=1, processnode=1),
    dict(provincename="P1", cityname="C1", appid="a1", appname="Alpha", requestmode=1, processnode=2),
    dict(provincename="P1", cityname="C1", appid="a1", appname="Alpha", requestmode=1, processnode=3, iseffective=1,
         isbilling=1, isbid=1, adorderid=7, iswin=1, winprice=2000.0, adpayment=1000.0),
    dict(provincename="P1", cityname="C1", appid="a2", appname="", requestmode=1, processnode=4, iseffective=1,
         isbilling=1, isbid=1, adorderid=0, iswin=1, winprice=3000.0, adpayment=1500.0),
    dict(provincename="P1", cityname="C2", appid="a2", appname="", requestmode=2, processnode=3, iseffective=1),
    dict(provincename="P1", cityname="C2", appid="a9", appname="", requestmode=3, processnode=3, iseffective=1),
    dict(provincename="P2", cityname="C3", appid="", appname="", requestmode=2, processnode=3, iseffective=1,
         isbilling=1, isbid=1, adorderid=7),
    dict(provincename="P2", cityname="C3", appid="a1", appname="Alpha", requestmode=3, processnode=3, iseffective=0,
         isbilling=1, isbid=1, adorderid=7, iswin=1, winprice=9000.0, adpayment=9000.0),
]


def test_region_counts_and_funnel_by_hand(spark):
    log = log_rows(spark, CASE)
    counts = [tuple(r) for r in order_by_region(region_counts(log)).collect()]
    assert counts == [("P1", "C1", 4), ("P1", "C2", 2), ("P2", "C3", 2)]
    report = order_by_region(funnel(log, ["provincename", "cityname"], "independent", REGION_METRICS))
    assert [tuple(r) for r in report.collect()] == [
        ("P1", "C1", 3, 1, 1, 2, 0, 0, 5.0, 2.5),
        ("P1", "C2", 0, 0, 0, 0, 1, 1, 0.0, 0.0),
        ("P2", "C3", 0, 0, 1, 0, 1, 0, 0.0, 0.0)]


def test_app_funnel_by_hand(spark):
    log = log_rows(spark, CASE)
    apps = app_dictionary_entries(dictionary_lines(spark, ["0\tIgnored\t\t\ta1", "0\tBeta\t\t\ta2"]))
    report = funnel(resolve_app_names(rows_with_app(log), apps), ["app_name"], "exclusive")
    got = sorted(tuple(r) for r in report.collect())
    assert got == [
        ("Alpha", 3, 2, 1, 1, 0, 0, 0, 0.0, 0.0),
        ("Beta", 0, 0, 0, 0, 1, 1, 0, 3.0, 1.5),
        ("未知", 0, 0, 0, 0, 0, 0, 1, 0.0, 0.0)]


def test_rule_totals_agree_across_dimensions(spark, sf01):
    totals = []
    for job in (reports.channel_funnel, reports.device_type_funnel, reports.network_funnel, reports.carrier_funnel):
        df = job(spark, sf01)
        totals.append(df.groupBy().sum("raw_requests", "wins", "clicks").first())
    assert all(t == totals[0] for t in totals)


def test_ordering_of_region_reports(spark, sf01):
    rows = reports.region_funnel(spark, sf01).select("provincename", "cityname").collect()
    keys = [(r.provincename.encode("utf-8"), r.cityname.encode("utf-8")) for r in rows]
    assert keys == sorted(keys)


def test_funnel_stages_nest(spark, sf01):
    for r in reports.channel_funnel(spark, sf01).collect():
        assert r.ad_requests <= r.valid_requests <= r.raw_requests


def test_results_survive_repartitioning(spark, sf01):
    from adtrail.sources.log import read_ad_events
    log = read_ad_events(spark, sf01)
    a = funnel(log, ["channelid"], "exclusive").collect()
    b = funnel(log.repartition(17, "sessionid"), ["channelid"], "exclusive").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_price_quantiles_within_rank_bound(spark, sf01):
    from pyspark.sql import functions as F

    from adtrail.operators.funnel import is_win
    from adtrail.sources.log import read_ad_events
    got = {r.provincename: r for r in approx.approx_price_quantiles(spark, sf01).collect()}
    prices = (read_ad_events(spark, sf01).where(is_win("independent"))
              .groupBy(F.coalesce("provincename", F.lit("")).alias("p"))
              .agg(F.sort_array(F.collect_list(F.col("winprice") / 1000.0)).alias("xs")).collect())
    for row in prices:
        xs, r = row.xs, got[row.p]
        assert r.wins == len(xs)
        slack = max(1, 0.01 * len(xs))
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = -(-q * len(xs) // 1)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert any(abs(k - target) <= slack for k in ranks)


def test_placeholder_ids_with_a_low_limit(spark, sf01):
    got = identity.placeholder_device_ids(spark, sf01, limit=3)
    assert got.count() > 0
    assert_same(got, sf01, identity.PLACEHOLDER_DEVICE_IDS_SQL.replace("> 50", "> 3"))
