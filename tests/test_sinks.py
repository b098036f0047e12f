"""Sinks: JSON report file, database tables and profile text lines."""

from __future__ import annotations

import glob

from adtrail.plans import reports
from adtrail.sinks import derby_url, profile_lines, write_log_partitioned, write_report_jdbc
from adtrail.sources.log import read_log
from helpers import log_rows


def test_region_counts_json_is_one_ordered_file(spark, sf001, scratch_dir):
    out = f"{scratch_dir}/counts"
    report = reports.region_counts_json(spark, sf001, output=out)
    files = glob.glob(f"{out}/part-*.json")
    assert len(files) == 1
    back = spark.read.json(files[0]).select("provincename", "cityname", "ct").collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in report.collect()]
    keys = [(r.provincename.encode(), r.cityname.encode()) for r in back]
    assert keys == sorted(keys)


def test_database_append_and_overwrite(spark, sf001, scratch_dir):
    url = derby_url(f"{scratch_dir}/db")
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    counts = reports.region_counts_to_database(spark, sf001, url=url, table="COUNTS")
    reports.region_counts_to_database(spark, sf001, url=url, table="COUNTS")
    assert spark.read.jdbc(url, "COUNTS", properties=props).count() == 2 * counts.count()
    funnel = reports.region_funnel_to_database(spark, sf001, url=url, table="FUNNEL")
    assert funnel.columns[-3:] == ["clicks", "cost", "spend"]
    reports.region_funnel_to_database(spark, sf001, url=url, table="FUNNEL")
    back = spark.read.jdbc(url, "FUNNEL", properties=props)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, funnel.collect()))
    write_report_jdbc(funnel.limit(0), url, "EMPTY", "overwrite")


def test_profile_text_lines(spark):
    prof = spark.createDataFrame([("u1", "b", 2), ("u1", "a", 0), ("u2", "x y", 1)],
                                 "user_key string, tag string, weight bigint")
    lines = sorted(r.value for r in profile_lines(prof).collect())
    assert lines == ["(u1,List((a,0), (b,2)))", "(u2,List((x y,1)))"]


def test_log_in_folders_keeps_empty_places(spark, scratch_dir):
    log = log_rows(spark, [{"provincename": p, "cityname": c, "appid": str(i)} for i, (p, c) in enumerate([("A", "a"), ("", "a"), ("A", ""), ("", "")])])
    write_log_partitioned(log, f"{scratch_dir}/log")
    back = read_log(spark, f"{scratch_dir}/log")
    assert back.columns == log.columns
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, log.collect()))
