"""Physical plans: no Python evaluation, pruned scans, broadcast side tables."""

from __future__ import annotations

import re

import pytest

from adtrail.plans import geo, profiles, reports
from adtrail.sources.log import parse_log_lines, read_log_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [reports.region_funnel, reports.app_funnel, geo.events_with_business_area,
                                 profiles.event_tags, profiles.user_profiles])
def test_no_python_in_plans(spark, sf01, job):
    plan = _plan(job(spark, sf01))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_region_funnel_reads_only_needed_columns(spark, sf01):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = _plan(reports.region_funnel(spark, sf01))
    read = plan.split("ReadSchema: struct<")[1].split(">")[0]
    assert len(read.split(",")) == 11


def test_side_tables_are_broadcast(spark, sf01):
    df = profiles.event_tags(spark, sf01)
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    assert plan.count("BroadcastHashJoin") >= 3 or "BroadcastExchange" in plan


@pytest.mark.parametrize("job", [lambda spark, folder: parse_log_lines(read_log_lines(spark, folder))])
def test_ingest_code_is_small_enough_to_compile(spark, sf001, job):
    df = job(spark, sf001)
    df.collect()  # plans are final, and their code known, once they have run
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", df._jdf.queryExecution().explainString(mode))]
    assert sizes and max(sizes) < 8000  # the JVM leaves larger methods to its interpreter
