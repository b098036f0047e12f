"""The nightly run: from a day's raw text files to reports and up-to-date profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtrail.operators.apps import funnel_by_app
from adtrail.operators.funnel import order_by_region
from adtrail.operators.profiles import decayed_user_profiles
from adtrail.plans.reports import funnel_by_region
from adtrail.sinks import write_log, write_report_json, write_snapshot
from adtrail.sources.dictionaries import app_dictionary_entries, read_app_dictionary_text, read_stop_words_text
from adtrail.sources.log import parse_log_lines, read_log, read_log_text


def nightly_run(spark: SparkSession, log_text: str, dictionary_text: str, stop_words_text: str, areas: DataFrame,
                previous: DataFrame, factor: float, output: str) -> DataFrame:
    """Store the typed log, write the region and media reports, and bring the tag profiles up to date.

    log_text, dictionary_text and stop_words_text are text files or folders of
    them, compressed or not. areas (geohash, business_area) and previous
    (user_key, tag, weight) are stored tables; previous weights are multiplied by
    factor. Writes typed_log/, region_funnel/, app_funnel/ and profiles/ under the
    new folder output, and returns the profiles as written.
    """
    write_log(parse_log_lines(read_log_text(spark, log_text)), f"{output}/typed_log")
    log = read_log(spark, f"{output}/typed_log")
    apps = app_dictionary_entries(read_app_dictionary_text(spark, dictionary_text))
    write_report_json(order_by_region(funnel_by_region(log)), f"{output}/region_funnel")
    write_report_json(funnel_by_app(log, apps, "exclusive"), f"{output}/app_funnel")
    profiles = decayed_user_profiles(log, apps, read_stop_words_text(spark, stop_words_text), areas, previous, factor)
    write_snapshot(profiles, f"{output}/profiles")
    return spark.read.parquet(f"{output}/profiles")
