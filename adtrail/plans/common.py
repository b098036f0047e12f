"""Small pieces shared by the job modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtrail.operators.apps import funnel_by_app, resolve_app_names, rows_with_app
from adtrail.session import stage_table
from adtrail.sources.dictionaries import app_dictionary_entries, read_app_dictionary
from adtrail.sources.log import read_ad_events


def materialize(spark: SparkSession, df: DataFrame, job: str = "result") -> DataFrame:
    """Compute a result once and keep it as Parquet in the shared checkpoint folder.

    Used before a result is both written to a sink and returned, so the
    log is not scanned twice.
    """
    return stage_table(spark, df, job)[0]


def app_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """ad_events rows that name an app, with app_name resolved through the dictionary."""
    entries = app_dictionary_entries(read_app_dictionary(spark, data_dir))
    return resolve_app_names(rows_with_app(read_ad_events(spark, data_dir)), entries)


def app_funnel_by_name(spark: SparkSession, data_dir: str, extra_keys: list[str], rules: str,
                       metrics: list[str] | None = None) -> DataFrame:
    """funnel_by_app over ad_events and the stored dictionary."""
    entries = app_dictionary_entries(read_app_dictionary(spark, data_dir))
    return funnel_by_app(read_ad_events(spark, data_dir), entries, rules, extra_keys, metrics)
