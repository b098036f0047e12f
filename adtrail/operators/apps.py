"""Resolving the app of each log row through the app dictionary.

The row's own appname wins when it is non-empty (it is not trimmed);
otherwise the dictionary's name for the appid; otherwise 未知 ("unknown").
An empty name in the dictionary is kept as "". The dictionary is joined
once per query; Spark broadcasts it when its size estimate is below the
broadcast threshold and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from adtrail.functions.text import as_text, non_empty
from adtrail.operators.funnel import FUNNEL_METRICS, funnel_partials, rollup_funnel
from adtrail.session import stage_table

UNKNOWN_APP = "未知"


def rows_with_app(log: DataFrame) -> DataFrame:
    """Rows whose appid or appname is non-empty."""
    return log.where(non_empty("appid") | non_empty("appname"))


def resolve_app_names(log: DataFrame, entries: DataFrame, name_col: str = "app_name") -> DataFrame:
    """log plus the resolved app name column.

    The dictionary is written out first. Adaptive execution splits the rows of a
    popular app only if the join's other side is not aggregated on the key.
    """
    dictionary, _ = stage_table(log.sparkSession, entries.select(
        F.col("appid").alias("_dict_appid"), F.col("app_name").alias("_dict_name")), "app_names")
    joined = log.join(dictionary, log["appid"] == dictionary["_dict_appid"], "left")
    return joined.withColumn(name_col, resolved_app_name(F.col("appname"), F.col("_dict_name"))).drop(
        "_dict_appid", "_dict_name")


def resolved_app_name(appname: Column, dictionary_name: Column) -> Column:
    return F.coalesce(F.when(non_empty(appname), appname), dictionary_name, F.lit(UNKNOWN_APP))


def funnel_by_app(log: DataFrame, entries: DataFrame, rules: str, extra_keys: Sequence[str] = (),
                  metrics: Sequence[str] | None = None) -> DataFrame:
    """A funnel per resolved app name (and extra keys, null text read as ""), aggregated before the dictionary join.

    The log is first reduced to one row per (appid, appname, extra keys);
    only that table meets the dictionary, and its rows are then merged by
    resolved name. The join never sees raw log rows, so a dictionary too big
    to broadcast costs a shuffle of distinct app pairs, not of the log.
    """
    metrics = list(metrics or FUNNEL_METRICS)
    rows = rows_with_app(log).withColumns({k: as_text(k) for k in extra_keys if log.schema[k].dataType == StringType()})
    parts = funnel_partials(rows, ["appid", "appname", *extra_keys], rules, metrics)
    return rollup_funnel(resolve_app_names(parts, entries), ["app_name", *extra_keys], metrics)
