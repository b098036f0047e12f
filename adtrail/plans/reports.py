"""Funnel reports over the typed log (ad_events).

Each report is one scan of the log and one grouped aggregate; only the
columns a report needs are read from Parquet. Reports that go to a sink
are computed once, staged as Parquet in the shared checkpoint folder,
written, and returned.

The *_SQL constants state each report's result in DuckDB SQL over the
stored tables; the test suite checks the Spark jobs against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtrail.functions.dates import event_day, event_hour
from adtrail.functions.text import as_text, is_empty, non_empty
from adtrail.operators.apps import funnel_by_app
from adtrail.operators.funnel import funnel, order_by_region, region_counts
from adtrail.plans.common import app_funnel_by_name, app_rows, materialize
from adtrail.session import job_folder, local_path
from adtrail.sinks import derby_url, write_report_jdbc, write_report_json
from adtrail.sources.dictionaries import app_dictionary_entries, read_app_dictionary
from adtrail.schema import LOG_COLUMNS
from adtrail.sources.log import read_ad_events

REGION_METRICS = ["valid_requests", "ad_requests", "bids", "wins", "impressions", "clicks", "spend", "cost"]


# ---------------------------------------------------------------- regional reports

def region_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per province and city, ordered by province then city."""
    return order_by_region(region_counts(read_ad_events(spark, data_dir)))


def region_counts_json(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Region counts written as one JSON-lines file in a new folder."""
    report = order_by_region(materialize(spark, region_counts(read_ad_events(spark, data_dir))))
    write_report_json(report, output or job_folder(spark, "region_counts_json"))
    return report


def region_counts_to_database(spark: SparkSession, data_dir: str, url: str | None = None,
                              table: str = "REGION_COUNTS", properties: dict[str, str] | None = None) -> DataFrame:
    """Region counts appended to a database table.

    Without a URL the rows go to an embedded Derby database in a new folder
    under the shared checkpoint folder, which suits local runs only.
    """
    report = order_by_region(materialize(spark, region_counts(read_ad_events(spark, data_dir))))
    target = url or derby_url(local_path(job_folder(spark, "region_counts_db")))
    write_report_jdbc(report, target, table, "append", properties)
    return report


def funnel_by_region(log: DataFrame) -> DataFrame:
    """Independent-rule funnel of a log per province and city, in no order."""
    return funnel(log, [as_text("provincename").alias("provincename"), as_text("cityname").alias("cityname")],
                  "independent", REGION_METRICS)


def region_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independent-rule funnel per province and city, ordered by province then city."""
    return order_by_region(funnel_by_region(read_ad_events(spark, data_dir)))


def region_funnel_to_database(spark: SparkSession, data_dir: str, url: str | None = None,
                              table: str = "REGION_FUNNEL", properties: dict[str, str] | None = None) -> DataFrame:
    """The regional funnel, replacing a database table (embedded Derby when no URL is given).

    The table's last columns are cost and spend, in this order.
    """
    rows = funnel_by_region(read_ad_events(spark, data_dir))
    report = order_by_region(materialize(spark, rows.select(*[c for c in rows.columns if c != "spend"], "spend")))
    target = url or derby_url(local_path(job_folder(spark, "region_funnel_db")))
    write_report_jdbc(report, target, table, "overwrite", properties)
    return report


# ---------------------------------------------------------------- one-dimension reports

def _dimension_funnel(spark: SparkSession, data_dir: str, key) -> DataFrame:
    return funnel(read_ad_events(spark, data_dir), [key], "independent")


def channel_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel by sales channel."""
    return _dimension_funnel(spark, data_dir, as_text("channelid").alias("channelid"))


def device_type_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel by the raw device type code."""
    return _dimension_funnel(spark, data_dir, F.col("devicetype"))


def network_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel by network type, case folded to upper case."""
    return _dimension_funnel(spark, data_dir, F.upper(as_text("networkmannername")).alias("network"))


def carrier_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel by carrier name."""
    return _dimension_funnel(spark, data_dir, as_text("ispname").alias("ispname"))


def all_dimension_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel for province, channel, device type, network and carrier in one scan.

    Each row is expanded into its five (dimension, value) pairs before the
    aggregate; partial aggregation on the map side keeps the shuffle at one
    row per pair and task.
    """
    log = read_ad_events(spark, data_dir)
    pairs = F.array(
        F.struct(F.lit("province").alias("dimension"), as_text("provincename").alias("value")),
        F.struct(F.lit("channel").alias("dimension"), as_text("channelid").alias("value")),
        F.struct(F.lit("device_type").alias("dimension"),
                 as_text(F.col("devicetype").cast("string")).alias("value")),
        F.struct(F.lit("network").alias("dimension"), F.upper(as_text("networkmannername")).alias("value")),
        F.struct(F.lit("carrier").alias("dimension"), as_text("ispname").alias("value")),
    )
    expanded = log.select(F.inline(pairs), *[c for c in ("requestmode", "processnode", "iseffective", "isbilling",
                                                          "isbid", "adorderid", "iswin", "winprice", "adpayment")])
    return funnel(expanded, ["dimension", "value"], "independent")


def daily_region_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel per day named by the request time, province and city (undated rows form one group)."""
    log = read_ad_events(spark, data_dir)
    return funnel(log, [event_day("requestdate").alias("day"), as_text("provincename").alias("provincename"),
                        as_text("cityname").alias("cityname")], "independent")


def hourly_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel per hour named by the request time (rows without a readable time form one group)."""
    log = read_ad_events(spark, data_dir)
    return funnel(log, [event_hour("requestdate").alias("hour")], "independent")


# ---------------------------------------------------------------- media (app) reports

def app_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclusive-rule funnel per resolved app name."""
    return app_funnel_by_name(spark, data_dir, [], "exclusive")


def app_region_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclusive-rule funnel per resolved app name and province."""
    return app_funnel_by_name(spark, data_dir, ["provincename"], "exclusive")


def app_region_daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclusive-rule funnel per resolved app name, province and day (undated rows form one group)."""
    log = read_ad_events(spark, data_dir).withColumn("day", event_day("requestdate"))
    entries = app_dictionary_entries(read_app_dictionary(spark, data_dir))
    return funnel_by_app(log, entries, "exclusive", ["provincename", "day"])


def app_kpi_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win rate, click-through rate and spend per win of each app (independent rules)."""
    counts = app_funnel_by_name(spark, data_dir, [], "independent",
                                ["bids", "wins", "impressions", "clicks", "spend"])

    def ratio(num: str, den: str):
        return F.when(F.col(den) != 0, F.col(num) / F.col(den))

    return counts.select("app_name", "bids", "wins", "impressions", "clicks", "spend",
                         ratio("wins", "bids").alias("win_rate"),
                         ratio("clicks", "impressions").alias("click_rate"),
                         ratio("spend", "wins").alias("spend_per_win"))


def top_apps_by_spend_per_province(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k apps with the highest spend in each province (ties by name).

    Spend is first reduced to one row per (province, app); only that small
    table is ranked, so a busy province never gathers its raw rows in one task.
    """
    spend = app_funnel_by_name(spark, data_dir, ["provincename"], "independent", ["spend"])
    w = Window.partitionBy("provincename").orderBy(F.col("spend").desc(), F.col("app_name").asc())
    return (spend.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("provincename", F.col("rank").cast("int"), "app_name", "spend"))


def unknown_app_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """App ids used in the log that no dictionary line (of five or more fields) defines."""
    known = app_dictionary_entries(read_app_dictionary(spark, data_dir)).select("appid")
    log = read_ad_events(spark, data_dir).where(non_empty("appid"))
    # Counted per app id first, so only one row per id meets the dictionary.
    per_id = log.groupBy("appid").agg(F.count(F.lit(1)).alias("rows"),
                                      F.count_if(is_empty("appname")).alias("rows_without_name"))
    return per_id.join(known, "appid", "left_anti")


def events_with_app_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row that names an app, with its resolved app name."""
    return app_rows(spark, data_dir).select("sessionid", "requestdate", "appid", "app_name")


# ---------------------------------------------------------------- data quality

def duplicate_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of two or more identical log rows (all 85 columns, null equal to null).

    Rows are first reduced to two independent hashes of all columns, so the
    first shuffle moves 12 bytes per row instead of the whole row. Only rows
    whose hash pair occurs more than once are then grouped on their full
    contents, which keeps the result exact even if two rows collide.
    """
    log = read_ad_events(spark, data_dir)
    cols = [F.col(c) for c in LOG_COLUMNS]
    hashed = log.withColumn("_h1", F.xxhash64(*cols)).withColumn("_h2", F.hash(*cols))
    repeated = (hashed.groupBy("_h1", "_h2").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select("_h1", "_h2"))
    candidates = hashed.join(repeated, ["_h1", "_h2"], "left_semi")
    groups = candidates.groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return groups.select("sessionid", "requestmode", "requestdate", "copies")


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Metric fragments: independent rules (raw_requests counted from stage 1 up).
_INDEPENDENT = """
  CAST(count_if(requestmode = 1 AND processnode >= 1) AS BIGINT) AS raw_requests,
  CAST(count_if(requestmode = 1 AND processnode >= 2) AS BIGINT) AS valid_requests,
  CAST(count_if(requestmode = 1 AND processnode = 3) AS BIGINT) AS ad_requests,
  CAST(count_if(iseffective = 1 AND isbilling = 1 AND isbid = 1 AND adorderid <> 0) AS BIGINT) AS bids,
  CAST(count_if(iseffective = 1 AND isbilling = 1 AND iswin = 1) AS BIGINT) AS wins,
  CAST(count_if(requestmode = 2 AND iseffective = 1) AS BIGINT) AS impressions,
  CAST(count_if(requestmode = 3 AND iseffective = 1) AS BIGINT) AS clicks,
  CAST(coalesce(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1
    THEN CAST(winprice AS DECIMAL(20, 6)) END), 0) AS DOUBLE) / 1000.0 AS spend,
  CAST(coalesce(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1
    THEN CAST(adpayment AS DECIMAL(20, 6)) END), 0) AS DOUBLE) / 1000.0 AS cost
"""

# Exclusive rules: a bid is never also a win; requests need stage 1 to 3.
_EXCLUSIVE = """
  CAST(count_if(requestmode = 1 AND processnode IN (1, 2, 3)) AS BIGINT) AS raw_requests,
  CAST(count_if(requestmode = 1 AND processnode IN (2, 3)) AS BIGINT) AS valid_requests,
  CAST(count_if(requestmode = 1 AND processnode = 3) AS BIGINT) AS ad_requests,
  CAST(count_if(iseffective = 1 AND isbilling = 1 AND isbid = 1 AND adorderid <> 0) AS BIGINT) AS bids,
  CAST(count_if(iseffective = 1 AND isbilling = 1 AND iswin = 1
    AND NOT (isbid = 1 AND adorderid <> 0)) AS BIGINT) AS wins,
  CAST(count_if(requestmode = 2 AND iseffective = 1) AS BIGINT) AS impressions,
  CAST(count_if(requestmode = 3 AND iseffective = 1) AS BIGINT) AS clicks,
  CAST(coalesce(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1
    AND NOT (isbid = 1 AND adorderid <> 0) THEN CAST(winprice AS DECIMAL(20, 6)) END), 0) AS DOUBLE) / 1000.0 AS spend,
  CAST(coalesce(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1
    AND NOT (isbid = 1 AND adorderid <> 0) THEN CAST(adpayment AS DECIMAL(20, 6)) END), 0) AS DOUBLE) / 1000.0 AS cost
"""

# Dictionary: last line per id among lines of five or more tab-separated fields.
_APP_NAMES = """
WITH dict AS (
  SELECT s[5] AS appid, arg_max(s[2], line_no) AS dict_name
  FROM (SELECT line_no, string_split(line, chr(9)) AS s FROM app_dictionary)
  WHERE len(s) >= 5 GROUP BY s[5]
), named AS (
  SELECT e.*, coalesce(CASE WHEN e.appname <> '' THEN e.appname END, d.dict_name, '未知') AS app_name
  FROM ad_events e LEFT JOIN dict d ON e.appid = d.appid
  WHERE coalesce(e.appid, '') <> '' OR coalesce(e.appname, '') <> ''
)
"""

REGION_COUNTS_SQL = """
SELECT coalesce(provincename, '') AS provincename, coalesce(cityname, '') AS cityname, count(*) AS ct
FROM ad_events GROUP BY 1, 2 ORDER BY 1, 2
"""

REGION_FUNNEL_SQL = f"""
SELECT provincename, cityname, valid_requests, ad_requests, bids, wins, impressions, clicks, spend, cost FROM (
  SELECT coalesce(provincename, '') AS provincename, coalesce(cityname, '') AS cityname, {_INDEPENDENT}
  FROM ad_events GROUP BY 1, 2) ORDER BY 1, 2
"""

REGION_FUNNEL_TABLE_SQL = f"SELECT * EXCLUDE (spend), spend FROM ({REGION_FUNNEL_SQL}) ORDER BY 1, 2"

CHANNEL_FUNNEL_SQL = f"SELECT coalesce(channelid, '') AS channelid, {_INDEPENDENT} FROM ad_events GROUP BY 1"
DEVICE_TYPE_FUNNEL_SQL = f"SELECT devicetype, {_INDEPENDENT} FROM ad_events GROUP BY 1"
NETWORK_FUNNEL_SQL = f"SELECT upper(coalesce(networkmannername, '')) AS network, {_INDEPENDENT} FROM ad_events GROUP BY 1"
CARRIER_FUNNEL_SQL = f"SELECT coalesce(ispname, '') AS ispname, {_INDEPENDENT} FROM ad_events GROUP BY 1"

ALL_DIMENSION_FUNNEL_SQL = f"""
SELECT dimension, value, {_INDEPENDENT} FROM (
  SELECT 'province' AS dimension, coalesce(provincename, '') AS value, * FROM ad_events
  UNION ALL SELECT 'channel', coalesce(channelid, ''), * FROM ad_events
  UNION ALL SELECT 'device_type', coalesce(CAST(devicetype AS VARCHAR), ''), * FROM ad_events
  UNION ALL SELECT 'network', upper(coalesce(networkmannername, '')), * FROM ad_events
  UNION ALL SELECT 'carrier', coalesce(ispname, ''), * FROM ad_events
) GROUP BY 1, 2
"""

# The date in the first ten characters of the request time, if it is one.
_DAY = """CASE WHEN regexp_full_match(substr(requestdate, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}')
         THEN try_strptime(replace(substr(requestdate, 1, 10), '/', '-'), '%Y-%m-%d')::DATE END"""

DAILY_REGION_FUNNEL_SQL = f"""
SELECT {_DAY} AS day,
  coalesce(provincename, '') AS provincename, coalesce(cityname, '') AS cityname, {_INDEPENDENT}
FROM ad_events GROUP BY 1, 2, 3
"""

HOURLY_FUNNEL_SQL = f"""
SELECT CASE WHEN regexp_full_match(requestdate,
    '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}|[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
  THEN date_trunc('hour', try_strptime(replace(requestdate, '/', '-'), '%Y-%m-%d %H:%M:%S')) END AS hour,
  {_INDEPENDENT}
FROM ad_events GROUP BY 1
"""

APP_FUNNEL_SQL = f"{_APP_NAMES} SELECT app_name, {_EXCLUSIVE} FROM named GROUP BY 1"

APP_REGION_FUNNEL_SQL = f"""{_APP_NAMES}
SELECT app_name, coalesce(provincename, '') AS provincename, {_EXCLUSIVE} FROM named GROUP BY 1, 2
"""

APP_REGION_DAILY_FUNNEL_SQL = f"""{_APP_NAMES}
SELECT app_name, coalesce(provincename, '') AS provincename, {_DAY} AS day, {_EXCLUSIVE} FROM named GROUP BY 1, 2, 3
"""

APP_KPI_RATES_SQL = f"""{_APP_NAMES}
SELECT app_name, bids, wins, impressions, clicks, spend,
  CASE WHEN bids <> 0 THEN wins / bids END AS win_rate,
  CASE WHEN impressions <> 0 THEN clicks / impressions END AS click_rate,
  CASE WHEN wins <> 0 THEN spend / wins END AS spend_per_win
FROM (SELECT app_name, {_INDEPENDENT} FROM named GROUP BY 1)
"""

TOP_APPS_BY_SPEND_PER_PROVINCE_SQL = f"""{_APP_NAMES}
SELECT provincename, CAST(rank AS INTEGER) AS rank, app_name, spend FROM (
  SELECT provincename, app_name, spend,
    row_number() OVER (PARTITION BY provincename ORDER BY spend DESC, app_name ASC) AS rank
  FROM (SELECT coalesce(provincename, '') AS provincename, app_name,
          CAST(coalesce(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1
            THEN CAST(winprice AS DECIMAL(20, 6)) END), 0) AS DOUBLE) / 1000.0 AS spend
        FROM named GROUP BY 1, 2))
WHERE rank <= 10
"""

UNKNOWN_APP_IDS_SQL = """
SELECT appid, count(*) AS rows, CAST(count_if(coalesce(appname, '') = '') AS BIGINT) AS rows_without_name
FROM ad_events
WHERE coalesce(appid, '') <> '' AND appid NOT IN (
  SELECT s[5] FROM (SELECT string_split(line, chr(9)) AS s FROM app_dictionary) WHERE len(s) >= 5)
GROUP BY appid
"""

EVENTS_WITH_APP_NAME_SQL = f"{_APP_NAMES} SELECT sessionid, requestdate, appid, app_name FROM named"

DUPLICATE_EVENT_AUDIT_SQL = f"""
SELECT sessionid, requestmode, requestdate, count(*) AS copies
FROM ad_events GROUP BY {", ".join(f'"{c}"' for c in LOG_COLUMNS)} HAVING count(*) > 1
"""
