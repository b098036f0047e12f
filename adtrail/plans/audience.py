"""Jobs on how users meet ads: frequency, the way from impression to click, and who is likely to click."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtrail.functions.dates import event_instant, instant_to_wall_clock
from adtrail.functions.keys import identity_keys
from adtrail.functions.text import non_empty
from adtrail.operators.bursts import click_peaks, sources
from adtrail.operators.funnel import is_click, is_impression
from adtrail.operators.inventory import tag_combinations
from adtrail.operators.profiles import click_scores, identified_rows
from adtrail.operators.reach import daily_reach, reach_of_spans
from adtrail.operators.tags import tag_rows
from adtrail.plans.common import materialize
from adtrail.plans.profiles import ROW_KEYS_SQL, SideTables, user_profiles
from adtrail.sources.log import read_ad_events


def advertiser_reach_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per advertiser and number of impressions: how many users saw its ads exactly that often."""
    seen = identified_rows(read_ad_events(spark, data_dir).where(is_impression()))
    per_user = seen.groupBy("advertisersid", "user_key").agg(F.count(F.lit(1)).alias("frequency"))
    return per_user.groupBy("advertisersid", "frequency").agg(F.count(F.lit(1)).alias("users"))


def reach_by_day_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per advertiser and span of days: impressions, and how many users they reached (estimated), from stored summaries."""
    return reach_of_spans(materialize(spark, daily_reach(read_ad_events(spark, data_dir)), "daily_reach"))


def click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click with the latest impression of its session that is not after it, and the delay between them.

    Rows of one session and request time are counted on the map side first, so
    the window sorts at most one row per time text of a session, however many
    rows a shared session id has. Clicks without a session or a readable time
    cannot match and stay out of the shuffle.
    """
    log = read_ad_events(spark, data_dir).select(
        "sessionid", "requestdate", event_instant("requestdate").alias("_at"),
        is_click().alias("_click"), is_impression().alias("_impression"))
    can_match = non_empty("sessionid") & F.col("_at").isNotNull()
    moments = log.where(can_match & (F.col("_click") | F.col("_impression"))).groupBy("sessionid", "requestdate", "_at").agg(
        F.count_if("_click").alias("_clicks"), F.max(F.when(F.col("_impression"), F.col("_at"))).alias("_shown"))
    so_far = Window.partitionBy("sessionid").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    matched = (moments.withColumn("_shown", F.max("_shown").over(so_far)).where(F.col("_clicks") > 0)
               .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_clicks")))
               .select("sessionid", "requestdate", instant_to_wall_clock(F.col("_shown")).alias("impression_time"),
                       (F.unix_seconds("_at") - F.unix_seconds("_shown")).alias("delay_seconds")))
    unmatched = log.where(F.col("_click") & ~can_match).select(
        "sessionid", "requestdate", F.lit(None).cast("timestamp_ntz").alias("impression_time"),
        F.lit(None).cast("long").alias("delay_seconds"))
    return matched.unionByName(unmatched)


def click_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and address that clicks: its clicks, and the most within 60 minutes. A replayed row is one click."""
    log = read_ad_events(spark, data_dir).where(is_click()).distinct()
    timed = log.select(F.unix_seconds(event_instant("requestdate")).alias("at"), F.inline(sources(F.get(identity_keys(), 0), F.col("ip"))))
    peaks = click_peaks(timed.where("at IS NOT NULL"))
    return peaks.withColumn("peak_start", instant_to_wall_clock(F.timestamp_seconds("peak_start")))


def targeting_inventory(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Sets of tags that at least min_share of all events carry together, with their number and lift."""
    side = SideTables(spark, data_dir)
    log = read_ad_events(spark, data_dir).withColumn("event", F.monotonically_increasing_id())
    return tag_combinations(tag_rows(log, ["event"], apps=side.apps, stop_words=side.stop_words, areas=side.areas), min_share)


def click_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: whether they clicked, and how much their tags resemble those of users who did (0 to 1)."""
    clicked = identified_rows(read_ad_events(spark, data_dir)).groupBy("user_key").agg(
        F.coalesce(F.bool_or(is_click()), F.lit(False)).alias("clicked"))
    profiles = materialize(spark, user_profiles(spark, data_dir).where("weight > 0"), "user_profiles")
    return click_scores(profiles, clicked)


# ---------------------------------------------------------------- reference SQL (DuckDB)

ADVERTISER_REACH_FREQUENCY_SQL = f"""
SELECT advertisersid, frequency, count(*) AS users FROM (
  SELECT advertisersid, user_key, count(*) AS frequency FROM (
    SELECT advertisersid, ({ROW_KEYS_SQL})[1] AS user_key FROM ad_events WHERE requestmode = 2 AND iseffective = 1)
  WHERE user_key IS NOT NULL GROUP BY ALL)
GROUP BY ALL
"""

# The exact number of users, which the job estimates.
REACH_BY_DAY_SPAN_SQL = f"""
WITH seen AS (
  SELECT advertisersid, ({ROW_KEYS_SQL})[1] AS user_key,
    CASE WHEN regexp_full_match(requestdate[:10], '[0-9]{{4}}(-[0-9]{{2}}-|/[0-9]{{2}}/)[0-9]{{2}}')
      THEN CAST(try_strptime(replace(requestdate[:10], '/', '-'), '%Y-%m-%d') AS DATE) END AS day
  FROM ad_events WHERE requestmode = 2 AND iseffective = 1),
known AS (SELECT * FROM seen WHERE user_key IS NOT NULL AND day IS NOT NULL),
days AS (SELECT DISTINCT advertisersid, day FROM known)
SELECT f.advertisersid, f.day AS first_day, l.day AS last_day, count(*) AS impressions, count(DISTINCT user_key) AS users_estimate
FROM days f JOIN days l ON f.advertisersid = l.advertisersid AND f.day <= l.day
JOIN known k ON k.advertisersid = f.advertisersid AND k.day BETWEEN f.day AND l.day
GROUP BY ALL
"""

# At each click, the clicks of its source in the 60 minutes from then on.
CLICK_BURSTS_SQL = f"""
WITH clicked AS (
  SELECT ({ROW_KEYS_SQL})[1] AS user_key, ip,
    CASE WHEN regexp_full_match(requestdate, '[0-9]{{4}}(-[0-9]{{2}}-|/[0-9]{{2}}/)[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
      THEN try_strptime(replace(requestdate, '/', '-'), '%Y-%m-%d %H:%M:%S') END AS seen_at
  FROM (SELECT DISTINCT * FROM ad_events WHERE requestmode = 3 AND iseffective = 1)),
by_source AS (
  SELECT 'device' AS kind, user_key AS source, seen_at FROM clicked UNION ALL SELECT 'address', ip, seen_at FROM clicked),
ahead AS (
  SELECT *, count(*) OVER (PARTITION BY kind, source ORDER BY seen_at RANGE BETWEEN CURRENT ROW AND INTERVAL 3599 SECONDS FOLLOWING) AS n
  FROM by_source WHERE source <> '' AND seen_at IS NOT NULL)
SELECT kind, source, clicks, n AS peak_clicks, seen_at AS peak_start
FROM (SELECT *, count(*) OVER (PARTITION BY kind, source) AS clicks FROM ahead)
QUALIFY row_number() OVER (PARTITION BY kind, source ORDER BY n DESC, seen_at) = 1
"""

# For each impression, those of its user and advertiser in the day before it that had landed by then.
FREQUENCY_CAP_BREACHES_SQL = f"""
WITH seen AS (
  SELECT row_number() OVER () AS rid, landed_at, sessionid, requestdate, ({ROW_KEYS_SQL})[1] AS user_key, advertisersid,
    CASE WHEN regexp_full_match(requestdate, '[0-9]{{4}}(-[0-9]{{2}}-|/[0-9]{{2}}/)[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
      THEN try_strptime(replace(requestdate, '/', '-'), '%Y-%m-%d %H:%M:%S') END AS seen_at
  FROM landed_events WHERE requestmode = 2 AND iseffective = 1),
timely AS (SELECT * FROM seen WHERE user_key IS NOT NULL AND seen_at BETWEEN landed_at - INTERVAL 72 HOURS AND landed_at),
counted AS (
  SELECT a.rid, count(*) AS earlier FROM timely a JOIN timely b ON a.user_key = b.user_key AND a.advertisersid = b.advertisersid
    AND b.landed_at <= a.landed_at AND b.seen_at < a.seen_at AND b.seen_at >= a.seen_at - INTERVAL 24 HOURS GROUP BY a.rid)
SELECT landed_at, sessionid, requestdate, user_key, advertisersid, coalesce(earlier, 0) AS earlier, coalesce(earlier, 0) >= 3 AS over_cap
FROM timely LEFT JOIN counted USING (rid)
"""

# Each click with the latest earlier or simultaneous impression of its session.
CLICK_ATTRIBUTION_SQL = """
WITH timed AS (
  SELECT row_number() OVER () AS rid, sessionid, requestdate, requestmode,
    CASE WHEN regexp_full_match(requestdate, '[0-9]{4}(-[0-9]{2}-|/[0-9]{2}/)[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      THEN try_strptime(replace(requestdate, '/', '-'), '%Y-%m-%d %H:%M:%S') END AS seen_at
  FROM ad_events WHERE requestmode IN (2, 3) AND iseffective = 1),
shown AS (
  SELECT c.rid, max(i.seen_at) AS impression_time FROM timed c JOIN timed i
    ON i.requestmode = 2 AND i.sessionid = c.sessionid AND i.seen_at <= c.seen_at
  WHERE c.requestmode = 3 AND c.sessionid <> '' GROUP BY c.rid)
SELECT sessionid, requestdate, impression_time, date_diff('second', impression_time, seen_at) AS delay_seconds
FROM timed LEFT JOIN shown USING (rid) WHERE requestmode = 3
"""
