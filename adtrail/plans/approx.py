"""Reach and distribution reports with bounded error.

Distinct users are estimated with HyperLogLog sketches, so a shuffle moves
one small sketch per group and task instead of every user. The standard error
is 0.8 %; groups of up to some thousand users are practically exact, because a
sketch keeps their hashes as they are.
Quantiles use Spark's percentile summaries, whose rank error is a fixed
fraction of the group. Keyword counts are exact grouped counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.functions.keys import identity_keys
from adtrail.functions.text import as_text, control_trim
from adtrail.operators.funnel import is_win
from adtrail.operators.profiles import identified_rows
from adtrail.operators.tags import keyword_candidates
from adtrail.plans.common import app_rows
from adtrail.plans.profiles import ROW_KEYS_SQL
from adtrail.sources.dictionaries import read_stop_words
from adtrail.sources.log import read_ad_events

# Rank accuracy of the quantile summaries: rank error about 1/accuracy of the group size.
QUANTILE_ACCURACY = 10000
# Logarithm of a sketch's number of registers; the error is about 1 / sqrt(registers).
SKETCH_BITS = 14


def _reach(rows: DataFrame, by: list, user: str) -> DataFrame:
    """Per group: rows, and the estimated number of distinct users."""
    return rows.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"),
                                 F.hll_sketch_estimate(F.hll_sketch_agg(user, SKETCH_BITS)).alias("users_estimate"))


def approx_users_per_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app: identified rows (exact) and distinct user keys (estimated)."""
    rows = app_rows(spark, data_dir).withColumn("_user", F.get(identity_keys(), 0)).where(F.col("_user").isNotNull())
    return _reach(rows, [F.col("app_name")], "_user")


def approx_users_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province and city: identified rows (exact) and distinct user keys (estimated)."""
    rows = identified_rows(read_ad_events(spark, data_dir))
    return _reach(rows, [as_text("provincename").alias("provincename"), as_text("cityname").alias("cityname")],
                  "user_key")


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province: wins (exact) and the 50th, 90th and 99th percentile winning price."""
    wins = read_ad_events(spark, data_dir).where(is_win("independent"))
    q = F.percentile_approx(F.col("winprice") / 1000.0, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = wins.groupBy(as_text("provincename").alias("provincename")).agg(
        F.count(F.lit(1)).alias("wins"), q.alias("_q"))
    return agg.select("provincename", "wins", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def approx_top_keywords(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The k keywords found on most rows (trimmed, usable length, no stop words), with counts."""
    log = read_ad_events(spark, data_dir)
    tokens = log.select(F.explode(F.array_distinct(F.transform(keyword_candidates(), control_trim))).alias("keyword"))
    stop = read_stop_words(spark, data_dir).where(F.col("word").isNotNull()).select(F.col("word").alias("keyword"))
    counts = tokens.join(stop, "keyword", "left_anti").groupBy("keyword").agg(
        F.count(F.lit(1)).alias("count_estimate"))
    return counts.orderBy(F.col("count_estimate").desc(), F.col("keyword")).limit(k)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_APP_NAMES = """
WITH dict AS (
  SELECT s[5] AS appid, arg_max(s[2], line_no) AS dict_name
  FROM (SELECT line_no, string_split(line, chr(9)) AS s FROM app_dictionary)
  WHERE len(s) >= 5 GROUP BY s[5])
"""

APPROX_USERS_PER_APP_SQL = f"""{_APP_NAMES}
SELECT app_name, count(*) AS rows, count(DISTINCT user_key) AS users_estimate FROM (
  SELECT coalesce(CASE WHEN e.appname <> '' THEN e.appname END, d.dict_name, '未知') AS app_name,
         ({ROW_KEYS_SQL})[1] AS user_key
  FROM ad_events e LEFT JOIN dict d ON e.appid = d.appid
  WHERE coalesce(e.appid, '') <> '' OR coalesce(e.appname, '') <> '')
WHERE user_key IS NOT NULL GROUP BY app_name
"""

APPROX_USERS_PER_REGION_SQL = f"""
SELECT provincename, cityname, count(*) AS rows, count(DISTINCT user_key) AS users_estimate FROM (
  SELECT coalesce(provincename, '') AS provincename, coalesce(cityname, '') AS cityname,
         ({ROW_KEYS_SQL})[1] AS user_key FROM ad_events)
WHERE user_key IS NOT NULL GROUP BY provincename, cityname
"""

APPROX_TOP_KEYWORDS_SQL = """
SELECT keyword, count(*) AS count_estimate FROM (
  SELECT DISTINCT rid, regexp_replace(tok, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS keyword FROM (
    SELECT row_number() OVER () AS rid, unnest(string_split(coalesce(keywords, ''), '|')) AS tok FROM ad_events))
WHERE length(keyword) BETWEEN 3 AND 7 AND keyword NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
GROUP BY keyword ORDER BY count_estimate DESC, keyword LIMIT 50
"""
