"""Tagging and user-profile jobs over the typed log and its side tables.

The side tables are the app dictionary (for app tags), the stop list (for
keyword tags) and the business-area dictionary (for area tags). Each is
joined by key; none is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.functions.dates import event_day
from adtrail.functions.geo import in_box
from adtrail.functions.keys import has_identity
from adtrail.operators import profiles as P
from adtrail.operators.tags import FAMILIES, tag_rows
from adtrail.plans.common import materialize
from adtrail.plans.geo import BUSINESS_AREA_TAGS_SQL, IN_BOX_SQL, read_business_areas
from adtrail.session import job_folder
from adtrail.sinks import write_profiles_text
from adtrail.sources.dictionaries import app_dictionary_entries, read_app_dictionary, read_stop_words
from adtrail.sources.log import read_ad_events
from adtrail.sources.tables import read_table

EVENT_COLUMNS = ["sessionid", "requestdate"]


class SideTables:
    """The three side tables the taggers use, read from one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.apps = app_dictionary_entries(read_app_dictionary(spark, data_dir))
        self.stop_words = read_stop_words(spark, data_dir)
        self.areas = read_business_areas(spark, data_dir)


# ---------------------------------------------------------------- event tags

def _event_tags(spark: SparkSession, data_dir: str, families: Sequence[str], **options) -> DataFrame:
    side = SideTables(spark, data_dir)
    return tag_rows(read_ad_events(spark, data_dir), EVENT_COLUMNS, families,
                    side.apps, side.stop_words, side.areas, **options)


def ad_slot_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot type and slot name tags of every row."""
    return _event_tags(spark, data_dir, ["slot"])


def app_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The resolved app tag of every row."""
    return _event_tags(spark, data_dir, ["app"])


def channel_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The channel tag of every row that has a channel."""
    return _event_tags(spark, data_dir, ["channel"])


def device_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operating system, network and carrier tags of every row."""
    return _event_tags(spark, data_dir, ["device"])


def region_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province and city tags of every row."""
    return _event_tags(spark, data_dir, ["region"])


def keyword_tags(spark: SparkSession, data_dir: str, stop_scope: str = "token") -> DataFrame:
    """Keyword tags of every row, stop words and unusable lengths removed."""
    return _event_tags(spark, data_dir, ["keyword"], stop_scope=stop_scope)


def business_area_tags(spark: SparkSession, data_dir: str, per_character: bool = False) -> DataFrame:
    """Business-area tags of every located row whose cell the dictionary names."""
    return _event_tags(spark, data_dir, ["business_area"], per_character=per_character)


def event_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full tag set of every row: all seven families."""
    return _event_tags(spark, data_dir, FAMILIES)


# ---------------------------------------------------------------- identities and profiles

def event_identity_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each identified row's user key and all its keys, in priority order."""
    rows = P.identified_rows(read_ad_events(spark, data_dir))
    return rows.select("sessionid", "requestdate", "user_key", "keys")


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_key, tag, weight) over ad_events: tag counts per user, aliases at weight 0."""
    side = SideTables(spark, data_dir)
    return P.user_profiles(read_ad_events(spark, data_dir), side.apps, side.stop_words, side.areas)


def user_profiles_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """User profiles, written as one text line per user; returns the long form.

    The long form is checkpointed first so the log is tagged once for both
    the text output and the returned rows.
    """
    profiles = materialize(spark, user_profiles(spark, data_dir))
    write_profiles_text(profiles, output or job_folder(spark, "user_profiles_text"))
    return profiles


def user_profile_maps(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """One Parquet row per user with a tag-to-weight map; returns the written rows."""
    target = output or job_folder(spark, "user_profile_maps")
    P.profile_maps(user_profiles(spark, data_dir)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


#: What remains of a weight after a run, or a day, where the caller names no factor.
USUAL_FACTOR = 0.9


def tag_audience_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag: users carrying it and their events."""
    return P.tag_audience_sizes(user_profiles(spark, data_dir))


def decay_profiles(spark: SparkSession, data_dir: str, factor: float, output: str | None = None) -> DataFrame:
    """Stored profiles aged by factor plus this log's profiles, written as the next snapshot."""
    previous = read_table(spark, data_dir, "prior_profiles").select("user_key", "tag", "weight")
    side = SideTables(spark, data_dir)
    merged = P.decayed_user_profiles(read_ad_events(spark, data_dir), side.apps, side.stop_words, side.areas,
                                     previous, factor)
    target = output or job_folder(spark, "decayed_profiles")
    merged.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def decay_profiles_by_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """decay_profiles with the usual factor."""
    return decay_profiles(spark, data_dir, USUAL_FACTOR)


def multi_day_decay_profiles_by_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """multi_day_decay_profiles with the usual factor per day."""
    return multi_day_decay_profiles(spark, data_dir, USUAL_FACTOR)


def multi_day_decay_profiles(spark: SparkSession, data_dir: str, factor: float) -> DataFrame:
    """Profiles where each row weighs factor ** (days before the log's last day).

    The last day is one scalar aggregate over the dated rows; Spark runs it
    as a scalar subquery, so no data passes through the driver.
    """
    if factor is None or not 0.0 <= float(factor) <= 1.0:
        raise ValueError("factor is required and must be from 0 to 1")
    side = SideTables(spark, data_dir)
    rows = P.identified_rows(read_ad_events(spark, data_dir)).withColumn("_day", event_day("requestdate"))
    dated = rows.where(F.col("_day").isNotNull())
    last_day = dated.select(F.max("_day")).scalar()
    age = F.datediff(last_day, F.col("_day"))
    weight = F.pow(F.lit(float(factor)), age.cast("double"))
    return P.profile_weights(dated, side.apps, side.stop_words, side.areas, row_weight=weight)


def located_users_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first n (lat, long) of identified, in-bounds rows, in text order (a top-n check)."""
    rows = read_ad_events(spark, data_dir).where(has_identity() & in_box("lat", "long"))
    return rows.select("lat", "long").orderBy("lat", "long").limit(n)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_TAG_OUTPUT = "SELECT {cols}, tag FROM ({rows}) WHERE tag IS NOT NULL"

# Each family as rows ({cols}, tag) over a source {src}; {key} is a column unique per source row.
_SLOT_ROWS = """
  SELECT {cols}, CASE WHEN adspacetype BETWEEN 1 AND 9 THEN 'LC0' || adspacetype
    WHEN adspacetype >= 10 THEN 'LC' || adspacetype END AS tag FROM {src}
  UNION ALL
  SELECT {cols}, CASE WHEN coalesce(adspacetypename, '') <> '' THEN 'LN' || adspacetypename END FROM {src}"""

_CHANNEL_ROWS = """
  SELECT {cols}, CASE WHEN coalesce(channelid, '') <> '' THEN 'CH' || channelid END AS tag FROM {src}"""

_DEVICE_ROWS = """
  SELECT {cols}, CASE client WHEN 1 THEN 'Android D00010001' WHEN 2 THEN 'IOS D00010002'
    WHEN 3 THEN 'WinPhone D00010003' ELSE ' 其他 D00010004' END AS tag FROM {src}
  UNION ALL
  SELECT {cols}, CASE WHEN upper(networkmannername) IN ('WIFI', '4G', '3G', '2G')
    THEN upper(networkmannername) ELSE '其他' END || ' D00020001' FROM {src}
  UNION ALL
  SELECT {cols}, CASE ispname WHEN '移动' THEN ' D00030001' WHEN '联通' THEN ' D00030002'
    WHEN '电信' THEN ' D00030003' ELSE ' D00030004' END FROM {src}"""

_REGION_ROWS = """
  SELECT {cols}, CASE WHEN coalesce(provincename, '') <> '' THEN 'ZP' || provincename END AS tag FROM {src}
  UNION ALL
  SELECT {cols}, CASE WHEN coalesce(cityname, '') <> '' THEN 'ZC' || cityname END FROM {src}"""

_APP_ROWS = """
  WITH dict AS (
    SELECT s[5] AS appid, arg_max(s[2], line_no) AS dict_name
    FROM (SELECT line_no, string_split(line, chr(9)) AS s FROM app_dictionary)
    WHERE len(s) >= 5 GROUP BY s[5])
  SELECT {cols}, 'APP' || coalesce(CASE WHEN e.appname <> '' THEN e.appname END, d.dict_name, '未知') AS tag
  FROM {src} e LEFT JOIN dict d ON e.appid = d.appid"""

# Keyword tags: per row, distinct untrimmed tokens whose trimmed form has 3-7 characters and is no stop word.
_KEYWORD_ROWS = """
  SELECT {cols}, 'K' || tok AS tag FROM (
    SELECT DISTINCT {key} AS _row, {cols}, unnest(string_split(coalesce(keywords, ''), '|')) AS tok FROM {src})
  WHERE length(regexp_replace(tok, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) BETWEEN 3 AND 7
    AND regexp_replace(tok, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') NOT IN (
      SELECT word FROM stop_words WHERE word IS NOT NULL)"""

_EVENT_COLS = "sessionid, requestdate"
_NUMBERED = "(SELECT row_number() OVER () AS _rid, * FROM ad_events)"

AD_SLOT_TAGS_SQL = _TAG_OUTPUT.format(cols=_EVENT_COLS, rows=_SLOT_ROWS.format(cols=_EVENT_COLS, src="ad_events"))
CHANNEL_TAGS_SQL = _TAG_OUTPUT.format(cols=_EVENT_COLS, rows=_CHANNEL_ROWS.format(cols=_EVENT_COLS, src="ad_events"))
DEVICE_TAGS_SQL = _TAG_OUTPUT.format(cols=_EVENT_COLS, rows=_DEVICE_ROWS.format(cols=_EVENT_COLS, src="ad_events"))
REGION_TAGS_SQL = _TAG_OUTPUT.format(cols=_EVENT_COLS, rows=_REGION_ROWS.format(cols=_EVENT_COLS, src="ad_events"))
APP_TAGS_SQL = _TAG_OUTPUT.format(cols=_EVENT_COLS, rows=_APP_ROWS.format(
    cols="e.sessionid, e.requestdate", src="ad_events"))
KEYWORD_TAGS_SQL = _TAG_OUTPUT.format(cols=_EVENT_COLS, rows=_KEYWORD_ROWS.format(
    cols=_EVENT_COLS, src=_NUMBERED, key="_rid"))

# The families use disjoint prefixes and each gives distinct tags within a row, so the
# full tag set of a row is the plain union of the families' rows.
EVENT_TAGS_SQL = "\nUNION ALL\n".join(f"SELECT * FROM ({q})" for q in (
    AD_SLOT_TAGS_SQL, APP_TAGS_SQL, CHANNEL_TAGS_SQL, DEVICE_TAGS_SQL, REGION_TAGS_SQL, KEYWORD_TAGS_SQL,
    BUSINESS_AREA_TAGS_SQL))

# Keys of a row: prefix + upper-cased id for each non-empty id column, in priority order.
_ROW_KEYS = """list_filter([
    CASE WHEN coalesce(imei, '') <> '' THEN 'IM' || upper(imei) END,
    CASE WHEN coalesce(idfa, '') <> '' THEN 'DF' || upper(idfa) END,
    CASE WHEN coalesce(mac, '') <> '' THEN 'MC' || upper(mac) END,
    CASE WHEN coalesce(androidid, '') <> '' THEN 'AD' || upper(androidid) END,
    CASE WHEN coalesce(openudid, '') <> '' THEN 'OU' || upper(openudid) END,
    CASE WHEN coalesce(imeimd5, '') <> '' THEN 'IMM' || upper(imeimd5) END,
    CASE WHEN coalesce(idfamd5, '') <> '' THEN 'DFM' || upper(idfamd5) END,
    CASE WHEN coalesce(macmd5, '') <> '' THEN 'MCM' || upper(macmd5) END,
    CASE WHEN coalesce(androididmd5, '') <> '' THEN 'ADM' || upper(androididmd5) END,
    CASE WHEN coalesce(openudidmd5, '') <> '' THEN 'OUM' || upper(openudidmd5) END,
    CASE WHEN coalesce(imeisha1, '') <> '' THEN 'IMS' || upper(imeisha1) END,
    CASE WHEN coalesce(idfasha1, '') <> '' THEN 'DFS' || upper(idfasha1) END,
    CASE WHEN coalesce(macsha1, '') <> '' THEN 'MCS' || upper(macsha1) END,
    CASE WHEN coalesce(androididsha1, '') <> '' THEN 'ADS' || upper(androididsha1) END,
    CASE WHEN coalesce(openudidsha1, '') <> '' THEN 'OUS' || upper(openudidsha1) END],
  lambda k: k IS NOT NULL)"""

# Public name of the key expression, for statements in other job modules.
ROW_KEYS_SQL = _ROW_KEYS

EVENT_IDENTITY_KEYS_SQL = f"""
SELECT sessionid, requestdate, keys[1] AS user_key, keys
FROM (SELECT sessionid, requestdate, {_ROW_KEYS} AS keys FROM ad_events) WHERE len(keys) > 0
"""

# Profiles: every tag of an identified row counts 1 for its user key; other keys are tags of weight 0.
_ROW_TAGS = "\nUNION ALL\n".join(q.format(cols="{cols}", src="numbered", key="_rid") for q in (
    _SLOT_ROWS, _CHANNEL_ROWS, _DEVICE_ROWS, _REGION_ROWS, _KEYWORD_ROWS))
_DAY_OF_ROW = """CASE WHEN regexp_full_match(substr(requestdate, 1, 10),
    '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}')
  THEN try_strptime(replace(substr(requestdate, 1, 10), '/', '-'), '%Y-%m-%d')::DATE END"""


def _profiles_sql(row_weight: str, dated_only: bool) -> str:
    """Profiles over identified rows; each tag of a row adds row_weight, each alias 0."""
    keep = "WHERE len(keys) > 0" + (" AND day IS NOT NULL" if dated_only else "")
    return f"""
WITH numbered AS (SELECT row_number() OVER () AS _rid, * FROM ad_events),
ids AS (SELECT _rid, keys[1] AS user_key, keys, day FROM (
          SELECT _rid, {_ROW_KEYS} AS keys, {_DAY_OF_ROW} AS day FROM numbered) {keep}),
last AS (SELECT max(day) AS last_day FROM ids),
row_tags AS (
  SELECT _rid, tag FROM ({_ROW_TAGS.format(cols="_rid")}) WHERE tag IS NOT NULL
  UNION ALL SELECT _rid, tag FROM ({_APP_ROWS.format(cols="e._rid", src="numbered")})
  UNION ALL SELECT n._rid, b.tag FROM numbered n JOIN ({BUSINESS_AREA_TAGS_SQL.replace(
      "SELECT sessionid, requestdate, lat, long FROM ad_events",
      "SELECT _rid AS sessionid, NULL AS requestdate, lat, long FROM numbered")}) b ON n._rid = b.sessionid),
weights AS (
  SELECT user_key, tag, {row_weight} AS w FROM row_tags JOIN ids USING (_rid), last
  UNION ALL SELECT user_key, unnest(keys[2:]) AS tag, 0 AS w FROM ids)
SELECT user_key, tag, sum(w) AS weight FROM weights GROUP BY user_key, tag
"""


USER_PROFILES_SQL = f"SELECT user_key, tag, CAST(weight AS BIGINT) AS weight FROM ({_profiles_sql('1', False)})"

# Each dated row weighs 0.9 to the power of its age in days before the last day.
MULTI_DAY_DECAY_PROFILES_SQL = f"""
SELECT user_key, tag, CAST(weight AS DOUBLE) AS weight
FROM ({_profiles_sql("pow(0.9, date_diff('day', day, last_day))", True)})
"""

TAG_AUDIENCE_SIZES_SQL = f"""
SELECT tag, count(*) AS users, CAST(sum(weight) AS BIGINT) AS events
FROM ({USER_PROFILES_SQL}) WHERE weight <> 0 GROUP BY tag
"""

DECAY_PROFILES_SQL = f"""
SELECT user_key, tag, coalesce(sum(prev), 0) * 0.9 + coalesce(sum(cur), 0) AS weight FROM (
  SELECT user_key, tag, weight AS prev, NULL AS cur FROM prior_profiles
  UNION ALL SELECT user_key, tag, NULL, CAST(weight AS DOUBLE) FROM ({USER_PROFILES_SQL}))
GROUP BY user_key, tag
"""

LOCATED_USERS_PREVIEW_SQL = f"""
SELECT lat, long FROM ad_events
WHERE len({_ROW_KEYS}) > 0 AND coalesce({IN_BOX_SQL}, false)
ORDER BY lat, long LIMIT 20
"""

USER_PROFILE_MAPS_SQL = f"""
SELECT user_key, map(list(tag), list(weight)) AS tags, CAST(count(*) AS INTEGER) AS tag_count
FROM ({USER_PROFILES_SQL}) GROUP BY user_key
"""
