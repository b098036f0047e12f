"""Identity jobs: parsing identity records, their graph, and merged profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.operators import identity as I
from adtrail.operators.fused import split_people
from adtrail.operators.people import keep_oldest_ids, keep_people
from adtrail.operators.profiles import identified_rows, user_profiles
from adtrail.plans.common import materialize
from adtrail.plans.ingest import TYPED_LOG_SQL
from adtrail.plans.profiles import ROW_KEYS_SQL, USER_PROFILES_SQL, SideTables
from adtrail.schema import PLAIN_ID_PREFIXES
from adtrail.session import job_folder
from adtrail.sinks import write_log, write_profiles_text
from adtrail.sources.identities import parse_tagged_identities, read_tagged_identities, read_tagged_identities_text
from adtrail.sources.log import parse_log_lines, read_ad_events, read_log, read_log_lines
from adtrail.sources.tables import read_table


def parsed_tagged_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every identity line parsed into names, valid tag entries and the count of bad entries."""
    return parse_tagged_identities(read_tagged_identities(spark, data_dir))


def identity_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct links from each record's first name to each of its names."""
    return I.record_edges(parsed_tagged_identities(spark, data_dir))


def identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every identity name with its person id (smallest name of its component)."""
    return I.name_components(parsed_tagged_identities(spark, data_dir))


def identity_tag_merge(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """One merged record per person, written as Parquet; returns the written records."""
    merged = I.merge_records(parsed_tagged_identities(spark, data_dir))
    target = output or job_folder(spark, "merged_identities")
    merged.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def merge_identity_file(spark: SparkSession, identities: str, profiles: DataFrame, output: str) -> DataFrame:
    """Merge the people of an identity text file with stored tag profiles, and write one profile per person to `output`.

    identities: path of text with one record per line. profiles: (user_key, tag, weight).
    """
    records = parse_tagged_identities(read_tagged_identities_text(spark, identities))
    I.person_profiles(records, profiles).write.parquet(output)
    return spark.read.parquet(output)


def log_identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every device key of the log with its person id, linking keys seen on one event."""
    return I.key_components(identified_rows(read_ad_events(spark, data_dir)))


def person_ids_by_day(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every device key of the landed log with its person id, kept current day by day.

    folder: where the ids are kept between runs; a run reads only the log of days that it hasn't finished.
    """
    landed = identified_rows(read_table(spark, data_dir, "landed_events"))
    return keep_people(landed, "landed_at", folder or job_folder(spark, "person_ids"))


def stable_person_ids(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every device key of the landed log with its person id, which known people keep as files land.

    folder: where the ids are kept between runs; a run reads only files that landed since the last.
    """
    landed = identified_rows(read_table(spark, data_dir, "landed_events"))
    return keep_oldest_ids(landed, "landed_at", folder or job_folder(spark, "stable_person_ids"))


def split_fused_persons(spark: SparkSession, data_dir: str, share: float = 0.2) -> DataFrame:
    """Every device key with its person before and after links through shared placeholder ids are cut."""
    return split_people(identified_rows(read_ad_events(spark, data_dir)), share)


def oversized_identity_components(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """Person ids with more than `limit` keys, with their key and row counts."""
    rows = identified_rows(read_ad_events(spark, data_dir))
    comps = materialize(spark, I.key_components(rows))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("key_count")).where(F.col("key_count") > limit)
    # Rows are counted per user key first, so a hot key reaches the join as one row.
    per_key = rows.groupBy(F.col("user_key").alias("key")).agg(F.count(F.lit(1)).alias("_rows"))
    row_counts = (per_key.join(comps, "key")
                  .groupBy("component").agg(F.sum("_rows").alias("row_count")))
    return sizes.join(row_counts, "component").select("component", "key_count", "row_count")


def placeholder_device_ids(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """Device keys seen together with more than `limit` distinct other keys, with their row counts.

    These are the shared placeholder ids (an all-zero id, a default MAC) that
    fuse unrelated devices into one person, whether they serve as user key or
    alias. An event has at most 15 keys, so its pairs are few and the work is
    linear in the log; pairs are combined on the map side. A key's pair with
    itself counts its rows.
    """
    rows = identified_rows(read_ad_events(spark, data_dir))
    pairs = rows.select(F.explode("keys").alias("key"), "keys").select("key", F.explode("keys").alias("other"))
    per_pair = pairs.groupBy("key", "other").agg(F.count(F.lit(1)).alias("_rows"))
    own = F.max(F.when(F.col("key") == F.col("other"), F.col("_rows")))
    return (per_pair.groupBy("key").agg((F.count(F.lit(1)) - 1).alias("other_keys"), own.alias("rows"))
            .where(F.col("other_keys") > limit))


def hashed_device_id_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device ids logged as MD5 or SHA-1 hashes, with the plain ids of the log that they stand for."""
    return I.hashed_key_links(read_ad_events(spark, data_dir))


def merged_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag counts per person: profiles of keys linked on one event, merged by component.

    The log is tagged once; the per-user profile is staged and serves both
    the key graph (its alias rows) and the counts.
    """
    side = SideTables(spark, data_dir)
    prof = materialize(spark, user_profiles(read_ad_events(spark, data_dir), side.apps, side.stop_words, side.areas),
                       "user_profiles")
    return I.merge_profiles(prof)


def raw_text_to_merged_profiles(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """End to end: raw text -> typed Parquet -> per-user profiles -> merged profiles.

    Writes typed_log/, user_profiles/ (long form), user_profile_lines/ (one
    text line per user) and merged_profiles/ under the output folder, and
    returns the merged profiles as written. The log is tagged once.
    """
    base = output or job_folder(spark, "raw_text_to_merged_profiles")
    write_log(parse_log_lines(read_log_lines(spark, data_dir)), f"{base}/typed_log")
    log = read_log(spark, f"{base}/typed_log")
    side = SideTables(spark, data_dir)
    user_profiles(log, side.apps, side.stop_words, side.areas).write.parquet(f"{base}/user_profiles")
    prof = spark.read.parquet(f"{base}/user_profiles")
    write_profiles_text(prof, f"{base}/user_profile_lines")
    I.merge_profiles(prof).write.mode("errorifexists").parquet(f"{base}/merged_profiles")
    return spark.read.parquet(f"{base}/merged_profiles")


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Identity lines: non-empty tab-separated tokens; names have no ':'; entries are tag:weight.
_RECORDS = """
records AS (
  SELECT list_filter(tokens, lambda t: NOT contains(t, ':')) AS names,
         list_transform(list_filter(tokens, lambda t: contains(t, ':')),
                        lambda t: {'tag': split_part(t, ':', 1), 'w': split_part(t, ':', 2)}) AS entries
  FROM (SELECT list_filter(string_split(value, chr(9)), lambda t: t <> '') AS tokens FROM tagged_identities)),
parsed AS (
  SELECT names,
    list_transform(list_filter(entries, lambda x: regexp_full_match(x.w, '[+-]?[0-9]+')
                                             AND TRY_CAST(x.w AS INTEGER) IS NOT NULL),
                   lambda x: {'tag': x.tag, 'weight': CAST(x.w AS BIGINT)}) AS tags,
    entries
  FROM records)
"""

PARSED_TAGGED_IDENTITIES_SQL = f"""
WITH {_RECORDS}
SELECT names, tags, CAST(len(entries) - len(tags) AS INTEGER) AS bad_entries FROM parsed
"""

IDENTITY_EDGES_SQL = f"""
WITH {_RECORDS}
SELECT DISTINCT names[1] AS src, unnest(names) AS dst FROM parsed WHERE len(names) > 0
"""

_NAME_COMPONENTS = f"""
WITH RECURSIVE {_RECORDS},
edges AS (SELECT DISTINCT names[1] AS src, unnest(names) AS dst FROM parsed WHERE len(names) > 0),
e AS (SELECT src AS a, dst AS b FROM edges UNION SELECT dst, src FROM edges),
reach(id, r) AS (
  SELECT DISTINCT dst, dst FROM edges
  UNION
  SELECT e.b, reach.r FROM reach JOIN e ON e.a = reach.id WHERE reach.r < e.b),
comps AS (SELECT id AS name, min(r) AS component FROM reach GROUP BY id)
"""

IDENTITY_COMPONENTS_SQL = _NAME_COMPONENTS + "SELECT name, component FROM comps"

IDENTITY_TAG_MERGE_SQL = _NAME_COMPONENTS + """,
weights AS (
  SELECT c.component, t.tag, sum(t.weight) AS weight
  FROM (SELECT names[1] AS first, unnest(tags) AS t FROM parsed WHERE len(names) > 0) x
  JOIN comps c ON c.name = x.first GROUP BY c.component, t.tag),
tag_lists AS (
  SELECT component, list({'tag': tag, 'weight': CAST(weight AS BIGINT)} ORDER BY tag) AS tags
  FROM weights GROUP BY component)
SELECT n.component, n.names, coalesce(t.tags, []) AS tags
FROM (SELECT component, string_agg(name, '-' ORDER BY name) AS names FROM comps GROUP BY component) n
LEFT JOIN tag_lists t USING (component)
"""

# Tags of a person's lines and of the stored profiles of all its names.
PERSON_PROFILES_SQL = _NAME_COMPONENTS + """,
entries AS (
  SELECT first AS name, t.tag AS tag, CAST(t.weight AS DOUBLE) AS weight
  FROM (SELECT names[1] AS first, unnest(tags) AS t FROM parsed WHERE len(names) > 0)
  UNION ALL SELECT user_key, tag, weight FROM prior_profiles WHERE weight <> 0)
SELECT coalesce(component, name) AS person, tag, sum(weight) AS weight
FROM entries LEFT JOIN comps USING (name) GROUP BY ALL
"""

_KEY_COMPONENTS = f"""
WITH RECURSIVE ids AS (
  SELECT keys FROM (SELECT {ROW_KEYS_SQL} AS keys FROM ad_events) WHERE len(keys) > 0),
edges AS (SELECT DISTINCT keys[1] AS src, unnest(keys) AS dst FROM ids),
e AS (SELECT src AS a, dst AS b FROM edges UNION SELECT dst, src FROM edges),
reach(id, r) AS (
  SELECT DISTINCT dst, dst FROM edges
  UNION
  SELECT e.b, reach.r FROM reach JOIN e ON e.a = reach.id WHERE reach.r < e.b),
comps AS (SELECT id AS key, min(r) AS component FROM reach GROUP BY id)
"""

LOG_IDENTITY_COMPONENTS_SQL = _KEY_COMPONENTS + "SELECT key, component FROM comps"

PERSON_IDS_BY_DAY_SQL = LOG_IDENTITY_COMPONENTS_SQL.replace("ad_events", "landed_events")

# The oldest key of each component, and the first file that each key was in.
STABLE_PERSON_IDS_SQL = _KEY_COMPONENTS.replace("ad_events", "landed_events") + f""",
first AS (SELECT key, min(landed_at) AS first_landed FROM (
  SELECT unnest({ROW_KEYS_SQL}) AS key, landed_at FROM landed_events) GROUP BY key)
SELECT key, first_value(key) OVER (PARTITION BY component ORDER BY first_landed, key) AS person_id, first_landed
FROM comps JOIN first USING (key)
"""

# Links hold where the circles of both keys have a fifth of their keys in common.
SPLIT_FUSED_PERSONS_SQL = _KEY_COMPONENTS + """,
circles AS (SELECT DISTINCT key, unnest(keys) AS other FROM (SELECT unnest(keys) AS key, keys FROM ids)),
sizes AS (SELECT key, count(*) AS size FROM circles GROUP BY key),
common AS (
  SELECT l.key, l.other, count(*) AS n FROM circles l JOIN circles x ON x.key = l.key
  JOIN circles y ON y.key = l.other AND y.other = x.other GROUP BY ALL),
held AS (
  SELECT c.key, c.other FROM common c JOIN sizes a ON a.key = c.key JOIN sizes b ON b.key = c.other
  WHERE 5 * n >= a.size + b.size - n),
known(id, r) AS (
  SELECT key, key FROM held
  UNION
  SELECT held.other, known.r FROM known JOIN held ON held.key = known.id WHERE known.r < held.other)
SELECT key, component, person FROM comps JOIN (SELECT id AS key, min(r) AS person FROM known GROUP BY id) USING (key)
"""

OVERSIZED_IDENTITY_COMPONENTS_SQL = _KEY_COMPONENTS + """
SELECT s.component, s.key_count, r.row_count FROM
  (SELECT component, count(*) AS key_count FROM comps GROUP BY component HAVING count(*) > 50) s
  JOIN (SELECT c.component, count(*) AS row_count FROM ids JOIN comps c ON c.key = ids.keys[1]
        GROUP BY c.component) r USING (component)
"""

MERGED_USER_PROFILES_SQL = _KEY_COMPONENTS + f"""
SELECT c.component, p.tag, CAST(sum(p.weight) AS BIGINT) AS weight
FROM ({USER_PROFILES_SQL}) p JOIN comps c ON c.key = p.user_key
WHERE p.weight > 0 GROUP BY c.component, p.tag
"""

RAW_TEXT_TO_MERGED_PROFILES_SQL = f"WITH ad_events AS ({TYPED_LOG_SQL}) SELECT * FROM ({MERGED_USER_PROFILES_SQL})"

PLACEHOLDER_DEVICE_IDS_SQL = f"""
SELECT key, count(DISTINCT other) - 1 AS other_keys, count(*) FILTER (key = other) AS rows FROM (
  SELECT key, unnest(keys) AS other FROM (
    SELECT unnest(keys) AS key, keys
    FROM (SELECT {ROW_KEYS_SQL} AS keys FROM ad_events) WHERE len(keys) > 0))
GROUP BY key HAVING count(DISTINCT other) - 1 > 50
"""

# Hashed ids beside the plain ids of the same kind whose hash they are.
HASHED_DEVICE_ID_LINKS_SQL = "\nUNION ALL\n".join(f"""
SELECT DISTINCT '{prefix}{mark}' || upper(h.{column}{name}) AS hashed_key, '{prefix}' || upper(p.{column}) AS plain_key
FROM ad_events p JOIN ad_events h ON lower(h.{column}{name}) = {name}(p.{column}) WHERE p.{column} <> ''"""
    for column, prefix in PLAIN_ID_PREFIXES for name, mark in (("md5", "M"), ("sha1", "S")))
