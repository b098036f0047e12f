"""Geography jobs: the geocoding work list, cells, reply extraction and area lookups.

Coordinates stay text until compared: two spellings of one point are two
work items but share a cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.functions.geo import in_box
from adtrail.functions.replies import area_list_name, poi_fallback_name
from adtrail.functions.text import as_text, non_empty
from adtrail.operators import geo as G
from adtrail.operators.nearest_cells import nearest_known_cells
from adtrail.session import job_folder
from adtrail.sinks import write_snapshot
from adtrail.sources.log import read_ad_events
from adtrail.sources.tables import read_table


def read_geo_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "geo_responses")


def read_business_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "business_areas").select("geohash", "business_area")


def coordinate_work_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct in-bounds coordinates of the log."""
    return G.coordinate_work_list(read_ad_events(spark, data_dir))


def geo_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every readable coordinate pair of the log with its 8-character cell."""
    return G.geo_cells(read_ad_events(spark, data_dir))


def area_list_extract(spark: SparkSession, data_dir: str, min_areas: int = 2) -> DataFrame:
    """Business area of every stored reply, by the area-list rule."""
    return (G.reply_names(read_geo_responses(spark, data_dir), "area_list", min_areas)
            .select("lat", "long", "fetched_at", "business_area"))


def poi_fallback_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business area of every stored reply, by the point-of-interest rule."""
    return (G.reply_names(read_geo_responses(spark, data_dir), "poi_fallback")
            .select("lat", "long", "fetched_at", "business_area"))


def business_areas_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """This run's cell names: the largest area-list name over each cell's coordinates."""
    coords = coordinate_work_list(spark, data_dir)
    named = G.reply_names(read_geo_responses(spark, data_dir), "area_list")
    return G.business_areas_per_cell(coords, named)


def business_area_dictionary(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The current dictionary refreshed with this run's names, written as a new snapshot.

    The current snapshot is only read, so readers keep a consistent copy
    while the new one is written; the returned DataFrame reads the new one.
    """
    merged = G.upsert_business_areas(read_business_areas(spark, data_dir),
                                     business_areas_per_cell(spark, data_dir))
    target = output or job_folder(spark, "business_areas")
    write_snapshot(merged, target)
    return spark.read.parquet(target)


def events_with_business_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log row with its cell and the dictionary's area for it."""
    log = read_ad_events(spark, data_dir).select("sessionid", "requestdate", "lat", "long")
    return G.attach_business_area(log, read_business_areas(spark, data_dir)).select(
        "sessionid", "requestdate", "lat", "long", "geohash", "business_area")


def nearest_business_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell of the log with the nearest cell that the area dictionary names."""
    cells = G.with_located_cell(read_ad_events(spark, data_dir).select("lat", "long")).select("geohash")
    return nearest_known_cells(cells, read_business_areas(spark, data_dir))


def ungeocoded_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-bounds coordinates with no successful stored reply, with their row counts."""
    counts = (read_ad_events(spark, data_dir).where(in_box("lat", "long"))
              .groupBy("lat", "long").agg(F.count(F.lit(1)).alias("rows")))
    answered = read_geo_responses(spark, data_dir).where(F.col("status") == 200).select("lat", "long")
    return counts.join(answered, ["lat", "long"], "left_anti")


def area_coverage_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province and city: located rows, those the dictionary names, and the share."""
    log = read_ad_events(spark, data_dir).select("provincename", "cityname", "lat", "long")
    areas = read_business_areas(spark, data_dir).where(non_empty("business_area"))
    tagged = G.attach_business_area(log, areas)
    counts = tagged.groupBy(as_text("provincename").alias("provincename"),
                            as_text("cityname").alias("cityname")).agg(
        F.count_if(F.col("geohash").isNotNull()).alias("located"),
        F.count_if(F.col("business_area").isNotNull()).alias("named"))
    return counts.withColumn("coverage", F.when(F.col("located") != 0, F.col("named") / F.col("located")))


def geocoder_reply_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service: replies, successes, distinct coordinates and replies each rule can name."""
    replies = read_geo_responses(spark, data_dir)
    return replies.groupBy("api").agg(
        F.count(F.lit(1)).alias("replies"),
        F.count_if(F.col("status") == 200).alias("ok"),
        F.count_distinct("lat", "long").alias("coordinates"),
        F.count_if(area_list_name("status", "body").isNotNull()).alias("area_named"),
        F.count_if(poi_fallback_name("status", "body").isNotNull()).alias("fallback_named"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

# In-bounds test of coordinate text: trimmed, a finite decimal number, strictly inside the box.
_READS = "regexp_full_match(regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), " \
         "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')"
_NUM = "TRY_CAST(regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS DOUBLE)"
_IN_BOX = (f"({_READS.format(c='lat')} AND {_READS.format(c='long')} AND "
           f"{_NUM.format(c='lat')} > 3 AND {_NUM.format(c='lat')} < 54 AND "
           f"{_NUM.format(c='long')} > 73 AND {_NUM.format(c='long')} < 136)")

# Public name of the in-bounds test, for statements in other job modules.
IN_BOX_SQL = _IN_BOX

COORDINATE_WORK_LIST_SQL = f"SELECT DISTINCT lat, long FROM ad_events WHERE coalesce({_IN_BOX}, false)"

UNGEOCODED_COORDINATES_SQL = f"""
SELECT lat, long, count(*) AS rows FROM ad_events e
WHERE coalesce({_IN_BOX}, false)
  AND NOT EXISTS (SELECT 1 FROM geo_responses g WHERE g.lat = e.lat AND g.long = e.long AND g.status = 200)
GROUP BY lat, long
"""

# Area-list rule: status 200 and two or more businessAreas entries, first name if non-empty.
_AREA_LIST = """CASE WHEN status = 200
  AND json_array_length(TRY_CAST(body AS JSON), '$.regeocode.addressComponent.businessAreas') >= 2
  AND json_extract_string(TRY_CAST(body AS JSON), '$.regeocode.addressComponent.businessAreas[0].name') <> ''
  THEN json_extract_string(TRY_CAST(body AS JSON), '$.regeocode.addressComponent.businessAreas[0].name') END"""

# Point-of-interest rule on the body without its callback wrapper.
_UNWRAPPED = "TRY_CAST(regexp_replace(regexp_replace(body, '^renderReverse&&renderReverse\\(', ''), '\\)$', '') AS JSON)"
_POI = f"""CASE WHEN status = 200 THEN coalesce(
  nullif(json_extract_string({_UNWRAPPED}, '$.result.business'), ''),
  nullif(json_extract_string({_UNWRAPPED}, '$.result.pois[0].tag'), '')) END"""

AREA_LIST_EXTRACT_SQL = f"SELECT lat, long, fetched_at, {_AREA_LIST} AS business_area FROM geo_responses"
POI_FALLBACK_EXTRACT_SQL = f"SELECT lat, long, fetched_at, {_POI} AS business_area FROM geo_responses"

GEOCODER_REPLY_QUALITY_SQL = f"""
SELECT api, count(*) AS replies, CAST(count_if(status = 200) AS BIGINT) AS ok,
  count(DISTINCT (lat, long)) AS coordinates,
  CAST(count_if(({_AREA_LIST}) IS NOT NULL) AS BIGINT) AS area_named,
  CAST(count_if(({_POI}) IS NOT NULL) AS BIGINT) AS fallback_named
FROM geo_responses GROUP BY api
"""

# Geohash of numeric columns gx, gy (cell indexes, 20 bits each) as 8 base-32 characters.
_GEOHASH_OF_INDEXES = """array_to_string(list_transform(range(8), lambda k: substr('0123456789bcdefghjkmnpqrstuvwxyz',
  CAST((list_sum(list_transform(range(20), lambda i:
     (((gx >> (19 - i)) & 1) << (39 - 2 * i)) | (((gy >> (19 - i)) & 1) << (38 - 2 * i)))) >> (35 - 5 * k)) & 31
  AS INTEGER) + 1, 1)), '')"""

_BOX = "la > 3 AND la < 54 AND lo > 73 AND lo < 136"
_WORLD = "la BETWEEN -90 AND 90 AND lo BETWEEN -180 AND 180"


def _cells_sql(source: str, where: str) -> str:
    """CTEs `parsed` and `cells` over `source` (with lat and long text): geohash when `where` holds, else null."""
    reads = f"{_READS.format(c='lat')} AND {_READS.format(c='long')}"
    return f"""
parsed AS (
  SELECT *, CASE WHEN {reads} THEN {_NUM.format(c='lat')} END AS la,
            CASE WHEN {reads} THEN {_NUM.format(c='long')} END AS lo
  FROM {source}),
guessed AS (
  SELECT *, coalesce(isfinite(la) AND isfinite(lo) AND ({where}), false) AS located,
    least(greatest(floor((lo + 180) / 360 * 1048576), 0), 1048575)::BIGINT AS x0,
    least(greatest(floor((la + 90) / 180 * 1048576), 0), 1048575)::BIGINT AS y0
  FROM parsed),
indexed AS (
  SELECT *,
    CASE WHEN lo < x0 * (360.0 / 1048576) - 180 AND x0 > 0 THEN x0 - 1
         WHEN lo >= (x0 + 1) * (360.0 / 1048576) - 180 AND x0 < 1048575 THEN x0 + 1 ELSE x0 END AS gx,
    CASE WHEN la < y0 * (180.0 / 1048576) - 90 AND y0 > 0 THEN y0 - 1
         WHEN la >= (y0 + 1) * (180.0 / 1048576) - 90 AND y0 < 1048575 THEN y0 + 1 ELSE y0 END AS gy
  FROM guessed),
cells AS (
  SELECT * EXCLUDE (la, lo, x0, y0, gx, gy, located),
    CASE WHEN located THEN {_GEOHASH_OF_INDEXES} END AS geohash
  FROM indexed)"""


_AREAS = "(SELECT geohash AS cell, max(business_area) AS area FROM business_areas GROUP BY geohash)"

GEO_CELLS_SQL = f"""
WITH {_cells_sql("(SELECT DISTINCT lat, long FROM ad_events)", _WORLD)}
SELECT lat, long, geohash FROM cells WHERE geohash IS NOT NULL
"""

EVENTS_WITH_BUSINESS_AREA_SQL = f"""
WITH {_cells_sql("(SELECT sessionid, requestdate, lat, long FROM ad_events)", _BOX)}
SELECT sessionid, requestdate, lat, long, geohash, a.area AS business_area
FROM cells LEFT JOIN {_AREAS} a ON cells.geohash = a.cell
"""

AREA_COVERAGE_BY_CITY_SQL = f"""
WITH {_cells_sql("(SELECT provincename, cityname, lat, long FROM ad_events)", _BOX)}
SELECT coalesce(provincename, '') AS provincename, coalesce(cityname, '') AS cityname,
  CAST(count_if(geohash IS NOT NULL) AS BIGINT) AS located,
  CAST(count_if(a.area IS NOT NULL) AS BIGINT) AS named,
  CASE WHEN count_if(geohash IS NOT NULL) > 0
    THEN count_if(a.area IS NOT NULL) / count_if(geohash IS NOT NULL) END AS coverage
FROM cells LEFT JOIN (SELECT geohash AS cell, max(business_area) AS area FROM business_areas
                      WHERE business_area <> '' GROUP BY geohash) a ON cells.geohash = a.cell
GROUP BY 1, 2
"""

BUSINESS_AREA_TAGS_SQL = f"""
WITH {_cells_sql("(SELECT sessionid, requestdate, lat, long FROM ad_events)", _BOX)}
SELECT sessionid, requestdate, 'BS' || a.area AS tag
FROM cells JOIN {_AREAS} a ON cells.geohash = a.cell WHERE a.area <> ''
"""

_RUN_NAMES = f"""
WITH {_cells_sql("(SELECT DISTINCT lat, long FROM ad_events)", _BOX)},
named AS (SELECT DISTINCT lat, long, {_AREA_LIST} AS name FROM geo_responses),
run AS (SELECT geohash, max(name) AS business_area FROM cells JOIN named USING (lat, long)
        WHERE geohash IS NOT NULL AND name IS NOT NULL GROUP BY geohash)
"""

BUSINESS_AREAS_PER_CELL_SQL = _RUN_NAMES + "SELECT geohash, business_area FROM run"

BUSINESS_AREA_DICTIONARY_SQL = _RUN_NAMES + """
SELECT coalesce(run.geohash, cur.geohash) AS geohash, coalesce(run.business_area, cur.business_area) AS business_area
FROM run FULL OUTER JOIN business_areas cur ON run.geohash = cur.geohash
"""

# Every row with its resolved app name (未知 when nothing names it), cell and business area.
ENRICHED_EVENTS_SQL = f"""
WITH dict AS (
  SELECT s[5] AS appid, arg_max(s[2], line_no) AS dict_name
  FROM (SELECT line_no, string_split(line, chr(9)) AS s FROM app_dictionary)
  WHERE len(s) >= 5 GROUP BY s[5]),
{_cells_sql("(SELECT sessionid, requestdate, appid, appname, lat, long FROM ad_events)", _BOX)}
SELECT sessionid, requestdate,
  coalesce(CASE WHEN appname <> '' THEN appname END, d.dict_name, '未知') AS app_name,
  geohash, a.area AS business_area
FROM cells LEFT JOIN dict d ON cells.appid = d.appid LEFT JOIN {_AREAS} a ON cells.geohash = a.cell
"""

# Every cell against every known cell, by the haversine formula.
NEAREST_BUSINESS_AREAS_SQL = f"""
WITH {_cells_sql("(SELECT lat, long FROM ad_events)", _BOX)},
centres AS (
  SELECT geohash,
    radians((list_sum(list_transform(range(20), lambda i: ((code >> (2 * i)) & 1) << i)) + 0.5) * 180 / 1048576 - 90) AS la,
    radians((list_sum(list_transform(range(20), lambda i: ((code >> (2 * i + 1)) & 1) << i)) + 0.5) * 360 / 1048576 - 180) AS lo
  FROM (SELECT geohash, list_sum(list_transform(range(8), lambda k: CAST(
          instr('0123456789bcdefghjkmnpqrstuvwxyz', geohash[k + 1]) - 1 AS BIGINT) << (35 - 5 * k)))::BIGINT AS code
        FROM (SELECT geohash FROM cells WHERE geohash IS NOT NULL UNION SELECT geohash FROM business_areas
              WHERE regexp_full_match(geohash, '[0123456789bcdefghjkmnpqrstuvwxyz]{{8}}')))),
known AS (SELECT c.*, a.area FROM centres c JOIN {_AREAS} a ON a.cell = c.geohash WHERE a.area <> ''),
wanted AS (SELECT * FROM centres WHERE geohash IN (SELECT geohash FROM cells)),
distances AS (
  SELECT w.geohash, k.geohash AS known_cell, k.area AS business_area, CAST(round(2 * 6371000 * asin(least(1, sqrt(
    sin((k.la - w.la) / 2) ** 2 + cos(k.la) * cos(w.la) * sin((k.lo - w.lo) / 2) ** 2)))) AS BIGINT) AS distance_m
  FROM wanted w LEFT JOIN known k ON true)
SELECT geohash, known_cell, business_area, distance_m FROM distances
QUALIFY row_number() OVER (PARTITION BY geohash ORDER BY distance_m, known_cell) = 1
"""
