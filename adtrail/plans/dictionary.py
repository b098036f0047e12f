"""App dictionary maintenance: the parsed lookup and the lines it ignores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtrail.sources import dictionaries as D


def app_dictionary_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One name per app id from the stored dictionary; later lines override earlier ones."""
    return D.app_dictionary_entries(D.read_app_dictionary(spark, data_dir))


def rejected_dictionary_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary lines the lookup ignores: 'short' ones and 'superseded' ones."""
    return D.rejected_dictionary_lines(D.read_app_dictionary(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

APP_DICTIONARY_ENTRIES_SQL = """
SELECT s[5] AS appid, arg_max(s[2], line_no) AS app_name
FROM (SELECT line_no, string_split(line, chr(9)) AS s FROM app_dictionary)
WHERE len(s) >= 5 GROUP BY s[5]
"""

REJECTED_DICTIONARY_LINES_SQL = """
WITH f AS (SELECT line_no, line, string_split(line, chr(9)) AS s FROM app_dictionary)
SELECT line_no, line, 'short' AS reason FROM f WHERE len(s) < 5
UNION ALL
SELECT line_no, line, 'superseded' FROM f
WHERE len(s) >= 5 AND line_no < (SELECT max(g.line_no) FROM f g WHERE len(g.s) >= 5 AND g.s[5] = f.s[5])
"""
