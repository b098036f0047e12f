"""Building small logs and tables for hand-worked cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtrail.schema import LOG_FIELDS, LOG_SCHEMA


def log_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A typed log from partial rows: unnamed text columns are "", numbers 0."""
    filled = []
    for r in rows:
        filled.append(tuple(r.get(name, "" if kind == "string" else (0 if kind == "int" else 0.0))
                            for name, kind in LOG_FIELDS))
    return spark.createDataFrame(filled, LOG_SCHEMA)


def log_line(values: dict) -> str:
    """One raw log line: the 85 fields joined by commas, unnamed fields empty."""
    return ",".join(str(values.get(name, "")) for name, _ in LOG_FIELDS)


def dictionary_lines(spark: SparkSession, lines: list[str]) -> DataFrame:
    return spark.createDataFrame([(i + 1, line) for i, line in enumerate(lines)], "line_no bigint, line string")


def words(spark: SparkSession, items: list[str]) -> DataFrame:
    return spark.createDataFrame([(w,) for w in items], "word string")


def areas(spark: SparkSession, pairs: list[tuple[str, str]]) -> DataFrame:
    return spark.createDataFrame(pairs, "geohash string, business_area string")
