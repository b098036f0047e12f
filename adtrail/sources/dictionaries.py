"""The app dictionary and the keyword stop list.

Dictionary lines are tab-separated: field 1 (from 0) is the app name and
field 4 the app id; extra fields are ignored and lines with fewer than
five fields are skipped. When an id appears on several lines, the last
line wins, so the dictionary can be maintained by appending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.sources.tables import read_table

MIN_DICTIONARY_FIELDS = 5


def read_app_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored dictionary lines: line_no, line."""
    return read_table(spark, data_dir, "app_dictionary").select("line_no", "line")


def read_app_dictionary_text(spark: SparkSession, path: str) -> DataFrame:
    """Dictionary lines from text files, with line_no ordering them as the files do.

    line_no is (file path, start of the file block, position in the block):
    Spark may read blocks in any order, so a plain row counter would not follow
    the files. It compares like a line number, which is all "last line wins" needs.
    """
    return spark.read.text(path).select(
        F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                 F.monotonically_increasing_id().alias("row")).alias("line_no"),
        F.col("value").alias("line"))


def _with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("fields", F.split("line", "\t", -1))


def app_dictionary_entries(lines: DataFrame) -> DataFrame:
    """One (appid, app_name) per id; the largest line_no wins. Nothing is trimmed."""
    kept = (_with_fields(lines).where(F.size("fields") >= MIN_DICTIONARY_FIELDS)
            .select(F.get("fields", 4).alias("appid"), F.get("fields", 1).alias("app_name"), "line_no"))
    return kept.groupBy("appid").agg(F.max_by("app_name", "line_no").alias("app_name"))


def rejected_dictionary_lines(lines: DataFrame) -> DataFrame:
    """Lines the lookup ignores, with reason 'short' or 'superseded'."""
    f = _with_fields(lines)
    short = f.where(F.size("fields") < MIN_DICTIONARY_FIELDS).select(
        "line_no", "line", F.lit("short").alias("reason"))
    kept = f.where(F.size("fields") >= MIN_DICTIONARY_FIELDS).select(
        "line_no", "line", F.get("fields", 4).alias("appid"))
    last = kept.groupBy("appid").agg(F.max("line_no").alias("last_line_no"))
    superseded = (kept.join(last, "appid").where(F.col("line_no") < F.col("last_line_no"))
                  .select("line_no", "line", F.lit("superseded").alias("reason")))
    return short.unionByName(superseded)


def read_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stop list as stored (entries are not trimmed)."""
    return read_table(spark, data_dir, "stop_words").select("word")


def read_stop_words_text(spark: SparkSession, path: str) -> DataFrame:
    """A stop list from text files, one entry per line."""
    return spark.read.text(path).select(F.col("value").alias("word"))
