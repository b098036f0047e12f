"""Tagged identity lines: device keys and tag weights of one person, tab-separated.

A token without ':' is a name (a device key); a token with ':' is an entry
"tag:weight", the tag before the first ':' and the weight up to the next
':' or the end. Nothing is trimmed; empty tokens are ignored. A weight that
is not an optional sign and ASCII digits within 32-bit range makes the
entry invalid; such entries are skipped and counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.functions.numbers import parse_int
from adtrail.sources.tables import read_table


def read_tagged_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored identity lines (value)."""
    return read_table(spark, data_dir, "tagged_identities").select("value")


def read_tagged_identities_text(spark: SparkSession, path: str) -> DataFrame:
    """Identity lines from text files."""
    return spark.read.text(path)


def parse_tagged_identities(lines: DataFrame) -> DataFrame:
    """names array<string>, tags array<struct<tag, weight bigint>>, bad_entries int, one row per line."""
    tokens = F.filter(F.split(F.col("value"), "\t", -1), lambda t: t != "")
    parsed = lines.select(
        F.filter(tokens, lambda t: ~t.contains(":")).alias("names"),
        F.transform(F.filter(tokens, lambda t: t.contains(":")), lambda t: F.struct(
            F.substring_index(t, ":", 1).alias("tag"),
            parse_int(F.get(F.split(t, ":", -1), 1)).cast("long").alias("weight"))).alias("_entries"))
    valid = F.filter("_entries", lambda e: e["weight"].isNotNull())
    return parsed.select("names", valid.alias("tags"),
                         (F.size("_entries") - F.size(valid)).cast("int").alias("bad_entries"))
