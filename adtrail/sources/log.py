"""Raw log text and the typed ad log.

Ingest splits every line on every comma, keeping empty fields: the format
has no quoting, so a quoted comma really does shift the later fields.
Lines with fewer than 85 fields are dropped (and can be quarantined);
fields past the 85th are ignored. A number that does not parse becomes 0,
text is kept exactly as written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.functions.numbers import lenient_double, lenient_int
from adtrail.schema import LOG_COLUMNS, LOG_FIELDS, LOG_SCHEMA, N_LOG_FIELDS
from adtrail.sinks.writers import LOG_PARTITION_COLUMNS
from adtrail.sources.tables import read_table


def read_log_text(spark: SparkSession, path: str) -> DataFrame:
    """Raw log lines from text files (compressed files such as .bz2 are read transparently)."""
    return spark.read.text(path)


def read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log lines stored as the log_lines table (one column, value)."""
    return read_table(spark, data_dir, "log_lines").select("value")


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The typed log from Parquet, with its schema enforced.

    A log stored in one folder per province and city names an empty one by
    a mark that Spark reads as null; it becomes empty text again.
    """
    log = spark.read.schema(LOG_SCHEMA).parquet(path)
    if log.columns == LOG_COLUMNS:
        return log
    in_folders = set(log.columns[-2:]) & set(LOG_PARTITION_COLUMNS)  # Spark puts them last
    return log.fillna("", subset=sorted(in_folders)).select(*LOG_COLUMNS)


def read_ad_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed log stored as the ad_events table."""
    return read_log(spark, f"{data_dir.rstrip('/')}/ad_events.parquet")


def log_fields(value: Column | str = "value") -> Column:
    """array<string> of every comma-separated field, empty ones included."""
    v = F.col(value) if isinstance(value, str) else value
    return F.split(v, ",", -1)


def complete_records(lines: DataFrame) -> DataFrame:
    """Lines with at least 85 fields, as a `fields` array."""
    return (lines.select(log_fields("value").alias("fields"))
            .where(F.size("fields") >= N_LOG_FIELDS))


def rejected_records(lines: DataFrame) -> DataFrame:
    """Lines that ingest drops: value unchanged and field_count (fewer than 85)."""
    n = F.size(log_fields("value"))
    return lines.select("value", n.alias("field_count")).where(F.col("field_count") < N_LOG_FIELDS)


def parsed_together(fields: Column, names: list[str], rule: Callable[[Column], Column]) -> Column:
    """An array with `rule` applied to each of the named fields.

    One rule over an array compiles to little code. Written out once per column, the
    rules add up to a method too large for the JVM to compile.
    """
    return F.transform(F.array(*[F.get(fields, LOG_COLUMNS.index(n)) for n in names]), rule)


def typed_log(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The named, typed columns of complete records: all 85, or only those listed."""
    kinds = {n: k for n, k in LOG_FIELDS if columns is None or n in columns}
    ints, doubles = ([n for n, k in kinds.items() if k == kind] for kind in ("int", "double"))
    fields = F.col("fields")
    parsed = records.select("fields", parsed_together(fields, ints, lenient_int).alias("ints"),
                            parsed_together(fields, doubles, lenient_double).alias("doubles"))
    places = {n: F.get("ints", i) for i, n in enumerate(ints)} | {n: F.get("doubles", i) for i, n in enumerate(doubles)}
    return parsed.select(*[places.get(n, F.get("fields", LOG_COLUMNS.index(n))).alias(n) for n in kinds])


def parse_log_lines(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Raw lines straight to the typed log, or to the listed columns of it."""
    return typed_log(complete_records(lines), columns)
