"""Writers for the jobs' outputs.

Each writer takes the target from its caller; none chooses a location of
its own. Reports are small (one row per group), so the JSON writer may
gather them into one file; logs and profiles are written in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOG_PARTITION_COLUMNS = ("provincename", "cityname")


def write_log(log: DataFrame, path: str, codec: str = "snappy", mode: str = "errorifexists") -> None:
    """The typed log as Parquet with the given codec (snappy, gzip, zstd, ...)."""
    log.write.mode(mode).option("compression", codec).parquet(path)


def write_log_partitioned(log: DataFrame, path: str, codec: str = "snappy",
                          partition_by: tuple[str, ...] = LOG_PARTITION_COLUMNS,
                          mode: str = "errorifexists") -> None:
    """The typed log as Parquet in one folder per province and city.

    The rebalance hint lets adaptive execution split a province that holds a
    large share of the rows over several writer tasks instead of one.
    """
    (log.hint("rebalance", *partition_by).write.mode(mode)
     .option("compression", codec).partitionBy(*partition_by).parquet(path))


def write_report_json(report: DataFrame, path: str) -> None:
    """A report as a single JSON-lines file in a new folder.

    The rows are kept in the report's order; gathering into one file is meant
    for report-sized outputs (one row per group). An existing folder is never
    removed: the write fails instead, so callers pass a fresh folder per run.
    """
    report.coalesce(1).write.mode("errorifexists").json(path)


def derby_url(folder: str) -> str:
    """JDBC URL of an embedded Derby database in the folder (created on first use)."""
    return f"jdbc:derby:{folder};create=true"


def write_report_jdbc(report: DataFrame, url: str, table: str, mode: str = "append",
                      properties: dict[str, str] | None = None) -> None:
    """A report into a database table: mode "append" adds rows, "overwrite" replaces the table."""
    props = dict(properties or {})
    if url.startswith("jdbc:derby:") and "driver" not in props:
        props["driver"] = "org.apache.derby.iapi.jdbc.AutoloadedDriver"
    report.write.jdbc(url, table, mode=mode, properties=props)


def write_snapshot(df: DataFrame, path: str) -> None:
    """A new Parquet snapshot; never overwrites an existing one."""
    df.write.mode("errorifexists").parquet(path)


def profile_lines(profiles: DataFrame) -> DataFrame:
    """One text line per user: (user_key,List((tag,weight), (tag,weight))).

    Tags are listed in ascending order so the text is reproducible.
    """
    per_user = profiles.groupBy("user_key").agg(
        F.sort_array(F.collect_list(F.struct("tag", "weight"))).alias("tags"))
    pairs = F.transform("tags", lambda t: F.concat(F.lit("("), t["tag"], F.lit(","),
                                                   t["weight"].cast("string"), F.lit(")")))
    return per_user.select(F.concat(F.lit("("), F.col("user_key"), F.lit(",List("),
                                    F.array_join(pairs, ", "), F.lit("))")).alias("value"))


def write_profiles_text(profiles: DataFrame, path: str) -> None:
    """Profiles in the long form (user_key, tag, weight) as one text line per user."""
    profile_lines(profiles).write.mode("errorifexists").text(path)
