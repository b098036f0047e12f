"""Writers for the jobs' outputs: Parquet, JSON lines, JDBC tables and text."""

from adtrail.sinks.writers import (
    derby_url,
    profile_lines,
    write_log,
    write_log_partitioned,
    write_profiles_text,
    write_report_jdbc,
    write_report_json,
    write_snapshot,
)

__all__ = ["derby_url", "profile_lines", "write_log", "write_log_partitioned", "write_profiles_text",
           "write_report_jdbc", "write_report_json", "write_snapshot"]
