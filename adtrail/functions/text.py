"""Text helpers shared by every job.

The log writes missing text as "" and a few columns also hold nulls; every
rule in this library treats the two alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters from U+0000 to U+0020: what the JVM's String.trim removes.
CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))


def as_text(c: Column | str) -> Column:
    """The column with null read as ""."""
    return F.coalesce(as_column(c), F.lit(""))


def is_empty(c: Column | str) -> Column:
    """True for null or ""."""
    c = as_column(c)
    return c.isNull() | (c == "")


def non_empty(c: Column | str) -> Column:
    """True for any text other than null and ""."""
    c = as_column(c)
    return c.isNotNull() & (c != "")


def control_trim(c: Column | str) -> Column:
    """Strip leading and trailing characters up to U+0020 (spaces, tabs, CR, LF...)."""
    return F.btrim(as_column(c), F.lit(CONTROL_AND_SPACE))


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
