"""Number parsing with the log's rules: a field that does not parse becomes 0.

Spark's own casts are more forgiving than the log's format (they trim
spaces, and DuckDB rounds "1.5" to an int), so each parse is guarded by
the exact textual form it accepts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtrail.functions.text import as_column, control_trim

# An int field: optional sign and ASCII digits, nothing else. Patterns end in \z, the
# very end of the text: "$" would also accept a trailing line break.
INT_PATTERN = r"^[+-]?[0-9]+\z"
# A double field after trimming: a finite decimal number with an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_int(c: Column | str) -> Column:
    """The field as a 32-bit int, or null when it is not one."""
    c = as_column(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def parse_double(c: Column | str) -> Column:
    """The field as a finite double, or null when it is not a decimal number."""
    t = control_trim(c)
    d = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    # The pattern admits no NaN or Infinity text; only an overflowing exponent is infinite.
    return F.when(F.abs(d) < F.lit(float("inf")), d)


def lenient_int(c: Column | str) -> Column:
    """parse_int, with 0 for anything that does not parse."""
    return F.coalesce(parse_int(c), F.lit(0))


def lenient_double(c: Column | str) -> Column:
    """parse_double, with 0.0 for anything that does not parse."""
    return F.coalesce(parse_double(c), F.lit(0.0))
