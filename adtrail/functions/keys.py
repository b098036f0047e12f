"""Device identity keys of a log row.

A key is a fixed prefix plus the upper-cased id. The prefixes carry no
separator, so they are stored keys and must stay exactly as they are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtrail.functions.text import non_empty
from adtrail.schema import ID_KEY_PREFIXES


def identity_keys(id_prefixes: list[tuple[str, str]] | None = None) -> Column:
    """array<string> of the row's keys in priority order; empty when the row has no id."""
    pairs = id_prefixes or ID_KEY_PREFIXES
    return F.array_compact(F.array(*[
        F.when(non_empty(col), F.concat(F.lit(prefix), F.upper(F.col(col)))) for col, prefix in pairs
    ]))


def has_identity(id_columns: list[str] | None = None) -> Column:
    """True when at least one device id column is non-empty."""
    cols = id_columns or [c for c, _ in ID_KEY_PREFIXES]
    cond = F.lit(False)
    for c in cols:
        cond = cond | non_empty(c)
    return cond
