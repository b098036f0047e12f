"""Comparing a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb

TABLES = ["ad_events", "log_lines", "app_dictionary", "stop_words", "geo_responses", "business_areas",
          "tagged_identities", "social_users", "social_links", "prior_profiles", "landed_events"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "asDict"):
        # A struct: Spark gives a Row, DuckDB a dict; both become sorted (field, value) pairs.
        v = v.asDict(recursive=False)
    if isinstance(v, dict):
        return tuple(sorted(((_norm(k), _norm(x)) for k, x in v.items()), key=repr))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same(spark_df, data_dir: str, sql: str, ordered: bool = False) -> None:
    cols, expected = duckdb_rows(data_dir, sql)
    got = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    if ordered:
        g = [tuple(_norm(x) for x in r) for r in got]
        e = [tuple(_norm(x) for x in r) for r in expected]
        assert g == e
    else:
        g, e = normalized(got), normalized(expected)
        assert len(g) == len(e), (len(g), len(e))
        if g != e:
            gs, es = set(g), set(e)
            missing = [r for r in e if r not in gs][:5]
            extra = [r for r in g if r not in es][:5]
            raise AssertionError(f"missing {missing} extra {extra}")
