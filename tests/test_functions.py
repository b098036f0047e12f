"""Column expressions: number parsing, dates, geohash and reply extraction."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from adtrail.functions.dates import event_day, event_hour
from adtrail.functions.geo import in_box, with_geohash_of_text
from adtrail.functions.numbers import lenient_double, lenient_int
from adtrail.functions.replies import area_list_name, poi_fallback_name

ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def bisection_geohash(lat: float, lon: float, precision: int = 8) -> str:
    """Textbook geohash by halving intervals, longitude first, edges to the upper half."""
    lat_lo, lat_hi, lon_lo, lon_hi = -90.0, 90.0, -180.0, 180.0
    bits, even, out = [], True, []
    while len(bits) < 5 * precision:
        if even:
            mid = (lon_lo + lon_hi) / 2
            bits.append(1 if lon >= mid else 0)
            lon_lo, lon_hi = (mid, lon_hi) if lon >= mid else (lon_lo, mid)
        else:
            mid = (lat_lo + lat_hi) / 2
            bits.append(1 if lat >= mid else 0)
            lat_lo, lat_hi = (mid, lat_hi) if lat >= mid else (lat_lo, mid)
        even = not even
    for i in range(0, len(bits), 5):
        out.append(ALPHABET[int("".join(map(str, bits[i:i + 5])), 2)])
    return "".join(out)


def test_lenient_numbers(spark):
    cases = [("+5", 5, 5.0), ("-7", -7, -7.0), ("", 0, 0.0), ("abc", 0, 0.0), ("1.5", 0, 1.5),
             ("1e3", 0, 1000.0), ("2147483648", 0, 2147483648.0), (" 1", 0, 1.0), ("NaN", 0, 0.0),
             ("1e999", 0, 0.0), ("1\r", 0, 1.0)]
    df = spark.createDataFrame([(c[0],) for c in cases], "s string")
    got = df.select("s", lenient_int("s").alias("i"), lenient_double("s").alias("d")).collect()
    assert [(r.s, r.i, r.d) for r in got] == cases


def test_event_day_and_hour(spark):
    rows = [("2026-03-01 10:11:12",), ("2026/03/02 23:59:59",), ("2026-02-30 01:00:00",), ("",), (None,),
            ("2026-03-01",), ("2026-03-01 25:00:00",)]
    got = spark.createDataFrame(rows, "t string").select(
        event_day("t").cast("string").alias("d"), event_hour("t").cast("string").alias("h")).collect()
    assert [(r.d, r.h) for r in got] == [
        ("2026-03-01", "2026-03-01 10:00:00"), ("2026-03-02", "2026-03-02 23:00:00"), (None, None),
        (None, None), (None, None), ("2026-03-01", None), ("2026-03-01", None)]


def test_geohash_fixture_cells(spark):
    pts = [("39.92324", "116.3906", "wx4g0ec1"), ("39.92325", "116.39061", "wx4g0ec1"),
           ("31.2304", "121.4737", "wtw3sjq6"), ("45.0", "90.0", "y0000000"),
           ("57.64911", "10.40744", "u4pruydq")]
    df = spark.createDataFrame([(a, b) for a, b, _ in pts], "lat string, long string")
    got = [r.geohash for r in with_geohash_of_text(df).collect()]
    assert got == [c for _, _, c in pts]


def test_geohash_matches_bisection(spark):
    rng = random.Random(7)
    pts = [(round(rng.uniform(-90, 90), rng.randint(0, 8)), round(rng.uniform(-180, 180), rng.randint(0, 8)))
           for _ in range(3000)]
    # Points exactly on cell edges and on the range ends.
    pts += [(0.0, 0.0), (90.0, 180.0), (-90.0, -180.0), (45.0, 90.0), (22.5, 11.25), (-45.0, -90.0)]
    df = spark.createDataFrame([(repr(a), repr(b)) for a, b in pts], "lat string, long string")
    for precision in (8, 5, 12):
        got = [r.geohash for r in with_geohash_of_text(df, precision=precision).collect()]
        assert got == [bisection_geohash(a, b, precision) for a, b in pts]


def test_box_bounds_are_strict(spark):
    rows = [("39.9", "116.4", True), ("3", "100", False), ("54", "100", False), ("30", "73", False),
            ("30", "136", False), ("", "100", False), ("abc", "100", False), (" 39.9 ", "116.4", True),
            (None, "100", False)]
    df = spark.createDataFrame([(a, b) for a, b, _ in rows], "lat string, long string")
    assert [r.ok for r in df.select(in_box("lat", "long").alias("ok")).collect()] == [c for _, _, c in rows]


@pytest.mark.parametrize("body,status,min_areas,expected", [
    ('{"regeocode":{"addressComponent":{"businessAreas":[{"name":"A"},{"name":"B"}]}}}', 200, 2, "A"),
    ('{"regeocode":{"addressComponent":{"businessAreas":[{"name":"A"}]}}}', 200, 2, None),
    ('{"regeocode":{"addressComponent":{"businessAreas":[{"name":"A"}]}}}', 200, 1, "A"),
    ('{"regeocode":{"addressComponent":{"businessAreas":[]}}}', 200, 2, None),
    ('{"regeocode":{"addressComponent":{"businessAreas":[[]]}}}', 200, 2, None),
    ('{"regeocode":{"addressComponent":{"businessAreas":[{"name":"A"},{"name":"B"}]}}}', 500, 2, None),
    ("{}", 200, 2, None),
    ("<html>busy</html>", 200, 2, None),
])
def test_area_list_rule(spark, body, status, min_areas, expected):
    df = spark.createDataFrame([(status, body)], "status int, body string")
    assert df.select(area_list_name("status", "body", min_areas).alias("a")).first().a == expected


@pytest.mark.parametrize("body,status,expected", [
    ('renderReverse&&renderReverse({"result":{"business":"A,B"}})', 200, "A,B"),
    ('renderReverse&&renderReverse({"result":{"business":"","pois":[{"tag":"T"}]}})', 200, "T"),
    ('{"result":{"business":"","pois":[{"tag":"T"}]}}', 200, "T"),
    ('{"result":{"business":"","pois":[]}}', 200, None),
    ('renderReverse&&renderReverse({"result":{"business":"A"}})', 429, None),
    ("{}", 200, None),
    ("plain text", 200, None),
])
def test_poi_fallback_rule(spark, body, status, expected):
    df = spark.createDataFrame([(status, body)], "status int, body string")
    assert df.select(poi_fallback_name("status", "body").alias("a")).first().a == expected


def test_no_python_evaluation_in_expressions(spark):
    df = spark.createDataFrame([("39.9", "116.4")], "lat string, long string")
    plan = with_geohash_of_text(df).select(F.col("geohash"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def _python_int(text: str) -> int:
    """The int rule in plain Python: optional sign and ASCII digits within 32-bit range, else 0."""
    import re
    if re.fullmatch(r"[+-]?[0-9]+", text) and -2**31 <= int(text) < 2**31:
        return int(text)
    return 0


def _python_double(text: str) -> float:
    """The double rule in plain Python: a finite decimal number after trimming U+0000-U+0020, else 0.0."""
    import math
    import re
    t = text.strip("".join(chr(i) for i in range(0x21)))
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        v = float(t)
        return v if math.isfinite(v) else 0.0
    return 0.0


def test_number_rules_match_plain_python(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    fields = st.text(alphabet="0123456789+-.eE x\t\r", max_size=14) | st.integers(-2**40, 2**40).map(str)

    @settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(fields, min_size=50, max_size=300))
    def check(values):
        df = spark.createDataFrame([(v,) for v in values], "s string")
        got = df.select(lenient_int("s").alias("i"), lenient_double("s").alias("d")).collect()
        assert [r.i for r in got] == [_python_int(v) for v in values]
        assert [r.d for r in got] == [_python_double(v) for v in values]

    check()
