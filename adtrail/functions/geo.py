"""Coordinates and geohash cells as plain column expressions.

The log stores lat and long as text. A coordinate "reads" when its text,
trimmed of control characters and spaces, is a finite decimal number.
The geohash is computed with integer arithmetic inside the JVM, so cells
are assigned in the same stage as the scan, with no Python in the path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.functions.numbers import parse_double

# Base-32 alphabet of the standard geohash.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

# The box the business-area service covers (all bounds exclusive).
CHINA_BOX = (3.0, 54.0, 73.0, 136.0)  # lat_min, lat_max, long_min, long_max


def coordinate(c: Column | str) -> Column:
    """Coordinate text as a double, or null when it does not read as a number."""
    return parse_double(c)


def in_box_numbers(la: Column, lo: Column, box: tuple[float, float, float, float] = CHINA_BOX) -> Column:
    """True when numeric lat and long lie strictly inside the box; false for nulls."""
    inside = (la > box[0]) & (la < box[1]) & (lo > box[2]) & (lo < box[3])
    return F.coalesce(inside, F.lit(False))


def in_box(lat: Column | str, long: Column | str, box: tuple[float, float, float, float] = CHINA_BOX) -> Column:
    """True when both texts read as numbers strictly inside the box; false otherwise."""
    return in_box_numbers(coordinate(lat), coordinate(long), box)


def in_world(lat: Column | str, long: Column | str) -> Column:
    """True when both texts read as numbers with -90 <= lat <= 90 and -180 <= long <= 180."""
    la, lo = coordinate(lat), coordinate(long)
    ok = la.between(-90.0, 90.0) & lo.between(-180.0, 180.0)
    return F.coalesce(ok, F.lit(False))


def _cell_guess(v: Column, low: float, high: float, bits: int) -> Column:
    """First guess of v's cell index: floor((v - low) / width), clamped."""
    n = 1 << bits
    guess = F.floor((v - F.lit(low)) / F.lit(high - low) * F.lit(float(n))).cast("long")
    return F.least(F.greatest(guess, F.lit(0)), F.lit(n - 1))


def _cell_fix(v: Column, guess: Column, low: float, high: float, bits: int) -> Column:
    """Correct the guess by one step against the exact cell edges.

    The edges are dyadic fractions of the range, so they are exact in a
    double; the result equals bit-by-bit bisection with points on an edge
    going to the upper half.
    """
    n = 1 << bits
    step = (high - low) / n
    lower_edge = guess.cast("double") * F.lit(step) + F.lit(low)
    upper_edge = (guess + 1).cast("double") * F.lit(step) + F.lit(low)
    return (F.when((v < lower_edge) & (guess > 0), guess - 1)
            .when((v >= upper_edge) & (guess < n - 1), guess + 1)
            .otherwise(guess))


_SPREAD_STEPS = [(16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                 (2, 0x3333333333333333), (1, 0x5555555555555555)]


def with_geohash(df: DataFrame, lat: Column, long: Column, out: str = "geohash", precision: int = 8,
                 only_if: Column | None = None) -> DataFrame:
    """df plus the standard geohash of numeric (lat, long), longitude bit first.

    The cell is null when either coordinate is null or `only_if` is false.
    Each step is its own projection so that every intermediate value is
    computed once per row; whole-stage code generation fuses the steps.
    Precision is the number of base-32 characters, from 1 to 12.
    """
    if not 1 <= precision <= 12:
        raise ValueError("precision must be from 1 to 12")
    total = 5 * precision
    long_bits, lat_bits = (total + 1) // 2, total // 2
    la, lo, gx, gy, code = (f"_{out}_{p}" for p in ("lat", "long", "x", "y", "code"))
    keep = F.lit(True) if only_if is None else F.coalesce(only_if, F.lit(False))
    df = df.withColumn(la, F.when(keep, lat)).withColumn(lo, F.when(keep, long))
    df = (df.withColumn(gx, _cell_guess(F.col(lo), -180.0, 180.0, long_bits))
            .withColumn(gy, _cell_guess(F.col(la), -90.0, 90.0, lat_bits)))
    df = (df.withColumn(gx, _cell_fix(F.col(lo), F.col(gx), -180.0, 180.0, long_bits))
            .withColumn(gy, _cell_fix(F.col(la), F.col(gy), -90.0, 90.0, lat_bits)))
    for shift, mask in _SPREAD_STEPS:
        df = (df.withColumn(gx, F.col(gx).bitwiseOR(F.shiftleft(gx, shift)).bitwiseAND(F.lit(mask)))
                .withColumn(gy, F.col(gy).bitwiseOR(F.shiftleft(gy, shift)).bitwiseAND(F.lit(mask))))
    if long_bits > lat_bits:
        df = df.withColumn(code, F.col(gx).bitwiseOR(F.shiftleft(gy, 1)))
    else:
        df = df.withColumn(code, F.shiftleft(gx, 1).bitwiseOR(F.col(gy)))
    chars = [F.substring(F.lit(GEOHASH_ALPHABET),
                         F.shiftright(code, 5 * (precision - 1 - k)).bitwiseAND(F.lit(31)).cast("int") + 1, 1)
             for k in range(precision)]
    df = df.withColumn(out, F.when(F.col(la).isNotNull() & F.col(lo).isNotNull(), F.concat(*chars)))
    return df.drop(la, lo, gx, gy, code)


def with_geohash_of_text(df: DataFrame, lat: str = "lat", long: str = "long", out: str = "geohash",
                         precision: int = 8, box: tuple[float, float, float, float] | None = None) -> DataFrame:
    """with_geohash on coordinate texts, parsed once per row.

    The cell is null when either text does not read as a number, or, when a
    box is given, when the point is not strictly inside it.
    """
    la, lo = f"_{out}_lat_num", f"_{out}_long_num"
    df = df.withColumn(la, coordinate(lat)).withColumn(lo, coordinate(long))
    only_if = None if box is None else in_box_numbers(F.col(la), F.col(lo), box)
    return with_geohash(df, F.col(la), F.col(lo), out, precision, only_if).drop(la, lo)


def _every_second_bit(code: Column) -> Column:
    return code.bitwiseAND(F.lit(_SPREAD_STEPS[-1][1]))


def with_cell_centre(df: DataFrame, geohash: str, lat: str, long: str) -> DataFrame:
    """df plus the latitude and longitude of the centres of its 8-character cells."""
    digits = F.translate(F.col(geohash), GEOHASH_ALPHABET, "0123456789abcdefghijklmnopqrstuv")  # usual digits of base 32
    code = F.conv(digits, 32, 10).cast("long")
    df = df.withColumn(lat, _every_second_bit(code)).withColumn(long, _every_second_bit(F.shiftright(code, 1)))
    masks = [mask for _, mask in _SPREAD_STEPS]
    for (shift, _), mask in zip(reversed(_SPREAD_STEPS), reversed([0x00000000FFFFFFFF, *masks[:-1]]), strict=True):
        for c in (lat, long):
            df = df.withColumn(c, F.col(c).bitwiseOR(F.shiftright(c, shift)).bitwiseAND(F.lit(mask)))
    cells = float(1 << 20)
    return df.withColumn(lat, (F.col(lat) + 0.5) * (180 / cells) - 90).withColumn(long, (F.col(long) + 0.5) * (360 / cells) - 180)
