"""Calendar keys read out of the log's request time text.

requestdate is kept as text; most rows read "yyyy-MM-dd HH:mm:ss", a few
use "/" between the date parts and a few are empty. Nothing here depends
on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtrail.functions.text import as_column

_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z|^[0-9]{4}/[0-9]{2}/[0-9]{2}\z"
_TIME = r"^[0-9]{4}([-/])[0-9]{2}\1[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _part(c: Column, start: int, length: int) -> Column:
    return F.substring(c, start, length).cast("int")


def event_day(c: Column | str) -> Column:
    """The date named by the first 10 characters, or null if they are not a real date."""
    d = F.substring(as_column(c), 1, 10)
    ts = F.try_make_timestamp_ntz(_part(d, 1, 4), _part(d, 6, 2), _part(d, 9, 2),
                                  F.lit(0), F.lit(0), F.lit(0))
    return F.when(d.rlike(_DAY), ts.cast("date"))


def event_time(c: Column | str) -> Column:
    """The whole text as a timestamp without time zone, or null if it is not a real time."""
    c = as_column(c)
    ts = F.try_make_timestamp_ntz(_part(c, 1, 4), _part(c, 6, 2), _part(c, 9, 2),
                                  _part(c, 12, 2), _part(c, 15, 2), _part(c, 18, 2))
    return F.when(c.rlike(_TIME) & (_part(c, 18, 2) < 60), ts)  # a second 60 would roll over into the next minute


def event_hour(c: Column | str) -> Column:
    """Start of the hour named by the text, or null (built from the text, so no time zone is involved)."""
    c = as_column(c)
    hour = F.try_make_timestamp_ntz(_part(c, 1, 4), _part(c, 6, 2), _part(c, 9, 2),
                                    _part(c, 12, 2), F.lit(0), F.lit(0))
    return F.when(event_time(c).isNotNull(), hour)


def event_instant(c: Column | str) -> Column:
    """The request time as an instant, reading the text as UTC wall-clock time.

    Streaming watermarks need an instant; reading the text as UTC keeps every
    hour an hour long whatever the session time zone (no daylight-saving gaps).
    """
    c = as_column(c)
    instant = F.make_timestamp(_part(c, 1, 4), _part(c, 6, 2), _part(c, 9, 2),
                               _part(c, 12, 2), _part(c, 15, 2), _part(c, 18, 2), F.lit("UTC"))
    return F.when(event_time(c).isNotNull(), instant)


def instant_to_wall_clock(c: Column) -> Column:
    """An instant made by event_instant back to its UTC wall-clock time, without time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(c), epoch)
