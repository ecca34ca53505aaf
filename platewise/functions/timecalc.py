"""Calendar arithmetic on time-zone-free timestamps and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def minute_boundaries(start: Column, end: Column) -> Column:
    """Minute boundaries crossed from ``start`` to ``end`` (bigint, may be negative).

    Both times are truncated to the minute and then subtracted, so
    13:23:46 -> 13:53:03 is 30.  Built from day, hour and minute fields, it
    does not depend on the session time zone or daylight-saving changes.
    """
    return (F.datediff(F.to_date(end), F.to_date(start)).cast("bigint") * 1440
            + (F.hour(end) - F.hour(start)) * 60
            + (F.minute(end) - F.minute(start)))


def sunday_week(d: Column) -> Column:
    """Week number in the year: week 1 runs from 1 January to the first
    Saturday, and each later week starts on a Sunday (values reach 53 or 54)."""
    jan1 = F.trunc(d, "year")
    return ((F.dayofyear(d) + F.dayofweek(jan1) - 2) / 7).cast("int") + 1


def anchored_week(d: Column, anchor: str) -> Column:
    """Seven-day period number counted from ``anchor`` (its first week is 1)."""
    return (F.floor(F.datediff(d, F.lit(anchor).cast("date")) / 7) + 1).cast("int")


def weekday_name(t: Column) -> Column:
    """Full English weekday name, 'Monday' .. 'Sunday'."""
    return F.date_format(t, "EEEE")


def as_utc_instant(t: Column) -> Column:
    """A zone-free timestamp as the instant with that wall-clock time in UTC.

    Built from day, hour, minute and second fields, so it is monotonic and
    ignores the session time zone (a cast would shift across daylight-saving
    changes).  Used where Spark needs an instant, such as stream watermarks.
    """
    seconds = (F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("bigint") * 86400
               + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t))
    return F.timestamp_seconds(seconds)
