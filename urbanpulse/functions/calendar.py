"""Calendar buckets.

"Day" is the day of the month, as in the monthly feeds: 1 May and 1 June
share a bucket.  Callers that span several months can group by
``to_date(time)`` instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: Local time of the feeds (+02:00) minus UTC.
LOCAL_OFFSET_SECONDS = 2 * 3600


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of_month(ts: Column | str) -> Column:
    """Day of the month (1-31)."""
    return F.dayofmonth(_col(ts))


def hour_of_day(ts: Column | str) -> Column:
    """Hour of the day (0-23)."""
    return F.hour(_col(ts))


def hour_start(ts: Column | str) -> Column:
    """Start of the clock hour of a wall-clock time, whatever the session zone."""
    c = _col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def hour_number(ts: Column | str) -> Column:
    """Clock hours from 1 January 1970 to a wall-clock time, as a whole number."""
    c = _col(ts)
    return F.unix_date(c.cast("date")) * 24 + F.hour(c)


def weekday_index(ts: Column | str) -> Column:
    """Monday = 0 to Sunday = 6."""
    return F.weekday(_col(ts))


def local_day_of_instant(instant: Column | str, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    """Day of month of an absolute instant seen at a fixed UTC offset.

    Computed from epoch seconds, so it does not depend on the session zone.
    """
    seconds = F.unix_seconds(_col(instant)) + F.lit(offset_seconds)
    return F.dayofmonth(F.date_from_unix_date(F.floor(seconds / 86400).cast("int")))


def utc_date(instant: Column | str) -> Column:
    """Calendar date of an absolute instant in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(instant)) / 86400).cast("int"))


def date_parts(ts: Column | str) -> Column:
    """Year, month, day, hour, minute and second of a time as one struct."""
    c = _col(ts)
    return F.struct(
        F.year(c).alias("year"),
        F.month(c).alias("month"),
        F.dayofmonth(c).alias("day"),
        F.hour(c).alias("hour"),
        F.minute(c).alias("minute"),
        F.second(c).alias("second"),
    )
