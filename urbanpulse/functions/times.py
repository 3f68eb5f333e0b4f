"""Time parsers for the notations the feeds use.

Each parser checks the layout with a pattern first, because a bare cast is
far more permissive (it accepts ``2023`` as a timestamp), and then lets
``try_cast`` validate the calendar (no 30 February, no hour 24).  Parsers
that return ``timestamp_ntz`` keep the wall-clock time exactly as written;
the offset, when present, is checked but ignored, so results do not depend
on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date and time with one- or two-digit parts: 2023-5-1T8:0:0 or 2023-05-01T08:00:00.
LOCAL_TIME = r"\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}"

# A UTC designator or an offset written +HH:MM or +HHMM.
ZONE = r"(?:Z|[+-](?:[01]\d|2[0-3]):?[0-5]\d)"

# Day/month/year, a literal H, then the hour: 01/05/2023H07 or 1/5/2023H7.
DAY_HOUR = r"^(\d{1,2})/(\d{1,2})/(\d{4})H(\d{1,2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _local(text: Column, pattern: str) -> Column:
    return F.regexp_extract(text, pattern, 1).try_cast("timestamp_ntz")


def offset_local_time(text: Column | str) -> Column:
    """Time followed by ``Z`` or an offset; returns the written local time."""
    return _local(_col(text), rf"^({LOCAL_TIME}){ZONE}$")


def zoneless_prefix_time(text: Column | str) -> Column:
    """Cut the text before its first ``+`` and parse a zone-less time.

    ``2023-05-01T08:00:00+02:00`` and ``2023-05-01T08:00:00`` parse;
    ``Z`` and negative offsets do not.
    """
    return _local(F.substring_index(_col(text), "+", 1), rf"^({LOCAL_TIME})$")


def fractional_time(text: Column | str) -> Column:
    """Zone-less time with a mandatory fraction of one to six digits."""
    return _local(_col(text), rf"^({LOCAL_TIME}\.\d{{1,6}})$")


def millisecond_time(text: Column | str) -> Column:
    """Strict ``YYYY-MM-DDTHH:MM:SS.fff`` as stored in the flat NO2 documents."""
    return _local(_col(text), r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3})$")


def day_hour_time(text: Column | str) -> Column:
    """``D/M/YYYYHh`` with hour 0-23; returns the start of that hour."""
    text = _col(text)
    rebuilt = F.regexp_replace(text, DAY_HOUR, "$3-$2-$1 $4:00:00")
    return F.when(text.rlike(DAY_HOUR), rebuilt.try_cast("timestamp_ntz"))


def absolute_instant(text: Column | str) -> Column:
    """Time carrying ``Z`` or an offset (fraction allowed) as an absolute instant.

    ``2023-05-01T08:00:00+02:00`` and ``2023-05-01T06:00:00Z`` give the same
    value.  Text without a zone gives null rather than a session-dependent
    guess.
    """
    text = _col(text)
    pattern = rf"^{LOCAL_TIME}(?:\.\d{{1,9}})?{ZONE}$"
    return F.when(text.rlike(pattern), text.try_cast("timestamp"))
