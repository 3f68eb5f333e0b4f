"""Traffic snapshot lines -> typed readings.

A snapshot line is ``;``-separated with no quoting: ``[0]`` time, ``[1]``
sensor id, ``[3]`` intensity in vehicles/hour.  Two time notations are in
use:

* ``offset``: the time must carry ``Z`` or an offset (``+02:00`` or
  ``+0200``); the wall-clock time is kept as written.
* ``folder``: the text is cut before its first ``+`` and must then be a
  zone-less time, which is how the monthly folder reader treats it (``Z``
  and negative offsets fail).

A line is a reading when it has at least four fields, a whole-number field 3
and (unless the time is not needed) a valid time.  No validity rule on the
intensity is applied here; the rules live in
:mod:`urbanpulse.operators.validity`.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanpulse.functions import absolute_instant, field, is_blank, offset_local_time, split_fields, whole_number, zoneless_prefix_time
from urbanpulse.sources.lines import excluding_files, without_first_line

READING_COLUMNS = ["file_name", "line_no", "sensor", "time", "intensity"]

_TIME_PARSERS = {"offset": offset_local_time, "folder": zoneless_prefix_time}


# Snapshot files are named after their delivery: 2023-05-09T07H30m.csv.
DELIVERED = r"^(?s:.*)(\d{4}-\d{2}-\d{2})T(\d{2})H(\d{2})m\.csv$"


def delivery_time(file_name: Column | str) -> Column:
    """The local time that a snapshot file's name ends in; null if it ends otherwise."""
    return F.when(F.col(file_name).rlike(DELIVERED), F.regexp_replace(file_name, DELIVERED, "$1 $2:$3:00").try_cast("timestamp_ntz"))


def classify_traffic_lines(lines: DataFrame, time_style: str | None = "offset") -> DataFrame:
    """Every line with its parsed fields and an ``is_reading`` flag.

    ``time_style`` is ``offset``, ``folder`` or ``None`` when the job never
    looks at the time (then a bad time does not reject the line).
    """
    parts = split_fields("line", ";")
    parsed = lines.select(
        "file_name",
        "line_no",
        "line",
        F.size(parts).alias("_n"),
        field(parts, 0).alias("_time_text"),
        field(parts, 1).alias("sensor"),
        whole_number(field(parts, 3)).alias("intensity"),
    )
    if time_style is None:
        parsed = parsed.withColumn("time", F.lit(None).cast("timestamp_ntz"))
        time_ok = F.lit(True)
    else:
        parsed = parsed.withColumn("time", _TIME_PARSERS[time_style](F.col("_time_text")))
        time_ok = F.col("time").isNotNull()
    ok = (F.col("_n") >= 4) & F.col("intensity").isNotNull() & time_ok
    return parsed.select(
        "file_name", "line_no", "line", "sensor", "time", "intensity",
        F.coalesce(ok, F.lit(False)).alias("is_reading"),
        is_blank("line").alias("is_blank"),
    )


def traffic_readings(lines: DataFrame, time_style: str | None = "offset") -> DataFrame:
    """Reading lines only: ``file_name, line_no, sensor, time, intensity``."""
    return classify_traffic_lines(lines, time_style).filter("is_reading").select(*READING_COLUMNS)


def instant_readings(lines: DataFrame) -> DataFrame:
    """Readings with their absolute time: ``file_name, line_no, sensor, instant, intensity``."""
    readings = classify_traffic_lines(lines, "offset").filter("is_reading")
    instant = absolute_instant(field(split_fields("line", ";"), 0))
    return readings.select("file_name", "line_no", "sensor", instant.alias("instant"), "intensity")


def folder_readings(lines: DataFrame, exclude_files: Iterable[str] = ()) -> DataFrame:
    """Readings the way the monthly folder job reads them.

    The first line of every file is skipped (header or not), files named in
    ``exclude_files`` are left out, and times use the ``folder`` notation.
    """
    scanned = without_first_line(excluding_files(lines, exclude_files))
    return traffic_readings(scanned, "folder")


# DuckDB SQL over the ``traffic_lines`` view: reading lines with the time
# carrying an offset or Z (wall-clock kept), used to check the parser.
TRAFFIC_TIMED_READINGS_SQL = r"""
SELECT file_name, line_no, sensor, time, intensity,
  timezone('UTC', CAST(regexp_replace(time_text, '([+-]\d\d)(\d\d)$', '\1:\2') AS TIMESTAMPTZ)) AS instant
FROM (
  SELECT file_name, line_no, f[2] AS sensor, f[1] AS time_text,
    CASE WHEN regexp_full_match(f[1], '\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}(Z|[+-]([01]\d|2[0-3]):?[0-5]\d)')
         THEN try_strptime(regexp_extract(f[1], '^(\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2})', 1), '%Y-%m-%dT%H:%M:%S')
    END AS time,
    CASE WHEN regexp_full_match(f[4], '\s*[+-]?\d+\s*')
         THEN TRY_CAST(regexp_replace(f[4], '^\s+|\s+$', '', 'g') AS BIGINT)
    END AS intensity,
    len(f) AS n_fields
  FROM (SELECT file_name, line_no, string_split(line, ';') AS f FROM traffic_lines)
) WHERE n_fields >= 4 AND time IS NOT NULL AND intensity IS NOT NULL
"""

TRAFFIC_READINGS_SQL = f"SELECT file_name, line_no, sensor, time, intensity FROM ({TRAFFIC_TIMED_READINGS_SQL})"

# Same, without looking at the time: every line with a whole-number intensity.
TRAFFIC_ANY_TIME_READINGS_SQL = r"""
SELECT file_name, line_no, sensor, intensity FROM (
  SELECT file_name, line_no, f[2] AS sensor,
    CASE WHEN regexp_full_match(f[4], '\s*[+-]?\d+\s*')
         THEN TRY_CAST(regexp_replace(f[4], '^\s+|\s+$', '', 'g') AS BIGINT)
    END AS intensity,
    len(f) AS n_fields
  FROM (SELECT file_name, line_no, string_split(line, ';') AS f FROM traffic_lines)
) WHERE n_fields >= 4 AND intensity IS NOT NULL
"""

# Folder reading: line 0 of every file skipped, time cut before '+' and zone-less.
TRAFFIC_FOLDER_READINGS_SQL = r"""
SELECT file_name, line_no, sensor, time, intensity FROM (
  SELECT file_name, line_no, f[2] AS sensor,
    CASE WHEN regexp_full_match(split_part(f[1], '+', 1), '\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}')
         THEN try_strptime(split_part(f[1], '+', 1), '%Y-%m-%dT%H:%M:%S')
    END AS time,
    CASE WHEN regexp_full_match(f[4], '\s*[+-]?\d+\s*')
         THEN TRY_CAST(regexp_replace(f[4], '^\s+|\s+$', '', 'g') AS BIGINT)
    END AS intensity,
    len(f) AS n_fields
  FROM (SELECT file_name, line_no, string_split(line, ';') AS f FROM traffic_lines WHERE line_no > 0)
) WHERE n_fields >= 4 AND time IS NOT NULL AND intensity IS NOT NULL
"""
