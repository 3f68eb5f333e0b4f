"""Validity rules for traffic intensity.

The feeds disagree on what a valid reading is, so each rule is explicit and
every job names the one it uses.

* range rule: -1 (sensor error) and values above 5000 become missing; the
  row stays, so it can still carry its sensor and time.  -2 and 5000 count.
* sentinel rule: rows equal to -1 or 5000 are dropped; -2 and 5001 count.
* none: every parsed value counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Error code and saturation value used by the traffic counters.
ERROR_CODE = -1
SATURATED = 5000


def range_rule(value: Column | str) -> Column:
    """The value, or null when it is the error code or above saturation."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when((v != ERROR_CODE) & (v <= SATURATED), v)


def apply_range_rule(df: DataFrame, measure: str = "intensity") -> DataFrame:
    """Replace error codes and values above saturation by null."""
    return df.withColumn(measure, range_rule(measure))


def apply_sentinel_rule(df: DataFrame, measure: str = "intensity") -> DataFrame:
    """Drop readings equal to the error code or the saturation value."""
    return df.filter(~F.col(measure).isin(ERROR_CODE, SATURATED))
