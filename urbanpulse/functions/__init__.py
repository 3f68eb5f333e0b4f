"""Column expressions shared by every reader and job."""

from urbanpulse.functions.calendar import (
    date_parts,
    day_of_month,
    hour_of_day,
    local_day_of_instant,
    weekday_index,
)
from urbanpulse.functions.fields import (
    decimal_number,
    field,
    is_blank,
    split_fields,
    whole_number,
)
from urbanpulse.functions.formatting import (
    json_value,
    key_value_line,
    text_or_none,
)
from urbanpulse.functions.times import (
    absolute_instant,
    day_hour_time,
    fractional_time,
    millisecond_time,
    offset_local_time,
    zoneless_prefix_time,
)

__all__ = [
    "absolute_instant",
    "date_parts",
    "day_hour_time",
    "day_of_month",
    "decimal_number",
    "field",
    "fractional_time",
    "hour_of_day",
    "is_blank",
    "json_value",
    "key_value_line",
    "local_day_of_instant",
    "millisecond_time",
    "offset_local_time",
    "split_fields",
    "text_or_none",
    "weekday_index",
    "whole_number",
    "zoneless_prefix_time",
]
