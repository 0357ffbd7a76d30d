"""Column expressions shared by the jobs: time parts, text limits, parsing."""

from encore.functions.timeparts import (
    epoch_ms_to_second, epoch_ms_to_timestamp, utc_date, month_start,
    calendar_parts, weekday_sunday0,
)
from encore.functions.text import truncate_utf8, exceeds_bytes, parse_int
