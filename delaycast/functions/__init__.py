"""Reusable Column expressions: text parsing and scheduled-time arithmetic."""

from delaycast.functions.parsing import (
    calendar_day,
    calendar_day_from_text,
    clock_minutes,
    clock_minutes_from_value,
    clock_value,
    decimal_or_null,
    flag_or_null,
    integer_or_null,
    is_missing,
)
from delaycast.functions.schedule import SECONDS_TO_1987, rebased, scheduled_seconds, seconds_at

__all__ = [
    "SECONDS_TO_1987",
    "calendar_day",
    "calendar_day_from_text",
    "clock_minutes",
    "clock_minutes_from_value",
    "clock_value",
    "decimal_or_null",
    "flag_or_null",
    "integer_or_null",
    "is_missing",
    "rebased",
    "scheduled_seconds",
    "seconds_at",
]
