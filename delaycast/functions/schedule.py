"""Column expressions for scheduled times.

A scheduled time is a calendar date plus an unpadded local clock.  It is
turned into seconds with day arithmetic only, with no time zone and no
daylight saving, so the result never depends on the session's zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from delaycast.functions.parsing import calendar_day_from_text, clock_minutes

# Seconds from 1970-01-01 00:00 to 1987-01-01 00:00, the start of the flight
# record; scheduled times are expressed relative to it.
SECONDS_TO_1987 = 536457600

SECONDS_PER_DAY = 86400


def seconds_at(day: Column, minutes: Column) -> Column:
    """Seconds since 1970-01-01 of a date at a number of minutes after midnight."""
    return (F.unix_date(day).cast("bigint") * SECONDS_PER_DAY + minutes.cast("bigint") * 60).cast("bigint")


def scheduled_seconds(year: Column | str, month: Column | str, day: Column | str, clock: Column | str) -> Column:
    """Seconds since 1970-01-01 of a date given as text at a clock text, null if invalid."""
    return seconds_at(calendar_day_from_text(year, month, day), clock_minutes(clock))


def rebased(seconds: Column, origin_seconds: int = SECONDS_TO_1987) -> Column:
    """Seconds counted from a fixed origin instead of 1970-01-01."""
    return (seconds - F.lit(origin_seconds)).cast("bigint")
