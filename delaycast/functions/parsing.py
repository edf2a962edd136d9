"""Column expressions that turn delivered text into typed values.

Every delivered field is text.  These helpers decide, row by row and inside
the JVM, whether a text is a number, an integer, a clock or a flag, and give
null instead of failing when it is not.  They are plain Column expressions, so
they stay inside whole-stage code generation and never fail a job under ANSI
mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number after trimming spaces: optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent.  Words such as
# NA, NaN or Infinity and type suffixes such as 5d are not numbers.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A base-10 integer after trimming spaces.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# A scheduled clock: one to four digits and nothing else (no trimming).
CLOCK_PATTERN = r"^[0-9]{1,4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_or_null(c: Column | str) -> Column:
    """Double value of a text that is a decimal number once trimmed, else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def integer_or_null(c: Column | str, type_name: str = "bigint") -> Column:
    """Integer value of a trimmed base-10 text, else null (also on overflow)."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(type_name))


def flag_or_null(c: Column | str) -> Column:
    """Boolean of a 0/1 flag: '1' is true, '0' is false, anything else null."""
    c = _col(c)
    return F.when(c == "1", F.lit(True)).when(c == "0", F.lit(False)).otherwise(F.lit(None).cast("boolean"))


def clock_value(c: Column | str) -> Column:
    """Integer value of a clock text of one to four digits, else null."""
    c = _col(c)
    return F.when(c.rlike(CLOCK_PATTERN), c.try_cast("int"))


def clock_minutes_from_value(v: Column) -> Column:
    """Minutes after midnight of an hhmm integer; 2400 is 1440, invalid is null."""
    hour = F.floor(v / 100)
    minute = F.pmod(v, F.lit(100))
    return (
        F.when(v == 2400, F.lit(1440))
        .when((v >= 0) & (hour <= 23) & (minute <= 59), (hour * 60 + minute).cast("int"))
    )


def clock_minutes(c: Column | str) -> Column:
    """Minutes after midnight of an unpadded hhmm clock text, else null."""
    return clock_minutes_from_value(clock_value(c))


def calendar_day(year: Column, month: Column, day: Column) -> Column:
    """Date of integer year, month and day when they form a real date, else null."""
    ts = F.try_make_timestamp_ntz(year.cast("int"), month.cast("int"), day.cast("int"), F.lit(0), F.lit(0), F.lit(0))
    return ts.cast("date")


def calendar_day_from_text(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """Date of year, month and day texts read as trimmed integers, else null."""
    return calendar_day(
        integer_or_null(year, "int"), integer_or_null(month, "int"), integer_or_null(day, "int")
    )


def is_missing(c: Column | str) -> Column:
    """True when a numeric column is null or NaN."""
    c = _col(c)
    return c.isNull() | F.isnan(c)
