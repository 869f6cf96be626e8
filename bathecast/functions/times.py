"""Column functions for parsing and constructing timestamps.

Observations use wall-clock times without a time zone. Everything here stays in ``timestamp_ntz``, so
neither the session time zone nor a DST transition can shift a timestamp.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITESPACE_PATTERN = r"[ \t\r\n]*"
_YEAR_PATTERN = r"(?!0000)\d{4}"
_HOUR_STAMP_PATTERN = rf"\A{_YEAR_PATTERN}\d{{6}}"
_ISO_TIMESTAMP_PATTERN = rf"\A{_WHITESPACE_PATTERN}{_YEAR_PATTERN}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d)?)?{_WHITESPACE_PATTERN}\z"
_DAY_FIRST_TIMESTAMP_PATTERN = rf"\A{_WHITESPACE_PATTERN}(\d\d?)\.(\d\d?)\.({_YEAR_PATTERN})((?: \d\d?:\d\d(?::\d\d)?)?){_WHITESPACE_PATTERN}\z"
_DAYS_IN_MONTH = [31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal with the wall-clock time of ``dt``, ignoring its time zone."""
    return F.lit(dt.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def hour_stamp(text: Column) -> Column:
    """Parse the first ten characters as a ``yyyyMMddHH`` timestamp, ignoring the rest."""
    year, month, day, hour = (
        F.substring(text, *span) for span in ((1, 4), (5, 2), (7, 2), (9, 2))
    )
    formatted = F.concat(year, F.lit("-"), month, F.lit("-"), day, F.lit(" "), hour)
    return F.when(text.rlike(_HOUR_STAMP_PATTERN), formatted.try_cast("timestamp_ntz"))


def parse_timestamp_digits(text: Column) -> Column:
    """Parse the first ten characters as a long for :func:`parse_hour_fast`.

    Compute this in an earlier projection so that the string is parsed only once.
    """
    return F.when(
        (text >= "1") & (text < ":"), F.substring(text, 1, 10).try_cast("long")
    )


def parse_hour_fast(digits: Column) -> Column:
    """Convert ``yyyyMMddHH`` digits to a timestamp arithmetically, several times faster than :func:`hour_stamp`.

    Returns null for invalid input and for cases that need the full parser: years before 1000 and 29 February.
    """
    year = F.call_function("div", digits, F.lit(10**6))
    remainder = digits % 10**6
    month, day, hour = (
        F.call_function("div", remainder, F.lit(divisor)) % 100
        for divisor in (10**4, 100, 1)
    )
    days_in_month = F.get(F.lit(_DAYS_IN_MONTH), (month - 1).cast("int"))
    epoch_hours = F.unix_date(F.make_date(year, month, day)) * 24 + hour
    timestamp = (
        timestamp_ntz_literal(datetime(1970, 1, 1))
        + F.expr("interval 1 hour") * epoch_hours
    )
    return F.when(
        (year >= 1000) & (day > 0) & (day <= days_in_month) & (hour < 24), timestamp
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd``, optionally followed by a space or ``T`` and ``HH:mm[:ss]``."""
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_day_first_timestamp(text: Column) -> Column:
    """Parse ``d.M.yyyy``, optionally followed by a space and ``H:mm[:ss]``."""
    year_first = F.regexp_replace(text, _DAY_FIRST_TIMESTAMP_PATTERN, "$3-$2-$1$4")
    return F.when(
        text.rlike(_DAY_FIRST_TIMESTAMP_PATTERN), year_first.try_cast("timestamp_ntz")
    )


def mixed_time(text: Column) -> Column:
    """Parse ISO or day-first timestamps, detecting the format per value."""
    return F.coalesce(parse_iso_timestamp(text), parse_day_first_timestamp(text))


def timestamp_at_hour(day: Column, hour: Column | int) -> Column:
    """Return the timestamp at the start of ``hour`` on the given date."""
    return F.timestamp_add("HOUR", F.lit(hour), day.cast("timestamp_ntz"))


def is_full_hour(timestamp: Column) -> Column:
    """Return whether a timestamp falls on the hour."""
    return (F.minute(timestamp) == 0) & (F.second(timestamp) == 0)


def hours_between(start: Column, end: Column) -> Column:
    """Return the number of hours between two hour-aligned timestamps, treating every day as 24 hours."""
    days = F.datediff(end.cast("date"), start.cast("date")).cast("bigint")
    return days * 24 + F.hour(end) - F.hour(start)
