"""Column functions for local times, annual periods and calendar features."""

import math
import zoneinfo
from datetime import UTC, datetime
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from bathecast.catalog import DEFAULT_TIMEZONE
from bathecast.functions.text import trim_whitespace

_DAYS_PER_YEAR = 365.25
_NON_LEAP_YEAR = 2023

# Entries in the system zoneinfo directory that are not IANA time zones.
_EXCLUDED_TIMEZONES = {"localtime", "posixrules"}


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def resolve_local_time(now: datetime, timezone: Column) -> Column:
    """Return a struct of the resolved time zone (``zone``) and its wall-clock time at ``now`` (``now_local``).

    Values that do not exactly match an IANA name fall back to the default time zone.
    """
    local_times = F.str_to_map(
        F.lit(_serialize_local_times(to_utc(now))), F.lit(","), F.lit("=")
    )
    resolved_tz = F.when(
        F.try_element_at(local_times, timezone).isNotNull(), timezone
    ).otherwise(DEFAULT_TIMEZONE)
    return F.struct(
        resolved_tz.alias("zone"),
        F.element_at(local_times, resolved_tz).cast("timestamp_ntz").alias("now_local"),
    )


@lru_cache(maxsize=8)
def _serialize_local_times(now: datetime) -> str:
    # Avoid convert_timezone: it fails the job on an unknown zone name and accepts offsets as names.
    tz_names = sorted(zoneinfo.available_timezones() - _EXCLUDED_TIMEZONES)
    return ",".join(
        f"{name}={now.astimezone(zoneinfo.ZoneInfo(name)):%Y-%m-%d %H:%M:%S}"
        for name in tz_names
    )


def day_of_year_angle(day: Column) -> Column:
    """Return the day of year as an angle in radians, for cyclical encoding."""
    return 2 * math.pi * F.dayofyear(day) / _DAYS_PER_YEAR


def build_calendar_features(day: Column) -> dict[str, Column]:
    """Return the date-derived feature columns, keyed by name."""
    return {
        "day_of_year": F.dayofyear(day),
        "year": F.year(day),
        "month": F.month(day),
        "doy_sin": F.sin(day_of_year_angle(day)),
        "doy_cos": F.cos(day_of_year_angle(day)),
    }


def parse_month_day(text: Column) -> Column:
    """Parse ``M-d`` as a date in a non-leap year. 29 February returns null because it does not recur annually."""
    trimmed = trim_whitespace(text)
    parsed_date = F.concat(F.lit(f"{_NON_LEAP_YEAR}-"), trimmed).try_cast("date")
    return F.when(trimmed.rlike(r"\A\d\d?-\d\d?\z"), parsed_date)


def annual_period_bounds(
    day: Column, period_start: Column, period_end: Column
) -> tuple[Column, Column]:
    """Return the start and end dates of the annual period containing ``day``, or of the next one if none does.

    ``period_start`` and ``period_end`` come from :func:`parse_month_day`. Both are inclusive, and the
    period crosses the year boundary if ``period_end`` is before ``period_start``.
    """
    has_ended = _replace_year(period_end, F.year(day)) < day
    end_year = F.year(day) + has_ended.cast("int")
    start_date = _replace_year(
        period_start, end_year - (period_end < period_start).cast("int")
    )
    return start_date, F.when(
        period_start.isNotNull(), _replace_year(period_end, end_year)
    )


def _replace_year(day: Column, year: Column) -> Column:
    return F.make_date(year, F.month(day), F.dayofmonth(day))
