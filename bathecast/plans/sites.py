"""Local time and bathing season calculations for each site."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bathecast.catalog import (
    BACKFILL_DAYS,
    DEFAULT_BREAK_END,
    DEFAULT_BREAK_START,
    SITE_HISTORY_START,
)
from bathecast.functions.calendar import (
    resolve_local_time,
    parse_month_day,
    annual_period_bounds,
)
from bathecast.functions.times import timestamp_at_hour
from bathecast.operators.columns import with_parsed_columns
from bathecast.operators.grid import explode_date_range
from bathecast.runtime import spread

DAY_BOUNDS = (
    "zone",
    "now_local",
    "today",
    "tomorrow_start",
    "tomorrow_end",
    "window_start",
)
BREAK_STATUS = ("break_active", "break_start", "break_end")


def with_day_bounds(
    sites_df: DataFrame, now: datetime, lookback_days: int = BACKFILL_DAYS
) -> DataFrame:
    """Add each site's local time and date, tomorrow's first and last hour, and the start of the lookback window."""
    if lookback_days < 1:
        raise ValueError(f"A window needs at least one day, not {lookback_days}.")
    today = F.col("clock.now_local").cast("date")
    bounds = {
        "zone": F.col("clock.zone"),
        "now_local": F.col("clock.now_local"),
        "today": today,
        "tomorrow_start": timestamp_at_hour(F.date_add(today, 1), 0),
        "tomorrow_end": timestamp_at_hour(F.date_add(today, 1), 23),
        "window_start": F.date_sub(today, lookback_days - 1),
    }
    return (
        with_parsed_columns(sites_df, clock=resolve_local_time(now, F.col("timezone")))
        .withColumns(bounds)
        .drop("clock")
    )


def get_recent_days(
    sites_df: DataFrame, now: datetime, lookback_days: int = BACKFILL_DAYS
) -> DataFrame:
    """Return each site's last ``lookback_days`` dates, including its current local date."""
    window_dates = explode_date_range(F.col("window_start"), F.col("today")).alias(
        "date"
    )
    return with_day_bounds(sites_df, now, lookback_days).select(
        "site_id", "station_id", window_dates
    )


def _with_break_settings(sites_df: DataFrame) -> DataFrame:
    return with_parsed_columns(
        sites_df,
        yearly_start=parse_month_day(
            F.coalesce("break_start", F.lit(DEFAULT_BREAK_START))
        ),
        yearly_end=parse_month_day(F.coalesce("break_end", F.lit(DEFAULT_BREAK_END))),
    )


def _break_status(day: Column) -> dict[str, Column]:
    start, end = annual_period_bounds(day, F.col("yearly_start"), F.col("yearly_end"))
    return {"break_active": start <= day, "break_start": start, "break_end": end}


def get_current_break_status(sites_df: DataFrame, now: datetime) -> DataFrame:
    """Return each site's local ``today`` and its current or next winter break (null if the settings are invalid)."""
    with_bounds_df = with_day_bounds(_with_break_settings(sites_df), now)
    return with_bounds_df.withColumns(_break_status(F.col("today"))).select(
        "site_id", "today", *BREAK_STATUS
    )


def build_break_calendar(
    sites_df: DataFrame, now: datetime, start_date: date = SITE_HISTORY_START.date()
) -> DataFrame:
    """Return each site's winter break status for every day from ``start_date`` through its current local date."""
    with_bounds_df = spread(
        with_day_bounds(_with_break_settings(sites_df), now), "site_id"
    )
    calendar_df = with_bounds_df.withColumn(
        "date", explode_date_range(F.lit(start_date), F.col("today"))
    )
    is_today = (F.col("date") == F.col("today")).alias("is_today")
    return calendar_df.withColumns(_break_status(F.col("date"))).select(
        "site_id", "date", is_today, *BREAK_STATUS
    )


def filter_in_season_on(sites_df: DataFrame, day: Column) -> DataFrame:
    """Keep rows whose site is not in its winter break on ``day``. Sites with invalid break settings are kept."""
    is_on_break = F.coalesce(_break_status(day)["break_active"], F.lit(False))
    return _with_break_settings(sites_df).filter(~is_on_break).select(*sites_df.columns)


def filter_in_season(sites_df: DataFrame, now: datetime) -> DataFrame:
    """Keep the sites that are not in their winter break on their current local date."""
    return filter_in_season_on(with_day_bounds(sites_df, now), F.col("today")).select(
        *sites_df.columns
    )
