"""Build the hourly forecast table for each site and the views served from it."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bathecast.catalog import BACKFILL_DAYS, FORECAST_VARIABLES
from bathecast.functions.calendar import to_utc, resolve_local_time
from bathecast.operators.columns import with_parsed_columns
from bathecast.operators.keyed import deduplicate_by_key, last_non_null
from bathecast.plans.sites import with_day_bounds
from bathecast.sources.forecast_json import read_hours
from bathecast.sources.ledger import ensure_tracking_columns

TIME_COLUMN = "weather_time_local"
FORECAST_KEY = ("site_id", TIME_COLUMN)

# Sort order for deduplication: the last forecast for each site and hour is kept.
ARRIVAL_ORDER = ("payload_id", "revision", "position")

FORECAST_COLUMNS = (
    *FORECAST_KEY,
    *FORECAST_VARIABLES,
    "timezone",
    "selected_hour",
    "source_name",
    "created_at_utc",
)

# Rain amount variables in order of preference, and the probability threshold used if none is present.
_RAIN_VARIABLES = ("rain", "precipitation", "showers")
_LIKELY_RAIN_PERCENT = 50


def _forecast_date() -> Column:
    return F.col(TIME_COLUMN).cast("date")


def of_kind(payloads: DataFrame, request_kind: str) -> DataFrame:
    """Filter payloads by request kind (``next_day`` or ``backfill``)."""
    return payloads.filter(F.col("request_kind") == request_kind)


def forecast_versions(hourly: DataFrame) -> DataFrame:
    """Project hourly payload rows to the forecast table schema plus the arrival order columns."""
    return (
        ensure_tracking_columns(hourly, "payload_id")
        .withColumn("selected_hour", F.hour(TIME_COLUMN))
        .select(*FORECAST_COLUMNS, *ARRIVAL_ORDER)
    )


def get_latest_forecasts(payloads: DataFrame) -> DataFrame:
    """Return the most recently received forecast row for each site and hour."""
    return deduplicate_by_key(
        forecast_versions(read_hours(payloads)), FORECAST_KEY, ARRIVAL_ORDER
    )


def get_backfill_candidates(
    payloads: DataFrame, sites: DataFrame, now: datetime, days: int = BACKFILL_DAYS
) -> DataFrame:
    """Return the latest backfill forecast for each site and hour within the last ``days`` days."""
    date_bounds = with_day_bounds(sites, now, days).select(
        "site_id", "window_start", "today"
    )
    hourly = get_latest_forecasts(of_kind(payloads, "backfill")).join(
        date_bounds, "site_id"
    )
    return hourly.filter(
        _forecast_date().between(F.col("window_start"), F.col("today"))
    ).drop("window_start", "today")


def compute_rain_flags(forecasts: DataFrame) -> DataFrame:
    """Flag each site and day on which any hour has rain forecast, using the preferred available variable."""
    rain_cols = [name for name in _RAIN_VARIABLES if name in forecasts.columns]
    is_rainy = (
        F.col(rain_cols[0]) > 0
        if rain_cols
        else F.col("precipitation_probability") >= _LIKELY_RAIN_PERCENT
    )
    return forecasts.groupBy("site_id", _forecast_date().alias("date")).agg(
        F.count("*").alias("hours"), (F.count_if(is_rainy) > 0).alias("rain_forecast")
    )


def current_weather(forecasts: DataFrame) -> DataFrame:
    """Return each site's latest row with a temperature, replacing that value with the day's maximum."""
    latest_day_max_temp = F.max(F.struct(_forecast_date(), "temperature_2m"))[
        "temperature_2m"
    ]
    latest_row = F.max_by(F.struct(*forecasts.columns), TIME_COLUMN).withField(
        "temperature_2m", latest_day_max_temp
    )
    return (
        forecasts.dropna(subset="temperature_2m")
        .groupBy("site_id")
        .agg(latest_row.alias("hour"))
        .select("hour.*")
    )


def next_day_weather(forecasts: DataFrame, now: datetime) -> DataFrame:
    """Return tomorrow's rows that have temperature and wind speed, replacing both with their daily maximums.

    Tomorrow is determined by the latest non-null time zone in the site's forecasts. It starts within
    two days of ``now`` in every time zone, so rows outside that range are only used to find the time zone.
    """
    timezones = forecasts.groupBy("site_id").agg(
        last_non_null(F.col("timezone"), F.col(TIME_COLUMN)).alias("timezone")
    )
    today = resolve_local_time(now, F.col("timezone"))["now_local"].cast("date")
    target_dates = with_parsed_columns(timezones, date=F.date_add(today, 1)).drop(
        "timezone"
    )
    value_cols = ["temperature_2m", "wind_speed_10m"]
    candidates = forecasts.dropna(subset=value_cols).withColumn(
        "date", _forecast_date()
    )
    candidates = candidates.filter(
        F.datediff("date", F.lit(to_utc(now).date())).between(0, 2)
    )
    daily_max = {
        name: F.max(name).over(Window.partitionBy("site_id", "date"))
        for name in value_cols
    }
    return (
        candidates.join(target_dates, ["site_id", "date"], "left_semi")
        .withColumns(daily_max)
        .select(*forecasts.columns)
    )


def build_weather_history(forecasts: DataFrame) -> DataFrame:
    """Collect each site's forecasts into a single row of parallel arrays, with one element per hour."""
    hourly_struct = F.struct(TIME_COLUMN, *FORECAST_VARIABLES)
    histories = forecasts.groupBy("site_id").agg(
        F.min(_forecast_date()).alias("start_date"),
        F.max(_forecast_date()).alias("end_date"),
        F.count("*").alias("n_rows"),
        F.sort_array(F.collect_list(hourly_struct)).alias("history"),
    )
    return histories.select(
        "site_id",
        "start_date",
        "end_date",
        "n_rows",
        F.col(f"history.{TIME_COLUMN}").cast("array<string>").alias("hours"),
        *(F.col(f"history.{name}").alias(name) for name in FORECAST_VARIABLES),
    )
