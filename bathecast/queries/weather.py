"""Queries for hourly and daily weather per station."""

from pyspark.sql import DataFrame, SparkSession

from bathecast.jobs import silver
from bathecast.operators.columns import to_name_value_array
from bathecast.plans import daily_weather, readings
from bathecast.plans.layers import Layers
from bathecast.sources.warehouse import Warehouse


def silver_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Build cleaned weather per station and hour, using the latest delivery for each category."""
    return silver.build_weather(
        Layers.of(spark, folder).readings, Warehouse.scratch(spark)
    )


def collapse_last_non_null(spark: SparkSession, folder: str) -> DataFrame:
    """Keep each measure's latest valid value per station and hour, so later nulls don't overwrite it."""
    return readings.merge_latest_valid_values(Layers.of(spark, folder).readings)


def daily_weather_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute means, sums, the missing rate and an array of extremes for every day in each station's date range."""
    return _with_extremes_array(
        daily_weather.build_station_calendar(Layers.of(spark, folder).weather_days)
    )


def fill_short_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Fill one- and two-day gaps in the daily statistics from the adjacent days."""
    calendar = daily_weather.build_station_calendar(
        Layers.of(spark, folder).weather_days
    )
    return _with_extremes_array(daily_weather.with_gaps_filled(calendar))


def _with_extremes_array(days: DataFrame) -> DataFrame:
    extremes = to_name_value_array(daily_weather.EXTREMES).alias("extremes")
    return days.select("station_id", "date", *daily_weather.MEANS_AND_SUMS, extremes)


def dry_spell_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute wet days, days since rain, mean dry spell temperature and cooling degree days."""
    return daily_weather.compute_dry_spells(Layers.of(spark, folder).weather_days)


def deduplicated_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum daily rainfall and sunshine hours after deduplicating to the latest valid value per hour."""
    return daily_weather.compute_deduplicated_totals(Layers.of(spark, folder).readings)


def complete_day_rain(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's daily rainfall for days with at least 20 hours of coverage."""
    return Layers.of(spark, folder).complete_day_rain
