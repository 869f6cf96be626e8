"""Serving-layer queries for the sites' web pages."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from bathecast.jobs import pages
from bathecast.models.registry import get_latest_versions
from bathecast.plans import forecasts, predictions, serving, sites
from bathecast.plans.layers import Layers
from bathecast.queries import AS_OF
from bathecast.sources.inputs import Inputs
from bathecast.sources.warehouse import Warehouse

# Series requested by a site's overview chart.
OVERVIEW_SERIES = (
    "rain_sum",
    "humidity",
    "Trübung",
    "rf_tu_mean",
    "wind",
    "water_temp",
)


def local_day_bounds(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Return each site's local date, next-day forecast window and 30-day backfill window start."""
    return sites.with_day_bounds(Inputs(spark, folder).sites, now).select(
        "site_id", *sites.DAY_BOUNDS
    )


def winter_break_status(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Build each site's calendar up to today, with the current or next winter break for each date."""
    return sites.build_break_calendar(Inputs(spark, folder).sites, now)


def current_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Return each site's latest forecast hour with that day's maximum temperature."""
    return forecasts.current_weather(Layers.of(spark, folder).forecasts)


def next_day_weather(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Return each site's hourly forecast for tomorrow with the daily maximum temperature and wind."""
    return forecasts.next_day_weather(Layers.of(spark, folder).forecasts, now)


def weather_history(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each site's full forecast history, in order, into a single record."""
    return forecasts.build_weather_history(Layers.of(spark, folder).forecasts)


def water_quality_series(spark: SparkSession, folder: str) -> DataFrame:
    """Build a continuous daily series of lab counts and water measurements per site, combining its two gauges."""
    layers = Layers.of(spark, folder)
    return serving.water_quality(layers.site_days(layers.weather()))


def water_temperature_outlook(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Return each site's water temperature for today and tomorrow, falling back to the last ten days."""
    layers = Layers.of(spark, folder)
    return serving.water_temperature_outlook(layers.site_days(layers.weather()), now)


def plot_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return each site's full daily history for the eleven weather and water chart series."""
    layers = Layers.of(spark, folder)
    # Write a table instead of a checkpoint so both consumers benefit from column pruning.
    weather = Warehouse.scratch(spark).weather.replace(layers.weather())
    return pages.chart_series(
        layers.sites, layers.readings, weather, layers.site_days(weather)
    )


def plot_payload(
    spark: SparkSession,
    folder: str,
    series: Sequence[str] = OVERVIEW_SERIES,
    days: int | None = 30,
    strict: bool = False,
) -> DataFrame:
    """Build one JSON chart payload per site for its last ``days`` days, or its full history if ``days`` is None."""
    return serving.chart_documents(
        plot_series(spark, folder), series, days=days, strict=strict
    )


def daily_outlook(spark: SparkSession, folder: str, now: datetime = AS_OF) -> DataFrame:
    """Return each site's latest prediction with its freshness, next-day outlook, model version and winter break."""
    layers = Layers.of(spark, folder)
    rain = forecasts.compute_rain_flags(layers.forecasts)
    versions = get_latest_versions(layers.inputs.model_registry)
    return serving.daily_outlook(layers.sites, layers.predictions, rain, versions, now)


def prediction_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the public view of the prediction log. Unparseable values are reported and set to null."""
    log = Inputs(spark, folder).prediction_log
    Warehouse.scratch(spark).set_aside(
        "prediction_values", predictions.find_invalid_prediction_values(log)
    )
    return predictions.build_public_history(log)
