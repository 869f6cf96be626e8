"""Queries that load, export and evaluate the forecast table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bathecast.catalog import FORECAST_VARIABLES
from bathecast.jobs import exports
from bathecast.jobs import forecasts as forecast_jobs
from bathecast.plans import evaluation, forecasts
from bathecast.plans.forecasts import FORECAST_COLUMNS, FORECAST_KEY
from bathecast.plans.layers import Layers
from bathecast.queries import AS_OF
from bathecast.sources.inputs import Inputs
from bathecast.sources.warehouse import Warehouse


def explode_forecast_json(spark: SparkSession, folder: str) -> DataFrame:
    """Explode valid payloads into hourly rows, keeping all versions. Rejected payloads are quarantined."""
    versions_df = forecast_jobs.keep_versions(
        Inputs(spark, folder).forecast_payloads, Warehouse.scratch(spark)
    )
    return versions_df.select(
        "payload_id",
        "position",
        "site_id",
        "request_kind",
        forecasts.TIME_COLUMN,
        *FORECAST_VARIABLES
    )


def forecast_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the forecast table with the most recently received next-day forecast for each site and hour."""
    forecasts_df = forecast_jobs.refresh(
        Inputs(spark, folder).forecast_payloads, Warehouse.scratch(spark)
    )
    return forecasts_df.select(*FORECAST_COLUMNS)


def forecast_backfill(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the forecast table with gaps in each site's last 30 days backfilled and flagged as ``added``."""
    forecasts_df = forecast_jobs.backfill(
        Inputs(spark, folder), Warehouse.scratch(spark), now
    )
    return forecasts_df.select(*FORECAST_COLUMNS, "added")


def forecast_json_export(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exported JSON record and null field count for each forecast row."""
    records_df = exports.export_forecasts(
        Layers.of(spark, folder).forecasts, Warehouse.scratch(spark)
    )
    null_count = sum(F.col(name).isNull().cast("int") for name in FORECAST_COLUMNS)
    return records_df.select(*FORECAST_KEY, null_count.alias("null_fields"), "record")


def rain_forecast_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether any rain is forecast for each site and day."""
    return forecasts.compute_rain_flags(Layers.of(spark, folder).forecasts)


def forecast_verification(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each site's forecasts against its station's observations: temperature errors, rain hits and misses."""
    layers = Layers.of(spark, folder)
    temperatures_df = layers.weather(["air_temperature"])
    return evaluation.evaluate_forecasts(
        layers.sites, layers.forecasts, temperatures_df, layers.complete_day_rain
    )
