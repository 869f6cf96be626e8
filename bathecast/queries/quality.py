"""Data quality queries for weather station readings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from bathecast.jobs.bronze import write_column_profile
from bathecast.plans import quality, rejects
from bathecast.plans.bronze import build_clipped_hours
from bathecast.plans.layers import Layers
from bathecast.queries import AS_OF
from bathecast.sources.inputs import Inputs
from bathecast.sources.warehouse import Warehouse


def weather_column_profile(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Build the data quality report: completeness and summary statistics per station and hourly column."""
    return write_column_profile(
        build_clipped_hours(Layers.of(spark, folder).readings),
        Warehouse.scratch(spark),
        now,
    )


def _build_profile(spark: SparkSession, folder: str, now: datetime) -> DataFrame:
    return quality.column_profile(
        build_clipped_hours(Layers.of(spark, folder).readings), now
    )


def overall_completeness(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Compute each station's share of non-null values and grade it excellent, good or poor."""
    return quality.compute_overall_completeness(_build_profile(spark, folder, now))


def completeness_tiers(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Group each station's columns into four completeness tiers. Poor columns are candidates for removal."""
    return quality.compute_completeness_tiers(_build_profile(spark, folder, now))


def category_completeness(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Compute mean completeness per station and topic, such as temperature or humidity."""
    return quality.compute_topic_completeness(_build_profile(spark, folder, now))


def best_worst_columns(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Return each station's five most and five least complete columns."""
    return quality.get_best_and_worst_columns(_build_profile(spark, folder, now))


def temporal_coverage(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Compute each station's coverage of the expected time range, with warnings."""
    return quality.compute_temporal_coverage(Layers.of(spark, folder).readings, now)


def missing_timestamps(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Find the hours with no readings within each station's observed time range."""
    return quality.find_missing_station_hours(Layers.of(spark, folder).readings, now)


def future_readings(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Summarize future-dated readings per station to catch a mistyped year before it affects predictions."""
    return quality.future_readings(Layers.of(spark, folder).readings, now)


def duplicate_key_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, per station and category, the readings with a duplicate hour and how many of them are redundant."""
    return quality.compute_reading_duplicate_stats(Layers.of(spark, folder).readings)


def approx_duplicate_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compare total and approximate distinct counts per category and month as a cheap check for redeliveries."""
    return quality.estimate_reading_duplicate_stats(Layers.of(spark, folder).readings)


def rejected_input_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize rejected data by input and reason to detect upstream format changes."""
    return rejects.summarize_rejects(Inputs(spark, folder))
