"""Queries for ingesting raw files and merging weather archives."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from bathecast.jobs import bronze as bronze_jobs
from bathecast.jobs import silver
from bathecast.plans import bronze
from bathecast.plans.layers import Layers
from bathecast.queries import AS_OF
from bathecast.sources import archives, listings, station_csv
from bathecast.sources.inputs import Inputs
from bathecast.sources.warehouse import Warehouse


def extract_archive_links(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the ZIP links from each directory listing and count the recent and historical archives."""
    return listings.count_archive_links(Inputs(spark, folder).listings)


def needs_history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Flag, per category, the sites' stations whose readings don't go back to the history start date."""
    layers = Layers.of(spark, folder)
    return bronze.get_history_status(layers.sites, layers.readings)


def archive_fetch_plan(spark: SparkSession, folder: str) -> DataFrame:
    """List the archives to download for the sites' stations: current ones, plus any needed for a backfill."""
    return bronze.build_fetch_plan(
        Inputs(spark, folder).listings, needs_history_backfill(spark, folder)
    )


def scan_zip_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of each archive's product file as text, quarantining unreadable archives."""
    unpacked = bronze_jobs.unpack_archives(
        Inputs(spark, folder).archives, Warehouse.scratch(spark)
    )
    return archives.read_lines(unpacked).select(
        "archive_id", "line_no", "category", *archives.LINE_FIELDS
    )


def scan_station_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read cleaned, timestamped values from the station CSV files, quarantining invalid files."""
    files = Inputs(spark, folder).station_files
    Warehouse.scratch(spark).set_aside(
        "station_files", station_csv.skipped_files(files)
    )
    return station_csv.read_values(files).drop("file_name")


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the landed archives and return the deduplicated readings with clipped values."""
    warehouse = Warehouse.scratch(spark)
    bronze_jobs.merge_archives(Inputs(spark, folder), warehouse)
    return bronze_jobs.write_clipped_readings(warehouse)


def bronze_hourly(spark: SparkSession, folder: str, now: datetime = AS_OF) -> DataFrame:
    """Build an hourly grid of flags and clipped values per station, from the history start date until tomorrow."""
    return bronze_jobs.write_hourly_grid(
        Layers.of(spark, folder).readings, Warehouse.scratch(spark), now
    )


def silver_weather_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Build cleaned hourly weather directly from the station CSV files, sourcing each column from one file."""
    return silver.build_weather_from_files(
        Inputs(spark, folder).station_files, Warehouse.scratch(spark)
    )


def silver_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the water samples from all yearly lab files into a common schema."""
    return silver.build_samples(
        Inputs(spark, folder).lab_files, Warehouse.scratch(spark)
    )
