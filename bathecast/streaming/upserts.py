"""Streaming upserts into the raw readings and forecast tables."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from bathecast.jobs import forecasts
from bathecast.jobs.bronze import merge_triaged
from bathecast.plans import bronze
from bathecast.plans.readings import READING_KEY, to_keyed_readings
from bathecast.sources import landed_files, schemas
from bathecast.sources.warehouse import Warehouse
from bathecast.streaming.landing import Landing


def upsert_readings(batch_df: DataFrame, warehouse: Warehouse) -> None:
    """Upsert landed station readings into the raw table."""
    warehouse.raw_readings.upsert(
        bronze.get_stored_versions(to_keyed_readings(batch_df)),
        READING_KEY,
        bronze.PRECEDENCE,
    )


def start_readings_stream(landing: Landing, warehouse: Warehouse) -> StreamingQuery:
    """Stream landed station readings into the raw table."""
    return landing.follow(
        "readings",
        schemas.READINGS,
        warehouse,
        lambda batch_df: upsert_readings(batch_df, warehouse),
    )


def start_archives_stream(landing: Landing, warehouse: Warehouse) -> StreamingQuery:
    """Stream landed archives from any station into the raw table. Invalid archives go to the rejects table."""

    def merge_batch(batch_df: DataFrame) -> None:
        merge_triaged(
            bronze.classify_archives_for_all_stations(batch_df),
            warehouse,
            "streamed_archives",
        )

    return landing.follow(
        "archives", schemas.ARCHIVES, warehouse, merge_batch, landed_files.as_archives
    )


def start_forecasts_stream(landing: Landing, warehouse: Warehouse) -> StreamingQuery:
    """Stream landed payloads into the forecast table. Invalid payloads go to the rejects table."""

    def merge_batch(batch_df: DataFrame) -> None:
        forecasts.merge(batch_df, warehouse, "streamed_payloads")

    return landing.follow(
        "forecasts",
        schemas.FORECAST_PAYLOADS,
        warehouse,
        merge_batch,
        landed_files.as_payloads,
    )
