"""A stream that maintains daily rain, sunshine and temperature aggregates per station."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from bathecast.jobs.current import refresh_days
from bathecast.sources import schemas
from bathecast.sources.warehouse import Warehouse
from bathecast.streaming.landing import Landing
from bathecast.streaming.upserts import upsert_readings


def upsert_daily_weather(batch_df: DataFrame, warehouse: Warehouse) -> None:
    """Upsert landed readings, then recompute the daily aggregates of the changed periods from the raw table."""
    upsert_readings(batch_df, warehouse)
    refresh_days(warehouse)


def start_daily_weather_stream(
    landing: Landing, warehouse: Warehouse
) -> StreamingQuery:
    """Start a stream that updates the raw and daily weather tables from landed station readings."""
    return landing.follow(
        "daily_weather",
        schemas.READINGS,
        warehouse,
        lambda batch_df: upsert_daily_weather(batch_df, warehouse),
    )
