"""Helpers for writing test input tables. Columns omitted from a row are null."""

import io
import zipfile
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from bathecast.sources import schemas

SCHEMAS = {
    "bathing_sites": schemas.SITES,
    "weather_readings": schemas.READINGS,
    "weather_archives": schemas.ARCHIVES,
    "archive_listings": schemas.LISTINGS,
    "station_files": schemas.STATION_FILES,
    "lab_files": schemas.LAB_FILES,
    "river_readings": schemas.RIVER_READINGS,
    "forecast_payloads": schemas.FORECAST_PAYLOADS,
    "prediction_log": schemas.PREDICTION_LOG,
    "model_registry": schemas.MODEL_REGISTRY,
    "saved_models": schemas.SAVED_MODELS,
}

_MODEL_FEATURES_TYPE = (
    "struct(feature varchar, median double, mean double, std double, coef double)[]"
)


def write_table(path: Path, table_name: str, rows: Sequence[Mapping]) -> None:
    schema_ddl = (
        SCHEMAS[table_name]
        .replace("timestamp_ntz", "timestamp")
        .replace(schemas.MODEL_TERMS, _MODEL_FEATURES_TYPE)
    )
    empty_table = (
        duckdb.connect()
        .execute(f"CREATE TABLE empty ({schema_ddl})")
        .sql("FROM empty")
        .to_arrow_table()
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), empty_table.schema), path)


def write_inputs(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables to ``folder`` and return its path. Tables not provided are written empty."""
    for table_name in SCHEMAS:
        write_table(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def make_reading_row(
    seq: int, station: str | None, category: str, hour: datetime, **values
) -> dict:
    """Build a raw station reading that landed 65 minutes after its measurement timestamp."""
    return {
        "ingest_seq": seq,
        "landed_at_utc": hour + timedelta(minutes=65),
        "category": category,
        "stations_id": station,
        "mess_datum": f"{hour:%Y%m%d%H}",
        **values,
    }


def make_zip_bytes(members: Mapping[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text.encode("latin-1"))
    return buffer.getvalue()
