"""Readers for the raw, uncleaned data in the landing folder."""

from copy import copy
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from bathecast.runtime import checkpoint, create_small_dataframe
from bathecast.session import configure_task_sizes
from bathecast.sources import landed_files, schemas
from bathecast.sources.filesystem import Folder
from bathecast.sources.landed_files import read_files
from bathecast.sources.ledger import TRACKING_COLUMNS, InputSelection
from bathecast.sources.river_csv import RiverExports


class Inputs:
    """The raw input tables in a folder, each stored as ``<table>.parquet``.

    Tables of file contents can also be provided as a ``<table>/`` folder of raw files::

        weather_archives/<category>/<recent, historical or root>/<name>.zip
        station_files/<station_id>/<name>.csv
        lab_files/<site_id>/<name>.csv
        river_readings/<site_id, unless the file has that column>/<name>.csv
        forecast_payloads/<site_id>/<next_day or backfill>/<name>.json
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = configure_task_sizes(spark)
        self.folder = str(folder)

    @cached_property
    def sites(self) -> DataFrame:
        return self._table("bathing_sites", schemas.SITES)

    @cached_property
    def readings(self) -> DataFrame:
        return self._earlier_results("weather_readings", schemas.READINGS)

    @cached_property
    def archives(self) -> DataFrame:
        if folder := self._loose_files("weather_archives"):
            return landed_files.as_archives(read_files(self.spark, folder))
        return self._table("weather_archives", schemas.ARCHIVES)

    @cached_property
    def listings(self) -> DataFrame:
        return self._table("archive_listings", schemas.LISTINGS)

    @cached_property
    def station_files(self) -> DataFrame:
        if folder := self._loose_files("station_files"):
            return landed_files.to_text_files(
                read_files(self.spark, folder), owner="station_id"
            )
        return self._table("station_files", schemas.STATION_FILES)

    @cached_property
    def lab_files(self) -> DataFrame:
        if folder := self._loose_files("lab_files"):
            return landed_files.to_text_files(
                read_files(self.spark, folder), owner="site_id"
            )
        return self._table("lab_files", schemas.LAB_FILES)

    @cached_property
    def river_exports(self) -> RiverExports | None:
        """The river export files, or None if the river readings are not provided as raw files."""
        folder = self._loose_files("river_readings")
        return RiverExports(self.spark, folder) if folder else None

    @cached_property
    def river_readings(self) -> DataFrame:
        if self.river_exports:
            return self.river_exports.lines()
        return self._table("river_readings", schemas.RIVER_READINGS)

    @cached_property
    def forecast_payloads(self) -> DataFrame:
        if folder := self._loose_files("forecast_payloads"):
            return landed_files.as_payloads(read_files(self.spark, folder))
        return self._table("forecast_payloads", schemas.FORECAST_PAYLOADS)

    @cached_property
    def prediction_log(self) -> DataFrame:
        return self._earlier_results("prediction_log", schemas.PREDICTION_LOG)

    @cached_property
    def model_registry(self) -> DataFrame:
        return self._earlier_results("model_registry", schemas.MODEL_REGISTRY)

    @cached_property
    def saved_models(self) -> DataFrame:
        return self._earlier_results("saved_models", schemas.SAVED_MODELS)

    def with_exports_parsed(self) -> "Inputs":
        """Return these inputs with any river exports parsed and checkpointed, to avoid reparsing on each read."""
        if not self.river_exports:
            return self
        parsed = copy(self)
        parsed.river_readings = checkpoint(self.river_readings)
        return parsed

    def files_of(self, *names: str) -> DataFrame:
        """Return tracking columns for the given tables' files without opening them. Missing tables are skipped."""
        existing = set(Folder(self.spark, self.folder).names()) & {
            *names,
            *(f"{name}.parquet" for name in names),
        }
        paths = (f"{self.folder}/{name}" for name in sorted(existing))
        return read_files(self.spark, *paths, skip_empty=True).select(*TRACKING_COLUMNS)

    def version_of(self, *names: str) -> int:
        """Return a fingerprint that changes whenever a file in the given tables changes."""
        return (
            self.files_of(*names)
            .selectExpr("bit_xor(xxhash64(input_key, delivery))")
            .first()[0]
        )

    def readings_in(self, selection: InputSelection) -> DataFrame:
        """Load weather readings from the selected files without opening the others."""
        if not Folder(self.spark, self.folder).has("weather_readings.parquet"):
            return self.readings
        return selection.narrow(
            landed_files.with_file_tracking_columns(self.readings)
        ).drop(*TRACKING_COLUMNS)

    def river_lines_in(self, selection: InputSelection) -> DataFrame:
        """Load river readings and their ``input_key`` from the selected files without opening the others."""
        if folder := self._loose_files("river_readings"):
            exports = RiverExports(self.spark, folder, selection)
            return exports.lines_of(exports.files.filter("reason IS NULL"))
        lines = self._table("river_readings", schemas.RIVER_READINGS)
        return selection.narrow(landed_files.with_file_tracking_columns(lines)).select(
            *lines.columns, "input_key"
        )

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    def _earlier_results(self, name: str, schema: str) -> DataFrame:
        """Read a table, or return an empty DataFrame if it doesn't exist yet, as in a new installation."""
        if Folder(self.spark, self.folder).has(f"{name}.parquet"):
            return self._table(name, schema)
        return create_small_dataframe(self.spark, [], schema)

    def _loose_files(self, name: str) -> str | None:
        return (
            f"{self.folder}/{name}"
            if Folder(self.spark, self.folder).has(name)
            else None
        )
