"""The warehouse layout: all output tables that the jobs maintain."""

import logging
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bathecast.session import configure_task_sizes
from bathecast.sources.filesystem import Folder, create_temporary_folder
from bathecast.sources.ledger import Ledger
from bathecast.sources.notes import MetadataLog
from bathecast.sources.table import PartitionField, Partitions, Table

log = logging.getLogger(__name__)

# SQL templates that truncate a date to the start of its period.
PERIOD_EXPRESSIONS = {
    "month": "trunc({day}, 'month')",
    "week": "trunc({day}, 'week')",
    "day": "{day}",
}
NUM_BUCKETS = 16


def build_period_filter(partitions: Collection[str]) -> Column:
    """Build a filter on these partitions' periods, across all buckets, for any table partitioned by period."""
    return F.col("period").isin(*{name.partition("/")[0] for name in partitions})


class Warehouse:
    """The tables under one root folder.

    Merge targets are partitioned by ``period`` and hashed into ``buckets`` by station or site. A merge
    rewrites only the changed partitions. Use a shorter period and more buckets for larger numbers of
    sites. Both settings must stay fixed for the lifetime of the warehouse.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        period: str = "month",
        buckets: int = NUM_BUCKETS,
    ) -> None:
        self.spark = configure_task_sizes(spark)
        self.folder = folder = str(folder)
        self._period = period
        category = PartitionField("of_category", "category", "category")

        def table(name: str, *levels: PartitionField, compact: bool = True) -> Table:
            return Table(spark, f"{folder}/{name}", *levels, compact=compact)

        def bucket(key: str) -> list[PartitionField]:
            return (
                [PartitionField("bucket", key, f"pmod(xxhash64({key}), {buckets})")]
                if buckets > 1
                else []
            )

        def by_period(time_column: str, key: str) -> list[PartitionField]:
            return [
                PartitionField("period", time_column, self.period_start(time_column)),
                *bucket(key),
            ]

        reading_levels = by_period("ts", "station_id")
        self.raw_readings = table("bronze/raw_readings", *reading_levels)
        self.deliveries = table(
            "bronze/deliveries", *by_period("refresh", "station_id")
        )
        self.clipped_readings = table(
            "bronze/clipped_readings", category, *reading_levels, compact=False
        )
        self.history_starts = table("bronze/history_starts")
        self.file_audit = table("bronze/file_audit")
        self.hourly_grid = table("bronze/hourly_grid")
        self.column_profile = table("bronze/column_profile")

        self.clean_readings = table("silver/clean_readings", category, compact=False)
        self.weather = table("silver/weather")
        self.file_weather = table("silver/file_weather")
        self.weather_days = table(
            "silver/weather_days", *by_period("date", "station_id")
        )
        self.station_periods = table("silver/station_periods", *bucket("station_id"))
        self.samples = table("silver/samples", *bucket("site_id"))
        self.river_exports = table("silver/river_exports")
        self.river_sizes = table("silver/river_sizes")
        self.river_days = table("silver/river_days", *by_period("date", "site_id"))
        self.input_river_days = table(
            "silver/input_river_days", *by_period("date", "site_id")
        )
        self.river_sources = table("silver/river_sources")
        self.river_series = table("silver/river_series")

        self.site_hours = table("gold/site_hours")
        self.masterdata = table("gold/masterdata")
        self.features = table("gold/features")
        self.labels = table("gold/labels")
        self.training_dataset = table("gold/training_dataset")
        self.forecasts = table(
            "gold/forecasts", *by_period("weather_time_local", "site_id")
        )
        self.forecast_versions = table("gold/forecast_versions")
        self._prediction_levels = by_period("prediction_date", "site_id")
        self.predictions = table("gold/predictions", *self._prediction_levels)
        self.corrected_sites = table("gold/corrected_sites")
        self.current_predictions = table("gold/current_predictions", *bucket("site_id"))
        self.outlook = table("gold/outlook", *bucket("site_id"))
        self.pages = table("gold/pages")

        self.site_models = table("models/site_models")
        self.model_registry = table("models/registry")
        self.warning_model = table("models/warning/model")
        self.warning_backtest = table("models/warning/backtest")
        self.warning_report = table("models/warning/report")
        self.warning_coefficients = table("models/warning/coefficients")
        self.comparison_results = table("models/comparison/results")
        self.best_candidate = table("models/comparison/best_candidate")
        self.importances = table("models/comparison/importances")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared folder for the lifetime of the application.

        All sites are loaded at once, so bucketing would only produce smaller files.
        """
        return cls(spark, create_temporary_folder(spark), buckets=1)

    def rejects(self, name: str) -> Table:
        """Return the table of a job's rejected input."""
        return Table(self.spark, f"{self.folder}/rejects/{name}")

    def query_result(self, name: str) -> Table:
        """Return the table holding the latest result of a named query."""
        return Table(self.spark, f"{self.folder}/queries/{name}")

    def own_predictions(self, model_name: str) -> Table:
        """Return the prediction table for a user-supplied model."""
        path = f"{self.folder}/gold/own_predictions/of_{quote(model_name, safe='')}"
        return Table(self.spark, path, *self._prediction_levels)

    def ledger(self, name: str) -> Ledger:
        """Return the ledger of inputs that a job has ingested."""
        return Ledger(Table(self.spark, f"{self.folder}/ledgers/{name}"))

    def progress(self, name: str) -> MetadataLog:
        """Return the metadata log that tracks a step's progress."""
        return MetadataLog(self.spark, f"{self.folder}/progress/{name}")

    def period_start(self, time_expr: str) -> str:
        """Return an SQL expression that truncates a date or timestamp to the first day of its period."""
        return PERIOD_EXPRESSIONS[self._period].format(day=f"cast({time_expr} as date)")

    @contextmanager
    def changes(self, source: Table, step: str) -> Iterator[Partitions]:
        """Yield the partitions of ``source`` changed since ``step`` last completed, and commit progress on success."""
        progress = self.progress(step)
        last_commit = progress.latest()
        version, changed = source.changes_since(
            last_commit["version"] if last_commit else 0
        )
        yield changed
        if not last_commit or last_commit["version"] != version:
            progress.publish(last_commit, version=version)

    def set_aside(
        self, name: str, rejected_df: DataFrame, among: DataFrame | None = None
    ) -> dict[str, int]:
        """Quarantine rejected input, then log and return the counts of all stored rejects by ``reason``.

        ``rejected_df`` overwrites the previous rejects. If ``among`` lists the inputs that were checked, only their
        rejects are replaced, by ``input_key``. This avoids duplicates and clears the rejects of corrected files.
        If those inputs have neither new nor previous rejects, the table is not rewritten.
        """
        table = self.rejects(name)
        if among is None or not table.exists():
            stored_df = table.replace(rejected_df)
        else:
            stored_df = table.read()
            previous_df = stored_df.join(among, "input_key", "left_semi")
            if (
                not rejected_df.select("input_key")
                .union(previous_df.select("input_key"))
                .isEmpty()
            ):
                stored_df = table.replace_groups(rejected_df, among, ["input_key"])
        counts = dict(stored_df.groupBy("reason").count().collect())
        if counts:
            log.info("Set aside in rejects/%s: %s", name, counts)
        return counts

    def superseded_folders(self) -> list[str]:
        """List the folders superseded by later writes, across all tables."""
        tables = [table for table in vars(self).values() if isinstance(table, Table)]
        levels_by_parent = {
            "rejects": [],
            "queries": [],
            "ledgers": [],
            "gold/own_predictions": self._prediction_levels,
        }
        for parent, levels in levels_by_parent.items():
            path = f"{self.folder}/{parent}"
            tables += (
                Table(self.spark, f"{path}/{name}", *levels)
                for name in Folder(self.spark, path).names()
            )
        return [folder for table in tables for folder in table.superseded_folders()]
