"""Define the lineage from raw inputs to derived tables, without writing any tables."""

from collections.abc import Sequence
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bathecast.catalog import BACKFILL_DAYS, CATEGORIES
from bathecast.plans import (
    daily_weather,
    features,
    forecasts,
    labels,
    predictions,
    readings,
    river,
    site_hours,
)
from bathecast.plans.sites import get_recent_days
from bathecast.runtime import checkpoint, run_concurrently
from bathecast.sources import lab_csv
from bathecast.sources.inputs import Inputs


class Layers:
    """Derived tables for one input folder, for queries that do not need a warehouse.

    All tables are lazily evaluated except the small daily tables that downstream plans read twice.
    Those are checkpointed so that the raw readings are aggregated only once.
    """

    def __init__(self, inputs: Inputs) -> None:
        self.inputs = inputs

    @classmethod
    def of(cls, spark: SparkSession, folder: str) -> "Layers":
        return cls(Inputs(spark, folder))

    @property
    def sites(self) -> DataFrame:
        return self.inputs.sites

    @cached_property
    def readings(self) -> DataFrame:
        return readings.to_keyed_readings(
            readings.with_joined_lines(self.inputs.readings)
        )

    def weather(self, categories: Sequence[str] = CATEGORIES) -> DataFrame:
        """Return cleaned hourly weather. Selecting fewer categories reduces the rows and columns scanned."""
        return readings.filter_hourly_weather(
            readings.build_clean_hours(self.readings, categories, bulk=True)
        )

    @cached_property
    def weather_days(self) -> DataFrame:
        return daily_weather.summarize_readings(self.readings)

    @cached_property
    def complete_day_rain(self) -> DataFrame:
        daily_stats = daily_weather.summarize_readings(
            self.readings, ["precipitation"], bulk=True
        )
        return daily_weather.complete_day_rain(daily_stats)

    @cached_property
    def domain_weather(self) -> DataFrame:
        return checkpoint(daily_weather.domain_weather(self._feature_days))

    @cached_property
    def all_weather_features(self) -> DataFrame:
        return checkpoint(daily_weather.all_weather_features(self._feature_days))

    @cached_property
    def domain_river(self) -> DataFrame:
        return checkpoint(
            river.domain_river(
                river.compute_daily_means(self.inputs.river_readings, self.sites)
            )
        )

    @cached_property
    def samples(self) -> DataFrame:
        return lab_csv.read_samples(self.inputs.lab_files)

    @cached_property
    def labels(self) -> DataFrame:
        return checkpoint(labels.build_daily_labels(self.samples))

    @cached_property
    def river_series(self) -> DataFrame:
        return river.river_series(self.inputs.river_readings)

    def site_days(self, weather: DataFrame) -> DataFrame:
        return site_hours.site_days(
            self.sites, weather, self.river_series, self.samples
        )

    def domain_features(self) -> DataFrame:
        """Return the warning model's features for every site and day."""
        weather, rivers = self._feature_blocks(domain_only=True)
        return features.build_site_features(
            features.get_all_feature_days(self.sites, weather), weather, rivers
        )

    def daily_features(self) -> DataFrame:
        """Return all features for every site and day, with one column per feature."""
        weather, rivers = self._feature_blocks(domain_only=False)
        return features.build_site_features(
            features.get_all_feature_days(self.sites, weather), weather, rivers
        )

    def recent_domain_features(
        self, now: datetime, days: int = BACKFILL_DAYS, horizon_days: int = 1
    ) -> DataFrame:
        """Return the features the warning model needs to predict the last ``days`` days for each site."""
        feature_days = get_recent_days(self.sites, now, days).withColumn(
            "date", F.date_sub("date", horizon_days)
        )
        return features.build_site_features(
            feature_days, *self._feature_blocks(domain_only=True)
        )

    def latest_features(self, *, domain_only: bool = False) -> DataFrame:
        """Return the features for each site's latest date."""
        weather, rivers = self._feature_blocks(domain_only)
        return features.build_latest_site_features(self.sites, weather, rivers)

    def training_dataset(self, *, domain_only: bool = False) -> DataFrame:
        """Join labels to the previous day's features, looking up only the required dates."""
        feature_tables, daily_labels = run_concurrently(
            self.inputs.spark,
            lambda: self._feature_blocks(domain_only),
            lambda: self.labels,
        )
        site_features = features.build_sparse_site_features(
            features.get_label_days_with_stations(self.sites, daily_labels),
            *feature_tables
        )
        return checkpoint(features.training_dataset(daily_labels, site_features))

    @cached_property
    def forecasts(self) -> DataFrame:
        latest = forecasts.get_latest_forecasts(
            forecasts.of_kind(self.inputs.forecast_payloads, "next_day")
        )
        return latest.select(*forecasts.FORECAST_COLUMNS)

    @cached_property
    def predictions(self) -> DataFrame:
        return predictions.predictions_from_log(self.inputs.prediction_log)

    @cached_property
    def _feature_days(self) -> DataFrame:
        return daily_weather.summarize_readings(self.readings, bulk=True)

    def _feature_blocks(self, domain_only: bool) -> list[DataFrame]:
        return run_concurrently(
            self.inputs.spark,
            lambda: self.domain_weather if domain_only else self.all_weather_features,
            lambda: self.domain_river,
        )
