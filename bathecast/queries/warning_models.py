"""Queries for training, backtesting and versioning the warning models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from bathecast.catalog import DOMAIN_FEATURES
from bathecast.jobs import training
from bathecast.models import preparation, registry, site_models, warning
from bathecast.plans.features import DAY_KEY
from bathecast.plans.layers import Layers
from bathecast.queries import AS_OF
from bathecast.sources.inputs import Inputs
from bathecast.sources.warehouse import Warehouse


def _load_examples(spark: SparkSession, folder: str) -> DataFrame:
    return warning.examples(Layers.of(spark, folder).training_dataset(domain_only=True))


def standardized_features(spark: SparkSession, folder: str) -> DataFrame:
    """Impute and standardize the warning model's features for every labelled day."""
    return preparation.standardize_features(
        _load_examples(spark, folder), DOMAIN_FEATURES, DAY_KEY
    )


def approx_feature_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the warning model's imputation medians in a single pass."""
    return preparation.estimate_medians(_load_examples(spark, folder), DOMAIN_FEATURES)


def train_warning_model(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Train a warning model on all sites, save and register it, and score every labelled day."""
    layers = Layers.of(spark, folder)
    dataset = layers.training_dataset(domain_only=True)
    return training.train_warning_model(
        dataset, layers.inputs, Warehouse.scratch(spark), now
    )


def train_site_warning_models(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Train and save one warning model per site, and score every labelled day with its site's model."""
    layers = Layers.of(spark, folder)
    dataset = layers.training_dataset(domain_only=True)
    models = training.train_site_models(
        dataset, layers.sites, layers.inputs, Warehouse.scratch(spark), now
    )
    return site_models.scored_examples(warning.examples(dataset), models)


def leave_one_year_out(spark: SparkSession, folder: str) -> DataFrame:
    """Return each labelled day's probability from leave-one-year-out cross-validation and from the final model."""
    examples = _load_examples(spark, folder)
    backtest = warning.backtest(examples, warning.fit(examples, leave_years_out=True))
    training.write_backtest(backtest, Warehouse.scratch(spark))
    return backtest


def warning_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report backtest metrics from 2025 onward: discrimination, calibration, true positives and false positives."""
    examples = _load_examples(spark, folder)
    return warning.report(
        warning.backtest(examples, warning.fit(examples, leave_years_out=True))
    )


def rank_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the warning model's features by descending importance."""
    return warning.ranked_coefficients(
        spark, warning.fit(_load_examples(spark, folder)).get(warning.ALL_YEARS)
    )


def stale_models(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each site's model is missing, of the wrong type or older than its labels."""
    layers = Layers.of(spark, folder)
    return registry.check_model_staleness(
        layers.sites, layers.labels, layers.inputs.saved_models
    )


def latest_model_version(spark: SparkSession, folder: str) -> DataFrame:
    """Return each site's latest registered model version and next training run number."""
    return registry.get_latest_versions(Inputs(spark, folder).model_registry)
