"""Prediction table jobs: legacy log migration, scoring, rain correction and backfill."""

import logging
from dataclasses import dataclass
from datetime import datetime
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bathecast.catalog import BACKFILL_DAYS
from bathecast.functions.times import timestamp_ntz_literal
from bathecast.models import saved
from bathecast.models.supplied import SuppliedModel
from bathecast.operators import keyed
from bathecast.operators.joins import prevent_broadcast
from bathecast.plans import predictions, replay
from bathecast.plans.features import get_all_feature_days, build_site_features
from bathecast.plans.predictions import (
    PREDICTION_COLUMNS,
    PREDICTION_KEY,
    RAIN_OVERRIDE_MM,
    TARGET,
)
from bathecast.plans.sites import filter_in_season_on, get_recent_days
from bathecast.runtime import checkpoint, run_concurrently
from bathecast.sources.inputs import Inputs
from bathecast.sources.table import Table
from bathecast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_STORED_COLUMNS = (*PREDICTION_COLUMNS, "row_seq", "rain_mm_day")


def load_or_create_predictions(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Load the prediction table, initializing it from the legacy prediction log if it does not exist."""
    if warehouse.predictions.exists():
        return warehouse.predictions.read()
    _, predictions_df = run_concurrently(
        warehouse.spark,
        lambda: warehouse.set_aside(
            "prediction_log", predictions.find_invalid_log_rows(inputs.prediction_log)
        ),
        lambda: warehouse.predictions.replace(
            predictions.predictions_from_log(inputs.prediction_log)
        ),
    )
    return predictions_df


def score(
    features: DataFrame,
    sites: DataFrame,
    models: DataFrame,
    warehouse: Warehouse,
    horizon_days: int = 1,
) -> DataFrame:
    """Score daily features with each site's saved model, and record sites without a usable model as rejects."""
    scores_df = saved.score(features, models, horizon_days)
    warehouse.set_aside("site_models", saved.find_unscorable_sites(sites, models))
    return scores_df


def upsert_predictions(
    new_predictions: DataFrame,
    sites: DataFrame,
    rain: DataFrame,
    warehouse: Warehouse,
    *,
    append_only: bool = False,
    only_these_sites: bool = False,
    only_periods: Column | None = None,
    rain_limit_mm: float = RAIN_OVERRIDE_MM,
    table: Table | None = None,
) -> DataFrame:
    """Upsert new predictions into an existing table and apply the rain override in one atomic write.

    Returns the rows in scope, with new ones flagged ``is_new``. ``append_only`` retains existing rows with
    the same key. With ``only_these_sites``, rows for other sites are neither corrected nor returned.
    The same applies to rows outside ``only_periods``, which must cover all new predictions. ``table``
    defaults to the main prediction table.
    """
    table = table or warehouse.predictions
    if only_these_sites:
        pruned_df = table.read_near(sites, only_periods)
        existing_df = pruned_df.join(sites, "site_id", "left_semi")
        other_sites_df = pruned_df.join(sites, "site_id", "left_anti")
    else:
        existing_df = table.read(where=only_periods)
        other_sites_df = None
    if not append_only:
        existing_df = keyed.anti_join(existing_df, new_predictions, PREDICTION_KEY)
    merged_df = keyed.union_with_new_flag(existing_df, new_predictions, "is_new")
    corrected_df = checkpoint(
        predictions.with_rain_override(merged_df, sites, rain, rain_limit_mm)
    )
    n_new, n_flipped = corrected_df.agg(
        F.count_if("is_new"), F.count_if("flipped")
    ).first()
    log.info("Predictions: %d new, %d turned unsafe by rain.", n_new, n_flipped)
    _overwrite_changed_partitions(
        table, corrected_df, F.col("is_new") | F.col("revised"), other_sites_df
    )
    return corrected_df


def predict_with_model(
    model: SuppliedModel,
    features: DataFrame,
    sites: DataFrame,
    rain: DataFrame,
    warehouse: Warehouse,
    horizon_days: int = 1,
) -> DataFrame:
    """Score all daily features with a user-supplied model and return the scores.

    Each site's latest prediction is upserted into the model's own table, which is then corrected for ``rain``.
    Rows with a null score are written to ``rejects/unscored_by_<name>`` and never stored as predictions.
    """
    scores_df = checkpoint(model.score(features, horizon_days))
    table = warehouse.own_predictions(model.name)
    unscored_df = scores_df.filter(F.isnull("score")).select(
        "site_id", "feature_date", F.lit("no score").alias("reason")
    )

    def upsert_latest() -> None:
        latest_df = predictions.predictions_from_scores(
            keyed.deduplicate_by_key(
                scores_df.dropna(subset="score"), ["site_id"], ["feature_date"]
            )
        )
        if not table.exists():
            table.replace(
                latest_df.selectExpr(
                    "*", "bigint(null) AS row_seq", "double(null) AS rain_mm_day"
                ).limit(0)
            )
        upsert_predictions(checkpoint(latest_df), sites, rain, warehouse, table=table)

    rejects_name = f"unscored_by_{quote(model.name, safe='')}"
    run_concurrently(
        warehouse.spark,
        upsert_latest,
        lambda: warehouse.set_aside(rejects_name, unscored_df),
    )
    return scores_df


def apply_rain_correction(
    sites: DataFrame, rain: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Apply the rain override to the existing prediction table and return all rows with a ``flipped`` flag."""
    corrected_df = checkpoint(
        predictions.with_rain_override(warehouse.predictions.read(), sites, rain)
    )
    log.info(
        "Predictions: %d turned unsafe by rain.", corrected_df.filter("flipped").count()
    )
    _overwrite_changed_partitions(warehouse.predictions, corrected_df, F.col("revised"))
    return corrected_df


def replay_history(
    deliveries: DataFrame,
    sites: DataFrame,
    river_features: DataFrame,
    models: DataFrame,
    warehouse: Warehouse,
    since: datetime | None = None,
) -> DataFrame:
    """Upsert the point-in-time predictions that hourly refreshes would have made for ``sites`` while in season.

    The prediction table must already exist. ``deliveries`` is read several times, so it should be backed by a
    checkpoint. Days that closed at or before ``since`` are not rescored. Returns the sites' predictions.
    """
    days_df = replay.predicted_days(deliveries)
    if since is not None:
        days_df = days_df.filter(
            F.col("closed").isNull() | (F.col("closed") > timestamp_ntz_literal(since))
        )
    weather_df = checkpoint(replay.domain_weather_as_known(deliveries, days_df))
    features_df = build_site_features(
        get_all_feature_days(sites, weather_df), weather_df, river_features
    )
    scores_df = saved.score(
        filter_in_season_on(features_df.join(sites, "site_id"), F.col("date")), models
    )
    rain_df = replay.rain_totals(replay.rain_as_known(deliveries))
    return upsert_predictions(
        checkpoint(predictions.predictions_from_scores(scores_df)),
        sites,
        rain_df,
        warehouse,
        only_these_sites=True,
    )


def _overwrite_changed_partitions(
    table: Table,
    df: DataFrame,
    is_changed: Column,
    unchanged_df: DataFrame | None = None,
) -> None:
    """Overwrite only the partitions that contain a changed row."""
    output_df = df.select(*_STORED_COLUMNS)
    if unchanged_df is not None:
        output_df = output_df.unionByName(unchanged_df)
    table.replace(output_df, table.partitions_of(df.filter(is_changed)))


@dataclass(frozen=True)
class BackfillResult:
    """The full prediction table with each row's ``action``, and the site-days that still have no prediction."""

    table: DataFrame
    skipped_days: DataFrame


def backfill(
    features: DataFrame,
    models: DataFrame,
    inputs: Inputs,
    warehouse: Warehouse,
    now: datetime,
    *,
    days: int = BACKFILL_DAYS,
    horizon_days: int = 1,
    overwrite: bool = False,
    dry_run: bool = False,
) -> BackfillResult:
    """Backfill each site's missing predictions for the last ``days`` days, or rescore every day with ``overwrite``.

    The rain override is not applied. A dry run returns the same result without writing anything.
    """
    expected_keys_df = get_recent_days(inputs.sites, now, days).select(
        "site_id", F.lit(TARGET).alias("target"), F.col("date").alias("prediction_date")
    )
    feature_days_df = expected_keys_df.select(
        "site_id", F.date_sub("prediction_date", horizon_days).alias("date")
    )
    scores_df = saved.score(
        features.join(
            prevent_broadcast(feature_days_df), ["site_id", "date"], "left_semi"
        ),
        models,
        horizon_days,
    )

    use_legacy_log = dry_run and not warehouse.predictions.exists()
    existing_df = (
        checkpoint(predictions.predictions_from_log(inputs.prediction_log))
        if use_legacy_log
        else load_or_create_predictions(inputs, warehouse)
    )
    updates_df = predictions.predictions_from_scores(scores_df)
    updates_df = checkpoint(
        updates_df
        if overwrite
        else keyed.anti_join(updates_df, existing_df, PREDICTION_KEY)
    )
    merged_df = checkpoint(keyed.upsert_by_key(existing_df, updates_df, PREDICTION_KEY))
    if not dry_run:
        _overwrite_changed_partitions(
            warehouse.predictions, merged_df, F.col("action") != "kept"
        )

    skipped_df = keyed.anti_join(expected_keys_df, merged_df, PREDICTION_KEY)
    action_counts = dict(merged_df.groupBy("action").count().collect())
    log.info(
        "Prediction backfill: %s, %d in all, %d days skipped.",
        action_counts,
        sum(action_counts.values()),
        skipped_df.count(),
    )
    return BackfillResult(merged_df, skipped_df)
