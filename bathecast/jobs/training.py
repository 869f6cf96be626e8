"""Train models and persist them with their versions and reports."""

import logging
import uuid
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bathecast.catalog import ECOLI_LIMIT
from bathecast.models import comparison, registry, shared, site_models, warning
from bathecast.models.classifiers import (
    CANDIDATES,
    MAX_FOREST_ROWS,
    RECORD_SCHEMA,
    Classifier,
)
from bathecast.models.importance import permutation_importances
from bathecast.models.splits import (
    DEFAULT_WEIGHTS,
    ClassWeights,
    Split,
    chronological_split,
)
from bathecast.models.warning import (
    ALL_YEARS,
    DEFAULT_SETTINGS,
    WarningModel,
    WarningSettings,
)
from bathecast.operators import keyed
from bathecast.plans.labels import compute_class_weights
from bathecast.runtime import checkpoint, run_concurrently, create_small_dataframe
from bathecast.sources.inputs import Inputs
from bathecast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Sentinel site ID used to register the model shared by all sites.
ALL_SITES = "*"


def load_site_models(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Load per-site models from the warehouse, falling back to previously saved models if the table is missing."""
    return (
        warehouse.site_models.read()
        if warehouse.site_models.exists()
        else inputs.saved_models
    )


def load_model_registry(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Load all registered training runs, including those that predate the warehouse."""
    table = warehouse.model_registry
    return (
        inputs.model_registry.unionByName(table.read())
        if table.exists()
        else inputs.model_registry
    )


def _register_models(models: DataFrame, inputs: Inputs, warehouse: Warehouse) -> None:
    missing_entries = checkpoint(
        registry.find_missing_entries(models, load_model_registry(inputs, warehouse))
    )
    if not missing_entries.isEmpty():
        warehouse.model_registry.append(missing_entries)


def train_warning_model(
    dataset: DataFrame,
    inputs: Inputs,
    warehouse: Warehouse,
    now: datetime,
    settings: WarningSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train the shared warning model, save it with its version, backtest and reports, and return the scored days.

    If either class is missing from the labels, nothing is written and the existing model is kept.
    """
    examples = checkpoint(warning.examples(dataset, settings))
    models = warning.fit(examples, settings, leave_years_out=True)
    model = models.get(ALL_YEARS)
    if model is None:
        log.warning(
            "No warning model was trained: the labelled days don't hold both classes."
        )
        return warning.scored_examples(examples, None)

    def save_model() -> None:
        row_count, max_date = examples.agg(
            F.count("*"), F.max("date").cast("string")
        ).first()
        metadata = {
            "site_id": F.lit(ALL_SITES),
            **settings.metadata(),
            "training_row_count": F.lit(row_count).cast("bigint"),
            "training_max_date": F.lit(max_date),
        }
        model_df = model.to_table(warehouse.spark).withColumns(metadata)
        versioned_df = registry.with_next_version(
            model_df, load_model_registry(inputs, warehouse), now
        )
        _register_models(
            warehouse.warning_model.replace(versioned_df), inputs, warehouse
        )

    backtest = checkpoint(warning.backtest(examples, models))
    run_concurrently(
        warehouse.spark,
        save_model,
        lambda: write_backtest(backtest, warehouse),
        lambda: warehouse.warning_report.replace(warning.report(backtest, settings)),
        lambda: warehouse.warning_coefficients.replace(
            warning.ranked_coefficients(warehouse.spark, model)
        ),
    )
    return warning.scored_examples(examples, model, settings)


def retrain_warning_model_if_stale(
    inputs: Inputs,
    warehouse: Warehouse,
    now: datetime,
    settings: WarningSettings = DEFAULT_SETTINGS,
) -> None:
    """Train the shared warning model on the stored training table, unless it is up to date with those labels."""
    dataset = warehouse.training_dataset.read()
    if warehouse.warning_model.exists():
        model_df = warehouse.warning_model.read()
        _register_models(model_df, inputs, warehouse)
        labels = dataset.filter(settings.is_in_scope()).withColumn(
            "site_id", F.lit(ALL_SITES)
        )
        if (
            not registry.check_model_staleness(
                model_df.select("site_id"), labels, model_df
            )
            .first()
            .stale
        ):
            return
    train_warning_model(dataset, inputs, warehouse, now, settings)


def write_backtest(backtest: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write backtest results, rounding probabilities for readability."""
    rounded_columns = {
        name: F.bround(name, 3) for name in ("p_bad_loyo", "p_bad_final")
    }
    return warehouse.warning_backtest.replace(backtest.withColumns(rounded_columns))


def score_with_warning_model(
    features: DataFrame, warehouse: Warehouse, horizon_days: int = 1
) -> DataFrame:
    """Score daily features with the latest model saved by :func:`train_warning_model`."""
    record = warehouse.warning_model.read().first()
    model = WarningModel.from_row(record)
    return shared.score_with_warning_model(
        features, model, record.warning_threshold, horizon_days
    )


def train_site_models(
    dataset: DataFrame,
    sites: DataFrame,
    inputs: Inputs,
    warehouse: Warehouse,
    now: datetime,
    settings: WarningSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train, save and register a model for each site in ``dataset``, and return the new models.

    Any of ``sites`` that can't be trained are quarantined and keep their existing model.
    """
    examples = warning.examples(dataset, settings)
    fitted_models = site_models.fit(examples, settings)
    new_models = checkpoint(
        registry.with_next_version(
            fitted_models, load_model_registry(inputs, warehouse), now
        )
    )
    unchanged_models = keyed.anti_join(
        load_site_models(inputs, warehouse), new_models, ["site_id"]
    )
    all_models = unchanged_models.unionByName(new_models, allowMissingColumns=True)
    run_concurrently(
        warehouse.spark,
        lambda: _register_models(
            warehouse.site_models.replace(all_models), inputs, warehouse
        ),
        lambda: warehouse.set_aside(
            "untrainable_sites",
            site_models.untrainable_sites(sites, examples, new_models),
        ),
    )
    return new_models


def retrain_stale_models(
    sites: DataFrame,
    inputs: Inputs,
    warehouse: Warehouse,
    now: datetime,
    settings: WarningSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Retrain stale models for ``sites`` on the stored training table and return the new models."""
    labels = warehouse.labels.read().filter(settings.is_in_scope())
    staleness = registry.check_model_staleness(
        sites, labels, load_site_models(inputs, warehouse)
    )
    stale_sites = checkpoint(staleness.filter("stale").select("site_id"))
    dataset = warehouse.training_dataset.read().join(
        stale_sites, "site_id", "left_semi"
    )
    return train_site_models(dataset, stale_sites, inputs, warehouse, now, settings)


def compute_balanced_weights(
    samples: DataFrame, limit: float = ECOLI_LIMIT
) -> ClassWeights:
    """Compute class weights that balance safe and unsafe lab samples, pooled across all sites."""
    pooled_weights = dict(
        compute_class_weights(samples, limit)
        .select("safe", "pooled_weight")
        .dropna()
        .distinct()
        .collect()
    )
    if not pooled_weights:
        raise ValueError("Balanced weights need both safe and unsafe samples.")
    return ClassWeights(safe=pooled_weights[True], unsafe=pooled_weights[False])


def compare_candidates(
    dataset: DataFrame,
    warehouse: Warehouse,
    holdout_share: float = 0.2,
    weights: ClassWeights = DEFAULT_WEIGHTS,
    *,
    target: str = "pos_neg",
    max_forest_rows: int = MAX_FOREST_ROWS,
) -> DataFrame:
    """Cross-validate and rank candidate models, then save the ranking, the best model and its feature importances.

    A day is labelled safe if its ``target`` is above 0. Forests are trained on at most ``max_forest_rows`` rows.
    Returns the ranking. If the split is rejected, the ranking is empty and nothing is written.
    """
    # Alias the target to "pos_neg" so it is excluded from the features.
    dataset = dataset.select(
        *dataset.drop("pos_neg", target).columns, F.col(target).alias("pos_neg")
    )
    split = chronological_split(dataset, holdout_share, weights)
    folds = [split.holdout, *reversed(split.folds)]
    fits = comparison.fit_candidates(split, list(CANDIDATES), folds, max_forest_rows)
    ranking = comparison.rank_candidates(split, fits)
    if split.refused:
        return ranking
    write_feature_importance(
        _save_best_model(ranking, fits, split, warehouse), dataset, split, warehouse
    )
    return warehouse.comparison_results.replace(ranking)


def choose_best_candidate(dataset: DataFrame, warehouse: Warehouse) -> None:
    """Save only the model that :func:`compare_candidates` would select.

    Selection depends only on the holdout set, so cross-validation is skipped.
    """
    split = chronological_split(dataset)
    if not split.refused:
        fits = comparison.fit_candidates(split, list(CANDIDATES), [split.holdout])
        _save_best_model(
            comparison.rank_candidates(split, fits), fits, split, warehouse
        )


def _save_best_model(
    ranking: DataFrame, fits: comparison.Fits, split: Split, warehouse: Warehouse
) -> Classifier:
    name = ranking.filter("rank = 1").first()["name"]
    best_model = fits[name, split.holdout].stored(
        f"{warehouse.best_candidate.path}/forests/{uuid.uuid4().hex}"
    )
    record = {"name": name, **best_model.to_record()}
    warehouse.best_candidate.replace(
        create_small_dataframe(
            warehouse.spark, [record], f"name string, {RECORD_SCHEMA}"
        )
    )
    return best_model


def write_feature_importance(
    model: Classifier, dataset: DataFrame, split: Split, warehouse: Warehouse
) -> DataFrame:
    """Write the model's permutation importance for each comparison feature, in descending order."""
    features = [
        row.feature for row in comparison.value_counts(dataset, split).collect()
    ]
    return warehouse.importances.replace(
        permutation_importances(model, split, features)
    )


def score_with_best_candidate(
    features: DataFrame, warehouse: Warehouse, horizon_days: int = 1
) -> DataFrame:
    """Score daily features with the best model from the latest comparison, using its saved feature list."""
    record = warehouse.best_candidate.read().first()
    return shared.score_with_candidate(
        features, record["name"], Classifier.from_record(record), horizon_days
    )
