"""Inference with user-supplied models, demonstrated with a simple formula and a fitted Spark ML model."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bathecast.jobs import predictions
from bathecast.models.supplied import SuppliedModel
from bathecast.plans.features import DAY_KEY
from bathecast.plans.layers import Layers
from bathecast.runtime import checkpoint, run_concurrently
from bathecast.sources.warehouse import Warehouse

_RUNOFF_FEATURES = ["r1_sum_3d", "dom_turb_d1", "wind_mean"]
_SUN_FEATURES = ["dom_rain_48h", "dom_sun_72h"]


def predict_with_own_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score the daily features with two user-supplied models and store each model's latest predictions per site.

    ``runoff_formula`` estimates the E. coli count from rain, turbidity and wind. ``sun_classifier`` predicts the
    probability of safe water from rain and sunshine.
    """
    layers = Layers.of(spark, folder)
    warehouse = Warehouse.scratch(spark)
    days, rain = run_concurrently(
        spark,
        lambda: _feature_days(layers),
        lambda: checkpoint(layers.complete_day_rain),
    )
    formula_scores, classifier_scores = run_concurrently(
        spark,
        lambda: predictions.predict_with_model(
            _build_runoff_formula(), days, layers.sites, rain, warehouse
        ),
        lambda: predictions.predict_with_model(
            _fit_sun_classifier(days), days, layers.sites, rain, warehouse
        ),
    )
    return formula_scores.union(classifier_scores)


def _feature_days(layers: Layers) -> DataFrame:
    """Checkpoint the daily features the models need, so the joins run only once for fitting and scoring."""
    days = layers.daily_features()
    feature_columns = (
        name for name in (*_RUNOFF_FEATURES, *_SUN_FEATURES) if name in days.columns
    )
    return checkpoint(days.select(*DAY_KEY, *feature_columns))


def _build_runoff_formula() -> SuppliedModel:
    """Build the runoff model. Wind always defaults because no station measures it; null rain gives a null score."""
    ecoli_count = F.expr(
        "100 + 40 * r1_sum_3d + 5 * coalesce(dom_turb_d1, 10) + coalesce(wind_mean, 1.37D)"
    )
    return SuppliedModel("runoff_formula", "ecoli", _RUNOFF_FEATURES, ecoli_count)


def _fit_sun_classifier(days: DataFrame) -> SuppliedModel:
    """Fit mean imputation for a classifier with fixed coefficients. All-null features are imputed with 0."""
    mean_rain, mean_sun = days.agg(
        *(F.coalesce(F.avg(name), F.lit(0.0)) for name in _SUN_FEATURES)
    ).first()
    exprs = (
        f"coalesce(dom_rain_48h, {mean_rain!r}D) AS rain, coalesce(dom_sun_72h, {mean_sun!r}D) AS sun",
        "1 / (1 + exp(0.4D * rain - 0.001D * sun - 0.2505D)) AS prediction",
    )
    model = PipelineModel(
        [SQLTransformer(statement=f"SELECT *, {expr} FROM __THIS__") for expr in exprs]
    )
    return SuppliedModel("sun_classifier", "pos_neg", _SUN_FEATURES, model)
