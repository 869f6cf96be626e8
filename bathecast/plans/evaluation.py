"""Evaluate forecasts, predictions and models against observed outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bathecast.operators import metrics
from bathecast.operators.joins import prevent_broadcast
from bathecast.plans.forecasts import TIME_COLUMN, compute_rain_flags
from bathecast.plans.predictions import TARGET, with_rain_override

SITE_KEY = ("site_id",)


def evaluate_forecasts(
    sites: DataFrame, forecasts: DataFrame, weather: DataFrame, rain: DataFrame
) -> DataFrame:
    """Compute hourly temperature forecast errors and daily rain flag confusion counts per site."""
    site_stations = sites.select(*SITE_KEY, "station_id")
    observed = weather.select("station_id", F.col("ts").alias(TIME_COLUMN), "tt_tu")
    hourly = forecasts.join(site_stations, "site_id").join(
        prevent_broadcast(observed), ["station_id", TIME_COLUMN]
    )
    temperature_errors = metrics.regression_metrics(
        hourly, SITE_KEY, F.col("tt_tu"), F.col("temperature_2m")
    )

    daily = (
        compute_rain_flags(forecasts)
        .join(site_stations, "site_id")
        .join(prevent_broadcast(rain), ["station_id", "date"])
    )
    rain_counts = daily.groupBy(*SITE_KEY).agg(
        F.count("*").alias("n_days"),
        *metrics.confusion_counts(F.col("rain_mm") > 0, F.col("rain_forecast"))
    )
    count_renames = {"n": "n_hours", "tp": "hits", "fn": "misses", "fp": "false_alarms"}
    return (
        sites.join(temperature_errors, "site_id", "left")
        .join(rain_counts, "site_id", "left")
        .withColumnsRenamed(count_renames)
        .fillna(0, ["n_days", *count_renames.values()])
        .select(
            *SITE_KEY,
            "n_hours",
            "rmse",
            "mae",
            "n_days",
            "hits",
            "misses",
            "false_alarms"
        )
    )


def _join_labels(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Join predictions to lab results on site and prediction date."""
    actuals = labels.dropna(subset="pos_neg").select(
        *SITE_KEY,
        F.col("date").alias("prediction_date"),
        "ecoli",
        (F.col("pos_neg") == 1).alias("was_safe")
    )
    return predictions.join(actuals, [*SITE_KEY, "prediction_date"])


def compute_prediction_metrics(
    predictions: DataFrame, labels: DataFrame, sites: DataFrame, rain: DataFrame
) -> DataFrame:
    """Compute per-site classification metrics before (``stored``) and after (``overridden``) the rain override."""
    stored = predictions.filter(F.col("target") == TARGET).withColumn(
        "stored", F.col("prediction")
    )
    with_override = with_rain_override(
        _join_labels(stored, labels), sites, rain
    ).withColumnRenamed("prediction", "overridden")
    variants = with_override.unpivot(
        [*SITE_KEY, "was_safe"], ["stored", "overridden"], "variant", "prediction"
    )
    return metrics.classification_metrics(
        variants, [*SITE_KEY, "variant"], F.col("was_safe"), F.col("prediction")
    )


def compute_warning_model_auc(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the ROC AUC of each site's warning model, with unsafe days as the positive class."""
    labelled_scores = _join_labels(scores.filter("model_target = 'pos_neg'"), labels)
    # Round so that scores differing only by floating-point error count as ties.
    auc_by_site = metrics.roc_auc(
        labelled_scores, SITE_KEY, ~F.col("was_safe"), F.round("score", 9)
    )
    return auc_by_site.select(
        *SITE_KEY,
        F.col("negatives").alias("n_safe"),
        F.col("positives").alias("n_unsafe"),
        "auc"
    )


def compute_count_model_errors(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute regression metrics for each site's count model against measured E. coli counts."""
    labelled_scores = _join_labels(scores.filter("model_target = 'ecoli'"), labels)
    return metrics.regression_metrics(
        labelled_scores, SITE_KEY, F.col("ecoli"), F.col("score")
    )
