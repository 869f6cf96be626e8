"""Scoring with each site's active linear model, stored as one row with its coefficients.

Scoring is a join and a column expression, so any number of sites can be scored in one pass.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bathecast.catalog import DOMAIN_FEATURES, ECOLI_LIMIT, WARNING_THRESHOLD
from bathecast.functions.numbers import is_finite, sigmoid
from bathecast.functions.text import first_matching_condition, normalize_token
from bathecast.operators.columns import with_parsed_columns

CLASSIFICATION = "binary_classification"

# A warning model predicts the probability of unsafe water; a count model estimates the E. coli count.
WARNING_TARGET = "pos_neg"
COUNT_TARGET = "ecoli"


def validate_horizon(horizon_days: int) -> None:
    if horizon_days < 0:
        raise ValueError(f"The horizon can't be negative, but is {horizon_days} days.")


def _with_unscorable_reason(models: DataFrame) -> DataFrame:
    def is_invalid_term(term: Column) -> Column:
        params = F.array(*(term[name] for name in ("median", "mean", "std", "coef")))
        return ~F.forall(params, is_finite) | (term["std"] == 0)

    target = F.col("model_target")
    failure_conditions = {
        "unknown target": ~target.isin(WARNING_TARGET, COUNT_TARGET),
        "not a classifier": (target == WARNING_TARGET)
        & ~normalize_token(F.col("task")).isin("", CLASSIFICATION),
        "no features": F.col("features").isNull() | (F.array_size("features") == 0),
        "invalid intercept": ~is_finite(F.col("intercept")),
        "invalid feature entry": F.exists("features", is_invalid_term),
    }
    with_target = models.withColumn(
        "model_target",
        F.coalesce(normalize_token(F.col("target_name")), F.lit(COUNT_TARGET)),
    )
    return with_target.withColumn(
        "reason", first_matching_condition(failure_conditions)
    )


def find_unscorable_sites(sites: DataFrame, models: DataFrame) -> DataFrame:
    """Return the sites whose model is invalid or missing, with the ``reason``."""
    invalid = (
        _with_unscorable_reason(models)
        .select("site_id", "reason")
        .dropna(subset="reason")
    )
    missing = sites.join(models, "site_id", "left_anti").select(
        "site_id", F.lit("no model").alias("reason")
    )
    return invalid.unionByName(missing)


def with_margin(features: DataFrame, models: DataFrame) -> DataFrame:
    """Join daily features to their site's model and add the linear predictor as ``margin``.

    Features are matched by name. Null or missing features are imputed with the model's median.
    """
    map_entries = ", ".join(
        f"{name!r}, double({name})"
        for name in DOMAIN_FEATURES
        if name in features.columns
    )

    def add_term(margin: Column, term: Column) -> Column:
        value = F.coalesce(F.try_element_at("inputs", term["feature"]), term["median"])
        return margin + term["coef"] * (value - term["mean"]) / term["std"]

    joined = with_parsed_columns(
        features.join(models, "site_id"),
        inputs=F.expr(f"map({map_entries})").cast("map<string, double>"),
    )
    return joined.withColumn(
        "margin", F.aggregate("features", F.col("intercept"), add_term)
    )


def score(features: DataFrame, models: DataFrame, horizon_days: int = 1) -> DataFrame:
    """Score the daily features of each site that has a valid model. ``prediction`` is true for safe water."""
    validate_horizon(horizon_days)
    is_classifier = F.col("model_target") == WARNING_TARGET
    output = F.when(
        is_classifier, sigmoid(F.col("margin") + F.coalesce("shift", F.lit(0.0)))
    ).otherwise(F.col("margin"))
    ecoli_limit = F.coalesce("ecoli_threshold", F.lit(ECOLI_LIMIT))
    # Models saved by older runs have no warning threshold.
    model_threshold = (
        F.col("warning_threshold")
        if "warning_threshold" in models.columns
        else F.lit(None)
    )
    threshold = F.coalesce(model_threshold, F.lit(WARNING_THRESHOLD))
    return with_margin(
        features, _with_unscorable_reason(models).filter(F.col("reason").isNull())
    ).select(
        "site_id",
        F.col("date").alias("feature_date"),
        F.date_add("date", horizon_days).alias("prediction_date"),
        "model_target",
        output.alias("score"),
        F.when(is_classifier, output < threshold)
        .otherwise(output <= ecoli_limit)
        .alias("prediction"),
        F.col("best_model").alias("model_name"),
    )
