"""Build the prediction table: one boolean prediction per site, target and day. True means safe."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bathecast.functions.numbers import truth_value
from bathecast.functions.text import (
    first_matching_condition,
    null_if_empty,
    normalize_token,
)
from bathecast.functions.times import parse_iso_timestamp
from bathecast.operators.columns import with_parsed_columns
from bathecast.operators.joins import prevent_broadcast
from bathecast.operators.keyed import deduplicate_by_key

PREDICTION_KEY = ("site_id", "target", "prediction_date")
PREDICTION_COLUMNS = (
    *PREDICTION_KEY,
    "feature_date",
    "prediction",
    "model_name",
    "rain_override",
)

# All models predict E. coli safety, including older runs that logged the target as pos_neg.
TARGET = "ecoli"

# Daily rainfall in mm above which a day is marked unsafe, regardless of the model's prediction.
RAIN_OVERRIDE_MM = 2.0


def _day(column: str) -> Column:
    return parse_iso_timestamp(F.col(column)).cast("date")


def _parse_log(log: DataFrame) -> DataFrame:
    """Parse each log row into an ``entry`` struct and add a rejection ``reason`` for invalid rows."""
    target = null_if_empty(normalize_token(F.col("target_name")))
    entry = F.struct(
        F.when(target == "pos_neg", TARGET).otherwise(target).alias("target"),
        _day("prediction_date").alias("prediction_date"),
        _day("feature_date").alias("feature_date"),
        truth_value(F.col("prediction")).alias("prediction"),
        "model_name",
        normalize_token(F.col("rain_override"))
        .eqNullSafe("true")
        .alias("rain_override"),
    )
    rejection_rules = {
        "no target": F.col("entry.target").isNull(),
        "unreadable prediction date": F.col("entry.prediction_date").isNull(),
        "unreadable prediction": F.col("entry.prediction").isNull(),
    }
    return with_parsed_columns(log, entry=entry).withColumn(
        "reason", first_matching_condition(rejection_rules)
    )


def predictions_from_log(log: DataFrame) -> DataFrame:
    """Convert the text log of earlier runs to a prediction table, keeping the last valid row per key."""
    valid_rows = (
        _parse_log(log)
        .filter(F.col("reason").isNull())
        .select("site_id", "entry.*", "row_seq")
    )
    return deduplicate_by_key(valid_rows, PREDICTION_KEY, ["row_seq"]).withColumn(
        "rain_mm_day", F.lit(None).cast("double")
    )


def find_invalid_log_rows(log: DataFrame) -> DataFrame:
    """Return the raw log rows rejected by :func:`predictions_from_log`, with a ``reason`` column."""
    return _parse_log(log).filter(F.col("reason").isNotNull()).drop("entry")


def predictions_from_scores(scores: DataFrame) -> DataFrame:
    """Convert scored feature rows to the prediction table schema."""
    constant_cols = {"target": F.lit(TARGET), "rain_override": F.lit(False)}
    return (
        scores.withColumns(constant_cols)
        .fillna({"model_name": "unknown"})
        .select(*PREDICTION_COLUMNS)
    )


def round_rain_total(total: Column) -> Column:
    """Round a rain total to one decimal place (half to even) after removing floating-point summation error."""
    return F.bround(F.round(total, 9), 1)


def with_rain_override(
    predictions: DataFrame,
    sites: DataFrame,
    rain: DataFrame,
    threshold_mm: float = RAIN_OVERRIDE_MM,
) -> DataFrame:
    """Override safe predictions to unsafe on rainy days, since models only see data up to the previous evening.

    ``rain`` holds totals for complete days. ``flipped`` marks predictions overridden by this call, and
    ``revised`` marks all rows it changed. Overrides are never reverted, so if ``rain`` includes
    ``peak_mm`` (the highest total before corrections), that value is compared with the threshold instead.
    """
    observed = rain.select(
        "station_id",
        F.col("date").alias("prediction_date"),
        round_rain_total(F.col("rain_mm")).alias("observed_mm"),
        round_rain_total(
            F.col("peak_mm" if "peak_mm" in rain.columns else "rain_mm")
        ).alias("deciding_mm"),
    )
    should_override = F.coalesce(
        F.col("prediction") & (F.col("deciding_mm") > threshold_mm), F.lit(False)
    )
    updates = {
        "prediction": F.col("prediction") & ~should_override,
        "rain_override": F.col("rain_override") | should_override,
        "rain_mm_day": F.col("observed_mm"),
        "flipped": should_override,
        "revised": should_override
        | ~F.col("observed_mm").eqNullSafe(F.col("rain_mm_day")),
    }
    return (
        predictions.join(sites.select("site_id", "station_id"), "site_id", "left")
        .join(prevent_broadcast(observed), ["station_id", "prediction_date"], "left")
        .withColumns(updates)
        .select(*predictions.columns, "flipped", "revised")
    )


def build_public_history(log: DataFrame) -> DataFrame:
    """Return all log rows with boolean predictions and normalized dates, omitting model names and paths."""

    def normalize_date(column: str) -> Column:
        return F.coalesce(_day(column).cast("string"), column).alias(column)

    return log.select(
        "row_seq",
        "site_id",
        "target_name",
        normalize_date("feature_date"),
        normalize_date("prediction_date"),
        truth_value(F.col("prediction")).alias("prediction"),
        "created_at_utc",
        "rain_override",
    )


def find_invalid_prediction_values(log: DataFrame) -> DataFrame:
    """Return the log rows whose prediction is null in :func:`build_public_history`, with a ``reason`` column."""
    reason = F.when(F.col("prediction").isNull(), "no prediction").otherwise(
        "unreadable prediction"
    )
    invalid_rows = log.filter(truth_value(F.col("prediction")).isNull())
    return invalid_rows.select(
        "row_seq", "site_id", "prediction", reason.alias("reason")
    )
