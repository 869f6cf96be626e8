"""Model staleness checks and versioning of training runs."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bathecast.functions.calendar import to_utc
from bathecast.functions.numbers import number
from bathecast.functions.text import first_matching_condition
from bathecast.functions.times import parse_iso_timestamp
from bathecast.models.saved import CLASSIFICATION

# Keeps versions within the range where a double represents integers exactly.
_VERSION_LIMIT = 1e15


def check_model_staleness(
    sites: DataFrame, labels: DataFrame, models: DataFrame
) -> DataFrame:
    """Return each site's label count and latest label date, and whether and why its model needs retraining.

    Only a higher count or later date is detected as new data; edits to existing labels are not.
    """
    labels_by_site = labels.dropna(subset="pos_neg").groupBy("site_id")
    label_stats = labels_by_site.agg(
        F.count("*").alias("current_rows"), F.max("date").alias("current_max_date")
    )
    trained_until = parse_iso_timestamp(F.col("training_max_date")).cast("date")
    latest_date = F.col("current_max_date")
    reason = first_matching_condition(
        {
            "missing": F.col("has_model").isNull(),
            "task": ~F.col("task").eqNullSafe(CLASSIFICATION),
            "rows": F.col("current_rows") > F.col("training_row_count"),
            "date": latest_date.isNotNull()
            & (trained_until.isNull() | (trained_until < latest_date)),
        }
    )
    return (
        sites.join(label_stats, "site_id", "left")
        .join(models.withColumn("has_model", F.lit(True)), "site_id", "left")
        .fillna(0, ["current_rows", "training_row_count"])
        .select(
            "site_id",
            "current_rows",
            latest_date,
            reason.isNotNull().alias("stale"),
            reason.alias("reason"),
        )
    )


def _filter_valid_entries(registry: DataFrame) -> DataFrame:
    version = number(F.col("model_version"))
    return registry.filter(F.abs(version) < _VERSION_LIMIT).withColumn(
        "model_version", version.try_cast("bigint")
    )


def get_latest_versions(registry: DataFrame) -> DataFrame:
    """Return each site's highest registered version and its next version, ignoring non-numeric versions."""
    entry = F.struct("model_version", "row_seq", "trained_at", "training_data_until")
    sites = (
        _filter_valid_entries(registry)
        .groupBy("site_id")
        .agg(F.max(entry).alias("latest"), F.count("*").alias("n_valid"))
    )
    next_version = (F.col("latest.model_version") + 1).alias("next_version")
    return sites.select("site_id", "latest.*", next_version, "n_valid").drop("row_seq")


def format_training_timestamp(now: datetime) -> str:
    """Format a training time for the registry as an ISO 8601 UTC timestamp."""
    return to_utc(now).isoformat(timespec="seconds")


def with_next_version(
    models: DataFrame, registry: DataFrame, now: datetime
) -> DataFrame:
    """Add ``trained_at`` and the site's next ``model_version`` to newly trained models."""
    versions = get_latest_versions(registry).select(
        "site_id", F.col("next_version").alias("model_version")
    )
    versioned = models.join(versions, "site_id", "left").fillna({"model_version": 1})
    return versioned.withColumn("trained_at", F.lit(format_training_timestamp(now)))


def find_missing_entries(models: DataFrame, registry: DataFrame) -> DataFrame:
    """Build registry rows for versioned models that are not yet registered.

    Deriving them from the saved models makes registration idempotent: a run interrupted after saving is
    completed by the next one, and no version is registered twice.
    """
    versioned = models.dropna(subset="model_version")
    return versioned.join(
        _filter_valid_entries(registry), ["site_id", "model_version"], "left_anti"
    ).select(
        F.unix_micros(F.col("trained_at").cast("timestamp_ltz")).alias("row_seq"),
        "site_id",
        F.col("model_version").cast("string"),
        "trained_at",
        F.col("training_max_date").alias("training_data_until"),
    )
