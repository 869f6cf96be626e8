"""Derive water safety labels and class weights from lab samples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bathecast.catalog import ECOLI_LIMIT


def build_daily_labels(samples: DataFrame, limit: float = ECOLI_LIMIT) -> DataFrame:
    """Build one label per site and sample date. ``pos_neg`` is 1 (safe) if mean E. coli <= ``limit``, else 0."""
    daily = samples.groupBy("site_id", F.col("datum").cast("date").alias("date")).agg(
        F.avg("ecoli").alias("ecoli"),
        F.avg("entro").alias("entro"),
        F.count("*").alias("n_samples"),
    )
    return daily.withColumn("pos_neg", (F.col("ecoli") <= limit).cast("int"))


def compute_class_weights(samples: DataFrame, limit: float = ECOLI_LIMIT) -> DataFrame:
    """Compute balanced class weights for safe and unsafe samples, per site and pooled across sites.

    Returns two rows per site. A weight is null if either class is empty.
    """
    is_safe = F.col("ecoli") <= limit
    class_counts = (
        samples.dropna(subset="ecoli")
        .groupBy("site_id")
        .agg(F.count_if(is_safe).alias("n_safe"), F.count("*").alias("n_both"))
        .selectExpr(
            "site_id",
            "n_both",
            "stack(2, true, n_safe, false, n_both - n_safe) as (safe, n_samples)",
        )
    )
    pooled = class_counts.groupBy("safe").agg(
        _balanced_weight(F.sum("n_samples"), F.sum("n_both")).alias("pooled_weight")
    )
    site_weight = _balanced_weight(F.col("n_samples"), F.col("n_both")).alias(
        "site_weight"
    )
    # Broadcast the pooled weights, which have only two rows.
    return class_counts.join(F.broadcast(pooled), "safe").select(
        "site_id", "safe", "n_samples", site_weight, "pooled_weight"
    )


def _balanced_weight(class_count: Column, total_count: Column) -> Column:
    return F.when(
        (class_count > 0) & (class_count < total_count),
        F.try_divide(total_count, 2 * class_count),
    )


def find_single_class_sites(weights: DataFrame) -> DataFrame:
    """Return the sites that :func:`compute_class_weights` cannot balance, with a ``reason`` column."""
    reason = F.when(F.col("safe"), "no safe sample").otherwise("no unsafe sample")
    return weights.filter("n_samples = 0").select("site_id", reason.alias("reason"))
