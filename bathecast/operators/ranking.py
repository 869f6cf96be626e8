"""Exact order statistics for groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bathecast.runtime import checkpoint

# The quantile sketch has a relative rank error of at most 1 / accuracy.
_SKETCH_ACCURACY = 10_000
_MEDIAN_QUANTILE_BOUNDS = [0.5 - 3 / _SKETCH_ACCURACY, 0.5 + 3 / _SKETCH_ACCURACY]


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_column: str,
    amount: Column,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add the sum of ``amount`` over all preceding rows in the group, ordered by ``order_by``.

    Rows are range-partitioned and each partition is summed separately. Only the per-partition totals
    are combined in a single task. ``order_by`` must not have ties.
    """
    # Wrapping the keys in a struct supports both null keys and an empty key list.
    helper_columns = {
        "_group": F.struct(F.lit(0), *keys),
        "_range": F.spark_partition_id(),
        "_amount": amount,
    }
    partitioned_df = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumns(helper_columns)
    )

    def sum_preceding(partition_by: Sequence[str], sort_by: Sequence[str]) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*sort_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum("_amount").over(window), F.lit(0))

    partition_keys = ["_group", "_range"]
    totals_df = partitioned_df.groupBy(*partition_keys).agg(
        F.sum("_amount").alias("_amount")
    )
    offsets_df = totals_df.select(
        *partition_keys, sum_preceding(["_group"], ["_range"]).alias("_offset")
    )
    prefix_sum = F.col("_offset") + sum_preceding(partition_keys, order_by)
    return partitioned_df.join(offsets_df, partition_keys).select(
        *df.columns, prefix_sum.alias(output_column)
    )


def with_row_index(
    df: DataFrame, output_column: str, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a zero-based row index within each group, ordered by ``order_by``.

    Without ``keys`` there is one offset per partition, so the offsets are broadcast and rows are shuffled only once.
    """
    if keys:
        return with_exclusive_prefix_sum(df, output_column, F.lit(1), keys, order_by)
    helper_columns = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    partitioned_df = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(helper_columns)
    )
    sizes_df = partitioned_df.groupBy("_range").agg(
        F.count("*").alias("_size"), F.min("_place").alias("_first")
    )
    preceding_count = F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")
    offsets_df = sizes_df.select(
        "_range", (preceding_count - F.col("_first")).alias("_offset")
    )
    index = F.col("_offset") + F.col("_place")
    return partitioned_df.join(F.broadcast(offsets_df), "_range").select(
        *df.columns, index.alias(output_column)
    )


def compute_exact_medians(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact ``median`` of ``value`` for a small, fixed number of arbitrarily large groups.

    Spark's built-in median holds an entire group in one task's memory. Instead, a quantile sketch first
    bounds the median. Clamping all values to those bounds preserves the median and leaves less than
    0.1% of the values to sort. One pair of bounds per group is broadcast.
    """
    non_null_df = df.filter(F.col("value").isNotNull())
    bounds_df = non_null_df.groupBy(*keys).agg(
        F.percentile_approx("value", _MEDIAN_QUANTILE_BOUNDS, _SKETCH_ACCURACY).alias(
            "ends"
        )
    )
    clamped = F.least(F.greatest("value", F.col("ends")[0]), F.col("ends")[1])
    counts_df = (
        non_null_df.join(F.broadcast(bounds_df), list(keys))
        .groupBy(*keys, clamped.alias("value"))
        .count()
    )

    group_window = Window.partitionBy(*keys)
    count_difference = 2 * F.sum("count").over(group_window.orderBy("value")) - F.sum(
        "count"
    ).over(group_window)
    lower = F.min(F.when(F.col("surplus") >= 0, F.col("value")))
    upper = F.min(F.when(F.col("surplus") > 0, F.col("value")))
    return (
        counts_df.withColumn("surplus", count_difference)
        .groupBy(*keys)
        .agg(((lower + upper) / 2).alias("median"))
    )
