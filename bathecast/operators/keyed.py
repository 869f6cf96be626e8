"""Deduplication, upserts and uniqueness checks for tables with one row per key.

Deduplication uses an aggregation rather than a window. Partial aggregation means each task shuffles
at most one row per key, however many duplicates that key has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bathecast.operators.columns import quoted


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the last row per key according to ``order_by``, keeping the entire row including nulls."""
    values = F.struct(*(quoted(name) for name in df.columns if name not in keys))
    latest_df = df.groupBy(*keys).agg(
        F.max_by(values, F.struct(*order_by)).alias("_last")
    )
    return latest_df.selectExpr(
        *(
            quoted(name) if name in keys else f"_last.{quoted(name)}"
            for name in df.columns
        )
    )


def last_non_null(value: Column, order_by: Column) -> Column:
    """Return an aggregate expression for the last non-null value according to ``order_by``."""
    return F.max_by(value, F.when(value.isNotNull(), order_by))


def upsert(
    existing_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Merge both tables, keeping the last row per key according to ``order_by`` and preferring new rows on ties.

    Columns present in only one table are kept, and are null for rows from the other.
    """
    combined_df = existing_df.withColumn("_is_new", F.lit(False)).unionByName(
        new_df.withColumn("_is_new", F.lit(True)), allowMissingColumns=True
    )
    return deduplicate_by_key(combined_df, keys, [*order_by, "_is_new"]).drop("_is_new")


def filter_new_or_updated(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return rows that have a new key or are newer than the existing row according to ``order_by``."""
    versions_df = existing_df.select(
        *(F.col(key).alias(f"_{key}") for key in keys),
        F.struct(*order_by).alias("_order"),
    )
    key_conditions = [F.col(key) == F.col(f"_{key}") for key in keys]
    return df.join(
        versions_df.hint("merge"),
        [*key_conditions, F.struct(*order_by) <= F.col("_order")],
        "left_anti",
    )


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose keys don't exist in ``other_df``."""
    return df.join(other_df.select(*keys), list(keys), "left_anti")


def union_with_new_flag(
    existing_df: DataFrame, new_df: DataFrame, flag_column: str
) -> DataFrame:
    """Union both tables, adding a ``flag_column`` that is true for new rows."""
    return existing_df.withColumn(flag_column, F.lit(False)).unionByName(
        new_df.withColumn(flag_column, F.lit(True)), allowMissingColumns=True
    )


def upsert_by_key(
    existing_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all new rows plus unmatched existing rows, with ``action`` set to added, replaced or kept."""
    existing_keys_df = (
        existing_df.select(*keys).distinct().withColumn("action", F.lit("replaced"))
    )
    upserted_df = new_df.join(existing_keys_df, list(keys), "left").fillna(
        {"action": "added"}
    )
    unchanged_df = anti_join(existing_df, new_df, keys).withColumn(
        "action", F.lit("kept")
    )
    return unchanged_df.unionByName(upserted_df, allowMissingColumns=True)


def require_unique_keys(df: DataFrame, keys: Sequence[str], table_name: str) -> None:
    """Raise ``ValueError`` if ``df`` contains duplicate keys."""
    duplicate_key = (
        df.groupBy(*keys).count().filter(F.col("count") > 1).select(*keys).first()
    )
    if duplicate_key is not None:
        raise ValueError(f"The {table_name} repeats the key {duplicate_key.asDict()}.")


def compute_duplicate_stats(
    df: DataFrame, group_by: Sequence[str], key: str
) -> DataFrame:
    """Count each group's total rows, distinct keys, rows sharing a key, and rows deduplication would remove."""
    row_count = F.col("count")
    key_counts_df = df.groupBy(*group_by, key).count()
    return key_counts_df.groupBy(*group_by).agg(
        F.sum(row_count).alias("total_rows"),
        F.count("*").alias("distinct_keys"),
        F.sum(F.when(row_count > 1, row_count).otherwise(0)).alias("duplicate_rows"),
        F.sum(row_count - 1).alias("removed_rows"),
    )
