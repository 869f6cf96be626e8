"""Densification and gap detection for regular time grids.

Daily tables use a ``date`` column and hourly tables use ``ts``. The hours of a day are often encoded
as an integer bitmask, with bit 0 for midnight, which makes shuffles 24 times smaller.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bathecast.functions.times import (
    timestamp_at_hour,
    is_full_hour,
    timestamp_ntz_literal,
)
from bathecast.operators.columns import quoted
from bathecast.operators.joins import prevent_broadcast
from bathecast.runtime import checkpoint, spread

ALL_HOURS_MASK = (1 << 24) - 1

_DAYS_PER_CHUNK = 1024


def explode_date_range(start: Column, end: Column) -> Column:
    """Generate one row per date from ``start`` to ``end`` inclusive, or no rows if the range is empty."""
    return F.explode(F.when(start <= end, F.sequence(start, end)))


def with_exploded_dates(
    df: DataFrame,
    output_column: str,
    start: Column,
    end: Column,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Explode a date range like :func:`explode_date_range`, but in chunks.

    Use this for ranges derived from data, where a mistyped year can produce centuries of dates.
    With ``spread_by``, each row's chunks are repartitioned across tasks.
    """
    chunk_starts = F.when(
        start <= end,
        F.sequence(F.unix_date(start), F.unix_date(end), F.lit(_DAYS_PER_CHUNK)),
    )
    chunks_df = df.withColumn("_start", F.explode(chunk_starts))
    if spread_by:
        chunks_df = spread(chunks_df, *spread_by, "_start")
    chunk_start = F.date_from_unix_date("_start")
    chunk_end = F.least(F.date_add(chunk_start, _DAYS_PER_CHUNK - 1), end)
    return chunks_df.withColumn(
        output_column, explode_date_range(chunk_start, chunk_end)
    ).drop("_start")


def forward_fill_days(
    daily_df: DataFrame, keys: Sequence[str], *, extend: int = 0
) -> DataFrame:
    """Forward-fill each row daily until the next row in its series, and the last row for ``extend`` more days.

    ``daily_df`` must have one row per key and date. ``is_repeat`` flags the added rows, and ``is_last``
    flags the last row of each series and its copies.
    """
    next_date = F.lead("date").over(Window.partitionBy(*keys).orderBy("date"))
    fill_end = F.coalesce(F.date_sub("_following", 1), F.date_add("date", extend))
    return (
        with_exploded_dates(
            daily_df.withColumn("_following", next_date),
            "_day",
            F.col("date"),
            fill_end,
        )
        .withColumns(
            {
                "is_repeat": F.col("_day") > F.col("date"),
                "is_last": F.col("_following").isNull(),
            }
        )
        .withColumn("date", F.col("_day"))
        .drop("_following", "_day")
    )


def densify_days(
    daily_df: DataFrame, keys: Sequence[str], *, extend: int = 0
) -> DataFrame:
    """Add a row of nulls for each missing date in a series, and for ``extend`` days after its end."""
    value_columns = [
        quoted(name) for name in daily_df.columns if name not in (*keys, "date")
    ]
    value_exprs = (f"if(is_repeat, null, {name}) as {name}" for name in value_columns)
    return forward_fill_days(daily_df, keys, extend=extend).selectExpr(
        *keys, "date", *value_exprs
    )


def hour_bit(timestamp: Column) -> Column:
    """Return a bitmask with only the bit for the hour of ``timestamp`` set."""
    return F.call_function("shiftleft", F.lit(1), F.hour(timestamp))


def has_hour(hour_mask: Column, hour: Column) -> Column:
    """Check whether the bit for ``hour`` is set in ``hour_mask``."""
    return F.getbit(hour_mask, hour) == 1


def aggregate_hour_masks(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the bitmask of observed ``hours`` and the first and last timestamps per key and date."""
    return df.groupBy(*keys, F.col("ts").cast("date").alias("date")).agg(
        F.bit_or(hour_bit(F.col("ts"))).alias("hours"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def find_missing_hours(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the missing hours, as ``ts``, between the first and last rows of each series."""
    series_window = Window.partitionBy(*keys)
    masks_df = aggregate_hour_masks(df, keys).withColumns(
        {
            "first_ts": F.min("first_ts").over(series_window),
            "last_ts": F.max("last_ts").over(series_window),
        }
    )
    return (
        forward_fill_days(masks_df, keys)
        .filter(F.col("is_repeat") | (F.col("hours") != ALL_HOURS_MASK))
        .withColumn("_hour", _explode_hours())
        .filter(F.col("is_repeat") | ~has_hour(F.col("hours"), F.col("_hour")))
        .withColumn("ts", timestamp_at_hour(F.col("date"), F.col("_hour")))
        .filter(F.col("ts").between(F.col("first_ts"), F.col("last_ts")))
        .select(*keys, "ts")
    )


def find_missing_hours_in_range(
    df: DataFrame, keys: Sequence[str], start: datetime, end: datetime
) -> DataFrame:
    """Return each series' missing on-the-hour ``ts`` from ``start`` to ``end``. Only daily rows are shuffled."""
    full_hour_ts = F.when(is_full_hour(F.col("ts")), F.col("ts"))
    observed_df = checkpoint(
        aggregate_hour_masks(df.withColumn("ts", full_hour_ts), keys).select(
            *keys, "date", "hours"
        )
    )
    keys_df = spread(observed_df.select(*keys).distinct(), *keys)
    date_spine_df = keys_df.withColumn(
        "date", explode_date_range(F.lit(start.date()), F.lit(end.date()))
    )
    return (
        date_spine_df.join(prevent_broadcast(observed_df), [*keys, "date"], "left")
        .withColumn("_hour", _explode_hours())
        .filter(~has_hour(F.zeroifnull("hours"), F.col("_hour")))
        .select(*keys, timestamp_at_hour(F.col("date"), F.col("_hour")).alias("ts"))
        .filter(
            F.col("ts").between(
                timestamp_ntz_literal(start), timestamp_ntz_literal(end)
            )
        )
    )


def _explode_hours() -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(23)))
