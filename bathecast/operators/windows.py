"""Window operations on daily time series.

Inputs must have exactly one row per key and ``date``, with no missing dates (see ``densify_days``).
A frame of n rows therefore spans n days, and partition size is bounded by the date range, regardless
of how many raw rows were aggregated into the series.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bathecast.operators.columns import to_double_array, quoted


def date_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by date."""
    return Window.partitionBy(*keys).orderBy("date")


def rolling_window(keys: Sequence[str], num_days: int) -> WindowSpec:
    """Return a trailing window of ``num_days`` days, including the current day."""
    return date_window(keys).rowsBetween(1 - num_days, Window.currentRow)


def expanding_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over all days up to and including the current day."""
    return date_window(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def fill_short_gaps(
    daily_df: DataFrame, keys: Sequence[str], columns: Sequence[str], max_gap: int = 2
) -> DataFrame:
    """Fill gaps of up to ``max_gap`` consecutive nulls with the mean of the two surrounding values.

    Longer gaps and leading or trailing nulls are left unfilled. The columns are packed into one array,
    so the number of window functions is independent of the number of columns.
    """
    if max_gap < 1:
        return daily_df
    offsets = range(1, max_gap + 1)
    shifted_columns = {
        f"_before{n}": F.lag("_cells", n).over(date_window(keys)) for n in offsets
    }
    shifted_columns |= {
        f"_after{n}": F.lead("_cells", n).over(date_window(keys)) for n in offsets
    }

    def build_fill_expr(position: int) -> str:
        # Order by increasing gap size so that the first non-null pair is the nearest one.
        mean_exprs = (
            f"(get(_before{lag}, {position}) + get(_after{gap + 1 - lag}, {position})) / 2"
            for gap in offsets
            for lag in range(1, gap + 1)
        )
        return f"coalesce(get(_cells, {position}), {', '.join(mean_exprs)})"

    # Per-column expressions use codegen, whereas a higher-order function over the array would be interpreted.
    fill_exprs = {
        name: f"{build_fill_expr(position)} as {quoted(name)}"
        for position, name in enumerate(columns)
    }
    return (
        daily_df.withColumn("_cells", to_double_array(columns))
        .withColumns(shifted_columns)
        .selectExpr(*(fill_exprs.get(name, quoted(name)) for name in daily_df.columns))
    )


def fill_forward_backward(
    daily_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Forward-fill nulls, then backward-fill leading nulls with the first non-null value.

    Backward filling leaks future data, so use this for charts but not for model inputs.
    """
    unbounded_window = date_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return daily_df.withColumns(
        {
            name: F.coalesce(
                F.last(name, True).over(expanding_window(keys)),
                F.first(name, True).over(unbounded_window),
            )
            for name in columns
        }
    )


def forward_fill(column: str, keys: Sequence[str], limit: int) -> Column:
    """Forward-fill nulls with the latest non-null value from the previous ``limit`` days."""
    return F.last(column, ignorenulls=True).over(rolling_window(keys, limit + 1))


def filter_trailing_days(
    daily_df: DataFrame,
    keys: Sequence[str],
    num_days: int | None,
    end: date | None = None,
) -> DataFrame:
    """Keep the ``num_days`` days of each series ending on ``end``, which defaults to the series' last date.

    The cutoff is added as ``end_date``. If ``num_days`` is None, all rows up to and including it are kept.
    """
    if num_days is not None and num_days < 1:
        raise ValueError(f"A window needs at least one day, not {num_days}.")
    end_date = (
        F.max("date").over(Window.partitionBy(*keys)) if end is None else F.lit(end)
    )
    age_days = F.datediff("end_date", "date")
    return daily_df.withColumn("end_date", end_date).filter(
        age_days >= 0 if num_days is None else age_days.between(0, num_days - 1)
    )
