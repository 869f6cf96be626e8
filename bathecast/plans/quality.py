"""Data quality metrics for station readings: completeness, coverage and duplicates."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bathecast.catalog import HISTORY_START
from bathecast.functions.calendar import to_utc
from bathecast.functions.text import first_matching_condition
from bathecast.functions.times import hours_between, timestamp_ntz_literal
from bathecast.operators import grid, keyed
from bathecast.operators.columns import column_name_at, quoted
from bathecast.plans.bronze import get_grid_end
from bathecast.plans.readings import HOUR_KEY

# Minimum completeness percentage for each table grade and column tier.
TABLE_GRADES = {"excellent": 90, "good": 75, "poor": 0}
COLUMN_TIERS = {"excellent": 95, "good": 80, "moderate": 50, "poor": 0}

# Column name substrings that identify each topic.
TOPIC_KEYWORDS = {
    "Temperature": ("temp", "tt_", "td_", "tf_"),
    "Humidity": ("rf_", "absf", "vp_", "td_"),
    "Pressure": ("press", "p0", "p_std"),
    "Solar/Sun": ("solar", "sun", "lberg", "sd_so"),
    "Soil": ("soil", "v_te"),
}

_LOW_COVERAGE_PERCENT = 80
_LARGE_GAPS_PERCENT = 5

# HLL sketches with 2**14 registers estimate distinct counts with a standard error below 1%.
_SKETCH_BITS = 14


def count_expected_hours(now: datetime) -> int:
    """Return the number of hours in the weather grid."""
    return (get_grid_end(now) - HISTORY_START) // timedelta(hours=1) + 1


def _is_in_grid_range(now: datetime) -> Column:
    return F.col("ts").between(
        timestamp_ntz_literal(HISTORY_START), timestamp_ntz_literal(get_grid_end(now))
    )


def column_profile(hourly_df: DataFrame, now: datetime) -> DataFrame:
    """Compute completeness and value statistics per station and column over the weather grid.

    An hour without a row counts as missing in every column, so the input does not need to be densified.
    Value statistics are 0 for numeric columns with no values, and null for string columns.
    """
    is_string_by_column = {
        name: dtype == "string"
        for name, dtype in hourly_df.dtypes
        if name not in HOUR_KEY
    }
    values_sql = ", ".join(
        f"nvl2({quoted(name)}, 0D, null)" if is_string else quoted(name)
        for name, is_string in is_string_by_column.items()
    )
    value = F.when(F.col("on_grid"), F.col("col"))
    stat_exprs = {
        "min_value": F.min(value),
        "max_value": F.max(value),
        "mean_value": F.avg(value),
        "zeros": F.count_if(value == 0),
        "negatives": F.count_if(value < 0),
    }
    stats_df = (
        hourly_df.withColumn("on_grid", _is_in_grid_range(now))
        .selectExpr("station_id", "on_grid", f"posexplode(array({values_sql}))")
        .groupBy("station_id", "pos")
        .agg(
            F.count(value).alias("filled"),
            *(expr.alias(name) for name, expr in stat_exprs.items()),
        )
    )
    total = F.lit(count_expected_hours(now)).cast("bigint")
    is_numeric = ~F.col("pos").isin(
        [
            position
            for position, is_string in enumerate(is_string_by_column.values())
            if is_string
        ]
    )
    return stats_df.select(
        "station_id",
        column_name_at(is_string_by_column, "pos").alias("column_name"),
        total.alias("total"),
        (total - F.col("filled")).alias("missing"),
        (100 * F.col("filled") / total).alias("completeness"),
        *(
            F.when(is_numeric, F.coalesce(name, F.lit(0))).alias(name)
            for name in stat_exprs
        ),
    )


def _grade_completeness(completeness: Column, thresholds: Mapping[str, int]) -> Column:
    return first_matching_condition(
        {grade: completeness >= threshold for grade, threshold in thresholds.items()}
    )


def compute_overall_completeness(profile_df: DataFrame) -> DataFrame:
    """Compute each station's percentage of non-null values and the corresponding grade."""
    totals_df = profile_df.groupBy("station_id").agg(
        F.sum("total").alias("cells"), F.sum("missing").alias("null_cells")
    )
    completeness = 100 * (F.col("cells") - F.col("null_cells")) / F.col("cells")
    return totals_df.withColumns(
        {
            "completeness": completeness,
            "grade": _grade_completeness(completeness, TABLE_GRADES),
        }
    )


def compute_completeness_tiers(profile_df: DataFrame) -> DataFrame:
    """Group each station's columns by tier, including empty tiers. ``poor`` columns are candidates for removal."""
    column_in_tier = F.when(
        _grade_completeness(F.col("completeness"), COLUMN_TIERS) == F.col("tier"),
        F.col("column_name"),
    )
    return (
        profile_df.withColumn("tier", F.explode(F.lit(list(COLUMN_TIERS))))
        .groupBy("station_id", "tier")
        .agg(
            F.count(column_in_tier).cast("int").alias("n_columns"),
            F.sort_array(F.collect_list(column_in_tier)).alias("column_names"),
        )
    )


def compute_topic_completeness(
    profile_df: DataFrame, keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> DataFrame:
    """Average completeness per station and topic. Columns can match several topics; unmatched ones go to ``Other``."""
    column_name = F.col("column_name")
    matches = (
        F.when(F.exists(F.lit(list(substrings)), column_name.contains), topic)
        for topic, substrings in keywords.items()
    )
    return (
        profile_df.withColumn(
            "topic", F.explode_outer(F.array_compact(F.array(*matches)))
        )
        .fillna({"topic": "Other"})
        .groupBy("station_id", "topic")
        .agg(
            F.count("*").cast("int").alias("n_columns"),
            F.avg("completeness").alias("mean_completeness"),
        )
    )


def get_best_and_worst_columns(profile_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each station's ``top_n`` most and least complete columns, ranked among all its columns."""
    station_window = Window.partitionBy("station_id")
    rank = F.row_number().over(station_window.orderBy("missing", "column_name"))
    side = first_matching_condition(
        {
            "best": rank <= top_n,
            "worst": rank > F.count("*").over(station_window) - top_n,
        }
    )
    return profile_df.select(
        "station_id",
        rank.alias("rank"),
        side.alias("side"),
        "column_name",
        "missing",
        "completeness",
    ).dropna(subset="side")


def compute_temporal_coverage(readings_df: DataFrame, now: datetime) -> DataFrame:
    """Compute each station's coverage of the hourly grid, flagging low coverage and large gaps."""
    daily_masks_df = grid.aggregate_hour_masks(
        readings_df.filter(_is_in_grid_range(now)), ["station_id"]
    )
    station_stats_df = daily_masks_df.groupBy("station_id").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum(F.bit_count("hours")).alias("observed_hours"),
    )
    span_hours = hours_between(F.col("first_ts"), F.col("last_ts")) + 1
    coverage = 100 * F.col("observed_hours") / count_expected_hours(now)
    missing_hours = span_hours - F.col("observed_hours")
    return station_stats_df.withColumns(
        {
            "expected_hours": F.lit(count_expected_hours(now)).cast("bigint"),
            "coverage": coverage,
            "missing_hours": missing_hours,
            "low_coverage": coverage < _LOW_COVERAGE_PERCENT,
            "large_gaps": 100 * missing_hours > _LARGE_GAPS_PERCENT * span_hours,
        }
    )


def find_missing_station_hours(readings_df: DataFrame, now: datetime) -> DataFrame:
    """Return the grid hours with no data between each station's first and last reading."""
    return grid.find_missing_hours(
        readings_df.filter(_is_in_grid_range(now)), ["station_id"]
    )


def future_readings(readings_df: DataFrame, now: datetime) -> DataFrame:
    """Return each station's total and future-dated reading counts, and how many days the latest is past ``now``.

    Future-dated readings are not dropped, but they extend the station's calendar and become its latest feature day.
    """
    now_utc = timestamp_ntz_literal(to_utc(now))
    return readings_df.groupBy("station_id").agg(
        F.count("*").alias("n_readings"),
        F.count_if(F.col("ts") > now_utc).alias("n_future"),
        F.max("ts").alias("last_ts"),
        F.greatest(F.datediff(F.max("ts"), now_utc), F.lit(0)).alias("days_ahead"),
    )


def compute_reading_duplicate_stats(readings_df: DataFrame) -> DataFrame:
    """Count duplicate hourly readings per station and category."""
    stats_df = keyed.compute_duplicate_stats(
        readings_df, ["station_id", "category"], "ts"
    )
    return stats_df.withColumnRenamed("distinct_keys", "distinct_hours")


def estimate_reading_duplicate_stats(readings_df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct station-hours and stations per category and month.

    Only the HLL sketches are shuffled, not the readings.
    """

    def estimate_distinct_count(*columns: str) -> Column:
        estimate = F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64(*columns), _SKETCH_BITS)
        )
        return F.least(estimate, F.count("*"))

    return readings_df.groupBy(
        "category", F.trunc(F.col("ts").cast("date"), "month").alias("month")
    ).agg(
        F.count("*").alias("total_rows"),
        estimate_distinct_count(*HOUR_KEY).alias("approx_keys"),
        estimate_distinct_count("station_id").alias("approx_stations"),
    )
