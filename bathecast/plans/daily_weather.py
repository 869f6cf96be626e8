"""Aggregate hourly weather into daily statistics and weather features per station.

Features are computed once per station rather than once per site. Hourly rows are aggregated
exactly once, and all window functions run on daily rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bathecast.catalog import CATEGORIES, CATEGORY_MEASURES, MEASURES
from bathecast.functions.calendar import day_of_year_angle
from bathecast.functions.numbers import number, plausible
from bathecast.operators.columns import with_parsed_columns
from bathecast.operators.grid import densify_days
from bathecast.operators.windows import (
    date_window,
    fill_short_gaps,
    rolling_window,
    expanding_window,
)
from bathecast.plans.readings import (
    CATEGORY_DAY_KEY,
    HOUR_KEY,
    build_clean_days,
    build_clean_lines,
)

STATION_KEY = ("station_id",)

# Measures for which a daily sum is meaningful.
ADDITIVE_MEASURES = ("r1", "sd_so", "sd_lberg")

MEANS_AND_SUMS = (
    *(f"{measure}_mean" for measure in MEASURES),
    *(f"{measure}_sum" for measure in ADDITIVE_MEASURES),
    "weather_missing_frac",
)
EXTREMES = tuple(
    f"{measure}_{extreme}" for measure in MEASURES for extreme in ("min", "max")
)
STATISTICS = (*MEANS_AND_SUMS, *EXTREMES)

# Statistics that also get rolling-window and lag features.
ROLLING_STATISTICS = (
    "tt_tu_mean",
    "rf_tu_mean",
    "p_mean",
    "p0_mean",
    "r1_sum",
    "sd_so_sum",
    "weather_missing_frac",
)
_ROLLING_DAYS = (3, 7)
_LAG_DAYS = (1, 7)
WEATHER_FEATURES = (
    *STATISTICS,
    *(f"{name}_{days}d" for name in ROLLING_STATISTICS for days in _ROLLING_DAYS),
    *(f"{name}_lag{days}" for name in ROLLING_STATISTICS for days in _LAG_DAYS),
)

# Minimum number of measured hours for a daily rain total to be considered reliable.
COMPLETE_DAY_HOURS = 20

# Minimum daily rainfall in mm to count as a wet day and to end a dry spell, respectively.
_WET_DAY_MM = 0.1
_RAIN_DAY_MM = 1.0

# Base daily mean temperature for cooling degree days.
_COOLING_BASE = 18.0


def summarize_days(weather: DataFrame, *, colocated: bool = False) -> DataFrame:
    """Aggregate hourly weather to one row per station and date.

    Returns each measure's mean, min, max, sum and non-null count (``_hours``), the day's ``hours``
    and ``last_hour``, and the fraction of missing cells. The text column always counts as missing.

    A day's rows may be spread over many tasks, and a partial aggregate is six times as wide as an hourly row,
    so the hourly rows (at most 24 per day) are repartitioned first. If they are already ``colocated``, as in
    the stored weather table, only daily aggregates are shuffled. The flag affects performance only.
    """
    measures = [name for name in MEASURES if name in weather.columns]
    agg_funcs = {
        "mean": "avg",
        "min": "min",
        "max": "max",
        "sum": "sum",
        "hours": "count",
    }
    cells_per_hour = len(weather.columns) - len(HOUR_KEY)
    non_null_count = " + ".join(f"int({measure} is not null)" for measure in measures)
    agg_exprs = [
        "count(*) as hours",
        "max(hour(ts)) as last_hour",
        f"sum({cells_per_hour} - ({non_null_count})) / ({cells_per_hour} * count(*)) as weather_missing_frac",
        *(
            f"{func}({name}) as {name}_{suffix}"
            for name in measures
            for suffix, func in agg_funcs.items()
        ),
    ]
    hourly = weather.withColumn("date", F.col("ts").cast("date"))
    partitioned = hourly if colocated else hourly.repartition(*STATION_KEY, "date")
    return partitioned.groupBy(*STATION_KEY, "date").agg(*map(F.expr, agg_exprs))


def summarize_readings(
    readings: DataFrame,
    categories: Sequence[str] = CATEGORIES,
    *,
    unique: bool = False,
    bulk: bool = False,
) -> DataFrame:
    """Compute the :func:`summarize_days` statistics from keyed readings. Set ``unique`` if they have no duplicates.

    Lines are aggregated by day before categories are combined, which avoids aligning 24 times as many rows.
    See ``build_clean_hours`` for ``bulk``.
    """
    daily = (
        build_clean_days(readings, categories).filter("measured <> 0")
        if bulk
        else _aggregate_clean_days(readings, categories, unique)
    )
    measures = [name for name in MEASURES if f"{name}_count" in daily.columns]
    hour_count = "bigint(bit_count(measured))"
    cell_count = f"({len(measures) + ('solar' in categories)} * {hour_count})"
    non_null_count = " + ".join(f"{name}_count" for name in measures)
    select_exprs = [
        f"{hour_count} as hours",
        "length(bin(measured)) - 1 as last_hour",
        f"try_divide({cell_count} - ({non_null_count}), {cell_count}) as weather_missing_frac",
    ]
    for name in measures:
        select_exprs.append(f"try_divide({name}_sum, {name}_count) as {name}_mean")
        select_exprs += (
            f"{name}_min",
            f"{name}_max",
            f"{name}_sum",
            f"{name}_count as {name}_hours",
        )
    return daily.selectExpr(*STATION_KEY, "date", *select_exprs)


def _aggregate_clean_days(
    readings: DataFrame, categories: Sequence[str], unique: bool
) -> DataFrame:
    """Compute the measured days of ``build_clean_days`` with native aggregates, so unused ones can be pruned."""
    lines = build_clean_lines(readings, categories, unique=unique)
    agg_funcs = ("min", "max", "sum", "count")
    value_cols = [name for name in lines.columns if name.startswith("value")]
    category_stats = lines.groupBy(*CATEGORY_DAY_KEY).agg(
        F.expr("bit_or(shiftleft(int(measured), hour)) as measured"),
        *(
            F.expr(f"{func}({name}) as {name}_{func}")
            for name in value_cols
            for func in agg_funcs
        ),
    )
    agg_exprs = ["bit_or(measured) as measured"]
    for category in categories:
        for position, name in enumerate(CATEGORY_MEASURES[category]):
            pivot_expr = f"max(if(kind = {CATEGORIES.index(category)}, value{position}_{{}}, null))".format
            agg_exprs += (
                f"{pivot_expr(func)} as {name}_{func}" for func in ("min", "max", "sum")
            )
            agg_exprs.append(f"nvl({pivot_expr('count')}, 0) as {name}_count")
    indexed_stats = category_stats.withColumn(
        "kind", F.array_position(F.lit(list(CATEGORIES)), F.col("category")) - 1
    )
    return (
        indexed_stats.filter("measured <> 0")
        .groupBy(*STATION_KEY, "date")
        .agg(*map(F.expr, agg_exprs))
    )


def build_station_calendar(daily_stats: DataFrame) -> DataFrame:
    """Add a row of nulls for each date missing from a station's daily statistics."""
    return densify_days(daily_stats, STATION_KEY)


def with_gaps_filled(
    calendar: DataFrame, statistics: Sequence[str] = STATISTICS, max_gap: int = 2
) -> DataFrame:
    """Fill short gaps in the statistics. This looks ahead to later days; use ``max_gap=0`` to avoid leakage."""
    return fill_short_gaps(calendar, STATION_KEY, statistics, max_gap)


def with_rolling_features(calendar: DataFrame) -> DataFrame:
    """Add rolling sums of the daily sums, rolling means of the other statistics, and lags of both."""
    features = {}
    for name in ROLLING_STATISTICS:
        agg_func = F.sum if name.endswith("_sum") else F.avg
        features |= {
            f"{name}_{days}d": agg_func(name).over(rolling_window(STATION_KEY, days))
            for days in _ROLLING_DAYS
        }
        features |= {
            f"{name}_lag{days}": F.lag(name, days).over(date_window(STATION_KEY))
            for days in _LAG_DAYS
        }
    return calendar.withColumns(features)


def with_domain_weather(calendar: DataFrame) -> DataFrame:
    """Add rain, sunshine and temperature features for windows ending at 23:00, and next-day seasonality.

    The windows span whole days, so they can be computed exactly from daily sums and counts. A feature is null
    unless at least half of its window's hours were measured and the station's data extends to the window end.
    """
    reaches_window_end = (F.col("last_hour") == 23) | F.lead("date").over(
        date_window(STATION_KEY)
    ).isNotNull()

    def rolling_sum(column: str, days: int) -> Column:
        return F.sum(column).over(rolling_window(STATION_KEY, days))

    def require_coverage(measure: str, days: int, value: Column) -> Column:
        return F.when(
            reaches_window_end & (rolling_sum(f"{measure}_hours", days) >= 12 * days),
            value,
        )

    season_angle = day_of_year_angle(F.date_add("date", 1))
    return calendar.withColumns(
        {
            "dom_rain_24h": require_coverage("r1", 1, F.col("r1_sum")),
            "dom_rain_48h": require_coverage("r1", 2, rolling_sum("r1_sum", 2)),
            "dom_rain_72h": require_coverage("r1", 3, rolling_sum("r1_sum", 3)),
            "dom_rain_7d": require_coverage("r1", 7, rolling_sum("r1_sum", 7)),
            "dom_rain_max1h_72h": require_coverage(
                "r1", 3, F.max("r1_max").over(rolling_window(STATION_KEY, 3))
            ),
            "dom_sun_72h": require_coverage("sd_so", 3, rolling_sum("sd_so_sum", 3)),
            "dom_airtemp_72h": require_coverage(
                "tt_tu",
                3,
                F.try_divide(
                    rolling_sum("tt_tu_sum", 3), rolling_sum("tt_tu_hours", 3)
                ),
            ),
            "dom_doy_sin": F.sin(season_angle),
            "dom_doy_cos": F.cos(season_angle),
        }
    )


def domain_weather(daily_stats: DataFrame) -> DataFrame:
    """Build the warning model's weather features per station and calendar day."""
    features = with_domain_weather(build_station_calendar(daily_stats))
    return features.select(*STATION_KEY, "date", *_domain_columns(features))


def all_weather_features(daily_stats: DataFrame, max_gap: int = 2) -> DataFrame:
    """Build gap-filled statistics with their rolling and lag features, plus domain features (not gap-filled)."""
    features = with_domain_weather(build_station_calendar(daily_stats))
    features = with_rolling_features(with_gaps_filled(features, max_gap=max_gap))
    return features.selectExpr(
        *STATION_KEY, "date", *WEATHER_FEATURES, *_domain_columns(features)
    )


def _domain_columns(features: DataFrame) -> list[str]:
    return [name for name in features.columns if name.startswith("dom_")]


def compute_dry_spells(daily_stats: DataFrame) -> DataFrame:
    """Compute the wet-day flag, days since rain, running dry-spell mean temperature and cooling degree days.

    Days with unknown rainfall get a null ``days_since_rain`` and do not increment the count.
    """
    filled = with_gaps_filled(
        build_station_calendar(daily_stats), ["r1_sum", "tt_tu_mean"]
    )
    # Round off floating-point error so that 10 x 0.1 mm equals 1 mm regardless of summation order.
    rain = F.round("r1_sum", 6)
    temperature = F.col("tt_tu_mean")
    cooling_degrees = F.when(
        temperature.isNotNull(), F.greatest(temperature - _COOLING_BASE, F.lit(0.0))
    )
    spell_window = expanding_window([*STATION_KEY, "spell"])
    return filled.withColumn(
        "spell", F.count_if(rain >= _RAIN_DAY_MM).over(expanding_window(STATION_KEY))
    ).select(
        *STATION_KEY,
        "date",
        F.coalesce((rain >= _WET_DAY_MM).cast("int"), F.lit(0)).alias("wet_day"),
        F.when(rain.isNotNull(), F.count_if(rain < _RAIN_DAY_MM).over(spell_window))
        .cast("int")
        .alias("days_since_rain"),
        F.avg(temperature).over(spell_window).alias("mean_temp_dry_spell"),
        F.sum(cooling_degrees)
        .over(rolling_window(STATION_KEY, 7))
        .alias("air_temp_cdd_7d"),
    )


def complete_day_rain(
    daily_stats: DataFrame, min_hours: int = COMPLETE_DAY_HOURS
) -> DataFrame:
    """Return rain totals for days with at least ``min_hours`` measured hours, without extrapolation."""
    complete_days = daily_stats.filter(F.col("r1_hours") >= min_hours)
    return complete_days.select(
        *STATION_KEY,
        "date",
        F.col("r1_hours").alias("hours"),
        F.col("r1_sum").alias("rain_mm"),
    )


def compute_deduplicated_totals(readings: DataFrame) -> DataFrame:
    """Compute daily rainfall and sunshine hours from the latest *valid* value for each hour.

    Unlike in the cleaned hourly weather, a later missing value does not overwrite an earlier measurement.
    """
    is_rain = F.col("category") == "precipitation"
    raw_value = F.when(is_rain, F.col("r1")).otherwise(F.col("sd_so"))
    parsed = with_parsed_columns(
        readings.filter(F.col("category").isin("precipitation", "sun")),
        value=number(raw_value),
    )
    hourly = (
        parsed.filter(plausible(F.col("value"), signed=False).isNotNull())
        .groupBy(*HOUR_KEY, is_rain.alias("is_rain"))
        .agg(F.max_by("value", "ingest_seq").alias("value"))
    )
    return hourly.groupBy(*STATION_KEY, F.col("ts").cast("date").alias("date")).agg(
        F.sum(F.when(F.col("is_rain"), F.col("value"))).alias("r1_mm_day"),
        (F.sum(F.when(~F.col("is_rain"), F.col("value"))) / 60).alias(
            "sd_so_hours_day"
        ),
    )
