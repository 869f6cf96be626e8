"""Join each site's weather, river and lab data into an hourly time series, and aggregate it by day."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bathecast.catalog import MEASURES, SITE_HISTORY_START
from bathecast.functions.times import is_full_hour, timestamp_ntz_literal
from bathecast.operators.columns import to_double_array, column_name_at
from bathecast.operators.grid import (
    ALL_HOURS_MASK,
    has_hour,
    hour_bit,
    forward_fill_days,
)
from bathecast.operators.joins import prevent_broadcast
from bathecast.plans.readings import HOUR_KEY

LAB_COUNTS = ("ecoli", "entro")

# Lineage columns of a sample, also used to order samples within an hour.
SAMPLE_ORIGIN = ("file_id", "line_no")

_SNAPSHOT_HOURS = {"at_00": 0, "at_06": 6, "at_12": 12, "at_18": 18}
_MIDNIGHT_MASK = 1


def site_hours(
    sites_df: DataFrame,
    weather_df: DataFrame,
    river_series_df: DataFrame,
    samples_df: DataFrame,
    start: datetime = SITE_HISTORY_START,
) -> DataFrame:
    """Join river and lab values to each site's hourly weather from ``start`` on, within its river data's time range.

    ``river`` holds the series of the latest day with river data. An hour with multiple samples has one row
    per sample. River data and samples are combined per site and day first, so the large result comes from a
    single join on station and day and is never shuffled, regardless of how many sites share a station.
    """
    river_days_df = _build_river_calendar(river_series_df).filter(
        F.col("date") >= F.lit(start.date())
    )
    river_samples_df = _split_by_samples(
        river_days_df.join(sites_df.select("site_id", "station_id"), "site_id"),
        samples_df,
    )
    weather_with_date_df = weather_df.filter(
        F.col("ts") >= timestamp_ntz_literal(start)
    ).withColumn("date", F.col("ts").cast("date"))
    return (
        river_samples_df.join(
            prevent_broadcast(weather_with_date_df), ["station_id", "date"]
        )
        .filter(has_hour(F.col("hours"), F.hour("ts")))
        .select(
            "site_id",
            "ts",
            *weather_df.drop(*HOUR_KEY).columns,
            *LAB_COUNTS,
            "river",
            *SAMPLE_ORIGIN,
        )
    )


def site_days(
    sites_df: DataFrame,
    weather_df: DataFrame,
    river_series_df: DataFrame,
    samples_df: DataFrame,
    start: datetime = SITE_HISTORY_START,
) -> DataFrame:
    """Build the daily equivalent of :func:`site_hours` without generating hourly rows. Each input is read once.

    Each row has the site's settings, ``river``, an ``hours`` bitmask, ``has_weather`` (true if any of those hours
    has a measurement) and ``sampled``: per sampled hour, the sample count ``n`` and each lab value's sum and count.
    """
    date = F.col("ts").cast("date").alias("date")
    bit = hour_bit(F.col("ts"))
    measured_bit = F.when(F.coalesce(*MEASURES).isNotNull(), bit).otherwise(0)
    station_days_df = (
        weather_df.filter(F.col("ts") >= timestamp_ntz_literal(start))
        .groupBy("station_id", date)
        .agg(
            F.bit_or(bit).alias("weather_hours"),
            F.bit_or(measured_bit).alias("measured_hours"),
        )
    )
    agg_exprs = [
        F.expr(f"{agg_func}({name}) as {name}_{agg_func}")
        for name in LAB_COUNTS
        for agg_func in ("sum", "count")
    ]
    hourly_samples_df = (
        samples_df.filter(is_full_hour(F.col("datum")))
        .groupBy(
            "site_id",
            F.col("datum").cast("date").alias("date"),
            F.hour("datum").alias("hour"),
        )
        .agg(F.count("*").alias("n"), *agg_exprs)
    )
    hourly_stats = F.struct(*hourly_samples_df.drop("site_id", "date").columns)
    daily_samples_df = hourly_samples_df.groupBy("site_id", "date").agg(
        F.collect_list(hourly_stats).alias("sampled")
    )

    hours_mask = F.col("hours").bitwiseAND(F.col("weather_hours"))
    return (
        _build_river_calendar(river_series_df)
        .join(sites_df, "site_id")
        .join(prevent_broadcast(daily_samples_df), ["site_id", "date"], "left")
        .join(prevent_broadcast(station_days_df), ["station_id", "date"])
        .filter(hours_mask != 0)
        .select(
            *sites_df.columns,
            "date",
            "river",
            hours_mask.alias("hours"),
            (hours_mask.bitwiseAND(F.col("measured_hours")) != 0).alias("has_weather"),
            F.filter(
                F.coalesce("sampled", F.array()),
                lambda entry: has_hour(hours_mask, entry.hour),
            ).alias("sampled"),
        )
    )


def _build_river_calendar(river_series_df: DataFrame) -> DataFrame:
    """Return one row per site and day of river data, forward-filling missing days. The last day covers only 00:00."""
    entry = F.when(F.col("value").isNotNull(), F.struct("code", "value"))
    # Forward filling needs each site in one partition, so repartition first to share one shuffle with the aggregation.
    partitioned_df = river_series_df.repartition("site_id")
    daily_df = partitioned_df.groupBy("site_id", "date").agg(
        F.sort_array(F.collect_list(entry)).alias("river")
    )
    hours_mask = F.when(F.col("is_last"), _MIDNIGHT_MASK).otherwise(ALL_HOURS_MASK)
    return forward_fill_days(daily_df, ["site_id"]).select(
        "site_id", "date", "river", hours_mask.alias("hours")
    )


def _split_by_samples(daily_df: DataFrame, samples_df: DataFrame) -> DataFrame:
    """Split each day's ``hours`` bitmask into one row per on-the-hour sample and one row for the remaining hours."""
    join_keys = ["site_id", "date"]
    full_hour_samples_df = samples_df.filter(is_full_hour(F.col("datum"))).withColumns(
        {"date": F.col("datum").cast("date"), "taken": hour_bit(F.col("datum"))}
    )
    sample_masks_df = full_hour_samples_df.groupBy(*join_keys).agg(
        F.bit_or("taken").alias("taken")
    )
    hours_mask = F.col("hours")
    with_sample_df = daily_df.join(
        prevent_broadcast(full_hour_samples_df), join_keys
    ).withColumn("hours", hours_mask.bitwiseAND(F.col("taken")))
    unsampled_mask = hours_mask.bitwiseAND(ALL_HOURS_MASK - F.zeroifnull("taken"))
    without_sample_df = daily_df.join(
        prevent_broadcast(sample_masks_df), join_keys, "left"
    ).withColumn("hours", unsampled_mask)
    return with_sample_df.unionByName(without_sample_df, allowMissingColumns=True)


def masterdata(hourly_df: DataFrame) -> DataFrame:
    """Compute the mean, min, max and four snapshots for each site, day and series that has a value."""
    with_date_hour_df = hourly_df.withColumns(
        {"date": F.col("ts").cast("date"), "hour": F.hour("ts")}
    )
    river_code = F.get("river", F.col("position") - len(MEASURES))["code"]
    series_name = F.when(
        F.col("position") < len(MEASURES), column_name_at(MEASURES, "position")
    ).otherwise(river_code)
    # Only lab counts can vary within an hour, so the other series can use a cheaper aggregate.
    weather_river_df = _aggregate_to_daily(
        with_date_hour_df,
        F.concat(to_double_array(MEASURES), "river.value"),
        series_name,
        "max(if({now}, value, null))",
    )
    first_sample_template = (
        f"min_by(value, struct({', '.join(SAMPLE_ORIGIN)})) filter (where {{now}})"
    )
    samples_df = with_date_hour_df.dropna(subset="file_id")
    return weather_river_df.union(
        _aggregate_to_daily(
            samples_df,
            to_double_array(LAB_COUNTS),
            column_name_at(LAB_COUNTS, "position"),
            first_sample_template,
        )
    )


def _aggregate_to_daily(
    hourly_df: DataFrame, values: Column, series_name: Column, snapshot_template: str
) -> DataFrame:
    """Explode the hourly ``values`` array and aggregate by site, day and each position's ``series_name``.

    The explode and partial aggregation share one whole-stage codegen loop, so only daily rows are shuffled.
    A column per series would be too wide for codegen and take three times as long.
    """
    exploded_df = hourly_df.select(
        "*", F.posexplode(values).alias("position", "value")
    ).dropna(subset="value")
    return exploded_df.groupBy("site_id", "date", series_name.alias("series")).agg(
        F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        *(
            F.expr(snapshot_template.format(now=f"hour = {hour}")).alias(column)
            for column, hour in _SNAPSHOT_HOURS.items()
        ),
    )
