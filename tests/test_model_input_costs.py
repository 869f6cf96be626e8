"""Correctness and cost tests for preparing ridge model inputs from synthetic weather and river readings."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from bathecast.catalog import CATEGORIES
from bathecast.functions.times import (
    hour_stamp,
    parse_timestamp_digits,
    parse_hour_fast,
)
from bathecast.models.preparation import unpivot_features
from bathecast.operators.windows import fill_short_gaps
from bathecast.plans import readings, river
from tests.support.costs import costs
from tests.support.readings import create_dirty_readings_df
from tests.support.rows import table


def get_executed_plan(df) -> str:
    return str(df._jdf.queryExecution().executedPlan())


def test_arithmetic_hour_parsing_matches_string_parsing(spark):
    years = ("0000", "0999", "1000", "1582", "1900", "2024", "2025", "9999")
    days = (0, 1, 10, 28, 29, 30, 31, 32)
    parts = [
        (year, month, day, hour)
        for year in years
        for month in range(14)
        for day in days
        for hour in (0, 23, 24)
    ]
    raw_timestamps = [
        f"{year}{month:02}{day:02}{hour:02}" for year, month, day, hour in parts
    ]
    raw_timestamps += [
        "2025030902:30",
        "2025030902999",
        "202503090",
        "202503090 ",
        " 2025030902",
        "+025030902",
        "2025030.02",
    ]
    raw_timestamps += ["20250309٣2", "2025-03-09", "eor", "", None]
    raw_df = table(
        spark, "mess_datum string", [(text,) for text in raw_timestamps]
    ).withColumn("stations_id", F.lit("\t 7\r\n"))
    expected_df = raw_df.select(
        F.lit("7"), F.col("mess_datum").alias("text"), hour_stamp(F.col("mess_datum"))
    ).dropna()
    keyed_df = readings.to_keyed_readings(
        raw_df.withColumn("text", F.col("mess_datum"))
    ).select("station_id", "text", "ts")
    assert sorted(keyed_df.collect()) == sorted(expected_df.collect()) != []
    fast_path_df = keyed_df.filter("year(ts) = 2025")
    assert (
        fast_path_df.filter(
            parse_hour_fast(parse_timestamp_digits(F.col("text"))) == F.col("ts")
        ).count()
        == fast_path_df.count()
    )


@pytest.mark.parametrize("categories", [CATEGORIES[::-1], ["solar"]])
def test_preconcatenated_lines_produce_same_hourly_readings(spark, categories):
    readings_df = create_dirty_readings_df(spark)
    bulk_df = readings.build_clean_hours(
        readings.with_joined_lines(readings_df), categories, bulk=True
    )
    assert (
        sorted(bulk_df.collect())
        == sorted(readings.build_clean_hours(readings_df, categories).collect())
        != []
    )


def test_daily_means_shuffle_one_row_per_gauge_and_day(spark):
    sites_df = table(spark, "site_id string, gauge_prefix string", [("a", "Ober")])
    dates = [f"{day}.5.2025" for day in range(1, 31)]
    rows = [
        ("a", "Obertor", name, day, "1.002,5")
        for day in dates
        for name in river.MODEL_PARAMETERS.values()
    ]
    rows += [
        ("a", "Obertor", "Trübung", "01.05.2025", "1,5"),
        ("a", "Obertor", "Trübung", "31.4.2025", "7"),
    ]
    schema = "site_id string, messstation string, parameter_name string, datum string, tagesmittelwert string"
    river_df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schema)
    with costs(spark) as metrics:
        means = sorted(river.compute_daily_means(river_df, sites_df).collect())
    assert means[0] == ("a", date(2025, 5, 1), 502.0, 1002.5, 1002.5, 1002.5)
    assert [row[2:] for row in means[1:]] == [(1002.5,) * 4] * 29
    assert max(metrics.shuffled_rows) <= 33


def test_fill_short_gaps_avoids_interpreted_higher_order_functions(spark):
    daily_df = spark.range(3).selectExpr(
        "1 as key", "date'2025-01-01' + int(id) as date", "nullif(id, 1) as x"
    )
    filled_df = fill_short_gaps(daily_df, ["key"], ["x"])
    assert "lambdafunction" not in str(filled_df._jdf.queryExecution().optimizedPlan())
    assert [row.x for row in sorted(filled_df.collect())] == [0, 1, 2]


def test_unpivoting_wide_rows_uses_whole_stage_codegen(spark):
    feature_cols = [f"x{i}" for i in range(120)]
    wide_df = (
        spark.range(2)
        .selectExpr(*(f"id + {name[1:]} as {name}" for name in feature_cols))
        .localCheckpoint()
    )
    long_df = unpivot_features(wide_df, feature_cols)
    assert "*(1) Generate" in get_executed_plan(long_df)
    assert sorted(long_df.collect()) == [
        (position, position + row_id) for position in range(120) for row_id in (0, 1)
    ]
