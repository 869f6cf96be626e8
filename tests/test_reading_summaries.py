"""Tests for aggregating daily weather directly from synthetic station readings."""

from datetime import datetime

import pytest

from bathecast.catalog import CATEGORIES, READING_FIELDS
from bathecast.plans import daily_weather
from bathecast.plans.readings import build_clean_hours, filter_hourly_weather
from tests.support.rows import table


@pytest.mark.parametrize("categories", [CATEGORIES, ["precipitation"]])
def test_daily_summaries_from_readings_match_those_from_hourly_weather(
    spark, categories
):
    raw_values = [" 1.5", "-2", "-999", None, "", "1;2", "1e999", "x", "0.25"]
    rows = [
        (
            "1",
            CATEGORIES[n % 7],
            datetime(2025, 1, 1 + n % 5, 23 * (n % 2)),
            n,
            raw_values[n % 9],
        )
        for n in range(100)
    ]
    rows += [
        ("2", "sun", datetime(2025, 1, 1), 100, "-1"),
        ("3", "solar", datetime(2025, 1, 1, 5), 101, "x"),
        ("4", "sun", datetime(2022, 12, 31, 23), 102, "1"),
        ("5", "wind", datetime(2025, 1, 1), 103, "1"),
    ]
    schema = "station_id string, category string, ts timestamp_ntz, ingest_seq long, text string"
    readings_df = table(spark, schema, rows).selectExpr(
        "*", *(f"text as {name}" for name in READING_FIELDS)
    )
    expected_df = daily_weather.summarize_days(
        filter_hourly_weather(build_clean_hours(readings_df, categories))
    )
    actual_df = daily_weather.summarize_readings(readings_df, categories)
    assert actual_df.dtypes == expected_df.dtypes
    assert sorted(actual_df.collect()) == sorted(expected_df.collect()) != []
