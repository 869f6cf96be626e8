"""Tests for the shuffle cost of aggregating synthetic station readings into daily weather for model features."""

from bathecast.catalog import CATEGORIES
from bathecast.plans.layers import Layers
from tests.support.costs import costs
from tests.support.readings import create_readings_df


def test_duplicate_readings_are_shuffled_at_daily_not_hourly_grain(spark, tmp_path):
    layers = Layers.of(spark, tmp_path)
    readings_df = create_readings_df(spark, 30)
    layers.readings = readings_df.union(readings_df).coalesce(1)
    with costs(spark) as metrics:
        daily_rows = layers.weather_days.collect()
    assert [(row.hours, row.r1_hours) for row in daily_rows] == [(24, 24)] * 30
    assert max(metrics.shuffled_rows) <= 30 * len(CATEGORIES)
