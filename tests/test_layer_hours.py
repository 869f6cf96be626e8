"""Tests for the hourly weather data that feeds the gold tables, using synthetic station readings."""

from bathecast.catalog import CATEGORIES
from bathecast.plans.layers import Layers
from tests.support.costs import costs
from tests.support.readings import create_readings_df


def test_hourly_weather_shuffles_few_bytes_per_reading(spark, tmp_path):
    layers = Layers.of(spark, tmp_path)
    layers.readings = create_readings_df(spark, 30)
    with costs(spark) as metrics:
        assert len(layers.weather().collect()) == 30 * 24
    assert max(metrics.shuffled_rows) <= 2
    assert sum(metrics.shuffled_bytes) < 12 * 30 * 24 * len(CATEGORIES)
