"""Tests for bulk daily aggregation of synthetic station readings."""

import pytest

from bathecast.catalog import CATEGORIES
from bathecast.plans.daily_weather import summarize_readings
from bathecast.plans.layers import Layers
from tests.support.costs import costs
from tests.support.readings import create_dirty_readings_df, create_readings_df


@pytest.mark.parametrize(
    ("categories", "at_once"), [(CATEGORIES, 7), (["precipitation"], 10_000)]
)
def test_bulk_daily_summaries_match_standard_aggregation(
    spark, monkeypatch, categories, at_once
):
    monkeypatch.setattr("bathecast.plans.line_batches.LINES_AT_ONCE", at_once)
    readings_df = create_dirty_readings_df(spark)
    bulk_df = summarize_readings(readings_df, categories, bulk=True)
    aggregated_df = summarize_readings(readings_df, categories)
    assert bulk_df.dtypes == aggregated_df.dtypes
    assert sorted(bulk_df.collect()) == sorted(aggregated_df.collect()) != []


def test_weather_features_shuffle_at_most_one_row_per_day(spark, tmp_path):
    layers = Layers.of(spark, tmp_path)
    layers.readings = create_readings_df(spark, 30)
    with costs(spark) as metrics:
        assert layers.all_weather_features.count() == 30
    assert max(metrics.shuffled_rows) <= 30
