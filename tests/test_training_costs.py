"""Tests for the shuffle cost of joining a synthetic label to a long synthetic feature history."""

from datetime import date

from bathecast.plans.layers import Layers
from tests.support.costs import costs
from tests.support.rows import table


def test_only_rows_near_label_dates_are_shuffled(spark, tmp_path):
    layers = Layers.of(spark, tmp_path)
    dates_df = spark.range(1000).selectExpr("id", "date'2025-01-01' + int(id) as date")
    layers.inputs.sites = table(
        spark, "site_id string, station_id string", [("a", "7")]
    )
    layers.labels = table(
        spark, "site_id string, date date", [("a", date(2025, 1, 10))]
    )
    layers.all_weather_features = dates_df.selectExpr(
        "'7' as station_id", "date", "id as rain"
    )
    layers.domain_river = dates_df.selectExpr("'a' as site_id", "date", "-id as flow")
    with costs(spark) as metrics:
        assert layers.training_dataset().collect() == [("a", date(2025, 1, 10), 8, -8)]
    assert max(metrics.shuffled_rows) < 10
