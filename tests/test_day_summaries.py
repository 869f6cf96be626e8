"""Tests for daily aggregation when a day's hourly rows span partitions, as they do in any large table."""

from bathecast.catalog import MEASURES
from bathecast.plans.daily_weather import summarize_days
from tests.support.costs import costs
from tests.support.rows import collect_records


def test_daily_aggregation_adds_little_shuffle_overhead_over_repartition(spark):
    hourly_df = spark.range(0, 24 * 400, 1, 24).selectExpr(
        "string(id % 400) as station_id",
        "timestampadd(HOUR, id div 400, timestamp_ntz'2025-06-01') as ts",
        *(f"rand({100 * seed}) as {name}" for seed, name in enumerate(MEASURES)),
    )
    with costs(spark) as repartition_metrics:
        collect_records(hourly_df.repartition("station_id"))
    with costs(spark) as aggregation_metrics:
        daily_rows = collect_records(summarize_days(hourly_df))
    assert [row["hours"] for row in daily_rows] == [24] * 400
    assert sum(aggregation_metrics.shuffled_bytes) < 1.2 * sum(
        repartition_metrics.shuffled_bytes
    )
