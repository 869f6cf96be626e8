"""Tests for the shuffle cost of aligning synthetic river series with each site's calendar."""

from datetime import date

from bathecast.plans.site_hours import _build_river_calendar
from tests.support.costs import costs


def test_river_calendar_aggregates_and_forward_fills_in_one_shuffle(spark):
    series_df = spark.range(4).selectExpr(
        "'a' as site_id",
        "date'2025-01-01' + int(id % 2 * 2) as date",
        "string(id div 2) as code",
        "1D as value",
    )
    with costs(spark) as metrics:
        daily_rows = _build_river_calendar(series_df).collect()
    assert sorted((row.date, len(row.river)) for row in daily_rows) == [
        (date(2025, 1, n), 2) for n in (1, 2, 3)
    ]
    assert [count for count in metrics.shuffled_rows if count] == [4]
