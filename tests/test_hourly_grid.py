"""Tests for building a dense hourly grid from potentially sparse readings."""

from datetime import UTC, datetime

from bathecast.catalog import READING_FIELDS
from bathecast.plans.bronze import build_hourly_grid
from tests.support.costs import costs
from tests.support.rows import collect_records, table


def test_missing_hours_are_generated_without_being_shuffled(spark):
    input_rows = [
        ("1", datetime(2023, 1, 2, 5), "1"),
        ("1", datetime(2023, 1, 2, 6, 30), "2"),
        ("2", datetime(2022, 1, 1), "3"),
    ]
    readings_df = table(
        spark, "station_id string, ts timestamp_ntz, value string", input_rows
    ).selectExpr(
        "*",
        "'precipitation' as category",
        "1L as ingest_seq",
        *(f"value as {name}" for name in READING_FIELDS),
    )
    with costs(spark) as metrics:
        grid = collect_records(
            build_hourly_grid(readings_df, datetime(2023, 1, 30, tzinfo=UTC))
        )
    assert (
        len(grid)
        == len({(row["station_id"], row["ts"]) for row in grid})
        == 2 * 31 * 24
    )
    assert [(row["station_id"], row["ts"], row["r1"]) for row in grid if row["r1"]] == [
        (*input_rows[0][:2], 1.0)
    ]
    assert sum(metrics.shuffled_rows) < len(grid) / 10
