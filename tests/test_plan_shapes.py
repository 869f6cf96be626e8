"""Tests for physical plan properties that determine scalability on large, skewed input."""

import re

import pytest
from pyspark.sql import functions as F

from bathecast.plans import features, readings, site_hours
from bathecast.queries.directory import QUERIES
from bathecast.sources.inputs import Inputs
from tests.support.rows import day


def get_executed_plan(df) -> str:
    return str(df._jdf.queryExecution().executedPlan())


def count_rows_per_partition(df) -> list[int]:
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


@pytest.fixture
def as_if_large(spark):
    """Return a session that simulates large input by disabling auto-broadcast joins and partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    return session


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("collapse_last_non_null", 1),
        ("approx_duplicate_stats", 1),
        ("future_readings", 1),
        ("fill_short_gaps", 3),
        ("dry_spell_features", 3),
        ("best_worst_columns", 3),
        ("missing_timestamps", 2),
        ("current_weather", 3),
    ],
)
def test_plan_has_single_scan_expected_shuffles_and_no_python_udfs(
    as_if_large, awkward_folder, name, shuffles
):
    plan = get_executed_plan(QUERIES[name](as_if_large, awkward_folder))
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange") == shuffles
    assert not re.search(
        "Python|Arrow|SinglePartition|CartesianProduct|NestedLoop", plan
    )


@pytest.mark.parametrize("name", ["water_quality_series", "water_temperature_outlook"])
def test_water_queries_scan_each_input_once(as_if_large, awkward_folder, name):
    plan = get_executed_plan(QUERIES[name](as_if_large, awkward_folder))
    assert plan.count("FileScan") == 4
    assert plan.count("Exchange") <= 12


def test_rain_query_uses_predicate_pushdown_and_column_pruning(
    as_if_large, awkward_folder
):
    plan = get_executed_plan(QUERIES["complete_day_rain"](as_if_large, awkward_folder))
    assert "EqualTo(category,precipitation)" in plan
    scanned_cols = re.findall(r"(\w+):", plan.partition("ReadSchema: ")[2])
    assert scanned_cols == [
        "ingest_seq",
        "category",
        "stations_id",
        "mess_datum",
        "r1",
        "rs_ind",
        "wrtr",
    ]


def test_duplicate_readings_are_partially_aggregated_before_shuffle(
    as_if_large, awkward_folder
):
    plan = get_executed_plan(
        readings.build_clean_hours(
            readings.to_keyed_readings(Inputs(as_if_large, awkward_folder).readings)
        )
    )
    assert (
        plan.index("Exchange") < plan.index("partial_max_by") < plan.index("FileScan")
    )


def test_history_is_filtered_to_latest_dates_before_shuffle(as_if_large):
    sites_df = as_if_large.range(2).selectExpr(
        "string(id) as site_id", "'7' as station_id"
    )
    dates_df = as_if_large.range(200).select(
        "id", F.date_add(F.lit(day(1)), F.col("id").cast("int")).alias("date")
    )
    station_df = dates_df.selectExpr("'7' as station_id", "date", "id as rain")
    latest_df = features.build_latest_site_features(
        sites_df,
        station_df,
        dates_df.selectExpr("'0' as site_id", "date", "-id as flow"),
    )
    assert (
        len(re.findall("BroadcastHashJoin .*LeftSemi", get_executed_plan(latest_df)))
        == 2
    )
    assert sorted(latest_df.collect()) == [
        ("0", day(200), 199, -199),
        ("1", day(200), 199, None),
    ]


def test_station_shared_by_all_sites_does_not_cause_partition_skew(as_if_large):
    sites_df = as_if_large.range(200).selectExpr(
        "string(id) as site_id", "'7' as station_id"
    )
    dates_df = as_if_large.range(200).select(
        F.date_add(F.lit(day(1)), F.col("id").cast("int")).alias("date")
    )
    station_df = dates_df.withColumn("station_id", F.lit("7"))
    features_df = features.build_site_features(
        features.get_all_feature_days(sites_df, station_df),
        station_df,
        dates_df.withColumn("site_id", F.lit("0")),
    )

    weather_df = station_df.selectExpr(
        "station_id", "cast(date as timestamp_ntz) as ts"
    )
    boundary_dates = F.explode(F.array(F.lit(day(1)), F.lit(day(200)))).alias("date")
    series_df = sites_df.select(
        "site_id", boundary_dates, F.lit("x").alias("code"), F.lit(1.0).alias("value")
    )
    samples_df = weather_df.selectExpr(
        "'0' as site_id",
        "ts as datum",
        "1D as ecoli",
        "1D as entro",
        "1 as file_id",
        "1 as line_no",
    )
    for df in (
        features_df,
        site_hours.site_hours(sites_df, weather_df, series_df, samples_df),
    ):
        partition_sizes = count_rows_per_partition(df)
        assert sum(partition_sizes) == 200 * 200
        assert max(partition_sizes) < sum(partition_sizes) / 4
