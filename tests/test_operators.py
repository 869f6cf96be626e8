"""Tests for DataFrame operators against hand-computed examples and brute-force reference results."""

import math
import random
import statistics
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from bathecast.operators import columns, grid, joins, keyed, ranking, windows
from tests.support.rows import column, create_daily_series, day, collect_records, table

SITE = ["site_id"]
_ = None


def collect_sorted_tuples(df) -> list[tuple]:
    return sorted((tuple(row.values()) for row in collect_records(df)), key=repr)


def test_deduplicate_keeps_whole_row_and_last_non_null_works_per_column(spark):
    df = table(
        spark,
        "key string, seq int, a int, b int",
        [("k", 1, 1, 5), ("k", 2, 2, _), ("k", 2, 2, _)],
    )
    assert collect_sorted_tuples(keyed.deduplicate_by_key(df, ["key"], ["seq"])) == [
        ("k", 2, 2, _)
    ]
    assert collect_sorted_tuples(
        df.agg(*(keyed.last_non_null(F.col(name), F.col("seq")) for name in "ab"))
    ) == [(2, 5)]


def test_upsert_and_insert_by_key(spark):
    existing_df = table(spark, "key int, old string", [(1, "a"), (2, "b")])
    updates_df = table(spark, "key int, new string", [(2, "B"), (3, "C")])
    assert collect_sorted_tuples(keyed.upsert(existing_df, updates_df, ["key"])) == [
        (1, "a", _),
        (2, _, "B"),
        (3, _, "C"),
    ]
    inserted_df = keyed.union_with_new_flag(
        existing_df, keyed.anti_join(updates_df, existing_df, ["key"]), "added"
    ).drop("new")
    assert collect_sorted_tuples(inserted_df) == [
        (1, "a", False),
        (2, "b", False),
        (3, _, True),
    ]
    upserted_df = keyed.upsert_by_key(
        existing_df.union(existing_df.where("key = 2")), updates_df, ["key"]
    ).select("key", "old", "action")
    assert collect_sorted_tuples(upserted_df) == [
        (1, "a", "kept"),
        (2, _, "replaced"),
        (3, _, "added"),
    ]


def test_upsert_ignores_stale_updates(spark):
    existing_df, stale_df = (
        table(spark, "key int, seq int", [(1, seq)]) for seq in (9, 4)
    )
    assert collect_sorted_tuples(
        keyed.upsert(existing_df, stale_df, ["key"], ["seq"])
    ) == [(1, 9)]


def test_require_unique_keys_reports_duplicate_key(spark):
    with pytest.raises(ValueError, match="labels repeats the key {'key': 2}"):
        keyed.require_unique_keys(
            table(spark, "key int", [(1,), (2,), (2,)]), ["key"], "labels"
        )


def test_resolve_column_names():
    assert columns.resolve_column_names(
        ["wet", "b", "rain", "x"], ["b", "rain"], {"wet": "rain"}
    ) == ["rain", "b"]
    with pytest.raises(ValueError, match="x"):
        columns.resolve_column_names(["x"], ["b"], {}, strict=True)


def test_with_parsed_columns_prevents_inlining_parser_into_filters(spark):
    parsed_df = columns.with_parsed_columns(
        spark.range(3), digest=F.md5(F.col("id").cast("string"))
    ).where("digest > 'a'")
    assert str(parsed_df._jdf.queryExecution().optimizedPlan()).count("md5") == 1


def test_densify_and_forward_fill_days(spark):
    sparse_df = table(
        spark,
        "site_id string, date date, x double",
        [("a", day(1), 5.0), ("a", day(3), _), ("a", day(4), 7.0)],
    )
    assert column(grid.densify_days(sparse_df, SITE, extend=1), "x", "date") == [
        5,
        _,
        _,
        7,
        _,
    ]
    assert column(grid.forward_fill_days(sparse_df, SITE), "x", "date") == [5, 5, _, 7]


def test_date_ranges_of_any_length_explode_to_one_row_per_day(spark):
    lengths = [1, 1023, 1024, 1025, 2048, 330_000]
    ranges_df = table(
        spark,
        "site_id int, last date",
        [(-1, _), (0, day(0)), *((n, day(n)) for n in lengths)],
    )
    dates_df = grid.with_exploded_dates(
        ranges_df, "date", F.lit(day(1)), F.col("last"), spread_by=SITE
    )
    stats_df = dates_df.groupBy("site_id").agg(
        F.count("*"), F.count_distinct("date"), F.min("date"), F.max("date")
    )
    assert sorted(stats_df.collect()) == [(n, n, n, day(1), day(n)) for n in lengths]
    assert (
        max(
            row["count"]
            for row in dates_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < sum(lengths) / 4
    )


def test_forward_fill_days_handles_multi_year_gap(spark):
    sparse_df = table(
        spark,
        "site_id string, date date, x double",
        [("a", day(1), 5.0), ("a", day(3000), 7.0)],
    )
    assert column(grid.forward_fill_days(sparse_df, SITE), "x", "date") == [
        5
    ] * 2999 + [7]


def test_missing_hours_are_bounded_by_first_and_last_timestamp(spark):
    rows = [
        ("a", datetime(2024, 3, 9, 22)),
        ("a", datetime(2024, 3, 11, 1)),
        ("b", datetime(2024, 3, 10, 5)),
    ]
    missing = column(
        grid.find_missing_hours(
            table(spark, "site_id string, ts timestamp_ntz", rows * 2), SITE
        ),
        "ts",
        "ts",
    )
    assert (missing[0], missing[-1], len(missing)) == (
        datetime(2024, 3, 9, 23),
        datetime(2024, 3, 11, 0),
        26,
    )


@pytest.mark.parametrize(
    ("max_gap", "wanted"),
    [
        (0, [_, 2, _, _, 8, _, _, _, 4, _, 6, _]),
        (1, [_, 2, _, _, 8, _, _, _, 4, 5, 6, _]),
        (2, [_, 2, 5, 5, 8, _, _, _, 4, 5, 6, _]),
        (3, [_, 2, 5, 5, 8, 6, 6, 6, 4, 5, 6, _]),
    ],
)
def test_fill_short_gaps(spark, max_gap, wanted):
    daily_df = create_daily_series(spark, x=[_, 2, _, _, 8, _, _, _, 4, _, 6, _])
    assert (
        column(windows.fill_short_gaps(daily_df, SITE, ["x"], max_gap), "x", "date")
        == wanted
    )


def test_forward_and_backward_fill(spark):
    daily_df = create_daily_series(spark, x=[_, 4, _, _, 9, _])
    assert column(
        windows.fill_forward_backward(daily_df, SITE, ["x"]), "x", "date"
    ) == [4, 4, 4, 4, 9, 9]
    assert column(
        daily_df.withColumn("x", windows.forward_fill("x", SITE, 1)), "x", "date"
    ) == [_, 4, 4, _, 9, 9]


def test_filter_trailing_days(spark):
    daily_df = create_daily_series(spark, x=[1, 2, 3, 4])
    assert column(windows.filter_trailing_days(daily_df, SITE, 2), "x", "date") == [
        3,
        4,
    ]
    assert column(
        windows.filter_trailing_days(daily_df, SITE, None, day(3)), "x", "date"
    ) == [1, 2, 3]
    with pytest.raises(ValueError, match="at least one day"):
        windows.filter_trailing_days(daily_df, SITE, 0)


def test_asof_join_preserves_nulls_in_matched_row(spark):
    right_df = table(
        spark,
        "site_id string, date date, y double",
        [("a", day(2), 5.0), ("a", day(4), _), ("b", day(1), 9.0)],
    )
    assert column(
        joins.asof_join(create_daily_series(spark, x=[0] * 4), right_df, SITE, "date"),
        "y",
        "date",
    ) == [_, 5, 5, _]


def test_salted_join_matches_regular_join(spark):
    skewed_df = spark.range(300).select(
        "id",
        F.when(F.col("id") > 2, 0).otherwise(F.nullif("id", F.lit(0))).alias("key"),
    )
    lookup_df = table(spark, "key long, name string", [(0, "hot"), (1, "cold")])
    assert collect_sorted_tuples(
        joins.salted_join(skewed_df, lookup_df, "key", salt_by="id", how="left")
    ) == collect_sorted_tuples(skewed_df.join(lookup_df, "key", "left"))


@pytest.fixture
def many_ranges(spark):
    """Disable AQE partition coalescing so that a small table keeps multiple range partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.usefixtures("many_ranges")
def test_row_index_is_contiguous_per_group_across_range_partitions(spark):
    df = spark.range(2000).select(
        (F.col("id") % 10 == 0).alias("group"), F.hash("id").alias("order")
    )
    indexed_df = ranking.with_row_index(df, "index", ["group"], ["order"])
    assert column(indexed_df, "index", "group", "order") == [*range(1800), *range(200)]


def test_medians_are_exact_for_groups_far_larger_than_quantile_sketch(spark):
    log_uniform = F.exp(F.hash("id") / 2**28)
    groups = {
        "even": log_uniform,
        "odd": F.when(F.col("id") > 0, log_uniform),
        "split": (F.col("id") % 2).cast("double"),
    }
    groups["few"] = F.get(
        F.array(*map(F.lit, (1.0, 2.0, 3.0, 10.0))), F.col("id").cast("int")
    )
    values_df = (
        spark.range(200_000)
        .withColumns(groups)
        .unpivot([], list(groups), "key", "value")
    )
    expected = (
        values_df.toPandas()
        .dropna()
        .groupby("key")["value"]
        .agg(statistics.median)
        .to_dict()
    )
    assert dict(ranking.compute_exact_medians(values_df, ["key"]).collect()) == expected
    assert (expected["few"], expected["split"]) == (2.5, 0.5)
