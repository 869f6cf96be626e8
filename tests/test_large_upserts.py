"""Tests for upserts that are too large for a broadcast lookup."""

from pathlib import Path

import pytest

from bathecast.sources.table import PartitionField, Table
from tests.support.costs import costs

NUM_ROWS = 120_000


@pytest.fixture
def stored(spark, tmp_path) -> Table:
    return Table(
        spark, str(tmp_path / "table"), PartitionField("of_kind", "kind", "kind")
    )


def create_versioned_df(spark, seq: int):
    return spark.range(NUM_ROWS).selectExpr(
        "if(id % 2 = 0, 'a', 'b') as kind", "id as key", f"{seq}L as seq"
    )


def upsert(target: Table, updates_df):
    return target.upsert(updates_df, ["kind", "key"], ["seq"])


def test_upsert_shuffles_existing_and_incoming_rows_once(spark, stored):
    upsert(stored, create_versioned_df(spark, 1))
    with costs(spark) as metrics:
        merged_df = upsert(stored, create_versioned_df(spark, 2))
    assert [count for count in metrics.shuffled_rows if count > NUM_ROWS / 2] == [
        2 * NUM_ROWS
    ]
    assert merged_df.groupBy("seq").count().collect() == [(2, NUM_ROWS)]


def test_single_update_among_duplicates_rewrites_only_its_partition(
    spark, stored, monkeypatch
):
    monkeypatch.setattr("bathecast.sources.table._PROBES", 10)
    upsert(stored, create_versioned_df(spark, 1))
    merged_df = upsert(
        stored,
        create_versioned_df(spark, 1).selectExpr(
            "kind", "key", "if(key = 7, key, seq) as seq"
        ),
    )
    assert sorted(merged_df.filter("seq > 1").collect()) == [("b", 7, 7)]
    assert stored.changes_since(1) == (2, {"b"})
    assert merged_df.count() == NUM_ROWS


def test_hot_key_is_deduplicated_before_shuffle(spark, stored):
    duplicates_df = spark.range(NUM_ROWS).selectExpr(
        "string(null) as kind", "bigint(null) as key", "id as seq"
    )
    with costs(spark) as metrics:
        merged_df = upsert(stored, duplicates_df)
    assert sum(metrics.shuffled_rows) < NUM_ROWS / 100
    assert merged_df.collect() == [(None, None, NUM_ROWS - 1)]
    assert len(list(Path(stored.path).rglob("*.parquet"))) == 1
