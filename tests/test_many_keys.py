"""Tests for semi joins with too many keys to broadcast."""

import pytest

from bathecast.operators.joins import semi_join
from tests.support.costs import costs


@pytest.fixture(autouse=True)
def too_many_keys(monkeypatch):
    monkeypatch.setattr("bathecast.operators.joins._MOST_BROADCAST_KEYS", 0)


@pytest.mark.parametrize("salt_by", [None, "id"])
def test_unmatched_rows_are_filtered_before_shuffle(spark, salt_by):
    df = spark.range(5000).selectExpr("id", "string(id % 7) as site_id")
    with costs(spark) as metrics:
        matched_rows = semi_join(
            df, df.filter("id % 500 = 0"), "site_id", "id", salt_by=salt_by
        ).collect()
    assert sorted(row.id for row in matched_rows) == list(range(0, 5000, 500))
    assert max(metrics.shuffled_rows) < 1000


@pytest.mark.parametrize("kind", ["bigint", "int"])
def test_semi_join_is_exact_with_saturated_filter_and_mixed_key_types(
    spark, monkeypatch, kind
):
    monkeypatch.setattr("bathecast.operators.joins._FILTER_WORDS", 2)
    df = spark.range(600).selectExpr("nullif(id div 2, 0) as key")
    keys_df = spark.range(0, 300, 3).selectExpr(f"{kind}(nullif(id, 0)) as key")
    assert sorted(row.key for row in semi_join(df, keys_df, "key").collect()) == sorted(
        [*range(3, 300, 3)] * 2
    )
