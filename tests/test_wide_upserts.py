"""Tests for upserting rows with many string columns."""

from bathecast.plans.readings import READING_KEY
from bathecast.sources.table import PartitionField, Table
from tests.support.costs import costs
from tests.support.readings import create_readings_df


def test_upsert_of_sparse_columns_shuffles_fewer_bytes_than_repartition(
    spark, tmp_path
):
    readings_df = create_readings_df(spark, 100)
    target_table = Table(
        spark, str(tmp_path), PartitionField("kind", "category", "category")
    )
    with costs(spark) as repartition_metrics:
        expected_rows = sorted(readings_df.repartition(2, "category").collect())
    with costs(spark) as upsert_metrics:
        merged_df = target_table.upsert(readings_df, READING_KEY, ["ingest_seq"])
    assert sorted(merged_df.collect()) == expected_rows
    assert sum(upsert_metrics.shuffled_bytes) < 0.8 * sum(
        repartition_metrics.shuffled_bytes
    )


def test_upsert_preserves_arbitrary_strings(spark, tmp_path):
    # Synthetic values; the last one is deliberately invalid UTF-8.
    sql_literals = ["null", "''", "';'", "'%'", "'%41'", "' ä\\n'", "'a;;b'", "X'FF41'"]
    string_exprs = [
        f"string({literal}) as text{index}"
        for index, literal in enumerate(sql_literals)
    ]
    source_df = spark.range(3).selectExpr(
        "id", *string_exprs, "'a' as kind", "1 as seq"
    )
    target_table = Table(
        spark, str(tmp_path), PartitionField("of_kind", "kind", "kind")
    )
    target_table.upsert(source_df.filter("id < 2"), ["kind", "id"], ["seq"])
    merged_df = target_table.upsert(
        source_df.filter("id > 0").select(*reversed(source_df.columns)),
        ["kind", "id"],
        ["seq"],
    )
    hex_exprs = [f"hex({name})" for name in source_df.columns]
    assert merged_df.dtypes == source_df.dtypes
    assert (
        sorted(merged_df.selectExpr(*hex_exprs).collect())
        == source_df.selectExpr(*hex_exprs).collect()
    )
