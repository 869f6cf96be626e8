"""Tests for assigning a global row index in sort order."""

from bathecast.operators.ranking import with_row_index
from tests.support.costs import costs


def test_rows_are_numbered_in_one_shuffle(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(1000).selectExpr("nullif(id * 7 % 1000, 0) as place")
    with costs(session) as metrics:
        indexed_rows = with_row_index(df, "number", [], ["place"]).collect()
    assert sorted((row.number, row.place) for row in indexed_rows) == [
        (n, n or None) for n in range(1000)
    ]
    assert sum(metrics.shuffled_rows) < 1100
