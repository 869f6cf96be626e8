"""Tests for directories with too many files to index on the driver."""

from pyspark.sql import DataFrameReader

from bathecast.sources import landed_files


def test_distributed_listing_returns_same_files_and_metadata_as_spark_reader(
    spark, tmp_path, monkeypatch
):
    visible_files = [
        "7~a.csv",
        "s 1/ü+%20#?[x] .csv",
        "s 1/deep/b;c=d@e.json",
        "s2/empty.csv",
    ]
    for name in [
        *visible_files,
        "_draft.csv",
        "s2/.hidden",
        "_tmp/c.csv",
        "s2/d._COPYING_",
    ]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("" if "empty" in name else name)
    expected = sorted(landed_files.read_files(spark, str(tmp_path)).collect())
    assert len(expected) == len(visible_files)

    monkeypatch.setattr(landed_files, "_MOST_INDEXED_FILES", 3, raising=False)
    monkeypatch.setattr(DataFrameReader, "load", None)
    assert (
        sorted(landed_files.read_files(spark, tmp_path.as_uri()).collect()) == expected
    )


def test_distributed_listing_opens_only_files_matching_filter(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(landed_files, "_MOST_INDEXED_FILES", 1, raising=False)
    for i in range(3):
        (tmp_path / f"{i}~a.csv").write_text(str(i))
    files_df = landed_files.read_files(spark, str(tmp_path))
    (tmp_path / "0~a.csv").unlink()
    assert files_df.count() == 3
    assert [row.content for row in files_df.filter("arrival = 2").collect()] == [b"2"]
