"""Tests for listing landed files and detecting new or modified ones."""

import os

import pytest
from pyspark.sql import functions as F

from bathecast.sources import landed_files, ledger
from tests.support.rows import column, get_input_files, table
from tests.test_sources import write_files


def test_each_file_is_listed_once_regardless_of_name_or_size(spark, tmp_path):
    files = {
        "a b/x+y%20z.csv": "text",
        "a b/leer ü%25.csv": "",
        "c/-7~numbered.csv": "",
        "c/12%7Enamed.csv": "more",
    }
    write_files(tmp_path, files | {"c/_unfinished.csv": "hidden"})
    files_df = landed_files.to_text_files(
        landed_files.read_files(spark, str(tmp_path)), "site_id"
    )
    assert sorted(files_df.select("site_id", "file_name", "csv_text").collect()) == [
        ("a b", "leer ü%.csv", ""),
        ("a b", "x+y z.csv", "text"),
        ("c", "12~named.csv", "more"),
        ("c", "numbered.csv", ""),
    ]
    assert column(files_df.filter("file_name = 'numbered.csv'"), "file_id") == [-7]


@pytest.mark.parametrize("most_named", [0, 100])
def test_only_new_or_modified_files_are_read(
    spark, tmp_path, warehouse, monkeypatch, most_named
):
    monkeypatch.setattr(ledger, "_MOST_NAMED_INPUTS", most_named)
    input_dir = tmp_path / "in"
    file_ledger = warehouse.ledger("files")

    def ingest_changes(file_to_delete: str | None = None) -> dict:
        files_df = landed_files.with_file_identifiers(
            landed_files.read_files(spark, str(input_dir))
        )
        batch = file_ledger.unseen(files_df.drop("content"))
        if file_to_delete:
            (input_dir / file_to_delete).unlink()
        ingested = {
            row.file_name: (row.content, row.revision)
            for row in batch.with_contents(files_df).collect()
        }
        batch.record()
        return ingested

    write_files(
        input_dir, {"1~same": "a", "2~same size": "b", "3~emptied": "c", "4~filled": ""}
    )
    assert ingest_changes() == {
        "same": (b"a", 0),
        "same size": (b"b", 0),
        "emptied": (b"c", 0),
        "filled": (b"", 0),
    }
    write_files(
        input_dir, {"2~same size": "B", "3~emptied": "", "4~filled": "d", "5~new": "e"}
    )
    # Delete the unchanged file after listing so that any attempt to read it fails.
    assert ingest_changes("1~same") == {
        "same size": (b"B", 1),
        "emptied": (b"", 1),
        "filled": (b"d", 1),
        "new": (b"e", 0),
    }
    assert ingest_changes() == {}


def test_file_restored_with_older_mtime_sorts_after_previous_revision(
    spark, tmp_path, warehouse
):
    sort_keys = []
    for mtime in (2000, 1000):
        write_files(tmp_path / "in", {"file": "x"})
        os.utime(tmp_path / "in" / "file", (mtime, mtime))
        listing_df = landed_files.read_files(spark, str(tmp_path / "in")).drop(
            "content"
        )
        for batch in warehouse.ledger("files").batches(listing_df):
            sort_keys.append(batch.entries.select("arrival", "revision").first())
    assert sort_keys[0] < sort_keys[1]


def test_interrupted_batch_is_retried_on_next_run(spark, warehouse):
    input_df = ledger.ensure_tracking_columns(spark.range(5), "id")
    processed_batches = []
    with pytest.raises(OSError, match="power cut"):
        for batch in warehouse.ledger("rows").batches(input_df, 2):
            if 2 in batch.keys:
                raise OSError("power cut")
            processed_batches.append(sorted(batch.keys))
    processed_batches += [
        sorted(batch.keys) for batch in warehouse.ledger("rows").batches(input_df, 2)
    ]
    assert processed_batches == [[0, 1], [2, 3], [4]]


def test_batching_splits_inputs_with_same_arrival_and_reads_ledger_once(
    spark, warehouse, monkeypatch
):
    row_ledger = warehouse.ledger("rows")
    read_calls = []
    row_ledger.add(ledger.ensure_tracking_columns(spark.range(1), "id"))
    monkeypatch.setattr(
        row_ledger.table,
        "read",
        lambda read=row_ledger.table.read: read_calls.append(1) or read(),
    )
    input_df = ledger.ensure_tracking_columns(spark.range(-2, 3), "id").withColumn(
        "arrival", F.lit(2**62)
    )
    assert [sorted(batch.keys) for batch in row_ledger.batches(input_df, 3)] == [
        [-2, -1, 1],
        [2],
    ]
    assert len(read_calls) == 1


def test_ledger_appends_entries_and_compaction_keeps_latest_revision(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(ledger, "_VERSIONS_PER_REWRITE", 3)
    row_ledger = warehouse.ledger("rows")

    def record_revisions(delivery: int) -> list[tuple]:
        batch = row_ledger.unseen(
            ledger.ensure_tracking_columns(spark.range(2), "id").withColumn(
                "delivery", F.col("id") * delivery
            )
        )
        batch.record()
        return sorted(batch.entries.select("id", "revision").collect())

    assert record_revisions(7) == [(0, 0), (1, 0)]
    initial_files = get_input_files(row_ledger.table.read())
    assert (
        record_revisions(8) == [(1, 1)]
        and get_input_files(row_ledger.table.read()) > initial_files
    )
    assert record_revisions(7) == [(1, 2)] and row_ledger.table.read().count() == 2
    assert record_revisions(7) == []


def test_valid_inputs_skip_rejects_write_unless_previously_rejected(spark, warehouse):
    def quarantine(rejected_keys: list[int], among: list[int]) -> tuple[dict, int]:
        rejects_df = table(
            spark,
            "input_key long, reason string",
            [(key, "corrupt") for key in rejected_keys],
        )
        counts = warehouse.set_aside(
            "files", rejects_df, table(spark, "input_key long", zip(among))
        )
        return counts, warehouse.rejects("files").changes_since(0)[0]

    assert (
        quarantine([1], among=[1, 2])
        == quarantine([], among=[2, 3])
        == ({"corrupt": 1}, 1)
    )
    assert quarantine([], among=[1]) == ({}, 2)
