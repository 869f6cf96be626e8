import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from bathecast.llm.queries import document_shards
from bathecast.llm.sharding import ShardMapStore, SlottedRecords, read_shards
from tests.support.rows import table

SLOT_BYTES = np.random.default_rng(0).integers(500, 1500, 4096)
SLOT_ROWS = SLOT_BYTES // 100


def assert_contiguous_positions(rows, position_col):
    positions_by_shard = defaultdict(list)
    for row in rows:
        positions_by_shard[row.shard].append(row[position_col])
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_query_produces_sixteen_balanced_shards(spark, corpus_folder, corpus):
    rows = document_shards(spark, corpus_folder).collect()
    texts = {
        document["doc_id"]: (document["text"] or "").encode() for document in corpus
    }
    assert sorted((row.doc_id, row.size, row.text_crc32) for row in rows) == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    shard_bytes = np.bincount([row.shard for row in rows], [row.size for row in rows])
    assert len(shard_bytes) == 16 and np.ptp(shard_bytes) < 0.01 * shard_bytes.mean()
    assert_contiguous_positions(rows, "slot")


@pytest.mark.parametrize("shards", [17, 20, 12])
def test_resharding_keeps_data_movement_near_minimum(spark, tmp_path, shards):
    store = ShardMapStore(spark, str(tmp_path))
    old_map = store.rebalance(SLOT_BYTES, SLOT_ROWS, 16)
    new_map = store.rebalance(SLOT_BYTES, SLOT_ROWS, shards)
    shard_bytes = np.bincount(new_map.owners, SLOT_BYTES)
    assert (
        len(shard_bytes) == shards and np.ptp(shard_bytes) <= 0.01 * shard_bytes.mean()
    )
    min_moved_fraction = abs(shards - 16) / max(shards, 16)
    assert (
        SLOT_BYTES[new_map.moved_since(old_map)].sum() / SLOT_BYTES.sum()
        < 1.05 * min_moved_fraction
    )
    assert (store.read(1), store.latest(), new_map.version) == (old_map, new_map, 2)


def test_rebalance_creates_new_version_only_on_change(spark, tmp_path):
    store = ShardMapStore(spark, str(tmp_path))
    old_map = store.rebalance(SLOT_BYTES, SLOT_ROWS, 16)
    assert store.rebalance(SLOT_BYTES, SLOT_ROWS, 16) == old_map
    skewed_bytes = np.where(np.array(old_map.owners) == 3, 2 * SLOT_BYTES, SLOT_BYTES)
    new_map = store.rebalance(skewed_bytes, SLOT_ROWS, 16)
    assert {old_map.owners[slot] for slot in new_map.moved_since(old_map)} == {3}
    with pytest.raises(ValueError):
        store.rebalance(SLOT_BYTES[:100], SLOT_ROWS[:100], 16)


def test_assigns_and_writes_all_edge_case_records(spark, tmp_path):
    records = [
        (1, "a", "x"),
        (1, "a", "x"),
        (None, "b", None),
        (2, None, "y"),
        (3, "", "y"),
        (4, "z" * 10**6, "y"),
    ]
    documents_df = table(
        spark, "doc_id long, text string, Shard string", records
    ).withColumn("record", F.lit(7))
    slotted = SlottedRecords(documents_df, ["doc_id"], F.octet_length("text"))
    shard_map = ShardMapStore(spark, str(tmp_path / "maps")).rebalance(
        slotted.slot_bytes, slotted.slot_rows, 2
    )
    slotted.write(shard_map, str(tmp_path / "all"))
    rows = read_shards(spark, [(shard_map, str(tmp_path / "all"))]).collect()
    assert sorted(((row.doc_id, row.text) for row in rows), key=str) == sorted(
        (r[:2] for r in records), key=str
    )
    assert all(
        row.record == 7 and row.shard == shard_map.owners[row.virtual_slot]
        for row in rows
    )
    assert {(row.doc_id, row.shard) for row in rows if row.text} == {
        (4, 0),
        (1, 1),
        (None, 1),
    }
    assert_contiguous_positions(rows, "position")

    slotted.write(
        shard_map,
        str(tmp_path / "moved"),
        [row.virtual_slot for row in rows if row.doc_id == 3],
    )
    assert [
        row.doc_id for row in spark.read.parquet(str(tmp_path / "moved")).collect()
    ] == [3]


def test_empty_input_produces_balanced_shard_map(spark, tmp_path):
    slotted = SlottedRecords(table(spark, "doc_id long", []), ["doc_id"], F.lit(1))
    shard_map = ShardMapStore(spark, str(tmp_path)).rebalance(
        slotted.slot_bytes, slotted.slot_rows, 16
    )
    assert (
        set(np.bincount(shard_map.owners)) == {256}
        and slotted.assigned(shard_map).isEmpty()
    )


def test_incremental_writes_match_full_rewrite(spark, tmp_path):
    records_df = spark.range(3000).selectExpr("id", "1 + id % 7 AS bytes")
    slotted = SlottedRecords(records_df, ["id"], F.col("bytes"), slots=256)
    store = ShardMapStore(spark, str(tmp_path / "maps"))
    by_slot = sorted(
        records_df.select(F.pmod(F.xxhash64("id"), F.lit(256)), "id", "bytes").collect()
    )
    assert slotted.slot_bytes.tolist() == [
        sum(size for row_slot, _, size in by_slot if row_slot == slot)
        for slot in range(256)
    ]

    writes = []
    for shards in (16, 12, 16):
        shard_map = store.rebalance(slotted.slot_bytes, slotted.slot_rows, shards)
        path = str(tmp_path / str(len(writes)))
        slotted.write(
            shard_map, path, shard_map.moved_since(writes[-1][0]) if writes else None
        )
        writes.append((store.latest(), path))
        ids_by_shard = defaultdict(list)
        for slot, record_id, _ in by_slot:
            ids_by_shard[shard_map.owners[slot]].append(record_id)
        expected = sorted(
            (record_id, shard, position)
            for shard, ids in ids_by_shard.items()
            for position, record_id in enumerate(ids)
        )
        for df in (read_shards(spark, writes), slotted.assigned(shard_map)):
            assert sorted(df.select("id", "shard", "position").collect()) == expected
    assert spark.read.parquet(path).count() < 0.3 * 3000
