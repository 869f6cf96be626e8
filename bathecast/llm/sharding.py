"""Hash sharding with a fixed number of virtual slots.

Each record's key always hashes to the same one of a few thousand slots, and a small, versioned shard map
assigns each slot to a shard. Rebalancing updates that map, so only records in reassigned slots change shard.
Data files store each record's index within its slot and slot offsets come from the map, so the remaining
files stay valid. Only per-slot totals are collected to the driver, and only the map is sent to tasks.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bathecast.llm.arrays import lengths_to_offsets
from bathecast.llm.expressions import long_array
from bathecast.llm.tables import pack_record, unpack_record
from bathecast.sources.filesystem import Folder


@dataclass(frozen=True)
class ShardMap:
    """A versioned layout: each slot has a shard ``owners[slot]`` (0 to ``shards - 1``) and ``rows[slot]`` records."""

    version: int
    shards: int
    owners: list[int]
    rows: list[int]

    def moved_since(self, previous: "ShardMap") -> list[int]:
        """Return the slots reassigned since ``previous``, whose records must be copied to their new shards."""
        return np.flatnonzero(np.not_equal(self.owners, previous.owners)).tolist()

    def placement(self) -> dict[str, Column]:
        """Map a record's slot and index within it to its ``shard`` and contiguous, zero-based ``position``."""
        owners = np.array(self.owners)
        row_counts = np.array(self.rows)
        offsets = np.zeros_like(row_counts)
        for shard in range(self.shards):
            offsets[owners == shard] = lengths_to_offsets(row_counts[owners == shard])[
                :-1
            ]
        slot = F.col("virtual_slot")
        position = long_array(offsets)[slot] + F.col("place_in_slot")
        return {"shard": long_array(owners)[slot].cast("int"), "position": position}


class ShardMapStore:
    """Stores each shard map version as an immutable, atomically published file."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def read(self, version: int) -> ShardMap:
        return ShardMap(**json.loads(self._folder.read_text(f"{version:010d}.json")))

    def latest(self) -> ShardMap | None:
        versions = [
            int(name.removesuffix(".json"))
            for name in self._folder.names()
            if name.endswith(".json")
        ]
        return self.read(max(versions)) if versions else None

    def rebalance(
        self,
        slot_bytes: np.ndarray,
        slot_rows: np.ndarray,
        n_shards: int,
        tolerance: float = 0.01,
    ) -> ShardMap:
        """Update the latest map, or create the first one, to balance bytes across ``n_shards`` shards.

        Slots are reassigned until shard sizes differ by at most ``tolerance`` times their mean, or no move
        improves the balance. A new version is stored only if the map changed, so reruns are idempotent.
        """
        latest = self.latest()
        if n_shards < 1 or (latest and len(latest.owners) != len(slot_bytes)):
            raise ValueError(
                "A map needs at least one shard, and keeps its number of slots for good."
            )
        owners = (
            np.array(latest.owners) if latest else np.full(len(slot_bytes), n_shards)
        )
        _place_unassigned_slots(owners, slot_bytes, n_shards)
        _rebalance_shards(owners, slot_bytes, n_shards, tolerance)
        new_layout = ShardMap(
            latest.version + 1 if latest else 1,
            n_shards,
            owners.tolist(),
            slot_rows.tolist(),
        )
        if latest and latest == replace(new_layout, version=latest.version):
            return latest
        self._folder.publish_text(
            f"{new_layout.version:010d}.json", json.dumps(asdict(new_layout))
        )
        return new_layout


class SlottedRecords:
    """Records hashed by ``keys`` into ``slots`` virtual slots, with the total bytes (``size``) per slot.

    Null keys are hashed like any other value, and a null size counts as 0. Records with equal keys share a
    slot and get consecutive positions, so choose keys that uniquely identify a record. Records are never
    split, so a very large one may skew its shard. Result columns replace input columns of the same name.
    Empty input produces an empty result and a map with evenly distributed slots.
    """

    def __init__(
        self, records: DataFrame, keys: Sequence[str], size: Column, slots: int = 4096
    ) -> None:
        slot = F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")
        self._records = pack_record(
            records, key=F.struct(*keys), size=size.cast("long"), virtual_slot=slot
        )
        self.slot_bytes = np.zeros(slots, np.int64)
        self.slot_rows = np.zeros(slots, np.int64)
        for slot_id, n_bytes, n_rows in (
            self._records.groupBy("virtual_slot")
            .agg(F.sum("size"), F.count("*"))
            .collect()
        ):
            self.slot_bytes[slot_id], self.slot_rows[slot_id] = n_bytes or 0, n_rows

    def assigned(self, layout: ShardMap) -> DataFrame:
        """Return the records with ``virtual_slot``, ``place_in_slot``, ``shard`` and ``position`` within the shard."""
        return self._placed(self._records, layout)

    def write(
        self, layout: ShardMap, path: str, only_slots: Sequence[int] | None = None
    ) -> None:
        """Write a new Parquet table partitioned by shard, to be read with :func:`read_shards`.

        After rebalancing the same records, pass the reassigned slots as ``only_slots`` to shuffle and write only those.
        """
        records = (
            self._records
            if only_slots is None
            else self._records.filter(_is_in_slots(only_slots, layout))
        )
        self._placed(records, layout).drop("position").write.partitionBy(
            "shard"
        ).parquet(path)

    def _placed(self, records: DataFrame, layout: ShardMap) -> DataFrame:
        if layout.rows != self.slot_rows.tolist():
            raise ValueError(
                "The map was made for other records or slots; rebalance it with these first."
            )
        index_in_slot = (
            F.row_number().over(
                Window.partitionBy("virtual_slot").orderBy("key", "size")
            )
            - 1
        )
        assigned = records.withColumn("place_in_slot", index_in_slot).withColumns(
            layout.placement()
        )
        return unpack_record(
            assigned, "virtual_slot", "place_in_slot", "shard", "position"
        )


def read_shards(
    spark: SparkSession, writes: Sequence[tuple[ShardMap, str]]
) -> DataFrame:
    """Read records using the last layout. The first write is a full snapshot; later ones hold the reassigned slots."""
    (layout, path), *deltas = writes
    records = spark.read.parquet(path)
    for new_layout, path in deltas:
        is_moved = _is_in_slots(new_layout.moved_since(layout), layout)
        records = records.filter(~is_moved).unionByName(
            spark.read.schema(records.schema).parquet(path).filter(is_moved)
        )
        layout = new_layout
    return records.withColumns(layout.placement())


def _is_in_slots(slots: Sequence[int], layout: ShardMap) -> Column:
    return (
        long_array(np.isin(np.arange(len(layout.owners)), slots))[F.col("virtual_slot")]
        == 1
    )


def _place_unassigned_slots(
    owners: np.ndarray, slot_bytes: np.ndarray, n_shards: int
) -> None:
    """Place unassigned slots, largest first, on the least-loaded shard (by bytes, or by slot count for empty slots)."""
    is_assigned = owners < n_shards
    loads = np.bincount(owners[is_assigned], slot_bytes[is_assigned], n_shards)
    slot_counts = np.bincount(owners[is_assigned], minlength=n_shards)
    for slot in sorted(
        np.flatnonzero(~is_assigned), key=lambda slot: -slot_bytes[slot]
    ):
        owners[slot] = shard = np.argmin(loads if slot_bytes[slot] else slot_counts)
        loads[shard] += slot_bytes[slot]
        slot_counts[shard] += 1


def _rebalance_shards(
    owners: np.ndarray, slot_bytes: np.ndarray, n_shards: int, tolerance: float
) -> None:
    """Greedily move the best-fitting slot from the most-loaded shard with a candidate to the least-loaded shard."""
    loads = np.bincount(owners, slot_bytes, n_shards)
    mean_load = loads.mean()
    while np.ptp(loads) > tolerance * mean_load:
        target_shard = np.argmin(loads)
        candidates = np.flatnonzero(
            (slot_bytes > 0) & (slot_bytes < loads[owners] - loads[target_shard])
        )
        if not len(candidates):
            return
        source_shard = owners[candidates[np.argmax(loads[owners[candidates]])]]
        source_slots = candidates[owners[candidates] == source_shard]
        ideal_bytes = min(
            loads[source_shard] - mean_load, mean_load - loads[target_shard]
        )
        slot = source_slots[np.argmin(np.abs(slot_bytes[source_slots] - ideal_bytes))]
        owners[slot] = target_shard
        loads[source_shard] -= slot_bytes[slot]
        loads[target_shard] += slot_bytes[slot]
