"""Parquet tables that remain readable during writes.

Spark can't overwrite files that it is reading, and an interrupted overwrite loses data. So each write goes
to a new value of the partition column ``write``, and a small commit record then lists the active writes.
Pruning is left to Spark, through filters on partition columns. Assumes a single writer per table.
"""

import math
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bathecast.operators import keyed
from bathecast.operators.columns import (
    PACKED_TEXT_COLUMNS,
    pack_string_columns,
    quoted,
    unpack_string_columns,
)
from bathecast.runtime import checkpoint, create_small_dataframe
from bathecast.sources.filesystem import Folder
from bathecast.sources.notes import MetadataLog

# Partition names, each made of the partition values joined by slashes. None means the whole table.
Partitions = Collection[str] | None

# Parquet v2 delta-encodes ascending numbers, such as hours and arrival sequence numbers.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

# Approximate limit on the rows sorted per task, around 200 MB of station readings.
_MAX_ROWS_PER_TASK = 500_000

# Minimum number of rows that justifies a separate task and output file.
_MIN_ROWS_PER_TASK = 20_000

# With at least this many string columns, they are packed together during a merge.
_MIN_STRING_COLUMNS_TO_PACK = 8

# Approximate number of incoming rows sampled for the broadcast lookup.
_PROBES = 50_000


class MissingTableError(FileNotFoundError):
    """Raised when a step reads a table that has not been written yet."""


class PartitionField(NamedTuple):
    """The partition column ``name``, derived from ``column`` by a low-cardinality SQL ``expression``."""

    name: str
    column: str
    expression: str


class Table:
    """A Parquet table whose updates read and rewrite only the affected partitions.

    With ``compact``, rows are first shuffled into a few large files per partition, which pays off for large writes.
    Rows written alongside existing data are cast to its column types, or rejected, following ``INSERT`` semantics.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *levels: PartitionField,
        compact: bool = True,
    ) -> None:
        self.spark = spark
        self.path = path
        self._levels = levels
        self._names = [level.name for level in levels]
        self._compact = compact

    def exists(self) -> bool:
        return self._latest() is not None

    def read(
        self, partitions: Partitions = None, where: Column | None = None
    ) -> DataFrame:
        """Read the latest snapshot, optionally filtered by partition name or a predicate on the partition columns."""
        return self._read(self._latest(), partitions, where)

    def read_near(self, df: DataFrame, where: Column | None = None) -> DataFrame:
        """Read the partitions that ``df`` may fall into, pruning by whichever partition source columns it has."""
        known_levels = [level for level in self._levels if level.column in df.columns]
        predicate = (
            _partition_name([level.name for level in known_levels]).isin(
                _values(df, known_levels)
            )
            if known_levels
            else F.lit(True)
        )
        return self.read(where=predicate if where is None else predicate & where)

    def partitions_of(self, df: DataFrame) -> Partitions:
        return _values(df, self._levels) if self._levels else None

    def changes_since(self, version: int) -> tuple[int, Partitions]:
        """Return the current table version and the partitions written after ``version``."""
        commit = self._latest() or {"number": 0, "writes": []}
        changed = [
            write["holds"] for write in commit["writes"] if write["version"] > version
        ]
        return commit["number"], (
            None if None in changed or not version else set().union(*changed)
        )

    def replace(self, df: DataFrame, partitions: Partitions = None) -> DataFrame:
        """Overwrite the table, or only the given partitions, with ``df``. Returns the updated table."""
        return self._write(self._latest(), df, partitions)

    def append(self, df: DataFrame) -> DataFrame:
        """Append rows without reading or rewriting existing data. Returns the updated table."""
        return self._write(self._latest(), df, None, append=True)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
    ) -> DataFrame:
        """Upsert rows as ``keyed.upsert`` does; the keys must determine the partition. Returns the updated table.

        ``df`` is evaluated once. A row that is no newer by ``order`` than the existing one counts as a duplicate,
        and partitions that receive only duplicates are not rewritten.
        """
        if self._levels and order:
            return self._upsert_partitions(df, keys, order)
        base = self._latest()
        incoming_df = keyed.deduplicate_by_key(df, keys, order) if order else df
        if base is None:
            return self._write(base, incoming_df, None)
        incoming_df = checkpoint(incoming_df)
        affected = self.partitions_of(incoming_df)
        if affected is None and incoming_df.isEmpty():
            return self._read(base)
        return self._write(
            base,
            keyed.upsert(self._read(base, affected), incoming_df, keys, order),
            affected,
        )

    def replace_groups(
        self, df: DataFrame, groups_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Replace all rows matching the keys in ``groups_df`` with ``df``. The keys must determine the partition."""
        if not self.exists():
            return self.replace(df)
        affected = self.partitions_of(groups_df)
        unmatched_df = keyed.anti_join(self.read(affected), groups_df, keys)
        return self.replace(
            df.unionByName(unmatched_df, allowMissingColumns=True), affected
        )

    def superseded_folders(self) -> list[str]:
        """List the folders that the table no longer references, so a retention policy can delete them between runs."""
        commit, unused = self._latest(), set(
            Folder(self.spark, f"{self.path}/data").names()
        )
        if commit:
            unused -= {f"write={write['name']}" for write in commit["writes"]}
            folder = F.regexp_extract("_metadata.file_path", ".*/(write=.*)/", 1)
            superseded_df = (
                self._scan(commit)
                .filter(self._is_superseded(commit))
                .select(folder)
                .distinct()
            )
            unused |= {unquote(row[0]) for row in superseded_df.collect()}
        return [f"{self.path}/data/{name}" for name in sorted(unused)]

    def _upsert_partitions(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> DataFrame:
        """Upsert into a partitioned table, using one shuffle to both deduplicate by key and compact the output."""
        base = self._latest()
        packed_columns = self._carried_texts(base, df, [*keys, *order])

        def unpack(latest_df: DataFrame) -> DataFrame:
            extra_columns = latest_df.drop(*PACKED_TEXT_COLUMNS, *df.columns).columns
            return unpack_string_columns(latest_df, packed_columns).select(
                *map(quoted, [*df.columns, *extra_columns])
            )

        incoming_df = checkpoint(pack_string_columns(df, packed_columns))
        row_counts = _sizes(incoming_df, [level.expression for level in self._levels])
        sample_df = incoming_df
        fraction = _PROBES / max(row_counts.total(), _PROBES)
        if fraction < 1:
            sample_df = checkpoint(incoming_df.sample(fraction, seed=0))
            if (
                not sample_df.groupBy(*keys)
                .count()
                .filter(F.col("count") > fraction * _MIN_ROWS_PER_TASK)
                .isEmpty()
            ):
                # A hot key would overload a single task, so deduplicate map-side first.
                incoming_df = checkpoint(
                    keyed.deduplicate_by_key(incoming_df, keys, order)
                )
                row_counts = _sizes(
                    incoming_df, [level.expression for level in self._levels]
                )
        if base is None:
            return self._write(
                base,
                incoming_df,
                None,
                arrange=lambda output_df: unpack(
                    self._winners(output_df, row_counts, keys, order)
                ),
            )

        affected = self._revised(
            base,
            row_counts,
            sample_df,
            incoming_df if fraction < 1 else None,
            keys,
            order,
        )
        if not affected:
            return self._read(base)
        row_counts += _sizes(self._live(base, affected), self._names)
        row_counts = {name: row_counts[name] for name in affected}

        def merge(output_df: DataFrame) -> DataFrame:
            return unpack(
                self._winners(output_df, row_counts, keys, [*order, "_is_new"]).drop(
                    "_is_new"
                )
            )

        combined_df = keyed.union_with_new_flag(
            pack_string_columns(self._read(base, affected), packed_columns),
            incoming_df,
            "_is_new",
        )
        return self._write(base, combined_df, affected, arrange=merge)

    def _carried_texts(
        self, base: dict | None, df: DataFrame, merge_columns: Sequence[str]
    ) -> list[str]:
        """Return the pass-through string columns shared by the table and ``df``, if there are enough to pack."""
        stored_schema = StructType.fromJson(base["schema"]) if base else df.schema
        string_columns = {
            field.name
            for field in stored_schema
            if field.dataType.simpleString() == "string"
        }
        excluded = {
            name.lower()
            for name in (*merge_columns, *(level.column for level in self._levels))
        }
        shared = (
            name
            for name, dtype in df.dtypes
            if dtype == "string" and name in string_columns
        )
        packable = [name for name in shared if name.lower() not in excluded]
        return packable if len(packable) >= _MIN_STRING_COLUMNS_TO_PACK else []

    def _revised(
        self,
        base: dict,
        candidates: Collection[str],
        sample_df: DataFrame,
        incoming_df: DataFrame | None,
        keys: Sequence[str],
        order: Sequence[str],
    ) -> list[str]:
        """Return the partitions with new or updated rows. ``incoming_df`` is None if ``sample_df`` is the full input.

        One newer row marks a partition as changed, so a full comparison runs only where the sample has none.
        """
        if not candidates:
            return []
        existing_df = self._read(base, candidates).join(
            F.broadcast(sample_df.select(*keys)), list(keys), "left_semi"
        )
        changed = self.partitions_of(
            keyed.filter_new_or_updated(sample_df, existing_df, keys, order)
        )
        unresolved = set(candidates) - set(changed)
        if incoming_df is not None and unresolved:
            remaining_df = incoming_df.filter(
                _partition_name([level.expression for level in self._levels]).isin(
                    *unresolved
                )
            )
            changed += self.partitions_of(
                keyed.filter_new_or_updated(
                    remaining_df, self._read(base, unresolved), keys, order
                )
            )
        return changed

    def _winners(
        self,
        df: DataFrame,
        row_counts: Mapping[str, int],
        keys: Sequence[str],
        order: Sequence[str],
    ) -> DataFrame:
        """Return the latest row per key, spread over evenly sized tasks that each cover few table partitions.

        Partitions get consecutive ranges sized by ``row_counts``, and the full range is split into tasks. Within a
        partition, rows whose keys differ only in time are colocated, since they compress much better together.
        """
        names = sorted(row_counts)
        total_rows = max(sum(row_counts.values()), 1)
        parallelism = min(
            self.spark.sparkContext.defaultParallelism, total_rows // _MIN_ROWS_PER_TASK
        )
        num_tasks = max(math.ceil(total_rows / _MAX_ROWS_PER_TASK), parallelism)
        offsets = accumulate((row_counts[name] for name in names), initial=0)
        records = [
            {"_partition": name, "_start": offset, "_size": row_counts[name]}
            for name, offset in zip(names, offsets)
        ]
        ranges_df = create_small_dataframe(
            self.spark, records, "_partition string, _start long, _size long"
        )

        dtypes = dict(df.dtypes)
        series_keys = [
            key
            for key in keys
            if not dtypes.get(key, "").startswith(("date", "timestamp"))
        ] or keys
        position = F.col("_start") + F.pmod(F.xxhash64(*series_keys), F.col("_size"))
        repartitioned_df = (
            df.join(
                F.broadcast(ranges_df),
                _partition_name(self._names) == F.col("_partition"),
                "left",
            )
            .withColumn(
                "_task",
                F.floor(F.zeroifnull(position) / total_rows * num_tasks).cast("int"),
            )
            .drop(*ranges_df.columns)
            .repartitionById(num_tasks, "_task")
        )
        window = Window.partitionBy(*self._names, *keys, "_task").orderBy(
            *map(F.desc, order)
        )
        return (
            repartitioned_df.withColumn("_rank", F.row_number().over(window))
            .filter("_rank = 1")
            .drop("_rank", "_task")
        )

    def _latest(self) -> dict | None:
        commit = MetadataLog(self.spark, f"{self.path}/commits").latest()
        if commit and commit.get("levels") != [
            level.expression for level in self._levels
        ]:
            raise ValueError(
                f"The table {self.path} is partitioned by {commit.get('levels', 'an earlier layout')}."
            )
        return commit

    def _read(
        self,
        commit: dict | None,
        partitions: Partitions = None,
        where: Column | None = None,
    ) -> DataFrame:
        if commit is None:
            raise MissingTableError(f"The table {self.path} has not been written yet.")
        df = self._live(commit, partitions)
        return (df if where is None else df.filter(where)).drop("write", *self._names)

    def _live(self, commit: dict, partitions: Partitions) -> DataFrame:
        df = self._scan(commit).filter(~self._is_superseded(commit))
        return (
            df
            if partitions is None
            else df.filter(_partition_name(self._names).isin(*partitions))
        )

    def _scan(self, commit: dict) -> DataFrame:
        schema = StructType.fromJson(commit["schema"])
        for name in ("write", *self._names):
            schema.add(name, "string")
        folders = (
            f"{self.path}/data/write={write['name']}" for write in commit["writes"]
        )
        return (
            self.spark.read.schema(schema)
            .option("basePath", f"{self.path}/data")
            .parquet(*folders)
        )

    def _is_superseded(self, commit: dict) -> Column:
        names = [
            f"{write['name']}/{partition}"
            for write in commit["writes"]
            for partition in write["superseded"]
        ]
        return _partition_name(["write", *self._names]).isin(names)

    def _write(
        self,
        base: dict | None,
        df: DataFrame,
        partitions: Partitions,
        append: bool = False,
        arrange: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Write ``df`` and commit it. Fails if ``base`` is no longer the latest commit.

        ``arrange`` receives the rows with their partition columns and replaces the default compaction.
        """
        target_partitions = (
            None if base is None or partitions is None else sorted(set(partitions))
        )
        if target_partitions == []:
            return self._read(base)
        retained_writes = (
            [
                _exclude_partitions(write, target_partitions or ())
                for write in base["writes"]
            ]
            if base and (append or target_partitions)
            else []
        )
        stored_schema = (
            StructType.fromJson(base["schema"]) if retained_writes else StructType()
        )
        df = _cast_to_stored_types(stored_schema, df)
        output_df = df.selectExpr(
            "*",
            *(f"string({level.expression}) AS {level.name}" for level in self._levels),
        )
        if target_partitions:
            output_df = output_df.filter(
                _partition_name(self._names).isin(target_partitions)
            )
        if arrange:
            output_df = arrange(output_df)
        elif self._levels and self._compact:
            # Unlike repartitioning, rebalancing splits skewed partitions.
            output_df = output_df.hint("rebalance", *self._names)
        new_write = {
            "name": uuid.uuid4().hex,
            "version": base["number"] + 1 if base else 1,
            "holds": target_partitions,
            "superseded": [],
        }
        writer = output_df.write.options(**PARQUET_OPTIONS).partitionBy(*self._names)
        writer.parquet(f"{self.path}/data/write={new_write['name']}")

        new_fields = [
            field
            for field in output_df.drop(*self._names).schema
            if field.name not in stored_schema.names
        ]
        commit = MetadataLog(self.spark, f"{self.path}/commits").publish(
            base,
            levels=[level.expression for level in self._levels],
            schema=StructType([*stored_schema, *new_fields]).jsonValue(),
            writes=[
                write
                for write in (*retained_writes, new_write)
                if write["superseded"] != write["holds"]
            ],
        )
        return self._read(commit)


def _cast_to_stored_types(stored_schema: StructType, df: DataFrame) -> DataFrame:
    """Cast columns to their stored types, since files with conflicting types can't be read together."""
    target_schema = StructType(
        [
            stored_schema[field.name] if field.name in stored_schema.names else field
            for field in df.schema
        ]
    )
    return (
        df
        if target_schema.simpleString() == df.schema.simpleString()
        else df.to(target_schema.toNullable())
    )


def _partition_name(expressions: Sequence[str]) -> Column:
    """Build the partition name column. As in partition paths, null and empty values are equivalent."""
    return F.concat_ws(
        "/",
        *(F.expr(f"coalesce(string({expression}), '')") for expression in expressions),
    )


def _values(df: DataFrame, levels: Sequence[PartitionField]) -> list[str]:
    return [
        row[0]
        for row in df.select(_partition_name([level.expression for level in levels]))
        .distinct()
        .collect()
    ]


def _sizes(df: DataFrame, expressions: Sequence[str]) -> Counter[str]:
    return Counter(dict(df.groupBy(_partition_name(expressions)).count().collect()))


def _exclude_partitions(write: dict, partitions: Collection[str]) -> dict:
    """Return an earlier write's commit entry with the given partitions marked as superseded."""
    overwritten = (
        set(partitions)
        if write["holds"] is None
        else set(partitions) & set(write["holds"])
    )
    return write | {"superseded": sorted(overwritten | set(write["superseded"]))}
