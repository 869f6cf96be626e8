"""Prefix trie over conversation turns, built from range-partitioned shards and a broadcast skeleton.

A conversation's path is the concatenation of its turn digests. When sorted by path, the conversations under any
node are contiguous. Splitters (range boundaries) partition that order into shards, so a node can span shards only
if it is on a splitter's path. The skeleton is the trie of the splitter paths. Each shard is traversed once,
emitting final statistics for its local nodes and partial aggregates for skeleton nodes, which are merged in a
single aggregation.

Equal paths are ordered by id, so neither a common first turn nor a heavily duplicated conversation skews a single
shard. No text is shuffled, and the number of stages does not depend on the trie depth.
"""

import hashlib
import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import accumulate, batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bathecast.llm.tables import alias_columns
from bathecast.runtime import checkpoint, create_small_dataframe

# Each step in a path encodes one turn as its digest followed by its token count.
_DIGEST_BYTES, _STEP_BYTES = 16, 20
_ROOT_DIGEST = bytes(_DIGEST_BYTES)
_SAMPLES_PER_SHARD = 32

_SUM_COLUMNS = ("n_convs", "n_ends", "n_children", "n_forks", "saved_tokens")
_TRAVERSAL_SCHEMA = f"""
    node binary, parent binary, depth long, tokens long, in_skeleton boolean, conv_id long, parent_conv_id long,
    {", ".join(f"{name} long" for name in _SUM_COLUMNS)}, conv_ids array<long>
"""


class PrefixTrie:
    """Trie of the distinct conversation prefixes in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``tokens`` is the token count of a turn and defaults to the UTF-8 byte length of its text. Ids in
    ``conversations`` are included even if they have no turns. Each shard holds about ``shard_turns`` turns and the
    skeleton at most ``skeleton_turns``; neither setting affects the results.

    Turns are ordered by turn number (nulls first), then by role and text digest. A null role or text is treated as
    an empty string, and duplicate rows count as separate turns. Texts are hashed in full and compared by 128 bits
    of their SHA-256. Each conversation is stored in a single row, at 20 bytes per turn. Rows with a null ``conv_id``
    and extra columns are ignored. If there are no conversations, the trie has no nodes, not even the root.
    """

    def __init__(
        self,
        turns: DataFrame,
        conversations: DataFrame | None = None,
        tokens: Column | None = None,
        shard_turns: int = 500_000,
        skeleton_turns: int = 1_000_000,
    ) -> None:
        if min(shard_turns, skeleton_turns) < 1:
            raise ValueError("shard_turns and skeleton_turns must be at least 1.")
        paths = checkpoint(_build_paths(turns, conversations, tokens))
        self._swept = checkpoint(
            _traverse_shards(
                paths, Skeleton.drawn_from(paths, shard_turns, skeleton_turns)
            )
        )

    def nodes(self) -> DataFrame:
        """Return one row per ``node``, with its ``parent``, its ``depth`` and the ``tokens`` of its last turn.

        ``n_convs`` counts the conversations with this prefix, and ``n_ends`` those that end at the node.
        ``conv_id`` and ``parent_conv_id`` are the minimum conversation ids under the node and under its parent.
        ``n_children`` counts its direct children. ``n_leaves`` and ``saved_tokens`` cover its subtree, including
        the node itself: the number of leaves, and the tokens saved by processing each node only once.
        """
        partials = self._swept.where("in_skeleton").groupBy(
            "node", "parent", "depth", "tokens"
        )
        skeleton = partials.agg(
            F.min("conv_id").alias("conv_id"),
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
        )
        nodes = self._swept.where("NOT in_skeleton").unionByName(
            skeleton, allowMissingColumns=True
        )
        parents = F.broadcast(
            skeleton.selectExpr("node AS parent", "conv_id AS least_of_parent")
        )
        return nodes.join(parents, "parent", "left").select(
            *("node", "parent", "depth", "tokens", "conv_id"),
            F.coalesce("least_of_parent", "parent_conv_id").alias("parent_conv_id"),
            *(
                "n_convs",
                "n_ends",
                "n_children",
                (F.col("n_forks") + 1).alias("n_leaves"),
                "saved_tokens",
            ),
        )

    def endings(self) -> DataFrame:
        """Return the conversations that end at each ``node``, as sorted ``conv_ids`` arrays with disjoint ranges.

        Each array comes from one shard, so a node where many conversations end can have several rows.
        """
        return self._swept.where("n_ends > 0").select("node", "conv_ids")


@dataclass(frozen=True)
class Skeleton:
    """Sorted (path, id) ``splitters``, each the upper bound of a shard, and the trie ``nodes`` on their paths."""

    splitters: list[tuple[bytes, int]]
    nodes: frozenset[bytes]

    @classmethod
    def drawn_from(
        cls, paths: DataFrame, shard_turns: int, skeleton_turns: int
    ) -> "Skeleton":
        """Select evenly spaced splitters from a hash-based sample of paths, weighted by path length.

        Any prefix of a path is also a valid splitter, so each path is truncated to its share of the
        ``skeleton_turns`` budget. That share is proportional to the number of splitters with the same path.
        """
        weight = F.length("path") / _STEP_BYTES + 1
        total_weight = paths.agg(F.sum(weight)).first()[0] or 1
        parallelism = paths.sparkSession.sparkContext.defaultParallelism
        n_shards = min(
            max(parallelism, math.ceil(total_weight / shard_turns)), skeleton_turns
        )
        uniform_hash = F.pmod(F.xxhash64("conv_id"), F.lit(2**52)) / 2**52
        sample = paths.where(
            uniform_hash < weight * (_SAMPLES_PER_SHARD * n_shards / total_weight)
        )
        bucketed = sample.withColumn(
            "tile", F.ntile(n_shards).over(Window.orderBy("path", "conv_id"))
        )
        boundaries = (
            bucketed.groupBy("tile")
            .agg(F.max(F.struct("path", "conv_id")).alias("last"))
            .select("last.*")
        )
        max_bytes = F.size("ids") * (skeleton_turns // n_shards * _STEP_BYTES)
        ids_by_path = boundaries.groupBy("path").agg(
            F.collect_list("conv_id").alias("ids")
        )
        prefixes = [
            (bytes(path), ids)
            for path, ids in ids_by_path.select(
                F.substring("path", 1, max_bytes), "ids"
            ).collect()
        ]
        nodes = {
            node
            for path, _ in prefixes
            for node in accumulate(_iter_steps(path), _child, initial=_ROOT_DIGEST)
        }
        return cls(
            sorted((path, conv_id) for path, ids in prefixes for conv_id in ids),
            frozenset(nodes | {_ROOT_DIGEST}),
        )

    def shard_of(self, path: bytes, conv_id: int) -> int:
        return bisect_left(self.splitters, (path, conv_id))

    def path_before(self, shard: int) -> bytes:
        return self.splitters[shard - 1][0] if shard else b""


@dataclass
class _Node:
    """Per-shard statistics for a node. ``n_forks`` is the leaf count minus one, which is additive across shards."""

    node: bytes
    parent: bytes | None
    depth: int
    tokens: int
    in_skeleton: bool
    conv_id: int | None = None
    parent_conv_id: int | None = None
    n_convs: int = 0
    n_ends: int = 0
    n_children: int = 0
    n_forks: int = 0
    saved_tokens: int = 0
    conv_ids: list[int] = field(default_factory=list)
    finished_children: list["_Node"] = field(default_factory=list)

    def add_members(self, count: int, min_conv_id: int | None) -> None:
        if count:
            self.conv_id = (
                min(self.conv_id, min_conv_id) if self.n_convs else min_conv_id
            )
            self.n_convs += count


class _ShardTraversal:
    """Depth-first traversal of a shard's sorted paths that keeps only the current path's nodes on the stack.

    It starts at the splitter where the previous shard's traversal ended. Each node is therefore discovered by
    exactly one shard, which counts its contribution to the trie structure.
    """

    def __init__(self, skeleton: Skeleton, shard: int) -> None:
        self._skeleton = skeleton
        self._path = skeleton.path_before(shard)
        self._open = [_Node(_ROOT_DIGEST, None, 0, 0, in_skeleton=True)]
        for step in _iter_steps(self._path):
            self._enter(step)

    def nodes(self, rows: Iterable[dict]) -> Iterator[_Node]:
        for row in rows:
            yield from self._move_to(row["path"])
            if row["conv_id"] is not None:
                terminal_node = self._open[-1]
                terminal_node.add_members(1, row["conv_id"])
                terminal_node.conv_ids.append(row["conv_id"])
                terminal_node.n_ends += 1
        yield from self._leave(0)
        yield self._open[0]

    def _move_to(self, path: bytes) -> Iterator[_Node]:
        common_depth = _common_prefix_length(self._path, path)
        self._open[common_depth].n_forks += common_depth < len(self._open) - 1
        yield from self._leave(common_depth)
        for step in _iter_steps(path[common_depth * _STEP_BYTES :]):
            self._open[-1].n_children += 1
            child = self._enter(step)
            child.saved_tokens -= child.tokens
        self._path = path

    def _enter(self, step: bytes) -> _Node:
        parent = self._open[-1]
        node = _child(parent.node, step)
        tokens = int.from_bytes(step[_DIGEST_BYTES:])
        self._open.append(
            _Node(
                node,
                parent.node,
                parent.depth + 1,
                tokens,
                node in self._skeleton.nodes,
            )
        )
        return self._open[-1]

    def _leave(self, depth: int) -> Iterator[_Node]:
        """Pop nodes deeper than ``depth``, buffering a non-skeleton node's children until its minimum id is final."""
        while len(self._open) > depth + 1:
            node = self._open.pop()
            node.saved_tokens += node.n_convs * node.tokens
            while node.finished_children:
                child = node.finished_children.pop()
                child.parent_conv_id = node.conv_id
                yield child
            parent = self._open[-1]
            parent.add_members(node.n_convs, node.conv_id)
            parent.n_forks += node.n_forks
            parent.saved_tokens += node.saved_tokens
            if parent.in_skeleton:
                yield node
            else:
                parent.finished_children.append(node)


def _build_paths(
    turns: DataFrame, conversations: DataFrame | None, tokens: Column | None
) -> DataFrame:
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    token_count = (
        F.octet_length(text)
        if tokens is None
        else F.greatest(tokens.cast("int"), F.lit(0))
    )
    digest = F.substring(
        F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256),
        1,
        2 * _DIGEST_BYTES,
    )
    step = F.concat(
        digest, F.lpad(F.hex(token_count), 2 * (_STEP_BYTES - _DIGEST_BYTES), "0")
    )
    conv_id = F.col("conv_id").cast("long")
    steps = turns.select(
        conv_id, F.struct("turn", *alias_columns(role=role, step=step)).alias("entry")
    )
    if conversations is not None:
        steps = steps.unionByName(
            conversations.select(conv_id), allowMissingColumns=True
        )
    path = F.unhex(F.array_join(F.sort_array(F.collect_list("entry"))["step"], ""))
    return steps.dropna(subset="conv_id").groupBy("conv_id").agg(path.alias("path"))


def _traverse_shards(paths: DataFrame, skeleton: Skeleton) -> DataFrame:
    """Traverse each shard and return its nodes. Rows flagged ``in_skeleton`` hold partial aggregates."""
    spark = paths.sparkSession
    # Broadcast only built-in types, since unpickling the class would require the library on every executor.
    skeleton_bc = spark.sparkContext.broadcast(vars(skeleton))
    schema = to_arrow_schema(StructType.fromDDL(_TRAVERSAL_SCHEMA))

    @F.arrow_udf("int")
    def assign_shard(path: pa.Array, conv_id: pa.Array) -> pa.Array:
        return pa.array(
            map(
                Skeleton(**skeleton_bc.value).shard_of,
                path.to_pylist(),
                conv_id.to_pylist(),
            ),
            pa.int32(),
        )

    def traverse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("shard")
        ):
            for nodes in batched(
                _ShardTraversal(Skeleton(**skeleton_bc.value), shard).nodes(rows), 8192
            ):
                yield pa.RecordBatch.from_pylist(list(map(vars, nodes)), schema)

    # End each shard with a sentinel row for its splitter. Its null conv_id excludes it from conversation counts.
    sentinels = [
        {"shard": shard, "path": path}
        for shard, (path, _) in enumerate(skeleton.splitters)
    ]
    sharded = paths.withColumn("shard", assign_shard("path", "conv_id"))
    rows = sharded.unionByName(
        create_small_dataframe(
            spark, _deduplicate_paths(sentinels), "shard int, path binary, conv_id long"
        )
    )
    partitioned = rows.repartitionById(len(sentinels) + 1, "shard")
    return partitioned.sortWithinPartitions(
        "shard", "path", F.asc_nulls_last("conv_id")
    ).mapInArrow(traverse, _TRAVERSAL_SCHEMA)


def _deduplicate_paths(sentinels: list[dict]) -> list[dict]:
    """Keep the first sentinel per path. A shard that starts and ends on the same path does not need one."""
    return [
        next(duplicates) for _, duplicates in groupby(sentinels, itemgetter("path"))
    ]


def _iter_steps(path: bytes) -> Iterator[bytes]:
    return (
        path[start : start + _STEP_BYTES] for start in range(0, len(path), _STEP_BYTES)
    )


def _child(node: bytes, step: bytes) -> bytes:
    return hashlib.blake2b(node + step, digest_size=_DIGEST_BYTES).digest()


def _common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(
        np.frombuffer(left, np.uint8, length) != np.frombuffer(right, np.uint8, length)
    )
    return (int(mismatches[0]) if len(mismatches) else length) // _STEP_BYTES
