"""Synthetic text generators and pure Python reference implementations of logic shared by several operators."""

import hashlib
import random
import re
import string
from collections import defaultdict

import duckdb

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

TRIE_METRIC_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def get_shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = tokenize(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def generate_text(seed: object, length: int, vocabulary: int = 100_000) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(length))


def apply_random_edits(text: str, seed: object, num_edits: int) -> str:
    rng = random.Random(str(seed))
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(5)}"
    return " ".join(words)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def build_reference_trie(
    conversations: dict[int, list[tuple[str, str]]],
) -> list[tuple]:
    """Return each distinct prefix's ``TRIE_METRIC_COLUMNS``, followed by the ids of conversations that end there."""
    members = defaultdict(list)
    children = defaultdict(set)
    subtrees = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])
    for node in members:
        for depth in range(len(node) + 1):
            subtrees[node[:depth]].append(node)
    return sorted(
        (
            *(
                ids[0],
                len(node),
                members[node[:-1]][0] if node else None,
                len(ids),
                len(children[node]),
            ),
            sum(not children[descendant] for descendant in subtrees[node]),
            sum(
                (len(members[descendant]) - 1) * len(descendant[-1][1].encode())
                for descendant in subtrees[node]
                if descendant
            ),
            [conv_id for conv_id in ids if len(conversations[conv_id]) == len(node)],
        )
        for node, ids in members.items()
    )


def run_sql(statement: str, folder: str, table: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        result = connection.sql(statement)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]
