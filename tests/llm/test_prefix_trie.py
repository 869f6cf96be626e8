"""All chat turns in these tests are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from bathecast.llm import prefix_trie
from bathecast.llm.digests import sha256_of_ids
from bathecast.llm.prefix_trie import PrefixTrie, Skeleton
from tests.llm.support import TRIE_METRIC_COLUMNS, sha256, build_reference_trie
from tests.support.rows import table

SCHEMA = "conv_id long, turn long, role string, text string"


def create_turns_df(spark, conversations):
    return table(
        spark,
        SCHEMA,
        [
            (conv_id, i, *turn)
            for conv_id, turns in conversations.items()
            for i, turn in enumerate(turns)
        ],
    )


def collect_trie_metrics(trie):
    conv_ids_by_node = defaultdict(list)
    for node, conv_ids in sorted(
        trie.endings().collect(), key=lambda row: row.conv_ids
    ):
        conv_ids_by_node[node] += conv_ids
    return sorted(
        (*(row[name] for name in TRIE_METRIC_COLUMNS), conv_ids_by_node[row.node])
        for row in trie.nodes().collect()
    )


@pytest.mark.parametrize(
    ("shard_turns", "skeleton_turns"), [(10**6, 10**6), (40, 10**6), (40, 60), (40, 1)]
)
def test_trie_is_independent_of_shard_size_and_splitter_truncation(
    spark, shard_turns, skeleton_turns
):
    rng = random.Random(0)
    choices = [("user", "hi"), ("user", "größer"), ("bot", "hi")]
    conversations = {
        n: rng.choices(choices, [6, 2, 1], k=rng.randrange(8)) for n in range(-20, 280)
    }
    conversations |= {
        n: [choices[0], choices[1], choices[1], choices[2]] for n in range(300, 450)
    }
    ids_df = table(spark, "conv_id long", [(n,) for n in conversations])
    trie = PrefixTrie(
        create_turns_df(spark, conversations),
        ids_df,
        shard_turns=shard_turns,
        skeleton_turns=skeleton_turns,
    )
    assert collect_trie_metrics(trie) == build_reference_trie(conversations)


def test_handles_nulls_ties_duplicates_long_texts_and_column_name_collisions(spark):
    long_text = "ä" * 1_000_000
    rows = [
        (1, None, None, None),
        (1, 5, "b", "x"),
        (1, 5, "a", "y"),
        (2, 0, "", ""),
        (2, 1, "a", "y"),
    ]
    rows += [(3, 0, "a", "y")] * 2 + [(4, 0, "", "ay"), (None, 0, "a", "")]
    rows += [
        (5, 0, "u", long_text + "1"),
        (6, 0, "u", long_text + "2"),
        (7, 9, "u", long_text + "2"),
    ]
    turns_df = table(spark, SCHEMA, rows).withColumns(
        {"path": F.lit(1), "shard": F.lit("s"), "entry": F.lit(0)}
    )
    expected = {
        1: [("", ""), ("a", "y"), ("b", "x")],
        2: [("", ""), ("a", "y")],
        3: [("a", "y")] * 2,
        4: [("", "ay")],
    }
    expected |= {
        5: [("u", long_text + "1")],
        6: [("u", long_text + "2")],
        7: [("u", long_text + "2")],
    }
    assert collect_trie_metrics(PrefixTrie(turns_df)) == build_reference_trie(expected)


def test_long_conversations_with_custom_token_count_expression(spark):
    turns = [("user", "two words")] * 3000
    trie = PrefixTrie(
        create_turns_df(spark, {1: turns, 2: turns[:2000]}),
        tokens=F.size(F.split("text", " ")),
    )
    assert trie.nodes().count() == 3001
    assert trie.nodes().filter("depth = 0").select(
        "n_leaves", "saved_tokens"
    ).collect() == [(1, 4000)]


def test_empty_input_produces_no_nodes(spark):
    assert collect_trie_metrics(PrefixTrie(table(spark, SCHEMA, []))) == []


def test_duplicates_are_distributed_across_shards_with_bounded_skeleton_size(spark):
    turns_df = spark.range(6000).selectExpr(
        "id AS conv_id",
        "explode(sequence(1, 9)) AS turn",
        "'user' AS role",
        "string(if(id % 3 = 0, 0, id)) AS text",
    )
    paths_df = prefix_trie._build_paths(turns_df, None, None)
    skeleton = Skeleton.drawn_from(paths_df, shard_turns=3000, skeleton_turns=60)
    assert len(skeleton.nodes) <= 61
    shards = [
        skeleton.shard_of(bytes(row.path), row.conv_id) for row in paths_df.collect()
    ]
    assert max(map(shards.count, set(shards))) < 600

    endings_df = PrefixTrie(turns_df, shard_turns=3000, skeleton_turns=60).endings()
    assert endings_df.agg(F.max(F.size("conv_ids"))).first()[0] < 600
    digests = {
        row.sha256 for row in sha256_of_ids(endings_df, "node", "conv_ids").collect()
    }
    assert digests == {sha256(",".join(map(str, range(0, 6000, 3))))} | {
        sha256(str(n)) for n in range(6000) if n % 3
    }
