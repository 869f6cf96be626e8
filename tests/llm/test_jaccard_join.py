import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from bathecast.llm import jaccard_join
from bathecast.llm.components import connected_components
from bathecast.llm.jaccard_join import JaccardJoin
from bathecast.llm.queries import (
    NEAR_DUPLICATE_COMPONENTS_SQL,
    near_duplicate_components,
)
from bathecast.runtime import spread
from tests.llm.support import apply_random_edits, generate_text, run_sql, get_shingles
from tests.support.rows import assert_rows_equal, table

SCHEMA = "doc_id long, text string"


def find_similar_pairs(texts, threshold=Fraction(4, 5), width=5):
    shingle_sets = [get_shingles(text, width) for text in texts]
    pairs = combinations(enumerate(shingle_sets), 2)
    return {
        (i, j) for (i, a), (j, b) in pairs if a and len(a & b) >= threshold * len(a | b)
    }


def find_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def expected_components(texts, edges, width=5):
    component_ids = find_connected_components(range(len(texts)), edges)
    sizes = [len(get_shingles(text, width)) for text in texts]
    return [
        (n, size, component_ids[n], sum(n in edge for edge in edges))
        for n, size in enumerate(sizes)
    ]


@pytest.fixture(scope="module")
def texts():
    passage = generate_text("passage", 60)
    long_text = generate_text("long", 60_000)
    book = generate_text("book", 700).split()
    samples = [
        *(
            apply_random_edits(generate_text("group", 150), n, n % 4)
            for n in range(150)
        ),
        *(f"{passage} {generate_text(n, n % 15)}" for n in range(60)),
        *(" ".join(book[start : start + 104]) for start in range(0, 590, 10)),
        *(
            apply_random_edits(generate_text(n // 2, 90), n, 1 + n % 2)
            for n in range(80)
        ),
        # Pairs sharing 80 and 79 of 100 shingles: exactly at and just below the threshold.
        *(" ".join(generate_text("on", 104).split()[:length]) for length in (104, 84)),
        *(
            " ".join(generate_text("below", 104).split()[:length])
            for length in (104, 83)
        ),
        *(
            long_text,
            apply_random_edits(long_text, 0, 500),
            long_text[: len(long_text) // 2] + generate_text("end", 30_000),
        ),
        *(
            None,
            None,
            "",
            " \t\n",
            "One two",
            " one\x0bTWO\r",
            "one two three",
            "É",
            "é",
            "a\xa0b",
            "a b",
        ),
        *("la " * 9, "la " * 5, "la " * 4),
    ]
    random.Random(0).shuffle(samples)
    return samples


def test_query_matches_reference_sql(spark, corpus_folder):
    expected = run_sql(NEAR_DUPLICATE_COMPONENTS_SQL, corpus_folder, "documents")
    assert_rows_equal(near_duplicate_components(spark, corpus_folder), expected)


@pytest.mark.parametrize("block_rows", [8, 1024])
def test_finds_all_similar_pairs_for_any_block_size(spark, texts, block_rows):
    edges = find_similar_pairs(texts)
    join = JaccardJoin(table(spark, SCHEMA, enumerate(texts)), block_rows=block_rows)
    expected = expected_components(texts, edges)
    assert sorted(map(tuple, join.components(count_links=True).collect())) == expected
    assert sorted(join.components().collect()) == [row[:3] for row in expected]
    assert sorted(row.doc_id for row in join.deduplicated().collect()) == sorted(
        {row[2] for row in expected}
    )

    canonical_ids = dict(join.membership().collect())
    expected_pairs = {
        tuple(sorted((canonical_ids[a], canonical_ids[b])))
        for a, b in edges
        if canonical_ids[a] != canonical_ids[b]
    }
    pairs = join.pairs().collect()
    assert sorted((row.doc_id, row.other_id) for row in pairs) == sorted(expected_pairs)
    shingle_sets = [get_shingles(text) for text in texts]
    assert all(
        row.overlap == len(shingle_sets[row.doc_id] & shingle_sets[row.other_id])
        for row in pairs
    )


def test_deduplicates_dense_cluster_without_all_pairs_expansion(spark, monkeypatch):
    tile_row_counts = []

    def spread_spy(df, *keys):
        tile_row_counts.append(df.count())
        return spread(df, *keys)

    book = generate_text("book", 300).split()
    cluster = [
        f"{apply_random_edits(' '.join(book[:150]), n, 1)} copy{n}" for n in range(1500)
    ]
    # A chain connected to the cluster through its first document, and texts just below the similarity threshold.
    chain = [" ".join(book[start : start + 150]) for start in range(10, 150, 10)]
    unmatched = [f"{' '.join(book[:128])} {generate_text(n, 25)}" for n in range(10)]
    join = JaccardJoin(
        table(spark, SCHEMA, enumerate([*unmatched, *chain[::-1], *cluster])),
        block_rows=32,
    )
    monkeypatch.setattr(jaccard_join, "spread", spread_spy)
    assert sorted(row.doc_id for row in join.deduplicated().collect()) == list(
        range(len(unmatched) + 1)
    )
    # An all-pairs expansion would replicate each row to about 60 tiles.
    assert sum(tile_row_counts) < 12 * len(cluster)


def test_component_tile_rows_scale_linearly_with_cluster_size(spark, monkeypatch):
    tile_row_counts = Counter()

    def spread_spy(df, *keys):
        tile_row_counts[size] += df.count()
        return spread(df, *keys)

    monkeypatch.setattr(jaccard_join, "spread", spread_spy)
    for size in (600, 1200):
        cluster = [
            f"{apply_random_edits(generate_text('book', 150), n, 1)} copy{n}"
            for n in range(size)
        ]
        components_df = JaccardJoin(
            table(spark, SCHEMA, enumerate(cluster)), block_rows=32
        ).components()
        assert [row.component_id for row in components_df.collect()] == [0] * size
    assert tile_row_counts[1200] < 2.3 * tile_row_counts[600]


def test_small_vocabulary_with_custom_threshold_and_width(spark):
    texts = [generate_text(n, 3 + n % 40, vocabulary=5) for n in range(200)]
    join = JaccardJoin(
        table(spark, SCHEMA, enumerate(texts)), threshold=0.7, width=2, block_rows=32
    )
    components_df = join.components(count_links=True)
    assert sorted(map(tuple, components_df.collect())) == expected_components(
        texts, find_similar_pairs(texts, Fraction(7, 10), 2), 2
    )


def test_handles_null_and_duplicate_ids_and_column_name_collisions(spark):
    text_a = generate_text(1, 100)
    text_b = generate_text(2, 100)
    text_c = generate_text(3, 100)
    records = [
        (5, text_a),
        (5, text_a),
        (5, text_b),
        (None, apply_random_edits(text_a, 0, 1)),
        (2, apply_random_edits(text_b, 0, 1)),
    ]
    records += [(None, text_c), (7, None)]
    join = JaccardJoin(
        table(spark, SCHEMA, records).withColumns(
            {"row": F.lit("r"), "size": F.lit("s")}
        )
    )
    expected = [
        (5, 96, 5, 2),
        (5, 96, 5, 2),
        (5, 96, 2, 1),
        (None, 96, 5, 2),
        (2, 96, 2, 1),
        (None, 96, None, 0),
    ]
    components_df = join.components(count_links=True)
    assert sorted(map(tuple, components_df.collect()), key=str) == sorted(
        [*expected, (7, 0, 7, 0)], key=str
    )
    expected_deduplicated = [(*records[i], "r", "s") for i in (0, 4, 5, 6)]
    assert sorted(map(tuple, join.deduplicated().collect()), key=str) == sorted(
        expected_deduplicated, key=str
    )


def test_empty_input_returns_no_rows(spark):
    join = JaccardJoin(table(spark, SCHEMA, []))
    assert join.components().collect() == join.deduplicated().collect() == []


def test_plan_size_estimate_stays_small_for_long_chain(spark):
    roots_df = connected_components(
        spark.range(5000).selectExpr("id AS a", "id + 1 AS b"), "a", "b"
    )
    assert sorted(map(tuple, roots_df.collect())) == [(n, 0) for n in range(1, 5001)]
    assert roots_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 10**6


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(-50, 50), 100)
    edges = [
        *zip(path, path[1:]),
        *((900, leaf) for leaf in range(100, 400)),
        (1000, 1000),
    ]
    actual = connected_components(
        table(spark, "a long, b long", edges), "a", "b"
    ).collect()
    assert sorted(map(tuple, actual)) == [(n, -50) for n in range(-49, 50)] + [
        (n, 100) for n in [*range(101, 400), 900]
    ]
