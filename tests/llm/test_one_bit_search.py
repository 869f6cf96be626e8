import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bathecast.llm.one_bit_search import OneBitCodes, OneBitIndex
from bathecast.llm.paged_search import Page
from bathecast.llm.queries import approximate_neighbours
from tests.support.rows import table

SCHEMA = "vec_id long, vector array<double>"


def dot(left, right):
    total = 0.0
    for a, b in zip(left, right):
        total += a * b
    return total


def cosine_similarity(left, right):
    return dot(left, right) / (
        math.sqrt(dot(left, left)) * math.sqrt(dot(right, right))
    )


def brute_force_top_k(rows, queries, k):
    neighbours = []
    for query_id, query in queries:
        scored = sorted(
            (-cosine_similarity(vector, query), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(neighbours)


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_query_has_high_recall_and_exact_scores(spark, sample_tables):
    embeddings = pq.read_table(
        sample_tables / "sf0.1" / "embeddings.parquet"
    ).to_pylist()
    vectors = {row["vec_id"]: row["embedding"] for row in embeddings}
    expected = brute_force_top_k(
        vectors.items(), [row for row in vectors.items() if row[0] % 50 == 0], 5
    )
    actual = sorted(
        map(
            tuple, approximate_neighbours(spark, str(sample_tables / "sf0.1")).collect()
        )
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(
        score == cosine_similarity(vectors[vec_id], vectors[query_id])
        for query_id, _, vec_id, score in actual
    )
    assert recall(actual, expected) >= 0.98


def test_estimates_are_unbiased_and_mostly_within_their_bounds():
    vectors = np.random.default_rng(0).normal(0.3, 1, (4000, 96))
    quantizer = OneBitCodes.fit(vectors[:500], bits=128, n_centres=4, seed=1)
    encoded = quantizer.encode(vectors)
    assert encoded["signs"].shape == (4000, 16)
    lower_bounds, upper_bounds = quantizer.scanner(encoded, np.arange(100, 4000))(
        vectors[:100]
    )
    exact_scores = np.array(
        [quantizer.scores(vectors[100:], query) for query in vectors[:100]]
    )
    assert abs(np.mean((lower_bounds + upper_bounds) / 2 - exact_scores)) < 0.002
    assert (
        0.98
        < np.mean((lower_bounds <= exact_scores) & (exact_scores <= upper_bounds))
        < 0.999
    )


def test_bounds_prune_most_exact_vector_reads_despite_duplicates():
    vectors = np.random.default_rng(0).normal(size=(30_000, 64))
    vectors[::3] = vectors[0]
    page = Page.of(
        np.arange(30_000),
        vectors,
        OneBitCodes.fit(vectors[:2000], bits=256, n_centres=32, seed=0),
    )
    results = page.search(vectors, np.arange(30), vectors[:30], 5)
    assert max(results["read"].to_pylist()) < 600
    assert results["vec_id"].to_pylist()[:5] == [3, 6, 9, 12, 15]


def test_recall_stays_high_with_near_duplicates_across_pages(spark, tmp_path):
    vectors = np.random.default_rng(3).normal(size=(1500, 16))
    vectors[::3] = vectors[0] + 1e-4 * vectors[::3]
    rows = list(enumerate(vectors.tolist()))
    vectors_df = table(spark, SCHEMA, rows)
    OneBitIndex.build(vectors_df, sample_rows=100, page_components=1500).save(
        str(tmp_path / "index")
    )
    index = OneBitIndex.load(spark, str(tmp_path / "index"))
    actual = index.nearest(
        vectors_df.filter("vec_id < 40"), block_components=200, shelf_bytes=1
    ).collect()
    assert recall(actual, brute_force_top_k(rows, rows[:40], 5)) >= 0.98


def test_extended_index_finds_old_and_new_vectors_after_distribution_shift(spark):
    vectors = np.random.default_rng(5).normal(size=(600, 12))
    vectors[300:] += 2
    rows = list(enumerate(vectors.tolist()))
    vectors_df = table(spark, SCHEMA, [*rows, (600, None)])
    index = OneBitIndex.build(vectors_df.filter("vec_id < 300")).extended(
        vectors_df.filter("vec_id >= 300")
    )
    actual = (
        index.extended(vectors_df.limit(0))
        .nearest(vectors_df.filter("vec_id % 20 = 0"))
        .collect()
    )
    assert (
        len(actual) == 150
        and recall(actual, brute_force_top_k(rows, rows[::20], 5)) >= 0.98
    )
    with pytest.raises(ValueError, match="built for 12"):
        index.extended(table(spark, SCHEMA, [(601, [1.0] * 13)]))


def test_reported_recall_matches_brute_force_reference(spark):
    rows = list(enumerate(np.random.default_rng(6).normal(size=(500, 48)).tolist()))
    vectors_df = table(spark, SCHEMA, rows)
    index = OneBitIndex.build(vectors_df, min_bits=64)
    queries_df = vectors_df.filter("vec_id < 30")
    expected = recall(
        index.nearest(queries_df, deviations=0).collect(),
        brute_force_top_k(rows, rows[:30], 5),
    )
    assert expected < 0.9 and index.recall(queries_df, deviations=0) == pytest.approx(
        expected
    )


def test_handles_ties_duplicates_ragged_and_invalid_vectors(spark):
    rows = [(n, [1.0, 2.0]) for n in range(12)] + [
        (20, [-1.0]),
        (21, [0.0, 0.0, 5.0]),
        (22, [2.0, 4.0, 0.0]),
    ]
    duplicates = [(20, [-1.0])]
    invalid = [(None, [1.0]), (30, None), (31, []), (32, [0.0, -0.0])]
    invalid += [(33, [1.0, None]), (34, [math.nan]), (35, [math.inf])]
    vectors_df = table(spark, SCHEMA, rows + duplicates + invalid).withColumns(
        {"page": F.lit("p"), "score": F.lit(0)}
    )
    index = OneBitIndex.build(vectors_df)
    for k in (3, 50):
        assert sorted(
            map(tuple, index.nearest(vectors_df, k).collect())
        ) == brute_force_top_k(rows + duplicates, rows, k)


def test_handles_extreme_magnitudes_and_empty_tables(spark):
    extreme_df = table(spark, SCHEMA, [(0, [3e300, 4e300]), (1, [1e-320, 0.0])])
    empty_df = table(spark, SCHEMA, [])
    index = OneBitIndex.build(extreme_df)
    assert [row.score for row in index.nearest(extreme_df).collect()] == pytest.approx(
        [0.6, 0.6]
    )
    assert (
        index.nearest(empty_df).collect()
        == OneBitIndex.build(empty_df).nearest(extreme_df).collect()
        == []
    )
    with pytest.raises(ValueError, match="max_dimensions"):
        OneBitIndex.build(extreme_df, max_dimensions=1)
