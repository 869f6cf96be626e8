import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from bathecast.llm.paged_search import Page, find_candidate_pages
from bathecast.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from bathecast.llm.vector_search import (
    QuantizationGrid,
    build_va_file_index,
    to_fixed_point,
    top_k,
)
from tests.llm.support import run_sql
from tests.support.rows import assert_rows_equal, table

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(rows, queries, k):
    results = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), n)
            for n, vector in rows
            if n != query_id
        )
        results += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(scored[:k], 1)
        ]
    return sorted(results)


def test_nearest_vectors_matches_reference_sql(spark, corpus_folder):
    assert_rows_equal(
        nearest_vectors(spark, corpus_folder),
        run_sql(NEAREST_VECTORS_SQL, corpus_folder, "embeddings"),
    )


@pytest.mark.parametrize("bits", [1, 4, 8])
@pytest.mark.parametrize(
    ("centre", "spread"), [(0, 2), (0, 1000), (10**8, 3), (0, 10**8)]
)
def test_page_search_is_exact_with_ties_and_beyond_float32_precision(
    bits, centre, spread
):
    vectors = centre + np.random.default_rng(bits).integers(-spread, spread, (400, 6))
    results = (
        Page.of(np.arange(400), vectors, QuantizationGrid(bits))
        .search(vectors, np.arange(20), vectors[:20], 7)
        .to_pylist()
    )
    rows = list(enumerate(vectors.tolist()))
    assert [(row["query_id"], row["vec_id"], row["score"]) for row in results] == [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(rows, rows[:20], 7)
    ]


def test_page_search_reads_few_exact_vectors_despite_duplicates():
    vectors = np.random.default_rng(0).normal(0, 128, (9000, 64)).astype(np.int16)
    vectors[::3] = vectors[0]
    results = Page.of(np.arange(9000), vectors, QuantizationGrid()).search(
        vectors, np.arange(30), vectors[:30], 10
    )
    assert max(results["read"].to_pylist()) < 90
    assert results["vec_id"].to_pylist()[:10] == list(range(3, 33, 3))


def test_top_k_handles_edge_case_rows_across_pages_and_blocks(spark, tmp_path):
    rows = list(enumerate(np.random.default_rng(0).integers(-3, 4, (200, 3)).tolist()))
    rows += [
        *((n, [3, 3, 3]) for n in range(200, 300)),
        (-1, []),
        (-2, [9]),
        (-3, [1, 1, 1, 50]),
        (-4, [-128, 128]),
    ]
    rows += [(402, [2**40, 0, 0])]
    duplicate_rows = [(-2, [9])]
    invalid_rows = [(None, [9, 9, 9]), (400, None), (401, [9, None, 9])]
    vectors_df = table(spark, SCHEMA, rows + duplicate_rows + invalid_rows).withColumns(
        {"block": F.lit("b"), "score": F.lit("s")}
    )
    build_va_file_index(vectors_df, bits=2, page_components=100).write.parquet(
        str(tmp_path / "index")
    )
    result_df = top_k(
        spark.read.parquet(str(tmp_path / "index")),
        vectors_df,
        k=4,
        block_components=300,
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        rows + duplicate_rows, rows, 4
    )


@pytest.mark.parametrize("shelf_bytes", [1, 1 << 20])
def test_top_k_is_independent_of_page_batch_size(spark, shelf_bytes):
    rows = list(enumerate(np.random.default_rng(1).integers(-9, 9, (100, 3)).tolist()))
    vectors_df = table(spark, SCHEMA, rows)
    result_df = top_k(
        build_va_file_index(vectors_df, page_components=20),
        vectors_df,
        k=3,
        shelf_bytes=shelf_bytes,
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(rows, rows, 3)


def test_prunes_most_pages_using_only_quantized_vectors(spark):
    rows = list(
        enumerate(np.random.default_rng(2).integers(-999, 999, (30_000, 8)).tolist())
    )
    vectors_df = table(spark, SCHEMA, rows)
    pages_df = build_va_file_index(vectors_df, page_components=6000)
    queries_df = vectors_df.filter("vec_id < 2")
    candidates_df = find_candidate_pages(
        pages_df.drop("exact"),
        queries_df,
        QuantizationGrid(),
        2,
        block_components=1000,
        shelf_bytes=1 << 20,
    )
    candidate_pages = {row.page for row in candidates_df.collect()}
    assert len(candidate_pages) <= pages_df.count() / 8
    pruned_df = pages_df.withColumn(
        "exact", F.when(F.col("page").isin(candidate_pages), F.col("exact"))
    )
    assert sorted(
        map(tuple, top_k(pruned_df, queries_df, k=2).collect())
    ) == brute_force_top_k(rows, rows[:2], 2)


def test_supports_large_magnitude_candidates_and_queries(spark, tmp_path):
    rows = [
        (0, [1.0, 1.0, 0.0]),
        (1, [3e6, 0.0, 0.0]),
        (100, [0.5, 0.5, 3e6]),
        (2, [2.0**90, -(2.0**90), 7.0]),
    ]
    rows += [
        (3, [-(2.0**100), 0.0, 0.0]),
        *((n, [-n / 4, 1.0, -0.5]) for n in range(4, 12)),
    ]
    table(spark, "vec_id long, embedding array<float>", rows).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    fixed_point_rows = [
        (n, [math.floor(1024 * x) for x in vector]) for n, vector in rows
    ]
    expected = brute_force_top_k(
        fixed_point_rows, [row for row in fixed_point_rows if row[0] % 100 == 0], 10
    )
    assert (
        sorted(map(tuple, nearest_vectors(spark, str(tmp_path)).collect())) == expected
    )
    assert (0, 1, 1, 3_145_728_000_000) in expected and (
        100,
        1,
        2,
        7 * 1024 * 3_072_000_000,
    ) in expected


@pytest.mark.parametrize("sign", [1, -1])
def test_top_k_raises_when_score_overflows_int64(spark, sign):
    vectors_df = table(spark, SCHEMA, [(0, [2**40]), (1, [sign * 2**40])])
    with pytest.raises(Exception, match="does not fit into 64 bits"):
        top_k(build_va_file_index(vectors_df), vectors_df).collect()


def test_top_k_handles_fewer_than_k_rows_and_empty_tables(spark):
    two_row_df = table(spark, SCHEMA, [(0, [1]), (1, [-2])])
    empty_df = table(spark, SCHEMA, [])
    pages_df = build_va_file_index(two_row_df)
    assert sorted(map(tuple, top_k(pages_df, two_row_df).collect())) == [
        (0, 1, 1, -2),
        (1, 1, 0, -2),
    ]
    assert (
        top_k(pages_df, empty_df).collect()
        == top_k(build_va_file_index(empty_df), two_row_df).collect()
        == []
    )


def test_to_fixed_point_rounds_down_and_nulls_non_finite_values(spark):
    vectors_df = table(
        spark,
        "vector array<float>",
        [([0.5, -0.0001, None, math.nan, -math.inf, 2.0**100],)],
    )
    assert vectors_df.select(to_fixed_point("vector")).first()[0] == [
        512,
        -1,
        None,
        None,
        None,
        2**110,
    ]
