from collections import Counter
from itertools import cycle, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from bathecast.llm.mixing import assign_cyclic_weights, fit_budget, mix_sources
from bathecast.llm.queries import source_mix
from tests.llm.support import tokenize
from tests.support.rows import table

SCHEMA = "doc_id long, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


def compute_capped_allocations(sizes, weights):
    capped = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped
        )
        unit_share = remaining_budget / sum(
            weight for source, weight in weights.items() if source not in capped
        )
        targets = {
            source: 3 * size if source in capped else unit_share * weights[source]
            for source, size in sizes.items()
        }
        over_cap = {source for source in sizes if targets[source] > 3 * sizes[source]}
        if not over_cap:
            return targets
        capped |= over_cap


def sum_by_source(rows, get_value):
    totals = Counter()
    for row in rows:
        totals[row["source"]] += get_value(row)
    return totals


def test_query_minimizes_deviation_from_targets_using_whole_documents(
    spark, corpus_folder, corpus
):
    rows = source_mix(spark, corpus_folder).collect()
    assert {row.doc_id: row.size for row in rows} == {
        row["doc_id"]: len(tokenize(row["text"])) for row in corpus
    }
    sizes = sum_by_source(rows, lambda row: row.size)
    targets = compute_capped_allocations(
        sizes, dict(zip(sorted(sizes), cycle([5, 2, 1])))
    )
    for row in rows:
        assert (row.source_size, row.target) == pytest.approx(
            (sizes[row.source], targets[row.source])
        )
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
    for source, sampled_tokens in sum_by_source(rows, lambda row: row.taken).items():
        remainder, subset_sums = round(targets[source]) % sizes[source], {0}
        for size in (row.size for row in rows if row.source == source):
            subset_sums |= {total + size for total in subset_sums}
        assert abs(sampled_tokens - round(targets[source])) == min(
            abs(total - remainder) for total in subset_sums
        )


def test_knapsack_finds_closest_subset_sum():
    rng = np.random.default_rng(0)
    for seed in range(200):
        lengths, counts = np.sort(rng.choice(40, 4, replace=False)), rng.integers(
            1, 5, 4
        )
        budget = int(rng.integers(lengths @ counts + 1))
        subset_sums = {
            int(lengths @ choice)
            for choice in product(*(range(count + 1) for count in counts))
        }
        selected_counts = fit_budget(lengths, counts, budget, seed)
        assert (0 <= selected_counts).all() and (selected_counts <= counts).all()
        assert lengths @ selected_counts == min(
            subset_sums, key=lambda total: (abs(total - budget), total)
        )


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    lengths = np.arange(20_000)
    counts = 10**11 // (lengths + 50) ** 2
    budget = int(lengths @ counts) // 3
    selected_counts = fit_budget(lengths, counts, budget)
    assert lengths @ selected_counts == budget and selected_counts[1:1000] / counts[
        1:1000
    ] == pytest.approx(1 / 3, abs=0.01)


def test_handles_edge_case_rows_capped_sources_and_seeded_sampling(spark):
    documents = [(n, "big", "w " * 10) for n in range(3000)] + [
        (n, "Zed", "w " * (n % 7)) for n in range(3000, 3020)
    ]
    documents += [
        (None, None, "a b"),
        (None, None, "a b"),
        (5, "é", None),
        (6, "é", ""),
        (7, "long", "w " * 200_000),
    ]
    df = table(spark, SCHEMA, documents).withColumns(
        {"lane": F.lit("l"), "copies": F.lit("c")}
    )
    weights_df = assign_cyclic_weights(df, [5, 2, 1])
    expected_weights = {"Zed": 5, "big": 2, "long": 1, "é": 5, None: 2}
    assert dict(weights_df.collect()) == expected_weights

    mixed = mix_sources(df, weights_df).collect()
    targets = compute_capped_allocations(
        sum_by_source(mixed, lambda row: row.size), expected_weights
    )
    assert len(mixed) == len(documents) and all(row.lane == "l" for row in mixed)
    assert {row.source: row.target for row in mixed} == pytest.approx(targets)
    assert {(row.source, row.copies) for row in mixed} == {
        ("Zed", 3),
        ("big", 3),
        ("long", 1),
        ("é", 0),
        (None, 3),
    }

    def sample_doc_ids(input_df, seed):
        big_only_weights_df = table(
            spark,
            WEIGHTS_SCHEMA,
            [("big", 1.0), ("big", 2.0), ("long", None), ("absent", 9.0)],
        )
        sampled = (
            mix_sources(input_df, big_only_weights_df, budget_share=0.05, seed=seed)
            .filter("copies > 0")
            .collect()
        )
        assert {row.source for row in sampled} == {"big"} and abs(
            10 * len(sampled) - sampled[0].target
        ) <= 5
        return {row.doc_id for row in sampled}

    assert (
        sample_doc_ids(df.repartition(5), 1)
        == sample_doc_ids(df, 1)
        != sample_doc_ids(df, 2)
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, SCHEMA, [])
    assert mix_sources(empty_df, assign_cyclic_weights(empty_df, [1])).collect() == []
