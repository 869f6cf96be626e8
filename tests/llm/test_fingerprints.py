import pytest
from pyspark.sql import functions as F

from bathecast.llm.fingerprints import (
    ScaledSketcher,
    deserialize_sketch,
    fingerprint_similarity,
    resemblance,
    serialize_sketch,
)
from tests.llm.support import apply_random_edits, generate_text, get_shingles
from tests.support.rows import table

PAGE_TEXT = generate_text("page", 3000)


def compare_sketches(spark, pairs, sketcher):
    df = table(
        spark, "n int, a string, b string", [(n, *pair) for n, pair in enumerate(pairs)]
    )
    a, b = F.col("a"), F.col("b")
    metrics = {
        "resemblance": resemblance(a, b),
        "containment": sketcher.containment(a, b),
        "shingles": sketcher.shingle_count(a),
        "merged": sketcher.merge(a, b, F.lit(None)),
        "reread": deserialize_sketch(serialize_sketch(a)),
    }
    return sorted(
        df.withColumns({"a": sketcher.sketch(a), "b": sketcher.sketch(b)})
        .withColumns(metrics)
        .collect()
    )


def test_metrics_are_exact_at_scale_one(spark):
    pairs = [
        (PAGE_TEXT, apply_random_edits(PAGE_TEXT, 0, 100)),
        (PAGE_TEXT[:900], PAGE_TEXT),
        ("la " * 50, "LA\nla\tla la la"),
        ("a b", "a b c"),
    ]
    for (text_a, text_b), row in zip(
        pairs, compare_sketches(spark, pairs, ScaledSketcher(scale=1)), strict=True
    ):
        a, b = get_shingles(text_a), get_shingles(text_b)
        assert (row.shingles, len(row.merged)) == (len(a), len(a | b))
        assert (row.resemblance, row.containment) == pytest.approx(
            (len(a & b) / len(a | b), len(a & b) / len(a))
        )


def test_sketch_keeps_all_hashes_below_threshold(spark):
    df = table(spark, "text string", [(PAGE_TEXT,)])
    all_hashes, sampled_hashes = df.select(
        ScaledSketcher(1).sketch("text"), ScaledSketcher(8).sketch("text")
    ).first()
    assert sampled_hashes == [value for value in all_hashes if value < 2**60] and len(
        sampled_hashes
    ) == pytest.approx(3000 / 8, rel=0.2)


def test_containment_in_much_longer_text(spark):
    long_text = generate_text("library", 200_000)
    pairs = [
        (PAGE_TEXT, f"{long_text} {PAGE_TEXT}"),
        (PAGE_TEXT, f"{long_text} {PAGE_TEXT[: len(PAGE_TEXT) // 2]}"),
        (PAGE_TEXT, long_text),
    ]
    full, half, disjoint = compare_sketches(spark, pairs, ScaledSketcher())
    assert (full.containment, half.containment, disjoint.containment) == (
        1,
        pytest.approx(0.5, abs=0.08),
        0,
    )
    assert full.resemblance < 0.02 and disjoint.merged == sorted(
        disjoint.a + disjoint.b
    )


def test_handles_null_empty_and_short_texts(spark):
    pairs = [
        (None, " \n"),
        ("", PAGE_TEXT),
        ("one", "ONE"),
        ("one", "two"),
        ("one", PAGE_TEXT),
    ]
    rows = compare_sketches(spark, pairs, ScaledSketcher(scale=200))
    assert [(row.a, row.resemblance, row.containment) for row in rows] == [
        ([], estimate, None) for estimate in (None, 0, None, None, 0)
    ]
    assert [row.merged for row in rows] == [row.b for row in rows]
    pairs_df = table(spark, "a string, b string", pairs)
    fingerprint = ScaledSketcher(scale=200).fingerprint
    similarities = {
        (a, b): value
        for a, b, value in pairs_df.select(
            "*", fingerprint_similarity(fingerprint("a"), fingerprint("b"))
        ).collect()
    }
    assert [similarities[pair] for pair in pairs] == [1, 0, 1, 0, 0]
    assert (
        all(row.reread == row.a for row in rows)
        and compare_sketches(spark, [], ScaledSketcher()) == []
    )


def test_merge_groups_returns_one_row_per_key_and_hash(spark):
    sketcher = ScaledSketcher()
    df = table(
        spark,
        "hash string, text string",
        [
            ("x", PAGE_TEXT),
            ("x", PAGE_TEXT),
            ("x", generate_text(1, 500)),
            (None, PAGE_TEXT),
        ],
    )
    sketches = df.select("hash", sketcher.sketch("text")).collect()
    expected = {(key, value) for key, sketch in sketches for value in sketch}
    merged = sketcher.merge_groups(df, "hash", sketcher.sketch("text")).collect()
    assert len(merged) == len(expected) and set(map(tuple, merged)) == expected
