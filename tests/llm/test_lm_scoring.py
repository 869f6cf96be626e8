import math
import zlib
from collections import Counter
from itertools import pairwise
from statistics import mean

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bathecast.llm.lm_scoring import cross_entropy_difference
from bathecast.llm.queries import cross_entropy_scores
from tests.llm.support import generate_text, tokenize
from tests.support.rows import table

SCHEMA = "doc_id long, text string"


def compute_reference_scores(documents, target_ids, smoothing=1000.0):
    """Return (doc_id, token count, target entropy, background entropy) for each document."""
    corpus_counts = Counter(word for _, text in documents for word in tokenize(text))
    vocabulary = {word for word, count in corpus_counts.items() if count >= 2}

    def get_bigrams(text):
        return list(
            pairwise(
                [0, *(word if word in vocabulary else 1 for word in tokenize(text))]
            )
        )

    def get_fold(text):
        return zlib.crc32((text or "").encode()) % 2

    def fit_model(fold, target_only):
        training_texts = [
            text
            for n, text in documents
            if get_fold(text) == fold and (n in target_ids or not target_only)
        ]
        bigram_counts = Counter(
            bigram for text in training_texts for bigram in get_bigrams(text)
        )
        target_tokens = sum(
            len(tokenize(text))
            for n, text in documents
            if get_fold(text) == fold and n in target_ids
        )
        scale = target_tokens / max(1, bigram_counts.total())
        context_counts = Counter(v for v, _ in bigram_counts.elements())
        word_counts = Counter(w for _, w in bigram_counts.elements())

        def compute_loss(v, w):
            unigram_prob = (scale * word_counts[w] + 1) / (
                target_tokens + len(vocabulary) + 1
            )
            return -math.log2(
                (scale * bigram_counts[v, w] + smoothing * unigram_prob)
                / (scale * context_counts[v] + smoothing)
            )

        return lambda text: (
            mean(compute_loss(*bigram) for bigram in get_bigrams(text))
            if tokenize(text)
            else None
        )

    models = [(fit_model(fold, True), fit_model(fold, False)) for fold in (0, 1)]
    return [
        (
            n,
            len(tokenize(text)),
            *(entropy(text) for entropy in models[1 - get_fold(text)]),
        )
        for n, text in documents
    ]


def assert_scores(rows, expected):
    assert len(rows) == len(expected)
    rows = sorted(rows, key=lambda row: (str(row.doc_id), row.n_tokens))
    for row, values in zip(
        rows,
        sorted(expected, key=lambda values: (str(values[0]), values[1])),
        strict=True,
    ):
        assert (
            row.doc_id,
            row.n_tokens,
            row.target_entropy,
            row.background_entropy,
        ) == pytest.approx(values, abs=1e-5)
        assert row.score == (
            pytest.approx(values[2] - values[3], abs=1e-5) if row.n_tokens else None
        )


def test_query_ranks_unseen_low_quality_documents_after_high_quality(
    spark, corpus_folder, corpus
):
    rows = cross_entropy_scores(spark, corpus_folder).collect()
    assert {row.doc_id: row.n_tokens for row in rows} == {
        row["doc_id"]: len(tokenize(row["text"])) for row in corpus
    }
    scores = {row.doc_id: row.score for row in rows}
    labels = pq.read_table(f"{corpus_folder}/labels.parquet").to_pylist()
    high_quality, low_quality = (
        [scores[row["doc_id"]] for row in labels if row["quality"] == quality]
        for quality in (1, 0)
    )
    assert (
        mean(
            good_score < bad_score
            for good_score in high_quality
            for bad_score in low_quality
        )
        > 0.75
    )


@pytest.mark.parametrize(
    ("hot_tokens", "head_words"), [(5, 1000), (10_000, 1000), (5, 150), (10_000, 0)]
)
def test_edge_case_scores_match_reference_with_and_without_hot_bigrams(
    spark, hot_tokens, head_words
):
    documents = [
        (n, generate_text(n, 5 + n, vocabulary=12 if n < 30 else 400))
        for n in range(80)
    ]
    documents += [
        documents[0],
        (0, "W1 w2"),
        (None, "w1\tw1 w1"),
        (90, None),
        (91, " "),
        (92, generate_text(0, 50_000, 300)),
    ]
    targets_df = table(
        spark, "doc_id long", [(n,) for n in (*range(20), 0, 90, 999, None)]
    )
    documents_df = table(spark, SCHEMA, documents).withColumns(
        {"row": F.lit("r"), "score": F.lit("s")}
    )
    scored = cross_entropy_difference(
        documents_df, targets_df, hot_tokens=hot_tokens, head_words=head_words
    ).collect()
    assert_scores(scored, compute_reference_scores(documents, {*range(20), 90}))
    scores = {row.doc_id: row.score for row in scored}
    assert max(scores[n] for n in range(20, 30)) < min(scores[n] for n in range(30, 80))


def test_word_seen_twice_stays_in_vocabulary_of_large_corpus(spark):
    documents = [(n, "a " * 100_000) for n in range(21)] + [
        (21, "heron"),
        (22, "heron otter"),
    ]
    scored = cross_entropy_difference(
        table(spark, SCHEMA, documents), table(spark, SCHEMA, [])
    ).collect()
    # With no target documents, "a", "heron" and the out-of-vocabulary token are equally likely.
    assert [row.target_entropy for row in scored] == pytest.approx(
        [math.log2(3)] * 23, abs=1e-5
    )


def test_scores_are_independent_of_head_vocabulary_size(spark, corpus_folder):
    documents_df = spark.read.parquet(f"{corpus_folder}/documents.parquet")
    targets_df = documents_df.filter("doc_id % 3 = 0")

    def collect_scores(head_words):
        return sorted(
            cross_entropy_difference(
                documents_df, targets_df, head_words=head_words
            ).collect()
        )

    assert collect_scores(500) == collect_scores(1_000_000)


def test_handles_empty_targets_and_empty_documents(spark):
    empty_df = table(spark, SCHEMA, [])
    documents_df = table(
        spark, SCHEMA, [(n, generate_text(n, 20, 9)) for n in range(9)]
    )
    assert [
        row.score for row in cross_entropy_difference(documents_df, empty_df).collect()
    ] == [0.0] * 9
    assert cross_entropy_difference(empty_df, documents_df).collect() == []
