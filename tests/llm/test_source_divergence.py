import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from bathecast.llm.queries import SOURCE_DIVERGENCE_SQL, source_divergence
from bathecast.llm.source_divergence import SourceDivergence
from bathecast.llm.term_counts import partial_term_counts, radix_argsort
from tests.llm.support import run_sql
from tests.support.rows import assert_rows_equal, table

SCHEMA = "lang string, source string, text string"


def extract_terms(text):
    return [
        term.encode().lower()
        for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    ]


def compute_reference_divergence(rows, min_documents, top_k):
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in rows:
        counts[lang or ""][source or ""].update(extract_terms(text))
        doc_freqs[lang or ""].update(set(extract_terms(text)))

    def compute_smoothed_distribution(term_counts, vocabulary):
        total = sum(term_counts[term] + 5 for term in vocabulary)
        return {
            term: 1 + 10**9 * (term_counts[term] + 5) // total for term in vocabulary
        }

    def rank_by_value(group_key, values):
        ordered = sorted(
            values.items(), key=lambda entry: (-entry[1], entry[0].encode())
        )
        return [
            (*group_key, item, value, rank)
            for rank, (item, value) in enumerate(ordered, 1)
        ]

    pairs, terms = [], []
    for lang, sources in counts.items():
        vocabulary = [term for term, n in doc_freqs[lang].items() if n >= min_documents]
        q, all_p = compute_smoothed_distribution(
            sum(sources.values(), Counter()), vocabulary
        ), {s: compute_smoothed_distribution(c, vocabulary) for s, c in sources.items()}
        for source, p in all_p.items():
            l1_distances = {
                other: sum(abs(p[t] - all_p[other][t]) for t in vocabulary)
                for other in sources
                if other != source
            }
            excess = {
                t.decode(): p[t] - q[t]
                for t in vocabulary
                if sources[source][t] and p[t] > q[t]
            }
            pairs += rank_by_value((lang, source), l1_distances)
            terms += rank_by_value((lang, source), excess)[:top_k]
    return sorted(pairs), sorted(terms)


def collect_audit_results(audit, top_k=50, **block_options):
    terms_df = audit.overused_terms(top_k).select(
        "lang", "source", "term", "excess", "rank"
    )
    return tuple(
        sorted(map(tuple, df.collect()))
        for df in (audit.distances(**block_options), terms_df)
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    lengths = (3, 4, 7, 8, 15, 16, 31, 32, 300)
    words = [
        stem * length + suffix
        for stem in "aÄ"
        for length in lengths
        for suffix in ("", "B", "b", "c")
    ]
    words += ["日本語", "\U0001f600", "\uffff", "no\u00a0break", "x"]

    def generate_random_text():
        terms = rng.choices(words, k=rng.randrange(12))
        return "".join(term + rng.choice(" \x00@[`{\x7f9_") for term in terms)[:-1]

    return [
        (rng.choice(["de", "en"]), rng.choice("aaaabcdeéz"), generate_random_text())
        for _ in range(300)
    ]


def test_query_matches_reference_sql(spark, corpus_folder):
    assert_rows_equal(
        source_divergence(spark, corpus_folder),
        run_sql(SOURCE_DIVERGENCE_SQL, corpus_folder, "documents"),
    )


@pytest.mark.parametrize("n_words", [1, 2])
def test_radix_sort_is_stable(n_words):
    rng = np.random.default_rng(0)
    words = rng.choice(rng.integers(0, 2**64, 40, np.uint64), (2000, n_words))
    assert radix_argsort(words).tolist() == sorted(
        range(2000), key=lambda row: words[row].tolist()
    )


@pytest.mark.parametrize("chunk_bytes", [1, 2000, 1 << 20])
def test_terms_around_bucket_boundaries_are_counted_separately(
    spark, rows, chunk_bytes
):
    term_freqs, doc_freqs = Counter(), Counter()
    for row in partial_term_counts(table(spark, SCHEMA, rows), chunk_bytes).collect():
        doc_freqs[row.lang, row.term] += row.documents
        term_freqs.update(
            {
                (row.lang, source, row.term): n
                for source, n in zip(row.sources, row.counts, strict=True)
            }
        )
    assert term_freqs == Counter(
        (lang, source, term)
        for lang, source, text in rows
        for term in extract_terms(text)
    )
    assert doc_freqs == Counter(
        (lang, term) for lang, _, text in rows for term in set(extract_terms(text))
    )


@pytest.mark.parametrize("blocks", [{}, {"block_terms": 7, "block_sources": 2}])
def test_edge_cases_match_reference_for_any_block_size(spark, rows, blocks):
    edge_cases = [
        ("de", "mute", None),
        ("de", None, "123"),
        ("de", "", "x"),
        ("rare", "a", "once"),
        ("rare", "b", ""),
    ]
    edge_cases += (
        [(None, "a", "tie Tied")] * 9
        + [("", "b", "other")] * 9
        + [("alone", "a", "x")] * 9
    )
    edge_cases += [("en", "long", "x " * 300_000 + "y" * 200_000)] * 9
    documents_df = table(spark, SCHEMA, rows + edge_cases).withColumns(
        {"term": F.lit(1), "count": F.lit("c")}
    )
    assert collect_audit_results(
        SourceDivergence(documents_df, 9), 4, **blocks
    ) == compute_reference_divergence(rows + edge_cases, 9, 4)


def test_handles_empty_input_and_avoids_long_overflow(spark):
    audit = SourceDivergence(table(spark, SCHEMA, []))
    assert collect_audit_results(audit) == ([], [])
    large_counts_df = table(
        spark, "count long, total long, vocabulary long", [(10**12 + 1, 3 * 10**13, 7)]
    )
    assert large_counts_df.select(audit._share("count", "total")).first()[
        0
    ] == 1 + 10**9 * (10**12 + 6) // (3 * 10**13 + 35)
