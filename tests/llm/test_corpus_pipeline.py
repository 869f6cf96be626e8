"""Tests for the corpus pipeline. All email addresses are fictitious."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bathecast.llm.vocabulary import load_tokenizer
from tests.support.rows import table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS_BY_LANGUAGE = {
    "en": "the weather is warm and water of river clean enough for swimming".split(),
    "de": "das Wetter ist schön und Wasser des Flusses sauber genug zum Schwimmen".split(),
}
# Random consonants, Finnish and Polish.
OUTLIER_TEXTS = [
    " ".join(
        "".join(random.Random(n).choices("bcdfghjklmnpqrstvwxz", k=3 + n % 6))
        for n in range(40)
    ),
    "Sää on tänään lämmin ja joen vesi on riittävän puhdasta uimiseen, joten menemme rannalle koko perheen kanssa.",
    "Pogoda jest dzisiaj ciepła, a woda w rzece wystarczająco czysta, żeby można było w niej bezpiecznie pływać.",
]


def generate_sentence(lang, seed, length=100):
    return " ".join(random.Random(seed).choices(WORDS_BY_LANGUAGE[lang], k=length))


def collect_stage_outputs(spark, docs, folder):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(folder)).write.parquet(str(folder / name))
        docs = spark.read.parquet(str(folder / name))
        assert name == "sentencepiece" or tuple(docs.columns) == corpus_pipeline.COLUMNS
        results[name] = docs.collect()
    return results


def test_pipeline_end_to_end(spark, tmp_path):
    clean_rows = [
        (n, generate_sentence(lang, n), lang, "abc"[n % 3], 0)
        for n, lang in enumerate(["en", "de"] * 12)
    ]
    clean_rows += [
        (None, generate_sentence("de", 50), None, None, None),
        (51, generate_sentence("en", 51, 3000), "en", "b", 0),
    ]
    pii_rows = [
        (60, generate_sentence("en", 60) + " mail a.b@example.com", "en", "a", 0)
    ]
    duplicate_rows = [
        clean_rows[0],
        (70, clean_rows[1][1].upper().replace("Ö", "ö"), "de", "a", 0),
    ]
    duplicate_rows += [(71, clean_rows[2][1] + " x", "en", "b", 0)]
    unknown_lang_rows = [
        (80, None, "en", "a", 0),
        (81, "", "en", "a", 0),
        (82, "12 + 13", "de", "a", 7),
    ]
    unknown_lang_rows += [
        (90 + n, text, None, "a", 0) for n, text in enumerate(OUTLIER_TEXTS)
    ]
    docs = table(
        spark, SCHEMA, clean_rows + pii_rows + duplicate_rows + unknown_lang_rows
    )
    results = collect_stage_outputs(
        spark, docs.withColumns({"score": F.lit(0), "copies": F.lit(9)}), tmp_path
    )

    def count_ids(rows):
        return Counter(row[0] for row in rows)

    assert count_ids(results["language_id"]) == count_ids(
        clean_rows + pii_rows + duplicate_rows
    )
    assert count_ids(results["near_duplicates"]) == count_ids(clean_rows + pii_rows)
    masked = {row.doc_id: row for row in results["personal_data"]}
    assert masked[60].text.endswith(" mail <EMAIL>") and masked[None].lang == "de"
    assert all(
        (masked[doc_id].text, masked[doc_id].n_chars) == (text, len(text))
        for doc_id, text, *_ in clean_rows
    )

    copies = count_ids(results["source_mix"])
    assert {
        copies[doc_id] for doc_id, row in masked.items() if row.source in ("a", None)
    } == {3}
    assert any(
        copies[doc_id] == 0 for doc_id, row in masked.items() if row.source == "b"
    )
    tokenizer = load_tokenizer()
    assert count_ids(results["sentencepiece"]) == copies
    assert all(
        row.ids == tokenizer.encode(masked[row.doc_id].text) and row.round_trips
        for row in results["sentencepiece"]
    )


def test_downstream_stages_handle_null_text(spark):
    docs = table(
        spark,
        SCHEMA,
        [
            (None, None, None, None, None),
            (1, "", "en", None, 0),
            (2, "word", "en", None, 4),
        ],
    )
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert len(stage(spark, docs, "").collect()) == 3


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    table(spark, SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_language_filter_drops_outliers_and_keeps_sample_corpus(spark, corpus):
    rows = [
        tuple(document[name] for name in corpus_pipeline.COLUMNS) for document in corpus
    ]
    docs = table(
        spark,
        SCHEMA,
        rows + [(-1 - n, text, "de", "a", 0) for n, text in enumerate(OUTLIER_TEXTS)],
    )
    retained_ids = [
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    ]
    assert min(retained_ids) >= 0 and len(retained_ids) >= 0.99 * len(rows)


def test_unlabelled_corpus_raises(spark):
    with pytest.raises(ValueError, match="no language can be learnt"):
        corpus_pipeline.keep_known_languages(
            spark, table(spark, SCHEMA, [(1, "some words", None, "a", 10)]), ""
        )


def test_stages_handle_duplicates_ties_and_long_text(spark):
    long_row = (
        1,
        generate_sentence("en", 1, 200_000) + " a.b@example.com",
        "en",
        "a",
        0,
    )
    short_rows = [(2, generate_sentence("de", 2), "de", "a", 0)] * 2 + [
        (2, generate_sentence("de", 2) + " zum", "de", "a", 0)
    ]
    docs = table(spark, SCHEMA, [long_row, *short_rows])
    results = {
        name: sorted(stage(spark, docs, "").collect())
        for name, stage in corpus_pipeline.STAGES
    }
    assert results["language_id"] == results["source_mix"] == [long_row, *short_rows]
    assert results["near_duplicates"] == [long_row, short_rows[0]]
    assert [row.text for row in results["personal_data"]] == [
        long_row[1][:-15] + "<EMAIL>",
        *(row[1] for row in short_rows),
    ]
    assert [row.ids for row in results["sentencepiece"]] == [
        load_tokenizer().encode(row[1]) for row in (long_row, *short_rows)
    ]
