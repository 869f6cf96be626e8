"""Language identification with unigram models marginalised over segmentations.

All languages share one published subword vocabulary, and each has its own piece probabilities,
fitted by expectation maximisation (EM). A text's likelihood under a language is summed over all
segmentations of its words into pieces. Scoring is a single pass over the texts with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bathecast.llm.arrays import segment_sums
from bathecast.llm.batches import chunked_udf, split_words
from bathecast.llm.expressions import sanitize_text, words
from bathecast.llm.lattice import PieceTrie
from bathecast.llm.tables import pack_record, unpack_record
from bathecast.llm.vocabulary import PieceVocabulary, load_tokenizer
from bathecast.runtime import checkpoint, create_small_dataframe, spread

UNDETERMINED = "und"

# Fraction of each language's probability mass spread uniformly to cover pieces unseen in training.
_SMOOTHING = 0.01


@dataclass(frozen=True)
class LanguageModels:
    """Per-language unigram models, stored as ``probabilities[piece, language]`` with languages sorted by name.

    ``usual_costs`` holds each language's baseline negative log-likelihood (NLL) per byte on its own training texts.
    """

    languages: list[str]
    log_priors: np.ndarray
    probabilities: np.ndarray
    usual_costs: np.ndarray
    trie: PieceTrie

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the most probable language, its posterior probability and its fit for each text in a chunk."""
        predicted_ids = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        fit = np.zeros(len(texts))
        if self.languages:
            tokenized = split_words(texts)
            normalized_words = _normalize_words(tokenized.distinct).dictionary_encode()
            word_ids = normalized_words.indices.to_numpy()[tokenized.index]
            word_log_probs = self.trie.log_likelihoods(
                normalized_words.dictionary, self.probabilities
            )
            text_log_probs = np.column_stack(
                [
                    segment_sums(log_probs[word_ids], tokenized.lengths)
                    for log_probs in word_log_probs.T.copy()
                ]
            )
            byte_counts = segment_sums(
                pc.binary_length(normalized_words.dictionary).to_numpy()[word_ids],
                tokenized.lengths,
            )
            has_letters = byte_counts > 0
            log_joint = (text_log_probs + self.log_priors)[has_letters]
            predicted_ids[has_letters] = log_joint.argmax(axis=1)
            score[has_letters] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            nll_per_byte = (
                -text_log_probs[has_letters, predicted_ids[has_letters]]
                / byte_counts[has_letters]
            )
            fit[has_letters] = (
                self.usual_costs[predicted_ids[has_letters]] / nll_per_byte
            )
        labels = pa.array([*self.languages, UNDETERMINED]).take(predicted_ids)
        return pa.StructArray.from_arrays(
            [labels, score.round(9), fit.round(9)], ["lang_pred", "score", "fit"]
        )


def fit_languages(
    labelled: DataFrame,
    model_path: str | None = None,
    texts_per_language: int = 2000,
    iterations: int = 3,
    max_languages: int = 256,
) -> LanguageModels:
    """Fit language models on ``text`` and ``lang``, ignoring rows where either is null or ``lang`` is ``und``.

    Languages with more than ``texts_per_language`` distinct texts are downsampled by hash to about that many.
    Sampled texts are deduplicated and never truncated. Each iteration runs a Spark job over the sample's distinct
    words and collects only the per-piece counts. Every task receives all models, about 0.25 MB
    each, so more than ``max_languages`` labels raises a ``ValueError``.
    """
    trie = PieceTrie(PieceVocabulary.of(load_tokenizer(model_path)))
    valid_rows = (
        labelled.select(F.col("lang").cast("string"), "text")
        .dropna()
        .filter(F.col("lang") != UNDETERMINED)
    )
    counts_by_language = valid_rows.groupBy("lang").agg(
        F.count("*"), F.count_distinct(F.xxhash64("text"))
    )
    language_stats = sorted(counts_by_language.limit(max_languages + 1).collect())
    row_counts = {lang: n_rows for lang, n_rows, _ in language_stats}
    if len(row_counts) > max_languages:
        raise ValueError(
            f"There are more than {max_languages} languages; raise max_languages if that is right."
        )

    probabilities = np.full((trie.n_pieces, len(row_counts)), 1 / trie.n_pieces)
    baseline_nll = np.zeros(0)
    if row_counts:
        word_counts = _count_sampled_words(
            valid_rows,
            {lang: n_texts for lang, _, n_texts in language_stats},
            texts_per_language,
        )
        for _ in range(iterations):
            expected_counts = (
                _compute_expected_counts(word_counts, trie, probabilities)
                + 1 / trie.n_pieces
            )
            probabilities = (1 - _SMOOTHING) * expected_counts / expected_counts.sum(
                axis=0
            ) + _SMOOTHING / trie.n_pieces
        baseline_nll = _compute_baseline_nll(word_counts, trie, probabilities)
    return LanguageModels(
        list(row_counts),
        np.log(list(row_counts.values())),
        probabilities,
        baseline_nll,
        trie,
    )


def identify_languages(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, its posterior probability ``score`` and its ``fit``, based only on the full ``text``.

    The score is relative to the trained languages. The fit indicates whether the text is in the predicted language
    at all: it is that language's baseline NLL per byte divided by the text's, so about 1 for a typical text.

    Texts that are null or have no letters get ``und`` with score and fit 0, as do all texts if no language was trained.
    Ties resolve to the first language by name. Duplicate rows get identical results, and empty input gives empty output.
    The three columns overwrite input columns of the same name.
    """
    prediction = chunked_udf(
        models, "struct<lang_pred: string, score: double, fit: double>"
    )(sanitize_text("text"))
    # The generator blocks predicate pushdown, so a downstream filter can't make Spark evaluate the UDF twice.
    scored = pack_record(documents, prediction=prediction).select(
        "record", F.inline(F.array("prediction"))
    )
    return unpack_record(scored, "lang_pred", "score", "fit")


def _normalize_words(raw_words: pa.Array) -> pa.Array:
    """Lowercase words, trim surrounding non-letters and prepend a space. Words with no letters become empty."""
    trimmed = pc.replace_substring_regex(
        pc.utf8_lower(raw_words), r"^\PL+|[^\pL\pM]+$", ""
    )
    return pc.if_else(
        pc.equal(trimmed, ""), trimmed, pc.binary_replace_slice(trimmed, 0, 0, " ")
    )


def _count_sampled_words(
    labelled: DataFrame, distinct_text_counts: dict[str, int], texts_per_language: int
) -> DataFrame:
    sampling_rates = [
        {"lang": lang, "language": language_id, "rate": texts_per_language / n_texts}
        for language_id, (lang, n_texts) in enumerate(distinct_text_counts.items())
    ]
    sampling_rates = create_small_dataframe(
        labelled.sparkSession, sampling_rates, "lang string, language int, rate double"
    )
    hash_fraction = F.pmod(F.xxhash64("text"), F.lit(2**52)) / 2**52
    sample = (
        labelled.join(F.broadcast(sampling_rates), "lang")
        .filter(hash_fraction < F.col("rate"))
        .select("language", "text")
        .distinct()
    )
    grouped_words = sample.select(
        "language", F.explode(words(sanitize_text("text"))).alias("word")
    ).groupBy("language", "word")
    return checkpoint(spread(grouped_words.count(), "word"))


def _compute_expected_counts(
    word_counts: DataFrame, trie: PieceTrie, probabilities: np.ndarray
) -> np.ndarray:
    """Compute the expected count of each piece per language under ``probabilities`` (the E-step)."""

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros_like(probabilities)
        for batch in batches:
            for language_id in batch["language"].unique().to_pylist():
                language_batch = batch.filter(pc.equal(batch["language"], language_id))
                normalized_words = _normalize_words(language_batch["word"])
                counts = language_batch["count"].to_numpy()
                totals[:, language_id] += trie.expected_counts(
                    normalized_words, counts, probabilities[:, language_id]
                )
        nonzero_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": nonzero_indices, "count": totals.ravel()[nonzero_indices]}
        )

    sparse_counts = (
        word_counts.mapInArrow(accumulate_counts, "cell long, count double")
        .groupBy("cell")
        .agg(F.sum("count"))
        .toArrow()
    )
    return np.bincount(
        sparse_counts[0].to_numpy(), sparse_counts[1].to_numpy(), probabilities.size
    ).reshape(probabilities.shape)


def _compute_baseline_nll(
    word_counts: DataFrame, trie: PieceTrie, probabilities: np.ndarray
) -> np.ndarray:
    """Compute each language's negative log-likelihood per byte on its own sample, or 0 if it has no letters."""

    def compute_partial_nll(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language_id in batch["language"].unique().to_pylist():
                language_batch = batch.filter(pc.equal(batch["language"], language_id))
                normalized_words = _normalize_words(language_batch["word"])
                counts = language_batch["count"].to_numpy()
                nll = -counts @ trie.log_likelihoods(
                    normalized_words, probabilities[:, [language_id]]
                )
                n_bytes = counts @ pc.binary_length(normalized_words).to_numpy()
                yield pa.record_batch(
                    {"language": [language_id], "cost": nll, "size": [n_bytes]}
                )

    grouped_nll = word_counts.mapInArrow(
        compute_partial_nll, "language long, cost double, size long"
    ).groupBy("language")
    nll_per_byte = dict(
        grouped_nll.agg(F.try_divide(F.sum("cost"), F.sum("size"))).collect()
    )
    return np.array(
        [
            nll_per_byte.get(language_id) or 0.0
            for language_id in range(probabilities.shape[1])
        ]
    )
