"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

A target model is trained on the in-domain documents and a background model on the whole corpus. Both are
word bigram models with the same vocabulary and smoothing, and the background counts are scaled to the
size of the target. With ``u`` the add-one unigram probability,

    P(w | v) = (count(v, w) + smoothing * u(w)) / (count(v) + smoothing).

Scoring a model's own training data underestimates the loss, so texts are hashed into two folds (duplicates
land in the same fold) and each fold is scored with the counts from the other.

Bigram counts grow with the corpus and are never collected to the driver. Tokens are shuffled into buckets
by bigram, counted and scored in one pass, and only the per-document sums are shuffled back.

The vocabulary also grows with the corpus, so only its head (the most frequent words) is sent to tasks.
Tail words are identified by hash and distinguished from unknown words by a join. Each tail token is
shuffled by hash together with its two neighbours, which colocates all counts for that word. A word gets
the same score whether it is in the head or the tail.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bathecast.llm import postings
from bathecast.llm.arrays import (
    Lookup,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    segment_sums,
)
from bathecast.llm.batches import (
    to_binary_array,
    to_list_array,
    to_bytes_and_offsets,
    chunked_udf,
    iter_chunks,
    get_list_lengths,
    split_words,
)
from bathecast.llm.postings import (
    partition_by_key,
    partition_by_row,
    count_repeated_keys,
)
from bathecast.llm.tables import prepare_ids_for_join, alias_columns
from bathecast.runtime import checkpoint

# Token ids: document boundary, unknown word, placeholder for any tail word, and the first head word.
_EDGE, _UNKNOWN, _TAIL, _FIRST_WORD = 0, 1, 2, 3
# A document's group is 2 * fold + in_target, and can be recovered as row % _NUM_GROUPS.
_NUM_GROUPS = 4
# Losses are summed as fixed-point integers (this many units per bit), so sums are order-independent.
_FIXED_POINT_SCALE = 1 << 20
# Size of a tail token and its neighbours relative to one bigram, used for sizing buckets.
_TAIL_WEIGHT = 3


def cross_entropy_difference(
    documents: DataFrame,
    target_ids: DataFrame,
    min_count: int = 2,
    smoothing: float = 1000.0,
    hot_tokens: int = 10_000,
    head_words: int = 1 << 18,
) -> DataFrame:
    """Score ``documents`` (``doc_id``, ``text``) by similarity to the documents listed in ``target_ids``.

    Returns ``doc_id``, ``in_target``, ``n_tokens``, ``target_entropy`` and ``background_entropy`` in bits
    per token, and their difference ``score`` (lower is closer to the target). Text is split on ASCII
    whitespace, with A to Z lowercased. Words occurring fewer than ``min_count`` times are scored as the
    unknown word. At most ``head_words`` words are sent to tasks, and a head bigram that reaches
    ``hot_tokens`` occurrences is a hot key, spread across all tasks. Neither setting affects the results.

    Null texts and texts without words have 0 tokens and null scores. Long texts are not truncated.
    Duplicate rows are counted and scored separately, and a null id is never in the target. If the opposite
    fold has no target text, both models are uniform and the score is 0. Other columns are ignored, and
    empty input returns an empty result.
    """
    if smoothing <= 0:
        raise ValueError("smoothing must be above 0.")
    texts = documents.select("doc_id", F.col("text").cast("string"))
    vocabulary = _build_shared_vocabulary(texts, min_count)
    head_hashes, vocab_size = _get_head_and_vocab_size(vocabulary, head_words)
    n_words = _FIRST_WORD + len(head_hashes)
    head_ids = Lookup(head_hashes, np.arange(_FIRST_WORD, n_words), _TAIL)
    corpus = _numbered(_tokenize(texts, vocabulary, head_ids, min_count), target_ids)
    tokens = corpus.select("row", "tokens")

    def count_repeated_bigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            count_repeated_keys(bigrams)
            for bigrams, _ in _iter_head_bigrams(batches, n_words)
        )

    hot_keys = postings.collect_hot_keys(
        tokens.mapInArrow(count_repeated_bigrams, "key long, count long"), hot_tokens
    )
    models = _BigramModels(
        *_aggregate_dense_counts(tokens, n_words, hot_keys),
        hot_keys,
        vocab_size,
        smoothing,
    )
    buckets = postings.estimate_bucket_count(
        documents.sparkSession, int(models.words.sum())
    )
    tail_buckets = postings.estimate_bucket_count(
        documents.sparkSession, _TAIL_WEIGHT * int(models.words[_TAIL].sum())
    )

    def partition_head_bigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            partition_by_key(bigrams, rows, buckets, hot_keys)
            for bigrams, rows in _iter_head_bigrams(batches, n_words)
        )

    head_cells = tokens.mapInArrow(partition_head_bigrams, postings.CELL_SCHEMA)
    tail_cells = corpus.select("row", "tokens", "tail").mapInArrow(
        partial(_partition_tail_tokens, tail_buckets), postings.CELL_SCHEMA
    )
    partial_losses = postings.apply_per_bucket(
        head_cells, buckets, partial(models.head_losses, buckets), postings.CELL_SCHEMA
    ).union(
        postings.apply_per_bucket(
            tail_cells,
            tail_buckets,
            partial(models.tail_losses, buckets),
            postings.CELL_SCHEMA,
        )
    )
    losses = postings.apply_per_bucket(
        partial_losses,
        buckets,
        _sum_losses_by_row,
        "row long, target long, difference long",
    )
    scale = F.col("n_tokens") * _FIXED_POINT_SCALE
    entropies = alias_columns(
        target_entropy=F.col("target") / scale,
        background_entropy=(F.col("target") - F.col("difference")) / scale,
        score=F.col("difference") / scale,
    )
    return corpus.join(losses, "row", "left").select(
        "doc_id", "in_target", "n_tokens", *entropies
    )


@dataclass(frozen=True)
class _BigramModels:
    """Bounded-size count tables for word ids, context ids and hot bigrams, each with one column per group.

    A token's loss is log2 of its probability's denominator, which depends only on the context, minus log2
    of the numerator. These log terms (bits) are indexed by model (target, background), training fold and item.
    """

    words: np.ndarray
    contexts: np.ndarray
    hot_bigrams: np.ndarray
    hot: Lookup
    n_known: int
    smoothing: float

    def head_losses(
        self, buckets: int, rows: np.ndarray, bigrams: np.ndarray
    ) -> pa.Table:
        """Count one bucket of bigrams that contain no tail word and return their losses, partitioned by row."""
        unique_bigrams, bigram_idx = np.unique(bigrams, return_inverse=True)
        counts = _count_by_group(bigram_idx, rows, len(unique_bigrams))
        hot_idx = self.hot.places(unique_bigrams)
        counts[hot_idx >= 0] = self.hot_bigrams[hot_idx[hot_idx >= 0]]
        context, word = np.divmod(unique_bigrams, len(self.words))
        losses = self._denominator_bits(self.contexts[context]) - self._numerator_bits(
            counts, self.words[word]
        )
        return _partition_losses_by_row(
            buckets, rows, losses[:, _opposite_fold(rows), bigram_idx]
        )

    def tail_losses(
        self,
        buckets: int,
        rows: np.ndarray,
        words: np.ndarray,
        prev_words: np.ndarray,
        next_words: np.ndarray,
    ) -> pa.Table:
        """Count one bucket of tail words and return the losses of their left and right bigrams, partitioned by row.

        For two adjacent tail words, the first word's bucket computes the denominator and the second's the numerator.
        """
        unique_words, word_idx = np.unique(words, return_inverse=True)
        train_fold = _opposite_fold(rows)
        is_context = next_words != _EDGE

        def compute_numerators(
            idx: np.ndarray | slice, neighbours: np.ndarray, word_counts: np.ndarray
        ) -> np.ndarray:
            unique_neighbours, neighbour_idx = np.unique(
                neighbours[idx], return_inverse=True
            )
            _, first_idx, pair_idx = np.unique(
                word_idx[idx] * len(unique_neighbours) + neighbour_idx,
                return_index=True,
                return_inverse=True,
            )
            return self._numerator_bits(
                _count_by_group(pair_idx, rows[idx], len(first_idx)),
                word_counts[first_idx],
            )[:, train_fold[idx], pair_idx]

        context_counts = _count_by_group(
            word_idx[is_context], rows[is_context], len(unique_words)
        )
        losses = (
            self._denominator_bits(context_counts)[:, train_fold, word_idx] * is_context
        )
        losses -= compute_numerators(
            slice(None),
            prev_words,
            _count_by_group(word_idx, rows, len(unique_words))[word_idx],
        )
        idx = np.flatnonzero(self._is_id(prev_words))
        losses[:, idx] += self._denominator_bits(self.contexts)[
            :, train_fold[idx], prev_words[idx]
        ]
        idx = np.flatnonzero(self._is_id(next_words) & is_context)
        losses[:, idx] -= compute_numerators(
            idx, next_words, self.words[next_words[idx]]
        )
        return _partition_losses_by_row(buckets, rows, losses)

    def _is_id(self, ids_or_hashes: np.ndarray) -> np.ndarray:
        # A hash is as unlikely to collide with an id as with another word's hash.
        return (ids_or_hashes >= 0) & (ids_or_hashes < len(self.words))

    def _denominator_bits(self, context_counts: np.ndarray) -> np.ndarray:
        return self._bits(
            len(context_counts),
            lambda scale_counts, _: scale_counts(context_counts) + self.smoothing,
        )

    def _numerator_bits(
        self, bigram_counts: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        def numerator(
            scale_counts: Callable[[np.ndarray], np.ndarray], target_size: int
        ) -> np.ndarray:
            return scale_counts(bigram_counts) + self.smoothing * (
                scale_counts(word_counts) + 1
            ) / (target_size + self.n_known + 1)

        return self._bits(len(bigram_counts), numerator)

    def _bits(self, n_items: int, term_fn: Callable[..., np.ndarray]) -> np.ndarray:
        """Return the fixed-point log2 of ``term_fn(scale_counts, target_size)`` for each model and fold."""
        group_sizes = self.words.sum(axis=0)
        bits = np.empty((2, 2, n_items), np.int64)
        for fold in (0, 1):
            target_group = 2 * fold + 1
            for model, groups in enumerate(
                ([target_group], [target_group - 1, target_group])
            ):
                scale_counts = partial(
                    _sum_scaled_counts,
                    groups,
                    group_sizes[target_group] / max(1, group_sizes[groups].sum()),
                )
                bits[model, fold] = np.rint(
                    np.log2(term_fn(scale_counts, group_sizes[target_group]))
                    * _FIXED_POINT_SCALE
                )
        return bits


def _sum_scaled_counts(
    groups: list[int], scale: float, counts: np.ndarray
) -> np.ndarray:
    return scale * sum(counts[:, group] for group in groups)


def _count_by_group(items: np.ndarray, rows: np.ndarray, n_items: int) -> np.ndarray:
    """Count the occurrences of each item in each group."""
    return np.bincount(
        items * _NUM_GROUPS + rows % _NUM_GROUPS, minlength=n_items * _NUM_GROUPS
    ).reshape(-1, _NUM_GROUPS)


def _opposite_fold(rows: np.ndarray) -> np.ndarray:
    return 1 - rows % _NUM_GROUPS // 2


def _partition_losses_by_row(
    buckets: int, rows: np.ndarray, losses: np.ndarray
) -> pa.Table:
    """Sum each row's target loss and target-minus-background loss, and partition the sums by row."""
    starts, lengths = find_runs(rows)
    target, background = (
        segment_sums(model_losses, lengths) for model_losses in losses
    )
    return partition_by_row(buckets, rows[starts], target, target - background)


def _sum_losses_by_row(
    rows: np.ndarray, target: np.ndarray, difference: np.ndarray
) -> pa.Table:
    partial_losses = pa.table({"row": rows, "target": target, "difference": difference})
    totals = partial_losses.group_by("row", use_threads=False).aggregate(
        [("target", "sum"), ("difference", "sum")]
    )
    return totals.rename_columns(
        {"target_sum": "target", "difference_sum": "difference"}
    )


def _build_shared_vocabulary(texts: DataFrame, min_count: int) -> DataFrame:
    """Return the hash (``word``) and ``count`` of each word occurring at least ``min_count`` times in the corpus."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text"):
            words = split_words(chunk["text"])
            counts = np.bincount(words.index, minlength=len(words.distinct))
            yield pa.record_batch({"word": words.distinct_hashes(), "count": counts})

    partial_counts = texts.select("text").mapInArrow(
        count_words, "word long, count long"
    )
    return checkpoint(
        partial_counts.groupBy("word")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") >= min_count)
    )


def _get_head_and_vocab_size(
    vocabulary: DataFrame, head_words: int
) -> tuple[np.ndarray, int]:
    """Return the hashes of at most ``head_words`` words, most frequent first, and the full vocabulary size."""
    # Find the cutoff from a few hundred log-frequency bins to avoid ranking all words in a single task.
    freq_bin = F.floor(8 * F.log2("count"))
    histogram = (
        vocabulary.groupBy(freq_bin.alias("level"))
        .count()
        .toArrow()
        .sort_by([("level", "descending")])
    )
    bin_sizes = histogram["count"].to_numpy()
    cutoff_bin = (
        histogram["level"].to_numpy()[bin_sizes.cumsum() > head_words].max(initial=-1)
    )
    head = vocabulary.filter(freq_bin > int(cutoff_bin)).toArrow()
    return head.sort_by([("count", "descending"), ("word", "ascending")])[
        "word"
    ].to_numpy(), int(bin_sizes.sum())


def _tokenize(
    texts: DataFrame, vocabulary: DataFrame, head_ids: Lookup, min_count: int
) -> DataFrame:
    """Return each document's fold (``half``), varint-encoded ids (``tokens``) and tail token hashes (``tail``)."""

    def encode(chunk: pa.Array) -> pa.Array:
        words = split_words(chunk)
        hashes = words.distinct_hashes()
        ids = head_ids[hashes][words.index]
        tail_hashes = to_list_array(
            hashes[words.index[ids == _TAIL]], segment_sums(ids == _TAIL, words.lengths)
        )
        return pa.StructArray.from_arrays(
            [_encode_varints(ids, words.lengths), tail_hashes], ["tokens", "tail"]
        )

    def find_unknown_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text"):
            words = split_words(chunk["text"])
            hashes = words.distinct_hashes()
            counts = np.bincount(words.index, minlength=len(words.distinct))
            is_candidate = ((head_ids[hashes] == _TAIL) & (counts < min_count))[
                words.index
            ]
            keys = np.repeat(
                chunk["key"].to_numpy(), segment_sums(is_candidate, words.lengths)
            )
            yield pa.record_batch(
                {"key": keys, "word": hashes[words.index[is_candidate]]}
            )

    # Join key collisions are harmless: a word that is unknown in one document is unknown in all of them.
    keyed = texts.withColumn("key", F.xxhash64("doc_id", "text"))
    candidates = keyed.select("key", "text").mapInArrow(
        find_unknown_candidates, "key long, word long"
    )
    unknown_words = candidates.join(vocabulary.hint("merge"), "word", "left_anti")
    unknown_words = unknown_words.groupBy("key").agg(
        F.collect_set("word").alias("unknown")
    )
    encoded_col = chunked_udf(encode, "struct<tokens: binary, tail: array<long>>")(
        "text"
    )
    encoded = keyed.select(
        "key",
        "doc_id",
        *alias_columns(
            half=F.crc32(F.coalesce("text", F.lit(""))) % 2, coded=encoded_col
        ),
    )
    joined = encoded.join(unknown_words.hint("merge"), "key", "left").select(
        "doc_id", "half", "coded.*", "unknown"
    )
    return joined.mapInArrow(
        _mark_unknown,
        StructType([*joined.drop("unknown").schema]).add("n_tokens", "long"),
    )


def _mark_unknown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove ``unknown`` words from each document's ``tail`` and set their ids in ``tokens`` to ``_UNKNOWN``."""
    for chunk in _iter_token_chunks(batches):
        ids = chunk["tokens"].flatten().to_numpy().copy()
        tail_hashes = chunk["tail"].flatten().to_numpy()
        is_known = ~np.isin(tail_hashes, chunk["unknown"].flatten().to_numpy())
        ids[ids == _TAIL] = np.where(is_known, _TAIL, _UNKNOWN)
        lengths = get_list_lengths(chunk["tokens"])
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "half": chunk["half"],
                "tokens": _encode_varints(ids, lengths),
                "tail": to_list_array(
                    tail_hashes[is_known],
                    segment_sums(is_known, get_list_lengths(chunk["tail"])),
                ),
                "n_tokens": lengths,
            }
        )


def _encode_varints(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Encode each document's ids as 7-bit varints, so frequent words take one byte. The high bit marks non-leading bytes."""
    widths = 1 + np.searchsorted(128 ** np.arange(1, 9), ids, "right")
    byte_positions = concat_ranges(0, widths)
    data = ((np.repeat(ids, widths) >> 7 * byte_positions) & 127).astype(np.uint8)
    data[byte_positions > 0] |= 128
    return to_binary_array(
        data, lengths_to_offsets(segment_sums(widths, lengths))
    ).cast(pa.binary())


def _iter_token_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield chunks of documents with ``tokens`` decoded from varints to lists of ids."""

    def decode_varints(chunk: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = to_bytes_and_offsets(chunk["tokens"])
        starts = np.flatnonzero(data < 128)
        ids = data[starts].astype(np.int64)
        widths = np.diff(starts, append=len(data))
        for byte_position in range(1, widths.max(initial=0)):
            idx = np.flatnonzero(widths > byte_position)
            ids[idx] |= (data[starts[idx] + byte_position] & 127).astype(
                np.int64
            ) << 7 * byte_position
        tokens = to_list_array(ids, np.diff(starts.searchsorted(offsets)))
        return chunk.drop_columns("tokens").append_column("tokens", tokens)

    return iter_chunks(map(decode_varints, iter_chunks(batches, "tokens")), "tokens")


def _numbered(tokenized: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Add ``in_target`` and a unique ``row`` id that encodes the document's group, then checkpoint."""
    targets = prepare_ids_for_join(target_ids.select("doc_id")).withColumn(
        "in_target", F.lit(True)
    )
    flagged = tokenized.join(targets, "doc_id", "left").fillna({"in_target": False})
    row_id = (
        F.monotonically_increasing_id() * _NUM_GROUPS
        + 2 * F.col("half")
        + F.col("in_target").cast("int")
    )
    return checkpoint(flagged.withColumn("row", row_id))


def _iter_bigrams(
    batches: Iterator[pa.RecordBatch], n_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each chunk's (context, word) bigrams, encoded as one integer each, and their row ids."""
    for chunk in _iter_token_chunks(batches):
        lengths = get_list_lengths(chunk["tokens"])
        words = chunk["tokens"].flatten().to_numpy()
        contexts = np.roll(words, 1)
        contexts[lengths_to_offsets(lengths)[:-1][lengths > 0]] = _EDGE
        yield contexts * n_words + words, np.repeat(chunk["row"].to_numpy(), lengths)


def _iter_head_bigrams(
    batches: Iterator[pa.RecordBatch], n_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield only the bigrams that contain no tail word, and their row ids."""
    for bigrams, rows in _iter_bigrams(batches, n_words):
        contexts, words = np.divmod(bigrams, n_words)
        in_head = (contexts != _TAIL) & (words != _TAIL)
        yield bigrams[in_head], rows[in_head]


def _partition_tail_tokens(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition tail tokens by hash, each with the id or hash of its previous and next token."""
    for chunk in _iter_token_chunks(batches):
        ids = chunk["tokens"].flatten().to_numpy()
        tail_hashes = chunk["tail"].flatten().to_numpy()
        words = np.insert(
            ids, lengths_to_offsets(get_list_lengths(chunk["tokens"])), _EDGE
        )
        tail_idx = np.flatnonzero(words == _TAIL)
        words[tail_idx] = tail_hashes
        rows = np.repeat(chunk["row"].to_numpy(), get_list_lengths(chunk["tail"]))
        yield partition_by_key(
            tail_hashes,
            rows,
            buckets,
            Lookup.of({}, 0),
            words[tail_idx - 1],
            words[tail_idx + 1],
        )


def _aggregate_dense_counts(
    tokens: DataFrame, n_words: int, hot_keys: Lookup
) -> list[np.ndarray]:
    """Count words, contexts and hot bigrams by group, pre-aggregating into one dense array per task."""
    n_cells = (2 * n_words + len(hot_keys)) * _NUM_GROUPS

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_cells, np.int64)
        for bigrams, rows in _iter_bigrams(batches, n_words):
            (contexts, words), groups, hot_idx = (
                np.divmod(bigrams, n_words),
                rows % _NUM_GROUPS,
                hot_keys.places(bigrams),
            )
            np.add.at(totals, words * _NUM_GROUPS + groups, 1)
            np.add.at(totals, (n_words + contexts) * _NUM_GROUPS + groups, 1)
            np.add.at(
                totals,
                ((2 * n_words + hot_idx) * _NUM_GROUPS + groups)[hot_idx >= 0],
                1,
            )
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "count": totals[cells]})

    # Each task emits counts for nearly the whole head, so limit tasks to the number that can run concurrently.
    coalesced = tokens.coalesce(tokens.sparkSession.sparkContext.defaultParallelism)
    cell_counts = (
        coalesced.mapInArrow(count_partition, "cell long, count long")
        .groupBy("cell")
        .agg(F.sum("count"))
        .toArrow()
    )
    totals = np.zeros(n_cells, np.int64)
    totals[cell_counts[0].to_numpy()] = cell_counts[1].to_numpy()
    return np.split(totals.reshape(-1, _NUM_GROUPS), [n_words, 2 * n_words])
