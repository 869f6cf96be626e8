"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

Each task concatenates the distinct words from a few megabytes of text into one symbol array. Each round
finds every word's best pair with a single segmented minimum (leftmost on ties), merges in all words at
once, and compacts the array. A word drops out once it has no mergeable pair. No shuffle is required.
"""

import heapq
import re
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from bathecast.llm.arrays import (
    Lookup,
    lengths_to_offsets,
    lengths_to_segment_ids,
    find_runs,
    segment_sums,
)
from bathecast.llm.batches import (
    to_binary_array,
    to_list_array,
    to_bytes_and_offsets,
    chunked_udf,
    get_list_lengths,
)
from bathecast.llm.expressions import sanitize_text
from bathecast.llm.vocabulary import SPACE_MARK, PieceVocabulary, load_tokenizer

_NONE = -1
# A word needs one round per merge. Above this length, a priority queue performs the same merges faster.
_MAX_VECTORIZED_LENGTH = 256
# Synthetic text for detecting unsupported models: non-BPE and normalising models encode it differently.
_PROBE_TEXT = "  Unbelievably   internationalised ﬁ①Ａ é\t1234.5\r\n漢字 \U00020000 "


class SentencePieceCodec:
    """Column functions that match the SentencePiece library for non-normalising BPE models with byte fallback.

    Other models are rejected. Null or empty text encodes to an empty array, and a null or empty array decodes
    to an empty string. Text is never truncated. Rows are processed independently, so duplicate rows, extra
    columns and empty tables need no special handling.
    """

    def __init__(self, model_path: str | None = None) -> None:
        model = load_tokenizer(model_path)
        vocabulary = PieceVocabulary.of(model)
        self._encoder = Encoder(vocabulary)
        self._decoder = Decoder(vocabulary)
        has_multiword_pieces = any(" " in piece.lstrip(" ") for piece in vocabulary.ids)
        if has_multiword_pieces or self._encoder(pa.array([_PROBE_TEXT]))[
            0
        ].as_py() != model.encode(_PROBE_TEXT):
            raise ValueError(
                "Only BPE models that split at spaces and don't normalise are supported."
            )

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids, without BOS or EOS tokens."""
        return chunked_udf(self._encoder, "array<int>")(sanitize_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text. Invalid UTF-8 becomes U+FFFD; null and out-of-range ids map to the unknown piece."""
        ids = F.col(ids) if isinstance(ids, str) else ids
        return chunked_udf(self._decoder, "string")(ids.cast("array<long>"))

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in a single Python UDF, returning a struct of ``ids`` and ``decoded``."""
        encoder, decoder = self._encoder, self._decoder

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encoder(texts)
            return pa.StructArray.from_arrays([ids, decoder(ids)], ["ids", "decoded"])

        return chunked_udf(
            encode_and_decode, "struct<ids: array<int>, decoded: string>"
        )(sanitize_text(text))


class Encoder:
    """Encodes a chunk of texts as lists of token ids."""

    def __init__(self, vocabulary: PieceVocabulary) -> None:
        ids, self._size = vocabulary.ids, vocabulary.size
        self._byte_ids = np.array(vocabulary.byte_ids)
        self._characters = Lookup.of(
            {
                ord(piece): piece_id
                for piece, piece_id in ids.items()
                if len(piece) == 1
            },
            _NONE,
        )
        self._merges = {
            ids[piece[:split]] * self._size + ids[piece[split:]]: piece_id
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        self._merged = Lookup.of(self._merges, _NONE)
        bigrams = {
            pair
            for piece in ids
            for pair in pairwise(piece)
            if pair[0] in ids and pair[1] in ids
        }
        self._can_join = Lookup.of(
            {ids[left] * self._size + ids[right]: 1 for left, right in bigrams}, 0
        )
        # Equal scores share a rank. The extra last element holds the rank of the _NONE sentinel.
        self._ranks = np.full(self._size + 1, self._size)
        scores = np.fromiter(vocabulary.scores.values(), np.float64)
        self._ranks[list(vocabulary.scores)] = np.unique(-scores, return_inverse=True)[
            1
        ]

    def __call__(self, texts: pa.Array) -> pa.Array:
        prefixed = pc.binary_replace_slice(
            pc.replace_substring(texts, SPACE_MARK, " "), 0, 0, " "
        )
        data, text_offsets = to_bytes_and_offsets(
            pc.if_else(pc.equal(texts, ""), texts, prefixed)
        )
        is_space = data == ord(" ")
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids_by_word = self._encode_words(words.dictionary).take(words.indices)
        first_word_indices = np.searchsorted(word_offsets, text_offsets)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(first_word_indices), ids_by_word.values
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        symbols, offsets = self._first_symbols(words)
        # No merge can cross a character bigram that appears in no piece, so split words at those bigrams.
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = self._can_join[symbols[:-1] * self._size + symbols[1:]] == 0
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        lengths = np.diff(boundaries)
        is_short = lengths <= _MAX_VECTORIZED_LENGTH
        in_short_segment = np.repeat(is_short, lengths)
        symbols[in_short_segment] = self._merge_in_rounds(
            symbols[in_short_segment], lengths[is_short]
        )
        for start, stop in zip(
            boundaries[:-1][~is_short], boundaries[1:][~is_short], strict=True
        ):
            symbols[start:stop] = self._merge_by_queue(symbols[start:stop].tolist())
        is_token = symbols != _NONE
        return to_list_array(
            symbols[is_token].astype(np.int32), segment_sums(is_token, np.diff(offsets))
        )

    def _first_symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial symbol ids, using byte fallback for unknown characters, and the word offsets into them."""
        data, offsets = to_bytes_and_offsets(words)
        is_lead_byte = data & 0xC0 != 0x80
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        char_ids = self._characters[code_points][np.cumsum(is_lead_byte) - 1]
        is_symbol = is_lead_byte | (char_ids == _NONE)
        return (
            np.where(char_ids == _NONE, self._byte_ids[data], char_ids)[is_symbol],
            lengths_to_offsets(is_symbol)[offsets],
        )

    def _merge_in_rounds(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply BPE merges to words of the given lengths. Each piece replaces its first symbol; the rest become _NONE."""
        result = symbols.copy()
        source_pos = np.arange(len(symbols))
        offsets = lengths_to_offsets(lengths)
        merge_ids = self._merged[symbols * self._size + np.roll(symbols, -1)]
        merge_ids[offsets[1:] - 1] = _NONE
        while len(lengths):
            sort_keys = self._ranks[merge_ids] << 32 | np.arange(len(symbols))
            best_pos = np.minimum.reduceat(sort_keys, offsets[:-1]) & 0xFFFFFFFF
            has_pair = merge_ids[best_pos] != _NONE
            pos = best_pos[has_pair]
            pos_in_word = (best_pos - offsets[:-1])[has_pair]
            symbols[pos] = result[source_pos[pos]] = merge_ids[pos]
            result[source_pos[pos + 1]] = _NONE

            keep = np.repeat(has_pair, lengths)
            keep[pos + 1] = False
            symbols = symbols[keep]
            source_pos = source_pos[keep]
            merge_ids = merge_ids[keep]
            lengths = lengths[has_pair] - 1
            offsets = lengths_to_offsets(lengths)

            pos = offsets[:-1] + pos_in_word
            merge_ids[pos] = _NONE
            changed = np.concatenate(
                [pos[pos_in_word > 0] - 1, pos[pos_in_word + 1 < lengths]]
            )
            merge_ids[changed] = self._merged[
                symbols[changed] * self._size + symbols[changed + 1]
            ]
        return result

    def _merge_by_queue(self, symbols: list[int]) -> list[int]:
        """Apply the same merges as ``_merge_in_rounds`` to one very long word, using a priority queue."""
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(symbols)))
        queue = []

        def get_merge_id(pos: int) -> int | None:
            if pos < 0 or symbols[pos] == _NONE or next_pos[pos] == len(symbols):
                return None
            return self._merges.get(symbols[pos] * self._size + symbols[next_pos[pos]])

        def enqueue_merge(pos: int) -> None:
            if (piece_id := get_merge_id(pos)) is not None:
                heapq.heappush(queue, (int(self._ranks[piece_id]), pos, piece_id))

        for pos in range(len(symbols)):
            enqueue_merge(pos)
        while queue:
            _, pos, piece_id = heapq.heappop(queue)
            if get_merge_id(pos) == piece_id:
                symbols[pos], symbols[next_pos[pos]] = piece_id, _NONE
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                enqueue_merge(prev_pos[pos])
                enqueue_merge(pos)
        return symbols


class Decoder:
    """Decodes a chunk of token id lists to texts by gathering the bytes of all pieces at once."""

    def __init__(self, vocabulary: PieceVocabulary) -> None:
        self._size = vocabulary.size
        self._unknown_id = vocabulary.unknown_id
        piece_bytes = [b""] * self._size
        piece_bytes[self._unknown_id] = vocabulary.unknown_text.encode()
        for value, piece_id in enumerate(vocabulary.byte_ids):
            piece_bytes[piece_id] = bytes([value])
        # For the first piece of a text, strip the leading space added during encoding.
        first_piece_bytes = list(piece_bytes)
        for piece, piece_id in vocabulary.ids.items():
            piece_bytes[piece_id], first_piece_bytes[piece_id] = (
                piece.encode(),
                piece.removeprefix(" ").encode(),
            )
        self._spellings = pa.array(piece_bytes + first_piece_bytes, pa.large_binary())
        self._is_silent = np.array([not data for data in piece_bytes])
        self._is_byte = np.tile(np.isin(np.arange(self._size), vocabulary.byte_ids), 2)

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        lengths, ids = (
            get_list_lengths(id_lists),
            id_lists.flatten().fill_null(_NONE).to_numpy(),
        )
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown_id)
        offsets = lengths_to_offsets(lengths)
        is_empty = self._is_silent[ids]
        non_empty_pos = np.flatnonzero(~is_empty)
        ids[
            non_empty_pos[find_runs(lengths_to_segment_ids(lengths)[non_empty_pos])[0]]
        ] += self._size

        data, piece_offsets = to_bytes_and_offsets(self._spellings.take(ids))
        if not (is_empty[:-1] & self._is_byte[ids[1:]]).any():
            try:
                return to_binary_array(data, piece_offsets[offsets]).cast(pa.string())
            except pa.ArrowInvalid:
                pass
        return pa.array(
            [
                self._with_broken_bytes(ids[start:stop])
                for start, stop in pairwise(offsets)
            ],
            pa.string(),
        )

    def _with_broken_bytes(self, ids: np.ndarray) -> str:
        """Decode each run of byte pieces separately, replacing every invalid UTF-8 byte with U+FFFD."""
        pieces = zip(
            self._is_byte[ids], self._spellings.take(ids).to_pylist(), strict=True
        )
        segments = (
            b"".join(data for _, data in run)
            for _, run in groupby(pieces, lambda piece: piece[0])
        )
        return re.sub(
            "[\udc80-\udcff]",
            "�",
            "".join(part.decode(errors="surrogateescape") for part in segments),
        )
