"""Sum over all segmentations of words into the pieces of a fixed vocabulary, using the forward algorithm."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from bathecast.llm.arrays import (
    Lookup,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    slice_by_size,
)
from bathecast.llm.batches import to_bytes_and_offsets
from bathecast.llm.vocabulary import PieceVocabulary

# Longer words are processed in segments of this many bytes so that probabilities don't underflow a double.
SEGMENT_BYTES = 40

_END_OF_WORD = 256
_CELLS_PER_BATCH = 1 << 19


class _Segments(NamedTuple):
    """A batch of word segments stored as slices of ``symbols``; ``owners`` holds each segment's word index.

    A path exits a segment at one of ``width`` consecutive positions, starting at the segment's end.
    """

    symbols: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    continued: np.ndarray
    width: int


class PieceTrie:
    """Trie of vocabulary pieces keyed by UTF-8 bytes. Every single byte is a piece, so any word can be segmented."""

    def __init__(self, vocabulary: PieceVocabulary) -> None:
        self.n_pieces = vocabulary.size
        ids_by_bytes = {
            bytes([byte]): piece_id for byte, piece_id in enumerate(vocabulary.byte_ids)
        }
        ids_by_bytes |= {
            piece.encode(): piece_id for piece, piece_id in vocabulary.ids.items()
        }
        transitions: dict[int, int] = {}
        terminals: dict[int, int] = {}
        for piece_bytes, piece_id in ids_by_bytes.items():
            node = 0
            for byte in piece_bytes:
                node = transitions.setdefault(node << 9 | byte, len(transitions) + 1)
            terminals[node] = piece_id
        self._longest = max(map(len, ids_by_bytes))
        self.children = Lookup.of(transitions, 0)
        self.pieces = np.full(len(transitions) + 1, -1, np.int32)
        self.pieces[list(terminals)] = list(terminals.values())

    def log_likelihoods(self, words: pa.Array, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood under each column of ``probabilities``, marginalised over segmentations."""
        log_probs = np.zeros((len(words), probabilities.shape[1]))
        carry = None
        for batch in self._parts(words, probabilities.shape[1]):
            lattice = _Lattice(self, batch, probabilities, carry)
            np.add.at(log_probs, batch.owners, np.log(lattice.totals))
            carry = lattice.carried
        return log_probs

    def expected_counts(
        self, words: pa.Array, word_counts: np.ndarray, probabilities: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count over all segmentations of ``words``, weighted by ``word_counts``."""
        batches = list(self._parts(words, 1))
        model = probabilities[:, None].copy()
        carries = [None]
        for batch, next_batch in pairwise(batches):
            carries.append(
                _Lattice(self, batch, model, carries[-1]).carried
                if next_batch.continued[0]
                else None
            )
        piece_counts = np.zeros(self.n_pieces)
        backward_carry = None
        for batch in reversed(batches):
            batch_counts, backward_carry = _Lattice(
                self, batch, model, carries.pop()
            ).expected_counts(word_counts[batch.owners], backward_carry)
            piece_counts += batch_counts
        return piece_counts

    def _parts(self, words: pa.Array, n_models: int) -> Iterator[_Segments]:
        """Yield size-bounded batches of segments: single-segment words first, then longer words in order."""
        data, offsets = to_bytes_and_offsets(words)
        symbols = np.insert(data.astype(np.int16), offsets[1:], _END_OF_WORD)
        word_lengths = np.diff(offsets)
        segment_counts = -(-word_lengths // SEGMENT_BYTES)
        word_ids = lengths_to_segment_ids(segment_counts)
        offsets_in_word = SEGMENT_BYTES * concat_ranges(0, segment_counts)
        starts = offsets[word_ids] + word_ids + offsets_in_word
        lengths = np.minimum(SEGMENT_BYTES, word_lengths[word_ids] - offsets_in_word)
        is_multi_segment = segment_counts[word_ids] > 1
        for segment_ids, width in (
            (np.flatnonzero(~is_multi_segment), 1),
            (np.flatnonzero(is_multi_segment), self._longest),
        ):
            for batch_slice in slice_by_size(
                (lengths[segment_ids] + width) * n_models, _CELLS_PER_BATCH
            ):
                indices = segment_ids[batch_slice]
                yield _Segments(
                    symbols,
                    word_ids[indices],
                    starts[indices],
                    lengths[indices],
                    offsets_in_word[indices] > 0,
                    width,
                )


class _Lattice:
    """Segmentation lattice with a node at each byte boundary of a segment and an arc for each piece starting in it.

    Arcs are grouped by length and by offset from the segment start. Sources and targets are each unique within a
    group, so a group is one vectorised operation. An arc may end past its segment; its paths then enter the next
    segment at the corresponding offset. Exit weights are normalised to sum to 1, and ``totals`` holds the scaling
    factors. ``carried`` holds the last segment's normalised exit weights, for a word that continues in the next lattice.
    """

    def __init__(
        self,
        trie: PieceTrie,
        batch: _Segments,
        probabilities: np.ndarray,
        carry: np.ndarray | None,
    ):
        offsets = lengths_to_offsets(batch.lengths + batch.width)
        self._n_places = offsets[-1]
        self._probabilities = probabilities
        self._continued = batch.continued
        self._entries = offsets[:-1, None] + np.arange(batch.width)
        self._exits = self._entries + batch.lengths[:, None]
        self._arcs = list(_arcs(trie, batch, offsets[:-1]))

        self._entering = self._entering_at(0)
        if batch.continued[0]:
            self._entering[0] = carry
        self._transfers = self._transfer_matrices() if batch.continued.any() else None
        for segment_id in np.flatnonzero(batch.continued[1:]):
            exit_weights = self._passages(segment_id).sum(axis=0)
            self._entering[segment_id + 1] = exit_weights / exit_weights.sum(axis=0)
        self._reach = self._forward(self._entering)
        self.totals = self._reach[self._exits].sum(axis=1)
        self.carried = self._reach[self._exits[-1]] / self.totals[-1]

    def expected_counts(
        self, word_counts: np.ndarray, backward_carry: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Run the backward pass under the first model, distributing each word's count across arcs by weight.

        Returns the expected count of each piece and the boundary flow to pass to the previous lattice as ``backward_carry``.
        """
        alpha = self._reach[:, 0]
        probabilities = self._probabilities[:, 0]
        clamped_alpha = np.maximum(alpha, np.finfo(float).tiny)
        boundary_flow = np.zeros((len(word_counts) + 1, self._exits.shape[1]))
        boundary_flow[1:, 0] = word_counts
        if backward_carry is not None:
            boundary_flow[-1] = backward_carry
        for segment_id in np.flatnonzero(self._continued)[::-1]:
            entry_posteriors = (
                self._passages(segment_id)[:, :, 0]
                / clamped_alpha[self._exits[segment_id]]
            )
            boundary_flow[segment_id, : len(entry_posteriors)] = (
                entry_posteriors @ boundary_flow[segment_id + 1]
            )

        node_flow = np.zeros(self._n_places)
        piece_counts = np.zeros(len(probabilities))
        node_flow[self._exits] = boundary_flow[1:]
        for sources, targets, piece_ids in reversed(self._arcs):
            arc_flow = (
                alpha[sources]
                * probabilities[piece_ids]
                / clamped_alpha[targets]
                * node_flow[targets]
            )
            node_flow[sources] += arc_flow
            np.add.at(piece_counts, piece_ids, arc_flow)
        return piece_counts, boundary_flow[0] if self._continued[0] else None

    def _forward(self, entry_weights: np.ndarray) -> np.ndarray:
        """Compute the forward weights (alpha): the total weight of all paths that reach each node."""
        alpha = np.zeros((self._n_places, entry_weights.shape[-1]))
        alpha[self._entries] = entry_weights
        for sources, targets, piece_ids in self._arcs:
            alpha[targets] = alpha.take(targets, 0) + alpha.take(
                sources, 0
            ) * self._probabilities.take(piece_ids, 0)
        return alpha

    def _entering_at(self, entry_offset: int) -> np.ndarray:
        entry_weights = np.zeros((*self._entries.shape, self._probabilities.shape[1]))
        entry_weights[:, entry_offset] = 1
        return entry_weights

    def _transfer_matrices(self) -> np.ndarray:
        """Return total path weights indexed by (segment, entry, exit, model), omitting unreachable trailing entries."""
        first_transfer = self._forward(self._entering_at(0))[self._exits]
        max_entry_offset = np.flatnonzero(
            first_transfer.any(axis=(0, 2)) | self._entering[0].any(axis=1)
        )[-1]
        other_transfers = (
            self._forward(self._entering_at(entry_offset))[self._exits]
            for entry_offset in range(1, max_entry_offset + 1)
        )
        return np.stack([first_transfer, *other_transfers], axis=1)

    def _passages(self, segment_id: int) -> np.ndarray:
        """Return the weights of the word's paths through one segment, indexed by (entry, exit, model)."""
        return (
            self._entering[segment_id, : self._transfers.shape[1], None]
            * self._transfers[segment_id]
        )


def _arcs(
    trie: PieceTrie, batch: _Segments, start_nodes: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield groups of arcs as (sources, targets, piece ids), ordered by offset from the segment start."""
    for offset in range(batch.lengths.max()):
        in_bounds = batch.lengths > offset
        sources = start_nodes[in_bounds] + offset
        symbol_offsets = batch.starts[in_bounds] + offset
        trie_nodes, length = np.zeros_like(sources), 0
        while len(sources):
            trie_nodes = trie.children[
                trie_nodes << 9 | batch.symbols[symbol_offsets + length]
            ]
            prefix_matches = np.flatnonzero(trie_nodes)
            sources = sources[prefix_matches]
            symbol_offsets = symbol_offsets[prefix_matches]
            trie_nodes = trie_nodes[prefix_matches]
            length = length + 1
            piece_ids = trie.pieces[trie_nodes]
            full_matches = np.flatnonzero(piece_ids >= 0)
            yield sources[full_matches], sources[full_matches] + length, piece_ids[
                full_matches
            ]
