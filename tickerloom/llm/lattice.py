"""Forward-backward sums over all segmentations of words into pieces of a fixed vocabulary.

Words are UTF-8 bytes with a leading space. Every single byte is a piece, so each word has at least
one segmentation. The passes are vectorised over thousands of words. Long words are first split into
segments at positions no piece can span, which preserves every segmentation. Segments that are still
too long go through the same passes individually, in log space.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tickerloom.llm.batches import flatten_bytes

# For segments up to this many bytes, the per-byte scale factor keeps all sums within the range of
# a double. The total scale is the same for every segmentation of a segment.
_SHORT_BYTES = 40
_GAIN_PER_BYTE = 1e5
_SUMS_PER_BLOCK = 1 << 15
_NO_BYTE = 0xFF


class _Segments(NamedTuple):
    """Word segments whose boundaries no piece crosses, with spans in `data` and word indices."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    words: np.ndarray

    def long_ones(self) -> Iterator[tuple[int, bytes]]:
        for i in np.flatnonzero(self.lengths > _SHORT_BYTES):
            yield self.words[i], self.data[self.starts[i] :][
                : self.lengths[i]
            ].tobytes()


class _Edges(NamedTuple):
    """Lattice edges from byte `start` to `end`: segment `stretches[i]` matches `pieces[i]`."""

    start: int
    end: int
    stretches: np.ndarray
    pieces: np.ndarray


class _SegmentBlock(NamedTuple):
    """A batch of similar-length segments, with word indices, lengths and edges sorted by start."""

    words: np.ndarray
    lengths: np.ndarray
    edges: list[_Edges]


class PieceLattice:
    """A vocabulary stored as a byte trie. Probability arrays follow the sorted order of `pieces`."""

    def __init__(self, pieces: Iterable[bytes]) -> None:
        self.pieces = sorted(
            {*pieces, *(bytes([byte]) for byte in range(_NO_BYTE))} - {b""}
        )
        children: dict[int, int] = {}
        terminal_nodes = []
        for piece in self.pieces:
            node = 0
            for byte in piece:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            terminal_nodes.append(node)
        self._children = pd.Index(list(children))
        self._piece_at = np.full(len(children) + 1, -1)
        self._piece_at[terminal_nodes] = np.arange(len(terminal_nodes))
        self._gains = _GAIN_PER_BYTE ** np.array(
            [[len(piece)] for piece in self.pieces], float
        )
        self._within_piece = np.zeros((256, 256), bool)
        for pair in {pair for piece in self.pieces for pair in pairwise(piece)}:
            self._within_piece[pair] = True

    def log_likelihoods(self, words: pa.Array, probabilities: np.ndarray) -> np.ndarray:
        """Compute log P(word) for each column of `probabilities` using the forward algorithm."""
        weights = probabilities * self._gains
        segments = self._stretches(words)
        result = np.zeros((len(words), weights.shape[1]))
        for word_index, segment in segments.long_ones():
            result[word_index] += self._log_forward(segment, probabilities)[-1]
        for block in self._blocks(segments, _SUMS_PER_BLOCK // weights.shape[1] + 1):
            totals = _forward(block, weights)[
                block.lengths, np.arange(len(block.words))
            ]
            log_scale = np.log(_GAIN_PER_BYTE) * block.lengths[:, None]
            np.add.at(result, block.words, np.log(totals) - log_scale)
        return result

    def expected_counts(
        self, words: pa.Array, frequencies: np.ndarray, probabilities: np.ndarray
    ) -> np.ndarray:
        """Compute each piece's expected count over all segmentations using forward-backward."""
        weights = probabilities * self._gains[:, 0]
        segments = self._stretches(words)
        counts = np.zeros(len(self.pieces))
        for word_index, segment in segments.long_ones():
            for piece_id, posterior in self._shares(segment, probabilities):
                counts[piece_id] += frequencies[word_index] * posterior
        for block in self._blocks(segments, _SUMS_PER_BLOCK):
            forward = _forward(block, weights)
            end_indices = block.lengths, np.arange(len(block.words))
            backward = np.zeros_like(forward)
            backward[end_indices] = frequencies[block.words] / forward[end_indices]
            for start, end, segment_ids, piece_ids in reversed(block.edges):
                suffix_weights = weights[piece_ids] * backward[end, segment_ids]
                backward[start, segment_ids] += suffix_weights
                np.add.at(
                    counts, piece_ids, forward[start, segment_ids] * suffix_weights
                )
        return counts

    def _stretches(self, words: pa.Array) -> _Segments:
        data, offsets = flatten_bytes(pc.utf8_replace_slice(words, 0, 0, " "))
        in_long_word = np.repeat(np.diff(offsets) > _SHORT_BYTES, np.diff(offsets))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = in_long_word[1:] & ~self._within_piece[data[:-1], data[1:]]
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        word_indices = np.searchsorted(offsets, bounds[:-1], "right") - 1
        return _Segments(data, bounds[:-1], np.diff(bounds), word_indices)

    def _log_forward(self, segment: bytes, probabilities: np.ndarray) -> np.ndarray:
        log_sums = np.full((len(segment) + 1, *probabilities.shape[1:]), -np.inf)
        log_sums[0] = 0
        for start in range(len(segment)):
            for end, piece_id in self._pieces_at(segment, start):
                log_sums[end] = np.logaddexp(
                    log_sums[end], log_sums[start] + np.log(probabilities[piece_id])
                )
        return log_sums

    def _shares(
        self, segment: bytes, probabilities: np.ndarray
    ) -> Iterator[tuple[int, float]]:
        """Yield the piece id and posterior probability of each piece occurrence in the segment."""
        forward = self._log_forward(segment, probabilities)
        backward = np.append(np.full(len(segment), -np.inf), -forward[-1])
        for start in reversed(range(len(segment))):
            for end, piece_id in self._pieces_at(segment, start):
                log_suffix_weight = np.log(probabilities[piece_id]) + backward[end]
                backward[start] = np.logaddexp(backward[start], log_suffix_weight)
                yield piece_id, np.exp(forward[start] + log_suffix_weight)

    def _pieces_at(self, segment: bytes, start: int) -> Iterator[tuple[int, int]]:
        """Yield the end offset and id of each piece that matches at `start`."""
        for end in range(start + 1, len(segment) + 1):
            prefix = segment[start:end]
            piece_id = bisect_left(self.pieces, prefix)
            if not self.pieces[piece_id].startswith(prefix):
                return
            if self.pieces[piece_id] == prefix:
                yield end, piece_id

    def _blocks(self, segments: _Segments, block_size: int) -> Iterator[_SegmentBlock]:
        data, starts, lengths, word_indices = segments
        ids_by_length = np.argsort(lengths, kind="stable")[
            : np.sum(lengths <= _SHORT_BYTES)
        ]
        for block_start in range(0, len(ids_by_length), block_size):
            segment_ids = ids_by_length[block_start : block_start + block_size]
            positions = np.arange(lengths[segment_ids].max())[:, None]
            byte_matrix = data.take(starts[segment_ids] + positions, mode="clip")
            byte_matrix[positions >= lengths[segment_ids]] = _NO_BYTE
            yield _SegmentBlock(
                word_indices[segment_ids],
                lengths[segment_ids],
                list(self._edges(byte_matrix)),
            )

    def _edges(self, byte_matrix: np.ndarray) -> Iterator[_Edges]:
        """Traverse the trie from every position. `byte_matrix` has one segment per column."""
        for start in range(len(byte_matrix)):
            segment_ids = np.arange(byte_matrix.shape[1])
            nodes = np.zeros(byte_matrix.shape[1], np.int64)
            for position in range(start, len(byte_matrix)):
                nodes = (
                    self._children.get_indexer(
                        nodes << 8 | byte_matrix[position, segment_ids]
                    )
                    + 1
                )
                segment_ids = segment_ids[nodes > 0]
                nodes = nodes[nodes > 0]
                if not len(nodes):
                    break
                piece_ids = self._piece_at[nodes]
                yield _Edges(
                    start,
                    position + 1,
                    segment_ids[piece_ids >= 0],
                    piece_ids[piece_ids >= 0],
                )


def _forward(block: _SegmentBlock, weights: np.ndarray) -> np.ndarray:
    """Return the total weight of all prefix segmentations for each position and segment."""
    sums = np.zeros((block.lengths.max() + 1, len(block.words), *weights.shape[1:]))
    sums[0] = 1
    for start, end, segment_ids, piece_ids in block.edges:
        sums[end, segment_ids] += sums[start].take(segment_ids, axis=0) * weights.take(
            piece_ids, axis=0
        )
    return sums
