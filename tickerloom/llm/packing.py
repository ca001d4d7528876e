"""Pack documents into training sequences using first-fit decreasing within randomised groups."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    inline,
    lit,
    octet_length,
    pmod,
    substring,
    xxhash64,
)

from tickerloom.llm.batches import (
    arrow_schema,
    binary_slices,
    flatten_bytes,
    subdivide,
    slice_text_batches,
)
from tickerloom.llm.joins import select_keyed_texts
from tickerloom.llm.tokenizer import Encoder, ship_encoder

_PIECES_SCHEMA = (
    "doc_id long, text_hash long, repeat long, start long, doc_tokens long, ids binary"
)
_SEQUENCES_SCHEMA = (
    "sequence_id long, n_tokens long, input_ids binary, pieces "
    "array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)


@dataclass(frozen=True)
class PackingSettings:
    """Configuration for sequence packing.

    `group_bytes` is the average amount of text per packing group, which bounds task memory.
    If packing whole pieces leaves a group's padding ratio above `max_padding`, as with many
    documents of the same poorly fitting length, the least-filled sequences are split and
    redistributed across the others.
    """

    sequence_length: int = 2048
    end_id: int = 1
    pad_id: int = 0
    max_padding: float = 0.005
    group_bytes: int = 4 << 20
    seed: int = 0


class PieceSlice(NamedTuple):
    """A slice of `length` tokens from the piece at index `piece`, starting at offset `skip`."""

    piece: int
    skip: int
    length: int


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Tokenize documents and pack them into fixed-length sequences.

    Returns one row per sequence with `sequence_id`, `n_tokens`, `input_ids` and `pieces`.
    `input_ids` holds `sequence_length` little-endian uint32 token ids, padded with `pad_id`.

    Every token of every document, including its end token, belongs to exactly one piece. A null or
    empty text produces only the end token, and a long text is split into sequence-length pieces
    plus a remainder. All rows are packed, including duplicates and rows with a null `doc_id`.
    Length ties are broken by a seeded hash, so the packing of distinct rows is independent of input
    partitioning. Other columns are ignored, and empty input produces no sequences.
    """
    texts = select_keyed_texts(documents)
    get_encoder, token_dtype = ship_encoder(
        documents.sparkSession, tokenizer_path, settings.end_id
    )
    total_bytes = texts.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 1)).first()[
        0
    ]
    num_groups = (total_bytes or 0) // settings.group_bytes + 1
    shuffle_key = xxhash64(lit(settings.seed), "doc_id", "text_hash", "repeat", "start")
    output_schema = arrow_schema(_SEQUENCES_SCHEMA)

    def pack(group: pa.Table) -> pa.Table:
        return pa.table(_pack_group(group, token_dtype, settings), schema=output_schema)

    return (
        _split_into_pieces(texts, get_encoder, settings.sequence_length)
        .withColumns({"draw": shuffle_key, "group": pmod(shuffle_key, lit(num_groups))})
        .groupBy("group")
        .applyInArrow(pack, _SEQUENCES_SCHEMA)
    )


def unpack_sequences(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with `ids` sliced from `input_ids`."""
    token_ids = substring("input_ids", col("offset") * 4 + 1, col("length") * 4)
    return (
        sequences.select("sequence_id", "input_ids", inline("pieces"))
        .withColumns({"ids": token_ids, "ids_crc32": crc32(token_ids)})
        .select(
            "doc_id",
            "start",
            "length",
            "ids_crc32",
            "doc_tokens",
            "sequence_id",
            "offset",
            "ids",
        )
    )


class TournamentTree:
    """Tracks remaining capacity per bin. Each internal node stores the maximum of its subtree."""

    def __init__(self, num_bins: int, capacity: int) -> None:
        self._leaves = 1 << max(num_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def place(self, length: int) -> int:
        """Allocate `length` in the leftmost bin that fits and return its index, in O(log n)."""
        remaining, node = self._room, 1
        while node < self._leaves:
            node = 2 * node if remaining[2 * node] >= length else 2 * node + 1
        bin_index = node - self._leaves
        remaining[node] -= length
        while node > 1:
            node //= 2
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return bin_index


def first_fit_decreasing(
    lengths: Sequence[int], capacity: int
) -> list[list[PieceSlice]]:
    """Assign each piece, longest first, to the first bin with enough remaining capacity."""
    tree = TournamentTree(len(lengths), capacity)
    bins: list[list[PieceSlice]] = [[] for _ in lengths]
    for piece in sorted(range(len(lengths)), key=lambda piece: -lengths[piece]):
        bins[tree.place(lengths[piece])].append(PieceSlice(piece, 0, lengths[piece]))
    return [parts for parts in bins if parts]


def _compact_bins(
    bins: list[list[PieceSlice]], capacity: int, max_padding: float
) -> list[list[PieceSlice]]:
    """Redistribute the least-filled bins into the largest gaps to meet the `max_padding` target."""
    total_tokens, num_bins = sum(map(_total_length, bins)), len(bins)
    while total_tokens <= (
        num_bins - 1
    ) * capacity and total_tokens < num_bins * capacity * (1 - max_padding):
        num_bins -= 1
    bins = sorted(bins, key=_total_length, reverse=True)
    unassigned = [part for parts in bins[num_bins:] for part in parts]
    for parts in reversed(bins[:num_bins]):
        remaining = capacity - _total_length(parts)
        while remaining and unassigned:
            piece, skip, length = unassigned.pop()
            slice_length = min(remaining, length)
            parts.append(PieceSlice(piece, skip, slice_length))
            remaining -= slice_length
            if slice_length < length:
                unassigned.append(
                    PieceSlice(piece, skip + slice_length, length - slice_length)
                )
    return bins[:num_bins]


def _total_length(parts: list[PieceSlice]) -> int:
    return sum(part.length for part in parts)


def _split_into_pieces(
    texts: DataFrame, get_encoder: Callable[[], Encoder], max_length: int
) -> DataFrame:
    """Tokenize texts and split them into pieces of at most `max_length` tokens.

    `repeat` numbers duplicate rows within a task and acts as a salt to spread them across groups.
    """
    output_schema = arrow_schema(_PIECES_SCHEMA)

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        key_counts: Counter[tuple] = Counter()
        for batch in slice_text_batches(batches):
            repeat_indices = []
            for row_key in zip(
                batch["doc_id"].to_pylist(), batch["text_hash"].to_pylist()
            ):
                repeat_indices.append(key_counts[row_key])
                key_counts[row_key] += 1
            token_ids, doc_offsets = get_encoder().encode(batch["text"])
            piece_offsets, doc_indices = subdivide(doc_offsets, max_length)
            columns = [
                batch["doc_id"].take(doc_indices),
                batch["text_hash"].take(doc_indices),
                np.take(repeat_indices, doc_indices),
                piece_offsets[:-1] - doc_offsets[doc_indices],
                np.diff(doc_offsets)[doc_indices],
                binary_slices(token_ids, piece_offsets),
            ]
            yield pa.record_batch(columns, schema=output_schema)

    return texts.mapInArrow(tokenize_and_split, _PIECES_SCHEMA)


def _pack_group(group: pa.Table, token_dtype: str, settings: PackingSettings) -> list:
    capacity = settings.sequence_length
    group = group.take(pc.sort_indices(group["draw"]))
    token_bytes, piece_offsets = flatten_bytes(group["ids"].combine_chunks())
    token_ids = token_bytes.view(token_dtype)
    piece_offsets = piece_offsets // token_ids.itemsize
    bins = first_fit_decreasing(np.diff(piece_offsets).tolist(), capacity)
    bins = _compact_bins(bins, capacity, settings.max_padding)

    doc_id, start, doc_tokens = (
        group[c].to_pylist() for c in ("doc_id", "start", "doc_tokens")
    )
    input_ids = np.full((len(bins), capacity), settings.pad_id, "<u4")
    pieces: list[list[tuple]] = [[] for _ in bins]
    for sequence, metadata, parts in zip(input_ids, pieces, bins):
        offset = 0
        for piece, skip, length in parts:
            source_start = piece_offsets[piece] + skip
            sequence[offset : offset + length] = token_ids[
                source_start : source_start + length
            ]
            metadata.append(
                (doc_id[piece], start[piece] + skip, length, doc_tokens[piece], offset)
            )
            offset += length
    return [
        (group["group"][0].as_py() << 32) + np.arange(len(bins)),
        [_total_length(parts) for parts in bins],
        binary_slices(input_ids.ravel(), np.arange(len(bins) + 1) * capacity),
        pieces,
    ]
