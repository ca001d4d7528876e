"""Partial sums computed per partition in NumPy and merged across partitions by Spark."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_BLOCK_ROWS = 120_000
# Sums are serialized in binary chunks of this many doubles, which Spark shuffles without decoding.
_CHUNK_LENGTH = 1024
_CHUNK_SCHEMA = "start long, sums binary"


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], block_rows: int = _BLOCK_ROWS
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches into blocks of bounded size to amortize NumPy's per-call overhead."""

    def flush_buffer() -> list[pa.RecordBatch]:
        blocks = pa.Table.from_batches(buffer).combine_chunks().to_batches()
        buffer.clear()
        return blocks

    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= block_rows:
            yield from flush_buffer()
    if any(map(len, buffer)):
        yield from flush_buffer()


def sum_partial_aggregates(
    df: DataFrame,
    aggregate_block: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    shapes: Sequence[tuple[int, ...]],
    block_rows: int = _BLOCK_ROWS,
) -> list[np.ndarray]:
    """Sum the arrays that `aggregate_block` returns for each block, element-wise.

    `shapes` bounds the data each task shuffles. Counts are exact, but floating-point rounding in
    other totals depends on the order in which partial sums are merged.
    """
    *array_offsets, total_length = np.cumsum([0, *map(math.prod, shapes)])

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(total_length)
        for block in coalesce_batches(batches, block_rows):
            for acc, block_sums in zip(
                np.split(sums, array_offsets)[1:], aggregate_block(block), strict=True
            ):
                acc += block_sums.ravel()
        chunks = {
            start: sums[start : start + _CHUNK_LENGTH]
            for start in range(0, total_length, _CHUNK_LENGTH)
        }
        yield _encode_chunks(
            {start: chunk for start, chunk in chunks.items() if chunk.any()}
        )

    partial_sums_df = df.mapInArrow(sum_partition, _CHUNK_SCHEMA).repartition("start")
    totals = np.zeros(total_length)
    for start, chunk in _decode_chunks(
        partial_sums_df.mapInArrow(_sum_chunks, _CHUNK_SCHEMA).toArrow().to_batches()
    ):
        totals[start : start + len(chunk)] = chunk
    return [
        sums.reshape(shape)
        for sums, shape in zip(np.split(totals, array_offsets)[1:], shapes)
    ]


def _sum_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for start, chunk in _decode_chunks(batches):
        totals[start] = totals.get(start, 0) + chunk
    yield _encode_chunks(totals)


def _decode_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for start, sums in zip(batch["start"].to_pylist(), batch["sums"]):
            yield start, np.frombuffer(sums.as_buffer())


def _encode_chunks(chunks: Mapping[int, np.ndarray]) -> pa.RecordBatch:
    sums = pa.array([chunk.tobytes() for chunk in chunks.values()], pa.binary())
    return pa.record_batch({"start": pa.array(list(chunks), pa.int64()), "sums": sums})
