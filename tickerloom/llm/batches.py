"""Helpers for processing Arrow batches in Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Tool = TypeVar("Tool")

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SLICE_BYTES = 4 << 20
_MEMO_BYTES = 48 << 20


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few MB, unless the session already sets a size.

    The executor and its workers each retain off-heap buffers sized for their largest batch.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, _SLICE_BYTES)


def map_texts(
    df: DataFrame, transform: Callable[[pa.RecordBatch], list], schema: str
) -> DataFrame:
    """Apply `transform`, which returns the columns of `schema`, to a few MB of text at a time."""
    output_schema = arrow_schema(schema)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield pa.record_batch(transform(batch), schema=output_schema)

    configure_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(map_partition, schema)


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches at row boundaries by the byte size of `text` to limit working memory."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in pairwise(
            run_bounds(lengths_to_offsets(sizes)[:-1] // _SLICE_BYTES)
        ):
            yield batch.slice(start, end - start)
            # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
            pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the row count."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


def subdivide(offsets: np.ndarray, max_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Split items into chunks of at most `max_length`. Return chunk offsets and item indices."""
    chunk_counts = -(-np.diff(offsets) // max_length)
    item_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    chunk_idx = np.arange(len(item_idx)) - lengths_to_offsets(chunk_counts)[item_idx]
    return np.append(offsets[item_idx] + chunk_idx * max_length, offsets[-1]), item_idx


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buf, data = values.buffers()
    offsets = np.frombuffer(offsets_buf, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_slices(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy slices of `data` between `offsets` as a binary array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_texts(
    texts: pa.Array, is_segment_start: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each byte flagged by `is_segment_start`.

    Returns a flat array of segments and each text's offset into that array.
    """
    data, offsets = flatten_bytes(texts)
    is_boundary = np.append(is_segment_start(data), True)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return binary_slices(data, bounds).view(pa.large_string()), np.searchsorted(
        bounds, offsets
    )


def extract_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts into lowercase runs of letters. Return the words and their text indices."""
    normalized = pc.replace_substring_regex(texts, r"[^\pL\pM ]+ ?", " ")
    word_lists = pc.split_pattern(pc.utf8_lower(normalized), " ")
    words = word_lists.flatten()
    non_empty = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(non_empty),
        pc.list_parent_indices(word_lists).filter(non_empty).to_numpy(),
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Tool]
) -> Callable[[], Tool]:
    """Return a getter for a resource that is lazily initialized once per Python worker.

    `factory` is broadcast, so it must only capture fixed-size data, such as a vocabulary.
    """
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(factory)})

    def get_resource() -> Tool:
        cache = broadcast.value
        if "tool" not in cache:
            cache["tool"] = cloudpickle.loads(cache["build"])()
        return cache["tool"]

    return get_resource


class WordCache:
    """Memoizes an expensive per-word function across batches, clearing the cache when full."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array]) -> None:
        self._compute = compute
        self._forget()

    def look_up(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the values for the distinct words and each input word's index into them."""
        if self._words.nbytes + self._values.nbytes > _MEMO_BYTES:
            self._forget()
        encoded = words.cast(pa.large_string()).dictionary_encode()
        dict_idx = pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        cache_idx = np.full(len(encoded.dictionary), -1)
        cache_idx[dict_idx[dict_idx >= 0]] = np.flatnonzero(dict_idx >= 0)
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        new_words = encoded.dictionary.take(misses)
        self._values = pa.concat_arrays([self._values, self._compute(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        return self._values.take(cache_idx), encoded.indices.to_numpy()

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._values = self._compute(self._words)
