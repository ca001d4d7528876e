"""Build a compressed sparse incidence matrix of documents by word n-grams.

N-grams unique to one row contribute to no intersection and are dropped. N-grams that occur in
exactly the same rows contribute to the same intersections and are merged into one weighted column.
Multiplying the matrix by its transpose still gives the intersection size of every pair of rows.

N-grams are identified by hash; 48 bits distinguish the million or so that a single task processes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tickerloom.llm.batches import (
    binary_slices,
    flatten_bytes,
    map_texts,
    concat_ranges,
    run_bounds,
)
from tickerloom.llm.joins import select_keyed_texts
from tickerloom.storage.scratch import stage

_ROWS_SCHEMA = "doc_id long, size long, digest binary, text string"
_ENTRIES_SCHEMA = "row long, column long, n_rows long, weight long"
# Each entry is packed into one integer for the shuffle: its n-gram hash, then this many low row id bits.
_ROW_BITS = 16
_ROW_MASK = (1 << _ROW_BITS) - 1
_HOT_NGRAM_SAMPLE_HITS = 16
_UNBOUNDED_COUNT = 1 << 62
# SplitMix64 multipliers.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def shingle_set(text: bytes, ngram_size: int) -> np.ndarray:
    """Return the sorted, distinct hashes of a text's word n-grams.

    A text shorter than `ngram_size` words forms a single shingle, unless it has no words. Words are
    split on ASCII whitespace, and only A-Z are lowercased.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    hashes = word_hashes
    for offset in range(1, min(ngram_size, len(word_hashes))):
        hashes = _mix_hash(hashes[:-1]) + word_hashes[offset:]
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def assign_row_ids(documents: DataFrame, ngram_size: int) -> DataFrame:
    """Return a staged table with each document's `row` id and its shingle set's `size` and `digest`.

    Among identical sets in a batch, only the first keeps its `text`. This reduces the data volume
    for heavily duplicated documents.
    """

    def summarize_batch(batch: pa.RecordBatch) -> list:
        sets = _shingle_sets(batch, ngram_size)
        digests = [xxh3_128_digest(shingles) for shingles in sets]
        first_seen: dict[bytes, int] = {}
        text_idx = [
            i if first_seen.setdefault(digest, i) == i else None
            for i, digest in enumerate(digests)
        ]
        return [
            batch["doc_id"],
            list(map(len, sets)),
            digests,
            batch["text"].take(text_idx),
        ]

    summaries = map_texts(
        select_keyed_texts(documents).drop("text_hash"), summarize_batch, _ROWS_SCHEMA
    )
    return stage(
        summaries.withColumn("row", monotonically_increasing_id()), "shingle-rows"
    )


def build_incidence_matrix(
    rows: DataFrame, ngram_size: int, block_entries: int
) -> DataFrame:
    """Return the compressed matrix as a staged table of `row`, `column`, `n_rows` and `weight`.

    N-grams are hash-partitioned into blocks of about `block_entries` entries. A column's id is a
    hash of its rows, so a column spanning several blocks yields multiple records whose weights must
    be summed. A hot n-gram that would fill a block on its own is distributed across all blocks,
    with `n_rows` set to `_UNBOUNDED_COUNT`.
    """
    rows = rows.filter("text IS NOT NULL")
    num_blocks = (rows.agg(F.sum("size")).first()[0] or 0) // block_entries + 1
    texts = rows.select("row", "text")
    hot_ngrams = rows.sparkSession.sparkContext.broadcast(
        _find_hot_ngrams(texts, ngram_size, block_entries)
    )

    def partition_entries(batch: pa.RecordBatch) -> list:
        sets = _shingle_sets(batch, ngram_size)
        hashes = np.concatenate(sets)
        row_ids = np.repeat(
            batch["row"].to_numpy().view(np.uint64), list(map(len, sets))
        )
        is_hot = _isin_sorted(hashes >> _ROW_BITS, hot_ngrams.value)
        partition_keys = hashes.copy()
        partition_keys[is_hot] = _mix_hash(row_ids[is_hot])
        block_ids = (partition_keys % num_blocks).astype(np.min_scalar_type(num_blocks))
        order = np.argsort(block_ids, kind="stable")
        entries = (hashes >> _ROW_BITS << _ROW_BITS | row_ids & _ROW_MASK)[order]
        block_ids = block_ids[order]
        high_bits = (row_ids >> _ROW_BITS)[order]
        bounds = run_bounds(block_ids, high_bits)
        return [
            block_ids[bounds[:-1]],
            high_bits[bounds[:-1]],
            binary_slices(entries, bounds),
        ]

    def reduce_block(packed_entries: pa.Table) -> pa.Table:
        data, offsets = flatten_bytes(packed_entries["entries"].combine_chunks())
        entries = data.view(np.uint64)
        high_bits = np.repeat(
            packed_entries["high"].to_numpy(), np.diff(offsets) // entries.itemsize
        )
        row_ids = high_bits << _ROW_BITS | (entries & _ROW_MASK).view(np.int64)
        return _merge_columns(entries >> _ROW_BITS, row_ids, hot_ngrams.value)

    packed_entries = map_texts(
        texts, partition_entries, "block long, high long, entries binary"
    )
    by_block = packed_entries.repartition(num_blocks, "block").groupBy("block")
    return stage(by_block.applyInArrow(reduce_block, _ENTRIES_SCHEMA), "shared-entries")


def _merge_columns(
    ngrams: np.ndarray, row_ids: np.ndarray, hot_ngrams: np.ndarray
) -> pa.Table:
    order = np.argsort(ngrams)
    ngrams, row_ids = ngrams[order], row_ids[order]
    bounds = run_bounds(ngrams)
    starts, counts = bounds[:-1], np.diff(bounds)
    is_hot = _isin_sorted(ngrams[starts], hot_ngrams)
    row_set_hashes = np.add.reduceat(_mix_hash(row_ids.view(np.uint64) + 1), starts)
    column_ids = np.where(is_hot, ngrams[starts], row_set_hashes).view(np.int64)

    shared_idx = np.flatnonzero((counts > 1) & ~is_hot)
    _, first_idx, weights = np.unique(
        column_ids[shared_idx], return_index=True, return_counts=True
    )
    selected_idx = np.append(shared_idx[first_idx], np.flatnonzero(is_hot))
    weights = np.append(weights, np.ones(is_hot.sum(), np.int64))
    n_rows = np.where(is_hot, _UNBOUNDED_COUNT, counts)[selected_idx]
    counts = counts[selected_idx]
    return pa.table(
        {
            "row": row_ids[concat_ranges(starts[selected_idx], counts)],
            "column": column_ids[selected_idx].repeat(counts),
            "n_rows": n_rows.repeat(counts),
            "weight": weights.repeat(counts),
        }
    )


def _find_hot_ngrams(
    texts: DataFrame, ngram_size: int, block_entries: int
) -> np.ndarray:
    """Find n-grams that occur in roughly `block_entries` or more rows (at most about one per block).

    Frequencies are estimated from a sample. This affects only partitioning, not intersection sizes.
    """

    def extract_ngrams(batch: pa.RecordBatch) -> list:
        return [np.concatenate(_shingle_sets(batch, ngram_size)) >> _ROW_BITS]

    sample = texts.filter(
        xxhash64("row") % (block_entries // _HOT_NGRAM_SAMPLE_HITS + 1) == 0
    )
    ngram_counts = (
        map_texts(sample, extract_ngrams, "ngram long").groupBy("ngram").count()
    )
    hot_ngrams = ngram_counts.filter(col("count") >= _HOT_NGRAM_SAMPLE_HITS).toArrow()[
        "ngram"
    ]
    return np.sort(hot_ngrams.to_numpy()).astype(np.uint64)


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def _shingle_sets(batch: pa.RecordBatch, ngram_size: int) -> list[np.ndarray]:
    texts = batch["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()
    return [shingle_set(text, ngram_size) for text in texts]


def _mix_hash(values: np.ndarray) -> np.ndarray:
    for multiplier in _HASH_MULTIPLIERS:
        values = (values ^ values >> 31) * multiplier
    return values ^ values >> 31
