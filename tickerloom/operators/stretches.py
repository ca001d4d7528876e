"""Pack bars into one row per ticker and date chunk, for repartitioning between ticker and date.

A bar's key and row overhead cost more to shuffle than its value, and this gets worse as the
partition count grows. Chunking amortizes that overhead over a few weeks of bars.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrays_zip, inline, lit

from tickerloom.tallies import coalesce_batches

CHUNK_COLUMN = "_stretch"

# Chunks with more value columns span fewer days, which bounds memory use per task.
_VALUES_PER_CHUNK = 96
_CHUNKING_BATCH_ROWS = 100_000


def pack_chunks(bars: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack consecutive bars with the same `keys` and `CHUNK_COLUMN` into one row of arrays.

    All bars on a date get the same `CHUNK_COLUMN` value. There is no shuffle or sort, so input that
    is not ordered by ticker and date just produces more, smaller chunks.
    """
    value_cols = [name for name in bars.columns if name not in keys]
    days_per_chunk = max(_VALUES_PER_CHUNK // len(value_cols), 1)

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, _CHUNKING_BATCH_ROWS):
            chunk_ids = (
                batch["date"].cast(pa.int32()).fill_null(0).to_numpy() // days_per_chunk
            )
            key_codes = (
                pc.dictionary_encode(batch[name], "encode").indices for name in keys
            )
            is_boundary = np.diff(
                [chunk_ids, *(codes.to_numpy() for codes in key_codes)]
            ).any(axis=0)
            offsets = np.flatnonzero(np.r_[True, is_boundary, True]).astype(np.int32)
            key_arrays = [batch[name].take(offsets[:-1]) for name in keys]
            value_arrays = [
                pa.ListArray.from_arrays(offsets, batch[name]) for name in value_cols
            ]
            yield pa.record_batch(
                [*key_arrays, chunk_ids[offsets[:-1]], *value_arrays],
                names=schema.names,
            )

    array_exprs = (array(name).alias(name) for name in value_cols)
    schema = bars.select(
        *keys, lit(0).alias(CHUNK_COLUMN), *array_exprs
    ).schema.toNullable()
    return bars.mapInArrow(pack_batches, schema)


def explode_chunks(chunks_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode chunks into one row per bar, including array columns added after `pack_chunks`."""
    value_cols = [
        name for name in chunks_df.columns if name not in (*keys, CHUNK_COLUMN)
    ]
    return chunks_df.select(*keys, inline(arrays_zip(*value_cols)))
