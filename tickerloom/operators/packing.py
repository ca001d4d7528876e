"""Pack a bar's 21 per-ticker features into one binary column when only the model reads them.

Before scoring, the features are staged, shuffled by date and sorted. Spark copies one binary
column through those steps almost twice as fast as 21 separate columns.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickerloom.columns import TICKER_FEATURES

PACKED_FEATURES = "packed_features"

_PACKED_TYPE = pa.binary(len(TICKER_FEATURES) * np.dtype(np.float64).itemsize)


def pack_features(features: Iterable[pa.ChunkedArray]) -> pa.Array:
    """Pack `TICKER_FEATURES`, in order, into one value per row; null if any is null or non-finite."""
    matrix = np.column_stack([feature.to_numpy() for feature in features])
    packed = pa.Array.from_buffers(
        _PACKED_TYPE, len(matrix), [None, pa.py_buffer(matrix)]
    )
    return pc.if_else(np.isfinite(matrix).all(axis=1), packed, None).cast(pa.binary())


def unpack_features(packed: pa.Array) -> dict[str, np.ndarray]:
    """Unpack non-null binary values into arrays keyed by feature name."""
    fixed = packed.cast(_PACKED_TYPE)
    n_values = len(fixed) * len(TICKER_FEATURES)
    byte_offset = fixed.offset * _PACKED_TYPE.byte_width
    matrix = np.frombuffer(
        fixed.buffers()[1], np.float64, n_values, byte_offset
    ).reshape(len(fixed), -1)
    return dict(zip(TICKER_FEATURES, np.ascontiguousarray(matrix.T)))
