"""PCA whitening of embeddings, with the covariance accumulated in exact arithmetic.

Values are quantized to an integer grid and centred. Only sums of squares are aggregated: one per
dimension, and one per pairwise sum of dimensions. The polarisation identity

    cov(a, b) = (var(a + b) - var(a) - var(b)) / 2

gives the off-diagonal entries. In floating point this would suffer catastrophic cancellation; with
integers it is exact, so the matrix is independent of row order and partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tickerloom.errors import JobError
from tickerloom.llm.batches import arrow_schema

# The eigendecomposition runs on the driver, so dimensionality is capped. Row count is not.
MAX_DIMENSIONS = 4096
_EXACT_DECIMAL_TYPE = "decimal(38, 0)"
_WHITENED_SCHEMA = (
    f"vec_id long, deviation {_EXACT_DECIMAL_TYPE}, whitened array<double>"
)
_MAX_GRID_VALUE = 2**52
_CELLS_PER_SLICE = 1 << 16


@dataclass(frozen=True)
class QuantizationGrid:
    """Parameters for quantizing a value c to the integer floor(scale * c) + offset."""

    scale: int = 1024
    offset: int = 100_000


@dataclass(frozen=True)
class Centroid:
    """The mean of `n` quantized vectors, stored exactly as per-dimension `sums`."""

    grid: QuantizationGrid
    n: int
    sums: np.ndarray

    @property
    def remainders(self) -> np.ndarray:
        """The fractional part of the mean, multiplied by n."""
        return self.sums % max(self.n, 1)

    def centred(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield chunks of ids and quantized vectors, with the mean's integer part subtracted."""
        n_dims = len(self.sums)
        shift = self.grid.offset - (self.sums // max(self.n, 1)).astype(np.int64)
        chunk_size = _CELLS_PER_SLICE // max(n_dims, 1)
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                ids, vectors = batch.slice(start, chunk_size).columns
                padded = np.zeros((len(ids), n_dims))
                lengths = pc.list_value_length(vectors).to_numpy()
                padded[np.arange(n_dims) < lengths[:, None]] = (
                    vectors.flatten().to_numpy()
                )
                yield ids, np.floor(padded * self.grid.scale).astype(np.int64) + shift


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted PCA whitening transform.

    `components` has one column per eigenvalue in `variances`, in descending order. `trace` is the
    trace of the full covariance matrix.
    """

    centre: Centroid
    components: np.ndarray
    variances: np.ndarray
    trace: float

    def project(self, centred: np.ndarray) -> np.ndarray:
        """Return the whitened coordinates of rows from `Centroid.centred`."""
        mean_fraction = (self.centre.remainders / max(self.centre.n, 1)).astype(float)
        return (centred - mean_fraction) @ self.components / np.sqrt(self.variances)


def fit_whitening(
    embeddings: DataFrame,
    components: int = 8,
    grid: QuantizationGrid = QuantizationGrid(),
) -> WhiteningModel:
    """Fit the top principal components on all valid (`vec_id`, `embedding`) rows.

    Null vectors and vectors with null or non-finite values are dropped. Shorter vectors are
    zero-padded to the maximum length, and rows are not deduplicated. Zero-variance directions
    cannot be whitened, so few or identical vectors yield fewer components and empty input yields
    none. Components with tied eigenvalues form an arbitrary basis of their eigenspace. Each
    component's largest-magnitude entry is positive.
    """
    vectors = _filter_valid_embeddings(embeddings)
    centroid = _compute_centroid(vectors, grid)
    cov = covariance(vectors, centroid)
    variances, eigenvectors = np.linalg.eigh(cov)
    tolerance = len(cov) * np.finfo(float).eps * variances.max(initial=0)
    top_idx = np.flatnonzero(variances > tolerance)[::-1][:components]
    signs = [np.sign(max(eigenvectors[:, i], key=abs)) for i in top_idx]
    return WhiteningModel(
        centroid,
        eigenvectors[:, top_idx] * signs,
        variances[top_idx],
        float(cov.trace()),
    )


def covariance(vectors: DataFrame, centroid: Centroid) -> np.ndarray:
    """Return the population covariance. Each entry is rounded once, from an exact ratio."""
    n_dims = len(centroid.sums)
    n = centroid.n
    remainders = centroid.remainders
    if not n_dims:
        return np.zeros((0, 0))

    def sum_squares(centred: np.ndarray) -> np.ndarray:
        values = _widen_to_avoid_overflow(
            centred.T.copy(), lambda max_abs: 4 * max_abs**2 * len(centred)
        )
        pair_sums = (values[dim] + values[dim + 1 :] for dim in range(n_dims))
        square_sums = [
            (values * values).sum(axis=1),
            *((x * x).sum(axis=1) for x in pair_sums),
        ]
        return np.concatenate(square_sums).astype(object)

    a, b = np.triu_indices(n_dims, 1)
    totals = np.array(
        [
            int(x)
            for x in _sum_centred_terms(
                vectors, centroid, sum_squares, _EXACT_DECIMAL_TYPE
            )
        ],
        object,
    )
    # Variances scaled by n squared, taken about the exact mean rather than its integer part.
    scaled_vars = (
        n * totals - np.concatenate([remainders, remainders[a] + remainders[b]]) ** 2
    )
    dim_vars = scaled_vars[:n_dims]
    pair_vars = scaled_vars[n_dims:]
    cov = np.diag((dim_vars / n**2).astype(float))
    cov[a, b] = cov[b, a] = (pair_vars - dim_vars[a] - dim_vars[b]) / (2 * n**2)
    return cov


def whiten(embeddings: DataFrame, model: WhiteningModel) -> DataFrame:
    """Return `vec_id`, the `whitened` coordinates and the exact `deviation` for each valid row.

    `deviation` is the sum of (n * x - sums) squared, used to rank outliers, or null if it exceeds
    38 digits. Rows are transformed independently, so null ids and duplicates are preserved. Extra
    dimensions and other columns are ignored, and empty input returns no rows.
    """
    centroid = model.centre
    output_schema = arrow_schema(_WHITENED_SCHEMA)
    n = centroid.n
    n_dims = len(centroid.sums)
    remainders = centroid.remainders

    def whiten_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, centred in centroid.centred(batches):
            values = _widen_to_avoid_overflow(
                centred, lambda max_abs: max_abs * max(max_abs, n) * n_dims
            )
            squared_norms = (values * values).sum(axis=1).astype(object)
            cross_terms = (values @ remainders.astype(values.dtype)).astype(object)
            exact_deviation = (
                n**2 * squared_norms - 2 * n * cross_terms + sum(remainders**2)
            )
            offsets = np.arange(len(ids) + 1) * len(model.variances)
            whitened = pa.ListArray.from_arrays(offsets, model.project(centred).ravel())
            deviation = [x if x < 10**38 else None for x in exact_deviation]
            yield pa.record_batch([ids, deviation, whitened], schema=output_schema)

    vectors = _filter_valid_embeddings(embeddings).withColumn(
        "embedding", F.slice("embedding", 1, n_dims)
    )
    return vectors.mapInArrow(whiten_partition, _WHITENED_SCHEMA)


def identity_error(embeddings: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    On training data this reflects only rounding error; on new data it measures drift. Returns 0 if
    there are no valid rows.
    """

    def sum_moments(centred: np.ndarray) -> np.ndarray:
        augmented = np.column_stack([np.ones(len(centred)), model.project(centred)])
        return (augmented.T @ augmented).ravel()

    n_dims = len(model.centre.sums)
    size = len(model.variances) + 1
    vectors = _filter_valid_embeddings(embeddings).withColumn(
        "embedding", F.slice("embedding", 1, n_dims)
    )
    if not (totals := _sum_centred_terms(vectors, model.centre, sum_moments, "double")):
        return 0.0
    moments = np.reshape(totals, (size, size)) / totals[0]
    cov = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    return float(np.abs(cov - np.eye(size - 1)).max(initial=0))


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    typed = embeddings.selectExpr(
        "CAST(vec_id AS long) AS vec_id",
        "CAST(embedding AS array<double>) AS embedding",
    )
    # With no match, array_contains returns null if the array has a null. NaN sorts above infinity.
    return typed.filter(
        "NOT array_contains(embedding, double('-inf')) "
        "AND coalesce(array_max(embedding), 0) < double('inf')"
    )


def _compute_centroid(vectors: DataFrame, grid: QuantizationGrid) -> Centroid:
    """Compute the exact centroid. A zero is prepended so that even empty vectors are counted."""
    exploded = vectors.selectExpr(
        "posexplode(array_prepend(embedding, 0D)) AS (place, entry)"
    )
    quantize_expr = f"floor({grid.scale} * entry)"
    by_position = exploded.groupBy("place").agg(
        count("*").alias("n"),
        expr(f"sum(try_cast({quantize_expr} AS decimal(18, 0))) AS total"),
        expr("max(abs(entry)) AS largest"),
    )
    stats = sorted(by_position.filter(col("place") <= MAX_DIMENSIONS + 1).collect())
    if len(stats) > MAX_DIMENSIONS + 1:
        raise JobError(f"an embedding has over {MAX_DIMENSIONS} dimensions")
    if any(row.largest * grid.scale > _MAX_GRID_VALUE for row in stats):
        raise JobError("an entry is too large for the grid; choose a smaller scale")
    n = stats[0].n if stats else 0
    return Centroid(
        grid,
        n,
        np.array([int(row.total) + n * grid.offset for row in stats[1:]], object),
    )


def _sum_centred_terms(
    vectors: DataFrame,
    centroid: Centroid,
    terms_fn: Callable[[np.ndarray], np.ndarray],
    sql_type: str,
) -> list:
    """Sum `terms_fn` over all centred rows. Each task emits one partial sum per term."""
    schema = f"term long, value {sql_type}"
    output_schema = arrow_schema(schema)

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(terms_fn(centred) for _, centred in centroid.centred(batches))
        if isinstance(sums, np.ndarray):
            yield pa.record_batch(
                [np.arange(len(sums)), sums.tolist()], schema=output_schema
            )

    sums = (
        vectors.mapInArrow(sum_partition, schema)
        .groupBy("term")
        .agg(F.sum("value").alias("value"))
    )
    return sums.toArrow().sort_by("term")["value"].to_pylist()


def _widen_to_avoid_overflow(
    values: np.ndarray, upper_bound: Callable[[int], int]
) -> np.ndarray:
    """Cast to Python ints if `upper_bound` of the largest magnitude would overflow int64."""
    return (
        values
        if upper_bound(int(np.abs(values).max(initial=0))) < 2**63
        else values.astype(object)
    )
