"""Test embedding whitening against a reference that uses exact integer arithmetic."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm.support import read_rows, with_conflicting_columns
from tickerloom.errors import JobError
from tickerloom.frames import create_small_df
from tickerloom.llm import queries
from tickerloom.llm.whitening import covariance, fit_whitening, identity_error, whiten


def _create_embeddings_df(spark, vectors, ids=None):
    rows = zip(ids or range(len(vectors)), vectors)
    return with_conflicting_columns(
        create_small_df(spark, rows, "vec_id long, embedding array<double>")
    )


def _reference_centered_and_covariance(vectors) -> tuple[np.ndarray, np.ndarray]:
    """Compute n * x - sum(x) per quantized vector and the covariance, using arbitrary-precision integers."""
    quantized = np.array(
        [[math.floor(1024 * c) + 100_000 for c in vector] for vector in vectors], object
    )
    centered = len(quantized) * quantized - quantized.sum(axis=0)
    return centered, (centered.T @ centered / len(quantized) ** 3).astype(float)


def test_whitened_components_match_numpy_svd(spark, sample_dir):
    ids, vectors = zip(
        *sorted(read_rows(sample_dir, "embeddings", "vec_id", "embedding"))
    )
    centered, cov_matrix = _reference_centered_and_covariance(vectors)
    _, singular_values, axes = np.linalg.svd(
        centered.astype(float) / len(ids), full_matrices=False
    )
    variances = singular_values[:8] ** 2 / len(ids)
    expected = centered.astype(float) / len(ids) @ axes[:8].T / np.sqrt(variances)

    actual = (
        queries.whitened_components(spark, sample_dir)
        .orderBy("vec_id", "component")
        .toPandas()
    )
    assert list(zip(actual.vec_id, actual.component)) == [
        (n, k) for n in ids for k in range(1, 9)
    ]
    assert actual.deviation[::8].tolist() == (centered**2).sum(axis=1).tolist()
    whitened = actual.whitened.to_numpy().reshape(-1, 8)
    np.testing.assert_allclose(
        whitened, expected * np.sign(expected[0] * whitened[0]), atol=1e-9
    )
    np.testing.assert_allclose(actual.explained[:8], variances / cov_matrix.trace())
    assert set(actual.n) == {len(ids)} and actual.identity_error.nunique() == 1
    assert actual.identity_error[0] < 1e-12


@pytest.mark.parametrize("magnitude", [1, 1e10])
def test_covariance_is_exact_with_large_mean(spark, as_at_scale, magnitude):
    rng = np.random.default_rng(2)
    vectors = (1e9 + rng.normal(size=(200, 4)) * [magnitude, 1, 1, 0.01]).tolist()
    df = _create_embeddings_df(spark, vectors).repartition(3)
    model = fit_whitening(df, components=1)
    centered, cov_matrix = _reference_centered_and_covariance(vectors)
    assert (
        covariance(df.select("vec_id", "embedding"), model.centre) == cov_matrix
    ).all()
    deviations = [
        int(row.deviation) for row in whiten(df, model).orderBy("vec_id").collect()
    ]
    assert deviations == (centered**2).sum(axis=1).tolist()


def test_handles_edge_case_rows_tied_components_and_drift(spark):
    valid = [[1.0, 0.0, 0.0], [-1.0], [0.0, 1.0, 0.0], [0.0, -1.0, 0.0], [], []]
    invalid = [
        None,
        [None],
        [1.0, None, 0.0],
        [math.nan] * 3,
        [math.inf] * 9,
        [0.0, -math.inf],
    ]
    df = _create_embeddings_df(
        spark, valid + invalid, [1, 2, 3, None, 5, 5, *range(6, 12)]
    )
    model = fit_whitening(df)
    assert model.centre.n == 6 and model.variances.tolist() == [1024**2 / 3] * 2
    actual = whiten(df, model).collect()
    squared_norms = [
        (row.vec_id, round(math.hypot(*row.whitened) ** 2)) for row in actual
    ]
    assert squared_norms == [(1, 3), (2, 3), (3, 3), (None, 3), (5, 0), (5, 0)]
    scaled_df = _create_embeddings_df(
        spark, [[2 * value for value in vector] for vector in valid]
    )
    assert identity_error(scaled_df, model) == pytest.approx(3)


def test_identical_vectors_yield_no_components(spark):
    df = _create_embeddings_df(spark, [[0.5, 0.25]] * 3)
    model = fit_whitening(df)
    assert [(row.deviation, row.whitened) for row in whiten(df, model).collect()] == [
        (0, [])
    ] * 3


def test_rejects_value_outside_quantization_range(spark):
    with pytest.raises(JobError, match="too large"):
        fit_whitening(_create_embeddings_df(spark, [[3e38], [1.0]]))
