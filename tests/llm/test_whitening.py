"""Tests for embedding whitening against NumPy's eigensolver and exact arithmetic. The vectors are synthetic."""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from boomerang.errors import ModelError
from boomerang.llm import jobs
from boomerang.llm.spectrum import eigen_decomposition, pivoted_cholesky
from boomerang.llm.whitening import fit_whitening, whiten
from tests.llm.support import checked_rows, with_conflicting_columns
from tests.support import read_sample_rows

SCHEMA = "vec_id long, embedding array<double>"


def test_cholesky_factor_is_triangular_in_pivot_order_and_truncated_at_rank():
    samples = np.random.default_rng(0).normal(size=(5, 9))
    matrix = samples.T @ samples
    columns = pivoted_cholesky(matrix, 1e-12 * matrix.diagonal())
    assert np.allclose(columns.T @ columns, matrix)
    assert [np.count_nonzero(column) for column in columns] == [9, 8, 7, 6, 5]


@pytest.mark.parametrize(
    "rows, dimensions", [(3, 1), (9, 2), (50, 7), (4, 9), (300, 64)]
)
def test_eigen_decomposition_matches_numpy(rows, dimensions):
    samples = np.random.default_rng(rows).normal(size=(rows, dimensions))
    matrix = samples.T @ samples
    rank = min(rows, dimensions)
    eigenvalues, eigenvectors = eigen_decomposition(matrix, 1e-12 * matrix.diagonal())
    assert eigenvalues == pytest.approx(
        np.linalg.eigvalsh(matrix)[::-1][:rank], rel=1e-11
    )
    assert np.abs(eigenvectors @ eigenvectors.T - np.eye(rank)).max() < 1e-13
    assert (
        np.abs(eigenvectors @ matrix - eigenvalues[:, None] * eigenvectors).max()
        < 1e-13 * eigenvalues[0]
    )


def test_handles_tiny_and_repeated_eigenvalues():
    graded_matrix = np.array([[1e-20, 0.5], [0.5, 1e20]])
    determinant = Fraction(1e-20) * Fraction(1e20) - Fraction(1, 4)
    assert eigen_decomposition(graded_matrix, np.zeros(2))[0] == pytest.approx(
        [1e20, determinant / 1e20], rel=1e-13, abs=0
    )
    eigenvalues, eigenvectors = eigen_decomposition(3 * np.eye(4), np.zeros(4))
    assert np.allclose(eigenvalues, 3) and np.allclose(
        eigenvectors @ eigenvectors.T, np.eye(4)
    )


def test_whitening_yields_identity_covariance_and_null_for_invalid_vectors(spark):
    rng = np.random.default_rng(1)
    samples = 1e7 + rng.normal(size=(200, 3)) @ rng.normal(size=(3, 3))
    valid_vectors = np.column_stack(
        [samples, np.full(200, 0.1), 2 * samples[:, 0]]
    ).tolist()
    invalid_vectors = [
        None,
        [],
        [1.0],
        [None, *valid_vectors[0][1:]],
        [math.nan] * 5,
        [-math.inf, *valid_vectors[0][1:]],
    ]
    rows = [
        *enumerate(valid_vectors),
        *[(None, valid_vectors[0])] * 100,
        *((-1, vector) for vector in invalid_vectors),
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA)
    ).selectExpr("*", "1 AS whitened", "2 AS length")

    model = fit_whitening(vectors_df)
    actual = checked_rows(whiten(vectors_df, model), rows)
    whitened = np.array(
        [row["whitened"] for row in actual if row["vec_id"] not in (None, -1)]
    )
    assert (model.count, whitened.shape) == (
        200,
        (200, 3),
    ) and model.explained.sum() == pytest.approx(1)
    assert (
        np.abs(np.cov(whitened.T, bias=True) - np.eye(3)).max() < 1e-9
        and model.identity_error() < 1e-9
    )
    assert all((row["whitened"] is None) == (row["vec_id"] == -1) for row in actual)
    with pytest.raises(ModelError, match="dimensions"):
        fit_whitening(vectors_df, max_dimensions=4)


@pytest.mark.parametrize(
    "vectors, n_rows",
    [([], 0), ([None, []], 0), ([[1.0, 2.0]] * 3, 0), ([[0.0], [1e30]], 2)],
)
def test_job_handles_empty_and_low_rank_input(spark, tmp_path, vectors, n_rows):
    spark.createDataFrame(list(enumerate(vectors)), SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    rows = jobs.embedding_whitening(spark, str(tmp_path)).collect()
    assert [(abs(row.whitened), row.deviation) for row in rows] == [
        (pytest.approx(1), None)
    ] * n_rows


def test_job_matches_numpy_on_sample_data(spark, tmp_path):
    valid_rows = [
        (row["vec_id"], row["embedding"]) for row in read_sample_rows("embeddings")
    ]
    valid_rows += [
        (-1, valid_rows[0][1]),
        (-2, [entry * (1 + 1e-12) for entry in valid_rows[1][1]]),
    ]
    ids, vectors = zip(
        *valid_rows, (-3, None), (-4, [math.nan] * 64), (-5, [None] * 64)
    )
    pq.write_table(
        pa.table({"vec_id": ids, "embedding": vectors}), tmp_path / "embeddings.parquet"
    )

    quantized = np.floor(
        256 * np.array([vector for _, vector in sorted(valid_rows)])
    ).astype(np.int64)
    unique_vectors = np.unique(quantized, axis=0)
    eigenvalues, eigenvectors = (
        part[..., :-5:-1]
        for part in np.linalg.eigh(np.cov(unique_vectors.T, bias=True))
    )
    expected = (
        (quantized - unique_vectors.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues)
    )

    result = (
        jobs.embedding_whitening(spark, str(tmp_path))
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: result[name].to_numpy().reshape(-1, 4) for name in result.column_names
    }
    assert (actual["component"] == [1, 2, 3, 4]).all() and (
        actual["n"] == len(unique_vectors)
    ).all()
    assert (
        actual["deviation"].T
        == ((len(unique_vectors) * quantized - unique_vectors.sum(axis=0)) ** 2).sum(
            axis=1
        )
    ).all()
    assert (
        np.abs(
            actual["whitened"] - expected * np.sign(actual["whitened"][0] * expected[0])
        ).max()
        < 1e-9
    )
    assert np.allclose(
        actual["explained"], eigenvalues / unique_vectors.var(axis=0).sum(), rtol=1e-12
    )
    assert 0 < actual["identity_error"].max() < 1e-12
