"""PCA whitening: rotate and scale embeddings so that their covariance is the identity matrix.

Spark sums the vectors, then their mean-centred outer products. Only the resulting scatter matrix, whose size is
independent of the row count, is decomposed on the driver (see `spectrum`).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, size

from boomerang.errors import ModelError
from boomerang.llm import arrays
from boomerang.llm.frames import batch_udf, map_batches, stage, unpack_row, pack_row
from boomerang.llm.spectrum import EPSILON, eigen_decomposition

MATRIX_ROW_SCHEMA = "number int, values array<double>"


@dataclass(frozen=True)
class Whitening:
    """A whitening model fitted on the `count` distinct vectors in `fitted`, whose element-wise sum is `sums`.

    `components` holds the covariance's unit eigenvectors as rows, and `variances` the eigenvalues, largest first.
    """

    fitted: DataFrame
    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def identity_error(self) -> float:
        """Whiten the fitted vectors and return their covariance's maximum absolute deviation from the identity."""
        if not len(self.variances):
            return 0.0
        whitened_df = stage(
            whiten(self.fitted, self).selectExpr("whitened AS embedding")
        )
        _, scatter = _compute_moments(whitened_df, self.count, len(self.variances))
        return float(np.abs(scatter / self.count - np.eye(len(scatter))).max())


def is_usable(vector_col: str = "embedding") -> Column:
    """Check that a vector is non-null and contains only finite numbers."""
    return expr(
        f"forall({vector_col}, entry -> abs(double(entry)) < double('inf')) <=> true"
    )


def fit_whitening(
    vectors_df: DataFrame, n_components: int | None = None, max_dimensions: int = 2048
) -> Whitening:
    """Fit the top `n_components` (default: all) on deduplicated `embedding` values, using population covariance.

    Vectors that are null or contain a null or non-finite entry are excluded. Only vectors of the most common length
    are used, with ties going to the longer. Zero-variance directions cannot be whitened and are dropped, so empty
    input or a single vector yields no components. The choice of axes is arbitrary for equal eigenvalues.
    Exceeding `max_dimensions` raises `ModelError`, which bounds the matrix that is collected and broadcast.
    """
    distinct_df = stage(
        vectors_df.select(col("embedding").cast("array<double>"))
        .filter(is_usable())
        .distinct()
    )
    length_counts_df = distinct_df.groupBy(size("embedding").alias("length")).count()
    dimensions, count = length_counts_df.orderBy(
        desc("count"), desc("length")
    ).first() or (0, 0)
    if dimensions > max_dimensions:
        raise ModelError(
            f"The vectors have {dimensions} dimensions, more than the limit of {max_dimensions}."
        )

    training_df = distinct_df.filter(size("embedding") == dimensions)
    sums, scatter = _compute_moments(training_df, count, dimensions)
    if not np.isfinite(scatter).all():
        raise ModelError("The vectors' squares overflow. Scale them down first.")
    covariance = scatter / max(count, 1)
    tolerance = 16 * dimensions * EPSILON
    noise_floor = (
        tolerance * covariance.diagonal() + (tolerance * sums / max(count, 1)) ** 2
    )
    variances, components = eigen_decomposition(covariance, noise_floor)
    return Whitening(
        training_df,
        count,
        sums,
        components[:n_components],
        variances[:n_components],
        covariance.trace(),
    )


def whiten(vectors_df: DataFrame, model: Whitening) -> DataFrame:
    """Add `whitened`: each `embedding` centred, projected onto the components and scaled to unit variance.

    Requires no shuffle. The result is null for vectors that `fit_whitening` would exclude. Duplicate rows and rows
    with duplicate or null ids are whitened independently, and empty input returns an empty result. An existing
    `whitened` column is overwritten; all other columns are preserved.
    """
    projection = (model.components / np.sqrt(model.variances)[:, None]).T
    broadcast_params = vectors_df.sparkSession.sparkContext.broadcast(
        (model.sums / max(model.count, 1), projection)
    )
    project_udf = batch_udf(
        lambda column: _project(column, *broadcast_params.value), "array<double>"
    )
    packed_df = vectors_df.select(pack_row(), col("embedding").cast("array<double>"))
    return unpack_row(packed_df, project_udf("embedding").alias("whitened"))


def _compute_moments(
    vectors_df: DataFrame, count: int, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum of `count` vectors and their scatter matrix (the sum of mean-centred outer products)."""
    sums = _total(
        vectors_df, lambda block: block.sum(axis=0, keepdims=True), (1, dimensions)
    )[0]
    mean = sums / max(count, 1)

    def compute_scatter(block: np.ndarray) -> np.ndarray:
        centred = block - mean
        return centred.T @ centred

    return sums, _total(vectors_df, compute_scatter, (dimensions, dimensions))


def _total(
    vectors_df: DataFrame,
    term: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum the matrix `term(block)` over all vector blocks, first within partitions, then by row across them."""
    if not all(shape):
        return np.zeros(shape)
    partial_sums_df = map_batches(
        vectors_df, partial(_sum_terms, term=term), MATRIX_ROW_SCHEMA
    )
    rows = (
        map_batches(partial_sums_df.repartition("number"), _sum_rows, MATRIX_ROW_SCHEMA)
        .toArrow()
        .sort_by("number")
    )
    return _as_matrix(rows["values"].combine_chunks())


def _sum_terms(
    batches: Iterator[pa.RecordBatch], term: Callable
) -> Iterator[pa.RecordBatch]:
    total = sum(term(_as_matrix(batch["embedding"])) for batch in batches)
    if np.ndim(total):
        yield _as_rows(np.arange(len(total)), total)


def _sum_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for row_index, values in zip(
            batch["number"].to_pylist(), _as_matrix(batch["values"])
        ):
            totals[row_index] = totals.get(row_index, 0) + values
    if totals:
        yield _as_rows(np.array(list(totals)), np.array(list(totals.values())))


def _project(vectors: pa.Array, mean: np.ndarray, projection: np.ndarray) -> pa.Array:
    row_indices = np.flatnonzero(
        pc.list_value_length(vectors).fill_null(-1).to_numpy() == len(mean)
    )
    block = (
        vectors.take(row_indices)
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(row_indices), len(mean))
    )
    is_finite = np.isfinite(block).all(axis=1)
    result_indices = np.full(len(vectors), -1)
    result_indices[row_indices[is_finite]] = np.arange(is_finite.sum())
    return _as_lists((block[is_finite] - mean) @ projection).take(
        pa.array(result_indices, mask=result_indices < 0)
    )


def _as_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _as_lists(matrix: np.ndarray) -> pa.Array:
    return arrays.as_lists(matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1))


def _as_rows(row_indices: np.ndarray, matrix: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"number": row_indices.astype(np.int32), "values": _as_lists(matrix)}
    )
