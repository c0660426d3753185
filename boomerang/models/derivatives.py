"""Compute the total logistic loss, gradients and Hessians of multiple models in a single pass over the data.

Each row contributes only to the entries for its own numeric features and categories, so two categories have an
entry only if they co-occur. These sparse Hessians can still exceed one machine's memory, so they stay in a DataFrame
and Hessian-vector products run in Spark. Only the gradients, the diagonals and a fixed-size block are collected,
keeping driver memory linear in the number of weights. If few entries lie outside that block, they are collected too:
larger datasets need more products per step, and each product would otherwise be a Spark job.

Task functions are closures over plain arrays, so executors need NumPy but not this package.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from boomerang.session import materialize

# A task flushes its partial sums once it has accumulated this many.
TASK_SUMS = 1 << 22

# Rows per chunk, sized so that all pairwise products of numeric features fit in the CPU cache.
ROWS_PER_PRODUCT = 256

# With at least this many models, it is cheaper to compute the pairwise products once and reuse them.
MODELS_SHARING_PRODUCTS = 10

# A product of this many factors, each at most 2, cannot overflow.
FACTORS_PER_LOGARITHM = 512

# Collect up to this many entries outside the head block, if multiplying by them is cheaper than inverting the block.
MAX_COLLECTED_ENTRIES = 1 << 20

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Derivatives:
    """Losses, gradients and Hessians for a set of models.

    `gradients` and `diagonals` have one column per model. `head_blocks` holds each Hessian's submatrix for the
    indices in `head`. `rest` holds the `row`, `column`, `model` and `value` of all other entries below the diagonal,
    or is None if `head` covers every column. It is an Arrow table if it was small enough to collect.
    """

    losses: np.ndarray
    gradients: np.ndarray
    diagonals: np.ndarray
    head: np.ndarray
    head_blocks: np.ndarray
    rest: DataFrame | pa.Table | None

    def hessians_times(self, vectors: np.ndarray) -> np.ndarray:
        """Multiply each model's Hessian by the corresponding column of `vectors`."""
        products = self.diagonals * vectors
        products[self.head] = np.einsum(
            "mij,jm->im", self.head_blocks, vectors[self.head]
        )
        return (
            products
            if self.rest is None
            else products + _symmetric_product(self.rest, vectors)
        )


def sum_derivatives(
    design: DataFrame, weights: np.ndarray, windows: np.ndarray, head: np.ndarray
) -> Derivatives:
    """Compute the derivatives at `weights` (one column per model), using rows up to each model's training window.

    `design` is the output of `build_design_blocks`. Its first numeric column is the intercept, 1 in every row.
    """
    n_weights, n_models = weights.shape
    partial_sums_df = design.mapInArrow(
        _make_derivative_aggregator(weights, windows), "cell long, value double"
    )
    entries_df = (
        partial_sums_df.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .selectExpr(
            f"cell div {n_models * (n_weights + 1)} AS row",
            f"cell div {n_models} % {n_weights + 1} AS column",
            f"cell % {n_models} AS model",
            "value",
        )
    )
    remaining_entries = None
    if len(head) < n_weights:
        in_head = col("row").isin(head.tolist()) & col("column").isin(head.tolist())
        materialized_df = materialize(entries_df)
        should_collect = in_head | expr(f"row IN (column, {n_weights})")
        entries_df, remaining_entries = materialized_df.filter(
            should_collect
        ), materialized_df.filter(~should_collect)
        if remaining_entries.count() <= min(MAX_COLLECTED_ENTRIES, len(head) ** 3):
            remaining_entries = remaining_entries.toArrow()
    rows, columns, models, values = (
        column.to_numpy() for column in entries_df.toArrow().columns
    )

    last_row, diagonals = np.zeros((2, n_weights + 1, n_models))
    for target, mask in ((last_row, rows == n_weights), (diagonals, rows == columns)):
        target[columns[mask], models[mask]] = values[mask]
    # Entries outside the head block map to a padding row and column, which are then dropped.
    head_index = np.full(n_weights + 1, -1)
    blocks = np.zeros((n_models, len(head) + 1, len(head) + 1))
    head_index[head] = np.arange(len(head))
    blocks[models, head_index[rows], head_index[columns]] = blocks[
        models, head_index[columns], head_index[rows]
    ] = values
    return Derivatives(
        last_row[-1],
        last_row[:-1],
        diagonals[:-1],
        head,
        blocks[:, :-1, :-1],
        remaining_entries,
    )


def _make_derivative_aggregator(
    weights: np.ndarray, windows: np.ndarray
) -> Callable[[Batches], Batches]:
    """Build a function that sums the Hessians' lower triangles. An extra row holds the gradients, then the losses."""
    n_weights = len(weights)
    stride = len(weights) + 1
    flush_threshold = TASK_SUMS
    rows_per_product = ROWS_PER_PRODUCT
    models_sharing_products = MODELS_SHARING_PRODUCTS
    factors_per_logarithm = FACTORS_PER_LOGARITHM

    def sum_by_key(
        keys: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        encoded = pa.array(keys).dictionary_encode()
        group_ids = encoded.indices.to_numpy().astype(np.intp)
        return encoded.dictionary.to_numpy(), np.array(
            [np.bincount(group_ids, model_values) for model_values in values]
        )

    def merge_sums(
        entries: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        return sum_by_key(*map(np.hstack, zip(*entries)))

    def compute_entries(
        active_weights: np.ndarray,
        labels: np.ndarray,
        encoded_numeric: list,
        bundles: list,
    ) -> Iterator[tuple]:
        """Yield entry keys and their sums for one block. Like `active_weights`, the sums have one row per model."""
        numeric = np.array([values.take(codes) for values, codes in encoded_numeric])
        numeric_indices = np.arange(len(encoded_numeric))
        codes = [bundle_codes.astype(np.intp) for _, bundle_codes in bundles]
        residuals = active_weights[:, numeric_indices] @ numeric
        curvatures = np.empty((len(active_weights), len(labels)))
        losses = np.empty((len(active_weights), 1))
        chunk_starts = np.arange(0, len(labels), factors_per_logarithm)
        # Process one model at a time so that its arrays stay in the CPU cache.
        for model, log_odds in enumerate(residuals):
            for (bundle_categories, _), bundle_codes in zip(bundles, codes):
                log_odds += (
                    active_weights[model, bundle_categories]
                    .sum(axis=0)
                    .take(bundle_codes)
                )
            # Compute the odds and probability of the less likely outcome.
            odds = np.exp(-np.abs(log_odds))
            factors = 1 + odds
            probability = odds / factors
            class_error = np.subtract(~np.signbit(log_odds), labels, dtype=float)
            losses[model] = (
                np.log(np.multiply.reduceat(factors, chunk_starts)).sum()
                + (class_error * log_odds).sum()
            )
            residuals[model], curvatures[model] = (
                class_error - np.copysign(probability, log_odds),
                probability / factors,
            )

        yield np.array([n_weights * stride + n_weights]), losses
        yield n_weights * stride + numeric_indices, residuals @ numeric.T
        rows, columns = np.tril_indices(len(numeric_indices))
        split_points = range(rows_per_product, len(labels), rows_per_product)
        chunks = zip(
            np.hsplit(curvatures, split_points), np.hsplit(numeric, split_points)
        )
        if len(active_weights) < models_sharing_products:
            numeric_hessians = sum(
                (curvature[:, None] * chunk) @ chunk.T for curvature, chunk in chunks
            )[:, rows, columns]
        else:
            numeric_hessians = sum(
                curvature @ (chunk[rows] * chunk[columns]).T
                for curvature, chunk in chunks
            )
        yield rows * stride + columns, numeric_hessians

        row_major = numeric.T.copy(), curvatures.T.copy()
        for bundle_index, (bundle_categories, compact_codes) in enumerate(bundles):
            groups = np.split(
                np.argsort(compact_codes, kind="stable"),
                np.bincount(codes[bundle_index]).cumsum()[:-1],
            )
            cross_terms = np.hstack(
                [
                    row_major[1].take(group, 0).T @ row_major[0].take(group, 0)
                    for group in groups
                ]
            )
            gradients = np.array(
                [
                    np.bincount(codes[bundle_index], model_residuals)
                    for model_residuals in residuals
                ]
            )
            for count, categories in enumerate(bundle_categories, start=1):
                yield n_weights * stride + categories, gradients
                yield sum_by_key(
                    (categories[:, None] * stride + numeric_indices).ravel(),
                    cross_terms,
                )
                for other_categories in bundle_categories[:count]:
                    yield categories * stride + other_categories, cross_terms[
                        :, :: len(numeric_indices)
                    ]
            for (previous_categories, _), previous_codes in zip(
                bundles[:bundle_index], codes
            ):
                pairs, sums = sum_by_key(
                    previous_codes * len(groups) + codes[bundle_index], curvatures
                )
                for other_categories in previous_categories:
                    keys, reduced_sums = sum_by_key(
                        pairs % len(groups) * stride
                        + other_categories[pairs // len(groups)],
                        sums,
                    )
                    for categories in bundle_categories:
                        yield categories[
                            keys // stride
                        ] * stride + keys % stride, reduced_sums

    def sum_block(block: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        window, *block_data = pickle.loads(block)
        is_active = window <= windows
        if is_active.any():
            keys, values = merge_sums(
                list(compute_entries(weights.T[is_active], *block_data))
            )
            all_model_values = np.zeros((len(windows), len(keys)))
            all_model_values[is_active] = values
            yield keys, all_model_values

    def to_record_batch(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        cells = keys * len(windows) + np.arange(len(windows))[:, None]
        return pa.record_batch({"cell": cells.ravel(), "value": values.ravel()})

    def sum_partition(batches: Batches) -> Batches:
        totals = []
        for sums in (
            sums
            for batch in batches
            for block in batch["block"]
            for sums in sum_block(block.as_py())
        ):
            totals = [merge_sums([*totals, sums])]
            if totals[0][1].size >= flush_threshold:
                yield to_record_batch(*totals.pop())
        yield from (to_record_batch(*sums) for sums in totals)

    return sum_partition


def _symmetric_product(
    entries: DataFrame | pa.Table, vectors: np.ndarray
) -> np.ndarray:
    """Multiply symmetric matrices, given as their entries below the diagonal, by `vectors`.

    Runs on the driver for an Arrow table and on the executors for a DataFrame.
    """

    def multiply_batches(
        batches: Iterable[pa.RecordBatch], factors: np.ndarray
    ) -> np.ndarray:
        products = np.zeros(factors.size)
        n_models = factors.shape[1]
        for batch in batches:
            rows, columns, models, values = (
                column.to_numpy() for column in batch.columns
            )
            row_cells = rows * n_models + models
            column_cells = columns * n_models + models
            np.add.at(products, row_cells, values * factors.take(column_cells))
            np.add.at(products, column_cells, values * factors.take(row_cells))
        return products

    if isinstance(entries, pa.Table):
        return multiply_batches(entries.to_batches(), vectors).reshape(vectors.shape)
    broadcast_vectors = entries.sparkSession.sparkContext.broadcast(vectors)

    def multiply_partition(batches: Batches) -> Batches:
        products = multiply_batches(batches, broadcast_vectors.value)
        cells = np.flatnonzero(products)
        yield pa.record_batch({"cell": cells, "value": products[cells]})

    try:
        sums = (
            entries.mapInArrow(multiply_partition, "cell long, value double")
            .groupBy("cell")
            .sum("value")
            .toArrow()
        )
    finally:
        broadcast_vectors.destroy()
    return np.bincount(
        *(column.to_numpy() for column in sums.columns), vectors.size
    ).reshape(vectors.shape)
