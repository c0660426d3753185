"""Pack the logistic regression design matrix into compact blocks that each pass reads without per-row conversion.

Task functions are closures over plain data, so executors need NumPy but not this package.
"""

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK_ROWS = 1 << 14

# A task buffers this many rows before splitting them into blocks by window.
GATHERED_ROWS = 8 * BLOCK_ROWS

# Adjacent categorical features share one code as long as a block has at most this many distinct value combinations.
BUNDLE_SIZE = 256


def build_design_blocks(df: DataFrame, n_numeric: int) -> DataFrame:
    """Pack rows of a window, a label, `n_numeric` numeric columns and ascending one-hot indices into blocks.

    Each `block` holds rows from one window as (window, labels, numeric, bundles). Each numeric column and bundle of
    categorical features is dictionary-encoded as (distinct values, per-row codes). A code usually takes one byte.
    """
    block_rows = BLOCK_ROWS
    buffer_rows = GATHERED_ROWS
    bundle_size = BUNDLE_SIZE

    def dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        encoded = pa.array(values).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        return distinct, encoded.indices.to_numpy().astype(
            np.min_scalar_type(len(distinct) - 1)
        )

    def bundle_features(
        features: list[np.ndarray],
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        bundles = []
        for categories, codes in (
            dictionary_encode(feature.astype(np.int64)) for feature in features
        ):
            if bundles:
                bundle_categories, bundle_codes = bundles[-1]
                pairs, joint_codes = dictionary_encode(
                    bundle_codes.astype(np.int64) * len(categories) + codes
                )
                if len(pairs) <= bundle_size:
                    previous_codes, new_codes = np.divmod(pairs, len(categories))
                    bundles[-1] = (
                        np.vstack(
                            [
                                bundle_categories[:, previous_codes],
                                categories[new_codes],
                            ]
                        ),
                        joint_codes,
                    )
                    continue
            bundles.append((categories[None], codes))
        return bundles

    def build_blocks(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, labels, *columns = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        for window in np.unique(windows):
            row_indices = np.flatnonzero(windows == window)
            for block_indices in np.array_split(
                row_indices, -(-len(row_indices) // block_rows)
            ):
                block_columns = [column.take(block_indices) for column in columns]
                numeric = list(map(dictionary_encode, block_columns[:n_numeric]))
                bundles = bundle_features(block_columns[n_numeric:])
                block = pickle.dumps(
                    (window, labels[block_indices].astype(np.int8), numeric, bundles)
                )
                yield pa.record_batch({"block": [block]})

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= buffer_rows:
                yield from build_blocks(buffer)
                buffer = []
        if buffer:
            yield from build_blocks(buffer)

    return df.mapInArrow(pack_partition, "block binary")
