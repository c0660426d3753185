"""NumPy and Arrow helpers for work inside a task.

The texts of a batch are laid end to end as bytes or words. `offsets` says where each row begins, and has
one more entry for the end of the last.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Working arrays take some tens of bytes per byte of text. In chunks of this size they stay in the processor's cache.
CHUNK_BYTES = 1 << 16
CHUNK_ROWS = 1 << 12

# Odd multipliers with well-spread bits, from the SplitMix64 generator.
MULTIPLIERS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9))

BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1


def chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Cut rows into runs of at most `max_bytes` and `CHUNK_ROWS`. A longer text stays whole, in a run of its own."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        fitting = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        stop = min(max(fitting, start + 1), start + CHUNK_ROWS)
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of rows with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_offsets(lists: pa.Array) -> np.ndarray:
    """The offsets of Arrow lists within their flattened values. A null list is empty."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def as_lists(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Flat values as one Arrow list per row."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def as_structs(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Arrays of one length as the fields of an Arrow struct."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """The row of each flat position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def count_per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set in each row."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def sum_per_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each row's whole numbers."""
    return np.diff(lengths_to_offsets(values)[offsets])


def byte_histograms(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How often each row holds each of the 256 byte values."""
    n_rows = len(offsets) - 1
    cells = np.repeat(256 * np.arange(n_rows), np.diff(offsets)) + data
    return np.bincount(cells, minlength=256 * n_rows).reshape(n_rows, 256)


def bit_counts(planes: Iterable[np.ndarray], offsets: np.ndarray) -> np.ndarray:
    """How often each bit is set in each row, for values given as planes of bytes from the lowest up."""
    return np.hstack(
        [byte_histograms(plane, offsets) @ BITS_OF_BYTE for plane in planes]
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of `arange(start, start + length)` over all pairs."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Flags for the first of each run of equal values."""
    flags = np.ones(len(values), bool)
    flags[1:] = values[1:] != values[:-1]
    return flags


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and their offsets. Null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of `flat_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_words(texts: pa.Array) -> pa.ListArray:
    """The words of each text: runs of anything but spaces and the characters from tab to carriage return."""
    parts = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
    is_word = pc.binary_length(parts.flatten()).to_numpy() > 0
    return as_lists(
        parts.flatten().filter(is_word),
        lengths_to_offsets(count_per_row(is_word, list_offsets(parts))),
    )


def word_hashes(words: pa.Array) -> np.ndarray:
    """An unsigned 64-bit hash of each word."""
    encoded = words.cast(pa.binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    return hashes[encoded.indices.to_numpy()]


def class_numbers(values: pa.Array | np.ndarray) -> np.ndarray:
    """Number values from 0 in order of first appearance, so that equal values get equal numbers."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit numbers one to one."""
    mixed = values * MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(32)
    mixed *= MULTIPLIERS[1]
    return mixed


def reduce_windows(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each run of `width` values, by combining two windows that touch or overlap until they are wide enough."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def window_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each run of `width` symbols."""
    return mix64(
        reduce_windows(
            symbols.astype(np.uint64), width, lambda left, right: mix64(~left) + right
        )
    )


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The flat positions of the windows that lie within one row, and the rows' offsets among them."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return concat_ranges(offsets[:-1], counts), lengths_to_offsets(counts)


def span_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Flags for the positions below `size` that lie in any half-open span."""
    depth = np.zeros(size + 1, np.int32)
    np.add.at(depth, starts, np.int32(1))
    np.add.at(depth, ends, np.int32(-1))
    return np.cumsum(depth[:-1], dtype=np.int32) > 0
