"""b-bit MinHash sketches of word shingles (Li and König, 2010) for estimating text similarity.

The probability that two sets have the same minimum hash equals their Jaccard similarity. LSH bands over the full
MinHash values generate candidate pairs. Signatures store only the low bits of each value, so they are compact
enough to compare by popcount. The resulting estimate is corrected for random collisions.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from boomerang.errors import ModelError
from boomerang.llm import arrays
from boomerang.settings import SEED

SKETCH_SCHEMA = "size long, digest binary, signature binary, bands array<long>"
# Hash functions are applied in batches that produce about this many values, so each batch fits in the CPU cache.
MAX_VALUES_PER_SLICE = 1 << 17


@dataclass(frozen=True)
class MinHashScheme:
    """MinHash LSH scheme for near-duplicate detection.

    Texts are near-duplicates if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least
    `min_percent` percent.

    With the defaults, a pair at exactly 80% similarity shares no band with probability 2e-9, and is underestimated
    by more than `deviations` standard errors with probability 2e-9. Both drop sharply at higher similarity.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_hashes: int = 256
    band_rows: int = 5
    bits: int = 2
    deviations: float = 6.5

    def __post_init__(self):
        if (
            self.n_hashes % 64
            or not 1 <= self.bits <= 32
            or not 1 <= self.band_rows <= self.n_hashes
        ):
            raise ModelError(
                "MinHash needs a multiple of 64 hashes, 1 to 32 bits of each, and at least one band."
            )
        if not 1 <= self.min_percent <= 100 or self.shingle_words < 1:
            raise ModelError(
                "The similarity must be from 1 to 100 percent, and a shingle at least one word."
            )

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle set `size` and `digest`, packed `signature`, and LSH band keys (`bands`)."""
        shingles, offsets = hash_shingles(texts, self.shingle_words)
        min_hashes = self._minima(shingles, offsets)
        # Multiplicative hashes are ordered by their high bits. Mix those into the low bits to avoid bias.
        low_bits = arrays.mix64(min_hashes.astype(np.uint64)) >> np.uint64(32)
        planes = [
            np.packbits((low_bits >> np.uint64(bit)).astype(np.uint8) & 1, axis=1)
            for bit in range(self.bits)
        ]
        signatures = np.hstack(planes)
        row_bounds = np.arange(len(texts) + 1)

        n_bands = self.n_hashes // self.band_rows
        band_keys = np.tile(np.arange(n_bands, dtype=np.uint64), (len(texts), 1))
        for row in range(self.band_rows):
            band_keys = (
                arrays.mix64(~band_keys)
                + min_hashes[:, row * n_bands : (row + 1) * n_bands]
            )
        return arrays.as_structs(
            size=np.diff(offsets),
            digest=pa.array(
                map(xxh3_128_digest, np.split(shingles, offsets[1:-1])), pa.binary()
            ),
            signature=arrays.as_binary(
                signatures.ravel(), signatures.shape[1] * row_bounds
            ),
            bands=arrays.as_lists(
                band_keys.view(np.int64).ravel(), n_bands * row_bounds
            ),
        )

    def unpack(self, signatures: pa.Array) -> np.ndarray:
        """Unpack signatures into 64-bit words, indexed by text and bit plane."""
        return (
            arrays.flat_bytes(signatures)[0]
            .copy()
            .view(np.uint64)
            .reshape(len(signatures), self.bits, -1)
        )

    def estimate(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity to each candidate from the b-bit match rate, corrected for random collisions."""
        n_mismatches = np.bitwise_count(
            np.bitwise_or.reduce(candidates ^ signature, axis=-2)
        ).sum(axis=-1)
        return 1 - n_mismatches / self.n_hashes / (1 - 0.5**self.bits)

    @property
    def least_estimate(self) -> float:
        """Minimum estimated similarity for a candidate pair to proceed to verification."""
        threshold = self.min_percent / 100
        p_no_collision = 1 - 0.5**self.bits
        p_mismatch = (1 - threshold) * p_no_collision
        return (
            threshold
            - self.deviations
            * sqrt(p_mismatch * (1 - p_mismatch) / self.n_hashes)
            / p_no_collision
        )

    def _minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        has_shingles = np.diff(offsets) > 0
        seeds = arrays.mix64(np.arange(SEED, SEED + self.n_hashes, dtype=np.uint64))
        multipliers = (seeds >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)
        starts = offsets[:-1][has_shingles]
        batch_size = MAX_VALUES_PER_SLICE // (len(values) + 1) + 1
        batches = (
            multipliers[i : i + batch_size] * values
            for i in range(0, self.n_hashes, batch_size)
        )
        min_hashes = np.zeros((len(has_shingles), self.n_hashes), np.uint32)
        min_hashes[has_shingles] = np.vstack(
            [np.minimum.reduceat(batch, starts, axis=1) for batch in batches]
        ).T
        return min_hashes


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, along with the row offsets."""
    return _build_shingle_sets(
        texts,
        width,
        arrays.word_hashes,
        lambda words: arrays.window_hashes(words, width),
    )


def index_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the same sets as `hash_shingles`, encoded as integer IDs that are collision-free within this batch."""

    def index_windows(words: np.ndarray) -> np.ndarray:
        return arrays.reduce_windows(
            words, width, lambda left, right: arrays.class_numbers((left << 32) + right)
        )

    return _build_shingle_sets(
        texts, width, lambda words: arrays.class_numbers(words) + 1, index_windows
    )


def _build_shingle_sets(
    texts: pa.Array, width: int, encode_words: Callable, encode_windows: Callable
) -> tuple[np.ndarray, np.ndarray]:
    """Build each text's sorted set of shingles after ASCII lowercasing.

    Texts with at least one word but fewer than `width` are zero-padded to a single shingle.
    """
    word_lists = arrays.split_words(pc.ascii_lower(texts))
    word_offsets = arrays.list_offsets(word_lists)
    n_words = np.diff(word_offsets)
    pad_lengths = np.where(n_words > 0, np.maximum(width - n_words, 0), 0)
    words = np.insert(
        encode_words(word_lists.flatten()), np.repeat(word_offsets[1:], pad_lengths), 0
    )

    starts, offsets = arrays.window_starts(
        arrays.lengths_to_offsets(n_words + pad_lengths), width
    )
    shingles = encode_windows(words)[starts]
    for row_shingles in np.split(shingles, offsets[1:-1]):
        row_shingles.sort()
    is_first = arrays.run_starts(shingles)
    is_first[offsets[:-1][n_words > 0]] = True
    return shingles[is_first], arrays.lengths_to_offsets(
        arrays.count_per_row(is_first, offsets)
    )
