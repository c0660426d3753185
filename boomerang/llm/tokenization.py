"""Tokenize documents and split them into pieces that fit in a training sequence."""

import json
import os
from collections.abc import Callable
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline
from tokenizers import Tokenizer

from boomerang.errors import MissingInputError
from boomerang.llm import arrays
from boomerang.llm.frames import text_udf, sanitized_text

ID_TYPE = np.dtype("<u4")
PIECES_SCHEMA = "array<struct<piece: int, start: long, length: long, ids: binary>>"
# Each Python worker caches token ids for up to this many words, using about 40 MB.
MAX_CACHED_WORDS = 600_000
MAX_CACHED_WORD_BYTES = 40
SLOT_BITS = 22
# Uncached words are passed to the tokenizer in chunks of this many bytes.
TOKENIZER_CHUNK_BYTES = 1 << 13


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    path = Path(directory or os.environ.get("TOKENIZER_DIR", ""), name)
    if not path.is_file():
        raise MissingInputError(
            f"There is no tokenizer at {path}. Pass its folder or set TOKENIZER_DIR."
        )
    return str(path)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and split only documents that exceed `capacity` tokens.

    Returns one row per piece: `doc_id`, a zero-based `piece` index, `start` and `length` in tokens, and `ids` as
    little-endian uint32 values. Every piece except a document's first has exactly `capacity` tokens. The tokenizer
    is a JSON file in the `tokenizers` library format, read on the driver and broadcast to the executors.

    Null or empty text produces the single token `end_id`. Duplicate rows and rows with duplicate or null ids each
    get their own pieces. Other columns are ignored, and empty input returns an empty result.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    tokenize_udf = text_udf(
        partial(
            _tokenize_batch, definition=definition, capacity=capacity, end_id=end_id
        ),
        PIECES_SCHEMA,
        1 << 20,
    )
    return docs.select("doc_id", inline(tokenize_udf(sanitized_text())))


class _ByteStringPool:
    """Indexed byte strings stored in a single resizable buffer. Index 0 is the empty string."""

    def __init__(self, max_index: int):
        self._offsets = np.zeros(max_index + 2, np.int32)
        self._data = bytearray()

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return the strings at the given indices."""
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(
            pa.binary(), indices.max(initial=0) + 1, buffers
        ).take(indices)

    def replace_from(self, start: int, strings: pa.Array) -> None:
        """Replace all entries from index `start` onward with `strings`."""
        data, offsets = arrays.flat_bytes(strings)
        self._data[self._offsets[start] :] = data.tobytes()
        self._offsets[start : start + len(offsets)] = self._offsets[start] + offsets


class WordCache:
    """Direct-mapped cache from words to token ids, backed by flat arrays. Collisions keep the existing entry."""

    def __init__(self, max_words: int = MAX_CACHED_WORDS, slot_bits: int = SLOT_BITS):
        self._max_words = max_words
        self._shift = np.uint64(64 - slot_bits)
        # Free slots point to the empty string, which has no token ids.
        self._entry_of_slot = np.zeros(1 << slot_bits, np.int32)
        self._words = _ByteStringPool(max_words)
        self._ids = _ByteStringPool(max_words)
        self._size = 0

    def ids_of(
        self, words: pa.Array, tokenize: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return each word's token ids, using the cache on an exact match and calling `tokenize` on a miss."""
        slots = _hash_words(words) >> self._shift
        entries = self._entry_of_slot[slots]
        is_miss = pc.not_equal(self._words.take(entries), words)
        misses = words.filter(is_miss)
        new_ids = pa.chunked_array(
            [
                tokenize(misses[chunk])
                for chunk in arrays.chunk_slices(misses, TOKENIZER_CHUNK_BYTES)
            ],
            pa.binary(),
        )
        ids = pc.replace_with_mask(
            self._ids.take(entries), is_miss, new_ids.combine_chunks()
        )
        is_cacheable = (entries == 0) & (
            pc.binary_length(words).to_numpy() <= MAX_CACHED_WORD_BYTES
        )
        to_insert = np.flatnonzero(is_cacheable)[: self._make_room()]
        self._entry_of_slot[slots[to_insert]] = (
            self._size + 1 + np.arange(len(to_insert))
        )
        self._words.replace_from(self._size + 1, words.take(to_insert))
        self._ids.replace_from(self._size + 1, ids.take(to_insert))
        self._size += len(to_insert)
        return ids

    def _make_room(self) -> int:
        """Evict entries if the cache is full, and return the remaining capacity.

        The newest quarter is evicted, since frequent words tend to be inserted first.
        """
        if self._size == self._max_words:
            self._size = self._max_words * 3 // 4
            self._entry_of_slot[self._entry_of_slot > self._size] = 0
        return self._max_words - self._size


class WordEncoder:
    """Tokenizer wrapper that produces identical token ids but only tokenizes uncached words.

    In a byte-level tokenizer, a token never extends from a visible character into a space, or from a letter into
    punctuation, so texts can be split at those boundaries. With any other tokenizer, each text is treated as one word.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory = WordCache()

        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        self._cuts_words = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
            and not any(set(token["content"]) & set(" .,") for token in added_tokens)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the row offsets."""
        data, offsets = arrays.flat_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_words:
            is_boundary[3:-1] = _starts_word(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = arrays.as_binary(data, boundaries).dictionary_encode()
        encoded = self._memory.ids_of(words.dictionary, self._tokenize)
        ids, id_offsets = arrays.flat_bytes(encoded.take(words.indices))
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(boundaries, offsets)] // ID_TYPE.itemsize,
        )

    def _tokenize(self, words: pa.Array) -> pa.Array:
        """Tokenize each word independently and return its token ids."""
        strings = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return arrays.as_binary(
            np.array(encoding.ids, ID_TYPE).view(np.uint8), offsets * ID_TYPE.itemsize
        )


def _hash_words(words: pa.Array) -> np.ndarray:
    """Compute a uint64 hash of each word by summing the hashes of its (position, byte) pairs."""
    data, offsets = arrays.flat_bytes(words)
    positions = arrays.concat_ranges(np.ones(len(words), np.int64), np.diff(offsets))
    byte_hashes = arrays.mix64((256 * positions + data).view(np.uint64))
    return arrays.sum_per_row(byte_hashes.view(np.int64), offsets).view(np.uint64)


def _starts_word(data: np.ndarray) -> np.ndarray:
    """Return a mask over `data[3:]` of the bytes that are guaranteed to start a token."""
    prev3 = data[:-3]
    prev2 = data[1:-2]
    prev1 = data[2:-1]
    current = data[3:]
    # Non-ASCII whitespace starts with one of these UTF-8 lead bytes.
    maybe_space = (
        (prev1 <= 0x20) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    after_letter = ((prev1 | 0x20) >= ord("a")) & ((prev1 | 0x20) <= ord("z"))
    return ((current == ord(" ")) & ~maybe_space) | (
        ((current == ord(".")) | (current == ord(","))) & after_letter
    )


@cache
def _get_encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def _tokenize_batch(
    texts: pa.Array, definition: Broadcast, capacity: int, end_id: int
) -> pa.Array:
    ids, offsets = _get_encoder(definition.value).encode(texts)
    ids = np.insert(ids, offsets[1:], end_id)
    n_tokens = np.diff(offsets) + 1
    n_pieces = -(-n_tokens // capacity)
    piece_idx = arrays.concat_ranges(np.zeros_like(n_pieces), n_pieces)
    ends = (
        np.repeat(n_tokens - (n_pieces - 1) * capacity, n_pieces) + piece_idx * capacity
    )
    lengths = np.minimum(ends, capacity)
    packed = arrays.as_binary(
        ids.view(np.uint8), arrays.lengths_to_offsets(lengths) * ID_TYPE.itemsize
    )
    pieces = arrays.as_structs(
        piece=piece_idx.astype(np.int32),
        start=ends - lengths,
        length=lengths,
        ids=packed,
    )
    return arrays.as_lists(pieces, arrays.lengths_to_offsets(n_pieces))
