"""Remove all occurrences of long repeated byte strings using a distributed suffix sort.

Shuffling each suffix with its own bytes would multiply the data size by the match length. Instead, the suffixes of
a segment (see `anchors`) are shuffled as one record, keyed by the leading bytes of the suffix at its anchor.
Segments are range-partitioned on sampled boundaries, each bucket sorts its suffixes with multikey quicksort, and
adjacent suffixes that compare equal are duplicates. When a boundary splits records with the same leading bytes, as
happens for very common passages, the suffixes on both sides are compared in a second pass.

The same sort runs over four-byte word hashes to report shared passages that are too short to remove.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from math import gcd
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    greatest,
    inline,
    lit,
    struct,
    substring,
    xxhash64,
)

from boomerang.llm import arrays
from boomerang.llm.anchors import (
    SPANS_TYPE,
    SymbolEncoder,
    merge_spans,
    shared_segments,
    with_spans,
)
from boomerang.llm.frames import (
    DOCUMENT_KEY,
    KeyedCorpus,
    fields,
    map_batches,
    stage,
    text_udf,
    unpack_row,
)
from boomerang.operators.joins import lookup
from boomerang.session import get_parallelism

# Shorter anchors also match common lines below the minimum length, while longer ones produce more segments.
ANCHOR_SHARE = 0.32
LEADING_BYTES = 16
# The quicksort compares this many bytes per step, in batches of keys sized to fit in the CPU cache.
KEY_BYTES = 200
KEY_BATCH_SIZE = 512
# A span with a null digest is a confirmed duplicate. Otherwise, another bucket must emit the same digest to confirm it.
MATCHES_SCHEMA = "id long, variant long, start long, end long, digest binary"


class _MatchSpec(NamedTuple):
    """Defines a match as `length` equal tokens of `unit` bytes each, as produced by the `tokens` encoder."""

    tokens: SymbolEncoder
    unit: int
    length: int


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 400,
    bucket_bytes: int = 1 << 20,
    report_words: int | None = None,
) -> DataFrame:
    """Remove every sequence of `min_bytes` UTF-8 bytes that also occurs elsewhere in the corpus.

    Adds `n_bytes`, `n_removed`, `removed_spans` (maximal half-open byte ranges) and `kept_bytes`, which is binary
    because a span may split a multi-byte character. All occurrences are removed, including the first. Matches may
    overlap but never cross documents. They are compared by bytes within a bucket and by SHA-256 across buckets.

    A passage of fifty short words is under the 400-byte default. If `report_words` is set, a second sort adds
    `n_repeated_words`: the number of input words in repeated sequences of that length, whether or not removed.

    Null text is treated as empty, and empty input returns an empty result. Texts are never truncated, and
    `bucket_bytes` affects only the data layout. Duplicate rows are treated as one document and get one result.
    Different texts with the same id, including a null id, are separate documents. Output columns overwrite input
    columns of the same name.
    """
    corpus = KeyedCorpus.of(docs)
    df = with_spans(
        corpus,
        _find_repeated_spans(
            corpus.documents, _MatchSpec(arrays.flat_bytes, 1, min_bytes), bucket_bytes
        ),
    )
    remove_udf = text_udf(
        _remove_byte_spans,
        f"n_bytes long, n_removed long, removed_spans {SPANS_TYPE}, kept_bytes binary",
    )
    output_columns = [fields(remove_udf("text", "spans"))]
    if report_words:
        word_spans = _find_repeated_spans(
            corpus.documents, _MatchSpec(_tokenize_words, 4, report_words), bucket_bytes
        )
        df = df.join(_count_covered_tokens(word_spans), DOCUMENT_KEY, "left")
        output_columns.append(expr("nvl(n_covered, 0) AS n_repeated_words"))
    return unpack_row(df, *output_columns)


def _find_repeated_spans(
    documents: DataFrame, match: _MatchSpec, bucket_bytes: int
) -> DataFrame:
    """Return the document key, `start` and `end` of token spans whose union is exactly the duplicated content."""
    # The trailing keys prevent skew by allowing duplicates of one segment to be split across partitions.
    sort_keys = ["leading", "anchor", xxhash64("bytes"), *DOCUMENT_KEY]
    partitioned = _build_candidate_segments(documents, match).repartitionByRange(
        get_parallelism(documents.sparkSession), *sort_keys
    )
    sort_fn = partial(_sort_buckets, match=match, bucket_bytes=bucket_bytes)
    matches = stage(
        map_batches(
            partitioned.sortWithinPartitions(*sort_keys), sort_fn, MATCHES_SCHEMA
        )
    )

    boundary_spans = matches.filter("digest IS NOT NULL")
    shared_digests = stage(boundary_spans.groupBy("digest").count().filter("count > 1"))
    return matches.filter("digest IS NULL").unionByName(
        lookup(boundary_spans, shared_digests, "digest", "left_semi")
    )


def _count_covered_tokens(spans: DataFrame) -> DataFrame:
    """Count the tokens covered by at least one span in each document, as `n_covered`."""
    preceding = (
        Window.partitionBy(*DOCUMENT_KEY)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_added = greatest(
        col("end") - greatest("start", F.max("end").over(preceding)), lit(0)
    )
    return stage(
        spans.withColumn("added", n_added)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sum("added").alias("n_covered"))
    )


def _tokenize_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = arrays.split_words(texts)
    return arrays.word_hashes(words.flatten()).astype(np.uint32), arrays.list_offsets(
        words
    )


def multikey_quicksort(
    data: np.ndarray, suffixes: np.ndarray, sizes: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of `data` by their first `length` bytes, within consecutive partitions of the given sizes.

    Returns the sort order and a mask of the sorted positions whose suffix ties with the previous one.

    Partitions are first split by leading bytes. Each is then partitioned three ways around a pivot key, and only
    the group equal to the pivot advances to the next key. Each step is vectorized over all unsorted partitions.
    """
    (order, sizes), ties = _sort_by_leading_bytes(
        data, suffixes, sizes, length
    ), np.zeros(len(suffixes), bool)
    width = min(KEY_BYTES, length)
    starts = arrays.lengths_to_offsets(sizes)[:-1]
    depths = np.zeros(len(sizes), np.int64)
    rng = np.random.default_rng(0)
    while True:
        tied = (sizes > 1) & (depths >= length)
        unsorted = (sizes > 1) & (depths < length)
        ties[arrays.concat_ranges(starts[tied] + 1, sizes[tied] - 1)] = True
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        if not len(sizes):
            return order, ties

        offsets = arrays.lengths_to_offsets(sizes)
        positions = arrays.concat_ranges(starts, sizes)
        partition_ids = arrays.row_indices(offsets)
        suffix_ids = order[positions]
        keys = suffixes[suffix_ids] + np.minimum(depths, length - width)[partition_ids]
        pivots = keys[offsets[:-1] + rng.integers(sizes)][partition_ids]
        subpartition_ids = (
            3 * partition_ids + 1 + _compare_bytes(data, keys, pivots, width)
        )
        order[positions] = suffix_ids[np.argsort(subpartition_ids, kind="stable")]

        split_sizes = np.bincount(subpartition_ids, minlength=3 * len(sizes)).reshape(
            -1, 3
        )
        starts = (
            starts[:, None] + np.cumsum(split_sizes, axis=1) - split_sizes
        ).ravel()
        sizes = split_sizes.ravel()
        depths = (depths[:, None] + [0, width, 0]).ravel()


def _compare_bytes(
    data: np.ndarray, starts: np.ndarray, other_starts: np.ndarray, width: int
) -> np.ndarray:
    """Compare the `width` bytes at each pair of offsets, up to eight bytes at a time, and return -1, 0 or 1."""
    key_view = np.ndarray(len(data) - width + 1, f"V{width}", data, strides=(1,))
    word_size = gcd(width, 8)
    first_mismatch = np.empty(len(starts), np.int64)
    for i in range(0, len(starts), KEY_BATCH_SIZE):
        left, right = (
            key_view[side[i : i + KEY_BATCH_SIZE]].view(f"u{word_size}")
            for side in (starts, other_starts)
        )
        first_mismatch[i : i + KEY_BATCH_SIZE] = (
            (left != right).reshape(-1, width // word_size).argmax(axis=1)
        )
    word_view = np.ndarray(
        len(data) - word_size + 1, f">u{word_size}", data, strides=(1,)
    )
    left, right = (
        word_view[side + word_size * first_mismatch] for side in (starts, other_starts)
    )
    return (left > right).astype(np.int8) - (left < right)


def _sort_by_leading_bytes(
    data: np.ndarray, suffixes: np.ndarray, sizes: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each partition by a prefix of up to four bytes. Return the order and the sizes of equal-prefix runs."""
    keys = arrays.row_indices(arrays.lengths_to_offsets(sizes))
    for depth in range(min(4, length)):
        keys = keys << 8 | data[depth:][suffixes]
    order = np.argsort(keys)
    return order, np.diff(
        np.flatnonzero(arrays.run_starts(keys[order])), append=len(order)
    )


def _build_candidate_segments(documents: DataFrame, match: _MatchSpec) -> DataFrame:
    """Build the segments that may contain duplicates.

    Returns the document key, `start`, `anchor`, the anchor's `leading` bytes and the full segment `bytes`.
    """
    anchor_tokens = max(round(ANCHOR_SHARE * match.length), 1)
    segments = shared_segments(documents, match.tokens, match.length, anchor_tokens)
    segment_list = collect_list(
        struct("start", "n_windows", "anchor", "anchor_at")
    ).alias("segments")
    joined = documents.join(
        stage(segments.groupBy(*DOCUMENT_KEY).agg(segment_list)), DOCUMENT_KEY
    )
    extract_udf = text_udf(
        partial(_extract_excerpts, match=match),
        "array<struct<start: int, anchor: long, anchor_at: int, bytes: binary>>",
    )
    leading = substring(
        "bytes",
        col("anchor_at") * match.unit + 1,
        min(LEADING_BYTES, anchor_tokens * match.unit),
    )
    excerpts = joined.select(*DOCUMENT_KEY, inline(extract_udf("text", "segments")))
    return stage(excerpts.withColumn("leading", leading).drop("anchor_at"))


def _extract_excerpts(
    texts: pa.Array, segments: pa.Array, match: _MatchSpec
) -> pa.Array:
    (data, text_offsets), offsets = match.tokens(texts), arrays.list_offsets(segments)
    starts, n_windows, anchors, anchor_at = (
        field.to_numpy() for field in segments.flatten().flatten()
    )
    sizes = n_windows + match.length - 1
    positions = arrays.concat_ranges(
        text_offsets[arrays.row_indices(offsets)] + starts, sizes
    )
    excerpts = arrays.as_binary(
        data[positions].view(np.uint8), match.unit * arrays.lengths_to_offsets(sizes)
    )
    structs = arrays.as_structs(
        start=starts, anchor=anchors, anchor_at=anchor_at, bytes=excerpts
    )
    return arrays.as_lists(structs, offsets)


def _sort_buckets(
    batches: Iterator[pa.RecordBatch], match: _MatchSpec, bucket_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in arrays.chunk_slices(batch["bytes"], bucket_bytes):
            bucket = _Bucket(batch[row_slice], match)
            yield bucket.repeated_spans()
            yield bucket.boundary_suffixes()


class _Bucket:
    """A contiguous range of segments sorted by leading bytes. Duplicate segments are stored once."""

    def __init__(self, rows: pa.RecordBatch, match: _MatchSpec):
        self.rows = rows
        self.length = match.length
        self.n_bytes = match.length * match.unit
        self.segment_of_row = arrays.class_numbers(rows["bytes"])
        _, self.first_row, self.copies = np.unique(
            self.segment_of_row, return_index=True, return_counts=True
        )
        self.data, self.offsets = arrays.flat_bytes(rows["bytes"].take(self.first_row))
        starts, self.suffix_offsets = arrays.window_starts(
            self.offsets // match.unit, match.length
        )
        self.suffixes = starts * match.unit
        self.segment_of_suffix = arrays.row_indices(self.suffix_offsets)
        self.anchors = rows["anchor"].to_numpy()[self.first_row]

    def repeated_spans(self) -> pa.RecordBatch:
        """Return the span of each row's duplicates in this bucket. They are contiguous, so one span covers them."""
        repeated = np.flatnonzero(self._is_repeated())
        bounds = np.searchsorted(repeated, self.suffix_offsets)
        rows = np.flatnonzero(np.diff(bounds)[self.segment_of_row])
        segments = self.segment_of_row[rows]
        return self._spans(
            rows,
            repeated[bounds[segments]],
            repeated[bounds[segments + 1] - 1],
            [None] * len(rows),
        )

    def boundary_suffixes(self) -> pa.RecordBatch:
        """Return the distinct suffixes and digests for the first and last anchors, which other buckets may share."""
        at_boundary = np.isin(self.anchors, self.anchors[[0, -1]])
        suffix_ids = np.flatnonzero(at_boundary[self.segment_of_suffix])
        data = self.data.tobytes()
        digests = (
            hashlib.sha256(data[i : i + self.n_bytes]).digest()
            for i in self.suffixes[suffix_ids].tolist()
        )
        by_digest = dict(zip(digests, suffix_ids.tolist()))
        suffix_ids = np.fromiter(by_digest.values(), np.int64)
        return self._spans(
            self.first_row[self.segment_of_suffix[suffix_ids]],
            suffix_ids,
            suffix_ids,
            list(by_digest),
        )

    def _is_repeated(self) -> np.ndarray:
        """Flag suffixes that tie with another. Sorting is skipped for anchors whose segments are all duplicated."""
        is_repeated = (self.copies > 1)[self.segment_of_suffix]
        first_segments = np.flatnonzero(arrays.run_starts(self.anchors))
        needs_sort = np.minimum.reduceat(self.copies, first_segments) == 1
        starts = self.suffix_offsets[first_segments]
        sizes = np.diff(starts, append=len(self.suffixes))[needs_sort]
        suffix_ids = arrays.concat_ranges(starts[needs_sort], sizes)
        order, ties = multikey_quicksort(
            self.data, self.suffixes[suffix_ids], sizes, self.n_bytes
        )
        is_repeated[suffix_ids[order[ties | np.roll(ties, -1)]]] = True
        return is_repeated

    def _spans(
        self, rows: np.ndarray, first: np.ndarray, last: np.ndarray, digests: list
    ) -> pa.RecordBatch:
        """Build a document-relative span for each row, from suffix `first` to the end of the window at `last`."""
        selected = self.rows.select([*DOCUMENT_KEY, "start"]).take(rows)
        shift = (
            selected["start"].to_numpy()
            - self.suffix_offsets[self.segment_of_row[rows]]
        )
        spans = {
            "start": shift + first,
            "end": shift + last + self.length,
            "digest": pa.array(digests, pa.binary()),
        }
        return pa.record_batch({name: selected[name] for name in DOCUMENT_KEY} | spans)


def _remove_byte_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = arrays.flat_bytes(texts)
    is_removed, merged_spans = merge_spans(spans, offsets)
    n_bytes = np.diff(offsets)
    n_removed = arrays.count_per_row(is_removed, offsets)
    kept_bytes = arrays.as_binary(
        data[~is_removed], arrays.lengths_to_offsets(n_bytes - n_removed)
    )
    return arrays.as_structs(
        n_bytes=n_bytes,
        n_removed=n_removed,
        removed_spans=merged_spans,
        kept_bytes=kept_bytes,
    )
