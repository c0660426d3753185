"""Find candidate duplicate spans in a corpus without shuffling its text, and merge spans for removal.

A window is a fixed-width sequence of symbols (words or bytes). Its anchor (minimizer) is the smallest hash of
the shorter n-grams inside it, so equal windows have equal anchors. Adjacent windows usually share an anchor and
form a segment. A window can only be a duplicate if its anchor is, so segments with unique anchors can be pruned.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, inline, struct

from boomerang.llm import arrays
from boomerang.llm.frames import DOCUMENT_KEY, KeyedCorpus, stage, text_udf
from boomerang.operators.joins import lookup

SEGMENTS_TYPE = "array<struct<anchor: long, start: int, n_windows: int, anchor_at: int, n_anchors: int>>"
SPANS_TYPE = "array<struct<start: long, end: long>>"

# Encodes texts as a flat symbol array and row offsets.
SymbolEncoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def shared_segments(
    documents_df: DataFrame, encoder: SymbolEncoder, width: int, ngram_size: int
) -> DataFrame:
    """Return the segments whose anchor occurs more than once.

    Output columns are the document key, `anchor`, `start`, `n_windows` and `anchor_at`. Positions are measured
    in symbols: `start` is relative to the text, and `anchor_at` is relative to the segment.
    """
    segment_udf = text_udf(
        lambda texts: split_segments(*encoder(texts), width, ngram_size), SEGMENTS_TYPE
    )
    segments_df = stage(documents_df.select(*DOCUMENT_KEY, inline(segment_udf("text"))))
    anchor_counts_df = segments_df.groupBy("anchor").agg(
        F.sum("n_anchors").alias("n_anchors")
    )
    duplicate_anchors_df = stage(
        anchor_counts_df.filter("n_anchors > 1").select("anchor")
    )
    return lookup(
        segments_df.drop("n_anchors"), duplicate_anchors_df, "anchor", "left_semi"
    )


def split_segments(
    symbols: np.ndarray, offsets: np.ndarray, width: int, ngram_size: int
) -> pa.ListArray:
    """Split each row into segments of at most `width` windows. Every window belongs to exactly one segment."""
    ngrams_per_window = width - ngram_size + 1
    hashes = arrays.window_hashes(symbols, ngram_size).view(np.int64)
    positions, window_offsets = arrays.window_starts(offsets, width)
    anchors = arrays.reduce_windows(hashes, ngrams_per_window, np.minimum)[positions]

    run_bounds = np.union1d(np.flatnonzero(arrays.run_starts(anchors)), window_offsets)
    n_splits = -(-np.diff(run_bounds) // width)
    first_windows = np.repeat(run_bounds[:-1], n_splits) + width * arrays.concat_ranges(
        np.zeros_like(n_splits), n_splits
    )
    n_windows = np.diff(first_windows, append=len(anchors))
    starts = positions[first_windows]
    anchors = anchors[first_windows]

    n_ngrams = n_windows + ngrams_per_window - 1
    ngram_offsets = arrays.lengths_to_offsets(n_ngrams)
    anchor_matches = np.flatnonzero(
        hashes[arrays.concat_ranges(starts, n_ngrams)] == np.repeat(anchors, n_ngrams)
    )
    match_offsets = np.searchsorted(anchor_matches, ngram_offsets)

    segment_offsets = np.searchsorted(first_windows, window_offsets)
    segments = arrays.as_structs(
        anchor=anchors,
        start=(starts - offsets[arrays.row_indices(segment_offsets)]).astype(np.int32),
        n_windows=n_windows.astype(np.int32),
        anchor_at=(anchor_matches[match_offsets[:-1]] - ngram_offsets[:-1]).astype(
            np.int32
        ),
        n_anchors=np.diff(match_offsets).astype(np.int32),
    )
    return arrays.as_lists(segments, segment_offsets)


def with_spans(corpus: KeyedCorpus, spans_df: DataFrame) -> DataFrame:
    """Left-join each document's `spans` array onto the corpus rows. Documents without spans get null."""
    grouped_df = spans_df.groupBy(*DOCUMENT_KEY).agg(
        collect_list(struct("start", "end")).cast(SPANS_TYPE).alias("spans")
    )
    return corpus.rows.join(stage(grouped_df), DOCUMENT_KEY, "left")


def merge_spans(
    spans: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, pa.ListArray]:
    """Merge overlapping or adjacent spans. Return a flat mask of covered positions and the merged spans per row."""
    row_starts = offsets[arrays.row_indices(arrays.list_offsets(spans))]
    starts, ends = (
        row_starts + field.to_numpy() for field in spans.flatten().flatten()
    )
    mask = arrays.span_mask(offsets[-1], starts, ends)

    boundaries = np.union1d(np.flatnonzero(arrays.run_starts(mask)), offsets)
    is_covered = mask[boundaries[:-1]]
    starts = boundaries[:-1][is_covered]
    ends = boundaries[1:][is_covered]
    run_offsets = np.searchsorted(starts, offsets)
    row_starts = offsets[arrays.row_indices(run_offsets)]
    return mask, arrays.as_lists(
        arrays.as_structs(start=starts - row_starts, end=ends - row_starts), run_offsets
    )
