"""Substring deduplication using relative Lempel-Ziv parsing, keeping the first occurrence of each passage.

The corpus serves as its own reference. Regions that may contain duplicates are split into blocks, and an index
maps each word window to the first block containing it. Each block is greedily factorized against its reference
blocks from the index and against earlier positions in the block itself. Long factors become the spans to remove.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from boomerang.llm import arrays
from boomerang.llm.anchors import SPANS_TYPE, merge_spans, shared_segments, with_spans
from boomerang.llm.frames import (
    DOCUMENT_KEY,
    KeyedCorpus,
    fields,
    stage,
    text_udf,
    unpack_row,
)
from boomerang.operators.joins import lookup

# Shorter anchors cause chance matches, while longer ones produce more segments.
ANCHOR_WORDS = 8
SPAN_LIST_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 20, block_words: int = 256
) -> DataFrame:
    """Remove every sequence of `min_words` words that occurs earlier in the same text or in one with a smaller id.

    Adds `n_words`, `n_removed`, `removed_spans` (maximal half-open ranges of word indices) and `kept_text`
    (the remaining words, joined by single spaces). Matches are evaluated against the original input, so the first
    occurrence of a passage is kept. Hashes only select the reference blocks; removal requires an exact word match.

    Null or blank text has no words, and empty input returns an empty result. Texts are never truncated, and
    `block_words` affects only the data layout. Duplicate rows are treated as one document and get one result.
    Different texts with the same id are ordered by hash, and null ids sort last. Output columns overwrite input
    columns of the same name.
    """
    corpus = KeyedCorpus.of(docs)
    blocks = _build_candidate_blocks(corpus.documents, min_words, block_words)
    parse_udf = text_udf(partial(_parse_blocks, min_words=min_words), SPANS_TYPE)
    factors = blocks.join(_find_reference_blocks(blocks, min_words), "block").select(
        *DOCUMENT_KEY, "first_word", inline(parse_udf("references", "words"))
    )
    spans = factors.selectExpr(
        *DOCUMENT_KEY, "first_word + start AS start", "first_word + end AS end"
    )
    remove_udf = text_udf(
        _remove_word_spans,
        f"n_words long, n_removed long, removed_spans {SPANS_TYPE}, kept_text string",
    )
    return unpack_row(with_spans(corpus, spans), fields(remove_udf("text", "spans")))


def find_long_factors(
    words: Sequence[str], references: Sequence[Sequence[str]], min_words: int
) -> list[tuple[int, int]]:
    """Greedily factorize `words` and return the ranges of factors with at least `min_words` words.

    Factors are matched against `references` and earlier positions in `words`. A greedy factor can end partway
    through another match, leaving a remainder shorter than `min_words`. To handle this, windows that cross the end
    of a factor are also checked, and the last one that matches starts the next factor.
    """
    text = [word for reference in references for word in (*reference, None)]
    target_start = len(text)
    text.extend(words)
    windows = list(zip(*(text[shift:] for shift in range(min_words))))
    occurrences = defaultdict(list)
    for position, window in enumerate(windows):
        occurrences[window].append(position)

    factors, position = [], target_start
    while position < len(windows):
        if occurrences[windows[position]][0] == position:
            position += 1
            continue
        end = position + _longest_match(
            text, position, occurrences[windows[position]], min_words
        )
        factors.append((position - target_start, end - target_start))
        overlap_starts = reversed(range(end - min_words + 1, min(end, len(windows))))
        position = next(
            (
                start
                for start in overlap_starts
                if occurrences[windows[start]][0] < start
            ),
            end,
        )
    return factors


def _longest_match(text: list, position: int, sources: list[int], length: int) -> int:
    """Return the length of the longest match between `position` and any earlier position in `sources`.

    `sources` must be in ascending order, and each must already match for `length` words.
    """
    for source in sources:
        if source == position or position + length == len(text):
            break
        if text[source + length] == text[position + length]:
            if text[source : source + length] == text[position : position + length]:
                while (
                    position + length < len(text)
                    and text[source + length] == text[position + length]
                ):
                    length += 1
    return length


def _build_candidate_blocks(
    documents: DataFrame, min_words: int, block_words: int
) -> DataFrame:
    """Build the blocks of text that may contain duplicates.

    Returns the document key, `first_word`, `words` and a `block` id that increases in corpus order. Adjacent
    blocks overlap just enough for each window to be contained in exactly one block.
    """
    segments = shared_segments(
        documents, _hash_words, min_words, min(ANCHOR_WORDS, min_words)
    )
    block_ranges = segments.groupBy(
        *DOCUMENT_KEY, expr(f"start div {block_words}")
    ).agg(
        F.min("start").alias("start"),
        F.max(col("start") + col("n_windows") + min_words - 1).alias("end"),
    )
    doc_ranges = block_ranges.groupBy(*DOCUMENT_KEY).agg(
        collect_list(struct("start", "end")).alias("stretches")
    )
    extract_udf = text_udf(
        _extract_excerpts, "array<struct<first_word: int, words: string>>"
    )
    blocks = documents.join(stage(doc_ranges), DOCUMENT_KEY).select(
        *DOCUMENT_KEY, inline(extract_udf("text", "stretches"))
    )
    sort_keys = [*DOCUMENT_KEY, "first_word"]
    sorted_blocks = (
        stage(blocks).repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    )
    return stage(sorted_blocks.withColumn("block", monotonically_increasing_id()))


def _find_reference_blocks(blocks: DataFrame, min_words: int) -> DataFrame:
    """Return newline-delimited `references` for each `block` that contains a repeated window.

    References are the earlier blocks in which the block's windows first occur, so each window contributes one
    reference regardless of its frequency. The index is grouped by a 128-bit hash to keep distinct windows separate.
    The join key uses only 64 bits, since a collision there just adds an unnecessary reference.
    """
    tokens = blocks.select(
        "block",
        transform(split("words", " "), lambda word: xxhash64(word)).alias("words"),
    )
    starts = tokens.select(
        "*", explode(sequence(lit(1), size("words") - min_words + 1)).alias("start")
    )
    windows = starts.select(
        "block", *_hash_halves(F.slice("words", "start", min_words))
    )
    index = windows.groupBy("window", "rest").agg(
        F.min("block").alias("reference"), count("*").alias("occurrences")
    )
    repeated = stage(index.filter("occurrences > 1").select("window", "reference"))
    block_refs = stage(
        lookup(windows, repeated, "window", "inner")
        .select("block", "reference")
        .distinct()
    )

    ref_texts = lookup(
        block_refs,
        blocks.select(col("block").alias("reference"), "words"),
        "reference",
        "inner",
    )
    earlier_texts = collect_list(when(col("reference") < col("block"), col("words")))
    return ref_texts.groupBy("block").agg(
        array_join(earlier_texts, "\n").alias("references")
    )


def _hash_halves(words: Column) -> tuple[Column, Column]:
    return xxhash64(words).alias("window"), xxhash64(lit(1), words).alias("rest")


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = arrays.split_words(texts)
    return arrays.word_hashes(words.flatten()), arrays.list_offsets(words)


def _extract_excerpts(texts: pa.Array, stretches: pa.Array) -> pa.Array:
    words = arrays.split_words(texts)
    offsets = arrays.list_offsets(stretches)
    starts, ends = (field.to_numpy() for field in stretches.flatten().flatten())
    positions = arrays.concat_ranges(
        arrays.list_offsets(words)[arrays.row_indices(offsets)] + starts, ends - starts
    )
    excerpts = arrays.as_lists(
        words.flatten().take(positions), arrays.lengths_to_offsets(ends - starts)
    )
    return arrays.as_lists(
        arrays.as_structs(first_word=starts, words=pc.binary_join(excerpts, " ")),
        offsets,
    )


def _parse_blocks(references: pa.Array, blocks: pa.Array, min_words: int) -> pa.Array:
    pairs = zip(
        blocks.cast(pa.binary()).to_pylist(), references.cast(pa.binary()).to_pylist()
    )
    return pa.array(
        [_parse_block(block, lines.splitlines(), min_words) for block, lines in pairs],
        SPAN_LIST_TYPE,
    )


def _parse_block(
    block: bytes, references: list[bytes], min_words: int
) -> list[tuple[int, int]]:
    """Run `find_long_factors` on space-delimited words, or return one factor if a reference contains the block."""
    words = block.split()
    padded_block = b" %b " % block
    if any(padded_block in b" %b " % reference for reference in references):
        return [(0, len(words))]
    return find_long_factors(
        words, [reference.split() for reference in references], min_words
    )


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = arrays.split_words(texts)
    offsets = arrays.list_offsets(words)
    is_removed, merged_spans = merge_spans(spans, offsets)
    n_words = np.diff(offsets)
    n_removed = arrays.count_per_row(is_removed, offsets)
    kept_words = arrays.as_lists(
        words.flatten().filter(~is_removed),
        arrays.lengths_to_offsets(n_words - n_removed),
    )
    return arrays.as_structs(
        n_words=n_words,
        n_removed=n_removed,
        removed_spans=merged_spans,
        kept_text=pc.binary_join(kept_words, " "),
    )
