"""Exact word, symbol and repetition counts used by the quality operators."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from boomerang.llm import arrays

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Characters that are common in markup and spam, and rare in prose.
SYMBOLS = b"#*$%&|<>"


def text_statistics(texts: pa.Array, repeat_window: int) -> pa.StructArray:
    """Compute the `STATISTICS` for each text. Null text is treated as empty."""
    words = arrays.split_words(texts)
    offsets = arrays.list_offsets(words)
    return arrays.as_structs(
        n_words=np.diff(offsets),
        word_chars=arrays.sum_per_row(
            pc.utf8_length(words.flatten()).to_numpy(), offsets
        ),
        n_symbols=arrays.byte_histograms(*arrays.flat_bytes(texts))[
            :, list(SYMBOLS)
        ].sum(axis=1),
        n_dup_lines=count_duplicate_lines(texts),
        n_repeat_words=repeated_words(
            arrays.class_numbers(words.flatten()), offsets, repeat_window
        ),
    )


def count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line of that text."""
    line_lists = pc.split_pattern(texts.fill_null(""), "\n")
    lines = line_lists.flatten()
    offsets = arrays.list_offsets(line_lists)
    _, first_idx = np.unique(
        arrays.class_numbers(lines) * len(texts) + arrays.row_indices(offsets),
        return_index=True,
    )
    is_duplicate = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    is_duplicate[first_idx] = False
    return arrays.count_per_row(is_duplicate, offsets)


def repeated_words(word_ids: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Count the words in each text covered by an n-gram of `width` words that repeats within that text."""
    ngram_ids = arrays.reduce_windows(
        word_ids,
        width,
        lambda left, right: arrays.class_numbers(left * len(word_ids) + right),
    )
    starts, window_offsets = arrays.window_starts(offsets, width)
    doc_ngram_ids = arrays.class_numbers(
        ngram_ids[starts] * len(offsets) + arrays.row_indices(window_offsets)
    )
    repeat_starts = starts[np.bincount(doc_ngram_ids)[doc_ngram_ids] > 1]
    return arrays.count_per_row(
        arrays.span_mask(len(word_ids), repeat_starts, repeat_starts + width), offsets
    )
