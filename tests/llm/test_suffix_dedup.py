"""Tests for suffix array deduplication against brute-force counts of every byte window."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from boomerang.llm import jobs
from boomerang.llm.suffix_dedup import multikey_quicksort, remove_repeated_bytes
from tests.llm.support import (
    checked_rows,
    documents,
    make_edge_case_rows,
    generate_prose,
    split_words,
)
from tests.support import read_sample_rows


def reference_byte_dedup(
    rows: list[tuple], window_size: int
) -> dict[tuple, tuple[bytes, int]]:
    encoded_texts = {row: (row[1] or "").encode() for row in rows}
    counts = Counter(
        text[start : start + window_size]
        for text in encoded_texts.values()
        for start in range(len(text) - window_size + 1)
    )
    results = {}
    for row, text in encoded_texts.items():
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - window_size + 1):
            if counts[text[start : start + window_size]] > 1:
                removed_mask[start : start + window_size] = True
        results[row] = np.frombuffer(text, np.uint8)[~removed_mask].tobytes(), sum(
            is_removed for is_removed, _ in groupby(removed_mask)
        )
    return results


def repeated_words(rows: list[tuple], window_size: int) -> dict[tuple, int]:
    words_by_row = {row: split_words(row[1]) for row in rows}
    windows_by_row = {
        row: [
            tuple(w[start : start + window_size])
            for start in range(len(w) - window_size + 1)
        ]
        for row, w in words_by_row.items()
    }
    counts = Counter(
        window for windows in windows_by_row.values() for window in windows
    )
    return {
        row: len(
            {
                start + offset
                for start, window in enumerate(windows)
                if counts[window] > 1
                for offset in range(window_size)
            }
        )
        for row, windows in windows_by_row.items()
    }


def assert_matches_reference(
    spark, rows: list[tuple], window_size: int, **dedup_options
) -> None:
    expected = reference_byte_dedup(rows, window_size)
    for row in checked_rows(
        remove_repeated_bytes(documents(spark, rows), window_size, **dedup_options),
        rows,
    ):
        assert (row["kept_bytes"], len(row["removed_spans"])) == expected[
            row["doc_id"], row["text"]
        ]
        assert (
            row["n_bytes"]
            == len((row["text"] or "").encode())
            == row["n_removed"] + len(row["kept_bytes"])
        )


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from([b"\x00", b"\xff", b" ", b"a" * 30, b"\x00" * 30]), max_size=20
    ),
    st.integers(1, 90),
)
def test_multikey_quicksort_orders_suffixes_and_marks_ties(chunks, window_size):
    data = b"".join(chunks) + b"a" * window_size
    suffixes = np.arange(len(data) - window_size + 1)
    order, ties = multikey_quicksort(
        np.frombuffer(data, np.uint8), suffixes, np.array([len(suffixes)]), window_size
    )
    windows = [data[start : start + window_size] for start in order]
    assert sorted(order) == list(suffixes) and windows == sorted(windows)
    assert list(ties) == [
        False,
        *(first == second for first, second in zip(windows, windows[1:])),
    ]


def test_removes_all_occurrences_of_400_byte_repeats_and_handles_edge_cases(spark):
    rows = [
        (1, "é" * 300),
        (2, "z" * 400),
        (3, "q" * 401),
        (4, generate_prose(4, 80, "east") * 2),
    ]
    for length in (399, 400, 401):
        passage = generate_prose(length, 200)[:length]
        rows += [
            (10 * length, f"{generate_prose(5, 9)}<{passage}>"),
            (10 * length + 1, f"[{passage}]{generate_prose(6, 9)}"),
        ]
    full_text = generate_prose(7, 200)[:600]
    rows += [
        (20, full_text),
        (21, full_text[:300]),
        (22, full_text[300:]),
        (23, f"é{full_text[::-1]}é"),
        (24, f"è{full_text[::-1]}è"),
    ]
    assert_matches_reference(spark, rows + make_edge_case_rows(), 400)


@pytest.mark.parametrize("bucket_bytes", [1, 300])
def test_repeats_are_found_across_bucket_boundaries(spark, as_if_large, bucket_bytes):
    rng = random.Random(bucket_bytes)

    def generate_random_text(size: int) -> str:
        return "".join(rng.choices("ab", k=size))

    rows = [
        (
            doc_id,
            (
                f"{generate_random_text(15)}common{generate_random_text(15)}"
                if doc_id % 2
                else generate_random_text(60)
            ),
        )
        for doc_id in range(80)
    ]
    assert_matches_reference(
        spark,
        rows + [(100 + i, rows[0][1]) for i in range(20)],
        13,
        bucket_bytes=bucket_bytes,
    )


def test_counts_repeated_words_in_passages_below_removal_threshold(spark):
    short_words = [f"w{i}" for i in range(60)]
    rows = [
        (1, f"{generate_prose(1, 9)} {' '.join(short_words)}"),
        (2, "\n".join(short_words[:51])),
        (3, " ".join(short_words[:50])),
    ]
    rows += [
        (
            doc_id,
            f"{generate_prose(doc_id, 30)} {generate_prose(4, 55)} {generate_prose(doc_id + 50, 5)}",
        )
        for doc_id in range(10, 40)
    ]
    rows += [(4, "la " * 52), *make_edge_case_rows()]
    expected = repeated_words(rows, 51)
    deduped_df = remove_repeated_bytes(documents(spark, rows), 400, 2000, 51)
    actual = {
        (row["doc_id"], row["text"]): row for row in checked_rows(deduped_df, rows)
    }
    assert {key: row["n_repeated_words"] for key, row in actual.items()} == expected
    assert [(actual[row]["n_removed"], expected[row]) for row in rows[:3]] == [
        (0, 51),
        (0, 51),
        (0, 0),
    ]


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows("documents")]
    actual = {
        row.doc_id: row for row in jobs.suffix_array_dedup(spark, sample_dir).collect()
    }
    n_repeated_words = repeated_words(rows, 51)
    for (doc_id, text), (kept_bytes, n_spans) in reference_byte_dedup(
        rows, 400
    ).items():
        has_repeat = kept_bytes != text.encode() or n_repeated_words[doc_id, text] > 0
        assert actual[doc_id][3:] == (
            n_spans,
            hashlib.sha256(kept_bytes).hexdigest(),
            n_repeated_words[doc_id, text],
            has_repeat,
        )
    assert len(actual) == len(rows)
