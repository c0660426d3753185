"""Tests for substring deduplication against a reference that tracks every previously seen window in a set."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from boomerang.llm import arrays, jobs, substring_dedup
from boomerang.llm.anchors import split_segments
from boomerang.llm.substring_dedup import find_long_factors, remove_repeated_passages
from tests.llm.support import (
    checked_rows,
    documents,
    make_edge_case_rows,
    generate_prose,
    split_words,
)
from tests.support import read_sample_rows

SHORT_WORD_LISTS = st.lists(st.sampled_from("ab"), max_size=30)


def reference_kept_words(rows: list[tuple], window_size: int) -> dict[tuple, list[str]]:
    seen_windows, kept_words = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window_size + 1):
            if tuple(words[start : start + window_size]) in seen_windows:
                removed_positions.update(range(start, start + window_size))
            seen_windows.add(tuple(words[start : start + window_size]))
        kept_words[doc_id, text] = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
    return kept_words


def assert_matches_reference(
    spark, rows: list[tuple], window_size: int, **dedup_options
) -> None:
    expected = reference_kept_words(rows, window_size)
    for row in checked_rows(
        remove_repeated_passages(documents(spark, rows), window_size, **dedup_options),
        rows,
    ):
        kept_words = expected[row["doc_id"], row["text"]]
        assert row["kept_text"] == " ".join(kept_words)
        assert (
            row["n_words"]
            == len(split_words(row["text"]))
            == len(kept_words) + row["n_removed"]
        )
        assert (
            sum(span["end"] - span["start"] for span in row["removed_spans"])
            == row["n_removed"]
        )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(SHORT_WORD_LISTS, st.lists(SHORT_WORD_LISTS, max_size=3), st.integers(1, 6))
def test_factors_exactly_cover_previously_seen_windows(words, references, window_size):
    texts = ["".join(text) for text in (*references, words)]
    expected_positions = {
        position
        for start in range(len(words) - window_size + 1)
        if texts[-1][start : start + window_size]
        in " ".join([*texts[:-1], texts[-1][: start + window_size - 1]])
        for position in range(start, start + window_size)
    }
    assert {
        position
        for factor in find_long_factors(words, references, window_size)
        for position in range(*factor)
    } == expected_positions


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"a", b"aa"]), min_size=2, max_size=8),
        min_size=1,
        max_size=4,
    )
)
def test_whole_block_match_agrees_with_factorization(texts):
    block, *references = map(b" ".join, texts)
    assert substring_dedup._parse_block(block, references, 2) == find_long_factors(
        texts[0], texts[1:], 2
    )


def test_factors_include_longest_and_overlapping_matches():
    assert find_long_factors("abcdefg", ["abc", "abcde", "def"], 3) == [(0, 5), (3, 6)]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=40), min_size=1, max_size=4))
def test_segments_cover_each_window_once_and_equal_windows_share_an_anchor(rows):
    symbols = np.array([symbol for row in rows for symbol in row], np.uint8)
    anchors = {}
    for row, segments in zip(
        rows,
        split_segments(
            symbols, arrays.lengths_to_offsets(list(map(len, rows))), 6, 3
        ).to_pylist(),
    ):
        windows = [
            (segment["start"] + offset, segment["anchor"])
            for segment in segments
            for offset in range(segment["n_windows"])
        ]
        assert [start for start, _ in windows] == list(range(len(row) - 5))
        assert all(
            anchors.setdefault(tuple(row[start : start + 6]), anchor) == anchor
            for start, anchor in windows
        )


def test_removes_repeated_20_word_passages_and_handles_edge_cases(spark):
    passage = split_words(generate_prose(1, 700))
    rows = [
        (7, " ".join(passage)),
        (3, "\n\t".join(passage[100:400])),
        (8, "la " * 900),
        (9, f"{generate_prose(2, 30)} " * 3),
    ]
    rows += [
        (
            length,
            f"{generate_prose(length, 40)} {' '.join(passage[500 : 500 + length])} end",
        )
        for length in (19, 20, 21)
    ]
    assert_matches_reference(
        spark, [*rows, *make_edge_case_rows(), (None, " ".join(passage[:50]))], 20
    )


@pytest.mark.parametrize("width", [3, 11])
def test_dense_repeats_with_small_blocks_and_shuffle_joins(spark, as_if_large, width):
    rng = random.Random(width)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(60))))
        for doc_id in range(60)
    ]
    assert_matches_reference(
        spark, rows + [(100 + i, rows[1][1]) for i in range(30)], width, block_words=4
    )


def test_windows_keep_separate_references_on_hash_collision(spark, monkeypatch):
    original_hash_halves = substring_dedup._hash_halves

    def hash_with_collisions(words):
        window_hash, remaining_hash = original_hash_halves(words)
        return (window_hash % 2).alias("window"), remaining_hash

    monkeypatch.setattr(substring_dedup, "_hash_halves", hash_with_collisions)
    assert_matches_reference(
        spark,
        [
            (doc_id, f"{generate_prose(doc_id // 2, 30)} end{doc_id}")
            for doc_id in range(8)
        ],
        20,
    )


def test_shared_passage_is_kept_once_for_duplicate_doc_ids(spark):
    rows = [(1, f"{generate_prose(1, 25)} one"), (1, f"{generate_prose(1, 25)} two")]
    assert sorted(
        row.n_removed
        for row in remove_repeated_passages(documents(spark, rows)).collect()
    ) == [0, 25]


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows("documents")]
    expected = {
        doc_id: len(kept_words)
        for (doc_id, _), kept_words in reference_kept_words(rows, 20).items()
    }
    actual = jobs.substring_dedup(spark, sample_dir).collect()
    assert {row.doc_id: row.n_words - row.n_removed for row in actual} == expected
