"""Tests for SimHash near-duplicate grouping and indexing against brute-force pairwise comparison."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from boomerang.llm import jobs
from boomerang.llm.components import connected_components
from boomerang.llm.gray_index import find_near_duplicate_edges
from boomerang.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import documents, make_edge_case_rows, generate_prose
from tests.support import read_sample_rows

ALL_BITS = 2**64 - 1


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 4]), 42)
        for start in range(max(len(words) - 3, bool(words)))
    ]
    return sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def label_connected_components(fingerprints: list[int], max_distance: int) -> list[int]:
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while not np.array_equal(
        labels, min_labels := np.where(adjacency, labels, len(values)).min(axis=1)
    ):
        labels = min_labels
    return labels.tolist()


def make_corpus() -> list[tuple]:
    original = generate_prose(1, 2000)
    near_duplicates = [
        (doc_id, f"{original} {generate_prose(doc_id, 3)}") for doc_id in range(10, 16)
    ]
    return [
        (5, original.upper()),
        (6, original),
        (7, "É b"),
        (8, "é B"),
        (9, generate_prose(2, 50)),
        *near_duplicates,
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize("distance, page_size", [(4, 5), (4, 4096), (1, 1)])
def test_index_components_match_brute_force(spark, distance, page_size):
    rng = random.Random(page_size)
    fingerprints = {0, ALL_BITS, 1 << 63}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(6):
            value ^= sum(
                1 << bit
                for bit in rng.sample(range(64), rng.choice([distance, distance + 1]))
            )
            fingerprints.add(value)
    fingerprints = sorted(
        fingerprints | {rng.getrandbits(24) << 40 for _ in range(150)}
    )
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()

    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed_fingerprints], "fingerprint long"
    )
    roots = dict(
        connected_components(
            find_near_duplicate_edges(fingerprints_df, distance, page_size)
        ).collect()
    )
    actual = [roots.get(value, value) for value in signed_fingerprints]
    expected = label_connected_components(fingerprints, distance)
    assert len(set(zip(actual, expected))) == len(set(actual)) == len(set(expected))


def test_connected_components_on_long_chain_and_large_star(spark, as_if_large):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (500, 500),
        (100, 999),
    ]
    roots = dict(
        connected_components(
            spark.createDataFrame(edges, "left long, right long")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 400), 999], 100
    )


def test_groups_match_reference_for_duplicates_and_edge_cases(spark):
    rows = make_corpus()
    fingerprints = [reference_simhash(text) for _, text in rows]
    labels = label_connected_components(fingerprints, 4)
    member_ids = [
        [
            row[0]
            for row, other in zip(rows, labels)
            if other == label and row[0] is not None
        ]
        for label in labels
    ]
    expected = [
        (row[0], value, min(ids, default=None))
        for row, value, ids in zip(rows, fingerprints, member_ids)
    ]
    groups = near_duplicate_groups(documents(spark, rows)).collect()
    assert sorted(
        (
            (doc_id, value & ALL_BITS, component_id)
            for doc_id, value, component_id in groups
        ),
        key=str,
    ) == sorted(expected, key=str)
    assert {row.component_id for row in groups if row.doc_id in range(10, 16)} == {5}


def test_dedup_keeps_exactly_one_unmodified_row_per_group(spark):
    rows = make_corpus()
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    group_by_row = dict(
        zip(
            rows,
            label_connected_components(
                [reference_simhash(text) for _, text in rows], 4
            ),
        )
    )
    actual = [(row.doc_id, row.text) for row in deduped_df.collect()]
    assert deduped_df.columns == docs_df.columns and rows[0] in actual
    assert sorted(group_by_row[row] for row in actual) == sorted(
        set(group_by_row.values())
    )


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    rows = sorted(read_sample_rows("documents"), key=lambda row: row["doc_id"])
    fingerprints = [reference_simhash(row["text"]) for row in rows]
    component_ids = [
        rows[label]["doc_id"] for label in label_connected_components(fingerprints, 4)
    ]
    expected = [
        (row["doc_id"], f"{value:016x}", component_id)
        for row, value, component_id in zip(rows, fingerprints, component_ids)
    ]
    assert (
        sorted(map(tuple, jobs.simhash_dedup(spark, sample_dir).collect())) == expected
    )
