"""Test MinHash near-duplicate groups against exact all-pairs Jaccard similarity."""

import random

import numpy as np
import pyarrow as pa
import pytest

from boomerang.errors import ModelError
from boomerang.llm import jobs, minhash_dedup
from boomerang.llm.minhash import MinHashScheme
from boomerang.llm.minhash_dedup import NODE_BYTES, minhash_groups
from tests.llm.support import documents, make_edge_case_rows, generate_prose
from tests.support import read_sample_rows

FOUR_WORD_SCHEME = MinHashScheme(shingle_words=4)


def shingle_set(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_groups(rows: list[tuple], width: int = 4) -> list[tuple]:
    shingle_sets = [shingle_set(text, width) for _, text in rows]
    labels = np.arange(len(rows))
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            n_shared = len(left & right)
            if n_shared and 100 * n_shared >= 80 * (len(left) + len(right) - n_shared):
                labels[labels == labels[i]] = labels[j]
    member_ids = [
        [rows[k][0] for k in np.flatnonzero(labels == label) if rows[k][0] is not None]
        for label in labels
    ]
    min_ids = [min(members, default=None) for members in member_ids]
    return sorted(
        (
            (row[0], len(shingles), min_id, row[0] == min_id)
            for row, shingles, min_id in zip(rows, shingle_sets, min_ids)
        ),
        key=str,
    )


def collect_groups(groups_df) -> list[tuple]:
    return sorted(map(tuple, groups_df.collect()), key=str)


def numbered(start: int, count: int) -> str:
    return " ".join(f"w{i}" for i in range(start, start + count))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 2)] = rng.choices(
            ["the", "of"], k=rng.randint(0, 1)
        )
    return " ".join(words)


@pytest.mark.parametrize("bits", [1, 2, 8])
@pytest.mark.parametrize("common, own", [(0, 50), (40, 30), (80, 10), (8, 1)])
def test_jaccard_estimates_and_band_collisions_match_theory(bits, common, own):
    scheme = MinHashScheme(shingle_words=1, bits=bits)
    similarity = common / (common + 2 * own)
    n_pairs = 400
    sketches = scheme.sketch(
        pa.array(
            numbered(1000 * n + offset, common + own)
            for n in range(n_pairs)
            for offset in (0, own)
        )
    )
    signatures = scheme.unpack(sketches.field("signature"))
    bands = np.array(sketches.field("bands").to_pylist())
    estimates = scheme.estimate(signatures[::2], signatures[1::2])
    mismatch_prob = (1 - similarity) * (1 - 0.5**bits)
    std_error = np.sqrt(mismatch_prob * (1 - mismatch_prob) / 256) / (1 - 0.5**bits)
    assert signatures[0].nbytes == 256 * bits // 8
    assert (
        abs(estimates.mean() - similarity) < 4 * std_error / n_pairs**0.5
        and estimates.std() < 1.2 * std_error
    )
    assert (bands[::2] == bands[1::2]).mean() == pytest.approx(similarity**5, abs=0.015)


def test_handles_threshold_boundary_transitive_matches_and_edge_cases(spark):
    boundary_rows = [
        (1, numbered(0, 83)),
        (2, numbered(0, 103)),
        (3, numbered(500, 82)),
        (4, numbered(500, 103)),
    ]
    chain_rows = [(30 - step, numbered(1000 + 8 * step, 100)) for step in range(12)]
    short_rows = list(
        enumerate(
            ["A b", "a\tB ", "a b c", "É", "é", "la " * 4, "la " * 90, "la " * 3], 40
        )
    )
    rows = [
        *boundary_rows,
        *chain_rows,
        *short_rows,
        (None, numbered(0, 84)),
        *make_edge_case_rows(),
    ]
    docs_df = documents(spark, rows).selectExpr(
        "*", "1 AS size", "2 AS node", "3 AS digest", "4 AS kept"
    )
    actual = collect_groups(minhash_groups(docs_df, FOUR_WORD_SCHEME))
    assert actual == brute_force_groups(rows)
    assert {(2, 100, 1, False), (4, 100, 4, True), (30, 97, 19, False)} <= set(actual)


def test_oversized_buckets_miss_no_duplicates(spark, as_if_large):
    rng = random.Random(4)
    passage = generate_prose(1, 70)
    near_duplicates = [
        apply_random_edits(rng, generate_prose(2 + i % 2, 60), rng.randint(1, 4))
        for i in range(300)
    ]
    shared_passage_texts = [
        f"{passage} {generate_prose(10 + i // 2, rng.randint(7, 30))}"
        for i in range(200)
    ]
    rows = list(
        zip(rng.sample(range(10**6), 500), near_duplicates + shared_passage_texts)
    )
    groups_df = minhash_groups(documents(spark, rows), block_bytes=12 * NODE_BYTES)
    assert collect_groups(groups_df) == brute_force_groups(rows, width=5)


def test_large_group_and_shared_passage_avoid_quadratic_verification(
    spark, monkeypatch
):
    candidate_counts = []
    confirmed_links = minhash_dedup._confirmed_links

    def confirmed_links_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return confirmed_links(candidates_df, *args)

    monkeypatch.setattr(minhash_dedup, "_confirmed_links", confirmed_links_spy)
    near_duplicates = [f"{numbered(0, 100)} own{i}" for i in range(1000)]
    non_duplicates = [
        f"{numbered(200, 100)} {numbered(1000 + 50 * n, 15 + n % 30)}"
        for n in range(1000)
    ]
    groups_df = minhash_groups(
        documents(spark, enumerate(near_duplicates + non_duplicates)),
        FOUR_WORD_SCHEME,
        20 * NODE_BYTES,
    )
    assert sorted(row.component_id for row in groups_df.collect()) == [0] * 1000 + list(
        range(1000, 2000)
    )
    assert sum(candidate_counts) < 2300


def test_handles_empty_input_and_rejects_invalid_schemes(spark):
    assert minhash_groups(documents(spark, [])).collect() == []
    for settings in ({"n_hashes": 100}, {"bits": 0}, {"min_percent": 0}):
        with pytest.raises(ModelError):
            MinHashScheme(**settings)


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows("documents")]
    assert collect_groups(jobs.minhash_dedup(spark, sample_dir)) == brute_force_groups(
        rows
    )
