"""Test spaced-seed decontamination against a brute-force window comparison. Benchmark items are synthetic."""

import re
from collections import Counter
from itertools import combinations

import pytest

from boomerang.errors import ModelError
from boomerang.llm import decontamination, jobs
from boomerang.llm.decontamination import drop_contaminated, find_contamination
from boomerang.llm.spaced_seeds import OverlapRule
from tests.llm.support import (
    checked_rows,
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import read_sample_rows

ITEM_WORDS = [f"w{i}" for i in range(30)]
BENCHMARK_ITEMS = [
    (1, " ".join(ITEM_WORDS)),
    (1, " ".join(ITEM_WORDS)),
    (2, " ".join(ITEM_WORDS[15:])),
    (3, "Is this short made-up item found whole?"),
    (4, "too short"),
    (5, None),
    (6, ""),
    (7, " ".join(f"v{i}" for i in range(12))),
    (8, "Which of these seven words is last?"),
    (9, "下列哪一项是这道虚构的题目的正确答案，请说明理由。"),
    (None, generate_prose(7, 20, "east")),
]


def tokens(text: str | None) -> list[str]:
    return re.findall(r"[一-鿿]|[^\W_一-鿿]+", (text or "").lower())


def reference_overlaps(
    text: str | None, benchmark_items: list[tuple] = BENCHMARK_ITEMS
) -> tuple[set, int, int]:
    words = tokens(text)
    item_ids = set()
    covered = set()
    longest_match = 0
    for item_id, item in (
        (item_id, tokens(item)) for item_id, item in benchmark_items if tokens(item)
    ):
        size = min(len(item), 13)
        for window in (item[i : i + size] for i in range(len(item) - size + 1)):
            for start in range(len(words) - size + 1):
                if (
                    sum(a != b for a, b in zip(window, words[start : start + size]))
                    / size
                    <= 2 / 13
                ):
                    item_ids.add(item_id)
                    covered.update(range(start, start + size))
                    longest_match = max(longest_match, size)
    return item_ids, len(covered), longest_match


def make_perturbed_copies(words: list[str], n_substitutions: int) -> list[str]:
    position_sets = combinations(range(len(words)), n_substitutions)
    return [
        " ".join("other" if i in positions else word for i, word in enumerate(words))
        for positions in position_sets
    ]


def make_templated_items(count: int) -> list[tuple]:
    return [
        (item_id, " ".join([*ITEM_WORDS[:20], *(f"q{item_id}x{i}" for i in range(9))]))
        for item_id in range(count)
    ]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


@pytest.mark.parametrize("max_broadcast_seeds", [0, 10**6])
def test_finds_exactly_the_overlaps_within_tolerance(
    spark, as_if_large, max_broadcast_seeds
):
    position_sets = [
        *combinations(range(13), 2),
        *list(combinations(range(13), 3))[::7],
    ]
    texts = [
        " ".join(
            "other" if i in positions else word
            for i, word in enumerate(ITEM_WORDS[:13])
        )
        for positions in position_sets
    ]
    texts += [
        f"{generate_prose(1, 40)} {', '.join(ITEM_WORDS).upper()} {generate_prose(2, 40)}"
    ]
    texts += [" ".join(ITEM_WORDS[3:15]), "too short", BENCHMARK_ITEMS[-1][1]]
    texts += [
        "So: is this short made up item found whole",
        "Is this short made-up item found changed?",
    ]
    for short_item in (dict(BENCHMARK_ITEMS)[item_id] for item_id in (3, 4, 7, 8)):
        texts += [
            text
            for count in range(3)
            for text in make_perturbed_copies(tokens(short_item), count)
        ]
    texts += [
        f"他问：{dict(BENCHMARK_ITEMS)[9]}然后",
        dict(BENCHMARK_ITEMS)[9].replace("虚构", "真实"),
        dict(BENCHMARK_ITEMS)[9][:12],
    ]
    rows = [
        *enumerate(texts),
        *make_edge_case_rows(),
        (0, "clean text under a contaminated id"),
        (None, texts[0]),
    ]
    result_df = find_contamination(
        documents(spark, rows),
        benchmark(spark),
        max_broadcast_seeds=max_broadcast_seeds,
    )
    for row in checked_rows(result_df, rows):
        item_ids, n_overlap_tokens, longest_match = reference_overlaps(row["text"])
        expected = (
            bool(item_ids),
            sorted(item_ids - {None}),
            n_overlap_tokens,
            longest_match,
        )
        assert (
            row["contaminated"],
            row["item_ids"],
            row["n_overlap_tokens"],
            row["longest_match"],
        ) == expected
        assert row["first_item_id"] == min(row["item_ids"], default=None)


def test_drop_contaminated_keeps_exactly_the_clean_rows(spark, as_if_large):
    leaked_texts = [
        " ".join(ITEM_WORDS),
        " ".join(["other", *ITEM_WORDS[1:12], "other"]),
        BENCHMARK_ITEMS[3][1],
        BENCHMARK_ITEMS[-1][1],
    ]
    rows = [
        *enumerate(leaked_texts),
        *make_edge_case_rows(),
        (0, "clean text under a contaminated id"),
        (None, leaked_texts[0]),
        (1, leaked_texts[1]),
    ]
    clean_rows = [row for row in rows if not reference_overlaps(row[1])[0]]
    actual = checked_rows(
        drop_contaminated(documents(spark, rows), benchmark(spark)), clean_rows
    )
    assert (
        Counter((row["doc_id"], row["text"]) for row in actual) == Counter(clean_rows)
        and len(clean_rows) == len(rows) - 6
    )


def test_shared_template_reports_all_matching_item_ids(spark, as_if_large):
    suffixes = {
        item_id: " ".join(f"q{item_id}x{i}" for i in range(15))
        for item_id in range(300)
    }
    items = [
        (item_id, f"{' '.join(ITEM_WORDS)} {suffix}")
        for item_id, suffix in suffixes.items()
    ]
    result_df = find_contamination(
        documents(spark, [(1, " ".join(ITEM_WORDS * 2)), (2, suffixes[7])]),
        benchmark(spark, items),
    )
    actual = {
        row.doc_id: (row.item_ids, row.n_overlap_tokens) for row in result_df.collect()
    }
    assert actual == {1: (list(suffixes), 60), 2: ([7], 15)}


def test_passages_spanning_template_boundary_match_reference(spark):
    items = make_templated_items(12)
    rows = list(
        enumerate(
            text
            for count in (1, 2, 3)
            for text in make_perturbed_copies(tokens(items[5][1])[10:23], count)
        )
    )
    for row in checked_rows(
        find_contamination(documents(spark, rows), benchmark(spark, items)), rows
    ):
        assert row["item_ids"] == sorted(reference_overlaps(row["text"], items)[0])


def test_candidate_count_does_not_grow_with_templated_items(spark, monkeypatch):
    candidate_counts = []
    lookup = decontamination.lookup
    verify = decontamination._BenchmarkIndex.verify

    def lookup_spy(facts, dimension, key, how="left"):
        candidate_counts[-1] += (
            facts.join(dimension, key).count() if how != "left_anti" else 0
        )
        return lookup(facts, dimension, key, how)

    def verify_spy(index, candidates_df):
        candidate_counts.append(candidates_df.count())
        with monkeypatch.context() as patch:
            patch.setattr(decontamination, "lookup", lookup_spy)
            return verify(index, candidates_df)

    monkeypatch.setattr(decontamination._BenchmarkIndex, "verify", verify_spy)
    rows = [
        (
            n,
            f"{generate_prose(n, 9)} {' '.join(ITEM_WORDS[n % 2 * 10 : 20])} {generate_prose(n + 500, 9)}",
        )
        for n in range(200)
    ]
    for count in (20, 200):
        clean_df = drop_contaminated(
            documents(spark, rows), benchmark(spark, make_templated_items(count))
        )
        assert sorted(row.doc_id for row in clean_df.collect()) == list(
            range(1, 200, 2)
        )
    assert candidate_counts[0] == candidate_counts[1]


def test_empty_benchmark_flags_nothing(spark):
    assert (
        not find_contamination(
            documents(spark, [(1, " ".join(ITEM_WORDS))]), benchmark(spark, [])
        )
        .first()
        .contaminated
    )


def test_rejects_invalid_overlap_rules():
    with pytest.raises(ModelError, match="miss some windows"):
        OverlapRule(masks=("11111",))
    with pytest.raises(ModelError, match="more than it has substitutions"):
        OverlapRule(window=2)


@pytest.mark.parametrize(
    "rule", [OverlapRule(), OverlapRule(8, 0, ("11111111",)), OverlapRule(6, 5, ("1",))]
)
def test_seed_masks_are_lossless_for_all_window_sizes(rule):
    for size in range(1, rule.window + 1):
        shifted_masks = [
            placement["mask"] << placement["shift"]
            for placement in rule.placements(size)
        ]
        assert all(0 < mask < 1 << size for mask in shifted_masks)
        allowed_mismatches = (
            bits
            for bits in range(1 << size)
            if bits.bit_count() * rule.window <= size * rule.substitutions
        )
        assert all(
            any(not mask & mismatch_bits for mask in shifted_masks)
            for mismatch_bits in allowed_mismatches
        )


def test_job_flags_contaminated_sample_documents(spark, sample_dir):
    items = [
        " ".join(tokens(row["text"])[:13]) for row in read_sample_rows("benchmark")
    ]
    texts = {
        row["doc_id"]: " ".join(tokens(row["text"]))
        for row in read_sample_rows("documents")
    }
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged = jobs.decontamination(spark, sample_dir).filter("contaminated").collect()
    assert expected_ids and {row.doc_id for row in flagged} == expected_ids
