"""Tests for text statistics, the Kneser-Ney model and perplexity bands against reference implementations."""

import dataclasses
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from boomerang.llm import jobs
from boomerang.llm.kneser_ney import fit_kneser_ney
from boomerang.llm.quality_rules import apply_quality_rules, fit_perplexity_bands
from boomerang.llm.text_stats import text_statistics
from tests.llm.support import (
    checked_rows,
    documents,
    generate_gibberish,
    make_edge_case_rows,
    generate_prose,
    split_words,
)
from tests.support import assert_same_rows, get_sample_data_dir, read_sample_rows


def reference_statistics(text: str | None, window_size: int = 8) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [
        tuple(words[start : start + window_size])
        for start in range(len(words) - window_size + 1)
    ]
    counts = Counter(windows)
    repeated_positions = {
        start + offset
        for start, window in enumerate(windows)
        if counts[window] > 1
        for offset in range(window_size)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


class ReferenceNgramModel:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for size in range(order - 1, 0, -1):
            self.counts[size] = Counter()
            for ngram, count in self.counts[size + 1].items():
                self.counts[size][ngram[1:]] += count if ngram[1] == 0xFF else 1

    def grams(self, text: str | None) -> list[bytes]:
        padded = b"\xff" * (self.order - 1) + (text or "").encode() + b"\xfe"
        return [
            padded[start : start + self.order]
            for start in range(len(padded) - self.order + 1)
        ]

    def discount(self, size: int, count: int) -> float:
        n = Counter(self.counts[size].values())
        k = min(count, 3)
        estimate = (
            k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
            if n[k] and n[1] + n[2]
            else 0
        )
        return estimate if 0 < estimate < k else k / 2

    def probability(self, ngram: bytes) -> float:
        if not ngram:
            return 1 / 256
        context_counts = {
            other: count
            for other, count in self.counts[len(ngram)].items()
            if other[:-1] == ngram[:-1]
        }
        if not context_counts:
            return self.probability(ngram[1:])
        backoff_mass = sum(
            self.discount(len(ngram), count) for count in context_counts.values()
        )
        discounted_count = (
            context_counts[ngram] - self.discount(len(ngram), context_counts[ngram])
            if ngram in context_counts
            else 0
        )
        return (discounted_count + backoff_mass * self.probability(ngram[1:])) / sum(
            context_counts.values()
        )

    def perplexity(self, text: str | None) -> float:
        return math.exp(
            -sum(math.log(self.probability(ngram)) for ngram in self.grams(text))
            / len(self.grams(text))
        )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.none() | st.text("aé#  \n\r\v\xa0", max_size=50), min_size=1, max_size=4
    ),
    st.integers(1, 4),
)
def test_text_statistics_match_reference(texts, window_size):
    assert text_statistics(pa.array(texts, pa.string()), window_size).to_pylist() == [
        reference_statistics(t, window_size) for t in texts
    ]


@pytest.mark.parametrize("order", [1, 4, 6])
def test_perplexity_matches_reference_for_broadcast_and_join_scoring(spark, order):
    train_rows = [
        (1, generate_prose(1, 60), "north"),
        (2, generate_prose(2, 30), "north"),
    ]
    train_rows += [(3, generate_prose(3, 30, "east"), None), (4, None, None)]
    test_rows = [
        *train_rows[2:],
        (5, generate_prose(5, 6), "north"),
        (5, generate_prose(5, 6), "north"),
        (6, "zé", "north"),
        (7, "ka", "new"),
    ]
    reference_models = {
        lang: ReferenceNgramModel(
            [row[1] for row in train_rows if row[2] == lang], order
        )
        for *_, lang in test_rows
    }
    continuations = [b" kaki"[6 - order :] + bytes([byte]) for byte in range(256)]
    assert sum(
        map(reference_models["north"].probability, continuations)
    ) == pytest.approx(1)

    model = fit_kneser_ney(documents(spark, train_rows), order)
    docs_df = documents(spark, test_rows)
    for row in checked_rows(model.score(docs_df), test_rows):
        assert row["perplexity"] == pytest.approx(
            reference_models[row["lang"]].perplexity(row["text"])
        )
    assert_same_rows(
        dataclasses.replace(model, max_broadcast_entries=20).score(docs_df),
        model.score(docs_df),
        tolerance=0,
    )


def test_training_deduplicates_texts_regardless_of_table_size(spark):
    unique_df = spark.range(6000).selectExpr(
        "conv(id, 10, 7) AS text", "'north' AS lang"
    )
    duplicates_df = spark.range(5).selectExpr("'kakikuta' AS text", "'north' AS lang")
    expected_df, actual_df = (
        fit_kneser_ney(unique_df.union(duplicates_df.limit(count)), 2).score(
            duplicates_df
        )
        for count in (1, 5)
    )
    assert_same_rows(actual_df, expected_df, tolerance=0)


def test_perplexity_bands_match_numpy_iqr_of_distinct_texts(spark):
    rng = np.random.default_rng(0)
    rows = []
    expected = {}
    for lang, sigma in {"narrow": 0.01, "wide": 0.3}.items():
        n_words = rng.integers(5, 900, 301)
        perplexity = np.exp(rng.lognormal(0.5, sigma, 301))
        lang_rows = list(
            zip(
                [lang] * 301,
                n_words.tolist(),
                (6 * n_words + 5).tolist(),
                perplexity.tolist(),
            )
        )
        rows += lang_rows + lang_rows[:1] * 200
        for unit, bytes_per_unit, min_margin in (("byte", 1, 0.05), ("word", 6, 0.12)):
            q1, median, q3 = np.quantile(
                np.log(bytes_per_unit * np.log(perplexity)), [0.25, 0.5, 0.75]
            )
            margin = max(4 * (q3 - q1) / 1.349, min_margin)
            expected[lang, unit] = (
                median,
                margin,
                max(margin, 0.35),
                np.exp(np.log1p(n_words).mean()),
            )
    scored_df = spark.createDataFrame(
        rows, "lang string, n_words long, n_bytes long, perplexity double"
    )
    bands = {row.lang: row for row in fit_perplexity_bands(scored_df).collect()}
    for (lang, unit), expected_band in expected.items():
        assert tuple(bands[lang][unit]) == pytest.approx(expected_band, abs=0.003)


def test_rejects_low_quality_text_and_keeps_prose_including_duplicates(spark):
    clean_rows = [(i, generate_prose(i, 40 + i), "north") for i in range(100)]
    clean_rows += [(i, generate_prose(i, 100, "east"), None) for i in range(100, 130)]
    clean_rows += [(200 + i, clean_rows[60][1]) for i in range(70)]
    low_quality_cases = {
        300: (generate_gibberish(2000), "above", False),
        301: (generate_prose(301, 60).replace(" ", f" {'=' * 30} "), "below", False),
        303: (generate_prose(303, 19), "within", True),
        304: (
            f"{generate_prose(304, 16)} {generate_prose(305, 68)} {generate_prose(304, 16)}",
            "within",
            True,
        ),
    }
    boundary_rows = [
        (401, generate_prose(401, 20)),
        (
            402,
            f"{generate_prose(402, 15)} {generate_prose(403, 70)} {generate_prose(402, 15)}",
        ),
    ]
    rows = [
        *clean_rows,
        *boundary_rows,
        *((doc_id, case[0]) for doc_id, case in low_quality_cases.items()),
        *make_edge_case_rows(),
    ]
    result_df = apply_quality_rules(
        documents(spark, rows).selectExpr("*", "'old' AS kept", "0 AS perplexity")
    )
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
    for row in checked_rows(result_df, rows):
        assert reference_statistics(row["text"]).items() <= row.items()
        if row["doc_id"] in low_quality_cases:
            assert (row["band"], row["base_failed"], row["kept"]) == (
                *low_quality_cases[row["doc_id"]][1:],
                False,
            )
        else:
            assert row["kept"] == (row["n_words"] >= 20), (
                row["doc_id"],
                row["band"],
                row["perplexity"],
            )


def test_job_agrees_with_sample_labels(spark):
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows("labels", "sf0.01")
    }
    kept_by_label = defaultdict(list)
    for row in jobs.quality_rules(spark, get_sample_data_dir("sf0.01")).collect():
        kept_by_label[labels.get(row.doc_id)].append(row.kept)
    assert sum(kept_by_label[1]) > 0.95 * len(kept_by_label[1]) and sum(
        kept_by_label[0]
    ) < 0.15 * len(kept_by_label[0])
