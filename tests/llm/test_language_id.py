"""Test language identification for held-out accuracy and agreement with exact n-gram sets."""

import dataclasses
import random
import re
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from boomerang.errors import ModelError
from boomerang.llm import jobs
from boomerang.llm.language_id import fit_language_filters, identify_languages
from tests.llm.support import (
    SYLLABLES,
    checked_rows,
    documents,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import assert_same_rows, get_sample_data_dir, read_sample_rows

TRAINING_ROWS = [
    (i, generate_prose(i, 300 - 50 * i, lang), lang) for i, lang in enumerate(SYLLABLES)
]


def extract_ngrams(text: str) -> list[str]:
    normalized = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    return [
        normalized[i : i + order]
        for order in (2, 4)
        for i in range(len(normalized) - order + 1)
    ]


@pytest.fixture(scope="module")
def filters(spark):
    return fit_language_filters(
        documents(
            spark, [*TRAINING_ROWS, (8, "unlabelled words", None), (9, None, "north")]
        )
    )


def test_scores_match_exact_ngram_hit_rates(filters):
    ngram_sets = {lang: set(extract_ngrams(text)) for _, text, lang in TRAINING_ROWS}
    texts = [
        f"{generate_prose(50, 12, lang).upper()} 42 {generate_prose(51, 3)}"
        for lang in SYLLABLES
    ]
    for text, lang, prediction in zip(
        texts, SYLLABLES, filters.predict(pa.array(texts)).to_pylist()
    ):
        hit_rate = np.mean(
            [ngram in ngram_sets[lang] for ngram in extract_ngrams(text)]
        )
        assert prediction == {
            "lang_pred": lang,
            "score": pytest.approx(hit_rate, abs=1e-6),
        }


def test_large_vocabularies_retain_rare_ngrams(spark):
    def generate_cjk_text(seed: int, length: int) -> str:
        return "".join(
            random.Random(seed).choices([chr(0x4E00 + i) for i in range(300)], k=length)
        )

    training_rows = [
        (seed, f"{generate_cjk_text(seed, 150_000)} {'ka ' * 100_000}", f"lang{seed}")
        for seed in (1, 2)
    ]
    filters = fit_language_filters(documents(spark, training_rows))
    ngram_sets = [set(extract_ngrams(row[1])) for row in training_rows]
    assert (
        min(map(len, ngram_sets)) > 200_000
        and filters.false_positive_rates.max() < 1e-3
    )
    assert filters.predict(pa.array(row[1] for row in training_rows)).field(
        "score"
    ).to_pylist() == [1.0, 1.0]
    mixed_text = training_rows[1][1][:3000] + generate_cjk_text(3, 2000)
    expected_score = pytest.approx(
        np.mean([ngram in ngram_sets[1] for ngram in extract_ngrams(mixed_text)]),
        abs=1e-3,
    )
    assert filters.predict(pa.array([mixed_text])).to_pylist() == [
        {"lang_pred": "lang2", "score": expected_score}
    ]
    with pytest.raises(ModelError, match="8,388,608 bytes"):
        fit_language_filters(documents(spark, training_rows), max_bytes=1 << 22)


def test_identifies_language_whose_ngrams_are_a_subset_of_another(spark):
    south_text = generate_prose(1, 300, "south")
    docs_df = documents(
        spark,
        [
            (1, south_text, "south"),
            (2, f"{generate_prose(2, 3000)} {south_text}", "north"),
        ],
    )
    predictions_df = identify_languages(docs_df, fit_language_filters(docs_df))
    assert predictions_df.where("lang_pred = lang AND score = 1").count() == 2


def test_corrects_for_false_positives_in_nearly_saturated_filter(filters):
    noise = (np.random.default_rng(0).random(filters.planes.shape) < 0.9).astype(
        np.uint8
    ) * 0b100_100
    saturated = dataclasses.replace(filters, planes=filters.planes | noise)
    corrected = dataclasses.replace(
        saturated, false_positive_rates=np.array([0, 0, 0.9**3] * 2)
    )
    unseen_chars = "".join(map(chr, range(0x4E00, 0x5000)))
    text = pa.array([f"{generate_prose(60, 60, filters.languages[0])} {unseen_chars}"])
    assert saturated.predict(text)[0].as_py()["lang_pred"] == filters.languages[2]
    assert corrected.predict(text)[0].as_py()["lang_pred"] == filters.languages[0]


def test_handles_edge_case_rows_and_texts_without_letters(spark, filters):
    rows = [*make_edge_case_rows(), (1, "12 + 3 = ?"), (2, "中")]
    for row in checked_rows(
        identify_languages(documents(spark, rows, lang=None), filters), rows
    ):
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (
            row["lang_pred"] in (SYLLABLES if has_letter else ["und"])
            and 0 <= row["score"] <= has_letter
        )
        assert row["doc_id"] != 2 or row["lang_pred"] == filters.languages[0]


def test_supports_more_than_eight_languages_and_enforces_limit(spark):
    docs_df = documents(spark, [(i, chr(0x3B1 + i) * 9, f"lang{i}") for i in range(17)])
    assert (
        identify_languages(docs_df, fit_language_filters(docs_df))
        .where("lang = lang_pred")
        .count()
        == 17
    )
    with pytest.raises(ModelError, match="more than 16 languages"):
        fit_language_filters(docs_df, max_languages=16)


def test_predicts_undetermined_without_training_data(spark):
    docs_df = documents(spark, [(1, "some words")], lang=None)
    assert (
        identify_languages(docs_df, fit_language_filters(docs_df)).first().lang_pred
        == "und"
    )


def test_predicts_held_out_rows_without_label_leakage(spark, tmp_path):
    docs_pdf = pd.DataFrame(read_sample_rows("documents", "sf0.01"))
    predictions_df = jobs.language_id(spark, get_sample_data_dir("sf0.01"))
    held_out_pdf = predictions_df.where("held_out").toPandas().merge(docs_pdf)
    assert (
        len(held_out_pdf) > 200
        and (held_out_pdf["lang_pred"] == held_out_pdf["lang"]).mean() > 0.98
    )

    is_train = docs_pdf["doc_id"].map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 4 != 2
    )
    docs_pdf.assign(
        lang=docs_pdf["lang"].where(is_train, "none"), source="none"
    ).to_parquet(tmp_path / "documents.parquet")
    assert_same_rows(jobs.language_id(spark, tmp_path), predictions_df, tolerance=0)
