"""Test the Bradley-Terry classifier for weight recovery and held-out accuracy."""

import zlib

import numpy as np
import pandas as pd
import pytest

from boomerang.llm import jobs
from boomerang.llm.quality_ranker import (
    N_FEATURES,
    Ranker,
    classify_quality,
    fit_ranker,
    compute_quantile_cutoff,
    score_quality,
)
from tests.llm.support import documents, make_edge_case_rows, generate_prose
from tests.support import assert_same_rows, get_sample_data_dir, read_sample_rows


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_recovers_weights_from_bounded_sample_of_noisy_preferences(spark):
    rng = np.random.default_rng(0)
    weights = np.linspace(-0.5, 0.5, N_FEATURES)
    first, second = rng.normal(size=(2, 30_000, N_FEATURES))
    first_wins = (rng.logistic(size=len(first)) < (first - second) @ weights)[:, None]
    pair_features = {
        "better": np.where(first_wins, first, second),
        "worse": np.where(first_wins, second, first),
    }
    pairs_df = spark.createDataFrame(
        pd.DataFrame(
            {name: features.tolist() for name, features in pair_features.items()}
        )
    )
    assert fit_ranker(pairs_df, max_pairs=10_000).weights == pytest.approx(
        weights, abs=0.07
    )


def test_cutoff_is_global_quantile_and_does_not_split_ties(spark):
    ranker = Ranker((1.0,))
    corpus_df = spark.range(100).selectExpr(
        "array(double(if(id BETWEEN 40 AND 59, 40, id)) / 10) AS features"
    )
    for quantile, n_rejected in {0.0: 0, 0.25: 25, 0.5: 40, 1.0: 100}.items():
        scored_df = score_quality(
            corpus_df,
            ranker,
            compute_quantile_cutoff(corpus_df, ranker, quantile),
            threshold=0.3,
        )
        assert scored_df.where("predicted = 0 AND score < 0.3").count() == n_rejected


def test_weights_match_gradient_descent_and_cutoff_matches_exhaustive_search(spark):
    rng = np.random.default_rng(1)
    features = rng.normal(size=(300, N_FEATURES)) * np.linspace(0.1, 5, N_FEATURES)
    is_good = features[:, -1] + 3 * features[:, 2] + rng.normal(size=300) > 0
    better, worse = (
        features[rng.choice(np.flatnonzero(is_good == label), 400)]
        for label in (True, False)
    )
    ranker = fit_ranker(
        spark.createDataFrame(
            pd.DataFrame({"better": better.tolist(), "worse": worse.tolist()})
        )
    )

    scales = np.sqrt(((better - worse) ** 2).mean(axis=0)) + 1e-3
    scaled_diffs = (better - worse) / scales
    weights = np.zeros(N_FEATURES)
    for _ in range(10_000):
        weights += 0.003 * (
            scaled_diffs.T @ (1 / (1 + np.exp(scaled_diffs @ weights))) - weights
        )
    assert ranker.weights == pytest.approx(weights / scales, abs=1e-6)

    utilities = features @ (weights / scales)
    corpus_df = spark.createDataFrame(
        pd.DataFrame({"features": features.tolist(), "label": is_good.astype(int)})
    )
    error_counts = [
        np.sum((utilities >= cutoff) != is_good)
        for cutoff in (compute_quantile_cutoff(corpus_df, ranker), *utilities)
    ]
    assert error_counts[0] == min(error_counts)


def test_scores_preserve_order_of_extreme_utilities(spark):
    corpus_df = spark.createDataFrame(
        [([value],) for value in (-1e4, -300.0, -200.0, 0.0)], "features array<double>"
    )
    scores = [
        row.score for row in score_quality(corpus_df, Ranker((1.0,)), 0.0).collect()
    ]
    assert scores == sorted(set(scores)) and scores[0] == 0


def test_handles_edge_case_rows_and_invalid_labels(spark):
    good_rows = [(doc_id, generate_prose(doc_id, 50 + doc_id)) for doc_id in range(20)]
    bad_rows = [
        (doc_id, generate_prose(doc_id, 30 + doc_id).replace(" ", "$$$ "))
        for doc_id in range(20, 40)
    ]
    valid_labels = [(doc_id, int(doc_id < 20)) for doc_id in range(0, 40, 2)]
    invalid_labels = [(1, None), (None, 0), (3, 0), (3, 1), (777, 0), valid_labels[0]]
    rows = good_rows + bad_rows + make_edge_case_rows()
    scored_rows = classify_quality(
        documents(spark, rows), labels(spark, valid_labels + invalid_labels)
    ).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert all(
        row.predicted == (row.doc_id < 20)
        for row in scored_rows
        if row.doc_id in range(40)
    )


@pytest.mark.parametrize("known", [[], [(1, 1)]])
def test_scores_are_constant_with_fewer_than_two_classes(spark, known):
    scored_rows = classify_quality(
        documents(spark, [(1, "a b"), (2, "$$$")]), labels(spark, known)
    ).collect()
    assert (
        len({row.score for row in scored_rows}) == 1 and scored_rows[0].predicted == 1
    )


def test_predicts_held_out_rows_without_label_leakage(spark, tmp_path):
    labels_pdf = pd.DataFrame(read_sample_rows("labels", "sf0.01"))
    is_held_out = labels_pdf["doc_id"].map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    scored_df = jobs.quality_classifier(spark, get_sample_data_dir("sf0.01"))
    held_out_pdf = scored_df.toPandas().merge(labels_pdf[is_held_out])
    assert (
        held_out_pdf["held_out"].all()
        and (held_out_pdf["predicted"] == held_out_pdf["quality"]).mean() > 0.97
    )
    assert (held_out_pdf["predicted"] == (held_out_pdf["score"] >= 0.3)).all()

    labels_pdf.assign(quality=labels_pdf["quality"] ^ is_held_out).to_parquet(
        tmp_path / "labels.parquet"
    )
    masked_docs_pdf = pd.DataFrame(read_sample_rows("documents", "sf0.01")).assign(
        lang="none", source="none"
    )
    masked_docs_pdf.to_parquet(tmp_path / "documents.parquet")
    assert_same_rows(jobs.quality_classifier(spark, tmp_path), scored_df)
