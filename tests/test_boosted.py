"""Tests for the boosted challenger model. Most use few trees, since the procedure is the same for any tree count."""

import pytest
from pyspark.sql import functions as F
from boomerang.models import experiments
from boomerang.operators.features import FEATURES
from boomerang.plans import steps
from boomerang.plans.experiments import jobs
from boomerang.session import materialize
from boomerang.settings import FIT_PERIOD, VALIDATION_PERIOD
from boomerang.sources.tables import Tables
from boomerang.sources.workspace import Workspace
from tests import brute_force
from tests.brute_force import DenseLogisticRegression
from tests.support import get_sample_data_dir, load_expected_features, collect_records


@pytest.fixture(scope="module")
def rows(spark, sample_dir):
    return materialize(steps.labelled_features(Tables(spark, sample_dir)))


def load_train_validation_split(data_dir: str):
    features = load_expected_features(data_dir)
    return features.query("order_placed_at < '2026-04-01'"), features.query(
        "order_placed_at >= '2026-04-01'"
    )


def test_challenger_auc_is_comparable_to_logistic(spark):
    data_dir = get_sample_data_dir("sf0.01")
    scores = jobs.boosted_validation_scores(spark, data_dir, max_rounds=40).toPandas()
    train, validation = load_train_validation_split(data_dir)
    logistic_auc = brute_force.roc_auc(
        validation["returned"],
        DenseLogisticRegression(train, FEATURES).score(validation),
    )
    assert sorted(scores["order_id"]) == sorted(validation["order_id"])
    assert scores["score"].between(0, 1).all() and scores["rounds"].nunique() == 1
    assert (
        brute_force.roc_auc(scores["returned"], scores["score"]) > logistic_auc - 0.05
    )


def test_early_stopping_selects_last_improving_round(spark, sample_dir):
    trace = collect_records(
        jobs.pick_boosting_rounds(spark, sample_dir, max_rounds=4), "round_no"
    )
    train, _ = load_train_validation_split(sample_dir)
    n_holdout = (train["order_placed_at"] >= "2026-01-01").sum()
    assert [row["round_no"] for row in trace] == [1, 2, 3, 4]
    assert {(row["train_rows"], row["holdout_rows"]) for row in trace} == {
        (len(train) - n_holdout, n_holdout)
    }
    assert [row for row in trace if row["chosen"]] == [
        row for row in trace if row["improved"]
    ][-1:]


def test_model_comparison_matches_saved_scores(spark, sample_dir, tmp_path):
    comparison = {
        row["model"]: row
        for row in collect_records(
            jobs.compare_models(spark, sample_dir, tmp_path, max_rounds=3)
        )
    }
    workspace = Workspace(spark, tmp_path)
    saved_scores = workspace.read("validation_scores").toPandas()
    train, validation = load_train_validation_split(sample_dir)
    assert comparison["baseline"]["roc_auc"] == 0.5
    assert saved_scores["baseline_score"].unique().tolist() == [
        round(train["returned"].mean(), 6)
    ]
    expected_scores = DenseLogisticRegression(train, FEATURES).score(validation)
    assert comparison["logistic"]["log_loss"] == pytest.approx(
        brute_force.log_loss(validation["returned"], expected_scores)
    )
    for name, row in comparison.items():
        assert (row["fit_rows"], row["validation_rows"]) == (
            len(train),
            len(validation),
        )
        expected_auc = brute_force.roc_auc(
            saved_scores["returned"], saved_scores[f"{name}_score"]
        )
        assert row["roc_auc"] == pytest.approx(expected_auc, abs=1e-4)
    assert [
        workspace.read(name).count()
        for name in ("validation_lift", "validation_intervals")
    ] == [8, 8]
    assert workspace.read("boosted_calibration").agg(F.sum("order_count")).first()[
        0
    ] == len(validation)
    assert workspace.read("boosted_slices").agg(F.sum("order_count")).first()[
        0
    ] == 4 * len(validation)
    rescored = jobs.boosted_validation_scores(
        spark, sample_dir, challenger_dir=tmp_path
    ).toPandas()
    assert sorted(rescored["score"]) == sorted(saved_scores["boosted_score"])
    assert (
        rescored["rounds"][0]
        == workspace.read("stopping_trace").where("chosen").first().round_no
    )


def test_backtest_uses_expanding_training_window(spark, sample_dir):
    periods = collect_records(
        jobs.backtest_boosted(spark, sample_dir, rounds=2), "period_start"
    )
    order_dates = load_expected_features(sample_dir)["order_placed_at"].dt.date
    assert [f"{row['period_end']:%Y-%m}" for row in periods][-3:] == [
        "2026-03",
        "2026-04",
        "2026-07",
    ]
    assert len(periods) == 6
    for row in periods:
        assert row["train_rows"] == (order_dates < row["period_start"]).sum()
        assert (
            row["test_rows"]
            == (order_dates < row["period_end"]).sum() - row["train_rows"]
        )


def test_backtest_auc_is_comparable_to_logistic(spark):
    data_dir = get_sample_data_dir("sf0.01")
    features = load_expected_features(data_dir)
    order_dates = features["order_placed_at"].dt.date
    periods = jobs.backtest_boosted(spark, data_dir, rounds=40)
    large_periods = collect_records(
        periods.where("train_rows >= 10000 AND test_rows >= 1000")
    )
    assert len(large_periods) >= 4
    for row in large_periods:
        test_set = features[
            (order_dates >= row["period_start"]) & (order_dates < row["period_end"])
        ]
        logistic_scores = DenseLogisticRegression(
            features[order_dates < row["period_start"]], FEATURES
        ).score(test_set)
        assert row["roc_auc"] == pytest.approx(
            brute_force.roc_auc(test_set["returned"], logistic_scores), abs=0.05
        )


def test_ablation_auc_is_comparable_to_logistic(spark):
    data_dir = get_sample_data_dir("sf0.01")
    train, validation = load_train_validation_split(data_dir)
    features_df = materialize(steps.labelled_features(Tables(spark, data_dir)))
    for row in collect_records(experiments.boosted_ablation(features_df, rounds=40)):
        feature_cols = [
            name
            for name in FEATURES
            if name not in experiments.BOOSTED_ABLATIONS.get(row["experiment"], ())
        ]
        logistic_scores = DenseLogisticRegression(train, feature_cols).score(validation)
        assert row["roc_auc"] == pytest.approx(
            brute_force.roc_auc(validation["returned"], logistic_scores), abs=0.05
        )


def test_backtest_skips_periods_with_single_class_training_data(rows):
    assert experiments.boosted_backtest(rows.where("returned = 0")).isEmpty()


def test_ablations_use_same_tree_count(spark, sample_dir):
    results = {
        row["experiment"]: row
        for row in collect_records(jobs.ablate_boosted(spark, sample_dir, max_rounds=2))
    }
    assert [results[name]["feature_count"] for name in sorted(results)] == [
        24,
        19,
        21,
        20,
        19,
        18,
    ]
    for row in results.values():
        assert row["rounds"] == results["full"]["rounds"]
        assert row["delta_roc_auc"] == row["roc_auc"] - results["full"]["roc_auc"]


def test_permutation_importance_returns_top_15_features(spark, sample_dir):
    ranking = collect_records(
        jobs.permutation_importance_boosted(spark, sample_dir, max_rounds=2),
        "importance_rank",
    )
    assert [row["importance_rank"] for row in ranking] == list(range(1, 16))
    assert ranking[0]["mean_drop"] > 0 and ranking == sorted(
        ranking, key=lambda row: -row["mean_drop"]
    )
