"""Tests for weighted lift, calibration, confidence intervals and accuracy against repeated rows and NumPy."""

from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from boomerang.evaluation import bootstrap, calibration, lift, metrics, thresholds
from tests.support import assert_same_rows, collect_records

REPORTS = [
    lift.lift_at,
    calibration.calibration_bins,
    calibration.top_calibration,
    thresholds.accuracy_by_threshold,
    thresholds.precision_for_accuracy,
    partial(bootstrap.metric_intervals, resamples=20),
]


@pytest.fixture(scope="module")
def orders() -> pd.DataFrame:
    """Return orders with many tied scores. Weights are multiples of 1/64 for exact sums, and 0 for extreme scores."""
    rng = np.random.default_rng(7)
    scores = rng.integers(1, 150, 400) / 150
    weights = rng.integers(0, 30, 400) / 64 * (abs(scores - 0.5) < 0.47)
    columns = {
        "score": scores,
        "returned": (rng.random(400) < scores).astype(int),
        "w": weights,
    }
    return pd.DataFrame({"model": "only", "order_id": rng.permutation(400), **columns})


def cast_bigints_to_double(df):
    return df.withColumns(
        {
            name: col(name).cast("double")
            for name, dtype in df.dtypes
            if dtype == "bigint"
        }
    )


@pytest.mark.parametrize("report", REPORTS)
def test_integer_weights_match_repeated_rows(spark, orders, report):
    weighted = orders.assign(w=(10 * orders["w"]).astype(int))
    repeated = spark.createDataFrame(weighted.loc[weighted.index.repeat(weighted["w"])])
    assert_same_rows(
        cast_bigints_to_double(report(spark.createDataFrame(weighted), weight="w")),
        cast_bigints_to_double(report(repeated)),
    )


@pytest.mark.parametrize("report", REPORTS[:-1])
def test_zero_and_null_weights_match_empty_input(spark, orders, report):
    df = spark.createDataFrame(orders).withColumn(
        "w", expr("if(returned = 1, 0D, NULL)")
    )
    assert_same_rows(
        cast_bigints_to_double(report(df, weight="w")),
        cast_bigints_to_double(report(df.where("score > 1"))),
    )


def test_lift_uses_partial_weight_of_row_at_cutoff(spark, as_if_large, orders):
    sorted_orders = orders.sort_values(["score", "order_id"], ascending=[False, True])
    weights = sorted_orders["w"].to_numpy()
    returned = sorted_orders["returned"].to_numpy()
    actual = collect_records(
        lift.lift_at(spark.createDataFrame(orders), [1, 10, 55, 100], "w"), "top_pct"
    )
    assert [row["top_pct"] for row in actual] == [1, 10, 55, 100]
    for row in actual:
        flagged_weight = min(
            np.ceil(weights.sum() * row["top_pct"] / 100), weights.sum()
        )
        true_positives = (
            np.clip(flagged_weight - (weights.cumsum() - weights), 0, weights)
            @ returned
        )
        assert (row["flagged_count"], row["returns_caught"]) == (
            flagged_weight,
            true_positives,
        )
        assert row["lift"] == pytest.approx(
            true_positives / flagged_weight / np.average(returned, weights=weights)
        )


def test_calibration_with_fractional_weights_matches_weighted_percentiles(
    spark, as_if_large, orders
):
    sorted_orders = orders.query("w > 0").sort_values("score")
    scores, weights, returned = (
        sorted_orders[name].to_numpy() for name in ("score", "w", "returned")
    )
    scores_by_rank = scores[
        np.searchsorted(weights.cumsum(), np.arange(np.ceil(weights.sum())), "right")
    ]
    edges = np.unique([*np.percentile(scores_by_rank, range(0, 100, 10)), scores.max()])
    bin_numbers = np.maximum(np.searchsorted(edges, scores - 1e-12), 1)

    def assert_weighted_stats(row: dict, mask: np.ndarray, count_col: str) -> None:
        means = (
            np.average(values[mask], weights=weights[mask])
            for values in (scores, returned)
        )
        assert [row[count_col], row["mean_score"], row["return_rate"]] == pytest.approx(
            [weights[mask].sum(), *means]
        )

    actual = collect_records(
        calibration.calibration_bins(spark.createDataFrame(orders), weight="w"),
        "bin_no",
    )
    assert [row["edge_high"] for row in actual] == pytest.approx(edges[1:])
    for row in actual:
        assert_weighted_stats(row, bin_numbers == row["bin_no"], "order_count")

    [top_decile] = collect_records(
        calibration.top_calibration(spark.createDataFrame(orders), weight="w")
    )
    min_top_score = scores[
        np.ceil(weights.cumsum()) - 1 >= 0.9 * (len(scores_by_rank) - 1)
    ].min()
    assert top_decile["cutoff"] == pytest.approx(np.percentile(scores_by_rank, 90))
    assert_weighted_stats(top_decile, scores >= min_top_score, "top_count")


def test_accuracy_and_precision_use_row_weights(spark, orders):
    df, (scores, weights, returned) = (
        spark.createDataFrame(orders),
        orders[["score", "w", "returned"]].to_numpy().T,
    )
    for row in collect_records(thresholds.accuracy_by_threshold(df, "w")):
        is_correct = (scores >= row["threshold_pct"] / 100) == returned
        assert row["accuracy"] == pytest.approx(np.average(is_correct, weights=weights))
    true_positives = (scores >= scores[:, None]) @ (weights * returned)
    for row in collect_records(thresholds.precision_for_accuracy(df, weight="w")):
        assert (
            row["threshold"]
            == scores[
                100 * true_positives >= row["recall_pct"] * true_positives.max()
            ].max()
        )
        flagged_weights = weights * (scores >= row["threshold"])
        assert row["reached_precision"] == pytest.approx(
            np.average(returned, weights=flagged_weights)
        )


def test_confidence_intervals_contain_weighted_metrics(spark, orders):
    df = spark.createDataFrame(orders)
    [expected] = collect_records(metrics.evaluate(df, weight="w"))
    for row in collect_records(
        bootstrap.metric_intervals(df, resamples=100, weight="w")
    ):
        assert row["point_estimate"] == pytest.approx(expected[row["metric"]])
        assert row["ci_low"] < row["point_estimate"] < row["ci_high"]
