"""Tests for approximate metrics, bootstrap confidence intervals and policy cost-benefit evaluation."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import explode, expr, lit, rand, sequence

from boomerang.economics import calls, policies
from boomerang.economics.costs import Costs
from boomerang.evaluation import (
    approximate,
    bootstrap,
    calibration,
    lift,
    metrics,
    monitoring,
)
from boomerang.plans.economics import jobs as economics
from boomerang.plans.evaluation import jobs
from boomerang.sources.tables import Tables
from boomerang.sources.workspace import Workspace
from tests import brute_force
from tests.support import (
    assert_same_rows,
    get_sample_data_dir,
    run_crosscheck,
    collect_records,
    read_sample_rows,
)


def scored(spark, scores, labels, **columns):
    return spark.createDataFrame(
        pd.DataFrame({"model": "only", "score": scores, "returned": labels, **columns})
    )


def test_metrics_handle_ties_and_boundary_scores(spark):
    scores = [0.0, 0.0, 0.3, 0.3, 0.3, 0.5, 1.0, 1.0]
    labels = [1, 0, 1, 0, 0, 1, 0, 1]
    [row] = collect_records(metrics.evaluate(scored(spark, scores, labels)))
    for name in ("roc_auc", "average_precision", "brier", "log_loss"):
        assert row[name] == pytest.approx(getattr(brute_force, name)(labels, scores))


@pytest.mark.parametrize("label", [0, 1])
def test_ranking_metrics_are_null_for_single_class(spark, label):
    single_class_df = scored(spark, [0.2, 0.4], [label, label])
    for result in (
        metrics.evaluate(single_class_df),
        approximate.estimate_ranking(single_class_df, ["model"]),
    ):
        assert tuple(result.select("roc_auc", "average_precision").first()) == (
            None,
            None,
        )


def test_constant_score_produces_single_calibration_bin(spark):
    [row] = collect_records(
        calibration.calibration_bins(scored(spark, [0.25] * 4, [1, 0, 0, 0]))
    )
    assert [
        row[name] for name in ("bin_no", "edge_low", "edge_high", "order_count", "gap")
    ] == [1, 0.25, 0.25, 4, 0]


def test_top_percent_includes_cutoff_ties_only_when_requested(spark, as_if_large):
    orders = scored(spark, [0.5, 0.5, 0.9, 0.5, 0.1], 0, order_id=list("dbeca"))
    for with_ties, expected_ids in ((False, "eb"), (True, "ebcd")):
        top_rows = collect_records(lift.top_percent(orders, 21, with_ties), "risk_rank")
        assert [(row["risk_rank"], row["order_id"]) for row in top_rows] == list(
            enumerate(expected_ids, start=1)
        )


def test_approximate_ranking_metrics_are_within_error_bounds(spark):
    data_dir = get_sample_data_dir("sf0.01")
    exact = (
        run_crosscheck("score_metrics", data_dir)
        .to_pandas()
        .set_index(["model", "period"])
    )
    errors = (
        jobs.approx_ranking_metrics(spark, data_dir)
        .toPandas()
        .set_index(["model", "period"])
        - exact
    ).abs()
    assert errors[["order_count", "return_count"]].eq(0).all(axis=None)
    assert (errors["roc_auc"] <= 0.002).all() and (
        errors["average_precision"] <= 0.01
    ).all()


def test_ranking_metrics_are_exact_when_score_gaps_are_below_bin_width(spark):
    clustered_df = scored(spark, 0.3 + np.arange(100) * 1e-9, [0] * 90 + [1] * 10)
    [row] = collect_records(approximate.estimate_ranking(clustered_df, ["model"]))
    assert (row["roc_auc"], row["average_precision"]) == (1, 1)


def test_metric_intervals_match_row_level_bootstrap(spark, sample_dir):
    scores_pdf = pd.DataFrame(read_sample_rows("past_scores"))
    resample_indices = np.random.default_rng(0).integers(
        len(scores_pdf), size=(2000, len(scores_pdf))
    )
    intervals = collect_records(jobs.bootstrap_metrics(spark, sample_dir))
    assert len(intervals) == 8
    for row in intervals:
        labels, scores = (
            scores_pdf["returned"].to_numpy(),
            scores_pdf[jobs.LOGGED_MODELS[row["model"]]].to_numpy(),
        )
        metric = getattr(brute_force, row["metric"])
        resampled = np.array(
            [metric(labels[indices], scores[indices]) for indices in resample_indices]
        )
        assert row["point_estimate"] == pytest.approx(metric(labels, scores), rel=1e-12)
        assert row["resamples_used"] == 1000
        assert row["boot_mean"] == pytest.approx(
            resampled.mean(), abs=0.2 * resampled.std()
        )
        expected_ci = np.percentile(resampled, [2.5, 97.5])
        assert [row["ci_low"], row["ci_high"]] == pytest.approx(
            expected_ci, abs=0.5 * resampled.std()
        )


def test_metric_intervals_are_independent_of_row_order_and_partitioning(
    spark, sample_dir, request
):
    scores = metrics.unpivot_model_scores(
        Tables(spark, sample_dir).past_scores, jobs.LOGGED_MODELS
    )
    expected = bootstrap.metric_intervals(scores, resamples=50).toArrow()
    request.getfixturevalue("as_if_large")
    assert_same_rows(
        bootstrap.metric_intervals(
            scores.orderBy(rand(1)).repartition(5), resamples=50
        ),
        expected,
    )


def test_single_class_resamples_are_skipped(spark):
    rows = collect_records(
        bootstrap.metric_intervals(scored(spark, np.linspace(0, 1, 30), [0] * 29 + [1]))
    )
    assert {row["resamples_used"] for row in rows} == {rows[0]["resamples_used"]}
    assert rows[0]["resamples_used"] == pytest.approx(1000 * (1 - np.exp(-1)), abs=60)


@pytest.mark.parametrize(
    "costs, winner", [(Costs(), "call"), (Costs(call_cost=5000, margin=0.001), "hold")]
)
def test_best_policy_gain_interval_matches_normal_approximation(spark, costs, winner):
    scores = Tables(spark, get_sample_data_dir("sf0.01")).past_scores
    ranking = policies.leaderboard(policies.threshold_sweep(scores, costs=costs))
    [row] = collect_records(policies.bootstrap_best_policy_gain(scores, ranking, costs))

    scores_pdf = scores.toPandas()
    formulas = {
        "call": "402.5 * returned - 45",
        "hold": "0.12 * (1150 * returned - order_value_inr * (1 - returned) / 1000)",
    }
    gains = (
        700
        * scores_pdf.eval(formulas[winner])
        * (scores_pdf["score"] >= row["threshold"])
    )
    std_error = gains.std(ddof=0) / np.sqrt(len(gains))
    assert (row["policy"], row["resamples"]) == (winner, 1000)
    assert row["point_estimate"] == pytest.approx(gains.mean())
    assert row["boot_mean"] == pytest.approx(gains.mean(), abs=0.2 * std_error)
    assert row["std_error"] == pytest.approx(std_error, rel=0.15)
    expected_ci = [gains.mean() - 1.96 * std_error, gains.mean() + 1.96 * std_error]
    assert [row["ci_low"], row["ci_high"]] == pytest.approx(
        expected_ci, abs=0.5 * std_error
    )


def test_call_economics_match_worked_example(spark):
    # 1,706 of 5,634 orders are flagged, and 420 of those were returned.
    orders = spark.range(5634).selectExpr(
        "if(id < 1706, 0.12D, 0.119999D) AS score", "int(id < 420) AS returned"
    )
    break_even = calls.break_even_prevention_rate(orders).first()
    assert (
        round(break_even.monthly_flagged, 1),
        round(break_even.min_prevention_rate, 4),
    ) == (212.0, 0.1589)
    completion_rows = collect_records(
        calls.completion_scenarios(orders), "completion_rate"
    )
    assert [round(row["monthly_net"], 1) for row in completion_rows] == [
        6879.2,
        9172.3,
        11465.4,
    ]
    lowest_cost_row = collect_records(
        calls.return_cost_scenarios(orders), "return_cost"
    )[0]
    assert (
        round(lowest_cost_row["break_even"], 4),
        round(lowest_cost_row["monthly_net"], 1),
    ) == (0.2143, 1420.1)


def test_leaderboard_uses_policy_order_and_lowest_threshold_when_nothing_is_flagged(
    spark,
):
    low_risk_df = scored(
        spark, [0.01, 0.02], [0, 1], shield_member="N", order_value_inr=100.0
    )
    ranking = collect_records(
        policies.leaderboard(policies.threshold_sweep(low_risk_df)), "policy_rank"
    )
    assert [row["policy"] for row in ranking] == [
        "call",
        "hold",
        "hold_call",
        "call_non_members",
        "hold_non_members",
    ]
    assert {(row["best_threshold"], row["monthly_net"]) for row in ranking} == {
        (0.05, 0)
    }


def test_policy_jobs_write_report_tables(spark, sample_dir, tmp_path):
    economics.choose_policy(spark, sample_dir, tmp_path)
    economics.stress_call_policy(spark, sample_dir, tmp_path)
    workspace = Workspace(spark, tmp_path)
    assert_same_rows(
        workspace.read("bootstrap_policy"),
        economics.bootstrap_policy(spark, sample_dir),
    )
    table_names = set(workspace.children("")) - {
        "bootstrap_policy",
        "prevention_sensitivity",
    }
    assert len(table_names) == 10
    for table_name in table_names:
        assert_same_rows(
            workspace.read(table_name), run_crosscheck(table_name, sample_dir)
        )


def test_prediction_check_requires_exact_column_names_and_order(spark):
    predictions = spark.sql(
        "SELECT * FROM VALUES ('a', 0D), ('b', 1D) AS delivered(order_id, score)"
    )
    keys = predictions.select("order_id")
    variants = [
        predictions,
        predictions.select("score", "order_id"),
        predictions.withColumnRenamed("score", "risk"),
    ]
    assert [
        monitoring.prediction_check(df, keys).first().passed for df in variants
    ] == [True, False, False]


def test_metrics_with_fractional_weights_match_brute_force_per_slice(
    spark, as_if_large
):
    rng = np.random.default_rng(5)
    scores = rng.integers(1, 40, 600) / 40
    shops = rng.choice(["north", "south"], 600)
    labels = (rng.random(600) < scores).astype(int)
    weights = rng.exponential(size=600) * (scores < 0.95)
    df = scored(spark, scores, labels, w=weights, shop=shops)
    slices = {
        row["slice_value"]: row
        for row in collect_records(
            metrics.evaluate_slices(df, columns=["shop"], weight="w")
        )
    }
    for row in collect_records(
        metrics.evaluate(df, ["shop"], list(metrics.METRICS), weight="w")
    ):
        p, y, w = (
            values[(shops == row["shop"]) & (weights > 0)]
            for values in (scores, labels, weights)
        )
        flagged = p >= p[:, None]
        expected = {
            "order_count": w.sum(),
            "roc_auc": np.average(
                (np.sign(p[:, None] - p) + 1) / 2, weights=np.outer(w * y, w * (1 - y))
            ),
            "average_precision": np.average(
                (flagged * w * y).sum(axis=1) / (flagged * w).sum(axis=1), weights=w * y
            ),
            "brier": np.average((p - y) ** 2, weights=w),
            "return_rate": np.average(y, weights=w),
        }
        assert {name: slices[row["shop"]][name] for name in expected} == pytest.approx(
            expected
        )
        expected["log_loss"] = np.average(-np.log(np.where(y, p, 1 - p)), weights=w)
        expected["accuracy"] = np.average((p >= 0.5) == y, weights=w)
        assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_integer_weights_match_repeated_rows(spark):
    df = scored(
        spark, [0.9, 0.9, 0.5, 0.5, 0.2, 0.1], [1, 0, 1, 0, 0, 1], w=[3, 1, 2, 4, 5, 1]
    )
    repeated_df = df.withColumn("copy", explode(sequence(lit(1), "w")))
    for report_fn in (metrics.evaluate, metrics.threshold_table):
        weighted = sorted(report_fn(df, weight="w").collect())
        unweighted = sorted(report_fn(repeated_df).collect())
        assert np.array(weighted) == pytest.approx(np.array(unweighted))


def test_zero_total_weight_gives_null_metrics_and_invalid_weights_raise(spark):
    df = scored(spark, [0.9, 0.1], [1, 0]).withColumn(
        "w", expr("if(returned = 1, 0D, NULL)")
    )
    assert set(metrics.evaluate(df, weight="w").first()) == {None}
    for weight in (-1.0, float("nan")):
        with pytest.raises(Exception, match="finite and not negative"):
            metrics.evaluate(df.withColumn("w", lit(weight)), weight="w")
