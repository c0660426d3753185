"""Tests for logistic regression and related jobs against a dense single-node reference implementation."""

from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, date_format, expr, lit

from boomerang.economics.policies import THRESHOLDS
from boomerang.errors import MissingInputError, ModelError, SchemaError
from boomerang.models import derivatives, encoding, experiments, newton
from boomerang.models.training import ModelSpec, fit_logistic, fit_logistic_models
from boomerang.operators.features import FEATURES, PRODUCTION_FEATURES
from boomerang.plans.experiments import jobs
from boomerang.plans.preparation.jobs import prepare_features
from boomerang.plans.training import jobs as training
from boomerang.session import materialize
from boomerang.sources import artifacts
from boomerang.sources.tables import Tables
from boomerang.sources.workspace import Workspace
from tests import brute_force
from tests.brute_force import DenseLogisticRegression
from tests.support import (
    assert_same_rows,
    get_sample_data_dir,
    run_crosscheck,
    load_expected_features,
    collect_records,
    read_sample_rows,
    write_tables,
)


def dense_backtest(pdf: pd.DataFrame, features) -> pd.DataFrame:
    pdf = pdf.assign(period=pdf["order_placed_at"].dt.strftime("%Y-%m"))
    folds = []
    for month, test_pdf in pdf[pdf["period"].between("2025-11", "2026-06")].groupby(
        "period"
    ):
        train_pdf = pdf[pdf["period"] < month]
        folds.append(
            test_pdf.assign(
                score=DenseLogisticRegression(train_pdf, features).score(test_pdf),
                train_rows=len(train_pdf),
            )
        )
    return pd.concat(folds)


def assert_metrics_match(row: dict, labels, scores) -> None:
    for name in {"roc_auc", "average_precision", "brier"} & row.keys():
        assert row[name] == pytest.approx(
            getattr(brute_force, name)(labels, scores), abs=1e-7
        ), name


def make_toy_df(spark, num_rows: int = 400):
    """Build a labelled DataFrame with predictive, constant, outlier and categorical features."""
    return spark.range(num_rows).selectExpr(
        "TIMESTAMP_NTZ '2025-09-01' + make_interval(0, 0, 0, int(id % 200)) AS order_placed_at",
        "double(id % 7) AS useful",
        "0.1D AS constant",
        "if(id = 3, 1e6, 0D) AS extreme",
        "string(id % 3) AS kind",
        "int(id = 3 OR pmod(hash(id), 20) < id % 7) AS returned",
    )


TOY_FEATURES = ("useful", "constant", "extreme", "kind")


def test_predictions_match_dense_reference(spark, rough_dir, tmp_path):
    predictions = (
        training.train_and_score(spark, rough_dir, tmp_path)
        .toPandas()
        .set_index("order_id")["score"]
    )
    unlabelled = load_expected_features(rough_dir, "unlabelled")
    expected = DenseLogisticRegression(
        load_expected_features(rough_dir), PRODUCTION_FEATURES
    ).score(unlabelled)
    assert len(predictions) == len(unlabelled)
    assert predictions[unlabelled["order_id"]].to_numpy() == pytest.approx(
        expected, abs=5.01e-7
    )

    workspace = Workspace(spark, tmp_path)
    expected_ids = {row["order_id"] for row in read_sample_rows("expected_keys")}
    check = workspace.read("prediction_check").first()
    actual_ids = set(predictions.index)
    assert (check.missing_ids, check.unexpected_ids) == (
        len(expected_ids - actual_ids),
        len(actual_ids - expected_ids),
    )
    assert workspace.read("score_drift").where(
        "dataset = 'current'"
    ).first().score_count == len(predictions)


def test_training_succeeds_without_past_scores(spark, tmp_path):
    assert (
        training.train_and_score(
            spark, write_tables(tmp_path / "data", past_scores=None), tmp_path
        ).count()
        > 0
    )
    assert not Workspace(spark, tmp_path).has("score_drift")


def test_saved_model_round_trips_and_missing_model_raises(spark, sample_dir, tmp_path):
    workspace = Workspace(spark, tmp_path)
    with pytest.raises(MissingInputError, match="No finished model"):
        artifacts.load_model(workspace)
    model = artifacts.load_deployed_model(Tables(spark, sample_dir))
    artifacts.save_model(workspace, model)
    assert artifacts.load_model(workspace) == model
    assert_same_rows(workspace.read("model"), Tables(spark, sample_dir).model_terms)


def test_coefficient_report_matches_dense_reference(spark, sample_dir):
    report = (
        training.coefficient_report(spark, sample_dir)
        .toPandas()
        .sort_values("coefficient_rank")
    )
    train_pdf = load_expected_features(sample_dir).query(
        "order_placed_at < '2026-04-01'"
    )
    expected = DenseLogisticRegression(train_pdf, FEATURES).weights.drop("intercept")
    assert dict(zip(report["term"], report["coefficient"])) == pytest.approx(
        expected.to_dict(), abs=1e-8
    )
    assert report["coefficient"].is_monotonic_decreasing
    assert report["odds_ratio"].tolist() == pytest.approx(
        np.exp(report["coefficient"]).tolist()
    )
    assert (
        report["listed"].tolist()
        == ["raises"] * 15 + [None] * (len(report) - 30) + ["lowers"] * 15
    )
    assert (
        report["category"].notna().tolist() == report["term"].str.contains("=").tolist()
    )


def test_fit_handles_constant_features_and_outliers(spark):
    df = make_toy_df(spark)
    model = fit_logistic(df, TOY_FEATURES, date(2026, 1, 1))
    scored = model.score(
        df.withColumn("kind", expr("if(useful = 1, 'unseen', kind)"))
    ).toPandas()
    reference_model = DenseLogisticRegression(
        df.toPandas().query("order_placed_at < '2026-01-01'"), TOY_FEATURES
    )
    assert model.scales["constant"] == (0.1, 1)
    assert scored["score"].to_numpy() == pytest.approx(
        reference_model.score(scored), abs=1e-9
    )


def test_high_cardinality_fit_converges_in_shared_passes(spark, monkeypatch):
    df = make_toy_df(spark, 4200).withColumn("city", lit(""))
    pdf = df.toPandas().assign(city=lambda frame: (frame.index % 2003).astype(str))
    features = ("useful", "kind", "city")
    passes = []
    sum_derivatives = newton.sum_derivatives
    monkeypatch.setattr(
        newton,
        "sum_derivatives",
        lambda *args: passes.append(args) or sum_derivatives(*args),
    )
    specs = [ModelSpec(features, date(2025, month, 1)) for month in (10, 11, 12)] + [
        ModelSpec(features)
    ]
    df = spark.createDataFrame(pdf, df.schema)
    model = fit_logistic_models(df, specs)[specs[-1]]
    assert len(model.category_weights["city"]) == 2003 and len(passes) <= 8

    # At the optimum, each weight equals its feature-weighted residual sum; for the intercept, residuals sum to zero.
    scored = model.score(df).toPandas()
    residuals = scored["returned"] - scored["score"]
    z_useful = (scored["useful"] - pdf["useful"].mean()) / pdf["useful"].std(ddof=0)
    assert [residuals.sum(), residuals @ z_useful] == pytest.approx(
        [0, model.numeric_weights["useful"]], abs=1e-8
    )
    for feature, weights in model.category_weights.items():
        assert residuals.groupby(scored[feature]).sum().to_dict() == pytest.approx(
            weights, abs=1e-8
        )


def test_distributed_hessian_products_give_same_models_and_collect_only_vectors(
    spark, monkeypatch
):
    category_cols = {
        name: expr(f"string(pmod(xxhash64(useful, '{name}'), 40))")
        for name in ("city", "family")
    }
    df = materialize(make_toy_df(spark, 3000).withColumns(category_cols).coalesce(1))
    features = ("useful", *category_cols)
    specs = [ModelSpec(features), ModelSpec(features[:2], date(2025, 11, 1))]
    expected = fit_logistic_models(df, specs)
    collected = []
    to_arrow = type(df).toArrow
    monkeypatch.setattr(newton, "HEAD_COLUMNS", 2)
    monkeypatch.setattr(derivatives, "TASK_SUMS", 1)
    monkeypatch.setattr(
        type(df),
        "toArrow",
        lambda self: collected.append(to_arrow(self)) or collected[-1],
    )
    actual = fit_logistic_models(df, specs)

    # Each model has 82 entries in both its gradient and its Hessian diagonal, versus about 1,300 category pairs.
    assert max(map(len, collected)) <= len(specs) * (2 * 82 + 2)
    for spec in specs:
        assert_same_rows(actual[spec].score(df), expected[spec].score(df))


def test_conjugate_gradients_solves_batched_systems():
    factors = np.random.default_rng(0).normal(size=(3, 40, 12))
    matrices = factors.transpose(0, 2, 1) @ factors
    rhs = np.outer(np.arange(12), [1.0, 0.0, 1e-5])
    actual = newton.conjugate_gradients(
        lambda vectors: np.einsum("mij,jm->im", matrices, vectors), np.copy, rhs
    )
    assert actual.T == pytest.approx(
        np.linalg.solve(matrices, rhs.T[..., None])[..., 0], rel=1e-4, abs=0
    )


def test_stddev_is_numerically_stable_with_large_mean(spark):
    df = spark.range(1000).selectExpr("int(id % 3) AS window", "1e9 + id % 2 AS amount")
    assert encoding.fit_nested_encoders(df, ["amount"], 3)[-1].scales[
        "amount"
    ].spread == pytest.approx(0.5)


def test_encoder_table_supports_cardinality_above_max_terms(spark):
    features = ("amount", "city")
    df = spark.range(250_000).selectExpr(
        "id % 2 AS amount", "lpad(string(id), 6, '0') AS city"
    )
    encoder_df = materialize(encoding.build_encoder_table(df, features))
    assert (
        encoder_df.where("category_index = int(category)").count()
        == 250_000
        > encoding.MAX_TERMS
    )
    test_df = spark.createDataFrame(
        [(1, "249998"), (0, "unseen")], "amount long, city string"
    )
    unseen, known = collect_records(
        encoding.encode_with_table(test_df, encoder_df, features), "idx_city"
    )
    assert known == {
        "z_amount": pytest.approx(1),
        "idx_city": 249_998,
        "indicators": "0" * 249_998 + "10",
    }
    assert unseen == {
        "z_amount": pytest.approx(-1),
        "idx_city": -1,
        "indicators": "0" * 250_000,
    }


def test_rejects_invalid_training_data(spark, monkeypatch):
    df = make_toy_df(spark)
    with pytest.raises(ModelError, match="both returned and kept"):
        fit_logistic(df.where("returned = 0"), TOY_FEATURES)
    with pytest.raises(ModelError, match="both returned and kept"):
        fit_logistic(df.where("false"), TOY_FEATURES)
    with pytest.raises(SchemaError, match="must not be features"):
        fit_logistic(df, ["useful", "returned"])
    monkeypatch.setattr(encoding, "MAX_TERMS", 2)
    with pytest.raises(ModelError, match="identifiers"):
        fit_logistic(df, TOY_FEATURES)


def test_backtest_matches_separate_monthly_fits(spark, rough_dir, tmp_path):
    metrics = {
        row["period"]: row
        for row in collect_records(jobs.backtest_logistic(spark, rough_dir, tmp_path))
    }
    expected = dense_backtest(load_expected_features(rough_dir), FEATURES)
    assert set(metrics) == {*expected["period"], "pooled"}
    for month, fold in expected.groupby("period"):
        assert (metrics[month]["train_rows"], metrics[month]["test_rows"]) == (
            fold["train_rows"].iloc[0],
            len(fold),
        )
        assert_metrics_match(metrics[month], fold["returned"], fold["score"])
    assert (metrics["pooled"]["train_rows"], metrics["pooled"]["test_rows"]) == (
        None,
        len(expected),
    )
    assert_metrics_match(
        metrics["pooled"], expected["returned"], expected["score"].round(6)
    )

    stored = Workspace(spark, tmp_path).read("backtest_scores")
    assert_same_rows(
        stored,
        pa.Table.from_pandas(expected[stored.columns], preserve_index=False),
        tolerance=1e-6,
    )


def test_backtest_skips_and_reports_untestable_months(spark):
    month = date_format("order_placed_at", "yyyy-MM")
    df = make_toy_df(spark).where(
        ((month >= "2025-11") | (col("returned") == 0)) & (month != "2026-01")
    )
    backtest = experiments.monthly_backtest(df, {"toy": TOY_FEATURES})
    metrics = backtest.quality()
    assert [row["period"] for row in collect_records(metrics, "period")] == [
        "2025-12",
        "2026-02",
        "2026-03",
        "pooled",
    ]
    assert dict(backtest.skipped_months(metrics).collect()) == {
        "2025-11": "one_outcome_in_training",
        **dict.fromkeys(["2026-01", "2026-04", "2026-05", "2026-06"], "no_orders"),
    }


def test_labels_do_not_leak_into_same_or_earlier_month_scores(spark):
    def sum_scores_by_month(orders) -> pd.Series:
        scored = experiments.monthly_backtest(
            orders, {"toy": TOY_FEATURES}
        ).scored.toPandas()
        return scored.groupby("period")["score"].sum()

    df = make_toy_df(spark)
    flipped_df = df.withColumn(
        "returned", expr("if(month(order_placed_at) = 1, 1 - returned, returned)")
    )
    score_diff = (sum_scores_by_month(flipped_df) - sum_scores_by_month(df)).abs()
    assert (score_diff[:"2026-01"] < 1e-9).all() and (score_diff["2026-02":] > 1).all()


def test_capped_backtests_match_separate_fits(spark, sample_dir, tmp_path):
    results = {
        row["cap"]: row
        for row in collect_records(
            jobs.diagnose_extreme_history(spark, sample_dir, tmp_path)
        )
    }
    features = load_expected_features(sample_dir)
    assert set(results) == {"none", "4", "3", "2"}
    for cap, row in results.items():
        capped = features["customer_prior_returns"].clip(
            upper=None if cap == "none" else int(cap)
        )
        expected = dense_backtest(
            features.assign(customer_prior_returns=capped), PRODUCTION_FEATURES
        )
        top_decile = expected[expected["score"] >= expected["score"].quantile(0.9)]
        flagged = expected[expected["score"] >= 0.12]
        assert_metrics_match(row, expected["returned"], expected["score"])
        assert row["scored_rows"] == len(expected)
        assert row["top_mean_score"] == pytest.approx(top_decile["score"].mean())
        assert row["top_return_rate"] == pytest.approx(top_decile["returned"].mean())
        assert row["monthly_flagged"] == pytest.approx(
            len(flagged) * 700 / len(expected)
        )
        assert row["monthly_net"] == pytest.approx(
            (402.5 * flagged["returned"] - 45).sum() * 700 / len(expected)
        )

    workspace = Workspace(spark, tmp_path)
    for table_name in (
        "prior_returns_distribution",
        "prior_orders_tail",
        "heavy_returner_cohorts",
        "high_score_share",
    ):
        assert_same_rows(
            workspace.read(table_name), run_crosscheck(table_name, sample_dir)
        )
    assert workspace.read("highest_scores").count() == 10


def test_policies_are_evaluated_on_stored_backtest_scores(spark, sample_dir, tmp_path):
    ranking = jobs.backtest_to_policy(spark, sample_dir, tmp_path)
    workspace = Workspace(spark, tmp_path)
    scores = collect_records(
        workspace.read("backtest_scores").withColumnRenamed(
            "order_value_inr_fixed", "order_value_inr"
        )
    )
    data_dir = write_tables(tmp_path / "data", past_scores=scores)
    assert {row["scored_rows"] for row in collect_records(ranking)} == {len(scores)}
    assert_same_rows(
        ranking.drop("scored_rows"), run_crosscheck("choose_policy", data_dir)
    )
    assert_same_rows(
        workspace.read("policy_threshold_sweep"),
        run_crosscheck("policy_threshold_sweep", data_dir),
    )


def test_ablations_match_separate_fits(spark, sample_dir):
    results = {
        row["experiment"]: row
        for row in collect_records(jobs.ablate_logistic(spark, sample_dir))
    }
    pdf = load_expected_features(sample_dir)
    train_pdf = pdf.query("order_placed_at < '2026-04-01'")
    val_pdf = pdf.query("order_placed_at >= '2026-04-01'")
    assert [results[name]["feature_count"] for name in sorted(results)] == [
        24,
        23,
        21,
        23,
        23,
        22,
    ]
    for name, row in results.items():
        features = [
            feature
            for feature in FEATURES
            if feature not in experiments.LOGISTIC_ABLATIONS.get(name, ())
        ]
        assert_metrics_match(
            row,
            val_pdf["returned"],
            DenseLogisticRegression(train_pdf, features).score(val_pdf),
        )
        for metric in ("roc_auc", "average_precision"):
            assert row[f"delta_{metric}"] == row[metric] - results["full"][metric]


def test_model_with_categorical_interactions_matches_dense_reference(spark, sample_dir):
    results = {
        row["experiment"]: row
        for row in collect_records(jobs.compare_interactions(spark, sample_dir))
    }
    pdf = load_expected_features(sample_dir)
    pdf = pdf.assign(
        first=pdf["city"] + "/" + pdf["family"],
        second=pdf["city"] + "/" + pdf["payment_mode"],
    )
    train_pdf, val_pdf = (
        pdf.query(f"order_placed_at {op} '2026-04-01'") for op in ("<", ">=")
    )
    scores = DenseLogisticRegression(
        train_pdf, [*PRODUCTION_FEATURES, "first", "second"]
    ).score(val_pdf)
    interaction_result = results["city_by_family_and_payment"]
    assert (
        interaction_result["weight_count"]
        > newton.HEAD_COLUMNS
        > results["full"]["weight_count"]
    )
    assert interaction_result["roc_auc"] == pytest.approx(
        brute_force.roc_auc(val_pdf["returned"], scores)
    )
    assert (
        interaction_result["delta_roc_auc"]
        == interaction_result["roc_auc"] - results["full"]["roc_auc"]
    )


def test_permutation_importance_matches_full_column_permutation(spark):
    data_dir = get_sample_data_dir("sf0.01")
    pdf = load_expected_features(data_dir).query("order_placed_at >= '2026-04-01'")
    contributions = pd.DataFrame(0.0, pdf.index, PRODUCTION_FEATURES)
    for term in read_sample_rows("model_terms"):
        if term["feature"] != "intercept":
            values = pdf[term["feature"]]
            encoded = (
                values == term["category"]
                if term["category"]
                else (values - term["center"]) / term["spread"]
            )
            contributions[term["feature"]] += term["coef"] * encoded
    log_odds = contributions.sum(axis=1)
    rng = np.random.default_rng(0)
    base_auc = brute_force.roc_auc(pdf["returned"], log_odds)

    ranking = collect_records(
        jobs.permutation_importance_deployed(spark, data_dir), "importance_rank"
    )
    assert sorted(row["feature"] for row in ranking) == sorted(PRODUCTION_FEATURES)
    assert ranking == sorted(ranking, key=lambda row: -row["mean_drop"])
    for row in ranking:
        contribution = contributions[row["feature"]]
        other_terms = log_odds - contribution
        permuted_aucs = [
            brute_force.roc_auc(
                pdf["returned"], other_terms + rng.permutation(contribution)
            )
            for _ in range(20)
        ]
        assert row["base_roc_auc"] == pytest.approx(base_auc, abs=1e-6)
        assert row["mean_drop"] == pytest.approx(
            base_auc - np.mean(permuted_aucs), abs=0.25 / np.sqrt(pdf["returned"].sum())
        )


def test_experiments_read_stored_features_with_one_file_per_month(
    spark, sample_dir, tmp_path
):
    prepare_features(spark, sample_dir, tmp_path)
    workspace = Workspace(spark, tmp_path)
    assert len(artifacts.load_features(workspace, "labelled").inputFiles()) == 15
    assert workspace.read("implausible_orders").count() == len(
        run_crosscheck("implausible_orders", sample_dir)
    )
    actual = jobs.ablate_logistic(spark, tmp_path / "no data", features_dir=tmp_path)
    assert_same_rows(actual, jobs.ablate_logistic(spark, sample_dir))


def test_release_comparison_reports_risk_band_transitions(spark, sample_dir):
    unlabelled = load_expected_features(sample_dir, "unlabelled")
    unlabelled = unlabelled.assign(
        new=DenseLogisticRegression(
            load_expected_features(sample_dir), PRODUCTION_FEATURES
        ).score(unlabelled)
    )
    orders = unlabelled.merge(
        run_crosscheck("score_orders", sample_dir).to_pandas(), on="order_id"
    )
    bands = ["Low", "Medium", "High", "Very high"]
    new_band = pd.cut(
        orders["new"], [0, 0.08, 0.12, 0.25, 2], right=False, labels=bands
    )
    transitions = collect_records(training.compare_releases(spark, sample_dir))
    assert len(transitions) == 16
    for row in transitions:
        group = orders[
            (orders["risk_band"] == row["deployed_band"])
            & (new_band == row["new_band"])
        ]
        call_delta = (row["new_band"] in bands[2:]) - (
            row["deployed_band"] in bands[2:]
        )
        expected_stats = [
            group["score"].mean(),
            group["new"].mean(),
            (group["new"] - group["score"]).abs().max(),
        ]
        assert (row["order_count"], row["action_change"]) == (
            len(group),
            ["none", "call_added", "call_dropped"][call_delta],
        )
        assert list(row.values())[-3:] == (
            pytest.approx(expected_stats, abs=1e-6) if len(group) else [None] * 3
        )


def test_policy_backtest_uses_best_threshold_from_prior_months(spark, sample_dir):
    pdf = dense_backtest(load_expected_features(sample_dir), PRODUCTION_FEATURES)
    returned = pdf["returned"]
    lost_margin = 0.12 * 0.15 * pdf["order_value_inr_fixed"]
    call_gain = 402.5 * returned - 45
    hold_gain = 138 * returned - lost_margin * (1 - returned)
    gains = {
        "call": call_gain,
        "hold": hold_gain,
        "hold_call": hold_gain + 354.2 * returned - 45,
    }
    results = collect_records(jobs.backtest_production_policy(spark, sample_dir))
    report = {(row["policy"], row["period"]): row for row in results}
    assert len(report) == 5 * 9
    for policy in {policy for policy, _ in report}:
        eligible = (pdf["shield_member"] == "N") | (policy in gains)
        flags = pd.DataFrame(
            {
                threshold: eligible & (pdf["score"].round(6) >= threshold)
                for threshold in THRESHOLDS
            }
        )
        net_gains = (
            flags.mul(gains[policy.removesuffix("_non_members")], axis=0)
            .groupby(pdf["period"])
            .sum()
        )
        counts = flags.groupby(pdf["period"]).sum()
        applied_thresholds = (
            net_gains.cumsum().round(6).idxmax(axis=1).shift(fill_value=0.12)
        )
        for period, months in [
            *((month, [month]) for month in net_gains.index),
            ("pooled", net_gains.index),
        ]:
            num_rows = pdf["period"].isin(months).sum()
            period_gains = net_gains.loc[months].sum().round(6)
            flagged, net = (
                sum(table.loc[month, applied_thresholds[month]] for month in months)
                for table in (counts, net_gains)
            )
            expected = [
                num_rows,
                applied_thresholds.get(period),
                flagged,
                net * 700 / num_rows,
                period_gains.idxmax(),
                period_gains.max() * 700 / num_rows,
            ]
            assert list(report[policy, period].values())[2:] == pytest.approx(expected)


def test_moment_aggregation_over_many_features_uses_whole_stage_codegen(
    spark, monkeypatch
):
    factors = {f"x{factor}": factor for factor in range(1, 21)}
    input_df = spark.range(100).selectExpr(
        *(f"id * {factor} AS {name}" for name, factor in factors.items())
    )
    collected, collect = [], type(input_df).collect
    monkeypatch.setattr(
        type(input_df), "collect", lambda df: collected.append(df) or collect(df)
    )
    encoder = encoding.fit_encoder(input_df, list(factors))
    assert encoder.row_count == 100 and list(encoder.scales) == list(factors)
    for name, factor in factors.items():
        assert encoder.scales[name] == pytest.approx(
            (49.5 * factor, np.arange(100).std() * factor)
        )
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in collected]
    assert plans and all("*(1) HashAggregate" in plan for plan in plans)
