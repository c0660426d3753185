"""Tests for the compact design matrix used to fit logistic regression models."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import concat_ws, expr

from boomerang.models import derivatives, design, newton
from boomerang.models.training import ModelSpec, fit_logistic, fit_logistic_models
from tests.brute_force import DenseLogisticRegression
from tests.support import assert_same_rows, measured

NUMERIC_FEATURES = tuple(f"x{i}" for i in range(12))


def make_wide_df(spark, n_rows: int):
    return spark.range(0, n_rows, 1, 2).selectExpr(
        "TIMESTAMP_NTZ '2025-09-01' + make_interval(0, 0, 0, int(id % 90)) AS order_placed_at",
        *(f"pmod(hash(id, '{name}'), 50) AS {name}" for name in NUMERIC_FEATURES),
        "string(pmod(hash(id, 1), 30)) AS city",
        "string(pmod(hash(id, 2), 10)) AS family",
        "int(pmod(hash(id), 200) < pmod(hash(id, 'x0'), 50)) AS returned",
    )


def test_design_blocks_use_about_one_byte_per_value(spark, monkeypatch):
    monkeypatch.setattr(
        newton,
        "converge",
        lambda blocks, *_: byte_counts.append(blocks.toArrow().nbytes),
    )
    byte_counts = []
    features = (*NUMERIC_FEATURES, "city", "family")
    fit_logistic_models(
        make_wide_df(spark, 30_000),
        [ModelSpec(features, date(2025, month, 1)) for month in (10, 11, 12)],
    )
    assert byte_counts[0] < 1.5 * 30_000 * len(features)


def test_multi_model_derivatives_match_dense_reference(spark, monkeypatch):
    monkeypatch.setattr(design, "BLOCK_ROWS", 300)
    monkeypatch.setattr(design, "BUNDLE_SIZE", 40)
    one_hot_index_exprs = [
        "3 + x3 % 3 AS a",
        "6 + int(family) AS b",
        "16 + int(city) AS c",
        "46 + x4 % 4 AS d",
    ]
    df = make_wide_df(spark, 3000).selectExpr(
        "x5 % 4 AS window",
        "returned",
        "1D AS one",
        "x0 / 9",
        "x1 / 7",
        *one_hot_index_exprs,
    )
    weights = np.random.default_rng(0).normal(size=(50, 32))
    windows = np.arange(32) % 3
    sums = derivatives.sum_derivatives(
        design.build_design_blocks(df, 3), weights, windows, np.arange(50)
    )

    data = df.toPandas().to_numpy()
    for model_idx, window in enumerate(windows):
        train = data[data[:, 0] <= window]
        dense = np.eye(50)[train[:, 5:].astype(int)].sum(axis=1)
        dense[:, :3] = train[:, 2:5]
        log_odds = dense @ weights[:, model_idx]
        probs = 1 / (1 + np.exp(-log_odds))
        assert sums.losses[model_idx] == pytest.approx(
            (np.logaddexp(0, log_odds) - train[:, 1] * log_odds).sum()
        )
        assert sums.gradients[:, model_idx] == pytest.approx(
            dense.T @ (probs - train[:, 1])
        )
        assert sums.head_blocks[model_idx] == pytest.approx(
            np.einsum("ri,r,rj->ij", dense, probs - probs**2, dense)
        )


def test_model_slightly_wider_than_head_block_avoids_job_per_hessian_vector_product(
    spark, monkeypatch
):
    df = make_wide_df(spark, 20_000).withColumn(
        "both", concat_ws("/", "city", "family")
    )
    features = ("x0", "city", "family", "both")
    with measured(spark) as metrics:
        model = fit_logistic(df, features)
    assert (
        len(model.category_weights["both"]) > newton.HEAD_COLUMNS
        and metrics["jobs"] < 60
    )
    monkeypatch.setattr(newton, "HEAD_COLUMNS", 400)
    assert_same_rows(
        model.to_terms(spark),
        fit_logistic(df, features).to_terms(spark),
        tolerance=1e-8,
    )


def test_multi_block_fit_with_high_cardinality_feature_matches_dense_reference(
    spark, monkeypatch
):
    monkeypatch.setattr(design, "BLOCK_ROWS", 400)
    monkeypatch.setattr(design, "GATHERED_ROWS", 1)
    df = make_wide_df(spark, 3000).withColumn(
        "amount", expr("x0 * 1000 + x1 * 7 + x2 / 100")
    )
    features = ("amount", "x3", "city", "family")
    scored = fit_logistic(df, features).score(df).toPandas()
    assert scored["score"].to_numpy() == pytest.approx(
        DenseLogisticRegression(scored, features).score(scored), abs=1e-9
    )


@pytest.mark.parametrize("n_models", [1, 12])
@pytest.mark.parametrize("log_odds", [-800.0, -45.0, 0.0, 45.0, 800.0])
def test_derivatives_are_numerically_stable_at_extreme_log_odds(
    spark, log_odds, n_models
):
    df = spark.range(0, 3000, 1, 1).selectExpr(
        "0 AS window", "int(id % 3 = 0) AS returned", "1D AS one"
    )
    weights = np.full((1, n_models), log_odds)
    windows = np.zeros(n_models)
    sums = derivatives.sum_derivatives(
        design.build_design_blocks(df, 1), weights, windows, np.arange(1)
    )
    positive_loss, negative_loss = np.logaddexp(0, [-log_odds, log_odds])
    assert sums.losses == pytest.approx(
        1000 * positive_loss + 2000 * negative_loss, rel=1e-12
    )
    assert sums.gradients == pytest.approx(
        3000 * np.exp(-positive_loss) - 1000, rel=1e-12
    )
    assert sums.diagonals == pytest.approx(
        3000 * np.exp(-positive_loss - negative_loss), rel=1e-12, abs=0
    )
