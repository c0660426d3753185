"""Model experiments.

Each job builds the labelled features once for all its fits, or reads them from `features_dir`, the output of
`prepare_features`. Jobs that use the challenger train it, or load it from `challenger_dir`, the output of
`compare_models`.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from boomerang.audit import drift
from boomerang.audit.duplicates import unmatched_orders
from boomerang.economics import policies
from boomerang.errors import BoomerangError
from boomerang.evaluation import bootstrap, calibration, lift, metrics, monitoring
from boomerang.functions.numbers import round_half_even
from boomerang.functions.times import Period
from boomerang.models import experiments
from boomerang.models.boosted import (
    MAX_ROUNDS,
    BoostedModel,
    TrainingSet,
    fit_challenger,
    trace_early_stopping,
)
from boomerang.models.contest import SCORE_COLUMNS, run_model_comparison
from boomerang.models.importance import boosted_importance, logistic_importance
from boomerang.operators.dedupe import drop_feed_duplicates
from boomerang.operators.features import FEATURES, PRODUCTION_FEATURES
from boomerang.operators.reports import union_all
from boomerang.plans import steps
from boomerang.session import cached, run_concurrently, materialize
from boomerang.settings import FIT_PERIOD, VALIDATION_PERIOD
from boomerang.sources import artifacts
from boomerang.sources.tables import Tables
from boomerang.sources.workspace import Workspace

TOP_N_FEATURES = 15


def compare_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_rounds: int = MAX_ROUNDS,
    features_dir: str | None = None,
) -> DataFrame:
    """Fit a constant baseline, the logistic model and the boosted challenger, and compare them out of time.

    Writes the validation scores, lift tables and bootstrap intervals of both trained models, and the
    challenger itself with its early stopping trace, calibration and slice reports.
    """
    comparison = run_model_comparison(
        _features(spark, data_dir, features_dir), max_rounds
    )
    workspace = Workspace(spark, output_dir)
    artifacts.save_challenger(workspace, comparison.challenger, comparison.trace)
    scores = comparison.stored_scores()
    model_scores = metrics.unpivot_model_scores(scores, SCORE_COLUMNS).filter(
        "model != 'baseline'"
    )
    challenger_scores = model_scores.filter("model = 'boosted'")
    outputs = {
        "model_comparison": comparison.quality,
        "validation_scores": scores.drop(*metrics.SLICE_COLUMNS),
        "validation_intervals": lambda: bootstrap.metric_intervals(model_scores),
        "validation_lift": lambda: lift.lift_at(model_scores),
        "boosted_calibration": lambda: calibration.calibration_bins(challenger_scores),
        "boosted_slices": lambda: metrics.evaluate_slices(challenger_scores, ["model"]),
    }
    return workspace.write_all(outputs)["model_comparison"]


def pick_boosting_rounds(
    spark: SparkSession,
    data_dir: str,
    max_rounds: int = MAX_ROUNDS,
    features_dir: str | None = None,
) -> DataFrame:
    """Report the holdout loss after each boosting round and the number of trees selected by early stopping."""
    train_df = _features(spark, data_dir, features_dir, FIT_PERIOD)
    return trace_early_stopping(
        TrainingSet(train_df, FEATURES), train_df, max_rounds=max_rounds
    ).to_table(spark)


def boosted_validation_scores(
    spark: SparkSession,
    data_dir: str,
    max_rounds: int = MAX_ROUNDS,
    features_dir: str | None = None,
    challenger_dir: str | None = None,
) -> DataFrame:
    """Score every validation order with the challenger trained on the fit period."""
    features_df = _features(spark, data_dir, features_dir)
    model = _load_or_fit_challenger(features_df, challenger_dir, max_rounds)
    return model.score(features_df.filter(VALIDATION_PERIOD.contains())).select(
        "order_id",
        "returned",
        round_half_even(col("score"), 6).alias("score"),
        lit(model.rounds).alias("rounds"),
    )


def backtest_logistic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Refit the logistic model for each month on earlier orders only, and report its monthly and pooled metrics.

    Writes the feature and quarantine tables, `backtest_scores`, `backtest_quality` and `skipped_months`.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    features_df = artifacts.save_features(
        workspace, "labelled", steps.prepare_dataset(tables, "labelled")
    )

    def reconcile_orders() -> None:
        written_orders = union_all([features_df, workspace.read("labelled_quarantine")])
        mismatch = unmatched_orders(
            drop_feed_duplicates(tables.labelled), written_orders
        ).first()
        if mismatch:
            raise BoomerangError(
                f"Features and quarantine do not match the orders, for example {mismatch.order_id}."
            )

    run_backtest = partial(
        experiments.monthly_backtest, features_df, {experiments.FULL_MODEL: features}
    )
    _, backtest = run_concurrently(spark, [reconcile_orders, run_backtest])
    return _write_backtest(workspace, backtest)["backtest_quality"]


def backtest_production_policy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features_dir: str | None = None,
) -> DataFrame:
    """Backtest the production model and compute each policy's value, with thresholds tuned on earlier months only.

    Writes `backtest_scores`, `backtest_quality`, `skipped_months` and the pooled `policy_threshold_sweep`.
    """
    workspace = Workspace(spark, output_dir)
    features_df = _features(spark, data_dir, features_dir)
    backtest = experiments.monthly_backtest(
        features_df, {experiments.FULL_MODEL: PRODUCTION_FEATURES}
    )
    scores = _write_backtest(workspace, backtest)["backtest_scores"]
    policy_input = scores.withColumnRenamed("order_value_inr_fixed", "order_value_inr")
    workspace.write("policy_threshold_sweep", policies.threshold_sweep(policy_input))
    return policies.walk_forward(policy_input)


def backtest_to_policy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: Sequence[str] = FEATURES,
    features_dir: str | None = None,
) -> DataFrame:
    """Run a backtest from raw orders and rank the policies by their value on its out-of-sample scores.

    Writes `backtest_scores` and `policy_threshold_sweep`.
    """
    workspace = Workspace(spark, output_dir)
    backtest = experiments.monthly_backtest(
        _features(spark, data_dir, features_dir), {experiments.FULL_MODEL: features}
    )
    scores = workspace.write("backtest_scores", backtest.stored_scores())
    policy_input = scores.withColumnRenamed("order_value_inr_fixed", "order_value_inr")
    ranking = policies.leaderboard(
        workspace.write(
            "policy_threshold_sweep", policies.threshold_sweep(policy_input)
        )
    )
    return ranking.selectExpr(
        "policy", f"{scores.count()}L AS scored_rows", "* EXCEPT (policy)"
    )


def backtest_boosted(
    spark: SparkSession,
    data_dir: str,
    rounds: int = experiments.BOOSTED_BACKTEST_ROUNDS,
    features_dir: str | None = None,
) -> DataFrame:
    """Backtest the challenger over six consecutive periods to check the stability of its metrics."""
    return experiments.boosted_backtest(
        _features(spark, data_dir, features_dir), rounds=rounds
    )


def diagnose_extreme_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features_dir: str | None = None,
) -> DataFrame:
    """Rerun the monthly backtest with prior returns capped to check whether frequent returners distort the model.

    Writes the history distributions, the frequent-returner cohorts, and the share and profiles of very high scores.
    """
    tables = Tables(spark, data_dir)
    past = tables.past_scores
    current = tables.current_scores
    history_columns = [
        "dataset",
        "customer_prior_orders",
        "customer_prior_returns",
        "returned",
    ]
    with cached(steps.load_combined_orders(tables).select(history_columns)) as orders:
        outputs = {
            "capped_backtests": lambda: experiments.capped_history_backtest(
                _features(spark, data_dir, features_dir)
            ),
            "prior_returns_distribution": lambda: drift.prior_return_levels(orders),
            "prior_orders_tail": lambda: drift.prior_order_tail(orders),
            "heavy_returner_cohorts": lambda: drift.frequent_returner_cohorts(orders),
            "high_score_share": lambda: monitoring.high_score_shares(past, current),
            "highest_scores": lambda: monitoring.extreme_profiles(
                current, steps.unlabelled_features(tables), lowest=0
            ),
        }
        return Workspace(spark, output_dir).write_all(outputs)["capped_backtests"]


def ablate_logistic(
    spark: SparkSession, data_dir: str, features_dir: str | None = None
) -> DataFrame:
    """Measure each feature group's contribution to the logistic model by refitting without it."""
    return experiments.logistic_ablation(_features(spark, data_dir, features_dir))


def compare_interactions(
    spark: SparkSession, data_dir: str, features_dir: str | None = None
) -> DataFrame:
    """Test whether categorical interactions, such as city by product family, improve the production model."""
    return experiments.logistic_interactions(_features(spark, data_dir, features_dir))


def ablate_boosted(
    spark: SparkSession,
    data_dir: str,
    max_rounds: int = MAX_ROUNDS,
    features_dir: str | None = None,
    challenger_dir: str | None = None,
) -> DataFrame:
    """Measure each broad feature group's contribution to the challenger by retraining without it."""
    rounds = (
        artifacts.load_challenger(Workspace(spark, challenger_dir)).rounds
        if challenger_dir
        else None
    )
    return experiments.boosted_ablation(
        _features(spark, data_dir, features_dir), max_rounds=max_rounds, rounds=rounds
    )


def permutation_importance_boosted(
    spark: SparkSession,
    data_dir: str,
    max_rounds: int = MAX_ROUNDS,
    features_dir: str | None = None,
    challenger_dir: str | None = None,
) -> DataFrame:
    """Return the challenger's top 15 features by permutation importance (drop in validation ROC-AUC)."""
    features_df = _features(spark, data_dir, features_dir)
    model = _load_or_fit_challenger(features_df, challenger_dir, max_rounds)
    importance = boosted_importance(
        features_df.filter(VALIDATION_PERIOD.contains()), model
    )
    return importance.filter(col("importance_rank") <= TOP_N_FEATURES)


def permutation_importance_deployed(
    spark: SparkSession, data_dir: str, features_dir: str | None = None
) -> DataFrame:
    """Compute each feature's permutation importance (drop in validation ROC-AUC) for the deployed model."""
    model = artifacts.load_deployed_model(Tables(spark, data_dir))
    return logistic_importance(
        _features(spark, data_dir, features_dir, VALIDATION_PERIOD), model
    )


def _features(
    spark: SparkSession,
    data_dir: str,
    features_dir: str | None,
    period: Period | None = None,
) -> DataFrame:
    if features_dir:
        return artifacts.load_features(
            Workspace(spark, features_dir), "labelled", period
        )
    return materialize(steps.labelled_features(Tables(spark, data_dir), period))


def _load_or_fit_challenger(
    features_df: DataFrame, challenger_dir: str | None, max_rounds: int
) -> BoostedModel:
    if challenger_dir:
        return artifacts.load_challenger(
            Workspace(features_df.sparkSession, challenger_dir)
        )
    return fit_challenger(features_df, FEATURES, max_rounds)[0]


def _write_backtest(
    workspace: Workspace, backtest: experiments.Backtest
) -> dict[str, DataFrame]:
    written = workspace.write_all(
        {
            "backtest_scores": backtest.stored_scores(),
            "backtest_quality": backtest.quality,
        }
    )
    workspace.write(
        "skipped_months", backtest.skipped_months(written["backtest_quality"])
    )
    return written
