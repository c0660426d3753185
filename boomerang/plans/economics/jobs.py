"""Cost-benefit analysis of the policies on logged out-of-sample scores, in rupees per typical month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from boomerang.economics import calls, policies
from boomerang.evaluation import thresholds
from boomerang.session import cached
from boomerang.settings import CALL_THRESHOLD
from boomerang.sources.tables import Tables
from boomerang.sources.workspace import Workspace


def choose_policy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the five policies by monthly savings, each at its best threshold.

    Writes the supporting reports: threshold and top-percent sweeps, hold scenarios, the membership
    breakdown, the best policy's bootstrap interval, and an analysis of why accuracy is the wrong target.
    """
    scores = _load_past_scores(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    grid = [
        *policies.THRESHOLDS,
        *policies.HOLD_THRESHOLDS,
        *policies.MEMBERSHIP_THRESHOLDS,
    ]
    with cached(
        thresholds.aggregate_by_threshold_bin(
            scores, [*grid, *thresholds.ACCURACY_THRESHOLDS], flags=["Y", "N"]
        )
    ) as binned_scores:
        sweep = policies.threshold_sweep(binned_scores)
        reports = {
            "bootstrap_policy": lambda: policies.bootstrap_best_policy_gain(
                scores, policies.leaderboard(sweep)
            ),
            "policy_top_percent": lambda: policies.top_percent_sweep(scores),
            "accuracy_target_gap": lambda: thresholds.precision_for_accuracy(scores),
            "policy_threshold_sweep": sweep,
            "hold_sensitivity": lambda: policies.hold_scenarios(binned_scores),
            "policy_by_membership": lambda: policies.gains_by_membership(binned_scores),
            "accuracy_sweep": lambda: thresholds.accuracy_by_threshold(binned_scores),
        }
        return policies.leaderboard(
            workspace.write_all(reports)["policy_threshold_sweep"]
        )


def stress_call_policy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the call policy's gain at every threshold under decreasing prevention rates.

    Also writes the break-even prevention rate, the completion and return-cost scenarios, and the monthly gains.
    """
    month = trunc("order_placed_at", "month").alias("order_placed_at")
    grid = [CALL_THRESHOLD, *calls.THRESHOLDS]
    with cached(
        thresholds.aggregate_by_threshold_bin(
            _load_past_scores(spark, data_dir), grid, keep=[month]
        )
    ) as binned_scores:
        reports = {
            "prevention_sensitivity": lambda: calls.prevention_scenarios(binned_scores),
            "min_prevention_rate": lambda: calls.break_even_prevention_rate(
                binned_scores
            ),
            "completion_sensitivity": lambda: calls.completion_scenarios(binned_scores),
            "return_cost_sensitivity": lambda: calls.return_cost_scenarios(
                binned_scores
            ),
            "monthly_call_stability": lambda: calls.monthly_call_gains(binned_scores),
        }
        return Workspace(spark, output_dir).write_all(reports)["prevention_sensitivity"]


def policy_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute call, hold and combined policy gains at each threshold, for all customers and for non-members only."""
    return policies.threshold_sweep(_load_past_scores(spark, data_dir))


def policy_top_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each policy's gain when a fixed percentage of the riskiest orders is flagged."""
    return policies.top_percent_sweep(_load_past_scores(spark, data_dir))


def policy_by_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each policy's gain or loss by membership status."""
    return policies.gains_by_membership(_load_past_scores(spark, data_dir))


def hold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether holding risky orders is profitable under different margins and cancellation rates."""
    return policies.hold_scenarios(_load_past_scores(spark, data_dir))


def bootstrap_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for the best policy's monthly savings."""
    scores = _load_past_scores(spark, data_dir)
    return policies.bootstrap_best_policy_gain(
        scores, policies.leaderboard(policies.threshold_sweep(scores))
    )


def min_prevention_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum fraction of returns that calls must prevent to break even."""
    return calls.break_even_prevention_rate(_load_past_scores(spark, data_dir))


def completion_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the call policy's costs and savings at different call completion rates."""
    return calls.completion_scenarios(_load_past_scores(spark, data_dir))


def return_cost_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how the break-even point, savings and best threshold vary with the cost of a return."""
    return calls.return_cost_scenarios(_load_past_scores(spark, data_dir))


def monthly_call_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the call policy is profitable in every month and identify the worst month."""
    return calls.monthly_call_gains(_load_past_scores(spark, data_dir))


def _load_past_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).past_scores
