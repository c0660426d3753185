"""Sensitivity analysis of the net gain from confirmation calls."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, max_by, stddev_samp, struct

from boomerang.economics.costs import Costs
from boomerang.economics.policies import round_for_ranking
from boomerang.evaluation.thresholds import flag_totals
from boomerang.functions.numbers import ratio, round_half_even
from boomerang.functions.times import month_label
from boomerang.operators.reports import window_aggregate, expand_grid, position
from boomerang.settings import CALL_THRESHOLD

# Default scenario values for the standard reports.
THRESHOLDS = (0.08, 0.10, 0.12, 0.15, 0.20, 0.25, 0.30)
PREVENTION_RATES = (0.10, 0.15, 0.20, 0.25, 0.35)
COMPLETION_RATES = (0.6, 0.8, 1.0)
RETURN_COSTS = (600, 1150)


def prevention_scenarios(
    scored: DataFrame,
    rates: Sequence[float] = PREVENTION_RATES,
    thresholds: Sequence[float] = THRESHOLDS,
    costs: Costs = Costs(),
) -> DataFrame:
    """Compute the monthly net gain from calls for each combination of prevention rate and threshold."""
    scenario = replace(costs, prevention_rate=col("prevention_rate"))
    estimates = expand_grid(
        flag_totals(scored, thresholds), prevention_rate=rates
    ).select(
        "prevention_rate",
        "threshold",
        scenario.break_even().alias("break_even"),
        costs.monthly("flagged_count").alias("monthly_flagged"),
        costs.monthly(scenario.call_gain()).alias("monthly_net"),
    )
    gain_desc = round_for_ranking("monthly_net").desc()
    return estimates.withColumns(
        {
            "is_best_threshold": position(
                gain_desc, "threshold", within=["prevention_rate"]
            )
            == 1,
            "is_best_overall": position(gain_desc, "prevention_rate", "threshold") == 1,
        }
    )


def break_even_prevention_rate(
    scored: DataFrame, threshold: float = CALL_THRESHOLD, costs: Costs = Costs()
) -> DataFrame:
    """Compute the prevention rate at which calls break even, and the assumed rate's safety margin above it."""
    min_rate = ratio(
        costs.call_cost * col("flagged_count"),
        costs.return_cost * col("flagged_returns"),
    )
    return flag_totals(scored, [threshold]).select(
        "flagged_count",
        "flagged_returns",
        costs.monthly("flagged_count").alias("monthly_flagged"),
        ratio("flagged_returns", "flagged_count").alias("flagged_precision"),
        min_rate.alias("min_prevention_rate"),
        (costs.prevention_rate - min_rate).alias("safety_margin"),
    )


def completion_scenarios(
    scored: DataFrame,
    rates: Sequence[float] = COMPLETION_RATES,
    threshold: float = CALL_THRESHOLD,
    costs: Costs = Costs(),
) -> DataFrame:
    """Compute monthly spend and savings for each call completion rate."""
    rate = col("completion_rate")
    completed_calls = rate * costs.monthly("flagged_count")
    estimates = expand_grid(
        flag_totals(scored, [threshold]), completion_rate=rates
    ).select(
        rate,
        costs.monthly("flagged_count").alias("monthly_flagged"),
        completed_calls.alias("monthly_calls"),
        (costs.call_cost * completed_calls).alias("monthly_spend"),
        (rate * costs.monthly(costs.prevented_cost())).alias("monthly_gross"),
    )
    return estimates.withColumn("monthly_net", expr("monthly_gross - monthly_spend"))


def return_cost_scenarios(
    scored: DataFrame,
    return_costs: Sequence[float] = RETURN_COSTS,
    threshold: float = CALL_THRESHOLD,
    candidate_thresholds: Sequence[float] = THRESHOLDS,
    costs: Costs = Costs(),
) -> DataFrame:
    """Compute the monthly net gain at the current threshold and at the best threshold for each return cost."""
    scenario = replace(costs, return_cost=col("return_cost"))
    estimates = expand_grid(
        flag_totals(scored, [threshold, *candidate_thresholds]),
        return_cost=return_costs,
    )
    estimates = estimates.withColumn("net", costs.monthly(scenario.call_gain()))
    is_current_threshold = col("threshold") == threshold
    rank_key = struct(round_for_ranking("net"), -col("threshold"))
    return estimates.groupBy("return_cost").agg(
        scenario.break_even().alias("break_even"),
        max_by(costs.monthly("flagged_count"), is_current_threshold).alias(
            "monthly_flagged"
        ),
        max_by("net", is_current_threshold).alias("monthly_net"),
        max_by("threshold", rank_key).alias("best_threshold"),
        max_by("net", rank_key).alias("best_monthly_net"),
    )


def monthly_call_gains(
    scored: DataFrame, threshold: float = CALL_THRESHOLD, costs: Costs = Costs()
) -> DataFrame:
    """Compute each month's net gain from calls, scaled to typical monthly volume, and flag the worst month."""
    monthly_totals = flag_totals(
        scored.withColumn("placed_month", month_label()),
        [threshold],
        by=["placed_month"],
    )
    estimates = monthly_totals.select(
        "placed_month",
        "order_count",
        "flagged_count",
        (costs.prevention_rate * col("flagged_returns")).alias("returns_prevented"),
        ratio("flagged_returns", "flagged_count", if_empty=0).alias(
            "flagged_precision"
        ),
        costs.call_gain().alias("total_net"),
        costs.monthly("flagged_count").alias("scaled_flagged"),
        costs.monthly(costs.call_gain()).alias("scaled_net"),
    )
    return estimates.withColumns(
        {
            "is_worst": position(round_for_ranking("scaled_net"), "placed_month") == 1,
            "net_std": window_aggregate(
                stddev_samp(round_half_even(col("scaled_net"), 1))
            ),
        }
    )
