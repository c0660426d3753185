"""Cost-benefit evaluation and selection of policies on scored orders.

Scored orders must have the columns `score`, `returned`, `order_value_inr` and `shield_member`.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, isnull, lit, when

from boomerang.economics.costs import POLICIES, Costs
from boomerang.evaluation.bootstrap import RESAMPLES, bootstrap_mean_interval
from boomerang.evaluation.lift import top_percent_cutoffs
from boomerang.evaluation.metrics import score_curve
from boomerang.evaluation.thresholds import ALL_CUSTOMERS, flag_totals
from boomerang.operators.reports import (
    window_aggregate,
    expand_grid,
    with_monthly_and_pooled_periods,
    position,
    explode_rows,
)
from boomerang.settings import CALL_THRESHOLD, SEED

# Parameter grids for the standard reports. 0.1118 is the break-even probability of a call.
THRESHOLDS = (0.05, 0.08, 0.10, 0.1118, 0.12, 0.15, 0.20, 0.25, 0.30, 0.40, 0.50)
TOP_PERCENTS = (5, 10, 20, 30, 40)
MEMBERSHIP_THRESHOLDS = (0.10, 0.1118, 0.15, 0.20, 0.30)
HOLD_MARGINS = (0.10, 0.15, 0.20, 0.30)
HOLD_CANCEL_RATES = (0.06, 0.12, 0.18)
HOLD_THRESHOLDS = (0.1118, 0.20, 0.30)


def round_for_ranking(amount_col: str) -> Column:
    """Round an amount to 8 decimal places so that floating-point error does not break ties when ranking."""
    return F.round(amount_col, 8)


def threshold_sweep(
    scored: DataFrame, thresholds: Sequence[float] = THRESHOLDS, costs: Costs = Costs()
) -> DataFrame:
    """Compute flagged counts and net gain for each policy and threshold."""
    audiences = sorted({policy.audience for policy in POLICIES.values()})
    gains = _compute_policy_gains(
        flag_totals(scored, thresholds, audiences), costs
    ).filter("audience = policy_audience")
    return gains.select(
        "policy",
        "threshold",
        "flagged_count",
        "flagged_returns",
        "total_net",
        costs.monthly("flagged_count").alias("monthly_flagged"),
        costs.monthly("total_net").alias("monthly_net"),
        costs.break_even().alias("call_break_even"),
    )


def walk_forward(
    scored: DataFrame,
    thresholds: Sequence[float] = THRESHOLDS,
    initial_threshold: float = CALL_THRESHOLD,
    costs: Costs = Costs(),
) -> DataFrame:
    """Backtest each policy per month, using the best threshold over all prior months, and add a pooled total.

    The first month uses `initial_threshold`. Each row also reports the best threshold for that period in hindsight.
    Ties go to the lowest threshold. Also requires the `order_placed_at` column.
    """
    audiences = sorted({policy.audience for policy in POLICIES.values()})
    totals = flag_totals(
        with_monthly_and_pooled_periods(scored),
        [*thresholds, initial_threshold],
        audiences,
        by=["period"],
    )
    # The `pooled` period sorts after every month, so it never falls inside this window frame.
    prior_months = (
        Window.partitionBy("policy", "threshold")
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gains = _compute_policy_gains(totals, costs).filter("audience = policy_audience")
    gains = gains.withColumn("earlier_net", F.sum("total_net").over(prior_months))

    def is_best(amount_col: str) -> Column:
        return (
            position(
                round_for_ranking(amount_col).desc(),
                "threshold",
                within=["policy", "period"],
            )
            == 1
        )

    is_month = col("period") != "pooled"
    is_used = is_month & when(
        isnull("earlier_net"), col("threshold") == initial_threshold
    ).otherwise(is_best("earlier_net"))
    candidates = gains.withColumns(
        {"is_used": is_used, "is_hindsight": is_best("total_net")}
    )

    def sum_at_used_threshold(name: str) -> Column:
        used_sum = F.sum(when(col("is_used"), col(name)))
        return when(
            is_month, window_aggregate(used_sum, ["policy", "period"])
        ).otherwise(window_aggregate(used_sum, ["policy"]))

    report = candidates.select(
        "policy",
        "period",
        col("order_count").alias("test_rows"),
        when(is_month, sum_at_used_threshold("threshold")).alias("threshold"),
        sum_at_used_threshold("flagged_count").alias("flagged_count"),
        costs.monthly(sum_at_used_threshold("total_net")).alias("monthly_net"),
        col("threshold").alias("hindsight_threshold"),
        costs.monthly("total_net").alias("hindsight_net"),
        "is_hindsight",
    )
    return report.filter("is_hindsight").drop("is_hindsight")


def leaderboard(sweep: DataFrame) -> DataFrame:
    """Rank the policies in a `threshold_sweep` result by monthly net gain at their best threshold.

    The threshold is selected and evaluated on the same orders, so the gains are slightly optimistic.
    """
    gain_desc = round_for_ranking("monthly_net").desc()
    best_per_policy = sweep.withColumn(
        "place", position(gain_desc, "threshold", within=["policy"])
    ).filter("place = 1")
    ranked = best_per_policy.select(
        "policy",
        col("threshold").alias("best_threshold"),
        "monthly_flagged",
        "monthly_net",
        position(gain_desc, array_position(lit(list(POLICIES)), col("policy"))).alias(
            "policy_rank"
        ),
    )
    return ranked.withColumn("is_winner", expr("policy_rank = 1"))


def top_percent_sweep(
    scored: DataFrame, percents: Sequence[int] = TOP_PERCENTS, costs: Costs = Costs()
) -> DataFrame:
    """Compute each policy's gain from flagging each top percentage of orders by score, including ties."""
    cutoffs = dict(
        top_percent_cutoffs(score_curve(scored), percents)
        .select("top_pct", "score")
        .collect()
    )
    # Empty input has no cutoffs. The default threshold is arbitrary, since there is nothing to flag.
    thresholds = {percent: cutoffs.get(percent, 1.0) for percent in percents}
    cutoff_rows = (
        {
            "top_pct": percent,
            "cutoff_score": lit(cutoffs.get(percent)).cast("double"),
            "priced_at": threshold,
        }
        for percent, threshold in thresholds.items()
    )
    return (
        explode_rows(
            threshold_sweep(scored, list(thresholds.values()), costs),
            cutoff_rows,
            keep=["*"],
        )
        .filter("threshold = priced_at")
        .select(
            "policy",
            "top_pct",
            "cutoff_score",
            "flagged_count",
            "monthly_flagged",
            "monthly_net",
        )
    )


def gains_by_membership(
    scored: DataFrame,
    thresholds: Sequence[float] = MEMBERSHIP_THRESHOLDS,
    costs: Costs = Costs(),
) -> DataFrame:
    """Break down monthly gain by membership status for each policy that targets all customers."""
    gains = _compute_policy_gains(
        flag_totals(scored, thresholds, ["Y", "N"]), costs
    ).filter(col("policy_audience") == ALL_CUSTOMERS)
    return gains.select(
        col("audience").alias("shield_member"),
        "threshold",
        "policy",
        "flagged_count",
        costs.monthly("total_net").alias("monthly_net"),
    )


def hold_scenarios(
    scored: DataFrame,
    margins: Sequence[float] = HOLD_MARGINS,
    cancel_rates: Sequence[float] = HOLD_CANCEL_RATES,
    thresholds: Sequence[float] = HOLD_THRESHOLDS,
    costs: Costs = Costs(),
) -> DataFrame:
    """Evaluate the profitability of holding orders, with and without a call, across margins and cancellation rates."""
    scenario_costs = replace(
        costs, margin=col("margin"), cancel_rate=col("cancel_rate")
    )
    gains = expand_grid(
        flag_totals(scored, thresholds), margin=margins, cancel_rate=cancel_rates
    ).select(
        "margin",
        "cancel_rate",
        "threshold",
        costs.monthly(scenario_costs.hold_gain()).alias("hold_monthly_net"),
        costs.monthly(scenario_costs.hold_call_gain()).alias("hold_call_monthly_net"),
    )
    return gains.withColumn(
        "hold_profitable", round_for_ranking("hold_monthly_net") > 0
    )


def bootstrap_best_policy_gain(
    scored: DataFrame,
    ranking: DataFrame,
    costs: Costs = Costs(),
    resamples: int = RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Compute a bootstrap confidence interval for the top `leaderboard` policy's monthly gain, with its threshold fixed."""
    winner = ranking.filter("is_winner").first()
    policy = POLICIES[winner.policy]
    is_flagged = col("score") >= winner.best_threshold
    if policy.audience != ALL_CUSTOMERS:
        is_flagged &= col("shield_member") == policy.audience
    per_order_totals = scored.selectExpr(
        "*",
        "1 AS flagged_count",
        "returned AS flagged_returns",
        "order_value_inr * (1 - returned) AS kept_value",
    )
    monthly_gain = when(
        is_flagged, policy.gain(costs) * costs.monthly_orders
    ).otherwise(0)
    return bootstrap_mean_interval(
        per_order_totals, monthly_gain, resamples, seed
    ).select(
        lit(winner.policy).alias("policy"),
        lit(winner.best_threshold).alias("threshold"),
        lit(winner.monthly_net).alias("point_estimate"),
        "*",
    )


def _compute_policy_gains(totals: DataFrame, costs: Costs) -> DataFrame:
    gains = (
        {
            "policy": name,
            "policy_audience": policy.audience,
            "total_net": policy.gain(costs),
        }
        for name, policy in POLICIES.items()
    )
    return explode_rows(totals, gains, keep=["*"])
