"""Compute flagged-order totals and accuracy metrics for multiple thresholds in a single pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, expr, lit, when

from boomerang.evaluation.metrics import row_weight, score_curve
from boomerang.functions.numbers import floor_to_threshold, ratio, deterministic_sum
from boomerang.operators.reports import (
    expand_grid,
    position,
    coalesce_report,
    with_empty_groups,
)

# Audience that includes every order. Any other audience is a value of the membership flag.
ALL_CUSTOMERS = "all"

ACCURACY_THRESHOLDS = tuple(percent / 100 for percent in range(1, 100))
RECALL_PERCENTS = (60, 70, 80, 85, 90, 95, 100)


def aggregate_by_threshold_bin(
    scored: DataFrame,
    thresholds: Sequence[float],
    keep: Sequence[Column | str] = (),
    flags: Sequence[str] = (),
) -> DataFrame:
    """Pre-aggregate orders by threshold bin into a few rows with a `weight` column.

    `score` is floored to the highest threshold it meets, and `order_value_inr` is summed.
    Rows are also grouped by outcome, the `keep` columns and the membership values in `flags`.
    `flag_totals` gives the same result on the aggregated rows, so several reports can share one scan.
    """
    membership_cols = [
        when(col("shield_member").isin(*flags), col("shield_member")).alias(
            "shield_member"
        )
    ]
    weight_sql = "weight" if "weight" in scored.columns else "1"
    value_sql = "order_value_inr" if "order_value_inr" in scored.columns else "0D"
    return scored.groupBy(
        floor_to_threshold("score", thresholds).alias("score"),
        "returned",
        *keep,
        *(membership_cols if flags else []),
    ).agg(
        expr(f"sum({weight_sql}) AS weight"),
        expr(f"sum({value_sql}) AS order_value_inr"),
    )


def flag_totals(
    scored: DataFrame,
    thresholds: Sequence[float],
    audiences: Sequence[str] = (ALL_CUSTOMERS,),
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the orders in each `audience` that score at or above each `threshold`.

    Returns `flagged_count`, `flagged_returns` and, if order values are available, `kept_value` (the value of
    flagged orders that were not returned). `order_count` and `return_count` cover all orders.
    Use `by` only for low-cardinality columns such as month. Orders are pre-aggregated to keep the
    cross product with thresholds and audiences small.
    """
    flags = [audience for audience in audiences if audience != ALL_CUSTOMERS]
    binned_df = aggregate_by_threshold_bin(scored, thresholds, by, flags)
    if not by:
        binned_df = with_empty_groups(binned_df)
    grid_df = expand_grid(
        coalesce_report(binned_df),
        threshold=sorted(set(map(float, thresholds))),
        audience=audiences,
    )
    in_audience = f"audience IN ('{ALL_CUSTOMERS}', shield_member)" if flags else "true"
    is_flagged = f"score >= threshold AND {in_audience}"
    totals_df = grid_df.groupBy(*by, "threshold", "audience").agg(
        expr("sum(weight) AS order_count"),
        expr("sum(weight * returned) AS return_count"),
        expr(f"sum(weight) FILTER (WHERE {is_flagged}) AS flagged_count"),
        expr(f"sum(weight * returned) FILTER (WHERE {is_flagged}) AS flagged_returns"),
        # Sum deterministically so that thresholds flagging the same orders tie exactly.
        deterministic_sum(
            expr(f"if({is_flagged} AND returned = 0, order_value_inr, 0)")
        ).alias("kept_value"),
    )
    return totals_df.fillna(
        0, ["order_count", "return_count", "flagged_count", "flagged_returns"]
    )


def accuracy_by_threshold(scored: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute accuracy at each whole-percent threshold, along with a baseline that never predicts a return."""
    if weight is not None:
        scored = scored.select("score", "returned", row_weight(weight).alias("weight"))
    totals_df = flag_totals(scored, ACCURACY_THRESHOLDS).selectExpr(
        "*",
        "order_count - return_count - flagged_count + 2 * flagged_returns AS correct_count",
    )
    return totals_df.select(
        expr("int(rint(100 * threshold)) AS threshold_pct"),
        "flagged_count",
        "correct_count",
        ratio("correct_count", "order_count").alias("accuracy"),
        ratio(expr("order_count - return_count"), "order_count").alias(
            "never_returned_accuracy"
        ),
        (position(desc("correct_count"), "threshold") == 1).alias("is_best"),
    )


def precision_for_accuracy(
    scored: DataFrame,
    target_percent: float = 95,
    recall_percents: Sequence[int] = RECALL_PERCENTS,
    weight: str | None = None,
) -> DataFrame:
    """Compare the precision required for the target accuracy with the precision achieved at each recall level."""
    meets_recall_template = "100 * {returns} >= recall_pct * total_return_count"
    first_meets_recall = (
        f"{meets_recall_template.format(returns='running_return_count')}"
        f" AND NOT {meets_recall_template.format(returns='(running_return_count - return_count)')}"
    )
    precision_sql = "try_divide(double(running_return_count), running_order_count)"
    achieved_df = (
        expand_grid(
            with_empty_groups(score_curve(scored, weight=weight, exact=True)),
            recall_pct=recall_percents,
        )
        .groupBy("recall_pct")
        .agg(
            expr(
                "try_divide(double(sum(return_count)), sum(order_count)) AS return_rate"
            ),
            expr(f"max(score) FILTER (WHERE {first_meets_recall}) AS threshold"),
            expr(
                f"max({precision_sql}) FILTER (WHERE {first_meets_recall}) AS reached_precision"
            ),
        )
    )
    recall = col("recall_pct") / 100
    max_fp_share = (100 - target_percent) / 100 - col("return_rate") * (1 - recall)
    tp_share = col("return_rate") * recall
    required_precision = when(max_fp_share > 0, tp_share / (tp_share + max_fp_share))
    return achieved_df.select(
        "recall_pct",
        "return_rate",
        max_fp_share.alias("allowed_false_share"),
        required_precision.alias("needed_precision"),
        "threshold",
        "reached_precision",
        coalesce(col("reached_precision") >= required_precision, lit(False)).alias(
            "reachable"
        ),
    )
