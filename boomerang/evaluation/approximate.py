"""Approximate ranking metrics from a fixed number of score bins, with guaranteed error bounds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    floor,
    lit,
    sqrt,
    struct,
    to_json,
)

from boomerang.evaluation.metrics import RANKING_METRICS, evaluate
from boomerang.operators.joins import lookup
from boomerang.session import materialize

SCORE_BINS = 4096


def estimate_ranking(
    scored: DataFrame,
    by: Sequence[str],
    roc_auc_tolerance: float = 0.002,
    average_precision_tolerance: float = 0.01,
    bins: int = SCORE_BINS,
) -> DataFrame:
    """Estimate ROC-AUC and average precision per group, within the given tolerances of the exact values.

    Only bin counts are shuffled. They also bound the error caused by the unknown ordering within
    each bin. The rare groups whose bound exceeds a tolerance fall back to exact computation.
    """
    columns = ["order_count", "return_count", *RANKING_METRICS]
    estimates = materialize(_binned_estimates(scored, by, bins))
    exceeds_tolerance = (col("roc_auc_error") > roc_auc_tolerance) | (
        col("average_precision_error") > average_precision_tolerance
    )
    accepted_estimates = estimates.filter(~exceeds_tolerance).select(*by, *columns)
    fallback_groups = estimates.filter(exceeds_tolerance)
    if fallback_groups.isEmpty():
        return accepted_estimates
    group_key = to_json(struct(*by)).alias("_group")
    fallback_rows = lookup(
        scored.select("*", group_key),
        fallback_groups.select(group_key),
        "_group",
        "left_semi",
    )
    return accepted_estimates.unionByName(evaluate(fallback_rows, by, columns))


def _binned_estimates(scored: DataFrame, by: Sequence[str], bins: int) -> DataFrame:
    # The square root gives more bins to low scores, where most orders are.
    counts = scored.groupBy(*by, floor(sqrt("score") * bins).alias("bin")).agg(
        F.sum("returned").alias("returned"),
        expr("count_if(returned = 0) AS kept"),
        expr("min(score) < max(score) AS is_mixed"),
    )
    higher_bins = (
        Window.partitionBy(*by)
        .orderBy(desc("bin"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts = counts.withColumns(
        {
            f"{name}_above": coalesce(F.sum(name).over(higher_bins), lit(0))
            for name in ("returned", "kept")
        }
    )

    def build_precision_expr(positives: str, negatives: str) -> str:
        return f"try_divide(returned_above + {positives}, returned_above + kept_above + {positives} + {negatives})"

    # Best case: a bin's positives tie for its top score. Worst case: each ranks alone after all of its negatives.
    precision_bounds = counts.selectExpr(
        "*",
        build_precision_expr("returned", "if(is_mixed, 0, kept)") + " AS best",
        build_precision_expr("if(is_mixed, 1, returned)", "kept") + " AS worst",
    )
    sums = precision_bounds.groupBy(*by).agg(
        expr("sum(returned + kept) AS order_count"),
        expr("sum(returned) AS return_count"),
        expr("double(sum(returned)) * sum(kept) AS pairs"),
        expr("sum(kept * (returned_above + returned / 2)) AS pairs_won"),
        expr("sum(if(is_mixed, returned / 2 * kept, 0)) AS pairs_in_doubt"),
        expr("sum(returned * (best + worst) / 2) AS precision_sum"),
        expr("sum(returned * (best - worst) / 2) AS precision_in_doubt"),
    )
    return sums.selectExpr(
        *by,
        "order_count",
        "return_count",
        "if(pairs > 0, pairs_won / pairs, NULL) AS roc_auc",
        "if(pairs > 0, precision_sum / return_count, NULL) AS average_precision",
        "if(pairs > 0, pairs_in_doubt / pairs, 0) AS roc_auc_error",
        "if(pairs > 0, precision_in_doubt / return_count, 0) AS average_precision_error",
    )
