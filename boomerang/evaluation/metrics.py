"""Exact ranking and probability metrics, computed from a single distributed score curve.

The `weight` argument names a sample weight column holding the number of orders each row represents. Weights may be
fractional. Null weights are treated as 0, and negative or non-finite weights fail the job.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    raise_error,
    when,
)

from boomerang.operators.ordered import running_totals
from boomerang.operators.reports import explode_rows

SLICE_COLUMNS = ("payment_mode", "shield_member", "family", "sales_channel")

# Probabilities are clipped to [epsilon, 1 - epsilon] so that their logarithm is finite.
LOG_LOSS_EPSILON = 2.0**-52

# Reports with a rank cutoff cast weights to six decimal places so that sums are exact regardless of row order.
EXACT_WEIGHT_TYPE = "decimal(18, 6)"

_NEGATIVE_COUNT = "(order_count - return_count)"
_POS_NEG_PAIR_COUNT = "(double(sum(return_count)) * sum(order_count - return_count))"


def _clipped_log(probability: str) -> str:
    return f"ln(least(greatest({probability}, {LOG_LOSS_EPSILON!r}D), {1 - LOG_LOSS_EPSILON!r}D))"


def _mean(total: str) -> str:
    return f"try_divide(sum({total}), sum(order_count))"


_PRECISION = "try_divide(running_return_count, running_order_count)"

# SQL aggregate expression for each metric, evaluated over the rows of a score curve.
METRICS = {
    "order_count": "sum(order_count)",
    "return_count": "sum(return_count)",
    "return_rate": _mean("return_count"),
    "mean_score": _mean("order_count * score"),
    "roc_auc": f"try_divide(sum({_NEGATIVE_COUNT} * (running_return_count - return_count / 2)), {_POS_NEG_PAIR_COUNT})",
    "average_precision": f"if({_POS_NEG_PAIR_COUNT} > 0, sum(return_count * {_PRECISION}) / sum(return_count), NULL)",
    "brier": _mean(
        f"return_count * (1 - score) * (1 - score) + {_NEGATIVE_COUNT} * score * score"
    ),
    "log_loss": "-"
    + _mean(
        f"return_count * {_clipped_log('score')} + {_NEGATIVE_COUNT} * {_clipped_log('1 - score')}"
    ),
    "accuracy": _mean(f"if(score >= 0.5, return_count, {_NEGATIVE_COUNT})"),
    "never_returned_accuracy": _mean(_NEGATIVE_COUNT),
}
RANKING_METRICS = ("roc_auc", "average_precision")
QUALITY_METRICS = (
    *RANKING_METRICS,
    "brier",
    "log_loss",
    "accuracy",
    "never_returned_accuracy",
)


def unpivot_model_scores(
    scored: DataFrame, score_columns: Mapping[str, str]
) -> DataFrame:
    """Unpivot the per-model score columns into one row per `model` with its `score`."""
    id_columns = [name for name in scored.columns if name not in score_columns.values()]
    return explode_rows(
        scored,
        ({"model": model, "score": col(name)} for model, name in score_columns.items()),
        id_columns,
    )


def row_weight(weight: str | None, exact: bool = False) -> Column:
    """Return the validated row weight as a double (`EXACT_WEIGHT_TYPE` if `exact`), or 1 if `weight` is None."""
    if weight is None:
        return lit(1)
    raw_weight = coalesce(col(weight).cast("double"), lit(0.0))
    weight_error = raise_error(
        concat(lit("A weight must be finite and not negative, but one is "), raw_weight)
    )
    validated_weight = when(
        (raw_weight >= 0) & (raw_weight < float("inf")), raw_weight
    ).otherwise(weight_error)
    return validated_weight.cast(EXACT_WEIGHT_TYPE) if exact else validated_weight


def score_counts(
    scored: DataFrame,
    by: Sequence[str] = (),
    weight: str | None = None,
    exact: bool = False,
) -> DataFrame:
    """Count orders and returns per group and distinct score. Six-decimal scores cap each group at about a million rows."""
    order_count = count("*")
    return_count = F.sum("returned")
    if weight is not None:
        sample_weight = row_weight(weight, exact)
        order_count = F.sum(sample_weight)
        return_count = F.sum(sample_weight * col("returned"))
    return scored.groupBy(*by, "score").agg(
        order_count.alias("order_count"), return_count.alias("return_count")
    )


def score_curve(
    scored: DataFrame,
    by: Sequence[str] = (),
    weight: str | None = None,
    exact: bool = False,
) -> DataFrame:
    """Return `score_counts` with running totals in descending score order."""
    counts = score_counts(scored, by, weight, exact)
    return running_totals(
        counts, by, ["score"], ["order_count", "return_count"], descending=True
    )


def metric_columns(names: Sequence[str]) -> list[Column]:
    """Return aggregate expressions that compute the named `METRICS` from a score curve."""
    return [expr(f"{METRICS[name]} AS {name}") for name in names]


def evaluate(
    scored: DataFrame,
    by: Sequence[str] = (),
    metrics: Sequence[str] = QUALITY_METRICS,
    weight: str | None = None,
) -> DataFrame:
    """Compute the named `METRICS` per group. Tied pairs count as 0.5 in ROC-AUC, and average precision is not interpolated.

    Both are null for groups missing either class. Each pair of rows is weighted by the product of their weights.
    Mean-based metrics are also null for groups with zero total weight.
    """
    return score_curve(scored, by, weight).groupBy(*by).agg(*metric_columns(metrics))


def threshold_table(
    scored: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute flagged counts, precision, recall and false positive rate using each distinct score as the threshold."""
    return score_curve(scored, by, weight).selectExpr(
        *by,
        "score AS threshold",
        "order_count AS rows_at",
        "return_count AS returns_at",
        "running_order_count AS flagged_count",
        "running_return_count AS flagged_returns",
        f"{_PRECISION} AS flagged_precision",
        "try_divide(running_return_count, total_return_count) AS recall",
        "try_divide(running_order_count - running_return_count, total_order_count - total_return_count)"
        " AS false_positive_rate",
    )


def evaluate_slices(
    scored: DataFrame,
    by: Sequence[str] = (),
    columns: Sequence[str] = SLICE_COLUMNS,
    weight: str | None = None,
) -> DataFrame:
    """Compute metrics for each non-null value of each string column in `columns`."""
    id_columns = [*by, "score", "returned", *([weight] if weight else [])]
    slices = scored.unpivot(id_columns, list(columns), "slice_column", "slice_value")
    return evaluate(
        slices.dropna(subset="slice_value"),
        [*by, "slice_column", "slice_value"],
        [
            "order_count",
            "return_count",
            "return_rate",
            "mean_score",
            *RANKING_METRICS,
            "brier",
        ],
        weight,
    )
