"""Estimate model performance on unlabeled orders by reweighting past orders to match their distribution.

The estimate assumes that behavior within each stratum has not changed. New strata have no past orders
to represent them, so each estimate is reported with the number of current orders it covers.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, to_json, when

from boomerang.economics.costs import Costs
from boomerang.evaluation.lift import LIFT_PERCENTS, lift_at
from boomerang.evaluation.metrics import (
    RANKING_METRICS,
    SLICE_COLUMNS,
    unpivot_model_scores,
    metric_columns,
    score_curve,
)
from boomerang.operators.joins import lookup
from boomerang.operators.reports import (
    expand_grid,
    union_with_label,
    explode_rows,
    with_empty_groups,
)
from boomerang.session import materialize
from boomerang.settings import CALL_THRESHOLD

OVERALL_SLICE = "all"
FORECAST_METRICS = ("return_rate", *RANKING_METRICS, "brier", "log_loss")


def stratum_counts(
    past: DataFrame, current: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count `past_rows` and `current_orders` for each stratum (combination of values in `columns`)."""
    grouped = union_with_label(
        past=past.select(*columns), current=current.select(*columns)
    ).groupBy(*columns)
    return grouped.agg(
        expr("count_if(dataset = 'past') AS past_rows"),
        expr("count_if(dataset = 'current') AS current_orders"),
    )


def with_weights(
    past: DataFrame, strata: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add `weight`, the number of current orders each past row represents. Rows with a null in `columns` get 0."""
    stratum_key = to_json(struct(*columns)).alias("_cell")
    covered_strata = strata.dropna(subset=list(columns)).filter("past_rows > 0")
    weights = covered_strata.select(
        stratum_key, expr("current_orders / past_rows AS weight")
    )
    return (
        lookup(past.select("*", stratum_key), weights, "_cell")
        .drop("_cell")
        .fillna({"weight": 0.0})
    )


def forecast_quality(
    past: DataFrame,
    current: DataFrame,
    score_columns: Mapping[str, str],
    columns: Sequence[str] = SLICE_COLUMNS,
    threshold: float = CALL_THRESHOLD,
    costs: Costs = Costs(),
) -> DataFrame:
    """Estimate each model's metrics and monthly gain from calls, overall and for each slice in the current orders.

    Estimates are null for slices with no covered orders.
    """
    strata = materialize(stratum_counts(past, current, columns))
    keys = ["model", "slice_column", "slice_value"]
    sliced = _explode_slices(strata.filter("current_orders > 0"), columns)
    coverage = (
        with_empty_groups(
            sliced, slice_column=[OVERALL_SLICE], slice_value=[OVERALL_SLICE]
        )
        .groupBy(*keys[1:])
        .agg(
            expr("nvl(sum(current_orders), 0) AS current_orders"),
            expr("sum(if(past_rows > 0, current_orders, 0)) AS covered_orders"),
        )
    )

    def sum_flagged(name: str) -> Column:
        return F.sum(when(col("score") >= threshold, col(name)).otherwise(0))

    weighted = _explode_slices(
        unpivot_model_scores(
            with_weights(past, strata, columns).filter("weight > 0"), score_columns
        ),
        columns,
    )
    slice_metrics = (
        score_curve(weighted, keys, "weight")
        .groupBy(*keys)
        .agg(
            *metric_columns(["order_count", *FORECAST_METRICS]),
            sum_flagged("order_count").alias("flagged_count"),
            sum_flagged("return_count").alias("flagged_returns"),
        )
    )
    estimates = slice_metrics.select(
        *keys, *FORECAST_METRICS, costs.monthly(costs.call_gain()).alias("monthly_net")
    )
    return expand_grid(coverage, model=score_columns).join(estimates, keys, "left")


def forecast_lift(
    past: DataFrame,
    current: DataFrame,
    score_columns: Mapping[str, str],
    columns: Sequence[str] = SLICE_COLUMNS,
    percents: Sequence[int] = LIFT_PERCENTS,
) -> DataFrame:
    """Estimate the returns each model captures in each top percentage of the covered current orders."""
    weighted = with_weights(
        past, materialize(stratum_counts(past, current, columns)), columns
    ).filter("weight > 0")
    scored = materialize(
        weighted.select("order_id", "returned", "weight", *score_columns.values())
    )
    return lift_at(unpivot_model_scores(scored, score_columns), percents, "weight")


def _explode_slices(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    values = {
        OVERALL_SLICE: OVERALL_SLICE,
        **{name: col(name).cast("string") for name in columns},
    }
    slices = (
        {"slice_column": name, "slice_value": value} for name, value in values.items()
    )
    return explode_rows(df, slices, ["*"]).dropna(subset="slice_value")
