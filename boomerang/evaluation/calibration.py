"""Probability calibration: predicted versus observed return rates.

With a `weight`, rows occupy integer rank positions (`places`), one per order, in ascending score order. Each position
takes the score of its first row, and quantiles are computed over positions, so integer weights act like repeated rows.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, expr, struct

from boomerang.evaluation.metrics import metric_columns, score_counts
from boomerang.operators.ordered import running_totals
from boomerang.operators.quantiles import quantile


def calibration_bins(
    scored: DataFrame,
    by: Sequence[str] = ("model",),
    bins: int = 10,
    weight: str | None = None,
) -> DataFrame:
    """Compute the mean score and return rate for each score quantile bin.

    Bins are right-closed, duplicate edges are dropped, and tied scores always share a bin.
    """
    curve = _ascending_score_curve(scored, by, weight).withColumn("_group", struct(*by))
    edges = array(
        *(
            quantile(Fraction(100 * step, bins), "score", "places")
            for step in range(bins)
        ),
        F.max("score"),
    )
    edges_per_group = curve.groupBy("_group").agg(array_distinct(edges).alias("edges"))

    # A score's rank determines how many edges lie below it, so scores can be pre-aggregated before joining the edges.
    # A score that starts no position (`places = 0`) has no rank and is joined individually.
    edges_below = (
        f"({bins} * (running_places - places) - 1) div greatest(total_places - 1, 1)"
    )
    unranked_score = expr("if(places = 0, score, NULL) AS unranked")
    score_ranges = curve.groupBy(
        *by, "_group", expr(f"{edges_below} AS stretch"), unranked_score
    ).agg(
        F.max("score").alias("highest"),
        *metric_columns(["order_count", "return_count", "mean_score"]),
    )
    binned = score_ranges.join(edges_per_group, "_group").selectExpr(
        "*",
        "mean_score AS score",
        "greatest(size(filter(edges, edge -> edge < highest)), 1) AS bin_no",
    )
    return (
        binned.groupBy(
            *by,
            "bin_no",
            expr("edges[bin_no - 1] AS edge_low"),
            expr("edges[least(bin_no, size(edges) - 1)] AS edge_high"),
        )
        .agg(
            *metric_columns(
                ["order_count", "return_count", "return_rate", "mean_score"]
            )
        )
        .withColumn("gap", _calibration_gap())
    )


def top_calibration(
    scored: DataFrame,
    by: Sequence[str] = (),
    percentile: int = 90,
    weight: str | None = None,
) -> DataFrame:
    """Compute the mean score and return rate of orders at or above the given score percentile in each group.

    With a `weight`, a score is included if its weight overlaps a rank position at or above that percentile.
    """
    top_filter = f"FILTER (WHERE 100 * (running_places - 1) >= {percentile} * (total_places - 1))"
    top_metrics = (
        _ascending_score_curve(scored, by, weight)
        .groupBy(*by)
        .agg(
            quantile(percentile, "score", "places").alias("cutoff"),
            expr(f"sum(order_count) {top_filter} AS top_count"),
            expr(
                f"sum(order_count * score) {top_filter} / sum(order_count) {top_filter} AS mean_score"
            ),
            expr(
                f"sum(return_count) {top_filter} / sum(order_count) {top_filter} AS return_rate"
            ),
        )
    )
    return top_metrics.withColumn("gap", _calibration_gap())


def _ascending_score_curve(
    scored: DataFrame, by: Sequence[str], weight: str | None
) -> DataFrame:
    """For each score with positive weight, count its orders, its returns and the rank positions it starts (`places`)."""
    counts = score_counts(scored, by, weight, exact=True).filter("order_count > 0")
    count_type = "bigint" if weight is None else "double"
    return running_totals(counts, by, ["score"], ["order_count"]).selectExpr(
        *by,
        "score",
        *(
            f"{count_type}({name}) AS {name}"
            for name in ("order_count", "return_count")
        ),
        "bigint(ceil(running_order_count) - ceil(running_order_count - order_count)) AS places",
        "bigint(ceil(running_order_count)) AS running_places",
        "bigint(ceil(total_order_count)) AS total_places",
    )


def _calibration_gap() -> Column:
    return expr("mean_score - return_rate")
