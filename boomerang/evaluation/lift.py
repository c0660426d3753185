"""Top-percent selection and lift metrics, computed without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr

from boomerang.evaluation.metrics import row_weight, score_curve
from boomerang.functions.numbers import ratio
from boomerang.operators.ordered import running_totals
from boomerang.operators.reports import expand_grid

LIFT_PERCENTS = (5, 10, 20, 30)


def top_percent_cutoffs(curve: DataFrame, percents: Sequence[int]) -> DataFrame:
    """For each group and `top_pct`, return the score curve row where the running count reaches that percentage.

    `quota` is the percentage as a number of orders, rounded up, and `score` is the lowest score among them.
    """
    return (
        expand_grid(curve, top_pct=percents)
        .withColumn(
            "quota",
            expr("least(ceil(total_order_count * top_pct / 100), total_order_count)"),
        )
        .filter(
            "running_order_count - order_count < quota AND quota <= running_order_count"
        )
    )


def top_percent(scored: DataFrame, percent: int, with_ties: bool = False) -> DataFrame:
    """Return the top `percent` of rows by score, rounded up, with a `risk_rank` column. Order ids must be unique.

    Ties are broken by order id. With `with_ties`, all rows tied with the last one are kept as well.
    """
    counts = scored.groupBy("score").agg(count("*").alias("order_count"))
    curve = running_totals(counts, [], ["score"], ["order_count"], descending=True)
    cutoff = top_percent_cutoffs(curve, [percent]).first()
    min_score, max_rank = (cutoff.score, cutoff.quota) if cutoff else (float("inf"), 0)
    candidates = scored.filter(col("score") >= min_score).selectExpr(
        "*", "-score AS safety", "1L AS place"
    )
    ranked = running_totals(candidates, [], ["safety", "order_id"], ["place"])
    ranked = ranked.selectExpr("running_place AS risk_rank", *scored.columns)
    return ranked if with_ties else ranked.filter(col("risk_rank") <= max_rank)


def lift_at(
    scored: DataFrame,
    percents: Sequence[int] = LIFT_PERCENTS,
    weight: str | None = None,
) -> DataFrame:
    """Compute precision, recall and lift at each exact top percentage per `model`.

    Ties at the cutoff are broken by ascending order id. Only those tied orders are ranked individually,
    and that ranking is distributed because a model with few distinct scores can tie most of the table.

    With a `weight`, percentages refer to the total weight, and the row at the cutoff is counted fractionally.
    """
    cutoffs = top_percent_cutoffs(
        score_curve(scored, ["model"], weight, exact=True), percents
    ).selectExpr(
        "model",
        "score",
        "top_pct",
        "quota AS flagged_count",
        "quota - (running_order_count - order_count) AS places_left",
        "running_return_count - return_count AS returns_above",
        "total_order_count AS all_orders",
        "total_return_count AS all_returns",
    )
    tiebreak_columns = ["order_id", "returned"]
    weighted = scored.select(
        "model",
        "score",
        *tiebreak_columns,
        row_weight(weight, exact=True).alias("copies"),
    )
    # The cutoffs are small enough to broadcast: one row per model and percentage.
    tied_rows = weighted.join(broadcast(cutoffs), ["model", "score"])
    tied_weights = tied_rows.groupBy(*cutoffs.columns, *tiebreak_columns).agg(
        F.sum("copies").alias("copies")
    )
    included_weight = (
        "least(copies, greatest(places_left - (running_copies - copies), 0))"
    )
    captured_returns = (
        running_totals(tied_weights, ["model", "top_pct"], tiebreak_columns, ["copies"])
        .groupBy(*cutoffs.columns)
        .agg(
            expr(f"returns_above + sum(returned * {included_weight}) AS returns_caught")
        )
    )
    if weight is not None:
        count_columns = ("flagged_count", "returns_caught", "all_orders", "all_returns")
        captured_returns = captured_returns.withColumns(
            {name: col(name).cast("double") for name in count_columns}
        )
    precision = ratio("returns_caught", "flagged_count")
    return captured_returns.select(
        "model",
        "top_pct",
        "flagged_count",
        "returns_caught",
        precision.alias("flagged_precision"),
        ratio("returns_caught", "all_returns", if_empty=0).alias("recall"),
        ratio(precision, ratio("all_returns", "all_orders"), if_empty=1).alias("lift"),
    )
