"""Data quality and drift checks for new predictions that have no labels yet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, desc, expr, get, when

from boomerang.functions.numbers import ratio
from boomerang.operators import quantiles
from boomerang.operators.joins import lookup
from boomerang.operators.reports import (
    window_aggregate,
    position,
    coalesce_report,
    union_with_label,
    explode_rows,
    with_empty_groups,
)
from boomerang.settings import CALL_THRESHOLD

PREDICTION_COLUMNS = ["order_id", "score"]
HIGH_SCORE_CUTOFFS = (0.25, 0.5, 0.9)

# Features an operator reviews to sanity-check an extreme score.
PROFILE_FEATURES = (
    "customer_prior_returns",
    "customer_prior_orders",
    "smoothed_customer_return_rate",
    "payment_mode",
    "list_price_inr",
    "promised_delivery_days",
    "family",
    "shield_member",
)


def valid_scores(predictions: DataFrame) -> DataFrame:
    """Return predictions whose score is a valid probability: not null, not NaN and within [0, 1]."""
    return predictions.filter(col("score").between(0, 1))


def prediction_check(predictions: DataFrame, expected_keys: DataFrame) -> DataFrame:
    """Validate a predictions table and return one row with violation counts and a `passed` flag."""
    order_id, score = (
        name if name in predictions.columns else "NULL" for name in PREDICTION_COLUMNS
    )
    combined = union_with_label(
        predicted=predictions.selectExpr(
            f"string({order_id}) AS order_id", f"try_cast({score} AS double) AS score"
        ),
        expected=expected_keys.select("order_id"),
    )
    counts_per_id = combined.groupBy("order_id").agg(
        expr("count_if(dataset = 'predicted') AS predicted"),
        expr("count_if(dataset = 'expected') AS expected"),
        expr("count_if(score IS NOT NULL AND NOT isnan(score)) AS scored"),
        expr("count_if(score BETWEEN 0 AND 1) AS in_range"),
    )
    counts = counts_per_id.selectExpr(
        "sum(predicted) AS prediction_rows",
        "sum(expected) AS expected_rows",
        "count_if(predicted > 1) AS repeated_ids",
        "count_if(predicted = 0) AS missing_ids",
        "count_if(expected = 0) AS unexpected_ids",
        "sum(predicted - scored) AS missing_scores",
        "sum(scored - in_range) AS out_of_range_scores",
        f"{predictions.columns == PREDICTION_COLUMNS} AS columns_ok",
    )
    violation_count = "repeated_ids + missing_ids + unexpected_ids + missing_scores + out_of_range_scores"
    passed = expr(
        f"columns_ok AND prediction_rows = expected_rows AND {violation_count} = 0"
    )
    return counts.fillna(0).withColumn("passed", passed)


def score_distributions(
    past: DataFrame, current: DataFrame, threshold: float = CALL_THRESHOLD
) -> DataFrame:
    """Summarize the past and current score distributions and the change in the flagged share."""
    scores = with_empty_groups(
        _union_past_and_current(past, current), dataset=["past", "current"]
    )
    summary = (
        quantiles.histogram(scores, "score", ["dataset"])
        .groupBy("dataset")
        .agg(
            F.sum("value_count").alias("score_count"),
            quantiles.mean().alias("mean_score"),
            quantiles.standard_deviation(sample=False).alias("std_score"),
            F.min("value").alias("min_score"),
            *(
                quantiles.quantile(percent).alias(f"p{percent}")
                for percent in (25, 50, 75)
            ),
            F.max("value").alias("max_score"),
            F.sum(
                when(col("value") >= threshold, col("value_count")).otherwise(0)
            ).alias("flagged_count"),
        )
    )
    shares = coalesce_report(summary).withColumn(
        "flagged_share", ratio("flagged_count", "score_count")
    )
    past_share = window_aggregate(
        F.max(expr("if(dataset = 'past', flagged_share, NULL)"))
    )
    return shares.withColumn("share_shift", col("flagged_share") - past_share)


def high_score_shares(
    past: DataFrame, current: DataFrame, cutoffs: Sequence[float] = HIGH_SCORE_CUTOFFS
) -> DataFrame:
    """Compute the count and share of past and current scores at or above each cutoff."""
    dataset_filters = {name: col("dataset") == name for name in ("past", "current")}
    counts = _union_past_and_current(past, current).agg(
        *(
            count_if(in_dataset).alias(f"{name}_total")
            for name, in_dataset in dataset_filters.items()
        ),
        *(
            array(
                *(count_if(in_dataset & (col("score") >= cutoff)) for cutoff in cutoffs)
            ).alias(name)
            for name, in_dataset in dataset_filters.items()
        ),
    )
    cutoff_rows = (
        {
            "cutoff": float(cutoff),
            "past_count": get("past", index),
            "current_count": get("current", index),
        }
        for index, cutoff in enumerate(cutoffs)
    )
    shares = explode_rows(
        counts, cutoff_rows, keep=["past_total", "current_total"]
    ).select(
        "cutoff",
        "past_count",
        ratio("past_count", "past_total").alias("past_share"),
        "current_count",
        ratio("current_count", "current_total").alias("current_share"),
    )
    return shares.withColumn("share_shift", expr("current_share - past_share"))


def extreme_scores(scored: DataFrame, highest: int, lowest: int) -> DataFrame:
    """Return the highest- and lowest-scoring rows with `side` and `score_rank`. Ties go to the smaller order id."""

    def get_top_n(n: int, *order_by) -> DataFrame:
        return (
            scored.orderBy(*order_by)
            .limit(n)
            .select(position(*order_by).alias("score_rank"), "*")
        )

    return union_with_label(
        "side",
        highest=get_top_n(highest, desc("score"), "order_id"),
        lowest=get_top_n(lowest, "score", "order_id"),
    )


def extreme_profiles(
    predictions: DataFrame, features: DataFrame, highest: int = 10, lowest: int = 3
) -> DataFrame:
    """Return the highest- and lowest-scoring valid predictions, joined with their order features."""
    scores = valid_scores(predictions).select(PREDICTION_COLUMNS)
    scores_with_features = lookup(
        scores, features.select("order_id", *PROFILE_FEATURES), "order_id", "inner"
    )
    return extreme_scores(scores_with_features, highest, lowest)


def _union_past_and_current(past: DataFrame, current: DataFrame) -> DataFrame:
    return union_with_label(
        past=past.select("score"), current=valid_scores(current).select("score")
    )
