"""Return rates by segment, month and time split."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, expr, lit

from boomerang.functions.numbers import ratio
from boomerang.functions.times import month_label
from boomerang.operators.enrich import with_customers, with_products
from boomerang.operators.features import split_name
from boomerang.operators.reports import (
    window_aggregate,
    coalesce_report,
    explode_rows,
    with_empty_groups,
)


def return_rates(orders: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute the order count, return count and return rate per group."""
    counts = orders.groupBy(*group_cols).agg(
        count("*").alias("order_count"), F.sum("returned").alias("return_count")
    )
    return counts.withColumn("return_rate", ratio("return_count", "order_count"))


def rates_by_dimension(
    orders: DataFrame, dimensions: Mapping[str, Column]
) -> DataFrame:
    """Compute `return_rates` for each `segment` of each `dimension` in a single pass."""
    segments = (
        {"dimension": name, "segment": segment} for name, segment in dimensions.items()
    )
    return return_rates(
        explode_rows(orders, segments, keep=["returned"]), "dimension", "segment"
    )


def membership_label() -> Column:
    """Return the membership flag, or `MISSING` if the customer is unknown or the flag is null."""
    return coalesce("shield_member", lit("MISSING"))


def rate_breakdown(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the return rate overall and by month, channel, payment mode, membership and product family."""
    enriched = with_customers(orders, customers, ["shield_member"])
    enriched = with_products(enriched, products, ["family"], keys_from=orders)
    return rates_by_dimension(
        enriched,
        {
            "overall": lit("all"),
            "month": month_label(),
            "sales_channel": col("sales_channel"),
            "payment_mode": col("payment_mode"),
            "shield_member": membership_label(),
            "family": coalesce("family", lit("UNKNOWN")),
        },
    )


def split_summary(orders: DataFrame) -> DataFrame:
    """Summarize the date range, size and return rate of the fit split, the validation split and all orders."""
    rows = orders.withColumn("split_name", explode(array(split_name(), lit("total"))))
    rows = with_empty_groups(
        rows.dropna(subset="split_name"), split_name=["fit", "validation", "total"]
    )
    splits = rows.groupBy("split_name").agg(
        expr("date(min(order_placed_at)) AS first_date"),
        expr("date(max(order_placed_at)) AS last_date"),
        count("order_id").alias("order_count"),
        expr("count_if(returned = 1) AS return_count"),
    )
    return coalesce_report(splits).select(
        "split_name",
        "first_date",
        "last_date",
        "order_count",
        ratio("order_count", window_aggregate(F.max("order_count"))).alias(
            "order_share"
        ),
        "return_count",
        ratio("return_count", "order_count").alias("return_rate"),
    )
