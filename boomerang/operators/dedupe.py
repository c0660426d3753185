"""Deduplication of orders that were also ingested from a secondary source."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, count_if

from boomerang.functions.numbers import ratio
from boomerang.operators.joins import lookup
from boomerang.operators.reports import top_per_group, explode_rows
from boomerang.settings import PREFERRED_SOURCE


def drop_feed_duplicates(
    orders: DataFrame, preferred_source: str = PREFERRED_SOURCE
) -> DataFrame:
    """Keep rows that come from the preferred source or have a unique order id.

    An id with two preferred rows keeps both, and a duplicated id with none is dropped entirely.
    Preferred rows bypass the join. Only ids are shuffled, and their counts are pre-aggregated.
    """
    is_preferred = col("source").eqNullSafe(preferred_source)
    unique_feed_ids_df = (
        orders.groupBy("order_id")
        .agg(count("*").alias("copies"), bool_or(is_preferred).alias("has_preferred"))
        .filter("copies = 1 AND NOT has_preferred")
        .select("order_id")
    )
    unique_feed_orders_df = lookup(
        orders.filter(~is_preferred), unique_feed_ids_df, "order_id", "left_semi"
    )
    return orders.filter(is_preferred).unionByName(unique_feed_orders_df)


def deduplicate_by_order_id(
    orders: DataFrame, preferred_source: str = PREFERRED_SOURCE
) -> DataFrame:
    """Keep exactly one row per order id, favouring the preferred source and breaking ties on all columns ascending."""
    sort_cols = [col("source").eqNullSafe(preferred_source).desc(), *orders.columns]
    return top_per_group(orders, ["order_id"], sort_cols, 1, "_rank").drop("_rank")


def dedupe_effect(
    orders: DataFrame, preferred_source: str = PREFERRED_SOURCE
) -> DataFrame:
    """Count orders and returns in the raw data and in the rows that `drop_feed_duplicates` keeps and drops."""
    is_preferred = col("source").eqNullSafe(preferred_source)
    is_returned = col("returned") == 1
    id_counts_df = orders.groupBy("order_id").agg(
        count("*").alias("copies"),
        count_if(is_returned).alias("returned_copies"),
        count_if(~is_preferred).alias("feed_copies"),
        count_if(~is_preferred & is_returned).alias("returned_feed_copies"),
    )
    totals_df = id_counts_df.selectExpr(
        "sum(copies) AS raw_orders",
        "sum(returned_copies) AS raw_returns",
        "sum(feed_copies) FILTER (WHERE copies > 1) AS dropped_orders",
        "sum(returned_feed_copies) FILTER (WHERE copies > 1) AS dropped_returns",
    ).fillna(0)
    stage_counts_df = explode_rows(
        totals_df.selectExpr(
            "*",
            "raw_orders - dropped_orders AS kept_orders",
            "raw_returns - dropped_returns AS kept_returns",
        ),
        (
            {
                "stage": stage,
                "order_count": col(f"{stage}_orders"),
                "return_count": col(f"{stage}_returns"),
            }
            for stage in ("raw", "kept", "dropped")
        ),
    )
    return stage_counts_df.withColumn(
        "return_rate", ratio("return_count", "order_count")
    )
