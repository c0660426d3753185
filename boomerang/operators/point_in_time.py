"""Point-in-time aggregates of prior events, computed without a single window partition per customer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    greatest,
    lit,
    to_json,
    when,
)

from boomerang.functions.times import parse_minute
from boomerang.operators.features import PRIOR_ORDERS, PRIOR_RETURN_RATE
from boomerang.operators.joins import lookup
from boomerang.operators.ordered import running_totals
from boomerang.operators.reports import explode_rows, union_all
from boomerang.session import materialize


def with_totals_before(
    df: DataFrame, events: DataFrame, key: str, time_col: str, measures: Sequence[str]
) -> DataFrame:
    """Add the sums of `measures` over events with the same `key` and a strictly earlier `time_col`.

    Both inputs must have these two columns. They are unioned into one timeline with ties pre-aggregated, so any
    amount of key skew is handled. Events with a null key or time are ignored, and such rows in `df` get nulls.
    """
    union_df = union_all(
        [df.select(key, time_col), events.select(key, time_col, *measures)]
    ).dropna(subset=[key, time_col])
    sums = (coalesce(F.sum(name), lit(0)).alias(name) for name in measures)
    timeline = running_totals(
        union_df.groupBy(key, time_col).agg(*sums), [key], [time_col], measures
    )
    join_key = concat(
        col(time_col).cast("string"), lit("/"), col(key).cast("string")
    ).alias("_moment")
    prior_totals = timeline.select(
        join_key, *(F.expr(f"running_{name} - {name} AS {name}") for name in measures)
    )
    return lookup(df.select("*", join_key), prior_totals, "_moment").drop("_moment")


def with_known_history(orders: DataFrame) -> DataFrame:
    """Add customer history features derived from the order log, as of the time each order was placed.

    `known_orders` counts the customer's other order IDs with an earlier row. `known_returns` counts those whose
    earlier row was returned with a pickup scheduled before this order; returns without a valid pickup time are
    excluded. `known_return_rate` is the smoothed ratio. This prevents leakage from an order's own or later outcomes.
    """
    keyed_orders = orders.withColumn(
        "_order", to_json(array("customer_id", "order_id"))
    )
    pickup_at = parse_minute(col("pickup_scheduled_at"))
    return_known_at = when(
        (col("returned") == 1) & pickup_at.isNotNull(),
        greatest(pickup_at, "order_placed_at"),
    )
    first_seen_exprs = {
        "known_orders": F.min("order_placed_at"),
        "known_returns": F.min(return_known_at),
    }
    first_seen_df = keyed_orders.groupBy("_order", "customer_id").agg(
        *(expr.alias(f"_{name}_from") for name, expr in first_seen_exprs.items())
    )
    first_seen_df = materialize(first_seen_df)

    def build_event(measure: str) -> dict:
        return {
            "order_placed_at": col(f"_{measure}_from"),
            **{name: int(name == measure) for name in first_seen_exprs},
        }

    events = explode_rows(
        first_seen_df, map(build_event, first_seen_exprs), ["customer_id"]
    )
    joined_df = lookup(keyed_orders, first_seen_df.drop("customer_id"), "_order")
    totals_df = with_totals_before(
        materialize(joined_df),
        events,
        "customer_id",
        "order_placed_at",
        list(first_seen_exprs),
    )
    other_order_counts = (
        f"{name} - if(_{name}_from < order_placed_at, 1, 0) AS {name}"
        for name in first_seen_exprs
    )
    smoothed_rate = (col("known_returns") + PRIOR_ORDERS * PRIOR_RETURN_RATE) / (
        col("known_orders") + PRIOR_ORDERS
    )
    return totals_df.selectExpr(*orders.columns, *other_order_counts).withColumn(
        "known_return_rate", smoothed_rate
    )
