"""Cohort definitions and historical return rates used to explain scores."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, when

from boomerang.functions.literals import literal_table
from boomerang.functions.numbers import ratio, round_half_even
from boomerang.functions.text import WHITE_SPACE
from boomerang.operators.reports import union_all

STATS_SCHEMA = "reason_group string, cohort string, order_count bigint, return_rate double, other_count bigint, other_rate double"


class Cohort(NamedTuple):
    """A named set of orders, defined by a SQL predicate on feature rows, with its display text."""

    group: str
    name: str
    condition: str
    wording: str


_IS_GIFT = f"upper(btrim(is_gift, '{WHITE_SPACE}')) IN ('Y', '1', 'TRUE')"

# Predefined cohorts that exist regardless of the data. An order can belong to several.
FIXED_COHORTS = (
    Cohort("overall", "all", "true", "orders overall"),
    Cohort(
        "payment",
        "prepaid_all",
        "payment_mode IN ('prepaid_upi', 'prepaid_card', 'emi')",
        "prepaid orders",
    ),
    Cohort(
        "history",
        "0",
        "customer_prior_returns = 0",
        "orders from customers with no earlier return",
    ),
    Cohort(
        "history",
        "1",
        "customer_prior_returns = 1",
        "orders from customers with one earlier return",
    ),
    Cohort(
        "history",
        "2",
        "customer_prior_returns = 2",
        "orders from customers with two earlier returns",
    ),
    Cohort(
        "history",
        "3+",
        "customer_prior_returns >= 3",
        "orders from customers with three or more earlier returns",
    ),
    Cohort(
        "history",
        "1+",
        "customer_prior_returns >= 1",
        "orders from customers with any earlier return",
    ),
    Cohort(
        "delivery",
        "short",
        "promised_delivery_days <= 4",
        "orders promised within four days",
    ),
    Cohort(
        "delivery", "mid", "promised_delivery_days = 5", "orders promised in five days"
    ),
    Cohort(
        "delivery",
        "long",
        "promised_delivery_days >= 6",
        "orders promised in six days or more",
    ),
    Cohort(
        "discount",
        "high",
        "discount_pct >= 15",
        "orders discounted by fifteen percent or more",
    ),
    Cohort(
        "discount",
        "low",
        "discount_pct < 15",
        "orders discounted by less than fifteen percent",
    ),
    Cohort("gift", "gift", _IS_GIFT, "orders sent as a gift"),
    Cohort("gift", "nongift", f"NOT {_IS_GIFT}", "orders not sent as a gift"),
    Cohort(
        "price",
        "high",
        "list_price_inr >= 15000",
        "orders of products listed at Rs 15,000 or more",
    ),
    Cohort("price", "not_high", "list_price_inr < 15000", "orders of cheaper products"),
    Cohort(
        "price",
        "low",
        "list_price_inr <= 4000",
        "orders of products listed at up to Rs 4,000",
    ),
    Cohort("price", "not_low", "list_price_inr > 4000", "orders of dearer products"),
    Cohort(
        "price",
        "mid",
        "list_price_inr > 4000 AND list_price_inr < 15000",
        "orders of mid-priced products",
    ),
)

# Groups that also have one cohort per distinct feature value, and the subset compared one-vs-rest.
VALUE_GROUPS = {
    "payment": "payment_mode",
    "membership": "shield_member",
    "family": "family",
    "channel": "sales_channel",
}
ONE_VS_REST_GROUPS = ("family", "channel")


def cohort_stats(features: DataFrame) -> DataFrame:
    """Compute each cohort's order count and return rate (to five decimal places) from labelled feature rows.

    Orders are pre-aggregated by cohort membership, so only the aggregates are expanded to one row per cohort.
    """
    bitmask = " + ".join(
        f"if({cohort.condition}, {1 << bit}, 0)"
        for bit, cohort in enumerate(FIXED_COHORTS)
    )
    pre_aggregated = features.groupBy(
        *VALUE_GROUPS.values(), expr(f"{bitmask} AS fixed")
    ).agg(count("*").alias("orders"), F.sum("returned").alias("returned"))
    stack_rows = [f"'{group}', {feature}" for group, feature in VALUE_GROUPS.items()]
    for bit, cohort in enumerate(FIXED_COHORTS):
        stack_rows.append(
            f"'{cohort.group}', if(bit_get(fixed, {bit}) = 1, '{cohort.name}', NULL)"
        )
    stack_expr = (
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (reason_group, cohort)"
    )
    unpivoted = pre_aggregated.selectExpr(stack_expr, "orders", "returned")
    fixed_keys = [
        {"reason_group": cohort.group, "cohort": cohort.name}
        for cohort in FIXED_COHORTS
    ]
    placeholders = literal_table(
        features.sparkSession, fixed_keys, "reason_group string, cohort string"
    )
    counts = (
        union_all([unpivoted.dropna(), placeholders])
        .groupBy("reason_group", "cohort")
        .agg(
            expr("coalesce(sum(orders), 0) AS orders"),
            F.sum("returned").alias("returned"),
        )
    )
    # One row for each of the ten groups, so it is safe to broadcast.
    totals = counts.groupBy("reason_group").agg(
        *(F.sum(name).alias(f"all_{name}") for name in ("orders", "returned"))
    )
    other_count = when(
        col("reason_group").isin(*ONE_VS_REST_GROUPS), expr("all_orders - orders")
    )
    return counts.join(broadcast(totals), "reason_group").select(
        "reason_group",
        "cohort",
        col("orders").alias("order_count"),
        round_half_even(ratio("returned", "orders"), 5).alias("return_rate"),
        other_count.alias("other_count"),
        round_half_even(ratio(expr("all_returned - returned"), other_count), 5).alias(
            "other_rate"
        ),
    )
