"""Consistency checks for signup dates and the customer history reported with each order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lag, lit, row_number

from boomerang.functions.numbers import ratio
from boomerang.operators.features import (
    HISTORY_FEATURES,
    smoothed_return_rate,
    split_name,
)
from boomerang.operators.joins import hot_keys
from boomerang.operators.ordered import running_totals
from boomerang.operators.quantiles import average_rank
from boomerang.operators.reports import expand_grid, union_all, with_empty_groups

HISTORY_COLUMNS = (
    "customer_id",
    "order_id",
    "order_placed_at",
    "customer_prior_orders",
    "customer_prior_returns",
    "returned",
    "sales_channel",
)
SIGNUP_AFTER_ORDER = "signup_date > date(order_placed_at)"


def check_prior_order_counts(orders: DataFrame) -> DataFrame:
    """Check how each customer's reported prior order count changes between consecutive orders.

    A valid running count equals the number of earlier orders (`exact_orders`), always increments by one
    (`step_pairs`) and never decreases (`inversion_count`). Non-skewed customers need one shuffle. Hot keys,
    such as a guest account with a large share of all orders, are processed in chunks with the same result.
    """
    sort_cols = ["order_placed_at", "order_id", "counter"]
    history = orders.filter("customer_prior_orders IS NOT NULL").withColumnRenamed(
        "customer_prior_orders", "counter"
    )
    hot_customer_ids = hot_keys(history, "customer_id")
    is_hot_key = col("customer_id").isin(hot_customer_ids).eqNullSafe(True)

    window = Window.partitionBy("customer_id").orderBy(sort_cols)
    window_cols = {
        "running_copies": row_number().over(window),
        "previous_counter": lag("counter").over(window),
    }
    sequenced_dfs = [
        history.filter(~is_hot_key).withColumns({"copies": lit(1), **window_cols})
    ]
    if hot_customer_ids:
        hot_history = (
            history.filter(is_hot_key)
            .groupBy("customer_id", *sort_cols)
            .agg(count("*").alias("copies"))
        )
        sequenced_dfs.append(
            running_totals(
                hot_history,
                ["customer_id"],
                sort_cols,
                ["copies"],
                previous=["counter"],
            )
        )
    return union_all(map(_aggregate_counter_checks, sequenced_dfs))


def _aggregate_counter_checks(walked: DataFrame) -> DataFrame:
    return walked.groupBy("customer_id").agg(
        F.sum("copies").alias("order_count"),
        expr("count_if(counter < previous_counter) AS inversion_count"),
        expr(
            "min(order_placed_at) FILTER (WHERE counter < previous_counter) AS first_inversion_at"
        ),
        # Duplicate rows have consecutive row numbers, so at most one of them can match its counter.
        expr(
            "count_if(counter >= running_copies - copies AND counter < running_copies) AS exact_orders"
        ),
        expr("count_if(bigint(counter) - previous_counter = 1) AS step_pairs"),
    )


def summarize_counter_checks(counter_checks: DataFrame) -> DataFrame:
    """Summarize the output of `check_prior_order_counts` for customers with at least two orders."""
    totals = counter_checks.filter("order_count > 1").selectExpr(
        "count(*) AS repeat_customers",
        "sum(order_count) AS repeat_orders",
        "sum(order_count - 1) AS pair_count",
        "count_if(inversion_count = 0) AS monotone_customers",
        "sum(exact_orders) AS exact_orders",
        "sum(step_pairs) AS step_pairs",
    )
    return totals.fillna(0).withColumns(
        {
            "monotone_share": ratio("monotone_customers", "repeat_customers"),
            "exact_share": ratio("exact_orders", "repeat_orders"),
            "step_share": ratio("step_pairs", "pair_count"),
        }
    )


def inverted_customers(counter_checks: DataFrame) -> DataFrame:
    """Filter the output of `check_prior_order_counts` to customers whose count decreases at least once."""
    inverted = counter_checks.filter("inversion_count > 0")
    return inverted.select(
        "customer_id", "order_count", "inversion_count", "first_inversion_at"
    )


def non_monotonic_histories(
    orders: DataFrame, counter_checks: DataFrame, customer_count: int = 5
) -> DataFrame:
    """Return orders with a non-null prior order count for the first `customer_count` of `inverted_customers`."""
    example_ids = (
        inverted_customers(counter_checks)
        .select("customer_id")
        .orderBy("customer_id")
        .limit(customer_count)
    )
    return (
        orders.filter("customer_prior_orders IS NOT NULL")
        .join(broadcast(example_ids), "customer_id", "left_semi")
        .select(*HISTORY_COLUMNS)
    )


def history_consistency_summary(
    customer_orders: DataFrame, counter_checks: DataFrame
) -> DataFrame:
    """Summarize late signups and decreasing counters in one row. Expects orders joined with customers."""
    signup_stats = customer_orders.selectExpr(
        "count(*) AS order_count",
        "count_if(shield_member = 'Y') AS member_orders",
        f"count_if({SIGNUP_AFTER_ORDER}) AS signup_after_orders",
        f"count_if(shield_member = 'Y' AND {SIGNUP_AFTER_ORDER}) AS member_signup_after_orders",
    )
    counter_stats = counter_checks.selectExpr(
        "count_if(order_count > 1) AS repeat_customers",
        "count_if(inversion_count > 0) AS inverted_customers",
    )
    combined_stats = union_all([signup_stats, counter_stats])
    summary = combined_stats.agg(
        *(F.max(name).alias(name) for name in combined_stats.columns)
    )
    return summary.withColumn(
        "inverted_share", ratio("inverted_customers", "repeat_customers")
    )


def late_signups_by_membership(customer_orders: DataFrame) -> DataFrame:
    """Cross-tabulate signup timing and membership, with totals. Expects orders joined with customers."""
    timing = expr(f"if({SIGNUP_AFTER_ORDER}, 'after_order', 'not_after') AS timing")
    counts = (
        customer_orders.dropna(subset="shield_member")
        .groupBy("shield_member", timing)
        .count()
    )
    memberships = counts.withColumn(
        "membership", expr("explode(array(shield_member, 'Total'))")
    )
    grid = expand_grid(memberships, signup_timing=["after_order", "not_after", "Total"])
    crosstab = (
        with_empty_groups(grid, signup_timing=["Total"], membership=["Total"])
        .groupBy("signup_timing", "membership")
        .agg(
            expr(
                "sum(if(signup_timing IN (timing, 'Total'), coalesce(count, 0), 0)) AS order_count"
            )
        )
    )
    # Omit signup timings that have no orders. The broadcast side has at most three rows.
    reported_timings = (
        crosstab.filter("order_count > 0 OR signup_timing = 'Total'")
        .select("signup_timing")
        .distinct()
    )
    return crosstab.join(broadcast(reported_timings), "signup_timing", "left_semi")


def membership_spans(customer_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute customer and order counts, with signup and order date ranges, for members and non-members."""
    rows = union_all(
        [
            customers.select("shield_member", "customer_id", "signup_date"),
            customer_orders.select("shield_member", "order_placed_at"),
        ]
    )
    return (
        with_empty_groups(
            rows.filter("shield_member IN ('Y', 'N')"), shield_member=["Y", "N"]
        )
        .groupBy("shield_member")
        .agg(
            count("customer_id").alias("customer_count"),
            F.min("signup_date").alias("first_signup"),
            F.max("signup_date").alias("last_signup"),
            count("order_placed_at").alias("order_count"),
            F.min("order_placed_at").alias("first_placed_at"),
            F.max("order_placed_at").alias("last_placed_at"),
        )
    )


def label_correlations(orders: DataFrame) -> DataFrame:
    """Compute the Pearson and Spearman correlation of each history feature with the label, per time split.

    Both are derived from one histogram of the feature. The label is binary, so it does not need to be ranked.
    """
    group_cols = ["split_name", "feature"]
    rows = orders.withColumns(
        {
            "split_name": split_name(),
            "smoothed_customer_return_rate": smoothed_return_rate(),
        }
    )
    histogram = (
        rows.unpivot(
            ["split_name", "returned"], list(HISTORY_FEATURES), "feature", "value"
        )
        .dropna()
        .groupBy(*group_cols, "value")
        .agg(count("*").alias("value_count"), F.sum("returned").alias("return_count"))
        .withColumn("value_sum", expr("value * value_count"))
    )
    centred = running_totals(
        histogram, group_cols, ["value"], ["value_count", "value_sum"]
    ).withColumns(
        {
            "pearson": expr("value - total_value_sum / total_value_count"),
            "spearman": average_rank() - expr("(total_value_count + 1) / 2"),
        }
    )
    label_sum_of_squares = (
        "sum(return_count) * (1 - sum(return_count) / sum(value_count))"
    )
    correlation_exprs = (
        f"if(count(value) > 1, try_divide(sum(return_count * {name}), "
        f"sqrt(sum(value_count * {name} * {name}) * {label_sum_of_squares})), NULL) AS {name}"
        for name in ("pearson", "spearman")
    )
    return (
        with_empty_groups(
            centred, split_name=["fit", "validation"], feature=HISTORY_FEATURES
        )
        .groupBy(*group_cols)
        .agg(
            expr("coalesce(sum(value_count), 0) AS pair_count"),
            *map(expr, correlation_exprs),
        )
    )
