"""Plausibility checks for unit errors, orphan records, impossible dates and outliers."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, desc, explode, expr, when

from boomerang.audit.datasets import DATASETS, union_datasets
from boomerang.functions.numbers import ratio, round_half_even
from boomerang.functions.times import Period, month_label
from boomerang.operators import quantiles
from boomerang.operators.enrich import with_customers, with_products
from boomerang.operators.features import discounted_list_total
from boomerang.operators.reports import (
    window_aggregate,
    top_per_group,
    explode_rows,
    with_empty_groups,
)
from boomerang.settings import MISPRICED_PERIOD

UPPER_LIMITS = {"discount_pct": 50.0, "qty": 5.0}
CHECKS = ("before_signup", "before_launch", *UPPER_LIMITS)

# A check's violations are listed only if there are few enough to review manually.
MAX_VIOLATIONS_LISTED = 20
VIOLATION_COLUMNS = ("order_id", "order_placed_at", "customer_id", "sku")


def value_ratios(
    labelled: DataFrame,
    unlabelled: DataFrame,
    products: DataFrame,
    suspect_period: Period = MISPRICED_PERIOD,
) -> DataFrame:
    """Summarize the ratio of recorded to expected order value by month. A ratio far from 1 suggests a unit error.

    The `other_months` period aggregates the labelled orders outside `suspect_period`.
    """
    orders = with_products(
        union_datasets(labelled, unlabelled), products, ["list_price_inr"]
    )
    other_months = when(
        (col("dataset") == "labelled") & ~suspect_period.contains(), "other_months"
    )
    rows = orders.withColumn(
        "period", explode(array(month_label(), other_months))
    ).dropna(subset="period")
    rows = with_empty_groups(rows, dataset=["labelled"], period=["other_months"])
    histogram = quantiles.histogram(
        rows, ratio("order_value_inr", discounted_list_total()), ["dataset", "period"]
    )
    statistics = {
        "mean_ratio": quantiles.mean(),
        "median_ratio": quantiles.quantile(50),
        "min_ratio": F.min("value"),
        "max_ratio": F.max("value"),
        "std_ratio": quantiles.standard_deviation(sample=True),
    }
    summary = histogram.groupBy("dataset", "period").agg(
        F.sum("value_count").alias("ratio_count"),
        *(value.alias(name) for name, value in statistics.items()),
    )
    return summary.withColumns(
        {name: round_half_even(col(name), 4) for name in statistics}
    )


def find_orphan_orders(
    combined_orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return orders that reference an unknown customer or product."""
    flagged = with_products(
        with_customers(combined_orders, customers, []),
        products,
        [],
        keys_from=combined_orders,
    )
    return flagged.filter("unknown_customer OR unknown_sku").select(
        "dataset",
        "order_id",
        "source",
        "customer_id",
        "sku",
        "unknown_customer",
        "unknown_sku",
    )


def worst_history_violations(
    combined_orders: DataFrame, limit: int = MAX_VIOLATIONS_LISTED
) -> DataFrame:
    """Return the orders in each dataset whose prior returns exceed their prior orders by the largest margin."""
    output_cols = [
        "order_id",
        "source",
        "order_placed_at",
        "customer_id",
        "customer_prior_orders",
        "customer_prior_returns",
        "returned",
    ]
    violations = combined_orders.filter(
        "customer_prior_returns > customer_prior_orders"
    ).selectExpr(
        "dataset",
        *output_cols,
        "bigint(customer_prior_returns) - customer_prior_orders AS excess",
    )
    top_violations = top_per_group(
        violations, ["dataset"], [desc("excess"), *output_cols], limit, "excess_rank"
    )
    return top_violations.select("dataset", "excess_rank", *output_cols, "excess")


def extreme_value_counts(
    combined_orders: DataFrame, limits: Mapping[str, float] = UPPER_LIMITS
) -> DataFrame:
    """Report the number of orders above the upper limit and the maximum value, per dataset and column."""
    dataset_stats = (
        with_empty_groups(combined_orders, dataset=DATASETS)
        .groupBy("dataset")
        .agg(
            *(
                count_if(col(name) > limit).alias(f"{name}_above")
                for name, limit in limits.items()
            ),
            *(F.max(name).cast("double").alias(f"{name}_max") for name in limits),
        )
    )
    checks = (
        {
            "column_name": name,
            "upper_limit": float(limit),
            "above_count": col(f"{name}_above"),
            "max_value": col(f"{name}_max"),
        }
        for name, limit in limits.items()
    )
    return explode_rows(dataset_stats, checks, keep=["dataset"])


def extreme_value_orders(
    combined_orders: DataFrame, limits: Mapping[str, float] = UPPER_LIMITS
) -> DataFrame:
    """Return orders above an upper limit, for checks with at most `MAX_VIOLATIONS_LISTED` violations."""
    return _violations_within_limit(
        combined_orders,
        {name: col(name) > limit for name, limit in limits.items()},
        list(limits),
    )


def temporal_violation_counts(enriched_orders: DataFrame) -> DataFrame:
    """Count orders placed before their `signup_date`, and those before their `launch_date`, per dataset."""
    events = ("signup", "launch")
    dataset_stats = (
        with_empty_groups(enriched_orders, dataset=DATASETS)
        .groupBy("dataset")
        .agg(
            count("order_placed_at").alias("order_count"),
            *(count(f"{event}_date").alias(f"{event}_known") for event in events),
            *(
                count_if(_placed_before(event)).alias(f"{event}_later")
                for event in events
            ),
        )
    )
    checks = (
        {
            "check_name": f"before_{event}",
            "order_count": col("order_count"),
            "checked_count": col(f"{event}_known"),
            "violation_count": col(f"{event}_later"),
        }
        for event in events
    )
    return explode_rows(dataset_stats, checks, keep=["dataset"])


def find_temporal_violations(enriched_orders: DataFrame) -> DataFrame:
    """Return orders placed before signup or launch, for checks with at most `MAX_VIOLATIONS_LISTED` violations."""
    checks = {
        f"before_{event}": _placed_before(event) for event in ("signup", "launch")
    }
    return _violations_within_limit(
        enriched_orders, checks, ["signup_date", "launch_date"]
    )


def find_all_violations(
    enriched_orders: DataFrame, limits: Mapping[str, float] = UPPER_LIMITS
) -> DataFrame:
    """Return one row per order and failed check, with no row limit. Requires `order_value_inr_fixed`."""
    checks = {
        f"before_{event}": _placed_before(event) for event in ("signup", "launch")
    }
    checks |= {name: col(name) > limit for name, limit in limits.items()}
    detail_cols = [
        "signup_date",
        "launch_date",
        "qty",
        "discount_pct",
        "order_value_inr_fixed",
        "returned",
    ]
    return _find_violations(enriched_orders, checks, [*VIOLATION_COLUMNS, *detail_cols])


def _find_violations(
    combined_orders: DataFrame, checks: Mapping[str, Column], output_cols: list[str]
) -> DataFrame:
    failed_check = explode(
        array(*(when(is_violation, name) for name, is_violation in checks.items()))
    )
    return combined_orders.select(
        "dataset", failed_check.alias("check_name"), *output_cols
    ).dropna(subset="check_name")


def _placed_before(event: str) -> Column:
    return expr(f"date(order_placed_at) < {event}_date")


def _violations_within_limit(
    combined_orders: DataFrame, checks: Mapping[str, Column], detail_cols: list[str]
) -> DataFrame:
    """Take up to `MAX_VIOLATIONS_LISTED` + 1 violations per dataset and check, then drop groups over the limit."""
    output_cols = [*VIOLATION_COLUMNS, *detail_cols]
    violations = _find_violations(combined_orders, checks, output_cols)
    group_cols = ["dataset", "check_name"]
    top_violations = top_per_group(
        violations, group_cols, output_cols, MAX_VIOLATIONS_LISTED + 1, "offender_no"
    )
    return (
        top_violations.withColumn("_found", window_aggregate(count("*"), group_cols))
        .filter(f"_found <= {MAX_VIOLATIONS_LISTED}")
        .drop("_found")
    )
