"""Distribution drift between the labelled (training) and unlabelled (scoring) orders."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    count,
    count_if,
    expr,
    lit,
    when,
)

from boomerang.audit.datasets import DATASETS, compare_datasets
from boomerang.audit.rates import membership_label
from boomerang.functions.numbers import band_low, ratio, round_half_even
from boomerang.operators import quantiles
from boomerang.operators.enrich import with_customers
from boomerang.operators.features import TEXT_FEATURES
from boomerang.operators.reports import (
    window_aggregate,
    expand_grid,
    coalesce_report,
    explode_rows,
    with_empty_groups,
)

DISCOUNT_EDGES = (-1, 5, 10, 15, 20, 25, 30, 50, 100)


def category_shifts(
    combined_orders: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """For each column, compute every category's share per dataset and its shift in percentage points."""
    categories = (
        {"column_name": name, "category": value} for name, value in columns.items()
    )
    counts = compare_datasets(
        explode_rows(combined_orders, categories, keep=["dataset", "returned"]),
        "column_name",
        "category",
    )
    column_totals = counts.groupBy("column_name").agg(
        *(F.sum(f"{dataset}_count").alias(f"{dataset}_total") for dataset in DATASETS)
    )
    # Broadcast the totals: category cardinality is unbounded, but there is only one totals row per column.
    return _with_share_shift(
        counts.join(broadcast(column_totals), "column_name"),
        ["column_name", "category"],
        if_empty=0,
    )


def order_mix_shifts(combined_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute `category_shifts` for payment mode, sales channel and membership."""
    return category_shifts(
        with_customers(combined_orders, customers, ["shield_member"]),
        {
            "payment_mode": col("payment_mode"),
            "sales_channel": col("sales_channel"),
            "shield_member": membership_label(),
        },
    )


def band_shifts(
    combined_orders: DataFrame,
    column: str = "discount_pct",
    edges: Sequence[int] = DISCOUNT_EDGES,
) -> DataFrame:
    """Compare the share of each right-closed band between datasets. Values outside all bands are ignored."""
    banded = combined_orders.withColumn(
        "band_low", band_low(col(column), edges)
    ).dropna(subset="band_low")
    counts = coalesce_report(compare_datasets(banded, band_low=edges[:-1])).withColumns(
        {
            "band_high": array_min(
                F.filter(lit(list(edges)), lambda edge: edge > col("band_low"))
            ),
            **{
                f"{dataset}_total": window_aggregate(F.sum(f"{dataset}_count"))
                for dataset in DATASETS
            },
        }
    )
    return _with_share_shift(counts, ["band_low", "band_high"], if_empty=None)


def _with_share_shift(
    counts: DataFrame, keys: Sequence[str], if_empty: float | None
) -> DataFrame:
    columns = []
    for dataset in DATASETS:
        percent = ratio(100 * col(f"{dataset}_count"), f"{dataset}_total", if_empty)
        columns += [
            f"{dataset}_count",
            round_half_even(percent, 2).alias(f"{dataset}_pct"),
        ]
    shift = round_half_even(expr("unlabelled_pct - labelled_pct"), 2)
    return counts.select(*keys, *columns).withColumn("shift_points", shift)


def discount_distribution(combined_orders: DataFrame) -> DataFrame:
    """Compute the discount's mean, standard deviation, min, max and exact quartiles per dataset."""
    histogram = quantiles.histogram(
        with_empty_groups(combined_orders, dataset=DATASETS),
        "discount_pct",
        ["dataset"],
    )
    return histogram.groupBy("dataset").agg(
        F.sum("value_count").alias("value_count"),
        quantiles.mean().alias("mean_discount"),
        quantiles.standard_deviation(sample=True).alias("std_discount"),
        F.min("value").alias("min_discount"),
        *(quantiles.quantile(percent).alias(f"p{percent}") for percent in (25, 50, 75)),
        F.max("value").alias("max_discount"),
    )


def unseen_values(
    combined_features: DataFrame, features: Sequence[str] = TEXT_FEATURES
) -> DataFrame:
    """Find the values of each text feature that occur only in the unlabelled dataset."""
    values = combined_features.unpivot("dataset", list(features), "feature", "value")
    presence_flags = values.groupBy("feature", "value").agg(
        *(
            expr(f"bool_or(dataset = '{dataset}') AS in_{dataset}")
            for dataset in DATASETS
        )
    )
    return (
        with_empty_groups(presence_flags, feature=features)
        .groupBy("feature")
        .agg(
            *(
                count_if(f"in_{dataset}").alias(f"{dataset}_values")
                for dataset in DATASETS
            ),
            expr("count_if(NOT in_labelled) AS unseen_count"),
            expr(
                "sort_array(collect_list(value) FILTER (WHERE NOT in_labelled)) AS unseen_values"
            ),
        )
    )


def prior_return_levels(combined_orders: DataFrame, max_level: int = 6) -> DataFrame:
    """Count orders by dataset and number of prior returns, with one bucket for `max_level` and above."""
    levels = [*map(str, range(max_level)), f"{max_level}+"]
    prior_returns = col("customer_prior_returns")
    level = when(prior_returns >= max_level, levels[-1]).when(
        prior_returns >= 0, prior_returns.cast("string")
    )
    rows = combined_orders.select(
        "dataset", level.alias("prior_returns"), lit(True).alias("is_order")
    )
    counts = (
        with_empty_groups(rows, dataset=DATASETS, prior_returns=levels)
        .groupBy("dataset", "prior_returns")
        .agg(count("is_order").alias("order_count"))
    )
    share = ratio("order_count", window_aggregate(F.sum("order_count"), ["dataset"]))
    return (
        coalesce_report(counts)
        .withColumn("order_share", share)
        .dropna(subset="prior_returns")
    )


def prior_order_tail(combined_orders: DataFrame) -> DataFrame:
    """Compute the maximum and exact 99th percentile of the prior order count per dataset."""
    histogram = quantiles.histogram(
        combined_orders, "customer_prior_orders", ["dataset"]
    )
    return (
        with_empty_groups(histogram, dataset=DATASETS)
        .groupBy("dataset")
        .agg(
            expr("coalesce(sum(row_count), 0) AS order_count"),
            F.max("value").alias("max_prior_orders"),
            quantiles.quantile(99).alias("p99_prior_orders"),
        )
    )


def frequent_returner_cohorts(
    combined_orders: DataFrame, thresholds: Sequence[int] = (3, 4)
) -> DataFrame:
    """Compute the size and return rate of overlapping cohorts with prior returns at or above each threshold."""
    clamped_returns = expr(
        f"least(greatest(customer_prior_returns, {min(thresholds) - 1}), {max(thresholds)})"
    )
    level_counts = coalesce_report(
        compare_datasets(
            combined_orders.withColumn("level", clamped_returns), level=thresholds
        )
    )
    cohort_filter = "FILTER (WHERE level >= min_prior_returns)"
    cohorts = (
        expand_grid(level_counts, min_prior_returns=thresholds)
        .groupBy("min_prior_returns")
        .agg(
            expr(f"sum(labelled_count) {cohort_filter} AS labelled_count"),
            expr(f"sum(return_count) {cohort_filter} AS return_count"),
            expr(f"sum(unlabelled_count) {cohort_filter} AS unlabelled_count"),
            F.sum("unlabelled_count").alias("unlabelled_total"),
        )
    )
    return cohorts.select(
        "min_prior_returns",
        "labelled_count",
        "return_count",
        ratio("return_count", "labelled_count", if_empty=0).alias("return_rate"),
        "unlabelled_count",
        ratio("unlabelled_count", "unlabelled_total").alias("unlabelled_share"),
    )
