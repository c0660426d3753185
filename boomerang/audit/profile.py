"""Data profiling: table statistics, missing values and target leakage."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, inline, isnotnull, lit, when

from boomerang.audit.datasets import union_datasets, compare_datasets
from boomerang.functions.numbers import ratio
from boomerang.operators.reports import (
    window_aggregate,
    coalesce_report,
    union_with_label,
    explode_rows,
)
from boomerang.settings import NO_ADDRESS_PINCODE
from boomerang.sources.schemas import POST_DISPATCH_COLUMNS


def table_profiles(
    order_tables: Mapping[str, DataFrame], lookup_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row of summary statistics per table. Lookup tables only get row and column counts."""
    profiles = {name: _order_profile(orders) for name, orders in order_tables.items()}
    for name, table in lookup_tables.items():
        profiles[name] = table.selectExpr(
            "count(*) AS row_count", f"{len(table.columns)} AS column_count"
        )
    return union_with_label("table_name", **profiles)


def _order_profile(orders: DataFrame) -> DataFrame:
    is_labelled = "returned" in orders.columns
    count_conditions = {
        "row_count": "true",
        "missing_address_rows": f"delivery_pincode = '{NO_ADDRESS_PINCODE}'",
        "pickup_rows": "pickup_scheduled_at IS NOT NULL",
        "history_violations": "customer_prior_returns > customer_prior_orders",
        **({"return_count": "returned = 1"} if is_labelled else {}),
    }
    order_stats = orders.groupBy("order_id").agg(
        F.min("order_placed_at").alias("first_placed_at"),
        F.max("order_placed_at").alias("last_placed_at"),
        *(
            expr(f"count_if({condition}) AS {name}")
            for name, condition in count_conditions.items()
        ),
    )
    totals = order_stats.selectExpr(
        "min(first_placed_at) AS first_placed_at",
        "max(last_placed_at) AS last_placed_at",
        "sum(row_count) FILTER (WHERE row_count > 1) AS repeated_key_rows",
        *(f"sum({name}) AS {name}" for name in count_conditions),
    )
    label_metrics = [
        "return_count",
        "try_divide(return_count, row_count) AS return_rate",
        "try_divide(row_count - return_count, row_count) AS never_returned_accuracy",
    ]
    return totals.fillna(0).selectExpr(
        "row_count",
        f"{len(orders.columns)} AS column_count",
        "first_placed_at",
        "last_placed_at",
        "repeated_key_rows",
        "missing_address_rows",
        "pickup_rows",
        "history_violations",
        "try_divide(history_violations, row_count) AS history_violation_rate",
        "history_violations = 0 AS history_ok",
        *(label_metrics if is_labelled else []),
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Compute the count and share of nulls in each column."""
    structs_sql = ", ".join(
        f"struct('{name}' AS column_name, count(*) AS row_count, count_if({name} IS NULL) AS null_count)"
        for name in df.columns
    )
    counts = df.selectExpr(f"array({structs_sql}) AS columns").select(inline("columns"))
    return counts.withColumn("null_share", ratio("null_count", "row_count"))


def null_profile(labelled: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """Compute `null_counts` for both order tables."""
    return union_datasets(null_counts(labelled), null_counts(unlabelled))


def placeholder_postal_code_impact(
    labelled: DataFrame, unlabelled: DataFrame, placeholder: str = NO_ADDRESS_PINCODE
) -> DataFrame:
    """Compute the frequency of the placeholder postal code and the return rate with and without it."""
    pincode_kind = when(
        col("delivery_pincode") == placeholder, "placeholder"
    ).otherwise("other")
    combined_orders = union_datasets(labelled, unlabelled).withColumn(
        "pincode_kind", pincode_kind
    )
    return _with_shares(
        compare_datasets(combined_orders, pincode_kind=["placeholder", "other"]),
        ["pincode_kind"],
        within=[],
    )


def rates_by_nullness(
    labelled: DataFrame,
    unlabelled: DataFrame,
    columns: Sequence[str] = POST_DISPATCH_COLUMNS,
) -> DataFrame:
    """Compute each column's fill rate and the return rate for its null and non-null rows.

    A column that predicts returns but is null in the unlabelled orders indicates target leakage.
    """
    not_null_flags = (
        {"column_name": name, "is_filled": isnotnull(name)} for name in columns
    )
    unpivoted = explode_rows(
        union_datasets(labelled, unlabelled),
        not_null_flags,
        keep=["dataset", "returned"],
    )
    counts = compare_datasets(unpivoted, column_name=columns, is_filled=[True, False])
    return _with_shares(counts, ["column_name", "is_filled"], within=["column_name"])


def rates_by_service_event(labelled: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """Compute counts and return rate per service event, showing which events occur in only one dataset."""
    event = coalesce("last_service_event_type", lit("<NULL>"))
    return compare_datasets(
        union_datasets(labelled, unlabelled).withColumn("event_type", event),
        "event_type",
    )


def _with_shares(
    counts: DataFrame, keys: Sequence[str], within: Sequence[str]
) -> DataFrame:
    return coalesce_report(counts).select(
        *keys,
        "labelled_count",
        ratio(
            "labelled_count", window_aggregate(F.sum("labelled_count"), within)
        ).alias("labelled_share"),
        "return_count",
        "return_rate",
        "unlabelled_count",
        ratio(
            "unlabelled_count", window_aggregate(F.sum("unlabelled_count"), within)
        ).alias("unlabelled_share"),
    )
