"""Helpers for comparing labelled and unlabelled orders in a single aggregation."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from boomerang.functions.numbers import ratio
from boomerang.operators.reports import union_with_label, with_empty_groups

DATASETS = ("labelled", "unlabelled")


def union_datasets(labelled: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """Union both order tables, tagging each row with its `dataset`. Unlabelled orders have a null label."""
    return union_with_label(labelled=labelled, unlabelled=unlabelled)


def compare_datasets(
    combined_orders: DataFrame, *group_cols: str, **required_groups: Iterable
) -> DataFrame:
    """Compute the labelled order count, return count, return rate and unlabelled order count per group.

    `combined_orders` comes from `union_datasets`. A group missing from one dataset has count and rate 0 there.
    Keyword arguments map additional group columns to values that are reported even if they have no orders.
    """
    rows = (
        with_empty_groups(combined_orders, **required_groups)
        if required_groups
        else combined_orders
    )
    counts = rows.groupBy(*group_cols, *required_groups).agg(
        expr("count_if(dataset = 'labelled') AS labelled_count"),
        expr("count_if(returned = 1) AS return_count"),
        expr("count_if(dataset = 'unlabelled') AS unlabelled_count"),
    )
    return_rate = ratio("return_count", "labelled_count", if_empty=0).alias(
        "return_rate"
    )
    return counts.select(
        *group_cols,
        *required_groups,
        "labelled_count",
        "return_count",
        return_rate,
        "unlabelled_count"
    )
