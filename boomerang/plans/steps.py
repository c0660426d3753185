"""Loading and feature preparation steps shared by several jobs."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from boomerang.audit.datasets import DATASETS, union_datasets
from boomerang.functions.times import Period
from boomerang.operators.dedupe import drop_feed_duplicates
from boomerang.operators.enrich import with_customers, with_products
from boomerang.operators.features import (
    check_feature_tables,
    feature_rows,
    build_order_features,
    prepare_orders,
)
from boomerang.session import run_concurrently, materialize
from boomerang.sources import artifacts
from boomerang.sources.tables import Tables
from boomerang.sources.workspace import Workspace


def load_combined_orders(tables: Tables) -> DataFrame:
    """Union the deduplicated labelled orders with all unlabelled orders, tagged with a `dataset` column."""
    return union_datasets(drop_feed_duplicates(tables.labelled), tables.unlabelled)


def load_deduplicated_with_customers(tables: Tables) -> DataFrame:
    """Return the deduplicated labelled orders joined with customer attributes."""
    return with_customers(
        drop_feed_duplicates(tables.labelled),
        tables.customers,
        keys_from=tables.labelled,
    )


def prepare_dataset(tables: Tables, dataset: str) -> DataFrame:
    """Build features for the `labelled` or `unlabelled` orders, keeping rows with missing features."""
    orders = tables.labelled if dataset == "labelled" else tables.unlabelled
    return prepare_orders(orders, tables.customers, tables.products)


def labelled_features(tables: Tables, period: Period | None = None) -> DataFrame:
    """Return the complete feature rows of the deduplicated labelled orders, optionally filtered to `period`."""
    return build_order_features(
        tables.labelled, tables.customers, tables.products, period
    )


def materialize_training_rows(tables: Tables, features: Sequence[str]) -> DataFrame:
    """Materialize only the training columns of `labelled_features`, to avoid shuffling or writing order ids."""
    return materialize(
        labelled_features(tables).select("order_placed_at", *features, "returned")
    )


def unlabelled_features(tables: Tables) -> DataFrame:
    """Return the complete feature rows of the orders to be scored."""
    return build_order_features(tables.unlabelled, tables.customers, tables.products)


def prepare_validated_datasets(tables: Tables) -> dict[str, DataFrame]:
    """Return both prepared datasets by name, after validating that their features match and are free of leakage."""
    datasets = {dataset: prepare_dataset(tables, dataset) for dataset in DATASETS}
    check_feature_tables(*map(feature_rows, datasets.values()))
    return datasets


def write_feature_tables(
    workspace: Workspace, datasets: Mapping[str, DataFrame]
) -> list[DataFrame]:
    """Write the feature and quarantine tables of `prepare_dataset` outputs concurrently, and return the features."""
    write_tasks = [
        partial(artifacts.save_features, workspace, name, orders)
        for name, orders in datasets.items()
    ]
    return run_concurrently(workspace.spark, write_tasks)


def load_orders_with_dates(tables: Tables) -> DataFrame:
    """Return `load_combined_orders` joined with the customer's signup date and the product's launch date."""
    raw_orders = union_datasets(tables.labelled, tables.unlabelled)
    orders = with_customers(
        load_combined_orders(tables),
        tables.customers,
        ["signup_date"],
        keys_from=raw_orders,
    )
    return with_products(orders, tables.products, ["launch_date"], keys_from=raw_orders)
