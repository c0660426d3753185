"""Enrichment of orders with attributes from the customer and product dimensions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit

from boomerang.operators.joins import lookup

CUSTOMER_ATTRIBUTES = ("city", "state", "signup_date", "shield_member")
PRODUCT_ATTRIBUTES = ("family", "list_price_inr", "warranty_months", "launch_date")


def with_customers(
    orders: DataFrame,
    customers: DataFrame,
    attributes: Sequence[str] = CUSTOMER_ATTRIBUTES,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add customer attributes and the `unknown_customer` flag. See `lookup` for `keys_from`."""
    return _with_attributes(
        orders, customers, "customer_id", attributes, "unknown_customer", keys_from
    )


def with_products(
    orders: DataFrame,
    products: DataFrame,
    attributes: Sequence[str] = PRODUCT_ATTRIBUTES,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add product attributes and the `unknown_sku` flag. See `lookup` for `keys_from`."""
    return _with_attributes(
        orders, products, "sku", attributes, "unknown_sku", keys_from
    )


def _with_attributes(
    orders: DataFrame,
    dimension_df: DataFrame,
    join_key: str,
    attributes: Sequence[str],
    unknown_flag: str,
    keys_from: DataFrame | None,
) -> DataFrame:
    """Left-join the attributes not already present in `orders`, and flag unmatched rows."""
    missing_cols = [name for name in attributes if name not in orders.columns]
    lookup_df = dimension_df.select(
        join_key, *missing_cols, lit(False).alias(unknown_flag)
    )
    return lookup(orders, lookup_df, join_key, keys_from=keys_from).withColumn(
        unknown_flag, isnull(unknown_flag)
    )
