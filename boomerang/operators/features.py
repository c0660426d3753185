"""The 24 features of an order that are known at dispatch.

Training, batch scoring and request scoring all build them here, so they cannot drift apart.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, expr, hour, month, weekday, when

from boomerang import settings
from boomerang.errors import SchemaError
from boomerang.functions.numbers import ratio, round_half_even
from boomerang.functions.text import strip
from boomerang.functions.times import Period
from boomerang.operators.dedupe import drop_feed_duplicates
from boomerang.operators.enrich import (
    CUSTOMER_ATTRIBUTES,
    PRODUCT_ATTRIBUTES,
    with_customers,
    with_products,
)
from boomerang.session import spread
from boomerang.sources.schemas import POST_DISPATCH_COLUMNS

# The features in their stored order, with their types.
FEATURE_TYPES = {
    "payment_mode": "string",
    "sales_channel": "string",
    "family": "string",
    "is_gift": "string",
    "promised_delivery_days": "int",
    "qty": "int",
    "discount_pct": "double",
    "warranty_months": "int",
    "shield_member": "string",
    "state": "string",
    "city": "string",
    "order_value_inr_fixed": "double",
    "list_price_inr": "double",
    "price_per_unit": "double",
    "missing_address": "int",
    "customer_prior_orders": "int",
    "customer_prior_returns": "int",
    "smoothed_customer_return_rate": "double",
    "signup_after_order": "int",
    "customer_age_days": "int",
    "days_since_launch": "int",
    "order_month": "int",
    "order_weekday": "int",
    "order_hour": "int",
}
FEATURES = tuple(FEATURE_TYPES)
TEXT_FEATURES = tuple(
    name for name, data_type in FEATURE_TYPES.items() if data_type == "string"
)
HISTORY_FEATURES = (
    "customer_prior_orders",
    "customer_prior_returns",
    "smoothed_customer_return_rate",
)

# Signup dates come from one late snapshot and often follow the order, so production leaves them out.
SIGNUP_FEATURES = ("customer_age_days", "signup_after_order")
PRODUCTION_FEATURES = tuple(name for name in FEATURES if name not in SIGNUP_FEATURES)

# The other features are never null, or only together with one of these. Leaving them out of the
# completeness test spares a job from computing features that it does not use.
NULLABLE_FEATURES = tuple(
    name
    for name in FEATURES
    if name
    not in (
        "missing_address",
        "signup_after_order",
        "order_month",
        "order_weekday",
        "order_hour",
    )
)

# The label, what is written after dispatch, free text, identifiers and raw times.
FORBIDDEN_FEATURES = (
    "returned",
    *POST_DISPATCH_COLUMNS,
    "delivery_note",
    "order_id",
    "customer_id",
    "sku",
    "delivery_pincode",
    "source",
    "order_placed_at",
)

# A customer's return rate is pulled towards the shop's, as if by this many orders at that rate.
PRIOR_RETURN_RATE = 0.11
PRIOR_ORDERS = 5.0


def corrected_order_value(
    period: Period = settings.MISPRICED_PERIOD,
    factor: float = settings.MISPRICED_FACTOR,
    places: int | None = None,
) -> Column:
    """The order value in rupees: values of the mispriced period are scaled down, and rounded if asked."""
    value = col("order_value_inr")
    scaled = (
        value / factor if places is None else round_half_even(value / factor, places)
    )
    return when(period.contains(), scaled).otherwise(value)


def discounted_list_total() -> Column:
    """What the order should cost by the catalogue."""
    return expr("list_price_inr * qty * (1 - discount_pct / 100)")


def smoothed_return_rate(
    prior_rate: float = PRIOR_RETURN_RATE, prior_orders: float = PRIOR_ORDERS
) -> Column:
    """The customer's past return rate, shrunk so that a short history counts for little."""
    return ratio(
        col("customer_prior_returns") + prior_orders * prior_rate,
        col("customer_prior_orders") + float(prior_orders),
    )


def split_name(
    fit: Period = settings.FIT_PERIOD, validation: Period = settings.VALIDATION_PERIOD
) -> Column:
    """`fit` or `validation` by the time of the order; null for later orders."""
    return when(fit.contains(), "fit").when(validation.contains(), "validation")


def add_features(orders: DataFrame, repair_places: int | None = None) -> DataFrame:
    """Add the derived features to orders that carry their customer's and product's attributes.

    This is a plain projection. A feature whose input is missing is null.
    """
    if "order_value_inr_fixed" in orders.columns:
        value = col("order_value_inr_fixed")
    elif "order_value_inr" in orders.columns:
        value = corrected_order_value(places=repair_places)
    else:
        value = discounted_list_total()
    return orders.withColumns(
        {
            "order_value_inr_fixed": round_half_even(value, 2),
            "price_per_unit": round_half_even(ratio(value, "qty"), 4),
            "missing_address": strip("delivery_pincode")
            .eqNullSafe(settings.NO_ADDRESS_PINCODE)
            .cast("int"),
            "smoothed_customer_return_rate": round_half_even(smoothed_return_rate(), 6),
            "signup_after_order": expr("int(signup_date > date(order_placed_at))"),
            "customer_age_days": expr(
                "datediff(greatest(date(order_placed_at), signup_date), signup_date)"
            ),
            "days_since_launch": datediff("order_placed_at", "launch_date"),
            "order_month": month("order_placed_at"),
            "order_weekday": weekday("order_placed_at"),
            "order_hour": hour("order_placed_at"),
        }
    )


def prepare_orders(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    period: Period | None = None,
) -> DataFrame:
    """Raw orders with all features added, ready for `feature_rows` and `quarantined_rows`.

    Notes and post-dispatch columns are dropped, and labelled orders lose their feed copies. A `period`
    applies after that, since a copy may bear another date, and before the lookups. A lookup is skipped
    if its columns are already there.
    """
    orders = orders.drop("delivery_note", *POST_DISPATCH_COLUMNS)
    kept = drop_feed_duplicates(orders) if "returned" in orders.columns else orders
    prepared = spread(kept if period is None else kept.filter(period.contains()))
    if not set(CUSTOMER_ATTRIBUTES) <= set(orders.columns):
        prepared = with_customers(prepared, customers, keys_from=orders)
    if not set(PRODUCT_ATTRIBUTES) <= set(orders.columns):
        prepared = with_products(prepared, products, keys_from=orders)
    return add_features(prepared, repair_places=2)


def feature_rows(prepared: DataFrame) -> DataFrame:
    """The orders that have every feature, as id, time, the features and the label if there is one."""
    label = ["returned"] if "returned" in prepared.columns else []
    return prepared.select("order_id", "order_placed_at", *FEATURES, *label).dropna(
        subset=NULLABLE_FEATURES
    )


def quarantined_rows(prepared: DataFrame) -> DataFrame:
    """The orders that `feature_rows` leaves out, with the `reason` and the names of the `null_features`."""
    columns = set(prepared.columns)
    cases = [
        f"WHEN {flag} THEN '{flag}'"
        for flag in ("unknown_customer", "unknown_sku")
        if flag in columns
    ]
    null_names = ", ".join(
        f"if({_is_missing_sql(name)}, '{name}', NULL)" for name in FEATURES
    )
    return prepared.filter(has_missing_feature()).selectExpr(
        *(
            name
            for name in ("order_id", "order_placed_at", "customer_id", "sku", "source")
            if name in columns
        ),
        f"CASE {' '.join(cases)} WHEN qty = 0 THEN 'zero_quantity' ELSE 'missing_input' END AS reason",
        f"concat_ws(',', {null_names}) AS null_features",
    )


def has_missing_feature() -> Column:
    """Whether any feature of a row is null or NaN."""
    return expr(" OR ".join(map(_is_missing_sql, NULLABLE_FEATURES)))


def build_order_features(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    period: Period | None = None,
) -> DataFrame:
    """Go from raw orders to their complete feature rows."""
    return feature_rows(prepare_orders(orders, customers, products, period))


def check_no_leakage(features: Sequence[str]) -> None:
    """Refuse a feature list that holds the outcome, something written after dispatch, or an identifier."""
    leaks = [name for name in features if name in FORBIDDEN_FEATURES]
    if leaks:
        raise SchemaError(f"These columns must not be features: {', '.join(leaks)}.")


def check_feature_tables(labelled: DataFrame, unlabelled: DataFrame) -> None:
    """Require both feature tables to hold the same leak-free features, in the same order and types."""
    training = labelled.drop("order_id", "order_placed_at", "returned")
    scoring = unlabelled.drop("order_id", "order_placed_at")
    check_no_leakage(training.columns)
    check_no_leakage(scoring.columns)
    if training.dtypes != scoring.dtypes:
        raise SchemaError(
            f"Labelled features {training.dtypes} differ from unlabelled features {scoring.dtypes}."
        )


def _is_missing_sql(feature: str) -> str:
    return (
        f"({feature} IS NULL OR isnan({feature}))"
        if FEATURE_TYPES[feature] == "double"
        else f"{feature} IS NULL"
    )
