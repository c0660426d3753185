"""Input table schemas, as ordered mappings of column name to Spark data type."""

from collections.abc import Mapping

Schema = Mapping[str, str]

# Order fields available at dispatch time. A scoring request contains exactly these fields.
REQUEST_FIELDS: Schema = {
    "order_id": "string",
    "order_placed_at": "timestamp_ntz",
    "customer_id": "string",
    "sku": "string",
    "sales_channel": "string",
    "payment_mode": "string",
    "discount_pct": "double",
    "qty": "int",
    "order_value_inr": "double",
    "promised_delivery_days": "int",
    "delivery_pincode": "string",
    "is_gift": "string",
    "customer_prior_orders": "int",
    "customer_prior_returns": "int",
}

UNLABELLED_ORDERS: Schema = {
    **REQUEST_FIELDS,
    "delivery_note": "string",
    "last_service_event_type": "string",
    "pickup_scheduled_at": "string",
    "source": "string",
}

LABELLED_ORDERS: Schema = {**UNLABELLED_ORDERS, "returned": "int"}

# These columns are populated after dispatch and would cause target leakage.
POST_DISPATCH_COLUMNS = ("last_service_event_type", "pickup_scheduled_at")

# An order table may contain the raw value, the corrected value, both or neither.
ORDER_VALUES: Schema = {"order_value_inr": "double", "order_value_inr_fixed": "double"}

MODEL_TERMS: Schema = {
    "term": "string",
    "feature": "string",
    "category": "string",
    "center": "double",
    "spread": "double",
    "coef": "double",
}

TABLES: Mapping[str, Schema] = {
    "labelled_orders": LABELLED_ORDERS,
    "unlabelled_orders": UNLABELLED_ORDERS,
    "customer_accounts": {
        "customer_id": "string",
        "city": "string",
        "state": "string",
        "signup_date": "date",
        "shield_member": "string",
    },
    "product_catalog": {
        "sku": "string",
        "family": "string",
        "model_name": "string",
        "list_price_inr": "double",
        "warranty_months": "int",
        "launch_date": "date",
    },
    "expected_keys": {"order_id": "string"},
    "order_export_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_text": "string",
    },
    "scoring_requests": {
        "request_id": "bigint",
        "received_at": "timestamp_ntz",
        "body": "string",
    },
    "model_terms": MODEL_TERMS,
    "past_scores": {
        "order_id": "string",
        "order_placed_at": "timestamp_ntz",
        "score": "double",
        "challenger_score": "double",
        "returned": "int",
        "shield_member": "string",
        "payment_mode": "string",
        "sales_channel": "string",
        "family": "string",
        "order_value_inr": "double",
    },
    "current_scores": {"order_id": "string", "score": "double"},
}

# A delivered record is rejected if any of these columns is null.
REQUIRED_COLUMNS: Mapping[str, tuple[str, ...]] = {
    "labelled_orders": (
        "order_id",
        "order_placed_at",
        "customer_id",
        "sku",
        "source",
        "returned",
    ),
    "unlabelled_orders": (
        "order_id",
        "order_placed_at",
        "customer_id",
        "sku",
        "source",
    ),
    "customer_accounts": ("customer_id",),
    "product_catalog": ("sku",),
    "expected_keys": ("order_id",),
}

OPTIONAL_COLUMNS: Mapping[str, Schema] = {
    "labelled_orders": ORDER_VALUES,
    "unlabelled_orders": ORDER_VALUES,
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
