"""Order validation rules shared by decision service requests and stored orders."""

from boomerang.functions.text import WHITE_SPACE
from boomerang.operators.rules import Rule
from boomerang.sources.schemas import REQUEST_FIELDS, REQUIRED_COLUMNS

# The allowed range of each field, as (SQL predicate suffix, description).
RANGES = {
    "discount_pct": ("BETWEEN 0 AND 90", "from 0 to 90"),
    "qty": ("BETWEEN 1 AND 20", "from 1 to 20"),
    "order_value_inr": ("> 0", "above 0"),
    "promised_delivery_days": ("BETWEEN 1 AND 30", "from 1 to 30"),
    "delivery_pincode": ("RLIKE '^[0-9]{6}$'", "six digits"),
    "is_gift": ("IN ('Y', 'N')", "Y or N"),
    "customer_prior_orders": (">= 0", "0 or more"),
    "customer_prior_returns": (">= 0", "0 or more"),
}


def required_field_rule(field: str, predicate: str) -> Rule:
    """Build a rule that requires a field to have a value."""
    return Rule(f"missing:{field}", predicate, f"{field} is missing")


def range_rule(field: str) -> Rule:
    """Build the range check for a field in `RANGES`. String values are trimmed first."""
    constraint, description = RANGES[field]
    value = (
        f"btrim({field}, '{WHITE_SPACE}')"
        if REQUEST_FIELDS[field] == "string"
        else field
    )
    return Rule(
        f"range:{field}", f"{value} {constraint}", f"{field} must be {description}"
    )


# Record-level rules, listed by error precedence in a response.
CROSS_FIELD_RULES = (
    Rule(
        "returns_exceed_orders",
        "customer_prior_returns <= customer_prior_orders",
        "customer_prior_returns must not exceed customer_prior_orders",
    ),
    Rule(
        "unknown_customer",
        "NOT unknown_customer",
        "customer_id names an unknown customer",
    ),
    Rule("unknown_sku", "NOT unknown_sku", "sku names an unknown product"),
)

_NULLABLE_FIELDS = [
    field
    for field in REQUEST_FIELDS
    if field not in REQUIRED_COLUMNS["labelled_orders"]
]
STORED_ORDER_RULES = (
    *(required_field_rule(field, f"{field} IS NOT NULL") for field in _NULLABLE_FIELDS),
    *map(range_rule, RANGES),
    *CROSS_FIELD_RULES,
)
