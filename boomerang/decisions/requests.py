"""Validate and score requests. A request cannot affect other requests or fail the job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    expr,
    format_string,
    lit,
    split,
    transform,
    when,
)

from boomerang.decisions.evidence import ReasonStats
from boomerang.decisions.explain import REASON_COLUMNS, explain
from boomerang.decisions.labels import LABEL_COLUMNS, with_labels
from boomerang.decisions.order_rules import (
    RANGES,
    CROSS_FIELD_RULES,
    required_field_rule,
    range_rule,
)
from boomerang.functions.literals import literal
from boomerang.functions.text import strip
from boomerang.models.logistic import LogisticModel
from boomerang.operators.enrich import with_customers, with_products
from boomerang.operators.features import (
    add_features,
    has_missing_feature,
    prepare_orders,
)
from boomerang.operators.joins import lookup
from boomerang.operators.rules import FAILED_RULES_COLUMN, Rule, check_rules
from boomerang.sources.requests import (
    REQUIRED_FIELDS,
    parse_bodies,
    extract_unvalidated_ids,
)
from boomerang.sources.schemas import REQUEST_FIELDS

MODEL_VERSION = "1.0.0"
DISCLAIMER = "The score is an estimate from past orders. Reasons show patterns in them, not causes."

DECISION_COLUMNS = (
    "request_id",
    "status",
    "errors",
    "order_id",
    *LABEL_COLUMNS,
    *REASON_COLUMNS,
    "model_version",
    "limits",
)
QUARANTINE_COLUMNS = (
    "request_id",
    "received_at",
    "status",
    "errors",
    "order_id",
    "message",
    "body",
)

TYPE_DESCRIPTIONS = {
    "string": "text",
    "timestamp_ntz": "a time like 2026-07-01 14:30",
    "double": "a finite number",
    "int": "a whole number",
}


def _value_rules(field: str, data_type: str) -> list[Rule]:
    has_valid_type = f"find_in_set('{field}', invalid_fields) = 0"
    type_rule = Rule(
        f"invalid:{field}",
        has_valid_type,
        f"{field} must be {TYPE_DESCRIPTIONS[data_type]}",
    )
    return [type_rule, range_rule(field)] if field in RANGES else [type_rule]


VALIDATION_STAGES = (
    [
        Rule(
            "malformed",
            "well_formed",
            "the body is malformed, it must be one JSON object",
        )
    ],
    [
        *(
            required_field_rule(field, f"find_in_set('{field}', missing_fields) = 0")
            for field in REQUIRED_FIELDS
        ),
        *(
            rule
            for field, data_type in REQUEST_FIELDS.items()
            for rule in _value_rules(field, data_type)
        ),
    ],
    *([rule] for rule in CROSS_FIELD_RULES),
)

ERROR_MESSAGES = {
    **{rule.name: rule.complaint for stage in VALIDATION_STAGES for rule in stage},
    "incomplete_features": "the customer or the product lacks an attribute that the model needs",
}


def validate(
    requests: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    sample_requests: DataFrame | None = None,
) -> DataFrame:
    """Parse and validate requests, adding their fields, `status`, `errors` and a readable `message`.

    `errors` lists the codes from the first failing stage: JSON body, individual fields, history count
    consistency, customer lookup, product lookup. A stream cannot be sampled for hot customer and product
    keys, so they are detected from `sample_requests`, a table of similar requests.
    """
    parsed = parse_bodies(requests).withColumns(
        {name: strip(name) for name in ("delivery_pincode", "is_gift")}
    )
    join_keys = extract_unvalidated_ids(
        requests if sample_requests is None else sample_requests
    )
    enriched = with_products(
        with_customers(parsed, customers, keys_from=join_keys),
        products,
        keys_from=join_keys,
    )
    checked = check_rules(enriched, *VALIDATION_STAGES)
    return _with_status(
        checked.withColumn("errors", array_join(FAILED_RULES_COLUMN, ",")).drop(
            FAILED_RULES_COLUMN
        )
    )


def score_requests(
    requests: DataFrame, customers: DataFrame, products: DataFrame, model: LogisticModel
) -> DataFrame:
    """Validate requests and add the score and its labels, which are null for rejected requests."""
    features = _with_features(validate(requests, customers, products))
    return _nullify_rejected(with_labels(model.score(features)), LABEL_COLUMNS)


def decide(
    requests: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    model: LogisticModel,
    stats: ReasonStats,
    sample_requests: DataFrame | None = None,
) -> DataFrame:
    """Validate, score and explain requests, returning only the decision and quarantine columns."""
    explained = explain(
        _with_features(validate(requests, customers, products, sample_requests)),
        model,
        stats,
    )
    metadata = {"model_version": lit(MODEL_VERSION), "limits": lit(DISCLAIMER)}
    responses = explained.withColumns(metadata).select(
        *dict.fromkeys(DECISION_COLUMNS + QUARANTINE_COLUMNS)
    )
    return _nullify_rejected(responses, [*LABEL_COLUMNS, *REASON_COLUMNS, *metadata])


def accepted(validated: DataFrame) -> DataFrame:
    """Return the requests that passed validation."""
    return validated.filter("status = 'accepted'")


def get_rejected_requests(validated: DataFrame) -> DataFrame:
    """Return the rejected requests, with the quarantine columns needed to fix them."""
    return validated.filter("status = 'rejected'").select(*QUARANTINE_COLUMNS)


def compare_with_batch_scores(
    requests: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    model: LogisticModel,
) -> DataFrame:
    """Compare each accepted request's score with the batch score of the unlabelled order with the same `order_id`."""
    inputs = f"struct({', '.join(REQUIRED_FIELDS)})"
    request_scores = accepted(score_requests(requests, customers, products, model))
    batch_scores = with_labels(
        model.score(
            prepare_orders(orders, customers, products).filter(~has_missing_feature())
        )
    )
    joined = lookup(
        request_scores.selectExpr(
            "request_id", "order_id", "score AS request_score", f"{inputs} AS sent"
        ),
        batch_scores.selectExpr(
            "order_id", "score AS batch_score", f"{inputs} AS stored"
        ),
        "order_id",
        "inner",
        keys_from=extract_unvalidated_ids(requests),
    )
    return joined.selectExpr(
        "request_id",
        "order_id",
        "request_score",
        "batch_score",
        "sent = stored AS same_input",
        "request_score = batch_score AS agrees",
    )


def _with_features(validated: DataFrame) -> DataFrame:
    is_incomplete = (col("errors") == "") & has_missing_feature()
    errors = when(is_incomplete, "incomplete_features").otherwise(col("errors"))
    return _with_status(add_features(validated).withColumn("errors", errors))


def _with_status(checked: DataFrame) -> DataFrame:
    message_map = literal(ERROR_MESSAGES, "map<string, string>")
    has_errors = col("errors") != ""
    error_text = array_join(
        transform(split("errors", ","), lambda code: message_map[code]), "; "
    )
    return checked.withColumns(
        {
            "status": when(has_errors, "rejected").otherwise("accepted"),
            "message": when(has_errors, format_string("Not scored: %s.", error_text)),
        }
    )


def _nullify_rejected(responses: DataFrame, columns: Sequence[str]) -> DataFrame:
    return responses.withColumns(
        {name: expr(f"if(status = 'accepted', {name}, NULL)") for name in columns}
    )
