"""Parse and validate the JSON bodies of scoring requests."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    from_json,
    get,
    get_json_object,
    isnull,
    lit,
    regexp_replace,
    substr,
    transform,
    when,
    xxhash64,
)

from boomerang.functions.numbers import parse_number, parse_whole_number
from boomerang.functions.times import parse_minute
from boomerang.operators.reports import with_columns_evaluated_once
from boomerang.session import spread
from boomerang.sources.schemas import REQUEST_FIELDS

ID_FIELDS = ("order_id", "customer_id", "sku")
OPTIONAL_FIELDS = ("order_id",)
REQUIRED_FIELDS = tuple(name for name in REQUEST_FIELDS if name not in OPTIONAL_FIELDS)

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}

# Spark's parser conflates 1 with "1", null with a missing field, and long decimals with the nearest double.
# Before parsing, prefix every string with a marker, and quote numeric and null field values without the
# marker. Neither step changes whether the text is valid JSON.
STRING_MARKER = "_"
STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
NUMBER_OR_NULL_PATTERN = r"null|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
TOKEN_PATTERN = (
    rf'(?s)"({STRING_CONTENT_PATTERN})(?:(")(\s*:\s*)({NUMBER_OR_NULL_PATTERN})|("?))'
)
TOKEN_REPLACEMENT = f'"{STRING_MARKER}$1$2$3$2$4$2$5'


def _parse_string(value: Column) -> Column:
    return when(value.startswith(STRING_MARKER), substr(value, lit(2)))


def _parse_string_or_number(value: Column) -> Column:
    return coalesce(_parse_string(value), value)


# Parsers applied in order to convert a marked JSON value to each data type. Invalid values become null.
FIELD_PARSERS: Mapping[str, Sequence[Callable[[Column], Column]]] = {
    "string": [_parse_string],
    "timestamp_ntz": [_parse_string, parse_minute],
    "double": [_parse_string_or_number, parse_number],
    "int": [_parse_string_or_number, parse_whole_number],
}


def parse_bodies(requests: DataFrame) -> DataFrame:
    """Add `well_formed`, the typed request fields, and the comma-separated `missing_fields` and `invalid_fields`.

    A field is invalid if it is present but does not match its type: text must be a JSON string, while numbers
    may also be decimal strings. Malformed bodies never raise; all added columns except `well_formed` are null.
    """
    parsed = _with_json_object(spread(requests))
    # Parse fields of the same type as one array, so each parser appears in the query plan only once.
    fields_by_type = {
        dtype: [name for name in REQUEST_FIELDS if REQUEST_FIELDS[name] == dtype]
        for dtype in FIELD_PARSERS
    }
    typed_arrays = parsed.withColumns(
        {
            f"_{dtype}": reduce(
                transform,
                FIELD_PARSERS[dtype],
                array(*(f"_object.{name}" for name in names)),
            )
            for dtype, names in fields_by_type.items()
        }
    )
    typed = typed_arrays.selectExpr(
        "*",
        *(
            f"_{dtype}[{fields_by_type[dtype].index(name)}] AS {name}"
            for name, dtype in REQUEST_FIELDS.items()
        ),
    )

    def build_field_list_sql(conditions: dict[str, str]) -> str:
        name_exprs = ", ".join(
            f"if({condition}, '{name}', NULL)" for name, condition in conditions.items()
        )
        return f"if(_object IS NULL, NULL, concat_ws(',', {name_exprs}))"

    missing_conditions = {name: f"_object.{name} IS NULL" for name in REQUIRED_FIELDS}
    invalid_conditions = {
        name: f"{name} IS NULL AND _object.{name} IS NOT NULL"
        for name in REQUEST_FIELDS
    }
    for name in OPTIONAL_FIELDS:
        invalid_conditions[name] += f" AND _object.{name} != 'null'"
    return typed.selectExpr(
        *requests.columns,
        "_object IS NOT NULL AS well_formed",
        *REQUEST_FIELDS,
        f"{build_field_list_sql(missing_conditions)} AS missing_fields",
        f"{build_field_list_sql(invalid_conditions)} AS invalid_fields",
    )


def extract_unvalidated_ids(requests: DataFrame) -> DataFrame:
    """Extract order, customer and product ids without validation. This is cheap and sufficient to detect hot keys."""
    return requests.select(
        *(get_json_object("body", f"$.{name}").alias(name) for name in ID_FIELDS)
    )


def _with_json_object(requests: DataFrame) -> DataFrame:
    """Add `_object`, a struct of request fields, or null if the body is not exactly one JSON object.

    Fields are strings in the `STRING_MARKER` encoding. Spark's parser stops after the first value and would accept
    trailing text, so the body is wrapped in an array between two sentinels. These hold the body's own hash, which
    it cannot contain, so both are in the expected positions only if the body is a single complete value.
    """
    fields_ddl = ", ".join(f"{STRING_MARKER}{name} string" for name in REQUEST_FIELDS)
    body_hash = xxhash64("body").cast("string")
    sentinel = concat(lit('{"seal":"'), body_hash, lit('"}'))
    marked_body = regexp_replace("body", TOKEN_PATTERN, TOKEN_REPLACEMENT)
    wrapped = concat(
        lit('{"items":['), concat_ws(",", sentinel, marked_body, sentinel), lit("]}")
    )
    parsed = from_json(
        wrapped,
        f"items array<struct<{fields_ddl}, seal string>>, damaged string",
        STRICT_JSON_OPTIONS,
    )
    leading, request, trailing = (get("_json.items", index) for index in range(3))
    is_well_formed = (
        isnull("_json.damaged")
        & (leading.seal == body_hash)
        & (trailing.seal == body_hash)
    )
    renamed = request.cast(
        f"struct<{', '.join(f'{name} string' for name in REQUEST_FIELDS)}, seal string>"
    )
    return with_columns_evaluated_once(requests, {"_json": parsed}).withColumn(
        "_object", when(is_well_formed, renamed)
    )
