"""Parse and validate lines from delivered CSV order exports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, from_csv, when

from boomerang.functions.numbers import parse_number
from boomerang.functions.times import parse_day, parse_minute
from boomerang.operators.reports import with_columns_evaluated_once
from boomerang.session import spread
from boomerang.sources.schemas import LABELLED_ORDERS, REQUIRED_COLUMNS, TABLES, to_ddl

HEADER_PREFIX = "order_id,"


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Add `status`, the rejection `reason` and the typed order columns to each record.

    Empty lines and headers are skipped. The order columns of a rejected line are null.
    """
    records = spread(lines).filter(
        (col("line_text") != "") & ~col("line_text").startswith(HEADER_PREFIX)
    )
    # Parse fields as strings and cast afterwards: Spark's CSV parser accepts NaN and loosely formatted timestamps.
    string_schema = to_ddl(dict.fromkeys([*LABELLED_ORDERS, "misshapen"], "string"))
    fields = from_csv(
        "line_text",
        string_schema,
        {"escape": '"', "columnNameOfCorruptRecord": "misshapen"},
    )
    parse_error = when(col("fields.misshapen").isNotNull(), "field_count")
    return cast_and_validate_records(
        with_columns_evaluated_once(records, {"fields": fields}),
        "labelled_orders",
        parse_error,
        lines.columns,
    )


def cast_and_validate_records(
    records: DataFrame, table: str, parse_error: Column, keep_cols: Sequence[str]
) -> DataFrame:
    """Cast the strings in the `fields` struct to the table's schema, adding `status` and the first rejection `reason`.

    `parse_error` holds the reason a record could not be split into fields, or null if it was split successfully.
    """
    schema = TABLES[table]
    typed = records.withColumns(
        {
            name: _parse_as_type(col(f"fields.{name}"), dtype)
            for name, dtype in schema.items()
        }
    )
    error_cases = []
    for name, data_type in schema.items():
        if name in REQUIRED_COLUMNS[table]:
            error_cases.append(f"WHEN fields.{name} IS NULL THEN 'empty:{name}'")
        if data_type != "string":
            error_cases.append(
                f"WHEN fields.{name} IS NOT NULL AND {name} IS NULL THEN 'invalid:{name}'"
            )
    if "returned" in schema:
        error_cases.append("WHEN returned NOT IN (0, 1) THEN 'invalid:returned'")
    return typed.withColumn(
        "reason", coalesce(parse_error, expr(f"CASE {' '.join(error_cases)} END"))
    ).selectExpr(
        *keep_cols,
        "if(reason IS NULL, 'accepted', 'rejected') AS status",
        "reason",
        *(f"if(reason IS NULL, {name}, NULL) AS {name}" for name in schema),
    )


def get_accepted_orders(parsed: DataFrame) -> DataFrame:
    """Return the accepted, typed orders with their source `line_id`."""
    return parsed.filter("status = 'accepted'").select("line_id", *LABELLED_ORDERS)


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their file name and rejection reason."""
    return parsed.filter("status = 'rejected'").select(
        "line_id", "file_name", "line_text", "reason"
    )


def _parse_as_type(text: Column, data_type: str) -> Column:
    strict_parsers = {
        "timestamp_ntz": parse_minute,
        "date": parse_day,
        "double": parse_number,
    }
    return (
        strict_parsers[data_type](text)
        if data_type in strict_parsers
        else text.try_cast(data_type)
    )
