"""Read delivered CSV files record by record, so that a malformed record does not affect the others."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    lit,
    replace,
    size,
    struct,
    substr,
    substring_index,
    try_url_decode,
    url_decode,
    when,
)

from boomerang.operators.reports import with_columns_evaluated_once
from boomerang.sources.csv_records import is_well_quoted, read_records, split_fields
from boomerang.sources.exports import cast_and_validate_records
from boomerang.sources.schemas import TABLES

DELIVERED_TABLES = (
    "labelled_orders",
    "unlabelled_orders",
    "customer_accounts",
    "product_catalog",
    "expected_keys",
)


def read_deliveries(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Read and validate all records under `base_dir/TABLE`. Each top-level file or subdirectory is one `delivery`.

    Rows have `file_name`, `line_no`, `record_text`, `status`, the rejection `reason`, and the table's typed
    columns. Each file's first line and any empty lines between records have the status `skipped`.
    """
    path = url_decode(replace(col("file_path"), lit("+"), lit("%2B")))
    file_name = substring_index(path, f"/{table}/", -1).alias("file_name")
    records = read_records(spark, f"{base_dir}/{table}").select(
        file_name, "line_no", "record_text"
    )
    text = col("record_text")
    is_skipped = (col("line_no") == 1) | (text == "")
    tokenized = with_columns_evaluated_once(records, {"values": split_fields(text)})
    has_wrong_field_count = size("values") != len(TABLES[table])
    parse_error = when(~is_well_quoted(text), "quoting").when(
        has_wrong_field_count, "field_count"
    )
    fields = struct(
        *(get("values", index).alias(name) for index, name in enumerate(TABLES[table]))
    )
    validated = cast_and_validate_records(
        tokenized.withColumn("fields", fields), table, parse_error, records.columns
    )
    return validated.withColumns(
        {
            "status": when(is_skipped, "skipped").otherwise(col("status")),
            "delivery": _extract_delivery_name(col("file_name")),
        }
    )


def delivery_report(records: DataFrame, table: str) -> DataFrame:
    """Count accepted and rejected records per delivery, plus null fields and string characters in accepted records."""
    null_count = " + ".join(f"int({name} IS NULL)" for name in TABLES[table])
    char_count = " + ".join(
        f"nvl(length({name}), 0L)"
        for name, dtype in TABLES[table].items()
        if dtype == "string"
    )
    return records.groupBy(lit(table).alias("table_name"), "delivery").agg(
        expr("count_if(status = 'accepted') AS accepted_rows"),
        expr("count_if(status = 'rejected') AS rejected_rows"),
        expr(f"sum(if(status = 'accepted', {null_count}, 0)) AS null_fields"),
        expr(f"sum(if(status = 'accepted', {char_count}, 0)) AS text_chars"),
    )


def _extract_delivery_name(file_name: Column) -> Column:
    """Return the first path segment, or the decoded NAME if it is a `delivery=NAME` partition directory."""
    first_segment = substring_index(file_name, "/", 1)
    encoded_name = replace(
        substr(first_segment, lit(len("delivery=") + 1)), lit("+"), lit("%2B")
    )
    return coalesce(
        when(first_segment.startswith("delivery="), try_url_decode(encoded_name)),
        first_segment,
    )
