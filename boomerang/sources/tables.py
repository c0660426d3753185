"""Read input tables from a data directory."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    format_string,
    get,
    lit,
    raise_error,
    size,
    when,
)

from boomerang.errors import MissingInputError, SchemaError
from boomerang.operators.reports import with_columns_evaluated_once
from boomerang.session import materialize
from boomerang.sources.csv_records import is_well_quoted, read_records, split_fields
from boomerang.sources.files import CSV_OPTIONS, FileStore
from boomerang.sources.schemas import OPTIONAL_COLUMNS, TABLES

# Input tables for feature engineering.
ORDER_INPUTS = (
    "labelled_orders",
    "unlabelled_orders",
    "customer_accounts",
    "product_catalog",
)

# Only free-text columns contain line breaks. Spark's built-in reader can split other tables' CSV files across tasks.
FREE_TEXT_COLUMNS = {"delivery_note", "body", "line_text"}

# Fail on a header mismatch or a record with the wrong field count, regardless of which columns are selected.
# `load_csv_deliveries` quarantines malformed records instead.
STRICT_CSV_OPTIONS = {
    "mode": "FAILFAST",
    "columnPruning": "false",
    "enforceSchema": "false",
}


def allows_multiline(table_name: str) -> bool:
    """Return whether the table's CSV records can contain line breaks."""
    return not FREE_TEXT_COLUMNS.isdisjoint(TABLES[table_name])


def get_csv_options(table_name: str) -> dict[str, str]:
    """Return the CSV reader options for an input table."""
    return (
        CSV_OPTIONS
        | STRICT_CSV_OPTIONS
        | {"multiLine": str(allows_multiline(table_name))}
    )


def apply_declared_schema(
    raw_df: DataFrame, table_name: str, origin_col: str = "_metadata.file_path"
) -> DataFrame:
    """Cast raw rows to the table's declared schema, matching columns by name without inferring types.

    An invalid value fails the job with an error that reports its column and the source location in `origin_col`.
    """
    source_types = dict(raw_df.dtypes)
    optional_columns = OPTIONAL_COLUMNS.get(table_name, {})
    missing = [
        column
        for column in TABLES[table_name]
        if column not in source_types and column not in optional_columns
    ]
    if missing:
        raise SchemaError(f"Table {table_name} lacks the columns {', '.join(missing)}.")
    return raw_df.selectExpr(
        *(
            _build_cast_expr(column, source_types[column], target_type, origin_col)
            for column, target_type in {
                **TABLES[table_name],
                **optional_columns,
            }.items()
            if column in source_types
        )
    )


def _table(name: str) -> cached_property:
    return cached_property(lambda tables: tables.read(name))


class Tables:
    """Read tables stored as `NAME.parquet` or `NAME.csv`, each a single file or a directory of files."""

    labelled = _table("labelled_orders")
    unlabelled = _table("unlabelled_orders")
    customers = _table("customer_accounts")
    products = _table("product_catalog")
    expected_keys = _table("expected_keys")
    export_lines = _table("order_export_lines")
    requests = _table("scoring_requests")
    model_terms = _table("model_terms")
    past_scores = _table("past_scores")
    current_scores = _table("current_scores")

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self._files = FileStore(spark, self.data_dir)

    def has(self, name: str) -> bool:
        """Return whether the table exists in the data directory."""
        return self._find(name) is not None

    def require(self, *names: str) -> None:
        """Raise `MissingInputError` listing any of the given tables that are missing."""
        missing = [name for name in names if not self.has(name)]
        if missing:
            raise self._missing(*missing)

    def path(self, name: str) -> str:
        """Return the table's path."""
        path = self._find(name)
        if path is None:
            raise self._missing(name)
        return path

    def as_stored(self, name: str) -> DataFrame:
        """Read the table with its source schema. All CSV columns are read as strings."""
        path = self.path(name)
        reader = self.spark.read
        return (
            reader.options(**get_csv_options(name)).csv(path)
            if path.endswith(".csv")
            else reader.parquet(path)
        )

    def read(self, name: str) -> DataFrame:
        """Read the table and apply its declared schema."""
        path = self.path(name)
        raw_df = self.as_stored(name)
        if path.endswith(".csv") and allows_multiline(name):
            return materialize(
                apply_declared_schema(
                    _read_multiline_csv(self.spark, path, raw_df.columns),
                    name,
                    "_origin",
                )
            )
        return apply_declared_schema(raw_df, name)

    def fingerprint(self, name: str) -> str:
        """Return a digest that changes whenever one of the table's files is added, removed or rewritten."""
        return self._files.fingerprint(self.path(name))

    def _find(self, name: str) -> str | None:
        paths = (f"{self.data_dir}/{name}.{suffix}" for suffix in ("parquet", "csv"))
        return next(filter(self._files.exists, paths), None)

    def _missing(self, *names: str) -> MissingInputError:
        return MissingInputError(
            f"Missing input {', '.join(names)}: no such Parquet or CSV table in {self.data_dir}."
        )


def _read_multiline_csv(spark: SparkSession, path: str, header: list[str]) -> DataFrame:
    """Read multiline CSV files as string columns, adding each row's file path and line number as `_origin`."""
    text = col("record_text")
    origin = format_string("%s, line %d", "file_path", "line_no")
    parsed_df = with_columns_evaluated_once(
        read_records(spark, path).where(text != ""), {"values": split_fields(text)}
    )
    # Spark names unnamed columns by position.
    column_names = expr("transform(values, (name, place) -> nvl(name, '_c' || place))")
    error = (
        when(~is_well_quoted(text), "a quoted field does not end properly")
        .when(
            (col("line_no") == 1) & (column_names != lit(header)),
            "the header differs from that of another file",
        )
        .when(size("values") != len(header), f"a record must have {len(header)} fields")
    )
    is_data_row = when(error.isNull(), col("line_no") > 1).otherwise(
        raise_error(concat_ws(": ", origin, error))
    )
    columns = (get("values", index).alias(name) for index, name in enumerate(header))
    return parsed_df.where(is_data_row).select(*columns, origin.alias("_origin"))


def _build_cast_expr(
    column: str, source_type: str, target_type: str, origin_col: str
) -> str:
    if source_type == target_type:
        return column
    # pandas writes 6 as 6.0 when a column contains nulls. A nonzero fractional part still fails the cast.
    value_expr = (
        f"regexp_replace({column}, '[.]0*$', '')"
        if (source_type, target_type) == ("string", "int")
        else column
    )
    error_expr = f"raise_error(concat({origin_col}, ': {column} must be {target_type}, not ', {column}))"
    cast_expr = f"if({column} IS NULL, NULL, coalesce(try_cast({value_expr} AS {target_type}), {error_expr}))"
    # Text exports encode missing numbers as NaN, which Spark would treat as greater than any threshold.
    return (
        f"nanvl({cast_expr}, NULL) AS {column}"
        if target_type == "double"
        else f"{cast_expr} AS {column}"
    )
