"""Test helpers for running cross-check SQL, comparing tables and building small inputs."""

import json
import math
import os
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from boomerang.plans import crosscheck
from boomerang.sources.schemas import REQUEST_FIELDS, TABLES, to_ddl

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Disable automatic broadcast joins and partition coalescing so small tables use the execution paths of large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# A synthetic customer, product and order that pass every validation check.
CUSTOMER = {
    "customer_id": "C1",
    "city": "Alpha",
    "state": "AA",
    "signup_date": date(2024, 1, 1),
    "shield_member": "N",
}
PRODUCT = {
    "sku": "P1",
    "family": "Kettle",
    "model_name": "Kettle One",
    "list_price_inr": 4000.0,
    "warranty_months": 12,
    "launch_date": date(2023, 1, 1),
}
ORDER = {
    "order_id": "O1",
    "order_placed_at": datetime(2026, 1, 5, 10, 30),
    "customer_id": "C1",
    "sku": "P1",
    "sales_channel": "web",
    "payment_mode": "cod",
    "discount_pct": 10.0,
    "qty": 1,
    "order_value_inr": 3600.0,
    "promised_delivery_days": 5,
    "delivery_pincode": "012345",
    "is_gift": "N",
    "customer_prior_orders": 2,
    "customer_prior_returns": 1,
    "delivery_note": None,
    "last_service_event_type": "NONE",
    "pickup_scheduled_at": None,
    "source": "crm",
    "returned": 0,
}


def get_sample_data_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def order(**overrides) -> dict:
    """Return the default valid order with the given field overrides."""
    return ORDER | overrides


def make_request_body(**overrides) -> str:
    """Build the JSON request body for a valid order, overriding or adding the given fields."""
    fields = {name: ORDER[name] for name in REQUEST_FIELDS} | {
        "order_placed_at": "2026-07-01 10:00"
    }
    return json.dumps(fields | overrides)


def make_arrow_table(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table from rows using the input table's declared schema."""
    schema = pa.schema(
        [
            (column, ARROW_TYPES[data_type])
            for column, data_type in TABLES[table_name].items()
        ]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_input_df(
    spark: SparkSession, table_name: str, rows: Sequence[Mapping]
) -> DataFrame:
    """Build a DataFrame from rows using the input table's declared schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), to_ddl(TABLES[table_name])
    )


def read_sample_rows(table_name: str, scale: str = "sf0.001") -> list[dict]:
    """Read a sample table as a list of dictionaries."""
    return pq.read_table(
        f"{get_sample_data_dir(scale)}/{table_name}.parquet"
    ).to_pylist()


def write_tables(data_dir: Path, **tables: Sequence[Mapping] | None) -> str:
    """Write the input tables as Parquet, using the smallest sample for any not given. Pass None to omit a table."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        rows = tables[name] if name in tables else read_sample_rows(name)
        if rows is not None:
            pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in TABLES:
            if os.path.exists(f"{data_dir}/{name}.parquet"):
                connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return pa.table(connection.sql(sql))


def run_crosscheck(name: str, data_dir: str) -> pa.Table:
    """Run the named cross-check SQL statement and return its result."""
    return run_sql(crosscheck.build_statement(name), data_dir)


def load_expected_features(data_dir: str, dataset: str = "labelled") -> pd.DataFrame:
    """Return a dataset's expected feature rows, computed by the cross-check SQL."""
    features = run_crosscheck("prepare_features", data_dir).to_pandas()
    return features[features["dataset"] == dataset]


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within the tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert len(actual) == len(expected), (len(actual), len(expected))
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        for column, value in actual_row.items():
            if isinstance(value, float) and expected_row[column] is not None:
                assert math.isclose(
                    value, expected_row[column], rel_tol=tolerance, abs_tol=tolerance
                ), (column, actual_row, expected_row)
            else:
                assert value == expected_row[column], (column, actual_row, expected_row)


def collect_records(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect rows as dictionaries, optionally sorted by the given columns."""
    rows = df.toArrow().to_pylist()
    return sorted(rows, key=lambda row: [row[column] for column in order_by])


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session settings for the duration of the block."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Yield Spark metrics for the block, populated on exit: the number of `jobs` and bytes `shuffled` and `written`."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    job_ids = tracker.getJobIdsForGroup(job_group)
    metrics["jobs"] = len(job_ids)
    for stage_id in filter(
        tracker.getStageInfo,
        {
            stage_id
            for job_id in job_ids
            for stage_id in tracker.getJobInfo(job_id).stageIds
        },
    ):
        stage_metrics = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.update(
            shuffled=stage_metrics.shuffleWriteBytes(),
            written=stage_metrics.outputBytes(),
        )


def _to_sorted_rows(table: pa.Table) -> list[dict]:
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]

    def sort_key(row: dict) -> tuple:
        non_float_values = [
            repr(value) for column, value in row.items() if column not in float_columns
        ]
        return non_float_values, [
            -math.inf if row[column] is None else round(row[column], 7)
            for column in float_columns
        ]

    return sorted(table.to_pylist(), key=sort_key)
