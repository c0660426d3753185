"""Jobs that ingest CSV order exports and merge them into the order history."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from boomerang.errors import MissingInputError
from boomerang.operators.dedupe import drop_feed_duplicates
from boomerang.operators.reports import union_with_label, union_all
from boomerang.session import cached, run_concurrently, materialize
from boomerang.sources import exports
from boomerang.sources.deliveries import (
    DELIVERED_TABLES,
    delivery_report,
    read_deliveries,
)
from boomerang.sources.files import FileStore
from boomerang.sources.history import OrderHistory
from boomerang.sources.schemas import LABELLED_ORDERS, TABLES
from boomerang.sources.tables import Tables
from boomerang.sources.workspace import Workspace


def ingest_order_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the export lines into typed orders and quarantine malformed lines.

    Writes `export_orders` and `export_quarantine`, and returns every record with its status.
    """
    orders, quarantine = _ingest(Tables(spark, data_dir), Workspace(spark, output_dir))
    return union_with_label("status", accepted=orders, rejected=quarantine).select(
        "line_id", "status", *LABELLED_ORDERS
    )


def merge_order_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert late-arriving and corrected orders from the exports into the stored order history.

    The history is initialized from the deduplicated labelled orders, and a feed duplicate never overwrites a CRM
    row. Returns the full history, with each row's merge status.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    history = OrderHistory(workspace)
    incoming_orders, _ = _ingest(tables, workspace)
    if not history.exists():
        history.start(drop_feed_duplicates(tables.labelled))
    history.merge(incoming_orders)
    return history.read()


def load_csv_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load delivered CSV files into typed tables, quarantine malformed records, and summarize each delivery.

    `data_dir` has one subdirectory per table, containing one file or directory of files per delivery. Writes each
    table under its name, `TABLE_rejects` and `delivery_report`. Reruns overwrite them, so no file is counted twice.
    """
    input_dir = str(data_dir).rstrip("/")
    workspace = Workspace(spark, output_dir)
    missing = [
        table
        for table in DELIVERED_TABLES
        if not FileStore(spark, input_dir).children(f"{input_dir}/{table}")
    ]
    if missing:
        raise MissingInputError(
            f"Missing input {', '.join(missing)}: no such folder of deliveries in {input_dir}."
        )

    def load_table(table: str) -> DataFrame:
        rejected_text = expr("if(status = 'rejected', record_text, NULL)")
        records = materialize(
            read_deliveries(spark, input_dir, table).withColumn(
                "record_text", rejected_text
            )
        )
        workspace.write(
            table, records.filter("status = 'accepted'").select(*TABLES[table])
        )
        rejected = records.filter("status = 'rejected'")
        workspace.write(
            f"{table}_rejects",
            rejected.select("file_name", "line_no", "record_text", "reason"),
        )
        return delivery_report(records, table)

    reports = run_concurrently(
        spark, [partial(load_table, table) for table in DELIVERED_TABLES]
    )
    return workspace.write("delivery_report", union_all(reports))


def _ingest(tables: Tables, workspace: Workspace) -> tuple[DataFrame, DataFrame]:
    with cached(exports.parse_export_lines(tables.export_lines)) as parsed:
        written = workspace.write_all(
            {
                "export_orders": exports.get_accepted_orders(parsed),
                "export_quarantine": exports.get_rejected_lines(parsed),
            }
        )
    return written["export_orders"], written["export_quarantine"]
