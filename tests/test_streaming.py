"""Tests that streaming jobs match batch results regardless of arrival order or restarts."""

import random
from pathlib import Path

import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from boomerang.errors import ChangedInputError, MissingInputError
from boomerang.operators import joins
from boomerang.plans.decisions.jobs import decide_requests_from_history
from boomerang.plans.streams import jobs
from boomerang.sources.tables import Tables
from boomerang.sources.workspace import Workspace
from boomerang.streaming import runner
from boomerang.streaming.requests import DecisionLog
from boomerang.streaming.sinks import UpsertTable
from tests.rough_data import make_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    run_crosscheck,
    order,
    collect_records,
    read_sample_rows,
    write_tables,
)

UPSERTING_STREAMS = [
    (jobs.stream_latest_decisions, "scoring_requests"),
    (jobs.stream_daily_decision_monitor, "scoring_requests"),
    (jobs.stream_monthly_return_rate, "labelled_orders"),
]
ALL_STREAMS = [
    (jobs.decide_request_stream_from_history, "scoring_requests"),
    *UPSERTING_STREAMS,
]


def compute_batch_result(spark, job, data_dir: str):
    is_decision_log = job is jobs.decide_request_stream_from_history
    return (
        decide_requests_from_history(spark, data_dir)
        if is_decision_log
        else run_crosscheck(job.__name__, data_dir)
    )


def write_delivery(data_dir: str, table: str, rows: list[dict]) -> None:
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        table_dir / f"delivery-{len(list(table_dir.iterdir()))}.parquet",
    )


@pytest.mark.parametrize("job, table", UPSERTING_STREAMS)
def test_recovers_from_crash_between_batch_write_and_commit(
    spark, rough_dir, tmp_path, monkeypatch, job, table
):
    tables = make_edge_case_tables()
    rows = tables[table]
    random.Random(2).shuffle(rows)
    data_dir = write_tables(tmp_path / "data", **tables | {table: None})
    original_write = Workspace.write

    def write_then_crash(*args, **kwargs):
        original_write(*args, **kwargs)
        raise InterruptedError("stopped for the test")

    write_delivery(data_dir, table, rows[::2])
    job(spark, data_dir, tmp_path)
    write_delivery(data_dir, table, rows[1::2])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(Workspace, "write", write_then_crash)
        job(spark, data_dir, tmp_path)

    assert_same_rows(
        job(spark, data_dir, tmp_path), compute_batch_result(spark, job, rough_dir)
    )


def test_decision_log_recovers_from_crashes_before_and_after_sink_commit(
    spark, rough_dir, tmp_path
):
    tables = make_edge_case_tables()
    job = jobs.decide_request_stream_from_history
    rows = tables["scoring_requests"]
    decision_log = DecisionLog(Workspace(spark, tmp_path))
    random.Random(2).shuffle(rows)
    data_dir = write_tables(tmp_path / "data", **tables | {"scoring_requests": None})
    Path(data_dir, "scoring_requests.parquet").mkdir()
    assert decision_log.read().isEmpty() and job(spark, data_dir, tmp_path).isEmpty()
    for batch in (rows[::2], rows[1::2]):
        write_delivery(data_dir, "scoring_requests", batch)
        job(spark, data_dir, tmp_path)

    # A batch writes data files, then the sink log, then the checkpoint. Simulate a crash by undoing the later steps.
    expected = compute_batch_result(spark, job, rough_dir).toArrow()
    checkpoint = "checkpoints/stream_answers/commits"
    for uncommitted_logs in (
        [checkpoint],
        [checkpoint, "stream_answers/_spark_metadata"],
    ):
        for entry in (
            tmp_path / log / name
            for log in uncommitted_logs
            for name in ("1", ".1.crc")
        ):
            entry.unlink()
        assert_same_rows(job(spark, data_dir, tmp_path), expected)

    written_files = list((tmp_path / "stream_answers").rglob("*.parquet"))
    assert {path.parent.name for path in written_files} == {
        "status=accepted",
        "status=rejected",
    }
    assert len(decision_log.read().inputFiles()) < len(written_files)
    bodies = {
        row.request_id: row.body
        for row in decision_log.quarantine().filter("message IS NOT NULL").collect()
    }
    assert bodies.items() <= {(row["request_id"], row["body"]) for row in rows}
    assert len(bodies) + decision_log.decisions().count() == len(rows)


def test_stream_salts_hot_customer_keys_in_requests(
    spark, as_if_large, sample_dir, monkeypatch
):
    calls, hot_keys = [], joins.hot_keys
    monkeypatch.setattr(joins, "HOT_KEY_SAMPLE", 1.0)
    monkeypatch.setattr(joins, "HOT_KEY_MIN_SAMPLED", 10)
    monkeypatch.setattr(
        joins,
        "hot_keys",
        lambda df, key: calls.append((df, hot_keys(df, key))) or calls[-1][1],
    )
    job = jobs.decide_request_stream_from_history
    stream_result = job(spark, sample_dir)
    assert any(
        "scoring_requests" in "".join(df.inputFiles()) and keys for df, keys in calls
    )
    assert_same_rows(stream_result, compute_batch_result(spark, job, sample_dir))


@pytest.mark.parametrize("job, table", ALL_STREAMS)
def test_new_csv_file_is_processed_exactly_once(spark, tmp_path, job, table):
    # CSV cannot distinguish an empty string from null.
    rows = [row for row in read_sample_rows(table) if row.get("body") != ""]
    data_dir = write_tables(tmp_path / "data", **{table: None})
    table_dir = Path(data_dir, f"{table}.csv")
    table_dir.mkdir()
    for i in range(2):
        pyarrow.csv.write_csv(
            make_arrow_table(table, rows[i::2]), table_dir / f"delivery-{i}.csv"
        )
        result = job(spark, data_dir, tmp_path)
    assert_same_rows(
        result,
        compute_batch_result(
            spark, job, write_tables(tmp_path / "whole", **{table: rows})
        ),
    )


def test_single_streamed_csv_file_is_processed_in_parallel(spark, tmp_path):
    (tmp_path / "labelled_orders.csv").mkdir()
    orders = make_arrow_table(
        "labelled_orders", [order(delivery_note="two\nlines")] * 80
    )
    pyarrow.csv.write_csv(orders, tmp_path / "labelled_orders.csv" / "one.csv")
    workspace = Workspace(spark, tmp_path / "output")
    collected = []
    stream = runner.read_stream(Tables(spark, tmp_path), "labelled_orders", workspace)
    notes = stream.select("delivery_note", spark_partition_id().alias("task"))
    runner.start(
        notes, lambda batch, _: collected.extend(batch.collect()), workspace, "notes"
    ).awaitTermination()
    assert [row.delivery_note for row in collected] == ["two\nlines"] * 80
    assert len({row.task for row in collected}) >= 8


def test_rejects_modified_single_file_source(spark, tmp_path):
    path = tmp_path / "labelled_orders.parquet"
    pq.write_table(make_arrow_table("labelled_orders", [order()]), path)
    for _ in range(2):
        assert (
            jobs.stream_monthly_return_rate(spark, tmp_path, tmp_path / "output")
            .first()
            .raw_count
            == 1
        )
    pq.write_table(
        make_arrow_table("labelled_orders", [order(), order(order_id="O2")]), path
    )
    with pytest.raises(ChangedInputError, match="labelled_orders has changed"):
        jobs.stream_monthly_return_rate(spark, tmp_path, tmp_path / "output")


def test_feed_row_is_retracted_once_when_duplicates_arrive(spark, tmp_path):
    feed_row = order(source="partner_feed", returned=1)
    next_month_row = order(order_placed_at=feed_row["order_placed_at"].replace(month=2))
    counts = []
    for incoming_row in (feed_row, next_month_row, feed_row):
        write_delivery(tmp_path, "labelled_orders", [incoming_row])
        months = collect_records(
            jobs.stream_monthly_return_rate(spark, tmp_path, tmp_path / "output"),
            "placed_month",
        )
        counts.append(
            [
                (row["raw_count"], row["kept_count"], row["return_rate"])
                for row in months
            ]
        )
    assert counts == [
        [(1, 1, 1.0)],
        [(1, 0, None), (1, 1, 0.0)],
        [(2, 0, None), (1, 1, 0.0)],
    ]


def test_request_stream_requires_model(spark, tmp_path):
    with pytest.raises(MissingInputError, match="model_terms"):
        jobs.decide_request_stream(spark, write_tables(tmp_path, model_terms=None))


def test_upsert_is_idempotent_and_reads_start_from_latest_snapshot(spark, tmp_path):
    workspace = Workspace(spark, tmp_path)
    schema = "key bigint, total bigint"
    totals = UpsertTable(
        workspace,
        "totals",
        schema,
        lambda df: df.groupBy("key").agg(expr("sum(total) AS total")),
        max_pending=2,
    )
    assert totals.read().isEmpty()
    for batch_id in (0, 0, 1, 2, 2, 3, 3, 4):
        batch = spark.range(1).selectExpr(
            f"{batch_id % 2}L AS key", f"{10**batch_id}L AS total"
        )
        totals.upsert(batch, batch_id)
    assert dict(totals.read().collect()) == {0: 10101, 1: 1010}
    scanned_dirs = {Path(path).parts[-3] for path in totals.read().inputFiles()}
    assert scanned_dirs == {"batch-0000000003-snapshot", "batch-0000000004-changes"}


def make_running_total_table(workspace: Workspace, max_pending: int = 0) -> UpsertTable:
    total = F.sum("total").alias("total")
    return UpsertTable(
        workspace, "total", "total bigint", lambda df: df.agg(total), max_pending
    )


def test_long_running_stream_lists_only_latest_batches(spark, tmp_path, monkeypatch):
    table = make_running_total_table(Workspace(spark, tmp_path))
    increment = spark.range(1, 2).toDF("total")
    for batch_id in (0, 100, 10_000, 10_100):
        table.upsert(increment, batch_id)

    listings = []
    original_children = Workspace.children
    monkeypatch.setattr(
        Workspace,
        "children",
        lambda *args: listings.append(original_children(*args)) or listings[-1],
    )
    table.upsert(increment, 10_101)
    assert table.read().first().total == 5
    batches = {
        name for names in listings for name in names if name.startswith("batch-")
    }
    assert batches == {"batch-0000010100-snapshot", "batch-0000010101-snapshot"}


def test_finds_batches_in_nested_directories_and_table_root(spark, tmp_path):
    workspace = Workspace(spark, tmp_path)
    table = make_running_total_table(workspace, max_pending=3)
    increment = spark.range(1, 2).toDF("total")
    workspace.write("total/batch-0000000098-snapshot", increment)
    running_totals = []
    for batch_id in (99, 100, 100, 10_000, 1_000_000, 1_000_000, 1_000_001):
        table.upsert(increment, batch_id)
        running_totals.append(table.read().first().total)
    assert running_totals == [2, 3, 3, 4, 5, 5, 6]
