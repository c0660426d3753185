"""Tests for reading inputs and writing outputs."""

import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from boomerang import cli
from boomerang.errors import MissingInputError, SchemaError
from boomerang.operators.dedupe import drop_feed_duplicates
from boomerang.plans.ingest import jobs
from boomerang.session import materialize, ensure_shared_dir
from boomerang.sources import exports
from boomerang.sources.history import OrderHistory
from boomerang.sources.tables import Tables
from boomerang.sources.workspace import Workspace
from tests.support import (
    ORDER,
    make_arrow_table,
    assert_same_rows,
    configured,
    run_crosscheck,
    make_input_df,
    order,
    collect_records,
)


def make_csv_line(**overrides) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(
        (order(order_placed_at="2026-01-05 10:30") | overrides).values()
    )
    return buffer.getvalue().removesuffix("\r\n")


def parse_lines(spark, lines: list[str]) -> list[dict]:
    rows = [
        {"line_id": line_id, "file_name": "export.csv", "line_text": text}
        for line_id, text in enumerate(lines)
    ]
    return collect_records(
        exports.parse_export_lines(make_input_df(spark, "order_export_lines", rows)),
        "line_id",
    )


def test_csv_read_preserves_leading_zeros_whitespace_and_newlines(spark, tmp_path):
    note = ' ring "twice",\nthen wait '
    lines = [
        ",".join(ORDER),
        make_csv_line(delivery_note=note, discount_pct="NaN", qty="10.0"),
    ]
    (tmp_path / "labelled_orders.csv").write_text("\n".join(lines))
    expected = make_arrow_table(
        "labelled_orders", [order(delivery_note=note, discount_pct=None, qty=10)]
    )
    assert_same_rows(Tables(spark, tmp_path).labelled, expected)


def test_single_orders_csv_is_read_in_parallel(spark, tmp_path):
    overrides = [
        {"order_id": f"O{i}", "delivery_note": 'a "b",\n' * (1 + i % 40)}
        for i in range(300)
    ]
    lines = [",".join(ORDER), *(make_csv_line(**override) for override in overrides)]
    (tmp_path / "labelled_orders.csv").write_text("\n".join(lines))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        orders = Tables(spark, tmp_path).labelled
    assert_same_rows(
        orders,
        make_arrow_table(
            "labelled_orders", [order(**override) for override in overrides]
        ),
    )
    assert len(orders.inputFiles()) >= 5


@pytest.mark.parametrize(
    "lines, complaint",
    [
        # Synthetic, deliberately malformed files.
        (
            [",".join(ORDER), make_csv_line(), '"stray' + make_csv_line()],
            "line 3: a quoted field does not end",
        ),
        (
            [",".join(ORDER), "", make_csv_line(qty="two")],
            "line 3: qty must be int, not two",
        ),
        (
            [",".join(ORDER), make_csv_line() + ","],
            "line 2: a record must have 19 fields",
        ),
        ([",".join(reversed(ORDER))], "line 1: the header differs"),
    ],
)
def test_malformed_order_record_raises_with_line_number(
    spark, tmp_path, lines, complaint
):
    (tmp_path / "labelled_orders.csv").mkdir()
    (tmp_path / "labelled_orders.csv" / "good.csv").write_text(
        "\n".join([",".join(ORDER), make_csv_line()])
    )
    (tmp_path / "labelled_orders.csv" / "bad.csv").write_text("\n".join(lines))
    with pytest.raises(Exception, match=complaint):
        Tables(spark, tmp_path).labelled.select("order_id").collect()


def test_errors_list_missing_tables_and_columns(spark, tmp_path):
    (tmp_path / "customer_accounts.csv").write_text(
        "customer_id,city,state\nC1,Alpha,AA\n"
    )
    tables = Tables(spark, tmp_path)
    with pytest.raises(MissingInputError, match="labelled_orders, product_catalog"):
        tables.require("labelled_orders", "customer_accounts", "product_catalog")
    with pytest.raises(SchemaError, match="signup_date, shield_member"):
        tables.read("customer_accounts")


@pytest.mark.parametrize("file_format", ["parquet", "json", "csv"])
def test_workspace_write_read_round_trip(spark, tmp_path, file_format):
    orders = make_input_df(
        spark,
        "labelled_orders",
        [order(), order(delivery_note=' a "b",\nç ', qty=None)],
    )
    workspace = Workspace(spark, tmp_path)
    workspace.write("orders", orders, file_format)
    assert_same_rows(workspace.read("orders", orders.schema, file_format), orders)


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    workspace = Workspace(spark, tmp_path)
    workspace.write("numbers", spark.range(3))
    with pytest.raises(Exception, match="lost"):
        workspace.write(
            "numbers",
            spark.range(8).selectExpr("if(id = 7, raise_error('lost'), id) AS id"),
        )
    assert workspace.read("numbers").count() == 3
    workspace.write("numbers", spark.range(5))
    assert workspace.read("numbers").count() == 5


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_shared_dir_falls_back_to_warehouse_dir(spark):
    ensure_shared_dir(spark)
    with configured(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with configured(spark, {"spark.checkpoint.dir": ""}):
            assert (
                ensure_shared_dir(spark)
                == f"{spark.conf.get('spark.sql.warehouse.dir')}/_scratch"
            )


@pytest.mark.parametrize(
    "line, complaint",
    [
        # Synthetic, deliberately malformed lines.
        ("C2,Alpha", "customer_accounts.csv"),
        ("C2,Alpha,AA,2024-01-01,N,extra", "customer_accounts.csv"),
        (
            "C2,Alpha,AA,someday,N",
            "customer_accounts.csv: signup_date must be date, not someday",
        ),
    ],
)
def test_malformed_csv_record_raises_with_file_name(spark, tmp_path, line, complaint):
    (tmp_path / "customer_accounts.csv").write_text(
        f"customer_id,city,state,signup_date,shield_member\n{line}\n"
    )
    with pytest.raises(Exception, match=complaint):
        Tables(spark, tmp_path).customers.select("customer_id", "signup_date").collect()


def test_malformed_export_lines_are_rejected_with_reason(spark):
    # Synthetic lines. Those with a rejection reason are deliberately malformed.
    expected_reasons = {
        make_csv_line(): None,
        make_csv_line(qty="", discount_pct="1e1"): None,
        make_csv_line() + ",": "field_count",
        make_csv_line(delivery_note="cut, off")[:-17]: "field_count",
        " ": "field_count",
        make_csv_line(order_placed_at="2026-02-30 10:00"): "invalid:order_placed_at",
        make_csv_line(order_placed_at="2026-01-05 24:00"): "invalid:order_placed_at",
        make_csv_line(order_placed_at="2026-01-05 10:30:00"): "invalid:order_placed_at",
        make_csv_line(order_placed_at=""): "empty:order_placed_at",
        make_csv_line(discount_pct="NaN"): "invalid:discount_pct",
        make_csv_line(discount_pct="5d"): "invalid:discount_pct",
        make_csv_line(order_value_inr="1e999"): "invalid:order_value_inr",
        make_csv_line(qty="1.5"): "invalid:qty",
        make_csv_line(qty="3000000000"): "invalid:qty",
        make_csv_line(sku=""): "empty:sku",
        make_csv_line(returned="2"): "invalid:returned",
    }
    parsed = parse_lines(spark, ["", ",".join(ORDER), *expected_reasons])
    assert {row["line_text"]: row["reason"] for row in parsed} == expected_reasons
    assert all(
        row[column] is None for row in parsed if row["reason"] for column in ORDER
    )


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text(" \",\\#\t'aé🙂", min_size=1, max_size=8), min_size=60, max_size=60
    )
)
def test_delivery_notes_round_trip_through_export_format(spark, notes):
    parsed = parse_lines(spark, [make_csv_line(delivery_note=note) for note in notes])
    assert [row["delivery_note"] for row in parsed] == notes


def test_ingestion_is_idempotent(spark, sample_dir, tmp_path):
    jobs.ingest_order_exports(spark, sample_dir, tmp_path)
    rerun_result = jobs.ingest_order_exports(spark, sample_dir, tmp_path)
    assert_same_rows(rerun_result, run_crosscheck("ingest_order_exports", sample_dir))
    quarantine = collect_records(Workspace(spark, tmp_path).read("export_quarantine"))
    assert quarantine and all(
        row["file_name"] and row["line_text"] and row["reason"] for row in quarantine
    )


def test_partner_feed_row_never_overwrites_crm_row(spark, tmp_path):
    history = OrderHistory(Workspace(spark, tmp_path))
    existing = [
        order(order_id="crm"),
        order(order_id="feed", source="partner_feed"),
        *[order(order_id="twice")] * 2,
    ]
    history.start(make_input_df(spark, "labelled_orders", existing))
    updates = [
        ("twice", "crm"),
        ("new", "crm"),
        *((key, "partner_feed") for key in ("crm", "feed", "new")),
    ]
    lines = [
        order(order_id=key, source=source, qty=line_id)
        for line_id, (key, source) in enumerate(updates, 10)
    ]
    history.merge(
        make_input_df(spark, "labelled_orders", lines).selectExpr(
            "bigint(qty) AS line_id", "*"
        )
    )
    assert [
        (row["order_id"], row["qty"], row["merge_action"])
        for row in collect_records(history.read(), "order_id")
    ] == [
        ("crm", 1, "unchanged"),
        ("feed", 13, "replaced"),
        ("new", 11, "inserted"),
        ("twice", 10, "replaced"),
    ]


def test_incremental_and_replayed_merges_match_full_merge(spark, sample_dir, tmp_path):
    tables = Tables(spark, sample_dir)
    accepted = materialize(
        exports.get_accepted_orders(exports.parse_export_lines(tables.export_lines))
    )
    [median_id] = accepted.approxQuantile("line_id", [0.5], 0)
    first_batch = accepted.filter(f"line_id <= {median_id}")
    second_batch = accepted.filter(f"line_id > {median_id}")
    history = OrderHistory(Workspace(spark, tmp_path))
    history.start(drop_feed_duplicates(tables.labelled))
    for batch in (first_batch, second_batch, first_batch):
        history.merge(batch)
    expected = run_crosscheck("merge_order_exports", sample_dir)
    assert_same_rows(history.read(), expected)
    assert_same_rows(jobs.merge_order_exports(spark, sample_dir, tmp_path), expected)


def test_compaction_preserves_orders_even_after_full_replay(
    spark, sample_dir, tmp_path
):
    jobs.merge_order_exports(spark, sample_dir, tmp_path)
    history = OrderHistory(Workspace(spark, tmp_path))
    history.compact()
    expected = run_crosscheck("merge_order_exports", sample_dir).drop_columns(
        "merge_action"
    )
    assert_same_rows(
        history.read().filter("merge_action = 'unchanged'").drop("merge_action"),
        expected,
    )
    assert_same_rows(
        jobs.merge_order_exports(spark, sample_dir, tmp_path).drop("merge_action"),
        expected,
    )


def test_cli_runs_job_and_writes_result(spark, sample_dir, tmp_path, capsys):
    assert (
        cli.main(["dedupe_effect", "--data", sample_dir, "--output", str(tmp_path)])
        == 0
    )
    assert "dropped" in capsys.readouterr().out
    assert_same_rows(
        Workspace(spark, tmp_path).read("results/dedupe_effect"),
        run_crosscheck("dedupe_effect", sample_dir),
    )


def test_cli_reports_missing_input(spark, tmp_path, capsys):
    assert cli.main(["score_orders", "--data", str(tmp_path)]) == 1
    assert "model_terms" in capsys.readouterr().err


def test_cli_help_lists_all_jobs():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.find_jobs())
