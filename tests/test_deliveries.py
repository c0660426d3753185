"""Tests for loading CSV deliveries. All malformed records are synthetic."""

import gzip
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from boomerang.errors import MissingInputError
from boomerang.plans.ingest.jobs import load_csv_deliveries
from boomerang.sources import csv_records
from boomerang.sources.deliveries import DELIVERED_TABLES, read_deliveries
from boomerang.sources.schemas import TABLES
from boomerang.sources.workspace import Workspace
from tests.support import configured, measured, collect_records


def read_record(text: str, offset: int) -> tuple[list[str] | None, int]:
    """Return the fields of the record at `offset` (None if its quoting is malformed) and the next record's offset."""
    start, fields = offset, []
    while not fields or text[offset - 1] == ",":
        if text[offset] == '"':
            end = text.find('"', offset + 1)
            while end >= 0 and text[end + 1] == '"':
                end = text.find('"', end + 2)
            if end < 0 or text[end + 1] not in ",\n":
                return None, text.index("\n", start) + 1
            fields.append(text[offset + 1 : end].replace('""', '"'))
            offset = end + 2
        else:
            end = min(
                position
                for position in (text.find(",", offset), text.find("\n", offset))
                if position >= 0
            )
            fields.append(text[offset:end])
            offset = end + 1
    return fields, offset


@pytest.mark.parametrize("run_lines", [1, 3, 1000])
def test_parsing_matches_reference_parser_on_fuzzed_quoting(
    spark, tmp_path, monkeypatch, run_lines
):
    monkeypatch.setattr(csv_records, "RUN_LINES", run_lines)
    rng, expected = random.Random(1), {}
    (tmp_path / "expected_keys").mkdir()
    for name in ("a.csv", "b c+d%.csv", "e.csv"):
        text = "".join(rng.choices(['"', ",", "\n", "é", '"\n', '\n"'], k=4000)) + "\n"
        (tmp_path / "expected_keys" / name).write_text(f'"order_id\n{text}')
        offset = 0
        while offset < len(text):
            line_no = text.count("\n", 0, offset) + 2
            is_blank = text[offset] == "\n"
            fields, offset = read_record(text, offset)
            if not is_blank:
                expected[name, line_no] = (
                    fields[0] or None if fields and len(fields) == 1 else None
                )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        actual = collect_records(
            read_deliveries(spark, tmp_path, "expected_keys").filter(
                "status != 'skipped'"
            )
        )
    assert {
        (row["delivery"], row["line_no"]): row["order_id"] for row in actual
    } == expected


@pytest.mark.parametrize(
    "name, encode", [("one.csv", bytes), ("one.csv.gz", gzip.compress)]
)
def test_parses_single_file_in_parallel_with_quotes_spanning_splits(
    spark, tmp_path, monkeypatch, name, encode
):
    monkeypatch.setattr(csv_records, "RUN_LINES", 100)
    unquoted = [f"key{i}" for i in range(2000)]
    expected = [
        "header",
        *unquoted,
        '"' + "\n".join(unquoted) + '","and\nmore"',
        '"stray',
        *unquoted,
        '"quoted"',
        '"open',
        *unquoted,
    ]
    (tmp_path / name).write_bytes(encode("\n".join(expected).encode()))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        parsed_df = csv_records.read_records(spark, str(tmp_path / name))
    actual = collect_records(
        parsed_df.withColumn("task", spark_partition_id()), "line_no"
    )
    assert [row["record_text"] for row in actual] == expected
    assert [row["line_no"] for row in actual] == [*range(1, 2003), *range(4003, 8006)]
    assert len({row["task"] for row in actual}) >= 6


def test_load_casts_types_quarantines_rejects_and_is_idempotent(spark, tmp_path):
    with pytest.raises(MissingInputError, match="product_catalog"):
        load_csv_deliveries(spark, tmp_path)
    for table in DELIVERED_TABLES:
        (tmp_path / table).mkdir()
        (tmp_path / table / "empty.csv").write_text(",".join(TABLES[table]))
    reject_reason_by_line = {
        "header": None,
        '007,"Two\r\nlines, ""é""",,2024-02-29,""': None,
        "": None,
        'C2,"never closed,AA,2024-01-01,N': "quoting",
        "C3,Alpha,AA,2023-02-29,N": "invalid:signup_date",
        ",Alpha,AA,2024-01-01,N": "empty:customer_id",
        '"C5",Alpha': "field_count",
    }
    (tmp_path / "customer_accounts" / "june.csv").write_bytes(
        "\r\n".join(reject_reason_by_line).encode()
    )
    for _ in range(2):
        report = collect_records(
            load_csv_deliveries(spark, tmp_path, tmp_path / "output"), "delivery"
        )
    assert [list(row.values())[1:] for row in report] == [
        ["empty.csv", 0, 0, 0, 0]
    ] * 5 + [["june.csv", 1, 4, 2, 18]]

    workspace = Workspace(spark, tmp_path / "output")
    [customer] = collect_records(workspace.read("customer_accounts"))
    assert (customer["customer_id"], customer["city"], customer["signup_date"].day) == (
        "007",
        'Two\r\nlines, "é"',
        29,
    )
    rejects = {
        row["record_text"]: row["reason"]
        for row in collect_records(workspace.read("customer_accounts_rejects"))
    }
    assert rejects == {
        line: reason for line, reason in reject_reason_by_line.items() if reason
    }


def test_only_multiline_records_are_shuffled(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("boomerang.session.SMALLEST_SPLIT_BYTES", 1)
    rng = random.Random(2)
    expected = [
        f'"{rng.randbytes(40).hex()}",' + ('"two\nlines"' if i % 100 == 1 else "one")
        for i in range(20_000)
    ]
    file_size = (tmp_path / "orders.csv").write_bytes("\r\n".join(expected).encode())
    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "103"}
    ), measured(spark) as metrics:
        actual = collect_records(
            csv_records.read_records(spark, str(tmp_path)), "line_no"
        )
    assert [row["record_text"] for row in actual] == expected
    assert metrics["shuffled"] < file_size / 10
