"""Tests for the persisted audit output and the sampled or approximate reports."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import lower

from boomerang.audit import duplicates, notes
from boomerang.plans import crosscheck
from boomerang.plans.audit import jobs
from boomerang.plans.history.jobs import diagnose_customer_history
from boomerang.sources.workspace import Workspace
from tests.support import (
    assert_same_rows,
    get_sample_data_dir,
    run_crosscheck,
    measured,
    collect_records,
    read_sample_rows,
)


def list_crosschecked_sections(workspace: Workspace) -> list[str]:
    return [name for name in workspace.children("") if crosscheck.has_statement(name)]


def test_audit_writes_all_sections(spark, sample_dir, tmp_path):
    jobs.audit_raw_orders(spark, sample_dir, tmp_path)
    workspace = Workspace(spark, tmp_path)
    assert len(list_crosschecked_sections(workspace)) == 15
    for section in list_crosschecked_sections(workspace):
        assert_same_rows(workspace.read(section), run_crosscheck(section, sample_dir))

    conflicts = run_crosscheck("duplicate_conflicts", sample_dir).to_pandas()
    assert collect_records(workspace.read("duplicate_totals")) == [
        {
            "repeated_ids": len(conflicts),
            "value_conflicts": conflicts["value_conflict"].sum(),
            "label_conflicts": conflicts["label_conflict"].sum(),
            "any_difference": (conflicts["differing_count"] > 0).sum(),
            "identical_copies": (conflicts["differing_count"] == 0).sum(),
        }
    ]


def test_history_diagnosis_writes_all_sections(spark, sample_dir, tmp_path):
    diagnose_customer_history(spark, sample_dir, tmp_path)
    workspace = Workspace(spark, tmp_path)
    assert len(list_crosschecked_sections(workspace)) == 4
    for section in list_crosschecked_sections(workspace):
        assert_same_rows(workspace.read(section), run_crosscheck(section, sample_dir))


def test_sampled_notes_are_source_rows_numbered_from_one(spark, sample_dir):
    sample = collect_records(
        jobs.sample_notes(spark, sample_dir), "returned", "sample_no"
    )
    assert [(row["returned"], row["sample_no"]) for row in sample] == [
        (y, n) for y in (0, 1) for n in range(1, 31)
    ]

    def count_notes(rows) -> Counter:
        return Counter(
            (row["returned"], row["order_id"], row["delivery_note"]) for row in rows
        )

    population = [
        row
        for row in read_sample_rows("labelled_orders")
        if row["delivery_note"] is not None
    ]
    assert count_notes(sample) <= count_notes(population)


def test_approx_quantiles_are_within_rank_error_bound(spark):
    data_dir = get_sample_data_dir("sf0.1")
    estimates = collect_records(jobs.approx_drift_quantiles(spark, data_dir))
    assert len(estimates) == 40
    for row in estimates:
        table = pq.read_table(
            f"{data_dir}/{row['table_name']}.parquet", columns=[row["column_name"]]
        )
        values = table.column(0).drop_null().to_numpy()
        if row["column_name"] == "score":
            values = values[(values >= 0) & (values <= 1)]
        quantile = row["quantile_pct"] / 100
        assert row["value_count"] == len(values) and row["estimate"] in values
        assert np.sum(values < row["estimate"]) <= (quantile + 0.001) * len(values) + 1
        assert np.sum(values <= row["estimate"]) >= (quantile - 0.001) * len(values) - 1


def test_frequent_words_handles_vocabulary_larger_than_sketch(spark):
    # Synthetic notes: 200,000 words in total, nearly all of them unique.
    orders = spark.range(100_000).selectExpr(
        "0 AS returned",
        "CASE WHEN id % 100 = 0 THEN 'Common' WHEN id % 127 = 1 THEN 'rare' WHEN id % 5 = 2 THEN 'the'"
        " ELSE 'a' || id END || ' b' || id AS delivery_note",
    )
    rows_by_word = {
        row["word"]: row for row in collect_records(notes.frequent_words(orders))
    }
    assert set(rows_by_word) == {"common", "the"}
    for word, row in rows_by_word.items():
        exact_count = orders.where(
            lower("delivery_note").startswith(f"{word} ")
        ).count()
        assert (
            row["total_words"] == 200_000
            and abs(row["estimated_occurrences"] - exact_count) <= 200
        )


def test_frequent_words_agree_with_exact_counts(spark, rough_dir):
    counts = (
        run_crosscheck("note_word_counts", rough_dir)
        .to_pandas()
        .set_index(["returned", "word"])["occurrences"]
    )
    shares = counts / counts.groupby("returned").transform("sum")
    actual = (
        jobs.approx_frequent_words(spark, rough_dir)
        .toPandas()
        .set_index(["returned", "word"])
    )
    assert (
        set(shares[shares >= 0.005].index)
        <= set(actual.index)
        <= set(shares[shares >= 0.004].index)
    )
    assert (
        (actual["estimated_occurrences"] - counts[actual.index]).abs()
        <= 0.001 * actual["total_words"]
    ).all()


def test_repeated_rows_avoids_shuffling_unique_rows_and_tolerates_saturated_filter(
    spark, as_if_large, monkeypatch
):
    orders = spark.range(20_000).selectExpr(
        "CASE WHEN id < 200 THEN id div 2 WHEN id >= 210 THEN id END AS order_id",
        "sha2(string(id), 512) AS note",
    )
    with measured(spark) as metrics:
        duplicate_rows = duplicates.repeated_rows(orders).toArrow()
    assert_same_rows(duplicate_rows, orders.where("order_id < 100"))
    assert metrics["shuffled"] < 20_000 * 128 / 4
    monkeypatch.setattr(duplicates, "FILTER_WORDS", 1)
    assert_same_rows(duplicates.repeated_rows(orders), duplicate_rows)
