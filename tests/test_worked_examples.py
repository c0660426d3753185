"""Tests that run jobs on small synthetic datasets and compare against hand-calculated results."""

from datetime import datetime

import pytest

from boomerang.audit import history
from boomerang.cli import find_jobs
from tests.support import CUSTOMER, PRODUCT, order, collect_records, write_tables

JOBS = find_jobs()


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name: str, *order_by: str, **tables) -> list[dict]:
        data_dir = write_tables(
            tmp_path, customer_accounts=[CUSTOMER], product_catalog=[PRODUCT], **tables
        )
        return collect_records(JOBS[name](spark, data_dir), *order_by)

    return run_job


def orders(**columns) -> list[dict]:
    overrides = (
        dict(zip(columns, values)) for values in zip(*columns.values(), strict=True)
    )
    return [
        order(order_id=f"O{i:04d}") | override for i, override in enumerate(overrides)
    ]


def test_fit_encoders_and_encode_orders(run):
    labelled = orders(
        discount_pct=[0, 0, 20, 20], payment_mode=["emi", "cod", "UPI", "cod"]
    )
    terms = {
        row["term"]: list(row.values())[3:]
        for row in run("fit_encoders", labelled_orders=labelled)
    }
    assert terms["discount_pct"] == pytest.approx([None, 10, 10, 4]) and terms[
        "qty"
    ] == [None, 1, 1, 4]
    modes = [terms[f"payment_mode={mode}"] for mode in ("UPI", "cod", "emi")]
    assert modes == [[0, None, None, 1], [1, None, None, 2], [2, None, None, 1]]

    unlabelled = orders(
        discount_pct=[25, 10], qty=[3, 1], payment_mode=["cod", "barter"]
    )
    encoded = run(
        "encode_orders",
        "order_id",
        labelled_orders=labelled,
        unlabelled_orders=unlabelled,
    )
    actual = [
        [
            row[name]
            for name in ("z_discount_pct", "z_qty", "idx_payment_mode", "indicators")
        ]
        for row in encoded
    ]
    assert actual == [
        pytest.approx([1.5, 2, 1, "010111111"]),
        pytest.approx([0, 0, -1, "000111111"]),
    ]


def test_lift_breaks_ties_by_order_id(run):
    outcomes = [1, 0, 1, 1, 0, 0, 0, 0, 0, 1]
    scores = orders(
        score=[0.9, 0.5, 0.5, 0.5, *[0.1] * 6],
        challenger_score=[0.2] * 10,
        returned=outcomes,
    )
    champion = run("lift_table", "model", "top_pct", past_scores=scores)[4:]
    assert [list(row.values())[1:] for row in champion] == [
        [5, 1, 1, 1, 0.25, 2.5],
        [10, 1, 1, 1, 0.25, 2.5],
        [20, 2, 1, 0.5, 0.25, 1.25],
        pytest.approx([30, 3, 2, 2 / 3, 0.5, 5 / 3]),
    ]


def test_pearson_and_spearman_correlation(run):
    labelled = orders(
        customer_prior_orders=[0, 1, 1, 10, None], returned=[0, 0, 1, 1, 1]
    )
    rows = run(
        "history_correlations", "split_name", "feature", labelled_orders=labelled
    )
    # Deviations from the mean are -3, -2, -2, 7 (ranks: -1.5, 0, 0, 1.5). The label's squared deviations sum to 1.
    assert list(rows[0].values())[2:] == pytest.approx([4, 5 / 66**0.5, 1.5 / 4.5**0.5])
    assert [list(rows[i].values())[2:] for i in (1, 3)] == [
        [5, None, None],
        [0, None, None],
    ]


@pytest.mark.parametrize("crowded", [[], ["A"], ["A", "B", "C"]])
def test_counter_audits_are_unaffected_by_hot_key_splitting(run, monkeypatch, crowded):
    monkeypatch.setattr(history, "hot_keys", lambda *_: crowded)
    labelled = orders(
        customer_id="AAAAABBC",
        customer_prior_orders=[0, 1, None, 0, 4, 5, 6, 0],
        order_placed_at=[datetime(2026, 1, day) for day in range(1, 9)],
    )
    labelled.append(labelled[4])
    [summary] = run("counter_consistency", labelled_orders=labelled)
    assert list(summary.values()) == pytest.approx(
        [2, 7, 5, 1, 3, 2, 1 / 2, 3 / 7, 2 / 5]
    )
    [inversion] = run("counter_inversions", labelled_orders=labelled)
    assert list(inversion.values()) == ["A", 5, 1, datetime(2026, 1, 4)]


def test_duplicate_examples_returns_all_rows_for_first_five_duplicate_ids(run):
    examples = run(
        "duplicate_examples",
        "order_id",
        labelled_orders=orders(order_id="ggffeeddccbbba"),
    )
    assert "".join(row["order_id"] for row in examples) == "bbbccddeeff"


def test_each_explanation_check_filters_expected_reason_group(run):
    # The return rate is 50% for COD orders and 10% otherwise. Web orders are exactly the COD orders; four are gifts.
    labelled = orders(
        payment_mode=["cod"] * 200 + ["emi"] * 200,
        sales_channel=["web"] * 200 + ["app"] * 200,
        is_gift="Y" * 4 + "N" * 396,
        returned=[1] * 100 + [0] * 280 + [1] * 20,
    )
    weights = {
        ("payment_mode", "cod"): 1,
        ("sales_channel", "web"): -1,
        ("is_gift", "Y"): 1,
        ("shield_member", "N"): 1,
    }
    terms = [
        {
            "term": "=".join(key),
            "feature": key[0],
            "category": key[1],
            "center": 0,
            "spread": 1,
            "coef": weight,
        }
        for key, weight in weights.items()
    ]
    tables = {
        "labelled_orders": labelled,
        "unlabelled_orders": [order(is_gift="Y")],
        "model_terms": terms,
    }
    counts = {
        row.pop("reason_group"): list(row.values())
        for row in run("audit_explanations_from_history", **tables)
    }
    assert [
        counts[group][1:].index(1)
        for group in ("price", "membership", "gift", "channel", "payment")
    ] == [*range(5)]
    assert counts["all"] == [9, 5, 1, 1, 1, 1, 1]
