"""Tests for deduplication, feature engineering and persisted feature tables."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from boomerang.errors import SchemaError
from boomerang.functions.times import Period
from boomerang.operators import features
from boomerang.operators.dedupe import drop_feed_duplicates, deduplicate_by_order_id
from boomerang.plans.preparation import jobs
from boomerang.sources import artifacts
from boomerang.sources.workspace import Workspace
from tests.support import (
    CUSTOMER,
    PRODUCT,
    assert_same_rows,
    run_crosscheck,
    make_input_df,
    order,
    collect_records,
    write_tables,
)

SOURCES_BY_ID = {
    "lone_feed": ["partner_feed"],
    "both": ["partner_feed", "crm"],
    "two_crm": ["crm", "crm"],
    "two_feeds": ["partner_feed", "partner_feed"],
}


@pytest.fixture
def copies(spark):
    rows = [
        order(order_id=key, source=source)
        for key, sources in SOURCES_BY_ID.items()
        for source in sources
    ]
    return make_input_df(spark, "labelled_orders", rows)


@pytest.fixture
def prepare(spark):
    customers = make_input_df(spark, "customer_accounts", [CUSTOMER])
    products = make_input_df(spark, "product_catalog", [PRODUCT])
    return lambda orders: features.prepare_orders(orders, customers, products)


def collect_ids_and_sources(orders) -> list[tuple]:
    return sorted(map(tuple, orders.select("order_id", "source").collect()))


def test_drops_feed_rows_with_duplicate_order_ids(copies):
    expected = [
        ("both", "crm"),
        ("lone_feed", "partner_feed"),
        ("two_crm", "crm"),
        ("two_crm", "crm"),
    ]
    assert collect_ids_and_sources(drop_feed_duplicates(copies)) == expected


def test_deduplication_keeps_one_row_per_order_id(copies):
    expected = [
        ("both", "crm"),
        ("lone_feed", "partner_feed"),
        ("two_crm", "crm"),
        ("two_feeds", "partner_feed"),
    ]
    assert collect_ids_and_sources(deduplicate_by_order_id(copies)) == expected


def test_derives_features_for_mispriced_order(spark, prepare):
    mispriced = order(
        order_placed_at=datetime(2025, 10, 31, 23, 59),
        order_value_inr=1_000_000.0,
        qty=3,
        delivery_pincode=" 000000\t",
        customer_prior_orders=4,
        customer_prior_returns=4,
    )
    [row] = collect_records(
        features.feature_rows(
            prepare(make_input_df(spark, "labelled_orders", [mispriced]))
        )
    )
    expected = {
        "order_value_inr_fixed": 10_000.0,
        "price_per_unit": 3333.3333,
        "missing_address": 1,
        "smoothed_customer_return_rate": 0.505556,
        "customer_age_days": 669,
        "days_since_launch": 1034,
        "order_month": 10,
        "order_weekday": 4,
        "order_hour": 23,
    }
    assert {name: row[name] for name in expected} == expected


def test_order_just_before_signup_is_flagged_with_zero_customer_age(spark, prepare):
    timestamps = [datetime(2023, 12, 31, 23, 59), datetime(2024, 1, 1, 0, 0)]
    orders = make_input_df(
        spark,
        "labelled_orders",
        [order(order_placed_at=timestamp) for timestamp in timestamps],
    )
    rows = collect_records(prepare(orders), "order_placed_at")
    assert [(row["signup_after_order"], row["customer_age_days"]) for row in rows] == [
        (1, 0),
        (0, 0),
    ]


def test_order_value_follows_column_precedence(spark, prepare):
    df = make_input_df(
        spark,
        "labelled_orders",
        [order(order_placed_at=datetime(2025, 10, 5), order_value_inr=500_000.0)],
    )
    variants = [
        df.withColumn("order_value_inr_fixed", lit(123.456)),
        df,
        df.drop("order_value_inr"),
    ]
    assert [prepare(orders).first().order_value_inr_fixed for orders in variants] == [
        123.46,
        5000.0,
        3600.0,
    ]


def test_denormalized_orders_skip_dimension_lookups(spark):
    orders = make_input_df(spark, "unlabelled_orders", [order()])
    attributes = {name: lit(value) for name, value in (CUSTOMER | PRODUCT).items()}
    assert (
        features.build_order_features(
            orders.withColumns(attributes), customers=None, products=None
        ).count()
        == 1
    )


def test_invalid_orders_are_quarantined_with_reason(spark, prepare):
    overrides_by_reason = {
        "unknown_customer": {"customer_id": "nobody"},
        "unknown_sku": {"sku": "p1"},
        "zero_quantity": {"qty": 0},
        "missing_input": {"discount_pct": float("nan"), "is_gift": None},
    }
    rows = [
        order(order_id=reason, **overrides)
        for reason, overrides in overrides_by_reason.items()
    ]
    prepared = prepare(
        make_input_df(
            spark,
            "labelled_orders",
            [*rows, order(order_id="fine", delivery_pincode=None)],
        )
    )
    quarantine = {
        row["order_id"]: row
        for row in collect_records(features.quarantined_rows(prepared))
    }
    assert [
        row["order_id"] for row in collect_records(features.feature_rows(prepared))
    ] == ["fine"]
    assert {key: row["reason"] for key, row in quarantine.items()} == {
        reason: reason for reason in overrides_by_reason
    }
    assert quarantine["missing_input"]["null_features"] == "is_gift,discount_pct"


def test_rejects_target_leakage_and_schema_mismatch(spark, prepare):
    labelled = features.feature_rows(
        prepare(make_input_df(spark, "labelled_orders", [order()]))
    )
    unlabelled = labelled.drop("returned")
    features.check_feature_tables(labelled, unlabelled)
    with pytest.raises(SchemaError, match="pickup_scheduled_at"):
        features.check_feature_tables(
            labelled.withColumn("pickup_scheduled_at", lit("")), unlabelled
        )
    with pytest.raises(SchemaError, match="differ"):
        features.check_feature_tables(
            labelled, unlabelled.select(sorted(unlabelled.columns))
        )


def test_rerun_overwrites_feature_tables_without_losing_orders(
    spark, sample_dir, tmp_path
):
    jobs.prepare_features(spark, sample_dir, tmp_path)
    assert_same_rows(
        jobs.prepare_features(spark, sample_dir, tmp_path),
        run_crosscheck("prepare_features", sample_dir),
    )
    workspace = Workspace(spark, tmp_path)
    stored = artifacts.load_features(workspace, "labelled")
    assert stored.count() + workspace.read("labelled_quarantine").count() == len(
        run_crosscheck("kept_orders", sample_dir)
    )
    for table_name in (
        "split_summary",
        "dedupe_effect",
        "unseen_categories",
        "extreme_values",
        "causality_violations",
    ):
        assert_same_rows(
            workspace.read(table_name), run_crosscheck(table_name, sample_dir)
        )

    period = Period(date(2025, 12, 15), date(2026, 2, 10))
    assert_same_rows(
        artifacts.load_features(workspace, "labelled", period),
        stored.filter(period.contains()),
    )


def test_lists_failing_orders_only_for_checks_with_at_most_twenty_violations(
    spark, tmp_path
):
    bulk_orders = [order(order_id=f"bulk{i}", qty=6) for i in range(20)]
    high_discount_orders = [
        order(order_id=f"cheap{i}", discount_pct=51.0) for i in range(21)
    ]
    pre_signup_orders = [order(order_id="early", order_placed_at=datetime(2023, 6, 1))]
    data_dir = write_tables(
        tmp_path / "data",
        labelled_orders=bulk_orders + high_discount_orders,
        unlabelled_orders=pre_signup_orders,
        customer_accounts=[CUSTOMER],
        product_catalog=[PRODUCT],
    )
    jobs.extreme_values(spark, data_dir, tmp_path)
    jobs.causality_violations(spark, data_dir, tmp_path)
    workspace = Workspace(spark, tmp_path)
    assert {
        row["order_id"]
        for row in collect_records(workspace.read("extreme_value_orders"))
    } == {row["order_id"] for row in bulk_orders}
    [violation] = collect_records(workspace.read("causality_violation_orders"))
    assert (violation["dataset"], violation["check_name"]) == (
        "unlabelled",
        "before_signup",
    )
