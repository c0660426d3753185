"""Tests for custom data quality rules on arbitrary tables and for the order validation job."""

import pytest
from pyspark.sql.functions import col

from boomerang.errors import SchemaError
from boomerang.operators.rules import (
    Rule,
    check_rules,
    get_invalid_rows,
    get_valid_rows,
    rule_report,
)
from boomerang.plans.preparation.jobs import enforce_order_rules
from boomerang.sources.tables import Tables
from boomerang.sources.workspace import Workspace
from tests.support import (
    CUSTOMER,
    PRODUCT,
    assert_same_rows,
    make_input_df,
    order,
    collect_records,
    write_tables,
)


@pytest.fixture
def parcels(spark):
    rows = [
        (1, 2.0, "box"),
        (2, None, "box"),
        (3, 40.0, "sack"),
        (4, 40.0, None),
        (5, 1.0, "sack"),
    ]
    return spark.createDataFrame(rows, "parcel int, kilos double, wrapping string")


def test_all_rules_are_evaluated_and_nulls_pass(parcels):
    rules = [
        Rule("light, enough", "kilos < 30"),
        Rule("boxed", col("wrapping") == "box"),
        Rule("numbered", "true"),
    ]
    checked = check_rules(parcels, rules)
    expected = [[], [], ["light, enough", "boxed"], ["light, enough"], ["boxed"]]
    assert [
        row["failed_rules"] for row in collect_records(checked, "parcel")
    ] == expected
    assert "Exchange" not in checked._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(
        get_valid_rows(checked).union(get_invalid_rows(checked).drop("failed_rules")),
        parcels,
    )

    report = rule_report(checked, rules, {"heavy_rows": checked.filter("kilos > 10")})
    assert {row[0]: row[1:] for row in report.collect()} == {
        "light, enough": (5, 2, 1, 2),
        "boxed": (5, 2, 1, 1),
        "numbered": (5, 0, 0, 0),
        "any": (5, 3, 2, 2),
    }


def test_later_stage_applies_only_if_earlier_stages_pass(parcels):
    checked = check_rules(
        check_rules(parcels, []),
        [Rule("light", "kilos < 30")],
        [Rule("boxed", "wrapping = 'box'")],
    )
    assert [row["failed_rules"] for row in collect_records(checked, "parcel")] == [
        [],
        [],
        ["light"],
        ["light"],
        ["boxed"],
    ]


@pytest.mark.parametrize("names", [["twice", "twice"], ["any"], [""]])
def test_rejects_duplicate_reserved_or_empty_rule_names(parcels, names):
    with pytest.raises(SchemaError, match="different names"):
        check_rules(parcels, [Rule(name, "true") for name in names])


def test_enforce_order_rules_splits_datasets_without_modifying_rows(
    spark, rough_dir, tmp_path
):
    report = enforce_order_rules(spark, rough_dir, tmp_path)
    workspace = Workspace(spark, tmp_path)
    assert report.count() == 44
    for row in report.filter("rule_name = 'any'").collect():
        passed, failed = (
            workspace.read(f"{row.dataset}_{status}") for status in ("passed", "failed")
        )
        assert_same_rows(
            passed.union(failed.drop("failed_rules")),
            getattr(Tables(spark, rough_dir), row.dataset),
        )
        assert (
            failed.selectExpr("count(*)", "count_if(size(failed_rules) = 1)").first()
            == row[3:5]
        )


def test_enforce_order_rules_accepts_custom_datasets_and_rules(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, customer_accounts=[CUSTOMER], product_catalog=[PRODUCT]
    )
    overpriced = order(order_id="O2", order_value_inr=9000.0)
    june_orders = make_input_df(
        spark,
        "labelled_orders",
        [order(), overpriced, overpriced | {"source": "partner_feed"}],
    )
    rules = [Rule("at_most_list_price", "order_value_inr <= list_price_inr * qty")]
    report = enforce_order_rules(
        spark, data_dir, rules=rules, datasets={"june": june_orders}
    )
    assert sorted(report.collect()) == [
        ("june", "any", 3, 2, 2, 1),
        ("june", "at_most_list_price", 3, 2, 2, 1),
    ]
