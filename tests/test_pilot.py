"""Tests for call pilot arm assignment and effect estimation, using synthetic outcomes."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import count_if, expr, lit

from boomerang.economics import pilot
from boomerang.errors import MissingInputError
from boomerang.plans.pilot import jobs
from tests.support import order, collect_records, write_tables

LOG_SCHEMA = "order_placed_at timestamp_ntz, arm string, returned int"


def test_holdout_is_20_percent_of_each_segment_and_depends_on_seed(spark):
    orders = spark.range(40_000).selectExpr(
        "concat('OR', id) AS order_id", "id % 5 AS kind"
    )
    first, second = (
        pilot.assign_pilot_arm(lit(True), seed=seed) == pilot.UNCALLED
        for seed in (42, 43)
    )
    for _, uncalled, overlap in (
        orders.groupBy("kind").agg(count_if(first), count_if(first & second)).collect()
    ):
        assert abs(uncalled - 1600) < 2 * 8000**0.5 and abs(overlap - 320) < 80


def test_call_effect_for_overlapping_windows(spark):
    def make_arm(day: int, name: str, returns: int, orders: int) -> list[tuple]:
        return [
            (datetime(2026, 7, day, 23, 59), name, int(i < returns))
            for i in range(orders)
        ]

    log = (
        make_arm(1, "called", 100, 1000)
        + make_arm(1, "uncalled", 100, 400)
        + make_arm(1, "not_flagged", 5, 5)
    )
    log += (
        make_arm(2, "called", 500, 1000)
        + make_arm(2, "uncalled", 100, 400)
        + make_arm(3, "uncalled", 1, 1)
    )
    day_ranges = {
        "first": (1, 1),
        "second": (2, 2),
        "one arm": (3, 9),
        "none": (5, 9),
        "all": (None, None),
    }
    rows = [
        (name, *(day and date(2026, 7, day) for day in bounds))
        for name, bounds in day_ranges.items()
    ]
    windows = spark.createDataFrame(
        rows * 2, "name string, window_start date, window_end date"
    )
    actual = {
        row.name: row[3:]
        for row in pilot.estimate_call_effect(
            spark.createDataFrame(log, LOG_SCHEMA), windows
        ).collect()
    }

    ci_factor = math.exp(1.96 * math.sqrt(0.009 + 0.0075))
    expected_rates = 0.6, 1 - 0.4 * ci_factor, 1 - 0.4 / ci_factor, 180 / 1150
    assert actual["first"] == (
        1000,
        100,
        400,
        100,
        *map(pytest.approx, expected_rates),
        "pays",
    )
    assert actual["second"][-1] == "loses" and actual["all"][:4] == (
        2000,
        600,
        801,
        201,
    )
    assert actual["one arm"] == (0, 0, 1, 1, None, None, None, None, "unclear")
    assert actual["none"] == (0, 0, 0, 0, None, None, None, None, "unclear")


def test_confidence_interval_has_95_percent_coverage(spark):
    placed_at = "timestamp_ntz '2025-01-01' + make_dt_interval(int(id % 400)) AS order_placed_at"
    orders = spark.range(400_000).selectExpr("string(id) AS order_id", placed_at)
    returned = expr(
        "int(pmod(xxhash64(order_id), 1000) < if(arm = 'called', 195, 300))"
    )
    log = orders.withColumn("arm", pilot.assign_pilot_arm(lit(True))).withColumn(
        "returned", returned
    )
    daily_effects = pilot.estimate_call_effect(log, pilot.trailing_windows(log, days=1))
    assert daily_effects.filter(
        "0.35 BETWEEN ci_low AND ci_high"
    ).count() == pytest.approx(380, abs=12)


def test_measures_effect_from_stored_arms_once_outcomes_arrive(
    spark, sample_dir, tmp_path
):
    with pytest.raises(MissingInputError, match="pilot_arms"):
        jobs.measure_call_effect(spark, sample_dir, tmp_path)
    with pytest.raises(MissingInputError, match="model_terms"):
        jobs.assign_call_pilot(spark, write_tables(tmp_path / "bare", model_terms=None))

    assignments = collect_records(
        jobs.assign_call_pilot(spark, sample_dir, tmp_path), "order_placed_at"
    )[:60]
    outcomes = [
        order(order_id=row["order_id"], returned=int(row["arm"] == "uncalled"))
        for row in assignments
    ]
    outcomes_dir = write_tables(tmp_path / "later", labelled_orders=outcomes * 2)
    last_window = collect_records(
        jobs.measure_call_effect(spark, outcomes_dir, pilot_dir=tmp_path), "window_end"
    )[-1]
    called, uncalled = (
        sum(row["arm"] == arm for row in assignments) for arm in pilot.ARMS
    )
    assert called and list(last_window.values())[2:6] == [called, 0, uncalled, uncalled]
