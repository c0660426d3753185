"""Tests for range joins and point-in-time aggregates, including a brute-force comparison."""

import math
import random
from datetime import date, datetime, timedelta

import pytest

from boomerang.errors import SchemaError
from boomerang.operators import ranges
from boomerang.operators.point_in_time import with_known_history
from boomerang.operators.ranges import join_ranges
from tests.support import make_input_df, order, collect_records

CONVERTERS_BY_TYPE = {
    "double": lambda number: number / 7,
    "long": lambda number: 2**62 + number,
    "date": lambda number: date(2026, 1, 1) + timedelta(days=number),
    # These timestamps span the daylight saving gap in the session time zone.
    "timestamp_ntz": lambda number: datetime(2026, 3, 8, 2) + timedelta(minutes=number),
}


@pytest.mark.parametrize("data_type", CONVERTERS_BY_TYPE)
def test_overlapping_open_and_empty_ranges_match_brute_force(
    spark, as_if_large, data_type
):
    rng = random.Random(1)
    convert = CONVERTERS_BY_TYPE[data_type]
    values = [*(convert(rng.randint(-300, 300)) for _ in range(200)), None]
    values += [math.nan, math.inf, -math.inf] * (data_type == "double")
    starts = [rng.randint(-400, 400) for _ in range(80)]
    bounds = [
        (convert(start), convert(start + rng.choice([-2, 0, 1, 8, 64, 900])))
        for start in starts
    ]
    bounds += [
        bounds[0],
        (None, convert(0)),
        (convert(0), None),
        (None, None),
        (convert(350), None),
    ]

    values_df = spark.createDataFrame(
        list(enumerate(values)), f"row_no int, value {data_type}"
    )
    range_rows = [(range_no, *pair) for range_no, pair in enumerate(bounds)]
    ranges_df = spark.createDataFrame(
        range_rows, f"range_no int, start {data_type}, end {data_type}"
    )
    joined = join_ranges(values_df, ranges_df, "value")
    expected = [
        (row_no, range_no)
        for row_no, value in enumerate(values)
        for range_no, start, end in range_rows
        if value not in (None, math.nan)
        and (start is None or start <= value)
        and (end is None or value < end)
    ]
    assert sorted(joined.select("row_no", "range_no").collect()) == expected
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert (
        joined.columns == values_df.columns + ranges_df.columns
        and "NestedLoop" not in plan
        and "Cartesian" not in plan
    )


def test_candidate_count_is_proportional_to_result_size(spark, monkeypatch):
    candidates, original_lookup = [], ranges.lookup
    monkeypatch.setattr(
        ranges,
        "lookup",
        lambda *args: candidates.append(original_lookup(*args)) or candidates[-1],
    )
    ranges_df = spark.range(20_000).selectExpr(
        "5 * id AS start", "if(id = 0, 1000000000000, 5 * id + 3) AS end"
    )
    assert (
        join_ranges(spark.range(100_000), ranges_df, "id").count()
        == 100_000 + 3 * 19_999
    )
    assert candidates[0].count() < 200_000


def test_handles_empty_inputs_and_rejects_column_name_collisions(spark):
    ranges_df = spark.range(3).selectExpr("id AS start", "id + 2 AS end")
    assert join_ranges(spark.range(0), ranges_df, "id").isEmpty()
    assert join_ranges(spark.range(3), ranges_df.limit(0), "id").isEmpty()
    assert join_ranges(spark.range(1, 2), ranges_df, "id").count() == 2
    with pytest.raises(SchemaError, match="end, start"):
        join_ranges(ranges_df, ranges_df, "start")


def test_known_history_counts_returns_only_after_pickup_and_excludes_own_order(spark):
    def make_order(order_id: str, day: int, pickup: str | None = None) -> dict:
        outcome = {"returned": int(pickup is not None), "pickup_scheduled_at": pickup}
        return order(
            order_id=order_id, order_placed_at=datetime(2026, 1, day), **outcome
        )

    cases = [
        (make_order("A", 1, "2026-01-03 00:00"), 0, 0),
        (make_order("B", 1, "2026-02-30 00:00"), 0, 0),
        (make_order("C", 3, "2025-01-01 00:00"), 2, 0),
        (make_order("A", 4), 2, 1),
        (make_order("D", 5), 3, 2),
        (make_order("E", 6) | {"customer_id": "C2"}, 0, 0),
    ]
    actual = collect_records(
        with_known_history(
            make_input_df(spark, "labelled_orders", [case[0] for case in cases])
        ),
        "order_placed_at",
    )
    assert [(row["known_orders"], row["known_returns"]) for row in actual] == [
        case[1:] for case in cases
    ]
    assert actual[4]["known_return_rate"] == pytest.approx(2.55 / 8)
