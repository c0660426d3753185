"""Tests for general-purpose operators: joins, running totals, quantiles and sampling."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, spark_partition_id

from boomerang.functions.numbers import (
    band_low,
    cap,
    floor_to_threshold,
    round_half_even,
)
from boomerang.functions.text import strip, words
from boomerang.operators import joins, quantiles
from boomerang.operators.joins import (
    LookupMap,
    count_by_key,
    hot_keys,
    lookup,
    translate,
)
from boomerang.operators.ordered import running_totals
from tests.support import assert_same_rows, configured, collect_records


def column(spark, values, data_type, expression) -> list:
    df = spark.createDataFrame(
        pd.DataFrame({"x": pd.Series(values, dtype=object)}), f"x {data_type}"
    )
    return df.select(expression.alias("y")).toArrow()["y"].to_pylist()


def largest_partition_share(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed_facts(spark):
    """Return a skewed fact table in which a third of the rows have key 7 and a sixth have a null key."""
    return spark.range(0, 60_000, 1, 16).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 = 1 THEN NULL ELSE id % 5000 END AS key",
    )


def test_rounding_matches_numpy_on_ties(spark):
    values = (np.arange(-2000, 2000) / 1000).tolist()
    assert (
        column(spark, values, "double", round_half_even(col("x"), 2))
        == np.round(values, 2).tolist()
    )


def test_bands_are_right_inclusive(spark):
    values = [None, -1.0, -0.5, 5.0, 5.1, 10.0, 10.1]
    assert column(spark, values, "double", band_low(col("x"), [-1, 5, 10])) == [
        None,
        None,
        -1,
        -1,
        5,
        5,
        None,
    ]


def test_floor_to_threshold_is_inclusive(spark):
    actual = column(
        spark,
        [None, 0.079999, 0.08, 0.12, 1.0],
        "double",
        floor_to_threshold("x", [0.12, 0.08]),
    )
    assert actual == [None, None, 0.08, 0.12, 0.12]


def test_cap_preserves_nulls(spark):
    assert column(spark, [None, 1, 9], "int", cap(col("x"), 4)) == [None, 1, 4]


def test_strip_trims_ascii_and_unicode_whitespace(spark):
    padded = ["\t a b\r\n", "\N{NO-BREAK SPACE}é\N{IDEOGRAPHIC SPACE}", " ", None]
    assert column(spark, padded, "string", strip("x")) == ["a b", "é", "", None]


def test_words_respect_unicode_boundaries(spark):
    assert column(spark, ["Don't 'ring' café ref_7 No.12"], "string", words("x")) == [
        ["don't", "ring", "no", "12"]
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, as_if_large, skewed_facts, how):
    dimension = spark.range(4000).selectExpr("id AS key", "id * 2 AS double_key")
    salted = lookup(skewed_facts, dimension, "key", how)
    unsalted = skewed_facts.join(dimension, "key", how)
    assert salted.toArrow().sort_by("id").equals(unsalted.toArrow().sort_by("id"))


def test_lookup_mitigates_hot_and_null_key_skew_without_aqe(
    spark, as_if_large, skewed_facts
):
    dimension = spark.range(4000).selectExpr("id AS key", "id * 2 AS double_key")
    assert hot_keys(skewed_facts, "key") == [7]
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            largest_partition_share(skewed_facts.join(dimension, "key", "left")) > 1 / 3
        )
        assert largest_partition_share(lookup(skewed_facts, dimension, "key")) < 1 / 4


def test_lookup_with_small_fact_table_avoids_shuffling_large_dimension(spark):
    facts = spark.range(5).selectExpr("id * 1000000 AS key")
    dimension = spark.range(3_000_000).selectExpr("id AS key", "-id AS negated")
    joined = lookup(facts, dimension, "key")
    assert [row["negated"] for row in collect_records(joined, "key")] == [
        0,
        -1_000_000,
        -2_000_000,
        None,
        None,
    ]
    assert (
        "LeftSemi, BuildRight" in joined._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("size", [0, 3, 500])
def test_translate_is_consistent_across_lookup_map_sizes(spark, size):
    squares = LookupMap(
        col("id").cast("string"), {str(i): i**2 for i in range(size)}, "int", -1
    )
    translated = collect_records(translate(spark.range(600), {"square": squares}), "id")
    assert translated == [
        {"id": i, "square": i**2 if i < size else -1} for i in range(600)
    ]


def test_count_by_key_avoids_fan_out_on_duplicate_keys(spark):
    left, right = (
        spark.sql(f"SELECT explode(array({keys})) AS key")
        for keys in ("1, 1, 2", "1, 1, 1, 3")
    )
    counts = collect_records(count_by_key("key", left=left, right=right), "key")
    assert [tuple(row.values()) for row in counts] == [(1, 2, 3), (2, 1, 0), (3, 0, 1)]


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_accumulate_across_partitions(spark, as_if_large, descending):
    rng = random.Random(3)
    groups = [
        rng.choice(["hot", "hot", "hot", None, f"rare{i % 40}"]) for i in range(2000)
    ]
    pdf = pd.DataFrame(
        {
            "team": groups,
            "turn": range(2000),
            "points": [rng.randrange(9) for _ in groups],
        }
    )
    totals = running_totals(
        spark.createDataFrame(pdf),
        ["team"],
        ["turn"],
        ["points"],
        descending,
        previous=["turn"],
    )

    sorted_groups = pdf.sort_values("turn", ascending=not descending).groupby(
        "team", dropna=False
    )
    pdf["running_points"] = sorted_groups["points"].cumsum()
    pdf["total_points"] = sorted_groups["points"].transform("sum")
    pdf["previous_turn"] = sorted_groups["turn"].shift().astype("Int64")
    assert_same_rows(totals, spark.createDataFrame(pdf))


def test_running_totals_distribute_single_group_across_partitions(spark, as_if_large):
    single_group_df = spark.range(40_000).selectExpr(
        "'only' AS team", "id", "1L AS points"
    )
    totals = running_totals(single_group_df, ["team"], ["id"], ["points"])
    assert largest_partition_share(totals.where("running_points = id + 1")) < 1 / 4


def test_exact_quantiles_match_numpy_interpolation(spark, as_if_large):
    values = np.random.default_rng(5).normal(1e6, 3, 1001).round(1)
    histogram = quantiles.histogram(
        spark.createDataFrame(pd.DataFrame({"x": [*values, None]})), "x"
    )
    percentiles = [0, Fraction(5, 2), 33, 50, 99, 100]
    stats = histogram.agg(
        *map(quantiles.quantile, percentiles), quantiles.standard_deviation(sample=True)
    ).first()
    expected = [
        *np.percentile(values, [float(percentile) for percentile in percentiles]),
        values.std(ddof=1),
    ]
    assert list(stats) == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize("size", [12_000, 48_000])
def test_lookup_partition_size_stays_bounded_as_fact_table_grows(
    spark, as_if_large, monkeypatch, size
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 1000, raising=False)
    facts = spark.range(0, size, 1, 4).selectExpr("id", "nullif(id div 2, 7) AS key")
    dimension = spark.range(0, size, 3).selectExpr("id AS key", "-id AS value")
    joined = (
        lookup(facts, dimension, "key", keys_from=facts)
        .withColumn("task", spark_partition_id())
        .toArrow()
    )
    assert max(Counter(joined["task"].to_pylist()).values()) < 1300
    assert_same_rows(joined.drop("task"), facts.join(dimension, "key", "left"))
