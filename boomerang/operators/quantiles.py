"""Exact quantiles and ranks from a distributed histogram, plus sketch-based approximate quantiles.

Spark's built-in `percentile` holds all distinct values of a group in a single task's memory.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, percentile_approx

from boomerang.operators.ordered import running_totals
from boomerang.operators.reports import explode_rows

# Bounds the sketch's rank error to 1/10,000 of the row count.
SKETCH_ACCURACY = 10_000


def histogram(df: DataFrame, value: Column | str, by: Sequence[str] = ()) -> DataFrame:
    """Build a histogram with one row per group and distinct `value`, as input for this module's aggregates.

    `row_count` is the number of rows with that value. `value_count` is the same but 0 for null, so
    all-null groups still appear. Running totals are included for `value_count` and `value_sum`.
    """
    counts = (
        df.withColumn("value", col(value) if isinstance(value, str) else value)
        .groupBy(*by, "value")
        .agg(F.count("*").alias("row_count"), F.count("value").alias("value_count"))
        .withColumn("value_sum", expr("double(value) * value_count"))
    )
    return running_totals(counts, by, ["value"], ["value_count", "value_sum"])


def quantile(
    percent: int | Fraction, value: str = "value", count: str = "value_count"
) -> Column:
    """Aggregate an ascending histogram to its linearly interpolated percentile.

    The position `percent / 100 * (n - 1)` uses integer arithmetic, so it is exact for any n.
    """
    fraction = Fraction(percent) / 100
    scaled_pos = f"(total_{count} - 1) * {fraction.numerator}"
    lower, upper = (
        f"min(if(running_{count} > ({scaled_pos} + {offset}) div {fraction.denominator}, double({value}), NULL))"
        for offset in (0, fraction.denominator - 1)
    )
    return expr(
        f"{lower} + ({upper} - {lower}) * (max({scaled_pos} % {fraction.denominator}) / {fraction.denominator})"
    )


def mean() -> Column:
    """Aggregate a histogram to its mean."""
    return expr("try_divide(sum(value_sum), sum(value_count))")


def standard_deviation(sample: bool) -> Column:
    """Aggregate a histogram to its sample or population standard deviation."""
    sum_of_squares = "sum(value_count * pow(value - try_divide(total_value_sum, total_value_count), 2))"
    return expr(f"sqrt(try_divide({sum_of_squares}, sum(value_count) - {int(sample)}))")


def average_rank(count: str = "value_count") -> Column:
    """Return the 1-based rank of a histogram row's value, assigning ties their average rank."""
    return expr(f"running_{count} - ({count} - 1) / 2")


def sketch_quantiles(
    df: DataFrame, columns: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Compute approximate percentiles of several columns in one pass with bounded memory. Nulls are ignored."""
    probabilities = [percent / 100 for percent in percents]
    sketches = df.agg(
        *(F.count(name).alias(f"{name}_count") for name in columns),
        *(
            percentile_approx(
                col(name).cast("double"), probabilities, SKETCH_ACCURACY
            ).alias(name)
            for name in columns
        ),
    )
    return explode_rows(
        sketches,
        (
            {
                "column_name": name,
                "quantile_pct": percent,
                "value_count": col(f"{name}_count"),
                "estimate": get(name, index),
            }
            for name in columns
            for index, percent in enumerate(percents)
        ),
    )
