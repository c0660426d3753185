"""Rounding, binning and strict number parsing."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    length,
    lit,
    regexp_extract,
    replace,
    rint,
    rtrim,
    try_divide,
    when,
)

DECIMAL_PATTERN = r"\A\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def round_half_even(value: Column, decimals: int) -> Column:
    """Round as NumPy and pandas do: scale, round to the nearest integer with ties to even, then scale back.

    Spark's `round` and `bround` use the decimal representation of a double and break some ties differently.
    Values too large to have that many decimal places are returned unchanged, since scaling could overflow.
    """
    scale = 10.0**decimals
    return when(F.abs(value) < 2**52 / scale, rint(value * scale) / scale).otherwise(
        value
    )


def ratio(
    numerator: Column | str, denominator: Column | str, if_empty: float | None = None
) -> Column:
    """Return `numerator / denominator`, or `if_empty` if the denominator is zero or either operand is null."""
    quotient = try_divide(numerator, denominator)
    return quotient if if_empty is None else coalesce(quotient, lit(float(if_empty)))


def deterministic_sum(value: Column | str) -> Column:
    """Sum doubles as decimals so the result is bit-identical in any row order. Intended for small inputs."""
    column = col(value) if isinstance(value, str) else value
    return F.sum(column.cast("decimal(38, 14)")).cast("double")


def cap(value: Column, upper: float) -> Column:
    """Clip a value to an upper bound. Unlike `least`, this preserves nulls."""
    return when(value > upper, upper).otherwise(value)


def band_low(value: Column, edges: Sequence[float]) -> Column:
    """Return the lower edge of the right-closed bin `(low, high]` containing the value, or null if out of range."""
    lower_edge = when(value <= edges[0], None)
    for low, high in pairwise(edges):
        lower_edge = lower_edge.when(value <= high, low)
    return lower_edge


def floor_to_threshold(column: str, thresholds: Sequence[float]) -> Column:
    """Return the highest threshold at or below the column's value, or null if there is none."""
    bounds = [
        "CAST(NULL AS double)",
        *(sql_double(threshold) for threshold in sorted(set(thresholds))),
    ]
    when_clauses = " ".join(
        f"WHEN {column} < {upper} THEN {lower}" for lower, upper in pairwise(bounds)
    )
    return expr(f"CASE {when_clauses} WHEN {column} IS NOT NULL THEN {bounds[-1]} END")


def sql_double(value: float) -> str:
    """Format a value as an exact SQL double literal. A bare `0.12` would be parsed as a decimal."""
    return f"{float(value)!r}D"


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number as a double. Return null for anything else, such as `NaN`, `1e999` or `5d`."""
    number = text.try_cast("double")
    return when(text.rlike(DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_whole_number(text: Column) -> Column:
    """Parse a decimal number as an int.

    Returns null on overflow or for a nonzero fractional part, even one too small for a double to represent.
    """
    significant_digits = rtrim(
        replace(regexp_extract(text, "[0-9.]+", 0), lit(".")), lit("0")
    )
    integer_digits = regexp_extract(text, "(?=[0-9.])[0-9]*", 0)
    exponent = coalesce(
        regexp_extract(text, "[eE]([+-]?[0-9]+)", 1).try_cast("double"), lit(0)
    )
    is_integer = (significant_digits == "") | (
        length(significant_digits) <= length(integer_digits) + exponent
    )
    return when(
        text.rlike(r"\A[0-9]+\z") | is_integer, parse_number(text).try_cast("int")
    )
