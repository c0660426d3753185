"""Helpers for embedding Python values as literals in a query plan."""

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def literal(value: Any, data_type: str) -> Column:
    """Convert an arbitrarily nested list or dict to a literal of the given array, map or struct type.

    The optimizer constant-folds the JSON parsing, so nothing is parsed per row.
    """
    return from_json(
        lit(json.dumps(value, default=str)), data_type, {"mode": "FAILFAST"}
    )


def literal_table(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it needs no Python worker."""
    return spark.range(0, 1, 1, 1).select(
        inline(literal(list(rows), f"array<struct<{schema}>>"))
    )
