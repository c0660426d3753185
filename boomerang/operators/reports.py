"""Helpers for reshaping aggregates into report tables without joining to grids or totals."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, explode, inline, lit, row_number, struct

from boomerang.functions.times import month_label


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(label: str = "dataset", /, **dfs: DataFrame) -> DataFrame:
    """Union DataFrames, recording the name of each row's source in the `label` column."""
    return union_all(df.select(lit(name).alias(label), "*") for name, df in dfs.items())


def expand_grid(df: DataFrame, /, **dimensions: Iterable) -> DataFrame:
    """Repeat every row for each combination of the given values, adding one column per dimension."""
    for name, values in dimensions.items():
        df = df.withColumn(name, explode(lit(list(values))))
    return df


def explode_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, Any]], keep: Sequence[str] = ()
) -> DataFrame:
    """Explode each row into one row per spec, where a spec maps column names to expressions or literals."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in spec.items()))
        for spec in row_specs
    ]
    return df.select(*keep, inline(array(*structs)))


def with_empty_groups(df: DataFrame, /, **dimensions: Iterable) -> DataFrame:
    """Add a placeholder row for each combination of the given values, with all other columns null.

    Aggregates ignore nulls, so grouping by these columns returns every combination, including those
    with no data. Count rows by a column rather than `*` to exclude the placeholders.
    """
    return union_all(
        [df, expand_grid(df.sparkSession.range(0, 1, 1, 1).select(), **dimensions)]
    )


def with_monthly_and_pooled_periods(df: DataFrame) -> DataFrame:
    """Emit each row twice: once with `period` set to its month and once with `period` set to `pooled`."""
    return df.withColumn("period", explode(array(month_label(), lit("pooled"))))


def coalesce_report(aggregated_df: DataFrame) -> DataFrame:
    """Coalesce an aggregate whose row count is bounded by parameters or the calendar, not by data volume.

    The partial aggregation stays distributed. The small result ends up in a single partition, so
    computing ranks and totals on it needs no further shuffle.
    """
    return aggregated_df.coalesce(1)


def position(*order: Column | str, within: Sequence[str] = ()) -> Column:
    """Return the 1-based row number of each report row in the given order."""
    return row_number().over(Window.partitionBy(*within).orderBy(*order))


def window_aggregate(agg_expr: Column, within: Sequence[str] = ()) -> Column:
    """Evaluate an aggregate over a window of report rows partitioned by `within`."""
    return agg_expr.over(Window.partitionBy(*within))


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `limit` rows of each group, with their row number in `rank_col`.

    Spark applies the limit in each input task before the shuffle, so a large group is never sent whole to one task.
    """
    return df.withColumn(rank_col, position(*order, within=by)).filter(
        col(rank_col) <= limit
    )


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns so that predicate pushdown cannot inline their expressions into downstream filters."""
    return explode_rows(df, [columns], keep=["*"])
