"""Running totals over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    desc,
    first,
    lag,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from boomerang.operators.reports import union_all
from boomerang.session import materialize


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    measures: Sequence[str],
    descending: bool = False,
    previous: Sequence[str] = (),
) -> DataFrame:
    """Compute cumulative sums of `measures` per group, sorted by `order`, without moving a group to one task.

    `df` must be pre-aggregated to one row per distinct (`by`, `order`). For each measure M, the result
    adds `running_M`, which includes the current row, and the group total `total_M`. For each column C
    in `previous`, it adds `previous_C`, the value from the preceding row.

    A regular window sorts each group in a single task. Instead, the rows are range-partitioned into
    evenly sized slices regardless of group boundaries. An offset row with the totals of the preceding
    slices is prepended to each slice of a group, and the windows run per slice.
    """
    sort_keys = [desc(name) if descending else asc(name) for name in order]
    partitioned_df = df.repartitionByRange(*by, *sort_keys)
    if len(order) == 1:
        # Spark can radix sort on a single numeric key. The window's sort is comparison-based, which is slow
        # unless the rows are presorted.
        partitioned_df = partitioned_df.sortWithinPartitions(*sort_keys)
    # Range boundaries are sampled, so materialize the slices to ensure both consumers see the same ones.
    sliced_df = materialize(partitioned_df.withColumn("_slice", spark_partition_id()))
    offsets_df = _compute_slice_offsets(
        sliced_df, by, order, measures, descending, previous
    )

    slice_window = Window.partitionBy(*by, "_slice").orderBy(
        desc("_carried"), *sort_keys
    )
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Hash partitioning would give some tasks several slices and others none. Each slice was written as one file.
    combined_df = union_all([sliced_df, offsets_df]).repartitionById(
        max(len(sliced_df.inputFiles()), 1), "_slice"
    )
    totals_df = combined_df.select(
        *df.columns,
        "_carried",
        *(
            F.sum(name).over(running_window).alias(f"running_{name}")
            for name in measures
        ),
        *(
            first(f"total_{name}").over(running_window).alias(f"total_{name}")
            for name in measures
        ),
        *(lag(name).over(slice_window).alias(f"previous_{name}") for name in previous),
    )
    return totals_df.filter("_carried IS NULL").drop("_carried")


def _compute_slice_offsets(
    sliced_df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    measures: Sequence[str],
    descending: bool,
    previous: Sequence[str],
) -> DataFrame:
    """Return one row per group and slice, with the sums and last values of the group's preceding slices."""
    last_by = min_by if descending else max_by
    slice_totals = sliced_df.groupBy(*by, "_slice").agg(
        *(F.sum(name).alias(name) for name in measures),
        *(last_by(name, struct(*order)).alias(name) for name in previous),
    )
    group_window = Window.partitionBy(*by).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return slice_totals.select(
        *by,
        "_slice",
        lit(True).alias("_carried"),
        *(
            F.sum(name).over(unbounded_window).alias(f"total_{name}")
            for name in measures
        ),
        *(F.sum(name).over(preceding_window).alias(name) for name in measures),
        *(lag(name).over(group_window).alias(name) for name in previous),
    )
