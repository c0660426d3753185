"""Binned range joins, such as on date windows or thresholds, that avoid a nested loop join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    floor,
    greatest,
    isnan,
    least,
    lit,
    log,
    sequence,
)

from boomerang.errors import SchemaError
from boomerang.functions.literals import literal
from boomerang.operators.joins import lookup
from boomerang.session import materialize

# Bin widths are powers of this number, so a range spans at most BIN_RATIO + 1 bins.
BIN_RATIO = 8


def join_ranges(
    points: DataFrame,
    ranges: DataFrame,
    value: str,
    start: str = "start",
    end: str = "end",
) -> DataFrame:
    """Join each row of `points` to every range where `start` <= `value` < `end`.

    Values can be numbers, dates or timestamps. Ranges may overlap or repeat, and a null bound means unbounded.
    Null and NaN values never match. Either table can be large. Each range is exploded into a few bins of roughly
    its own width, each point is assigned one bin per width in use, and the two are joined on bin with hot bins
    salted. As a result, one very wide range does not increase the cost of matching the narrow ones.
    """
    common_columns = set(points.columns) & set(ranges.columns)
    if common_columns:
        raise SchemaError(
            f"Both the rows and the ranges have the columns {', '.join(sorted(common_columns))}."
        )
    point = _binning_value(points, value)
    min_value, max_value = (
        points.filter(F.abs(point) < 1e300).agg(F.min(point), F.max(point)).first()
    )
    min_value, max_value = min_value or 0.0, max_value or 0.0

    def clamp_and_shift(position: Column, default: float | None = None) -> Column:
        return (
            least(
                greatest(coalesce(position, lit(default)), lit(min_value)),
                lit(max_value),
            )
            - min_value
        )

    low = clamp_and_shift(_binning_value(ranges, start), min_value)
    high = clamp_and_shift(_binning_value(ranges, end), max_value)
    min_width = max((max_value - min_value) * 2.0**-50, 1e-300)
    bin_width = F.pow(
        float(BIN_RATIO),
        floor(log(float(BIN_RATIO), greatest(high - low, lit(min_width)))),
    )
    ranges_with_width = materialize(
        ranges.filter(low <= high).withColumn("_width", bin_width)
    )
    # Safe to collect: there are fewer than 20 bin widths between the minimum width and the full value span.
    bin_widths = [
        row["_width"] for row in ranges_with_width.select("_width").distinct().collect()
    ]

    def get_bin_index(position: Column) -> Column:
        return floor(position / col("_width"))

    def with_bin(df: DataFrame, bin_index: Column) -> DataFrame:
        binned_df = df.withColumn("_bin", bin_index).withColumn(
            "_bin", concat_ws(":", "_width", "_bin")
        )
        return binned_df.drop("_width")

    binned_points = with_bin(
        points.withColumn("_width", explode(literal(bin_widths, "array<double>"))),
        get_bin_index(clamp_and_shift(point)),
    )
    binned_ranges = with_bin(
        ranges_with_width, explode(sequence(get_bin_index(low), get_bin_index(high)))
    )
    candidate_pairs = lookup(
        binned_points.filter(point.isNotNull() & ~isnan(point)),
        binned_ranges,
        "_bin",
        "inner",
    )
    is_out_of_range = (col(value) < col(start)) | (col(value) >= col(end))
    return candidate_pairs.filter(~is_out_of_range.eqNullSafe(True)).drop("_bin")


def _binning_value(df: DataFrame, name: str) -> Column:
    """Map a column monotonically to a double. Used only for binning; the range filter compares the original columns."""
    if dict(df.dtypes)[name] in ("date", "timestamp_ntz"):
        epoch = lit("1970-01-01").cast("timestamp_ntz")
        return (
            (col(name).cast("timestamp_ntz") - epoch)
            .cast("decimal(20, 6)")
            .cast("double")
        )
    return col(name).cast("double")
