"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, posexplode

from boomerang.llm.frames import stage
from boomerang.operators.joins import lookup


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component, given (`left`, `right`) edges.

    Each step preserves the components and never increases the edge count. Steps use a pre-aggregated minimum and
    a salted join to avoid skew from high-degree nodes. Long chains halve in length with each iteration.
    """
    directed_df = pairs_df.filter("left != right").selectExpr(
        "greatest(left, right) AS high", "least(left, right) AS low"
    )
    edges_df = stage(directed_df.distinct())
    while not _is_forest_of_stars(edges_df):
        edges_df = stage(_small_star(stage(_large_star(edges_df))))
    return edges_df.selectExpr("high AS node", "low AS root")


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined_df = lookup(
        edges_df, _min_neighbours(edges_df).withColumnRenamed("high", "low"), "low"
    )
    return joined_df.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined_df = lookup(edges_df, _min_neighbours(edges_df), "high")
    return joined_df.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_forest_of_stars(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has exactly one edge."""
    endpoints_df = edges_df.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    return (
        endpoints_df.groupBy("node")
        .agg(expr("max(is_high) = 1 AND count(*) > 1 AS inner"))
        .filter("inner")
        .isEmpty()
    )
