"""Duplicate order id detection and reconciliation of order ids between tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from boomerang.operators.joins import count_by_key, lookup
from boomerang.operators.reports import explode_rows, with_empty_groups
from boomerang.session import materialize

# Maximum size, in 64-bit words, of the Bloom filter on duplicate keys. Each key sets one hashed bit.
FILTER_WORDS = 1 << 19


def repeated_rows(df: DataFrame, key: str = "order_id") -> DataFrame:
    """Return rows whose key occurs more than once, such as duplicate orders or orders from repeat customers.

    A bounded-size Bloom filter drops most other rows first, so the exact join does not have to shuffle them.
    """
    duplicate_keys = materialize(
        df.groupBy(key).count().filter("count > 1").select(key)
    )
    word_index = pmod(shiftright(xxhash64(key), 6), lit(FILTER_WORDS))
    bit_index = f"int(xxhash64({key}) & 63)"
    bloom_filter = duplicate_keys.groupBy(word_index.alias("_word")).agg(
        expr(f"bit_or(shiftleft(1L, {bit_index})) AS _bits")
    )
    is_bit_set = (word_index == col("_word")) & expr(f"bit_get(_bits, {bit_index}) = 1")
    return lookup(
        df.join(broadcast(bloom_filter), is_bit_set, "left_semi"),
        duplicate_keys,
        key,
        "left_semi",
        keys_from=df,
    )


def example_copies(copies: DataFrame, id_count: int = 5) -> DataFrame:
    """Filter the output of `repeated_rows` to the first `id_count` order ids."""
    example_ids = (
        copies.select("order_id").distinct().orderBy("order_id").take(id_count)
    )
    return copies.filter(col("order_id").isin([row.order_id for row in example_ids]))


def duplicate_counts_by_source(copies: DataFrame) -> DataFrame:
    """Count rows and distinct ids in the output of `repeated_rows`, per source and in total."""
    groupings = [
        {"is_total": False, "source": col("source")},
        {"is_total": True, "source": "all"},
    ]
    rows = with_empty_groups(
        explode_rows(copies, groupings, keep=["order_id"]),
        is_total=[True],
        source=["all"],
    )
    return rows.groupBy("is_total", "source").agg(
        count("order_id").alias("repeated_rows"),
        count_distinct("order_id").alias("repeated_ids"),
    )


def find_duplicate_conflicts(copies: DataFrame) -> DataFrame:
    """List the sources and conflicting columns for each order id in the output of `repeated_rows`.

    A column conflicts if its min and max differ or only some values are null. This avoids pairwise comparison.
    """
    compare_cols = [
        name for name in copies.columns if name not in ("order_id", "source")
    ]
    conflicts_sql = ", ".join(
        f"if(min({name}) != max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        for name in compare_cols
    )
    order_stats = copies.groupBy("order_id").agg(
        count("*").alias("copies"),
        expr("array_join(sort_array(collect_set(source)), ',') AS sources"),
        expr(f"array_compact(array({conflicts_sql})) AS differing"),
        expr("NOT min(order_value_inr) <=> max(order_value_inr) AS value_conflict"),
        expr("NOT min(returned) <=> max(returned) AS label_conflict"),
    )
    return order_stats.selectExpr(
        "order_id",
        "copies",
        "sources",
        "array_join(differing, ',') AS differing_columns",
        "size(differing) AS differing_count",
        "value_conflict",
        "label_conflict",
    )


def summarize_conflicts(conflicts: DataFrame) -> DataFrame:
    """Aggregate the output of `find_duplicate_conflicts` into one summary row."""
    return conflicts.selectExpr(
        "count(*) AS repeated_ids",
        "count_if(value_conflict) AS value_conflicts",
        "count_if(label_conflict) AS label_conflicts",
        "count_if(differing_count > 0) AS any_difference",
        "count_if(differing_count = 0) AS identical_copies",
    )


def unmatched_orders(orders: DataFrame, scores: DataFrame) -> DataFrame:
    """Return the order ids whose row counts differ between `orders` and `scores`."""
    counts = count_by_key("order_id", order_rows=orders, score_rows=scores)
    reason_sql = "CASE WHEN score_rows = 0 THEN 'not_scored' WHEN order_rows = 0 THEN 'no_order' ELSE 'count_differs' END"
    return counts.filter("order_rows != score_rows").withColumn(
        "problem", expr(reason_sql)
    )
