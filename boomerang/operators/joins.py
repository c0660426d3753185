"""Skew-aware joins that stay balanced when one key accounts for a large share of the rows."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from boomerang.functions.literals import literal, literal_table
from boomerang.session import fits_broadcast, get_parallelism
from boomerang.settings import SEED

# A key is hot at about 10,000 rows or more. At most 1,000 keys are replicated, up to 1,024 times each.
HOT_KEY_SAMPLE = 0.01
HOT_KEY_MIN_SAMPLED = 100
MAX_HOT_KEYS = 1000
MAX_SALTS = 1024

# AQE coalesces small join partitions but only splits skewed ones, so large fact tables get more partitions
# than the session default.
ROWS_PER_TASK = 500_000

# Spark scans map literals linearly, so larger maps use a broadcast join instead.
MAX_INLINE_ENTRIES = 64


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join `facts` to `dimension` (usually one row per key) with a left, inner, left_semi or left_anti join.

    Spark broadcasts the dimension if it fits the session's broadcast threshold. If only the facts fit,
    as in a micro-batch, the dimension is first filtered with a semi join on their keys. Otherwise both
    sides are shuffled, and hot or null keys are salted across tasks. Hot keys are detected in `keys_from`,
    which can be any cheaper table with roughly the same keys as `facts`. A streaming DataFrame cannot be
    sized or sampled, so it is only salted if `keys_from` is a batch DataFrame.

    If `keys_from` is given, a batch shuffle join uses one partition per `ROWS_PER_TASK` rows of `keys_from`
    when that exceeds the session's parallelism.
    """
    is_countable = keys_from is not None and not facts.isStreaming
    keys_from = facts if keys_from is None else keys_from
    if keys_from.isStreaming or fits_broadcast(dimension):
        return facts.join(dimension, key, how)
    if not facts.isStreaming and fits_broadcast(facts):
        return facts.join(dimension.join(facts.select(key), key, "left_semi"), key, how)

    num_partitions = keys_from.count() // ROWS_PER_TASK if is_countable else 0
    num_salts = min(max(num_partitions, get_parallelism(facts.sparkSession)), MAX_SALTS)
    is_hot = col(key).isin(hot_keys(keys_from, key))
    # Salt by input partition ID, which is stable across retries and also spreads identical rows.
    fact_salt = when(
        is_hot | col(key).isNull(), spark_partition_id() % num_salts
    ).otherwise(0)
    dim_salt = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    salted_facts, salted_dim = facts.withColumn(
        "_salt", fact_salt
    ), dimension.withColumn("_salt", dim_salt)
    if num_partitions > get_parallelism(facts.sparkSession):
        salted_facts, salted_dim = (
            df.repartition(num_partitions, key, "_salt")
            for df in (salted_facts, salted_dim)
        )
    return salted_facts.join(salted_dim, [key, "_salt"], how).drop("_salt")


def hot_keys(df: DataFrame, key: str) -> list:
    """Return the most frequent keys in a sample. They only affect a join's partitioning, never its result."""
    counts = df.select(key).sample(HOT_KEY_SAMPLE, SEED).dropna().groupBy(key).count()
    frequent_keys = counts.filter(col("count") >= HOT_KEY_MIN_SAMPLED).orderBy(
        desc("count")
    )
    return [row[key] for row in frequent_keys.take(MAX_HOT_KEYS)]


def count_by_key(key: str, **dfs: DataFrame) -> DataFrame:
    """Count rows per key in each DataFrame, returning one count column per keyword argument.

    Replaces a full outer join with a single partially aggregated shuffle, so duplicate keys cannot fan out.
    """
    union_df = None
    for name, df in dfs.items():
        tagged_df = df.select(key, lit(1).alias(name))
        union_df = (
            tagged_df
            if union_df is None
            else union_df.unionByName(tagged_df, allowMissingColumns=True)
        )
    return union_df.groupBy(key).agg(*(count(name).alias(name) for name in dfs))


@dataclass(frozen=True)
class LookupMap:
    """A mapping from the string column `key` to values of `value_type`, with a `default` for unmatched keys."""

    key: Column
    values: Mapping[str, Any]
    value_type: str
    default: Any


def translate(df: DataFrame, lookup_maps: Mapping[str, LookupMap]) -> DataFrame:
    """Add one column per lookup map, without a shuffle.

    The maps come from models and reason statistics, whose size is validated on load.
    """
    columns = {}
    for name, lookup_map in lookup_maps.items():
        if len(lookup_map.values) <= MAX_INLINE_ENTRIES:
            mapped_value = literal(
                lookup_map.values, f"map<string, {lookup_map.value_type}>"
            )[lookup_map.key]
        else:
            entries = [
                {"_entry": key, name: value} for key, value in lookup_map.values.items()
            ]
            lookup_df = literal_table(
                df.sparkSession,
                entries,
                f"_entry string, {name} {lookup_map.value_type}",
            )
            df = df.join(
                broadcast(lookup_df), lookup_map.key == col("_entry"), "left"
            ).drop("_entry")
            mapped_value = col(name)
        columns[name] = coalesce(
            mapped_value,
            literal([lookup_map.default], f"array<{lookup_map.value_type}>")[0],
        )
    return df.withColumns(columns)
