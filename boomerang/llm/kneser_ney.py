"""Per-language interpolated modified Kneser-Ney models over UTF-8 bytes, trained in Spark.

Byte n-grams work for any script without a tokenizer. They also limit memorization when a model scores its own
training corpus: with word n-grams, a clean but heavily duplicated document would score like repetitive text.

Given a context's backoff weight b and a gain g that is 0 for unseen n-grams (Chen and Goodman, 1998):

    log p(byte | context) = log b(context) + g(context, byte) + log p(byte | shorter context)

A text's log-probability is therefore a sum of stored weights, which can be looked up independently in any order.
"""

from dataclasses import dataclass
from functools import cached_property, partial
from math import log

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    exp,
    expr,
    floor,
    inline,
    lit,
    log2,
    octet_length,
    sha2,
    shiftright,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from boomerang.errors import ModelError
from boomerang.llm import arrays
from boomerang.llm.frames import (
    language,
    split_by_bloom_filter,
    stage,
    text_udf,
    unpack_row,
    pack_row,
)
from boomerang.llm.ngrams import count_ngrams
from boomerang.operators.joins import lookup
from boomerang.operators.reports import union_all

# Start- and end-of-text markers. These bytes never occur in valid UTF-8.
BEGIN, END = 0xFF, 0xFE
# An n-gram's bytes plus a leading 1 bit must fit in 64 bits.
MAX_ORDER = 7
# Weights are stored as integer multiples of this unit (in nats), so sums do not depend on addition order.
FIXED_POINT_UNIT = 2.0**-32
SHARD_ENTRIES = 1 << 11
# Each task caches the total weights of up to 2 ** RECENT_BITS n-grams, so most lookups skip the binary search.
RECENT_BITS = 19

MISSING_ENTRIES_TYPE = "array<struct<hash: long, uses: long>>"


@dataclass(frozen=True)
class KneserNeyModel:
    """A Kneser-Ney model whose `shards` table stores sorted arrays of `hashes` and their `weights`.

    A shard's `tier` is floor(log2) of the corpus frequency of each of its entries.
    """

    order: int
    shards: DataFrame
    max_broadcast_entries: int = 4_000_000

    def score(self, docs: DataFrame) -> DataFrame:
        """Add the per-byte `perplexity` of each full text under the model for its `lang`.

        The most frequent tiers are broadcast, up to `max_broadcast_entries` entries of 16 bytes each. For larger
        models, the few broadcast misses are joined against the remaining entries, giving identical results.

        Null text is treated as empty, so only the end marker is predicted. A null language is treated as `und`,
        and an unseen language has perplexity 256.
        """
        broadcast_entries, rare_entries = self._split
        weight_sum_udf = text_udf(_WeightSums(self.order, broadcast_entries), "long")
        df = docs.select(pack_row(), "text", xxhash64(language()).alias("salt"))
        df = (
            df.withColumn("rare_sum", lit(0))
            if rare_entries is None
            else self._with_rare_sum(df)
        )
        total_weight = weight_sum_udf("text", "salt") + coalesce("rare_sum", lit(0))
        n_symbols = coalesce(octet_length("text"), lit(0)) + 1
        return unpack_row(
            df,
            exp(log(256) - FIXED_POINT_UNIT * total_weight / n_symbols).alias(
                "perplexity"
            ),
        )

    @cached_property
    def _split(self) -> tuple[Broadcast, DataFrame | None]:
        """Return the top tiers as broadcast arrays sorted by hash, and a DataFrame of the other entries or None."""
        tier_sizes = self.shards.groupBy("tier").agg(F.sum(F.size("hashes"))).collect()
        budget = self.max_broadcast_entries
        is_common = lit(True)
        for tier, size in sorted(tier_sizes, reverse=True):
            if (budget := budget - size) < 0:
                is_common = col("tier") > tier
                break
        shards = self.shards.filter(is_common).toArrow()
        hashes, weights = (
            shards[name].combine_chunks().flatten().to_numpy()
            for name in ("hashes", "weights")
        )
        sort_indices = np.argsort(hashes, kind="stable")
        # Append a sentinel so that searchsorted never returns an out-of-bounds index.
        common = np.append(hashes[sort_indices], np.iinfo(np.int64).max), np.append(
            weights[sort_indices], 0
        )
        rare = (
            self.shards.filter(~is_common)
            .select(inline(arrays_zip("hashes", "weights")))
            .toDF("hash", "weight")
        )
        return self.shards.sparkSession.sparkContext.broadcast(common), (
            stage(rare) if budget < 0 else None
        )

    def _with_rare_sum(self, df: DataFrame) -> DataFrame:
        common, rare = self._split
        missing_udf = text_udf(
            partial(_missing_entries, order=self.order, model=common),
            MISSING_ENTRIES_TYPE,
        )
        df = df.withColumn("content", unhex(sha2(concat_ws(" ", "salt", "text"), 224)))
        missing = stage(
            df.select("content", inline(missing_udf("text", "salt"))).distinct()
        )
        sums = (
            lookup(missing, rare, "hash", "inner")
            .groupBy("content")
            .agg(expr("sum(uses * weight) AS rare_sum"))
        )
        return lookup(df, stage(sums), "content")


def fit_kneser_ney(docs: DataFrame, order: int = 4) -> KneserNeyModel:
    """Fit a model per `lang` on the full `text` of every document.

    No n-grams are pruned. Texts are deduplicated within each language to avoid memorizing duplicates.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ModelError(f"The order must be from 1 to {MAX_ORDER}.")
    counts = count_ngrams(_training_texts(docs), lambda texts: _ngrams(texts, order)[0])
    counts = counts.selectExpr(
        "xxhash64(lang) AS salt", f"{order} AS order", "gram", "count", "count AS uses"
    )
    weights = _weights(_apply_discounts(_continuation_counts(counts, order)))

    entry_hash = arrow_udf(_hash_column, "long")("key", "salt").alias("hash")
    weight = F.round(col("weight") / FIXED_POINT_UNIT).cast("long")
    tier = floor(log2("uses"))
    entries = stage(
        weights.select(entry_hash, weight.alias("weight"), tier.alias("tier"))
    )
    # Safe to broadcast: there are at most 64 tiers.
    with_tier_counts = entries.join(broadcast(entries.groupBy("tier").count()), "tier")
    shards = with_tier_counts.groupBy(
        "tier", expr(f"pmod(hash, count div {SHARD_ENTRIES} + 1)")
    ).agg(sort_array(collect_list(struct("hash", "weight"))).alias("entries"))
    shard_arrays = shards.selectExpr(
        "tier", "entries.hash AS hashes", "entries.weight AS weights"
    )
    return KneserNeyModel(order, stage(shard_arrays))


def _training_texts(docs: DataFrame) -> DataFrame:
    """Deduplicate texts within each language. Texts whose hash is known to be unique skip the shuffle."""
    texts = docs.select(
        language().alias("lang"), coalesce("text", lit("")).alias("text")
    )
    hashed = texts.withColumn("content", xxhash64("lang", "text"))
    candidates, unique = split_by_bloom_filter(
        hashed,
        stage(hashed.groupBy("content").count().filter("count > 1")),
        ["content"],
    )
    return unique.unionByName(candidates.distinct())


def _continuation_counts(counts: DataFrame, order: int) -> DataFrame:
    """Add lower-order n-grams, counted by distinct preceding bytes. N-grams at the start of a text keep raw counts."""
    levels = [counts]
    for lower_order in range(order - 1, 0, -1):
        by_suffix = levels[-1].groupBy(
            "salt", (col("gram") % 256**lower_order).alias("gram")
        )
        count_expr = expr(
            f"sum(if(gram div {256 ** (lower_order - 1)} % 256 = {BEGIN}, count, 1)) AS count"
        )
        levels.append(
            by_suffix.agg(
                lit(lower_order).alias("order"), count_expr, F.sum("uses").alias("uses")
            )
        )
    return stage(union_all(levels).withColumn("table", xxhash64("salt", "order")))


def _apply_discounts(counts: DataFrame) -> DataFrame:
    """Compute each n-gram's discounted probability (`share`) and its context's `backoff` weight.

    A context has at most 256 rows, which bounds the window partition size.
    """
    histogram = counts.groupBy("table").agg(
        *(count_if(col("count") == k).alias(f"n{k}") for k in range(1, 5))
    )
    discounts = []
    for k in (1, 2, 3):
        estimate = expr(
            f"{k} - {k + 1} * try_divide(n1, n1 + 2 * n2) * try_divide(n{k + 1}, n{k})"
        )
        # Fall back to k / 2 when too few rare n-grams leave the estimate undefined or out of range.
        discounts.append(
            when((estimate > 0) & (estimate < k), estimate).otherwise(k / 2)
        )
    context_window = Window.partitionBy("table", shiftright("gram", 8))
    discount = expr("discounts[least(count, 3) - 1]")
    context_total = F.sum("count").over(context_window)
    return stage(
        lookup(
            counts,
            stage(histogram.select("table", array(*discounts).alias("discounts"))),
            "table",
        ).select(
            "salt",
            "order",
            "uses",
            expr("shiftleft(1L, 8 * order) + gram").alias("key"),
            ((col("count") - discount) / context_total).alias("share"),
            (F.sum(discount).over(context_window) / context_total).alias("backoff"),
        )
    )


def _weights(ngrams: DataFrame) -> DataFrame:
    """Compute n-gram gains and context log-backoff weights.

    An n-gram's `key` is a 1 bit followed by its bytes. Context keys use the same encoding, negated.
    """
    suffix_key = "shiftleft(1L, 8 * level) + key % shiftleft(1L, 8 * level)"
    suffixes = ngrams.selectExpr(
        "salt", "key", "uses", "explode(sequence(1, order)) AS level"
    )
    suffixes = suffixes.withColumn("suffix", expr(f"salt ^ ({suffix_key})"))
    steps = lookup(
        suffixes,
        ngrams.selectExpr("salt ^ key AS suffix", "share", "backoff"),
        "suffix",
        "inner",
    )
    sorted_steps = expr(
        "sort_array(collect_list(struct(level, share, backoff))) AS steps"
    )
    chains = steps.groupBy("salt", "key", "uses").agg(sorted_steps)
    p_lower = "aggregate(slice(steps, 1, size(steps) - 1), 1D / 256, (p, step) -> step.share + step.backoff * p)"
    last = "element_at(steps, -1)"
    gains = chains.selectExpr(
        "salt",
        "key",
        "uses",
        f"log1p({last}.share / ({last}.backoff * {p_lower})) AS weight",
    )
    by_context = ngrams.groupBy("salt", (-shiftright("key", 8)).alias("key"))
    return gains.unionByName(
        by_context.agg(
            F.sum("uses").alias("uses"), F.log(F.max("backoff")).alias("weight")
        )
    )


def _ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each byte and end marker, packed as integers, along with the row offsets."""
    prefix = bytes([BEGIN] * (order - 1))
    suffix = bytes([END])
    padded = [
        prefix + (text or b"") + suffix for text in texts.cast(pa.binary()).to_pylist()
    ]
    buffer = bytes(8 - order) + b"".join(padded)
    starts, offsets = arrays.window_starts(
        arrays.lengths_to_offsets([len(text) for text in padded]), order
    )
    int64_windows = np.ndarray(len(buffer) - 7, ">i8", buffer, strides=(1,))
    return (int64_windows & (256**order - 1))[starts], offsets


def _entry_hashes(keys: np.ndarray, salts: np.ndarray) -> np.ndarray:
    return arrays.mix64((keys ^ salts).view(np.uint64)).view(np.int64)


def _hash_column(keys: pa.Array, salts: pa.Array) -> pa.Array:
    return pa.array(_entry_hashes(keys.to_numpy(), salts.to_numpy()))


def _suffix_and_context_hashes(
    ngrams: np.ndarray, salts: np.ndarray, order: int
) -> list[np.ndarray]:
    """Return the hashes of every n-gram suffix and of each suffix's context."""
    keys = [(ngrams & (256**level - 1)) + 256**level for level in range(1, order + 1)]
    return [
        _entry_hashes(entry_key, salts)
        for key in keys
        for entry_key in (key, -(key >> 8))
    ]


@dataclass
class _WeightSums:
    """Callable that sums each text's weights from the broadcast arrays."""

    order: int
    model: Broadcast

    def __call__(self, texts: pa.Array, salts: pa.Array) -> pa.Array:
        ngrams, offsets = _ngrams(texts, self.order)
        salts = np.repeat(salts.to_numpy(), np.diff(offsets))
        tags = _entry_hashes(ngrams, salts)
        slots = tags >> (64 - RECENT_BITS)
        cached = self._recent.take(slots, axis=0)
        misses = np.flatnonzero(cached[:, 0] != tags)
        self._recent[slots[misses]] = cached[misses] = np.column_stack(
            [tags[misses], self._search(ngrams[misses], salts[misses])]
        )
        return pa.array(arrays.sum_per_row(cached[:, 1], offsets))

    @cached_property
    def _recent(self) -> np.ndarray:
        """Direct-mapped cache that stores the hash and total weight of the latest n-gram in each slot."""
        return np.zeros((1 << RECENT_BITS, 2), np.int64)

    def _search(self, ngrams: np.ndarray, salts: np.ndarray) -> np.ndarray:
        (hashes, weights), totals = self.model.value, np.zeros(len(ngrams), np.int64)
        for queries in _suffix_and_context_hashes(ngrams, salts, self.order):
            indices = np.searchsorted(hashes, queries)
            totals += np.where(hashes[indices] == queries, weights[indices], 0)
        return totals


def _missing_entries(
    texts: pa.Array, salts: pa.Array, order: int, model: Broadcast
) -> pa.Array:
    """Return each text's entry hashes that are missing from the broadcast arrays, with their occurrence counts."""
    (ngrams, offsets), (broadcast_hashes, _) = _ngrams(texts, order), model.value
    queries = np.stack(
        _suffix_and_context_hashes(
            ngrams, salts.to_numpy()[arrays.row_indices(offsets)], order
        ),
        axis=1,
    ).ravel()
    is_missing = broadcast_hashes[np.searchsorted(broadcast_hashes, queries)] != queries
    row_misses = np.split(
        queries[is_missing],
        np.cumsum(arrays.count_per_row(is_missing, 2 * order * offsets))[:-1],
    )
    hashes, counts = zip(*(np.unique(row, return_counts=True) for row in row_misses))
    structs = arrays.as_structs(
        hash=np.concatenate(hashes), uses=np.concatenate(counts)
    )
    return arrays.as_lists(
        structs, arrays.lengths_to_offsets([len(row) for row in hashes])
    )
