"""Delivery note samples and word frequencies by return outcome."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, explode, expr, inline

from boomerang.functions.text import words
from boomerang.operators.reports import coalesce_report, top_per_group
from boomerang.operators.sampling import sample_rows
from boomerang.session import spread
from boomerang.settings import SEED

# Common English words that carry no information about an order.
STOP_WORDS = (
    "the",
    "a",
    "an",
    "to",
    "in",
    "of",
    "and",
    "or",
    "for",
    "at",
    "by",
    "is",
    "on",
    "it",
    "with",
    "if",
)


def note_sample(orders: DataFrame, size: int = 30, seed: int = SEED) -> DataFrame:
    """Return a reproducible random sample of delivery notes per outcome."""
    notes = _filter_non_null_notes(orders).select(
        "returned", "order_id", "delivery_note"
    )
    return sample_rows(notes, size, ["returned"], seed).select(
        "returned", "sample_no", "order_id", "delivery_note"
    )


def ranked_words(orders: DataFrame, limit: int = 100) -> DataFrame:
    """Return the most frequent words per outcome, with their exact `occurrences` and `word_rank`."""
    counts = (
        _words(orders).groupBy("returned", "word").agg(count("*").alias("occurrences"))
    )
    return top_per_group(
        counts, ["returned"], [desc("occurrences"), "word"], limit, "word_rank"
    )


def top_words(word_ranks: DataFrame, orders: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top `limit` words per outcome from `ranked_words`, with their occurrences per 100 notes."""
    notes_per_outcome = (
        _filter_non_null_notes(orders)
        .groupBy("returned")
        .agg(count("*").alias("note_count"))
    )
    return (
        word_ranks.filter(col("word_rank") <= limit)
        .join(notes_per_outcome, "returned")
        .selectExpr(
            "returned",
            "word_rank",
            "word",
            "occurrences",
            "100 * occurrences / note_count AS per_100_notes",
        )
    )


def content_words(
    word_ranks: DataFrame, stop_words: Sequence[str] = STOP_WORDS, limit: int = 15
) -> DataFrame:
    """Return the top `limit` words from `ranked_words`, excluding stop words and pivoted by outcome."""
    filtered_words = coalesce_report(word_ranks).filter(~col("word").isin(*stop_words))
    top_content_words = top_per_group(
        filtered_words, ["returned"], ["word_rank"], limit, "word_rank"
    )
    return top_content_words.groupBy("word_rank").agg(
        *(
            expr(
                f"max({column}) FILTER (WHERE returned = {label}) AS {outcome}_{column}"
            )
            for outcome, label in (("returned", 1), ("not_returned", 0))
            for column in ("word", "occurrences")
        )
    )


def frequent_words(
    orders: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find words that make up at least `min_share` of an outcome's words, without counting the full vocabulary.

    Each task keeps a fixed-size frequent-items sketch, and only sketches are shuffled. Counts are accurate
    to within `max_error` times the total, and no word below `min_share - max_error` is reported.
    """
    # A sketch that tracks k words has an error below 3 / k of the total, which is half of `max_error` here.
    max_items_tracked = math.ceil(6 / max_error)
    top_k = math.ceil(1 / (min_share - max_error))
    sketches = (
        _words(orders)
        .groupBy("returned")
        .agg(
            expr(f"approx_top_k(word, {top_k}, {max_items_tracked}) AS top"),
            count("*").alias("total_words"),
        )
    )
    return (
        sketches.select("returned", inline("top"), "total_words")
        .filter(col("count") >= (min_share - max_error / 2) * col("total_words"))
        .withColumnsRenamed({"item": "word", "count": "estimated_occurrences"})
    )


def _filter_non_null_notes(orders: DataFrame) -> DataFrame:
    return orders.filter("delivery_note IS NOT NULL")


def _words(orders: DataFrame) -> DataFrame:
    notes = spread(_filter_non_null_notes(orders))
    return notes.select("returned", explode(words("delivery_note")).alias("word"))
