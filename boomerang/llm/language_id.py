"""Language identification with bit-sliced Bloom filters over letter n-grams.

Each language has a Bloom filter of all its n-grams. The filters share hash functions and each slot stores one
bit per language, so the bitwise AND of an n-gram's slots tests membership in all languages at once.

In a large corpus, quoted passages leak n-grams from every language into the other languages' filters. Each language
therefore has a second filter containing only its typical n-grams, and predictions combine the hit counts of both.
"""

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    desc,
    explode,
    expr,
    get,
    lit,
    shiftright,
)

from boomerang.errors import ModelError
from boomerang.llm import arrays
from boomerang.llm.frames import (
    UNDETERMINED_LANG,
    fields,
    text_udf,
    unpack_row,
    sanitized_text,
    pack_row,
)
from boomerang.llm.ngrams import count_ngrams

# Slot indices are the low bits of an n-gram's 64-bit hash after each of these right shifts.
SLOT_SHIFTS = (0, 17, 34)
MAX_SLOTS = 1 << 30
# Limits the false positive rate of the fullest filter to about 1 in 1,400.
SLOTS_PER_NGRAM = 32
MIN_SLOTS = 1 << 21
# An n-gram is typical of a language if its relative frequency is within this factor of the maximum across languages.
TYPICAL_FACTOR = 4
SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters for `languages`, ordered by descending training text size.

    The filters of all n-grams come first, followed by the filters of typical n-grams.
    Filter i is stored in bit i % 8 of the bytes in `planes[i // 8]`.
    """

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the predicted language (`lang_pred`) and `score` for each text."""
        (code_points, offsets), slot_mask = (
            _normalize_letters(texts),
            self.planes.shape[1] - 1,
        )
        n_filters = 2 * len(self.languages)
        hits = np.zeros((len(texts), n_filters))
        totals = np.zeros((len(texts), 1))
        for order in self.orders:
            ngram_hashes, ngram_offsets = _hash_ngrams(code_points, offsets, order)
            slots = [
                (ngram_hashes >> np.uint64(shift)).view(np.int64) & slot_mask
                for shift in SLOT_SHIFTS
            ]
            masks = (
                np.bitwise_and.reduce([plane[slot] for slot in slots])
                for plane in self.planes
            )
            hits += arrays.bit_counts(masks, ngram_offsets)[:, :n_filters]
            totals[:, 0] += np.diff(ngram_offsets)

        # Correct for false positives, which would otherwise favor fuller filters.
        hit_rates = (hits / np.maximum(totals, 1) - self.false_positive_rates) / (
            1 - self.false_positive_rates
        )
        hit_rates, typical_rates = np.hsplit(np.clip(hit_rates, 0, 1), 2)
        best_indices = np.where(
            np.diff(offsets) > 1,
            (hit_rates + typical_rates).argmax(axis=1),
            len(self.languages),
        )
        labels = pa.array([*self.languages, UNDETERMINED_LANG])
        scores = (
            hit_rates * (best_indices[:, None] == np.arange(len(self.languages)))
        ).sum(axis=1)
        return arrays.as_structs(lang_pred=labels.take(best_indices), score=scores)


def fit_language_filters(
    docs: DataFrame,
    orders: tuple[int, ...] = (2, 4),
    max_languages: int = 256,
    max_bytes: int = 1 << 28,
) -> LanguageFilters:
    """Fit Bloom filters on the full `text` of all documents with a non-null `lang`. Rows are not deduplicated.

    No n-grams are pruned: filters are sized for the language with the most distinct n-grams, using one byte per
    slot for every four languages. Exceeding `max_languages` or `max_bytes` raises `ModelError`, which bounds the
    broadcast size. If there is no training text, the only language is `und`.
    """

    def extract_ngrams(texts: pa.Array) -> np.ndarray:
        normalized = _normalize_letters(texts)
        return np.concatenate([_hash_ngrams(*normalized, order)[0] for order in orders])

    counts = count_ngrams(
        docs.filter("lang IS NOT NULL").select("lang", sanitized_text().alias("text")),
        extract_ngrams,
    )
    sizes = counts.groupBy("lang").agg(
        count("*").alias("n_grams"), F.sum("count").alias("total")
    )
    sorted_sizes = sizes.orderBy(desc("total"), "lang").take(max_languages + 1) or [
        (UNDETERMINED_LANG, 0, 1)
    ]
    languages, n_ngrams, totals = zip(*sorted_sizes)
    if len(languages) > max_languages:
        raise ModelError(
            f"The documents name more than {max_languages} languages. Clean `lang` or raise the limit."
        )
    n_planes = -(-len(languages) // 4)
    n_slots = max(1 << (SLOTS_PER_NGRAM * max(n_ngrams)).bit_length(), MIN_SLOTS)
    if n_planes * n_slots > max_bytes or n_slots > MAX_SLOTS:
        raise ModelError(
            f"The filters need {n_planes * n_slots:,} bytes. Use shorter n-grams or raise the limit."
        )

    indexed = counts.withColumn(
        "number", array_position(lit(list(languages)), col("lang")).cast("int") - 1
    )
    frequency = col("count") / get(lit(list(map(float, totals))), "number")
    is_typical = TYPICAL_FACTOR * frequency >= F.max(frequency).over(
        Window.partitionBy("gram")
    )
    slots = array(
        *(shiftright("gram", shift).bitwiseAND(n_slots - 1) for shift in SLOT_SHIFTS)
    )
    bitset_words = (
        indexed.withColumn(
            "last", col("number") + len(languages) * is_typical.cast("int")
        )
        .withColumn(
            "number", expr(f"explode(sequence(number, last, {len(languages)}))")
        )
        .select("number", explode(slots).alias("slot"))
        .selectExpr(f"((number div 8) * {n_slots} + slot) * 8 + number % 8 AS bit")
        .groupBy(expr("bit div 64").alias("index"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("word"))
        .toArrow()
    )
    bitset = np.zeros(n_planes * n_slots // 8, "<i8")
    bitset[bitset_words["index"].to_numpy()] = bitset_words["word"].to_numpy()
    planes = bitset.view(np.uint8).reshape(-1, n_slots)
    fill_ratios = [
        np.count_nonzero(planes[bit // 8] & (1 << bit % 8)) / n_slots
        for bit in range(2 * len(languages))
    ]
    return LanguageFilters(
        languages, orders, planes, np.array(fill_ratios) ** len(SLOT_SHIFTS)
    )


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add `lang_pred`, the best-matching language, and `score`, the fraction of the text's n-grams found in it.

    Prediction uses only the full text and requires no shuffle. Text that is null or has no letters gets `und`
    with score 0. Ties go to the language with more training text. Rows are scored independently, including
    duplicate rows and rows with duplicate or null IDs. Empty input produces empty output. Output columns
    overwrite input columns of the same name.
    """
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(filters)
    predict_udf = text_udf(
        lambda texts: broadcast_filters.value.predict(texts),
        "lang_pred string, score double",
    )
    return unpack_row(
        docs.select(pack_row(), "text"), fields(predict_udf(sanitized_text()))
    )


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and all other characters to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(char.lower()[0]) if char.isalpha() else SPACE for char in characters),
        np.uint32,
    )


def _normalize_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase each text, pad both ends with a space, and collapse runs of non-letters to a single space."""
    padded = [f" {text} " for text in texts.to_pylist()]
    offsets = arrays.lengths_to_offsets([len(text) for text in padded])
    code_points = _build_lowercase_table()[
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    ]
    keep_mask = (code_points != SPACE) | arrays.run_starts(code_points)
    keep_mask[offsets[:-1]] = True
    return code_points[keep_mask], arrays.lengths_to_offsets(
        arrays.count_per_row(keep_mask, offsets)
    )


def _hash_ngrams(
    code_points: np.ndarray, offsets: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    starts, ngram_offsets = arrays.window_starts(offsets, order)
    return arrays.window_hashes(code_points, order)[starts], ngram_offsets
