"""Benchmark contamination detection with spaced seeds, using only Spark SQL functions.

Corpus seeds (see `spaced_seeds`) are joined to benchmark seeds. The passages around the hits are extracted and
deduplicated, and each is verified once against the few windows that have the same seed at the same offset.

A template shared by many items produces a hot seed that occurs in many distinct windows. Instead of comparing
those pairwise, both sides mask every allowed combination of substituted tokens and join on the resulting
patterns. The work therefore grows with the sum of documents and items rather than their product.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    split,
    struct,
    xxhash64,
)

from boomerang.functions.literals import literal
from boomerang.llm.frames import (
    DOCUMENT_KEY,
    KeyedCorpus,
    stage,
    unpack_row,
    anti_join_keys,
)
from boomerang.llm.spaced_seeds import OverlapRule, seed
from boomerang.operators.joins import lookup

# Seeds with more windows than this are verified by masked patterns instead of pairwise. Results are identical.
COMPARED_WINDOWS = 8


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    max_broadcast_seeds: int = 2_000_000,
    list_items: bool = True,
) -> DataFrame:
    """Check the full text of each document for overlap with every benchmark item (`item_id`, `text`).

    Adds `contaminated`, `first_item_id` (the smallest matching id), `n_overlap_tokens` (the number of tokens in any
    overlap) and `longest_match` (the size of the longest matching window, useful for spotting very short items).
    `list_items` also adds the sorted `item_ids`, which can be large for a shared template. Benchmark hashes are
    broadcast if there are at most `max_broadcast_seeds`, so only hits are shuffled. Otherwise a shuffle join
    produces the same result.

    Null texts and texts without tokens never match, on either side. An item with a null id flags documents but is
    not listed, and duplicate items count once. Duplicate rows get the same result, while different texts sharing
    an id (including null) are evaluated separately. An empty benchmark flags nothing, and an empty corpus returns
    an empty result. Result columns overwrite input columns of the same name.
    """
    corpus = KeyedCorpus.of(docs)
    index = _BenchmarkIndex(benchmark, rule)
    candidates = index.candidate_places(corpus.documents, max_broadcast_seeds)
    matches = index.verify(candidates)
    first_item_ids = index.patterns.groupBy("pattern").agg(
        F.min("item_id").alias("first")
    )
    verified = stage(
        lookup(matches, first_item_ids, "pattern")
        .groupBy("phrase")
        .agg(F.min("first").alias("first"))
    )

    token_position = explode(sequence("start", expr("start + size - 1")))
    overlaps = lookup(candidates, verified, "phrase", "inner").withColumn(
        "token", token_position
    )
    aggs = [
        F.min("first").alias("first"),
        F.max("size").alias("size"),
        F.size(collect_set("token")).alias("n"),
    ]
    result_cols = [
        expr("n IS NOT NULL AS contaminated"),
        expr("first AS first_item_id"),
        expr("bigint(nvl(n, 0)) AS n_overlap_tokens"),
        expr("nvl(size, 0) AS longest_match"),
    ]
    if list_items:
        items = stage(
            lookup(index.patterns, matches, "pattern", "inner")
            .select("phrase", "item_id")
            .distinct()
        )
        overlaps = overlaps.unionByName(
            lookup(candidates, items, "phrase", "inner"), allowMissingColumns=True
        )
        aggs.append(sort_array(collect_set("item_id")).alias("item_ids"))
        result_cols.append(coalesce("item_ids", array()).alias("item_ids"))
    overlap_stats = stage(overlaps.groupBy(*DOCUMENT_KEY).agg(*aggs))
    return unpack_row(
        corpus.rows.join(overlap_stats, DOCUMENT_KEY, "left"), *result_cols
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    max_broadcast_seeds: int = 2_000_000,
) -> DataFrame:
    """Return the rows that `find_contamination` does not flag, with all columns unchanged.

    Null, empty and long texts, duplicate rows and empty inputs are handled as in `find_contamination`.
    """
    corpus = KeyedCorpus.of(docs)
    index = _BenchmarkIndex(benchmark, rule)
    candidates = index.candidate_places(corpus.documents, max_broadcast_seeds)
    overlaps = lookup(
        candidates,
        index.verify(candidates).select("phrase").distinct(),
        "phrase",
        "left_semi",
    )
    return anti_join_keys(
        corpus.rows, stage(overlaps.select(*DOCUMENT_KEY).distinct())
    ).select("row.*")


class _BenchmarkIndex:
    """Index of benchmark windows and their seeds. On both sides, a `phrase` is `size` consecutive tokens.

    `patterns` maps each window, and each masked variant of a window with a hot seed, to its `item_id`s.
    """

    def __init__(self, benchmark: DataFrame, rule: OverlapRule):
        self.rule = rule
        items = benchmark.select("item_id", rule.tokens()).filter(F.size("tokens") > 0)
        with_size = items.withColumn("size", least(F.size("tokens"), lit(rule.window)))
        starts = with_size.withColumn("start", _explode_window_starts(rule.window))
        windows = stage(starts.select("item_id", "size", _phrase()).distinct())
        self.sizes = [
            row.size for row in windows.select("size").distinct().collect()
        ] or [rule.window]

        self.seeded = stage(
            self._with_seeds(windows.select("phrase", "size").distinct())
        )
        self.crowded = stage(
            self.seeded.groupBy("slot").count().filter(col("count") > COMPARED_WINDOWS)
        )
        hot_phrases = (
            lookup(self.seeded, self.crowded, "slot", "left_semi")
            .select("phrase")
            .distinct()
        )
        masked = self._blanked(
            lookup(windows, hot_phrases, "phrase", "left_semi")
        ).select("item_id", "pattern")
        self.patterns = stage(
            masked.union(windows.select("item_id", "phrase")).distinct()
        )

    def candidate_places(
        self, documents: DataFrame, max_broadcast_seeds: int
    ) -> DataFrame:
        """Return the document key, `start`, `size` and `phrase` of passages with a window's seed at the same offset."""
        bitmasks = (
            expr(f"bit_or(shiftleft(1L, {name})) AS {name}s")
            for name in ("shift", "size")
        )
        seeds = stage(self.seeded.groupBy("seed").agg(*bitmasks))
        if seeds.count() <= max_broadcast_seeds:
            # This runs in a single codegen stage, so the token array is not copied for each position.
            hits = self._corpus_seeds(documents).join(broadcast(seeds), "seed")
        else:
            matches = lookup(
                self._corpus_seeds(documents).drop("tokens"), seeds, "seed", "inner"
            )
            hits_agg = collect_list(struct("position", "shifts", "sizes")).alias("hits")
            matched_docs = documents.join(
                stage(matches.groupBy(*DOCUMENT_KEY).agg(hits_agg)), DOCUMENT_KEY
            )
            hits = matched_docs.select(
                *DOCUMENT_KEY, self.rule.tokens(), "hits"
            ).select("*", inline("hits"))
        for name, values in {
            "shift": list(range(self.rule.window)),
            "size": self.sizes,
        }.items():
            hits = hits.withColumn(name, explode(lit(values))).filter(
                f"getbit({name}s, {name}) = 1"
            )
        in_bounds = hits.withColumn("start", expr("position - shift")).filter(
            "start BETWEEN 0 AND size(tokens) - size"
        )
        return stage(
            in_bounds.select(*DOCUMENT_KEY, "start", "size", _phrase()).distinct()
        )

    def verify(self, places: DataFrame) -> DataFrame:
        """Return each candidate `phrase` that overlaps the benchmark, with the `pattern`s it matches."""
        seeded = self._with_seeds(stage(places.select("phrase", "size").distinct()))
        rare_slots = lookup(self.seeded, self.crowded, "slot", "left_anti").selectExpr(
            "slot", "phrase AS pattern"
        )
        pairs = (
            lookup(
                seeded.select("slot", "phrase", "size"),
                stage(rare_slots),
                "slot",
                "inner",
            )
            .drop("slot")
            .distinct()
        )
        distance_sql = "size(filter(zip_with(split(phrase, ' '), split(pattern, ' '), (a, b) -> a != b), d -> d))"
        pairwise_matches = pairs.filter(
            f"{distance_sql} * {self.rule.window} <= size * {self.rule.substitutions}"
        )

        hot_phrases = (
            lookup(seeded, self.crowded, "slot", "left_semi")
            .select("phrase", "size")
            .distinct()
        )
        benchmark_patterns = self.patterns.select("pattern").distinct()
        masked_matches = lookup(
            self._blanked(stage(hot_phrases)),
            benchmark_patterns,
            "pattern",
            "left_semi",
        )
        return stage(pairwise_matches.unionByName(masked_matches).drop("size"))

    def _corpus_seeds(self, documents: DataFrame) -> DataFrame:
        """Compute a `seed` at every `position` in each document's `tokens`, for each mask the benchmark uses."""
        masks = sorted(
            {
                placement["mask"]
                for size in self.sizes
                for placement in self.rule.placements(size)
            }
        )
        tokenized = documents.select(*DOCUMENT_KEY, self.rule.tokens())
        positions = tokenized.withColumn(
            "position", _explode_window_starts(masks[0].bit_length())
        )
        with_masks = positions.withColumn(
            "mask", explode(literal(masks, "array<long>"))
        )
        return with_masks.select("*", seed("position", masks[-1].bit_length()))

    def _with_seeds(self, phrases: DataFrame) -> DataFrame:
        """Compute each phrase's `seed` at each `shift`. The join key `slot` is a hash of seed, shift and size."""
        placements = self._by_size(
            self.rule.placements, "struct<mask: long, shift: int>"
        )
        exploded = phrases.withColumn("tokens", split("phrase", " ")).select(
            "*", inline(placements)
        )
        seeded = exploded.select(
            "phrase", "size", "shift", seed("shift", self.rule.window)
        )
        return seeded.withColumn("slot", xxhash64("seed", "shift", "size"))

    def _blanked(self, phrases: DataFrame) -> DataFrame:
        """Explode each phrase into one masked `pattern` per allowed combination of substituted tokens."""
        pattern = "array_join(transform(split(phrase, ' '), (token, i) -> if(getbit(change, i) = 1, '', token)), ' ')"
        exploded = phrases.withColumn(
            "change", explode(self._by_size(self.rule.changes, "long"))
        )
        return exploded.withColumn("pattern", expr(pattern)).drop("change")

    def _by_size(self, values: Callable[[int], list], element_type: str) -> Column:
        values_by_size = [
            values(size) if size in self.sizes else []
            for size in range(self.rule.window + 1)
        ]
        return get(literal(values_by_size, f"array<array<{element_type}>>"), "size")


def _phrase() -> Column:
    return expr("array_join(slice(tokens, start + 1, size), ' ') AS phrase")


def _explode_window_starts(width: int) -> Column:
    """Explode `tokens` into the zero-based start of each `width`-token window. Shorter arrays yield position 0."""
    return explode(sequence(lit(0), greatest(F.size("tokens") - width, lit(0))))
