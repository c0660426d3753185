"""Bin-pack document pieces into as few training sequences as possible, using large-item matching and best fit.

Pieces of equal length are interchangeable, so the packing plan is computed from the length histogram, whose size
is bounded by the capacity. Each piece is then assigned a position by its rank among pieces of the same length.
This is equivalent to packing the whole corpus at once: no space is wasted at partition boundaries.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    map_from_entries,
    sort_array,
    struct,
)

from boomerang.errors import SchemaError
from boomerang.llm.frames import stage, stage_partitions, unpack_row, pack_row


class Placement(NamedTuple):
    """Assignment of `n_pieces` of one length, from `first_rank` on, to consecutive sequences, `per_sequence` each."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add a `sequence_id` and a contiguous `offset` to each row with a `length` from 1 to `capacity`.

    A null or out-of-range length raises `SchemaError`. Other columns pass through; rows are materialized once and
    never shuffled. Every row gets its own position, including duplicates. The assignment of equal-length pieces
    depends on the input partitioning, but is stable across retries. Empty input returns an empty result. Output
    columns replace input columns of the same name.
    """
    # Frequent lengths are split by partition. Materializing pins each piece's partition and its order within it.
    staged = stage_partitions(
        pieces.select(pack_row(), col("length").cast("long")), "length"
    )
    counts = stage(
        staged.groupBy("length", "part").agg(
            F.count("*").alias("count"), F.min("place").alias("first")
        )
    )
    histogram = dict(counts.groupBy("length").sum("count").take(capacity + 1))
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise SchemaError(f"Every piece needs a length from 1 to {capacity}.")

    # Use an Arrow table: given a Python list, Spark would start a second pool of Python workers just to read it.
    plan = [placement._asdict() for placement in place_lengths(histogram, capacity)]
    schema = pa.schema(dict.fromkeys(Placement._fields, pa.int64()))
    placements = pieces.sparkSession.createDataFrame(pa.Table.from_pylist(plan, schema))
    assigned = (
        staged.join(_compute_rank_offsets(counts).hint("shuffle_hash"), "part")
        .select("row", "length", expr("place + shifts[length] AS rank"))
        .join(broadcast(placements), "length")
        .filter("rank >= first_rank AND rank < first_rank + n_pieces")
    )
    return unpack_row(
        assigned,
        expr("first_sequence + (rank - first_rank) div per_sequence").alias(
            "sequence_id"
        ),
        expr("first_offset + (rank - first_rank) % per_sequence * length").alias(
            "offset"
        ),
    )


def _compute_rank_offsets(counts: DataFrame) -> DataFrame:
    """Return one row per `part`, where `shifts` maps each length to the offset from local position to global rank."""
    n_preceding = F.sum("count").over(
        Window.partitionBy("length").orderBy("part")
    ) - col("count")
    entries = counts.select(
        "part",
        struct("length", (n_preceding - col("first")).alias("shift")).alias("entry"),
    )
    return stage(
        entries.groupBy("part").agg(
            map_from_entries(collect_list("entry")).alias("shifts")
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `length` and its pieces' `doc_ids`, `offsets` and concatenated `ids`.

    A sequence never exceeds the capacity, regardless of document length. Null and duplicate document ids are
    preserved. Other columns are ignored, and empty input returns an empty result.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces)
        .selectExpr(
            "sequence_id",
            "length",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        )
    )


def place_lengths(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Build a packing plan from piece counts per length. The number of placements is bounded by the capacity alone.

    A sequence holds at most two pieces longer than a third of the capacity, so those are paired first: the longest
    with the longest that still fits. The remaining pieces are packed with best-fit decreasing.
    """
    state = _PackingState(histogram, capacity)
    lengths = sorted(histogram, reverse=True)
    large_lengths = [length for length in lengths if 3 * length > capacity]
    for length in large_lengths:
        state.match(
            length,
            [
                other
                for other in large_lengths
                if other <= min(length, capacity - length)
            ],
        )
    for length in lengths[len(large_lengths) :]:
        state.best_fit(length)
    return state.placements


class _PackingState:
    """Bin-packing state. Sequences with the same layout are tracked as runs of (free space, first sequence, count)."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.histogram = histogram
        self.left = dict(histogram)
        self.capacity = capacity
        self.placements: list[Placement] = []
        self.runs: list[tuple[int, int, int]] = []
        self.n_sequences = 0

    def match(self, length: int, candidate_lengths: list[int]) -> None:
        """Pair pieces of this length with candidates, longest first. Each unpaired piece gets its own sequence."""
        for candidate in candidate_lengths:
            count = (
                self.left[length] // 2
                if candidate == length
                else min(self.left[length], self.left[candidate])
            )
            self._open(count, length, candidate)
        self._open(self.left[length], length)

    def best_fit(self, length: int) -> None:
        """Place pieces of this length in bulk, since the best-fitting sequence remains the best until no more fit."""
        while self.left[length]:
            if not self.runs or self.runs[-1][0] < length:
                self._open(-(-self.left[length] // (self.capacity // length)))
            free_space, first_id, count = self.runs.pop(
                bisect_left(self.runs, (length,))
            )
            per_sequence = min(free_space // length, self.left[length])
            n_filled = min(count, self.left[length] // per_sequence)
            self._place(length, first_id, n_filled, per_sequence, free_space)
            insort(self.runs, (free_space - per_sequence * length, first_id, n_filled))
            if n_filled < count:
                insort(self.runs, (free_space, first_id + n_filled, count - n_filled))

    def _open(self, count: int, *lengths: int) -> None:
        if count:
            free_space = self.capacity
            for length in lengths:
                self._place(length, self.n_sequences, count, 1, free_space)
                free_space -= length
            insort(self.runs, (free_space, self.n_sequences, count))
            self.n_sequences += count

    def _place(
        self, length: int, first_id: int, count: int, per_sequence: int, free_space: int
    ) -> None:
        rank = self.histogram[length] - self.left[length]
        self.placements.append(
            Placement(
                length,
                rank,
                count * per_sequence,
                first_id,
                per_sequence,
                self.capacity - free_space,
            )
        )
        self.left[length] -= count * per_sequence
