"""An exact Hamming self-join of 64-bit fingerprints on a Gray-order hierarchical index (Tang et al., 2015).

Neighbours in Gray order share many bits. Each index node covers a contiguous range in that order and stores only
the bits common to all its fingerprints. A node pair that differs in too many of those bits is pruned along with
its descendants. Fingerprints are grouped into pages of a few thousand: Spark joins the levels above the pages,
and individual tasks search the levels within them.

The bits are also split into `max_distance + 2` blocks, so near-duplicates match on at least two whole blocks.
One index is built per pair of blocks. That pair is the key: it sorts first and must match exactly. At the
default distance a key has about 21 bits, so the number of candidate node pairs per fingerprint grows slowly,
from a handful to a few hundred at ten billion fingerprints.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_and, bit_or, col, explode, expr, lit

from boomerang.llm import arrays
from boomerang.llm.frames import map_batches, stage
from boomerang.operators.ordered import running_totals
from boomerang.session import get_parallelism

KEY_BLOCKS = 2
FAN_OUT = 16
# Maximum number of node pairs a task expands at a time.
MAX_FRONTIER_SIZE = 1 << 16

# `all_set` is the bitwise AND of a node's fingerprints, and `any_set` is their bitwise OR.
PAGE_SCHEMA = "key_mask long, page long, first_key long, last_key long, all_set long, any_set long, members array<long>"


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, page_size: int = 4096
) -> DataFrame:
    """Return (`left`, `right`) edges that connect distinct `fingerprint`s into near-duplicate clusters.

    The connected components are the same as for all pairs within `max_distance`, but each search returns only a
    spanning forest, so a dense cluster does not produce quadratic output.
    """
    pages = _build_pages(fingerprints, max_distance, page_size)
    pairs = _candidate_page_pairs(pages.drop("members"), max_distance)
    for side in ("left", "right"):
        members = pages.selectExpr(
            "key_mask", f"page AS {side}", f"members AS {side}_members"
        )
        pairs = pairs.join(members, ["key_mask", side])
    repartitioned = pairs.repartition(
        get_parallelism(pages.sparkSession), "key_mask", "left", "right"
    )
    return map_batches(
        repartitioned,
        partial(_search_pages, max_distance=max_distance),
        "left long, right long",
    )


def key_masks(max_distance: int) -> list[int]:
    """Return the bitmask of each key as a signed 64-bit integer."""
    n_blocks = max_distance + KEY_BLOCKS
    blocks = [
        (1 << end) - (1 << start)
        for start, end in pairwise(64 * i // n_blocks for i in range(n_blocks + 1))
    ]
    return (
        np.array([sum(key) for key in combinations(blocks, KEY_BLOCKS)], np.uint64)
        .view(np.int64)
        .tolist()
    )


def _build_pages(
    fingerprints: DataFrame, max_distance: int, page_size: int
) -> DataFrame:
    """Build the pages, the lowest index level visible to Spark. A page id is the Gray rank of its first fingerprint."""
    masks = array(*(lit(mask).cast("long") for mask in key_masks(max_distance)))
    ranked = fingerprints.select("fingerprint", explode(masks).alias("key_mask"))
    ranked = ranked.selectExpr(
        "*", "fingerprint & key_mask AS key", "fingerprint AS rank"
    )
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumns(
            {name: expr(f"{name} ^ ({name} >>> {shift})") for name in ("key", "rank")}
        )
    sort_cols = ["key_mask", "key", "rank"]
    sorted_df = ranked.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return stage(
        map_batches(sorted_df, partial(_split_pages, page_size=page_size), PAGE_SCHEMA)
    )


def _split_pages(
    batches: Iterator[pa.RecordBatch], page_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members, masks, keys, ranks = (
            batch[name].to_numpy()
            for name in ("fingerprint", "key_mask", "key", "rank")
        )
        is_page_start = arrays.run_starts(masks)
        is_page_start[::page_size] = True
        page_starts = np.flatnonzero(is_page_start)
        offsets = np.append(page_starts, len(members))
        yield pa.record_batch(
            {
                "key_mask": masks[page_starts],
                "page": ranks[page_starts],
                "first_key": keys[page_starts],
                "last_key": keys[offsets[1:] - 1],
                "all_set": np.bitwise_and.reduceat(members, page_starts),
                "any_set": np.bitwise_or.reduceat(members, page_starts),
                "members": arrays.as_lists(members, offsets),
            }
        )


def _candidate_page_pairs(pages: DataFrame, max_distance: int) -> DataFrame:
    """Traverse each index from its root and return the (`left`, `right`) page pairs that are not pruned."""
    with_counts = running_totals(
        pages.withColumn("pages", lit(1)),
        ["key_mask"],
        ["first_key", "page"],
        ["pages"],
    )
    numbered = stage(with_counts.withColumn("number", col("running_pages") - 1))
    widths = [1]
    max_page_number = numbered.agg(F.max("number")).first()[0] or 0
    while widths[-1] * FAN_OUT <= max_page_number:
        widths.append(widths[-1] * FAN_OUT)

    pairs = numbered.filter("number = 0").selectExpr(
        "key_mask", "number AS left", "number AS right"
    )
    diff_bits = "((a.all_set & ~b.any_set) | (b.all_set & ~a.any_set))"
    for width in reversed(widths):
        nodes = numbered.groupBy("key_mask", expr(f"number div {width} AS number")).agg(
            bit_and("all_set").alias("all_set"),
            bit_or("any_set").alias("any_set"),
            F.min("first_key").alias("first_key"),
            F.max("last_key").alias("last_key"),
            F.min("page").alias("page"),
        )
        for parent, child in (("left", "a"), ("right", "b")):
            children = nodes.selectExpr(
                "key_mask", f"number div {FAN_OUT} AS {parent}", f"struct(*) AS {child}"
            )
            pairs = pairs.join(children, ["key_mask", parent])
        id_col = "number" if width > 1 else "page"
        pairs = pairs.filter(
            f"a.number <= b.number AND a.last_key >= b.first_key AND bit_count({diff_bits}) <= {max_distance}"
        ).selectExpr("key_mask", f"a.{id_col} AS left", f"b.{id_col} AS right")
    return stage(pairs)


def _search_pages(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key_mask, *pages in zip(
            batch["key_mask"], batch["left_members"], batch["right_members"]
        ):
            left, right = (page.values.to_numpy() for page in pages)
            members, member_indices = np.unique(
                np.concatenate([left, right]), return_inverse=True
            )
            roots = np.arange(len(members))
            for left_indices, right_indices in _near_pairs(
                left, right, key_mask.as_py(), max_distance
            ):
                roots = _union_sets(
                    roots,
                    member_indices[left_indices],
                    member_indices[len(left) + right_indices],
                )
            has_parent = members != members[roots]
            yield pa.record_batch(
                {"left": members[has_parent], "right": members[roots][has_parent]}
            )


def _build_tree(page: np.ndarray, height: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (`all_set`, `any_set`) for each binary tree level, leaves first, padding with the last fingerprint."""
    leaves = np.pad(page, (0, (1 << height) - len(page)), "edge")
    levels = [(leaves, leaves)]
    for _ in range(height):
        all_set, any_set = levels[-1]
        levels.append((all_set[::2] & all_set[1::2], any_set[::2] | any_set[1::2]))
    return levels


def _near_pairs(
    left: np.ndarray, right: np.ndarray, key_mask: int, max_distance: int
) -> Iterator[tuple]:
    """Yield bounded batches of (left, right) indices of fingerprints that share a key and are within `max_distance`."""
    height = (max(len(left), len(right)) - 1).bit_length()
    same_page = left[0] == right[0]
    left_tree = _build_tree(left, height)
    right_tree = _build_tree(right, height)
    stack = [(height, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, a, b = stack.pop()
        (a_all, a_any), (b_all, b_any) = left_tree[level], right_tree[level]
        diff_bits = (a_all[a] & ~b_any[b]) | (b_all[b] & ~a_any[a])
        is_candidate = (diff_bits & key_mask == 0) & (
            np.bitwise_count(diff_bits.view(np.uint64)) <= max_distance
        )
        is_candidate &= (
            (a << level < len(left))
            & (b << level < len(right))
            & ((a <= b) | (not same_page))
        )
        a, b = a[is_candidate], b[is_candidate]
        if level == 0:
            yield a, b
            continue
        a, b = (2 * a[:, None] + [0, 0, 1, 1]).ravel(), (
            2 * b[:, None] + [0, 1, 0, 1]
        ).ravel()
        stack += [
            (level - 1, a[i : i + MAX_FRONTIER_SIZE], b[i : i + MAX_FRONTIER_SIZE])
            for i in range(0, len(a), MAX_FRONTIER_SIZE)
        ]


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets containing `a[i]` and `b[i]` for every i (union-find) and return each member's root."""
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots
