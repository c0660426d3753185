"""Near-duplicate detection with b-bit MinHash, without materializing all pairs in any group.

Texts with identical shingle sets are collapsed into one node. Nodes that share an LSH band are then grouped into
blocks of bounded size. Within a block, candidate pairs are filtered by signature and verified on the full sets. A
large group spans many blocks, each of which also gets the group's hub node, so its cost is linear in its size.

This resolves every bucket whose nodes are in one block or one connected component, and signatures alone resolve
most of the rest. The remaining buckets hold many similar but unlinked texts, such as short texts that share
boilerplate. Those go through an exact prefix filter (Xiao et al., 2008): they are compared only against blocks with
which they share one of their rarest shingles.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline,
    min_by,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from boomerang.llm import arrays
from boomerang.llm.components import connected_components
from boomerang.llm.frames import (
    DOCUMENT_KEY,
    KeyedCorpus,
    fields,
    map_batches,
    stage,
    text_udf,
    inner_join_keys,
)
from boomerang.llm.minhash import (
    SKETCH_SCHEMA,
    MinHashScheme,
    hash_shingles,
    index_shingles,
)
from boomerang.operators.joins import lookup
from boomerang.operators.ordered import running_totals
from boomerang.session import get_parallelism

# Overhead added to each node's text size, which also bounds the number of nodes in a block.
NODE_BYTES = 1 << 13
SKETCH_CHUNK_BYTES = 1 << 19

SHINGLE_COUNTS_SCHEMA = (
    "block string, shingle long, uses long, lowest long, highest long"
)
PREFIXES_SCHEMA = (
    "block string, node long, component long, size long, shingle long, reach long"
)


def minhash_groups(
    docs: DataFrame, scheme: MinHashScheme = MinHashScheme(), block_bytes: int = 1 << 22
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (the smallest id in its component) and `kept`.

    Full texts are compared, and every edge is verified on the full shingle sets. Bucket sizes and match counts are
    not capped, and `block_bytes` affects only partitioning. A row is kept if its id equals its component id.

    A text with fewer words than a shingle yields one shingle. A null or blank text yields none and matches nothing.
    Rows are matched on text only, so duplicate rows get the same result, and rows with the same id can be in
    different components. A component has a null id only if all its rows do. Other columns are ignored, and empty
    input returns an empty result.
    """
    corpus = KeyedCorpus.of(docs.select("doc_id", "text"))
    sketch_udf = text_udf(scheme.sketch, SKETCH_SCHEMA, SKETCH_CHUNK_BYTES)
    weight = expr(f"octet_length(text) + {NODE_BYTES}L AS weight")
    sketches = stage(
        corpus.rows.select(
            "row.doc_id", *DOCUMENT_KEY, weight, fields(sketch_udf("text"))
        )
    )
    nodes, members = _build_nodes_and_buckets(sketches)
    blocks = _assign_blocks(_assign_hub_nodes(nodes, members), ["node"], block_bytes)
    texts = stage(
        inner_join_keys(corpus.documents, blocks).select("node", "signature", "text")
    )

    roots = connected_components(
        _confirmed_links(_build_block_candidate_groups(blocks), texts, scheme)
    )
    unresolved = _find_unresolved_nodes(
        blocks.join(roots, "node", "left"), members, scheme, block_bytes // NODE_BYTES
    )
    if not unresolved.isEmpty():
        prefixes = _build_prefixes(
            _assign_blocks(unresolved, ["root", "size", "node"], block_bytes),
            texts,
            scheme,
        )
        roots = connected_components(
            _confirmed_links(
                _build_prefix_candidate_groups(prefixes), texts, scheme
            ).union(roots)
        )

    node_roots = stage(
        nodes.join(roots, "node", "left").selectExpr(
            "digest", "first_id", "nvl(root, node) AS root"
        )
    )
    min_ids = lookup(
        node_roots,
        node_roots.groupBy("root").agg(F.min("first_id").alias("leader")),
        "root",
    )
    rows = lookup(
        sketches.select("doc_id", "size", "digest"),
        stage(min_ids.select("digest", "leader")),
        "digest",
    )
    grouped = rows.selectExpr(
        "doc_id", "size AS n_shingles", "if(size = 0, doc_id, leader) AS component_id"
    )
    return grouped.withColumn("kept", expr("doc_id <=> component_id"))


def _build_nodes_and_buckets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one numbered `node` per distinct shingle set, and the members of each LSH `bucket` with multiple nodes."""
    exemplar = min_by(
        struct(*DOCUMENT_KEY, "weight", "size", "signature", "bands"),
        struct(*DOCUMENT_KEY),
    )
    sets = (
        sketches.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), exemplar.alias("set"))
    )
    nodes = stage(
        sets.select(
            monotonically_increasing_id().alias("node"), "digest", "first_id", "set.*"
        )
    )
    bands = nodes.select("node", explode("bands").alias("bucket"))
    shared_buckets = stage(bands.groupBy("bucket").count().filter("count > 1"))
    return nodes, stage(lookup(bands, shared_buckets, "bucket", "inner"))


def _assign_hub_nodes(nodes: DataFrame, members: DataFrame) -> DataFrame:
    """Return the nodes that share a bucket, each with its hub (`home`): the highest-degree node in its buckets."""
    degrees = stage(
        members.withColumn("mates", F.sum("count").over(Window.partitionBy("node")))
    )
    bucket_hubs = stage(
        degrees.groupBy("bucket").agg(F.max(struct("mates", "node")).alias("centre"))
    )
    node_hubs = (
        lookup(degrees, bucket_hubs, "bucket")
        .groupBy("node")
        .agg(F.max("centre")["node"].alias("home"))
    )
    return stage(
        nodes.select("node", *DOCUMENT_KEY, "weight", "size", "signature").join(
            node_hubs, "node"
        )
    )


def _assign_blocks(nodes: DataFrame, order: list[str], block_bytes: int) -> DataFrame:
    """Split each hub's nodes, in the given order, into blocks of bounded weight and add the `block` id."""
    block = expr(
        f"concat_ws(':', home, (running_weight - weight) div {block_bytes}) AS block"
    )
    return stage(
        running_totals(nodes, ["home"], order, ["weight"]).select(*nodes.columns, block)
    )


def _build_block_candidate_groups(blocks: DataFrame) -> DataFrame:
    """Build one candidate group per block, containing its nodes and its hub."""
    candidates = blocks.select(
        "block", explode(array("node", "home")).alias("node")
    ).distinct()
    return candidates.selectExpr("node", "node AS component", "block", "block AS other")


def _find_unresolved_nodes(
    nodes: DataFrame, members: DataFrame, scheme: MinHashScheme, max_nodes: int
) -> DataFrame:
    """Return nodes that may still match a node in the same bucket but a different block and component.

    Buckets small enough to fit in a block are filtered by signature. All nodes of larger buckets are returned.
    """
    nodes = stage(nodes.withColumn("component", coalesce("root", "node")))
    joined = members.join(nodes, "node")
    is_unresolved = expr(
        "min(block) != max(block) AND min(component) != max(component) AS is_open"
    )
    joined = lookup(
        joined,
        stage(joined.groupBy("bucket").agg(is_unresolved).filter("is_open")),
        "bucket",
        "inner",
        members,
    )
    candidates = stage(
        joined.selectExpr(
            "bucket", "count", "struct(node, component, block, signature) AS mate"
        )
    )
    small_buckets = candidates.filter(col("count") <= max_nodes).repartition(
        get_parallelism(nodes.sparkSession), "bucket"
    )
    grouped = small_buckets.groupBy("bucket").agg(collect_list("mate").alias("mates"))
    likely_matches = map_batches(
        grouped, partial(_screen_buckets, scheme=scheme), "node long"
    )
    unresolved = likely_matches.union(
        candidates.filter(col("count") > max_nodes).select("mate.node")
    ).distinct()
    return stage(
        nodes.join(unresolved, "node").select(
            "node", "weight", "size", "home", "root", "component"
        )
    )


def _screen_buckets(
    batches: Iterator[pa.RecordBatch], scheme: MinHashScheme
) -> Iterator[pa.RecordBatch]:
    for members in (members for batch in batches for members in batch["mates"]):
        nodes, *group_columns, packed_signatures = members.values.flatten()
        signatures, (components, blocks) = scheme.unpack(packed_signatures), map(
            arrays.class_numbers, group_columns
        )
        is_new_pair = (components[:, None] != components) & (blocks[:, None] != blocks)
        is_likely_match = (
            scheme.estimate(signatures[:, None], signatures) >= scheme.least_estimate
        )
        yield pa.record_batch(
            {"node": nodes.filter((is_new_pair & is_likely_match).any(axis=1))}
        )


def _build_prefixes(
    nodes: DataFrame, texts: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Return each node's prefix: its rarest shingles among those that also occur in other components.

    Given the rarest shingle two sets share, their overlap is limited to it and the more frequent shingles. This gives
    an upper bound (`reach`) on the size of a matching set. Only a node's rarest shingles allow any match.
    Texts in a block are similar, so shingle counts are pre-aggregated and each is shuffled once per block.
    """
    partitioned = nodes.join(texts, "node").repartition(
        get_parallelism(nodes.sparkSession), "block"
    )
    blocks = stage(
        partitioned.groupBy("block").agg(
            collect_list(struct("node", "component", "text")).alias("members")
        )
    )
    counts = stage(
        map_batches(
            blocks, partial(_count_shingles, scheme=scheme), SHINGLE_COUNTS_SCHEMA
        )
    )
    totals = counts.groupBy("shingle").agg(
        expr("sum(uses) AS uses"), expr("min(lowest) < max(highest) AS mixed")
    )
    shared_shingles = lookup(
        counts.select("block", "shingle"),
        stage(totals.filter("mixed")),
        "shingle",
        "inner",
    )
    by_frequency_desc = sort_array(collect_list(struct("uses", "shingle")), asc=False)[
        "shingle"
    ]
    ordered = blocks.join(
        shared_shingles.groupBy("block").agg(by_frequency_desc.alias("order")), "block"
    )
    return stage(
        map_batches(ordered, partial(_extract_prefixes, scheme=scheme), PREFIXES_SCHEMA)
    )


def _explode_block_shingles(block: pa.StructScalar, scheme: MinHashScheme) -> pa.Table:
    """Return one row per block member and shingle, preserving member order."""
    nodes, components, texts = block["members"].values.flatten()
    shingles, offsets = hash_shingles(texts, scheme.shingle_words)
    members = {
        "block": pa.repeat(block["block"], len(nodes)),
        "node": nodes,
        "component": components,
    }
    rows = pa.table(members | {"size": np.diff(offsets)}).take(
        arrays.row_indices(offsets)
    )
    return rows.append_column("shingle", pa.array(shingles.view(np.int64)))


def _count_shingles(
    batches: Iterator[pa.RecordBatch], scheme: MinHashScheme
) -> Iterator[pa.RecordBatch]:
    aggs = {
        "uses": ("node", "count"),
        "lowest": ("component", "min"),
        "highest": ("component", "max"),
    }
    for block in (block for batch in batches for block in batch.to_struct_array()):
        groups = _explode_block_shingles(block, scheme).group_by(
            ["block", "shingle"], use_threads=False
        )
        yield from groups.aggregate(list(aggs.values())).rename_columns(
            ["block", "shingle", *aggs]
        ).to_batches()


def _extract_prefixes(
    batches: Iterator[pa.RecordBatch], scheme: MinHashScheme
) -> Iterator[pa.RecordBatch]:
    for block in (block for batch in batches for block in batch.to_struct_array()):
        rows = _explode_block_shingles(block, scheme)
        ranked = rows.append_column(
            "rank", pc.index_in(rows["shingle"], block["order"].values)
        ).drop_null()
        rows = ranked.sort_by(
            [("node", "ascending"), ("rank", "ascending")]
        ).drop_columns("rank")
        _, n_shared = np.unique(rows["node"].to_numpy(), return_counts=True)
        overlaps = arrays.concat_ranges(np.ones_like(n_shared), n_shared)
        sizes = rows["size"].to_numpy()
        max_sizes = overlaps * (100 + scheme.min_percent) // scheme.min_percent - sizes
        prefixes = rows.append_column("reach", pa.array(max_sizes)).filter(
            100 * max_sizes >= scheme.min_percent * sizes
        )
        yield from prefixes.to_batches()


def _build_prefix_candidate_groups(prefixes: DataFrame) -> DataFrame:
    """Pair each node with every `other` block that could contain a match from a different component."""
    names = ["block", "smallest", "farthest", "lowest", "highest"]

    def agg_bounds(*columns: str) -> list[Column]:
        return [
            agg_fn(column).alias(name)
            for agg_fn, column, name in zip([F.min, F.max] * 2, columns, names[1:])
        ]

    def can_match(
        min_size: str, max_match_size: str, min_component: str, max_component: str
    ) -> str:
        size_filter = (
            f"{min_size} <= other.farthest AND other.smallest <= {max_match_size}"
        )
        return f"{size_filter} AND least({min_component}, other.lowest) < greatest({max_component}, other.highest)"

    postings = stage(
        prefixes.groupBy("shingle", "block").agg(
            *agg_bounds("size", "reach", "component", "component")
        )
    )
    # The smaller node of a match has `size <= reach`. Few nodes satisfy this on boilerplate shingles, so index only
    # those that do. Blocks of one large component are probed as one group, so they are never paired with each other.
    group_key = expr(
        "concat_ws('/', shingle, if(lowest = highest, string(lowest), block))"
    )
    index = postings.filter("smallest <= farthest").withColumn("party", group_key)
    group_bounds = index.groupBy("shingle", "party").agg(
        struct(*agg_bounds(*names[1:])).alias("other")
    )
    probes = stage(
        lookup(postings, group_bounds, "shingle", "inner")
        .filter(can_match(*names[1:]))
        .drop("other")
    )
    pairs = lookup(
        probes, index.select("party", struct(*names).alias("other")), "party"
    ).filter(can_match(*names[1:]))

    both_directions = array(
        struct("block", "other"), struct("other.block", struct(*names).alias("other"))
    )
    joined = prefixes.join(
        pairs.select("shingle", inline(both_directions)).distinct(),
        ["shingle", "block"],
    )
    candidates = joined.filter(can_match("size", "reach", "component", "component"))
    return candidates.selectExpr(
        "node", "component", "block", "other.block AS other"
    ).distinct()


def _confirmed_links(
    seats: DataFrame, texts: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Return verified edges with the same connectivity as comparing all nodes assigned to each other's block."""
    candidates = seats.join(texts, "node").selectExpr(
        "least(block, other) AS low",
        "greatest(block, other) AS high",
        "struct(block <= other AS is_low, block >= other AS is_high, component, signature, text) AS guest",
    )
    by_block_pair = candidates.repartition(
        get_parallelism(seats.sparkSession), "low", "high"
    ).groupBy("low", "high")
    candidate_groups = by_block_pair.agg(collect_list("guest").alias("guests")).select(
        "guests"
    )
    return map_batches(
        candidate_groups,
        partial(_verify_candidate_groups, scheme=scheme),
        "left long, right long",
    )


def _verify_candidate_groups(
    batches: Iterator[pa.RecordBatch], scheme: MinHashScheme
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs, skipping those already connected, and emit at most one edge per group member."""
    for batch in batches:
        members = batch["guests"].flatten()
        is_low, is_high, components = (
            column.to_numpy(zero_copy_only=False) for column in members.flatten()[:3]
        )
        signatures = scheme.unpack(members.field("signature"))
        labels = components.copy()
        shingle_sets = _ExactShingleSets(members.field("text"), scheme)
        for start, end in pairwise(arrays.list_offsets(batch["guests"])):
            group_labels = labels[start:end]
            is_pending = is_high[start:end].copy()
            for index in start + np.flatnonzero(is_low[start:end]):
                is_pending[index - start] = False
                others = start + np.flatnonzero(
                    is_pending & (group_labels != labels[index])
                )
                if len(others):
                    candidates = others[
                        scheme.estimate(signatures[index], signatures[others])
                        >= scheme.least_estimate
                    ]
                    labels_to_merge = np.append(
                        labels[shingle_sets.near(index, candidates)], labels[index]
                    )
                    group_labels[np.isin(group_labels, labels_to_merge)] = (
                        labels_to_merge.min()
                    )
        yield pa.record_batch({"left": components, "right": labels}).filter(
            components != labels
        )


class _ExactShingleSets:
    """Shingle sets for a batch of texts, used to check exact Jaccard similarity."""

    def __init__(self, texts: pa.Array, scheme: MinHashScheme):
        self.shingles, self.offsets = index_shingles(texts, scheme.shingle_words)
        self.sizes = np.diff(self.offsets)
        self.min_percent = scheme.min_percent
        self.marks = np.zeros(self.shingles.max() + 1, bool)

    def near(self, text: int, candidates: np.ndarray) -> np.ndarray:
        """Return the indices in `candidates` that are near-duplicates of the text at index `text`."""
        query_shingles = self.shingles[self.offsets[text] : self.offsets[text + 1]]
        sizes = self.sizes[candidates]
        self.marks[query_shingles] = True
        is_shared = self.marks[
            self.shingles[arrays.concat_ranges(self.offsets[candidates], sizes)]
        ]
        self.marks[query_shingles] = False
        overlaps = np.add.reduceat(
            is_shared, arrays.lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return candidates[
            100 * overlaps
            >= self.min_percent * (len(query_shingles) + sizes - overlaps)
        ]
