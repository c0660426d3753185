"""Near-duplicate detection using SimHash fingerprints and a Gray-order index."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct
from xxhash import xxh64_intdigest

from boomerang.llm import arrays
from boomerang.llm.components import connected_components
from boomerang.llm.frames import (
    DOCUMENT_KEY,
    KeyedCorpus,
    stage,
    text_udf,
    anti_join_keys,
)
from boomerang.llm.gray_index import find_near_duplicate_edges
from boomerang.operators.joins import lookup

SEED = 42


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the SimHash of the full text after ASCII lowercasing.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. A text with fewer than
    `shingle_words` words is treated as a single shingle. Null or blank text has fingerprint 0.
    """
    return text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )(text)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest id in its connected component).

    Two fingerprints are connected if their Hamming distance is at most `max_distance`. The search has no false
    negatives. Fingerprints are deduplicated first, and the text column is never shuffled.

    Null and blank texts share fingerprint 0, which is matched like any other. Matching uses only the text, so rows
    with the same id can belong to different components. `component_id` is null only if every id in the component
    is null. Other columns are ignored, and empty input returns an empty result.
    """
    fingerprints = stage(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    representatives = _find_representatives(fingerprints, col("doc_id"), max_distance)
    return lookup(fingerprints, representatives, "fingerprint").selectExpr(
        "doc_id", "fingerprint", "leader AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep only the row with the smallest id in each `near_duplicate_groups` group, unchanged.

    Null ids sort last, and ties are broken by the smallest text hash. Null and blank texts fall in one group, and
    exact duplicate rows are reduced to one. Long texts are not truncated. All columns are preserved regardless of
    name, and empty input returns an empty result. Almost none of the retained text is shuffled.
    """
    documents = KeyedCorpus.of(docs).documents
    fingerprints = stage(
        documents.select(
            *DOCUMENT_KEY, fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    representatives = _find_representatives(
        fingerprints, struct(*DOCUMENT_KEY), max_distance
    )
    duplicates = lookup(fingerprints, representatives, "fingerprint").filter(
        struct(*DOCUMENT_KEY) != col("leader")
    )
    return anti_join_keys(documents, stage(duplicates.select(*DOCUMENT_KEY))).select(
        "row.*"
    )


def _find_representatives(
    fingerprints: DataFrame, row_key: Column, max_distance: int
) -> DataFrame:
    """Return each distinct `fingerprint` with the minimum key of its rows (`first`) and of its component (`leader`)."""
    distinct = stage(
        fingerprints.groupBy("fingerprint").agg(F.min(row_key).alias("first"))
    )
    roots = connected_components(
        find_near_duplicate_edges(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = stage(
        distinct.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
    )
    return stage(
        lookup(
            with_roots,
            with_roots.groupBy("root").agg(F.min("first").alias("leader")),
            "root",
        ).drop("root")
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    word_lists = arrays.split_words(pc.ascii_lower(texts))
    words = word_lists.flatten()
    offsets = arrays.list_offsets(word_lists)
    joined = (
        pc.binary_join(arrays.as_lists(words, [0, len(words)]), " ")
        .cast(pa.binary())[0]
        .as_py()
    )
    word_starts = arrays.lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)

    widths = np.minimum(np.diff(offsets), shingle_words)
    n_shingles = np.diff(offsets) - widths + (widths > 0)
    shingle_starts = arrays.concat_ranges(offsets[:-1], n_shingles)
    starts = word_starts[shingle_starts]
    ends = word_starts[shingle_starts + np.repeat(widths, n_shingles)] - 1
    hashes = np.array(
        [
            xxh64_intdigest(joined[a:b], SEED)
            for a, b in zip(starts.tolist(), ends.tolist())
        ],
        "<u8",
    )

    bit_counts = arrays.bit_counts(
        hashes.view(np.uint8).reshape(-1, 8).T, arrays.lengths_to_offsets(n_shingles)
    )
    return pa.array(
        np.packbits(2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )
