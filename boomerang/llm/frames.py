"""Shared Spark helpers for the corpus operators."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    inline,
    lit,
    make_valid_utf8,
    min_by,
    spark_partition_id,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from boomerang.llm.arrays import CHUNK_BYTES, chunk_slices
from boomerang.operators.joins import lookup
from boomerang.session import (
    fits_broadcast,
    materialize,
    new_scratch_dir,
    get_parallelism,
)
from boomerang.sources.files import FileStore

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
DOCUMENT_KEY = ["id", "variant"]
MAX_ID = (1 << 63) - 1
UNDETERMINED_LANG = "und"
# Maximum number of document keys in a task's hash table (about 100 MB).
MAX_HASHED_KEYS = 1_000_000
# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
SIEVE_WORDS = 1 << 20

_shipped_to: set[str] = set()
# Per-session stack of config values to restore as running `stage` calls finish.
_cleanup_settings: dict[SparkSession, list[str]] = {}
_cleanup_lock = threading.Lock()


def stage(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage and let Spark clean up its upstream shuffle files.

    This truncates the lineage, so losing an executor never triggers recomputation of earlier steps.
    """
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup, restoring the session's original setting when the last thread exits."""
    with _cleanup_lock:
        _cleanup_settings.setdefault(spark, []).append(
            spark.conf.get(SHUFFLE_CLEANUP_CONF)
        )
        spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, _cleanup_settings[spark].pop())


def stage_partitions(df: DataFrame, order: str) -> DataFrame:
    """Materialize each partition sorted by `order`, adding its id (`part`) and the row index within it (`place`).

    The table is bucketed by `part`, so a join on that column shuffles only the other side. Spark stores bucketing
    metadata in the catalog, so the table is registered there until it has been loaded.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_dir(df.sparkSession)
    table_name = f"boomerang_{Path(scratch_dir).name}"
    n_buckets = min(
        get_parallelism(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    writer = (
        df.withColumn("part", spark_partition_id())
        .write.bucketBy(n_buckets, "part")
        .sortBy(order)
    )
    writer.saveAsTable(table_name, "parquet", path=scratch_dir, maxRecordsPerFile=0)
    try:
        return spark.table(table_name).select(
            "*", col("_metadata.row_index").alias("place")
        )
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def filter_by_keys(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Join documents to a materialized table of distinct document keys (inner, left_semi or left_anti).

    Uses a hash join to avoid sorting the texts, provided each partition's keys fit in a hash table.
    """
    n_partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    use_shuffle_hash = (
        not fits_broadcast(keys) and keys.count() <= MAX_HASHED_KEYS * n_partitions
    )
    return documents.join(
        keys.hint("shuffle_hash") if use_shuffle_hash else keys, DOCUMENT_KEY, how
    )


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows that may match a key and rows that definitely do not.

    Uses a broadcast Bloom filter of bounded size. It saturates beyond roughly ten million keys, so the first
    result contains increasingly many false positives.
    """
    hash_sql = f"xxhash64({', '.join(on)})"
    bloom_cols = {
        "sieve_word": expr(f"({hash_sql} >>> 12) % {SIEVE_WORDS}"),
        "sieve_bits": expr(
            f"shiftleft(1L, int({hash_sql} & 63)) | shiftleft(1L, int({hash_sql} >>> 6 & 63))"
        ),
    }
    bloom_filter = (
        keys.withColumns(bloom_cols)
        .groupBy("sieve_word")
        .agg(bit_or("sieve_bits").alias("set_bits"))
    )
    probed = df.withColumns(bloom_cols).join(
        broadcast(bloom_filter), "sieve_word", "left"
    )
    may_match = expr("(set_bits & sieve_bits) <=> sieve_bits")
    return probed.where(may_match).select(df.columns), probed.where(~may_match).select(
        df.columns
    )


def inner_join_keys(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Inner join to a materialized table of distinct document keys. Most unmatched documents skip the shuffle."""
    return filter_by_keys(
        split_by_bloom_filter(documents, keys, DOCUMENT_KEY)[0], keys, "inner"
    )


def anti_join_keys(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join to a materialized table of distinct document keys. Most retained documents skip the shuffle."""
    candidates, unmatched = split_by_bloom_filter(documents, keys, DOCUMENT_KEY)
    return unmatched.unionByName(filter_by_keys(candidates, keys, "left_anti"))


def _prepare_workers(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless one is configured, and ship this package to the Python workers.

    If the package was imported from a zip file, spark-submit has already distributed it.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, "4m")
    package = Path(__file__).parents[1]
    app_id = spark.sparkContext.applicationId
    if app_id in _shipped_to or not package.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package.rglob("*.py"):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    folder = new_scratch_dir(spark)
    path = FileStore(spark, folder).create(
        f"{folder}/{package.name}-{Path(folder).name}.zip", buffer.getvalue()
    )
    spark.sparkContext.addPyFile(path)
    _shipped_to.add(app_id)


def batch_udf(kernel: Callable[..., pa.Array], returns: str) -> Callable[..., Column]:
    """Create a UDF that applies `kernel` to whole batches as Arrow arrays."""
    _prepare_workers(SparkSession.active())

    def apply_to_batch(*columns: pa.Array) -> pa.Array:
        return kernel(*columns)

    return arrow_udf(apply_to_batch, returns)


def row_udf(kernel: Callable, returns: str) -> Callable[..., Column]:
    """Create a UDF that receives batches and calls `kernel` per row, for logic that cannot be vectorised."""
    arrow_type = to_arrow_type(DataType.fromDDL(returns))

    def apply_per_row(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(kernel, *(column.to_pylist() for column in columns))), arrow_type
        )

    return batch_udf(apply_per_row, returns)


def text_udf(
    kernel: Callable[..., pa.Array], returns: str, max_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create a UDF that applies `kernel` to Arrow arrays, chunked by the size of the texts in the first column."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = chunk_slices(columns[0], max_bytes)
        return pa.concat_arrays(
            [kernel(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    return batch_udf(apply_in_chunks, returns)


def numeric_udf(
    kernel: Callable[..., np.ndarray], returns: str, max_rows: int = 256
) -> Callable[..., Column]:
    """Create a UDF that applies `kernel` to non-null numeric NumPy arrays, `max_rows` rows at a time."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        arrays = [column.to_numpy() for column in columns]
        starts = range(0, len(columns[0]), max_rows)
        return pa.array(
            np.concatenate(
                [kernel(*(array[i : i + max_rows] for array in arrays)) for i in starts]
            )
        )

    return batch_udf(apply_in_chunks, returns)


def map_batches(
    df: DataFrame, kernel: Callable[..., Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply `kernel` with `mapInArrow` after making this package available to the workers."""
    _prepare_workers(df.sparkSession)
    return df.mapInArrow(kernel, schema)


def sanitized_text() -> Column:
    """Return the `text` column with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return make_valid_utf8(coalesce("text", lit("")))


def language() -> Column:
    """Return the `lang` column with nulls replaced by `UNDETERMINED_LANG`."""
    return coalesce("lang", lit(UNDETERMINED_LANG))


def pack_row() -> Column:
    """Pack all columns into a `row` struct so they cannot collide with an operator's intermediate columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, *results: Column | str) -> DataFrame:
    """Flatten the `row` struct and append `results`, which replace any columns of the same name."""
    computed = df.select("row", *results)
    result_names = computed.columns[1:]
    passthrough_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_names
    ]
    return computed.select(
        *(col("row")[name].alias(name) for name in passthrough_names), *result_names
    )


def fields(struct: Column) -> Column:
    """Expand a struct into columns. Unlike `.*`, this prevents a downstream filter from recomputing the struct."""
    return inline(F.array(struct))


@dataclass(frozen=True)
class KeyedCorpus:
    """Documents with a composite key (`id`, `variant`) that handles duplicate and null ids.

    Rows with the same id and text are one document. Different texts sharing an id are separate documents,
    ordered by text hash. Null ids sort last.
    """

    rows: DataFrame
    documents: DataFrame

    @classmethod
    def of(cls, docs: DataFrame) -> "KeyedCorpus":
        """Build `rows` with the key, `text` and `row` of every input row, and deduplicate it by key as `documents`.

        Only the ids and the rows with duplicate ids are shuffled.
        """
        id_col = coalesce(col("doc_id").cast("long"), lit(MAX_ID)).alias("id")
        rows = docs.select(id_col, coalesce("text", lit("")).alias("text"), pack_row())
        duplicate_ids = stage(rows.groupBy("id").count().where("count > 1"))
        keyed = lookup(rows, duplicate_ids, "id").withColumn(
            "variant", expr("if(count IS NULL, 0, xxhash64(text))")
        )
        unique_rows = keyed.where("count IS NULL").drop("count")
        duplicate_groups = keyed.where("count IS NOT NULL").groupBy(
            *DOCUMENT_KEY, "text"
        )
        deduplicated = duplicate_groups.agg(min_by("row", to_json("row")).alias("row"))
        return cls(keyed.drop("count"), unique_rows.unionByName(deduplicated))
