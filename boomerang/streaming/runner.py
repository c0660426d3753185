"""Read tables as streams and run streaming queries checkpointed in a workspace."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from boomerang.session import MIN_TASK_BYTES, estimated_bytes, get_parallelism
from boomerang.sources.files import FileStore
from boomerang.sources.schemas import TABLES, to_ddl
from boomerang.sources.tables import (
    Tables,
    apply_declared_schema,
    get_csv_options,
    allows_multiline,
)
from boomerang.sources.workspace import Workspace

MAX_BATCH_BYTES = 256 << 30
REPLAY_FILE_BYTES = 32 << 20

BatchHandler = Callable[[DataFrame, int], None]


def read_stream(
    tables: Tables, name: str, workspace: Workspace, num_batches: int = 1
) -> DataFrame:
    """Read a table as a stream with its declared schema.

    A directory of Parquet or CSV files is monitored in place, so files added later arrive as new batches.
    A single file is replayed from a copy in the workspace, and rejected if it later changes. To backfill in smaller,
    separately committed steps, each batch is limited to about `1 / num_batches` of the table's current size.

    In a monitored directory, each multiline CSV file is parsed by one task, so its records are then repartitioned.
    """
    spark = tables.spark
    path = tables.path(name)
    schema = to_ddl(TABLES[name])
    if not FileStore(spark, path).is_folder(path):
        return _replay_as_stream(tables, name, workspace, num_batches)
    batch_bytes = MAX_BATCH_BYTES
    if num_batches > 1:
        batch_bytes = min(
            batch_bytes, estimated_bytes(spark.read.text(path)) // num_batches + 1
        )
    reader = spark.readStream.option("maxBytesPerTrigger", batch_bytes)
    if path.endswith(".parquet"):
        return reader.schema(schema).parquet(path)
    df = apply_declared_schema(
        reader.schema(tables.as_stored(name).schema)
        .options(**get_csv_options(name))
        .csv(path),
        name,
    )
    return df.repartition(get_parallelism(spark)) if allows_multiline(name) else df


def read_source_snapshot(tables: Tables, name: str) -> DataFrame:
    """Read the current raw contents of a streaming source as a batch. The source directory may still be empty."""
    path = tables.path(name)
    if path.endswith(".parquet"):
        return tables.spark.read.schema(to_ddl(TABLES[name])).parquet(path)
    return tables.as_stored(name)


def _replay_as_stream(
    tables: Tables, name: str, workspace: Workspace, num_batches: int
) -> DataFrame:
    workspace.pin_input(name, tables.fingerprint(name))
    replay_table = f"replay_{name}"
    df = tables.read(name)
    batch_bytes = estimated_bytes(df) // num_batches
    num_cores = tables.spark.sparkContext.defaultParallelism
    files_per_batch = max(
        1 + batch_bytes // REPLAY_FILE_BYTES,
        min(num_cores, batch_bytes // MIN_TASK_BYTES),
    )
    if not workspace.has(replay_table):
        workspace.write(replay_table, df.repartition(num_batches * files_per_batch))
    reader = tables.spark.readStream.schema(to_ddl(TABLES[name]))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
        workspace.path(replay_table)
    )


def start(
    stream_df: DataFrame,
    handler: BatchHandler,
    workspace: Workspace,
    name: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a `foreachBatch` query. `handler` must be idempotent, since a batch id can be retried after a failure."""
    return (
        build_checkpointed_writer(stream_df, workspace, name, interval)
        .foreachBatch(handler)
        .outputMode("update")
        .start()
    )


def build_checkpointed_writer(
    stream_df: DataFrame, workspace: Workspace, name: str, interval: str | None
) -> DataStreamWriter:
    """Return a stream writer that resumes from its checkpoint on restart.

    With a trigger `interval` such as "1 minute", the query runs until stopped. Without one, it processes
    all available data and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream_df.writeStream.option(
        "checkpointLocation", f"{workspace.root}/checkpoints/{name}"
    ).trigger(**trigger)
