"""Parquet sinks that apply each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boomerang.sources.schemas import to_ddl
from boomerang.sources.workspace import Workspace
from boomerang.streaming.runner import build_checkpointed_writer

# Number of batches per directory at each nesting level of an upsert table.
FOLDER_SPANS = (1_000_000, 10_000, 100)


class AppendTable:
    """An append-only table backed by Spark's built-in file sink.

    The sink records each committed batch's files in a compacted metadata log. Readers use the log instead of listing
    directories, so they never see files from failed batches. The log holds absolute paths: do not move the directory.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self._workspace = workspace
        self._name = name
        self._schema = schema
        self._partition_by = partition_by
        self._folder = f"{workspace.root}/{name}"

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume appending a stream to the table."""
        writer = build_checkpointed_writer(
            stream_df, self._workspace, self._name, interval
        )
        return writer.partitionBy(*self._partition_by).start(
            self._folder, "parquet", "append"
        )

    def read(self) -> DataFrame:
        """Return all rows from committed batches."""
        paths = [self._folder] if self._workspace.children(self._name) else []
        return self._workspace.spark.read.schema(self._schema).parquet(*paths)


class UpsertTable:
    """A merge-on-read table with one row per key.

    `merge_fn` must reduce rows to one per key, independent of their order or grouping. Each batch writes only
    its own changes, which readers merge into the latest snapshot. After `max_pending` such batches, the next
    one compacts them into a new snapshot, which bounds the number of parts a reader has to merge.

    Each part is a workspace table named after its batch. A retried batch writes a new version of that table,
    so readers never see duplicate or partial writes. Parts are stored in nested directories and searched
    newest first, so finding them takes only a few small listings regardless of how long the stream has run.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        max_pending: int = 0,
    ):
        self._workspace = workspace
        self._name = name
        self._schema = schema
        self._merge = merge_fn
        self._max_pending = max_pending

    @classmethod
    def of_sums(
        cls,
        workspace: Workspace,
        name: str,
        key: str,
        key_type: str,
        sum_columns: Sequence[str],
    ) -> UpsertTable:
        """Create a small table of running integer totals per key."""

        def sum_by_key(df: DataFrame) -> DataFrame:
            return df.groupBy(key).agg(
                *(F.sum(column).alias(column) for column in sum_columns)
            )

        return cls(
            workspace,
            name,
            to_ddl({key: key_type, **dict.fromkeys(sum_columns, "bigint")}),
            sum_by_key,
        )

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the table."""
        batch_name = f"batch-{batch_id:010d}"
        part = "/".join(
            [
                self._name,
                *(f"from-{batch_id // span * span:010d}" for span in FOLDER_SPANS),
                batch_name,
            ]
        )
        previous_paths = self._current_paths(before=batch_name)
        if 0 < len(previous_paths) <= self._max_pending:
            self._workspace.write(f"{part}-changes", self._merge(batch_df))
        else:
            self._workspace.write(
                f"{part}-snapshot",
                self._merge(batch_df.unionByName(self._load(previous_paths))),
            )

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        paths = self._current_paths()
        return self._merge(self._load(paths)) if len(paths) > 1 else self._load(paths)

    def _current_paths(self, before: str | None = None) -> list[str]:
        """Return the paths of the latest committed snapshot and subsequent changes."""
        paths = []
        for part in filter(self._workspace.has, self._newest_first(self._name, before)):
            paths.append(self._workspace.path(part))
            if part.endswith("-snapshot"):
                break
        return paths

    def _newest_first(self, directory: str, before: str | None) -> Iterator[str]:
        """Recursively yield the parts under a directory, newest first. Subdirectories are listed lazily."""
        for child in reversed(self._workspace.children(directory)):
            if child.startswith("from-"):
                yield from self._newest_first(f"{directory}/{child}", before)
            elif before is None or child < before:
                yield f"{directory}/{child}"

    def _load(self, paths: list[str]) -> DataFrame:
        return self._workspace.spark.read.schema(self._schema).parquet(*paths)
