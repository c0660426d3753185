"""Versioned storage for job outputs."""

import re
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from boomerang.errors import ChangedInputError, MissingInputError
from boomerang.session import run_concurrently, new_scratch_dir
from boomerang.sources.files import CSV_OPTIONS, FileStore

VERSION_FOLDER_PATTERN = re.compile(r"v([0-9]+)")


class Workspace:
    """Versioned output tables under a root directory, which defaults to a new directory on shared storage.

    Each write creates a new subdirectory (`NAME/v1`, `NAME/v2`, ...), and reads use the latest version
    committed with a `_SUCCESS` marker. A rerun therefore replaces a table atomically, a failed
    write leaves the previous version current, and nothing is ever overwritten or deleted.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_dir(spark)
        self._files = FileStore(spark, self.root)

    def has(self, name: str) -> bool:
        """Return whether a committed version of the table exists."""
        return self._newest(name) is not None

    def path(self, name: str) -> str:
        """Return the path of the table's latest committed version."""
        path = self._newest(name)
        if path is None:
            raise MissingInputError(
                f"No finished {name} in {self.root}: run the job that writes it first."
            )
        return path

    def children(self, name: str) -> list[str]:
        """Return the sorted entry names in a table's directory."""
        return self._files.children(f"{self.root}/{name}")

    def read(
        self,
        name: str,
        schema: StructType | str | None = None,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Read the table's latest committed version."""
        return self._load(self.path(name), schema, file_format)

    def write(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write `df` as the table's next version and return a DataFrame backed by the written files."""
        path = self._next_path(name)
        writer = (
            df.write.format(file_format)
            .options(**_get_format_options(file_format))
            .partitionBy(*partition_by)
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            path
        )
        return self._load(path, df.schema, file_format)

    def write_all(
        self, tables: Mapping[str, DataFrame | Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Write several tables concurrently. Tables passed as callables are also built concurrently."""

        def write_table(name: str) -> DataFrame:
            table = tables[name]
            return self.write(name, table if isinstance(table, DataFrame) else table())

        return dict(
            zip(
                tables,
                run_concurrently(
                    self.spark, [partial(write_table, name) for name in tables]
                ),
            )
        )

    def write_folder(self, name: str, save_fn: Callable[[str], None]) -> None:
        """Write a non-tabular artifact by calling `save_fn` with the next version's path, then commit it."""
        path = self._next_path(name)
        save_fn(path)
        self._files.create(f"{path}/_SUCCESS", b"")

    def pin_input(self, name: str, fingerprint: str) -> None:
        """Record the fingerprint of an input that stored outputs depend on, and fail if it differs on a later call."""
        pinned_fingerprints = self.children(f"inputs/{name}")
        if not pinned_fingerprints:
            self._files.create(f"{self.root}/inputs/{name}/{fingerprint}", b"")
        elif pinned_fingerprints != [fingerprint]:
            raise ChangedInputError(
                f"{name} has changed since {self.root} was begun. Choose a new output folder."
            )

    def _next_path(self, name: str) -> str:
        return f"{self.root}/{name}/v{max(self._versions(name), default=0) + 1}"

    def _versions(self, name: str) -> list[int]:
        matches = map(VERSION_FOLDER_PATTERN.fullmatch, self.children(name))
        return sorted((int(match[1]) for match in matches if match), reverse=True)

    def _newest(self, name: str) -> str | None:
        paths = (f"{self.root}/{name}/v{version}" for version in self._versions(name))
        return next(
            (path for path in paths if self._files.exists(f"{path}/_SUCCESS")), None
        )

    def _load(
        self, path: str, schema: StructType | str | None, file_format: str
    ) -> DataFrame:
        return self.spark.read.load(
            path, file_format, schema, **_get_format_options(file_format)
        )


def _get_format_options(file_format: str) -> Mapping[str, str]:
    return CSV_OPTIONS if file_format == "csv" else {}
