"""A source that reads Parquet exports, with one file or folder per table."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tableferry.concurrency import map_concurrently
from tableferry.sources.files import Folder, escape_glob

SUFFIX = ".parquet"

# Large enough to saturate a big cluster, small enough to retry after a failure.
FILES_PER_BATCH = 10_000


class TableFolder:
    """Tables stored as ``<name>.parquet``, or as a folder ``<name>`` of Parquet files."""

    def __init__(
        self, spark: SparkSession, path: str, files_per_portion: int = FILES_PER_BATCH
    ) -> None:
        self.spark = spark
        self._files_per_portion = files_per_portion
        self._folder = Folder(spark, path)
        self._opened: dict[str, DataFrame] = {}

    @cached_property
    def table_names(self) -> list[str]:
        """The sorted names of the tables in the folder."""
        entries = self._folder.names()
        tables = (
            entry
            for entry in entries
            if entry.endswith(SUFFIX) or self._folder.is_folder(entry)
        )
        return sorted({entry.removesuffix(SUFFIX) for entry in tables})

    def stored_bytes(self, name: str) -> int:
        """Return the total size of a table's files in bytes."""
        return self._folder.size(self._entry(name))

    def read(self, name: str) -> DataFrame:
        """Read a table. Its files are listed only once, so later calls see the same set of files."""
        if name not in self._opened:
            self._opened[name] = self.spark.read.parquet(
                escape_glob(f"{self._folder.path}/{self._entry(name)}")
            )
        return self._opened[name]

    def portions(self, name: str, start_batch: int = 0) -> Iterator[DataFrame]:
        """Yield a table in file batches from ``start_batch`` on. Batches are deterministic for a given set of files."""
        df = self.read(name)
        files = df.inputFiles()
        if len(files) <= self._files_per_portion:
            yield from [df][start_batch:]
            return
        reader = self.spark.read.schema(df.schema).option(
            "basePath", f"{self._folder.path}/{self._entry(name)}"
        )
        for file_batch in batched(
            sorted(files)[start_batch * self._files_per_portion :],
            self._files_per_portion,
        ):
            yield reader.parquet(*(escape_glob(unquote(uri)) for uri in file_batch))

    def count(self, name: str) -> int:
        """Return a table's exact row count, which is available from the Parquet footers."""
        return self.read(name).count()

    def read_many(self, *names: str) -> dict[str, DataFrame]:
        """Read several tables, loading their schemas concurrently."""
        return map_concurrently(self.spark, self.read, names)

    def _entry(self, name: str) -> str:
        return (
            name
            if not self._folder.exists(name + SUFFIX) and self._folder.exists(name)
            else name + SUFFIX
        )
