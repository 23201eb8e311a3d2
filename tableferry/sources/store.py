"""Target tables with atomic commits, so an interrupted job never leaves a partial update.

Spark writes each batch of rows to its own folder. The rows become part of the table only when a small
manifest listing that folder is committed. Readers therefore see either the old or the new snapshot, a
batch can be validated before it is published, and no file is ever modified or deleted.

A manifest lists only the folders added since an earlier manifest, its ``base``. Lists of equal length
are merged, like carries in a binary counter, which keeps both the manifest and its chain of bases short.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tableferry.concurrency import map_concurrently, run_concurrently
from tableferry.errors import TargetError
from tableferry.frames import with_sql_columns, create_local_df
from tableferry.functions.sql import quoted
from tableferry.session import scratch_path
from tableferry.sources.files import Folder, folder_name, escape_glob


class IdempotencyKey(NamedTuple):
    """Identifies a write so a rerun can detect that it was committed. Numbers increase monotonically per writer."""

    writer: str
    number: int = 0


class StagedWrite(NamedTuple):
    """Data that is written but not yet committed to the table. ``rows`` reads the staged files."""

    folder: str
    rows: DataFrame


@dataclass
class _Manifest:
    version: int = 0
    schema: dict[str, Any] | None = None
    base: int = 0
    folders: list[str] = field(default_factory=list)
    deliveries: dict[str, int] = field(default_factory=dict)
    properties: dict[str, Any] = field(default_factory=dict)


class StoredTable:
    """A table stored in a folder. Supports one writer at a time and any number of readers."""

    file_format = "parquet"
    file_options: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._seen_version = 0

    @property
    def version(self) -> int:
        """The latest committed version, or 0 if the table does not exist.

        Manifest versions are contiguous, so an exponential search finds the latest without listing the folder.
        """
        version, step = self._seen_version, 1
        while step:
            if self._folder.exists(_manifest_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._seen_version = version
        return version

    def exists(self) -> bool:
        """Return whether the table exists, even if it is empty."""
        return self.version > 0

    def holds(self, delivery: IdempotencyKey | None) -> bool:
        """Return whether the write with this idempotency key has been committed to the table."""
        return (
            delivery is not None
            and self.next_delivery(delivery.writer).number > delivery.number
        )

    def next_delivery(self, writer: str) -> IdempotencyKey:
        """Return the writer's next uncommitted idempotency key for this table."""
        return IdempotencyKey(writer, self._latest().deliveries.get(writer, -1) + 1)

    @property
    def schema(self) -> StructType:
        """The table schema; raises ``TargetError`` if the table does not exist."""
        return StructType.fromJson(self._existing().schema)

    @property
    def properties(self) -> dict[str, Any]:
        """Metadata stored with the table, such as its comment and identity value."""
        return self._latest().properties

    def data_paths(self) -> list[str]:
        """Return the data folder paths of the current snapshot, oldest first."""
        return [f"{self.path}/{folder}" for folder in self._folders(self._latest())]

    def data_sizes(self) -> list[int]:
        """Return the size in bytes of each folder in :meth:`data_paths`."""
        return [self._folder.size(folder) for folder in self._folders(self._latest())]

    def unused_paths(self) -> list[str]:
        """Return the folders of overwritten or uncommitted data, which are safe to delete once no job is running."""
        data_folders = {
            name for name in self._folder.names() if name.startswith("rows-")
        }
        referenced_folders = {
            folder.partition("/")[0] for folder in self._folders(self._existing())
        }
        return [
            f"{self.path}/{folder}"
            for folder in sorted(data_folders - referenced_folders)
        ]

    def read(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the current snapshot or the given data folders. Later commits don't affect the returned DataFrame."""
        manifest = self._existing()
        return self._open(
            self._folders(manifest) if folders is None else folders,
            StructType.fromJson(manifest.schema),
        )

    def read_with_folder(self, *columns: str) -> DataFrame:
        """Read the given columns, followed by a ``_folder`` column with each row's data folder."""
        folder_expr = (
            "regexp_extract(_metadata.file_path, '.*/(rows-.+)/[^/]+', 1) AS _folder"
        )
        return self.read().selectExpr(
            *map(quoted, columns), folder_expr if self.data_paths() else "'' AS _folder"
        )

    def create(self, schema: StructType, **properties: Any) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._commit(_Manifest(schema=schema.jsonValue(), properties=properties))

    def set_properties(self, **properties: Any) -> None:
        """Add or update table properties without modifying the data."""
        manifest = self._existing()
        manifest.base, manifest.folders = manifest.version, []
        manifest.properties.update(properties)
        self._commit(manifest)

    def draft(self, rows: DataFrame, **options: str) -> StagedWrite:
        """Stage rows in a new data folder without committing them. ``options`` are passed to Spark's writer."""
        folder = f"rows-{uuid.uuid4().hex}"
        rows.write.save(
            f"{self.path}/{folder}", self.file_format, **self.file_options, **options
        )
        return StagedWrite(folder, self._open([folder], rows.schema))

    def publish(
        self,
        staged: StagedWrite,
        *,
        replace: bool | Collection[str],
        delivery: IdempotencyKey | None = None,
        **properties: Any,
    ) -> None:
        """Atomically commit a staged write and properties, replacing all data, the given folders or nothing."""
        manifest = self._latest()
        if replace is True or manifest.schema is None:
            manifest.schema, manifest.base, manifest.folders = (
                staged.rows.schema.jsonValue(),
                0,
                [],
            )
        elif (
            StructType.fromJson(manifest.schema).simpleString()
            != staged.rows.schema.simpleString()
        ):
            raise TargetError(
                f"{self.path} has other columns than {staged.rows.schema.simpleString()}"
            )
        elif replace:
            manifest.base, manifest.folders = 0, [
                folder for folder in self._folders(manifest) if folder not in replace
            ]
        else:
            manifest.base, manifest.folders = manifest.version, []
        manifest.folders.append(staged.folder)
        manifest.properties.update(properties)
        if delivery:
            manifest.deliveries[delivery.writer] = delivery.number
        self._commit(manifest)

    def withdraw(self, writer: str) -> None:
        """Roll the table back to its state before the writer's first commit."""
        latest = previous = self._latest()
        while writer in previous.deliveries:
            previous = self._manifest(previous.version - 1)
        if previous is not latest:
            previous.version, previous.schema = (
                latest.version,
                previous.schema or latest.schema,
            )
            self._commit(previous)

    def replace_with_unmarked(self, rows: DataFrame, marker_col: str) -> DataFrame:
        """Overwrite the table with the rows where ``marker_col`` is null, dropping that column.

        Return the remaining rows, read back from storage. Both sets share one write, so the input is computed once.
        """
        folder = self.draft(
            with_sql_columns(rows, is_marked=f"{quoted(marker_col)} IS NOT NULL"),
            partitionBy="is_marked",
        ).folder
        unmarked_folder, marked_folder = (
            f"{folder}/is_marked={value}" for value in ("false", "true")
        )
        if self._folder.exists(unmarked_folder):
            self.publish(
                StagedWrite(
                    unmarked_folder,
                    self._open([unmarked_folder], rows.drop(marker_col).schema),
                ),
                replace=True,
            )
        else:
            self.replace(rows.drop(marker_col).limit(0))
        return self._open(
            list(filter(self._folder.exists, [marked_folder])), rows.schema
        )

    def replace(
        self, rows: DataFrame, delivery: IdempotencyKey | None = None, **properties: Any
    ) -> DataFrame:
        """Overwrite the table with ``rows`` unless ``delivery`` is already committed, and return the stored data."""
        if self.holds(delivery):
            return self.read()
        staged = self.draft(rows)
        self.publish(staged, replace=True, delivery=delivery, **properties)
        return staged.rows

    def append(
        self, rows: DataFrame, delivery: IdempotencyKey | None = None, **properties: Any
    ) -> None:
        """Append ``rows`` to the table unless ``delivery`` is already committed."""
        if not self.holds(delivery):
            self.publish(
                self.draft(rows), replace=False, delivery=delivery, **properties
            )

    def _open(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return create_local_df(self.spark, [], schema.toNullable())
        paths = [escape_glob(f"{self.path}/{folder}") for folder in folders]
        return self.spark.read.load(
            paths, self.file_format, schema, **self.file_options
        )

    def _latest(self) -> _Manifest:
        return self._manifest(self.version)

    def _manifest(self, version: int) -> _Manifest:
        return (
            _Manifest(**json.loads(self._folder.read_text(_manifest_name(version))))
            if version
            else _Manifest()
        )

    def _existing(self) -> _Manifest:
        manifest = self._latest()
        if not manifest.version:
            raise TargetError(f"there is no table at {self.path}")
        return manifest

    def _folders(self, manifest: _Manifest) -> list[str]:
        return (
            self._folders(self._manifest(manifest.base)) if manifest.base else []
        ) + manifest.folders

    def _commit(self, manifest: _Manifest) -> None:
        while manifest.base and len(
            (base := self._manifest(manifest.base)).folders
        ) <= len(manifest.folders):
            manifest.base, manifest.folders = base.base, base.folders + manifest.folders
        manifest.version += 1
        self._folder.create_text(
            _manifest_name(manifest.version), json.dumps(asdict(manifest), indent=1)
        )


def _manifest_name(version: int) -> str:
    return f"manifest-{version:08d}.json"


class Change(NamedTuple):
    """A pending write to a table: an append, or an overwrite if ``replace`` is set."""

    table: StoredTable
    rows: DataFrame
    replace: bool = False
    properties: Mapping[str, Any] | None = None


def write_and_publish_changes(delivery: IdempotencyKey, *changes: Change) -> None:
    """Stage writes to several tables concurrently, then commit them in order. A rerun skips committed changes."""
    pending = [change for change in changes if not change.table.holds(delivery)]
    staged_writes = run_concurrently(
        changes[0].table.spark,
        *(partial(change.table.draft, change.rows) for change in pending),
    )
    for change, staged in zip(pending, staged_writes):
        change.table.publish(
            staged,
            replace=change.replace,
            delivery=delivery,
            **(change.properties or {}),
        )


class Workspace:
    """The root folder for a job's output tables. Defaults to a new scratch path in the shared folder."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = (path or scratch_path(spark, "output")).rstrip("/")

    def location(self, *names: str) -> str:
        """Return the path for a table or group of tables. Names are escaped, so any catalog name is safe."""
        return "/".join([self.path, *map(folder_name, names)])

    def table(self, *names: str) -> StoredTable:
        """Return the table under the given groups and name. It need not exist yet."""
        return StoredTable(self.spark, self.location(*names))

    def store_all(
        self, group: str, tables: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Overwrite several tables in a group concurrently and return their stored data by name."""
        return map_concurrently(
            self.spark,
            lambda name: self.table(group, name).replace(tables[name]),
            tables,
        )

    def working_copy(self, source_df: DataFrame, *names: str) -> StoredTable:
        """Get or create a writable copy of read-only source data. A rerun reuses the copy with its earlier changes."""
        table = self.table(*names)
        if not table.exists():
            table.replace(source_df)
        return table
