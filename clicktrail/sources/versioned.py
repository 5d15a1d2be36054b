"""A versioned Parquet table with atomic commits.

Spark's ``overwrite`` mode deletes before it writes, so it can neither read the table being replaced nor
fail safely. Instead, each commit writes to a new directory, then adds a small numbered manifest listing
the directories that make up the table::

    table/write=<id>/<partition column>=<value>/part-....parquet
    table/_manifests/version-0000000007.json

A table supports a single writer and any number of concurrent readers.
"""

import json
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clicktrail.schemas import Schema, to_struct_type
from clicktrail.sources.files import Folder, OwnPath

# Retain replaced files for this many more versions so that in-flight reads can finish.
GRACE_VERSIONS = 10

CommitMetadata = Mapping[str, Any]


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)

    @property
    def writes(self) -> set[str]:
        return {folder.split("/")[0] for folder in self.folders}


class VersionedTable:
    """A versioned table, optionally partitioned by one column of dates, integers or path-safe strings.

    Each write may include ``metadata``, which is committed atomically with the data. Jobs use it to record
    what they have loaded and detect repeated loads. If ``schema`` is given, the table reads as empty until
    the first commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        schema: Schema | None = None,
    ):
        self.spark = spark
        self.partition_by = partition_by
        self._blank = _Manifest(
            schema=None if schema is None else to_struct_type(schema).jsonValue()
        )
        self._root = Folder(spark, path)
        self._manifests = self._root / "_manifests"
        self._last_used: dict[OwnPath, int] = {}

    def version(self) -> int:
        """Return the current version, which is the number of commits so far."""
        names = self._manifests.names("version-")
        return (
            int(names[-1].removeprefix("version-").removesuffix(".json"))
            if names
            else 0
        )

    def notes(self) -> CommitMetadata:
        """Return the commit metadata, with the latest value for each key."""
        return self._current().notes

    def read(self, version: int | None = None) -> DataFrame:
        """Read the current version or a recent one. Supports partition pruning."""
        manifest = self._current() if version is None else self._manifest(version)
        if manifest.schema is None:
            raise FileNotFoundError(f"No table has been committed at {self._root.path}")
        return self._scan(manifest.folders, StructType.fromJson(manifest.schema))

    def append(self, rows: DataFrame, metadata: CommitMetadata | None = None) -> None:
        """Append rows without rewriting existing files."""
        self._change(rows, lambda folder: True, metadata)

    def replace_partitions(
        self,
        partition_values: Iterable[date | int | str],
        rows: DataFrame,
        metadata: CommitMetadata | None = None,
    ) -> None:
        """Drop the given partitions and append ``rows``, leaving other files untouched."""
        if self.partition_by is None:
            raise ValueError(f"The table at {self._root.path} has no partitions")
        dropped_partitions = {
            f"{self.partition_by}={value}" for value in partition_values
        }
        self._change(
            rows,
            lambda folder: folder.split("/")[-1] not in dropped_partitions,
            metadata,
        )

    def overwrite(
        self, rows: DataFrame, verify: Callable[[DataFrame], None] | None = None
    ) -> None:
        """Replace all rows. ``verify`` is called on the written data and may raise to abort the commit."""
        self._change(rows, lambda folder: False, None, verify)

    def unused_folders(self) -> list[str]:
        """List paths not referenced by the current version, for cleanup by the owner's retention policy."""
        current = self._current()
        unused = [
            name for name in self._root.names("write=") if name not in current.writes
        ]
        if self.partition_by:
            partitions = {
                folder
                for name in current.writes
                for folder in self._partitions(self._root / name)
            }
            unused += sorted(partitions - set(current.folders))
        return [f"{self._root.path}/{folder}" for folder in unused]

    def purge(self) -> list[str]:
        """Immediately delete obsolete data and manifests written by this instance. Reads that use them will fail.

        Files from earlier runs are never deleted. Their unused directories are returned for the owner to clean up.
        """
        current = self._current()
        for owned_path in list(self._last_used):
            if owned_path.name not in {
                *current.writes,
                _manifest_name(current.version),
            }:
                owned_path.discard()
                del self._last_used[owned_path]
            elif owned_path.name in current.writes and self.partition_by:
                for folder in set(self._partitions(owned_path)) - set(current.folders):
                    (owned_path / folder.rpartition("/")[2]).discard()
        return self.unused_folders()

    def _change(
        self,
        rows: DataFrame,
        should_retain: Callable[[str], bool],
        metadata: CommitMetadata | None,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> None:
        current = self._current()
        retained = [folder for folder in current.folders if should_retain(folder)]
        if retained:
            _require_same_schema(StructType.fromJson(current.schema), rows.schema)
        target = self._root.fresh("write=w")
        try:
            added = self._write(rows, target)
            if verify:
                verify(self._scan(added, rows.schema))
        except Exception:
            target.discard()
            raise
        updated = _Manifest(
            current.version + 1,
            rows.schema.jsonValue(),
            retained + added,
            {**current.notes, **(metadata or {})},
        )
        manifest_file = self._manifests.write_note(
            _manifest_name(updated.version), json.dumps(asdict(updated))
        )
        self._last_used.update(
            {target: updated.version, manifest_file: updated.version}
        )
        self._discard_own_replaced_files(updated)

    def _write(self, rows: DataFrame, target: OwnPath) -> list[str]:
        if self.partition_by is None:
            rows.write.parquet(target.path)
            return [target.name]
        rows.write.partitionBy(self.partition_by).parquet(target.path)
        return self._partitions(target)

    def _partitions(self, write_dir: Folder) -> list[str]:
        return [
            f"{write_dir.name}/{name}"
            for name in write_dir.names(f"{self.partition_by}=")
        ]

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        paths = [f"{self._root.path}/{folder}" for folder in folders]
        reader = self.spark.read.schema(schema)
        if paths:
            reader = reader.option("basePath", self._root.path)
        return reader.parquet(*paths).select(*schema.names)

    def _current(self) -> _Manifest:
        return self._manifest(self.version())

    def _manifest(self, version: int) -> _Manifest:
        return (
            _Manifest(**json.loads(self._manifests.read_note(_manifest_name(version))))
            if version
            else self._blank
        )

    def _discard_own_replaced_files(self, manifest: _Manifest) -> None:
        """Delete this writer's expired data and manifests to limit storage growth. Earlier runs' files are kept."""
        active_writes = manifest.writes
        for owned_path, version in list(self._last_used.items()):
            if owned_path.name in active_writes:
                self._last_used[owned_path] = manifest.version
            elif manifest.version - version > GRACE_VERSIONS:
                owned_path.discard()
                del self._last_used[owned_path]


def _manifest_name(version: int) -> str:
    return f"version-{version:010d}.json"


def _require_same_schema(expected: StructType, actual: StructType) -> None:
    if {f.name: f.dataType.simpleString() for f in expected} != {
        f.name: f.dataType.simpleString() for f in actual
    }:
        raise ValueError(
            f"Rows of {actual.simpleString()} don't fit a table of {expected.simpleString()}"
        )
