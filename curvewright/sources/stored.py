"""Atomic, idempotent appends and upserts on plain Parquet.

Each write goes to a new versioned folder and is committed once Spark writes its success marker.
Nothing is overwritten, so write cost scales with the size of the change rather than the table,
readers never see a partial write, and an interrupted write can simply be retried. Concurrent
writers are not supported.

Small writes are compacted as they accumulate. A table instance then deletes the superseded folders
that it wrote itself. Superseded folders from earlier runs are not deleted, only listed by
``superseded_folders``.
"""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by

from curvewright.session import broadcast_if_small
from curvewright.sources.folders import (
    list_committed_dirs,
    get_fs_and_path,
    writer_with_success_marker,
    read_folders,
)

VERSION = "version"

# Folder kinds: a single write, a full snapshot, or a log's compacted writes since its last segment.
DELTA, FULL, SEGMENT = "delta", "full", "segment"


class _Folder(NamedTuple):
    version: int
    kind: str
    path: str


@dataclass(frozen=True)
class _VersionedTable(ABC):
    """Base class for a versioned table stored under ``path`` with the DDL ``schema``.

    Attributes:
        max_deltas: Maximum number of delta folders to accumulate before compaction.
    """

    spark: SparkSession
    path: str
    schema: str
    max_deltas: int = field(default=64, kw_only=True)
    _own_folders: dict[int, str] = field(default_factory=dict, init=False, repr=False)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._folders())

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max((folder.version for folder in self._folders()), default=-1)

    def superseded_folders(self) -> list[str]:
        """List folders unused by both the current and previous version, for a retention job."""
        return [folder.path for folder in self._superseded()]

    @abstractmethod
    def _live(self, folders: list[_Folder]) -> list[_Folder]:
        """Return the subset of ``folders`` needed to read the table as of the last one."""

    def _live_folders(self, before: int | None = None) -> list[_Folder]:
        return self._live(
            [f for f in self._folders() if before is None or f.version < before]
        )

    def _superseded(self) -> list[_Folder]:
        folders = self._folders()
        retained = {*self._live(folders), *self._live(folders[:-1])}
        return [folder for folder in folders if folder not in retained]

    def _is_applied(self, version: int) -> bool:
        """Return whether ``version`` is already committed.

        Only the latest write is ever retried, so an older version means the numbering was reset
        and raises ``ValueError``.
        """
        current = self.version()
        if version < current:
            raise ValueError(
                f"{self.path} is at version {current}, so it can't take version {version}. "
                "Was the stream's checkpoint removed?"
            )
        return version == current

    def _folders(self) -> list[_Folder]:
        """List the committed folders in version order."""
        folders = []
        for path in list_committed_dirs(self.spark, f"{self.path}/[0-9]*-*-*"):
            version, kind, _ = path.rpartition("/")[2].split("-")
            folders.append(_Folder(int(version), kind, path))
        return sorted(folders)

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        path = f"{self.path}/{version:010d}-{kind}-{uuid.uuid4().hex[:12]}"
        writer_with_success_marker(df).parquet(path)
        self._expire_own_folders()
        self._own_folders[version] = path

    def _expire_own_folders(self) -> None:
        for folder in self._superseded() if self._own_folders else ():
            if folder.version in self._own_folders:
                fs, path = get_fs_and_path(
                    self.spark, self._own_folders.pop(folder.version)
                )
                fs.delete(path, True)

    def _read(self, folders: Sequence[_Folder], schema: str) -> DataFrame:
        return read_folders(
            self.spark, [folder.path for folder in folders], schema, self.path
        )


class BatchLog(_VersionedTable):
    """An append-only table whose writes are idempotent by batch id."""

    def append(self, df: DataFrame, batch_id: int) -> bool:
        """Append a batch. Return False without writing if it is already committed."""
        if self._is_applied(batch_id):
            return False
        deltas = [folder for folder in self._live_folders() if folder.kind == DELTA]
        if len(deltas) < self.max_deltas:
            self._write(df, batch_id, DELTA)
        else:
            self._write(
                self._read(deltas, self.schema).unionByName(df), batch_id, SEGMENT
            )
        return True

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._read(self._live_folders(), self.schema)

    def _live(self, folders: list[_Folder]) -> list[_Folder]:
        cutoff = max(
            (folder.version for folder in folders if folder.kind == SEGMENT), default=-1
        )
        return [
            folder
            for folder in folders
            if folder.kind == SEGMENT or folder.version > cutoff
        ]


@dataclass(frozen=True)
class KeyedTable(_VersionedTable):
    """A merge-on-read table with one current row per key.

    An upsert writes a ``delta`` folder, and reads merge the deltas with the latest ``full``
    snapshot. Once ``max_deltas`` accumulate, the next upsert compacts them into a new snapshot.

    Attributes:
        keys: Primary key columns. They must not be null.
        merge: For each non-key column, the aggregate that combines rows with the same key.
            Defaults to last-write-wins.
        is_clustered: Whether each write is sorted by key across its files, so that a filter on the
            first key skips most of them.
    """

    keys: Sequence[str]
    merge: Mapping[str, Column] | None = None
    is_clustered: bool = False

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or the rows as they were prior to version ``before``."""
        return self.read_with_version(before).drop(VERSION)

    def count_stored(self) -> int:
        """Count the rows a read must scan, including superseded row versions."""
        return self._read_versions(self._live_folders()).count()

    def read_with_version(
        self, before: int | None = None, n_tasks: int | None = None
    ) -> DataFrame:
        """Like ``read``, but include the ``version`` of the last upsert to each row.

        If ``n_tasks`` is set, the rows are first repartitioned by key. That shuffle is reused to
        merge the deltas and for any downstream join on the keys.
        """

        def read_partitioned(selected: Sequence[_Folder]) -> DataFrame:
            df = self._read_versions(selected)
            return df.repartition(n_tasks, *self.keys) if n_tasks and selected else df

        folders = self._live_folders(before)
        keys = list(self.keys)
        base = read_partitioned(folders[:1])
        deltas = folders[1:]
        if not deltas:
            return base
        changes = read_partitioned(deltas)
        changed_keys = broadcast_if_small(changes.select(*keys))
        if self.merge:
            changes = changes.unionByName(base.join(changed_keys, keys, "left_semi"))
        if self.merge or len(deltas) > 1:
            changes = self._one_row_per_key(changes)
        unchanged = base.join(changed_keys, keys, "left_anti")
        return unchanged.unionByName(changes).select(*base.columns)

    def upsert(self, df: DataFrame, version: int | None = None) -> bool:
        """Insert or update the rows of ``df``, which must have unique keys.

        Callers that may retry, such as streams, pass ``version`` to make the write idempotent.
        Return False without writing if that version is already committed.
        """
        if version is None:
            version = self.version() + 1
        elif self._is_applied(version):
            return False
        folders = self._live_folders()
        df = df.withColumn(VERSION, lit(version).cast("bigint"))
        kind = DELTA if folders else FULL
        if len(folders) > self.max_deltas:
            df = self._one_row_per_key(self._read_versions(folders).unionByName(df))
            kind = FULL
        self._write(df.orderBy(*self.keys) if self.is_clustered else df, version, kind)
        return True

    def _one_row_per_key(self, df: DataFrame) -> DataFrame:
        value_columns = (
            name for name in df.columns if name not in (*self.keys, VERSION)
        )
        merge = self.merge or {name: max_by(name, VERSION) for name in value_columns}
        agg_exprs = (aggregate.alias(name) for name, aggregate in merge.items())
        return df.groupBy(*self.keys).agg(*agg_exprs, F.max(VERSION).alias(VERSION))

    def _read_versions(self, folders: Sequence[_Folder]) -> DataFrame:
        return self._read(folders, f"{self.schema}, {VERSION} bigint")

    def _live(self, folders: list[_Folder]) -> list[_Folder]:
        start = max(
            (i for i, folder in enumerate(folders) if folder.kind == FULL), default=0
        )
        return folders[start:]
