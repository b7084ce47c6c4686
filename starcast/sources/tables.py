"""Versioned tables with atomic commits, so readers never see a partial write.

Every write goes to a new numbered directory, which becomes visible only once it contains a commit
marker. Nothing is renamed or overwritten, so commits are also atomic on object stores, and versions
from earlier runs remain available for rollback. Concurrent writers to one path are not supported.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from starcast.cluster import eager_shuffle_cleanup
from starcast.operators.ordering import get_latest_rows
from starcast.sources import files

_VERSION_PATTERN = "v" + "[0-9]" * 8
_COMMIT_MARKER = "_COMMITTED"


def write_parquet(rows: DataFrame, folder: str) -> None:
    """Write ``rows`` and their schema to a new directory, so reads can skip schema inference."""
    with eager_shuffle_cleanup(rows.sparkSession):
        rows.write.parquet(folder)
    files.write_json(
        rows.sparkSession, f"{folder}/_schema.json", rows.schema.jsonValue()
    )


def read_parquet(spark: SparkSession, *folders: str) -> DataFrame:
    """Read one or more directories written by ``write_parquet``."""
    schema = StructType.fromJson(files.read_json(spark, f"{folders[0]}/_schema.json"))
    return spark.read.schema(schema).parquet(*folders)


class VersionedFolder:
    """A directory of numbered versions, where the latest committed version is current."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def started(self) -> list[str]:
        """List the paths of all versions, including uncommitted ones, oldest first."""
        version_paths = files.glob(self.spark, f"{self.path}/{_VERSION_PATTERN}")
        return [
            f"{self.path}/{posixpath.basename(version)}" for version in version_paths
        ]

    def newest_first(self) -> Iterator[str]:
        """Iterate over committed versions, newest first, checking commit markers lazily."""
        return (
            v
            for v in reversed(self.started())
            if files.exists(self.spark, f"{v}/{_COMMIT_MARKER}")
        )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return any(self.newest_first())

    def current(self) -> str:
        """Return the path of the latest committed version."""
        for version in self.newest_first():
            return version
        raise FileNotFoundError(f"{self.path} holds no finished version")

    def begin(self) -> str:
        """Create the next version's directory, which readers ignore until it is committed."""
        version_paths = self.started()
        next_number = (
            int(posixpath.basename(version_paths[-1])[1:]) + 1 if version_paths else 1
        )
        version = f"{self.path}/v{next_number:08d}"
        files.make_folder(self.spark, version)
        return version

    def commit(self, version: str) -> None:
        """Write the commit marker that makes ``version`` visible to readers."""
        if not files.exists(self.spark, f"{version}/{_COMMIT_MARKER}"):
            files.write_json(self.spark, f"{version}/{_COMMIT_MARKER}", {})

    @contextmanager
    def new_version(self) -> Iterator[str]:
        """Yield a new version's directory and commit it if the ``with`` block succeeds."""
        version = self.begin()
        yield version
        self.commit(version)


class StoredTable:
    """A versioned Parquet table with JSON metadata, fully replaced on each write."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.versions = VersionedFolder(spark, path)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.versions.exists()

    def read(self) -> DataFrame:
        """Read the current snapshot. The returned DataFrame is unaffected by later writes."""
        return read_parquet(self.spark, f"{self.versions.current()}/rows")

    def read_with_notes(self) -> tuple[DataFrame, dict]:
        """Read the current snapshot and the metadata written with it."""
        version = self.versions.current()
        metadata = files.read_json(self.spark, f"{version}/notes.json")
        return read_parquet(self.spark, f"{version}/rows"), metadata

    def notes(self) -> dict:
        """Return the current metadata, or an empty dict if the table does not exist yet."""
        version = next(self.versions.newest_first(), None)
        return files.read_json(self.spark, f"{version}/notes.json") if version else {}

    def replace(self, rows: DataFrame, **metadata) -> None:
        """Replace the table's contents with ``rows``, which may be derived from ``read()``."""
        with self.versions.new_version() as version:
            write_parquet(rows, f"{version}/rows")
            files.write_json(self.spark, f"{version}/notes.json", metadata)


class BatchTable:
    """A table written incrementally in numbered batches, each applied exactly once.

    Each batch writes only its own rows, as a new part. ``combine`` merges rows from multiple parts
    into one row per key on read, and must accept its own output as input; without it the table is
    append-only. To stay within ``max_parts``, a batch compacts the newest parts into its own,
    stopping at a much larger part. Of the parts that this instance wrote and later compacted, the
    last ``max_parts`` are retained for in-flight readers and the rest are deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        max_parts: int = 32,
    ):
        self.spark = spark
        self.versions = VersionedFolder(spark, path)
        self._combine = combine
        self._max_parts = max_parts
        self._written = []

    def _notes(self) -> dict:
        """Return the last ``batch_id`` and the sizes of the ``parts`` by version, oldest first."""
        return StoredTable(self.spark, self.versions.path).notes() or {
            "batch_id": -1,
            "parts": {},
        }

    def _current_parts(self) -> list[str]:
        return list(
            files.read_json(self.spark, f"{self.versions.current()}/notes.json")[
                "parts"
            ]
        )

    def _rows(self, parts: Iterable[str]) -> DataFrame:
        return read_parquet(
            self.spark, *(f"{self.versions.path}/{name}/rows" for name in parts)
        )

    def _commit(
        self, batch_id: int, rows: DataFrame, retained_parts: dict[str, int]
    ) -> None:
        with self.versions.new_version() as version:
            write_parquet(rows, f"{version}/rows")
            size, _ = files.get_signature(self.spark, f"{version}/rows")
            parts = retained_parts | {posixpath.basename(version): size}
            metadata = {"batch_id": batch_id, "parts": parts}
            files.write_json(self.spark, f"{version}/notes.json", metadata)
        self._written.append(version)
        superseded = [
            path for path in self._written if posixpath.basename(path) not in parts
        ]
        for path in superseded[: -self._max_parts]:
            filesystem, resolved_path = files.resolve_path(self.spark, path)
            filesystem.delete(resolved_path, True)
            self._written.remove(path)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.versions.exists()

    def last_batch(self) -> int:
        """Return the ID of the last committed batch, or -1 if there is none."""
        return self._notes()["batch_id"]

    def initialise(self, rows: DataFrame) -> None:
        """Seed the table with ``rows``, unless it already exists."""
        if not self.exists():
            self._commit(-1, rows, {})

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        parts = self._current_parts()
        rows = self._rows(parts)
        return self._combine(rows) if self._combine and len(parts) > 1 else rows

    def add(self, batch_id: int, rows: DataFrame) -> None:
        """Add a batch idempotently, skipping a committed batch that is replayed after a restart."""
        metadata = self._notes()
        if batch_id <= metadata["batch_id"]:
            return
        parts = list(metadata["parts"].items())
        parts_to_compact = {}
        if len(parts) >= self._max_parts:
            while parts and (
                not parts_to_compact
                or parts[-1][1] <= 2 * sum(parts_to_compact.values())
            ):
                parts_to_compact.update([parts.pop()])
            rows = self._rows(parts_to_compact).unionByName(rows)
        self._commit(
            batch_id, self._combine(rows) if self._combine else rows, dict(parts)
        )


class KeyedTable(BatchTable):
    """A merge-on-read table with one row per ``key``; a batch writes only its upserted rows.

    Each row stores the ``batch_id`` that wrote it, which is -1 for the initial rows.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, max_parts: int = 8):
        super().__init__(spark, path, self._newest, max_parts)
        self.key = key

    def _newest(self, rows: DataFrame) -> DataFrame:
        return get_latest_rows(rows, self.key, order="batch_id").select(rows.columns)

    def initialise(self, rows: DataFrame) -> None:
        super().initialise(rows.withColumn("batch_id", lit(-1)))

    def add(self, batch_id: int, rows: DataFrame) -> None:
        super().add(batch_id, rows.withColumn("batch_id", lit(batch_id)))

    def upsert(self, rows: DataFrame) -> None:
        """Upsert full rows with unique keys as the next batch; they may derive from ``read()``."""
        self.add(self.last_batch() + 1, rows)

    def read(self) -> DataFrame:
        """Return the latest row for each key.

        The oldest part holds most of the rows, so it is only anti-joined, not aggregated.
        """
        base_part, *delta_parts = self._current_parts()
        base_df = self._rows([base_part])
        if not delta_parts:
            return base_df
        changes_df = self._rows(delta_parts)
        unchanged_df = base_df.join(changes_df.select(self.key), self.key, "anti")
        return (
            self._newest(changes_df) if len(delta_parts) > 1 else changes_df
        ).unionByName(unchanged_df)
