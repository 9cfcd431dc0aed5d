"""Merge-on-read Parquet tables with one current row per key.

Parquet files are immutable, so every write adds a numbered folder::

    <table>/generation=1/write_no=0/    a full snapshot
    <table>/generation=1/write_no=1/    the changes from one batch
    <table>/generation=1/write_no=8/    the merged changes from writes 1 to 7
    <table>/generation=2/write_no=0/    the next snapshot

Every 8th write merges its block of 8, every 64th its block of 64, and so on. A reader therefore opens at most a few
dozen folders, and each change is rewritten only a few times before it is compacted into the next snapshot.

A folder is committed once Spark writes its ``_SUCCESS`` marker, which makes each write atomic. Only the latest
generation is read; older ones are left to the storage retention policy. Concurrent writers are not supported.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from kerbside import folders
from kerbside.frames import as_struct, create_local_df
from kerbside.sinks import parquet

WRITE_NO_FIELD = StructField("write_no", IntegerType())

# Compact changes into a new snapshot once they reach this fraction of the current snapshot's size.
_COMPACTION_THRESHOLD = 0.25
# Part of the storage format: readers identify merged writes by their write number.
_MERGE_INTERVAL = 8


def _parse_folder_number(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _first_covered_write(write_no: int) -> int:
    """Return the first write number in the range that ``write_no`` covers."""
    span = 1
    while write_no and write_no % (span * _MERGE_INTERVAL) == 0:
        span *= _MERGE_INTERVAL
    return write_no - span + 1


def _parent_path(path: str) -> str:
    return path.rpartition("/")[0]


class SnapshotTable(ABC):
    """A table whose rows are identified by ``keys``, which may be null. ``partition`` is an optional date column.

    Every ``compact_every`` batches, the size of the changes is compared with the snapshot to decide whether to
    compact. This keeps the rewrite cost proportional to the changed rows, regardless of table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        partition: str | None = None,
        compact_every: int = 16,
    ):
        self.spark = spark
        self.path = folders.require_non_glob_path(path)
        self.schema = as_struct(schema)
        self.keys = list(keys)
        self.values = [name for name in self.schema.names if name not in keys]
        self.partition = partition
        self.compact_every = compact_every

    @abstractmethod
    def _with_changes(
        self, snapshot_path: str, change_paths: Sequence[str]
    ) -> DataFrame:
        """Return the current rows by applying subsequent changes to a snapshot."""

    @abstractmethod
    def _folded(self, change_paths: Sequence[str]) -> DataFrame:
        """Merge the changes in ``change_paths`` into one net change per key."""

    def exists(self) -> bool:
        return self._live_generation() is not None

    def current(self) -> DataFrame:
        """Return the current rows. Later writes do not affect the returned DataFrame."""
        live_paths = self._live_folders()
        df = (
            self._with_changes(live_paths[0], live_paths[1:])
            if len(live_paths) > 1
            else self._read(live_paths)
        )
        return df.selectExpr(*self.schema.names)

    def replace(self, df: DataFrame, arranged: bool = False) -> int:
        """Overwrite the table with ``df`` and return the row count. See ``parquet.append`` for ``arranged``."""
        folder = f"{self.path}/generation={self._unused_number(self.path, 'generation')}/{WRITE_NO_FIELD.name}=0"
        return parquet.append(
            df.selectExpr(*self.schema.names), folder, self.partition, arranged
        )

    def _add_changes(
        self, generation_path: str, changes_df: DataFrame, *count_exprs: Column
    ) -> dict[str, int]:
        write_no = self._unused_number(generation_path, WRITE_NO_FIELD.name)
        write_no += write_no % _MERGE_INTERVAL == 0
        counts = parquet.append_with_counts(
            changes_df,
            f"{generation_path}/{WRITE_NO_FIELD.name}={write_no}",
            self.partition,
            *count_exprs,
        )
        batch_count = write_no - write_no // _MERGE_INTERVAL
        if batch_count % self.compact_every == 0 and self._has_outgrown_snapshot(
            generation_path
        ):
            self.replace(self.current())
        elif (merge_no := write_no + 1) % _MERGE_INTERVAL == 0:
            covered_paths = [
                folder
                for folder in self._live_folders()
                if _parse_folder_number(folder) >= _first_covered_write(merge_no)
            ]
            parquet.append(
                self._folded(covered_paths),
                f"{generation_path}/{WRITE_NO_FIELD.name}={merge_no}",
                self.partition,
            )
        return counts

    def _has_outgrown_snapshot(self, generation_path: str) -> bool:
        snapshot_size = folders.size_in_bytes(
            self.spark, f"{generation_path}/{WRITE_NO_FIELD.name}=0"
        )
        return (
            folders.size_in_bytes(self.spark, generation_path)
            >= (1 + _COMPACTION_THRESHOLD) * snapshot_size
        )

    def _is_finished(self, folder: str) -> bool:
        return folders.exists(self.spark, f"{folder}/_SUCCESS")

    def _live_generation(self) -> str | None:
        generation_paths = self._newest_first(self.path, "generation")
        return next(
            (
                folder
                for folder in generation_paths
                if self._is_finished(f"{folder}/{WRITE_NO_FIELD.name}=0")
            ),
            None,
        )

    def _live_folders(self) -> list[str]:
        """List the latest generation's committed writes, snapshot first, excluding those superseded by a merge."""
        generation_path = self._live_generation()
        live_paths = []
        for folder in (
            self._newest_first(generation_path, WRITE_NO_FIELD.name)
            if generation_path
            else ()
        ):
            if (
                not live_paths
                or _parse_folder_number(folder)
                < _first_covered_write(_parse_folder_number(live_paths[-1]))
            ) and self._is_finished(folder):
                live_paths.append(folder)
        return live_paths[::-1]

    def _newest_first(self, parent: str, prefix: str) -> list[str]:
        paths = (
            f"{parent}/{name}"
            for name in folders.names(self.spark, parent)
            if name.startswith(f"{prefix}=")
        )
        return sorted(paths, key=_parse_folder_number, reverse=True)

    def _unused_number(self, parent: str, prefix: str) -> int:
        return 1 + next(
            map(_parse_folder_number, self._newest_first(parent, prefix)), 0
        )

    def _read(self, paths: Sequence[str], *extra_fields: StructField) -> DataFrame:
        schema = StructType([*self.schema, WRITE_NO_FIELD, *extra_fields])
        if not paths:
            return create_local_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", _parent_path(paths[0]))
            .parquet(*paths)
        )
