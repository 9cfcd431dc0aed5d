"""List and read large numbers of small files on the executors.

Spark's file readers collect metadata for every file on the driver. Here the listing stays distributed. Tasks use
Arrow's file systems, which take their endpoints and credentials from the environment rather than from Spark.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside import folders, scratch
from kerbside.frames import create_local_df

# The size is null for folders.
_LISTING_SCHEMA = "path string, size bigint"
_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 8 << 20
_BYTES_PER_TASK = 64 << 20
# Estimated cost of opening a file, expressed as bytes read.
_FILE_OPEN_COST_BYTES = 16 << 10


def is_visible_to_executors(spark: SparkSession, root: str, path: str) -> bool:
    """Check whether a task can find ``root/path`` via Arrow. Some stores are accessible only to Spark's readers."""
    uri = folders.to_arrow_uri(spark, root)

    def check_exists(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            filesystem, base_path = FileSystem.from_uri(uri)
            found = (
                filesystem.get_file_info(f"{base_path}/{path}").type
                != FileType.NotFound
            )
        except (OSError, pa.ArrowException):
            found = False
        yield pa.record_batch({"found": [found]})

    return (
        spark.range(1, numPartitions=1)
        .mapInArrow(check_exists, "found boolean")
        .first()
        .found
    )


def list_files(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Recursively list the ``path`` (relative to ``root``) and ``size`` of every file under ``root/folder``.

    As in Spark's readers, hidden entries and empty files are skipped. Each level is listed in parallel.
    """
    uri = folders.to_arrow_uri(spark, root)

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = FileSystem.from_uri(uri)
        for batch in batches:
            for parent in batch["path"].to_pylist():
                entries = [
                    {
                        "path": f"{parent}/{entry.base_name}",
                        "size": entry.size if entry.is_file else None,
                    }
                    for entry in filesystem.get_file_info(
                        FileSelector(f"{base_path}/{parent}")
                    )
                    if entry.type in (FileType.File, FileType.Directory)
                    and not (
                        entry.base_name.startswith(("_", "."))
                        or entry.base_name.endswith("._COPYING_")
                    )
                ]
                yield from pa.Table.from_pylist(entries, batch.schema).to_batches(
                    _ENTRIES_PER_BATCH
                )

    files_df = create_local_df(spark, _LISTING_SCHEMA)
    folders_df = create_local_df(spark, _LISTING_SCHEMA, [(folder, None)])
    folder_count = 1
    while folder_count:
        repartitioned_df = folders_df.repartition(
            min(folder_count, spark.sparkContext.defaultParallelism), "path"
        )
        entries_df, folder_count = scratch.materialize_with_count(
            repartitioned_df.mapInArrow(list_entries, _LISTING_SCHEMA), "size IS NULL"
        )
        files_df = files_df.union(entries_df.filter("size > 0"))
        folders_df = entries_df.filter("size IS NULL")
    return files_df


def read_listed_files(listing_df: DataFrame, root: str) -> DataFrame:
    """Return ``path`` and ``content`` for a subset of the ``list_files`` output, limiting the work per task."""
    spark = listing_df.sparkSession
    uri = folders.to_arrow_uri(spark, root)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = FileSystem.from_uri(uri)
        buffered_files, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with filesystem.open_input_stream(
                f"{base_path}/{path}", compression=None
            ) as stream:
                buffered_files.append({"path": path, "content": stream.read()})
            buffered_bytes += len(buffered_files[-1]["content"])
            if buffered_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffered_files)
                buffered_files, buffered_bytes = [], 0
        if buffered_files:
            yield pa.RecordBatch.from_pylist(buffered_files)

    total_cost_bytes = (
        listing_df.agg(F.sum(F.col("size") + _FILE_OPEN_COST_BYTES)).first()[0] or 0
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_cost_bytes // _BYTES_PER_TASK + 1
    )
    return (
        listing_df.select("path")
        .repartition(num_partitions, "path")
        .mapInArrow(read_partition, "path string, content binary")
    )
