"""Write documents to exact paths in a lake.

Used only to unpack a table of raw files into a poller's folder layout. File names in that layout encode the poll time,
but Spark's writers generate their own names. Executors therefore write through Arrow's file systems (local, HDFS, S3,
GCS and Azure), which take their endpoints and credentials from the environment rather than from Spark.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside import folders

# Characters to escape in names derived from data: prefixes that hide a file from Spark or allow path traversal,
# characters that are invalid in Hadoop paths, and the escape character itself.
_UNSAFE_NAME_PATTERN = r"^[._]|[\x00-\x1f%:\\]"
# File systems that expose partially written files.
_FILESYSTEMS_NEEDING_RENAME = ("local", "hdfs")
# Remote writes are bound by latency rather than throughput, so each task keeps this many requests in flight.
_MAX_CONCURRENT_REQUESTS = 16


def write_files(files: DataFrame, lake: str) -> int:
    """Write each ``file_text`` to its ``file_path`` under the lake and return the number of changed files.

    Paths must be unique. Each file is written atomically and skipped if its content is unchanged, so tasks
    and jobs are idempotent. Unsafe characters in a path are percent-encoded.
    """
    lake_uri = folders.to_arrow_uri(files.sparkSession, lake)

    # These helpers are nested so they are serialized with the task and executors need only pyarrow.
    def escape_segment(segment: str) -> str:
        return re.sub(
            _UNSAFE_NAME_PATTERN,
            lambda match: f"%{ord(match.group()):02X}",
            segment or "\0",
        )

    def write_if_changed(filesystem: FileSystem, path: str, content: bytes) -> bool:
        if filesystem.get_file_info(path).size == len(content):
            with filesystem.open_input_file(path) as existing_file:
                if existing_file.read() == content:
                    return False
        write_path = path
        if filesystem.type_name in _FILESYSTEMS_NEEDING_RENAME:
            filesystem.create_dir(posixpath.dirname(path))
            write_path = f"{posixpath.dirname(path)}/_{uuid.uuid4().hex}"
        with filesystem.open_output_stream(write_path, compression=None) as output:
            output.write(content)
        if write_path != path:
            filesystem.move(write_path, path)
        return True

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(lake_uri)
        changed_count = 0
        with ThreadPoolExecutor(
            1 if filesystem.type_name == "local" else _MAX_CONCURRENT_REQUESTS
        ) as pool:
            for batch in batches:
                paths, contents = (column.to_pylist() for column in batch.columns)
                target_paths = [
                    posixpath.join(root, *map(escape_segment, path.split("/")))
                    for path in paths
                ]
                changed_count += sum(
                    pool.map(
                        partial(write_if_changed, filesystem), target_paths, contents
                    )
                )
        yield pa.record_batch({"changed": [changed_count]})

    rebalanced_df = files.select("file_path", F.col("file_text").cast("binary")).hint(
        "rebalance", "file_path"
    )
    return (
        rebalanced_df.mapInArrow(write_partition, "changed bigint")
        .agg(F.sum("changed"))
        .first()[0]
        or 0
    )
