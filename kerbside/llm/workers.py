"""Helpers for running NumPy code on the executors over size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbside.frames import as_struct
from kerbside.llm import ragged
from kerbside.scratch import new_scratch_path

# Intermediate arrays are many times larger than the input text, so tasks process about this many bytes at a time.
SLICE_SIZE = 2 << 20
MAX_TASKS = 100_000

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Tasks constantly allocate and free arrays of a few megabytes. By default the memory is returned to the OS and
# page-faulted in again, which on virtual machines can take longer than the computation itself.
_MEMORY_REUSE_ENV = {
    "MALLOC_MMAP_THRESHOLD_": str(32 << 20),
    "MALLOC_TRIM_THRESHOLD_": str(96 << 20),
    "NUMPY_MADVISE_HUGEPAGE": "0",
    "ARROW_DEFAULT_MEMORY_POOL": "system",
}
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def _ship_library(spark: SparkSession) -> None:
    """Make the library importable on the executors. If it runs from an archive, Spark has shipped that already."""
    context = spark.sparkContext
    if context in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
    archive_path = spark._jvm.org.apache.hadoop.fs.Path(
        f"{new_scratch_path(spark, _PACKAGE_DIR.name)}.zip"
    )
    stream = archive_path.getFileSystem(spark._jsc.hadoopConfiguration()).create(
        archive_path
    )
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    context.addPyFile(archive_path.toString())
    _shipped_contexts.add(context)


def prepare_session(spark: SparkSession) -> None:
    """Ship the library and set memory defaults for the Python workers, without overriding existing settings."""
    _ship_library(spark)
    for name, value in _MEMORY_REUSE_ENV.items():
        spark.sparkContext.environment.setdefault(name, value)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 2 * SLICE_SIZE)


def batch_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to size-bounded slices of a text or list column."""
    prepare_session(spark)

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in ragged.slice_by_size(
                ragged.row_lengths(batch), SLICE_SIZE
            ):
                yield func(batch[row_slice])

    return F.arrow_udf(apply_in_slices, return_type)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices containing about ``size`` bytes or elements of ``column``."""
    for batch in batches:
        for row_slice in ragged.slice_by_size(ragged.row_lengths(batch[column]), size):
            yield batch[row_slice]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Iterable]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields the columns of each output batch in ``schema`` order."""
    prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(as_struct(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(list(columns), arrow_schema) for columns in func(batches)
        )

    return df.mapInArrow(process_partition, schema)


def map_shards(
    df: DataFrame, n_shards: int, func: Callable[[pa.Table], Iterable], schema: str
) -> DataFrame:
    """Apply ``func`` to the rows of each ``shard``. It must return columns in ``schema`` order.

    Shards are numbered from 0. Each is loaded into memory, so callers should derive ``n_shards`` from the data size.
    """
    prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(as_struct(schema))

    def process_shard(shard: pa.Table) -> pa.Table:
        return pa.table(list(func(shard)), schema=arrow_schema)

    # Shards are compute-heavy for their size, so give each its own partition, up to MAX_TASKS.
    repartitioned = df.withColumn("shard", F.col("shard").cast("int")).repartitionById(
        min(n_shards, MAX_TASKS), "shard"
    )
    return repartitioned.groupBy("shard").applyInArrow(process_shard, schema)


def shard_count(total_size: int, shard_size: int) -> int:
    return max(1, -(-total_size // shard_size))
