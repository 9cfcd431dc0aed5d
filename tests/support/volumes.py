"""Helpers for generating bulk input and measuring a job's shuffle size and task counts."""

from collections.abc import Callable
from contextlib import suppress
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import SparkSession

from kerbside.star import arrivals
from tests.support.rows import NOON, prediction, write_tables

NUM_CALLS = 20_000
HASH_DIGITS = 64


def write_bulk_calls(data_dir: Path) -> str:
    """Write input tables with one prediction for each of ``NUM_CALLS`` calls and return their directory."""
    return write_tables(
        data_dir,
        {
            "arrival_feed": [
                prediction(str(call_id), NOON) for call_id in range(NUM_CALLS)
            ]
        },
    )


def measure_shuffle_bytes_per_call(
    spark: SparkSession, job: Callable[[], object]
) -> float:
    """Run a job and return the size in bytes of the shuffle files it leaves on disk, divided by ``NUM_CALLS``."""
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for path in (
            path
            for local_dir in local_dirs
            for path in Path(local_dir).rglob("shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        return sizes

    sizes_before = get_shuffle_file_sizes()
    job()
    return (
        sum(
            size
            for path, size in get_shuffle_file_sizes().items()
            if path not in sizes_before
        )
        / NUM_CALLS
    )


def count_tasks_per_load(
    spark: SparkSession, data_dir: Path, job: Callable[[SparkSession, str], object]
) -> list[int]:
    """Count the tasks that sort predictions in each load, using files whose open costs total one 128 MB split."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "16m")
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    for part in range(8):
        write_tables(data_dir, {"arrival_feed": [prediction(str(part), NOON)]}, part)
    task_counts = []
    original_latest_per_key = arrivals.latest_per_key

    def spy_latest_per_key(df, keys, order):
        task_counts.append(df.rdd.getNumPartitions())
        return original_latest_per_key(df, keys, order)

    with patch.object(arrivals, "latest_per_key", spy_latest_per_key):
        job(session, str(data_dir))
    return task_counts
