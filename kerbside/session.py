"""Spark session setup for the CLI and tests.

These settings do not affect results, so the library also works with an externally created session.
"""

import os
import re
import threading
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splitting a skewed join key is worth the extra shuffle it can cause.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Raw files are a few kilobytes each. The 4 MB default would limit each task to 32 files.
    "spark.sql.files.openCostInBytes": "256k",
    # A packed poll can be hundreds of kilobytes, and the vectorized reader holds a whole batch of rows in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down micro-batch planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One load uses several hundred generated classes, and every later batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_SPLIT_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
_ADVISORY_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)

_setting_locks: dict[str, threading.RLock] = defaultdict(threading.RLock)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session. Leave ``master`` unset under ``spark-submit``; ``settings`` override the defaults."""
    builder = SparkSession.builder.appName("kerbside").config(map=DEFAULT_SETTINGS)
    if master:
        builder = builder.master(master)
    if master and master.startswith("local"):
        builder = builder.config("spark.sql.shuffle.partitions", os.cpu_count() or 1)
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def temporary_setting(
    spark: SparkSession, key: str, value: str | int | bool
) -> Iterator[None]:
    """Override a session setting within a ``with`` block. A lock serializes threads that override the same key."""
    with _setting_locks[key]:
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_value)


def _get_setting_bytes(spark: SparkSession, key: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", spark.conf.get(key).lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


@contextmanager
def splits_of_at_most(spark: SparkSession, size: int) -> Iterator[None]:
    """Cap input splits at ``size`` bytes for jobs run within a ``with`` block. An existing lower limit is kept."""
    with temporary_setting(
        spark,
        _SPLIT_BYTES_SETTING,
        min(size, _get_setting_bytes(spark, _SPLIT_BYTES_SETTING)),
    ):
        yield


@contextmanager
def shuffles_in_parts(spark: SparkSession, count: int, size: int) -> Iterator[None]:
    """Temporarily use at least ``count`` shuffle partitions, coalescing small ones up to at most ``size`` bytes.

    If AQE partition coalescing is disabled, the session keeps its configured partition count.
    """
    current_count = int(
        spark.conf.get(_INITIAL_PARTITIONS_SETTING, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
    with (
        temporary_setting(
            spark,
            _ADVISORY_BYTES_SETTING,
            min(size, _get_setting_bytes(spark, _ADVISORY_BYTES_SETTING)),
        ),
        temporary_setting(
            spark, _INITIAL_PARTITIONS_SETTING, max(count, current_count)
        ),
    ):
        yield
