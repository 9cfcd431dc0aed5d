"""Intermediate results that survive executor loss.

They are written to the shared directory set by ``spark.checkpoint.dir``. That setting is optional only in
local mode.
"""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kerbside import folders
from kerbside.session import temporary_setting

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Spark reads these settings when a DataFrame is marked for caching.
_COALESCE_CACHED_SETTING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_PARTITION_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

_setup_lock = threading.Lock()


def _create_local_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="kerbside-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's subdirectory of the shared checkpoint directory."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    with _setup_lock:
        current_dir = sc.getCheckpointDir() or ""
        if configured_dir and not current_dir.startswith(
            folders.qualify_path(spark, configured_dir) + "/"
        ):
            sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            sc.setCheckpointDir(_create_local_folder(sc.master))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate the lineage by writing to Parquet and reading the result back.

    Unlike a checkpoint, Parquet supports column pruning, and the planner sees the actual size rather
    than an estimate that compounds with every loop iteration.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and also return the named aggregates observed during the write."""
    observation = Observation()
    return materialize(rows.observe(observation, *aggregates)), observation.get


def materialize_with_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and also return how many match ``condition``. Used for loop termination checks."""
    materialized_df, metrics = materialize_with_metrics(
        rows, F.expr(f"count_if({condition})").alias("rows")
    )
    return materialized_df, metrics["rows"]


@contextmanager
def cached(rows: DataFrame, keep_partitioning: bool = False) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed.

    Small partitions are coalesced so that a small batch does not run as thousands of empty tasks. Set
    ``keep_partitioning`` for a large batch whose partitioning a downstream join can reuse.
    """
    with temporary_setting(
        rows.sparkSession, _COALESCE_CACHED_SETTING, not keep_partitioning
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def cached_evenly(
    rows: DataFrame, key: str, shuffled_bytes: int
) -> Iterator[DataFrame]:
    """Like ``cached``, but rebalance by ``key`` into partitions of about ``shuffled_bytes`` each when compressed."""
    with ExitStack() as stack:
        with temporary_setting(
            rows.sparkSession, _PARTITION_BYTES_SETTING, shuffled_bytes
        ):
            rebalanced_df = stack.enter_context(cached(rows.hint("rebalance", key)))
        yield rebalanced_df
