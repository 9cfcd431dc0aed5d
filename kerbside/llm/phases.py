"""Checkpointing between job phases: write results to shared storage and clean up shuffle files."""

from contextlib import ExitStack
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.scratch import materialize
from kerbside.session import temporary_setting

_CHECKPOINT_WRITE_CONF = {
    # Without this, shuffle files stay on the executors until the plan is garbage collected.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": 1,
}


def checkpoint_to_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a table that survives executor loss, and clean up its shuffle files."""
    with ExitStack() as stack:
        for key, value in _CHECKPOINT_WRITE_CONF.items():
            stack.enter_context(temporary_setting(df.sparkSession, key, value))
        return materialize(df)


def total(df: DataFrame, column: Column | str) -> Any:
    """Return the sum of a column, or 0 if it has no non-null values."""
    return df.agg(F.sum(column)).first()[0] or 0
