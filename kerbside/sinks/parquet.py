"""Shared table writer helpers for file format, file sizing and date partitions.

Dates are yyyy-MM-dd strings, as in partition folder names; ``None`` represents the null partition.
"""

import secrets
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation
from pyspark.sql import functions as F


def create_append_writer(rows: DataFrame) -> DataFrameWriter:
    """Create an append-mode writer that ignores uncommitted output from earlier failed writes."""
    options = {
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
        # Hadoop's committer publishes every finished task it finds under _temporary/<attempt>. A unique attempt
        # id prevents this write from committing another write's task output.
        "mapreduce.job.application.attempt.id": 1 + secrets.randbits(30),
    }
    return rows.write.mode("append").options(**options)


def write(rows: DataFrame, path: str, partition: str | None = None) -> None:
    """Append ``rows`` to ``path`` as Snappy-compressed Parquet without repartitioning."""
    create_append_writer(rows).parquet(
        path, partitionBy=partition, compression="snappy"
    )


def append(
    rows: DataFrame, path: str, partition: str | None = None, arranged: bool = False
) -> int:
    """Append ``rows`` to ``path`` as Snappy-compressed Parquet and return the row count.

    Rows are rebalanced into a few evenly sized files, with skewed dates split across tasks. Set ``arranged`` to skip
    the shuffle when the input is already partitioned this way.
    """
    return append_with_counts(
        rows, path, partition, F.count("*").alias("rows"), arranged=arranged
    )["rows"]


def append_with_counts(
    rows: DataFrame,
    path: str,
    partition: str | None,
    *count_exprs: Column,
    arranged: bool = False,
) -> dict[str, int]:
    """Like ``append``, but return named counts. They are observed in the write stage, so no task is counted twice."""
    partition_cols = [partition] if partition else []
    observation = Observation()
    output_df = (rows if arranged else rows.hint("rebalance", *partition_cols)).observe(
        observation, *count_exprs
    )
    write(output_df, path, partition)
    return observation.get


def collect_distinct_dates(rows: DataFrame, column: str) -> set[str | None]:
    """Collect a date column's distinct values for partition pruning. The result is bounded at one value per day."""
    return {
        row[0]
        for row in rows.select(column)
        .distinct()
        .select(F.col(column).cast("string"))
        .collect()
    }


def date_partition_filter(column: str, dates: Collection[str | None]) -> Column:
    """Build a partition-pruning predicate for the given dates."""
    literals = ", ".join(f"DATE '{day}'" for day in sorted(filter(None, dates)))
    predicate = F.expr(f"{column} IN ({literals})") if literals else F.lit(False)
    return predicate | F.col(column).isNull() if None in dates else predicate
