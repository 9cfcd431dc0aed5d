"""An append-only Parquet table that deduplicates by key on write."""

import logging
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbside import folders
from kerbside.frames import as_struct, create_local_df
from kerbside.functions.times import timestamp_literal
from kerbside.scratch import cached
from kerbside.sinks import parquet

log = logging.getLogger(__name__)

# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class AppendCounts(NamedTuple):
    batch_rows: int
    new_rows: int


class AppendTable:
    """A plain Parquet directory with at most one row per key.

    Appends are idempotent, so a failed load can be recovered by rerunning it. Concurrent writers are not
    supported. Keys must not be null.

    ``partition`` optionally names a date column determined by the key. A batch is then compared only with its own
    date partitions, regardless of table size. ``time`` optionally names the non-null timestamp that the date is
    derived from, provided the key determines it too; this narrows the comparison to the batch's time range.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str] = ("id",),
        partition: str | None = None,
        time: str | None = None,
    ):
        self.spark = spark
        self.path = folders.require_non_glob_path(path)
        self.schema = as_struct(schema)
        self.keys = list(keys)
        self.partition = partition
        self.time = time

    def read(self) -> DataFrame:
        """Read all stored rows, or return an empty DataFrame if the table does not exist yet."""
        return self._read([self.path] if folders.exists(self.spark, self.path) else [])

    def read_since(self, start: datetime) -> DataFrame:
        """Read the stored rows whose ``time`` is at or after ``start``."""
        pruned_df = self.read().filter(
            F.col(self.partition) >= F.to_date(timestamp_literal(start))
        )
        return pruned_df.filter(F.col(self.time) >= timestamp_literal(start))

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the stored rows within the date partitions and time range of ``df``. No other partition is listed."""
        return self._read_days(self._days_of(df))

    def append_new(self, batch_df: DataFrame) -> AppendCounts:
        """Append rows whose key is not yet stored. For duplicate keys in the batch, the greatest row is kept.

        Only a missing directory is treated as an initial load. An unreadable table fails the load.
        """
        if folders.exists(self.spark, self.path):
            counts = (
                self._add_to_partitions(batch_df)
                if self.partition
                else self._add_to_folder(batch_df)
            )
        else:
            counts = self._create(batch_df)
        log.info("%s: %d rows in the batch, %d new", self.path, *counts)
        return counts

    def _one_per_key(self, batch_df: DataFrame) -> DataFrame:
        value_cols = [name for name in self.schema.names if name not in self.keys]
        if set(value_cols) <= {self.partition}:
            return batch_df.selectExpr(*self.schema.names).dropDuplicates(self.keys)
        deduped_df = batch_df.groupBy(*self.keys).agg(
            F.max(F.struct(*value_cols)).alias("_values")
        )
        return deduped_df.select(*self.keys, "_values.*").selectExpr(*self.schema.names)

    def _create(self, batch_df: DataFrame) -> AppendCounts:
        rows_written = parquet.append(
            self._one_per_key(batch_df), self.path, self.partition
        )
        return AppendCounts(rows_written, rows_written)

    def _add_to_partitions(self, batch_df: DataFrame) -> AppendCounts:
        with cached(self._one_per_key(batch_df), keep_partitioning=True) as deduped_df:
            partition_stats = self._days_of(deduped_df)
            new_df = deduped_df.join(
                self._keys_of(self._read_days(partition_stats)), self.keys, "left_anti"
            )
            rows_written = parquet.append(
                new_df.selectExpr(*self.schema.names), self.path, self.partition
            )
        return AppendCounts(sum(stats.rows for stats in partition_stats), rows_written)

    def _add_to_folder(self, batch_df: DataFrame) -> AppendCounts:
        # An unpartitioned write creates a file even for an empty DataFrame, so count the new rows first.
        stored_keys_df = self._keys_of(self.read()).withColumn(
            "_is_stored", F.lit(True)
        )
        with cached(
            self._one_per_key(batch_df).join(stored_keys_df, self.keys, "left")
        ) as flagged_df:
            counts = AppendCounts(
                *flagged_df.selectExpr(
                    "count(*)", "count_if(_is_stored IS NULL)"
                ).first()
            )
            if counts.new_rows:
                parquet.append(
                    flagged_df.filter("_is_stored IS NULL").selectExpr(
                        *self.schema.names
                    ),
                    self.path,
                )
        return counts

    def _keys_of(self, stored_df: DataFrame, *extra_cols: str) -> DataFrame:
        # A stored file without the key columns would silently match nothing, so fail the load instead.
        missing_key_error = F.raise_error(
            f"{self.path} has stored rows without {', '.join(self.keys)}"
        )
        return stored_df.select(
            *(F.coalesce(key, missing_key_error).alias(key) for key in self.keys),
            *extra_cols,
        )

    def _days_of(self, df: DataFrame) -> list[Row]:
        """Collect statistics per date partition. The result is one small row per date, so it fits on the driver."""
        time_range_aggs = (
            [F.min(self.time).alias("first"), F.max(self.time).alias("last")]
            if self.time
            else []
        )
        stats_df = df.groupBy(F.col(self.partition).alias("date")).agg(
            F.count("*").alias("rows"), *time_range_aggs
        )
        return stats_df.withColumn("date", F.col("date").cast("string")).collect()

    def _read_days(self, partition_stats: Sequence[Row]) -> DataFrame:
        entries = folders.names(self.spark, self.path)
        if not all(name.startswith(f"{self.partition}=") for name in entries):
            raise ValueError(
                f"{self.path} holds files outside its {self.partition} partitions"
            )
        partition_dirs = {
            f"{self.partition}={stats.date or _NULL_PARTITION}"
            for stats in partition_stats
        }
        stored_df = self._read(
            [f"{self.path}/{name}" for name in entries if name in partition_dirs]
        )
        if self.time and partition_stats:
            start = min(stats.first for stats in partition_stats)
            end = max(stats.last for stats in partition_stats)
            stored_df = stored_df.filter(
                F.col(self.time).between(
                    timestamp_literal(start), timestamp_literal(end)
                )
            )
        return stored_df

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_local_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).options(
            basePath=self.path, ignoreCorruptFiles=False
        )
        return reader.parquet(*paths).selectExpr(*self.schema.names)
