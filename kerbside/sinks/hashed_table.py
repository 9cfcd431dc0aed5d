"""An append-only, date-partitioned table whose ``id`` is a hash of the row."""

from collections import Counter
from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbside.operators.reshape import union_all, with_columns_no_pushdown
from kerbside.scratch import cached
from kerbside.sinks import parquet
from kerbside.sinks.append_table import AppendCounts, AppendTable

# Number of batch rows and stored ids that one task can sort without spilling to disk.
ROWS_PER_TASK = 500_000


def _encode_id(id_col: Column) -> Column:
    """Encode an id as binary without collisions. Hex hashes shrink by half; other strings keep their bytes."""
    is_hex = F.lower(F.hex(F.unhex(id_col))) == id_col
    return F.when(is_hex, F.concat(F.unhex(id_col), F.lit(b"h"))).otherwise(
        F.concat(id_col.cast("binary"), F.lit(b"t"))
    )


class HashedTable(AppendTable):
    """A table where most rows use ``row_id``, a lowercase hex hash, as their ``id``. Other ids are preserved.

    A hash is larger than a typical row and does not compress, so it is recomputed rather than shuffled. A single
    range shuffle on date and id deduplicates the batch, matches it against stored ids and limits the dates each task
    writes. There is no map-side aggregation, so a batch should contain only a few duplicates of each id.

    ``content`` optionally lists all input columns of ``row_id``, lowest cardinality first, and ``natural_key`` the
    subset that uniquely identifies a row within a batch. When these are set, dates whose batch rows are all already
    stored skip the shuffle. Finding those dates does not shuffle a batch that is partitioned by ``natural_key``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition: str,
        row_id: Column,
        content: Sequence[str] = (),
        natural_key: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, partition=partition)
        self.row_id = row_id
        self.content = list(content)
        self.natural_key = list(natural_key)
        self._values = [
            name for name in self.schema.names if name not in ("id", partition)
        ]

    def _create(self, batch_df: DataFrame) -> AppendCounts:
        # Cache the batch because range partitioning takes an extra pass to sample its boundaries.
        with cached(self._without_hashes(batch_df)) as df:
            return self._write_unseen(df, self._read([]), df.count())

    def _add_to_partitions(self, batch_df: DataFrame) -> AppendCounts:
        with cached(
            self._without_hashes(batch_df), keep_partitioning=bool(self.natural_key)
        ) as df:
            days = self._days_of(df)
            stored_counts = Counter(
                {day.date: day.rows for day in self._days_of(self._read_days(days))}
            )
            duplicate_counts = self._repeats_per_date(
                df, [day for day in days if day.rows <= stored_counts[day.date]]
            )
            changed_days = [
                day for day in days if duplicate_counts[day.date] < day.rows
            ]
            skipped_row_count = sum(day.rows for day in days) - sum(
                day.rows for day in changed_days
            )
            if not changed_days:
                return AppendCounts(skipped_row_count, 0)
            row_count = sum(day.rows + stored_counts[day.date] for day in changed_days)
            counts = self._write_unseen(
                self._on_days(df, changed_days),
                self._read_days(changed_days),
                row_count,
            )
        return AppendCounts(skipped_row_count + counts.batch_rows, counts.new_rows)

    def _on_days(self, df: DataFrame, days: Sequence[Row]) -> DataFrame:
        return df.filter(
            parquet.date_partition_filter(self.partition, {day.date for day in days})
        )

    def _repeats_per_date(self, df: DataFrame, days: Sequence[Row]) -> Counter:
        """Count, per date, the rows known to be stored with identical values and their hash as the id.

        Each key counts at most once and null keys never count, so dates with duplicate or null keys fall back to
        deduplication by id.
        """
        if not (days and self.natural_key):
            return Counter()
        deduped_df = (
            self._on_days(df, days)
            .filter(F.col("id").isNull())
            .groupBy(*self.natural_key)
            .agg(
                F.max(
                    F.struct(self.partition, F.struct(*self.content).alias("_row"))
                ).alias("_dated")
            )
            .select(*self.natural_key, "_dated.*")
        )
        stored_df = self._hashed_content(self._read_days(days))
        duplicates_df = (
            deduped_df.join(
                stored_df,
                [deduped_df[name] == stored_df[name] for name in self.natural_key],
            )
            .groupBy(*(deduped_df[name] for name in self.natural_key), self.partition)
            .agg(
                F.bool_or(
                    F.col("_row")
                    == F.struct(*(stored_df[name] for name in self.content))
                ).alias("_is_stored")
            )
            .filter("_is_stored")
        )
        return Counter({day.date: day.rows for day in self._days_of(duplicates_df)})

    def _hashed_content(self, stored_df: DataFrame) -> DataFrame:
        """Return the ``content`` columns, sorted for compression. They are null where the id is not the row's hash."""
        checked_df = (
            self._keys_of(stored_df, *self.content)
            .withColumn("_fits", F.col("id") == self.row_id)
            .drop("id")
        )
        row = F.when(F.col("_fits"), F.struct(*self.content))
        # With plain columns, a join would eliminate the sort and filter out null keys before their ids are checked.
        return with_columns_no_pushdown(
            checked_df.sortWithinPartitions(*self.content), {"_row": row}
        ).select("_row.*")

    def _without_hashes(self, batch_df: DataFrame) -> DataFrame:
        custom_id = F.when(F.col("id") != self.row_id, F.col("id"))
        return batch_df.select(
            self.partition,
            *self._values,
            custom_id.alias("id"),
            F.lit(False).alias("_is_stored"),
        )

    def _in_ranges(self, df: DataFrame, key: Column, row_count: int) -> DataFrame:
        num_partitions = ceil(row_count / ROWS_PER_TASK)
        # Spark spreads small inputs across the cores, but would split large ones by compressed size, if at all.
        if num_partitions <= self.spark.sparkContext.defaultParallelism:
            return df.repartitionByRange(F.col(self.partition), key)
        return df.repartitionByRange(num_partitions, F.col(self.partition), key)

    def _write_unseen(
        self, df: DataFrame, stored_df: DataFrame, row_count: int
    ) -> AppendCounts:
        stored_keys_df = self._keys_of(stored_df, self.partition).select(
            self.partition,
            _encode_id(F.col("id")).alias("_stored_key"),
            F.lit(True).alias("_is_stored"),
        )
        key = F.coalesce(
            "_stored_key",
            _encode_id(F.col("id")),
            F.concat(F.unhex(self.row_id), F.lit(b"h")),
        )
        batch_row = F.when(~F.col("_is_stored"), F.struct(*self._values, "id"))
        observation = Observation()
        # Grouping by date first matches the writer's sort order, which avoids re-sorting the rows with their hashes.
        new_df = (
            self._in_ranges(union_all([df, stored_keys_df]), key, row_count)
            .groupBy(self.partition, key.alias("_key"))
            .agg(
                F.max(batch_row).alias("_row"),
                F.bool_or("_is_stored").alias("_is_stored"),
            )
            .observe(
                observation,
                F.count("_row").alias("batch_rows"),
                F.count_if(~F.col("_is_stored")).alias("new_rows"),
            )
            .filter(~F.col("_is_stored"))
            .select(self.partition, "_row.*")
            .withColumn("id", F.coalesce("id", self.row_id))
        )
        parquet.write(new_df.selectExpr(*self.schema.names), self.path, self.partition)
        return AppendCounts(**observation.get)
