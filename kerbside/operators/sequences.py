"""Skew-resistant window operations that spread a hot key over many tasks.

A window partitioned by key sends all rows of a key to one task. Here each key's rows are split into slices,
and windows are partitioned by key and slice. Context from other slices is added as extra rows: one summary row
in ``Timeline``, or copies of the rows near the slice boundaries in ``slice_with_overlap``.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside import scratch
from kerbside.functions.times import period_index

SLICE = "_slice"
IS_COPY = "_is_copy"
_IS_SUMMARY = "_is_summary"


@dataclass(frozen=True)
class Timeline:
    """Window operations over the totally ordered rows of each key.

    ``slice_no`` must be non-decreasing along ``order``; it is typically the date of the ordering timestamp. A window
    partition holds at most one slice of a key's rows, or one summary row for each of the key's slices.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slice_no: Column

    def with_previous(self, df: DataFrame, *value_cols: str) -> DataFrame:
        """Add ``previous``: a struct of the order columns and ``value_cols`` of the preceding row, if any."""
        return self._accumulate(
            df, "previous", F.struct(*self.order, *value_cols), F.max, own_row=False
        )

    def with_next(self, df: DataFrame, *value_cols: str) -> DataFrame:
        """Add ``next``: a struct of the order columns and ``value_cols`` of the following row, if any."""
        value = F.struct(*self.order, *value_cols)
        return self._accumulate(
            df, "next", value, F.min, own_row=False, direction=F.desc
        )

    def with_running_sum(
        self, df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Add the running sum of ``value``, including the current row."""
        return self._accumulate(df, output_col, value, F.sum, own_row=True)

    def with_running_max(
        self, df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Add the running maximum of ``value``, including the current row."""
        return self._accumulate(df, output_col, value, F.max, own_row=True)

    def _accumulate(
        self,
        df: DataFrame,
        output_col: str,
        value: Column,
        agg_func: Callable[[str], Column],
        own_row: bool,
        direction: Callable[[str], Column] = F.asc,
    ) -> DataFrame:
        sliced = df.withColumns(
            {SLICE: self.slice_no, output_col: value, _IS_SUMMARY: F.lit(False)}
        )
        slice_window = (
            Window.partitionBy(*self.keys)
            .orderBy(direction(SLICE))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        summaries = (
            sliced.groupBy(*self.keys, SLICE)
            .agg(agg_func(output_col).alias(output_col))
            .withColumns(
                {
                    output_col: agg_func(output_col).over(slice_window),
                    _IS_SUMMARY: F.lit(True),
                }
            )
        )
        row_window = (
            Window.partitionBy(*self.keys, SLICE)
            .orderBy(F.desc(_IS_SUMMARY), *map(direction, self.order))
            .rowsBetween(
                Window.unboundedPreceding, Window.currentRow if own_row else -1
            )
        )
        return (
            sliced.unionByName(summaries, allowMissingColumns=True)
            .withColumn(output_col, agg_func(output_col).over(row_window))
            .filter(~F.col(_IS_SUMMARY))
            .drop(SLICE, _IS_SUMMARY)
        )


def balanced_timeline(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], slices: int | None = None
) -> tuple[DataFrame, Timeline]:
    """Slice rows by size rather than by time, for data in which even a single second may have too many rows.

    Slices are range partitions, whose number depends on data size by default. Range boundaries are sampled, so the
    rows are checkpointed to prevent a recomputation from changing them. Use the timeline with the returned
    DataFrame.
    """
    partition_args = [slices] if slices else []
    partitioned = df.repartitionByRange(*partition_args, *keys, *order).withColumn(
        SLICE, F.spark_partition_id()
    )
    return scratch.checkpoint(partitioned), Timeline(keys, order, F.col(SLICE))


def slice_with_overlap(
    df: DataFrame,
    time_col: str,
    slice_seconds: int,
    look_back: int = 0,
    look_ahead: int = 0,
) -> DataFrame:
    """Split rows into slices of ``slice_seconds``, each extended by ``look_back`` and ``look_ahead`` seconds.

    Adds ``SLICE``, to partition windows by, and ``IS_COPY``, which flags rows copied from neighbouring slices.
    The copies must be dropped once the windows are computed.
    """
    first_slice = period_index(F.col(time_col) - look_ahead, slice_seconds)
    last_slice = period_index(F.col(time_col) + look_back, slice_seconds)
    sliced = df.withColumn(SLICE, F.explode(F.sequence(first_slice, last_slice)))
    return sliced.withColumn(
        IS_COPY, F.col(SLICE) != period_index(time_col, slice_seconds)
    )
