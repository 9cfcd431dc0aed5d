"""Operators on half-open intervals [``start``, ``end``) in whole seconds, implemented without range joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.times import DAY, period_index
from kerbside.operators.sequences import Timeline

_RANGE_CHUNK_SIZE = 4096


def explode_range(
    df: DataFrame, first: Column, last: Column, output_col: str, spread: bool = False
) -> DataFrame:
    """Emit one row per integer from ``first`` to ``last`` inclusive, in chunks to avoid building one large array.

    ``spread`` first repartitions the chunks across all cores, which suits inputs with few rows and long ranges.
    """
    chunks = df.withColumn(
        output_col, F.explode(F.sequence(first, last, F.lit(_RANGE_CHUNK_SIZE)))
    )
    if spread:
        chunks = chunks.repartition(
            df.sparkSession.sparkContext.defaultParallelism, output_col
        )
    return chunks.withColumn(
        output_col,
        F.explode(
            F.sequence(
                output_col, F.least(F.col(output_col) + _RANGE_CHUNK_SIZE - 1, last)
            )
        ),
    )


def split_by_day(spans: DataFrame) -> DataFrame:
    """Split spans at every midnight. ``day_no`` is the number of days since the Unix epoch."""
    days = explode_range(
        spans, period_index("start", DAY), period_index(F.col("end") - 1, DAY), "day_no"
    )
    midnight = F.col("day_no") * DAY
    return days.withColumns(
        {"start": F.greatest("start", midnight), "end": F.least("end", midnight + DAY)}
    )


def merge_spans_by_day(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent spans per key and day, with the number merged in the ``spans`` column.

    Spans with the same start are pre-aggregated, so a window partition has at most one row per second of the day.
    """
    spans_by_start = (
        split_by_day(spans.select(*keys, "start", "end"))
        .groupBy(*keys, "day_no", "start")
        .agg(F.max("end").alias("end"), F.count("*").alias("spans"))
    )
    window = Window.partitionBy(*keys, "day_no").orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans_by_start.withColumn("after_break", F.col("start") > prev_max_end)
        .withColumn("spell_no", F.count_if("after_break").over(window))
        .groupBy(*keys, "day_no", "spell_no")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("spans").alias("spans"),
        )
        .drop("spell_no")
    )


def compute_running_totals(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each second at which a key's running total changes, with the net ``step`` and resulting ``level``."""
    net_deltas = (
        deltas.groupBy(*keys, "second")
        .agg(F.sum("step").alias("step"))
        .filter(F.col("step") != 0)
    )
    return Timeline(keys, ["second"], period_index("second", DAY)).with_running_sum(
        net_deltas, "level", F.col("step")
    )


def find_coverage_transitions(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the seconds at which coverage by the union of a key's spans starts (``step`` 1) or ends (-1)."""
    endpoints = spans.select(
        *keys,
        F.stack(F.lit(2), "start", F.lit(1), "end", F.lit(-1)).alias("second", "step")
    )
    transition = F.when(F.col("level") == 0, -1).when(
        F.col("level") == F.col("step"), 1
    )
    return (
        compute_running_totals(endpoints, keys)
        .select(*keys, "second", transition.alias("step"))
        .filter(F.col("step").isNotNull())
    )


def with_events_before(
    probes: DataFrame, events: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``events_before``: the number of events with the same non-null keys and a ``second`` before the probe's.

    The number of events in a span is the difference between the counts at its endpoints. That costs one running sum,
    whereas a range join would pair every event with every span that covers it.
    """
    join_keys = [*keys, "second"]
    counts = (
        events.select(
            *join_keys, F.lit(1).alias("events"), F.lit(False).alias("probed")
        )
        .unionByName(
            probes.select(
                *join_keys, F.lit(0).alias("events"), F.lit(True).alias("probed")
            )
        )
        .groupBy(*join_keys)
        .agg(F.sum("events").alias("events"), F.bool_or("probed").alias("probed"))
    )
    totals = Timeline(keys, ["second"], period_index("second", DAY)).with_running_sum(
        counts, "total", F.col("events")
    )
    prior_counts = totals.filter("probed").select(
        *join_keys, (F.col("total") - F.col("events")).alias("events_before")
    )
    return probes.join(prior_counts, join_keys)
