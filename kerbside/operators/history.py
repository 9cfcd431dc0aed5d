"""Slowly changing dimensions: derive validity intervals from repeated observations of a key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside import scratch
from kerbside.operators.ranking import latest_per_key
from kerbside.operators.sequences import Timeline


def versions(
    observations: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Build SCD Type 2 history: one row per key and run of unchanged ``value_cols``, with ``version_no`` from 1.

    Reverting to earlier values starts a new version. Observations with the same timestamp are deduplicated to the one
    with the greatest values. ``valid_to`` is the next version's ``valid_from``, or null for the current version.
    """
    states = latest_per_key(
        observations.withColumnRenamed(time_col, "valid_from"),
        [*keys, "valid_from"],
        value_cols,
    )
    timeline = Timeline(keys, ["valid_from"], F.to_date("valid_from"))
    prev_values = F.struct(*(f"previous.{name}" for name in value_cols))
    is_change = F.col("previous").isNull() | (F.struct(*value_cols) != prev_values)
    changes = scratch.checkpoint(
        timeline.with_previous(states, *value_cols).filter(is_change).drop("previous")
    )
    return timeline.with_next(
        timeline.with_running_sum(changes, "version_no", F.lit(1))
    ).select(
        *keys,
        F.col("version_no").cast("int"),
        *value_cols,
        "valid_from",
        F.col("next.valid_from").alias("valid_to"),
        F.col("next").isNull().alias("is_current"),
    )


def resolve_overlapping_spans(
    candidates: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return non-overlapping date spans per key, each with the ``order`` columns of the greatest active candidate.

    Input and output spans run from ``valid_from`` to ``valid_to`` (exclusive), and are open-ended if that is null.
    Open-ended candidates use a running maximum, so only bounded ones are exploded by day. Rows are aggregated to one
    per key and day before the window sorts them.
    """
    start_day = F.unix_date("valid_from")
    end_day = F.unix_date("valid_to")
    # The constant field distinguishes a candidate with no order columns from a missing candidate.
    candidate = F.struct(F.lit(True).alias("_present"), *order)
    window = Window.partitionBy(*keys).orderBy("valid_from")
    return (
        candidates.withColumn(
            "_day", F.explode(F.sequence(start_day, F.coalesce(end_day, start_day)))
        )
        .groupBy(*keys, "_day")
        .agg(
            F.max(F.when(end_day.isNull(), candidate)).alias("_lasting"),
            F.max(F.when(F.col("_day") < end_day, candidate)).alias("_passing"),
        )
        .withColumn("valid_from", F.date_from_unix_date("_day"))
        .withColumn("_best", F.greatest(F.max("_lasting").over(window), "_passing"))
        .withColumn("valid_to", F.lead("valid_from").over(window))
        .filter(F.col("_best").isNotNull())
        .select(*keys, *(f"_best.{name}" for name in order), "valid_from", "valid_to")
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's overlapping or adjacent date spans, taking ``value_cols`` from the earliest."""
    max_date = F.expr("DATE '9999-12-31'")
    end_date = F.coalesce("valid_to", max_date)
    window = Window.partitionBy(*keys).orderBy("valid_from")
    prev_max_end = F.max(end_date).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("_after_gap", F.col("valid_from") > prev_max_end)
        .withColumn("_stretch", F.count_if("_after_gap").over(window))
        .groupBy(*keys, "_stretch")
        .agg(
            F.min(F.struct("valid_from", *value_cols)).alias("_first"),
            F.max(end_date).alias("_ends"),
        )
        .select(*keys, "_first.*", F.nullif("_ends", max_date).alias("valid_to"))
    )
