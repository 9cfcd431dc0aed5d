"""Exact quantiles of groups that have too many distinct values for one task's memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.operators.matching import join_null_safe
from kerbside.operators.sequences import Timeline

_VALUES_PER_SLICE = 1 << 20


def median_of_counts(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ``median`` per key from a histogram with one ``count`` per key and integer ``value``.

    For an even total count, the two middle values are averaged. Spark's built-in ``median`` collects all distinct
    values of a group in one buffer; this ranks them with a running sum partitioned by value range instead.
    """
    totals = histogram.groupBy(*keys).agg(F.sum("count").alias("total"))
    timeline = Timeline(keys, ["value"], F.floor(F.col("value") / _VALUES_PER_SLICE))
    ranked = timeline.with_running_sum(
        histogram.select(*keys, "value", "count"), "rank", F.col("count")
    )
    lower = F.min(F.when(2 * F.col("rank") >= F.col("total"), F.col("value")))
    upper = F.min(F.when(2 * F.col("rank") > F.col("total"), F.col("value")))
    return (
        join_null_safe(ranked, totals, keys)
        .groupBy(*keys)
        .agg(((lower + upper) / 2).alias("median"))
    )
