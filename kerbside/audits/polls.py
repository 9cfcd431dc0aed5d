"""Audits of poll runs against the 15-minute polling schedule.

Both reports first aggregate responses into 15-minute slots, so high-volume sources do not cause skew
when the rows are sorted.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.cleaning.responses import SOURCE_KEY, classify_responses
from kerbside.functions.times import (
    QUARTER_HOUR,
    from_epoch_seconds,
    period_index,
    to_epoch_seconds,
)
from kerbside.operators.intervals import explode_range
from kerbside.operators.quality import first_matching_case
from kerbside.sources.feeds import ARRIVALS
from kerbside.sources.tables import read_responses


def _slot_index() -> Column:
    return period_index(to_epoch_seconds("polled_at"), QUARTER_HOUR)


def _slot_start(slot_no: Column) -> Column:
    return from_epoch_seconds(slot_no * QUARTER_HOUR)


def classify_poll_runs(responses: DataFrame) -> DataFrame:
    """Classify the run outcome of every 15-minute slot from the first response to the last.

    A run is 'missed' if it has no responses, 'failed' if the bike or status request failed, 'partial' if only
    per-stop arrivals requests failed, and 'ok' otherwise.
    """
    is_failure = F.col("fails")
    runs = (
        classify_responses(responses)
        .groupBy(_slot_index().alias("slot_no"))
        .agg(
            F.count("*").alias("responses"),
            F.count_if(is_failure).alias("failures"),
            F.count_distinct(F.when(is_failure, F.col("stop_id"))).alias(
                "failed_stops"
            ),
            F.bool_or(is_failure & (F.col("feed") != ARRIVALS.name)).alias("aborted"),
        )
    )
    slot_bounds = responses.agg(
        F.min(_slot_index()).alias("first"), F.max(_slot_index()).alias("last")
    )
    schedule = explode_range(
        slot_bounds, F.col("first"), F.col("last"), "slot_no", spread=True
    )
    outcome = first_matching_case(
        {
            "missed": F.col("responses").isNull(),
            "failed": F.col("aborted"),
            "partial": F.col("failures") > 0,
            "ok": F.lit(True),
        }
    )
    return schedule.join(runs, "slot_no", "left").select(
        _slot_start(F.col("slot_no")).alias("slot_start"),
        *(
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("responses", "failures", "failed_stops")
        ),
        outcome.alias("outcome"),
    )


def find_coverage_gaps(responses: DataFrame) -> DataFrame:
    """Return the gaps between 15-minute slots that have a successful response, per source."""
    slots = (
        classify_responses(responses)
        .groupBy(*SOURCE_KEY, _slot_index().alias("slot_no"))
        .agg(
            F.bool_or(~F.col("fails")).alias("covered"), F.count("*").alias("responses")
        )
    )
    source_window = Window.partitionBy(*SOURCE_KEY).orderBy("slot_no")
    gap_failures = F.when(F.col("covered"), 0).otherwise(F.col("responses"))
    covered_slots = slots.withColumn(
        "lost_so_far", F.sum(gap_failures).over(source_window)
    ).filter("covered")
    gap_start = F.lag("slot_no").over(source_window) + 1
    return covered_slots.select(
        *SOURCE_KEY,
        _slot_start(gap_start).alias("gap_start"),
        _slot_start(F.col("slot_no")).alias("gap_end"),
        (F.col("slot_no") - gap_start).alias("missed_slots"),
        (F.col("lost_so_far") - F.lag("lost_so_far").over(source_window)).alias(
            "failed_responses"
        ),
    ).filter(F.col("missed_slots") > 0)


def poll_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome of each scheduled extract: ok, partial, failed or missed."""
    return classify_poll_runs(read_responses(spark, data_dir))


def missed_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report polling coverage gaps for each feed and stop."""
    return find_coverage_gaps(read_responses(spark, data_dir))
