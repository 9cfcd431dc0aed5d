"""Reports on the reliability of arrival predictions shown on stop boards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside import scratch
from kerbside.cleaning.arrivals import (
    CALL_KEY,
    get_final_arrivals,
    get_plausible_predictions,
    predictions,
)
from kerbside.functions.times import epoch_seconds_to_date, from_epoch_seconds
from kerbside.operators.quantiles import median_of_counts
from kerbside.operators.sequences import Timeline
from kerbside.operators.skew import find_frequent_keys, salted_join
from kerbside.sources.feeds import ARRIVALS
from kerbside.sources.tables import read_feed

HORIZON_STEP_MINUTES = 5
ON_TIME_SECONDS = 60
# A vehicle that drops out of the feed within this margin of its predicted time has probably just arrived early.
DROPOUT_MARGIN_SECONDS = 300


def compute_drift_by_horizon(feed: DataFrame) -> DataFrame:
    """Aggregate the drift between each stop call's earlier and final predictions, per line and prediction horizon."""
    history = (
        get_plausible_predictions(feed)
        .select(*CALL_KEY, "landed_at", "second", "time_to_station")
        .distinct()
    )
    final_arrivals = get_final_arrivals(feed).select(
        *CALL_KEY, F.struct("landed_at", "second").alias("final")
    )
    horizon = (
        F.floor(F.col("time_to_station") / (60 * HORIZON_STEP_MINUTES))
        * HORIZON_STEP_MINUTES
    ).cast("int")
    drift = F.col("final.second") - F.col("second")

    keys = ["line_id", "horizon_minutes"]
    histogram = scratch.checkpoint(
        salted_join(
            history,
            final_arrivals,
            CALL_KEY,
            counts=find_frequent_keys(predictions(feed), CALL_KEY),
        )
        .filter(F.col("landed_at") < F.col("final.landed_at"))
        .groupBy(
            "line_id", horizon.alias("horizon_minutes"), F.abs(drift).alias("value")
        )
        .agg(F.count("*").alias("count"), F.sum(drift).alias("drift"))
    )
    total_count = F.sum("count")
    on_time_count = F.sum(
        F.when(F.col("value") <= ON_TIME_SECONDS, F.col("count")).otherwise(0)
    )
    return (
        histogram.groupBy(*keys)
        .agg(
            total_count.alias("predictions"),
            (F.sum("drift") / total_count).alias("mean_drift"),
            (on_time_count / total_count).alias("within_minute_share"),
        )
        .join(median_of_counts(histogram, keys), keys)
        .select(
            *keys,
            "predictions",
            "mean_drift",
            F.col("median").alias("median_abs_drift"),
            "within_minute_share"
        )
    )


def compute_dropout_rates(
    feed: DataFrame, margin_seconds: int = DROPOUT_MARGIN_SECONDS
) -> DataFrame:
    """Compute the share of stop calls missing from a poll at least ``margin_seconds`` before due, per line and day.

    If any later poll of the stop meets that cutoff, the next one does too, so each arrival is joined only to the
    next poll. Arrivals are pre-aggregated per poll, line and second to limit skew from large polls.
    """
    poll_key = ["station_id", "landed_at"]
    polls = scratch.materialize(
        predictions(feed)
        .filter(F.col("station_id").isNotNull())
        .select(*poll_key)
        .distinct()
    )
    next_polls = Timeline(
        ["station_id"], ["landed_at"], F.to_date("landed_at")
    ).with_next(polls)
    calls = (
        get_final_arrivals(feed)
        .filter(F.col("line_id").isNotNull())
        .groupBy(*poll_key, "line_id", "second")
        .count()
    )
    is_dropout = F.col("next.landed_at") <= from_epoch_seconds(
        F.col("second") - margin_seconds
    )
    arrivals = F.sum("count")
    dropouts = F.sum(F.when(is_dropout, F.col("count")).otherwise(0))
    return (
        calls.join(next_polls, poll_key)
        .groupBy("line_id", epoch_seconds_to_date("second").alias("date"))
        .agg(
            arrivals.alias("arrivals"),
            dropouts.alias("vanished"),
            (dropouts / arrivals).alias("vanished_share"),
        )
    )


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report prediction error per line and prediction horizon."""
    return compute_drift_by_horizon(read_feed(spark, data_dir, ARRIVALS))


def vanished_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report likely cancellations: vehicles dropped from a stop's board at least five minutes before they were due."""
    return compute_dropout_rates(read_feed(spark, data_dir, ARRIVALS))
