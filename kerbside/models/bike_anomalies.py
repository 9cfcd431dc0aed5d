"""Anomaly detection for docking stations whose readings are valid but deviate from their own history.

Each station has its own baseline, computed with medians so that a few faulty days don't skew it. All windows
run over one station's hourly counts, of which there are at most 24 a day.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside import scratch
from kerbside.analytics.bikes import fill_ratio, epoch_hour, is_open, read_hourly_counts
from kerbside.functions.times import HOUR, is_weekend
from kerbside.operators.intervals import split_by_day
from kerbside.operators.ranking import latest_per_key
from kerbside.operators.reshape import union_all
from kerbside.sources.feeds import BIKES
from kerbside.sources.tables import read_feed

# A day is flagged when a symptom's robust z-score reaches this value.
ANOMALY_THRESHOLD = 4.0

# Minimum spread for each symptom, so that a very stable station isn't flagged for a minor deviation.
_MIN_SPREAD = {
    "off_rhythm": 0.03,
    "lost_docks": 0.05,
    "frozen": 0.12,
    "miscounted": 0.08,
    "silent": 0.08,
}
_IQR_IN_SIGMAS = 1.349
_STALE_AFTER_SECONDS = 2 * HOUR

# The first and last time at which the feed was polled.
ObservationWindow = tuple[datetime, datetime]


def _compute_hourly_symptoms(hourly: DataFrame) -> DataFrame:
    """Compute four symptom metrics for each hour in which a station reported.

    ``off_rhythm`` is the fill ratio's absolute deviation from the median for that hour and day type; ``lost_docks``
    is the fraction of the median dock count that is missing; ``frozen`` is whether the bike count is unchanged from
    the previous hour; and ``miscounted`` is whether standard bikes and e-bikes fail to add up to the total.
    """
    station_window = Window.partitionBy("station_id")
    slot_window = Window.partitionBy(
        "station_id", is_weekend("hour_start"), F.hour("hour_start")
    )
    previous = F.lag(F.struct("hour_no", "bikes")).over(
        station_window.orderBy("hour_no")
    )
    symptoms = {
        "off_rhythm": F.abs(fill_ratio() - F.median(fill_ratio()).over(slot_window)),
        "lost_docks": F.greatest(
            1
            - F.try_divide("total_docks", F.median("total_docks").over(station_window)),
            F.lit(0.0),
        ),
        "frozen": F.when(
            is_open() & (previous["hour_no"] == F.col("hour_no") - 1),
            F.col("bikes") == previous["bikes"],
        ),
        "miscounted": F.col("standard_bikes").cast("long") + F.col("ebikes")
        != F.col("bikes"),
    }
    symptom_cols = (expr.cast("double").alias(name) for name, expr in symptoms.items())
    return (
        hourly.select(
            "station_id", F.to_date("hour_start").alias("date"), *symptom_cols
        )
        .unpivot(["station_id", "date"], list(symptoms), "symptom", "amount")
        .dropna(subset="amount")
        .withColumn("measured_hours", F.lit(1.0))
    )


def _compute_stale_hours(
    hourly: DataFrame, watched: ObservationWindow | None
) -> DataFrame:
    """Compute the elapsed and stale hours between each report and the next, split by day.

    Intervals are clipped to the ``watched`` window, so a bad timestamp cannot make a station look stale for decades.
    """
    reported_at = F.col("hour_no") * HOUR
    if watched:
        first_hour, last_hour = (
            F.lit(int((ts - datetime(1970, 1, 1)).total_seconds()) // HOUR * HOUR)
            for ts in watched
        )
    else:
        first_hour = reported_at
        last_hour = hourly.agg(F.max(reported_at)).scalar()
    next_reported_at = F.lead(reported_at).over(
        Window.partitionBy("station_id").orderBy("hour_no")
    )
    intervals = hourly.withColumns(
        {
            "start": F.greatest(reported_at, first_hour),
            "end": F.least(next_reported_at, last_hour + HOUR),
        }
    )
    stale_from = F.least(F.greatest("start", reported_at + _STALE_AFTER_SECONDS), "end")
    return split_by_day(intervals.filter(F.col("start") < F.col("end"))).select(
        "station_id",
        F.date_from_unix_date(F.col("day_no").cast("int")).alias("date"),
        F.lit("silent").alias("symptom"),
        ((F.col("end") - stale_from) / HOUR).alias("amount"),
        ((F.col("end") - F.col("start")) / HOUR).alias("measured_hours"),
    )


def compute_daily_symptoms(
    hourly: DataFrame, watched: ObservationWindow | None = None
) -> DataFrame:
    """Compute each symptom's ``observed`` mean per station and day, along with the number of reported ``hours``."""
    with_epoch_hour = scratch.materialize(hourly.withColumn("hour_no", epoch_hour()))
    # Every report can be checked for miscounting, so that symptom's measured hours equal the reported hours.
    reported_hours = (
        F.when(F.col("symptom") == "miscounted", F.col("measured_hours"))
        .otherwise(0)
        .cast("long")
    )
    return (
        union_all(
            [
                _compute_hourly_symptoms(with_epoch_hour),
                _compute_stale_hours(with_epoch_hour, watched),
            ]
        )
        .groupBy("station_id", "date", "symptom")
        .agg(
            F.sum("amount").alias("amount"),
            F.sum("measured_hours").alias("measured_hours"),
        )
        .withColumn("observed", F.col("amount") / F.col("measured_hours"))
        .withColumn(
            "hours",
            F.max(reported_hours).over(Window.partitionBy("station_id", "date")),
        )
    )


def score_days(
    hourly: DataFrame,
    threshold: float = ANOMALY_THRESHOLD,
    watched: ObservationWindow | None = None,
) -> DataFrame:
    """Return the highest-scoring ``symptom`` per station and day, flagged if its score reaches ``threshold``.

    A mean over fewer hours is less certain, so its spread is widened. The baseline weights days by their reported
    hours, so a long outage does not become the norm. Without ``watched``, a station is expected to report from its
    first report until the network's last.
    """
    observed = F.col("observed")
    quartiles = F.percentile(observed, [0.25, 0.5, 0.75], F.col("hours"))
    q1, median, q3 = (F.zeroifnull(F.col("quartiles")[index]) for index in range(3))
    min_spread = F.coalesce(
        *(
            F.when(F.col("symptom") == name, minimum)
            for name, minimum in _MIN_SPREAD.items()
        )
    )
    spread = F.greatest((q3 - q1) / _IQR_IN_SIGMAS, min_spread)
    score = (observed - median) / (spread * F.sqrt(24 / F.col("measured_hours")))
    scored = (
        compute_daily_symptoms(hourly, watched)
        .withColumn(
            "quartiles", quartiles.over(Window.partitionBy("station_id", "symptom"))
        )
        .withColumns({"score": score, "usual": median})
    )
    top_symptoms = latest_per_key(
        scored,
        ["station_id", "date", "hours"],
        ["score", "symptom", "observed", "usual"],
    )
    return top_symptoms.withColumn("is_flagged", F.col("score") >= threshold)


def bike_dock_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily anomaly score for each docking station, flagging likely faults."""
    first_poll, last_poll = (
        read_feed(spark, data_dir, BIKES)
        .agg(F.min("landed_at"), F.max("landed_at"))
        .first()
    )
    return score_days(
        read_hourly_counts(spark, data_dir),
        watched=first_poll and (first_poll, last_poll),
    )
