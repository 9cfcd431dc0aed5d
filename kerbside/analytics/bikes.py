"""Bike hire reports. Most take the output of ``get_hourly_counts``: one row per station and hour."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.cleaning.bikes import get_hourly_counts, valid_readings
from kerbside.functions.times import (
    HOUR,
    from_epoch_seconds,
    is_weekend,
    period_index,
    to_epoch_seconds,
)
from kerbside.operators.ranking import top_per_group
from kerbside.operators.sequences import Timeline
from kerbside.sources.feeds import BIKES
from kerbside.sources.tables import read_feed

MAX_FORWARD_FILL_HOURS = 24
REBALANCING_TOP_N = 10


def is_open() -> Column:
    """Check whether a station is open. Closed stations report zero docks."""
    return F.col("total_docks") > 0


def is_empty() -> Column:
    return F.col("bikes") <= 0


def is_full() -> Column:
    return F.col("empty_docks") == 0


def fill_ratio() -> Column:
    return F.try_divide("bikes", "total_docks")


def epoch_hour() -> Column:
    return period_index(to_epoch_seconds("hour_start"), HOUR)


def _fraction_where(condition: Column) -> Column:
    return F.avg(condition.cast("double"))


def compute_occupancy_profiles(hourly_counts: DataFrame) -> DataFrame:
    """Aggregate occupancy per open station, day type (weekday or weekend) and hour of day."""
    day_type = F.when(is_weekend("hour_start"), "weekend").otherwise("weekday")
    return (
        hourly_counts.filter(is_open())
        .groupBy(
            "station_id", day_type.alias("day_type"), F.hour("hour_start").alias("hour")
        )
        .agg(
            F.count("*").alias("facts"),
            F.avg(fill_ratio()).alias("mean_fill"),
            _fraction_where(is_empty()).alias("empty_share"),
            _fraction_where(is_full()).alias("full_share"),
            _fraction_where(F.col("ebikes") > 0).alias("ebike_available_share"),
        )
    )


def find_station_outages(hourly_counts: DataFrame) -> DataFrame:
    """Find runs of consecutive hours in which an open station stayed empty or stayed full."""
    outages = hourly_counts.filter(is_open() & (is_empty() | is_full())).select(
        "station_id",
        epoch_hour().alias("hour_no"),
        F.when(is_empty(), "empty").otherwise("full").alias("state"),
    )
    # Gaps and islands: hour minus row number is constant within a run, so it identifies the run.
    row_number = F.row_number().over(
        Window.partitionBy("station_id", "state").orderBy("hour_no")
    )
    return (
        outages.withColumn("run", F.col("hour_no") - row_number)
        .groupBy("station_id", "state", "run")
        .agg(
            from_epoch_seconds(F.min("hour_no") * HOUR).alias("starts_at"),
            from_epoch_seconds((F.max("hour_no") + 1) * HOUR).alias("ends_at"),
            F.count("*").alias("spell_hours"),
        )
        .select("station_id", "starts_at", "ends_at", "state", "spell_hours")
    )


def compute_daily_turnover(readings: DataFrame) -> DataFrame:
    """Sum the decreases and increases in bike count between consecutive valid readings, per station and day."""
    deduplicated = (
        readings.filter(F.col("observed_at").isNotNull())
        .groupBy("station_id", "observed_at")
        .agg(F.max("bikes").cast("long").alias("bikes"))
    )
    timeline = Timeline(
        ["station_id"],
        ["observed_at"],
        period_index(to_epoch_seconds("observed_at"), HOUR),
    )
    delta = F.col("bikes") - F.col("previous.bikes")
    return (
        timeline.with_previous(deduplicated, "bikes")
        .groupBy("station_id", F.to_date("observed_at").alias("date"))
        .agg(
            F.count("*").alias("readings"),
            F.sum(F.greatest(-delta, F.lit(0))).alias("bikes_taken"),
            F.sum(F.greatest(delta, F.lit(0))).alias("bikes_returned"),
        )
    )


def forward_fill_hours(
    hourly_counts: DataFrame, max_fill_hours: int = MAX_FORWARD_FILL_HOURS
) -> DataFrame:
    """Forward-fill each station's counts for up to ``max_fill_hours``, but not past the last hour in the data."""
    with_epoch_hour = hourly_counts.withColumn("hour_no", epoch_hour())
    last_hour = with_epoch_hour.agg(F.max("hour_no")).scalar()
    next_report_hour = F.lead("hour_no").over(
        Window.partitionBy("station_id").orderBy("hour_no")
    )
    return (
        with_epoch_hour.withColumn("next_report", next_report_hour)
        .withColumn(
            "until",
            F.least(
                F.col("hour_no") + max_fill_hours, F.col("next_report") - 1, last_hour
            ),
        )
        .withColumn("filled_hour", F.explode(F.sequence("hour_no", "until")))
        .select(
            "station_id",
            from_epoch_seconds(F.col("filled_hour") * HOUR).alias("hour_start"),
            "bikes",
            "empty_docks",
            "total_docks",
            (F.col("filled_hour") - F.col("hour_no")).cast("int").alias("age_hours"),
        )
    )


def rank_rebalancing_priorities(
    hourly_counts: DataFrame, limit: int = REBALANCING_TOP_N
) -> DataFrame:
    """Return the top ``limit`` stations per day, ranked by hours spent empty or full."""
    outages = (
        hourly_counts.filter(is_open() & (is_empty() | is_full()))
        .groupBy(F.to_date("hour_start").alias("date"), "station_id")
        .agg(
            F.count_if(is_empty()).alias("empty_hours"),
            F.count_if(is_full()).alias("full_hours"),
        )
    )
    order_by = [(F.col("empty_hours") + F.col("full_hours")).desc(), "station_id"]
    ranked = top_per_group(outages, ["date"], order_by, limit)
    return ranked.select("date", "rank_no", "station_id", "empty_hours", "full_hours")


def read_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_hourly_counts(read_feed(spark, data_dir, BIKES))


def bike_station_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each docking station's hourly occupancy profile for weekdays and weekends."""
    return compute_occupancy_profiles(read_hourly_counts(spark, data_dir))


def bike_outage_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when, and for how long, each station had no bikes or no free docks."""
    return find_station_outages(read_hourly_counts(spark, data_dir))


def bike_daily_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hires and returns per station and day."""
    return compute_daily_turnover(valid_readings(read_feed(spark, data_dir, BIKES)))


def bike_hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly time series per station, forward-filling up to 24 hours without valid readings."""
    return forward_fill_hours(read_hourly_counts(spark, data_dir))


def bike_rebalancing_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten stations most in need of rebalancing each day."""
    return rank_rebalancing_priorities(read_hourly_counts(spark, data_dir))
