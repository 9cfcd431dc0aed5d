"""Vehicle-level reports on duties, run times and routes, built on the output of ``get_final_arrivals``."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside import scratch
from kerbside.cleaning.arrivals import (
    RUN_KEY,
    get_final_arrivals,
    hops,
    with_trip_start,
)
from kerbside.functions.text import all_non_empty
from kerbside.functions.times import (
    DAY,
    epoch_seconds_to_date,
    from_epoch_seconds,
    is_weekend,
    period_index,
)
from kerbside.operators.sequences import Timeline
from kerbside.sources.feeds import ARRIVALS
from kerbside.sources.tables import read_feed

DUTY_BREAK_SECONDS = 1800
# Weekday peak hours, in UTC.
PEAK_HOURS = (7, 8, 9, 16, 17, 18)


def sessionize_duties(
    arrivals: DataFrame, max_gap_seconds: int = DUTY_BREAK_SECONDS
) -> DataFrame:
    """Sessionize each vehicle's arrivals into duties, splitting on gaps longer than ``max_gap_seconds``.

    Arrivals in the same fixed period of that length always belong to the same duty. The window therefore sorts
    periods (48 per day by default), which avoids shuffling all of a vehicle's arrivals into one task.
    """
    arrival_stats = (
        arrivals.filter(all_non_empty("vehicle_id"))
        .groupBy(
            "vehicle_id",
            period_index("second", max_gap_seconds).alias("period"),
            "station_id",
            "line_id",
        )
        .agg(
            F.min("second").alias("first"),
            F.max("second").alias("last"),
            F.count("*").alias("arrivals"),
        )
    )
    periods = arrival_stats.groupBy("vehicle_id", "period").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("period")
    is_same_duty = (
        F.col("first") - F.lag("last").over(vehicle_window) <= max_gap_seconds
    )
    duty_numbers = periods.withColumn(
        "starts_duty", ~F.coalesce(is_same_duty, F.lit(False))
    ).select(
        "vehicle_id",
        "period",
        F.count_if("starts_duty").over(vehicle_window).cast("int").alias("duty_no"),
    )
    return (
        arrival_stats.join(duty_numbers, ["vehicle_id", "period"])
        .groupBy("vehicle_id", "duty_no")
        .agg(
            from_epoch_seconds(F.min("first")).alias("starts_at"),
            from_epoch_seconds(F.max("last")).alias("ends_at"),
            F.sum("arrivals").alias("arrivals"),
            F.count_distinct("station_id").alias("stop_count"),
            F.count_distinct("line_id").alias("line_count"),
        )
    )


def compute_run_times(arrivals: DataFrame) -> DataFrame:
    """Compute peak and off-peak run times between consecutive stops on each line.

    The percentiles are exact. They keep one counter per distinct duration, of which there are at most 1200.
    """
    departs_at = from_epoch_seconds("departs")
    day_part = F.when(
        ~is_weekend(departs_at) & F.hour(departs_at).isin(*PEAK_HOURS), "peak"
    ).otherwise("off_peak")
    percentiles = (
        F.expr(f"percentile_disc({percent / 100}) WITHIN GROUP (ORDER BY seconds)")
        .cast("long")
        .alias(f"p{percent}_seconds")
        for percent in (50, 90)
    )
    return (
        hops(arrivals)
        .withColumn("seconds", F.col("arrives") - F.col("departs"))
        .groupBy(
            "line_id", "from_station_id", "to_station_id", day_part.alias("day_part")
        )
        .agg(
            F.count("*").alias("hops"),
            F.avg("seconds").alias("mean_seconds"),
            *percentiles,
        )
    )


def find_stop_sequences(arrivals: DataFrame) -> DataFrame:
    """Count trips per stop sequence and flag the most frequent sequence for each line and direction."""
    # Each hop contributes its destination stop; the first hop of a trip also contributes its origin.
    stops = F.concat_ws(
        ">", F.when(F.col("starts_trip"), F.col("from_station_id")), "to_station_id"
    )
    ordered_stops = F.sort_array(
        F.collect_list(F.struct("departs", stops.alias("stops")))
    )["stops"]
    trips = (
        with_trip_start(hops(arrivals))
        .groupBy(*RUN_KEY, "trip_start")
        .agg(
            F.array_join(ordered_stops, ">").alias("stop_sequence"),
            (F.count("*") + 1).cast("int").alias("stop_count"),
        )
    )
    route_key = ["line_id", "direction"]
    patterns = scratch.checkpoint(
        trips.groupBy(*route_key, "stop_sequence").agg(
            F.max("stop_count").alias("stop_count"), F.count("*").alias("trips")
        )
    )
    main_sequence = F.min(F.struct(-F.col("trips"), "stop_sequence"))["stop_sequence"]
    return (
        patterns.join(
            patterns.groupBy(*route_key).agg(main_sequence.alias("main_sequence")),
            route_key,
        )
        .withColumn("is_main", F.col("stop_sequence") == F.col("main_sequence"))
        .drop("main_sequence")
    )


def build_stop_times(arrivals: DataFrame) -> DataFrame:
    """Return one row per stop visit, numbered within its trip. Trips are keyed by ``RUN_KEY`` and start time."""
    trip_hops = scratch.checkpoint(with_trip_start(hops(arrivals)))
    trip_timeline = Timeline(
        [*RUN_KEY, "trip_start"], ["departs"], period_index("departs", DAY)
    )
    # Each hop emits a row for its destination stop; the first hop of a trip also emits one for its origin.
    stop_times = trip_timeline.with_running_sum(
        trip_hops, "hop_no", F.lit(1)
    ).selectExpr(
        *RUN_KEY,
        "trip_start",
        """stack(2, if(starts_trip, 1L, NULL), from_station_id, departs, hop_no + 1, to_station_id, arrives)
           AS (call_no, station_id, second)""",
    )
    return stop_times.dropna(subset="call_no").select(
        *RUN_KEY,
        from_epoch_seconds("trip_start").alias("trip_starts_at"),
        "call_no",
        "station_id",
        from_epoch_seconds("second").alias("arrives_at"),
    )


def compute_fleet_sizes(arrivals: DataFrame) -> DataFrame:
    """Count distinct vehicles per line and day, both in total and in the busiest clock hour.

    Each vehicle's active hours in a day are encoded as a 24-bit mask, which gives both counts in one pass.
    """
    hour_bit = F.call_function(
        "shiftleft", F.lit(1), F.hour(from_epoch_seconds("second"))
    )
    vehicle_days = (
        arrivals.filter(all_non_empty("line_id", "vehicle_id"))
        .groupBy("line_id", epoch_seconds_to_date("second").alias("date"), "vehicle_id")
        .agg(F.bit_or(hour_bit).alias("hours"))
    )
    line_days = vehicle_days.groupBy("line_id", "date").agg(
        F.count("*").alias("vehicles"),
        F.bit_count(F.bit_or("hours")).cast("long").alias("service_hours"),
        F.array(*(F.sum(F.getbit("hours", F.lit(hour))) for hour in range(24))).alias(
            "by_hour"
        ),
    )
    peak_count = F.array_max("by_hour")
    return line_days.withColumns(
        {
            "peak_vehicles": peak_count,
            "peak_hour": (F.array_position("by_hour", peak_count) - 1).cast("int"),
        }
    ).drop("by_hour")


def _read_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_final_arrivals(read_feed(spark, data_dir, ARRIVALS))


def vehicle_duties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vehicle's periods of continuous service, with arrival, stop and line counts."""
    return sessionize_duties(_read_arrivals(spark, data_dir))


def segment_run_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean, p50 and p90 run times between consecutive stops."""
    return compute_run_times(_read_arrivals(spark, data_dir))


def route_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each line's observed route patterns, inferred from vehicle movements."""
    return find_stop_sequences(_read_arrivals(spark, data_dir))


def observed_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each trip's observed sequence of stop times, for comparison with the planned timetable."""
    return build_stop_times(_read_arrivals(spark, data_dir))


def peak_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each line's fleet size per day and in that day's busiest hour."""
    return compute_fleet_sizes(_read_arrivals(spark, data_dir))
