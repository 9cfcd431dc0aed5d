"""Deduplicate predictions into arrivals, and derive vehicle movements from them.

The feed does not record actual arrivals, so the latest prediction for a stop call is used as a proxy.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.text import all_non_empty
from kerbside.functions.times import DAY, HOUR, parse_epoch_seconds, period_index
from kerbside.operators.ranking import bound_partition_size, latest_per_key
from kerbside.operators.reshape import with_columns_no_pushdown
from kerbside.operators.sequences import IS_COPY, SLICE, Timeline, slice_with_overlap

# A vehicle that takes longer than this to reach its next stop is assumed to have left service in between.
MAX_HOP_SECONDS = 1200

# Prediction ids are reused, so the key for a stop call also includes the stop and line.
CALL_KEY = ("fact_arrival_id", "station_id", "line_id")
# Identifies a run: one vehicle on one line in one direction.
RUN_KEY = ("vehicle_id", "line_id", "direction")


def predictions(feed: DataFrame) -> DataFrame:
    """Rename the feed's columns to match the star schema."""
    return feed.withColumnsRenamed(
        {"id": "fact_arrival_id", "naptan_id": "station_id", "mode_name": "mode"}
    )


def get_plausible_predictions(feed: DataFrame) -> DataFrame:
    """Return predictions with a non-null ``CALL_KEY``, a parseable time (``second``) and a horizon under one hour."""
    valid_df = (
        predictions(feed)
        .dropna(subset=CALL_KEY)
        .filter(F.col("time_to_station").between(0, HOUR - 1))
    )
    return with_columns_no_pushdown(
        valid_df, {"second": parse_epoch_seconds("expected_arrival")}
    ).dropna(subset="second")


def get_final_arrivals(feed: DataFrame) -> DataFrame:
    """Return the latest prediction per id, if its arrival time parses. ``second`` is that time in epoch seconds."""
    with_id_df = predictions(feed).filter(F.col("fact_arrival_id").isNotNull())
    latest_df = latest_per_key(
        bound_partition_size(
            with_id_df.withColumn("second", parse_epoch_seconds("expected_arrival")),
            ["fact_arrival_id"],
        ),
        ["fact_arrival_id"],
        [
            "landed_at",
            "station_id",
            "vehicle_id",
            "time_to_station",
            "line_id",
            "second",
            "direction",
        ],
    )
    return latest_df.filter(F.col("second").isNotNull())


def _is_hop(origin: Column, destination: Column) -> Column:
    within_max_gap = destination["second"] - origin["second"] <= MAX_HOP_SECONDS
    return F.coalesce(
        within_max_gap & (origin["last_stop"] != destination["first_stop"]),
        F.lit(False),
    )


def hops(arrivals: DataFrame) -> DataFrame:
    """Return one row per hop: consecutive arrivals of a vehicle at different stops, 1 to 1200 seconds apart.

    ``departs`` and ``arrives`` are epoch seconds. ``starts_trip`` is false when the hop departs from the same
    arrival that ended the previous hop.
    """
    # Arrivals in the same second are ordered by id and never form a hop, so only the first and last are needed.
    arrivals_by_second = (
        arrivals.filter(all_non_empty("station_id", *RUN_KEY))
        .groupBy(*RUN_KEY, "second")
        .agg(
            F.min_by("station_id", "fact_arrival_id").alias("first_stop"),
            F.max_by("station_id", "fact_arrival_id").alias("last_stop"),
            F.count("*").alias("arrivals"),
        )
    )
    run_window = Window.partitionBy(*RUN_KEY, SLICE).orderBy("second")
    current_arrival = F.struct("second", "first_stop", "last_stop")
    return (
        slice_with_overlap(
            arrivals_by_second, "second", DAY, MAX_HOP_SECONDS, MAX_HOP_SECONDS
        )
        .withColumns(
            {
                "before": F.lag(current_arrival).over(run_window),
                "after": F.lead(current_arrival).over(run_window),
            }
        )
        .filter(~F.col(IS_COPY) & _is_hop(current_arrival, F.col("after")))
        .select(
            *RUN_KEY,
            F.col("last_stop").alias("from_station_id"),
            F.col("after.first_stop").alias("to_station_id"),
            F.col("second").alias("departs"),
            F.col("after.second").alias("arrives"),
            (
                ~_is_hop(F.col("before"), current_arrival) | (F.col("arrivals") > 1)
            ).alias("starts_trip"),
        )
    )


def with_trip_start(hops_df: DataFrame) -> DataFrame:
    """Add ``trip_start`` to the output of ``hops``. With ``RUN_KEY`` it identifies a trip of contiguous hops."""
    timeline = Timeline(RUN_KEY, ["departs"], period_index("departs", DAY))
    return timeline.with_running_max(
        hops_df, "trip_start", F.when(F.col("starts_trip"), F.col("departs"))
    )
