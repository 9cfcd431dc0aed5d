"""Service volume reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.cleaning.arrivals import get_final_arrivals, predictions
from kerbside.frames import create_local_df
from kerbside.functions.times import epoch_seconds_to_date
from kerbside.operators.ranking import top_per_group
from kerbside.sources.feeds import ARRIVALS
from kerbside.sources.tables import read_feed
from kerbside.star.arrivals import DIM_LINE, DIM_STATION

BUSIEST_STOPS_TOP_N = 10


def compute_volume_rollup(feed: DataFrame) -> DataFrame:
    """Roll up arrival, vehicle and stop counts by mode, line and day, including a grand total.

    A rollup with two distinct counts expands its input 12x, so arrivals are first pre-aggregated to each line's
    distinct vehicles and stops per day. Only the vehicle rows carry arrival counts, to avoid double counting.
    """
    arrivals = (
        get_final_arrivals(feed)
        .filter(F.col("line_id").isNotNull())
        .withColumn("date", epoch_seconds_to_date("second"))
    )
    line, day, vehicle, stop = map(
        F.col, ("line_id", "date", "vehicle_id", "station_id")
    )
    pre_aggregated = arrivals.groupingSets(
        [[line, day, vehicle], [line, day, stop]], line, day, vehicle, stop
    ).agg((F.count("*") * F.grouping(stop)).alias("arrivals"))
    grain = (
        F.when(F.grouping("mode") == 1, "all")
        .when(F.grouping("line_id") == 1, "mode")
        .when(F.grouping("date") == 1, "line")
        .otherwise("day")
    )
    measures = {
        "arrivals": F.sum("arrivals"),
        "vehicles": F.count_distinct(vehicle),
        "stops": F.count_distinct(stop),
    }
    rollup = (
        pre_aggregated.join(DIM_LINE.select(predictions(feed)), "line_id")
        .rollup("mode", "line_id", "date")
        .agg(
            grain.alias("grain"), *(expr.alias(name) for name, expr in measures.items())
        )
    )
    # A rollup over empty input has no grand total row, so union in a zero-valued one.
    zero_total = create_local_df(
        feed.sparkSession, rollup.schema, [(None, None, None, "all", 0, 0, 0)]
    )
    return (
        rollup.unionByName(zero_total)
        .groupBy("grain", "mode", "line_id", "date")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def rank_busiest_stops(feed: DataFrame, limit: int = BUSIEST_STOPS_TOP_N) -> DataFrame:
    """Return the top ``limit`` stops per day by arrival count, with their share of that day's total arrivals."""
    stop_counts = (
        get_final_arrivals(feed)
        .filter(F.col("station_id").isNotNull())
        .groupBy(epoch_seconds_to_date("second").alias("date"), "station_id")
        .agg(
            F.count("*").alias("arrivals"),
            F.count_distinct("line_id").alias("line_count"),
        )
    )
    daily_totals = stop_counts.groupBy("date").agg(
        F.sum("arrivals").alias("day_arrivals")
    )
    return (
        top_per_group(stop_counts, ["date"], [F.desc("arrivals"), "station_id"], limit)
        .join(daily_totals, "date")
        .join(DIM_STATION.select(predictions(feed)), "station_id")
        .withColumn("day_share", F.col("arrivals") / F.col("day_arrivals"))
        .select(
            "date",
            "rank_no",
            "station_id",
            "station_name",
            "arrivals",
            "line_count",
            "day_share",
        )
    )


def arrival_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report service volume with subtotals by mode, line and day."""
    return compute_volume_rollup(read_feed(spark, data_dir, ARRIVALS))


def busiest_stops_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten busiest stops per day, including stop names."""
    return rank_busiest_stops(read_feed(spark, data_dir, ARRIVALS))
