"""Dashboard tables. The underlying facts are registered as SQL views for ad hoc queries."""

from pyspark.sql import DataFrame, SparkSession

from kerbside import scratch
from kerbside.cleaning.arrivals import get_final_arrivals
from kerbside.cleaning.bikes import get_hourly_counts
from kerbside.cleaning.notices import extract_incidents
from kerbside.functions.times import (
    HOUR,
    from_epoch_seconds,
    period_index,
    to_epoch_seconds,
)
from kerbside.plans.warehouse import Warehouse, run_no_from_clock
from kerbside.sources.feeds import ARRIVALS, BIKES, FEEDS, STATUS
from kerbside.sources.tables import read_feed
from kerbside.star.hours import add_calendar_columns

# Pre-aggregate so that both sides of the join have one row per hour.
_BIKES_BY_HOUR = """
    WITH totals AS (
        SELECT hour_start, count(*) AS stations, sum(bikes) AS bikes, sum(ebikes) AS ebikes,
               sum(empty_docks) AS empty_docks, sum(total_docks) AS total_docks
        FROM bike_facts
        GROUP BY hour_start
    )
    SELECT date, hour, stations, bikes, ebikes, empty_docks, total_docks,
           try_divide(bikes, total_docks) AS fill_rate
    FROM totals JOIN bike_hours USING (hour_start)
"""

_NETWORK_BY_HOUR = """
    WITH measures (hour_start, stations, bikes, arrivals, line_id) AS (
        SELECT hour_start, 1, bikes, 0, NULL FROM bike_facts
        UNION ALL
        SELECT hour_start, 0, 0, 1, NULL FROM arrival_facts
        UNION ALL
        SELECT hour_start, 0, 0, 0, line_id FROM incident_facts
    )
    SELECT hour_start, sum(stations) AS bike_stations, sum(bikes) AS bikes, sum(arrivals) AS arrivals,
           count(DISTINCT line_id) AS newly_disrupted_lines
    FROM measures
    GROUP BY hour_start
"""

# Pre-aggregate facts per hour and line before joining dimensions, so busy lines do not cause join skew.
_ACTIVITY_BY_DAY = """
    WITH arrivals AS (SELECT time_id, line_id, count(*) AS facts FROM arrivals_fact_arrival_newest GROUP BY ALL),
    notices AS (
        SELECT start_time_id AS time_id, line_id, count(*) AS facts FROM tubestatus_fact_status_newest GROUP BY ALL
    ),
    docks AS (SELECT time_id, count(*) AS facts FROM bikepoint_fact_bike_newest GROUP BY ALL),
    measures (date, mode, arrivals, notices, station_hours) AS (
        SELECT date, mode, facts, 0, 0
        FROM arrivals JOIN arrivals_dim_time USING (time_id) LEFT JOIN arrivals_dim_line_newest USING (line_id)
        UNION ALL
        SELECT date, mode, 0, facts, 0
        FROM notices JOIN tubestatus_dim_time USING (time_id) LEFT JOIN tubestatus_dim_line_newest USING (line_id)
        UNION ALL
        SELECT date, 'bike', 0, 0, facts FROM docks JOIN bikepoint_dim_time USING (time_id)
    )
    SELECT date, lower(mode) AS mode, sum(arrivals) AS arrivals, sum(notices) AS notices,
           sum(station_hours) AS station_hours
    FROM measures
    GROUP BY date, lower(mode)
"""


def _with_hour_start(df: DataFrame, epoch_seconds_col: str) -> DataFrame:
    return df.withColumn(
        "hour_start", from_epoch_seconds(period_index(epoch_seconds_col, HOUR) * HOUR)
    )


def register_bike_views(feed: DataFrame) -> None:
    """Register ``bike_facts`` (counts per station and ``hour_start``) and its time dimension, ``bike_hours``."""
    facts = get_hourly_counts(feed)
    facts.createOrReplaceTempView("bike_facts")
    hours = (
        facts.select("hour_start")
        .distinct()
        .withColumn("second", to_epoch_seconds("hour_start"))
    )
    add_calendar_columns(hours).drop("second").createOrReplaceTempView("bike_hours")


def register_arrival_view(feed: DataFrame) -> None:
    """Register ``arrival_facts``: the final prediction for each stop call, with its arrival time and hour."""
    facts = _with_hour_start(get_final_arrivals(feed), "second").withColumn(
        "arrives_at", from_epoch_seconds("second")
    )
    facts.drop("second").createOrReplaceTempView("arrival_facts")


def register_incident_view(feed: DataFrame) -> None:
    """Register ``incident_facts``: one row per incident, with its time interval and start hour."""
    interval_cols = {
        "starts_at": from_epoch_seconds("start"),
        "ends_at": from_epoch_seconds("end"),
    }
    facts = _with_hour_start(extract_incidents(feed), "start").withColumns(
        interval_cols
    )
    facts.drop("start", "end").createOrReplaceTempView("incident_facts")


def compute_daily_activity(warehouse: Warehouse) -> DataFrame:
    """Count arrivals, notice starts and reported bike station-hours per date and mode, using the latest facts."""
    warehouse.register_views()
    return warehouse.spark.sql(_ACTIVITY_BY_DAY)


def bike_network_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report network-wide totals of docked bikes and free docks per hour."""
    register_bike_views(read_feed(spark, data_dir, BIKES))
    return spark.sql(_BIKES_BY_HOUR)


def network_hourly_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report docked bikes, arrivals and newly disrupted lines per hour."""
    register_bike_views(read_feed(spark, data_dir, BIKES))
    register_arrival_view(read_feed(spark, data_dir, ARRIVALS))
    register_incident_view(read_feed(spark, data_dir, STATUS))
    return spark.sql(_NETWORK_BY_HOUR)


def warehouse_daily_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the three feeds into the data lake at ``output`` and aggregate its star schema by day and mode in SQL."""
    warehouse = Warehouse(spark, output or scratch.new_scratch_path(spark, "lake"))
    warehouse.load(
        {feed.name: read_feed(spark, data_dir, feed) for feed in FEEDS},
        run_no_from_clock(),
    )
    return compute_daily_activity(warehouse)
