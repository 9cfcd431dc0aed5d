"""Star schema for the bike feed, built from valid readings only. Each key keeps its latest observed reading."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.cleaning.bikes import COUNTS, valid_readings
from kerbside.functions.times import hour_key, to_epoch_seconds
from kerbside.operators.ranking import latest_per_key
from kerbside.sources.feeds import BIKES
from kerbside.sources.tables import read_feed
from kerbside.star import hours
from kerbside.star.model import Star, StarTable


def with_time_id(readings_df: DataFrame) -> DataFrame:
    """Add the hour key of each reading's observation time."""
    return readings_df.withColumn("second", to_epoch_seconds("observed_at")).withColumn(
        "time_id", hour_key("second")
    )


def _select_hourly_facts(valid: DataFrame, *per: str) -> DataFrame:
    return latest_per_key(
        with_time_id(valid), ["station_id", "time_id", *per], ["observed_at", *COUNTS]
    )


def _select_stations(valid: DataFrame, *per: str) -> DataFrame:
    return latest_per_key(
        valid, ["station_id", *per], ["observed_at", "last_landed_at", "station_name"]
    )


DIM_STATION = StarTable(
    name="dim_station",
    columns={"station_id": "string", "station_name": "string"},
    keys=("station_id",),
    select=_select_stations,
    recency=("observed_at", "last_landed_at"),
)

# The date column is hashed first here, so the same hour has a different id in the other feeds' time dimensions.
DIM_TIME = StarTable(
    name="dim_time",
    columns={"date": "date", **hours.COLUMNS},
    keys=("time_id",),
    select=lambda valid, *per: hours.build_time_dimension(
        valid, to_epoch_seconds("observed_at"), *per
    ),
)

FACT = StarTable(
    name="fact_bike",
    columns={"station_id": "string", **dict.fromkeys(COUNTS, "int"), "time_id": "int"},
    keys=("station_id", "time_id"),
    select=_select_hourly_facts,
    recency=("observed_at",),
    references={"station_id": DIM_STATION, "time_id": DIM_TIME},
    hour_at=-1,
)

STAR = Star(BIKES, valid_readings, (DIM_STATION, DIM_TIME, FACT), cache_clean=True)


def _build(table: StarTable, spark: SparkSession, data_dir: str) -> DataFrame:
    return table.build(STAR.clean(read_feed(spark, data_dir, BIKES)))


def bike_dim_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each docking station that has a valid reading, with the name from its latest one."""
    return _build(DIM_STATION, spark, data_dir)


def bike_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours with a valid reading from any docking station."""
    return _build(DIM_TIME, spark, data_dir)


def bike_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bike and dock counts from the latest valid reading for each station and hour."""
    return _build(FACT, spark, data_dir)
