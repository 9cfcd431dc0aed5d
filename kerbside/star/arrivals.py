"""Star schema for the arrivals feed. Each key is deduplicated to its latest version by landing time."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.cleaning.arrivals import predictions
from kerbside.functions.times import hour_key, parse_epoch_seconds
from kerbside.operators import ranking
from kerbside.operators.ranking import latest_by_landing_time
from kerbside.sources.feeds import ARRIVALS
from kerbside.sources.tables import read_feed
from kerbside.star import hours
from kerbside.star.model import Star, StarTable

FACT_VALUES = ("station_id", "vehicle_id", "time_to_station", "line_id", "time_id")

# Keep the facts partitioned by key, so a load can compare them with the stored facts without reshuffling them.
latest_per_key = partial(ranking.latest_per_key, by_hash=False)


def with_time_id(clean: DataFrame) -> DataFrame:
    """Add the hour key of each predicted arrival time."""
    return clean.withColumn(
        "second", parse_epoch_seconds("expected_arrival")
    ).withColumn("time_id", hour_key("second"))


def _select_facts(clean: DataFrame, *per: str) -> DataFrame:
    return latest_per_key(
        with_time_id(clean), ["fact_arrival_id", *per], ["landed_at", *FACT_VALUES]
    )


DIM_VEHICLE = StarTable(
    name="dim_vehicle",
    columns={"vehicle_id": "string"},
    keys=("vehicle_id",),
    select=lambda clean, *per: clean.filter(F.col("vehicle_id").isNotNull())
    .select("vehicle_id", *per)
    .distinct(),
)

DIM_LINE = StarTable(
    name="dim_line",
    columns={"line_id": "string", "line_name": "string", "mode": "string"},
    keys=("line_id",),
    select=lambda clean, *per: latest_by_landing_time(
        clean, ["line_id", *per], ["line_name", "mode"]
    ),
    recency=("landed_at",),
)

DIM_STATION = StarTable(
    name="dim_station",
    columns={"station_id": "string", "station_name": "string"},
    keys=("station_id",),
    select=lambda clean, *per: latest_by_landing_time(
        clean, ["station_id", *per], ["station_name"]
    ),
    recency=("landed_at",),
)

DIM_TIME = StarTable(
    name="dim_time",
    columns=hours.COLUMNS,
    keys=("time_id",),
    select=lambda clean, *per: hours.build_time_dimension(
        clean, parse_epoch_seconds("expected_arrival"), *per
    ),
)

FACT = StarTable(
    name="fact_arrival",
    columns={
        "fact_arrival_id": "string",
        "station_id": "string",
        "vehicle_id": "string",
        "time_to_station": "bigint",
        "line_id": "string",
        "time_id": "int",
    },
    keys=("fact_arrival_id",),
    select=_select_facts,
    recency=("landed_at",),
    references={
        "station_id": DIM_STATION,
        "vehicle_id": DIM_VEHICLE,
        "line_id": DIM_LINE,
        "time_id": DIM_TIME,
    },
    hour_at=-1,
)

STAR = Star(
    ARRIVALS,
    predictions,
    (DIM_VEHICLE, DIM_LINE, DIM_STATION, DIM_TIME, FACT),
    cache_clean=False,
)


def _build(table: StarTable, spark: SparkSession, data_dir: str) -> DataFrame:
    return table.build(STAR.clean(read_feed(spark, data_dir, ARRIVALS)))


def arrival_dim_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct vehicles referenced by predictions."""
    return _build(DIM_VEHICLE, spark, data_dir)


def arrival_dim_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line in the arrivals feed with its latest name and mode."""
    return _build(DIM_LINE, spark, data_dir)


def arrival_dim_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stop with its latest name."""
    return _build(DIM_STATION, spark, data_dir)


def arrival_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours with a predicted arrival, including those of superseded predictions."""
    return _build(DIM_TIME, spark, data_dir)


def arrival_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest prediction for each prediction id."""
    return _build(FACT, spark, data_dir)
