"""Type 2 slowly changing dimensions (SCD) for point-in-time joins of facts to stops and stations."""

from pyspark.sql import DataFrame, SparkSession

from kerbside import scratch
from kerbside.cleaning.arrivals import predictions
from kerbside.cleaning.bikes import valid_readings
from kerbside.operators.history import versions
from kerbside.sinks.keyed_table import publish
from kerbside.sources.feeds import ARRIVALS, BIKES
from kerbside.sources.tables import read_feed

_VERSION_KEYS = ("station_id", "version_no")


def build_stop_versions(feed_df: DataFrame) -> DataFrame:
    """Return one row per version of a stop's name, with validity periods based on landing time."""
    named_stops_df = predictions(feed_df).dropna(subset=["station_id", "station_name"])
    return versions(named_stops_df, ["station_id"], "landed_at", ["station_name"])


def build_docking_station_versions(valid_df: DataFrame) -> DataFrame:
    """Return one row per version of a docking station's name and capacity, based on observation time."""
    return versions(
        valid_df.dropna(subset="observed_at"),
        ["station_id"],
        "observed_at",
        ["station_name", "total_docks"],
    )


def stop_name_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the stop dimension with every name and its validity period."""
    history_df = build_stop_versions(read_feed(spark, data_dir, ARRIVALS))
    return publish(
        history_df,
        output or scratch.new_scratch_path(spark, "stop_history"),
        _VERSION_KEYS,
    )


def bike_station_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the docking station dimension with every name change, capacity change and closure."""
    history_df = build_docking_station_versions(
        valid_readings(read_feed(spark, data_dir, BIKES))
    )
    return publish(
        history_df,
        output or scratch.new_scratch_path(spark, "docking_station_history"),
        _VERSION_KEYS,
    )
