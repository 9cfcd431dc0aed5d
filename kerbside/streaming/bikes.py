"""A live table of the bikes and docks available at each station."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside import scratch
from kerbside.cleaning.bikes import COUNTS, validate_readings, extract_partial_readings
from kerbside.sinks.upsert_table import UpsertTable, greatest_by
from kerbside.sources.feeds import BIKES
from kerbside.sources.tables import stream_feed
from kerbside.streaming.job import StreamJob

log = logging.getLogger(__name__)

_ORDER_COLUMNS = ("observed_at", "last_landed_at", *COUNTS, "station_name")
_TOTAL_COLUMNS = ("accepted", "rejected")


class BikeAvailability(StreamJob):
    """Tracks each station's latest valid reading and its counts of accepted and rejected readings.

    Each feed row is validated independently, without waiting for other partial readings. State is bounded at
    one row per station, so this job uses Spark's built-in streaming aggregation.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        count_fields = ", ".join(f"{name} int" for name in COUNTS)
        schema = f"""
            station_id string, station_name string, observed_at timestamp_ntz, {count_fields},
            last_landed_at timestamp_ntz, accepted bigint, rejected bigint
        """
        merge_aggs = {
            **greatest_by(*_ORDER_COLUMNS),
            **{name: F.max(name) for name in _TOTAL_COLUMNS},
        }
        self.stations = UpsertTable(
            spark, f"{output_dir}/stations", schema, ["station_id"], merge_aggs
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        is_valid = F.col("broken_rule").isNull() & F.col("observed_at").isNotNull()
        return (
            validate_readings(extract_partial_readings(feed))
            .groupBy("station_id")
            .agg(
                F.max(F.when(is_valid, F.struct(*_ORDER_COLUMNS))).alias("newest"),
                F.count_if(is_valid).alias("accepted"),
                F.count_if(~is_valid).alias("rejected"),
            )
            .select("station_id", "newest.*", "accepted", "rejected")
        )

    def absorb(self, batch: DataFrame) -> None:
        self.stations.upsert(batch)
        accepted, rejected = batch.agg(*map(F.sum, _TOTAL_COLUMNS)).first()
        log.info(
            "Readings so far of the stations in this batch: %d accepted, %d rejected",
            accepted,
            rejected,
        )

    def current(self) -> DataFrame:
        latest_readings = self.stations.current().filter(
            F.col("observed_at").isNotNull()
        )
        return latest_readings.select(
            "station_id", "station_name", "observed_at", *COUNTS
        )


def stream_bike_availability(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process new feed rows and return the latest valid counts for each station."""
    job = BikeAvailability(
        spark, output or scratch.new_scratch_path(spark, "bike_availability")
    )
    return job.catch_up(stream_feed(spark, data_dir, BIKES))
