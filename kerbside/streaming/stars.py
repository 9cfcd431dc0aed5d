"""Incremental updates to the tables of a star schema, one batch of records at a time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.cleaning.bikes import (
    ATTRIBUTES,
    READING_KEY,
    validate_readings,
    filter_valid_readings,
    merge_parts,
    reading_merge_aggs,
    extract_partial_readings,
)
from kerbside.functions.times import parse_timestamp
from kerbside.operators.matching import filter_by_keys, join_null_safe
from kerbside.operators.reshape import union_all
from kerbside.scratch import cached
from kerbside.sinks import parquet
from kerbside.sinks.keyed_table import KeyedTable
from kerbside.sinks.upsert_table import UpsertTable, greatest_by
from kerbside.star import bikes
from kerbside.star.model import Star, StarTable
from kerbside.steps import run_concurrently


def create_upsert_table(
    spark: SparkSession, path: str, table: StarTable
) -> UpsertTable:
    """Create an upsert table that deduplicates a star table by key, using the same ranking as the batch build."""
    return UpsertTable(
        spark, path, table.ranked_ddl, table.keys, greatest_by(*table.ranking)
    )


class LiveStar:
    """Maintains the star schema of a feed whose records can be superseded but never invalidated."""

    def __init__(self, spark: SparkSession, output_dir: str, star: Star):
        self.spark = spark
        self.star = star
        self.tables = {
            table.name: create_upsert_table(spark, f"{output_dir}/{table.name}", table)
            for table in star.tables
        }

    def absorb(self, records: DataFrame) -> None:
        cleaned = self.star.clean(records)
        run_concurrently(
            self.spark,
            self.star.tables,
            lambda table: self.tables[table.name].upsert(table.select(cleaned)),
        )


def _partition_date() -> Column:
    return F.when(F.col("time_id").isNotNull(), F.to_date("observed_at"))


class LiveBikeStar:
    """Maintains the bike star schema.

    A later file can complete a partial reading or invalidate a valid one, so keeping the latest version is not
    enough. Merged readings are stored, and each station-hour affected by a batch is revalidated. A station
    that keeps resending a stale report therefore triggers recomputation of that hour for that station only.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        string_fields = ", ".join(
            f"{name} string" for name in (*READING_KEY, *ATTRIBUTES.values())
        )
        schema = f"{string_fields}, first_landed_at timestamp_ntz, last_landed_at timestamp_ntz, time_id int, date date"
        keys = [*READING_KEY, "time_id", "date"]
        self.readings = UpsertTable(
            spark,
            f"{output_dir}/readings",
            schema,
            keys,
            reading_merge_aggs(),
            partition="date",
        )
        self.stations, self.hours = (
            KeyedTable(
                spark, f"{output_dir}/{table.name}", table.ranked_ddl, table.keys
            )
            for table in (bikes.DIM_STATION, bikes.DIM_TIME)
        )
        fact_schema = f"{bikes.FACT.ranked_ddl}, date date"
        self.facts = KeyedTable(
            spark,
            f"{output_dir}/{bikes.FACT.name}",
            fact_schema,
            [*bikes.FACT.keys, "date"],
            "date",
        )
        self.tables = {
            bikes.DIM_STATION.name: self.stations,
            bikes.DIM_TIME.name: self.hours,
            bikes.FACT.name: self.facts,
        }

    def absorb(self, records: DataFrame) -> None:
        merged = merge_parts(
            extract_partial_readings(records).dropna(subset=READING_KEY)
        )
        timestamped = bikes.with_time_id(
            merged.withColumn("observed_at", parse_timestamp("modified"))
        )
        with cached(timestamped.withColumn("date", _partition_date())) as batch:
            self.readings.upsert(batch)
            partition_filter = parquet.date_partition_filter(
                "date", parquet.collect_distinct_dates(batch, "date")
            )
            readings = filter_by_keys(
                self.readings.current().filter(partition_filter), batch, bikes.FACT.keys
            )
            existing_facts = self.facts.current().filter(partition_filter)
            with cached(
                filter_valid_readings(validate_readings(readings))
            ) as valid_readings:
                updates = (
                    lambda: self._revise_facts(batch, valid_readings, existing_facts),
                    lambda: self._revise_hours(batch, valid_readings, existing_facts),
                    lambda: self._revise_stations(batch, valid_readings),
                )
                run_concurrently(self.spark, updates, lambda update: update())

    def _revise_facts(
        self, batch: DataFrame, valid_readings: DataFrame, existing_facts: DataFrame
    ) -> None:
        updated_facts = bikes.FACT.select(valid_readings).withColumn(
            "date", _partition_date()
        )
        self.facts.revise(
            filter_by_keys(existing_facts, batch, bikes.FACT.keys), updated_facts
        )

    def _revise_hours(
        self, batch: DataFrame, valid_readings: DataFrame, existing_facts: DataFrame
    ) -> None:
        """Update the time dimension, keeping hours with a valid reading from any station, in this batch or not."""
        existing = filter_by_keys(self.hours.current(), batch, ["time_id"])
        valid_hours = bikes.DIM_TIME.select(valid_readings)
        unmatched_hours = existing.join(valid_hours, "time_id", "left_anti")
        referencing_facts = existing_facts.join(unmatched_hours, "time_id", "left_semi")
        unaffected_facts = join_null_safe(
            referencing_facts, batch, bikes.FACT.keys, "left_anti"
        )
        self.hours.revise(
            existing,
            valid_hours.unionByName(
                filter_by_keys(unmatched_hours, unaffected_facts, ["time_id"])
            ),
        )

    def _revise_stations(self, batch: DataFrame, valid_readings: DataFrame) -> None:
        """Set each station's name from its latest valid reading, scanning history only if that one was invalidated."""
        columns = self.stations.schema.names
        sort_key = F.struct(*bikes.DIM_STATION.recency, "station_name")
        existing = self.stations.current()
        incoming = bikes.DIM_STATION.select(valid_readings)
        revalidated = filter_by_keys(
            bikes.with_time_id(existing), batch, bikes.FACT.keys
        )
        has_replacement = (F.col("station_id") == F.col("fresh_id")) & (
            sort_key <= F.col("fresh_rank")
        )
        incoming_keys = incoming.select(
            F.col("station_id").alias("fresh_id"), sort_key.alias("fresh_rank")
        )
        invalidated = revalidated.join(
            incoming_keys, has_replacement, "left_anti"
        ).select("station_id")

        candidates = [existing, incoming]
        if not invalidated.isEmpty():
            history = filter_valid_readings(
                validate_readings(
                    self.readings.current().join(invalidated, "station_id", "left_semi")
                )
            )
            candidates = [
                existing.join(invalidated, "station_id", "left_anti"),
                incoming,
                history,
            ]
        self.stations.revise(
            existing,
            bikes.DIM_STATION.select(
                union_all(df.select(*columns) for df in candidates)
            ),
        )
