"""Pivot docking station attribute lists into validated readings.

A reading is the set of attributes that share a station id, a station name and a ``modified`` string. A station
repeats its report in every poll until it sends a new one, so a reading is merged from many feed rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.text import parse_int
from kerbside.functions.times import HOUR, parse_timestamp, period_start
from kerbside.operators.quality import (
    any_negative,
    any_null,
    first_matching_case,
    has_sum_mismatch,
)
from kerbside.operators.ranking import (
    group_by_with_hash,
    bound_partition_size,
    latest_per_key,
)
from kerbside.operators.reshape import pivot_attributes, with_columns_no_pushdown
from kerbside.sources.feeds import BIKES
from kerbside.sources.tables import read_feed

# Maps each required attribute key to its output column.
ATTRIBUTES = {
    "TerminalName": "terminal_name",
    "NbBikes": "bikes",
    "NbEmptyDocks": "empty_docks",
    "NbDocks": "total_docks",
    "NbStandardBikes": "standard_bikes",
    "NbEBikes": "ebikes",
}
COUNTS = ("bikes", "empty_docks", "total_docks", "standard_bikes", "ebikes")
READING_KEY = ("station_id", "station_name", "modified")


def extract_partial_readings(feed: DataFrame) -> DataFrame:
    """Pivot each feed row into one partial reading per ``modified`` value, leaving the attributes as strings."""
    stations_df = feed.select(
        F.col("id").alias("station_id"),
        F.col("common_name").alias("station_name"),
        F.col("landed_at").alias("first_landed_at"),
        F.col("landed_at").alias("last_landed_at"),
        "additional_properties",
    )
    return pivot_attributes(
        stations_df, "additional_properties", ATTRIBUTES, per="modified"
    )


def reading_merge_aggs() -> dict[str, Column]:
    """Return the aggregations that merge partial readings. Conflicting attributes resolve to the lexicographic max."""
    aggs = {name: F.max(name) for name in ATTRIBUTES.values()}
    return {
        **aggs,
        "first_landed_at": F.min("first_landed_at"),
        "last_landed_at": F.max("last_landed_at"),
    }


def merge_parts(partial_df: DataFrame, *per: str) -> DataFrame:
    """Merge partial readings, grouping by ``READING_KEY`` and any extra columns in ``per``."""
    aggs = (agg.alias(name) for name, agg in reading_merge_aggs().items())
    return group_by_with_hash(partial_df, [*READING_KEY, *per]).agg(*aggs).drop("_hash")


def validate_readings(readings: DataFrame) -> DataFrame:
    """Parse the readings and add ``broken_rule``: the first failed validation rule, or null if the reading is valid.

    ``raw_values`` preserves the original strings. ``observed_at`` is ``modified`` as a timestamp, or null if it
    cannot be parsed. Stations do report negative ``bikes`` counts, which are accepted as long as the docks add up.
    """
    raw_df = readings.withColumn("raw_values", F.struct(*ATTRIBUTES.values())).drop(
        *COUNTS
    )
    typed_df = with_columns_no_pushdown(
        raw_df,
        {
            **{name: parse_int(f"raw_values.{name}") for name in COUNTS},
            "observed_at": parse_timestamp("modified"),
        },
    )
    broken_rule = first_matching_case(
        {
            "no_identity": any_null(READING_KEY),
            "missing_value": any_null(
                f"raw_values.{name}" for name in ATTRIBUTES.values()
            ),
            "not_integer": any_null(COUNTS),
            "negative": any_negative(name for name in COUNTS if name != "bikes"),
            "unbalanced": has_sum_mismatch(["bikes", "empty_docks"], "total_docks"),
        }
    )
    return typed_df.withColumn("broken_rule", broken_rule)


def filter_valid_readings(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.col("broken_rule").isNull()).drop(
        "broken_rule", "raw_values"
    )


def valid_readings(feed: DataFrame, bounded: bool = False) -> DataFrame:
    """Return the readings that pass validation. ``bounded`` adds a shuffle so no task sorts a whole input split."""
    partial_df = extract_partial_readings(feed)
    return filter_valid_readings(
        validate_readings(
            merge_parts(
                bound_partition_size(partial_df, READING_KEY) if bounded else partial_df
            )
        )
    )


def get_latest_per_hour(valid_df: DataFrame) -> DataFrame:
    """Return the counts from the latest reading per station and ``hour_start``."""
    timestamped_df = valid_df.filter(F.col("observed_at").isNotNull())
    hourly_df = timestamped_df.withColumn(
        "hour_start", period_start("observed_at", HOUR)
    )
    return latest_per_key(
        hourly_df, ["station_id", "hour_start"], ["observed_at", *COUNTS]
    ).drop("observed_at")


def get_hourly_counts(feed: DataFrame) -> DataFrame:
    """Apply ``get_latest_per_hour`` to the feed's valid readings.

    The result has at most 24 rows per station per day, regardless of input volume, so reports can safely sort a
    station's hours in a single window partition.
    """
    return get_latest_per_hour(valid_readings(feed, bounded=True))


def get_station_reports(feed: DataFrame) -> DataFrame:
    """Deduplicate valid readings by station and ``modified`` string, keeping the station name that sorts last."""
    value_columns = ["station_name", "terminal_name", *COUNTS]
    reports = latest_per_key(
        valid_readings(feed),
        ["station_id", "modified"],
        [*value_columns, "observed_at"],
    )
    return reports.select(
        "station_id",
        "modified",
        *value_columns,
        F.lit("bike").alias("mode"),
        "observed_at",
    )


def bike_valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean bike layer: typed and validated counts, one row per station and report."""
    return get_station_reports(read_feed(spark, data_dir, BIKES))
