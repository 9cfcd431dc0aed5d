"""Audits of the arrivals feed, which is loaded into the star schema without validation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside import scratch
from kerbside.cleaning.arrivals import get_plausible_predictions, predictions
from kerbside.functions.hashing import content_hash, joined_text
from kerbside.functions.times import (
    DAY,
    HOUR,
    QUARTER_HOUR,
    hour_key,
    parse_epoch_seconds,
    to_epoch_seconds,
)
from kerbside.operators.quality import any_null
from kerbside.operators.reshape import union_all, with_columns_no_pushdown
from kerbside.sources.feeds import ARRIVALS
from kerbside.sources.tables import read_feed
from kerbside.star.arrivals import DIM_LINE, DIM_STATION, FACT


def profile_fields(feed: DataFrame) -> DataFrame:
    """Compute null, blank and invalid row counts and the exact distinct count per landing date and field.

    Rows are grouped by value first, so each distinct value is validated once rather than in every row.
    """
    fields = ARRIVALS.schema.names
    string_fields = feed.select(
        F.to_date("landed_at").alias("landing_date"),
        *(F.col(name).cast("string") for name in fields),
    )
    field_values = string_fields.unpivot("landing_date", fields, "field_name", "value")

    field, value = F.col("field_name"), F.col("value")
    is_invalid = F.when(field == "time_to_station", value.startswith("-")).when(
        field == "expected_arrival",
        value.isNotNull() & parse_epoch_seconds("value").isNull(),
    )
    checks = {
        "null_rows": value.isNull(),
        "blank_rows": F.trim(value) == "",
        "bad_rows": is_invalid,
    }
    return (
        field_values.groupBy("landing_date", "field_name", "value")
        .count()
        .groupBy("landing_date", "field_name")
        .agg(
            F.sum("count").alias("total_rows"),
            *(
                F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
                for name, condition in checks.items()
            ),
            F.count(value).alias("distinct_values"),
        )
    )


def find_reused_ids(feed: DataFrame) -> DataFrame:
    """Return prediction ids that appear with more than one stop, line or vehicle.

    Grouping sets deduplicate each column's values per id, so a hot id is partitioned by value to limit skew.
    """
    columns_by_alias = {
        "stop_count": "station_id",
        "line_count": "line_id",
        "vehicle_count": "vehicle_id",
    }
    columns = [*columns_by_alias.values(), "landed_at"]
    predictions_df = (
        predictions(feed)
        .dropna(subset="fact_arrival_id")
        .replace("", None, list(columns_by_alias.values()))
    )
    return (
        predictions_df.groupingSets(
            [["fact_arrival_id", column] for column in columns],
            "fact_arrival_id",
            *columns,
        )
        .count()
        .groupBy("fact_arrival_id")
        .agg(
            *(F.count(column).alias(name) for name, column in columns_by_alias.items()),
            F.count("landed_at").alias("landings"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .filter(F.greatest(*columns_by_alias) > 1)
    )


def _find_collision_candidates(
    df: DataFrame, column_types: Mapping[str, str]
) -> DataFrame:
    """Return rows that may share their hash input with a different row, without shuffling the remaining rows.

    Concatenation is reversible for rows with no nulls or embedded ``|`` delimiters. Such a row can only collide
    with one that has the delimiter inside a value, which is very rare.
    """
    has_delimiter = F.concat_ws(
        "", *(name for name, dtype in column_types.items() if dtype == "string")
    ).contains("|")
    is_ambiguous = any_null(column_types) | has_delimiter
    ambiguous_inputs = scratch.materialize(
        df.filter(has_delimiter)
        .select(joined_text(*column_types).alias("imitated"))
        .distinct()
    )
    matched_df = df.filter(~is_ambiguous).join(
        ambiguous_inputs, joined_text(*column_types) == F.col("imitated"), "left_semi"
    )
    return df.filter(is_ambiguous).unionByName(matched_df)


def find_hash_collisions(feed: DataFrame) -> DataFrame:
    """Return content hashes shared by multiple distinct candidate rows of a star schema table."""
    predictions_df = predictions(feed)
    parsed_df = with_columns_no_pushdown(
        predictions_df, {"second": parse_epoch_seconds("expected_arrival")}
    )
    fact_candidates = _find_collision_candidates(
        parsed_df.withColumn("time_id", hour_key("second")), FACT.columns
    )
    variants = union_all(
        candidates.groupBy(*table.columns)
        .count()
        .select(
            F.lit(table.name).alias("table_name"),
            joined_text(*table.columns).alias("joined_text"),
            "count",
        )
        for table, candidates in (
            (DIM_LINE, predictions_df),
            (DIM_STATION, predictions_df),
            (FACT, fact_candidates),
        )
    )
    return (
        variants.groupBy("table_name", "joined_text")
        .agg(F.count("*").alias("variants"), F.sum("count").alias("feed_rows"))
        .filter(F.col("variants") > 1)
        .select(
            "table_name",
            content_hash("joined_text").alias("id"),
            "joined_text",
            "variants",
            "feed_rows",
        )
    )


def compute_landing_delays(feed: DataFrame) -> DataFrame:
    """Compute ingestion latency, from prediction creation to landing, per landing date.

    A prediction's creation time is its expected arrival time minus ``time_to_station`` seconds.
    """
    delay = to_epoch_seconds("landed_at") - (F.col("second") - F.col("time_to_station"))
    thresholds = {
        "over_one_poll": QUARTER_HOUR,
        "over_one_hour": HOUR,
        "over_one_day": DAY,
    }
    return (
        get_plausible_predictions(feed)
        .withColumn("delay", delay)
        .groupBy(F.to_date("landed_at").alias("landing_date"))
        .agg(
            F.count("*").alias("predictions"),
            *(
                F.count_if(F.col("delay") > threshold).alias(name)
                for name, threshold in thresholds.items()
            ),
            F.max("delay").alias("max_delay_seconds"),
        )
    )


def arrival_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily completeness and cardinality for each field of the arrivals feed."""
    return profile_fields(read_feed(spark, data_dir, ARRIVALS))


def arrival_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report prediction ids reused for different arrivals. The fact table can keep only one arrival per id."""
    return find_reused_ids(read_feed(spark, data_dir, ARRIVALS))


def arrival_landing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report prediction ingestion latency, which shows how long late data can still change a day's reports."""
    return compute_landing_delays(read_feed(spark, data_dir, ARRIVALS))


def content_hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report distinct rows that a load would treat as duplicates because their hash inputs are equal."""
    return find_hash_collisions(read_feed(spark, data_dir, ARRIVALS))
