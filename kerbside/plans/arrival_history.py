"""Tables that retain the earlier estimates of each arrival, which the arrivals star schema discards."""

import logging
from collections import Counter
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside import scratch
from kerbside.cleaning.arrivals import predictions
from kerbside.functions.hashing import content_hash
from kerbside.functions.times import timestamp_literal, parse_timestamp
from kerbside.operators.ranking import latest_per_key
from kerbside.operators.reshape import with_columns_no_pushdown
from kerbside.sinks.append_table import AppendCounts, AppendTable
from kerbside.sinks.keyed_table import ChangeCounts
from kerbside.sinks.upsert_table import UpsertTable, greatest_by, least_by
from kerbside.sources.feeds import ARRIVALS
from kerbside.sources.tables import read_feed
from kerbside.star.arrivals import FACT, FACT_VALUES, with_time_id

log = logging.getLogger(__name__)

# The landing date whose batch is merged first, and again last, when batches are replayed out of order.
FIRST_MERGED_DATE = date(2026, 3, 31)


def fact_versions_table(spark: SparkSession, path: str) -> AppendTable:
    return AppendTable(
        spark,
        path,
        f"{FACT.ddl}, id string, load_date date, date date",
        partition="date",
    )


def _count_by_date(df: DataFrame) -> Counter[date]:
    return Counter(dict(df.groupBy("load_date").count().collect()))


def backfill_daily_loads(table: AppendTable, feed_df: DataFrame) -> AppendCounts:
    """Backfill the equivalent of one load per landing date, recording the first load date of each version.

    All dates are processed together, so backfilling a year takes one pass over the feed rather than 365.
    """
    predictions_df = with_time_id(predictions(feed_df)).withColumn(
        "load_date", F.to_date("landed_at")
    )
    daily_latest_df = latest_per_key(
        predictions_df, ["load_date", *FACT.keys], ["landed_at", *FACT_VALUES]
    )
    deduplicated_df = daily_latest_df.groupBy(
        content_hash(*FACT.columns).alias("id")
    ).agg(
        F.min(F.struct("load_date", *FACT.columns)).alias("first"),
        F.collect_set("load_date").alias("batches"),
    )
    with scratch.cached(
        FACT.dated(deduplicated_df.select("id", "first.*", "batches"))
    ) as versions_df:
        batch_counts = _count_by_date(
            versions_df.select(F.explode("batches").alias("load_date"))
        )
        new_counts = _count_by_date(
            versions_df.join(table.read_around(versions_df), "id", "left_anti")
        )
        append_counts = table.append_new(versions_df)
    for load_date, row_count in sorted(batch_counts.items()):
        log.info(
            "Load of %s: %d rows in the batch, %d new",
            load_date,
            row_count,
            new_counts[load_date],
        )
    return append_counts


def estimates_table(spark: SparkSession, path: str) -> UpsertTable:
    schema = """
        fact_arrival_id string, station_id string, vehicle_id string, line_id string,
        first_landed_at timestamp_ntz, first_expected_at timestamp_ntz,
        last_landed_at timestamp_ntz, last_expected_at timestamp_ntz
    """
    merge_rules = {
        **least_by("first_landed_at", "first_expected_at"),
        **greatest_by(
            "last_landed_at", "last_expected_at", "station_id", "vehicle_id", "line_id"
        ),
    }
    return UpsertTable(spark, path, schema, ["fact_arrival_id"], merge_rules)


def merge_estimates(table: UpsertTable, feed_df: DataFrame) -> ChangeCounts:
    """Upsert the first and latest estimate for each prediction id. Batches may arrive in any order."""
    parsed_df = with_columns_no_pushdown(
        predictions(feed_df), {"expected_at": parse_timestamp("expected_arrival")}
    )
    estimates_df = parsed_df.dropna(
        subset=["fact_arrival_id", "expected_at"]
    ).withColumns(
        {
            f"{prefix}_{name}": F.col(name)
            for prefix in ("first", "last")
            for name in ("landed_at", "expected_at")
        }
    )
    return table.upsert_changed(estimates_df)


def arrival_fact_daily_appends(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill an append-only arrival fact table by landing date and return every stored version."""
    table = fact_versions_table(
        spark, output or scratch.new_scratch_path(spark, "fact_arrival")
    )
    backfill_daily_loads(table, read_feed(spark, data_dir, ARRIVALS))
    return table.read().drop("date")


def arrival_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_date: date = FIRST_MERGED_DATE,
) -> DataFrame:
    """Upsert the feed in four out-of-order batches, one of them a repeat, keeping one row per prediction."""
    table = estimates_table(
        spark, output or scratch.new_scratch_path(spark, "estimates")
    )
    feed_df = read_feed(spark, data_dir, ARRIVALS)
    landed_at = F.col("landed_at")
    midnight = datetime.combine(first_date, time())
    is_earlier = landed_at < timestamp_literal(midnight)
    is_later = landed_at >= timestamp_literal(midnight + timedelta(days=1))
    is_first_date = ~is_earlier & ~is_later
    for batch_filter in (is_first_date, is_later, is_earlier, is_first_date):
        merge_estimates(table, feed_df.filter(batch_filter))
    return table.current()
