"""SCD Type 2 star schema: every row version produced by a daily load, with its validity period.

Unlike the append-only tables, it records when content reverts to an earlier value and when a row is deleted. Any
number of daily loads are computed in one batch, from the daily increments for each key.
"""

import logging
from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside import scratch
from kerbside.cleaning.arrivals import predictions
from kerbside.cleaning.bikes import (
    READING_KEY,
    validate_readings,
    filter_valid_readings,
    merge_parts,
    reading_merge_aggs,
    extract_partial_readings,
)
from kerbside.cleaning.notices import explode_validity_periods
from kerbside.frames import create_local_df
from kerbside.functions.hashing import content_hash
from kerbside.operators.history import resolve_overlapping_spans, merge_spans
from kerbside.operators.reshape import union_all
from kerbside.sinks.append_table import AppendTable
from kerbside.sinks.keyed_table import KeyedTable
from kerbside.sources.feeds import ARRIVALS, BIKES, STATUS
from kerbside.sources.tables import read_feeds
from kerbside.star.model import StarTable
from kerbside.star.registry import STARS, TABLES, union_with_table_labels
from kerbside.steps import run_concurrently, stage

log = logging.getLogger(__name__)

_VALIDITY_COLUMNS = ("valid_from", "valid_to")


def _with_open_validity(df: DataFrame) -> DataFrame:
    return df.withColumn("valid_to", F.lit(None).cast("date"))


def _prediction_history(feed: DataFrame, load_date: Column) -> DataFrame:
    return _with_open_validity(predictions(feed).withColumn("valid_from", load_date))


def _notice_history(feed: DataFrame, load_date: Column) -> DataFrame:
    notices_df = explode_validity_periods(feed).withColumn("valid_from", load_date)
    daily_df = notices_df.groupBy(*notices_df.drop("landed_at").columns).agg(
        F.max("landed_at").alias("landed_at")
    )
    return _with_open_validity(scratch.materialize(daily_df))


def _reading_history(feed: DataFrame, load_date: Column) -> DataFrame:
    """Revalidate a reading on each day it receives new data. Each result is valid until the next such day."""
    daily_df = merge_parts(
        extract_partial_readings(feed).withColumn("valid_from", load_date), "valid_from"
    )
    running_window = Window.partitionBy(*READING_KEY).orderBy("valid_from")
    running_aggs = {
        name: agg.over(running_window) for name, agg in reading_merge_aggs().items()
    }
    versions_df = daily_df.withColumns(
        {**running_aggs, "valid_to": F.lead("valid_from").over(running_window)}
    )
    return scratch.materialize(filter_valid_readings(validate_readings(versions_df)))


# Maps each feed to a function returning its cleaned rows with validity periods, and to its landing time column.
_HISTORY_CLEANERS = {
    ARRIVALS.name: (_prediction_history, "landed_at"),
    BIKES.name: (_reading_history, "last_landed_at"),
    STATUS.name: (_notice_history, "landed_at"),
}


class StarHistory:
    """SCD Type 2 tables under ``<lake>/history``. Rows are valid in ``[valid_from, valid_to)``; a null end is open."""

    def __init__(self, spark: SparkSession, lake: str):
        self.spark = spark
        self.folder = f"{lake}/history"
        self._loads = AppendTable(
            spark,
            f"{self.folder}/loads",
            "landed_until timestamp_ntz",
            ["landed_until"],
        )

    def storage(self, feed: str, table: StarTable) -> KeyedTable:
        path = f"{self.folder}/{feed}/{table.name}"
        schema = f"{table.ddl}, id string, valid_from date, valid_to date"
        if table.is_fact:
            return KeyedTable(
                self.spark,
                path,
                f"{schema}, date date",
                ["id", "valid_from", "date"],
                "date",
            )
        return KeyedTable(self.spark, path, schema, ["id", "valid_from"])

    def as_of(self, feed: str, table: StarTable, day: date | None = None) -> DataFrame:
        """Return a snapshot as of the last load on or before ``day``, or the current rows if no day is given."""
        valid_to = F.col("valid_to")
        is_valid = (
            (F.col("valid_from") <= day) & (valid_to.isNull() | (valid_to > day))
            if day
            else valid_to.isNull()
        )
        return (
            self.storage(feed, table)
            .current()
            .filter(is_valid)
            .drop(*_VALIDITY_COLUMNS)
        )

    def register_views(self, day: date | None = None) -> None:
        """Register ``history_<feed>_<table>`` (all versions) and ``star_<feed>_<table>`` (as of ``day``, or now)."""
        for feed, table in TABLES:
            self.storage(feed, table).current().createOrReplaceTempView(
                f"history_{feed}_{table.name}"
            )
            self.as_of(feed, table, day).createOrReplaceTempView(
                f"star_{feed}_{table.name}"
            )

    def load(self, records: Mapping[str, DataFrame]) -> None:
        """Load up to the latest landing time in ``records``, which must hold all rows of the three feeds until then.

        The last loaded day is reprocessed because more data may have landed on it; earlier days are unchanged.
        This is a no-op if the records do not go past the stored high-water mark. An interrupted load is
        completed by the next one.
        """
        max_landed_at = (
            union_all(df.select("landed_at") for df in records.values())
            .agg(F.max("landed_at"))
            .first()[0]
        )
        high_water_mark = self._loads.read().agg(F.max("landed_until")).first()[0]
        if not max_landed_at or max_landed_at <= (high_water_mark or datetime.min):
            log.info(
                "The history already holds everything that landed until %s",
                max_landed_at,
            )
            return
        reload_from = F.lit(high_water_mark and high_water_mark.date()).cast("date")

        def load_feed(feed: str) -> None:
            cleaner, landed_at_col = _HISTORY_CLEANERS[feed]
            clean_df = cleaner(
                records[feed], F.greatest(F.to_date(landed_at_col), reload_from)
            )
            run_concurrently(
                self.spark,
                STARS[feed].tables,
                lambda table: self._continue(feed, table, clean_df, reload_from),
            )

        with stage("load the history"):
            run_concurrently(self.spark, STARS, load_feed)
            self._loads.append_new(
                create_local_df(self.spark, self._loads.schema, [(max_landed_at,)])
            )

    def _continue(
        self, feed: str, table: StarTable, clean_df: DataFrame, reload_from: Column
    ) -> None:
        storage = self.storage(feed, table)
        row_id = content_hash(*table.columns)
        # Each key has only one candidate per validity period, so one shuffle by key covers deduplication and sorting.
        candidates_df = table.select(clean_df, *_VALIDITY_COLUMNS).repartition(
            *table.keys
        )
        resolved_df = resolve_overlapping_spans(
            candidates_df, table.keys, table.ranking
        )
        affected_df = storage.current().filter(
            F.coalesce(F.col("valid_to") >= reload_from, F.lit(True))
        )
        truncated_df = affected_df.filter(F.col("valid_from") < reload_from).withColumn(
            "valid_to", reload_from
        )
        spans_df = table.dated(union_all([resolved_df, truncated_df]))
        keys = ["id"]
        if table.is_fact:
            # One shuffle co-locates the spans of each id and limits the date partitions each task writes. The id is
            # larger than the rest of the row and does not compress, so it is added after the shuffle.
            spans_df = spans_df.repartitionByRange(F.col("date"), row_id)
            keys = ["id", "date"]
        merged_df = merge_spans(
            spans_df.withColumn("id", row_id), keys, list(table.columns)
        )
        storage.revise(affected_df, merged_df, arranged=table.is_fact)


def warehouse_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the SCD Type 2 tables and return the validity period of every row version."""
    history = StarHistory(spark, output or scratch.new_scratch_path(spark, "lake"))
    history.load(read_feeds(spark, data_dir))
    history.register_views()
    history_dfs = {
        (feed, table.name): spark.table(f"history_{feed}_{table.name}")
        for feed, table in TABLES
    }
    return union_with_table_labels(
        history_dfs, lambda _: ["id", *_VALIDITY_COLUMNS]
    ).withColumn("is_current", F.col("valid_to").isNull())
