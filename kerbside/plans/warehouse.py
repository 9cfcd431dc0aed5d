"""The batch warehouse: eleven append-only star tables under ``<lake>/refined/<feed>/<table>``.

A run builds the tables from its input and appends the rows whose ``id`` (a content hash) is not stored yet.
Reruns are therefore idempotent, an interrupted run is completed by the next one, and a key whose content
changes retains its earlier versions. Content that reverts to an earlier value is not appended again, so
``<lake>/newest`` tracks the current version of each key.
"""

import logging
import time
from collections.abc import Callable, Iterable, Mapping
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside import folders, scratch
from kerbside.frames import create_local_df
from kerbside.functions.hashing import RowHash, content_hash, joined_text
from kerbside.functions.times import timestamp_literal
from kerbside.operators.matching import diff_tables, filter_by_keys
from kerbside.operators.ranking import latest_per_key
from kerbside.operators.reshape import union_all, with_columns_no_pushdown
from kerbside.plans.landing import land_responses
from kerbside.plans.raw_store import RawStore
from kerbside.scratch import cached
from kerbside.session import shuffles_in_parts, splits_of_at_most
from kerbside.sinks.append_table import AppendCounts, AppendTable
from kerbside.sinks.hashed_table import HashedTable
from kerbside.sinks.keyed_table import KeyedTable
from kerbside.sinks.sql_catalog import publish_table
from kerbside.sources import raw_layer
from kerbside.star.model import Star, StarTable
from kerbside.star.registry import (
    STARS,
    TABLES,
    StarDataFrames,
    union_with_table_labels,
)
from kerbside.steps import run_concurrently, stage

log = logging.getLogger(__name__)

LOAD_SCHEMA = (
    "run_no int, feed string, table_name string, batch_rows bigint, new_rows bigint"
)

# Each task sorts its whole input split, which expands to 10-20x its size on disk. With the default 128 MB splits,
# every load would spill.
SPLIT_BYTES = 32 << 20
# Records are sorted again after the shuffle, so the shuffle partition count must also scale with the feed size.
PARTITIONS_PER_SPLIT = 2


class TableLoad(NamedTuple):
    """Load metrics for one table in one run."""

    run_no: int
    feed: str
    table_name: str
    batch_rows: int
    new_rows: int


def run_no_from_clock() -> int:
    """Return the minutes since the Unix epoch, as an increasing run number that needs no stored state."""
    return int(time.time() // 60)


def load_report(spark: SparkSession, loads: Iterable[TableLoad]) -> DataFrame:
    return create_local_df(spark, LOAD_SCHEMA, loads)


@dataclass
class Warehouse:
    """The raw and refined layers of one data lake.

    Besides its columns and ``id``, each stored row has the ``run_no`` that appended it, and facts have a ``date``
    partition column. A new lake may use ``strict_hash`` as its ``row_hash``, but the choice is permanent. If
    ``database`` is set, the tables are published there after every load. If ``keep_newest`` is false, loads do not
    update the latest row per key.
    """

    spark: SparkSession
    lake: str
    row_hash: RowHash = content_hash
    pool_stops: bool = False
    database: str | None = None
    keep_newest: bool = True

    @classmethod
    def for_job(cls, spark: SparkSession, output: str | None, **options) -> "Warehouse":
        """Open the lake at ``output``, or a scratch lake that does not track latest rows, as nothing can read them."""
        return cls(
            spark,
            output or scratch.new_scratch_path(spark, "lake"),
            keep_newest=bool(output),
            **options,
        )

    @property
    def raw(self) -> RawStore:
        return RawStore(self.spark, self.lake, self.pool_stops)

    def storage(self, feed: str, table: StarTable) -> AppendTable:
        path = f"{self.lake}/refined/{feed}/{table.name}"
        schema = f"{table.ddl}, id string, run_no int"
        if table.is_fact:
            row_id = self.row_hash(*table.columns)
            content_cols = list(dict.fromkeys([*table.references, *table.columns]))
            return HashedTable(
                self.spark,
                path,
                f"{schema}, date date",
                "date",
                row_id,
                content_cols,
                table.keys,
            )
        return AppendTable(self.spark, path, schema)

    def read(self, feed: str, table: StarTable) -> DataFrame:
        """Read all stored versions of a table's rows."""
        return self.storage(feed, table).read()

    def read_all(self) -> StarDataFrames:
        return {(feed, table.name): self.read(feed, table) for feed, table in TABLES}

    def read_newest(self, feed: str, table: StarTable) -> DataFrame:
        """Return the latest version of each key by landing or observation time, regardless of load order.

        A bike reading is retained even if a later row invalidates it. The SCD Type 2 and live star tables retract it.
        """
        latest_df = self._newest(feed, table).current()
        return latest_df.select(
            *table.columns,
            self.row_hash(*table.columns).alias("id"),
            *["date"] * table.is_fact,
        )

    def run(
        self, responses_df: DataFrame, run_no: int, landed_since: datetime | None = None
    ) -> list[TableLoad]:
        """Land the responses, then transform and load the raw layer, either in full or from ``landed_since``."""
        if landed_since:
            responses_df = responses_df.filter(
                F.col("polled_at") >= timestamp_literal(landed_since)
            )
        with stage("extract"):
            land_responses(responses_df, self.raw.landed)
        return self.refine(run_no, landed_since)

    def refine(
        self,
        run_no: int,
        landed_since: datetime | None = None,
        landed_before: datetime | None = None,
    ) -> list[TableLoad]:
        """Transform and load all raw files, or those that landed within a time range.

        Each file is parsed once for all tables of its feed, and files outside the range are not opened.
        """

        def refine_feed(feed: str) -> list[TableLoad]:
            star = STARS[feed]
            with raw_layer.cached_records(
                self.raw.read(star.feed, landed_since, landed_before), star.feed
            ) as records_df:
                return self._load_star(star, records_df, run_no)

        return self._run_steps("transform and load", STARS, refine_feed)

    def load(self, records: Mapping[str, DataFrame], run_no: int) -> list[TableLoad]:
        """Transform and load parsed records, keyed by feed name. Concurrent calls run one at a time."""

        def load_feed(feed: str) -> list[TableLoad]:
            return self._load_star(
                STARS[feed], None if records[feed].isEmpty() else records[feed], run_no
            )

        with splits_of_at_most(self.spark, SPLIT_BYTES):
            num_splits = max(
                (df.rdd.getNumPartitions() for df in records.values()), default=0
            )
            with shuffles_in_parts(
                self.spark, PARTITIONS_PER_SPLIT * num_splits, SPLIT_BYTES
            ):
                return self._run_steps("transform and load", records, load_feed)

    def adopt(self, source_dir: str) -> list[TableLoad]:
        """Import the Parquet tables under ``<source_dir>/<feed>/<table>`` using ``adopt_tables``."""
        paths = {
            (feed, table.name): f"{source_dir}/{feed}/{table.name}"
            for feed, table in TABLES
        }
        tables = {
            key: self.spark.read.parquet(path)
            for key, path in paths.items()
            if folders.exists(self.spark, path)
        }
        if not tables:
            raise FileNotFoundError(f"No star table under {source_dir}")
        return self.adopt_tables(tables)

    def adopt_tables(self, tables: StarDataFrames) -> list[TableLoad]:
        """Import star tables, writing one row per ``id`` missing from this lake into a few large files.

        The source may be another loader, whose rows are assigned run 0, or a lake whose small files need
        compaction. Ids are not recomputed, and duplicates resolve to the row with the greatest hash input. Imported
        rows have no observation time, so any loaded version of the same key is treated as newer.
        """

        def import_table(table_key: tuple[str, str]) -> list[TableLoad]:
            feed = table_key[0]
            table = STARS[table_key[0]].table(table_key[1])
            source_df = tables[table_key]
            typed_df = source_df.select(
                "id",
                *(
                    F.col(name).cast(data_type)
                    for name, data_type in table.columns.items()
                ),
                (F.col("run_no") if "run_no" in source_df.columns else F.lit(0)).alias(
                    "run_no"
                ),
            ).withColumn("content", joined_text(*table.columns))
            deduped_df = latest_per_key(
                typed_df, ["id"], ["content", *table.columns, "run_no"]
            ).drop("content")
            with (cached if table.is_fact else nullcontext)(
                table.dated(deduped_df)
            ) as batch_df:
                if table.is_fact:
                    self._note_foreign_ids(feed, table, batch_df)
                counts = self._append(feed, table, batch_df)
            null_recency_df = typed_df.withColumns(
                dict.fromkeys(table.recency, F.lit(None).cast("timestamp_ntz"))
            )
            self._update_newest(
                feed,
                table,
                latest_per_key(null_recency_df, table.keys, ["run_no", *table.ranking]),
            )
            log.info(
                "%s/%s: %d old rows, %d ids, %d adopted",
                *table_key,
                source_df.count(),
                *counts,
            )
            return [TableLoad(0, *table_key, *counts)]

        return self._run_steps("adopt", tables, import_table)

    def publish(self, database: str) -> None:
        """Register the stored tables as ``<feed>_<table>`` in a database, for all sessions sharing the catalog."""

        def register_table(entry: tuple[str, StarTable]) -> None:
            feed, table = entry
            publish_table(self.storage(feed, table), database, f"{feed}_{table.name}")

        run_concurrently(self.spark, TABLES, register_table)

    def register_views(self) -> None:
        """Register snapshots of the tables as the temp views ``<feed>_<table>`` and ``<feed>_<table>_newest``."""
        for feed, table in TABLES:
            self.read(feed, table).createOrReplaceTempView(f"{feed}_{table.name}")
            self.read_newest(feed, table).createOrReplaceTempView(
                f"{feed}_{table.name}_newest"
            )

    def stored_ids(self) -> DataFrame:
        """Return the ``feed``, ``table_name``, ``id`` and ``run_no`` of every stored row."""
        return union_with_table_labels(self.read_all(), lambda _: ["id", "run_no"])

    def inventory(self) -> DataFrame:
        """Return each table's row count and minimum and maximum id, for comparing two lakes."""
        table_keys = [(feed, table.name) for feed, table in TABLES]
        all_tables_df = create_local_df(
            self.spark, "feed string, table_name string", table_keys
        )
        return (
            union_all([all_tables_df, self.stored_ids()])
            .groupBy("feed", "table_name")
            .agg(
                F.count("id").alias("stored_rows"),
                F.min("id").alias("min_id"),
                F.max("id").alias("max_id"),
            )
        )

    def _run_steps(
        self, stage_name: str, items: Iterable, step: Callable[..., list[TableLoad]]
    ) -> list[TableLoad]:
        with stage(stage_name):
            loads = [
                load
                for step_loads in run_concurrently(self.spark, items, step)
                for load in step_loads
            ]
            if self.database:
                self.publish(self.database)
        return loads

    def _load_star(
        self, star: Star, records_df: DataFrame | None, run_no: int
    ) -> list[TableLoad]:
        feed = star.feed.name
        if records_df is None:
            log.warning("Feed %s has no records and is skipped", feed)
            return []

        def load_table(table: StarTable) -> TableLoad:
            clustered_df = table.clustered(table.select(clean_df))
            joins_existing = table.is_fact and folders.exists(
                self.spark, self.storage(feed, table).path
            )
            with (
                cached(clustered_df, keep_partitioning=joins_existing)
                if self.keep_newest
                else nullcontext(clustered_df)
            ) as df:
                with_run_no_df = df.select(
                    *table.columns, F.lit(run_no).cast("int").alias("run_no")
                )
                # As a plain column, the hash would be pushed below dimension deduplication and run on every feed row.
                batch_df = with_columns_no_pushdown(
                    with_run_no_df, {"id": self.row_hash(*table.columns)}
                )
                counts = self._append(feed, table, table.dated(batch_df))
                self._update_newest(feed, table, df)
            return TableLoad(run_no, feed, table.name, *counts)

        clean_df = star.clean(records_df)
        if not star.cache_clean:
            return run_concurrently(self.spark, star.tables, load_table)
        with cached(clean_df):
            # The count populates the cache once, so the concurrent table loads do not each compute it.
            row_count = clean_df.count()
            log.info("Feed %s has %d clean rows", feed, row_count)
            return run_concurrently(self.spark, star.tables, load_table)

    def _append(self, feed: str, table: StarTable, batch_df: DataFrame) -> AppendCounts:
        if table.is_fact and folders.exists(
            self.spark, (lookup_table := self._foreign_ids(feed, table)).path
        ):
            overrides_df = lookup_table.read().selectExpr("id", "struct(date) AS noted")
            batch_df = batch_df.join(overrides_df, "id", "left").withColumn(
                "date", F.expr("nvl2(noted, noted.date, date)")
            )
        return self.storage(feed, table).append_new(batch_df)

    def _foreign_ids(self, feed: str, table: StarTable) -> AppendTable:
        """Return the lookup table with the ``date`` of each imported fact whose ``id`` is not its content hash.

        A load checks for an id only in the date partition derived from its content, unless this table overrides it.
        """
        return AppendTable(
            self.spark,
            f"{self.lake}/foreign_ids/{feed}/{table.name}",
            "id string, date date",
        )

    def _note_foreign_ids(
        self, feed: str, table: StarTable, imported_df: DataFrame
    ) -> None:
        mismatched_df, mismatch_count = scratch.materialize_with_count(
            imported_df.filter(F.col("id") != self.row_hash(*table.columns)).select(
                "id", "date"
            )
        )
        if mismatch_count:
            stored_df = (
                self.read(feed, table)
                .select("id", "date")
                .join(mismatched_df, "id", "left_semi")
            )
            self._foreign_ids(feed, table).append_new(
                mismatched_df.join(stored_df, "id", "left_anti").union(stored_df)
            )

    def _newest(self, feed: str, table: StarTable) -> KeyedTable:
        path = f"{self.lake}/newest/{feed}/{table.name}"
        if table.is_fact:
            return KeyedTable(
                self.spark,
                path,
                f"{table.ranked_ddl}, date date",
                table.keys,
                partition="date",
            )
        return KeyedTable(self.spark, path, table.ranked_ddl, table.keys)

    def _update_newest(self, feed: str, table: StarTable, batch_df: DataFrame) -> None:
        """Upsert the latest version of each key at write time, so readers scan only the date partitions they need."""
        if not self.keep_newest:
            return
        latest_table = self._newest(feed, table)
        if not latest_table.exists():
            latest_table.replace(table.dated(batch_df))
            return
        stored_df = filter_by_keys(latest_table.current(), batch_df, table.keys)
        latest_df = table.dated(
            latest_per_key(union_all([stored_df, batch_df]), table.keys, table.ranking)
        )
        with cached(diff_tables(stored_df, latest_df, table.keys)) as changes_df:
            if changes_df.count():
                latest_table.apply(changes_df)
