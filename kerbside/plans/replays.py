"""Replay scheduled warehouse runs over logged input and report what each run stored.

A replay backfills a lake from historical data, and its last run shows that loads are idempotent.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import datetime
from itertools import chain, starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside import folders, scratch
from kerbside.frames import create_local_df
from kerbside.functions.times import timestamp_literal
from kerbside.plans.warehouse import LOAD_SCHEMA, TableLoad, Warehouse
from kerbside.sinks.raw_layer import write_files
from kerbside.sources import raw_layer
from kerbside.sources.feeds import ARRIVALS, BIKES, STATUS, Feed
from kerbside.sources.tables import read_feed, read_raw_file_table, read_responses
from kerbside.star.registry import STARS

# Default landing time cutoff (exclusive) for the first run of a replay.
FIRST_CUTOFF = datetime(2026, 3, 31, 8, 20)

_REPORT_SCHEMA = f"{LOAD_SCHEMA}, stored_rows bigint"


def _run_and_report(
    warehouse: Warehouse, runs: Iterable[Sequence[TableLoad]]
) -> DataFrame:
    """Execute the runs and report each load with its table's resulting row count.

    Tables are counted only once, up front. Running totals are then updated from the counts each write reports.
    """
    row_counts, report_rows = Counter(), []
    if folders.exists(warehouse.spark, f"{warehouse.lake}/refined"):
        initial_counts = (
            warehouse.stored_ids().groupBy("feed", "table_name").count().collect()
        )
        row_counts.update(
            {(feed, table_name): count for feed, table_name, count in initial_counts}
        )
    for load in chain.from_iterable(runs):
        row_counts[load.feed, load.table_name] += load.new_rows
        report_rows.append((*load, row_counts[load.feed, load.table_name]))
    return create_local_df(warehouse.spark, _REPORT_SCHEMA, report_rows)


def replay_runs(warehouse: Warehouse, responses_df: DataFrame, runs: int) -> DataFrame:
    """Run the full job ``runs`` times over the same responses. Returns one row per run and loaded table."""
    return _run_and_report(
        warehouse,
        (warehouse.run(responses_df, run_no) for run_no in range(1, runs + 1)),
    )


def replay_loads(
    warehouse: Warehouse,
    feed: Feed,
    feed_df: DataFrame,
    cutoffs: Sequence[datetime | None],
) -> DataFrame:
    """Load a feed as of each cutoff (in full for None). Returns one row per run and table, including zero counts."""

    def load_batch(run_no: int, cutoff: datetime | None) -> list[TableLoad]:
        batch_df = (
            feed_df.filter(F.col("landed_at") < timestamp_literal(cutoff))
            if cutoff
            else feed_df
        )
        empty_loads = [
            TableLoad(run_no, feed.name, table.name, 0, 0)
            for table in STARS[feed.name].tables
        ]
        return warehouse.load({feed.name: batch_df}, run_no) or empty_loads

    return _run_and_report(
        warehouse, starmap(load_batch, enumerate(cutoffs, start=1))
    ).drop("feed")


def restore_raw_layer(
    spark: SparkSession,
    data_dir: str,
    lake: str | None = None,
    feed: Feed | None = None,
) -> str:
    """Unpack the raw file table into a lake, optionally for a single feed. Returns the lake's path."""
    lake = lake or scratch.new_scratch_path(spark, "lake")
    files_df = read_raw_file_table(spark, data_dir)
    write_files(
        files_df.filter(raw_layer.is_in_feed_folder(feed)) if feed else files_df, lake
    )
    return lake


def _replay_three_loads(
    spark: SparkSession, data_dir: str, output: str | None, feed: Feed, cutoff: datetime
) -> DataFrame:
    feed_df = read_feed(spark, data_dir, feed)
    return replay_loads(
        Warehouse.for_job(spark, output), feed, feed_df, [cutoff, None, None]
    )


def warehouse_full_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    runs: int = 2,
    pool_stops: bool = False,
) -> DataFrame:
    """Extract, transform and load all three feeds ``runs`` times, and return row counts per run and table."""
    return replay_runs(
        Warehouse.for_job(spark, output, pool_stops=pool_stops),
        read_responses(spark, data_dir),
        runs,
    )


def refine_raw_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = FIRST_CUTOFF,
) -> DataFrame:
    """Refine the raw layer as of ``cutoff`` and then in full, and report which run stored each row."""
    warehouse = Warehouse.for_job(spark, output)
    restore_raw_layer(spark, data_dir, warehouse.lake)
    warehouse.refine(run_no=1, landed_before=cutoff)
    warehouse.refine(run_no=2)
    return warehouse.stored_ids()


def arrival_star_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = FIRST_CUTOFF,
) -> DataFrame:
    """Load the five arrivals tables up to ``cutoff``, then twice in full, and return row counts per run."""
    return _replay_three_loads(spark, data_dir, output, ARRIVALS, cutoff)


def bike_star_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = FIRST_CUTOFF,
) -> DataFrame:
    """Load the three bike tables up to ``cutoff``, then twice in full, and return row counts per run."""
    return _replay_three_loads(spark, data_dir, output, BIKES, cutoff)


def status_star_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = FIRST_CUTOFF,
) -> DataFrame:
    """Load the three line status tables up to ``cutoff``, then twice in full, and return row counts per run."""
    return _replay_three_loads(spark, data_dir, output, STATUS, cutoff)
