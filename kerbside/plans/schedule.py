"""Backfill the scheduled 15-minute runs, where a failed bike or status request fails its run.

A run polls the feeds in a fixed order and stops at the first essential feed that fails. Data it has already landed
is kept, but is not loaded until the next successful run. All runs are evaluated together and loaded in one batch,
so backfilling a year takes one load rather than 35,000.
"""

import logging
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside import scratch
from kerbside.functions.times import QUARTER_HOUR, timestamp_literal, period_start
from kerbside.plans.landing import judge_responses, store_landed
from kerbside.plans.warehouse import Warehouse, run_no_from_clock
from kerbside.sources.feeds import ARRIVALS, BIKES, STATUS
from kerbside.sources.tables import read_responses
from kerbside.steps import stage

log = logging.getLogger(__name__)

ESSENTIAL_FEEDS = [BIKES.name, STATUS.name]
FEED_ORDER = [*ESSENTIAL_FEEDS, ARRIVALS.name]


class RunsFailed(RuntimeError):
    """Raised when at least one run fails. ``runs`` holds the report for all runs, including successful ones."""

    def __init__(self, message: str, runs: DataFrame):
        super().__init__(message)
        self.runs = runs


def _feed_position() -> Column:
    """Return the feed's 1-based position in ``FEED_ORDER``, or 0 if it is not listed."""
    return F.array_position(F.lit(FEED_ORDER), F.col("feed")).cast("int")


def _is_feed_reached() -> Column:
    return (_feed_position() > 0) & (
        F.col("failed_turn").isNull() | (_feed_position() < F.col("failed_turn"))
    )


def _summarize_runs(outcomes_df: DataFrame) -> DataFrame:
    """Aggregate outcomes to one row per 15-minute run, which keeps the unpartitioned window's input small."""
    is_landed = F.col("outcome") == "landed"
    is_successful = F.col("failed_turn").isNull()
    is_fatal = F.col("outcome").isin("failed", "invalid") & F.col("feed").isin(
        ESSENTIAL_FEEDS
    )
    latest_first_window = Window.orderBy(F.desc("run_start"))
    return (
        outcomes_df.groupBy("run_start", "feed")
        .agg(
            F.min(F.when(is_fatal, _feed_position())).alias("failed_turn"),
            F.count_if(is_landed).alias("files"),
            F.sum(F.when(is_landed, F.col("record_count"))).alias("records"),
        )
        .withColumn(
            "failed_turn", F.min("failed_turn").over(Window.partitionBy("run_start"))
        )
        .groupBy("run_start", "failed_turn")
        .agg(
            F.zeroifnull(F.sum(F.when(_is_feed_reached(), F.col("files")))).alias(
                "landed_files"
            ),
            F.zeroifnull(F.sum(F.when(_is_feed_reached(), F.col("records")))).alias(
                "landed_records"
            ),
        )
        .withColumn(
            "loaded_by",
            F.min(F.when(is_successful, F.col("run_start"))).over(latest_first_window),
        )
        .withColumn(
            "backlog", F.sum("landed_records").over(Window.partitionBy("loaded_by"))
        )
        .withColumn(
            "loaded_records", F.when(is_successful, F.col("backlog")).otherwise(0)
        )
        .withColumn("failed_feed", F.get(F.lit(FEED_ORDER), F.col("failed_turn") - 1))
    )


def run_on_schedule(
    warehouse: Warehouse,
    responses_df: DataFrame,
    run_no: int,
    since: datetime | None = None,
) -> DataFrame:
    """Execute the run for each 15-minute interval that has responses, and report what each landed and loaded.

    Raises ``RunsFailed`` after processing all runs if any failed. Nothing is transformed unless a run succeeds.
    Data before ``since`` is skipped, so it should be no later than the end of the last successful run.
    """
    polled_df = (
        responses_df.filter(F.col("polled_at") >= timestamp_literal(since))
        if since
        else responses_df
    )
    with stage("extract"):
        outcomes_df = judge_responses(polled_df, warehouse.raw.landed)
        outcomes_df = outcomes_df.withColumn(
            "run_start", period_start("polled_at", QUARTER_HOUR)
        )
        runs_df = scratch.materialize(_summarize_runs(outcomes_df))
        reached_df = outcomes_df.join(
            runs_df.select("run_start", "failed_turn"), "run_start"
        ).filter(_is_feed_reached())
        store_landed(polled_df, reached_df, warehouse.raw.landed)

    has_failed = F.col("failed_feed").isNotNull()
    last_success_start, failure_count, last_failure = runs_df.agg(
        F.max("loaded_by"),
        F.count_if(has_failed),
        F.max(F.when(has_failed, F.struct("run_start", "failed_feed"))),
    ).first()
    if last_success_start:
        warehouse.refine(
            run_no, since, last_success_start + timedelta(seconds=QUARTER_HOUR)
        )
    report_df = runs_df.select(
        "run_start",
        "failed_feed",
        "landed_files",
        "landed_records",
        "loaded_records",
        "loaded_by",
    )
    if failure_count:
        run_start, feed = last_failure
        raise RunsFailed(
            f"Failed runs: {failure_count}. The last was that of {run_start:%Y-%m-%d %H:%M}, at {feed}",
            report_df,
        )
    return report_df


def scheduled_runs_fail_fast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the scheduled runs, and report which failed and which later run loaded their landed data."""
    try:
        return run_on_schedule(
            Warehouse.for_job(spark, output),
            read_responses(spark, data_dir),
            run_no_from_clock(),
        )
    except RunsFailed as error:
        log.error("%s", error)
        return error.runs
