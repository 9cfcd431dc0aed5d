"""Test that selecting the latest predictions keeps task sizes bounded, regardless of input split size."""

import pytest
from pyspark.sql import functions as F

from kerbside.catalog import JOBS
from kerbside.cleaning import arrivals, bikes
from tests.support.rows import (
    NOON,
    attributes,
    dock,
    create_input_df,
    minutes,
    prediction,
    write_tables,
)
from tests.support.volumes import NUM_CALLS, write_bulk_calls

REPORTS = [
    "earliest_arrival_from_hub",
    "line_headways",
    "observed_timetable",
    "peak_vehicles",
    "route_patterns",
    "segment_run_times",
    "stop_importance",
    "vehicle_bunching",
    "network_hourly_overview",
]


class Counted(Exception):
    pass


@pytest.fixture
def small_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    return session


@pytest.fixture
def sorted_per_task(monkeypatch) -> list[int]:
    """Patch ``latest_per_key`` to record how many predictions each task would sort, then abort the job."""
    counts = []

    def capture_partition_sizes(df, keys, order):
        # A plain count would let Spark prune the columns whose size determines the partitioning.
        sizes_df = df.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.max(F.hash(*keys, *order))
        )
        counts.extend(count for _, count, _ in sizes_df.collect())
        raise Counted

    monkeypatch.setattr(arrivals, "latest_per_key", capture_partition_sizes)
    return counts


@pytest.mark.parametrize("job", REPORTS)
def test_no_task_sorts_entire_input_split(small_tasks, sorted_per_task, tmp_path, job):
    with pytest.raises(Counted):
        JOBS[job](small_tasks, write_bulk_calls(tmp_path))
    assert max(sorted_per_task) < 0.4 * NUM_CALLS


def test_predictions_with_same_id_are_distributed_across_tasks(
    small_tasks, sorted_per_task
):
    call_df = create_input_df(
        small_tasks, "arrival_feed", [prediction("a", NOON)]
    ).drop("landed_at")
    polls_df = small_tasks.range(0, NUM_CALLS, 1, 8).selectExpr(
        "timestamp_seconds(id * 901) AS landed_at"
    )
    with pytest.raises(Counted):
        arrivals.get_final_arrivals(polls_df.crossJoin(F.broadcast(call_df)))
    assert max(sorted_per_task) < 0.4 * NUM_CALLS


def test_no_overview_task_sorts_entire_bike_feed_split(
    small_tasks, tmp_path, monkeypatch
):
    def capture_partition_sizes(parts_df):
        sizes_df = parts_df.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.max(F.hash(*parts_df.columns))
        )
        raise Counted(*(count for _, count, _ in sizes_df.collect()))

    monkeypatch.setattr(bikes, "merge_parts", capture_partition_sizes)
    reports = [
        dock("D1", "Quay", attributes([1, 2, 3, 5, 1, 1], minutes(minute)))
        for minute in range(NUM_CALLS)
    ]
    with pytest.raises(Counted) as exc_info:
        JOBS["network_hourly_overview"](
            small_tasks, write_tables(tmp_path, {"bike_feed": reports})
        )
    assert sum(exc_info.value.args) == NUM_CALLS
    assert max(exc_info.value.args) < 0.4 * NUM_CALLS
