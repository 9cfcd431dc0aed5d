"""Verify the physical plan properties that keep jobs balanced across a cluster."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.catalog import JOBS
from kerbside.cleaning.arrivals import hops
from kerbside.functions.times import DAY, period_index
from kerbside.operators import skew
from kerbside.operators.ranking import latest_per_key, top_per_group
from kerbside.operators.sequences import Timeline, balanced_timeline
from kerbside.sinks import parquet
from tests.support.compare import get_data_file_mtimes, get_executed_plan, rows_of

NUM_ROWS = 60_000


@pytest.fixture
def small_tasks(spark):
    """Return a session with small AQE partition sizes so that test data spans many tasks."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    return session


@pytest.fixture
def one_hot_key(small_tasks):
    return small_tasks.range(0, NUM_ROWS, 1, 8).selectExpr(
        "string(id DIV 1000000) AS key", "id", "id * 100 AS second"
    )


def max_task_share(df: DataFrame, computed_col: str) -> float:
    partition_counts = (
        df.groupBy(F.spark_partition_id())
        .agg(F.count(F.nullif(F.hash(computed_col), F.lit(0))))
        .collect()
    )
    return max(count for _, count in partition_counts) / NUM_ROWS


@pytest.mark.parametrize(
    "job, shuffles, columns",
    [
        ("arrival_dim_vehicle", 1, ["vehicle_id"]),
        ("arrival_dim_time", 1, ["expected_arrival"]),
        ("arrival_dim_station", 2, ["naptan_id", "station_name", "landed_at"]),
        (
            "arrival_fact",
            1,
            "id naptan_id time_to_station vehicle_id line_id expected_arrival landed_at".split(),
        ),
        ("bike_fact", 2, ["id", "common_name", "additional_properties"]),
    ],
)
def test_star_table_uses_single_scan_with_column_pruning(
    spark, odd_dir, job, shuffles, columns
):
    plan = get_executed_plan(JOBS[job](spark, odd_dir))
    (scan,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert re.findall(r"(\w+)#", scan) == columns
    assert re.findall(r"Exchange (\w+)", plan) == ["hashpartitioning"] * shuffles


def test_ranking_reduces_groups_before_shuffle(one_hot_key):
    assert re.search(
        r"Exchange.*\n.*partial_max",
        get_executed_plan(latest_per_key(one_hot_key, ["key"], ["id"])),
    )
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit",
        get_executed_plan(top_per_group(one_hot_key, ["key"], ["id"], 10)),
    )


def test_timeline_distributes_hot_key_across_tasks(one_hot_key):
    timeline = Timeline(["key"], ["second"], period_index("second", DAY))
    assert (
        max_task_share(
            timeline.with_running_sum(one_hot_key, "total", F.col("id")), "total"
        )
        < 0.3
    )


def test_balanced_timeline_distributes_identical_timestamps_across_tasks(one_hot_key):
    sliced_df, timeline = balanced_timeline(
        one_hot_key.withColumn("second", F.lit(0)), ["key"], ["second", "id"]
    )
    assert max_task_share(timeline.with_previous(sliced_df), "previous") < 0.3


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_without_aqe_or_auto_broadcast(
    one_hot_key, monkeypatch, how
):
    session = one_hot_key.sparkSession
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    monkeypatch.setattr(skew, "ROWS_PER_PART", 1000)
    skewed_df = one_hot_key.withColumn(
        "key", F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(0)
    )
    lookup_df = session.range(0, NUM_ROWS, 20).selectExpr(
        "id AS key", "id + 1 AS value"
    )
    joined_df = skew.salted_join(skewed_df, lookup_df, ["key"], how)
    assert rows_of(joined_df) == rows_of(skewed_df.join(lookup_df, "key", how))
    assert max_task_share(joined_df, "value") < 0.3


def test_hops_distributes_single_vehicle_across_tasks(one_hot_key):
    select_exprs = (
        "key AS vehicle_id",
        "key AS line_id",
        "key AS direction",
        "string(id % 7) AS station_id",
    )
    hops_df = hops(
        one_hot_key.selectExpr("string(id) AS fact_arrival_id", "second", *select_exprs)
    )
    assert hops_df.count() == NUM_ROWS - 1
    assert max_task_share(hops_df, "arrives") < 0.3


@pytest.mark.parametrize("job", ["vehicle_duties", "vanished_predictions"])
def test_arrivals_are_aggregated_before_join(spark, odd_dir, job):
    join_input_plan = get_executed_plan(JOBS[job](spark, odd_dir)).rpartition("Join")[2]
    assert "partial_count" in join_input_plan


def test_skewed_date_partition_is_written_by_multiple_tasks(one_hot_key, tmp_path):
    assert (
        parquet.append(
            one_hot_key.withColumn("date", F.expr("DATE '2026-03-25'")),
            str(tmp_path),
            "date",
        )
        == NUM_ROWS
    )
    assert len(get_data_file_mtimes(tmp_path)) >= 4
