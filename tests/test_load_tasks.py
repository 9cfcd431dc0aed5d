"""Verify that post-shuffle sorts scale by adding tasks rather than growing partitions, which would spill."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kerbside.catalog import JOBS
from kerbside.functions.hashing import content_hash
from kerbside.sinks import hashed_table, parquet
from kerbside.star import arrivals
from tests.support.rows import NOON, prediction, write_tables

# Number of fact table loads each job performs.
LOADS_PER_JOB = {
    "publish_star_catalog": 2,
    "arrival_star_load": 3,
}


@pytest.fixture
def table(spark, tmp_path):
    schema = "a string, id string, date date"
    return hashed_table.HashedTable(
        spark, f"{tmp_path}/table", schema, "date", content_hash("a")
    )


def create_single_day_facts(spark, num_rows):
    df = spark.range(num_rows).selectExpr("string(id) AS a")
    return df.withColumns({"id": content_hash("a"), "date": F.lit(date(2026, 3, 23))})


@pytest.mark.parametrize("job", LOADS_PER_JOB)
def test_each_load_deduplicates_facts_in_two_tasks_per_split(
    spark, tmp_path, monkeypatch, job
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    session.conf.set("spark.sql.files.openCostInBytes", "32m")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    for part in range(3):
        write_tables(
            tmp_path,
            {"arrival_feed": [prediction(f"{part}-{i}", NOON) for i in range(50)]},
            part,
        )
    task_counts = []
    original_latest_per_key = arrivals.latest_per_key

    def latest_per_key_spy(df, keys, order):
        task_counts.append(
            original_latest_per_key(df, keys, order).rdd.getNumPartitions()
        )
        return original_latest_per_key(df, keys, order)

    monkeypatch.setattr(arrivals, "latest_per_key", latest_per_key_spy)
    JOBS[job](session, str(tmp_path))
    assert task_counts == [6] * LOADS_PER_JOB[job]


def test_write_task_count_scales_with_batch_and_existing_ids(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(hashed_table, "ROWS_PER_TASK", 200, raising=False)
    num_tasks = spark.sparkContext.defaultParallelism + 1
    num_rows = 200 * num_tasks

    assert table.append_new(create_single_day_facts(spark, num_rows)) == (
        num_rows,
        num_rows,
    )
    rows_per_file = [
        pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet")
    ]
    assert len(rows_per_file) == num_tasks
    assert max(rows_per_file) < 400

    assert table.append_new(create_single_day_facts(spark, 2 * num_rows)) == (
        2 * num_rows,
        num_rows,
    )
    assert len(list(tmp_path.rglob("*.parquet"))) == num_tasks + 3 * num_tasks


def test_date_partitioned_write_sorts_facts_only_once(
    spark, table, monkeypatch, capsys
):
    original_write = parquet.write

    def explain_and_write(df, path, partition):
        df.sortWithinPartitions(partition).explain()
        original_write(df, path, partition)

    monkeypatch.setattr(parquet, "write", explain_and_write)
    assert table.append_new(create_single_day_facts(spark, 10)) == (10, 10)
    assert capsys.readouterr().out.count("Sort [") == 1
