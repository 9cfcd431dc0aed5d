"""Verify that loads avoid shuffling each fact's hash repeatedly."""

import pytest

from kerbside.catalog import JOBS
from kerbside.plans.warehouse import Warehouse
from kerbside.star.model import StarTable
from tests.support.rows import NOON, create_input_df, prediction
from tests.support.volumes import (
    NUM_CALLS,
    HASH_DIGITS,
    write_bulk_calls,
    measure_shuffle_bytes_per_call,
)

# Number of fact table loads each job performs.
LOADS_PER_JOB = {
    "adopt_refined_tables": 1,
    "publish_star_catalog": 2,
    "arrival_star_load": 3,
    "warehouse_version_history": 1,
}


@pytest.mark.parametrize("job", LOADS_PER_JOB)
def test_load_shuffles_less_than_twice_hash_size_per_fact(spark, tmp_path, job):
    data_dir = write_bulk_calls(tmp_path)
    assert (
        measure_shuffle_bytes_per_call(
            spark, lambda: JOBS[job](spark, data_dir).toArrow()
        )
        < 2 * HASH_DIGITS * LOADS_PER_JOB[job]
    )


def test_clustering_facts_by_stop_reduces_shuffle_size(spark, tmp_path, monkeypatch):
    predictions = [
        prediction(str(i), NOON, naptan_id=f"S{i % 60}", vehicle_id=f"V{i % 30}")
        for i in range(NUM_CALLS)
    ]
    feed_dfs = {"arrivals": create_input_df(spark, "arrival_feed", predictions)}
    clustered_bytes = measure_shuffle_bytes_per_call(
        spark, lambda: Warehouse(spark, f"{tmp_path}/a").load(feed_dfs, 1)
    )
    monkeypatch.setattr(StarTable, "clustered", lambda _, df: df, raising=False)
    unclustered_bytes = measure_shuffle_bytes_per_call(
        spark, lambda: Warehouse(spark, f"{tmp_path}/b").load(feed_dfs, 1)
    )
    assert clustered_bytes < 0.9 * unclustered_bytes
