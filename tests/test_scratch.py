import logging
from types import SimpleNamespace

import pytest

from kerbside import scratch
from kerbside.steps import run_concurrently, stage


def test_intermediate_results_are_written_to_the_configured_folder(spark):
    shared_folder = spark.conf.get(scratch.SHARED_FOLDER_SETTING)
    df, match_count = scratch.materialize_with_count(spark.range(10), "id > 6")
    assert (df.count(), match_count) == (10, 3)
    assert all(shared_folder in path for path in df.inputFiles())
    assert scratch.checkpoint(df).count() == 10
    assert shared_folder in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize("keep_partitioning, partitions", [(False, 1), (True, 8)])
def test_small_cache_is_coalesced_and_session_config_is_restored(
    spark, keep_partitioning, partitions
):
    config_key = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    original_value = spark.conf.get(config_key)
    with scratch.cached(
        spark.range(1000).selectExpr("id DIV 2").distinct(), keep_partitioning
    ) as cached_df:
        assert (
            cached_df.selectExpr("spark_partition_id()").distinct().count()
            == partitions
        )
        assert spark.conf.get(config_key) == original_value
    assert not cached_df.is_cached


@pytest.mark.parametrize("master", ["yarn", "spark://head:7077", "k8s://https://head"])
def test_cluster_requires_a_shared_folder(master):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    cluster_session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.get_shared_folder(cluster_session)


def test_failed_step_fails_its_stage_after_other_steps_finish(spark, caplog):
    results = []
    with pytest.raises(ZeroDivisionError), stage("dividing"):
        run_concurrently(spark, [0, 1, 2], lambda divisor: results.append(2 // divisor))
    assert sorted(results) == [1, 2]
    assert ("kerbside.steps", logging.ERROR, "Failed: dividing") in caplog.record_tuples
