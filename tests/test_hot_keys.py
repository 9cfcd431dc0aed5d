"""Test that hot keys are distributed across tasks without changing results, using a lowered skew threshold."""

from collections import defaultdict

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.analytics import predictions
from kerbside.frames import create_local_df
from kerbside.operators import graphs, skew
from kerbside.operators.intervals import explode_range
from tests.support.compare import rows_of
from tests.support.rows import create_input_df, minutes, prediction


@pytest.fixture
def shuffling(spark, monkeypatch):
    """Return a session with auto-broadcast and AQE off, so joins shuffle and partitions aren't coalesced or split."""
    monkeypatch.setattr(skew, "ROWS_PER_PART", 10)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


def max_partition_share(df: DataFrame) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def capture_salted_joins(monkeypatch, module) -> list[DataFrame]:
    """Patch ``salted_join`` in a module and return a list that records the result of each call."""
    joined_dfs = []

    def spy_salted_join(*args, **kwargs) -> DataFrame:
        joined_dfs.append(skew.salted_join(*args, **kwargs))
        return joined_dfs[-1]

    monkeypatch.setattr(module, "salted_join", spy_salted_join)
    return joined_dfs


@pytest.mark.parametrize("hot_key, label", [("hot", "found"), (None, None)])
def test_salted_left_join_distributes_hot_keys_including_null(
    shuffling, hot_key, label
):
    skewed_df = create_local_df(
        shuffling,
        "key string, n int",
        [*((hot_key, n) for n in range(400)), ("rare", 400)],
    )
    lookup_df = create_local_df(
        shuffling,
        "key string, label string",
        [("hot", "found"), ("rare", "too"), (None, "never")],
    )
    joined_df = skew.salted_join(skewed_df, lookup_df, ["key"], "left")
    assert rows_of(joined_df, "n", "label") == [
        *((n, label) for n in range(400)),
        (400, "too"),
    ]
    assert max_partition_share(joined_df) < 1 / 3


def test_connected_components_distributes_hub_edges(shuffling, monkeypatch):
    joined_dfs = capture_salted_joins(monkeypatch, graphs)
    edges_df = create_local_df(
        shuffling,
        "source int, target int",
        [*((0, leaf) for leaf in range(1, 400)), (500, 501)],
    )
    components = defaultdict(list)
    for node, label in rows_of(graphs.connected_components(edges_df), "node", "label"):
        components[label].append(node)
    assert sorted(components.values()) == [list(range(400)), [500, 501]]
    assert max_partition_share(joined_dfs[0]) < 1 / 3


def test_explode_range_distributes_large_range_across_cores(spark):
    exploded_df = explode_range(
        spark.range(1), F.lit(1), F.lit(1_000_000), "n", spread=True
    )
    assert exploded_df.agg(F.count("*"), F.sum("n")).first() == (
        1_000_000,
        sum(range(1_000_001)),
    )
    assert max_partition_share(exploded_df) < 3 / spark.sparkContext.defaultParallelism


def test_drift_distributes_predictions_with_reused_id(shuffling, monkeypatch):
    joined_dfs = capture_salted_joins(monkeypatch, predictions)
    calls = [
        prediction("P", minutes(n + 2))
        | {"landed_at": minutes(n), "time_to_station": 120}
        for n in range(400)
    ]
    drift_df = predictions.compute_drift_by_horizon(
        create_input_df(shuffling, "arrival_feed", calls)
    )
    assert rows_of(drift_df, "predictions", "mean_drift", "median_abs_drift") == [
        (399, 200 * 60, 200 * 60)
    ]
    assert max_partition_share(joined_dfs[0]) < 1 / 3
