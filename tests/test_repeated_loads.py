"""Tests that previously loaded facts skip the shuffle on id and that load counts remain exact."""

import pytest

from kerbside.plans.warehouse import Warehouse
from kerbside.star import arrivals
from tests.support.compare import rows_of
from tests.support.rows import NOON, create_input_df, minutes, prediction
from tests.support.volumes import NUM_CALLS, measure_shuffle_bytes_per_call

NEXT_DAY = minutes(1440)


@pytest.fixture
def session(spark):
    """Return a session with automatic broadcast joins disabled, so small tables are joined like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture
def warehouse(session, tmp_path):
    return Warehouse(session, str(tmp_path), keep_newest=False)


def load_facts(warehouse, rows, run_no=1) -> tuple[int, int]:
    loads = warehouse.load(
        {"arrivals": create_input_df(warehouse.spark, "arrival_feed", rows)}, run_no
    )
    return next(
        (load.batch_rows, load.new_rows)
        for load in loads
        if load.table_name == arrivals.FACT.name
    )


def test_reloading_history_with_a_new_day_shuffles_no_more_than_initial_load(warehouse):
    history = [
        prediction(str(i), NOON, time_to_station=i % 2700) for i in range(NUM_CALLS)
    ]
    extended = [*history, prediction("next", NEXT_DAY)]
    counts = []
    initial_bytes = measure_shuffle_bytes_per_call(
        warehouse.spark, lambda: counts.append(load_facts(warehouse, history))
    )
    reload_bytes = measure_shuffle_bytes_per_call(
        warehouse.spark, lambda: counts.append(load_facts(warehouse, extended, 2))
    )
    assert counts == [(NUM_CALLS, NUM_CALLS), (NUM_CALLS + 1, 1)]
    assert reload_bytes <= initial_bytes


def test_reload_appends_changed_fact_and_skips_previously_loaded_version(warehouse):
    unchanged = [
        prediction("a", NOON, vehicle_id=None),
        prediction("b", NEXT_DAY),
        prediction(None, None),
    ]
    assert load_facts(warehouse, [*unchanged, prediction("c", NOON)]) == (4, 4)
    assert load_facts(
        warehouse, [*unchanged, prediction("c", NOON, vehicle_id=None)], 2
    ) == (4, 1)
    assert load_facts(warehouse, [*unchanged, prediction("c", NOON)], 3) == (4, 0)
    stored_rows = rows_of(
        warehouse.read("arrivals", arrivals.FACT), "fact_arrival_id", "run_no"
    )
    assert stored_rows == [(None, 1), ("a", 1), ("b", 1), ("c", 1), ("c", 2)]


def test_reloaded_fact_and_its_hash_collision_count_once(warehouse):
    assert load_facts(warehouse, [prediction("a", NOON), prediction("b", NOON)]) == (
        2,
        2,
    )
    assert load_facts(
        warehouse, [prediction("a", NOON), prediction("a||S1", NOON, naptan_id=None)], 2
    ) == (1, 0)


def test_same_content_with_different_id_is_not_a_duplicate(warehouse):
    predictions = [prediction("a", NOON)]
    facts_df = arrivals.FACT.select(
        arrivals.STAR.clean(
            create_input_df(warehouse.spark, "arrival_feed", predictions)
        )
    )
    warehouse.adopt_tables(
        {("arrivals", arrivals.FACT.name): facts_df.selectExpr("*", "'other' AS id")}
    )
    assert load_facts(warehouse, predictions) == (1, 1)


def test_stored_file_without_ids_fails_load_even_with_no_new_rows(warehouse):
    predictions = [prediction("a", NOON)]
    load_facts(warehouse, predictions)
    partition_path = (
        f"{warehouse.storage('arrivals', arrivals.FACT).path}/date={NOON.date()}"
    )
    warehouse.spark.range(1).toDF("other").write.mode("append").parquet(partition_path)
    with pytest.raises(Exception, match="stored rows without id"):
        load_facts(warehouse, predictions, 2)
