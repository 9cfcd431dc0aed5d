import logging
import re
from datetime import date

import pytest

from kerbside.analytics.dashboards import compute_daily_activity
from kerbside.audits.star import check_references
from kerbside.functions.hashing import strict_hash
from kerbside.plans.warehouse import Warehouse
from kerbside.star import arrivals
from tests.support.compare import get_data_file_mtimes, get_executed_plan, rows_of
from tests.support.example_feeds import (
    DOCKS,
    LATE,
    PREDICTIONS,
    RESPONSES,
    STAR_ROW_COUNTS,
)
from tests.support.rows import (
    NOON,
    create_input_df,
    minutes,
    payload,
    prediction,
    raw_file,
    response,
    write_raw_files,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def load_arrivals(warehouse, rows, run_no) -> dict[str, int]:
    loads = warehouse.load(
        {"arrivals": create_input_df(warehouse.spark, "arrival_feed", rows)}, run_no
    )
    return {load.table_name: load.new_rows for load in loads}


@pytest.mark.parametrize("pool_stops", [False, True])
def test_run_populates_lake_and_is_idempotent(spark, tmp_path, caplog, pool_stops):
    caplog.set_level(logging.INFO, "kerbside")
    warehouse = Warehouse(spark, str(tmp_path), pool_stops=pool_stops)
    responses_df = create_input_df(spark, "poll_responses", RESPONSES)
    assert warehouse.run(responses_df, 1) == [
        (1, *table, count, count) for table, count in STAR_ROW_COUNTS.items()
    ]
    assert "refined/bikepoint/fact_bike: 3 rows in the batch, 3 new" in caplog.text
    assert spark.read.parquet(f"{tmp_path}/refined/bikepoint/fact_bike").count() == 3

    mtimes_before = get_data_file_mtimes(tmp_path)
    assert warehouse.run(responses_df, 2) == [
        (2, *table, count, 0) for table, count in STAR_ROW_COUNTS.items()
    ]
    assert get_data_file_mtimes(tmp_path) == mtimes_before
    assert {
        row[:2]: row.stored_rows for row in warehouse.inventory().collect()
    } == STAR_ROW_COUNTS


def test_empty_feeds_are_skipped_with_warning(warehouse, tmp_path, caplog):
    # The truncated JSON file is synthetic test data.
    write_raw_files(
        tmp_path,
        [
            raw_file("bikepoint", NOON, DOCKS),
            raw_file("tubestatus", NOON, '[{"name": "Re'),
        ],
    )
    assert {load.feed for load in warehouse.refine(1)} == {"bikepoint"}
    assert [path.name for path in (tmp_path / "refined").iterdir()] == ["bikepoint"]
    assert (
        "Feed arrivals has no records" in caplog.text
        and "Feed tubestatus has no records" in caplog.text
    )


def test_landed_since_filters_landed_and_refined_data(spark, warehouse, tmp_path):
    write_raw_files(
        tmp_path,
        [raw_file("arrivals", NOON, [prediction("landed earlier", NOON)], "S1")],
    )
    warehouse.run(
        create_input_df(spark, "poll_responses", RESPONSES), 1, landed_since=LATE
    )
    assert len(get_data_file_mtimes(tmp_path / "landed")) == 2
    assert rows_of(warehouse.read("arrivals", arrivals.FACT), "fact_arrival_id") == [
        ("a1",),
        ("a4",),
    ]


def test_table_failure_fails_run_and_retry_completes_load(
    warehouse, monkeypatch, caplog
):
    def failing_storage(feed, table):
        if table is arrivals.FACT:
            raise OSError("storage is away")
        return Warehouse.storage(warehouse, feed, table)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage is away"
    ):
        patch.setattr(warehouse, "storage", failing_storage)
        load_arrivals(warehouse, PREDICTIONS, 1)
    assert "Failed: transform and load" in caplog.text

    new_rows = load_arrivals(warehouse, PREDICTIONS, 1)
    assert new_rows == {
        "dim_vehicle": 0,
        "dim_line": 0,
        "dim_station": 0,
        "dim_time": 0,
        "fact_arrival": 5,
    }


def test_updates_preserve_history_and_views_return_latest_version(spark, warehouse):
    load_arrivals(warehouse, [prediction("a", minutes(10))], 1)
    load_arrivals(
        warehouse,
        [prediction("a", minutes(800), minutes(15), station_name="Renamed")],
        2,
    )
    warehouse.register_views()

    versions = rows_of(spark.table("arrivals_fact_arrival"), "run_no", "date")
    assert versions == [(1, date(2026, 3, 25)), (2, date(2026, 3, 26))]
    join_clause = "arrivals_fact_arrival_newest JOIN arrivals_dim_station_newest USING (station_id)"
    assert rows_of(spark.sql(f"SELECT time_id, station_name FROM {join_clause}")) == [
        (2026032601, "Renamed")
    ]
    findings_df = check_references(warehouse.read).filter("ambiguous_rows > 0")
    assert rows_of(findings_df, "fact_column", "ambiguous_rows") == [("station_id", 2)]


def test_latest_version_reflects_reverted_content_and_ignores_late_arriving_older_rows(
    spark, warehouse
):
    polls = [(0, "tram", 10), (15, "bus", 800), (30, "tram", 10), (20, "ferry", 900)]
    for i, (landed_minute, mode, arrival_minute) in enumerate(polls):
        load_arrivals(
            warehouse,
            [
                prediction(
                    "a", minutes(arrival_minute), minutes(landed_minute), mode_name=mode
                )
            ],
            9 - i,
        )
    assert rows_of(compute_daily_activity(warehouse)) == [
        (date(2026, 3, 25), "tram", 1, 0, 0)
    ]

    stale_partition_df = spark.sql(
        "SELECT * FROM arrivals_fact_arrival_newest WHERE date = '2026-03-26'"
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*date#\d+ = 2026-03-26",
        get_executed_plan(stale_partition_df),
    )
    assert stale_partition_df.isEmpty()


def test_poll_times_keep_subsecond_precision_and_null_elements_drop_no_records(
    spark, warehouse
):
    def make_response(response_no, stop_id, microsecond, name):
        record = payload(prediction(name, NOON, line_name=name), indent=None)
        return response(
            response_no,
            "arrivals",
            NOON.replace(microsecond=microsecond),
            f'[{record}, null, 7, "x"]',
            stop_id,
        )

    warehouse.run(
        create_input_df(
            spark,
            "poll_responses",
            [
                make_response(1, "S1", 100, "Older"),
                make_response(2, "S2", 900, "Newer"),
            ],
        ),
        1,
    )
    assert rows_of(warehouse.read("arrivals", arrivals.DIM_LINE), "line_name") == [
        ("Newer",)
    ]
    assert rows_of(warehouse.read("arrivals", arrivals.FACT), "fact_arrival_id") == [
        ("Newer",),
        ("Older",),
    ]


def test_published_tables_and_later_loads_are_visible_to_other_sessions(
    spark, tmp_path
):
    warehouse = Warehouse(spark, f"{tmp_path}/the lake's", database="published")
    reader_session = spark.newSession()

    def get_row_counts():
        return [
            reader_session.table(f"published.arrivals_{name}").count()
            for name in ("dim_vehicle", "fact_arrival")
        ]

    warehouse.publish("published")
    assert len(
        reader_session.sql("SHOW TABLES IN published").collect()
    ) == 11 and get_row_counts() == [0, 0]
    load_arrivals(warehouse, [prediction("a", NOON)], 1)
    assert get_row_counts() == [1, 1]
    second_batch = [
        prediction("b", NOON),
        prediction("c", minutes(2000)),
        prediction("d", None, vehicle_id="V2"),
    ]
    load_arrivals(warehouse, second_batch, 2)
    assert get_row_counts() == [2, 4]

    registered_tables = rows_of(reader_session.sql("SHOW TABLES IN published_files"))
    warehouse.publish("published")
    assert (
        rows_of(reader_session.sql("SHOW TABLES IN published_files"))
        == registered_tables
        and len(registered_tables) == 11
    )


def test_strict_hash_keeps_rows_with_colliding_content_hashes(spark, tmp_path):
    colliding_rows = [
        prediction("a", NOON, line_id="25", line_name=None),
        prediction("b", NOON, line_id=None, line_name="25"),
    ]
    assert (
        load_arrivals(Warehouse(spark, f"{tmp_path}/plain"), colliding_rows, 1)[
            "dim_line"
        ]
        == 1
    )
    assert (
        load_arrivals(
            Warehouse(spark, f"{tmp_path}/strict", strict_hash), colliding_rows, 1
        )["dim_line"]
        == 2
    )


def test_imported_rows_are_not_reloaded(spark, warehouse, tmp_path):
    facts_df = arrivals.FACT.build(
        arrivals.STAR.clean(create_input_df(spark, "arrival_feed", PREDICTIONS[1:3]))
    )
    facts_df.union(facts_df).write.parquet(f"{tmp_path}/old/arrivals/fact_arrival")

    assert warehouse.adopt(f"{tmp_path}/old") == [(0, "arrivals", "fact_arrival", 2, 2)]
    orphan_counts = dict(
        rows_of(check_references(warehouse.read), "fact_column", "orphan_rows")
    )
    assert orphan_counts == {
        "station_id": 2,
        "vehicle_id": 1,
        "line_id": 2,
        "time_id": 2,
    }
    assert load_arrivals(warehouse, PREDICTIONS, 1)["fact_arrival"] == 3
    with pytest.raises(FileNotFoundError):
        warehouse.adopt(f"{tmp_path}/nowhere")


def test_importing_lake_compacts_files_and_preserves_history(
    spark, warehouse, tmp_path
):
    for run_no in (1, 2):
        load_arrivals(
            warehouse,
            [prediction("a", NOON, minutes(run_no), vehicle_id=f"V{run_no}")],
            run_no,
        )
    compacted = Warehouse(spark, f"{tmp_path}/compacted")
    compacted.adopt(f"{tmp_path}/refined")
    assert rows_of(compacted.stored_ids()) == rows_of(warehouse.stored_ids())
    assert [
        len(get_data_file_mtimes(tmp_path / folder))
        for folder in ("refined", "compacted/refined")
    ] == [7, 5]
