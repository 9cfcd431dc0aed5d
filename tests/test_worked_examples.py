"""Test jobs on small inputs against hand-calculated expected results."""

import json
from datetime import date

from kerbside.catalog import JOBS
from kerbside.plans.warehouse import Warehouse
from kerbside.star import arrivals, bikes
from tests.support.compare import get_data_file_mtimes, rows_of
from tests.support.rows import (
    NOON,
    attributes,
    dock,
    line,
    minutes,
    notice,
    prediction,
    response,
    write_tables,
)

TODAY = date(2026, 3, 25)
TOMORROW = date(2026, 3, 26)


def run_job_on_tables(job_name, spark, data_dir, **tables):
    return rows_of(JOBS[job_name](spark, write_tables(data_dir, tables)))


def disrupted_line_row(status, start, end, seen=0):
    return line(
        "Red",
        [notice("red", status, None, (minutes(start), minutes(end)))],
        minutes(seen),
    )


def dock_row(name, dock_count, reported, station_id="D1", landed_at=NOON):
    return dock(
        station_id,
        name,
        attributes([1, 0, dock_count, dock_count, 0, 0], minutes(reported)),
        landed_at,
    )


def test_line_reliability(spark, tmp_path):
    # The merged disruption intervals cover minutes 0-90 and 150-180.
    polls = [
        disrupted_line_row("Delays", 0, 60),
        disrupted_line_row("Suspended", 30, 90),
        disrupted_line_row("Delays", 150, 180),
    ]
    assert run_job_on_tables(
        "line_reliability", spark, tmp_path, status_feed=polls
    ) == [("red", 2, 7200, 3600, 3600)]


def test_disruption_end_revisions(spark, tmp_path):
    extended = [
        disrupted_line_row("Delays", 0, 60),
        disrupted_line_row("Delays", 0, 200, seen=15),
        disrupted_line_row("Delays", 0, 100, seen=30),
    ]
    shortened = [
        disrupted_line_row("Delays", 300, 360),
        disrupted_line_row("Delays", 300, 350, seen=15),
    ]
    polls = [*extended, *shortened, disrupted_line_row("Delays", 500, 510)]
    revisions = run_job_on_tables(
        "disruption_end_revisions", spark, tmp_path, status_feed=polls
    )
    assert revisions == [("red", "Delays", 3, 1, 1, 600, 2400)]


def test_arrival_landing_delays(spark, tmp_path):
    # Each prediction was generated at noon, ten minutes before its expected arrival.
    rows = [
        prediction("a", minutes(10), minutes(delay)) for delay in (0, 15, 16, 61, 1441)
    ]
    assert run_job_on_tables(
        "arrival_landing_delays", spark, tmp_path, arrival_feed=rows
    ) == [
        (TODAY, 4, 2, 1, 0, 61 * 60),
        (TOMORROW, 1, 1, 1, 1, 1441 * 60),
    ]


def test_observed_timetable(spark, tmp_path):
    stop_times = [("A", 0), ("B", 5), ("C", 9), ("A", 60), ("B", 66), ("C", 200)]
    rows = [
        prediction(f"{stop_id}{minute}", minutes(minute), naptan_id=stop_id)
        for stop_id, minute in stop_times
    ]
    assert [
        row[3:]
        for row in run_job_on_tables(
            "observed_timetable", spark, tmp_path, arrival_feed=rows
        )
    ] == [
        (minutes(0), 1, "A", minutes(0)),
        (minutes(0), 2, "B", minutes(5)),
        (minutes(0), 3, "C", minutes(9)),
        (minutes(60), 1, "A", minutes(60)),
        (minutes(60), 2, "B", minutes(66)),
    ]


def test_bike_station_history(spark, tmp_path):
    states = [("Quay", 10), ("Quay", 10), ("Pier", 10), ("Pier", 0), ("Quay", 10)]
    rows = [dock_row(*state, reported=15 * i) for i, state in enumerate(states)]
    assert run_job_on_tables(
        "bike_station_history", spark, tmp_path, bike_feed=rows
    ) == [
        ("D1", 1, "Quay", 10, minutes(0), minutes(30), False),
        ("D1", 2, "Pier", 10, minutes(30), minutes(45), False),
        ("D1", 3, "Pier", 0, minutes(45), minutes(60), False),
        ("D1", 4, "Quay", 10, minutes(60), None, True),
    ]


def test_warehouse_daily_activity(spark, tmp_path):
    postponed = [
        prediction("b", minutes(700)),
        prediction("b", minutes(730), minutes(15)),
    ]
    tables = {
        "arrival_feed": [
            prediction("a", NOON),
            *postponed,
            prediction("c", NOON, line_id="red", mode_name="Tube"),
        ],
        "status_feed": [
            disrupted_line_row("Delays", 0, 60),
            disrupted_line_row("Delays", 5, 65, seen=15),
        ],
        "bike_feed": [dock_row("Quay", 10, reported) for reported in (0, 30, 60)],
    }
    assert run_job_on_tables("warehouse_daily_activity", spark, tmp_path, **tables) == [
        (TODAY, "bike", 0, 0, 2),
        (TODAY, "bus", 1, 0, 0),
        (TODAY, "tube", 1, 1, 0),
        (TOMORROW, "bus", 1, 0, 0),
    ]


def test_successful_run_loads_data_from_earlier_but_not_later_failed_runs(
    spark, tmp_path
):
    def make_responses(run_no, bike_status=200, line_status=200, stop_status=200):
        polled_at = minutes(15 * run_no + 1)
        return [
            response(
                3 * run_no,
                "bikepoint",
                polled_at,
                [dock_row("Quay", 10, 0, f"D{run_no}")],
                status=bike_status,
            ),
            response(3 * run_no + 1, "tubestatus", polled_at, "[]", status=line_status),
            response(
                3 * run_no + 2,
                "arrivals",
                polled_at,
                [prediction(f"a{run_no}", NOON)] * 2,
                "S1",
                stop_status,
            ),
        ]

    status_overrides = [
        {"line_status": 500},
        {"bike_status": None},
        {},
        {"stop_status": 404},
        {"line_status": 429},
    ]
    responses = [
        row
        for run_no, statuses in enumerate(status_overrides)
        for row in make_responses(run_no, **statuses)
    ]
    data_dir = write_tables(tmp_path, {"poll_responses": responses})
    warehouse = Warehouse(spark, f"{tmp_path}/lake")
    assert rows_of(
        JOBS["scheduled_runs_fail_fast"](spark, data_dir, warehouse.lake)
    ) == [
        (minutes(0), "tubestatus", 1, 1, 0, minutes(30)),
        (minutes(15), "bikepoint", 0, 0, 0, minutes(30)),
        (minutes(30), None, 2, 3, 4, minutes(30)),
        (minutes(45), None, 1, 1, 1, minutes(45)),
        (minutes(60), "tubestatus", 1, 1, 0, None),
    ]
    assert rows_of(warehouse.read("bikepoint", bikes.FACT), "station_id") == [
        ("D0",),
        ("D2",),
        ("D3",),
    ]
    assert rows_of(warehouse.read("arrivals", arrivals.FACT), "fact_arrival_id") == [
        ("a2",)
    ]
    assert warehouse.raw.read().count() == 5


def test_reconciliation_writes_old_and_new_content_for_changed_or_missing_rows(
    spark, tmp_path
):
    old_stations = [
        ("S1", "Former name"),
        ("S1", "Former name"),
        ("S2", "Stop A"),
        ("S2", "Other"),
        (None, "Gone"),
    ]
    tables = {
        "arrival_feed": [
            prediction("a", NOON, naptan_id=stop_id) for stop_id in ("S1", "S2", "S3")
        ],
        "old_arrivals_dim_station": [
            {"id": "any", "station_id": stop_id, "station_name": name}
            for stop_id, name in old_stations
        ],
    }
    summary_df = JOBS["reconcile_refined_tables"](
        spark, write_tables(tmp_path, tables), f"{tmp_path}/findings"
    )
    assert [
        row[2:] for row in rows_of(summary_df.filter("table_name = 'dim_station'"))
    ] == [
        ("among_versions", 1, 2, 2),
        ("differs", 1, 1, 2),
        ("only_new", 1, 0, 0),
        ("only_old", 1, 1, 1),
    ]
    findings = rows_of(
        spark.read.parquet(f"{tmp_path}/findings"),
        "verdict",
        "old_content",
        "new_content",
    )
    assert [
        [content and json.loads(content)["station_name"] for content in contents]
        for _, *contents in findings
    ] == [
        ["Former name", "Stop A"],
        ["Gone", None],
    ]


def test_bike_fact_backfill_is_idempotent(spark, tmp_path):
    polls = [dock_row("Quay", 10, 0), dock_row("Quay", 12, 5, landed_at=minutes(30))]
    data_dir = write_tables(tmp_path, {"bike_feed": polls})

    def run_backfill():
        return rows_of(
            JOBS["bike_fact_backfill"](
                spark, data_dir, f"{tmp_path}/table", minutes(15)
            ),
            "change_type",
        )

    assert run_backfill() == [("update",)]
    mtimes_before = get_data_file_mtimes(tmp_path)
    assert run_backfill() == [] and get_data_file_mtimes(tmp_path) == mtimes_before
