"""Streams end with the batch result, however their input is ordered, split, interrupted and replayed."""

import logging
import os
import random

import pytest

from kerbside.frames import create_local_df
from kerbside.sources import raw_layer
from kerbside.sources.feeds import ARRIVALS, BIKES, STATUS
from kerbside.sources.tables import stream_feed, stream_raw_file_table, stream_responses
from kerbside.star import bikes, status
from kerbside.star.sql import ARRIVAL_FACTS
from kerbside.streaming import sql
from kerbside.streaming.arrivals import (
    DepartureBoards,
    LineWindows,
    LiveArrivalFacts,
    stream_arrival_fact,
)
from kerbside.streaming.bikes import BikeAvailability, stream_bike_availability
from kerbside.streaming.polls import PollAlerts
from kerbside.streaming.status import (
    DisruptedPredictions,
    StatusChanges,
    StatusVersions,
    get_line_states_since,
)
from kerbside.streaming.warehouse import LiveWarehouse
from tests.support.compare import (
    assert_same_table,
    get_data_file_mtimes,
    get_executed_plan,
    rows_of,
    run_sql,
)
from tests.support.example_feeds import DOCKS
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.rows import (
    NOON,
    attributes,
    dock,
    create_input_df,
    line,
    minutes,
    notice,
    prediction,
    raw_file,
    response,
    write_raw_files,
    write_tables,
)
from tests.support.side_by_side import started_early

NUM_BATCHES = 3


def make_feed_stream_factory(*wanted):
    return lambda spark, data_dir: [
        stream_feed(spark, data_dir, feed) for feed in wanted
    ]


STREAMS = {
    LiveWarehouse: (
        lambda spark, data_dir: [stream_raw_file_table(spark, data_dir)],
        sql.CURRENT_STAR_IDS,
    ),
    LiveArrivalFacts: (make_feed_stream_factory(ARRIVALS), ARRIVAL_FACTS),
    DepartureBoards: (make_feed_stream_factory(ARRIVALS), sql.DEPARTURE_BOARDS),
    LineWindows: (make_feed_stream_factory(ARRIVALS), sql.LINE_WINDOWS),
    BikeAvailability: (make_feed_stream_factory(BIKES), sql.BIKE_AVAILABILITY),
    StatusVersions: (make_feed_stream_factory(STATUS), sql.STATUS_VERSIONS),
    StatusChanges: (make_feed_stream_factory(STATUS), sql.STATUS_CHANGES),
    DisruptedPredictions: (
        make_feed_stream_factory(ARRIVALS, STATUS),
        sql.DISRUPTED_PREDICTIONS,
    ),
    PollAlerts: (
        lambda spark, data_dir: [stream_responses(spark, data_dir)],
        sql.POLL_ALERTS,
    ),
}


def get_batch_rows(rows: list[dict], number: int, order: str) -> list[dict]:
    if order == "shuffled":
        rows = random.Random(0).sample(rows, len(rows))
    else:
        rows = sorted(
            rows,
            key=lambda row: row.get("landed_at")
            or row.get("polled_at")
            or row["file_path"][-20:],
        )
    return rows[
        len(rows) * number // NUM_BATCHES : len(rows) * (number + 1) // NUM_BATCHES
    ]


def with_crash_before_commit(job_class):
    """A job that stores a batch, but dies before Spark has noted that."""

    class Crashing(job_class):
        def absorb(self, batch):
            super().absorb(batch)
            raise OSError("made to crash")

    return Crashing


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def run(job_class, order):
        session = spark.newSession()
        folder = root / f"{job_class.__name__}-{order}"
        sources, statement = STREAMS[job_class]
        tables = generate_edge_case_tables(seed=2)
        for number in range(NUM_BATCHES):
            parts = {
                name: get_batch_rows(rows, number, order)
                for name, rows in tables.items()
            }
            data_dir = write_tables(folder / "input", parts, number)
            if number == 1:
                with pytest.raises(Exception, match="made to crash"):
                    with_crash_before_commit(job_class)(
                        session, f"{folder}/job"
                    ).catch_up(*sources(session, data_dir))
            else:
                result = job_class(session, f"{folder}/job").catch_up(
                    *sources(session, data_dir)
                )
        return result.toArrow(), run_sql(statement, data_dir)

    with started_early(
        request, test_a_stream_with_restarts_and_a_crash_equals_its_sql, run
    ) as futures:
        yield futures


@pytest.mark.parametrize("order", ["shuffled", "timely"])
@pytest.mark.parametrize("job_class", STREAMS)
def test_a_stream_with_restarts_and_a_crash_equals_its_sql(
    request, results, job_class, order
):
    actual, expected = results[request.node.nodeid].result()
    if job_class is StatusVersions:
        # Of different rows that share an id, the one that is delivered first stays.
        actual = actual.select(["id"])
        expected = expected.select(["id"])
    assert_same_table(actual, expected)


def absorb(job, table, rows):
    job.absorb(job.prepare(create_input_df(job.spark, table, rows)))
    return job.current()


def test_a_late_success_cuts_an_alert_short(spark, tmp_path):
    job = PollAlerts(spark, str(tmp_path))
    failures = [
        response(n, "bikepoint", minutes(15 * n), None, status=503) for n in range(5)
    ]
    columns = ("first_response_id", "alerted_at", "failures", "recovered_at")
    assert rows_of(absorb(job, "poll_responses", failures), *columns) == [
        (0, minutes(30), 5, None)
    ]

    alerts = absorb(job, "poll_responses", [response(8, "bikepoint", minutes(40), [])])
    assert rows_of(alerts, *columns) == [(0, minutes(30), 3, minutes(40))]
    assert absorb(
        job, "poll_responses", [response(9, "bikepoint", minutes(20), [])]
    ).isEmpty()


def test_a_long_outage_is_continued_without_reading_its_past(spark, tmp_path):
    job = PollAlerts(spark, str(tmp_path))
    days = [minutes(1440 * day) for day in range(6)]
    absorb(
        job,
        "poll_responses",
        [response(n, "bikepoint", days[n], None, status=503) for n in range(3)],
    )
    (tmp_path / "seen" / "date=2026-03-25" / "unreadable.parquet").write_text(
        "opening this made-up file would fail"
    )

    later = [
        response(n, "bikepoint", days[n], [], status=503 if n < 5 else 200)
        for n in range(3, 6)
    ]
    assert rows_of(absorb(job, "poll_responses", later)) == [
        (0, "bikepoint", None, days[0], days[2], 5, days[5])
    ]


def test_a_late_poll_moves_a_logged_change(spark, tmp_path):
    def poll(at, *statuses):
        return line(
            "Red", [notice(None, shown, None) for shown in statuses], minutes(at)
        )

    job = StatusChanges(spark, str(tmp_path))
    absorb(job, "status_feed", [poll(0, "Good"), poll(30, "Slow", "Closed")])
    assert rows_of(absorb(job, "status_feed", [poll(15, "Closed", "Slow")])) == [
        ("Red", minutes(0), None, "Good"),
        ("Red", minutes(15), "Good", "Closed+Slow"),
    ]


def test_an_older_poll_never_fills_a_board(spark, tmp_path):
    job = DepartureBoards(spark, str(tmp_path))
    assert absorb(
        job, "arrival_feed", [prediction("gone", minutes(14), minutes(15))]
    ).isEmpty()
    assert absorb(
        job, "arrival_feed", [prediction("older", minutes(20), minutes(0))]
    ).isEmpty()
    board = absorb(
        job, "arrival_feed", [prediction("same poll", minutes(25), minutes(15))]
    )
    assert rows_of(board, "rank_no", "expected_at") == [(1, minutes(25))]


def test_a_late_poll_regroups_only_its_own_line(spark):
    polls = [
        (name, minutes(at), "Good Service")
        for name in ("Late", "Timely")
        for at in (0, 15, 30)
    ]
    seen = create_local_df(
        spark, "line_name string, landed_at timestamp_ntz, status string", polls
    )
    reopened = create_local_df(
        spark,
        "line_name string, since timestamp_ntz",
        [("Late", NOON), ("Timely", minutes(30))],
    )
    states = get_line_states_since(seen, reopened)
    assert "Aggregate" not in get_executed_plan(states).partition("Join")[2]
    assert rows_of(states, "line_name") == [("Late",)] * 3 + [("Timely",)]


def test_rejected_bike_readings_are_counted(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "kerbside")
    stream_bike_availability(spark, write_tables(tmp_path, {"bike_feed": DOCKS}))
    assert "4 accepted, 6 rejected" in caplog.text


def test_a_file_is_taken_however_old_it_is(spark, tmp_path):
    data_dir = write_tables(tmp_path, {"arrival_feed": [prediction("new", NOON)]})
    output = f"{tmp_path}/job"
    stream_arrival_fact(spark, data_dir, output)
    write_tables(tmp_path, {"arrival_feed": [prediction("old", NOON)]}, part=1)
    os.utime(tmp_path / "arrival_feed.parquet" / "1.parquet", (10**9, 10**9))
    assert rows_of(stream_arrival_fact(spark, data_dir, output), "fact_arrival_id") == [
        ("new",),
        ("old",),
    ]


def test_a_file_that_spoils_a_reading_brings_back_the_one_before(spark, tmp_path):
    def deliver(at, name, values, observed, station="D1"):
        records = [dock(station, name, attributes(values, observed))]
        write_raw_files(tmp_path, [raw_file("bikepoint", minutes(at), records)])

    def catch_up():
        live.catch_up(raw_layer.stream_files(spark, str(tmp_path)))
        shown = zip(bikes.STAR.tables, ("station_name", "day", "bikes"), strict=True)
        return [
            [value for (value,) in rows_of(live.read("bikepoint", table), column)]
            for table, column in shown
        ]

    live = LiveWarehouse.of_lake(spark, str(tmp_path))
    assert catch_up() == [[], [], []]
    deliver(0, "Old Quay", [1, 5, 5, 10, 5, 0], minutes(-2000))
    deliver(15, "New Quay", [1, 6, 4, 10, 6, 0], NOON)
    assert catch_up() == [["New Quay"], [24, 25], [5, 6]]
    deliver(30, "New Quay", [1, 7, 4, 10, 6, 0], NOON)
    assert catch_up() == [["Old Quay"], [24], [5]]
    deliver(45, "Pier", [2, 1, 1, 99, 1, 0], minutes(-2000), station="D2")
    assert catch_up() == [
        ["Old Quay"],
        [24],
        [5],
    ], "another station's bad reading leaves the hour standing"

    before = get_data_file_mtimes(tmp_path)
    live.catch_up(raw_layer.stream_files(spark, str(tmp_path)))
    assert get_data_file_mtimes(tmp_path) == before


def test_current_rows_that_share_an_id_are_listed_once(spark, tmp_path):
    open_ends = line(
        "Red", [notice("red", "Suspended", "works", (NOON, None), (None, NOON))]
    )
    live = LiveWarehouse(spark, str(tmp_path))
    ids = absorb(live, "raw_files", [raw_file("tubestatus", NOON, [open_ends])])
    assert live.read("tubestatus", status.FACT).count() == 2
    assert rows_of(ids, "table_name") == [
        ("dim_line",),
        ("dim_time",),
        ("fact_status",),
    ]
