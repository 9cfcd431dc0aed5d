import logging
from datetime import date

from kerbside.cleaning.bikes import get_hourly_counts
from kerbside.plans import bike_backfill, status_history
from kerbside.plans.arrival_history import backfill_daily_loads, fact_versions_table
from tests.support.compare import rows_of
from tests.support.rows import (
    NOON,
    attributes,
    dock,
    create_input_df,
    line,
    minutes,
    notice,
    prediction,
)

MINUTES_PER_DAY = 24 * 60


def test_interrupted_backfill_resumes_without_duplicates(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "kerbside")
    daily_rows = [
        prediction("a", NOON, minutes(day * MINUTES_PER_DAY), time_to_station=horizon)
        for day, horizon in enumerate([60, 30, 60])
    ]
    table = fact_versions_table(spark, str(tmp_path / "facts"))
    backfill_daily_loads(table, create_input_df(spark, "arrival_feed", daily_rows[:1]))
    caplog.clear()

    assert (
        backfill_daily_loads(
            table, create_input_df(spark, "arrival_feed", daily_rows)
        ).new_rows
        == 1
    )
    assert rows_of(table.read(), "load_date", "time_to_station") == [
        (date(2026, 3, 25), 60),
        (date(2026, 3, 26), 30),
    ]
    assert [
        message for message in caplog.messages if message.startswith("Load of")
    ] == [
        "Load of 2026-03-25: 1 rows in the batch, 0 new",
        "Load of 2026-03-26: 1 rows in the batch, 1 new",
        "Load of 2026-03-27: 1 rows in the batch, 0 new",
    ]


def test_recurring_reason_becomes_current_version(spark, tmp_path):
    polls = [
        line("Red", [notice("red", "Suspended", reason, (NOON, None))], minutes(15 * n))
        for n, reason in enumerate("AABA")
    ]
    table = status_history.history_table(spark, str(tmp_path / "history"))
    for batch in (polls[2:], polls[:3]):
        status_history.record_loads(table, create_input_df(spark, "status_feed", batch))
    assert table.read().count() == 4
    assert rows_of(
        status_history.get_current_versions(table.read()),
        "reason",
        "versions",
        "changes",
    ) == [("A", 2, 2)]


def test_backfill_matches_full_rebuild_and_is_idempotent(spark, tmp_path):
    def make_report(station_id, values, observed_minute, landed_minute):
        return dock(
            station_id,
            "Quay",
            attributes(values, minutes(observed_minute)),
            minutes(landed_minute),
        )

    half_full = [1, 5, 5, 10, 5, 0]
    initial_rows = [
        make_report(station_id, half_full, 0, 1)
        for station_id in ("changed", "spoilt", "same")
    ]
    initial_rows.append(make_report("long ago", half_full, -9000, 1))
    late_rows = [
        make_report("changed", [1, 4, 6, 10, 4, 0], 30, 99),
        make_report("spoilt", [..., 9, ..., ..., ..., ...], 0, 99),
        make_report("new", half_full, 0, 99),
    ]
    feed_df = create_input_df(spark, "bike_feed", initial_rows + late_rows)
    table = bike_backfill.hourly_table(spark, str(tmp_path / "hours"))
    bike_backfill.rebuild(table, create_input_df(spark, "bike_feed", initial_rows))

    assert rows_of(bike_backfill.backfill(table, feed_df, minutes(60))) == [
        ("changed", NOON, "update", 5, 4),
        ("new", NOON, "insert", None, 5),
        ("spoilt", NOON, "delete", 5, None),
    ]
    assert bike_backfill.backfill(table, feed_df, minutes(60)).isEmpty()
    assert rows_of(table.current().drop("date")) == rows_of(get_hourly_counts(feed_df))
