"""Tests that star schema history matches a full rebuild per landing date, however loads are split or repeated."""

from datetime import datetime, time, timedelta

from pyspark.sql import functions as F

from kerbside.functions.times import timestamp_literal
from kerbside.plans.sql import landed_before
from kerbside.plans.star_history import StarHistory, warehouse_version_history
from kerbside.sources.feeds import FEEDS
from kerbside.sources.tables import read_feeds
from kerbside.star.sql import STAR_IDS
from tests.support.compare import get_data_file_mtimes, rows_of, run_sql
from tests.support.rows import NOON, attributes, dock, minutes, prediction, write_tables

LANDING_DATES = " UNION ".join(
    f"SELECT landed_at::DATE AS day FROM {feed.table}" for feed in FEEDS
)


def build_expected_history(data_dir) -> list[tuple]:
    valid_from, closed_versions = {}, []
    for day in sorted(run_sql(LANDING_DATES, data_dir)["day"].to_pylist()):
        snapshot = run_sql(
            landed_before(str(day + timedelta(days=1)), STAR_IDS), data_dir
        )
        current_rows = {tuple(row.values()) for row in snapshot.to_pylist()}
        closed_versions += [
            (*row, valid_from.pop(row), day, False)
            for row in valid_from.keys() - current_rows
        ]
        valid_from = dict.fromkeys(current_rows, day) | valid_from
    return sorted(
        [
            *closed_versions,
            *((*row, day, None, True) for row, day in valid_from.items()),
        ]
    )


def test_single_load_matches_full_rebuild_per_landing_date(spark, odd_dir, empty_dir):
    assert rows_of(warehouse_version_history(spark, odd_dir)) == build_expected_history(
        odd_dir
    )
    assert warehouse_version_history(spark, empty_dir).isEmpty()


def test_history_resumes_from_a_partial_day_and_reloads_are_idempotent(
    spark, samples, tmp_path
):
    data_dir = str(samples / "sf0.001")
    history = StarHistory(spark, str(tmp_path))
    expected = build_expected_history(data_dir)
    full_feeds = read_feeds(spark, data_dir)
    cutoff = datetime.combine(
        max(row[3] for row in expected) - timedelta(days=1), time(12)
    )
    partial_feeds = {
        feed: df.filter(F.col("landed_at") < timestamp_literal(cutoff))
        for feed, df in full_feeds.items()
    }
    history.load(partial_feeds)
    assert (
        rows_of(warehouse_version_history(spark, data_dir, str(tmp_path))) == expected
    )

    mtimes_before = get_data_file_mtimes(tmp_path)
    history.load(partial_feeds)
    history.load(full_feeds)
    assert get_data_file_mtimes(tmp_path) == mtimes_before


def test_as_of_views_reflect_reverted_values_and_invalidated_readings(spark, tmp_path):
    days = [minutes(1440 * day) for day in range(3)]
    tables = {
        "arrival_feed": [
            prediction("a", NOON, ts, mode_name=mode)
            for ts, mode in zip(days, ["tram", "bus", "tram"])
        ],
        "bike_feed": [
            dock("D1", "Quay", attributes([1, bikes, 5, 10, 5, 0], NOON), ts)
            for ts, bikes in zip(days, [5, 5, 7])
        ],
    }
    history = StarHistory(spark, f"{tmp_path}/lake")
    history.load(read_feeds(spark, write_tables(tmp_path / "input", tables)))

    def query_as_of(day):
        history.register_views(day and day.date())
        bikes_query = "SELECT max(bikes) FROM star_bikepoint_fact_bike"
        return rows_of(
            spark.sql(f"SELECT mode, ({bikes_query}) FROM star_arrivals_dim_line")
        )

    assert list(map(query_as_of, [minutes(-1440), *days[:2], None])) == [
        [],
        [("tram", 5)],
        [("bus", 5)],
        [("tram", None)],
    ]
    assert spark.table("history_arrivals_dim_line").count() == 3
