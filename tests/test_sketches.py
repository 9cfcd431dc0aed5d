"""Tests that compare sketch estimates with exact counts and ranks."""

from datetime import timedelta

import pytest

from kerbside.analytics.sketches import (
    approx_distinct_traffic,
    approx_wait_quantiles,
    estimate_rolling_distinct_counts,
    store_daily_summaries,
    summary_table,
)
from tests.support.compare import rows_of, run_sql
from tests.support.rows import NOON, create_input_df, minutes, prediction


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request, samples, odd_dir, empty_dir):
    return {"sample": str(samples / "sf0.01"), "odd": odd_dir, "empty": empty_dir}[
        request.param
    ]


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    feed = run_sql(
        "SELECT mode_name, landed_at::DATE AS day, id, vehicle_id FROM arrival_feed",
        data_dir,
    ).to_pylist()
    estimates = approx_distinct_traffic(spark, data_dir).collect()
    assert {row[:2] for row in estimates} == {
        (row["mode_name"], row["day"]) for row in feed
    }

    for mode, day, row_count, *approx_counts in estimates:
        week_rows = [
            row
            for row in feed
            if row["mode_name"] == mode and day - timedelta(days=7) < row["day"] <= day
        ]
        day_rows = [row for row in week_rows if row["day"] == day]
        exact_counts = [
            len({row[field] for row in rows} - {None})
            for rows in (day_rows, week_rows)
            for field in ("id", "vehicle_id")
        ]
        assert row_count == len(day_rows)
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_daily_summaries_support_incremental_loads_and_reprocessing(spark, tmp_path):
    table = summary_table(spark, str(tmp_path / "summaries"))
    for day, call_ids in ((0, ["a"]), (6, ["", "b"]), (7, ["b"]), (0, ["a", ""])):
        feed = [prediction(call_id, NOON, minutes(1440 * day)) for call_id in call_ids]
        store_daily_summaries(table, create_input_df(spark, "arrival_feed", feed))
    estimates = rows_of(
        estimate_rolling_distinct_counts(table.current()),
        "landing_date",
        "feed_rows",
        "calls",
        "calls_7d",
    )
    assert [row[1:] for row in estimates] == [(2, 2, 2), (2, 2, 3), (1, 1, 2)]


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    query = """
        SELECT line_id, min(time_to_station) AS wait FROM arrival_feed
        WHERE line_id IS NOT NULL AND naptan_id IS NOT NULL AND time_to_station >= 0
        GROUP BY line_id, naptan_id, direction, landed_at
    """
    waits_pdf = run_sql(query, data_dir).to_pandas()
    estimates = approx_wait_quantiles(spark, data_dir).collect()
    assert {row.line_id for row in estimates} == (
        {*waits_pdf.line_id, None} if len(waits_pdf) else set()
    )

    for line_id, count, *quantiles in estimates:
        waits = (
            waits_pdf.wait
            if line_id is None
            else waits_pdf.wait[waits_pdf.line_id == line_id]
        )
        assert count == len(waits)
        for prob, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert (waits < estimate).mean() <= prob + 0.005 and (
                waits <= estimate
            ).mean() >= prob - 0.005
