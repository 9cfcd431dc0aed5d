"""Tests for landing, reading, auditing and archiving raw files. The corrupt files are synthetic."""

import json
import logging
import re
from functools import partial
from itertools import product
from pathlib import Path

import pytest

from kerbside.audits.raw_files import audit_files, build_field_history, quarantine_table
from kerbside.plans.archive import archive_files, archive_table
from kerbside.plans.landing import land_responses
from kerbside.plans.raw_store import RawStore
from kerbside.plans.scans import scan_arrival_files, scan_bike_files, scan_status_files
from kerbside.sinks.landed_polls import LandedPolls
from kerbside.sinks.raw_layer import write_files
from kerbside.sources import raw_layer
from kerbside.sources.feeds import ARRIVALS, BIKES
from tests.support.compare import get_data_file_mtimes, get_executed_plan, rows_of
from tests.support.example_feeds import DOCKS, RAW_FILES
from tests.support.rows import (
    NOON,
    create_input_df,
    minutes,
    prediction,
    raw_file,
    response,
    write_raw_files,
)

TRUNCATED_JSON = '[{"id": "whole"}, {"id": "cut'


def land_and_get_outcomes(
    spark, lake: Path, responses: list[dict], **options
) -> list[str]:
    """Land the responses and return their outcomes, ordered by response id."""
    outcomes_df = land_responses(
        create_input_df(spark, "poll_responses", responses),
        LandedPolls(spark, str(lake), **options),
    )
    return [outcome for _, outcome in rows_of(outcomes_df, "response_id", "outcome")]


def test_landing_stores_only_valid_payloads_verbatim(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "kerbside")
    payload = '[ {"id": "b", "unknownField": {"x": 1.50}}, {"id": "c"} ]'
    responses = [
        response(1, "arrivals", NOON, '[{"id": "a"}]', "S1"),
        response(2, "arrivals", NOON, payload, "S1"),
        response(3, "arrivals", NOON, TRUNCATED_JSON, "S1"),
        response(4, "arrivals", NOON, payload, "S2", status=503),
        response(5, "arrivals", NOON, None, "S3", status=None),
        response(6, "arrivals", NOON, "[]", "S4"),
        response(7, "bikepoint", NOON, '{"id": "lone"}'),
    ]
    expected_outcomes = [
        "replaced",
        "landed",
        "invalid",
        "failed",
        "failed",
        "empty",
        "landed",
    ]
    assert land_and_get_outcomes(spark, tmp_path, responses) == expected_outcomes
    assert dict(
        rows_of(RawStore(spark, str(tmp_path)).read(), "file_path", "file_text")
    ) == {
        "raw/arrivals/S1/arrivals_20260325_120000.json": payload,
        "raw/bikepoint/bikepoint_20260325_120000.json": '{"id": "lone"}',
    }
    (stored_file,) = get_data_file_mtimes(
        tmp_path / "landed/feed=arrivals/landing_date=2026-03-25/stop=S1"
    )
    assert json.loads(stored_file.read_text())["payload"] == payload
    assert "arrivals: stored 2 records from 1 responses" in caplog.text

    mtimes_before = get_data_file_mtimes(tmp_path)
    assert land_and_get_outcomes(spark, tmp_path, responses) == expected_outcomes
    assert get_data_file_mtimes(tmp_path) == mtimes_before


def test_later_response_replaces_earlier_one_even_after_replay(spark, tmp_path):
    first, second = (
        response(n, "bikepoint", NOON, f'[{{"id": "{n}"}}]') for n in (1, 2)
    )
    outcomes = [
        land_and_get_outcomes(spark, tmp_path, batch)
        for batch in ([first], [first, second], [first])
    ]
    assert outcomes == [["landed"], ["replaced", "landed"], ["replaced"]]
    assert rows_of(RawStore(spark, str(tmp_path)).read(), "file_text") == [
        (second["payload"],)
    ]


@pytest.mark.parametrize("pool_stops, files", [(False, 6), (True, 1)])
def test_any_stop_id_lands_and_file_count_is_independent_of_poll_count(
    spark, tmp_path, pool_stops, files
):
    polls = list(
        product(
            [None, "", "../..", "S1", "_hidden", "x" * 300], map(minutes, range(20))
        )
    )
    responses = [
        response(n, "arrivals", ts, '[{"id": "a"}]', stop_id)
        for n, (stop_id, ts) in enumerate(polls)
    ]
    assert set(
        land_and_get_outcomes(
            spark, tmp_path / "lake", responses, pool_stops=pool_stops
        )
    ) == {"landed"}
    assert (
        len(get_data_file_mtimes(tmp_path))
        == len(get_data_file_mtimes(tmp_path / "lake/landed"))
        == files
    )
    assert (
        rows_of(
            RawStore(spark, f"{tmp_path}/lake").read(ARRIVALS), "stop_id", "landed_at"
        )
        == polls
    )


def test_stop_ids_with_special_characters_round_trip_without_path_traversal(
    spark, tmp_path
):
    lake = tmp_path / "deep" / "a lake"
    stop_ids = [
        "../../..",
        "_hidden",
        "a:b",
        "50%",
        "a%20b",
        "x+y z",
        "Ś",
        "k=v",
        "a*[b]",
    ]
    files = [
        raw_file("arrivals", NOON, f'[{{"id": "{n}"}}]', stop_id)
        for n, stop_id in enumerate(stop_ids)
    ]
    assert write_files(create_input_df(spark, "raw_files", files), str(lake)) == len(
        stop_ids
    )

    assert all(
        path.is_relative_to(lake / "raw" / "arrivals")
        for path in get_data_file_mtimes(tmp_path)
    )
    assert rows_of(raw_layer.read_files(spark, str(lake))) == sorted(
        tuple(file.values()) for file in files
    )


@pytest.mark.parametrize("packed", [False, True])
def test_packed_and_unpacked_files_can_be_filtered_by_feed_and_time_range(
    spark, tmp_path, packed
):
    polls = [
        raw_file("bikepoint", minutes(offset), "[{}]")
        for offset in (-1440, -15, 0, 1440, 1455)
    ]
    files = [
        *polls,
        raw_file("tubestatus", NOON, "[{}]"),
        {"file_path": "raw/bikepoint/notes", "file_text": "to do"},
    ]
    store = RawStore(spark, str(tmp_path))
    write = store.deliver if packed else partial(write_files, lake=str(tmp_path))
    assert [
        write(create_input_df(spark, "raw_files", batch))
        for batch in (files[:3], files, files)
    ] == [3, 4, 0]
    assert rows_of(store.read(), *files[0]) == sorted(
        tuple(file.values()) for file in files
    )
    assert rows_of(store.read(BIKES, NOON, minutes(1455)), *files[0]) == [
        tuple(file.values()) for file in polls[2:4]
    ]


def test_read_files_prunes_by_time_range_and_limits_files_per_plan(
    spark, tmp_path, monkeypatch
):
    files = [
        raw_file("arrivals", minutes(1440 * day), "[{}]", stop_id)
        for stop_id in "ABC"
        for day in range(4)
    ]
    lake = write_raw_files(tmp_path, files)
    recent_df = raw_layer.read_files(
        spark, lake, ARRIVALS, since=minutes(2 * 1440 + 0.001)
    )
    assert [path[-20:-12] for path in recent_df.inputFiles()] == ["20260328"] * 3

    monkeypatch.setattr(raw_layer, "FILES_PER_PLAN", 5)
    all_files_df = raw_layer.read_files(spark, lake, ARRIVALS)
    assert sum(path.endswith(".json") for path in all_files_df.inputFiles()) <= 5
    assert rows_of(all_files_df) == [tuple(file.values()) for file in files]


def test_field_history_finds_nested_fields_without_python_udfs(spark):
    nested_json = """[
        {"a": [[{"b": 1}, {"b": "1"}], [[{"b": null}]], 7], "A": {"x": {"y": {"z": {"deep": [true]}}}}}, {"a": -1}
    ]"""
    payloads = [
        nested_json,
        '{"a": 2e3}',
        '[{"ignored": 1}] trailing',
        '[{"ignored": 1}, null]',
        "[]",
    ]
    files = [
        raw_file("bikepoint", minutes(i), payload) for i, payload in enumerate(payloads)
    ]
    history_df = build_field_history(create_input_df(spark, "raw_files", files))
    assert rows_of(history_df, "field_path", "json_type", "occurrences", "files") == [
        *((path, "object", 1, 1) for path in ("A", "A.x", "A.x.y", "A.x.y.z")),
        ("A.x.y.z.deep", "array", 1, 1),
        ("a", "array", 1, 1),
        ("a", "number", 2, 2),
        *(("a.b", json_type, 1, 1) for json_type in ("null", "number", "string")),
    ]
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(history_df))


def test_invalid_files_are_counted_and_yield_no_records(spark, tmp_path, caplog):
    files = [
        raw_file(
            "arrivals", minutes(0), [prediction("a", NOON), prediction("a", NOON)], "S1"
        ),
        raw_file("arrivals", minutes(0), prediction("lone", NOON), "S2"),
        raw_file("arrivals", minutes(15), TRUNCATED_JSON, "S1"),
        raw_file("arrivals", minutes(30), "<html>Bad Gateway</html>", "S1"),
        raw_file("arrivals", minutes(45), "[]", "S1"),
        {
            "file_path": "raw/arrivals/S1/arrivals_20260325_130000.json.tmp",
            "file_text": '[{"id": "draft"}]',
        },
    ]
    records_df = scan_arrival_files(spark, write_raw_files(tmp_path, files))
    assert rows_of(records_df, "stop_id", "landed_at", "record_no", "id") == [
        ("S1", NOON, 1, "a"),
        ("S1", NOON, 2, "a"),
        ("S2", NOON, 1, "lone"),
    ]
    assert "2 ok, 1 empty, 2 corrupt, 1 stray" in caplog.text


@pytest.mark.parametrize("folder", ["raw", "raw/arrivals", "raw/arrivals/S1"])
def test_missing_or_empty_feed_folder_yields_no_rows(spark, tmp_path, folder):
    (tmp_path / folder).mkdir(parents=True)
    records_df = scan_arrival_files(spark, str(tmp_path))
    assert records_df.isEmpty() and "expected_arrival" in records_df.columns


def test_scan_tolerates_fields_missing_from_all_files(spark, tmp_path):
    sparse_file = raw_file(
        "tubestatus",
        NOON,
        '[{"name": "Red", "lineStatuses": [{"validityPeriods": []}]}]',
    )
    assert scan_status_files(spark, write_raw_files(tmp_path, [sparse_file])).isEmpty()


def test_type_mismatch_nulls_only_the_affected_field(spark, tmp_path):
    bad_file = raw_file(
        "arrivals",
        NOON,
        '[{"id": "a", "timeToStation": "soon", "lineId": "25"}, {"id": "b"}]',
        "S1",
    )
    records_df = scan_arrival_files(spark, write_raw_files(tmp_path, [bad_file]))
    assert rows_of(records_df, "id", "time_to_station", "line_id") == [
        ("a", None, "25"),
        ("b", None, None),
    ]


def test_packed_and_unpacked_scans_return_the_same_rows(spark, odd_dir):
    assert rows_of(scan_bike_files(spark, odd_dir, packed=True)) == rows_of(
        scan_bike_files(spark, odd_dir)
    )


def test_invalid_files_are_quarantined_once(spark, tmp_path):
    bad_files = [
        raw_file("bikepoint", NOON, TRUNCATED_JSON),
        {"file_path": "raw/notes.txt", "file_text": "to do"},
    ]
    quarantine = quarantine_table(spark, str(tmp_path / "quarantine"))
    for _ in range(2):
        audit_files(
            create_input_df(spark, "raw_files", RAW_FILES + bad_files), quarantine
        )
    assert rows_of(quarantine.read(), "state", "file_path", "file_text") == [
        ("corrupt", *bad_files[0].values()),
        ("stray", *bad_files[1].values()),
    ]


def test_archiving_is_lossless_and_idempotent(spark, tmp_path):
    next_day_file = raw_file("bikepoint", minutes(24 * 60), DOCKS[:1] * 2)
    archive_files(create_input_df(spark, "raw_files", RAW_FILES), str(tmp_path))
    archive_files(
        create_input_df(spark, "raw_files", [*RAW_FILES, next_day_file]), str(tmp_path)
    )

    archive_df = (
        archive_table(spark, str(tmp_path), BIKES)
        .read()
        .orderBy("file_path", "record_no")
        .select(*DOCKS[0])
    )
    assert (
        archive_df.toArrow().to_pylist()
        == DOCKS + [{**DOCKS[0], "landed_at": minutes(24 * 60)}] * 2
    )
    partitions = sorted(
        path.parent.name
        for path in get_data_file_mtimes(tmp_path / "archive" / "bike_feed.parquet")
    )
    assert partitions == ["landing_date=2026-03-25", "landing_date=2026-03-26"]
