from datetime import datetime

import pytest

from kerbside.catalog import JOBS
from kerbside.cli import main
from kerbside.star import arrivals
from tests.support.compare import rows_of
from tests.support.example_feeds import (
    DOCKS,
    PREDICTIONS,
    RAW_FILES,
    RESPONSES,
    STAR_ROW_COUNTS,
)
from tests.support.rows import (
    NOON,
    create_input_df,
    response,
    write_raw_files,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path_factory):
    """Provide a function that runs a CLI command and returns its saved result."""

    def run_command(*args):
        output_path = f"{tmp_path_factory.mktemp('result')}/rows"
        assert main([*map(str, args), "--save", output_path]) == 0
        return spark.read.parquet(output_path)

    return run_command


def test_loads_checks_and_queries_lake(run, tmp_path):
    data_dir = write_tables(tmp_path / "input", {"poll_responses": RESPONSES})
    lake = tmp_path / "lake"
    loads_df = run("run", "--data", data_dir, "--lake", lake)
    assert {
        (row.feed, row.table_name): row.new_rows for row in loads_df.collect()
    } == STAR_ROW_COUNTS
    assert run("check", "--lake", lake).count() == 9
    assert rows_of(
        run(
            "sql", "--lake", lake, "SELECT sum(bikes) AS bikes FROM bikepoint_fact_bike"
        )
    ) == [(12,)]


def test_refines_streams_and_archives_raw_files(run, tmp_path):
    lake = write_raw_files(tmp_path, RAW_FILES)
    late_loads_df = run(
        "refine", "--lake", lake, "--since", "2026-03-25T19:00+01:00", "--run-no", 7
    )
    assert set(rows_of(late_loads_df, "run_no", "feed")) == {
        (7, "arrivals"),
        (7, "bikepoint"),
    }
    assert {
        row[:2]: row[2] for row in run("stream", "--lake", lake).collect()
    } == STAR_ROW_COUNTS
    assert (
        run("sql", "--lake", lake, "SELECT * FROM live_arrivals_fact_arrival").count()
        == 5
    )
    archived_df = run("archive", "--lake", lake, "--before", "2026-03-25T18:00")
    assert rows_of(archived_df, "feed", "records") == [
        ("arrivals", 4),
        ("bikepoint", 8),
        ("tubestatus", 6),
    ]
    assert run("job", "status_fact", "--data", f"{lake}/archive").count() == 3


def test_streams_and_archives_landed_responses(run, tmp_path):
    data_dir = write_tables(tmp_path / "input", {"poll_responses": RESPONSES})
    lake = tmp_path / "lake"
    run(
        "job",
        "land_poll_responses",
        "--data",
        data_dir,
        "--output",
        lake,
        "--pool-stops",
    )
    assert [path.name for path in lake.iterdir()] == ["landed"]
    assert {
        row[:2]: row[2] for row in run("stream", "--lake", lake).collect()
    } == STAR_ROW_COUNTS
    assert sum(
        count for (count,) in rows_of(run("archive", "--lake", lake), "source_files")
    ) == len(RESPONSES)


def test_fail_fast_aborts_before_loading_on_failed_status_request(run, tmp_path):
    responses = [
        response(1, "bikepoint", NOON, DOCKS),
        response(2, "tubestatus", NOON, None, status=503),
    ]
    data_dir = write_tables(tmp_path / "input", {"poll_responses": responses})
    lake = tmp_path / "lake"
    with pytest.raises(SystemExit, match="2026-03-25 12:00, at tubestatus"):
        run("run", "--data", data_dir, "--lake", lake, "--fail-fast")
    assert [path.name for path in lake.iterdir()] == ["landed"]


def test_check_fails_on_orphaned_facts(spark, run, tmp_path):
    facts_df = arrivals.FACT.build(
        arrivals.STAR.clean(create_input_df(spark, "arrival_feed", PREDICTIONS))
    )
    facts_df.write.parquet(f"{tmp_path}/old/arrivals/fact_arrival")
    run("adopt", "--lake", tmp_path, "--source", tmp_path / "old")
    with pytest.raises(SystemExit, match="arrivals.line_id"):
        run("check", "--lake", tmp_path)


def test_job_accepts_parameters_as_cli_options(run, empty_dir):
    arrivals_df = run(
        "job",
        "earliest_arrival_from_hub",
        "--data",
        empty_dir,
        "--hub",
        "S9",
        "--start",
        "2026-01-01T06:00",
    )
    assert rows_of(arrivals_df) == [("S9", datetime(2026, 1, 1, 6), 0)]


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["job", "--help"])
    assert JOBS.keys() <= set(capsys.readouterr().out.split())
