"""Verify that a large raw layer is listed and read on the executors. Unexpected and corrupt files are synthetic."""

import pytest

from kerbside.plans.scans import scan_arrival_files
from kerbside.plans.warehouse import Warehouse
from kerbside.sinks.raw_layer import write_files
from kerbside.sources import raw_layer
from kerbside.sources.feeds import ARRIVALS
from kerbside.star import arrivals
from tests.support.compare import rows_of
from tests.support.rows import (
    NOON,
    create_input_df,
    minutes,
    prediction,
    raw_file,
    write_raw_files,
)

STOPS, POLLS = 30, 70


@pytest.fixture
def large_lake(tmp_path, monkeypatch) -> str:
    monkeypatch.setattr(
        raw_layer,
        "_read_paths",
        lambda *_: pytest.fail("the files were listed on the driver"),
    )
    files = [
        raw_file(
            "arrivals", minutes(poll), [prediction(f"{stop}-{poll}", NOON)], f"S{stop}"
        )
        for stop in range(STOPS)
        for poll in range(POLLS)
    ]
    return write_raw_files(tmp_path, files)


def test_refines_large_raw_layer_without_driver_listing(spark, large_lake):
    warehouse = Warehouse(spark, large_lake, keep_newest=False)
    warehouse.refine(1, landed_before=minutes(10))
    assert warehouse.read("arrivals", arrivals.FACT).count() == STOPS * 10


def test_distributed_listing_matches_spark_reader(spark, tmp_path, monkeypatch):
    lake_dir = tmp_path / "a lake"
    stops = [
        "../../..",
        "_hidden",
        "a:b",
        "50%",
        "a%20b",
        "x+y z",
        "Ś",
        "k=v",
        "a*[b]",
        "deep/er",
    ]
    files = [
        raw_file("arrivals", minutes(poll), '[{"id": "ż"}]', stop)
        for stop in stops
        for poll in range(3)
    ]
    write_files(create_input_df(spark, "raw_files", files), str(lake_dir))
    extra_files = {
        "notes.gz": "to do",
        "arrivals/S/none": "",
        "arrivals/_temporary/a": "[",
        "arrivals/S/b._COPYING_": "[",
    }
    write_raw_files(
        lake_dir,
        [
            {"file_path": f"raw/{path}", "file_text": text}
            for path, text in extra_files.items()
        ],
    )

    filter_args = [
        (None, None, None),
        (ARRIVALS, minutes(0.001), minutes(2)),
        (ARRIVALS, minutes(9), None),
    ]
    expected = [
        rows_of(raw_layer.read_files(spark, str(lake_dir), *args))
        for args in filter_args
    ]
    assert list(map(len, expected)) == [len(files) + 1, len(stops), 0]
    monkeypatch.setattr(raw_layer, "FILES_ON_DRIVER", 0)
    actual_dfs = [
        raw_layer.read_files(spark, str(lake_dir), *args) for args in filter_args
    ]
    assert list(map(rows_of, actual_dfs)) == expected
    assert not any(
        path.endswith(".json") for df in actual_dfs for path in df.inputFiles()
    )


def test_reads_filesystem_supported_only_by_spark(spark, tmp_path, monkeypatch):
    file = raw_file("arrivals", NOON, "[{}]", "S1")
    write_raw_files(tmp_path, [file])
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.polls.link./lake", tmp_path.as_uri()
    )
    monkeypatch.setattr(raw_layer, "FILES_ON_DRIVER", 0)
    assert rows_of(raw_layer.read_files(spark, "viewfs://polls/lake", ARRIVALS)) == [
        tuple(file.values())
    ]


def test_scans_large_raw_layer_without_driver_listing(
    spark, large_lake, tmp_path, caplog
):
    write_raw_files(tmp_path, [raw_file("arrivals", NOON, '[{"id": "cut', "broken")])
    assert (
        scan_arrival_files(spark, large_lake).select("id").distinct().count()
        == STOPS * POLLS
    )
    assert f"{STOPS * POLLS} ok, 0 empty, 1 corrupt, 0 stray" in caplog.text
