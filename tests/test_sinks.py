import re
from datetime import date, datetime
from itertools import permutations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kerbside.frames import create_local_df
from kerbside.sinks.append_table import AppendTable
from kerbside.sinks.keyed_table import KeyedTable
from kerbside.sinks.upsert_table import UpsertTable, greatest_by
from tests.support.compare import get_data_file_mtimes, get_executed_plan, rows_of

DATED_SCHEMA = "id string, value int, date date"
MONDAY = date(2026, 3, 23)
TUESDAY = date(2026, 3, 24)


@pytest.fixture
def rows(spark):
    return lambda *values, schema=DATED_SCHEMA: create_local_df(spark, schema, values)


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "table"


@pytest.fixture(params=[None, "date"], ids=["flat", "partitioned"])
def appended(request, spark, folder):
    return AppendTable(spark, str(folder), DATED_SCHEMA, partition=request.param)


def inject_failure(df):
    """Return a copy of the DataFrame that raises an error when evaluated."""
    return df.repartition(2).withColumn(
        "value", F.raise_error("made to fail").cast("int")
    )


def test_only_new_keys_are_appended(appended, rows, folder):
    assert appended.append_new(
        rows(("a", 1, MONDAY), ("a", 2, MONDAY), ("b", None, None))
    ) == (2, 2)
    mtimes_before = get_data_file_mtimes(folder)
    assert appended.append_new(rows(("a", 3, MONDAY), ("b", 3, None))) == (2, 0)
    assert appended.append_new(rows()) == (0, 0)
    assert get_data_file_mtimes(folder) == mtimes_before

    assert appended.append_new(rows(("a", 1, MONDAY), ("c", 1, TUESDAY))) == (2, 1)
    assert rows_of(appended.read()) == [
        ("a", 2, MONDAY),
        ("b", None, None),
        ("c", 1, TUESDAY),
    ]
    assert mtimes_before.items() < get_data_file_mtimes(folder).items()
    assert {
        pq.read_metadata(path).row_group(0).column(0).compression
        for path in get_data_file_mtimes(folder)
    } == {"SNAPPY"}


def test_unreadable_table_fails_the_load(appended, rows, folder):
    appended.append_new(rows(("a", 1, MONDAY)))
    (stored_file,) = get_data_file_mtimes(folder)
    # Simulate a corrupt Parquet file.
    stored_file.with_name("damaged.parquet").write_text("no Parquet")
    mtimes_before = get_data_file_mtimes(folder)
    with pytest.raises(Exception, match="damaged.parquet"):
        appended.append_new(rows(("b", 1, MONDAY)))
    assert get_data_file_mtimes(folder) == mtimes_before


def test_stored_rows_without_the_key_fail_the_load(appended, rows, folder):
    rows(("a", 1, MONDAY)).drop("id").write.parquet(
        str(folder), partitionBy=appended.partition
    )
    with pytest.raises(Exception, match="stored rows without id"):
        appended.append_new(rows(("a", 1, MONDAY)))


def test_files_outside_the_partitions_fail_the_load(spark, rows, folder):
    rows(("a", 1, MONDAY)).write.parquet(str(folder))
    with pytest.raises(ValueError, match="outside its date partitions"):
        AppendTable(spark, str(folder), DATED_SCHEMA, partition="date").append_new(
            rows(("a", 1, MONDAY))
        )


def test_path_with_glob_characters_is_rejected_instead_of_read_as_empty(
    spark, tmp_path
):
    with pytest.raises(ValueError, match="as a pattern"):
        KeyedTable(spark, f"{tmp_path}/table[1]", DATED_SCHEMA, ["id"]).current()


def test_append_prunes_partitions_to_batch_dates(spark, rows, folder):
    (folder / f"date={MONDAY}").mkdir(parents=True)
    (folder / f"date={MONDAY}" / "unreadable.parquet").write_text(
        "opening this made-up file would fail"
    )
    assert AppendTable(spark, str(folder), DATED_SCHEMA, partition="date").append_new(
        rows(("c", 1, TUESDAY))
    ) == (1, 1)


def test_reads_can_be_filtered_by_time_range(spark, rows, folder):
    schema = "id int, at timestamp_ntz, date date"
    records = [
        (n, datetime(2026, 3, 28 + n // 3, 1 + n % 3, 30), date(2026, 3, 28 + n // 3))
        for n in range(9)
    ]
    table = AppendTable(spark, str(folder), schema, partition="date", time="at")
    assert table.append_new(rows(*records[:5], schema=schema)) == (5, 5)
    assert table.append_new(rows(*records[4:], schema=schema)) == (5, 4)
    assert (
        rows_of(table.read_around(rows(records[2], records[4], schema=schema)))
        == records[2:5]
    )
    assert rows_of(table.read_since(records[4][1])) == records[4:]


def test_task_output_from_a_crashed_writer_is_never_read_or_committed(
    appended, rows, folder
):
    orphaned_path = str(folder / "_temporary" / "0" / "task_0_0000_m_000000")
    rows(("a", 1, MONDAY)).write.parquet(orphaned_path, partitionBy=appended.partition)
    assert appended.read().isEmpty()
    assert appended.append_new(rows(("a", 1, MONDAY))) == (1, 1)
    assert appended.read().count() == 1


def test_revise_inserts_updates_and_deletes_rows(spark, rows, folder):
    table = KeyedTable(
        spark, str(folder), DATED_SCHEMA, ["id", "date"], partition="date"
    )
    assert table.current().isEmpty()
    revisions = [
        ([(None, 1, None), ("a", 1, MONDAY), ("b", 1, MONDAY)], (3, 0, 0)),
        ([(None, None, None), ("a", 1, MONDAY), ("c", 1, TUESDAY)], (1, 1, 1)),
        ([(None, None, None), ("a", 1, MONDAY), ("c", 1, TUESDAY)], (0, 0, 0)),
        ([("b", 2, MONDAY)], (1, 0, 3)),
    ]
    snapshots = []
    for target_rows, expected_counts in revisions:
        assert table.revise(table.current(), rows(*target_rows)) == expected_counts
        snapshots.append(table.current())
    assert [rows_of(snapshot) for snapshot in snapshots] == [
        target_rows for target_rows, _ in revisions
    ]


def test_failed_write_leaves_the_table_unchanged(spark, rows, folder):
    table = KeyedTable(spark, str(folder), DATED_SCHEMA, ["id"])
    table.replace(rows(("a", 1, MONDAY)))
    with pytest.raises(Exception, match="made to fail"):
        table.replace(inject_failure(rows(("b", 1, MONDAY))))
    for uncommitted in ("generation=1/write_no=1", "generation=7/write_no=0"):
        writer = (
            rows(("half", 0, MONDAY)).withColumn("change_type", F.lit("insert")).write
        )
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).parquet(str(folder / uncommitted))
    assert rows_of(table.current()) == [("a", 1, MONDAY)]

    table.revise(table.current(), rows(("a", 2, MONDAY)))
    assert rows_of(table.current()) == [("a", 2, MONDAY)]


def test_changes_are_compacted_into_a_new_generation(spark, rows, folder):
    table = KeyedTable(spark, str(folder), DATED_SCHEMA, ["id"], compact_every=2)
    for key in "abc":
        table.revise(table.current(), rows((key, 1, MONDAY)))
    assert all(
        "generation=2/write_no=0" in path for path in table.current().inputFiles()
    )
    assert rows_of(table.current()) == [("c", 1, MONDAY)]


VERSIONED_SCHEMA = "id string, time int, value string"
BATCHES = (
    [("a", 1, "old"), (None, 1, "x")],
    [("a", 3, None), ("a", 2, "middle")],
    [("b", 1, "only"), (None, 1, "y")],
)


@pytest.mark.parametrize("batches", list(permutations(BATCHES))[::2])
def test_upserts_are_order_independent_and_idempotent(spark, rows, folder, batches):
    table = UpsertTable(
        spark,
        str(folder),
        VERSIONED_SCHEMA,
        ["id"],
        greatest_by("time", "value"),
        compact_every=2,
    )
    for batch in (*batches, batches[0]):
        table.upsert(rows(*batch, schema=VERSIONED_SCHEMA))
    assert rows_of(table.current()) == [
        (None, 1, "y"),
        ("a", 3, None),
        ("b", 1, "only"),
    ]


def test_upsert_does_not_read_existing_rows(spark, rows, folder):
    table = UpsertTable(
        spark, str(folder), VERSIONED_SCHEMA, ["id"], greatest_by("time", "value")
    )
    table.upsert(rows(*BATCHES[0], schema=VERSIONED_SCHEMA))
    (folder / "generation=1/write_no=0/unreadable.parquet").write_text(
        "opening this made-up file would fail"
    )
    assert table.upsert(rows(*BATCHES[1], schema=VERSIONED_SCHEMA)) == 1


def test_small_upserts_are_compacted_and_never_shuffle_the_snapshot(
    spark, rows, folder
):
    table = UpsertTable(
        spark,
        str(folder),
        VERSIONED_SCHEMA,
        ["id"],
        greatest_by("time", "value"),
        compact_every=1000,
    )
    table.upsert(
        spark.range(1000).selectExpr("string(id) AS id", "0 AS time", "'old' AS value")
    )
    for time in range(1, 61):
        table.upsert(rows((str(time % 50), time, "new"), schema=VERSIONED_SCHEMA))

    current_df = table.current()
    assert {path.split("/")[-2] for path in current_df.inputFiles()} == {
        f"write_no={n}" for n in (0, 64, 65, 66, 67, 68)
    }
    assert re.findall(r"(\w+Join).*(Left\w+)", get_executed_plan(current_df)) == [
        ("BroadcastHashJoin", "LeftAnti"),
        ("BroadcastHashJoin", "LeftSemi"),
    ]
    assert [time for (time,) in rows_of(current_df, "time")] == [0] * 950 + list(
        range(11, 61)
    )


def test_compaction_preserves_deletes_and_is_ignored_if_uncommitted(
    spark, rows, folder
):
    table = KeyedTable(spark, str(folder), DATED_SCHEMA, ["id"], partition="date")
    for value in range(9):
        table.revise(
            table.current(),
            rows((f"key {value // 2}", value, (MONDAY, TUESDAY)[value % 2])),
        )
    assert rows_of(table.current()) == [("key 4", 8, MONDAY)]
    (folder / "generation=1/write_no=8/_SUCCESS").unlink()
    assert rows_of(table.current()) == [("key 4", 8, MONDAY)]


def test_upsert_changed_counts_inserts_and_updates_and_ignores_stale_rows(
    spark, rows, folder
):
    table = UpsertTable(
        spark, str(folder), VERSIONED_SCHEMA, ["id"], greatest_by("time", "value")
    )
    counts = [
        table.upsert_changed(rows(*batch, schema=VERSIONED_SCHEMA))[:2]
        for batch in (*BATCHES, BATCHES[0])
    ]
    assert counts == [(2, 0), (0, 1), (1, 1), (0, 0)]
    assert rows_of(table.current()) == [
        (None, 1, "y"),
        ("a", 3, None),
        ("b", 1, "only"),
    ]
