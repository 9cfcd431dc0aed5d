"""Tests for the star schema tables, using small inputs with hand-computed expected results."""

from datetime import date
from hashlib import sha256

from kerbside.audits.arrivals import find_hash_collisions
from kerbside.audits.bikes import get_rejected_readings
from kerbside.cleaning.bikes import valid_readings
from kerbside.frames import create_local_df
from kerbside.star import arrivals, bikes, status
from tests.support.compare import rows_of
from tests.support.example_feeds import DOCKS, LINES, PREDICTIONS
from tests.support.rows import (
    NOON,
    attributes,
    dock,
    create_input_df,
    minutes,
    prediction,
)

DAY = date(2026, 3, 25)


def digest(*values) -> str:
    return sha256(
        "||".join(str(value) for value in values if value is not None).encode()
    ).hexdigest()


def with_ids(*rows: tuple) -> list[tuple]:
    return [(*row, digest(*row)) for row in rows]


def build(spark, star, rows) -> dict[str, list[tuple]]:
    cleaned_df = star.clean(create_input_df(spark, star.feed.table, rows))
    return {table.name: rows_of(table.build(cleaned_df)) for table in star.tables}


def test_bike_star_schema(spark):
    assert build(spark, bikes.STAR, DOCKS) == {
        "dim_station": with_ids(("BP_1", "River St (new)"), ("BP_7", "G")),
        "dim_time": with_ids(
            (DAY, 2026032517, 2026, 3, 25, 17), (DAY, 2026032518, 2026, 3, 25, 18)
        ),
        "fact_bike": with_ids(
            ("BP_1", 6, 9, 15, 4, 2, 2026032518),
            ("BP_1", 8, 7, 15, 5, 3, 2026032517),
            ("BP_7", -2, 17, 15, 0, 0, 2026032517),
        ),
    }


def test_arrival_star_schema(spark):
    assert build(spark, arrivals.STAR, PREDICTIONS) == {
        "dim_vehicle": with_ids(("V1",), ("V2",), ("V3",)),
        "dim_line": with_ids(("25", "25", "bus")),
        "dim_station": with_ids(("S1", "Stop A"), ("S2", "Stop A")),
        "dim_time": with_ids(
            (2026032517, 2026, 3, 25, 17, DAY), (2026032518, 2026, 3, 25, 18, DAY)
        ),
        "fact_arrival": with_ids(
            ("a1", "S1", "V1", 2760, "25", 2026032518),
            ("a2", "S1", "V2", 1200, "25", 2026032517),
            ("a3", "S1", None, 3900, "25", 2026032518),
            ("a4", "S1", "V1", 900, "25", None),
            ("a5", "S2", "V3", 60, "25", 2026032517),
        ),
    }


def test_status_star_schema(spark):
    tables = build(spark, status.STAR, LINES)
    facts = [
        ("red", "Minor Delays", "signal", 2026032516, 2026032519),
        ("red", "Part Closure", "works", 2026032800, 2026033001),
        ("ring", "Special Service", None, 2026032517, None),
    ]
    assert tables["fact_status"] == with_ids(
        *((*fact, digest(fact[0], *fact[3:], fact[1])) for fact in facts)
    )
    assert tables["dim_line"] == with_ids(
        ("red", "Red", "tube"), ("ring", "Ring", "tube")
    )
    assert [row[0] for row in tables["dim_time"]] == [
        2026032516,
        2026032517,
        2026032519,
        2026032800,
        2026033001,
    ]


def test_rejected_readings_report_the_first_failed_rule(spark):
    overflow_row = dock(
        "BP_9", "Overflow", attributes([9, 2**31 - 1, 2**31 - 1, 0, 0, 0], NOON)
    )
    null_name_row = dock("BP_0", None, attributes([0, "n/a", 1, 2, 1, 0], NOON))
    rejected_df = get_rejected_readings(
        create_input_df(spark, "bike_feed", [*DOCKS, overflow_row, null_name_row])
    )
    assert rows_of(rejected_df, "station_id", "broken_rule", "raw_values.bikes") == [
        ("BP_0", "no_identity", "n/a"),
        ("BP_2", "unbalanced", "10"),
        ("BP_3", "missing_value", "10"),
        ("BP_4", "not_integer", "n/a"),
        ("BP_6", "negative", "20"),
        ("BP_8", "missing_value", None),
        ("BP_8", "missing_value", "1"),
        ("BP_9", "unbalanced", "2147483647"),
    ]


def test_partial_rows_of_a_reading_are_merged_using_string_comparison(spark):
    rows = [
        dock("D1", "Quay", attributes(["01", 10, 1, ..., ..., ...], NOON), minutes(0)),
        dock("D1", "Quay", attributes([..., 9, ..., 10, 9, 0], NOON), minutes(15)),
    ]
    valid_df = valid_readings(create_input_df(spark, "bike_feed", rows))
    assert rows_of(
        valid_df, "terminal_name", "bikes", "total_docks", "last_landed_at"
    ) == [("01", 9, 10, minutes(15))]


def test_facts_with_the_same_id_have_the_same_partition_date(spark):
    colliding_rows = [
        ("a", "S1", "V1", 60, None, 2026032517),
        ("a", "S1", "V1", 60, "2026032517", None),
    ]
    facts_df = arrivals.FACT.identified(
        create_local_df(spark, arrivals.FACT.ddl, colliding_rows)
    )
    assert (
        rows_of(facts_df.select("id", arrivals.FACT.storage_date()))
        == [(digest(*colliding_rows[0]), DAY)] * 2
    )


def test_delimiter_in_a_value_can_cause_hash_collision_with_a_complete_row(spark):
    complete = prediction("a", NOON)
    colliding = prediction("a||S1", NOON, naptan_id=None)
    collisions_df = find_hash_collisions(
        create_input_df(
            spark,
            "arrival_feed",
            [complete, complete, colliding, prediction("b", NOON)],
        )
    )
    assert rows_of(collisions_df, "joined_text", "variants", "feed_rows") == [
        ("a||S1||V1||600||25||2026032512", 2, 3)
    ]
