from datetime import date, datetime
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbside.frames import create_local_df
from kerbside.functions import times
from kerbside.functions.hashing import content_hash, strict_hash
from kerbside.functions.json_text import count_entries, parse_records
from kerbside.functions.text import parse_int, extract_words


@pytest.fixture
def assert_maps(spark):
    """Provide a function that checks an expression on column ``x`` against a mapping of inputs to expected results."""

    def assert_mapping(expression, expected, data_type="string", session=spark):
        input_df = create_local_df(
            session, f"x {data_type}", [(value,) for value in expected]
        )
        assert dict(input_df.select("x", expression).collect()) == expected

    return assert_mapping


@pytest.mark.parametrize(
    "zone", ["UTC", "Europe/Berlin", "Asia/Kathmandu", "America/St_Johns"]
)
def test_timestamps_parse_as_utc_in_any_session_time_zone(spark, assert_maps, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    expected = {
        "2026-03-29T02:30:00": datetime(2026, 3, 29, 2, 30),
        "2026-03-29T02:30:00Z": datetime(2026, 3, 29, 2, 30),
        "2026-10-25T02:30:00.25+01:00": datetime(2026, 10, 25, 1, 30, 0, 250_000),
        "2026-03-31T23:00:00-05:30": datetime(2026, 4, 1, 4, 30),
        "2026-03-31T00:00:00.1234567Z": datetime(2026, 3, 31, 0, 0, 0, 123_456),
    }
    assert_maps(times.parse_timestamp("x"), expected, session=session)


def test_invalid_or_partial_timestamps_parse_to_null(assert_maps):
    invalid_inputs = [
        None,
        "",
        "now",
        "2026",
        "2026-03-31",
        "2026-03-31 08:00:00",
        "2026-02-30T08:00:00Z",
        "2026-03-31T24:00:00Z",
        "2026-03-31T08:00:60Z",
        "2026-03-31T08:00:00CET",
        " 2026-03-31T08:00:00Z",
        "2026-03-31T08:00:00Z\n",
    ]
    assert_maps(times.parse_timestamp("x"), dict.fromkeys(invalid_inputs))
    assert_maps(times.parse_epoch_seconds("x"), dict.fromkeys(invalid_inputs))


def test_epoch_seconds_are_floored_before_and_after_1970(assert_maps):
    assert_maps(
        times.parse_epoch_seconds("x"),
        {"1969-12-31T23:59:59.5Z": -1, "1970-01-01T00:00:01.9Z": 1},
    )
    expected = {
        datetime(1969, 12, 31, 23, 59, 59, 500_000): -1,
        datetime(1970, 1, 2, 0, 0, 1, 900_000): 86_401,
    }
    assert_maps(times.to_epoch_seconds("x"), expected, "timestamp_ntz")
    assert_maps(
        times.epoch_seconds_to_date("x"),
        {-1: date(1969, 12, 31), 0: date(1970, 1, 1)},
        "bigint",
    )


def test_period_start_ignores_session_time_zone_dst_gap(assert_maps):
    expected = {datetime(2026, 3, 29, 2, 44, 59): datetime(2026, 3, 29, 2, 30)}
    assert_maps(times.period_start("x", times.QUARTER_HOUR), expected, "timestamp_ntz")


def test_hour_key_returns_null_on_overflow(assert_maps):
    def epoch_seconds(*parts):
        return int((datetime(*parts) - datetime(1970, 1, 1)).total_seconds())

    expected = {
        epoch_seconds(2026, 3, 25, 17, 59, 59): 2026032517,
        epoch_seconds(1969, 12, 31, 23): 1969123123,
        epoch_seconds(2147, 12, 31, 23): 2147123123,
        epoch_seconds(2148, 1, 1): None,
        epoch_seconds(9999, 12, 31): None,
        None: None,
    }
    assert_maps(times.hour_key("x"), expected, "bigint")


def test_parse_int_returns_null_for_invalid_input(assert_maps):
    valid_cases = {
        "7": 7,
        " +007 ": 7,
        "-2147483648": -(2**31),
        "2147483647": 2**31 - 1,
    }
    invalid_inputs = [
        None,
        "",
        " ",
        "n/a",
        "1.0",
        "1e3",
        "1 2",
        "+",
        "2147483648",
        "9" * 40,
        "٣",
    ]
    assert_maps(parse_int("x"), {**valid_cases, **dict.fromkeys(invalid_inputs)})


def test_extract_words_matches_unicode_letter_sequences(assert_maps):
    assert_maps(
        extract_words("x", 4),
        {"ÉLAN's 24hour\nwork||day": ["élan", "hour", "work"], "": []},
    )


def test_content_hash_skips_nulls_and_strict_hash_does_not(spark):
    colliding_rows = [("x", None, "é"), ("x", "é", None), ("x||é", None, None)]
    df = create_local_df(spark, "a string, b string, c string", colliding_rows)
    content_hashes, strict_hashes = zip(
        *df.select(content_hash(*"abc"), strict_hash(*"abc")).collect(), strict=True
    )
    assert set(content_hashes) == {sha256("x||é".encode()).hexdigest()}
    assert len(set(strict_hashes)) == 3


def test_count_entries_requires_fully_valid_document(assert_maps):
    valid_cases = {
        "[]": 0,
        " { } ": 0,
        "null\n": 0,
        '{"a": null}': 1,
        '[{"a": 1}, {}]': 2,
        '[1, "x", null, [2]]': 4,
    }
    # Synthetic invalid documents.
    invalid_inputs = [
        None,
        "",
        "7",
        '"x"',
        "<html>",
        "[NaN]",
        "[1,]",
        '[{"a": 1}',
        '[{"a": 1}] x',
        "[1],[2]",
        '{"a": 1},{}',
    ]
    assert_maps(
        count_entries(F.col("x")), {**valid_cases, **dict.fromkeys(invalid_inputs)}
    )


def test_parse_records_applies_schema_and_ignores_extra_fields(assert_maps):
    expected_ids = {
        '[{"other": [1], "id": "caf\\u00e9"}, {}]': ["café", None],
        '\n{"id": "lone"}\n': ["lone"],
        '[{"id": "a", "_seal": "forged"}]': ["a"],
        '[{"id": "a"}, null]': None,
        '[{"id": "a"}, 3]': None,
        '[{"id": "a"}],[{"_seal": "forged"}]]': None,
    }
    assert_maps(
        parse_records(F.col("x"), StructType().add("id", "string"))["id"], expected_ids
    )
