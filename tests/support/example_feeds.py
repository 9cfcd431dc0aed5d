"""One afternoon of synthetic data for the three feeds, with one row for each star schema rule."""

from datetime import datetime
from itertools import groupby

from tests.support.rows import (
    attributes,
    dock,
    line,
    notice,
    prediction,
    raw_file,
    response,
)

EARLY = datetime(2026, 3, 25, 17, 10)
LATE = datetime(2026, 3, 25, 18, 10)

_REPORTED_AT = "2026-03-25T17:05:12.123Z"
_IGNORED_ATTRIBUTES = [{"key": "Installed", "value": "true", "modified": _REPORTED_AT}]
_SPLIT_READING_ATTRIBUTES = [
    *attributes([8, ..., 1, ..., 1, ...], _REPORTED_AT),
    *attributes([..., 1, ..., 2, ..., 0], "2026-03-25T17:06:00Z"),
]

DOCKS = [
    dock(
        "BP_1",
        "River Street",
        attributes(["001023", 10, 5, 15, 7, 3], _REPORTED_AT) + _IGNORED_ATTRIBUTES,
        EARLY,
    ),
    dock("BP_2", "Unbalanced", attributes([2, 10, 4, 15, 7, 3], _REPORTED_AT), EARLY),
    dock("BP_3", "Incomplete", attributes([3, 10, 5, 15, 7, ...], _REPORTED_AT), EARLY),
    dock(
        "BP_4", "Not a number", attributes([4, "n/a", 5, 15, 7, 3], _REPORTED_AT), EARLY
    ),
    dock("BP_5", "No attributes", [], EARLY),
    dock(
        "BP_6", "Negative docks", attributes([6, 20, -5, 15, 7, 3], _REPORTED_AT), EARLY
    ),
    dock("BP_7", "G", attributes([7, -2, 17, 15, 0, 0], _REPORTED_AT), EARLY),
    dock("BP_8", "Split report", _SPLIT_READING_ATTRIBUTES, EARLY),
    dock(
        "BP_1",
        "River Street",
        attributes(["001023", 8, 7, 15, 5, 3], "2026-03-25T17:40:00Z"),
        LATE,
    ),
    dock(
        "BP_1",
        "River St (new)",
        attributes(["001023", 6, 9, 15, 4, 2], "2026-03-25T18:02:00Z"),
        LATE,
    ),
]

PREDICTIONS = [
    prediction("a1", "2026-03-25T17:10:00Z", EARLY),
    prediction(
        "a2", "2026-03-25T17:20:00Z", EARLY, vehicle_id="V2", time_to_station=1200
    ),
    prediction(
        "a3", "2026-03-25T18:05:00Z", EARLY, vehicle_id=None, time_to_station=3900
    ),
    prediction("a1", "2026-03-25T18:01:00Z", LATE, time_to_station=2760),
    prediction("a4", None, LATE, time_to_station=900),
    prediction(
        "a5",
        "2026-03-25T17:01:00Z",
        EARLY,
        naptan_id="S2",
        vehicle_id="V3",
        time_to_station=60,
    ),
]

_SAME_HOUR_PERIODS = (
    ("2026-03-25T16:30:00Z", "2026-03-25T19:59:59Z"),
    ("2026-03-25T16:45:00Z", "2026-03-25T19:10:00Z"),
)

LINES = [
    line("Green", [notice(None, "Good Service", None)], EARLY),
    line("Red", [notice("red", "Minor Delays", "signal", *_SAME_HOUR_PERIODS)], EARLY),
    line(
        "Red",
        [
            notice(
                "red",
                "Part Closure",
                "works",
                ("2026-03-28T00:30:00Z", "2026-03-30T01:29:00Z"),
            )
        ],
        EARLY,
    ),
    line(
        "Ring",
        [
            notice(
                "ring",
                "Special Service",
                None,
                ("2026-03-25T17:00:00Z", "9999-12-31T23:59:59Z"),
            )
        ],
        EARLY,
    ),
    line(
        "Grey",
        [
            notice(
                None,
                "Severe Delays",
                "x",
                ("2026-03-25T17:00:00Z", "2026-03-25T18:00:00Z"),
            )
        ],
        EARLY,
    ),
    line("Black", [], EARLY),
]

# Expected row count of each star schema table.
STAR_ROW_COUNTS = {
    ("arrivals", "dim_vehicle"): 3,
    ("arrivals", "dim_line"): 1,
    ("arrivals", "dim_station"): 2,
    ("arrivals", "dim_time"): 2,
    ("arrivals", "fact_arrival"): 5,
    ("bikepoint", "dim_station"): 2,
    ("bikepoint", "dim_time"): 2,
    ("bikepoint", "fact_bike"): 3,
    ("tubestatus", "dim_line"): 2,
    ("tubestatus", "dim_time"): 5,
    ("tubestatus", "fact_status"): 3,
}

_POLLS = [
    (feed, landed_at, list(records), stop_id)
    for feed, rows in (
        ("bikepoint", DOCKS),
        ("arrivals", PREDICTIONS),
        ("tubestatus", LINES),
    )
    for (landed_at, stop_id), records in groupby(
        rows, lambda row: (row["landed_at"], row.get("naptan_id"))
    )
]
RAW_FILES = [raw_file(*poll) for poll in _POLLS]
RESPONSES = [response(response_id, *poll) for response_id, poll in enumerate(_POLLS)]
