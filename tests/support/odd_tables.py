"""Small synthetic input tables with many ties, nulls, duplicates and malformed values.

Low-cardinality ids and timestamps force key collisions. Timestamps cluster around error-prone boundaries:
a daylight saving transition, midnight, and the jobs' default cutoffs.
"""

import random
from datetime import datetime, timedelta

from kerbside.analytics.network import HUB_STATION_ID
from tests.support.rows import (
    attributes,
    dock,
    line,
    notice,
    payload,
    prediction,
    raw_file,
    response,
)

_ANCHOR_TIMESTAMPS = (
    datetime(2026, 3, 29, 2),
    datetime(2026, 3, 30, 8),
    datetime(2026, 3, 31),
    datetime(2026, 3, 31, 8, 15),
)
_INVALID_TIMESTAMPS = (
    None,
    "",
    "soon",
    "2026-02-30T10:00:00Z",
    "2026-03-31",
    "2026-03-31 08:00:00",
    "2026-03-31T25:00:00Z",
)
_EXTREME_TIMESTAMPS = (
    "0001-01-01T00:00:00",
    "1969-12-31T23:59:59.5Z",
    "2001-01-01T00:00:00",
    "2147-12-31T23:59:59Z",
    "2148-01-01T00:00:00Z",
    "9999-12-29T00:00:00Z",
)
_BAD_COUNTS = (
    None,
    ...,
    "",
    "n/a",
    "1.0",
    "1e1",
    "-1",
    "2147483647",
    "2147483648",
    "+ 1",
)
_STOPS = (
    HUB_STATION_ID,
    HUB_STATION_ID,
    HUB_STATION_ID,
    "S1",
    "S2",
    "s2",
    "S 3+",
    "Ś4",
)
_STATUSES = ("Minor Delays", "Minor Delays", "Suspended", "Part Closure", "", None)
_REASONS = (
    "Delays due to a signal failure at Elm Row.",
    "No service\nbecause of a signal failure || Élan Café is closed",
    "DELAYS due to a faulty train; no trains at Ødegård.",
    "",
    None,
)
_MALFORMED_PAYLOADS = (
    "",
    " \n",
    "[]",
    "[ ]",
    "{}",
    "null",
    "7",
    '"text"',
    "<html>Bad Gateway</html>",
    '[{"id": "cut"}, {"id": "of',
    '[{"id": "a"}] trailing',
    '{"id": "a"}, {"id": "b"}',
    '[{"id": "a"}][{"id": "b"}]',
    "[{'id': 'quoted'}]",
)


class _EdgeCaseGenerator(random.Random):
    def sometimes(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.12 else default

    def poll_time(self) -> datetime:
        return self.choice(_ANCHOR_TIMESTAMPS) + timedelta(
            minutes=15 * self.randint(-3, 3), seconds=self.choice([0, 0, 7, 300])
        )

    def spelling(self, timestamp: datetime) -> str:
        offset = self.choice([0, 0, 0, 60, -330])
        tz_suffix = {60: "+01:00", -330: "-05:30"}.get(offset) or self.choice(
            ["Z", "Z", "", "+00:00"]
        )
        return f"{(timestamp + timedelta(minutes=offset)).isoformat()}{self.sometimes('', '.5', '.1234567')}{tz_suffix}"

    def prediction(self, landed_at: datetime) -> dict:
        horizon_seconds = self.choice(
            [0, 60, 120, 121, 300, 600, 900, 1200, 1201, 1800, 3599, 3600]
        )
        expected_arrival = self.spelling(
            landed_at + timedelta(seconds=self.sometimes(horizon_seconds, -60, -90_000))
        )
        line_id = self.choice(["1", "1", "red", "blue"])
        return prediction(
            self.sometimes(
                f"{landed_at:%d%H}-{self.randrange(45)}", None, "", "reused", "1||S1"
            ),
            self.sometimes(
                expected_arrival, *_INVALID_TIMESTAMPS, *_EXTREME_TIMESTAMPS
            ),
            landed_at,
            naptan_id=self.sometimes(self.choice(_STOPS), None, ""),
            time_to_station=self.sometimes(horizon_seconds, None, -5, 2**40),
            vehicle_id=self.sometimes(self.choice(["V1", "V1", "V2"]), None, "", "S1"),
            line_id=self.sometimes(line_id, None, ""),
            line_name=self.sometimes(line_id, None, "Renamed"),
            mode_name=self.sometimes(
                "tube" if line_id.isalpha() else "bus", None, "Tube"
            ),
            station_name=self.sometimes(
                "Elm Row", None, "elm row ", "Ｅlm", "\U0001d404lm"
            ),
            platform_name=self.sometimes("A", None, "null", "  "),
            direction=self.sometimes("outbound", None, "", "inbound"),
        )

    def dock(self, landed_at: datetime) -> dict:
        reported_at = landed_at.replace(second=0) - timedelta(
            minutes=self.choice([0, 5, 15, 180])
        )
        modified = self.sometimes(
            self.spelling(reported_at), *_INVALID_TIMESTAMPS, *_EXTREME_TIMESTAMPS
        )
        docks = self.sometimes(10, 0, 12)
        bikes = self.sometimes(self.choice([0, 0, docks // 2, docks, docks]), -2)
        values = [
            "007",
            self.sometimes(bikes, f" {bikes} "),
            docks - bikes,
            self.sometimes(docks, f"+0{docks}"),
            0,
            1,
        ]
        corrupt_index = self.randrange(len(values))
        values[corrupt_index] = self.sometimes(values[corrupt_index], *_BAD_COUNTS)
        base_properties = attributes(values, modified)
        properties = self.sometimes(
            base_properties,
            None,
            [],
            [None],
            [None, *base_properties],
            base_properties[:3],
            base_properties[3:],
            base_properties + attributes([..., 9, 1, ..., None, ...], modified),
            base_properties
            + attributes(["007", 1, 1, 2, 1, 0], self.spelling(reported_at)),
            base_properties + attributes([..., 1, ..., ..., ..., ...], None),
            [{**item, "key": item["key"].lower()} for item in base_properties],
            [{"key": None, "value": "1", "modified": modified}, *base_properties],
        )
        station_id = self.sometimes(
            self.choice(["D1", "D1", "D2", "d2", "D3", "D4"]), None, ""
        )
        return dock(
            station_id,
            self.sometimes("Quay", None, "Quay (new)", ""),
            properties,
            landed_at,
        )

    def period(self, landed_at: datetime) -> tuple | None:
        start = landed_at.replace(minute=0, second=0) + timedelta(
            minutes=self.choice([-60, -30, 0])
        )
        end = self.spelling(
            start
            + timedelta(
                minutes=self.choice([-30, 0, 30, 30, 60, 90, self.sometimes(120, 1500)])
            )
        )
        edge_case_ends = (
            *_INVALID_TIMESTAMPS,
            "9999-12-31T23:59:59Z",
            "9999-12-31T23:59:59Z",
        )
        bounds = self.sometimes(
            self.spelling(start), *_INVALID_TIMESTAMPS
        ), self.sometimes(end, *edge_case_ends)
        return self.sometimes(bounds, None)

    def line(self, landed_at: datetime) -> dict:
        line_id = self.choice(["red", "red", "blue", "green"])
        notices = [
            notice(
                self.sometimes(line_id, None, ""),
                self.choice(_STATUSES),
                self.choice(_REASONS),
                *(self.period(landed_at) for _ in range(self.choice([0, 1, 1, 2]))),
            )
            for _ in range(self.choice([1, 1, 2]))
        ]
        undated = [{**notices[0], "validity_periods": None}]
        statuses = self.sometimes(
            notices,
            None,
            [],
            [None, *notices],
            undated,
            [notice(None, "Good Service", None)],
        )
        line_name = self.sometimes(line_id.title(), None, "Renamed")
        return line(
            line_name, statuses, landed_at, self.sometimes("tube", None, "TUBE")
        )

    def feed(self, row_factory, count: int) -> list[dict]:
        rows = [row_factory(self.poll_time()) for _ in range(count)]
        duplicates = self.sample(rows, count // 20)
        delay = timedelta(minutes=15.01)
        late_rows = [
            {**row, "landed_at": row["landed_at"] + delay}
            for row in self.sample(rows, count // 10)
        ]
        return self.sample(
            rows + duplicates + late_rows, len(rows + duplicates + late_rows)
        )

    def poll(self) -> tuple[str, str | None, datetime, str]:
        feed, stop_id, row_factory = self.choice(
            [
                ("arrivals", self.choice(_STOPS), self.prediction),
                ("arrivals", HUB_STATION_ID, self.prediction),
                ("bikepoint", None, self.dock),
                ("tubestatus", None, self.line),
            ]
        )
        polled_at = self.poll_time()
        extra_fields = self.choice(
            [
                {},
                {"zone": 1},
                {"zone": "1", "extra": {"tags": [[{"on": True}], 2.5, None]}},
            ]
        )
        records = [
            {**row_factory(polled_at), **extra_fields}
            for _ in range(self.randint(1, 5))
        ]
        text = payload(self.sometimes(records, records[0]), self.choice([None, 4]))
        return (
            feed,
            stop_id,
            polled_at,
            self.choice(_MALFORMED_PAYLOADS) if self.random() < 0.25 else text,
        )

    def raw_files(self, count: int) -> list[dict]:
        files = {}
        for feed, stop_id, landed_at, text in (self.poll() for _ in range(count)):
            path = raw_file(
                feed, landed_at, text, self.sometimes(stop_id, None, "S1", "a/b")
            )["file_path"]
            path = self.sometimes(
                path,
                f"{path}.tmp",
                path.replace("202603", "202613"),
                path.replace(".json", ".JSON"),
            )
            files[path] = self.sometimes(
                text, "[1, 2]", '[{"id": "a"}, null]', '[[{"id": "a"}]]'
            )
        return [{"file_path": path, "file_text": text} for path, text in files.items()]

    def responses(self, count: int) -> list[dict]:
        rows = []
        for response_id in self.sample(range(3 * count), count):
            feed, stop_id, polled_at, text = self.poll()
            status = self.choice([200, 200, 200, 200, 429, 503, None])
            body = self.sometimes(text, None)
            rows.append(
                response(
                    response_id,
                    feed,
                    polled_at,
                    body,
                    self.sometimes(stop_id, None),
                    status,
                )
            )
        return rows


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    disconnected_calls = [
        prediction(
            f"far-{n}",
            _ANCHOR_TIMESTAMPS[0],
            naptan_id=f"I{n}",
            line_id="ferry" if n else None,
        )
        for n in range(3)
    ]
    return {
        "arrival_feed": generator.feed(generator.prediction, 1200) + disconnected_calls,
        "bike_feed": generator.feed(generator.dock, 700),
        "status_feed": generator.feed(generator.line, 300),
        "raw_files": generator.raw_files(200),
        "poll_responses": generator.responses(300),
    }
