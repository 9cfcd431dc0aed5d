"""Input row builders. All names, notices and malformed payloads used in the tests are synthetic."""

import json
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from kerbside.cleaning.bikes import ATTRIBUTES
from kerbside.sources.feeds import FEEDS, json_name
from kerbside.sources.tables import record_schema
from kerbside.star.registry import TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
}

SCHEMAS = {
    **{feed.table: to_arrow_schema(record_schema(feed)) for feed in FEEDS},
    **{
        f"old_{feed}_{table.name}": pa.schema(
            {"id": pa.string()}
            | {
                name: _ARROW_TYPES[data_type]
                for name, data_type in table.columns.items()
            }
        )
        for feed, table in TABLES
    },
    "raw_files": pa.schema({"file_path": pa.string(), "file_text": pa.string()}),
    "poll_responses": pa.schema(
        {
            "response_id": pa.int64(),
            "feed": pa.string(),
            "stop_id": pa.string(),
            "polled_at": pa.timestamp("us"),
            "http_status": pa.int32(),
            "payload": pa.string(),
        }
    ),
}

NOON = datetime(2026, 3, 25, 12)


def minutes(count: float) -> datetime:
    """Return the timestamp ``count`` minutes after ``NOON``."""
    return NOON + timedelta(minutes=count)


def format_timestamp(timestamp: datetime | str | None) -> str | None:
    return f"{timestamp.isoformat()}Z" if isinstance(timestamp, datetime) else timestamp


def prediction(
    call_id: str | None,
    expected_at: datetime | str | None,
    landed_at: datetime = NOON,
    **overrides,
) -> dict:
    defaults = {
        "naptan_id": "S1",
        "time_to_station": 600,
        "vehicle_id": "V1",
        "line_id": "25",
        "line_name": "25",
        "mode_name": "bus",
        "station_name": "Stop A",
        "platform_name": "A",
        "direction": "outbound",
    }
    return {
        "id": call_id,
        **defaults,
        "expected_arrival": format_timestamp(expected_at),
        "landed_at": landed_at,
        **overrides,
    }


def attributes(values: Sequence, modified: datetime | str | None) -> list[dict]:
    """Build the terminal, bikes, empty docks, docks, standard bikes and e-bikes attributes. ``...`` omits a key."""
    return [
        {
            "key": key,
            "value": None if value is None else str(value),
            "modified": format_timestamp(modified),
        }
        for key, value in zip(ATTRIBUTES, values, strict=True)
        if value is not ...
    ]


def dock(
    station_id: str | None,
    name: str | None,
    properties: list | None,
    landed_at: datetime = NOON,
) -> dict:
    return {
        "id": station_id,
        "common_name": name,
        "additional_properties": properties,
        "landed_at": landed_at,
    }


def notice(
    line_id: str | None, status: str | None, reason: str | None, *periods: tuple | None
) -> dict:
    validity_periods = [
        period
        and {
            "from_date": format_timestamp(period[0]),
            "to_date": format_timestamp(period[1]),
        }
        for period in periods
    ]
    return {
        "line_id": line_id,
        "status_severity_description": status,
        "reason": reason,
        "validity_periods": validity_periods,
    }


def line(
    name: str | None,
    notices: list | None,
    landed_at: datetime = NOON,
    mode: str | None = "tube",
) -> dict:
    return {
        "name": name,
        "mode_name": mode,
        "line_statuses": notices,
        "landed_at": landed_at,
    }


def _to_api_format(value):
    if isinstance(value, dict):
        return {
            json_name(name): _to_api_format(item)
            for name, item in value.items()
            if name != "landed_at"
        }
    return (
        [_to_api_format(item) for item in value] if isinstance(value, list) else value
    )


def payload(records: list | dict, indent: int | None = 4) -> str:
    """Serialize feed rows to JSON in the API's response format."""
    return json.dumps(_to_api_format(records), indent=indent)


def raw_file(
    feed: str,
    landed_at: datetime,
    content: list | dict | str,
    stop_id: str | None = None,
) -> dict:
    path = "/".join(
        filter(None, ["raw", feed, stop_id, f"{feed}_{landed_at:%Y%m%d_%H%M%S}.json"])
    )
    return {
        "file_path": path,
        "file_text": content if isinstance(content, str) else payload(content),
    }


def response(
    response_id: int,
    feed: str,
    polled_at: datetime,
    body: list | str | None,
    stop_id: str | None = None,
    status: int | None = 200,
) -> dict:
    text = payload(body, indent=None) if isinstance(body, list) else body
    return dict(
        zip(
            SCHEMAS["poll_responses"].names,
            (response_id, feed, stop_id, polled_at, status, text),
            strict=True,
        )
    )


def create_input_df(
    spark: SparkSession, table_name: str, rows: list[dict]
) -> DataFrame:
    schema = SCHEMAS[table_name]
    spark_schema = from_arrow_schema(schema, prefer_timestamp_ntz=True)
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema), spark_schema)


def write_tables(
    data_dir: Path, tables: Mapping[str, list[dict]], part: int = 0
) -> str:
    """Write one Parquet part file per input table. Tables missing from ``tables`` get a file with no rows."""
    for name, schema in SCHEMAS.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            data_dir / f"{name}.parquet/{part}.parquet",
        )
    return str(data_dir)


def write_raw_files(lake: Path, files: Sequence[dict]) -> str:
    for file in files:
        path = lake / file["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(file["file_text"], encoding="utf-8")
    return str(lake)
