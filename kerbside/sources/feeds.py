"""Definitions and record schemas for the three feeds.

Schemas are explicit rather than inferred, so a field missing from every file is null instead of an error,
and files are read only once.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _record_schema(*texts: str, **typed_fields: DataType) -> StructType:
    field_types = {**dict.fromkeys(texts, StringType()), **typed_fields}
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def json_name(column: str) -> str:
    """Convert a snake_case column name to the camelCase field name used by the feed service."""
    first, *rest = column.split("_")
    return first + "".join(word.capitalize() for word in rest)


def _with_json_names(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return _record_schema(
            **{
                json_name(field.name): _with_json_names(field.dataType)
                for field in data_type
            }
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_json_names(data_type.elementType))
    return data_type


@dataclass(frozen=True)
class Feed:
    """A feed's folder name, input table, record schema and record key."""

    name: str
    table: str
    schema: StructType
    record_key: str

    @property
    def json_schema(self) -> StructType:
        return _with_json_names(self.schema)


_TEXT = StringType()

ARRIVALS = Feed(
    name="arrivals",
    table="arrival_feed",
    schema=_record_schema(
        id=_TEXT,
        naptan_id=_TEXT,
        time_to_station=LongType(),
        vehicle_id=_TEXT,
        line_id=_TEXT,
        line_name=_TEXT,
        mode_name=_TEXT,
        station_name=_TEXT,
        platform_name=_TEXT,
        direction=_TEXT,
        expected_arrival=_TEXT,
    ),
    record_key="id",
)

BIKES = Feed(
    name="bikepoint",
    table="bike_feed",
    schema=_record_schema(
        "id",
        "common_name",
        additional_properties=ArrayType(_record_schema("key", "value", "modified")),
    ),
    record_key="id",
)

_LINE_STATUS = _record_schema(
    "line_id",
    "status_severity_description",
    "reason",
    validity_periods=ArrayType(_record_schema("from_date", "to_date")),
)

STATUS = Feed(
    name="tubestatus",
    table="status_feed",
    schema=_record_schema("name", "mode_name", line_statuses=ArrayType(_LINE_STATUS)),
    record_key="name",
)

FEEDS = (ARRIVALS, BIKES, STATUS)
