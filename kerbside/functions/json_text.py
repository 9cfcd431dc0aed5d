"""Strict parsing of complete JSON documents.

``from_json`` stops after the first value and ignores trailing content. To validate the entire string in the
same pass, it is parsed as the first element of an array whose second element is a sentinel: the hash of the
input. The sentinel appears in the expected position only if the input was exactly one complete JSON value.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_SENTINEL_FIELD = "_seal"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _value_if(value: Column, condition: Callable[[Column], Column]) -> Column:
    """Return ``value`` if it satisfies ``condition``, otherwise null, evaluating ``value`` only once."""
    return F.get(F.filter(F.array(value), condition), 0)


def _parse_array_elements(
    text: Column,
    element_type: DataType,
    sentinel_template: str,
    get_sentinel: Callable[[Column], Column],
) -> Column:
    """Parse a JSON array, treating a single object as a one-element array. Return null for any other input."""
    is_single_object = text.rlike(rf"^{_WHITESPACE_PATTERN}\{{")
    array_json = F.when(
        is_single_object, F.concat(F.lit("["), text, F.lit("]"))
    ).otherwise(text)
    sentinel = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(
        F.lit("["), array_json, F.format_string(f",[{sentinel_template}]]", sentinel)
    )

    def is_fully_parsed(parsed: Column) -> Column:
        sentinel_matches = (F.size(parsed) == 2) & (
            get_sentinel(F.get(F.get(parsed, 1), 0)) == sentinel
        )
        return sentinel_matches & (~is_single_object | (F.size(F.get(parsed, 0)) == 1))

    parsed = F.from_json(
        wrapped_json, ArrayType(ArrayType(element_type)), _STRICT_JSON_OPTIONS
    )
    return F.get(_value_if(parsed, is_fully_parsed), 0)


def parse_records(text: Column, schema: StructType | None = None) -> Column:
    """Parse exactly one JSON object or array of objects into records. Return null for any other input.

    Each record has the fields of ``schema``, which should be selected by name. Without a schema, parsing is
    faster but the records can only be counted.
    """
    record_schema = StructType(
        [*(schema or []), StructField(_SENTINEL_FIELD, StringType())]
    )
    records = _parse_array_elements(
        text,
        record_schema,
        f'{{"{_SENTINEL_FIELD}":"%s"}}',
        lambda x: x[_SENTINEL_FIELD],
    )
    return _value_if(records, lambda arr: F.forall(arr, lambda x: x.isNotNull()))


def is_object(value: Column) -> Column:
    """Check whether a variant is a JSON object."""
    return F.to_json(value).startswith("{")


def filter_json_objects(text: Column) -> Column:
    """Remove non-object elements from a JSON array string."""
    return F.to_json(
        F.filter(F.try_parse_json(text).try_cast("array<variant>"), is_object)
    )


def parse_document(text: Column) -> Column:
    """Parse exactly one complete JSON value into a variant. Return null for any other input."""
    sentinel = F.xxhash64(text).cast("string")
    parsed = F.try_parse_json(F.format_string('[%s,"%s"]', text, sentinel)).try_cast(
        "array<variant>"
    )
    return F.get(
        _value_if(
            parsed,
            lambda arr: (F.size(arr) == 2) & (F.get(arr, 1).cast("string") == sentinel),
        ),
        0,
    )


def count_entries(text: Column) -> Column:
    """Count the entries in a JSON document: an array's length, 1 for an object, and 0 for ``{}`` and ``null``.

    Return null unless the entire string is one of these.
    """
    is_empty = text.rlike(
        rf"^{_WHITESPACE_PATTERN}(?:null|\{{{_WHITESPACE_PATTERN}\}}){_WHITESPACE_PATTERN}\z"
    )
    # Try records first: the parser can skip their contents, whereas elements of arbitrary type must be copied.
    elements = _parse_array_elements(text, StringType(), '"%s"', lambda x: x)
    count = F.coalesce(F.array_size(parse_records(text)), F.array_size(elements))
    return F.when(is_empty, 0).otherwise(count).cast("long")


def is_blank(text: Column) -> Column:
    """Check whether a string is empty or contains only JSON whitespace."""
    return text.rlike(rf"^{_WHITESPACE_PATTERN}\z")
