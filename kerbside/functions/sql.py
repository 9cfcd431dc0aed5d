"""DuckDB equivalents of the column functions.

Each package has a ``sql`` module with reference implementations in plain SQL, written for clarity rather than
for scale. The tests compare the Spark jobs against these queries.
"""

_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?"
)


def parse_timestamp(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, '{_TIMESTAMP_PATTERN}') THEN
        TRY_CAST(regexp_extract({text}, '^.{{19}}(\.\d{{1,6}})?') AS TIMESTAMP) - to_minutes(
            CASE {text}[-6] WHEN '+' THEN 1 WHEN '-' THEN -1 ELSE 0 END
            * coalesce(60 * TRY_CAST({text}[-5:-4] AS INT) + TRY_CAST({text}[-2:] AS INT), 0))
        END"""


def parse_truncated_timestamp(text: str) -> str:
    return f"date_trunc('second', {parse_timestamp(text)})"


def hour_key(timestamp: str) -> str:
    return f"TRY_CAST(strftime({timestamp}, '%Y%m%d%H') AS INT)"


def quarter_hour(timestamp: str) -> str:
    return f"time_bucket(INTERVAL 15 MINUTE, {timestamp})"


def content_hash(columns: str) -> str:
    return f"sha256(concat_ws('||', {columns}))"


def json_kind(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN json_type({text}) END"
