"""Timestamp parsing and UTC arithmetic.

Every timestamp in the library is a ``timestamp_ntz`` in UTC. Spark's ``date_trunc``, ``date_format`` and
``timestampdiff`` convert such values through the session time zone, which shifts them around DST
transitions; the functions here do not. String arguments are column names.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

QUARTER_HOUR = 900
HOUR = 3600
DAY = 86400

# The last year whose yyyyMMddHH keys fit a 32-bit integer.
MAX_HOUR_KEY_YEAR = 2147

_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a naive UTC ``datetime`` to a ``timestamp_ntz`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def _timestamp_ltz_sql(text: str) -> str:
    with_zone = f"if(endswith({text}, 'Z') OR substring({text}, -6, 1) IN ('+', '-'), {text}, {text} || 'Z')"
    return f"CASE WHEN {text} RLIKE r'{_TIMESTAMP_PATTERN}' THEN try_cast({with_zone} AS TIMESTAMP_LTZ) END"


def parse_timestamp(text: str) -> Column:
    """Parse an ISO 8601 string as a UTC timestamp, assuming UTC if it has no offset. Return null if invalid."""
    return F.expr(
        f"timestampadd(MICROSECOND, unix_micros({_timestamp_ltz_sql(text)}), {_EPOCH})"
    )


def parse_epoch_seconds(text: str) -> Column:
    """Parse like ``parse_timestamp``, but return whole epoch seconds."""
    return F.expr(f"unix_seconds({_timestamp_ltz_sql(text)})")


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC timestamp."""
    return F.timestamp_add("SECOND", seconds, F.expr(_EPOCH))


def to_epoch_seconds(timestamp: str) -> Column:
    """Convert a timestamp to epoch seconds, dropping fractional seconds."""
    midnight = f"CAST(date({timestamp}) AS TIMESTAMP_NTZ)"
    return F.expr(
        f"unix_date(date({timestamp})) * {DAY}L + CAST({timestamp} - {midnight} AS BIGINT)"
    )


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds from ``start`` to ``end``, including fractional seconds."""
    return (F.col(end) - F.col(start)).cast("decimal(20,6)").cast("double")


def period_index(seconds: Column | str, period_seconds: int) -> Column:
    """Map epoch seconds to the index of their time bucket of ``period_seconds``, counted from the epoch."""
    return F.floor(_to_column(seconds) / period_seconds)


def period_start(timestamp: str, period_seconds: int) -> Column:
    """Truncate a timestamp to the start of its time bucket of ``period_seconds``."""
    return from_epoch_seconds(
        period_index(to_epoch_seconds(timestamp), period_seconds) * period_seconds
    )


def epoch_seconds_to_date(seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(period_index(seconds, DAY).cast("int"))


def hour_key(seconds: str) -> Column:
    """Convert epoch seconds to an integer yyyyMMddHH key in UTC. Return null after ``MAX_HOUR_KEY_YEAR``."""
    day = f"date_from_unix_date(int(floor({seconds} / {DAY})))"
    hour = f"int(pmod({seconds}, {DAY}) DIV {HOUR})"
    key = f"year({day}) * 1000000 + month({day}) * 10000 + day({day}) * 100 + {hour}"
    return F.expr(f"CASE WHEN year({day}) <= {MAX_HOUR_KEY_YEAR} THEN {key} END")


def is_weekend(timestamp: Column | str) -> Column:
    return F.weekday(timestamp) >= 5
