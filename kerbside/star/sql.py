"""The star schema tables in plain SQL (DuckDB, where nulls sort last in either direction)."""

from kerbside.cleaning.sql import COUNTS_DESC_ORDER, PERIODS, VALID_READINGS
from kerbside.functions.sql import content_hash, hour_key, parse_timestamp


def _with_hash_id(columns: str, query: str) -> str:
    return f"SELECT {columns}, {content_hash(columns)} AS id FROM ({query})"


def _first_per_key(query: str, partition_by: str, order_by: str) -> str:
    return f"SELECT * FROM ({query}) QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) = 1"


def _time_dimension_sql(timestamps_sql: str) -> str:
    return f"""
        SELECT DISTINCT {hour_key("moment")} AS time_id, year(moment)::INT AS year, month(moment)::INT AS month,
               day(moment)::INT AS day, hour(moment)::INT AS hour, moment::DATE AS date
        FROM ({timestamps_sql}) AS moments (moment) WHERE year(moment) <= 2147
    """


ARRIVAL_FACT_COLUMNS = (
    "fact_arrival_id, station_id, vehicle_id, time_to_station, line_id, time_id"
)
LATEST_PREDICTION_FIRST = "landed_at DESC, station_id DESC, vehicle_id DESC, time_to_station DESC, line_id DESC, time_id DESC"

KEYED_PREDICTIONS = f"""
    SELECT id AS fact_arrival_id, naptan_id AS station_id, station_name, vehicle_id, time_to_station, line_id,
           line_name, mode_name AS mode, {hour_key(parse_timestamp("expected_arrival"))} AS time_id, landed_at
    FROM arrival_feed
"""

ARRIVAL_VEHICLES = _with_hash_id(
    "vehicle_id",
    "SELECT DISTINCT vehicle_id FROM arrival_feed WHERE vehicle_id NOT NULL",
)
ARRIVAL_LINES = _with_hash_id(
    "line_id, line_name, mode",
    _first_per_key(
        KEYED_PREDICTIONS, "line_id", "landed_at DESC, line_name DESC, mode DESC"
    ),
)
ARRIVAL_STOPS = _with_hash_id(
    "station_id, station_name",
    _first_per_key(
        KEYED_PREDICTIONS, "station_id", "landed_at DESC, station_name DESC"
    ),
)
ARRIVAL_HOURS = _with_hash_id(
    "time_id, year, month, day, hour, date",
    _time_dimension_sql(
        f"SELECT {parse_timestamp('expected_arrival')} FROM arrival_feed"
    ),
)
ARRIVAL_FACTS = _with_hash_id(
    ARRIVAL_FACT_COLUMNS,
    _first_per_key(KEYED_PREDICTIONS, "fact_arrival_id", LATEST_PREDICTION_FIRST),
)

BIKE_STATIONS = _with_hash_id(
    "station_id, station_name",
    _first_per_key(
        VALID_READINGS,
        "station_id",
        "observed_at DESC, last_landed_at DESC, station_name DESC",
    ),
)
BIKE_HOURS = _with_hash_id(
    "date, time_id, year, month, day, hour",
    _time_dimension_sql(f"SELECT observed_at FROM ({VALID_READINGS})"),
)
BIKE_FACTS = _with_hash_id(
    "station_id, bikes, empty_docks, total_docks, standard_bikes, ebikes, time_id",
    _first_per_key(
        f"SELECT *, {hour_key('observed_at')} AS time_id FROM ({VALID_READINGS})",
        "station_id, time_id",
        f"observed_at DESC, {COUNTS_DESC_ORDER}",
    ),
)

STATUS_FACT_COLUMNS = (
    "line_id, status, reason, start_time_id, end_time_id, fact_tube_status_id"
)

KEYED_PERIODS = f"""
    SELECT *, {content_hash("line_id, start_time_id, end_time_id, status")} AS fact_tube_status_id
    FROM (SELECT *, {hour_key("from_at")} AS start_time_id, {hour_key("to_at")} AS end_time_id FROM ({PERIODS}))
"""

STATUS_LINES = _with_hash_id(
    "line_id, line_name, mode",
    _first_per_key(PERIODS, "line_id", "landed_at DESC, line_name DESC, mode DESC"),
)
STATUS_HOURS = _with_hash_id(
    "time_id, year, month, day, hour, date",
    _time_dimension_sql(f"SELECT unnest([from_at, to_at]) FROM ({PERIODS})"),
)
STATUS_FACTS = _with_hash_id(
    STATUS_FACT_COLUMNS,
    _first_per_key(
        KEYED_PERIODS,
        "line_id, status, start_time_id, end_time_id",
        "landed_at DESC, reason DESC",
    ),
)

TABLES = {
    ("arrivals", "dim_vehicle"): ARRIVAL_VEHICLES,
    ("arrivals", "dim_line"): ARRIVAL_LINES,
    ("arrivals", "dim_station"): ARRIVAL_STOPS,
    ("arrivals", "dim_time"): ARRIVAL_HOURS,
    ("arrivals", "fact_arrival"): ARRIVAL_FACTS,
    ("bikepoint", "dim_station"): BIKE_STATIONS,
    ("bikepoint", "dim_time"): BIKE_HOURS,
    ("bikepoint", "fact_bike"): BIKE_FACTS,
    ("tubestatus", "dim_line"): STATUS_LINES,
    ("tubestatus", "dim_time"): STATUS_HOURS,
    ("tubestatus", "fact_status"): STATUS_FACTS,
}


def deduplicate_by_id(query: str, columns: str) -> str:
    """Return SQL that keeps one row per id: as in a load, the one that sorts highest by ``columns``."""
    return _first_per_key(
        query, "id", ", ".join(f"{name} DESC" for name in columns.split(", "))
    )


TABLE_NAMES = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, '{name}' AS table_name" for feed, name in TABLES
)

STAR_IDS = " UNION ".join(
    f"SELECT '{feed}' AS feed, '{name}' AS table_name, id FROM ({query})"
    for (feed, name), query in TABLES.items()
)

SHARED_LINES = f"""
    SELECT line_id, coalesce(s.line_name, a.line_name) AS line_name, coalesce(s.mode, a.mode) AS mode,
           a.id IS NOT NULL AS in_arrivals, s.id IS NOT NULL AS in_status,
           coalesce(a.line_name <> s.line_name, false) AS names_differ
    FROM ({ARRIVAL_LINES}) AS a FULL JOIN ({STATUS_LINES}) AS s USING (line_id)
    WHERE line_id IS NOT NULL
"""

SHARED_HOURS = f"""
    WITH b AS ({BIKE_HOURS}), a AS ({ARRIVAL_HOURS}), s AS ({STATUS_HOURS})
    SELECT DISTINCT time_id, date, year, month, day, hour,
           time_id IN (SELECT time_id FROM b) AS in_bikes,
           time_id IN (SELECT time_id FROM a) AS in_arrivals,
           time_id IN (SELECT time_id FROM s) AS in_status
    FROM (FROM b UNION BY NAME FROM a UNION BY NAME FROM s)
"""
