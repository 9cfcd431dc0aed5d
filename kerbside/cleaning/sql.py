"""DuckDB SQL implementations of the clean layers."""

from kerbside.functions.sql import parse_timestamp, json_kind, parse_truncated_timestamp


def _parse_int(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, ' *[+-]?\d+ *') THEN TRY_CAST({expr} AS INT) END"


VALIDATED_READINGS = f"""
    WITH properties AS (SELECT id, common_name, landed_at, unnest(additional_properties) AS p FROM bike_feed),
    merged AS (
        SELECT id AS station_id, common_name AS station_name, p.modified,
               min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
               max(p.value) FILTER (p.key = 'TerminalName') AS terminal_name,
               max(p.value) FILTER (p.key = 'NbBikes') AS bikes_text,
               max(p.value) FILTER (p.key = 'NbEmptyDocks') AS empty_text,
               max(p.value) FILTER (p.key = 'NbDocks') AS total_text,
               max(p.value) FILTER (p.key = 'NbStandardBikes') AS standard_text,
               max(p.value) FILTER (p.key = 'NbEBikes') AS ebikes_text
        FROM properties WHERE p IS NOT NULL GROUP BY ALL
    ),
    typed AS (
        SELECT *, {parse_timestamp("modified")} AS observed_at, {_parse_int("bikes_text")} AS bikes,
               {_parse_int("empty_text")} AS empty_docks, {_parse_int("total_text")} AS total_docks,
               {_parse_int("standard_text")} AS standard_bikes, {_parse_int("ebikes_text")} AS ebikes
        FROM merged
    )
    SELECT *, CASE
        WHEN station_id || station_name || modified IS NULL THEN 'no_identity'
        WHEN terminal_name || bikes_text || empty_text || total_text || standard_text || ebikes_text IS NULL
            THEN 'missing_value'
        WHEN list_count([bikes, empty_docks, total_docks, standard_bikes, ebikes]) < 5 THEN 'not_integer'
        WHEN least(empty_docks, total_docks, standard_bikes, ebikes) < 0 THEN 'negative'
        WHEN bikes::BIGINT + empty_docks <> total_docks THEN 'unbalanced'
    END AS broken_rule
    FROM typed
"""

VALID_READINGS = f"SELECT * FROM ({VALIDATED_READINGS}) WHERE broken_rule IS NULL"

COUNTS_DESC_ORDER = (
    "bikes DESC, empty_docks DESC, total_docks DESC, standard_bikes DESC, ebikes DESC"
)

STATION_REPORTS = f"""
    SELECT station_id, modified, station_name, terminal_name,
           bikes, empty_docks, total_docks, standard_bikes, ebikes, 'bike' AS mode, observed_at
    FROM ({VALID_READINGS})
    QUALIFY row_number() OVER (PARTITION BY station_id, modified ORDER BY station_name DESC) = 1
"""

HOURLY_COUNTS = f"""
    SELECT station_id, date_trunc('hour', observed_at) AS hour_start,
           bikes, empty_docks, total_docks, standard_bikes, ebikes
    FROM ({VALID_READINGS}) WHERE observed_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_id, hour_start ORDER BY observed_at DESC, {COUNTS_DESC_ORDER}) = 1
"""

TIMED_PREDICTIONS = f"""
    SELECT id AS fact_arrival_id, naptan_id AS station_id, vehicle_id, time_to_station, line_id, direction,
           landed_at, {parse_truncated_timestamp("expected_arrival")} AS arrives_at
    FROM arrival_feed
"""

FINAL_ARRIVALS = f"""
    SELECT * FROM (
        SELECT * FROM ({TIMED_PREDICTIONS}) WHERE fact_arrival_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY fact_arrival_id
            ORDER BY landed_at DESC, station_id DESC, vehicle_id DESC, time_to_station DESC, line_id DESC,
                     arrives_at DESC, direction DESC) = 1
    ) WHERE arrives_at IS NOT NULL
"""

VEHICLE_CALLS = f"""
    SELECT *,
           coalesce(next_station_id <> station_id AND epoch(next_at - arrives_at) BETWEEN 1 AND 1200, false) AS hops_on
    FROM (
        SELECT *, lead(station_id) OVER run AS next_station_id, lead(arrives_at) OVER run AS next_at
        FROM ({FINAL_ARRIVALS})
        WHERE station_id <> '' AND line_id <> '' AND vehicle_id <> '' AND direction <> ''
        WINDOW run AS (PARTITION BY vehicle_id, line_id, direction ORDER BY arrives_at, fact_arrival_id)
    )
"""

HOPS = f"""
    SELECT line_id, station_id AS from_station_id, next_station_id AS to_station_id,
           arrives_at AS departs_at, next_at AS arrives_at
    FROM ({VEHICLE_CALLS}) WHERE hops_on
"""

STATUSES = """
    SELECT s.line_id, name AS line_name, mode_name AS mode, s.status_severity_description AS status,
           s.reason, s.validity_periods, landed_at
    FROM (SELECT *, unnest(line_statuses) AS s FROM status_feed)
"""

PERIODS = f"""
    SELECT line_id, line_name, mode, status, reason, landed_at,
           {parse_timestamp("p.from_date")} AS from_at, {parse_timestamp("p.to_date")} AS to_at
    FROM (SELECT *, unnest(validity_periods) AS p FROM ({STATUSES})) WHERE line_id IS NOT NULL
"""

INCIDENTS = f"""
    WITH sightings AS (
        SELECT *, date_trunc('second', from_at) AS starts_at,
               landed_at = max(landed_at) OVER (PARTITION BY line_id, status, date_trunc('second', from_at)) AS is_last
        FROM ({PERIODS}) WHERE from_at IS NOT NULL
    ),
    folded AS (
        SELECT line_id, status, starts_at, max(to_at) FILTER (is_last AND year(to_at) < 9999) AS stated_end,
               min(landed_at) AS first_seen_at, max(landed_at) AS last_seen_at,
               count(DISTINCT landed_at) AS polls, max(reason) FILTER (is_last) AS reason
        FROM sightings GROUP BY ALL
    )
    SELECT line_id, status, starts_at, date_trunc('second', coalesce(stated_end, last_seen_at)) AS ends_at,
           date_diff('second', starts_at, ends_at) AS duration_seconds, stated_end IS NULL AS open_ended,
           first_seen_at, last_seen_at, polls, reason
    FROM folded
"""

NONEMPTY_INCIDENTS = f"SELECT * FROM ({INCIDENTS}) WHERE ends_at > starts_at"

CHECKED_RESPONSES = f"""
    SELECT *, NOT coalesce(http_status < 400 AND kind IN ('ARRAY', 'OBJECT', 'NULL'), false) AS fails
    FROM (SELECT *, {json_kind("payload")} AS kind FROM poll_responses)
"""
