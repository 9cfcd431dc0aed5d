"""Reading a table of raw files in plain SQL (DuckDB)."""

from kerbside.functions.sql import json_kind

_RAW_PATH_PATTERN = r"raw/(bikepoint/bikepoint|tubestatus/tubestatus|arrivals/[^/]+/arrivals)_\d{8}_\d{6}\.json"


def elements(json_expr: str) -> str:
    """Return SQL that converts a JSON array to a list of its elements, or wraps a single object in a list."""
    array_elements = f"json_extract({json_expr}, '$[*]')"
    return f"CASE {json_kind(json_expr)} WHEN 'ARRAY' THEN {array_elements} WHEN 'OBJECT' THEN [{json_expr}::JSON] END"


INSPECTED_FILES = rf"""
    WITH parsed AS (
        SELECT *, {elements("file_text")} AS records,
               CASE WHEN regexp_full_match(file_path, '{_RAW_PATH_PATTERN}')
                    THEN try_strptime(file_path[-20:-6], '%Y%m%d_%H%M%S') END AS landed_at
        FROM raw_files
    )
    SELECT *, CASE WHEN landed_at IS NOT NULL THEN split_part(file_path, '/', 2) END AS feed,
           CASE WHEN feed = 'arrivals' THEN split_part(file_path, '/', 3) END AS stop_id,
           CASE WHEN landed_at IS NULL THEN 'stray'
                WHEN regexp_full_match(file_text, '[ \t\r\n]*') OR len(records) = 0 THEN 'empty'
                WHEN list_bool_and([coalesce(json_type(r) = 'OBJECT', false) FOR r IN records]) THEN 'ok'
                ELSE 'corrupt' END AS state
    FROM parsed
"""

FILE_RECORDS = f"""
    SELECT file_path, feed, stop_id, landed_at, unnest(records) AS record,
           generate_subscripts(records, 1)::INT AS record_no
    FROM ({INSPECTED_FILES}) WHERE state = 'ok'
"""


def over_records(records_sql: str, query: str) -> str:
    """Wrap a query in CTEs that derive the three feed tables from JSON records."""
    return f"""
        WITH records AS ({records_sql}),
        arrival_feed AS (
            SELECT * EXCLUDE (record, feed), record ->> 'id' AS id, record ->> 'naptanId' AS naptan_id,
                   (record ->> 'timeToStation')::BIGINT AS time_to_station, record ->> 'vehicleId' AS vehicle_id,
                   record ->> 'lineId' AS line_id, record ->> 'lineName' AS line_name,
                   record ->> 'modeName' AS mode_name, record ->> 'stationName' AS station_name,
                   record ->> 'platformName' AS platform_name, record ->> 'direction' AS direction,
                   record ->> 'expectedArrival' AS expected_arrival
            FROM records WHERE feed = 'arrivals'
        ),
        bike_feed AS (
            SELECT * EXCLUDE (record, feed), record ->> 'id' AS id, record ->> 'commonName' AS common_name,
                   [{{key: p ->> 'key', value: p ->> 'value', modified: p ->> 'modified'}}
                    FOR p IN json_extract(record, '$.additionalProperties[*]')] AS additional_properties
            FROM records WHERE feed = 'bikepoint'
        ),
        status_feed AS (
            SELECT * EXCLUDE (record, feed), record ->> 'name' AS name, record ->> 'modeName' AS mode_name,
                   [{{line_id: s ->> 'lineId', reason: s ->> 'reason',
                     status_severity_description: s ->> 'statusSeverityDescription',
                     validity_periods: [{{from_date: p ->> 'fromDate', to_date: p ->> 'toDate'}}
                                        FOR p IN json_extract(s, '$.validityPeriods[*]')]}}
                    FOR s IN json_extract(record, '$.lineStatuses[*]')] AS line_statuses
            FROM records WHERE feed = 'tubestatus'
        )
        SELECT * FROM ({query})
    """
