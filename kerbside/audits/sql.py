"""DuckDB SQL implementations of the audits."""

from kerbside.cleaning.sql import (
    CHECKED_RESPONSES,
    VALIDATED_READINGS,
    TIMED_PREDICTIONS,
)
from kerbside.functions.sql import parse_timestamp, quarter_hour
from kerbside.sources.feeds import ARRIVALS
from kerbside.sources.sql import FILE_RECORDS, INSPECTED_FILES
from kerbside.star.sql import ARRIVAL_FACT_COLUMNS, KEYED_PREDICTIONS, TABLES

FILE_STATES = f"""
    SELECT file_path, feed, stop_id, landed_at, state,
           if(state = 'ok', len(records), 0) AS record_count, strlen(file_text) AS size_bytes
    FROM ({INSPECTED_FILES})
"""

FIELD_HISTORY = f"""
    WITH RECURSIVE nodes (file_path, feed, landed_at, field_path, value, is_member) AS (
        SELECT file_path, feed, landed_at, NULL::VARCHAR, record, false FROM ({FILE_RECORDS})
        UNION ALL
        SELECT file_path, feed, landed_at, concat_ws('.', field_path, unnest(json_keys(value))),
               unnest(json_extract(value, '$.*') || json_extract(value, '$[*]')), json_type(value) = 'OBJECT'
        FROM nodes WHERE json_type(value) IN ('OBJECT', 'ARRAY')
    )
    SELECT feed, field_path,
           CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN json_type(value) = 'VARCHAR' THEN 'string'
                ELSE lower(coalesce(json_type(value), 'null')) END AS json_type,
           count(*) AS occurrences, count(DISTINCT file_path) AS files,
           min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
    FROM nodes WHERE is_member GROUP BY ALL
"""

_SLOTTED_RESPONSES = (
    f"SELECT *, {quarter_hour('polled_at')} AS slot_start FROM ({CHECKED_RESPONSES})"
)

RUN_OUTCOMES = f"""
    WITH slotted AS ({_SLOTTED_RESPONSES}),
    schedule AS (
        SELECT unnest(generate_series(min(slot_start), max(slot_start), INTERVAL 15 MINUTE)) AS slot_start FROM slotted
    )
    SELECT slot_start, count(response_id) AS responses, count(*) FILTER (fails) AS failures,
           count(DISTINCT stop_id) FILTER (fails) AS failed_stops,
           CASE WHEN responses = 0 THEN 'missed' WHEN bool_or(fails AND feed <> 'arrivals') THEN 'failed'
                WHEN failures > 0 THEN 'partial' ELSE 'ok' END AS outcome
    FROM schedule LEFT JOIN slotted USING (slot_start) GROUP BY slot_start
"""

COVERAGE_GAPS = f"""
    WITH slotted AS ({_SLOTTED_RESPONSES}),
    gaps AS (
        SELECT feed, stop_id, slot_start + INTERVAL 15 MINUTE AS gap_start,
               lead(slot_start) OVER (PARTITION BY feed, stop_id ORDER BY slot_start) AS gap_end
        FROM (SELECT DISTINCT feed, stop_id, slot_start FROM slotted WHERE NOT fails)
    )
    SELECT *, date_diff('minute', gap_start, gap_end) // 15 AS missed_slots,
           (SELECT count(*) FROM slotted AS r
            WHERE r.feed = gaps.feed AND r.stop_id IS NOT DISTINCT FROM gaps.stop_id
              AND r.polled_at >= gap_start AND r.polled_at < gap_end) AS failed_responses
    FROM gaps WHERE gap_end > gap_start
"""

REJECTED_READINGS = f"""
    SELECT station_id, station_name, modified, broken_rule, first_landed_at, last_landed_at
    FROM ({VALIDATED_READINGS}) WHERE broken_rule IS NOT NULL
"""

REPORT_AGES = f"""
    WITH polls AS (
        SELECT id, landed_at, max({parse_timestamp("p.modified")}) AS reported_at
        FROM (SELECT id, landed_at, unnest(list_append(additional_properties, NULL)) AS p FROM bike_feed)
        WHERE id IS NOT NULL GROUP BY ALL
    )
    SELECT id AS station_id, landed_at::DATE AS landing_date, count(*) AS polls,
           count(*) FILTER (reported_at IS NULL) AS blank_polls,
           count(*) FILTER (landed_at > reported_at + INTERVAL 2 HOUR) AS stale_polls,
           count(DISTINCT reported_at) AS reports,
           max(epoch_us(landed_at) - epoch_us(reported_at)) / 1e6 AS max_age_seconds
    FROM polls GROUP BY ALL
"""

_BAD_VALUES = {
    "time_to_station": "time_to_station < 0",
    "expected_arrival": f"expected_arrival IS NOT NULL AND {parse_timestamp('expected_arrival')} IS NULL",
}

FIELD_PROFILE = " UNION ALL ".join(f"""
    SELECT landed_at::DATE AS landing_date, '{field}' AS field_name, count(*) AS total_rows,
           count(*) - count({field}) AS null_rows,
           count(*) FILTER (regexp_full_match({field}::VARCHAR, ' *')) AS blank_rows,
           count(*) FILTER ({_BAD_VALUES.get(field, "false")}) AS bad_rows, count(DISTINCT {field}) AS distinct_values
    FROM arrival_feed GROUP BY landing_date
    """ for field in ARRIVALS.schema.names)

REUSED_IDS = """
    SELECT id AS fact_arrival_id, count(DISTINCT nullif(naptan_id, '')) AS stop_count,
           count(DISTINCT nullif(line_id, '')) AS line_count, count(DISTINCT nullif(vehicle_id, '')) AS vehicle_count,
           count(DISTINCT landed_at) AS landings, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
    FROM arrival_feed WHERE id IS NOT NULL GROUP BY id HAVING stop_count > 1 OR line_count > 1 OR vehicle_count > 1
"""

_HASHED_COLUMNS = {
    "dim_line": "line_id, line_name, mode",
    "dim_station": "station_id, station_name",
    "fact_arrival": ARRIVAL_FACT_COLUMNS,
}

HASH_COLLISIONS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, sha256(joined_text) AS id, joined_text,
           count(DISTINCT ({columns})) AS variants, count(*) AS feed_rows
    FROM (SELECT *, concat_ws('||', {columns}) AS joined_text FROM ({KEYED_PREDICTIONS}))
    GROUP BY joined_text HAVING variants > 1
    """ for table, columns in _HASHED_COLUMNS.items())

LANDING_DELAYS = f"""
    SELECT landed_at::DATE AS landing_date, count(*) AS predictions, count(*) FILTER (delay > 900) AS over_one_poll,
           count(*) FILTER (delay > 3600) AS over_one_hour, count(*) FILTER (delay > 86400) AS over_one_day,
           max(delay) AS max_delay_seconds
    FROM (
        SELECT landed_at, date_diff('second', arrives_at, landed_at) + time_to_station AS delay
        FROM ({TIMED_PREDICTIONS})
        WHERE fact_arrival_id || station_id || line_id IS NOT NULL
          AND arrives_at IS NOT NULL AND time_to_station BETWEEN 0 AND 3599
    ) GROUP BY ALL
"""

_REFERENCES = (
    ("arrivals", "fact_arrival", "station_id", "dim_station", "station_id"),
    ("arrivals", "fact_arrival", "vehicle_id", "dim_vehicle", "vehicle_id"),
    ("arrivals", "fact_arrival", "line_id", "dim_line", "line_id"),
    ("arrivals", "fact_arrival", "time_id", "dim_time", "time_id"),
    ("bikepoint", "fact_bike", "station_id", "dim_station", "station_id"),
    ("bikepoint", "fact_bike", "time_id", "dim_time", "time_id"),
    ("tubestatus", "fact_status", "line_id", "dim_line", "line_id"),
    ("tubestatus", "fact_status", "start_time_id", "dim_time", "time_id"),
    ("tubestatus", "fact_status", "end_time_id", "dim_time", "time_id"),
)

REFERENCE_CHECKS = " UNION ALL ".join(f"""
    SELECT '{feed}' AS feed, '{column}' AS fact_column, count(f.id) AS fact_rows,
           count(f.id) FILTER (f.{column} IS NULL) AS null_rows,
           count(f.{column}) FILTER (d.versions IS NULL) AS orphan_rows,
           count(f.id) FILTER (d.versions > 1) AS ambiguous_rows,
           count(DISTINCT d.{key}) AS dimension_keys, count(d.{key}) FILTER (f.id IS NULL) AS unused_keys
    FROM ({TABLES[feed, fact]}) AS f
    FULL JOIN (SELECT {key}, count(*) AS versions FROM ({TABLES[feed, dimension]}) GROUP BY ALL) AS d
      ON f.{column} = d.{key}
    HAVING count(*) > 0
    """ for feed, fact, column, dimension, key in _REFERENCES)
