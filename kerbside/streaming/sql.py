"""DuckDB reference queries for the results of the streaming jobs after all input has been processed."""

from kerbside.cleaning.sql import (
    CHECKED_RESPONSES,
    COUNTS_DESC_ORDER,
    PERIODS,
    STATUSES,
    VALID_READINGS,
)
from kerbside.functions.sql import content_hash, parse_timestamp, quarter_hour
from kerbside.sources.sql import FILE_RECORDS, over_records
from kerbside.star.sql import (
    KEYED_PERIODS,
    STAR_IDS,
    STATUS_FACT_COLUMNS,
    deduplicate_by_id,
)

CURRENT_STAR_IDS = over_records(FILE_RECORDS, STAR_IDS)

STATUS_VERSIONS = deduplicate_by_id(
    f"SELECT {STATUS_FACT_COLUMNS}, {content_hash(STATUS_FACT_COLUMNS)} AS id FROM ({KEYED_PERIODS})",
    STATUS_FACT_COLUMNS,
)

# Prefix each station id with a row number so that readings from different rows are not merged.
BIKE_AVAILABILITY = f"""
    WITH separate AS MATERIALIZED (
        SELECT * REPLACE (row_number() OVER () || ':' || id AS id) FROM bike_feed
    )
    SELECT station AS station_id, station_name, observed_at, bikes, empty_docks, total_docks, standard_bikes, ebikes
    FROM (
        WITH bike_feed AS (FROM separate)
        SELECT *, station_id[instr(station_id, ':') + 1:] AS station FROM ({VALID_READINGS})
    )
    WHERE observed_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station
        ORDER BY observed_at DESC, last_landed_at DESC, {COUNTS_DESC_ORDER}, station_name DESC) = 1
"""

DEPARTURE_BOARDS = f"""
    WITH newest AS (
        SELECT DISTINCT naptan_id AS station_id, landed_at, {parse_timestamp("expected_arrival")} AS expected_at,
               line_id, vehicle_id
        FROM arrival_feed WHERE naptan_id IS NOT NULL QUALIFY landed_at = max(landed_at) OVER (PARTITION BY naptan_id)
    )
    SELECT station_id, (row_number() OVER board)::INT AS rank_no, landed_at, expected_at, line_id, vehicle_id
    FROM newest WHERE expected_at >= landed_at
    WINDOW board AS (PARTITION BY station_id ORDER BY expected_at, line_id NULLS FIRST, vehicle_id NULLS FIRST)
    QUALIFY rank_no <= 3
"""

LINE_WINDOWS = f"""
    SELECT line_id, {quarter_hour("landed_at")} - to_minutes(back) AS window_start, count(*) AS predictions,
           count(*) FILTER (vehicle_id IS NULL OR vehicle_id = '') AS without_vehicle,
           avg(time_to_station) FILTER (time_to_station BETWEEN 0 AND 3599) AS mean_time_to_station
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM (SELECT DISTINCT * FROM arrival_feed))
    WHERE line_id IS NOT NULL GROUP BY ALL
"""

STATUS_CHANGES = f"""
    SELECT line_name, landed_at AS changed_at,
           lag(state) OVER (PARTITION BY line_name ORDER BY landed_at) AS old_state, state AS new_state
    FROM (
        SELECT line_name, landed_at, string_agg(DISTINCT status, '+' ORDER BY status) AS state
        FROM ({STATUSES}) WHERE line_name IS NOT NULL AND status IS NOT NULL GROUP BY ALL
    ) QUALIFY old_state IS DISTINCT FROM new_state
"""

POLL_ALERTS = f"""
    WITH ordered AS (
        SELECT *, count(*) FILTER (NOT fails) OVER source AS run, lead(polled_at) OVER source AS next_at
        FROM ({CHECKED_RESPONSES}) WINDOW source AS (PARTITION BY feed, stop_id ORDER BY polled_at, response_id)
    )
    SELECT first(response_id ORDER BY polled_at, response_id) AS first_response_id, feed, stop_id,
           min(polled_at) AS failing_since, list(polled_at ORDER BY polled_at)[3] AS alerted_at, count(*) AS failures,
           last(next_at ORDER BY polled_at, response_id) AS recovered_at
    FROM ordered WHERE fails GROUP BY feed, stop_id, run HAVING count(*) >= 3
"""

DISRUPTED_PREDICTIONS = f"""
    SELECT DISTINCT id AS fact_arrival_id, line_id, slot_start, status
    FROM (SELECT id, line_id, {quarter_hour("landed_at")} AS slot_start FROM arrival_feed WHERE id IS NOT NULL)
    JOIN (
        SELECT line_id, status, {quarter_hour("landed_at")} AS slot_start FROM ({PERIODS})
        WHERE status IS NOT NULL AND from_at <= landed_at AND (to_at IS NULL OR to_at > landed_at)
    ) USING (line_id, slot_start)
"""
