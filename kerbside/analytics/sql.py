"""DuckDB SQL versions of the reports, using the window functions and range joins that the Spark jobs avoid."""

from kerbside.cleaning.sql import (
    FINAL_ARRIVALS,
    HOPS,
    HOURLY_COUNTS,
    INCIDENTS,
    NONEMPTY_INCIDENTS,
    PERIODS,
    STATUSES,
    TIMED_PREDICTIONS,
    VALID_READINGS,
    VEHICLE_CALLS,
)
from kerbside.star.sql import (
    ARRIVAL_FACT_COLUMNS,
    ARRIVAL_FACTS,
    ARRIVAL_LINES,
    ARRIVAL_STOPS,
    BIKE_FACTS,
    STATUS_FACT_COLUMNS,
    STATUS_FACTS,
    STATUS_LINES,
    deduplicate_by_id,
)

# Dashboards

BIKES_BY_HOUR = f"""
    SELECT hour_start::DATE AS date, hour(hour_start)::INT AS hour, count(*) AS stations,
           sum(bikes)::BIGINT AS bikes, sum(ebikes)::BIGINT AS ebikes, sum(empty_docks)::BIGINT AS empty_docks,
           sum(total_docks)::BIGINT AS total_docks, sum(bikes) / nullif(sum(total_docks), 0) AS fill_rate
    FROM ({HOURLY_COUNTS}) GROUP BY hour_start
"""

NETWORK_BY_HOUR = f"""
    WITH b AS (SELECT hour_start, count(*) AS stations, sum(bikes) AS bikes FROM ({HOURLY_COUNTS}) GROUP BY ALL),
    a AS (SELECT date_trunc('hour', arrives_at) AS hour_start, count(*) AS calls FROM ({FINAL_ARRIVALS}) GROUP BY ALL),
    s AS (
        SELECT date_trunc('hour', from_at) AS hour_start, count(DISTINCT line_id) AS lines
        FROM ({PERIODS}) WHERE from_at IS NOT NULL GROUP BY ALL
    )
    SELECT hour_start, coalesce(stations, 0) AS bike_stations, coalesce(bikes, 0)::BIGINT AS bikes,
           coalesce(calls, 0) AS arrivals, coalesce(lines, 0) AS newly_disrupted_lines
    FROM b FULL JOIN a USING (hour_start) FULL JOIN s USING (hour_start)
"""

ACTIVITY_BY_DAY = f"""
    SELECT strptime(lpad(time_id::VARCHAR, 10, '0'), '%Y%m%d%H')::DATE AS date, lower(mode) AS mode,
           count(*) FILTER (kind = 'arrival') AS arrivals, count(*) FILTER (kind = 'notice') AS notices,
           count(*) FILTER (kind = 'dock') AS station_hours
    FROM (
        SELECT 'arrival' AS kind, time_id, mode
        FROM ({deduplicate_by_id(ARRIVAL_FACTS, ARRIVAL_FACT_COLUMNS)}) LEFT JOIN ({ARRIVAL_LINES}) USING (line_id)
        UNION ALL SELECT 'notice', start_time_id, mode
        FROM ({deduplicate_by_id(STATUS_FACTS, STATUS_FACT_COLUMNS)}) LEFT JOIN ({STATUS_LINES}) USING (line_id)
        UNION ALL SELECT 'dock', time_id, 'bike' FROM ({BIKE_FACTS})
    ) WHERE time_id IS NOT NULL GROUP BY ALL
"""

# Bikes

OCCUPANCY_PROFILES = f"""
    SELECT station_id, if(isodow(hour_start) > 5, 'weekend', 'weekday') AS day_type, hour(hour_start)::INT AS hour,
           count(*) AS facts, avg(bikes / total_docks) AS mean_fill, avg((bikes <= 0)::INT) AS empty_share,
           avg((empty_docks = 0)::INT) AS full_share, avg((ebikes > 0)::INT) AS ebike_available_share
    FROM ({HOURLY_COUNTS}) WHERE total_docks <> 0 GROUP BY ALL
"""

STATION_OUTAGES = f"""
    WITH states AS (
        SELECT *, CASE WHEN bikes <= 0 THEN 'empty' WHEN empty_docks = 0 THEN 'full' END AS state
        FROM ({HOURLY_COUNTS}) WHERE total_docks > 0
    ),
    marked AS (
        SELECT *, lag((state, hour_start + INTERVAL 1 HOUR)) OVER (PARTITION BY station_id ORDER BY hour_start)
                  IS DISTINCT FROM (state, hour_start) AS is_first
        FROM states WHERE state IS NOT NULL
    )
    SELECT station_id, min(hour_start) AS starts_at, max(hour_start) + INTERVAL 1 HOUR AS ends_at,
           state, count(*) AS spell_hours
    FROM (SELECT *, sum(is_first::INT) OVER (PARTITION BY station_id ORDER BY hour_start) AS spell FROM marked)
    GROUP BY station_id, state, spell
"""

DAILY_TURNOVER = f"""
    SELECT station_id, observed_at::DATE AS date, count(*) AS readings,
           coalesce(sum(-change) FILTER (change < 0), 0)::BIGINT AS bikes_taken,
           coalesce(sum(change) FILTER (change > 0), 0)::BIGINT AS bikes_returned
    FROM (
        SELECT station_id, observed_at,
               max(bikes)::BIGINT - lag(max(bikes)) OVER (PARTITION BY station_id ORDER BY observed_at) AS change
        FROM ({VALID_READINGS}) WHERE observed_at IS NOT NULL GROUP BY station_id, observed_at
    ) GROUP BY ALL
"""

FILLED_HOURS = f"""
    WITH facts AS ({HOURLY_COUNTS})
    SELECT station_id, filled AS hour_start, bikes, empty_docks, total_docks, age::INT AS age_hours
    FROM (SELECT *, hour_start + to_hours(age) AS filled FROM (SELECT *, unnest(range(25)) AS age FROM facts))
    WHERE filled <= (SELECT max(hour_start) FROM facts)
    QUALIFY row_number() OVER (PARTITION BY station_id, filled ORDER BY age) = 1
"""

REBALANCING_PRIORITIES = f"""
    SELECT date,
           row_number() OVER (PARTITION BY date ORDER BY empty_hours + full_hours DESC, station_id)::INT AS rank_no,
           station_id, empty_hours, full_hours
    FROM (
        SELECT hour_start::DATE AS date, station_id, count(*) FILTER (bikes <= 0) AS empty_hours,
               count(*) FILTER (empty_docks = 0) AS full_hours
        FROM ({HOURLY_COUNTS}) WHERE total_docks > 0 GROUP BY ALL
    ) WHERE empty_hours + full_hours > 0 QUALIFY rank_no <= 10
"""

# Disruptions

END_REVISIONS = f"""
    WITH announced AS (
        SELECT line_id, status, date_trunc('second', from_at) AS starts_at,
               max(date_trunc('second', to_at)) FILTER (year(to_at) < 9999) AS first_end, landed_at AS first_seen_at
        FROM ({PERIODS}) GROUP BY ALL
    )
    SELECT line_id, status, count(*) AS incidents, count(*) FILTER (overrun > 0) AS extended,
           count(*) FILTER (overrun < 0) AS shortened, avg(overrun) AS mean_overrun_seconds,
           max(overrun) AS max_overrun_seconds
    FROM (
        SELECT i.line_id, i.status, date_diff('second', first_end, ends_at) AS overrun
        FROM ({INCIDENTS}) AS i JOIN announced AS a USING (line_id, starts_at, first_seen_at)
        WHERE i.status IS NOT DISTINCT FROM a.status AND NOT open_ended AND first_end IS NOT NULL
    ) GROUP BY ALL
"""

DAILY_AVAILABILITY = f"""
    WITH parts AS (
        SELECT line_id, day::DATE AS date, greatest(starts_at, day) AS starts_at,
               least(ends_at, day + INTERVAL 1 DAY) AS ends_at
        FROM (
            SELECT *, unnest(range(starts_at::DATE::TIMESTAMP, ends_at, INTERVAL 1 DAY)) AS day
            FROM ({NONEMPTY_INCIDENTS})
        )
    ),
    marked AS (
        SELECT *, NOT EXISTS (
            FROM parts AS o
            WHERE o.line_id = p.line_id AND o.date = p.date AND o.starts_at < p.starts_at AND o.ends_at >= p.starts_at
        ) AS is_first
        FROM parts AS p
    ),
    spells AS (
        SELECT line_id, date, count(*) AS incidents, date_diff('second', min(starts_at), max(ends_at)) AS seconds
        FROM (SELECT *, sum(is_first::INT) OVER (PARTITION BY line_id, date ORDER BY starts_at) AS spell FROM marked)
        GROUP BY line_id, date, spell
    )
    SELECT line_id, date, sum(incidents)::BIGINT AS incidents, sum(seconds)::BIGINT AS disrupted_seconds,
           max(seconds) AS longest_spell_seconds, 1 - sum(seconds) / 86400 AS availability
    FROM spells GROUP BY line_id, date
"""

OUTAGE_STATISTICS = f"""
    SELECT line_id, 1 + count(*) FILTER (gap > 0) AS outages,
           (date_diff('second', min(starts_at), max(ends_at)) - sum(gap))::BIGINT AS disrupted_seconds,
           disrupted_seconds / outages AS mean_seconds_to_recover, avg(gap) FILTER (gap > 0) AS mean_seconds_between
    FROM (
        SELECT *, greatest(date_diff('second', max(ends_at) OVER earlier, starts_at), 0) AS gap
        FROM ({NONEMPTY_INCIDENTS})
        WINDOW earlier AS (PARTITION BY line_id ORDER BY starts_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    ) GROUP BY line_id
"""

DISRUPTED_LINE_COUNTS = f"""
    WITH spans AS ({NONEMPTY_INCIDENTS}),
    counted AS (
        SELECT moment,
               (SELECT count(DISTINCT line_id) FROM spans WHERE starts_at <= moment AND moment < ends_at) AS lines
        FROM (SELECT DISTINCT unnest([starts_at, ends_at]) AS moment FROM spans)
    ),
    changes AS (FROM counted QUALIFY lines IS DISTINCT FROM lag(lines) OVER (ORDER BY moment))
    SELECT moment AS starts_at, lead(moment) OVER (ORDER BY moment) AS ends_at, lines AS disrupted_lines
    FROM changes QUALIFY lines > 0
"""

FREQUENT_TERMS = rf"""
    WITH notices AS (SELECT DISTINCT line_id, status, reason FROM ({STATUSES}) WHERE line_id || status IS NOT NULL),
    terms AS (
        SELECT status, lower(word) AS term, count(DISTINCT (line_id, reason)) AS notices,
               count(DISTINCT line_id) AS line_count
        FROM (SELECT *, unnest(regexp_extract_all(reason, '\p{{L}}+')) AS word FROM notices)
        WHERE length(word) >= 4 GROUP BY ALL
    )
    SELECT status, row_number() OVER (PARTITION BY status ORDER BY notices DESC, term)::INT AS rank_no,
           term, notices, line_count
    FROM terms QUALIFY rank_no <= 20
"""

SERVICE_DURING_INCIDENTS = f"""
    SELECT line_id, status, starts_at, ends_at,
           count(*) FILTER (arrives_at >= starts_at AND arrives_at < ends_at) AS arrivals,
           count(*) FILTER (next_day >= starts_at AND next_day < ends_at) AS arrivals_day_before
    FROM ({NONEMPTY_INCIDENTS})
    LEFT JOIN (SELECT *, arrives_at + INTERVAL 1 DAY AS next_day FROM ({FINAL_ARRIVALS})) USING (line_id)
    GROUP BY ALL
"""

# Volumes

VOLUME_ROLLUP = f"""
    SELECT CASE grouping(mode, line_id, date) WHEN 0 THEN 'day' WHEN 1 THEN 'line' WHEN 3 THEN 'mode' ELSE 'all' END
               AS grain,
           mode, line_id, date, count(*) AS arrivals,
           count(DISTINCT vehicle_id) AS vehicles, count(DISTINCT station_id) AS stops
    FROM (SELECT *, arrives_at::DATE AS date FROM ({FINAL_ARRIVALS})) JOIN ({ARRIVAL_LINES}) USING (line_id)
    GROUP BY ROLLUP (mode, line_id, date)
"""

BUSIEST_STOPS = f"""
    SELECT date, row_number() OVER (PARTITION BY date ORDER BY arrivals DESC, station_id)::INT AS rank_no,
           station_id, station_name, arrivals, line_count,
           arrivals / sum(arrivals) OVER (PARTITION BY date) AS day_share
    FROM (
        SELECT arrives_at::DATE AS date, station_id, count(*) AS arrivals, count(DISTINCT line_id) AS line_count
        FROM ({FINAL_ARRIVALS}) GROUP BY ALL
    ) JOIN ({ARRIVAL_STOPS}) USING (station_id)
    QUALIFY rank_no <= 10
"""

# Stops

HEADWAYS = f"""
    SELECT station_id, line_id, direction, date, count(*) AS arrivals,
           min(arrives_at) AS first_at, max(arrives_at) AS last_at,
           avg(gap) AS mean_gap, median(gap) AS median_gap, max(gap) AS max_gap,
           sum(gap * gap) / nullif(2 * sum(gap), 0) AS expected_wait
    FROM (
        SELECT *, arrives_at::DATE AS date, date_diff('second', lag(arrives_at) OVER service, arrives_at) AS gap
        FROM ({FINAL_ARRIVALS}) WHERE station_id <> '' AND line_id <> '' AND direction <> ''
        WINDOW service AS (PARTITION BY station_id, line_id, direction, arrives_at::DATE ORDER BY arrives_at)
    ) GROUP BY station_id, line_id, direction, date HAVING count(*) > 1
"""

BUNCHED_ARRIVALS = f"""
    SELECT fact_arrival_id, station_id, line_id, direction, vehicle_id, arrives_at,
           lag(vehicle_id) OVER service AS leader_vehicle_id,
           date_diff('second', lag(arrives_at) OVER service, arrives_at) AS gap_seconds
    FROM ({FINAL_ARRIVALS}) WHERE station_id <> '' AND line_id <> '' AND direction <> '' AND vehicle_id <> ''
    WINDOW service AS (PARTITION BY station_id, line_id, direction ORDER BY arrives_at, fact_arrival_id)
    QUALIFY leader_vehicle_id <> vehicle_id AND gap_seconds <= 120
"""

CONNECTION_WAITS = f"""
    WITH calls AS (FROM ({FINAL_ARRIVALS}) WHERE station_id IS NOT NULL AND line_id IS NOT NULL),
    waits AS (
        SELECT a.station_id, a.line_id, date_diff('second', a.arrives_at, min(b.arrives_at)) AS wait
        FROM calls AS a LEFT JOIN calls AS b
          ON a.station_id = b.station_id AND a.line_id <> b.line_id
         AND b.arrives_at BETWEEN a.arrives_at + INTERVAL 120 SECOND AND a.arrives_at + INTERVAL 3600 SECOND
        GROUP BY a.fact_arrival_id, a.station_id, a.line_id, a.arrives_at
    )
    SELECT station_id, line_id, count(*) AS arrivals, count(wait) AS connected,
           avg(wait) AS mean_wait, max(wait) AS max_wait
    FROM waits GROUP BY station_id, line_id QUALIFY count(*) OVER (PARTITION BY station_id) > 1
"""

# Vehicles

DUTIES = f"""
    WITH marked AS (
        SELECT *, coalesce(arrives_at > lag(arrives_at) OVER work + INTERVAL 1800 SECOND, true) AS is_first
        FROM ({FINAL_ARRIVALS}) WHERE vehicle_id <> '' WINDOW work AS (PARTITION BY vehicle_id ORDER BY arrives_at)
    )
    SELECT vehicle_id, duty_no::INT AS duty_no, min(arrives_at) AS starts_at, max(arrives_at) AS ends_at,
           count(*) AS arrivals, count(DISTINCT station_id) AS stop_count, count(DISTINCT line_id) AS line_count
    FROM (SELECT *, sum(is_first::INT) OVER (PARTITION BY vehicle_id ORDER BY arrives_at) AS duty_no FROM marked)
    GROUP BY vehicle_id, duty_no
"""

RUN_TIMES = f"""
    SELECT line_id, from_station_id, to_station_id, day_part, count(*) AS hops, avg(seconds) AS mean_seconds,
           list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS p50_seconds,
           list(seconds ORDER BY seconds)[(9 * count(*) + 9) // 10] AS p90_seconds
    FROM (
        SELECT *, date_diff('second', departs_at, arrives_at) AS seconds,
               if(isodow(departs_at) <= 5 AND hour(departs_at) IN (7, 8, 9, 16, 17, 18), 'peak', 'off_peak') AS day_part
        FROM ({HOPS})
    ) GROUP BY line_id, from_station_id, to_station_id, day_part
"""

_CALLS_BY_TRIP = f"""
    SELECT *, count(*) FILTER (NOT hops_on) OVER (
        PARTITION BY vehicle_id, line_id, direction ORDER BY arrives_at DESC, fact_arrival_id DESC) AS trip
    FROM ({VEHICLE_CALLS})
"""

STOP_TIMES = f"""
    SELECT vehicle_id, line_id, direction, min(arrives_at) OVER one_trip AS trip_starts_at,
           row_number() OVER (one_trip ORDER BY arrives_at) AS call_no, station_id, arrives_at
    FROM ({_CALLS_BY_TRIP}) WINDOW one_trip AS (PARTITION BY vehicle_id, line_id, direction, trip)
    QUALIFY count(*) OVER one_trip > 1
"""

STOP_SEQUENCES = f"""
    WITH numbered AS ({_CALLS_BY_TRIP}),
    trips AS (
        SELECT line_id, direction, string_agg(station_id, '>' ORDER BY arrives_at) AS stop_sequence,
               count(*)::INT AS stop_count
        FROM numbered GROUP BY vehicle_id, line_id, direction, trip HAVING count(*) > 1
    )
    SELECT line_id, direction, stop_sequence, max(stop_count) AS stop_count, count(*) AS trips,
           row_number() OVER (PARTITION BY line_id, direction ORDER BY count(*) DESC, stop_sequence) = 1 AS is_main
    FROM trips GROUP BY line_id, direction, stop_sequence
"""

FLEET_SIZES = f"""
    WITH calls AS (
        SELECT line_id, vehicle_id, arrives_at::DATE AS date, hour(arrives_at)::INT AS hour
        FROM ({FINAL_ARRIVALS}) WHERE line_id <> '' AND vehicle_id <> ''
    )
    SELECT line_id, date, vehicles, count(*) AS service_hours, max(in_hour) AS peak_vehicles,
           first(hour ORDER BY in_hour DESC, hour) AS peak_hour
    FROM (SELECT line_id, date, hour, count(DISTINCT vehicle_id) AS in_hour FROM calls GROUP BY ALL)
    JOIN (SELECT line_id, date, count(DISTINCT vehicle_id) AS vehicles FROM calls GROUP BY ALL) USING (line_id, date)
    GROUP BY line_id, date, vehicles
"""

# Predictions

DRIFT_BY_HORIZON = f"""
    SELECT line_id, (time_to_station // 300 * 5)::INT AS horizon_minutes, count(*) AS predictions,
           avg(drift) AS mean_drift, median(abs(drift)) AS median_abs_drift,
           avg((abs(drift) <= 60)::INT) AS within_minute_share
    FROM (
        SELECT DISTINCT fact_arrival_id, line_id, p.landed_at, p.time_to_station,
               date_diff('second', p.arrives_at, a.arrives_at) AS drift
        FROM ({TIMED_PREDICTIONS}) AS p JOIN ({FINAL_ARRIVALS}) AS a USING (fact_arrival_id, station_id, line_id)
        WHERE p.landed_at < a.landed_at AND p.arrives_at IS NOT NULL AND p.time_to_station BETWEEN 0 AND 3599
    ) GROUP BY ALL
"""

DROPOUT_RATES = f"""
    WITH polls AS (SELECT DISTINCT naptan_id, landed_at FROM arrival_feed)
    SELECT line_id, arrives_at::DATE AS date, count(*) AS arrivals, count(*) FILTER (gone) AS vanished,
           avg(gone::INT) AS vanished_share
    FROM (
        SELECT *, EXISTS (
            FROM polls AS p
            WHERE p.naptan_id = a.station_id
              AND p.landed_at > a.landed_at AND p.landed_at <= a.arrives_at - INTERVAL 300 SECOND
        ) AS gone
        FROM ({FINAL_ARRIVALS}) AS a WHERE station_id IS NOT NULL AND line_id IS NOT NULL
    ) GROUP BY ALL
"""

# Network

_STOPS = "SELECT DISTINCT naptan_id AS station_id FROM arrival_feed WHERE naptan_id IS NOT NULL"
_STOP_LINE_PAIRS = "SELECT DISTINCT naptan_id AS station_id, line_id FROM arrival_feed WHERE naptan_id IS NOT NULL"
_LINKS = f"""
    SELECT DISTINCT a.station_id, b.station_id AS neighbour FROM ({_STOP_LINE_PAIRS}) AS a JOIN ({_STOP_LINE_PAIRS}) AS b USING (line_id)
"""

STOP_COMPONENTS = f"""
    WITH RECURSIVE links AS MATERIALIZED ({_LINKS}),
    reach (origin, station_id) AS (
        SELECT station_id, station_id FROM ({_STOPS})
        UNION SELECT origin, neighbour FROM reach JOIN links USING (station_id)
    )
    SELECT origin AS station_id, min(reach.station_id) AS component_id,
           count(DISTINCT reach.station_id) AS component_stops, count(DISTINCT line_id) AS component_lines
    FROM reach JOIN ({_STOP_LINE_PAIRS}) USING (station_id) GROUP BY origin
"""

MIN_RIDES = f"""
    WITH RECURSIVE links AS MATERIALIZED ({_LINKS}),
    journeys (station_id, rides, lines_left) AS (
        SELECT 'ST00000000H', 0, count(DISTINCT line_id) FROM arrival_feed
        UNION
        SELECT neighbour, rides + 1, lines_left - 1 FROM journeys JOIN links USING (station_id) WHERE lines_left > 0
    )
    SELECT station_id, min(rides) AS rides FROM ({_STOPS}) LEFT JOIN journeys USING (station_id) GROUP BY ALL
"""

EARLIEST_ARRIVALS = f"""
    WITH RECURSIVE moves AS MATERIALIZED ({HOPS}),
    reached (station_id, moment) AS (
        SELECT 'ST00000000H', TIMESTAMP '2026-03-31 07:00:00'
        UNION
        SELECT to_station_id, min(arrives_at)
        FROM reached JOIN moves ON from_station_id = station_id AND departs_at >= moment GROUP BY to_station_id
    )
    SELECT station_id, min(moment) AS reached_at,
           date_diff('second', TIMESTAMP '2026-03-31 07:00:00', min(moment)) AS travel_seconds
    FROM reached GROUP BY station_id
"""
