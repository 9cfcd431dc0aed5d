"""DuckDB SQL equivalents of the tables and reports that the batch jobs produce."""

from collections.abc import Callable, Iterable

from kerbside.cleaning.sql import CHECKED_RESPONSES, HOURLY_COUNTS, VALID_READINGS
from kerbside.functions.sql import content_hash, parse_timestamp, quarter_hour
from kerbside.sources.sql import FILE_RECORDS, elements, over_records
from kerbside.star import registry
from kerbside.star.model import StarTable
from kerbside.star.sql import (
    ARRIVAL_FACT_COLUMNS,
    KEYED_PERIODS,
    KEYED_PREDICTIONS,
    LATEST_PREDICTION_FIRST,
    STAR_IDS,
    TABLE_NAMES,
    TABLES,
    deduplicate_by_id,
)

_FEED_TABLES = ("arrival_feed", "bike_feed", "status_feed")


def landed_before(cutoff: str, query: str) -> str:
    """Wrap ``query`` so that it reads only the feed rows that landed before ``cutoff``."""
    predicate = f"landed_at < '{cutoff}'"
    filtered_ctes = ", ".join(
        f"early_{table} AS (FROM {table} WHERE {predicate})" for table in _FEED_TABLES
    )
    alias_ctes = ", ".join(f"{table} AS (FROM early_{table})" for table in _FEED_TABLES)
    return f"WITH {filtered_ctes} FROM (WITH {alias_ctes} FROM ({query}))"


def _before_first_cutoff(query: str) -> str:
    return landed_before("2026-03-31 08:20:00", query)


def _three_loads_sql(feed: str) -> str:
    return f"""
        WITH batches AS (
            SELECT 1 AS batch_no, * FROM ({_before_first_cutoff(STAR_IDS)}) WHERE feed = '{feed}'
            UNION ALL SELECT unnest([2, 3]), * FROM ({STAR_IDS}) WHERE feed = '{feed}'
        ),
        stored AS (SELECT table_name, min(batch_no) AS batch_no FROM batches GROUP BY table_name, id)
        SELECT run_no, table_name,
               (SELECT count(*) FROM batches WHERE table_name = t.table_name AND batch_no = run_no) AS batch_rows,
               (SELECT count(*) FROM stored WHERE table_name = t.table_name AND batch_no = run_no) AS new_rows,
               (SELECT count(*) FROM stored WHERE table_name = t.table_name AND batch_no <= run_no) AS stored_rows
        FROM (SELECT unnest([1, 2, 3]) AS run_no, table_name FROM ({TABLE_NAMES}) WHERE feed = '{feed}') AS t
    """


LANDING_OUTCOMES = f"""
    WITH sized AS (
        SELECT *, CASE WHEN fails THEN 0 WHEN kind = 'ARRAY' THEN json_array_length(payload)::BIGINT
                       WHEN kind = 'OBJECT' THEN least(len(json_keys(payload)), 1) ELSE 0 END AS record_count
        FROM ({CHECKED_RESPONSES})
    ),
    keyed AS (
        SELECT *, CASE WHEN record_count > 0 THEN
            concat_ws('/', 'raw', feed, stop_id, feed || strftime(polled_at, '_%Y%m%d_%H%M%S.json')) END AS landing_key
        FROM sized
    )
    SELECT response_id, feed,
           CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'failed'
                WHEN fails THEN 'invalid'
                WHEN record_count = 0 THEN 'empty'
                WHEN response_id < max(response_id) OVER (PARTITION BY landing_key) THEN 'replaced'
                ELSE 'landed' END AS outcome,
           landing_key, record_count
    FROM keyed
"""

_LANDED_RECORDS = f"""
    FROM (
        SELECT feed, polled_at AS landed_at, unnest({elements("payload")}) AS record
        FROM poll_responses WHERE response_id IN (SELECT response_id FROM ({LANDING_OUTCOMES}) WHERE outcome = 'landed')
    ) WHERE json_type(record) = 'OBJECT'
"""

TWO_FULL_RUNS = over_records(
    _LANDED_RECORDS,
    f"""
    SELECT unnest([1, 2]) AS run_no, feed, table_name,
           ids AS batch_rows, unnest([ids, 0]) AS new_rows, ids AS stored_rows
    FROM (
        SELECT feed, table_name, count(id) AS ids
        FROM ({TABLE_NAMES}) LEFT JOIN ({STAR_IDS}) USING (feed, table_name)
        WHERE feed IN (SELECT feed FROM records) GROUP BY ALL
    )
    """,
)

IDS_OF_TWO_REFINEMENTS = over_records(
    FILE_RECORDS,
    f"""
    SELECT feed, table_name, id, min(run_no) AS run_no
    FROM (SELECT *, 1 AS run_no FROM ({_before_first_cutoff(STAR_IDS)}) UNION ALL SELECT *, 2 FROM ({STAR_IDS}))
    GROUP BY ALL
    """,
)

ARRIVAL_LOADS = _three_loads_sql("arrivals")
BIKE_LOADS = _three_loads_sql("bikepoint")
STATUS_LOADS = _three_loads_sql("tubestatus")

RAW_PREDICTIONS = over_records(
    FILE_RECORDS,
    "SELECT file_path, record_no, * EXCLUDE (file_path, record_no) FROM arrival_feed",
)

RAW_BIKE_PROPERTIES = over_records(
    FILE_RECORDS,
    """
    SELECT file_path, record_no, property_no, landed_at, id AS station_id, common_name,
           p.key AS prop_key, p.value AS prop_value, p.modified
    FROM (
        SELECT *, unnest(additional_properties) AS p, generate_subscripts(additional_properties, 1)::INT AS property_no
        FROM bike_feed
    )
    """,
)

RAW_STATUS_PERIODS = over_records(
    FILE_RECORDS,
    """
    SELECT file_path, record_no, status_no, period_no, landed_at, name AS line_name, mode_name AS mode,
           s.line_id, s.status_severity_description AS status, s.reason, p.from_date, p.to_date
    FROM (
        SELECT *, unnest(s.validity_periods) AS p, generate_subscripts(s.validity_periods, 1)::INT AS period_no
        FROM (
            SELECT *, unnest(line_statuses) AS s, generate_subscripts(line_statuses, 1)::INT AS status_no
            FROM status_feed
        )
    )
    """,
)

ARCHIVE_SUMMARY = f"""
    SELECT feed, date_trunc('hour', landed_at) AS landing_hour, count(DISTINCT file_path) AS source_files,
           count(*) AS records, count(DISTINCT record ->> if(feed = 'tubestatus', 'name', 'id')) AS distinct_keys
    FROM ({FILE_RECORDS}) GROUP BY ALL
"""

DAILY_FACT_VERSIONS = f"""
    SELECT {ARRIVAL_FACT_COLUMNS}, {content_hash(ARRIVAL_FACT_COLUMNS)} AS id, load_date
    FROM (
        SELECT *, landed_at::DATE AS load_date FROM ({KEYED_PREDICTIONS})
        QUALIFY row_number() OVER (PARTITION BY load_date, fact_arrival_id ORDER BY {LATEST_PREDICTION_FIRST}) = 1
    )
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY load_date, fact_arrival_id NULLS FIRST, station_id NULLS FIRST, vehicle_id NULLS FIRST,
                 time_to_station NULLS FIRST, line_id NULLS FIRST) = 1
"""

FIRST_AND_LAST_ESTIMATES = f"""
    SELECT id AS fact_arrival_id, naptan_id AS station_id, vehicle_id, line_id,
           first_value(landed_at) OVER oldest_first AS first_landed_at,
           first_value(expected_at) OVER oldest_first AS first_expected_at,
           landed_at AS last_landed_at, expected_at AS last_expected_at
    FROM (SELECT *, {parse_timestamp("expected_arrival")} AS expected_at FROM arrival_feed)
    WHERE id IS NOT NULL AND expected_at IS NOT NULL
    WINDOW oldest_first AS (PARTITION BY id ORDER BY landed_at, expected_at)
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY landed_at DESC, expected_at DESC, naptan_id DESC, vehicle_id DESC, line_id DESC) = 1
"""

STOP_NAME_VERSIONS = """
    WITH names AS (
        SELECT naptan_id AS station_id, landed_at, max(station_name) AS station_name
        FROM arrival_feed WHERE naptan_id IS NOT NULL AND station_name IS NOT NULL GROUP BY ALL
    ),
    renamings AS (
        FROM names
        QUALIFY station_name IS DISTINCT FROM lag(station_name) OVER (PARTITION BY station_id ORDER BY landed_at)
    )
    SELECT station_id, (row_number() OVER in_order)::INT AS version_no, station_name, landed_at AS valid_from,
           lead(landed_at) OVER in_order AS valid_to, lead(landed_at) OVER in_order IS NULL AS is_current
    FROM renamings WINDOW in_order AS (PARTITION BY station_id ORDER BY landed_at)
"""

DOCKING_STATION_VERSIONS = f"""
    WITH reports AS (
        FROM ({VALID_READINGS}) WHERE observed_at IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY station_id, observed_at ORDER BY station_name DESC, total_docks DESC) = 1
    ),
    changes AS (
        FROM reports QUALIFY (station_name, total_docks)
            IS DISTINCT FROM lag((station_name, total_docks)) OVER (PARTITION BY station_id ORDER BY observed_at)
    )
    SELECT station_id, (row_number() OVER in_order)::INT AS version_no, station_name, total_docks,
           observed_at AS valid_from, lead(observed_at) OVER in_order AS valid_to,
           lead(observed_at) OVER in_order IS NULL AS is_current
    FROM changes WINDOW in_order AS (PARTITION BY station_id ORDER BY observed_at)
"""

CURRENT_STATUS_VERSIONS = f"""
    WITH loads AS (
        SELECT line_id, status, start_time_id, end_time_id, landed_at, max(reason) AS reason
        FROM ({KEYED_PERIODS}) GROUP BY ALL
    ),
    compared AS (
        SELECT *, row_number() OVER in_order > 1 AND reason IS DISTINCT FROM lag(reason) OVER in_order AS changed
        FROM loads WINDOW in_order AS (PARTITION BY line_id, status, start_time_id, end_time_id ORDER BY landed_at)
    )
    SELECT line_id, status, start_time_id, end_time_id, last(reason ORDER BY landed_at) AS reason,
           count(DISTINCT [reason]) AS versions, count(*) FILTER (changed) AS changes,
           min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
    FROM compared GROUP BY ALL
"""

BACKFILLED_BIKE_FACTS = f"""
    WITH o AS ({_before_first_cutoff(HOURLY_COUNTS)}), n AS ({HOURLY_COUNTS})
    SELECT station_id, hour_start,
           CASE WHEN o.bikes IS NULL THEN 'insert' WHEN n.bikes IS NULL THEN 'delete' ELSE 'update' END AS change_type,
           o.bikes AS old_bikes, n.bikes AS new_bikes
    FROM o FULL JOIN n USING (station_id, hour_start)
    WHERE [o.bikes, o.empty_docks, o.total_docks, o.standard_bikes, o.ebikes]
          IS DISTINCT FROM [n.bikes, n.empty_docks, n.total_docks, n.standard_bikes, n.ebikes]
"""

SCHEDULED_RUNS = f"""
    WITH polls AS (
        SELECT {quarter_hour("polled_at")} AS run_start, o.*,
               list_position(['bikepoint', 'tubestatus', 'arrivals'], o.feed) AS turn,
               min(turn) FILTER (outcome IN ('failed', 'invalid') AND turn < 3) OVER (PARTITION BY run_start) AS failed
        FROM ({LANDING_OUTCOMES}) AS o JOIN poll_responses USING (response_id)
    ),
    runs AS (
        SELECT run_start, min(feed) FILTER (turn = failed) AS failed_feed, count(*) FILTER (lands) AS landed_files,
               sum(if(lands, record_count, 0))::BIGINT AS landed_records
        FROM (SELECT *, outcome = 'landed' AND turn < coalesce(failed, 4) AS lands FROM polls) GROUP BY ALL
    ),
    loaded AS (
        SELECT *, (SELECT min(run_start) FROM runs WHERE run_start >= r.run_start AND failed_feed IS NULL) AS loaded_by
        FROM runs AS r
    )
    SELECT * EXCLUDE (loaded_by),
           (SELECT coalesce(sum(landed_records), 0)::BIGINT FROM loaded WHERE loaded_by = r.run_start)
               AS loaded_records,
           loaded_by
    FROM loaded AS r
"""


def _union_over_tables(build_query: Callable[[str, str, str, StarTable], str]) -> str:
    """Union one query per star schema table, built from its name, label columns, source SQL and definition."""
    queries = (
        build_query(
            f"{feed}_{table.name}",
            f"'{feed}' AS feed, '{table.name}' AS table_name",
            TABLES[feed, table.name],
            table,
        )
        for feed, table in registry.TABLES
    )
    return " UNION ALL ".join(f"({query})" for query in queries)


def _published_table_sql(name: str, labels: str, rows: str, table: StarTable) -> str:
    time_id_expr = next(
        (column for column in ("time_id", "start_time_id") if column in table.columns),
        "NULL::INT",
    )
    batch_sql = deduplicate_by_id(rows, ", ".join(table.columns))
    return f"""
        WITH stored AS (
            FROM (SELECT *, 1 AS since FROM ({_before_first_cutoff(batch_sql)}) UNION ALL SELECT *, 2 FROM ({batch_sql}))
            QUALIFY since = min(since) OVER (PARTITION BY id)
        )
        SELECT run_no, '{name}' AS published_name, count(id) AS stored_rows, min(id) AS min_id, max(id) AS max_id,
               min({time_id_expr}) AS first_time_id, max({time_id_expr}) AS last_time_id
        FROM (VALUES (1), (2)) AS runs (run_no) LEFT JOIN stored ON since <= run_no GROUP BY run_no
    """


def _adopted_rows_sql(name: str, labels: str, rows: str, table: StarTable) -> str:
    content_expr = f"concat_ws('||', {', '.join(table.columns)})"
    return f"""
        SELECT {labels}, id, coalesce(max({content_expr}) FILTER (is_old), max({content_expr})) AS content,
               count(is_old) AS old_rows
        FROM (SELECT *, true AS is_old FROM old_{name} UNION ALL BY NAME FROM ({rows})) GROUP BY id
    """


def _reconciliation_sql(name: str, labels: str, rows: str, table: StarTable) -> str:
    def null_safe_equals(columns: Iterable[str]) -> str:
        return " AND ".join(
            f"o.{column} IS NOT DISTINCT FROM n.{column}" for column in columns
        )

    return f"""
        SELECT {labels}, verdict, count(*) AS key_count, sum(versions)::BIGINT AS old_versions,
               coalesce(sum(repeats), 0)::BIGINT AS old_rows
        FROM (
            SELECT count(o.times) AS versions, sum(o.times) AS repeats,
                   CASE WHEN versions = 0 THEN 'only_new' WHEN count(n.id) = 0 THEN 'only_old'
                        WHEN NOT bool_or({null_safe_equals(table.columns)}) THEN 'differs'
                        WHEN versions = 1 THEN 'same' ELSE 'among_versions' END AS verdict
            FROM (SELECT * EXCLUDE (id), count(*) AS times FROM old_{name} GROUP BY ALL) AS o
            FULL JOIN ({rows}) AS n ON {null_safe_equals(table.keys)}
            GROUP BY {", ".join(f"coalesce(o.{key}, n.{key})" for key in table.keys)}
        ) GROUP BY verdict
    """


PUBLISHED_TABLES = _union_over_tables(_published_table_sql)
ADOPTED_ROWS = _union_over_tables(_adopted_rows_sql)
KEY_RECONCILIATION = _union_over_tables(_reconciliation_sql)
