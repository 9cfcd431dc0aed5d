"""Check that every job with an exact result matches its reference SQL on sample, edge-case and empty tables."""

import re

import pytest

from kerbside.analytics import sql as analytics
from kerbside.audits import sql as audits
from kerbside.catalog import JOBS, JOBS_BY_SUBJECT
from kerbside.cleaning import sql as cleaning
from kerbside.plans import sql as plans
from kerbside.star import sql as star
from kerbside.streaming import sql as streaming
from tests.support.compare import assert_same_table, get_executed_plan, run_sql
from tests.support.side_by_side import started_early

REFERENCE_QUERIES = {
    "land_poll_responses": plans.LANDING_OUTCOMES,
    "scan_arrival_files": plans.RAW_PREDICTIONS,
    "scan_bike_files": plans.RAW_BIKE_PROPERTIES,
    "scan_status_files": plans.RAW_STATUS_PERIODS,
    "compact_raw_files": plans.ARCHIVE_SUMMARY,
    "bike_valid_readings": cleaning.STATION_REPORTS,
    "bike_dim_station": star.BIKE_STATIONS,
    "bike_dim_time": star.BIKE_HOURS,
    "bike_fact": star.BIKE_FACTS,
    "arrival_dim_vehicle": star.ARRIVAL_VEHICLES,
    "arrival_dim_line": star.ARRIVAL_LINES,
    "arrival_dim_station": star.ARRIVAL_STOPS,
    "arrival_dim_time": star.ARRIVAL_HOURS,
    "arrival_fact": star.ARRIVAL_FACTS,
    "status_dim_line": star.STATUS_LINES,
    "status_dim_time": star.STATUS_HOURS,
    "status_fact": star.STATUS_FACTS,
    "conformed_line_dim": star.SHARED_LINES,
    "conformed_time_dim": star.SHARED_HOURS,
    "warehouse_full_run": plans.TWO_FULL_RUNS,
    "refine_raw_files": plans.IDS_OF_TWO_REFINEMENTS,
    "arrival_star_load": plans.ARRIVAL_LOADS,
    "bike_star_load": plans.BIKE_LOADS,
    "status_star_load": plans.STATUS_LOADS,
    "scheduled_runs_fail_fast": plans.SCHEDULED_RUNS,
    "publish_star_catalog": plans.PUBLISHED_TABLES,
    "reconcile_refined_tables": plans.KEY_RECONCILIATION,
    "adopt_refined_tables": plans.ADOPTED_ROWS,
    "arrival_fact_daily_appends": plans.DAILY_FACT_VERSIONS,
    "arrival_upsert": plans.FIRST_AND_LAST_ESTIMATES,
    "status_fact_current_view": plans.CURRENT_STATUS_VERSIONS,
    "bike_fact_backfill": plans.BACKFILLED_BIKE_FACTS,
    "stop_name_history": plans.STOP_NAME_VERSIONS,
    "bike_station_history": plans.DOCKING_STATION_VERSIONS,
    "stream_files_to_warehouse": streaming.CURRENT_STAR_IDS,
    "stream_arrival_fact": star.ARRIVAL_FACTS,
    "stream_departure_board": streaming.DEPARTURE_BOARDS,
    "stream_line_windows": streaming.LINE_WINDOWS,
    "stream_bike_availability": streaming.BIKE_AVAILABILITY,
    "stream_status_versions": streaming.STATUS_VERSIONS,
    "stream_status_changes": streaming.STATUS_CHANGES,
    "stream_disrupted_predictions": streaming.DISRUPTED_PREDICTIONS,
    "stream_poll_alerts": streaming.POLL_ALERTS,
    "poll_run_outcomes": audits.RUN_OUTCOMES,
    "missed_polls": audits.COVERAGE_GAPS,
    "raw_file_audit": audits.FILE_STATES,
    "raw_schema_drift": audits.FIELD_HISTORY,
    "bike_quarantine": audits.REJECTED_READINGS,
    "bike_station_freshness": audits.REPORT_AGES,
    "arrival_field_profile": audits.FIELD_PROFILE,
    "arrival_id_conflicts": audits.REUSED_IDS,
    "arrival_landing_delays": audits.LANDING_DELAYS,
    "content_hash_collisions": audits.HASH_COLLISIONS,
    "star_integrity": audits.REFERENCE_CHECKS,
    "bike_network_hourly": analytics.BIKES_BY_HOUR,
    "network_hourly_overview": analytics.NETWORK_BY_HOUR,
    "warehouse_daily_activity": analytics.ACTIVITY_BY_DAY,
    "bike_station_profile": analytics.OCCUPANCY_PROFILES,
    "bike_outage_spells": analytics.STATION_OUTAGES,
    "bike_daily_turnover": analytics.DAILY_TURNOVER,
    "bike_hourly_gap_fill": analytics.FILLED_HOURS,
    "bike_rebalancing_top": analytics.REBALANCING_PRIORITIES,
    "disruption_incidents": cleaning.INCIDENTS,
    "disruption_end_revisions": analytics.END_REVISIONS,
    "line_disruption_daily": analytics.DAILY_AVAILABILITY,
    "line_reliability": analytics.OUTAGE_STATISTICS,
    "concurrent_disruptions": analytics.DISRUPTED_LINE_COUNTS,
    "disruption_reason_terms": analytics.FREQUENT_TERMS,
    "arrivals_during_disruptions": analytics.SERVICE_DURING_INCIDENTS,
    "arrival_rollup": analytics.VOLUME_ROLLUP,
    "busiest_stops_daily": analytics.BUSIEST_STOPS,
    "line_headways": analytics.HEADWAYS,
    "vehicle_bunching": analytics.BUNCHED_ARRIVALS,
    "interchange_waits": analytics.CONNECTION_WAITS,
    "vehicle_duties": analytics.DUTIES,
    "segment_run_times": analytics.RUN_TIMES,
    "route_patterns": analytics.STOP_SEQUENCES,
    "observed_timetable": analytics.STOP_TIMES,
    "peak_vehicles": analytics.FLEET_SIZES,
    "prediction_drift": analytics.DRIFT_BY_HORIZON,
    "vanished_predictions": analytics.DROPOUT_RATES,
    "stop_network_components": analytics.STOP_COMPONENTS,
    "fewest_rides_from_hub": analytics.MIN_RIDES,
    "earliest_arrival_from_hub": analytics.EARLIEST_ARRIVALS,
}


@pytest.fixture(scope="module")
def results(request, spark, samples, odd_dir, empty_dir):
    data_dirs = {"sample": str(samples / "sf0.001"), "odd": odd_dir, "empty": empty_dir}

    def run_job_and_sql(job: str, tables: str):
        result_df = JOBS[job](spark.newSession(), data_dirs[tables])
        return (
            result_df.toArrow(),
            run_sql(REFERENCE_QUERIES[job], data_dirs[tables]),
            get_executed_plan(result_df),
        )

    with started_early(request, test_job_equals_its_sql, run_job_and_sql) as futures:
        yield futures


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("job", REFERENCE_QUERIES)
def test_job_equals_its_sql(request, results, job, tables):
    actual, expected, plan = results[request.node.nodeid].result()
    assert_same_table(actual, expected)
    assert (
        expected.num_rows or tables != "odd"
    ), "the odd tables should give every job something to find"
    assert not re.search(
        "Cartesian|NestedLoop|BatchEvalPython", plan
    ), "no job may pair rows or call Python per row"


def test_only_exempt_jobs_lack_reference_sql():
    model_jobs = {job.__name__ for job in JOBS_BY_SUBJECT["Models"]}
    approximate_jobs = {
        "approx_distinct_traffic",
        "approx_wait_quantiles",
        "stop_importance",
    }
    jobs_compared_by_day = {"warehouse_version_history"}
    assert (
        JOBS.keys() - REFERENCE_QUERIES.keys()
        == approximate_jobs | model_jobs | jobs_compared_by_day
    )
