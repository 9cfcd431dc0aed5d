"""Every job that runs on a folder of input tables, by subject. Each takes a session and that folder."""

from kerbside.analytics import bikes as bike_reports
from kerbside.analytics import (
    dashboards,
    disruptions,
    network,
    predictions,
    sketches,
    stops,
    vehicles,
    volumes,
)
from kerbside.audits import arrivals as arrival_audits
from kerbside.audits import bikes as bike_audits
from kerbside.audits import polls as poll_audits
from kerbside.audits import raw_files as file_audits
from kerbside.audits import star as star_audits
from kerbside.cleaning import bikes as bike_cleaning
from kerbside.models import (
    arrival_drift,
    bike_anomalies,
    bike_clusters,
    bike_supply,
    incident_causes,
    incident_duration,
)
from kerbside.plans import (
    archive,
    arrival_history,
    bike_backfill,
    dimension_history,
    landing,
    publishing,
    replays,
    scans,
    schedule,
    star_history,
    status_history,
    takeover,
)
from kerbside.star import arrivals as arrival_star
from kerbside.star import bikes as bike_star
from kerbside.star import conformed
from kerbside.star import status as status_star
from kerbside.streaming import arrivals as arrival_streams
from kerbside.streaming import bikes as bike_streams
from kerbside.streaming import polls as poll_streams
from kerbside.streaming import status as status_streams
from kerbside.streaming import warehouse as live_warehouse

JOBS_BY_SUBJECT = {
    "Raw layer": (
        landing.land_poll_responses,
        scans.scan_arrival_files,
        scans.scan_bike_files,
        scans.scan_status_files,
        archive.compact_raw_files,
    ),
    "Star tables": (
        bike_cleaning.bike_valid_readings,
        bike_star.bike_dim_station,
        bike_star.bike_dim_time,
        bike_star.bike_fact,
        arrival_star.arrival_dim_vehicle,
        arrival_star.arrival_dim_line,
        arrival_star.arrival_dim_station,
        arrival_star.arrival_dim_time,
        arrival_star.arrival_fact,
        status_star.status_dim_line,
        status_star.status_dim_time,
        status_star.status_fact,
        conformed.conformed_line_dim,
        conformed.conformed_time_dim,
    ),
    "Warehouse loads": (
        replays.warehouse_full_run,
        replays.refine_raw_files,
        replays.arrival_star_load,
        replays.bike_star_load,
        replays.status_star_load,
        schedule.scheduled_runs_fail_fast,
        publishing.publish_star_catalog,
        takeover.reconcile_refined_tables,
        takeover.adopt_refined_tables,
    ),
    "History": (
        star_history.warehouse_version_history,
        arrival_history.arrival_fact_daily_appends,
        arrival_history.arrival_upsert,
        status_history.status_fact_current_view,
        bike_backfill.bike_fact_backfill,
        dimension_history.stop_name_history,
        dimension_history.bike_station_history,
    ),
    "Streams": (
        live_warehouse.stream_files_to_warehouse,
        arrival_streams.stream_arrival_fact,
        arrival_streams.stream_departure_board,
        arrival_streams.stream_line_windows,
        bike_streams.stream_bike_availability,
        status_streams.stream_status_versions,
        status_streams.stream_status_changes,
        status_streams.stream_disrupted_predictions,
        poll_streams.stream_poll_alerts,
    ),
    "Audits": (
        poll_audits.poll_run_outcomes,
        poll_audits.missed_polls,
        file_audits.raw_file_audit,
        file_audits.raw_schema_drift,
        bike_audits.bike_quarantine,
        bike_audits.bike_station_freshness,
        arrival_audits.arrival_field_profile,
        arrival_audits.arrival_id_conflicts,
        arrival_audits.arrival_landing_delays,
        arrival_audits.content_hash_collisions,
        star_audits.star_integrity,
    ),
    "Reports": (
        dashboards.bike_network_hourly,
        dashboards.network_hourly_overview,
        dashboards.warehouse_daily_activity,
        bike_reports.bike_station_profile,
        bike_reports.bike_outage_spells,
        bike_reports.bike_daily_turnover,
        bike_reports.bike_hourly_gap_fill,
        bike_reports.bike_rebalancing_top,
        disruptions.disruption_incidents,
        disruptions.disruption_end_revisions,
        disruptions.line_disruption_daily,
        disruptions.line_reliability,
        disruptions.concurrent_disruptions,
        disruptions.disruption_reason_terms,
        disruptions.arrivals_during_disruptions,
        volumes.arrival_rollup,
        volumes.busiest_stops_daily,
        stops.line_headways,
        stops.vehicle_bunching,
        stops.interchange_waits,
        vehicles.vehicle_duties,
        vehicles.segment_run_times,
        vehicles.route_patterns,
        vehicles.observed_timetable,
        vehicles.peak_vehicles,
        predictions.prediction_drift,
        predictions.vanished_predictions,
        sketches.approx_distinct_traffic,
        sketches.approx_wait_quantiles,
    ),
    "Stop network": (
        network.stop_network_components,
        network.fewest_rides_from_hub,
        network.earliest_arrival_from_hub,
        network.stop_importance,
    ),
    "Models": (
        bike_supply.bike_forecast,
        bike_supply.bike_empty_risk,
        bike_clusters.bike_station_clusters,
        bike_anomalies.bike_dock_anomalies,
        arrival_drift.arrival_drift_model,
        incident_duration.disruption_duration_model,
        incident_causes.disruption_cause_groups,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_SUBJECT.values() for job in jobs}
