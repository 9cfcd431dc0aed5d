import math
import random
from datetime import datetime, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from kerbside.analytics.bikes import read_hourly_counts
from kerbside.cleaning.notices import get_nonempty_incidents
from kerbside.cleaning.sql import HOURLY_COUNTS, NONEMPTY_INCIDENTS
from kerbside.frames import create_local_df
from kerbside.functions.times import timestamp_literal
from kerbside.models.additive import AdditiveModel, Term
from kerbside.models.arrival_drift import arrival_drift_model, predict_drift
from kerbside.models.bike_anomalies import bike_dock_anomalies, score_days
from kerbside.models.bike_clusters import bike_station_clusters, cluster_stations
from kerbside.models.bike_supply import (
    bike_empty_risk,
    bike_forecast,
    forecast_bikes,
    score_empty_risk,
)
from kerbside.models.holdout import HOLDOUT_START
from kerbside.models.incident_causes import (
    UNEXPLAINED,
    disruption_cause_groups,
    find_causes,
    summarize_disruption_by_cause,
    with_causes,
)
from kerbside.models.incident_duration import (
    disruption_duration_model,
    predict_durations,
)
from tests.support import accuracy
from tests.support.compare import assert_same_table, rows_of, run_sql
from tests.support.rows import create_input_df, line, notice, prediction

MODEL_METRICS = {
    bike_forecast: accuracy.forecast_error,
    bike_empty_risk: accuracy.risk_auc,
    bike_station_clusters: accuracy.cluster_spread,
    arrival_drift_model: accuracy.drift_error,
    disruption_duration_model: accuracy.duration_error,
}
HOURLY_SCHEMA = """
    station_id string, hour_start timestamp_ntz,
    bikes int, empty_docks int, total_docks int, standard_bikes int, ebikes int
"""


@pytest.fixture
def sample(samples):
    return str(samples / "sf0.01")


def hours(offset: float) -> datetime:
    return HOLDOUT_START + timedelta(hours=offset)


@pytest.mark.parametrize(
    "job, lowest, highest",
    [
        (bike_forecast, 0, 0.75),
        (bike_empty_risk, 0.8, 1),
        (bike_station_clusters, 0, 0.3),
        (arrival_drift_model, 0, 0.9),
        (disruption_duration_model, 0, 0.75),
    ],
)
def test_model_outperforms_baseline(spark, sample, job, lowest, highest):
    assert lowest <= MODEL_METRICS[job](job(spark, sample).toArrow(), sample) <= highest


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
@pytest.mark.parametrize("job", MODEL_METRICS)
def test_model_scores_expected_rows_on_edge_case_and_empty_tables(
    request, spark, job, tables
):
    data_dir = request.getfixturevalue(tables)
    MODEL_METRICS[job](job(spark, data_dir).toArrow(), data_dir)


@pytest.mark.parametrize(
    "model, estimate, changed_from",
    [(forecast_bikes, "predicted_bikes", 0), (score_empty_risk, "risk", 9)],
)
def test_bike_models_do_not_leak_future_data(
    spark, sample, model, estimate, changed_from
):
    hourly_df = read_hourly_counts(spark, sample)
    masked_bikes = F.when(
        F.col("hour_start") < timestamp_literal(hours(changed_from)), F.col("bikes")
    ).otherwise(0)

    def collect_predictions(counts_df):
        early_df = model(counts_df, HOLDOUT_START).filter(
            F.col("hour_start") < timestamp_literal(hours(9))
        )
        return {
            (station, hour): value
            for station, hour, value in rows_of(
                early_df, "station_id", "hour_start", estimate
            )
        }

    assert collect_predictions(
        hourly_df.withColumn("bikes", masked_bikes)
    ) == pytest.approx(collect_predictions(hourly_df), abs=1e-6)


def test_drift_prediction_uses_only_first_observation(spark):
    def make_arrival_rows(arrival_id, start, drift):
        first_row = prediction(arrival_id, hours(start + 0.5), hours(start))
        return [
            first_row,
            prediction(
                arrival_id,
                hours(start + 0.5) + timedelta(seconds=drift),
                hours(start + 0.25),
            ),
        ]

    train_rows = [
        row
        for n in range(20)
        for row in make_arrival_rows(f"past-{n}", -n - 1, 100 + n)
    ]
    feed_df = create_input_df(
        spark,
        "arrival_feed",
        train_rows
        + make_arrival_rows("calm", 1, 0)
        + make_arrival_rows("wild", 1, 5000)
        + make_arrival_rows("astride", -0.1, 9000),
    )
    (low_drift, first_prediction), (high_drift, second_prediction) = rows_of(
        predict_drift(feed_df, HOLDOUT_START), "drift_seconds", "predicted_drift"
    )
    assert (low_drift, high_drift) == (0, 5000)
    assert first_prediction == second_prediction == pytest.approx(110, abs=10)


def test_duration_prediction_uses_only_first_reason(spark):
    def make_incident_rows(line_id, start, duration, *reasons):
        period = (hours(start), hours(start + duration))
        notices = (notice(line_id, "Delays", reason, period) for reason in reasons)
        return [
            line(line_id, [status_notice], hours(start + n / 4))
            for n, status_notice in enumerate(notices)
        ]

    train_rows = [
        row
        for n in range(40)
        for row in make_incident_rows(
            f"L{n}", -50, *[(1, "a swan"), (8, "flooding")][n % 2]
        )
    ]
    holdout_rows = make_incident_rows(
        "a", 1, 8, "a swan", "flooding"
    ) + make_incident_rows("b", 1, 1, "flooding", "a swan")
    feed_df = create_input_df(
        spark,
        "status_feed",
        train_rows + holdout_rows + make_incident_rows("c", 1, 1, None),
    )
    predicted = dict(
        rows_of(
            predict_durations(feed_df, HOLDOUT_START), "line_id", "predicted_seconds"
        )
    )
    assert predicted["a"] < 1.5 * 3600 < predicted["c"] < 6 * 3600 < predicted["b"]


def predict_incident_hours(spark, train_incidents, reasons):
    """Train on (duration, reason) pairs and return the predicted duration in hours for each of the given reasons."""
    incidents = [(-50, *incident) for incident in train_incidents] + [
        (1, 1, reason) for reason in reasons
    ]
    polls = [
        line(
            "L",
            [
                notice(
                    f"{n:05}", "Delays", reason, (hours(start), hours(start + duration))
                )
            ],
            hours(start),
        )
        for n, (start, duration, reason) in enumerate(incidents)
    ]
    predictions_df = predict_durations(
        create_input_df(spark, "status_feed", polls), HOLDOUT_START
    )
    return [
        seconds / 3600
        for _, seconds in rows_of(predictions_df, "line_id", "predicted_seconds")
    ]


@pytest.mark.parametrize("examples", [9, 10])
def test_duration_model_learns_from_small_training_sets(spark, examples):
    short_hours, long_hours = predict_incident_hours(
        spark, ([(1, "a swan"), (8, "flooding")] * 5)[:examples], ["a swan", "flooding"]
    )
    assert short_hours < 1.5 and long_hours > 6


def test_rare_cause_in_large_vocabulary_affects_prediction(spark):
    places = ["".join(letters) for letters in product("abcdefghijk", repeat=3)]
    common_incidents = [(1 + n % 2, " ".join(places[n // 4 :: 40])) for n in range(160)]
    baseline_hours, rare_cause_hours = predict_incident_hours(
        spark, common_incidents + [(30, "landslide")] * 3, ["", "landslide"]
    )
    assert rare_cause_hours > 5 * baseline_hours


def test_additive_model_recovers_group_trends_and_uses_intercept_for_unseen_groups(
    spark,
):
    trends = [("a", 1.0, 2), ("b", 9.0, -1)]
    rows = [
        (group, float(x), level + slope * x)
        for group, level, slope in trends
        for x in range(4)
    ]
    schema = "group string, x double, y double"
    model = AdditiveModel.fit(
        create_local_df(spark, schema, rows),
        "y",
        [Term(["group"], 0, "x")],
        intercept=5,
    )
    test_df = create_local_df(spark, schema, [(group, 10.0, None) for group in "abc"])
    assert dict(
        rows_of(model.predict(test_df, "guess"), "group", "guess")
    ) == pytest.approx({"a": 21, "b": -1, "c": 5})


def test_clustering_handles_fewer_stations_than_clusters(spark):
    single_station_df = create_local_df(
        spark, HOURLY_SCHEMA, [("D1", hours(0), 5, 5, 10, 5, 0)]
    )
    assert rows_of(cluster_stations(single_station_df)) == [("D1", 0.5, 0)]


def test_flags_injected_faults_without_false_positives(spark):
    rng, faulty_day, rows = random.Random(1), 9, []
    faults = ["frozen", "lost_docks", "miscounted", "off_rhythm", "silent"]
    for station, day, hour in product(["healthy", *faults], range(21), range(24)):
        fault = station if day == faulty_day else None
        seasonality = (
            12 * math.sin(hour / 24 * math.tau) * (-1 if fault == "off_rhythm" else 1)
        )
        bikes = (
            20
            if fault == "frozen"
            else round(
                20 + (0 if station == "frozen" else seasonality) + rng.uniform(-3, 3)
            )
        )
        docks = 36 if fault == "lost_docks" else 60
        standard_bikes = 0 if fault == "miscounted" else bikes
        if fault != "silent":
            rows.append(
                (
                    station,
                    hours(24 * day + hour),
                    bikes,
                    docks - bikes,
                    docks,
                    standard_bikes,
                    0,
                )
            )

    flagged_df = score_days(create_local_df(spark, HOURLY_SCHEMA, rows)).filter(
        "is_flagged"
    )
    assert rows_of(flagged_df, "station_id", "date", "symptom") == [
        (fault, hours(24 * faulty_day).date(), fault) for fault in faults
    ]


def test_flags_each_day_of_long_reporting_gap_and_scores_partial_day(spark):
    def make_reports(station, days, day_hours=range(24)):
        return [
            (station, hours(24 * day + n), n, 30 - n, 30, n, 0)
            for day in days
            for n in day_hours
        ]

    rows = (
        make_reports("eight", [*range(5), *range(13, 40)])
        + make_reports("thirty", range(10))
        + make_reports("clock", [-9000], [0])
    )
    rows += make_reports("clock", range(40)) + make_reports("new", [39], range(19, 24))
    scores_df = score_days(
        create_local_df(spark, HOURLY_SCHEMA, rows),
        watched=(hours(0), hours(40 * 24 - 1)),
    )
    missing_days = [
        *product(["eight"], range(5, 13)),
        *product(["thirty"], range(10, 40)),
    ]
    assert rows_of(scores_df.filter("is_flagged"), "station_id", "date", "symptom") == [
        (station, hours(24 * day).date(), "silent") for station, day in missing_days
    ]
    assert rows_of(scores_df.filter("station_id = 'new'"), "hours", "score") == [(5, 0)]


@pytest.mark.parametrize(
    "wordings",
    [
        [
            "Delays due to {cause} at {place}.",
            "No trains to {place} because of {cause}; sorry.",
            "Cause: {cause}.",
        ],
        ["{Cause} at {place}."],
        [
            "{Cause} at {place}.",
            "{Cause} near {place}.",
            "{Cause} between {place} and the depot.",
        ],
        [
            "{place} line: delays from {cause} today.",
            "{place} line: shut after {cause}.",
        ],
        [
            "{Cause} near {place}.",
            "{Cause} is holding trains at {place}.",
            "{place} is shut after {cause}.",
        ],
    ],
)
def test_extracts_causes_regardless_of_length_or_position(spark, wordings):
    ten_word_cause = "an object which somebody left lying across both running rails"
    causes = ["snow", "fog", "signal failure", "power failure", ten_word_cause]
    reasons = [
        template.format(cause=cause, Cause=cause.capitalize(), place=place)
        for template, cause, place in product(wordings, causes, ["Oak Hill", "Ødal"])
    ]
    causes_df = find_causes(
        create_local_df(spark, "reason_id int, reason string", enumerate(reasons))
    )
    assert [cause for _, cause in rows_of(causes_df)] == [
        cause for _, cause, _ in product(wordings, causes, range(2))
    ]


def test_groups_causes_across_templates_without_double_counting_overlaps(spark):
    templates = [
        "Minor delays due to {cause} at {place}.",
        "No service beyond {place} because of {cause}; tickets are accepted on buses.",
        "Trains skip {place} following {cause} earlier today.",
    ]
    causes = ["a signal failure", "flooding", "a faulty train", "strike action"]
    places = ["Elm Row", "Ødal"]
    reasons = [
        template.format(cause=cause, place=place)
        for template, cause, place in product(templates, causes, places)
    ]
    polls = [
        line("Red", [notice("red", f"Status {n}", reason, (hours(0), hours(1)))])
        for n, reason in enumerate([*reasons, None])
    ]
    summary_df = summarize_disruption_by_cause(
        with_causes(
            get_nonempty_incidents(create_input_df(spark, "status_feed", polls))
        )
    )
    assert rows_of(summary_df, "cause", "incidents", "disrupted_seconds") == sorted(
        [(UNEXPLAINED, 1, 3600), *((cause, 6, 3600) for cause in causes)]
    )


@pytest.mark.parametrize("tables", ["sample", "odd_dir", "empty_dir"])
def test_aggregations_include_all_incidents_and_station_days(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    incident_count = sum(
        count
        for (count,) in rows_of(disruption_cause_groups(spark, data_dir), "incidents")
    )
    assert incident_count == run_sql(NONEMPTY_INCIDENTS, data_dir).num_rows
    station_days_sql = f"SELECT station_id, hour_start::DATE AS date, count(*) AS hours FROM ({HOURLY_COUNTS}) GROUP BY ALL"
    reported_days_df = (
        bike_dock_anomalies(spark, data_dir)
        .filter("hours > 0")
        .select("station_id", "date", "hours")
    )
    assert_same_table(reported_days_df.toArrow(), run_sql(station_days_sql, data_dir))
