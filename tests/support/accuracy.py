"""Metrics that evaluate model output against held-out ground truth, computed independently of Spark.

Each metric first checks that the result has exactly the rows and ground-truth values derived from the source tables.
"""

import numpy as np
import pandas as pd
import pyarrow as pa

from kerbside.cleaning.sql import HOURLY_COUNTS, NONEMPTY_INCIDENTS, TIMED_PREDICTIONS
from kerbside.models.holdout import HOLDOUT_START
from tests.support.compare import assert_same_table, run_sql

_HOLDOUT_START_SQL = f"TIMESTAMP '{HOLDOUT_START}'"

_CALLS = f"""
    SELECT fact_arrival_id, station_id, line_id, min(landed_at) AS first_at, max(landed_at) AS last_at,
           date_diff('second', first(arrives_at ORDER BY landed_at, arrives_at),
                     last(arrives_at ORDER BY landed_at, arrives_at)) AS drift_seconds
    FROM ({TIMED_PREDICTIONS})
    WHERE fact_arrival_id || station_id || line_id IS NOT NULL
      AND arrives_at IS NOT NULL AND time_to_station BETWEEN 0 AND 3599
    GROUP BY ALL HAVING first_at < last_at
"""


def _join_ground_truth(
    result: pa.Table, ground_truth_sql: str, data_dir: str
) -> pd.DataFrame:
    expected = run_sql(ground_truth_sql, data_dir)
    assert_same_table(result.select(expected.column_names), expected)
    (prediction_col,) = set(result.column_names) - set(expected.column_names)
    df = result.to_pandas()
    assert np.isfinite(df[prediction_col]).all()
    return df


def _query_scalar(statement: str, data_dir: str) -> float:
    return run_sql(statement, data_dir).to_pandas().iloc[0, 0]


def _relative_absolute_error(errors: pd.Series, baseline_errors: pd.Series) -> float:
    return (
        errors.abs().sum() / baseline_errors.abs().sum()
        if baseline_errors.any()
        else np.nan
    )


def forecast_error(result: pa.Table, data_dir: str) -> float:
    """Return the mean absolute error relative to a baseline of each station's historical mean."""
    station_means_sql = f"SELECT station_id, avg(bikes) AS mean FROM ({HOURLY_COUNTS}) WHERE hour_start < {_HOLDOUT_START_SQL} GROUP BY ALL"
    ground_truth_sql = f"""
        SELECT station_id, hour_start, bikes FROM ({HOURLY_COUNTS})
        QUALIFY hour_start >= {_HOLDOUT_START_SQL} AND min(hour_start) OVER (PARTITION BY station_id) < {_HOLDOUT_START_SQL}
    """
    df = _join_ground_truth(result, ground_truth_sql, data_dir).merge(
        run_sql(station_means_sql, data_dir).to_pandas()
    )
    assert (df.predicted_bikes >= 0).all()
    return _relative_absolute_error(
        df.bikes - df.predicted_bikes, df.bikes - df["mean"]
    )


def risk_auc(result: pa.Table, data_dir: str) -> float:
    """Return the area under the ROC curve."""
    ground_truth_sql = f"""
        WITH open AS (FROM ({HOURLY_COUNTS}) WHERE total_docks > 0 AND hour_start >= {_HOLDOUT_START_SQL})
        SELECT a.station_id, a.hour_start, b.bikes <= 0 AS empty_next_hour
        FROM open AS a JOIN open AS b ON a.station_id = b.station_id AND a.hour_start + INTERVAL 1 HOUR = b.hour_start
    """
    df = _join_ground_truth(result, ground_truth_sql, data_dir)
    assert df.risk.between(0, 1).all()
    positive_ranks = df.risk.rank()[df.empty_next_hour]
    return (
        (positive_ranks.mean() - (len(positive_ranks) + 1) / 2)
        / (len(df) - len(positive_ranks))
        if 0 < len(positive_ranks) < len(df)
        else np.nan
    )


def cluster_spread(result: pa.Table, data_dir: str) -> float:
    """Return the ratio of the within-cluster to the total sum of squares for the daily profiles."""
    fill_rates_sql = f"""
        SELECT *, bikes / total_docks AS fill, hour(hour_start) AS hour FROM ({HOURLY_COUNTS}) WHERE total_docks > 0
    """
    ground_truth_sql = f"SELECT station_id, avg(fill) AS mean_fill FROM ({fill_rates_sql}) GROUP BY ALL"
    df = _join_ground_truth(result, ground_truth_sql, data_dir).set_index("station_id")
    assert df.cluster_no.between(0, 3).all()
    if df.empty:
        return np.nan
    hourly_fill_rates = (
        run_sql(fill_rates_sql, data_dir)
        .to_pandas()
        .pivot_table("fill", "hour", "station_id")
        .reindex(range(24))
    )
    profiles = hourly_fill_rates.fillna(df.mean_fill).T
    residuals = profiles - profiles.groupby(df.cluster_no).transform("mean")
    return _relative_absolute_error(
        (residuals**2).sum(), ((profiles - profiles.mean()) ** 2).sum()
    )


def drift_error(result: pa.Table, data_dir: str) -> float:
    """Return the mean absolute error relative to a historical median baseline."""
    ground_truth_sql = f"SELECT * EXCLUDE (first_at, last_at) FROM ({_CALLS}) WHERE first_at >= {_HOLDOUT_START_SQL}"
    df = _join_ground_truth(result, ground_truth_sql, data_dir)
    median = _query_scalar(
        f"SELECT median(drift_seconds) FROM ({_CALLS}) WHERE last_at < {_HOLDOUT_START_SQL}",
        data_dir,
    )
    return _relative_absolute_error(
        df.drift_seconds - df.predicted_drift, df.drift_seconds - median
    )


def duration_error(result: pa.Table, data_dir: str) -> float:
    """Return the mean absolute error of log durations relative to a historical median baseline."""
    ended_incidents_sql = f"FROM ({NONEMPTY_INCIDENTS}) WHERE NOT open_ended"
    ground_truth_sql = f"SELECT line_id, status, starts_at, duration_seconds {ended_incidents_sql} AND starts_at >= {_HOLDOUT_START_SQL}"
    df = _join_ground_truth(result, ground_truth_sql, data_dir)
    assert (df.predicted_seconds > 0).all()
    historical_incidents_sql = f"{ended_incidents_sql} AND greatest(starts_at, last_seen_at) < {_HOLDOUT_START_SQL}"
    median = _query_scalar(
        f"SELECT median(duration_seconds) {historical_incidents_sql}", data_dir
    )
    return _relative_absolute_error(
        np.log(df.predicted_seconds / df.duration_seconds),
        np.log(median / df.duration_seconds),
    )
