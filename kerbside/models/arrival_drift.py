"""A model of arrival drift: the change between a call's first and last predicted arrival times."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside import scratch
from kerbside.cleaning.arrivals import CALL_KEY, get_plausible_predictions
from kerbside.functions.times import (
    QUARTER_HOUR,
    from_epoch_seconds,
    timestamp_literal,
    is_weekend,
)
from kerbside.models.additive import AdditiveModel, Term
from kerbside.models.holdout import HOLDOUT_START
from kerbside.sources.feeds import ARRIVALS
from kerbside.sources.tables import read_feed

# A reused id can make a call appear to drift by days. For training, drifts are clipped to this many
# interquartile ranges beyond the quartiles.
_OUTLIER_FENCE = 3

_TERMS = (
    Term(["line_id"], shrinkage=2, slope_on="horizon"),
    Term(["weekend", "hour"], shrinkage=5, slope_on="horizon"),
)


def compute_call_drifts(feed: DataFrame) -> DataFrame:
    """Compute the drift of each call seen in multiple polls, with features taken from its first observation."""
    observation = F.struct("landed_at", "second", "time_to_station")
    first_last_aggs = F.min(observation).alias("first"), F.max(observation).alias(
        "last"
    )
    calls = get_plausible_predictions(feed).groupBy(*CALL_KEY).agg(*first_last_aggs)
    first_expected = from_epoch_seconds("first.second")
    return calls.filter(F.col("first.landed_at") < F.col("last.landed_at")).select(
        *CALL_KEY,
        (F.col("last.second") - F.col("first.second")).alias("drift_seconds"),
        F.col("first.landed_at").alias("first_landed_at"),
        F.col("last.landed_at").alias("last_landed_at"),
        (F.col("first.time_to_station") / QUARTER_HOUR).alias("horizon"),
        is_weekend(first_expected).alias("weekend"),
        F.hour(first_expected).alias("hour"),
    )


def fit_drift(calls: DataFrame) -> AdditiveModel:
    """Fit per-line bias and per-hour congestion effects, each with a slope on the prediction horizon."""
    quartiles = calls.agg(
        F.percentile_approx("drift_seconds", [0.25, 0.5, 0.75])
    ).first()[0]
    q1, median, q3 = quartiles or (0, 0, 0)
    outlier_margin = _OUTLIER_FENCE * (q3 - q1)
    clipped = F.greatest(
        F.least("drift_seconds", F.lit(q3 + outlier_margin)), F.lit(q1 - outlier_margin)
    )
    return AdditiveModel.fit(
        calls.withColumn("clipped", clipped), "clipped", _TERMS, intercept=median
    )


def predict_drift(feed: DataFrame, holdout_start: datetime) -> DataFrame:
    """Train on calls last seen before ``holdout_start``, and predict drift for those first seen at or after it."""
    calls = scratch.materialize(compute_call_drifts(feed))
    model = fit_drift(
        calls.filter(F.col("last_landed_at") < timestamp_literal(holdout_start))
    )
    holdout_calls = calls.filter(
        F.col("first_landed_at") >= timestamp_literal(holdout_start)
    )
    return model.predict(holdout_calls, "predicted_drift").select(
        *CALL_KEY, "drift_seconds", "predicted_drift"
    )


def arrival_drift_model(
    spark: SparkSession, data_dir: str, holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Return the predicted and actual drift of calls in the holdout period."""
    return predict_drift(read_feed(spark, data_dir, ARRIVALS), holdout_start)
