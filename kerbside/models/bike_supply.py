"""Models that predict bike availability per station. Both take the output of ``get_hourly_counts``."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside import scratch
from kerbside.analytics.bikes import epoch_hour, is_empty, is_open, read_hourly_counts
from kerbside.functions.times import timestamp_literal, is_weekend
from kerbside.models.additive import AdditiveModel, Term
from kerbside.models.holdout import HOLDOUT_START

_SLOT_KEYS = ("station_id", "weekend", "hour")

_SEASONAL_TERMS = (
    Term(["station_id"], shrinkage=0),
    Term(["station_id", "hour"], shrinkage=1),
    Term(_SLOT_KEYS, shrinkage=0.25),
)


def _with_time_slot(hourly: DataFrame) -> DataFrame:
    return hourly.withColumns(
        {"weekend": is_weekend("hour_start"), "hour": F.hour("hour_start")}
    )


def forecast_bikes(hourly: DataFrame, holdout_start: datetime) -> DataFrame:
    """Fit each station's weekday and weekend seasonality, and forecast hourly bike counts from ``holdout_start`` on.

    Hours in which a station was closed carry no seasonal signal and are excluded from training.
    """
    observations = scratch.materialize(
        _with_time_slot(hourly).select(
            *_SLOT_KEYS, "hour_start", "bikes", "total_docks"
        )
    )
    is_training = F.col("hour_start") < timestamp_literal(holdout_start)
    model = AdditiveModel.fit(
        observations.filter(is_training & is_open()), "bikes", _SEASONAL_TERMS
    )
    holdout = observations.filter(~is_training).join(
        observations.filter(is_training).select("station_id").distinct(), "station_id"
    )
    return model.predict(holdout, "predicted").select(
        "station_id",
        "hour_start",
        "bikes",
        F.greatest("predicted", F.lit(0.0)).alias("predicted_bikes"),
    )


def _build_hour_pairs(hourly: DataFrame, holdout_start: datetime) -> DataFrame:
    """Pair consecutive open hours, and add features from the station's historical averages for that time slot.

    Training rows use leave-one-out averages; otherwise target leakage would make the model overweight them.
    """
    next_reading = F.lead(F.struct("hour_no", "hour_start", "bikes")).over(
        Window.partitionBy("station_id").orderBy("hour_no")
    )
    pairs = (
        _with_time_slot(hourly.filter(is_open()))
        .withColumn("hour_no", epoch_hour())
        .withColumn("next", next_reading)
        .filter(F.col("next.hour_no") == F.col("hour_no") + 1)
        .withColumn(
            "is_past", F.col("next.hour_start") < timestamp_literal(holdout_start)
        )
    )

    def leave_one_out_sum(value: Column) -> Column:
        training_value = F.when(F.col("is_past"), value).otherwise(0.0)
        return (
            F.sum(training_value).over(Window.partitionBy(*_SLOT_KEYS)) - training_value
        )

    def leave_one_out_mean(value: Column, default: Column) -> Column:
        return F.coalesce(
            F.try_divide(leave_one_out_sum(value), leave_one_out_sum(F.lit(1.0))),
            default,
        )

    bikes = F.col("bikes").cast("double")
    next_bikes = F.col("next.bikes").cast("double")
    return pairs.withColumns(
        {
            "projected": bikes + leave_one_out_mean(next_bikes - bikes, F.lit(0.0)),
            "usual_next": leave_one_out_mean(next_bikes, bikes),
        }
    )


def _fit_risk_model(examples: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression over ``inputs``.

    Falls back to 1 / (1 + projected) if the training data does not contain both classes.
    """
    inputs = F.col("inputs")
    training = examples.select(
        array_to_vector(inputs).alias("features"),
        F.col("empty_next_hour").cast("double").alias("label"),
    )
    if training.select("label").distinct().count() < 2:
        return F.exp(-inputs[1])
    model = LogisticRegression(regParam=0.001, tol=1e-4).fit(training)
    log_odds = model.intercept + sum(
        inputs[index] * float(weight) for index, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + F.exp(-log_odds))


def score_empty_risk(hourly: DataFrame, holdout_start: datetime) -> DataFrame:
    """Predict the probability that a station is empty an hour later, for each hour from ``holdout_start`` on.

    The logistic regression uses the current bike count, the count projected from the average change at this hour,
    the average count an hour later, and whether the station is currently empty.
    """
    log_counts = (
        F.log1p(F.greatest(F.col(name), F.lit(0.0)))
        for name in ("bikes", "projected", "usual_next")
    )
    examples = scratch.materialize(
        _build_hour_pairs(hourly, holdout_start).select(
            "station_id",
            "hour_start",
            "is_past",
            (F.col("next.bikes") <= 0).alias("empty_next_hour"),
            F.array(*log_counts, is_empty().cast("double")).alias("inputs"),
        )
    )
    holdout = examples.filter(F.col("hour_start") >= timestamp_literal(holdout_start))
    risk = _fit_risk_model(examples.filter("is_past"))
    return holdout.select(
        "station_id", "hour_start", "empty_next_hour", risk.alias("risk")
    )


def bike_forecast(
    spark: SparkSession, data_dir: str, holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Return predicted and actual bike counts per station and hour in the holdout period."""
    return forecast_bikes(read_hourly_counts(spark, data_dir), holdout_start)


def bike_empty_risk(
    spark: SparkSession, data_dir: str, holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Return each station's predicted risk of being empty an hour later, along with the actual outcome."""
    return score_empty_risk(read_hourly_counts(spark, data_dir), holdout_start)
