"""Predict an incident's duration from its first notice."""

import math
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside import scratch
from kerbside.cleaning.notices import get_nonempty_incidents
from kerbside.functions.text import extract_words
from kerbside.functions.times import HOUR, from_epoch_seconds, timestamp_literal
from kerbside.models.holdout import HOLDOUT_START
from kerbside.sources.feeds import STATUS
from kerbside.sources.tables import read_feed

# Words and statuses are hashed into separate feature spaces, so a status never collides with a word.
_FEATURE_SIZES = {"words": 1 << 15, "statuses": 1 << 10}


def _build_examples(feed: DataFrame) -> DataFrame:
    duration = F.col("end") - F.col("start")
    closed_incidents = (
        get_nonempty_incidents(feed)
        .filter(~F.col("open_ended"))
        .fillna({"first_reason": ""})
    )
    return closed_incidents.select(
        "line_id",
        "status",
        from_epoch_seconds("start").alias("starts_at"),
        duration.alias("duration_seconds"),
        "last_seen_at",
        extract_words("first_reason").alias("words"),
        F.array("status").alias("statuses"),
        F.log(duration).alias("label"),
    )


def _fit_duration_model(examples: DataFrame, num_examples: int) -> PipelineModel:
    """Fit a sparse linear model of the log duration.

    Most words are place names with no predictive value. The regularisation strength is roughly the noise in one
    coefficient, which shrinks theirs to zero and keeps the status and the words describing the cause.
    """
    hashing_stages = [
        HashingTF(
            inputCol=name, outputCol=f"hashed_{name}", numFeatures=size, binary=True
        )
        for name, size in _FEATURE_SIZES.items()
    ]
    assembler = VectorAssembler(
        inputCols=[stage.getOutputCol() for stage in hashing_stages],
        outputCol="features",
    )
    regression = LinearRegression(
        regParam=0.4 / math.sqrt(num_examples),
        elasticNetParam=0.8,
        solver="l-bfgs",
        tol=1e-4,
    )
    return Pipeline(stages=[*hashing_stages, assembler, regression]).fit(examples)


def predict_durations(feed: DataFrame, holdout_start: datetime) -> DataFrame:
    """Train on incidents that ended before ``holdout_start`` and predict those that start at or after it."""
    examples = scratch.materialize(_build_examples(feed))
    train_df = examples.filter(
        F.greatest("starts_at", "last_seen_at") < timestamp_literal(holdout_start)
    )
    holdout_df = examples.filter(F.col("starts_at") >= timestamp_literal(holdout_start))

    train_count, min_label, mean_label, max_label = train_df.agg(
        F.count("*"), F.min("label"), F.avg("label"), F.max("label")
    ).first()
    if train_count and min_label < max_label:
        holdout_df = _fit_duration_model(train_df, train_count).transform(holdout_df)
        log_seconds = F.greatest(
            F.least("prediction", F.lit(max_label)), F.lit(min_label)
        )
    else:
        # Fall back to a constant if the training set is empty or all its labels are equal.
        log_seconds = F.lit(mean_label if train_count else math.log(HOUR))
    predicted_seconds = F.exp(log_seconds).alias("predicted_seconds")
    return holdout_df.select(
        "line_id", "status", "starts_at", "duration_seconds", predicted_seconds
    )


def disruption_duration_model(
    spark: SparkSession, data_dir: str, holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Return the predicted and actual durations of the holdout incidents."""
    return predict_durations(read_feed(spark, data_dir, STATUS), holdout_start)
