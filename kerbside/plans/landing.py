"""The extract stage: validate feed API responses and write the usable ones to the raw layer."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside import scratch
from kerbside.cleaning.responses import classify_responses
from kerbside.operators.reshape import union_all
from kerbside.sinks.landed_polls import LandedPolls
from kerbside.sources.feeds import FEEDS
from kerbside.sources.raw_layer import landing_key
from kerbside.sources.tables import read_responses

log = logging.getLogger(__name__)


def judge_responses(responses_df: DataFrame, landed_polls: LandedPolls) -> DataFrame:
    """Determine the ``outcome`` of each response, parsing payloads once and without shuffling them.

    ``stored_ids`` lists the responses already stored in the lake under the same ``landing_key``.
    """
    is_usable = F.col("verdict") == "usable"
    classified_df = classify_responses(responses_df).select(
        "response_id",
        "feed",
        "polled_at",
        "verdict",
        F.when(
            is_usable, landing_key(F.col("feed"), F.col("stop_id"), F.col("polled_at"))
        ).alias("landing_key"),
        F.when(is_usable, F.col("entries")).otherwise(0).alias("record_count"),
    )
    classified_df, metrics = scratch.materialize_with_metrics(
        classified_df, F.expr("collect_set(string(date(polled_at))) AS dates")
    )
    stored_df = landed_polls.keys_on(set(metrics["dates"])).withColumn(
        "stored_id", F.col("response_id")
    )
    latest_df = (
        union_all(
            [
                classified_df.filter(is_usable).select("landing_key", "response_id"),
                stored_df,
            ]
        )
        .groupBy("landing_key")
        .agg(
            F.max("response_id").alias("response_id"),
            F.collect_set("stored_id").alias("stored_ids"),
        )
        .drop("landing_key")
    )
    outcome = (
        F.when(~is_usable, F.col("verdict"))
        .when(F.col("stored_ids").isNotNull(), "landed")
        .otherwise("replaced")
    )
    return scratch.materialize(
        classified_df.join(latest_df, "response_id", "left").withColumn(
            "outcome", outcome
        )
    )


def _log_totals(outcomes_df: DataFrame) -> None:
    feed_label = F.when(
        F.col("feed").isin([feed.name for feed in FEEDS]), F.col("feed")
    ).otherwise("other feeds")
    totals_df = outcomes_df.groupBy(feed_label, "outcome").agg(
        F.count("*"), F.sum("record_count")
    )
    for feed_name, outcome, response_count, record_count in sorted(totals_df.collect()):
        if outcome == "landed":
            log.info(
                "%s: stored %d records from %d responses",
                feed_name,
                record_count,
                response_count,
            )
        else:
            log.warning(
                "%s: stored nothing for %d %s responses",
                feed_name,
                response_count,
                outcome,
            )


def store_landed(
    responses_df: DataFrame, outcomes_df: DataFrame, landed_polls: LandedPolls
) -> None:
    """Append the 'landed' payloads that are not yet stored, then mark the ones they supersede as replaced."""
    landed_df = outcomes_df.filter(F.col("outcome") == "landed")
    new_df = landed_df.filter(
        ~F.array_contains("stored_ids", F.col("response_id"))
    ).select("response_id", "landing_key")
    replaced_df = landed_df.select(
        F.explode(F.array_remove("stored_ids", F.col("response_id"))).alias(
            "response_id"
        )
    )
    if not new_df.isEmpty():
        landed_polls.append(responses_df.join(new_df, "response_id"))
    if not replaced_df.isEmpty():
        landed_polls.replaced.append_new(replaced_df)
    _log_totals(outcomes_df)


def land_responses(responses_df: DataFrame, landed_polls: LandedPolls) -> DataFrame:
    """Store each usable payload unchanged under its landing key, and return every response's outcome.

    The outcome is 'failed', 'invalid' or 'empty' for a response that has nothing to store. Requests repeated
    within a second share a key: the last is 'landed' and the others are 'replaced', even across runs.
    """
    outcomes_df = judge_responses(responses_df, landed_polls)
    store_landed(responses_df, outcomes_df, landed_polls)
    return outcomes_df.select(
        "response_id", "feed", "outcome", "landing_key", "record_count"
    )


def land_poll_responses(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pool_stops: bool = False,
) -> DataFrame:
    """Land the logged responses in the lake at ``output`` and return the outcome of each."""
    landed_polls = LandedPolls(
        spark, output or scratch.new_scratch_path(spark, "lake"), pool_stops
    )
    return land_responses(read_responses(spark, data_dir), landed_polls)
