"""Alerts for feeds and stops with consecutive request failures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside import scratch
from kerbside.cleaning.responses import SOURCE_KEY, classify_responses
from kerbside.operators.matching import join_null_safe
from kerbside.operators.ranking import top_per_group
from kerbside.operators.reshape import union_all
from kerbside.operators.sequences import balanced_timeline
from kerbside.sinks.append_table import AppendTable
from kerbside.sinks.keyed_table import KeyedTable
from kerbside.sources.tables import stream_responses
from kerbside.streaming.job import StreamJob

ALERT_FAILURE_THRESHOLD = 3

_ORDER_COLUMNS = ("polled_at", "response_id")


def find_failure_runs(responses: DataFrame, prior_runs: DataFrame) -> DataFrame:
    """Return each source's runs of consecutive failures, regardless of length.

    ``first``, ``last`` and ``recovery`` hold the sort keys of the run's first failure, its last failure and the
    success that ended it. ``alerted_at`` is null for runs below the alert threshold. ``prior_runs`` contains
    alerted runs that immediately precede ``responses``; each is included as a single pre-aggregated row.
    """
    is_failure = F.col("fails")
    sort_key = F.struct(*_ORDER_COLUMNS)
    response_rows = responses.withColumns(
        {"failures": is_failure.cast("long"), "last": F.when(is_failure, sort_key)}
    )
    common_cols = [*SOURCE_KEY, "failures", "last"]
    combined = union_all(
        [
            response_rows.select(*common_cols, *_ORDER_COLUMNS),
            prior_runs.select(*common_cols, "first.*", "alerted_at"),
        ]
    )

    has_failures = F.col("failures") > 0
    success_flag = (~has_failures).cast("int")
    sliced, timeline = balanced_timeline(combined, SOURCE_KEY, _ORDER_COLUMNS)
    with_success_count = timeline.with_running_sum(sliced, "successes", success_flag)
    # Gaps and islands: a run's failures and the success that ends it have the same number of preceding successes.
    with_run_no = with_success_count.withColumn(
        "run_no", F.col("successes") - success_flag
    )
    run_keys = [*SOURCE_KEY, "run_no"]
    alerts = (
        top_per_group(
            with_run_no.filter(has_failures),
            run_keys,
            _ORDER_COLUMNS,
            ALERT_FAILURE_THRESHOLD,
        )
        .filter(F.col("rank_no") == ALERT_FAILURE_THRESHOLD)
        .select(*run_keys, F.col("polled_at").alias("alerted_at"))
    )
    return (
        union_all([with_run_no, alerts])
        .groupBy(*run_keys)
        .agg(
            F.min(F.when(has_failures, sort_key)).alias("first"),
            F.max("last").alias("last"),
            F.min("alerted_at").alias("alerted_at"),
            F.sum("failures").alias("failures"),
            F.max(F.when(~has_failures, sort_key)).alias("recovery"),
        )
        .filter(has_failures)
        .drop("run_no")
    )


class PollAlerts(StreamJob):
    """Raises an alert for each run of at least three failed requests and closes it on the next success.

    A late response can extend or split a run, so a source's runs are recomputed from its earliest response in
    the batch, or from the start of the stored run that contains that response. An alerted run whose failures
    all precede the batch is not rescanned, no matter how long the source has been down.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        seen_schema = "response_id bigint, feed string, stop_id string, polled_at timestamp_ntz, fails boolean, date date"
        sort_key_type = "struct<polled_at: timestamp_ntz, response_id: bigint>"
        runs_schema = f"""
            feed string, stop_id string, first {sort_key_type}, last {sort_key_type},
            alerted_at timestamp_ntz, failures bigint, recovery {sort_key_type}
        """
        self.seen = AppendTable(
            spark,
            f"{output_dir}/seen",
            seen_schema,
            ["response_id"],
            partition="date",
            time="polled_at",
        )
        self.runs = KeyedTable(
            spark, f"{output_dir}/failure_runs", runs_schema, [*SOURCE_KEY, "first"]
        )

    def prepare(self, responses: DataFrame) -> DataFrame:
        return (
            classify_responses(responses)
            .withColumn("date", F.to_date("polled_at"))
            .select(*self.seen.schema.names)
        )

    def absorb(self, batch: DataFrame) -> None:
        self.seen.append_new(batch)
        batch_starts = batch.groupBy(*SOURCE_KEY).agg(
            F.min(F.struct(*_ORDER_COLUMNS)).alias("since")
        )
        affected_runs = join_null_safe(
            self.runs.current(), batch_starts, SOURCE_KEY
        ).filter(F.col("recovery").isNull() | (F.col("recovery") >= F.col("since")))
        is_prior_alert = F.col("alerted_at").isNotNull() & (
            F.col("last") < F.col("since")
        )
        starts = batch_starts.unionByName(
            affected_runs.filter(~is_prior_alert).select(
                *SOURCE_KEY, F.col("first").alias("since")
            )
        )
        with scratch.cached(
            starts.groupBy(*SOURCE_KEY).agg(F.min("since").alias("since"))
        ) as affected_sources:
            recent = self.seen.read_since(
                affected_sources.agg(F.min("since.polled_at")).first()[0]
            )
            responses = join_null_safe(recent, affected_sources, SOURCE_KEY).filter(
                F.struct(*_ORDER_COLUMNS) >= F.col("since")
            )
            self.runs.revise(
                affected_runs,
                find_failure_runs(responses, affected_runs.filter(is_prior_alert)),
            )

    def current(self) -> DataFrame:
        alerts = self.runs.current().filter(F.col("alerted_at").isNotNull())
        return alerts.select(
            F.col("first.response_id").alias("first_response_id"),
            *SOURCE_KEY,
            F.col("first.polled_at").alias("failing_since"),
            "alerted_at",
            "failures",
            F.col("recovery.polled_at").alias("recovered_at"),
        )


def stream_poll_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Raise, update and close polling alerts from new responses, and return all alerts."""
    job = PollAlerts(spark, output or scratch.new_scratch_path(spark, "poll_alerts"))
    return job.catch_up(stream_responses(spark, data_dir))
