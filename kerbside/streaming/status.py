"""Live tables built from the stream of line statuses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside import scratch
from kerbside.cleaning.arrivals import predictions
from kerbside.cleaning.notices import explode_validity_periods, explode_statuses
from kerbside.functions.times import QUARTER_HOUR, parse_timestamp, period_start
from kerbside.operators.ranking import latest_per_key
from kerbside.operators.reshape import union_all
from kerbside.operators.sequences import Timeline
from kerbside.sinks.append_table import AppendTable
from kerbside.sinks.keyed_table import KeyedTable
from kerbside.sources.feeds import ARRIVALS, STATUS
from kerbside.sources.tables import stream_feed
from kerbside.star.status import FACT, with_business_key, with_time_ids
from kerbside.steps import run_concurrently
from kerbside.streaming.job import StreamJob


class StatusVersions(StreamJob):
    """Stores one version of each status fact per distinct reason text."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.versions = AppendTable(
            spark,
            f"{output_dir}/versions",
            f"{FACT.ddl}, id string, date date",
            partition="date",
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        return with_time_ids(explode_validity_periods(feed)).select(
            *FACT.keys, "reason"
        )

    def absorb(self, batch: DataFrame) -> None:
        versions = FACT.identified(with_business_key(batch.distinct()))
        self.versions.append_new(versions.withColumn("date", FACT.storage_date()))

    def current(self) -> DataFrame:
        return self.versions.read().drop("date")


def get_line_states_since(statuses: DataFrame, affected_lines: DataFrame) -> DataFrame:
    """Return each affected line's state at every poll from its own ``since`` onward, filtering before aggregation."""
    return (
        statuses.join(affected_lines, "line_name")
        .filter(F.col("landed_at") >= F.col("since"))
        .groupBy("line_name", "since", F.col("landed_at").alias("changed_at"))
        .agg(
            F.array_join(F.sort_array(F.collect_set("status")), "+").alias("new_state")
        )
    )


class StatusChanges(StreamJob):
    """Maintains a change log of each line's set of statuses.

    A late poll can add, move or invalidate an entry, so a line's log is recomputed from its earliest poll in
    the batch, using the last entry before that poll as the initial state.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        seen_schema = (
            "line_name string, landed_at timestamp_ntz, status string, date date"
        )
        changes_schema = "line_name string, changed_at timestamp_ntz, old_state string, new_state string"
        keys = ["line_name", "landed_at", "status"]
        self.seen = AppendTable(
            spark,
            f"{output_dir}/seen",
            seen_schema,
            keys,
            partition="date",
            time="landed_at",
        )
        self.changes = KeyedTable(
            spark, f"{output_dir}/changes", changes_schema, ["line_name", "changed_at"]
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        return (
            explode_statuses(feed)
            .select(
                "line_name", "landed_at", "status", F.to_date("landed_at").alias("date")
            )
            .dropna()
        )

    def absorb(self, batch: DataFrame) -> None:
        self.seen.append_new(batch)
        affected_lines = batch.groupBy("line_name").agg(
            F.min("landed_at").alias("since")
        )
        needs_recompute = F.col("changed_at") >= F.col("since")

        existing = self.changes.current().join(affected_lines, "line_name")
        states = get_line_states_since(
            self.seen.read_since(batch.agg(F.min("landed_at")).first()[0]),
            affected_lines,
        )
        initial_states = latest_per_key(
            existing.filter(~needs_recompute),
            ["line_name", "since"],
            ["changed_at", "new_state"],
        )
        changes = (
            Timeline(["line_name"], ["changed_at"], F.to_date("changed_at"))
            .with_previous(states.unionByName(initial_states), "new_state")
            .withColumn("old_state", F.col("previous.new_state"))
            .filter(
                needs_recompute & ~F.col("old_state").eqNullSafe(F.col("new_state"))
            )
        )
        self.changes.revise(existing.filter(needs_recompute), changes)

    def current(self) -> DataFrame:
        return self.changes.current()


class DisruptedPredictions(StreamJob):
    """Finds predictions made in a 15-minute slot in which their line had an active notice.

    Both sides of the join are stored, then joined for each line and slot affected by a batch. Matches are
    therefore found regardless of which stream arrives first or how late the other is.
    """

    # Salt buckets per line and slot, to mitigate join skew when one key has many predictions.
    _SALTS = 16

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)

        def create_table(name: str, *string_cols: str) -> AppendTable:
            schema = ", ".join(
                [
                    *(f"{column} string" for column in string_cols),
                    "slot_start timestamp_ntz, date date",
                ]
            )
            keys = [*string_cols, "slot_start"]
            return AppendTable(
                spark,
                f"{output_dir}/{name}",
                schema,
                keys,
                partition="date",
                time="slot_start",
            )

        self.calls = create_table("calls", "fact_arrival_id", "line_id")
        self.notices = create_table("notices", "line_id", "status")
        self.matches = create_table("matches", "fact_arrival_id", "line_id", "status")

    def prepare(self, arrival_feed: DataFrame, status_feed: DataFrame) -> DataFrame:
        has_started = parse_timestamp("from_date") <= F.col("landed_at")
        has_ended = F.coalesce(
            parse_timestamp("to_date") <= F.col("landed_at"), F.lit(False)
        )
        streams = [
            predictions(arrival_feed)
            .select("fact_arrival_id", "line_id", "landed_at")
            .dropna(),
            explode_validity_periods(status_feed)
            .filter(has_started & ~has_ended)
            .select("line_id", "status", "landed_at")
            .dropna(),
        ]
        slot_cols = {
            "slot_start": period_start("landed_at", QUARTER_HOUR),
            "date": F.to_date("landed_at"),
        }
        return union_all(streams).withColumns(slot_cols).drop("landed_at")

    def absorb(self, batch: DataFrame) -> None:
        rows_by_table = {
            table: batch.select(*table.schema.names).dropna()
            for table in (self.calls, self.notices)
        }
        run_concurrently(
            self.spark,
            rows_by_table,
            lambda table: table.append_new(rows_by_table[table]),
        )
        join_keys = ["line_id", "slot_start", "date"]
        affected_notices = self.notices.read_around(batch).join(
            batch.select(*join_keys).distinct(), join_keys, "left_semi"
        )
        salted_predictions = self.calls.read_around(batch).withColumn(
            "salt", F.pmod(F.hash("fact_arrival_id"), F.lit(self._SALTS))
        )
        salted_notices = affected_notices.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(self._SALTS - 1)))
        )
        # Materialize the notices so Spark knows their size and can broadcast a small set to avoid shuffling predictions.
        with scratch.cached(salted_notices):
            if salted_notices.count():
                self.matches.append_new(
                    salted_predictions.join(salted_notices, [*join_keys, "salt"])
                )

    def current(self) -> DataFrame:
        return self.matches.read().select(
            "fact_arrival_id", "line_id", "slot_start", "status"
        )


def stream_status_versions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append new versions of status facts and return all stored versions."""
    job = StatusVersions(
        spark, output or scratch.new_scratch_path(spark, "status_versions")
    )
    return job.catch_up(stream_feed(spark, data_dir, STATUS))


def stream_status_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the line status change log from new polls and return it."""
    job = StatusChanges(
        spark, output or scratch.new_scratch_path(spark, "status_changes")
    )
    return job.catch_up(stream_feed(spark, data_dir, STATUS))


def stream_disrupted_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join new predictions and notices on line and 15-minute slot, and return all matches."""
    job = DisruptedPredictions(
        spark, output or scratch.new_scratch_path(spark, "disrupted_predictions")
    )
    return job.catch_up(
        stream_feed(spark, data_dir, ARRIVALS), stream_feed(spark, data_dir, STATUS)
    )
