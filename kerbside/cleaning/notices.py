"""Flatten nested line statuses into notices, and deduplicate notices across polls into incidents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.times import parse_epoch_seconds, to_epoch_seconds
from kerbside.operators.reshape import with_columns_no_pushdown

# Start of the year 9999 in epoch seconds. The feed uses dates in that year as a sentinel for an unknown end.
OPEN_END_SECONDS = 253_370_764_800

INCIDENT_KEY = ("line_id", "status", "start")


def explode_statuses(feed: DataFrame) -> DataFrame:
    """Return one row per line status in each poll."""
    return feed.withColumn("entry", F.explode("line_statuses")).select(
        "entry.line_id",
        F.col("name").alias("line_name"),
        F.col("mode_name").alias("mode"),
        F.col("entry.status_severity_description").alias("status"),
        "entry.reason",
        "entry.validity_periods",
        "landed_at",
    )


def explode_validity_periods(feed: DataFrame) -> DataFrame:
    """Return one row per validity period of each status with a line id. Good Service statuses have neither."""
    notices = explode_statuses(feed).filter(F.col("line_id").isNotNull())
    return notices.select("*", F.inline("validity_periods")).drop("validity_periods")


def extract_incidents(feed: DataFrame) -> DataFrame:
    """Return one row per line, status and start, with the end time from the latest poll that included it.

    ``start`` and ``end`` are epoch seconds. An incident without a valid end is flagged ``open_ended``, and its end
    defaults to the time it was last seen. ``first_end`` and ``first_reason`` come from its first poll.
    """
    periods = with_columns_no_pushdown(
        explode_validity_periods(feed),
        {
            "start": parse_epoch_seconds("from_date"),
            "end": parse_epoch_seconds("to_date"),
        },
    )
    poll_snapshots = (
        periods.filter(F.col("start").isNotNull())
        .groupBy(*INCIDENT_KEY, "landed_at")
        .agg(
            F.max(F.when(F.col("end") < OPEN_END_SECONDS, F.col("end"))).alias("end"),
            F.max("reason").alias("reason"),
        )
    )
    incidents = poll_snapshots.groupBy(*INCIDENT_KEY).agg(
        F.min_by("end", "landed_at").alias("first_end"),
        F.max_by("end", "landed_at").alias("end"),
        F.min("landed_at").alias("first_seen_at"),
        F.max("landed_at").alias("last_seen_at"),
        F.count("*").alias("polls"),
        F.min_by("reason", "landed_at").alias("first_reason"),
        F.max_by("reason", "landed_at").alias("reason"),
    )
    return incidents.withColumns(
        {
            "open_ended": F.col("end").isNull(),
            "end": F.coalesce("end", to_epoch_seconds("last_seen_at")),
        }
    )


def get_nonempty_incidents(feed: DataFrame) -> DataFrame:
    """Return incidents whose half-open interval ``[start, end)`` is non-empty."""
    return extract_incidents(feed).filter(F.col("end") > F.col("start"))
