"""Rail line disruption reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside import scratch
from kerbside.cleaning.arrivals import get_final_arrivals
from kerbside.cleaning.notices import (
    INCIDENT_KEY,
    extract_incidents,
    get_nonempty_incidents,
    explode_statuses,
)
from kerbside.functions.text import extract_words
from kerbside.functions.times import (
    DAY,
    epoch_seconds_to_date,
    from_epoch_seconds,
    period_index,
)
from kerbside.operators.intervals import (
    find_coverage_transitions,
    merge_spans_by_day,
    compute_running_totals,
    with_events_before,
)
from kerbside.operators.ranking import top_per_group
from kerbside.operators.sequences import Timeline
from kerbside.sources.feeds import ARRIVALS, STATUS
from kerbside.sources.tables import read_feed

MIN_TERM_LENGTH = 4
TERMS_PER_STATUS = 20


def build_incident_log(feed: DataFrame) -> DataFrame:
    """Return each incident with its time interval. The duration is negative if the reported end precedes the start."""
    return extract_incidents(feed).select(
        "line_id",
        "status",
        from_epoch_seconds("start").alias("starts_at"),
        from_epoch_seconds("end").alias("ends_at"),
        (F.col("end") - F.col("start")).alias("duration_seconds"),
        "open_ended",
        "first_seen_at",
        "last_seen_at",
        "polls",
        "reason",
    )


def summarize_end_revisions(feed: DataFrame) -> DataFrame:
    """Compare the first and last announced end times of incidents, per line and status."""
    overrun = F.col("end") - F.col("first_end")
    return (
        extract_incidents(feed)
        .filter(~F.col("open_ended") & F.col("first_end").isNotNull())
        .groupBy("line_id", "status")
        .agg(
            F.count("*").alias("incidents"),
            F.count_if(overrun > 0).alias("extended"),
            F.count_if(overrun < 0).alias("shortened"),
            F.avg(overrun).alias("mean_overrun_seconds"),
            F.max(overrun).alias("max_overrun_seconds"),
        )
    )


def compute_daily_availability(incidents: DataFrame) -> DataFrame:
    """Compute disrupted time and availability for each line and day with an incident, counting overlaps once."""
    duration = F.col("end") - F.col("start")
    return (
        merge_spans_by_day(incidents, ["line_id"])
        .groupBy("line_id", "day_no")
        .agg(
            epoch_seconds_to_date(F.min("start")).alias("date"),
            F.sum("spans").alias("incidents"),
            F.sum(duration).alias("disrupted_seconds"),
            F.max(duration).alias("longest_spell_seconds"),
            (1 - F.sum(duration) / DAY).alias("availability"),
        )
        .drop("day_no")
    )


def compute_line_reliability(incidents: DataFrame) -> DataFrame:
    """Compute each line's outage count, MTTR and MTBF. An outage is a continuous period with any active notice."""
    outage_count = F.count_if(F.col("step") == 1)
    downtime = -F.sum(F.col("step") * F.col("second"))
    uptime = F.max("second") - F.min("second") - downtime
    return (
        find_coverage_transitions(incidents, ["line_id"])
        .groupBy("line_id")
        .agg(
            outage_count.alias("outages"),
            downtime.alias("disrupted_seconds"),
            (downtime / outage_count).alias("mean_seconds_to_recover"),
            F.try_divide(uptime, outage_count - 1).alias("mean_seconds_between"),
        )
    )


def count_disrupted_lines(incidents: DataFrame) -> DataFrame:
    """Return the intervals in which the number of disrupted lines is constant and nonzero.

    Uses two sweep-line passes. The first finds where each line's open incident count changes from or to zero,
    and the second computes a network-wide running total of those transitions.
    """
    transitions = scratch.checkpoint(find_coverage_transitions(incidents, ["line_id"]))
    return (
        Timeline([], ["second"], period_index("second", DAY))
        .with_next(compute_running_totals(transitions, []))
        .filter(F.col("level") > 0)
        .select(
            from_epoch_seconds("second").alias("starts_at"),
            from_epoch_seconds("next.second").alias("ends_at"),
            F.col("level").alias("disrupted_lines"),
        )
    )


def find_frequent_terms(feed: DataFrame, limit: int = TERMS_PER_STATUS) -> DataFrame:
    """Return the top ``limit`` terms per status, ranked by the number of distinct notices containing them."""
    notices = (
        explode_statuses(feed).select("line_id", "status", "reason").dropna().distinct()
    )
    term_counts = (
        notices.withColumn(
            "term",
            F.explode(F.array_distinct(extract_words("reason", MIN_TERM_LENGTH))),
        )
        .groupBy("status", "term")
        .agg(
            F.count("*").alias("notices"),
            F.count_distinct("line_id").alias("line_count"),
        )
    )
    ranked = top_per_group(term_counts, ["status"], [F.desc("notices"), "term"], limit)
    return ranked.select("status", "rank_no", "term", "notices", "line_count")


def compare_service_during_incidents(
    incidents: DataFrame, arrivals: DataFrame
) -> DataFrame:
    """Count a line's arrivals during each of its incidents and during the same interval one day earlier."""
    offsets = {"arrivals": 0, "arrivals_day_before": DAY}
    boundaries = [
        F.struct(
            (F.col(boundary) - offset).alias("second"),
            F.lit(sign).alias("sign"),
            F.lit(name).alias("measure"),
        )
        for name, offset in offsets.items()
        for boundary, sign in (("start", -1), ("end", 1))
    ]
    probes = scratch.checkpoint(incidents.select(*INCIDENT_KEY, "end")).select(
        "*", F.inline(F.array(*boundaries))
    )
    signed_count = F.col("sign") * F.col("events_before")
    return (
        with_events_before(
            probes, arrivals.filter(F.col("line_id").isNotNull()), ["line_id"]
        )
        .groupBy(
            "line_id",
            "status",
            from_epoch_seconds("start").alias("starts_at"),
            from_epoch_seconds("end").alias("ends_at"),
        )
        .agg(
            *(
                F.sum(F.when(F.col("measure") == name, signed_count)).alias(name)
                for name in offsets
            )
        )
    )


def disruption_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate notices repeated and revised across polls into one row per incident."""
    return build_incident_log(read_feed(spark, data_dir, STATUS))


def disruption_end_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the accuracy of initially announced incident end times."""
    return summarize_end_revisions(read_feed(spark, data_dir, STATUS))


def line_disruption_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily line availability: the fraction of the day with no active notice."""
    return compute_daily_availability(
        get_nonempty_incidents(read_feed(spark, data_dir, STATUS))
    )


def line_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each line's mean time between disruptions and mean time to recovery."""
    return compute_line_reliability(
        get_nonempty_incidents(read_feed(spark, data_dir, STATUS))
    )


def concurrent_disruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of concurrently disrupted lines over time."""
    return count_disrupted_lines(
        get_nonempty_incidents(read_feed(spark, data_dir, STATUS))
    )


def disruption_reason_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the twenty most frequent terms in the disruption reasons for each status."""
    return find_frequent_terms(read_feed(spark, data_dir, STATUS))


def arrivals_during_disruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each incident's impact on its line's arrivals, using the previous day as a baseline."""
    incidents = get_nonempty_incidents(read_feed(spark, data_dir, STATUS))
    return compare_service_during_incidents(
        incidents, get_final_arrivals(read_feed(spark, data_dir, ARRIVALS))
    )
