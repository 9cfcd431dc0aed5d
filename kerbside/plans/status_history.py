"""The full history of the status facts, and a view of their current versions.

The warehouse keys rows by content, so a reason that changes from A to B and back is stored as A, B.
The history keys rows by content and landing time, so it also records the change back to A.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside import scratch
from kerbside.cleaning.notices import explode_validity_periods
from kerbside.functions.hashing import strict_hash
from kerbside.operators.sequences import Timeline
from kerbside.sinks.append_table import AppendCounts, AppendTable
from kerbside.sources.feeds import STATUS
from kerbside.sources.tables import read_feed
from kerbside.star.status import with_time_ids

CURRENT_VIEW = "status_fact_current"

_FACT_KEYS = ("line_id", "status", "start_time_id", "end_time_id")


def history_table(spark: SparkSession, path: str) -> AppendTable:
    schema = """
        line_id string, status string, start_time_id int, end_time_id int, reason string,
        landed_at timestamp_ntz, id string, landing_date date
    """
    return AppendTable(spark, path, schema, partition="landing_date", time="landed_at")


def record_loads(table: AppendTable, feed_df: DataFrame) -> AppendCounts:
    """Append the status facts reported by each poll. Polls may arrive out of order."""
    observations_df = with_time_ids(explode_validity_periods(feed_df)).withColumns(
        {
            "id": strict_hash(*_FACT_KEYS, "reason", "landed_at"),
            "landing_date": F.to_date("landed_at"),
        }
    )
    return table.append_new(observations_df)


def get_current_versions(history_df: DataFrame) -> DataFrame:
    """Return each fact's latest reason, with the number of distinct reasons and the number of reason changes."""
    loads_df = history_df.groupBy(*_FACT_KEYS, "landed_at").agg(
        F.max("reason").alias("reason")
    )
    reason_changed = F.col("previous").isNotNull() & ~F.col("reason").eqNullSafe(
        F.col("previous.reason")
    )
    reason_stats_df = (
        Timeline(_FACT_KEYS, ["landed_at"], F.to_date("landed_at"))
        .with_previous(loads_df, "reason")
        .groupBy(*_FACT_KEYS, "reason")
        .agg(
            F.count_if(reason_changed).alias("changes"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
    return reason_stats_df.groupBy(*_FACT_KEYS).agg(
        F.max_by("reason", "last_landed_at").alias("reason"),
        F.count("*").alias("versions"),
        F.sum("changes").alias("changes"),
        F.min("first_landed_at").alias("first_landed_at"),
        F.max("last_landed_at").alias("last_landed_at"),
    )


def status_fact_current_view(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the status fact history and register the current versions as a temp view."""
    table = history_table(
        spark, output or scratch.new_scratch_path(spark, "status_history")
    )
    record_loads(table, read_feed(spark, data_dir, STATUS))
    get_current_versions(table.read()).createOrReplaceTempView(CURRENT_VIEW)
    return spark.table(CURRENT_VIEW)
