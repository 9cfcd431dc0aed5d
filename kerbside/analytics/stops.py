"""Stop-level reports on headways, bunching and transfer waits, built on the output of ``get_final_arrivals``."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.cleaning.arrivals import get_final_arrivals
from kerbside.functions.text import all_non_empty
from kerbside.functions.times import DAY, epoch_seconds_to_date, from_epoch_seconds
from kerbside.operators.sequences import (
    IS_COPY,
    SLICE,
    balanced_timeline,
    slice_with_overlap,
)
from kerbside.sources.feeds import ARRIVALS
from kerbside.sources.tables import read_feed

BUNCHING_THRESHOLD_SECONDS = 120
MIN_TRANSFER_SECONDS = 120
MAX_TRANSFER_SECONDS = 3600

_SERVICE_KEY = ("station_id", "line_id", "direction")


def compute_headways(arrivals: DataFrame) -> DataFrame:
    """Compute headway statistics (gaps between consecutive arrivals) per stop, line, direction and day.

    ``expected_wait`` is the mean wait for a passenger arriving at a random time. Arrivals are pre-aggregated by
    second before sorting, so window partitions and median buffers are bounded by the number of seconds in a day.
    """
    group_cols = [*_SERVICE_KEY, "date"]
    counts_per_second = (
        arrivals.filter(all_non_empty(*_SERVICE_KEY))
        .withColumn("date", epoch_seconds_to_date("second"))
        .groupBy(*group_cols, "second")
        .count()
    )
    since_last = F.col("second") - F.lag("second").over(
        Window.partitionBy(*group_cols).orderBy("second")
    )
    # The first arrival in each second gets the actual gap (null at the start of the day). The rest get a gap of 0.
    gaps = counts_per_second.withColumn("since_last", since_last).selectExpr(
        *group_cols,
        "second",
        "stack(2, since_last, 1L, 0L, count - 1) AS (gap, arrivals)",
    )
    gap = F.col("gap")
    span_seconds = F.max("second") - F.min("second")
    return (
        gaps.filter(F.col("arrivals") > 0)
        .groupBy(*group_cols)
        .agg(
            F.sum("arrivals").alias("arrivals"),
            from_epoch_seconds(F.min("second")).alias("first_at"),
            from_epoch_seconds(F.max("second")).alias("last_at"),
            F.try_divide(span_seconds, F.sum("arrivals") - 1).alias("mean_gap"),
            F.percentile(gap, 0.5, F.col("arrivals")).alias("median_gap"),
            F.max(gap).alias("max_gap"),
            F.try_divide(F.sum(gap * gap), 2 * span_seconds).alias("expected_wait"),
        )
        .filter(F.col("arrivals") > 1)
    )


def find_bunched_arrivals(
    arrivals: DataFrame, threshold_seconds: int = BUNCHING_THRESHOLD_SECONDS
) -> DataFrame:
    """Return arrivals that directly follow another vehicle on the same service within ``threshold_seconds``."""
    order_cols = ["second", "fact_arrival_id"]
    valid_arrivals = arrivals.filter(all_non_empty(*_SERVICE_KEY, "vehicle_id")).select(
        *_SERVICE_KEY, *order_cols, "vehicle_id"
    )
    sliced_arrivals, timeline = balanced_timeline(
        valid_arrivals, _SERVICE_KEY, order_cols
    )
    return (
        timeline.with_previous(sliced_arrivals, "vehicle_id")
        .select(
            "fact_arrival_id",
            *_SERVICE_KEY,
            "vehicle_id",
            from_epoch_seconds("second").alias("arrives_at"),
            F.col("previous.vehicle_id").alias("leader_vehicle_id"),
            (F.col("second") - F.col("previous.second")).alias("gap_seconds"),
        )
        .filter(
            (F.col("gap_seconds") <= threshold_seconds)
            & (F.col("vehicle_id") != F.col("leader_vehicle_id"))
        )
    )


def _find_transfer_options(
    arrival_counts: DataFrame, min_wait_seconds: int, max_wait_seconds: int
) -> DataFrame:
    """Find the earliest transfer ``option`` for each stop and arrival second.

    ``option.second`` is the first departure at least ``min_wait_seconds`` later. If only one line departs then,
    ``sole_line`` is that line and ``fallback`` is the next departure time of any other line. These three values
    cover transfers from every line, which avoids a self-join between lines.
    """
    min_line_id = F.min("line_id")
    max_line_id = F.max("line_id")
    arrival_times = arrival_counts.groupBy("station_id", "second").agg(
        F.when(min_line_id == max_line_id, min_line_id).alias("sole_line")
    )
    desc_window = Window.partitionBy("station_id", SLICE).orderBy(F.desc("second"))
    next_line_differs = ~F.col("sole_line").eqNullSafe(
        F.lag("sole_line").over(desc_window)
    )
    transfer_window = desc_window.rangeBetween(
        Window.unboundedPreceding, -min_wait_seconds
    )
    return (
        slice_with_overlap(arrival_times, "second", DAY, look_ahead=max_wait_seconds)
        .withColumn(
            "line_changes_at",
            F.when(next_line_differs, F.lag("second").over(desc_window)),
        )
        .withColumn("fallback", F.min("line_changes_at").over(desc_window))
        .withColumn(
            "option",
            F.min(F.struct("second", "sole_line", "fallback")).over(transfer_window),
        )
        .filter(~F.col(IS_COPY))
        .select("station_id", "second", "option")
    )


def compute_connection_waits(
    arrivals: DataFrame,
    min_wait_seconds: int = MIN_TRANSFER_SECONDS,
    max_wait_seconds: int = MAX_TRANSFER_SECONDS,
) -> DataFrame:
    """Compute connection counts and wait times for transfers to any other line, per interchange and line."""
    arrival_counts = (
        arrivals.dropna(subset=["station_id", "line_id"])
        .groupBy("station_id", "line_id", "second")
        .count()
    )
    is_same_line_only = F.col("option.sole_line") == F.col("line_id")
    wait = F.when(is_same_line_only, F.col("option.fallback")).otherwise(
        F.col("option.second")
    ) - F.col("second")
    connected_count = F.sum(
        F.when(F.col("wait").isNotNull(), F.col("count")).otherwise(0)
    )
    interchanges = (
        arrival_counts.groupBy("station_id")
        .agg(F.count_distinct("line_id").alias("lines"))
        .filter("lines > 1")
    )
    return (
        arrival_counts.join(
            _find_transfer_options(arrival_counts, min_wait_seconds, max_wait_seconds),
            ["station_id", "second"],
        )
        .withColumn("wait", F.when(wait <= max_wait_seconds, wait))
        .groupBy("station_id", "line_id")
        .agg(
            F.sum("count").alias("arrivals"),
            connected_count.alias("connected"),
            F.try_divide(F.sum(F.col("wait") * F.col("count")), connected_count).alias(
                "mean_wait"
            ),
            F.max("wait").alias("max_wait"),
        )
        .join(interchanges.select("station_id"), "station_id")
    )


def line_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report headways and expected passenger wait times for each line and stop."""
    return compute_headways(get_final_arrivals(read_feed(spark, data_dir, ARRIVALS)))


def vehicle_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrivals within two minutes of the preceding vehicle."""
    return find_bunched_arrivals(
        get_final_arrivals(read_feed(spark, data_dir, ARRIVALS))
    )


def interchange_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transfer wait times at every stop served by multiple lines."""
    return compute_connection_waits(
        get_final_arrivals(read_feed(spark, data_dir, ARRIVALS))
    )
