"""Approximate reports built on fixed-size, mergeable sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside import scratch
from kerbside.cleaning.arrivals import predictions
from kerbside.operators.matching import filter_by_keys
from kerbside.sinks.keyed_table import KeyedTable
from kerbside.sources.feeds import ARRIVALS
from kerbside.sources.tables import read_feed

# 2^14 HyperLogLog buckets take 16 KB at most and give a standard error of 0.8%.
SKETCH_PRECISION = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

_DISTINCT_COUNT_COLUMNS = {"calls": "fact_arrival_id", "vehicles": "vehicle_id"}


def summary_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = "mode string, landing_date date, feed_rows bigint, calls binary, vehicles binary"
    return KeyedTable(spark, path, schema, ["mode", "landing_date"])


def _hll_sketch(column: str) -> Column:
    # HLL sketches ignore empty strings, which are valid values here, so prefix every value.
    return F.hll_sketch_agg(F.concat(F.lit("="), column), SKETCH_PRECISION)


def store_daily_summaries(table: KeyedTable, feed: DataFrame) -> None:
    """Overwrite the stored summaries for the feed's landing dates. The feed must cover each date in full."""
    summaries = (
        predictions(feed)
        .groupBy("mode", F.to_date("landed_at").alias("landing_date"))
        .agg(
            F.count("*").alias("feed_rows"),
            *(
                _hll_sketch(column).alias(name)
                for name, column in _DISTINCT_COUNT_COLUMNS.items()
            ),
        )
    )
    with scratch.cached(summaries):
        table.revise(
            filter_by_keys(table.current(), summaries, ["landing_date"]), summaries
        )


def estimate_rolling_distinct_counts(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct calls and vehicles per mode for each date and its trailing window of ``days`` days."""
    age = F.col("age")

    def get_daily_value(name: str) -> Column:
        return F.max(F.when(age == 0, F.col(name)))

    return (
        summaries.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy("mode", F.date_add("landing_date", age).alias("landing_date"))
        .agg(
            get_daily_value("feed_rows").alias("feed_rows"),
            *(
                F.hll_sketch_estimate(get_daily_value(name)).alias(name)
                for name in _DISTINCT_COUNT_COLUMNS
            ),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"{name}_{days}d")
                for name in _DISTINCT_COUNT_COLUMNS
            ),
        )
        .filter(F.col("feed_rows").isNotNull())
    )


def estimate_wait_quantiles(feed: DataFrame) -> DataFrame:
    """Estimate quantiles of the predicted wait for a line's next vehicle, per line and overall (null ``line_id``)."""
    waits = (
        feed.dropna(subset=["line_id", "naptan_id"])
        .filter(F.col("time_to_station") >= 0)
        .groupBy("line_id", "naptan_id", "direction", "landed_at")
        .agg(F.min("time_to_station").alias("wait"))
    )
    percentiles = (50, 90, 99)
    estimates = F.percentile_approx(
        "wait", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return waits.rollup("line_id").agg(
        F.count("*").alias("waits"),
        *(
            estimates[index].alias(f"p{percentile}_seconds")
            for index, percentile in enumerate(percentiles)
        ),
    )


def approx_distinct_traffic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store daily sketches and use them to estimate daily and rolling 7-day distinct calls and vehicles per mode."""
    table = summary_table(
        spark, output or scratch.new_scratch_path(spark, "traffic_sketches")
    )
    store_daily_summaries(table, read_feed(spark, data_dir, ARRIVALS))
    return estimate_rolling_distinct_counts(table.current())


def approx_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the approximate p50, p90 and p99 of predicted wait times for each line."""
    return estimate_wait_quantiles(read_feed(spark, data_dir, ARRIVALS))
