"""Conformed dimensions, shared between the feeds so that their facts can be analysed together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside import scratch
from kerbside.operators.reshape import union_all
from kerbside.sinks.keyed_table import publish
from kerbside.star import arrivals, bikes, status


def merge_line_dimensions(
    arrival_lines: DataFrame, status_lines: DataFrame
) -> DataFrame:
    """Merge the two line dimensions, taking name and mode from the status feed and falling back to arrivals if null."""

    def nest_attributes(df: DataFrame, alias: str) -> DataFrame:
        return df.filter(F.col("line_id").isNotNull()).select(
            "line_id", F.struct("line_name", "mode").alias(alias)
        )

    joined_df = nest_attributes(arrival_lines, "arrivals").join(
        nest_attributes(status_lines, "status"), "line_id", "full"
    )
    return joined_df.select(
        "line_id",
        F.coalesce("status.line_name", "arrivals.line_name").alias("line_name"),
        F.coalesce("status.mode", "arrivals.mode").alias("mode"),
        F.col("arrivals").isNotNull().alias("in_arrivals"),
        F.col("status").isNotNull().alias("in_status"),
        F.coalesce(
            F.col("status.line_name") != F.col("arrivals.line_name"), F.lit(False)
        ).alias("names_differ"),
    )


def merge_time_dimensions(**time_dimensions: DataFrame) -> DataFrame:
    """Merge time dimensions. Each keyword becomes a boolean column marking the hours present in that dimension."""
    columns = ["time_id", "date", "year", "month", "day", "hour"]
    tagged_df = union_all(
        df.select(*columns, F.lit(flag).alias("source"))
        for flag, df in time_dimensions.items()
    )
    return tagged_df.groupBy(*columns).agg(
        *(F.bool_or(F.col("source") == flag).alias(flag) for flag in time_dimensions)
    )


def conformed_line_dim(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the conformed line dimension for the arrivals and status fact tables."""
    lines_df = merge_line_dimensions(
        arrivals.arrival_dim_line(spark, data_dir),
        status.status_dim_line(spark, data_dir),
    )
    return publish(
        lines_df, output or scratch.new_scratch_path(spark, "dim_line"), ["line_id"]
    )


def conformed_time_dim(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the conformed time dimension for all three fact tables."""
    hours_df = merge_time_dimensions(
        in_bikes=bikes.bike_dim_time(spark, data_dir),
        in_arrivals=arrivals.arrival_dim_time(spark, data_dir),
        in_status=status.status_dim_time(spark, data_dir),
    )
    return publish(
        hours_df, output or scratch.new_scratch_path(spark, "dim_time"), ["time_id"]
    )
