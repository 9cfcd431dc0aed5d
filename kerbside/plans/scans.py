"""Flattened, unvalidated views of the raw layer, for tracing any value back to its source file and position.

The jobs read the ``raw`` folder in ``data_dir``. If ``data_dir`` contains a raw file table instead, the feed's files
are first unpacked into a scratch folder. Set ``packed`` to parse them directly from the table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside import folders
from kerbside.plans.replays import restore_raw_layer
from kerbside.sources import raw_layer
from kerbside.sources.feeds import ARRIVALS, BIKES, STATUS, Feed
from kerbside.sources.tables import read_raw_file_table


def scan_records(files_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's raw files into records. The files are read once; corrupt ones are counted and skipped."""
    return raw_layer.stage_records(raw_layer.locate(files_df), feed)


def _explode_with_position(df: DataFrame, array_col: str, alias: str) -> DataFrame:
    """Explode an array column into ``alias``, with each element's 1-based position in ``<alias>_no``."""
    pos_col = f"{alias}_no"
    return df.select("*", F.posexplode(array_col).alias(pos_col, alias)).withColumn(
        pos_col, F.col(pos_col) + 1
    )


def scan_bike_properties(files_df: DataFrame) -> DataFrame:
    """Return one row per docking station property."""
    return _explode_with_position(
        scan_records(files_df, BIKES), "additional_properties", "property"
    ).select(
        "file_path",
        "record_no",
        "property_no",
        "landed_at",
        F.col("id").alias("station_id"),
        "common_name",
        F.col("property.key").alias("prop_key"),
        F.col("property.value").alias("prop_value"),
        "property.modified",
    )


def scan_status_periods(files_df: DataFrame) -> DataFrame:
    """Return one row per validity period of a line's status."""
    statuses_df = _explode_with_position(
        scan_records(files_df, STATUS), "line_statuses", "status"
    )
    return _explode_with_position(
        statuses_df, "status.validity_periods", "period"
    ).select(
        "file_path",
        "record_no",
        "status_no",
        "period_no",
        "landed_at",
        F.col("name").alias("line_name"),
        F.col("mode_name").alias("mode"),
        "status.line_id",
        F.col("status.status_severity_description").alias("status"),
        "status.reason",
        "period.from_date",
        "period.to_date",
    )


def _read_feed_files(
    spark: SparkSession, data_dir: str, feed: Feed, packed: bool
) -> DataFrame:
    if packed:
        return read_raw_file_table(spark, data_dir)
    has_table = folders.exists(spark, f"{data_dir}/raw_files.parquet")
    return raw_layer.read_files(
        spark,
        restore_raw_layer(spark, data_dir, feed=feed) if has_table else data_dir,
        feed,
    )


def scan_arrival_files(
    spark: SparkSession, data_dir: str, packed: bool = False
) -> DataFrame:
    """Return every prediction across all stop folders, with its source file, position, stop and landing time."""
    return scan_records(_read_feed_files(spark, data_dir, ARRIVALS, packed), ARRIVALS)


def scan_bike_files(
    spark: SparkSession, data_dir: str, packed: bool = False
) -> DataFrame:
    """Return every station property in the bike files, with its source file, positions and landing time."""
    return scan_bike_properties(_read_feed_files(spark, data_dir, BIKES, packed))


def scan_status_files(
    spark: SparkSession, data_dir: str, packed: bool = False
) -> DataFrame:
    """Return every validity period in the status files, with its source file, positions and landing time."""
    return scan_status_periods(_read_feed_files(spark, data_dir, STATUS, packed))
