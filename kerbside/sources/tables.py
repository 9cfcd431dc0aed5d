"""Input tables. Each is stored in the data folder as ``<name>.parquet``, either a single file or a folder of files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from kerbside.frames import as_struct
from kerbside.sources.feeds import FEEDS, Feed

RAW_FILE_SCHEMA = "file_path string, file_text string"
RESPONSE_SCHEMA = "response_id bigint, feed string, stop_id string, polled_at timestamp_ntz, http_status int, payload string"

# By default a stream would skip sub-folders, and files that are moved in over a week after they were written.
ALL_FILES_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}
# Approximate input size of each micro-batch when a stream processes a backlog.
_BATCH_BYTES = 64 << 30


def record_schema(feed: Feed) -> StructType:
    """Return the feed's schema plus ``landed_at``, the time at which the poll was stored."""
    return StructType([*feed.schema, StructField("landed_at", TimestampNTZType())])


def _read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | str
) -> DataFrame:
    struct = as_struct(schema)
    return (
        spark.read.schema(struct)
        .parquet(f"{data_dir}/{name}.parquet")
        .selectExpr(*struct.names)
    )


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's table, with one row per record and poll."""
    return _read_table(spark, data_dir, feed.table, record_schema(feed))


def read_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read all three feed tables, keyed by feed name."""
    return {feed.name: read_feed(spark, data_dir, feed) for feed in FEEDS}


def read_raw_file_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw file table, in which each row holds the path and full text of one raw layer file."""
    return _read_table(spark, data_dir, "raw_files", RAW_FILE_SCHEMA)


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed API responses logged by a poller, with one row per response."""
    return _read_table(spark, data_dir, "poll_responses", RESPONSE_SCHEMA)


def _stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | str
) -> DataFrame:
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=_BATCH_BYTES, **ALL_FILES_OPTIONS
    )
    # A streaming source rejects the path of a single file or a missing folder, but accepts an equivalent glob.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def stream_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's table as a stream that processes each file once."""
    return _stream_table(spark, data_dir, feed.table, record_schema(feed))


def stream_raw_file_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw file table as a stream that processes each Parquet file once."""
    return _stream_table(spark, data_dir, "raw_files", RAW_FILE_SCHEMA)


def stream_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the response table as a stream that processes each file once."""
    return _stream_table(spark, data_dir, "poll_responses", RESPONSE_SCHEMA)
