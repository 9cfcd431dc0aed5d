"""Access to a lake's raw layer, which stores polls in three formats.

``raw/`` has one file per poll, which is easy to browse and for any poller to write. But every file costs a request
to write and one to read, so the poller of a large network delivers them as rows of ``raw_files.parquet``. Logged
responses that the library lands itself go to ``landed/``. A lake may contain any combination of these.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside import folders
from kerbside.functions.times import timestamp_literal
from kerbside.operators.reshape import union_all
from kerbside.sinks.append_table import AppendTable
from kerbside.sinks.landed_polls import LandedPolls
from kerbside.sources import raw_layer
from kerbside.sources.feeds import Feed
from kerbside.sources.tables import RAW_FILE_SCHEMA, stream_raw_file_table


class RawStore:
    """Reads all formats into one schema: ``file_path``, ``file_text``, ``feed``, ``stop_id`` and ``landed_at``."""

    def __init__(self, spark: SparkSession, lake: str, pool_stops: bool = False):
        self.spark = spark
        self.lake = lake
        self.landed = LandedPolls(spark, lake, pool_stops)
        schema = f"{RAW_FILE_SCHEMA}, landing_date date"
        self.packed = AppendTable(
            spark,
            f"{lake}/raw_files.parquet",
            schema,
            ["file_path"],
            partition="landing_date",
        )

    def deliver(self, files_df: DataFrame) -> int:
        """Append files with new paths to the packed table and return the number appended."""
        return self.packed.append_new(
            files_df.withColumn("landing_date", F.to_date(raw_layer.landing_time()))
        ).new_rows

    def read(
        self,
        feed: Feed | None = None,
        since: datetime | None = None,
        before: datetime | None = None,
    ) -> DataFrame:
        """Read polls, optionally filtered by feed and landing time range. Files outside the range are not opened."""
        source_dfs = []
        if folders.exists(self.spark, f"{self.lake}/{raw_layer.RAW_DIR}"):
            source_dfs.append(
                raw_layer.read_files(self.spark, self.lake, feed, since, before)
            )
        if folders.exists(self.spark, self.packed.path):
            source_dfs.append(self._read_packed(feed, since, before))
        return union_all(
            [*map(raw_layer.locate, source_dfs), self.landed.read(feed, since, before)]
        )

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame that emits each poll once as it arrives."""
        files_df = raw_layer.stream_files(self.spark, self.lake).union(
            stream_raw_file_table(self.spark, self.lake)
        )
        return union_all([raw_layer.locate(files_df), self.landed.stream()])

    def _read_packed(
        self, feed: Feed | None, since: datetime | None, before: datetime | None
    ) -> DataFrame:
        files_df = self.packed.read()
        landing_date = F.col("landing_date")
        if feed:
            files_df = files_df.filter(raw_layer.is_in_feed_folder(feed))
        if since:
            files_df = files_df.filter(
                landing_date >= F.to_date(timestamp_literal(since))
            )
        if before:
            files_df = files_df.filter(
                landing_date <= F.to_date(timestamp_literal(before))
            )
        return raw_layer.filter_by_landing_time(files_df, since, before).drop(
            "landing_date"
        )
