"""The raw layer's landing zone: one JSON line per poll, partitioned by feed, date and stop.

::

    landed/feed=arrivals/landing_date=2026-03-31/stop=S1/part-....json

Each line holds a response's ``landing_key``, ``response_id``, ``stop_id`` and ``polled_at``, plus its ``payload``
as raw text. A run adds one file per partition, regardless of the number of polls.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside import folders
from kerbside.frames import create_local_df
from kerbside.functions.times import timestamp_literal
from kerbside.sinks import parquet
from kerbside.sinks.append_table import AppendTable
from kerbside.sources.feeds import Feed
from kerbside.sources.raw_layer import FILES_PER_PLAN
from kerbside.sources.tables import ALL_FILES_OPTIONS

_SCHEMA = "landing_key string, response_id bigint, stop_id string, polled_at timestamp_ntz, payload string"
_MICROSECOND_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def _safe_folder_name(column: str) -> Column:
    """Return the value if it is a valid name on every file system, otherwise its hash. The row keeps the original."""
    is_safe = F.col(column).rlike(r"^[A-Za-z0-9][\w-]{0,63}\z")
    return F.when(is_safe, F.col(column)).otherwise(
        F.substring(F.sha2(column, 256), 1, 32)
    )


def _as_located_files(polls_df: DataFrame) -> DataFrame:
    return polls_df.selectExpr(
        "landing_key AS file_path",
        "payload AS file_text",
        "split_part(landing_key, '/', 2) AS feed",
        "stop_id",
        "polled_at AS landed_at",
        "true AS is_checked",
    )


class LandedPolls:
    """The landed responses of a lake. With ``pool_stops``, files are partitioned by feed and date only.

    That option suits a large network that lands data every few minutes, and can be changed at any time. Stored lines
    are immutable: when a later response supersedes a key, the old id is added to a small table that readers exclude.
    """

    def __init__(self, spark: SparkSession, lake: str, pool_stops: bool = False):
        self.spark = spark
        self.lake = lake
        self.path = folders.require_non_glob_path(f"{lake}/landed")
        self.pool_stops = pool_stops
        self.replaced = AppendTable(
            spark, f"{lake}/landed_replaced", "response_id bigint", ["response_id"]
        )

    def append(self, polls_df: DataFrame) -> None:
        """Append responses, which must already have a ``landing_key``."""
        partition_cols = {
            "feed": _safe_folder_name("feed"),
            "landing_date": F.to_date("polled_at"),
        }
        if not self.pool_stops:
            partition_cols["stop"] = F.coalesce(
                _safe_folder_name("stop_id"), F.lit("none")
            )
        output_df = (
            polls_df.withColumns(partition_cols)
            .select(*self._read([]).columns, *partition_cols)
            .hint("rebalance", *partition_cols)
        )
        parquet.create_append_writer(output_df).options(
            **_MICROSECOND_FORMAT_OPTIONS
        ).partitionBy(*partition_cols).json(self.path)

    def keys_on(self, dates: Collection[str]) -> DataFrame:
        """Return ``landing_key`` and ``response_id`` for all polls on the given dates, including replaced ones."""
        paths = [path for date, path in self._dates() if date in dates]
        return self._read(paths).select("landing_key", "response_id")

    def read(
        self,
        feed: Feed | None = None,
        since: datetime | None = None,
        before: datetime | None = None,
    ) -> DataFrame:
        """Read one or all feeds' polls in a time range as located files. Files for other dates are not listed."""
        start_date, end_date = (
            bound.date().isoformat()
            for bound in (since or datetime.min, before or datetime.max)
        )
        polls_df = self._read(
            [path for date, path in self._dates(feed) if start_date <= date <= end_date]
        )
        if since:
            polls_df = polls_df.filter(F.col("polled_at") >= timestamp_literal(since))
        if before:
            polls_df = polls_df.filter(F.col("polled_at") < timestamp_literal(before))
        return _as_located_files(self._without_replaced(polls_df))

    def stream(self) -> DataFrame:
        """Read the polls as a stream. Polls replaced after the stream starts may still be delivered."""
        options = {
            "maxFilesPerTrigger": FILES_PER_PLAN,
            **ALL_FILES_OPTIONS,
            **_MICROSECOND_FORMAT_OPTIONS,
        }
        # Use a glob so the stream can start before the folder exists.
        polls_df = (
            self.spark.readStream.schema(_SCHEMA)
            .options(**options)
            .json(f"{self.lake}/{{landed}}")
        )
        return _as_located_files(self._without_replaced(polls_df))

    def _without_replaced(self, polls_df: DataFrame) -> DataFrame:
        return polls_df.join(self.replaced.read(), "response_id", "left_anti")

    def _dates(self, feed: Feed | None = None) -> list[tuple[str, str]]:
        """List the (landing date, partition path) pairs for one or all feeds."""
        return [
            (date_folder.partition("=")[2], f"{self.path}/{feed_folder}/{date_folder}")
            for feed_folder in (
                [f"feed={feed.name}"] if feed else folders.names(self.spark, self.path)
            )
            for date_folder in folders.names(self.spark, f"{self.path}/{feed_folder}")
        ]

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_local_df(self.spark, _SCHEMA)
        reader = self.spark.read.schema(_SCHEMA).options(
            mode="FAILFAST", **_MICROSECOND_FORMAT_OPTIONS
        )
        return reader.json(paths, recursiveFileLookup=True)
