"""Live warehouse that incrementally updates the eleven star schema tables, reading each raw file only once.

The current rows match a full batch build over the same files, regardless of arrival order.
"""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside import scratch
from kerbside.functions.times import to_epoch_seconds
from kerbside.plans.raw_store import RawStore
from kerbside.sources import raw_layer
from kerbside.sources.feeds import ARRIVALS, BIKES, STATUS
from kerbside.sources.tables import read_raw_file_table
from kerbside.star.model import StarTable
from kerbside.star.registry import STARS, TABLES, union_with_table_labels
from kerbside.steps import run_concurrently
from kerbside.streaming.job import StreamJob
from kerbside.streaming.stars import LiveBikeStar, LiveStar

# Compressed bytes of raw files per task. Polls are repetitive, so the uncompressed text is many times larger.
_BYTES_PER_TASK = 4 << 20


class LiveWarehouse(StreamJob):
    """Maintains the tables under ``<output_dir>/<feed>/<table>`` from a stream of raw files."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._stars = {
            feed: LiveStar(spark, f"{output_dir}/{feed}", STARS[feed])
            for feed in (ARRIVALS.name, STATUS.name)
        }
        self._stars[BIKES.name] = LiveBikeStar(spark, f"{output_dir}/{BIKES.name}")

    @classmethod
    def of_lake(cls, spark: SparkSession, lake: str) -> "LiveWarehouse":
        return cls(spark, f"{lake}/live")

    def read(self, feed: str, table: StarTable) -> DataFrame:
        """Return the current rows of a table, including the ``id`` column."""
        return table.identified(self._stars[feed].tables[table.name].current())

    def register_views(self) -> None:
        """Register a snapshot of each table as a temporary view named ``live_<feed>_<table>``."""
        for feed, table in TABLES:
            self.read(feed, table).createOrReplaceTempView(f"live_{feed}_{table.name}")

    def prepare(self, files: DataFrame) -> DataFrame:
        return raw_layer.locate(files)

    def absorb(self, batch: DataFrame) -> None:
        def process_feed(feed: str) -> None:
            with raw_layer.cached_records(batch, STARS[feed].feed) as records:
                if records is not None:
                    self._stars[feed].absorb(records)

        run_concurrently(self.spark, STARS, process_feed)

    def current(self) -> DataFrame:
        """Return the distinct (``feed``, ``table_name``, ``id``) combinations of the current rows."""
        tables = {(feed, table.name): self.read(feed, table) for feed, table in TABLES}
        return union_with_table_labels(tables, lambda _: ["id"]).distinct()

    def _hold(self, batch: DataFrame) -> AbstractContextManager[DataFrame]:
        # Rebalance the batch: each packed file is read by a single task and may contain a full day of polls.
        return scratch.cached_evenly(batch, "file_path", _BYTES_PER_TASK)


def stream_files_to_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Stream a table of raw files into the live warehouse and return the ids of the warehouse's current rows.

    The history is split into ``deliveries`` equal intervals of landing time. For each interval, new files are
    written to the lake's raw layer, then the stream resumes from its checkpoint, processes them and stops.
    """
    lake = output or scratch.new_scratch_path(spark, "lake")
    raw_store = RawStore(spark, lake)
    warehouse = LiveWarehouse.of_lake(spark, lake)

    files = read_raw_file_table(spark, data_dir).withColumn(
        "landed_at", raw_layer.landing_time()
    )
    landed_epoch = to_epoch_seconds("landed_at")
    min_epoch, max_epoch = files.agg(
        F.zeroifnull(F.min(landed_epoch)), F.zeroifnull(F.max(landed_epoch))
    ).first()
    interval_index = F.zeroifnull(
        F.floor((landed_epoch - min_epoch) * deliveries / (max_epoch - min_epoch + 1))
    )
    for i in range(deliveries):
        raw_store.deliver(files.filter(interval_index == i))
        warehouse.start(raw_store.stream()).awaitTermination()
    return warehouse.current()
