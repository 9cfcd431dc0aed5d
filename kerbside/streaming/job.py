"""Base class for streaming jobs.

A watermark would drop late rows, and without one Spark's state store would grow unbounded. These jobs therefore
keep long-lived state in Parquet tables, and each micro-batch reads only the part it affects. Spark replays
incomplete batches, so batch processing must be idempotent and safe to retry after a failure at any point.
"""

from abc import ABC, abstractmethod
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kerbside.scratch import cached
from kerbside.steps import stage


class StreamJob(ABC):
    """Streams into tables under ``output_dir``. Restarting with the same directory resumes from the checkpoint."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.folder = output_dir

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``absorb``."""

    @abstractmethod
    def absorb(self, batch: DataFrame) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def current(self) -> DataFrame:
        """Read the current result from the stored tables."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '15 minutes'. By default, process available input and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._absorb_batch)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all input added since the last run and return the result."""
        self.start(*streams).awaitTermination()
        return self.current()

    def _hold(self, batch: DataFrame) -> AbstractContextManager[DataFrame]:
        """Cache a micro-batch during processing so that its source is read only once."""
        return cached(batch)

    def _absorb_batch(self, batch: DataFrame, batch_id: int) -> None:
        with stage(f"{type(self).__name__} batch {batch_id}"), self._hold(
            batch
        ) as cached_batch:
            if cached_batch.count():
                self.absorb(cached_batch)
