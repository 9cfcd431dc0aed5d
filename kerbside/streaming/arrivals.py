"""Live tables built from the stream of arrival predictions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside import scratch
from kerbside.cleaning.arrivals import predictions
from kerbside.frames import as_struct
from kerbside.functions.hashing import strict_hash
from kerbside.functions.times import HOUR, QUARTER_HOUR, parse_timestamp, period_start
from kerbside.operators.matching import filter_by_keys
from kerbside.operators.ranking import top_per_group
from kerbside.sinks.append_table import AppendTable
from kerbside.sinks.keyed_table import KeyedTable
from kerbside.sinks.upsert_table import UpsertTable, greatest_by
from kerbside.sources.feeds import ARRIVALS
from kerbside.sources.tables import record_schema, stream_feed
from kerbside.star.arrivals import FACT, with_time_id
from kerbside.streaming.job import StreamJob
from kerbside.streaming.stars import create_upsert_table

BOARD_LENGTH = 3
SLOTS_PER_WINDOW = HOUR // QUARTER_HOUR


def _explode_slots(start_col: str, offsets: range) -> Column:
    """Explode into one timestamp per offset, counted in 15-minute slots from ``start_col``."""
    return F.explode(
        F.array(
            *(
                F.timestamp_add("SECOND", F.lit(i * QUARTER_HOUR), start_col)
                for i in offsets
            )
        )
    )


class LiveArrivalFacts(StreamJob):
    """Maintains the arrival fact table, keeping the latest prediction by landing time regardless of delivery order."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.facts = create_upsert_table(spark, f"{output_dir}/{FACT.name}", FACT)

    def prepare(self, feed: DataFrame) -> DataFrame:
        return with_time_id(predictions(feed)).select(*self.facts.schema.names)

    def absorb(self, batch: DataFrame) -> None:
        self.facts.upsert(batch)

    def current(self) -> DataFrame:
        return FACT.identified(self.facts.current())


class DepartureBoards(StreamJob):
    """Tracks the next vehicles due at each stop, based on the stop's latest poll.

    A poll with no upcoming vehicles is stored as a null placeholder row so that an older poll cannot overwrite it.
    """

    _ENTRY = ("expected_at", "line_id", "vehicle_id")

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        schema = """
            station_id string, rank_no int, landed_at timestamp_ntz,
            expected_at timestamp_ntz, line_id string, vehicle_id string
        """
        self.boards = KeyedTable(
            spark, f"{output_dir}/boards", schema, ["station_id", "rank_no"]
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        is_due = F.col("expected_at") >= F.col("landed_at")
        return (
            predictions(feed)
            .filter(F.col("station_id").isNotNull())
            .withColumn("expected_at", parse_timestamp("expected_arrival"))
            .select(
                "station_id",
                "landed_at",
                *(F.when(is_due, F.col(name)).alias(name) for name in self._ENTRY),
            )
        )

    def absorb(self, batch: DataFrame) -> None:
        existing_boards = filter_by_keys(self.boards.current(), batch, ["station_id"])
        candidates = existing_boards.drop("rank_no").unionByName(batch).distinct()
        order_by = [
            F.desc("landed_at"),
            F.asc_nulls_last("expected_at"),
            "line_id",
            "vehicle_id",
        ]
        updated_boards = (
            top_per_group(candidates, ["station_id"], order_by, BOARD_LENGTH)
            .withColumn(
                "newest_poll", F.max("landed_at").over(Window.partitionBy("station_id"))
            )
            .filter(F.col("landed_at") == F.col("newest_poll"))
        )
        self.boards.revise(existing_boards, updated_boards)

    def current(self) -> DataFrame:
        return self.boards.current().filter(F.col("expected_at").isNotNull())


class LineWindows(StreamJob):
    """Aggregates each line's deduplicated predictions over one-hour windows that slide every 15 minutes.

    Windows affected by a batch are recomputed from the stored distinct rows. Incrementing the stored counts
    would be cheaper, but would double-count a replayed batch.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        seen_schema = as_struct("""
            row_hash binary, line_id string, slot_start timestamp_ntz,
            lacks_vehicle boolean, has_wait boolean, wait int, date date
        """)
        self.seen = AppendTable(
            spark,
            f"{output_dir}/seen",
            seen_schema,
            seen_schema.names[:-1],
            partition="date",
            time="slot_start",
        )
        windows_schema = """
            line_id string, window_start timestamp_ntz,
            predictions bigint, without_vehicle bigint, mean_time_to_station double, date date
        """
        # A window's row count never decreases, so its latest version is the one with the most predictions.
        merge_aggs = greatest_by(
            "predictions", "without_vehicle", "mean_time_to_station"
        )
        keys = ["line_id", "window_start", "date"]
        self.windows = UpsertTable(
            spark,
            f"{output_dir}/windows",
            windows_schema,
            keys,
            merge_aggs,
            partition="date",
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        wait_seconds = F.when(
            F.col("time_to_station").between(0, HOUR - 1), F.col("time_to_station")
        )
        return feed.filter(F.col("line_id").isNotNull()).select(
            F.unhex(strict_hash(*record_schema(ARRIVALS).names)).alias("row_hash"),
            "line_id",
            period_start("landed_at", QUARTER_HOUR).alias("slot_start"),
            (F.coalesce("vehicle_id", F.lit("")) == "").alias("lacks_vehicle"),
            wait_seconds.isNotNull().alias("has_wait"),
            F.coalesce(wait_seconds, F.lit(0)).cast("int").alias("wait"),
            F.to_date("landed_at").alias("date"),
        )

    def absorb(self, batch: DataFrame) -> None:
        self.seen.append_new(batch)
        window_start = _explode_slots("slot_start", range(1 - SLOTS_PER_WINDOW, 1))
        affected_windows = (
            batch.select("line_id", "slot_start")
            .distinct()
            .withColumn("window_start", window_start)
        )
        required_slots = affected_windows.select(
            _explode_slots("window_start", range(SLOTS_PER_WINDOW)).alias("slot_start")
        )
        slot_stats = (
            self.seen.read_around(
                required_slots.withColumn("date", F.to_date("slot_start"))
            )
            .groupBy("line_id", "slot_start")
            .agg(
                F.count("*").alias("predictions"),
                F.count_if("lacks_vehicle").alias("without_vehicle"),
                F.sum("wait").alias("total_wait"),
                F.count_if("has_wait").alias("waits"),
            )
        )
        window_stats = (
            slot_stats.withColumn("window_start", window_start)
            .join(affected_windows, ["line_id", "window_start"], "left_semi")
            .groupBy("line_id", "window_start")
            .agg(
                F.sum("predictions").alias("predictions"),
                F.sum("without_vehicle").alias("without_vehicle"),
                F.try_divide(F.sum("total_wait"), F.sum("waits")).alias(
                    "mean_time_to_station"
                ),
            )
        )
        self.windows.upsert(window_stats.withColumn("date", F.to_date("window_start")))

    def current(self) -> DataFrame:
        return self.windows.current().drop("date")


def stream_arrival_fact(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert new predictions into the arrival fact table and return its current rows."""
    job = LiveArrivalFacts(
        spark, output or scratch.new_scratch_path(spark, "live_arrivals")
    )
    return job.catch_up(stream_feed(spark, data_dir, ARRIVALS))


def stream_departure_board(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each stop's next three vehicles from new predictions and return the departure boards."""
    job = DepartureBoards(spark, output or scratch.new_scratch_path(spark, "boards"))
    return job.catch_up(stream_feed(spark, data_dir, ARRIVALS))


def stream_line_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each line's sliding one-hour prediction counts from new predictions and return all windows."""
    job = LineWindows(spark, output or scratch.new_scratch_path(spark, "line_windows"))
    return job.catch_up(stream_feed(spark, data_dir, ARRIVALS))
