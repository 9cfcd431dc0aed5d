"""The raw layer of a data lake: one JSON document per poll.

::

    raw/bikepoint/bikepoint_20260331_081501.json
    raw/tubestatus/tubestatus_20260331_081502.json
    raw/arrivals/<stop>/arrivals_20260331_081507.json

Files are represented as rows of ``file_path`` (relative to the lake) and ``file_text``, so the same code handles a
folder, a stream of new files and a table of packed files.
"""

import logging
import re
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside import folders, scratch
from kerbside.frames import create_local_df
from kerbside.functions.json_text import is_blank, filter_json_objects, parse_records
from kerbside.functions.times import timestamp_literal
from kerbside.operators.quality import first_matching_case
from kerbside.operators.reshape import with_columns_no_pushdown
from kerbside.session import temporary_setting
from kerbside.sources import many_files
from kerbside.sources.feeds import ARRIVALS, FEEDS, Feed, json_name
from kerbside.sources.tables import ALL_FILES_OPTIONS, RAW_FILE_SCHEMA

log = logging.getLogger(__name__)

RAW_DIR = "raw"
# A query plan or micro-batch holds an entry per file, so a large raw layer is read in batches of this size.
FILES_PER_PLAN = 200_000
# A folder with more files than this is listed by the executors.
FILES_ON_DRIVER = 2_000

# Capture groups: the feed, the stop folder with its trailing slash, and the landing time.
_PATH_PATTERN = rf"(?s)^{RAW_DIR}/({'|'.join(feed.name for feed in FEEDS)})/(.*/)?\1_(\d{{8}}_\d{{6}})\.json\z"
_TIMESTAMP_PATTERN = r"(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)"
_SCHEME_AND_HOST_PATTERN = r"^[^/]*(//[^/]*)?"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FILENAME_TIMESTAMP_PATTERN = re.compile(r"_(\d{8}_\d{6})\.json\Z")
_MAX_CONCURRENT_LISTINGS = 16
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def landing_key(feed: Column, stop_id: Column, polled_at: Column) -> Column:
    """Build the storage path of a poll, relative to the lake."""
    timestamp_str = F.translate(
        F.substring(polled_at.cast("string"), 1, 19), " -:", "_"
    )
    return F.concat_ws(
        "/",
        F.lit(RAW_DIR),
        feed,
        stop_id,
        F.concat(feed, F.lit("_"), timestamp_str, F.lit(".json")),
    )


def _unescape(path: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path)


def _as_file_rows(texts: DataFrame, lake: str) -> DataFrame:
    root = re.sub(
        _SCHEME_AND_HOST_PATTERN, "", folders.qualify_path(texts.sparkSession, lake)
    ).rstrip("/")
    absolute_path = _unescape(
        F.regexp_replace("_metadata.file_path", _SCHEME_AND_HOST_PATTERN, "")
    )
    # The second decoding undoes the escaping of unsafe names by kerbside.sinks.raw_layer.
    relative_path = _unescape(F.substr(absolute_path, F.lit(len(root) + 2)))
    return texts.select(
        relative_path.alias("file_path"),
        F.col("content").cast("string").alias("file_text"),
    )


def _ceil_file_timestamp(timestamp: datetime) -> str:
    """Round a timestamp up to a whole second and format it as in a file name."""
    return f"{timestamp + timedelta(microseconds=999_999):%Y%m%d_%H%M%S}"


def _file_timestamp_range(
    since: datetime | None, before: datetime | None
) -> tuple[str, str]:
    """Return the inclusive lower and exclusive upper string bounds for file name timestamps in a time range."""
    return _ceil_file_timestamp(since) if since else "0", (
        _ceil_file_timestamp(before) if before else "A"
    )


def _list_paths(
    spark: SparkSession, paths: list[str]
) -> Iterator[tuple[str, list[str]]]:
    """Yield each path with its entries. Listing is I/O-bound, so several paths are listed concurrently."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_LISTINGS) as pool:
        for start in range(0, len(paths), _MAX_CONCURRENT_LISTINGS):
            batch = paths[start : start + _MAX_CONCURRENT_LISTINGS]
            yield from zip(batch, pool.map(partial(folders.names, spark), batch))


def _find_matching_paths(
    spark: SparkSession,
    folder: str,
    names: list[str],
    since: datetime | None,
    before: datetime | None,
) -> Iterator[tuple[str, int]]:
    """Yield paths that cover exactly the files in the time range, each with its file count."""
    timestamps = {
        name: match[1]
        for name in names
        if (match := _FILENAME_TIMESTAMP_PATTERN.search(name))
    }
    start, end = _file_timestamp_range(since, before)
    matching_names = [
        name for name, timestamp in timestamps.items() if start <= timestamp < end
    ]
    if not names:
        # Either a file outside the layout, which matches no time range, or an empty folder.
        yield from [] if since or before else [(folder, 1)]
    elif len(matching_names) == len(names) <= FILES_PER_PLAN:
        yield folder, len(names)
    else:
        yield from ((f"{folder}/{name}", 1) for name in matching_names)
        for path, entries in _list_paths(
            spark, [f"{folder}/{name}" for name in names if name not in timestamps]
        ):
            yield from _find_matching_paths(spark, path, entries, since, before)


def _read_paths(spark: SparkSession, lake: str, paths: list[str]) -> DataFrame:
    if not paths:
        return create_local_df(spark, RAW_FILE_SCHEMA)
    # Limit the listing parallelism; Spark would otherwise launch one task per path.
    with temporary_setting(
        spark, _LISTING_PARALLELISM_SETTING, spark.sparkContext.defaultParallelism
    ):
        contents_df = spark.read.load(
            list(map(folders.literal, paths)), "binaryFile", recursiveFileLookup=True
        )
    return _as_file_rows(contents_df, lake)


def _exceeds_driver_file_limit(
    spark: SparkSession, folder: str, names: list[str]
) -> bool:
    """Check whether a folder has more than ``FILES_ON_DRIVER`` files. Listing stops once the limit is exceeded."""
    counts = (
        count for _, count in _find_matching_paths(spark, folder, names, None, None)
    )
    return any(total > FILES_ON_DRIVER for total in accumulate(counts))


def _read_on_executors(
    spark: SparkSession,
    lake: str,
    folder: str,
    since: datetime | None,
    before: datetime | None,
) -> DataFrame:
    listing_df = many_files.list_files(spark, lake, folder)
    if since or before:
        timestamp, (start, end) = F.regexp_extract(
            "path", _FILENAME_TIMESTAMP_PATTERN.pattern, 1
        ), _file_timestamp_range(since, before)
        listing_df = listing_df.filter((timestamp >= start) & (timestamp < end))
    contents_df = many_files.read_listed_files(listing_df, lake)
    return contents_df.select(
        _unescape(F.col("path")).alias("file_path"),
        F.col("content").cast("string").alias("file_text"),
    )


def read_files(
    spark: SparkSession,
    lake: str,
    feed: Feed | None = None,
    since: datetime | None = None,
    before: datetime | None = None,
) -> DataFrame:
    """Read the files that landed in a time range, for one feed or the whole raw layer. A missing folder gives no rows.

    A large folder is listed and read by the executors, if they can access it through Arrow. Otherwise Spark's reader
    receives only the matching files, at most ``FILES_PER_PLAN`` at a time: full batches are first staged in
    a scratch table. Zero-byte files and files whose name starts with ``_`` or ``.`` are skipped.
    """
    relative_dir = f"{RAW_DIR}/{feed.name}" if feed else RAW_DIR
    folder = f"{lake}/{relative_dir}"
    if not folders.exists(spark, folder):
        log.warning("Raw folder %s is missing", folder)
        return create_local_df(spark, RAW_FILE_SCHEMA)
    names = folders.names(spark, folder)
    if _exceeds_driver_file_limit(
        spark, folder, names
    ) and many_files.is_visible_to_executors(
        spark, lake, f"{relative_dir}/{names[-1]}"
    ):
        return _read_on_executors(spark, lake, relative_dir, since, before)
    batch = []
    batch_file_count = 0
    staging_path = None
    for path, count in _find_matching_paths(spark, folder, names, since, before):
        if batch_file_count + count > FILES_PER_PLAN:
            staging_path = staging_path or scratch.new_scratch_path(spark, "raw_files")
            _read_paths(spark, lake, batch).hint("rebalance").write.parquet(
                staging_path, mode="append"
            )
            batch, batch_file_count = [], 0
        batch.append(path)
        batch_file_count += count
    last_batch_df = _read_paths(
        spark, lake, batch if since or before or staging_path else [folder]
    )
    return (
        spark.read.schema(RAW_FILE_SCHEMA).parquet(staging_path).union(last_batch_df)
        if staging_path
        else last_batch_df
    )


def stream_files(spark: SparkSession, lake: str) -> DataFrame:
    """Read the raw layer as a stream that processes each file path once."""
    reader = spark.readStream.schema(_BINARY_FILE_SCHEMA).options(
        maxFilesPerTrigger=FILES_PER_PLAN, **ALL_FILES_OPTIONS
    )
    # Use a glob so that the stream can start before the folder exists.
    return _as_file_rows(reader.load(f"{lake}/{{{RAW_DIR}}}", "binaryFile"), lake)


def landing_time() -> Column:
    """Parse the landing time from ``file_path``. Filtering on it prunes a folder's files without opening them."""
    timestamp_str = F.regexp_extract("file_path", _PATH_PATTERN, 3)
    return F.regexp_replace(
        timestamp_str, _TIMESTAMP_PATTERN, "$1-$2-$3 $4:$5:$6"
    ).try_cast("timestamp_ntz")


def filter_by_landing_time(
    files: DataFrame, since: datetime | None, before: datetime | None
) -> DataFrame:
    """Keep the files that landed from ``since`` (inclusive) to ``before`` (exclusive). Either bound may be None."""
    if since:
        files = files.filter(landing_time() >= timestamp_literal(since))
    return files.filter(landing_time() < timestamp_literal(before)) if before else files


def locate(files: DataFrame) -> DataFrame:
    """Add ``feed``, ``stop_id`` and ``landed_at`` from each path; all are null if it does not match the layout.

    Arrivals paths have exactly one stop folder; other feeds have none. Input that already has ``stop_id`` is unchanged.
    """
    if "stop_id" in files.columns:
        return files
    parts = {
        name: F.regexp_extract("file_path", _PATH_PATTERN, group)
        for name, group in (("feed", 1), ("stop_id", 2))
    }
    feed, folder, landed_at = map(F.col, ("feed", "stop_id", "landed_at"))
    has_expected_depth = F.when(
        feed == ARRIVALS.name, folder.rlike(r"^[^/]+/\z")
    ).otherwise(folder == "")
    matches_layout = landed_at.isNotNull() & has_expected_depth
    return with_columns_no_pushdown(
        files, {**parts, "landed_at": landing_time()}
    ).withColumns(
        {
            "feed": F.when(matches_layout, feed),
            "stop_id": F.when(
                matches_layout & (folder != ""), F.regexp_replace(folder, r"/\z", "")
            ),
            "landed_at": F.when(matches_layout, landed_at),
        }
    )


def parse_files(located: DataFrame, feed: Feed | None = None) -> DataFrame:
    """Parse each file from ``locate`` once, adding the ``records`` and ``state`` columns.

    The state is 'stray' if the path does not match the layout, 'empty' for whitespace or ``[]``, 'ok' if the whole
    text is an array of objects or a single object, and 'corrupt' otherwise. Only 'ok' files have records: the leading
    records of a truncated file are not trusted. Records use the schema of ``feed``, if one is given.

    Files flagged ``is_checked`` were verified as complete on landing, so only their non-object elements are dropped.
    """
    text = F.col("file_text")
    records = F.col("records")
    schema = feed.json_schema if feed else None
    parsed = F.when(F.col("feed").isNotNull(), parse_records(text, schema))
    if "is_checked" in located.columns:
        parsed = F.coalesce(
            parsed,
            F.when(
                F.col("is_checked"), parse_records(filter_json_objects(text), schema)
            ),
        )
    state = first_matching_case(
        {
            "stray": F.col("feed").isNull(),
            "empty": is_blank(text) | (F.array_size(records) == 0),
            "ok": records.isNotNull(),
            "corrupt": F.lit(True),
        }
    )
    return with_columns_no_pushdown(located, {"records": parsed}).withColumn(
        "state", state
    )


def is_in_feed_folder(feed: Feed) -> Column:
    return F.col("file_path").startswith(f"{RAW_DIR}/{feed.name}/")


def _explode_records(located: DataFrame, feed: Feed) -> DataFrame:
    """Explode a feed's files into one row per record. A file with no records gets one row with a null ``record_no``.

    A task reads only a few dozen small files, so the rows are rebalanced into reasonably sized partitions.
    """
    fields = (
        F.col(f"record.{json_name(field.name)}").cast(field.dataType).alias(field.name)
        for field in feed.schema
    )
    return (
        parse_files(located.filter(is_in_feed_folder(feed)), feed)
        .selectExpr(
            "file_path",
            "stop_id",
            "landed_at",
            "state",
            "posexplode_outer(records) AS (position, record)",
        )
        .select(
            "state",
            "file_path",
            (F.col("position") + 1).alias("record_no"),
            "stop_id",
            "landed_at",
            *fields,
        )
        .hint("rebalance", "file_path")
    )


def _file_count_aggregates() -> list[Column]:
    states = ("ok", "empty", "corrupt", "stray")
    return [
        F.expr(f"count_if(state = '{state}' AND coalesce(record_no, 1) = 1)").alias(
            state
        )
        for state in states
    ]


def _log_file_counts(feed: Feed, counts: Mapping[str, int]) -> None:
    level = logging.WARNING if counts["corrupt"] or counts["stray"] else logging.INFO
    log.log(
        level,
        "Raw files of %s: %s",
        feed.name,
        ", ".join(f"{count} {state}" for state, count in counts.items()),
    )


def _select_records(entries: DataFrame) -> DataFrame:
    return entries.filter(F.col("record_no").isNotNull()).drop("state")


def stage_records(located: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's files into a scratch table and log how many were skipped.

    Return one row per record, with its source file metadata and the feed's fields under their column names.
    """
    entries, counts = scratch.materialize_with_metrics(
        _explode_records(located, feed), *_file_count_aggregates()
    )
    _log_file_counts(feed, counts)
    return _select_records(entries)


@contextmanager
def cached_records(located: DataFrame, feed: Feed) -> Iterator[DataFrame | None]:
    """Like ``stage_records``, but cache on the executors for a ``with`` block. Yield None if there are no records."""
    with scratch.cached(_explode_records(located, feed)) as entries:
        counts = entries.agg(*_file_count_aggregates()).first().asDict()
        _log_file_counts(feed, counts)
        yield _select_records(entries) if counts["ok"] else None
