"""Deduplication and top-N selection per group. Hot keys are always reduced map-side, before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

_NUM_HASH_BUCKETS = 1 << 16


def group_by_with_hash(rows: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by ``keys`` with a leading ``_hash`` key, to speed up sort-based aggregation of strings or structs.

    The sort is fast only if the first eight bytes of its first key distinguish the groups. Composite keys and ids with
    a common prefix do not, but their hash does. A 32-bit hash is used because it is shuffled with every row.
    """
    return rows.groupBy(F.hash(*keys).alias("_hash"), *keys)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], by_hash: bool = True
) -> DataFrame:
    """Deduplicate to the greatest row per key by ``order``, returning only the key and ``order`` columns.

    Nulls sort lowest, and null keys are grouped like any other. Unlike ``dropDuplicates``, the result is independent
    of input order, because the ordering covers every returned column. With ``by_hash=False``, keys with a common
    prefix sort more slowly, but the result can be joined on ``keys`` without another shuffle.
    """
    groups = group_by_with_hash(rows, keys) if by_hash else rows.groupBy(*keys)
    return groups.agg(F.max(F.struct(*order)).alias("_latest")).select(
        *keys, "_latest.*"
    )


def bound_partition_size(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rebalance rows into partitions of bounded size before a high-cardinality ``latest_per_key``.

    ``latest_per_key`` sorts each partition before reducing it, and one split of a well-compressed table holds millions
    of rows. A key's rows stay together unless they exceed one partition, so a hot key is still reduced in parallel.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_NUM_HASH_BUCKETS))
    return rows.withColumn("_lane", bucket).hint("rebalance", "_lane").drop("_lane")


def latest_by_landing_time(
    rows: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Apply ``latest_per_key`` by ``landed_at`` and then ``value_cols``, for values that repeat across polls.

    A hash aggregate removes the duplicates first, so only the few distinct versions need sorting.
    """
    versions = rows.groupBy(*keys, *value_cols).agg(
        F.max("landed_at").alias("landed_at")
    )
    return latest_per_key(versions, keys, ["landed_at", *value_cols])


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_no``.

    Spark pushes the window group limit below the shuffle, so each task shuffles at most ``limit`` rows per group,
    regardless of group size.
    """
    rank_no = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank_no", rank_no).filter(F.col("rank_no") <= limit)
