"""Hot key detection and salted joins for skewed data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.scratch import materialize, materialize_with_count

ROWS_PER_PART = 1_000_000
_MAX_HOT_KEYS = 10_000


def is_hot_key_candidate(row_count: int | None) -> bool:
    """Check whether a key with this many rows may be worth salting."""
    return (row_count or 0) > ROWS_PER_PART


def find_frequent_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``count`` of each hot key candidate, for a join whose input is too expensive to compute twice."""
    return materialize(df.groupBy(*keys).count().filter(F.col("count") > ROWS_PER_PART))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting hot keys and replicating their lookup rows for each salt value.

    ``df`` is rescanned to count its keys, unless ``counts`` supplies the ``count`` of every hot key candidate.
    A hot key accounts for more than 1/10,000 of the counted rows, so fewer than 10,000 keys are broadcast.
    """
    keys = list(keys)
    total_rows = (
        df.count() if counts is None else counts.agg(F.sum("count")).first()[0] or 0
    )
    rows_per_salt = max(ROWS_PER_PART, total_rows // _MAX_HOT_KEYS)
    if total_rows <= rows_per_salt:
        return df.join(lookup, keys, how)
    counts = df.groupBy(keys).count() if counts is None else counts
    hot_keys, num_hot_keys = materialize_with_count(
        counts.filter(F.col("count") > rows_per_salt).select(
            *keys, F.ceil(F.col("count") / rows_per_salt).alias("_parts")
        )
    )
    if not num_hot_keys:
        return df.join(lookup, keys, how)

    num_salts = F.coalesce("_parts", F.lit(1))
    row_hash = F.xxhash64(*df.columns)
    # A row with a null join key never matches, so it can go to any partition.
    has_null_key = F.array_contains(F.array(*map(F.isnull, keys)), True)
    salted_df, replicated_lookup = (
        side.join(F.broadcast(hot_keys), keys, "left")
        .withColumn("_part", salt)
        .drop("_parts")
        for side, salt in (
            (df, F.when(has_null_key, row_hash).otherwise(F.pmod(row_hash, num_salts))),
            (lookup, F.explode(F.sequence(F.lit(0), num_salts - 1))),
        )
    )
    return salted_df.join(replicated_lookup, [*keys, "_part"], how).drop("_part")
