"""Audit referential integrity between facts and dimensions, which Parquet does not enforce."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside import scratch
from kerbside.operators.reshape import union_all
from kerbside.sources.tables import read_feed
from kerbside.star.model import Star, StarTable
from kerbside.star.registry import STARS

# Reads one of a feed's tables, whether built on the fly, stored in a data lake or maintained by a stream.
TableReader = Callable[[str, StarTable], DataFrame]


def _iter_reference_keys(star: Star, reader: TableReader) -> Iterator[DataFrame]:
    """Yield a star's foreign keys and dimension keys as rows of ``feed``, ``fact_column``, ``key`` and ``in_fact``."""
    fact = star.fact
    feed = F.lit(star.feed.name).alias("feed")
    keys = reader(star.feed.name, fact).select(
        *(F.col(name).cast("string") for name in fact.references)
    )
    yield keys.unpivot([], list(fact.references), "fact_column", "key").select(
        feed, "*", F.lit(True).alias("in_fact")
    )
    for foreign_key, dimension in fact.references.items():
        dimension_key = F.col(dimension.keys[0]).cast("string").alias("key")
        yield reader(star.feed.name, dimension).select(
            feed,
            F.lit(foreign_key).alias("fact_column"),
            dimension_key,
            F.lit(False).alias("in_fact"),
        )


def check_references(reader: TableReader) -> DataFrame:
    """Return referential integrity metrics for each foreign key from a fact table to a dimension.

    An inner join would drop the facts counted in ``null_rows`` and ``orphan_rows``, and duplicate those in
    ``ambiguous_rows``, whose key matches multiple dimension versions. ``unused_keys`` counts unreferenced dimension
    keys. Both sides are aggregated by key instead of joined, so a hot key reduces to a single row.
    """
    keys_df = union_all(
        df for star in STARS.values() for df in _iter_reference_keys(star, reader)
    )
    in_fact = F.col("in_fact")
    fact_count = F.col("facts")
    version_count = F.col("versions")
    has_key = F.col("key").isNotNull()
    violations = {
        "null_rows": ~has_key,
        "orphan_rows": has_key & (version_count == 0),
        "ambiguous_rows": has_key & (version_count > 1),
    }
    return (
        keys_df.groupBy("feed", "fact_column", "key")
        .agg(F.count_if(in_fact).alias("facts"), F.count_if(~in_fact).alias("versions"))
        .groupBy("feed", "fact_column")
        .agg(
            F.sum(fact_count).alias("fact_rows"),
            *(
                F.sum(F.when(condition, fact_count).otherwise(0)).alias(name)
                for name, condition in violations.items()
            ),
            F.count_if(has_key & (version_count > 0)).alias("dimension_keys"),
            F.count_if(has_key & (fact_count == 0)).alias("unused_keys"),
        )
    )


def star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schemas from the feeds and count the facts each dimension join would drop or duplicate."""
    cleaned_by_feed = {}
    for feed_name, star in STARS.items():
        cleaned_df = star.clean(read_feed(spark, data_dir, star.feed))
        cleaned_by_feed[feed_name] = (
            scratch.materialize(cleaned_df) if star.cache_clean else cleaned_df
        )
    return check_references(
        lambda feed_name, table: table.select(cleaned_by_feed[feed_name])
    )
