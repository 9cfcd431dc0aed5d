"""Registry of the three star schemas, keyed by feed name."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.operators.reshape import union_all
from kerbside.star import arrivals, bikes, status
from kerbside.star.model import StarTable

STARS = {star.feed.name: star for star in (arrivals.STAR, bikes.STAR, status.STAR)}

# All eleven tables as (feed name, table) pairs.
TABLES = tuple((feed, table) for feed, star in STARS.items() for table in star.tables)

# DataFrames of star schema tables, keyed by (feed name, table name).
StarDataFrames = Mapping[tuple[str, str], DataFrame]


def union_with_table_labels(
    tables: StarDataFrames, get_columns: Callable[[StarTable], Sequence[Column | str]]
) -> DataFrame:
    """Union the columns ``get_columns`` selects from each table, preceded by the source ``feed`` and ``table_name``."""
    return union_all(
        df.select(
            F.lit(feed).alias("feed"),
            F.lit(name).alias("table_name"),
            *get_columns(STARS[feed].table(name))
        )
        for (feed, name), df in tables.items()
    )
