"""Declarative model of a star schema and its tables, shared by batch loads and streaming jobs."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.hashing import SEPARATOR, content_hash, joined_text
from kerbside.sources.feeds import Feed

_HOUR_KEY_DATE_PATTERN = r"(?s)^(?:(\d{4})(\d\d)(\d\d)\d\d|.*)\z"


@dataclass(frozen=True)
class StarTable:
    """A dimension or fact table.

    ``columns`` maps names to types, in the order in which they are hashed into ``id``. ``select`` deduplicates the
    feed's cleaned rows to one row per ``keys``, keeping the ``recency`` timestamps used to rank a key's
    versions. Any extra column names passed to it act as additional grouping keys. A fact table
    also has ``references``, which maps each foreign key to its dimension, and ``hour_at``, the negative index
    of its last hour key in ``columns``.
    """

    name: str
    columns: dict[str, str]
    keys: tuple[str, ...]
    select: Callable[..., DataFrame]
    recency: tuple[str, ...] = ()
    references: Mapping[str, "StarTable"] = field(default_factory=dict)
    hour_at: int | None = None

    @property
    def is_fact(self) -> bool:
        return bool(self.references)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def ranking(self) -> list[str]:
        """The columns that order a key's versions; the latest version has the highest values."""
        return [
            *self.recency,
            *(name for name in self.columns if name not in self.keys),
        ]

    @property
    def ranked_ddl(self) -> str:
        """The DDL schema of the table's columns plus its ``recency`` timestamps."""
        return ", ".join(
            [self.ddl, *(f"{name} timestamp_ntz" for name in self.recency)]
        )

    def dated(self, df: DataFrame) -> DataFrame:
        """Add the ``date`` partition column if this is a fact table."""
        return df.withColumn("date", self.storage_date()) if self.is_fact else df

    def clustered(self, df: DataFrame) -> DataFrame:
        """Sort facts by their foreign keys within each partition to improve shuffle compression."""
        return df.sortWithinPartitions(*self.references) if self.is_fact else df

    def identified(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from ``df`` and add their content hash as ``id``."""
        return df.select(*self.columns, content_hash(*self.columns).alias("id"))

    def build(self, clean_df: DataFrame) -> DataFrame:
        return self.identified(self.select(clean_df))

    def storage_date(self) -> Column:
        """Return a fact's partition date, which is the date of its last hour key.

        It is extracted from the concatenated hash input rather than from a column. Rows that differ only in the
        position of their nulls share an id; this also puts them in the same partition, so a load always finds the id.
        """
        key = F.split_part(
            joined_text(*self.columns), F.lit(SEPARATOR), F.lit(self.hour_at)
        )
        return F.regexp_replace(key, _HOUR_KEY_DATE_PATTERN, "$1-$2-$3").try_cast(
            "date"
        )


@dataclass(frozen=True)
class Star:
    """The star schema of one feed. ``cache_clean`` marks the output of ``clean`` as worth caching across its tables."""

    feed: Feed
    clean: Callable[[DataFrame], DataFrame]
    tables: tuple[StarTable, ...]
    cache_clean: bool

    @property
    def fact(self) -> StarTable:
        return next(table for table in self.tables if table.is_fact)

    def table(self, name: str) -> StarTable:
        return next(table for table in self.tables if table.name == name)
