"""A stored table for results that are replaced, corrected and withdrawn."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from kerbside.operators.matching import change_type, differences, join_null_safe
from kerbside.operators.ranking import latest_per_key
from kerbside.operators.reshape import union_all
from kerbside.sinks.snapshots import WRITE_NO, SnapshotTable

log = logging.getLogger(__name__)

CHANGE = StructField("change_type", StringType())


class ChangeCounts(NamedTuple):
    inserted: int
    updated: int = 0
    deleted: int = 0

    @classmethod
    def tallies(cls) -> list[Column]:
        """The aggregates that give these counts for rows with a ``CHANGE`` column."""
        kinds = zip(cls._fields, ("insert", "update", "delete"), strict=True)
        return [
            F.count_if(F.col(CHANGE.name) == kind).alias(name) for name, kind in kinds
        ]


class KeyedTable(SnapshotTable):
    """A table in which the last write of a key counts. A withdrawn key is written as a 'delete'."""

    def revise(
        self, old: DataFrame, new: DataFrame, arranged: bool = False
    ) -> ChangeCounts:
        """Replace ``old``, a part of the current rows, with ``new``. Only the differences are written."""
        if self._live_generation():
            return self.apply(
                differences(old.selectExpr(*self.schema.names), new, self.keys)
            )
        return self._logged(ChangeCounts(self.replace(new, arranged)))

    def apply(self, changed: DataFrame) -> ChangeCounts:
        """Write the ``differences`` between a part of the current rows and what it should be."""
        changes = changed.select(*self.keys, "new.*", change_type().alias(CHANGE.name))
        if generation := self._live_generation():
            return self._logged(
                ChangeCounts(
                    **self._add_changes(generation, changes, *ChangeCounts.tallies())
                )
            )
        return self._logged(ChangeCounts(self.replace(changes)))

    def _logged(self, counts: ChangeCounts) -> ChangeCounts:
        log.info("%s: %d inserted, %d updated, %d deleted", self.path, *counts)
        return counts

    def _folded(self, changes: Sequence[str]) -> DataFrame:
        order = [WRITE_NO.name, CHANGE.name, *self.values]
        return latest_per_key(self._read(changes, CHANGE), self.keys, order).drop(
            WRITE_NO.name
        )

    def _with_changes(self, snapshot: str, changes: Sequence[str]) -> DataFrame:
        # Only the changes are ranked. The snapshot is merely checked against their keys, so filters reach its
        # scan, and it is not shuffled while the changes are small.
        unchanged = join_null_safe(
            self._read([snapshot]), self._read(changes), self.keys, "left_anti"
        )
        return union_all(
            [unchanged, self._folded(changes).filter(F.col(CHANGE.name) != "delete")]
        )


def publish(rows: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Store ``rows`` as the whole content of the keyed table at ``path``, and return the stored rows."""
    table = KeyedTable(rows.sparkSession, path, rows.schema, keys)
    table.replace(rows)
    return table.current()
