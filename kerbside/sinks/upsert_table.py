"""A table with idempotent, order-independent upserts defined by a merge rule."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbside.operators.matching import change_type, filter_by_keys, join_null_safe
from kerbside.operators.ranking import group_by_with_hash
from kerbside.sinks.keyed_table import CHANGE_TYPE_FIELD, ChangeCounts
from kerbside.sinks.snapshots import WRITE_NO_FIELD, SnapshotTable

log = logging.getLogger(__name__)


def greatest_by(*order_cols: str) -> dict[str, Column]:
    """Build a merge rule that takes all of ``order_cols`` from the row that sorts highest by them."""
    max_struct = F.max(F.struct(*order_cols))
    return {name: max_struct[name] for name in order_cols}


def least_by(*order_cols: str) -> dict[str, Column]:
    """Build a merge rule that takes all of ``order_cols`` from the row that sorts lowest by them."""
    min_struct = F.min(F.struct(*order_cols))
    return {name: min_struct[name] for name in order_cols}


class UpsertTable(SnapshotTable):
    """A table where ``merge_rule`` defines each value column as an aggregate over all rows received for a key.

    The rule must be built from ``min`` and ``max``. Batch order and replays then have no effect on the result,
    and merging a key's versions can be deferred until read time or the next compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        merge_rule: Mapping[str, Column],
        partition: str | None = None,
        compact_every: int = 16,
    ):
        super().__init__(spark, path, schema, keys, partition, compact_every)
        self._merged_values = [merge_rule[name].alias(name) for name in self.values]

    def upsert(self, batch_df: DataFrame) -> int:
        """Upsert a batch, which may contain multiple rows per key, and return its distinct key count.

        No stored rows are read, so the cost of a batch is independent of table size.
        """
        if generation_path := self._live_generation():
            key_count = self._add_changes(
                generation_path, self._merge(batch_df), F.count("*").alias("keys")
            )["keys"]
        else:
            key_count = self.replace(self._merge(batch_df))
        log.info("%s: %d keys upserted", self.path, key_count)
        return key_count

    def upsert_changed(self, batch_df: DataFrame) -> ChangeCounts:
        """Like ``upsert``, but look up the batch's keys so that only changed rows are written and counted."""
        live_paths = self._live_folders()
        if live_paths:
            stored_df = self._merge(
                filter_by_keys(self._read(live_paths), batch_df, self.keys)
            )
            versions_df = stored_df.withColumn(
                "old", F.struct(*self.values)
            ).unionByName(
                batch_df.selectExpr(*self.schema.names), allowMissingColumns=True
            )
            changes_df = (
                group_by_with_hash(versions_df, self.keys)
                .agg(
                    F.first("old", ignorenulls=True).alias("old"),
                    F.struct(*self._merged_values).alias("new"),
                )
                .filter("old IS DISTINCT FROM new")
                .select(
                    *self.keys, "new.*", change_type().alias(CHANGE_TYPE_FIELD.name)
                )
            )
            counts = ChangeCounts(
                **self._add_changes(
                    self._live_generation(), changes_df, *ChangeCounts.tallies()
                )
            )
        else:
            counts = ChangeCounts(self.replace(self._merge(batch_df)))
        log.info(
            "%s: %d inserted, %d updated", self.path, counts.inserted, counts.updated
        )
        return counts

    def _merge(self, df: DataFrame) -> DataFrame:
        if not self.values:
            return df.select(*self.keys).distinct()
        return (
            group_by_with_hash(df, self.keys)
            .agg(*self._merged_values)
            .selectExpr(*self.schema.names)
        )

    def _folded(self, change_paths: Sequence[str]) -> DataFrame:
        return self._merge(self._read(change_paths))

    def _with_changes(
        self, snapshot_path: str, change_paths: Sequence[str]
    ) -> DataFrame:
        # Merge only the changed keys, so the snapshot is not shuffled as long as the changes are small.
        snapshot_df = self._read([snapshot_path])
        changes_df = self._read(change_paths)
        matched_df, unmatched_df = (
            join_null_safe(snapshot_df, changes_df, self.keys, how)
            for how in ("left_semi", "left_anti")
        )
        return unmatched_df.drop(WRITE_NO_FIELD.name).unionByName(
            self._merge(matched_df.unionByName(changes_df))
        )
