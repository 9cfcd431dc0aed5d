"""Shuffling entries of a few integers each, of which a corpus has about one per word.

As rows they would cost several times their size and far more time than the work on them. So a task sends each shard
one row, a parcel, that holds all its entries for that shard column by column.

With very many shards, parcels would shrink to single entries. A task therefore makes at most ``FAN_OUT`` of them,
each for a range of shards, and some shard of that range sorts them further. Two such relays serve a billion shards.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbside.llm import ragged
from kerbside.llm.text import chained
from kerbside.llm.workers import map_batches, map_shards

FAN_OUT = 1024
SHUFFLE_BLOCK_SCHEMA = "shard long, kind string, n_columns int, columns binary"


def unpack_blocks(parcels: pa.Table, kind: str, n_columns: int) -> np.ndarray:
    """The columns of all entries of one kind that a shard has received."""
    packed = (
        columns
        for columns, own in zip(parcels["columns"], parcels["kind"].to_pylist())
        if own == kind
    )
    parts = (
        np.frombuffer(columns.as_buffer(), np.int64).reshape(n_columns, -1)
        for columns in packed
    )
    return np.hstack([np.zeros((n_columns, 0), np.int64), *parts])


class ShardExchange:
    """Delivers entries to one of ``shards`` shards each."""

    def __init__(self, shards: int) -> None:
        self.shards = shards
        # For each leg of the way, how many shards a parcel's entries may be bound for.
        self._spans = [1]
        while self._spans[0] * FAN_OUT < shards:
            self._spans.insert(0, self._spans[0] * FAN_OUT)

    def pack(self, kind: str, columns: np.ndarray, keys: np.ndarray) -> tuple:
        """The parcels that bring entries with equal keys together. ``columns`` has a row of int64 per column."""
        return self._parcels(
            kind, columns, chained(keys, np.int64(0)) % self.shards, self._spans[0]
        )

    @staticmethod
    def send(
        rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]]
    ) -> DataFrame:
        """The parcels that ``function`` packs from batches of ``rows``.

        An entry's way can depend on the rest of its batch. The rows are sorted first, so that a task which is run
        again after the loss of an executor fills the same parcels.
        """
        return map_batches(
            rows.sortWithinPartitions(rows.columns), function, SHUFFLE_BLOCK_SCHEMA
        )

    def deliver(
        self, parcels: DataFrame, function: Callable[[pa.Table], Iterable], schema: str
    ) -> DataFrame:
        """Call ``function`` with the parcels of each shard; it returns columns in the order of ``schema``."""
        for span in self._spans[1:]:
            parcels = map_shards(
                parcels,
                self.shards,
                partial(self._relay, span=span),
                SHUFFLE_BLOCK_SCHEMA,
            )
        return map_shards(parcels, self.shards, function, schema)

    def _parcels(
        self, kind: str, columns: np.ndarray, targets: np.ndarray, span: int
    ) -> tuple:
        routes = (targets // span).astype(np.min_scalar_type(self.shards // span))
        order = np.argsort(routes, kind="stable")
        offsets = ragged.run_offsets(routes[order])
        shards = targets[order[offsets[:-1]]] // span * span
        if span > 1:
            shards += np.add.reduceat(targets[order], offsets[:-1]) % np.minimum(
                span, self.shards - shards
            )
            columns = np.vstack([columns, targets])
        packed = [
            columns.take(order[start:stop], axis=1).tobytes()
            for start, stop in zip(offsets, offsets[1:])
        ]
        return shards, [kind] * len(packed), [len(columns)] * len(packed), packed

    def _relay(self, parcels: pa.Table, span: int) -> list[list]:
        onward = []
        for kind, n_columns in dict(
            zip(parcels["kind"].to_pylist(), parcels["n_columns"].to_pylist())
        ).items():
            entries = unpack_blocks(parcels, kind, n_columns)
            onward += zip(*self._parcels(kind, entries[:-1], entries[-1], span))
        return list(map(list, zip(*onward)))
