"""Approximate nearest neighbour search by inner product, using an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree hashes every vector to a signature of random hyperplane bits and sorts the signatures, so that a prefix maps
to a contiguous range. A query descends to its longest prefix match in each tree. All trees then ascend in lockstep,
one bit at a time, until the candidate budget is reached, and only those candidates are scored.

The required budget depends on the data: it is small for clustered data and a large fraction of the index for
unstructured data. Each shard tunes its budget by measuring recall against brute force on a sample of its own vectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm import ragged
from kerbside.llm.phases import checkpoint_to_table, total
from kerbside.llm.workers import map_shards

_HASH_BITS = 32
_VECTORS_PER_BATCH = 512
_BUDGET_GROWTH = 1.3


@dataclass(frozen=True)
class ForestSettings:
    """LSH forest settings. Each shard is tuned on up to ``tuning_rows`` vectors. A ``recall`` of 1 uses brute force."""

    trees: int = 128
    recall: float = 0.95
    tuning_rows: int = 96
    rows_per_shard: int = 16_384
    queries_per_block: int = 16_384
    seed: int = 0


def _batch_slices(count: int) -> Iterator[slice]:
    return (
        slice(start, start + _VECTORS_PER_BATCH)
        for start in range(0, count, _VECTORS_PER_BATCH)
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class PrefixForest:
    """The LSH forest index of one shard. Vectors must be non-zero, with unique ids in ascending order."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, settings: ForestSettings
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._settings = settings
        shape = vectors.shape[1] + 1, settings.trees * _HASH_BITS
        self._planes = np.random.default_rng(settings.seed).standard_normal(
            shape, np.float32
        )
        # An extra dimension gives all vectors the same norm, so that a smaller angle means a larger inner product.
        scaled = vectors / np.abs(vectors).max()
        squared_norms = (scaled * scaled).sum(axis=1)
        self._rough = (scaled / np.sqrt(squared_norms.max())).astype(np.float32)
        signatures = self._strings(
            np.column_stack([scaled, np.sqrt(squared_norms.max() - squared_norms)])
        )
        order = np.argsort(signatures, axis=1)
        self._sorted = np.take_along_axis(signatures, order, axis=1).ravel()
        self._rows = order.astype(np.int32).ravel()

    def _strings(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's signature per tree, prefixed with the tree index so that one array holds the forest."""
        planes = self._planes[: vectors.shape[1]]
        bits = [
            np.packbits(vectors[batch].astype(np.float32) @ planes > 0, axis=1)
            for batch in _batch_slices(len(vectors))
        ]
        return (
            np.vstack(bits).view(">u4").T.copy()
            | np.arange(self._settings.trees)[:, None] << _HASH_BITS
        )

    def _ascend(
        self, signatures: np.ndarray, budget: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, per tree and query, the range of the longest prefix at which the forest yields ``budget`` entries."""
        starts = np.searchsorted(self._sorted, signatures)
        stops = starts.copy()
        remaining = np.full(signatures.shape[1], budget)
        # Descent phase: the longest prefix match is always one of the query's two neighbours in sort order.
        min_xor = np.minimum(
            *(
                self._sorted.take(starts + step, mode="clip") ^ signatures
                for step in (-1, 0)
            )
        )
        shift = int(min_xor.min()).bit_length()
        while shift <= _HASH_BITS and remaining.max() > 0:
            matched = (min_xor >> shift == 0) & (remaining > 0)
            prefixes = signatures[matched] >> shift
            low, high = (
                np.searchsorted(self._sorted, bound << shift)
                for bound in (prefixes, prefixes + 1)
            )
            n_added = np.zeros_like(starts)
            n_added[matched] = high - low - (stops - starts)[matched]
            needed = matched & (np.cumsum(n_added, axis=0) - n_added < remaining)
            starts[needed], stops[needed] = low[needed[matched]], high[needed[matched]]
            remaining -= n_added.sum(axis=0)
            shift += 1
        return starts, stops

    def candidates(self, queries: np.ndarray, budget: int) -> Iterator[np.ndarray]:
        """Yield, for each query, the distinct row indices among the first ``budget`` entries retrieved."""
        for batch in _batch_slices(len(queries)):
            starts, stops = self._ascend(self._strings(queries[batch]), budget)
            for range_starts, range_sizes in zip(starts.T, (stops - starts).T):
                is_candidate = np.zeros(len(self._ids), bool)
                is_candidate[
                    self._rows.take(ragged.concat_ranges(range_starts, range_sizes))
                ] = True
                yield np.flatnonzero(is_candidate)

    def _finalists(
        self, rows: np.ndarray, unit_query: np.ndarray, top_k: int
    ) -> np.ndarray:
        """Prune rows by float32 score, keeping all that could be in the ``top_k`` given worst-case rounding error."""
        if len(rows) <= top_k:
            return rows
        scores = self._rough.take(rows, axis=0) @ unit_query
        tolerance = 2 * (len(unit_query) + 2) * np.finfo(np.float32).eps
        return rows[scores >= np.partition(scores, -top_k)[-top_k] - tolerance]

    def search(
        self, ids: np.ndarray, queries: np.ndarray, k: int, budget: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the ids and scores of the top ``k`` candidates for each query, excluding the query's own id."""
        unit_queries = _l2_normalize(queries).astype(np.float32)
        results = []
        candidates = (
            self.candidates(unit_queries, budget)
            if budget < len(self._rows)
            else repeat(np.arange(len(self._ids)))
        )
        for query_id, query, unit_query, rows in zip(
            ids, queries, unit_queries, candidates
        ):
            rows = self._finalists(rows, unit_query, k + 1)
            rows = rows[self._ids[rows] != query_id]
            # Unlike a matrix product, cumsum rounds identical vectors the same way at any row position, so they tie.
            scores = np.cumsum(self._vectors[rows] * query, axis=1)[:, -1]
            top_indices = np.argsort(-scores, kind="stable")[:k]
            results.append((self._ids[rows[top_indices]], scores[top_indices]))
        return results

    def tuned_budget(self, k: int) -> int:
        """Grow the candidate budget geometrically until it reaches the target recall on a sample of the shard."""
        settings = self._settings
        max_budget = len(self._rows)
        if settings.recall >= 1:
            return max_budget
        sample = np.random.default_rng(settings.seed).permutation(len(self._ids))[
            : settings.tuning_rows
        ]
        search_args = self._ids[sample], self._vectors[sample], k
        ground_truth = [ids for ids, _ in self.search(*search_args, max_budget)]
        # A row appears only once per tree, so this many entries contain at least k rows besides the query's own.
        budget = settings.trees * (k + 1)
        while budget < max_budget:
            hits = sum(
                np.isin(ids, true_ids).sum()
                for (ids, _), true_ids in zip(
                    self.search(*search_args, budget), ground_truth
                )
            )
            if hits >= settings.recall * sum(map(len, ground_truth)):
                break
            budget = int(budget * _BUDGET_GROWTH) + 1
        return budget


def _deduplicate_valid_vectors(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order, each with its lexicographically largest finite, non-zero vector."""
    values, offsets = ragged.from_lists(rows["vector"].combine_chunks())
    vectors = values.astype(np.float64).reshape(
        len(rows), np.diff(offsets).max(initial=0)
    )
    is_valid = np.isfinite(vectors).all(axis=1) & vectors.any(axis=1)
    ids = rows["id"].to_numpy()[is_valid]
    vectors = vectors[is_valid]
    order = (
        np.argsort(ids)
        if len(np.unique(ids)) == len(ids)
        else np.lexsort([*vectors.T[::-1], ids])
    )
    last_per_id = order[ragged.run_offsets(ids[order])[1:] - 1]
    return ids[last_per_id], vectors[last_per_id]


def _search_shard(rows: pa.Table, k: int, settings: ForestSettings) -> tuple:
    is_query = rows["is_query"].to_numpy()
    (indexed_ids, vectors), (query_ids, queries) = (
        _deduplicate_valid_vectors(rows.filter(mask)) for mask in (~is_query, is_query)
    )
    if not len(indexed_ids) or not len(query_ids):
        return [], [], []
    forest = PrefixForest(indexed_ids, vectors, settings)
    ids, scores = zip(*forest.search(query_ids, queries, k, forest.tuned_budget(k)))
    return (
        np.repeat(query_ids, list(map(len, ids))),
        np.concatenate(ids),
        np.concatenate(scores),
    )


def _prepare_vectors(rows: DataFrame, is_query: bool) -> DataFrame:
    vectors = rows.selectExpr(
        "bigint(vec_id) AS id",
        "embedding AS vector",
        "array_size(embedding) AS dimensions",
    )
    return vectors.filter("id IS NOT NULL AND dimensions > 0").withColumn(
        "is_query", F.lit(is_query)
    )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and the exact ``score``.

    Both inputs have ``vec_id`` and ``embedding``. Each vector is indexed in one shard, and each query block is searched
    against every shard. A query never matches its own id or a vector of another dimension, and ties go to the smaller
    id. Rows with a null id are ignored, as are vectors that are null, all zero, or contain a null or non-finite value.
    Vectors with the same id and dimension are deduplicated by keeping the lexicographically largest.
    """
    rows = _prepare_vectors(vectors, is_query=False).unionByName(
        _prepare_vectors(queries, is_query=True)
    )
    is_query = F.col("is_query")
    layout = rows.groupBy("dimensions").agg(
        F.ceil(F.count_if(~is_query) / settings.rows_per_shard).alias("shards"),
        F.ceil(F.count_if(is_query) / settings.queries_per_block).alias("blocks"),
    )
    # Each (vector shard, query block) pair is a task. The layout has one row per embedding size.
    n_tasks = F.col("shards") * F.col("blocks")
    task_offset = F.sum(n_tasks).over(Window.orderBy("dimensions")) - n_tasks
    layout = checkpoint_to_table(
        layout.filter(n_tasks > 0).withColumn("earlier", task_offset)
    )
    bucket = F.pmod(
        F.xxhash64("id"), F.when(is_query, F.col("blocks")).otherwise(F.col("shards"))
    )
    replica_ids = F.sequence(
        F.lit(0), F.when(is_query, F.col("shards")).otherwise(F.col("blocks")) - 1
    )
    shard, block = (
        F.when(replicated, F.col("visited")).otherwise(bucket)
        for replicated in (is_query, ~is_query)
    )
    sharded_rows = (
        rows.join(layout, "dimensions")
        .withColumn("visited", F.explode(replica_ids))
        .select(
            "id",
            "vector",
            "is_query",
            (F.col("earlier") + shard * F.col("blocks") + block).alias("shard"),
        )
    )
    search_fn = partial(_search_shard, k=k, settings=settings)
    results = map_shards(
        sharded_rows,
        max(1, total(layout, n_tasks)),
        search_fn,
        "query_id long, vec_id long, score double",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return results.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def measure_recall(
    results: DataFrame, vectors: DataFrame, queries: DataFrame, k: int = 20
) -> float:
    """Return the recall@k of ``results`` against a brute-force search, or 1 if ``queries`` have no true neighbours."""
    ground_truth = find_nearest_neighbours(
        vectors, queries, k, ForestSettings(trees=1, recall=1)
    )
    hits = ground_truth.join(
        results.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(
        F.coalesce(F.try_divide(F.count("hit"), F.count("*")), F.lit(1.0))
    ).first()[0]
