"""Near-duplicate detection with SimHash (Charikar, 2002) and an inverted index of fingerprint bytes.

Fingerprints within Hamming distance d match in at least 8 - d of their 8 byte positions. The index maps each
(position, byte) to a posting list of fingerprints. Co-occurrences in these lists are counted for each pair, and the
exact distance is computed only for pairs that reach the required number of matches.

With only 2048 posting lists, each would grow with the corpus. The index is therefore partitioned into buckets keyed
on a few byte positions, using every combination that could be a near-duplicate pair's first matching positions.
"""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kerbside.llm import ragged
from kerbside.llm.phases import checkpoint_to_table, total
from kerbside.llm.text import to_utf8
from kerbside.llm.workers import MAX_TASKS, batch_udf, map_shards, shard_count
from kerbside.operators.graphs import connected_components
from kerbside.operators.skew import salted_join

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_POSITIONS = 8
_MAX_VOTES_PER_COUNTER = (1 << 16) - 1
_ENTRIES_PER_SHARD = 200_000
_PAIRS_PER_SLICE = 1 << 20


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash, setting each bit that is set in more than half of the shingle hashes.

    Only ASCII letters are lowercased. Text shorter than a shingle counts as one shingle; text with no words gives 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _MAX_VOTES_PER_COUNTER):
        bits = np.unpackbits(
            hashes[start : start + _MAX_VOTES_PER_COUNTER].view(np.uint8)
        )
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(votes > len(hashes) // 2).view(np.int64)[0])


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the ``doc_id`` and SimHash ``fingerprint`` of every row."""

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_simhash(text, shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    return docs.select(
        "doc_id",
        batch_udf(docs.sparkSession, hash_batch, "long")(to_utf8("text")).alias(
            "fingerprint"
        ),
    )


def _iter_candidate_pairs(
    groups: np.ndarray, fingerprints: np.ndarray, start_positions: np.ndarray
) -> Iterator[np.ndarray]:
    """For each byte position, yield the pairs of entries that share a posting list, encoded as one integer each."""
    for position in range(_POSITIONS):
        indices = np.flatnonzero(start_positions <= position)
        posting_keys = (
            groups[indices] << 8 | fingerprints[indices] >> 8 * position & 0xFF
        )
        order = np.argsort(posting_keys, kind="stable")
        postings = indices[order]
        offsets = ragged.run_offsets(posting_keys[order])
        next_indices = np.arange(1, len(postings) + 1)
        n_pairs = np.repeat(offsets[1:], np.diff(offsets)) - next_indices
        yield np.repeat(postings, n_pairs) * len(fingerprints) + postings[
            ragged.concat_ranges(next_indices, n_pairs)
        ]


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair in a union-find forest with full path compression."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _build_shard_edges(
    entries: pa.Table, min_matches: int, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges that preserve a shard's near-duplicate components, with at most one edge from each fingerprint."""
    entries = entries.sort_by("group")
    fingerprints = entries["fingerprint"].to_numpy()
    start_positions = entries["open_from"].to_numpy()
    offsets = ragged.run_offsets(entries["group"].to_numpy())
    sizes = np.diff(offsets)
    groups = np.repeat(np.arange(len(sizes)), sizes)
    distinct, nodes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct))
    for group_slice in ragged.slice_by_size(sizes * sizes, _PAIRS_PER_SLICE):
        chunk = slice(offsets[group_slice.start], offsets[group_slice.stop])
        candidates = np.concatenate(
            list(
                _iter_candidate_pairs(
                    groups[chunk], fingerprints[chunk], start_positions[chunk]
                )
            )
        )
        pairs, counts = np.unique(candidates, return_counts=True)
        left, right = (
            nodes[chunk][side]
            for side in np.divmod(pairs[counts >= min_matches], len(nodes[chunk]))
        )
        is_similar = (
            np.bitwise_count((distinct[left] ^ distinct[right]).view(np.uint64))
            <= max_distance
        )
        roots = _union_roots(roots, left[is_similar], right[is_similar])
    has_parent = roots != np.arange(len(distinct))
    return distinct[has_parent], distinct[roots[has_parent]]


def _bucket_key(positions: tuple[int, ...]) -> Column:
    """Return a fingerprint's bucket key for the given byte positions, and the first position left to compare."""
    mask = int(
        np.uint64(sum(0xFF << 8 * position for position in positions)).view(np.int64)
    )
    bucket = F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
    return F.struct(
        bucket.alias("cell"), F.lit(max(positions, default=-1) + 1).alias("open_from")
    )


def build_similarity_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, block_rows: int = 512
) -> DataFrame:
    """Build (``source``, ``target``) edges with the same connectivity as all pairs within ``max_distance`` bits.

    Buckets with more than ``block_rows`` fingerprints are split into blocks, and every pair of blocks is indexed
    together. This bounds how much of a skewed bucket one task holds without missing any pairs.
    """
    if not 0 <= max_distance < _POSITIONS:
        raise ValueError(
            "Fingerprints are only certain to share a byte up to a distance of 7 bits"
        )
    distinct = checkpoint_to_table(fingerprints.select("fingerprint").distinct())
    n_fingerprints = distinct.count()
    min_matches = _POSITIONS - max_distance
    # Key length does not affect which pairs are found. Longer keys produce more entries in smaller buckets.
    key_length = min(
        2 if n_fingerprints <= 256**2 * block_rows // 4 else 3, min_matches - 1
    )
    key_positions = list(combinations(range(max_distance + key_length), key_length))
    n_entries = n_fingerprints * len(key_positions)
    repartitioned = distinct.repartition(
        min(shard_count(n_entries, _ENTRIES_PER_SHARD), MAX_TASKS), "fingerprint"
    )
    entries = repartitioned.select(
        "fingerprint", F.inline(F.array(*map(_bucket_key, key_positions)))
    )

    hot_buckets = entries.groupBy("cell").count().filter(F.col("count") > block_rows)
    hot_buckets = checkpoint_to_table(
        hot_buckets.withColumn("blocks", F.ceil(F.col("count") / block_rows))
    )
    shards = shard_count(
        n_entries + total(hot_buckets, F.expr("count * blocks")), _ENTRIES_PER_SHARD
    )
    n_blocks = F.coalesce("blocks", F.lit(1))
    block_id = F.pmod(F.xxhash64("fingerprint"), n_blocks)
    group = F.xxhash64(
        "cell", F.least(block_id, "other"), F.greatest(block_id, "other")
    )
    sharded = (
        salted_join(entries, hot_buckets, ["cell"], "left", counts=hot_buckets)
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .select(
            "fingerprint",
            "open_from",
            group.alias("group"),
            F.pmod(group, F.lit(shards)).alias("shard"),
        )
    )
    return map_shards(
        sharded,
        shards,
        lambda shard: _build_shard_edges(shard, min_matches - key_length, max_distance),
        "source long, target long",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints are deduplicated before the search. Null and empty texts share fingerprint 0, and duplicate rows
    are preserved. Rows with null ids are linked like any others, and a component containing only such rows has
    a null ``component_id``.
    """
    fingerprints = checkpoint_to_table(compute_fingerprints(docs, shingle_words))
    components = connected_components(
        checkpoint_to_table(build_similarity_edges(fingerprints, max_distance))
    )
    labelled = checkpoint_to_table(
        salted_join(
            fingerprints,
            components.withColumnRenamed("node", "fingerprint"),
            ["fingerprint"],
            "left",
        ).select(
            "doc_id", "fingerprint", F.coalesce("label", "fingerprint").alias("label")
        )
    )
    component_ids = checkpoint_to_table(
        labelled.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    )
    return salted_join(labelled, component_ids, ["label"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, preserving all columns.

    If several rows share that id, the one whose text sorts first is kept. Rows with null ids are dropped.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    canonical_ids = checkpoint_to_table(
        groups.filter("doc_id = component_id").select("doc_id")
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(
        canonical_ids, "doc_id", "left_semi"
    )
    return rows.withColumn("place", row_number).filter("place = 1").select("row.*")
