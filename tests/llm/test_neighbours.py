import numpy as np
import pyarrow.parquet as pq
import pytest

from kerbside.frames import create_local_df
from kerbside.llm.neighbours import (
    ForestSettings,
    PrefixForest,
    measure_recall,
    find_nearest_neighbours,
)
from kerbside.llm.queries import embedding_neighbours
from tests.support.compare import rows_of

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def exact_top_k_pairs(vectors, k):
    """Return the top ``k`` (query, neighbour) pairs by inner product for every 20th vector. Ids are row indices."""
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    return {
        (query, row)
        for query in range(0, len(vectors), 20)
        for row in np.argsort(-scores[query])[:k].tolist()
    }


def clustered(count):
    rng = np.random.default_rng(0)
    return rng.standard_normal((60, 32))[
        rng.integers(60, size=count)
    ] + 0.3 * rng.standard_normal((count, 32))


def test_candidate_search_prefers_longest_common_prefixes():
    vectors = clustered(300)
    forest = PrefixForest(
        np.arange(300),
        vectors / np.linalg.norm(vectors, axis=1)[:, None],
        ForestSettings(trees=3),
    )
    query = np.ones((1, 32))
    suffix_lengths = np.array(
        [
            int(bits).bit_length()
            for bits in forest._sorted ^ np.repeat(forest._strings(query), 300)
        ]
    )
    for budget in (1, 10, 200, 900):
        level = np.sort(suffix_lengths)[budget - 1]
        candidates = set(*forest.candidates(query, budget))
        assert (
            set(forest._rows[suffix_lengths < level])
            <= candidates
            <= set(forest._rows[suffix_lengths <= level])
        )
        assert len(candidates) >= budget / 3


def test_clustered_vectors_need_far_fewer_candidates_than_random_vectors():
    def compute_mean_candidate_count(vectors):
        forest = PrefixForest(np.arange(len(vectors)), vectors, ForestSettings())
        budget = forest.tuned_budget(10)
        return np.mean(list(map(len, forest.candidates(vectors[:50], budget))))

    assert (
        2 * compute_mean_candidate_count(clustered(6000))
        < compute_mean_candidate_count(
            np.random.default_rng(0).standard_normal((6000, 32))
        )
        < 3000
    )


def test_recall_across_shards_and_blocks_with_unnormalized_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((4000, 24)) * rng.lognormal(0, 0.5, (4000, 1))
    vectors_df = create_local_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    neighbours_df = find_nearest_neighbours(
        vectors_df,
        queries_df,
        10,
        ForestSettings(trees=32, rows_per_shard=1500, queries_per_block=120),
    )
    rows = rows_of(neighbours_df)
    assert [row[:2] for row in rows] == [
        (query, rank) for query in range(0, 4000, 20) for rank in range(1, 11)
    ]
    assert [row[3] for row in rows] == pytest.approx(
        [vectors[row[0]] @ vectors[row[2]] for row in rows], abs=1e-12
    )
    recall = len(
        {(row[0], row[2]) for row in rows} & exact_top_k_pairs(vectors, 10)
    ) / len(rows)
    assert measure_recall(neighbours_df, vectors_df, queries_df, 10) == recall >= 0.9


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (10, [1.0, 0.0]),
        (13, [2.0, 1.0]),
        (12, [2.0, 1.0]),
        (12, [2.0, 1.0]),
        (11, [-1.0, 5.0]),
        (14, [1.0]),
    ]
    vectors_df = create_local_df(
        spark,
        VECTOR_SCHEMA,
        [*enumerate(invalid_vectors), *valid_rows, (None, [9.0, 9.0])],
    )
    vectors_df = vectors_df.selectExpr("*", "1 AS id", "2 AS vector", "3 AS score")
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (11, 12, 13)")
    )
    assert rows_of(neighbours_df) == [
        (10, 1, 12, 2.0),
        (10, 2, 13, 2.0),
        (10, 3, 11, -1.0),
    ]
    assert find_nearest_neighbours(vectors_df.limit(0), vectors_df).isEmpty()


def test_handles_many_duplicate_vectors(spark):
    vectors = clustered(3000)
    vectors[::3] = 3 * vectors[0]
    vectors_df = create_local_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    neighbours_df = find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id = 6"),
        4,
        ForestSettings(rows_per_shard=1000),
    )
    assert rows_of(neighbours_df, "rank", "vec_id") == [(1, 0), (2, 3), (3, 9), (4, 12)]


def test_recall_on_sample(spark, samples):
    embeddings = pq.read_table(samples / "sf0.1" / "embeddings.parquet").sort_by(
        "vec_id"
    )["embedding"]
    expected = exact_top_k_pairs(np.array(embeddings.to_pylist()), 20)
    actual = set(
        rows_of(
            embedding_neighbours(spark, str(samples / "sf0.1")), "query_id", "vec_id"
        )
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )
