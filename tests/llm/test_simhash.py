import random

import pytest

from kerbside.frames import create_local_df
from kerbside.llm.queries import simhash_groups
from kerbside.llm.simhash import (
    drop_near_duplicates,
    compute_simhash,
    build_similarity_edges,
    find_near_duplicate_groups,
)
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, edge_case_rows, prose
from tests.support.compare import rows_of


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS[1:], "a b c d e", prose(1)],
    ids=range(len(EDGE_CASE_TEXTS) + 1),
)
def test_fingerprint_matches_brute_force(text):
    assert compute_simhash(text.encode()) % 2**64 == brute_force.simhash(text)


@pytest.mark.parametrize("distance, block_rows", [(4, 512), (4, 16), (1, 512), (7, 64)])
def test_similarity_edges_yield_same_components_as_brute_force(
    spark, distance, block_rows
):
    rng = random.Random(distance)
    # The first 100 fingerprints share half their bytes, so they collide in the same buckets.
    fingerprints = [rng.getrandbits(32) << 32 for _ in range(100)] + [
        rng.getrandbits(64) for _ in range(100)
    ]
    for _ in range(700):
        byte_positions = rng.sample(range(8), rng.choice([1, distance, distance + 1]))
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << 8 * position + rng.randrange(8) for position in byte_positions)
        )
    signed_fingerprints = {value - 2**63: value - 2**63 for value in fingerprints}

    edges = rows_of(
        build_similarity_edges(
            create_local_df(spark, "fingerprint long", zip(signed_fingerprints)),
            distance,
            block_rows,
        )
    )
    near_duplicate_pairs = brute_force.find_near_duplicate_pairs(
        signed_fingerprints, distance
    )
    assert brute_force.connected_components(
        signed_fingerprints, edges
    ) == brute_force.connected_components(signed_fingerprints, near_duplicate_pairs)


def test_exact_and_near_duplicates_form_one_group(spark):
    original = prose("original", 3000)
    rows = [(n, original if n % 3 == 1 else prose(n)) for n in range(300)] + [
        (300, f"{original.upper()} the end")
    ]
    groups = dict(
        rows_of(
            find_near_duplicate_groups(create_documents_df(spark, rows).coalesce(2)),
            "doc_id",
            "component_id",
        )
    )
    assert groups == {n: 1 if n % 3 == 1 or n == 300 else n for n in range(301)}


def test_deduplication_keeps_one_full_row_per_group(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert set(rows_of(deduplicated_df)) < set(rows_of(odd_docs))
    blank_duplicate_ids = {1, 2}
    expected = dict(edge_case_rows()).keys() - {None} - blank_duplicate_ids
    assert [doc_id for (doc_id,) in rows_of(deduplicated_df, "doc_id")] == sorted(
        expected
    )


def test_empty_input_produces_no_groups(no_docs):
    assert find_near_duplicate_groups(no_docs).isEmpty()


def test_sample_matches_brute_force(spark, sample_dir, sample_docs):
    fingerprints = {
        doc["doc_id"]: brute_force.simhash(doc["text"]) for doc in sample_docs
    }
    component_ids = brute_force.connected_components(
        fingerprints, brute_force.find_near_duplicate_pairs(fingerprints, 4)
    )
    assert rows_of(simhash_groups(spark, sample_dir)) == [
        (n, f"{fingerprints[n]:016x}", component_ids[n]) for n in fingerprints
    ]
