import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbside.frames import create_local_df
from kerbside.llm import ragged
from kerbside.llm.huffman import HuffmanCode, compute_code_lengths
from kerbside.llm.queries import stored_token_checksums
from kerbside.llm.token_store import (
    ID_TYPE,
    StoreLayout,
    read_store,
    write_documents,
    write_ids,
)
from tests.llm.corpus import edge_case_rows
from tests.support.compare import rows_of


def create_token_ids_df(spark, rows):
    packed_rows = [
        (doc_id, np.array(ids, ID_TYPE).tobytes() if ids else None)
        for doc_id, ids in rows
    ]
    return create_local_df(spark, "doc_id long, ids binary", packed_rows).coalesce(2)


def read_stored_documents(spark, path, span=None):
    """Return ``(start, doc_id, ids)`` for each stored document, ordered by start offset."""
    rows = rows_of(read_store(spark, str(path), span), "start", "doc_id", "ids")
    return [
        (start, doc_id, np.frombuffer(ids, ID_TYPE).tolist())
        for start, doc_id, ids in rows
    ]


@settings(deadline=None, max_examples=40)
@given(
    st.lists(st.sampled_from([1, 2, 3, 10, 100, 10**12]), min_size=1, max_size=6),
    st.integers(3, 4),
)
def test_code_lengths_are_optimal_within_length_limit(counts, max_length):
    lengths = compute_code_lengths(np.array([0, *counts]), max_length)
    feasible_lengths = (
        candidate
        for candidate in product(range(1, max_length + 1), repeat=len(counts))
        if sum(0.5**n for n in candidate) <= 1
    )
    assert (
        lengths[0] == 0
        and lengths.max() <= max_length
        and (0.5 ** lengths[1:]).sum() <= 1
    )
    assert lengths[1:] @ counts == min(
        np.dot(candidate, counts) for candidate in feasible_lengths
    )


def test_huffman_codes_are_canonical():
    code = HuffmanCode(np.array([3, 1, 0, 3, 2]), block_tokens=2)
    encoded = code.encode(np.array([1, 4, 0, 3, 1]), np.array([0, 5]))
    assert encoded.data.tolist() == [0b0_10_110_11, 0b1_0_000000]
    assert encoded.checkpoints.tolist() == [0, 3, 9]
    with pytest.raises(ValueError, match="without some"):
        code.encode(np.array([2]), np.array([0, 1]))
    with pytest.raises(ValueError, match="Cannot code 5 ids"):
        compute_code_lengths(np.ones(5, int), 2)


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 39), max_size=30), min_size=1),
    st.integers(1, 9),
    st.integers(6, 25),
    st.data(),
)
def test_decodes_arbitrary_sequence_slices(sequences, block_tokens, max_length, data):
    code = HuffmanCode(
        compute_code_lengths(2 ** np.arange(40), max_length), block_tokens
    )
    encoded = code.encode(
        np.array(sum(sequences, []), int),
        ragged.lengths_to_offsets(list(map(len, sequences))),
    )
    spans = [
        sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
        for ids in sequences
    ]
    expected = [
        id_ for ids, (start, stop) in zip(sequences, spans) for id_ in ids[start:stop]
    ]
    assert code.decode(encoded, *np.array(spans).T).tolist() == expected


def test_shards_are_sorted_by_doc_id_and_support_range_reads(spark, tmp_path):
    rng = np.random.default_rng(0)
    shuffled_doc_ids = rng.permutation(300).tolist()
    sequences = {
        doc_id: rng.zipf(1.5, rng.integers(60)).clip(0, 70_000).tolist()
        for doc_id in shuffled_doc_ids
    }
    token_ids_df = create_token_ids_df(spark, [*sequences.items(), (300, None)])
    write_ids(
        token_ids_df,
        str(tmp_path),
        layout=StoreLayout(block_tokens=16, shard_tokens=2000),
    )

    shards = sorted(
        (tmp_path / "shards").glob("shard=*"),
        key=lambda path: int(path.name.removeprefix("shard=")),
    )
    assert len(shards) >= 3
    assert [
        doc_id
        for shard in shards
        for doc_id in pq.read_table(shard)["doc_id"].to_pylist()
    ] == list(range(301))
    ordered_sequences = [sequences.get(doc_id, []) for doc_id in range(301)]
    offsets = accumulate(map(len, ordered_sequences), initial=0)
    assert read_stored_documents(spark, tmp_path) == list(
        zip(offsets, range(301), ordered_sequences)
    )

    next(shards[0].glob("*.parquet")).write_text(
        "a damaged file, made up to show that this shard is not opened"
    )
    span_rows = read_stored_documents(spark, tmp_path, range(6001, 7003))
    assert (
        span_rows[0][0] == 6001
        and [id_ for *_, ids in span_rows for id_ in ids]
        == sum(ordered_sequences, [])[6001:7003]
    )


def test_stored_edge_case_rows_match_reference_tokenizer(
    spark, odd_docs, library_ids, tmp_path
):
    write_documents(odd_docs, str(tmp_path))
    stored = read_stored_documents(spark, tmp_path)
    expected = [(doc_id, [*library_ids(text), 0]) for doc_id, text in edge_case_rows()]
    assert sorted((row[1:] for row in stored), key=str) == sorted(expected, key=str)
    assert [row[1] for row in stored] == [
        None,
        *sorted(doc_id for doc_id, _ in expected if doc_id is not None),
    ]
    assert [row[0] for row in stored] == list(
        accumulate((len(row[2]) for row in stored[:-1]), initial=0)
    )


@pytest.mark.parametrize("rows", [[], [(7, [0])]], ids=["no rows", "one id"])
def test_empty_and_single_token_stores_round_trip(spark, tmp_path, rows):
    write_ids(create_token_ids_df(spark, rows), str(tmp_path))
    assert read_stored_documents(spark, tmp_path) == [(0, *row) for row in rows]


def test_round_trip_preserves_sample_tokens(
    spark, sample_dir, sample_docs, library_ids
):
    sequences = [np.array([*library_ids(doc["text"]), 0], "<u4") for doc in sample_docs]
    offsets = accumulate(map(len, sequences), initial=0)
    assert rows_of(stored_token_checksums(spark, sample_dir)) == [
        (doc["doc_id"], start, len(ids), zlib.crc32(ids))
        for doc, start, ids in zip(sample_docs, offsets, sequences)
    ]
