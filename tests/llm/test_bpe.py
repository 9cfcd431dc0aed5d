import json
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbside.frames import create_local_df
from kerbside.llm import bpe, chunks
from kerbside.llm.queries import bpe_round_trips
from tests.llm import brute_force
from tests.llm.corpus import prose
from tests.support.compare import rows_of

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,!#×'a1éя…\x1c\x85\xa0\u2003\u3000\u180e",
    "s",
    "ll",
    "the",
    "  ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def codec():
    return bpe.Codec(chunks.read_tokenizer())


@settings(deadline=None, max_examples=1000)
@given(
    texts=st.lists(
        st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_encode_matches_reference_tokenizer(codec, library_ids, texts):
    encoded = codec.encode(pa.array([text.encode() for text in texts]))
    assert encoded.to_pylist() == list(map(library_ids, texts))
    assert codec.decode(encoded).to_pylist() == texts


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=12),
    st.text("ab", max_size=30),
)
def test_dynamic_programming_matches_iterative_merging(index_pairs, text):
    tokens, merges = ["a", "b"], []
    for index_pair in index_pairs:
        pair = tuple(tokens[index % len(tokens)] for index in index_pair)
        if "".join(pair) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    vocabulary = [*map(chr, range(256)), *tokens[2:]]
    table = bpe.MergeTable(
        {token: token_id for token_id, token in enumerate(vocabulary)}, merges
    )
    assert [
        vocabulary[token_id] for token_id in table.encode(text)
    ] == brute_force.bpe_encode(text, merges)


@settings(deadline=None)
@given(ids=st.lists(st.integers(0, 300) | st.integers(50_000, 50_300)))
def test_decode_matches_reference_tokenizer(codec, tokenizer, ids):
    assert codec.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        tokenizer.decode(ids, False)
    ]


def test_chunk_cache_eviction_does_not_change_token_ids(library_ids, monkeypatch):
    monkeypatch.setattr(chunks, "_SLOT_BITS", 4)
    monkeypatch.setattr(chunks, "_REMEMBERED_IDS", 500)
    codec = bpe.Codec(chunks.read_tokenizer())
    similar_chunks = [
        " " + "a" * length + suffix
        for length in (6, 14, 20, 21, 22, 23, 40)
        for suffix in ("", "b", "\0")
    ]
    for text in [
        *map(prose, [1, 2, 1, 3, 4, 1]),
        *similar_chunks,
        *similar_chunks[::-1],
    ]:
        assert codec.encode(pa.array([text.encode()])).to_pylist() == [
            library_ids(text)
        ]


def test_rejects_unsupported_tokenizer(tmp_path):
    lowercase_config = json.loads(chunks.read_tokenizer()) | {
        "normalizer": {"type": "Lowercase"}
    }
    (tmp_path / "other.json").write_text(json.dumps(lowercase_config))
    with pytest.raises(ValueError, match="no normalizer"):
        chunks.read_tokenizer(f"{tmp_path}/other.json")


def test_round_trip_preserves_edge_case_rows_and_columns(odd_docs, library_ids):
    rows = bpe.decode(bpe.encode(odd_docs), output="decoded").collect()
    assert len(rows) == odd_docs.count()
    assert all(
        (row.ids, row.decoded, row.score)
        == (library_ids(row.text), row.text or "", "extra")
        for row in rows
    )


def test_handles_empty_input_and_skips_invalid_token_ids(spark, no_docs):
    assert bpe.encode(no_docs).isEmpty()
    token_ids_df = create_local_df(
        spark, "ids array<int>", [(None,), ([],), ([None, -1, 64, 10**6],)]
    ).coalesce(1)
    assert rows_of(bpe.decode(token_ids_df), "text") == [("",), ("",), ("a",)]


def test_sample_digests_match_reference_tokenizer(
    spark, sample_dir, sample_docs, library_ids
):
    def build_expected_row(doc):
        ids = library_ids(doc["text"])
        texts = ",".join(map(str, ids)), doc["text"]
        return (
            doc["doc_id"],
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in texts),
        )

    assert rows_of(bpe_round_trips(spark, sample_dir)) == list(
        map(build_expected_row, sample_docs)
    )
