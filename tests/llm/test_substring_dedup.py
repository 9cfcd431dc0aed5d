import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbside.llm import ragged
from kerbside.llm.fm_index import FMIndex
from kerbside.llm.queries import repeated_passage_removals
from kerbside.llm.substring_dedup import (
    SearchConfig,
    remove_duplicate_spans,
    build_dedup_report,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import rows_of


def assert_equals_brute_force(spark, rows, config):
    report = build_dedup_report(
        with_conflicting_columns(create_documents_df(spark, rows)).coalesce(2), config
    ).collect()
    retained_words = brute_force.words_without_repeats(rows, config.window_words)
    expected = [
        (doc_id, len(brute_force.split_words(text)) - len(words), *words)
        for (doc_id, text), words in zip(rows, retained_words)
    ]
    actual = [
        (row.doc_id, row.n_removed, *brute_force.split_words(row.kept_text))
        for row in report
    ]
    assert Counter(actual) == Counter(expected)
    assert any(row.n_removed for row in report)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-2, 2), st.text("123", max_size=40)),
        min_size=1,
        max_size=6,
    ),
    st.text("12349", min_size=1, max_size=20),
    st.integers(-3, 3),
)
def test_matching_statistics_match_brute_force(docs, query, query_doc_id):
    def to_symbols(text):
        return np.array(list(map(int, text)), np.int64)

    doc_ids, texts = zip(*docs)
    index = FMIndex(
        to_symbols("".join(texts)),
        ragged.lengths_to_offsets(list(map(len, texts))),
        np.array(doc_ids),
    )
    stops = np.arange(1, len(query) + 1)
    earlier_text = " ".join(text for doc_id, text in docs if doc_id < query_doc_id)
    expected = [
        max(n for n in range(stop + 1) if query[stop - n : stop] in earlier_text)
        for stop in stops
    ]
    assert (
        index.matching_statistics(
            to_symbols(query), 0 * stops, stops, 0 * stops + query_doc_id
        ).tolist()
        == expected
    )


@pytest.mark.parametrize("window_words, vocabulary", [(13, 2), (4, 9), (1, 5000)])
def test_finds_random_duplicate_spans_across_shards(spark, window_words, vocabulary):
    rng = random.Random(window_words)
    rows = [
        (n, prose(n, rng.randrange(150), vocabulary))
        for n in rng.sample(range(-50, 50), 60)
    ]
    assert_equals_brute_force(
        spark,
        rows,
        SearchConfig(window_words, text_bytes_per_shard=8000, passages_per_shard=300),
    )


def test_handles_skew_from_phrase_shared_by_all_documents(spark):
    rows = [
        (n, f"{prose(n, 9, 2)} {prose('stock', 9)} {prose(-n, 9, 2)}")
        for n in range(80)
    ]
    assert_equals_brute_force(
        spark, rows, SearchConfig(passages_per_shard=300, passages_per_anchor=3)
    )


def test_edge_case_rows_and_duplicates_match_brute_force(spark):
    duplicate_rows = [(100 + n, text) for n, (_, text) in enumerate(edge_case_rows())]
    reused_id_rows = [(52, f"{prose('twice')} and more"), (None, prose("least"))]
    assert_equals_brute_force(
        spark, [*edge_case_rows(), *duplicate_rows, *reused_id_rows], SearchConfig()
    )


def test_span_removal_preserves_formatting_and_other_columns(spark):
    passage = prose("passage", 13)
    short_passage = prose("passage", 12)
    tabbed_passage = passage.replace(" ", "\t")
    texts = [
        f"{passage} {passage}",
        f" Title\n\n{tabbed_passage} end\n",
        f"é  {passage}\n",
        passage,
        short_passage,
        None,
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, enumerate(texts))
    ).coalesce(1)
    trimmed_df = remove_duplicate_spans(docs)
    assert trimmed_df.dtypes == docs.dtypes
    expected = [
        (0, texts[0]),
        (1, " Title\n\nend\n"),
        (2, "é"),
        (4, short_passage),
        (5, None),
    ]
    assert rows_of(trimmed_df) == rows_of(
        with_conflicting_columns(create_documents_df(spark, expected))
    )


def test_empty_input_produces_empty_report(no_docs):
    assert build_dedup_report(no_docs).isEmpty()


def test_sample_matches_brute_force(spark, sample_dir, sample_docs):
    rows = [(doc["doc_id"], doc["text"]) for doc in sample_docs]
    word_counts = [len(brute_force.split_words(text)) for _, text in rows]
    assert rows_of(repeated_passage_removals(spark, sample_dir)) == [
        (
            doc_id,
            word_count,
            word_count - len(retained_words),
            sha256(" ".join(retained_words).encode()).hexdigest(),
        )
        for (doc_id, _), word_count, retained_words in zip(
            rows, word_counts, brute_force.words_without_repeats(rows)
        )
    ]
