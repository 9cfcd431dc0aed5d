import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbside.llm.cross_entropy import CrossEntropySettings, cross_entropy_difference
from kerbside.llm.queries import likeness_to_good_documents
from kerbside.llm.tables import with_membership
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, prose
from tests.support.compare import rows_of


@pytest.mark.parametrize(
    "broadcast_keys", [1, 150, 1 << 21], ids=["nothing", "common keys", "everything"]
)
def test_losses_match_brute_force_for_any_broadcast_limit(spark, broadcast_keys):
    texts = [
        *(prose(n, 150, vocabulary=(8, 40, 400)[n % 3]) for n in range(30)),
        *EDGE_CASE_TEXTS,
    ]
    settings = CrossEntropySettings(
        context_prior=5, broadcast_keys=broadcast_keys, tokens_per_shard=2000
    )
    docs = create_documents_df(spark, enumerate(texts)).coalesce(3)
    scores = cross_entropy_difference(docs, F.col("doc_id") % 2 == 0, settings)

    expected = brute_force.bigram_losses(
        [(n, text, n % 2 == 0) for n, text in enumerate(texts)], 5, 0.1
    )
    actual = rows_of(scores)
    assert [row[0] for row in actual] == list(range(len(texts)))
    for doc_id, n_tokens, *losses in actual:
        if doc_id in expected:
            target_loss, background_loss = expected[doc_id]
            assert losses == pytest.approx(
                [target_loss, background_loss, target_loss - background_loss], abs=1e-5
            )
        else:
            assert [n_tokens, *losses] == [0, None, None, None]


def test_duplicate_ids_are_scored_together_and_empty_target_scores_zero(odd_docs):
    scores = {
        row.doc_id: row
        for row in cross_entropy_difference(
            odd_docs, F.lit(None).cast("boolean")
        ).collect()
    }
    assert [scores[doc_id].n_tokens for doc_id in (51, 52, None, 2**63 - 1)] == [
        162,
        162,
        81,
        81,
    ]
    assert {row.score for row in scores.values()} == {0, None}


@pytest.mark.parametrize("texts", [[], [None, " "]], ids=["no rows", "no words"])
def test_corpus_without_words_has_null_scores(spark, texts):
    scores = cross_entropy_difference(
        create_documents_df(spark, enumerate(texts)), F.lit(True)
    )
    assert rows_of(scores, "score") == [(None,)] * len(texts)


@pytest.mark.parametrize("broadcast_rows", [0, 10])
def test_membership_is_independent_of_join_strategy(spark, broadcast_rows):
    docs = create_documents_df(spark, [(1, "a"), (2, "b"), (None, "c")])
    members = create_documents_df(spark, [(2, ""), (2, ""), (3, "")])
    flagged_df = with_membership(docs, members, "member", broadcast_rows)
    assert rows_of(flagged_df, "doc_id", "member") == [
        (None, False),
        (1, False),
        (2, True),
    ]


def test_held_out_low_quality_text_scores_worse_than_high_quality_text(
    spark, sample_dir, sample_docs, sample_labels
):
    scores = likeness_to_good_documents(spark, sample_dir).collect()
    assert len(scores) == len(sample_docs)
    labelled_scores = [
        (sample_labels.get(row.doc_id, {}).get("quality"), row.score)
        for row in scores
        if row.held_out
    ]
    low_quality, high_quality = (
        np.array([score for label, score in labelled_scores if label == target_label])
        for target_label in (0, 1)
    )
    assert (low_quality[:, None] > high_quality).mean() > 0.9
