import numpy as np
import pyarrow.parquet as pq
import pytest

from kerbside.frames import create_local_df
from kerbside.llm.queries import toxicity_scores
from kerbside.llm.toxicity import (
    FEATURE_BITS,
    TrainingConfig,
    fit_toxicity_model,
    compute_log_count_ratios,
    ngram_features,
    build_scaled_vectors,
    score_toxicity,
)
from tests.llm.corpus import create_documents_df, edge_case_rows, prose
from tests.support.compare import get_executed_plan, rows_of

# Synthetic insults used only for testing.
INSULTS = ["grumbwick", "zogbrain"]
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    texts = [f"{prose(n)} {INSULTS[n % 2] if n < 40 else ''}" for n in range(160)]
    labels = create_local_df(
        spark,
        LABEL_SCHEMA,
        [*((n, int(n < 40)) for n in range(160)), (0, None), (None, 1), (999, 1)],
    )
    return fit_toxicity_model(create_documents_df(spark, enumerate(texts)), labels)


def test_features_are_ngrams_within_padded_words():
    assert len(ngram_features(b"abc de")) == len(
        [" ab", "abc", "bc ", " abc", "abc ", " abc ", " de", "de ", " de "]
    )
    assert set(ngram_features("ÉCOLE\n de".encode())) == set(
        ngram_features("de école".encode())
    )
    assert len(ngram_features(b"")) == 0


def test_log_count_ratios_match_naive_bayes(spark):
    examples = create_local_df(
        spark,
        "text binary, label int",
        [(b"a a b", 1), (b"a", 1), (b"b", 0), (b"b c", 0)],
    )
    ratios = compute_log_count_ratios(
        examples.coalesce(2), TrainingConfig(smoothing=1, least_evidence=0)
    )
    assert np.exp(ratios[ngram_features(b"a b c d")]) == pytest.approx(
        [3 / 1, 2 / 3, 1 / 2, 1]
    )


def test_training_vectors_contain_each_ratio_once_and_are_built_in_batches(spark):
    ratios = np.zeros(1 << FEATURE_BITS, np.float32)
    ratios[ngram_features(b"a b")] = 2, -0.5
    examples = create_local_df(
        spark, "text binary, label int", [(b"a a b c", 1), (b"b", 0), (b"", 0)]
    )
    vectors_df = build_scaled_vectors(examples, ratios)
    actual = sorted(
        (row.label, sorted(row.features.toArray())) for row in vectors_df.collect()
    )
    assert actual == [(0, [-0.5, 0]), (0, [0, 0]), (1, [-0.5, 2])]
    assert "BatchEvalPython" not in get_executed_plan(vectors_df)


def test_detects_insults_in_long_texts_and_spelling_variants(spark, model):
    long_text = prose("clean", 20_000)
    texts = [prose("clean"), long_text, f"{long_text} zogbrain", "you GRUMBWICKS!"]
    scores = rows_of(
        score_toxicity(create_documents_df(spark, enumerate(texts)).coalesce(1), model)
    )
    assert [score >= 0.7 for _, score in scores] == [False, False, True, True]


def test_edge_case_rows_have_low_scores(odd_docs, no_docs, model):
    scores = rows_of(score_toxicity(odd_docs, model), "score")
    assert len(scores) == len(edge_case_rows()) and all(
        0 <= score < 0.5 for (score,) in scores
    )
    assert score_toxicity(no_docs, model).isEmpty()


@pytest.mark.parametrize(
    "labels, share", [([], 1 / 2), ([(3, 0), (4, 0)], 1 / 4), ([(0, 1), (1, 0)], 1 / 2)]
)
def test_degenerate_training_data_produces_constant_score(
    spark, odd_docs, labels, share
):
    untrained_model = fit_toxicity_model(
        odd_docs, create_local_df(spark, LABEL_SCHEMA, labels)
    )
    assert rows_of(
        score_toxicity(odd_docs, untrained_model).select("score").distinct()
    ) == [(pytest.approx(share),)]


def test_held_out_precision_and_recall_on_sample(spark, samples):
    labels = pq.read_table(samples / "sf0.1" / "labels.parquet").to_pandas()
    predictions = (
        toxicity_scores(spark, str(samples / "sf0.1"))
        .where("held_out")
        .toPandas()
        .merge(labels)
    )
    true_positives = (predictions.predicted & predictions.toxic).sum()
    assert (
        true_positives >= 0.85 * predictions.toxic.sum()
        and true_positives >= 0.9 * predictions.predicted.sum()
    )
