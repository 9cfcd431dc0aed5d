import zlib

import numpy as np
import pytest

from kerbside.llm.byte_cnn import ByteNetwork
from kerbside.llm.language_id import fit_language_model, identify_languages
from kerbside.llm.queries import predicted_languages
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import rows_of


def doubled_letter_prose(seed, length=80):
    """Generate a synthetic language with the alphabet of ``prose``, so only multi-byte filters can distinguish them."""
    return " ".join(
        "".join(letter * 2 for letter in word[:3])
        for word in prose(seed, length).split()
    )


def greek_prose(seed):
    return prose(seed).translate(str.maketrans("etaoinshrdlu", "εταοινσηρδλυ"))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, prose(n), "plain") for n in range(200)] + [
        (n, doubled_letter_prose(n), "doubled") for n in range(20)
    ]
    rows += [
        (1, greek_prose(1), "greek"),
        (2, None, "none"),
        (3, "123", "digits"),
        (4, greek_prose(2), None),
    ]
    return fit_language_model(
        with_conflicting_columns(create_documents_df(spark, rows)),
        max_examples=100,
        steps=200,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(weights.astype(float) for weights in ByteNetwork.random(3, rng))
    )
    windows = rng.integers(257, size=(6, 20))
    labels = rng.integers(3, size=6)

    def compute_loss(net):
        return -np.log(net.probabilities(windows)[range(6), labels]).mean()

    for name, weights, gradient in zip(
        network._fields, network, network.gradients(windows, labels)
    ):
        step = (
            1e-7
            * rng.standard_normal(weights.shape)
            * ((weights != 0) | (weights.ndim == 1))
        )
        loss_delta = compute_loss(
            network._replace(**{name: weights + step})
        ) - compute_loss(network)
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_learns_rare_languages_and_predicts_from_full_text(spark, model):
    assert model.languages == ("doubled", "greek", "plain")
    texts = [
        prose("new"),
        doubled_letter_prose("new"),
        greek_prose("new"),
        f"{prose('start', 2000)} {doubled_letter_prose('rest', 6000)}",
    ]
    predictions = rows_of(
        identify_languages(
            create_documents_df(spark, enumerate(texts)).coalesce(1), model
        )
    )
    assert [language for _, language, _ in predictions] == [
        "plain",
        "doubled",
        "greek",
        "doubled",
    ]
    assert predictions[-1][2] == pytest.approx(0.78, abs=0.05)


def test_texts_without_letters_are_undetermined(spark, odd_docs, model):
    predictions = rows_of(identify_languages(odd_docs, model))
    assert len(predictions) == len(edge_case_rows()) and all(
        0 <= score <= 1 for *_, score in predictions
    )
    assert [
        (doc_id, score) for doc_id, language, score in predictions if language == "und"
    ] == [(0, 0), (1, 0), (2, 0)]
    assert rows_of(
        identify_languages(create_documents_df(spark, [(1, "12 € 🙂")]), model)
    ) == [(1, "und", 0)]


def test_untrained_model_predicts_undetermined(odd_docs, no_docs):
    untrained_model = fit_language_model(no_docs)
    assert set(
        rows_of(identify_languages(odd_docs, untrained_model), "lang_pred", "score")
    ) == {("und", 0)}
    assert identify_languages(no_docs, untrained_model).isEmpty()


def test_held_out_accuracy_on_sample(spark, sample_dir, sample_docs):
    predictions = rows_of(predicted_languages(spark, sample_dir))
    ids = [doc["doc_id"] for doc in sample_docs]
    assert [row[:2] for row in predictions] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 3 == 1) for doc_id in ids
    ]
    assert (
        np.mean(
            [
                row[2] == doc["lang"]
                for row, doc in zip(predictions, sample_docs)
                if row[1]
            ]
        )
        >= 0.98
    )
