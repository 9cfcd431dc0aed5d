"""Toxicity scores from a linear classifier over character n-grams with naive Bayes features (Wang and Manning, 2012).

The feature value of each n-gram in a text is its log-count ratio, which measures how much more frequent it is in
toxic texts than in clean ones. Logistic regression is fitted on these values. Its uniform penalty favours n-grams
with strong naive Bayes evidence, which lets it learn from few examples.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from kerbside.llm.phases import checkpoint_to_table
from kerbside.llm.text import to_utf8
from kerbside.llm.workers import batch_udf, map_batches, shard_count, slice_batches
from kerbside.scratch import cached

NGRAM_LENGTHS = range(3, 9)
FEATURE_BITS = 22

_N_FEATURES = 1 << FEATURE_BITS
_TRAINING_BYTES_PER_TASK = 12 << 20
_VECTORS_SCHEMA = StructType().add("label", "integer").add("features", VectorUDT())


@dataclass(frozen=True)
class TrainingConfig:
    """Classifier hyperparameters. ``max_examples`` caps the number of labelled rows sampled for training.

    Log-count ratios within ``least_evidence`` standard errors of zero are set to zero. ``penalty`` is the L2
    penalty on the summed loss, with each class weighted to match the size of the majority class.
    """

    max_examples: int = 20_000
    smoothing: float = 0.25
    least_evidence: float = 3.0
    penalty: float = 10.0
    iterations: int = 50
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: sorted feature indices, each weighted by its log-count ratio times its coefficient."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> pa.Array:
        feature_mask = np.zeros(_N_FEATURES, bool)
        feature_mask[self.features] = True
        margins = np.full(len(texts), self.intercept)
        for row, text in enumerate(texts.to_pylist()):
            features = ngram_features(text)
            active_features = _unique_features(features[feature_mask.take(features)])
            margins[row] += self.weights[
                np.searchsorted(self.features, active_features)
            ].sum()
        return pa.array(0.5 + 0.5 * np.tanh(margins / 2))


def _unique_features(features: np.ndarray) -> np.ndarray:
    sorted_features = np.sort(features)
    return sorted_features[np.diff(sorted_features, prepend=-1) != 0]


def ngram_features(text: bytes) -> np.ndarray:
    """Return the hashed character n-grams of every word in ``text``, lowercased and padded with a space on each side."""
    padded = b" ".join([b"", *text.split(), b""]).decode(errors="replace").lower()
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    word_index = np.cumsum(code_points == ord(" "), dtype=np.uint8)
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    features = []
    for length in range(1, NGRAM_LENGTHS.stop):
        hashes = ((hashes ^ hashes >> 15)[:-1] + code_points[length - 1 :]) * np.uint32(
            0x9E3779B1
        )
        if length in NGRAM_LENGTHS:
            features.append(
                hashes[word_index[: len(hashes)] == word_index[length - 2 : -1]]
            )
    return (np.concatenate(features) >> 32 - FEATURE_BITS).view(np.int32)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample labelled texts and deduplicate them, so that copies do not count as independent examples."""
    valid_labels = labels.where(F.col("toxic").isin(0, 1)).select(
        "doc_id", F.col("toxic").cast("int").alias("label")
    )
    sample = valid_labels.orderBy(
        F.xxhash64(F.lit(config.seed), "doc_id"), "label"
    ).limit(config.max_examples)
    texts = docs.select("doc_id", to_utf8("text").alias("text"))
    return checkpoint_to_table(
        texts.join(F.broadcast(sample), "doc_id").select("text", "label").distinct()
    )


def _count_texts_per_feature(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    counts = np.zeros((2, _N_FEATURES), np.int32)
    for batch in slice_batches(batches, "text"):
        for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
            counts[label][_unique_features(ngram_features(text))] += 1
    seen_features = np.flatnonzero(counts.any(axis=0))
    yield seen_features, *counts[:, seen_features]


def compute_log_count_ratios(
    examples: DataFrame, config: TrainingConfig = TrainingConfig()
) -> np.ndarray:
    """Compute the log ratio of each feature's relative frequency in toxic examples to that in clean examples."""
    partial_counts = map_batches(
        examples, _count_texts_per_feature, "feature int, clean int, toxic int"
    )
    total_counts = partial_counts.groupBy("feature").agg(
        *(F.sum(name).cast("int").alias(name) for name in ("clean", "toxic"))
    )
    features, clean, toxic = (
        column.to_numpy() for column in total_counts.toArrow().columns
    )
    # Scale the pseudo-counts by class size, so that a feature with no evidence has a ratio of one.
    odds = (toxic.sum() + 1) / (clean.sum() + 1)
    clean = clean + config.smoothing / min(odds, 1)
    toxic = toxic + config.smoothing * max(odds, 1)
    log_ratios = np.log(toxic / clean / odds)
    ratios = np.zeros(_N_FEATURES, np.float32)
    ratios[features] = log_ratios * (
        np.abs(log_ratios) >= config.least_evidence * np.sqrt(1 / clean + 1 / toxic)
    )
    return ratios


def build_scaled_vectors(examples: DataFrame, ratios: np.ndarray) -> DataFrame:
    """Return each example's ``label`` and sparse ``features`` vector, with one dimension per non-zero ratio."""
    broadcast_ratios = examples.sparkSession.sparkContext.broadcast(ratios)

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        ratios = broadcast_ratios.value
        features = np.flatnonzero(ratios)
        for batch in slice_batches(batches, "text"):
            active_features = [
                _unique_features(ngrams[ratios.take(ngrams) != 0])
                for ngrams in map(ngram_features, batch["text"].to_pylist())
            ]
            sparse_vectors = [
                (
                    0,
                    len(features),
                    np.searchsorted(features, row),
                    ratios[row].astype(float),
                )
                for row in active_features
            ]
            yield batch["label"], pa.array(sparse_vectors, to_arrow_type(VectorUDT()))

    return map_batches(examples, vectorize, _VECTORS_SCHEMA)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train the classifier on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    If no feature separates the classes, or a class is missing, return an intercept-only model that predicts the
    smoothed fraction of toxic examples.
    """
    examples = _sample_training_examples(docs, labels, config)
    n_examples, n_toxic, total_bytes = (
        n or 0
        for n in examples.agg(
            F.count("*"), F.sum("label"), F.sum(F.length("text"))
        ).first()
    )
    examples = examples.coalesce(shard_count(total_bytes, _TRAINING_BYTES_PER_TASK))
    ratios = compute_log_count_ratios(examples, config)
    features = np.flatnonzero(ratios)
    if not len(features) or n_toxic in (0, n_examples):
        return ToxicityModel(
            features[:0],
            np.zeros(0),
            float(np.log((n_toxic + 1) / (n_examples - n_toxic + 1))),
        )

    n_majority = max(n_toxic, n_examples - n_toxic)
    class_weight = n_majority / F.when(F.col("label") == 1, n_toxic).otherwise(
        n_examples - n_toxic
    )
    # Standardising the features would undo the log-count ratio scaling.
    regression = LogisticRegression(
        regParam=config.penalty / (2 * n_majority),
        maxIter=config.iterations,
        weightCol="weight",
        standardization=False,
    )
    with cached(
        build_scaled_vectors(examples, ratios).withColumn("weight", class_weight)
    ) as vectors:
        model = regression.fit(vectors)
    weights = model.coefficients.toArray() * ratios[features]
    return ToxicityModel(features[weights != 0], weights[weights != 0], model.intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a toxicity ``score`` from 0 to 1 for each row of ``docs``.

    The score depends only on the document's full text. Null and empty texts get the intercept-only score.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = batch_udf(
        docs.sparkSession, lambda texts: broadcast_model.value.score(texts), "double"
    )
    return docs.select("doc_id", score_udf(to_utf8("text")).alias("score"))
