"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample and applied to every window of every text. Each text is assigned the
language with the highest mean probability over its bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm import ragged
from kerbside.llm.byte_cnn import FILTER_WIDTHS, PADDING_ID, ByteNetwork, train
from kerbside.llm.phases import checkpoint_to_table
from kerbside.llm.text import IS_WHITESPACE, null_to_empty, to_utf8
from kerbside.llm.workers import batch_udf

UNDETERMINED = "und"
WINDOW_BYTES = 128

# Windows overlap by enough that every filter is applied at every byte.
_STRIDE = WINDOW_BYTES - max(FILTER_WIDTHS) + 1
_EXCERPT_CHARACTERS = 512
_WINDOWS_PER_BATCH = 48
_NORMALIZED_BYTES = np.where(
    IS_WHITESPACE, ord(" "), np.frombuffer(bytes(range(256)).lower(), np.uint8)
).astype(np.int16)


def _has_letter() -> Column:
    return null_to_empty("text").rlike(r"\p{L}")


def _sliding_windows(data: np.ndarray) -> np.ndarray:
    """Return a view of the window at each byte, with ASCII letters lowercased and whitespace normalized to spaces."""
    return sliding_window_view(
        np.pad(_NORMALIZED_BYTES.take(data), (0, WINDOW_BYTES)), WINDOW_BYTES
    )


def _pad_windows(windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.where(np.arange(WINDOW_BYTES) < lengths[:, None], windows, PADDING_ID)


@dataclass(frozen=True)
class LanguageModel:
    """A network and the language label of each class. With no languages, every prediction is ``und``."""

    languages: tuple[str, ...]
    network: ByteNetwork

    def predict(self, texts: pa.Array) -> pa.Array:
        data, offsets = ragged.from_binary(texts)
        lengths = np.diff(offsets) * bool(self.languages)
        n_windows = -(-lengths // _STRIDE)
        text_indices = np.repeat(np.arange(len(texts)), n_windows)
        starts = (
            offsets[text_indices]
            + ragged.concat_ranges(np.zeros_like(n_windows), n_windows) * _STRIDE
        )
        remaining_bytes = offsets[text_indices + 1] - starts
        windows = _sliding_windows(data)

        probs = np.zeros((len(starts), len(self.languages)))
        for batch in ragged.slice_by_size(np.ones_like(starts), _WINDOWS_PER_BATCH):
            probs[batch] = self.network.probabilities(
                _pad_windows(windows[starts[batch]], remaining_bytes[batch])
            )
        probs *= (np.minimum(remaining_bytes, _STRIDE) / lengths[text_indices])[:, None]
        # The first column (undetermined) stays zero, so it is the argmax only for a text with no windows.
        mean_probs = np.zeros((len(texts), 1 + len(self.languages)))
        np.add.at(mean_probs[:, 1:], text_indices, probs)
        labels = pa.array([UNDETERMINED, *self.languages]).take(
            mean_probs.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [labels, np.minimum(mean_probs.max(axis=1), 1)], ["lang_pred", "score"]
        )


def _sample_excerpts(
    labelled_docs: DataFrame, max_examples: int, seed: int
) -> pa.Table:
    """Sample one random excerpt from each of up to ``max_examples`` texts, roughly balanced across languages."""
    valid_docs = labelled_docs.filter(F.col("lang").isNotNull() & _has_letter()).select(
        "doc_id", "lang", "text"
    )
    lang_counts = checkpoint_to_table(
        labelled_docs.filter(F.col("lang").isNotNull()).groupBy("lang").count()
    )
    quota = max_examples / max(1, lang_counts.count())
    row_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11)
    start = (
        row_hash % F.greatest(F.length("text") - _EXCERPT_CHARACTERS + 1, F.lit(1)) + 1
    )
    excerpt = F.substring("text", start.cast("int"), F.lit(_EXCERPT_CHARACTERS))
    return (
        valid_docs.select(
            "lang",
            (row_hash / float(1 << 53)).alias("draw"),
            to_utf8(excerpt).alias("excerpt"),
        )
        .join(lang_counts, "lang")
        .select("lang", "excerpt", (F.col("draw") * F.col("count")).alias("turn"))
        .filter(F.col("turn") <= quota)
        .orderBy("turn", "lang")
        .limit(max_examples)
        .toArrow()
    )


def _generate_training_batches(
    excerpts: pa.Array, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random windows indefinitely, sampling classes uniformly.

    Many windows are truncated to mimic those at the end of a text.
    """
    data, offsets = ragged.from_binary(excerpts)
    windows = _sliding_windows(data)
    lengths = np.diff(offsets)
    class_order = np.argsort(labels, kind="stable")
    class_offsets = ragged.lengths_to_offsets(np.bincount(labels))
    while True:
        batch_labels = rng.integers(len(class_offsets) - 1, size=_WINDOWS_PER_BATCH)
        indices = class_order[
            rng.integers(class_offsets[batch_labels], class_offsets[batch_labels + 1])
        ]
        sizes = np.minimum(
            rng.integers(16, 2 * WINDOW_BYTES, len(indices)),
            np.minimum(lengths[indices], WINDOW_BYTES),
        )
        starts = offsets[indices] + rng.integers(lengths[indices] - sizes + 1)
        yield _pad_windows(windows[starts], sizes), batch_labels


def fit_language_model(
    labelled_docs: DataFrame,
    max_examples: int = 20_000,
    steps: int = 1_000,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the rows that have a non-null ``lang`` and at least one letter in ``text``.

    ``max_examples`` limits the training sample collected to the driver. Each example has up to 512 characters.
    """
    sample = _sample_excerpts(labelled_docs, max_examples, seed)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    network = ByteNetwork.random(len(languages), rng)
    if len(languages):
        train(
            network,
            _generate_training_batches(sample["excerpt"].combine_chunks(), labels, rng),
            steps,
        )
    return LanguageModel(tuple(languages), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` (that language's mean probability) for each row of ``docs``.

    Predictions use only the text. A text that is null or has no letters gets ``und`` with score 0, as does every text
    if the model had no training data. Ties go to the language that sorts first.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    predict_udf = batch_udf(
        spark,
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
    )
    prediction = predict_udf(to_utf8(F.when(_has_letter(), F.col("text"))))
    return docs.select("doc_id", prediction.alias("prediction")).select(
        "doc_id", "prediction.*"
    )
