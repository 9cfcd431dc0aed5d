"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

A target model is trained on the documents flagged as in-domain, and a background model on all documents. Both are
word bigram models with the same vocabulary and smoothing, and the background counts are scaled to the size of the
target. A difference in loss therefore reflects the text rather than the model configuration. With counts c,

    P(word | previous) = (c(previous, word) + context_prior * P(word)) / (c(previous) + context_prior)
    P(word)            = (c(word) + word_prior) / (total tokens + word_prior * vocabulary size)

Scoring uses leave-one-out counts for each token, so a document gains nothing from being in the training data.

The models grow with the corpus, so they are sharded. Each token is shuffled to the shard of its word, which has its
complete counts. The few frequent words and bigrams that would skew a shard have their counts broadcast instead.
Words are lowercased (ASCII only) and identified by a 64-bit hash.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm import ragged
from kerbside.llm.parcels import SHUFFLE_BLOCK_SCHEMA, ShardExchange, unpack_blocks
from kerbside.llm.phases import checkpoint_to_table
from kerbside.llm.text import chained, to_utf8, hash_words
from kerbside.llm.workers import map_batches, shard_count, slice_batches

# Sum losses as fixed-point integers so that scores do not depend on task completion order.
_UNITS_PER_BIT = 1 << 20
_NO_ID = -(1 << 63)
_SLICE_BYTES = 4 << 20
_MIN_CANDIDATE_COUNT = 4
_COUNT_SCHEMA = "is_word boolean, key long, n_target long, n_all long"
_SUM_SCHEMA = "doc_id long, n_tokens long, target long, background long"


@dataclass(frozen=True)
class CrossEntropySettings:
    """Smoothing priors for both models, and two performance settings that never affect scores.

    A word or bigram is broadcast only if it accounts for more than one in ``broadcast_keys`` tokens, so fewer than
    ``broadcast_keys`` of each are broadcast.
    """

    context_prior: float = 200.0
    word_prior: float = 0.1
    broadcast_keys: int = 1 << 21
    tokens_per_shard: int = 1_500_000


class _Tokens(NamedTuple):
    """Parallel arrays with one entry per token."""

    doc_id: np.ndarray
    in_target: np.ndarray
    word: np.ndarray
    bigram: np.ndarray


class _Counts(NamedTuple):
    """Distinct keys and their counts, with one row for the target documents and one for all documents."""

    keys: pd.Index
    counts: np.ndarray

    @classmethod
    def collect(cls, counts_df: DataFrame) -> "_Counts":
        table = counts_df.select("key", "n_target", "n_all").toArrow()
        keys, *counts = (column.to_numpy() for column in table.columns)
        return cls(pd.Index(keys), np.stack(counts))


@dataclass(frozen=True)
class _BroadcastModels:
    """The state of both models that is broadcast to every task."""

    settings: CrossEntropySettings
    vocabulary_size: int
    tokens: tuple[int, int]
    common_words: _Counts
    common_bigrams: _Counts

    def losses(
        self, tokens: _Tokens, word_counts: np.ndarray, bigram_counts: np.ndarray
    ) -> np.ndarray:
        """Sum token losses by document into four rows: document id, zeros, target loss and background loss.

        The end-of-document token is also the context of the first word, so each token is a context exactly once.
        Assigning each denominator to its context token leaves the sum unchanged and avoids a previous-word lookup.
        """
        totals = np.array(self.tokens)[:, None]
        scale = totals[0] / np.maximum(totals, 1)
        held_out = np.stack([tokens.in_target, np.ones_like(tokens.in_target)])
        scaled_words = scale * (word_counts - held_out)
        scaled_bigrams = scale * (bigram_counts - held_out)
        word_prior = self.settings.word_prior
        context_prior = self.settings.context_prior
        unigram_probs = (scaled_words + word_prior) / (
            scale * (totals - held_out) + word_prior * self.vocabulary_size
        )
        loss_bits = np.log2(
            (scaled_words + context_prior)
            / (scaled_bigrams + context_prior * unigram_probs)
        )
        doc_starts = ragged.run_offsets(tokens.doc_id)[:-1]
        sums = np.add.reduceat(
            np.rint(loss_bits * _UNITS_PER_BIT).astype(np.int64), doc_starts, axis=1
        )
        return np.vstack([tokens.doc_id[doc_starts], np.zeros_like(doc_starts), sums])


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, _Tokens]]:
    """Yield the document ids, token counts and tokens of each batch slice."""
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        # The empty word is the end-of-document token.
        word_lists = (text.lower().split() for text in batch["text"].to_pylist())
        hashes = [hash_words([*words, b""] if words else []) for words in word_lists]
        doc_ids = batch["doc_id"].to_numpy()
        lengths = np.array(list(map(len, hashes)))
        word = np.concatenate(hashes)
        in_target = np.repeat(batch["in_target"].to_numpy(), lengths)
        yield doc_ids, lengths, _Tokens(
            np.repeat(doc_ids, lengths),
            in_target,
            word,
            chained(np.roll(word, 1), word),
        )


def _count_keys(
    keys: np.ndarray, in_target: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, their target and overall counts, and each input key's index into them."""
    inverse, unique_keys = pd.factorize(keys)
    counts = [
        np.bincount(indices, minlength=len(unique_keys))
        for indices in (inverse[in_target == 1], inverse)
    ]
    return unique_keys, np.stack(counts), inverse


def _aggregate_counts(
    texts: DataFrame, count_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]]
) -> DataFrame:
    partial = map_batches(texts, count_fn, _COUNT_SCHEMA)
    return partial.groupBy("is_word", "key").agg(
        F.sum("n_target").alias("n_target"), F.sum("n_all").alias("n_all")
    )


def _count_words_and_candidate_bigrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple]:
    for _, _, tokens in _tokenize_batches(batches):
        for is_word, keys, min_count in (
            (True, tokens.word, 1),
            (False, tokens.bigram, _MIN_CANDIDATE_COUNT),
        ):
            unique_keys, counts, _ = _count_keys(keys, tokens.in_target)
            mask = counts[1] >= min_count
            yield np.full(mask.sum(), is_word), unique_keys[mask], *counts[:, mask]


def _fit(texts: DataFrame, settings: CrossEntropySettings) -> _BroadcastModels:
    counts_df = checkpoint_to_table(
        _aggregate_counts(texts, _count_words_and_candidate_bigrams)
    )
    vocabulary = counts_df.where("is_word")
    vocab_size, *totals = (
        n or 0
        for n in vocabulary.agg(F.count("*"), F.sum("n_target"), F.sum("n_all")).first()
    )
    is_common = F.col("n_all") > totals[1] // settings.broadcast_keys
    candidates = _Counts.collect(counts_df.where(is_common & ~F.col("is_word")))
    broadcast_candidates = texts.sparkSession.sparkContext.broadcast(candidates.keys)

    def count_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        counts = np.zeros((2, len(broadcast_candidates.value) + 1), np.int64)
        for _, _, tokens in _tokenize_batches(batches):
            indices = broadcast_candidates.value.get_indexer(tokens.bigram) + 1
            counts[0] += np.bincount(
                indices[tokens.in_target == 1], minlength=counts.shape[1]
            )
            counts[1] += np.bincount(indices, minlength=counts.shape[1])
        seen = np.flatnonzero(counts[1, 1:])
        yield np.full(len(seen), False), broadcast_candidates.value.to_numpy()[
            seen
        ], *counts[:, seen + 1]

    common_bigrams = _Counts.collect(_aggregate_counts(texts, count_candidates))
    return _BroadcastModels(
        settings,
        vocab_size,
        tuple(totals),
        _Counts.collect(vocabulary.where(is_common)),
        common_bigrams,
    )


def _sum_by_document(parcels: pa.Table) -> np.ndarray:
    sums = unpack_blocks(parcels, "sums", 4)
    sums = sums.take(np.argsort(sums[0]), axis=1)
    doc_starts = ragged.run_offsets(sums[0])[:-1]
    return np.vstack(
        [sums[0, doc_starts], np.add.reduceat(sums[1:], doc_starts, axis=1)]
    )


def cross_entropy_difference(
    docs: DataFrame,
    in_target: Column,
    settings: CrossEntropySettings = CrossEntropySettings(),
) -> DataFrame:
    """Score every document. A lower ``score`` means it is more similar to the rows where ``in_target`` is true.

    Returns one row per ``doc_id``, with ``n_tokens`` (words plus the end-of-document token), ``target_loss`` and
    ``background_loss`` in bits per token, and ``score``, their difference. Rows with the same id are scored together,
    as are rows with a null id. A document without words has null losses. If there is no target text, every score is 0.
    """
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"),
        F.coalesce(in_target, F.lit(False)).cast("long").alias("in_target"),
        to_utf8("text").alias("text"),
    )
    fitted_models = _fit(texts, settings)
    exchange = ShardExchange(
        shard_count(fitted_models.tokens[1], settings.tokens_per_shard)
    )
    broadcast_models = docs.sparkSession.sparkContext.broadcast(fitted_models)

    def score_and_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        models = broadcast_models.value
        for doc_ids, lengths, tokens in _tokenize_batches(batches):
            word_indices = models.common_words.keys.get_indexer(tokens.word)
            bigram_indices = models.common_bigrams.keys.get_indexer(tokens.bigram)
            is_common = bigram_indices >= 0
            word_counts = models.common_words.counts.take(
                word_indices[is_common], axis=1
            )
            bigram_counts = models.common_bigrams.counts.take(
                bigram_indices[is_common], axis=1
            )
            losses = models.losses(
                _Tokens(*(column[is_common] for column in tokens)),
                word_counts,
                bigram_counts,
            )
            sums = np.hstack(
                [losses, np.stack([doc_ids, lengths, 0 * lengths, 0 * lengths])]
            )
            yield exchange.pack("sums", sums, sums[0])
            # Counts of common words are broadcast, so their tokens can be partitioned by bigram to avoid skew.
            shard_keys = np.where(word_indices >= 0, tokens.bigram, tokens.word)
            # Encode common words by index, which takes half as much shuffle space as the hash.
            codes = np.where(word_indices >= 0, word_indices, tokens.word)
            columns = np.stack(
                [tokens.doc_id, tokens.in_target, codes, np.roll(codes, 1)]
            )
            yield exchange.pack(
                "tokens", columns.compress(~is_common, axis=1), shard_keys[~is_common]
            )

    def score_shard(parcels: pa.Table) -> tuple:
        doc_id, in_target, codes, previous_codes = unpack_blocks(parcels, "tokens", 4)
        models = broadcast_models.value
        tokens = _Tokens(doc_id, in_target, codes, chained(previous_codes, codes))
        words, word_counts, word_indices = _count_keys(tokens.word, tokens.in_target)
        is_common = (words >= 0) & (words < len(models.common_words.keys))
        word_counts[:, is_common] = models.common_words.counts[:, words[is_common]]
        _, bigram_counts, bigram_indices = _count_keys(tokens.bigram, tokens.in_target)
        losses = models.losses(
            tokens,
            word_counts.take(word_indices, axis=1),
            bigram_counts.take(bigram_indices, axis=1),
        )
        sums = np.hstack([losses, unpack_blocks(parcels, "sums", 4)])
        return exchange.pack("sums", sums, sums[0])

    partial_sums = exchange.deliver(
        exchange.send(texts, score_and_partition), score_shard, SHUFFLE_BLOCK_SCHEMA
    )
    doc_sums = exchange.deliver(partial_sums, _sum_by_document, _SUM_SCHEMA)
    denominator = F.col("n_tokens") * float(_UNITS_PER_BIT)
    return doc_sums.select(
        F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"),
        "n_tokens",
        F.try_divide("target", denominator).alias("target_loss"),
        F.try_divide("background", denominator).alias("background_loss"),
        F.try_divide(F.col("target") - F.col("background"), denominator).alias("score"),
    )
