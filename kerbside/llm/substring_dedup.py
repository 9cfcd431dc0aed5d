"""Substring deduplication: remove passages that occur in an earlier document, using one FM-index per shard.

Querying every shard with every document would take quadratic time, so text is partitioned by content:

1. Each window of words has an anchor, or minimizer: the minimum hash of its n-grams (Roberts et al., 2004).
   Adjacent windows usually share an anchor and form a passage. Identical windows always have the same anchor.
2. An anchor that occurs only once cannot be part of a duplicate. The remaining passages are partitioned by anchor.
3. Each shard indexes its distinct passages, then queries the index with each one for the documents containing it.
   An interval is reported where the matching statistics against earlier documents reach the window length.

Hashes are used to assign shards and to deduplicate identical passages. The index compares the actual words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm import ragged
from kerbside.llm.fm_index import FMIndex
from kerbside.llm.parcels import ShardExchange, unpack_blocks
from kerbside.llm.phases import checkpoint_to_table, total
from kerbside.llm.text import IS_WHITESPACE, chained, to_utf8, hash_words
from kerbside.llm.workers import (
    batch_udf,
    map_batches,
    map_shards,
    prepare_session,
    shard_count,
    slice_batches,
)
from kerbside.operators.skew import salted_join

# A passage is keyed by (anchor, digest). An occurrence records its position in a document.
_OCCURRENCE_COLUMNS = ("anchor", "digest", "doc_id", "text_hash", "start", "length")
_PASSAGE_SCHEMA = (
    "anchor long, digest long, first_doc long, last_doc long, passage binary"
)
_MATCH_SCHEMA = "anchor long, digest long, first_reader long, last_reader long, match_start long, match_stop long"
_STREAM_BATCH_SIZE = 8192


@dataclass(frozen=True)
class SearchConfig:
    """Search settings. ``window_words`` is the minimum duplicate length; the others only affect performance."""

    window_words: int = 13
    text_bytes_per_shard: int = 12 << 20
    passages_per_shard: int = 25_000
    passages_per_anchor: int = 5_000

    @property
    def anchor_words(self) -> int:
        """Anchor n-gram length: long enough to make chance matches rare, short enough for many windows to share."""
        return self.window_words // 3 + 1

    @property
    def windows_per_passage(self) -> int:
        return self.window_words - self.anchor_words + 1


def _extract_occurrences(docs: pa.RecordBatch, config: SearchConfig) -> np.ndarray:
    """Return the ``_OCCURRENCE_COLUMNS`` for every passage in a batch of documents."""
    hashes_by_doc = [hash_words(text.split()) for text in docs["text"].to_pylist()]
    word_offsets = ragged.lengths_to_offsets(list(map(len, hashes_by_doc)))
    # N-grams that cross document boundaries are hashed too, but no window uses them.
    ngram_hashes = word_hashes = np.concatenate(
        [*hashes_by_doc, np.zeros(config.window_words, np.int64)]
    )
    for offset in range(1, config.anchor_words):
        ngram_hashes = chained(ngram_hashes[:-1], word_hashes[offset:])
    minimizers = ngram_hashes[: word_offsets[-1]].copy()
    for offset in range(1, config.windows_per_passage):
        np.minimum(
            minimizers, ngram_hashes[offset : offset + len(minimizers)], out=minimizers
        )

    windows = ragged.concat_ranges(
        word_offsets[:-1],
        np.maximum(np.diff(word_offsets) - config.window_words + 1, 0),
    )
    anchors = minimizers[windows]
    run_starts = np.flatnonzero(
        (np.diff(windows, prepend=-2) > 1) | (anchors != np.roll(anchors, 1))
    )
    # Periodic text can repeat one anchor indefinitely. Split long runs to keep passages shorter than two windows.
    counts = -(-np.diff(run_starts, append=len(windows)) // config.windows_per_passage)
    first_windows = (
        np.repeat(run_starts, counts)
        + ragged.concat_ranges(0 * counts, counts) * config.windows_per_passage
    )
    starts = windows[first_windows]
    lengths = np.diff(first_windows, append=len(windows)) + config.window_words - 1

    digests = lengths
    for offset in range(
        0, config.window_words + config.windows_per_passage - 1, config.anchor_words
    ):
        digests = chained(
            digests,
            ngram_hashes[starts + np.minimum(offset, lengths - config.anchor_words)],
        )
    doc_indices = np.searchsorted(word_offsets, starts, side="right") - 1
    doc_keys = (docs[name].to_numpy()[doc_indices] for name in ("doc_id", "text_hash"))
    return np.stack(
        [
            anchors[first_windows],
            digests,
            *doc_keys,
            starts - word_offsets[doc_indices],
            lengths,
        ]
    )


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    return pd.Index(values).duplicated(keep=False)


def _find_repeated_anchor_occurrences(
    texts: DataFrame, config: SearchConfig
) -> DataFrame:
    """Return the occurrences whose anchor appears more than once in the corpus.

    To avoid skew, an anchor that repeats within a batch sends only one marker to its shard, and its occurrences
    are partitioned by document id instead.
    """
    exchange = ShardExchange(
        shard_count(total(texts, F.length("text")), config.text_bytes_per_shard)
    )

    def partition_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches, "text"):
            occurrences = _extract_occurrences(batch, config)
            anchors, _, doc_ids = occurrences[:3]
            is_repeated = _is_duplicated(anchors)
            yield exchange.pack(
                "single",
                occurrences.compress(~is_repeated, axis=1),
                anchors[~is_repeated],
            )
            yield exchange.pack(
                "repeated",
                occurrences.compress(is_repeated, axis=1),
                doc_ids[is_repeated],
            )
            repeated_anchors = pd.unique(anchors[is_repeated])
            yield exchange.pack("mention", repeated_anchors[None], repeated_anchors)

    def keep_repeated(blocks: pa.Table) -> np.ndarray:
        singletons, repeated = (
            unpack_blocks(blocks, kind, len(_OCCURRENCE_COLUMNS))
            for kind in ("single", "repeated")
        )
        is_repeated = _is_duplicated(
            np.append(singletons[0], unpack_blocks(blocks, "mention", 1))
        )[: singletons.shape[1]]
        return np.hstack([singletons.compress(is_repeated, axis=1), repeated])

    schema = ", ".join(f"{name} long" for name in _OCCURRENCE_COLUMNS)
    return checkpoint_to_table(
        exchange.deliver(
            exchange.send(texts, partition_occurrences), keep_repeated, schema
        )
    )


def _with_passage_text(distinct_passages: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract the text of each distinct passage from the first document that contains it."""

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches, "text"):
            refs, offsets = batch["wanted"].flatten(), ragged.lengths_to_offsets(
                ragged.row_lengths(batch["wanted"])
            )
            word_ranges = list(
                zip(
                    *(
                        refs.field(name).to_numpy().tolist()
                        for name in ("start", "length")
                    )
                )
            )
            passages = []
            for text, begin, end in zip(
                batch["text"].to_pylist(), offsets, offsets[1:]
            ):
                words = text.split()
                passages += [
                    b" ".join(words[start : start + length])
                    for start, length in word_ranges[begin:end]
                ]
            yield *(
                refs.field(name)
                for name in ("anchor", "digest", "first_doc", "last_doc")
            ), passages

    passage_refs = F.collect_list(
        F.struct(*distinct_passages.drop("text_hash").columns)
    ).alias("wanted")
    refs_by_doc = distinct_passages.groupBy(
        F.col("first_doc").alias("doc_id"), "text_hash"
    ).agg(passage_refs)
    is_first_row = (
        F.row_number().over(Window.partitionBy("doc_id", "text_hash").orderBy("doc_id"))
        == 1
    )
    source_docs = (
        texts.join(refs_by_doc, ["doc_id", "text_hash"])
        .withColumn("once", is_first_row)
        .where("once")
    )
    return map_batches(
        source_docs.select("text", "wanted"), extract_passages, _PASSAGE_SCHEMA
    )


def _assign_shards(
    passages: DataFrame, hot_anchors: DataFrame, shards: int, config: SearchConfig
) -> DataFrame:
    """Assign each passage a ``shard`` by hashing its anchor.

    A hot anchor, such as one from boilerplate, has too many distinct passages for one shard. Those passages are
    exploded into windows and partitioned by anchor and window text. ``skipped`` is the window's word offset
    within its passage.
    """
    words = F.split(F.col("passage").cast("string"), " ")
    size = config.window_words
    is_hot = F.col("count").isNotNull()
    window_offset = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, F.size(words) - size).otherwise(0))
    )
    window_text = F.array_join(F.slice(words, F.col("skipped") + 1, size), " ").cast(
        "binary"
    )
    return (
        salted_join(passages, hot_anchors, ["anchor"], "left", counts=hot_anchors)
        .withColumn("skipped", window_offset)
        .withColumn("passage", F.when(is_hot, window_text).otherwise(F.col("passage")))
        .withColumn(
            "shard",
            F.pmod(
                F.xxhash64("anchor", F.when(is_hot, F.col("passage"))), F.lit(shards)
            ),
        )
        .drop("count")
    )


def _match_shard(passages: pa.Table, window_words: int) -> tuple:
    """Find the word interval of each passage that matches earlier documents, per range of documents containing it.

    All documents after the first get the same matches for a passage, so they share one query. Any two windows
    of a passage overlap, so the matches always form a single interval.
    """
    words = pc.split_pattern(passages["passage"].combine_chunks(), b" ")
    symbols = words.flatten().dictionary_encode().indices.to_numpy() + 1
    offsets = ragged.lengths_to_offsets(ragged.row_lengths(words))
    first_doc = passages["first_doc"].to_numpy()
    last_doc = passages["last_doc"].to_numpy()
    index = FMIndex(symbols, offsets, owners=first_doc)

    duplicated = np.flatnonzero(first_doc < last_doc)
    queries = np.concatenate([np.arange(len(first_doc)), duplicated])
    min_doc = np.concatenate([first_doc, first_doc[duplicated] + 1])
    max_doc = np.concatenate([first_doc, last_doc[duplicated]])
    starts = offsets[queries]
    stops = offsets[queries + 1]
    match_starts = stops.copy()
    match_stops = starts.copy()
    for chunk in ragged.slice_by_size(np.ones_like(queries), _STREAM_BATCH_SIZE):
        matches = index.long_matches(
            symbols, starts[chunk], stops[chunk], min_doc[chunk], window_words
        )
        for texts, begin, end in matches:
            np.minimum.at(match_starts[chunk], texts, begin)
            np.maximum.at(match_stops[chunk], texts, end)
    matched = match_starts < match_stops
    keys = (passages[name].take(queries[matched]) for name in ("anchor", "digest"))
    origins = starts - passages["skipped"].to_numpy()[queries]
    return (
        *keys,
        min_doc[matched],
        max_doc[matched],
        (match_starts - origins)[matched],
        (match_stops - origins)[matched],
    )


def _merge_intervals(intervals: pa.Array) -> pa.Array:
    """Merge each row's overlapping or adjacent intervals, packed as start * 2 ** 32 + stop, into sorted spans."""
    packed, offsets = ragged.from_lists(intervals)
    row_prefix = np.repeat(np.arange(len(intervals)), np.diff(offsets)) << 32
    starts, stops = (
        np.sort(row_prefix | endpoints) for endpoints in np.divmod(packed, 1 << 32)
    )
    has_gap = starts[1:] > stops[:-1]
    starts = starts[np.append(True, has_gap)]
    stops = stops[np.append(has_gap, True)]
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), stops.astype(np.int32)], ["start", "stop"]
    )
    return ragged.to_lists(spans, ragged.run_offsets(starts >> 32))


def _document_keys() -> list[Column]:
    """Return the composite document key, which distinguishes different texts that share an id."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(to_utf8("text")).alias("text_hash"),
    ]


def find_duplicate_spans(
    docs: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``spans`` for each document that repeats text from one with a lower id.

    A span is a maximal range of word indices [``start``, ``stop``) covered by duplicate windows. Rows with the
    same id are not matched against each other, and rows with null ids are ignored.
    """
    texts = docs.select(*_document_keys(), to_utf8("text").alias("text")).where(
        F.col("doc_id").isNotNull()
    )
    occurrences = _find_repeated_anchor_occurrences(texts, config)
    # Separate min_by calls keep this a hash aggregate, and they all resolve ties to the same row.
    first_occurrence = (
        F.min_by(name, "doc_id").alias(name)
        for name in ("text_hash", "start", "length")
    )
    doc_stats = (
        F.min("doc_id").alias("first_doc"),
        F.max("doc_id").alias("last_doc"),
        F.count("*").alias("count"),
    )
    distinct_passages = checkpoint_to_table(
        occurrences.groupBy("anchor", "digest").agg(*doc_stats, *first_occurrence)
    )
    hot_anchors = checkpoint_to_table(
        distinct_passages.groupBy("anchor")
        .count()
        .where(F.col("count") > config.passages_per_anchor)
    )

    n_passages = distinct_passages.count() + total(hot_anchors, "count") * (
        config.windows_per_passage - 1
    )
    shards = shard_count(n_passages, config.passages_per_shard)
    sharded = _assign_shards(
        _with_passage_text(distinct_passages, texts), hot_anchors, shards, config
    )
    matches = checkpoint_to_table(
        map_shards(
            sharded,
            shards,
            lambda shard: _match_shard(shard, config.window_words),
            _MATCH_SCHEMA,
        )
    )

    merge_udf = batch_udf(
        docs.sparkSession, _merge_intervals, "array<struct<start: int, stop: int>>"
    )
    return checkpoint_to_table(
        salted_join(
            occurrences, matches, ["anchor", "digest"], counts=distinct_passages
        )
        .where("doc_id BETWEEN first_reader AND last_reader")
        .groupBy("doc_id", "text_hash")
        .agg(
            F.expr(
                "collect_set(shiftleft(start + match_start, 32) + start + match_stop) AS intervals"
            )
        )
        .select("doc_id", "text_hash", merge_udf("intervals").alias("spans"))
    )


def remove_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
    """Remove the given word spans from ``text``. Whitespace before a span is kept unless the span ends the text."""
    in_word = ~IS_WHITESPACE[np.frombuffer(text, np.uint8)]
    word_starts = np.append(
        np.flatnonzero(in_word & np.append(True, ~in_word[:-1])), len(text)
    )
    boundaries = [
        0,
        *word_starts[[span[key] for span in spans for key in ("start", "stop")]],
        len(text),
    ]
    kept_text = b"".join(
        text[begin:end] for begin, end in zip(boundaries[::2], boundaries[1::2])
    )
    return kept_text.rstrip() if boundaries[-2] == len(text) else kept_text


def _remove_spans_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    pairs = zip(texts, span_lists.to_pylist())
    return pa.array(
        (spans and remove_spans(text.as_py(), spans) for text, spans in pairs),
        pa.binary(),
    )


def _with_deduplicated_text(docs: DataFrame, config: SearchConfig) -> DataFrame:
    """Return each input ``row`` with its ``spans`` and ``kept_text``, both null if nothing is removed."""
    prepare_session(docs.sparkSession)
    keyed_docs = docs.select(*_document_keys(), F.struct("*").alias("row"))
    text_to_dedup = F.when(F.col("spans").isNotNull(), to_utf8("row.text"))
    kept_text = F.arrow_udf(_remove_spans_batch, "binary")(text_to_dedup, "spans").cast(
        "string"
    )
    return keyed_docs.join(
        find_duplicate_spans(docs, config), ["doc_id", "text_hash"], "left"
    ).withColumn("kept_text", kept_text)


def build_dedup_report(
    docs: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``doc_id``, the removed ``spans``, their word count ``n_removed`` and ``kept_text`` for each input row.

    Windows are matched against the original input, so a passage is removed even if its earlier copy is also
    removed. A document without duplicates has no spans and keeps its original text, even if null.
    """
    deduplicated = _with_deduplicated_text(docs.select("doc_id", "text"), config)
    spans = F.coalesce("spans", F.array())
    n_removed = F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    kept_text = F.coalesce("kept_text", "row.text")
    return deduplicated.select(
        "doc_id",
        spans.alias("spans"),
        n_removed.alias("n_removed"),
        kept_text.alias("kept_text"),
    )


def remove_duplicate_spans(
    docs: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Remove duplicate spans from ``text`` and drop the documents that become empty as a result.

    If present, ``n_chars`` is recomputed for modified rows. All other rows and columns are unchanged.
    """
    kept_text = F.col("kept_text")
    row = F.col("row").withField("text", F.coalesce(kept_text, "row.text"))
    if "n_chars" in docs.columns:
        n_chars = F.length(kept_text).cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", F.coalesce(n_chars, "row.n_chars"))
    # Drop rows through inline() because a filter would be pushed down and evaluate the UDF twice.
    output_rows = F.when(~kept_text.eqNullSafe(""), F.array(row))
    return _with_deduplicated_text(docs, config).select(F.inline(output_rows))
