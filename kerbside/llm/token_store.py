"""Storage for a corpus as Huffman-encoded token ids, in ascending ``doc_id`` order.

A store is a directory of three datasets. Spark writes them as Parquet, so task retries leave no partial output
and any file system available to the cluster is supported:

``shards/shard=N``  per document ``doc_id``, ``offset`` (token offset within the shard), ``n_tokens``, ``bits`` (its
                    codes, most significant bit first) and ``checkpoints`` (the bit offset of each block of ids)
``code``            one row: ``lengths``, the code length of every id, and ``block_tokens``
``manifest``        per shard ``shard_start`` (global token offset) and ``shard_tokens``; written last

A store has at most about 100,000 shards regardless of corpus size, so its manifest can be broadcast.
"""

import codecs
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kerbside.frames import create_local_df
from kerbside.llm import ragged
from kerbside.llm.chunks import (
    BYTE_ALPHABET,
    END_OF_CHUNK,
    UNMERGED_BYTE,
    ChunkedEncoder,
    read_tokenizer,
)
from kerbside.llm.huffman import EncodedSequences, HuffmanCode, compute_code_lengths
from kerbside.llm.phases import checkpoint_to_table
from kerbside.llm.text import to_utf8
from kerbside.llm.workers import MAX_TASKS, map_batches, slice_batches

# Ids are packed as binary, the format trainers consume. Spark's per-id array overhead would exceed the encoding cost.
ID_TYPE = np.dtype("<u4")
# Maps a batch of rows to its flattened token ids and row offsets.
BatchEncoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_SHARD_SCHEMA = "doc_id long, offset long, n_tokens long, bits binary, checkpoints array<long>, shard int"
_MANIFEST_SCHEMA = "shard int, shard_start long, shard_tokens long"
_SAMPLES_PER_SHARD = 16
_WORDS_PER_CALL = 24
# Small enough for the codec's working arrays to fit in the CPU cache.
_ID_BYTES_PER_SLICE = 1 << 16
_ENCODED_BYTES_PER_SLICE = 1 << 18


@dataclass(frozen=True)
class StoreLayout:
    """Maximum code length (which sizes the decoding table), tokens per block and target tokens per shard.

    For a very large corpus the shard size grows instead of the shard count, which bounds the size of the manifest
    and the list of shard boundaries.
    """

    max_code_bits: int = 18
    block_tokens: int = 128
    shard_tokens: int = 1 << 23


@lru_cache(maxsize=1)
def _build_tokenizer_encoder(definition: str) -> ChunkedEncoder:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model = tokenizer.model
    separator = bytes([UNMERGED_BYTE])

    def encode_words(words: list[str]) -> np.ndarray:
        """Tokenize words in batches to amortize per-call overhead, separating them with a byte that never merges."""
        token_ids = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            joined = (
                separator.join(map(str.encode, words[start : start + _WORDS_PER_CALL]))
                + separator
            )
            token_ids += [
                token.id
                for token in model.tokenize(
                    codecs.charmap_decode(joined, "strict", BYTE_ALPHABET)[0]
                )
            ]
        ids = np.array(token_ids, np.int32)
        return np.where(
            ids == model.token_to_id(BYTE_ALPHABET[UNMERGED_BYTE]), END_OF_CHUNK, ids
        )

    return ChunkedEncoder(
        encode_words,
        lambda chunk: tokenizer.encode(chunk, add_special_tokens=False).ids,
    )


def _unpack_ids(packed: pa.Array, id_type: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = ragged.from_binary(packed)
    return data.view(id_type).astype(np.int64), offsets // id_type.itemsize


def _pack_ids(ids: np.ndarray, offsets: np.ndarray, id_type: np.dtype) -> pa.Array:
    return ragged.to_binary(ids.astype(id_type), offsets * id_type.itemsize)


def _encode_and_count(
    df: DataFrame, encoder: BatchEncoder, id_type: np.dtype
) -> tuple[DataFrame, np.ndarray]:
    """Encode each row's ``content`` as token ids, and return the resulting table and the frequency of each id.

    Each task emits an extra row with its partial counts, which avoids a second pass and double counting on retries.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        counts = np.zeros(0, np.int64)
        for batch in slice_batches(batches, "content"):
            ids, offsets = encoder(batch["content"])
            batch_counts = np.bincount(ids, minlength=len(counts))
            counts = batch_counts + np.pad(counts, (0, len(batch_counts) - len(counts)))
            yield batch["doc_id"], _pack_ids(ids, offsets, id_type), np.diff(offsets), [
                None
            ] * len(batch)
        yield [None], [None], [None], [counts]

    table = checkpoint_to_table(
        map_batches(
            df,
            encode_partition,
            "doc_id long, ids binary, n_tokens long, counts array<long>",
        )
    )
    totals = (
        table.select(F.posexplode("counts"))
        .groupBy("pos")
        .agg(F.sum("col").alias("total"))
        .toArrow()
    )
    return (
        table.drop("counts").dropna(subset="n_tokens"),
        totals.sort_by("pos")["total"].to_numpy(),
    )


def _sample_shard_boundaries(sequences: DataFrame, shard_tokens: int) -> np.ndarray:
    """Return the maximum ``doc_id`` of every shard but the last, using a small sample weighted by token count."""
    is_sampled = (
        F.pmod(F.xxhash64("doc_id"), F.lit(shard_tokens))
        < F.col("n_tokens") * _SAMPLES_PER_SHARD
    )
    sampled_doc_ids = (
        sequences.filter(is_sampled)
        .select("doc_id")
        .dropna()
        .distinct()
        .toArrow()["doc_id"]
        .to_numpy()
    )
    return np.sort(sampled_doc_ids)[_SAMPLES_PER_SHARD - 1 :: _SAMPLES_PER_SHARD]


def write_documents(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | None = None,
    eos_id: int = 0,
    layout: StoreLayout = StoreLayout(),
) -> None:
    """Tokenize each text with the tokenizers library, append ``eos_id`` and write the ids to a new store.

    The Huffman code is built from the frequencies of all ids. Every row is stored: null ``doc_id`` values sort
    first, duplicates are ordered by their encoded bits, and a null or empty text is stored as just ``eos_id``.
    """
    spark = docs.sparkSession
    definition = read_tokenizer(tokenizer_path)
    id_type = np.min_scalar_type(
        max(eos_id, *Tokenizer.from_str(definition).get_vocab().values())
    )
    broadcast_definition = spark.sparkContext.broadcast(definition)

    def tokenize_with_eos(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = _build_tokenizer_encoder(broadcast_definition.value).encode(
            texts
        )
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    _write_store(
        docs.select("doc_id", to_utf8("text").alias("content")),
        tokenize_with_eos,
        id_type,
        path,
        layout,
    )


def write_ids(
    sequences: DataFrame, path: str, layout: StoreLayout = StoreLayout()
) -> None:
    """Like ``write_documents``, for rows of ``doc_id`` and ``ids`` packed as ``ID_TYPE``. Null ``ids`` count as empty."""
    _write_store(
        sequences.selectExpr("doc_id", "ids AS content"),
        partial(_unpack_ids, id_type=ID_TYPE),
        ID_TYPE,
        path,
        layout,
    )


def _write_store(
    df: DataFrame,
    encoder: BatchEncoder,
    id_type: np.dtype,
    path: str,
    layout: StoreLayout,
) -> None:
    spark = df.sparkSession
    sequences, counts = _encode_and_count(df, encoder, id_type)
    code = HuffmanCode(
        compute_code_lengths(counts, layout.max_code_bits), layout.block_tokens
    )
    shard_boundaries = _sample_shard_boundaries(
        sequences, max(layout.shard_tokens, int(counts.sum()) // MAX_TASKS)
    )
    broadcast_state = spark.sparkContext.broadcast((code, shard_boundaries))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        code, shard_boundaries = broadcast_state.value
        for batch in slice_batches(batches, "ids", _ID_BYTES_PER_SLICE):
            encoded = code.encode(*_unpack_ids(batch["ids"], id_type))
            yield (
                batch["doc_id"],
                batch["n_tokens"],
                ragged.to_binary(encoded.data, encoded.byte_offsets),
                ragged.to_lists(encoded.checkpoints, encoded.block_offsets),
                np.searchsorted(
                    shard_boundaries,
                    batch["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy(),
                ),
            )

    shard_window = Window.partitionBy("shard").orderBy("doc_id", "bits", "n_tokens")
    token_offset = F.sum("n_tokens").over(
        shard_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("n_tokens")
    (
        map_batches(
            sequences,
            compress,
            "doc_id long, n_tokens long, bits binary, checkpoints array<long>, shard int",
        )
        .repartitionById(len(shard_boundaries) + 1, "shard")
        .withColumn("offset", token_offset)
        .sortWithinPartitions("shard", "doc_id", "bits", "n_tokens")
        .write.partitionBy("shard")
        .parquet(f"{path}/shards", compression="none")
    )
    code_rows = [(code.lengths.tolist(), code.block_tokens)]
    create_local_df(
        spark, "lengths array<tinyint>, block_tokens int", code_rows
    ).write.parquet(f"{path}/code")
    shard_sizes = (
        _read_shards(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("shard_tokens"))
    )
    shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - F.col(
        "shard_tokens"
    )
    shard_sizes.withColumn("shard_start", shard_start).write.parquet(f"{path}/manifest")


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")


def read_store(spark: SparkSession, path: str, span: range | None = None) -> DataFrame:
    """Read each document's ``doc_id``, its ``ids`` packed as ``ID_TYPE``, and its global token offset ``start``.

    If ``span`` is given, return only the ids in that range of global offsets, one row per overlapping document.
    Only the overlapping shards are read, and only the overlapping blocks are decoded.
    """
    lengths, block_tokens = (
        spark.read.parquet(f"{path}/code").select("lengths", "block_tokens").first()
    )
    broadcast_code = spark.sparkContext.broadcast(
        HuffmanCode(np.array(lengths, np.int64), block_tokens)
    )
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    docs = (
        _read_shards(spark, path)
        .join(F.broadcast(manifest), "shard")
        .withColumns(
            {
                "start": F.col("shard_start") + F.col("offset"),
                "first": F.lit(0),
                "stop": F.col("n_tokens"),
            }
        )
    )
    if span is not None:
        overlapping_shards = manifest.filter(
            f"shard_start < {span.stop} AND shard_start + shard_tokens > {span.start}"
        )
        clipped_bounds = {
            "first": F.greatest("first", span.start - F.col("start")),
            "stop": F.least("stop", span.stop - F.col("start")),
        }
        shard_filter = F.col("shard").between(
            *map(F.lit, overlapping_shards.agg(F.min("shard"), F.max("shard")).first())
        )
        docs = (
            docs.filter(shard_filter)
            .withColumns(clipped_bounds)
            .filter(F.col("first") < F.col("stop"))
        )

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches, "bits", _ENCODED_BYTES_PER_SLICE):
            encoded = EncodedSequences(
                *ragged.from_binary(batch["bits"]),
                *ragged.from_lists(batch["checkpoints"]),
            )
            start, first, stop = (
                batch[name].to_numpy().astype(np.int64)
                for name in ("start", "first", "stop")
            )
            ids = _pack_ids(
                broadcast_code.value.decode(encoded, first, stop),
                ragged.lengths_to_offsets(stop - first),
                ID_TYPE,
            )
            yield batch["doc_id"], start + first, ids

    encoded_docs = docs.select(
        "doc_id", "start", "first", "stop", "bits", "checkpoints"
    )
    return map_batches(encoded_docs, decompress, "doc_id long, start long, ids binary")
