"""Byte-pair encoding (BPE) using dynamic programming over prefixes, and the matching decoder.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the encoding of its own bytes
(Berglund and van der Merwe, 2023). Dropping the last token from the encoding of a prefix therefore gives the
encoding of a shorter prefix, and each prefix has a unique last token. An Aho-Corasick automaton finds the tokens
that are suffixes of the prefix, a pair compatibility check selects the right one, and backtracking recovers the
full sequence. Runtime is linear in the text length, regardless of pre-token length.
"""

import json
import unicodedata
from collections.abc import Callable
from functools import cached_property, lru_cache, partial
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from kerbside.llm import ragged
from kerbside.llm.chunks import (
    BYTE_ALPHABET,
    ChunkedEncoder,
    one_by_one,
    read_tokenizer,
)
from kerbside.llm.text import to_utf8
from kerbside.llm.workers import batch_udf

# The pre-tokenization regex used by byte-level tokenizers.
_PRETOKEN_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_NO_MERGE_RANK = 1 << 62
_PAIR_CACHE_SIZE = 1 << 18
_LATIN_1 = {ord(character): byte for byte, character in enumerate(BYTE_ALPHABET)}


def _pre_tokenize(text: str) -> list[str]:
    if text.isprintable() or all(
        unicodedata.category(character) != "Cn" for character in text
    ):
        return _PRETOKEN_PATTERN.findall(text)
    # Whether a recently added character is a letter depends on the Unicode version, so defer to ``tokenizers``.
    return [
        text[start:end]
        for _, (start, end) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    ]


class MergeTable:
    """BPE merge rules for a vocabulary whose tokens use one Latin-1 character per byte."""

    def __init__(
        self, vocabulary: dict[str, int], merges: list[tuple[str, str]]
    ) -> None:
        self._rank_of_pair: dict[tuple[int, int], int] = {}
        self._origin = {vocabulary[chr(byte)]: (-1, -1, -1) for byte in range(256)}
        for rank, (left, right) in enumerate(merges):
            pair = vocabulary[left], vocabulary[right]
            # Skip unreachable merges, whose two tokens can never be adjacent.
            if (
                pair[0] in self._origin
                and pair[1] in self._origin
                and self._stay_apart(*pair)
            ):
                self._rank_of_pair[pair] = rank
                self._origin[vocabulary[left + right]] = (rank, *pair)
        self._suffixes = ahocorasick.Automaton()
        for token, token_id in vocabulary.items():
            if token_id in self._origin:
                self._suffixes.add_word(token, (token_id, len(token)))
        self._suffixes.make_automaton()
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check whether encoding the concatenated bytes of two tokens yields the same two tokens.

        Undoes the merges at their boundary in reverse order. No pair spanning the boundary may have a merge that
        precedes the one that consumed either of its tokens. Merges of equal rank apply from left to right.
        """
        min_allowed_rank = _NO_MERGE_RANK
        while self._rank_of_pair.get((left, right), _NO_MERGE_RANK) >= min_allowed_rank:
            left_rank, _, left_suffix = self._origin[left]
            right_rank, right_prefix, _ = self._origin[right]
            if left_rank > right_rank:
                left, min_allowed_rank = left_suffix, left_rank
            elif right_rank >= 0:
                right = right_prefix
                min_allowed_rank = right_rank + 1
            else:
                return True
        return False

    def encode(self, pretoken: str) -> list[int]:
        last_tokens: list[tuple[int, int] | None] = [None] * len(pretoken)
        is_compatible = self._compatible
        for end, token in self._suffixes.iter(pretoken):
            if last_tokens[end] is None:
                prev_end = end - token[1]
                if prev_end < 0 or is_compatible(last_tokens[prev_end][0], token[0]):
                    last_tokens[end] = token
        ids, end = [], len(pretoken) - 1
        while end >= 0:
            token_id, length = last_tokens[end]
            ids.append(token_id)
            end -= length
        return ids[::-1]


class Codec:
    """Batch encoder and decoder built from a JSON tokenizer definition."""

    def __init__(self, definition: str) -> None:
        self._definition = definition
        config = json.loads(definition)
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        id_to_bytes = {
            id_: token.translate(_LATIN_1).encode("latin-1")
            for token, id_ in config["model"]["vocab"].items()
        }
        id_to_bytes |= {id_: token.encode() for token, id_ in self._added.items()}
        # The last entry is the placeholder for all out-of-vocabulary IDs.
        self._content = pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 2)],
            pa.large_binary(),
        )
        self._encoder = ChunkedEncoder(
            partial(one_by_one, self._encode_piece), self._encode_chunk
        )

    @cached_property
    def _merges(self) -> MergeTable:
        model = json.loads(self._definition)["model"]
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return MergeTable(
            {
                token.translate(_LATIN_1): token_id
                for token, token_id in model["vocab"].items()
            },
            [
                (left.translate(_LATIN_1), right.translate(_LATIN_1))
                for left, right in merges
            ],
        )

    def _encode_piece(self, pretoken: str) -> list[int]:
        return self._merges.encode(pretoken.encode().decode("latin-1"))

    def _encode_chunk(self, chunk: str) -> list[int]:
        ids = []
        for part in self._around_added.split(chunk):
            ids += (
                [self._added[part]]
                if part in self._added
                else chain(*map(self._encode_piece, _pre_tokenize(part)))
            )
        return ids

    def encode(self, texts: pa.Array) -> pa.Array:
        return ragged.to_lists(*self._encoder.encode(texts))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        unknown_id = len(self._content) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        data, token_offsets = ragged.from_binary(self._content.take(ids))
        texts = ragged.to_binary(
            data, token_offsets[ragged.lengths_to_offsets(ragged.row_lengths(id_lists))]
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def round_trip(self, texts: pa.Array) -> pa.Array:
        id_lists = self.encode(texts)
        return pa.StructArray.from_arrays(
            [id_lists, self.decode(id_lists)], ["ids", "text"]
        )


@lru_cache(maxsize=1)
def _get_codec(definition: str) -> Codec:
    """Return a cached codec, so each Python worker builds the lookup tables once and reuses them across tasks."""
    return Codec(definition)


def _make_codec_udf(
    df: DataFrame,
    tokenizer_path: str | None,
    method: Callable[[Codec, pa.Array], pa.Array],
    return_type: str,
) -> Callable[..., Column]:
    definition = df.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    return batch_udf(
        df.sparkSession,
        lambda batch: method(_get_codec(definition.value), batch),
        return_type,
    )


def encode(
    df: DataFrame, tokenizer_path: str | None = None, output: str = "ids"
) -> DataFrame:
    """Encode the ``text`` column as token IDs in ``output``, replacing any existing column of that name.

    Null text yields no IDs. Special tokens that appear in the text are encoded as such, and none are added.
    """
    return df.withColumn(
        output,
        _make_codec_udf(df, tokenizer_path, Codec.encode, "array<int>")(
            to_utf8("text")
        ),
    )


def decode(
    df: DataFrame,
    tokenizer_path: str | None = None,
    ids: str = "ids",
    output: str = "text",
) -> DataFrame:
    """Decode the ``ids`` column to text in ``output``, replacing any existing column of that name.

    Special tokens are kept in the text. Null arrays, null IDs and unknown IDs decode to an empty string, and
    invalid UTF-8 bytes become U+FFFD.
    """
    return df.withColumn(
        output, _make_codec_udf(df, tokenizer_path, Codec.decode, "string")(ids)
    )


def round_trip(df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Encode and decode each document, returning its ``doc_id``, token ``ids`` and decoded ``text``.

    Use this to validate a tokenizer against a corpus. Unlike chaining ``encode`` and ``decode``, it needs only one
    Python worker per task.
    """
    round_trip_udf = _make_codec_udf(
        df, tokenizer_path, Codec.round_trip, "ids array<int>, text string"
    )
    return df.select("doc_id", round_trip_udf(to_utf8("text")).alias("both")).select(
        "doc_id", "both.*"
    )
