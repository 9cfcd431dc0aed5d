"""Cached tokenization that encodes each distinct chunk of a corpus once.

Byte-level BPE never merges across pre-token boundaries. A chunk is a sequence of whole pre-tokens, about a word
long, whose boundaries can be found with vectorized operations. Most chunks are cache hits and cost only a lookup.
"""

import json
import os
from array import array
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa

from kerbside.llm import ragged
from kerbside.llm.text import WHITESPACE_BYTES, IS_WHITESPACE, chained

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_CHUNK = -1
# This byte never occurs in UTF-8, so no tokenizer has learned to merge it with another.
UNMERGED_BYTE = 0xFF

# Cache size per encoder: 64 MB of hash table slots and 48 MB of token IDs.
_SLOT_BITS = 21
_REMEMBERED_IDS = 12 << 20
# Small enough for the lookup arrays to fit in the CPU cache.
_BYTES_PER_LOOKUP = 1 << 17
# A cache key is three 64-bit words: the chunk's bytes, with its length in the last byte.
_KEY_BYTES = 23
_KEY_MASKS = (
    np.where(np.arange(24) < np.arange(24)[:, None], 255, 0)
    .astype(np.uint8)
    .view("<i8")
)

# Non-ASCII whitespace, which the pre-tokenizer groups with adjacent whitespace.
_UNICODE_WHITESPACE = [
    0x85,
    0xA0,
    0x1680,
    0x180E,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_PUNCTUATION = b'.,;:!?"()#$%&*'

# Vocabularies map printable bytes to themselves, and the rest to code points starting at 256.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_ALPHABET = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


def read_tokenizer(path: str | None = None) -> str:
    """Read and validate the JSON definition of a byte-level BPE tokenizer, by default from ``TOKENIZER_DIR``."""
    definition = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    ).read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    uses_default_split = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        not uses_default_split
        or pre_tokenizer["add_prefix_space"]
        or config.get("normalizer")
        or model.get("type") != "BPE"
    ):
        raise ValueError(
            "The tokenizer must be byte-level BPE with the usual split pattern and no normalizer"
        )
    if any(map(model.get, unsupported_options)):
        raise ValueError(
            f"The tokenizer may use none of {', '.join(unsupported_options)}"
        )
    if sum(BYTE_ALPHABET[UNMERGED_BYTE] in token for token in model["vocab"]) != 1:
        raise ValueError(
            "The tokenizer must have a token for every byte, and must have been trained on UTF-8"
        )
    for token in config["added_tokens"]:
        boundary_bytes = set(token["content"].encode()) & set(
            WHITESPACE_BYTES + _PUNCTUATION
        )
        if (
            boundary_bytes
            or token["content"].isalpha()
            or token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
        ):
            raise ValueError(
                f"The added token {token['content']!r} could span chunks or hide in a word"
            )
    return definition


def _table(byte_values: Sequence[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _build_suffix_table(code_points: Sequence[int]) -> np.ndarray:
    """Build a boolean lookup table of the byte pairs that can end with one of these characters."""
    table = np.tile(_table([code for code in code_points if code < 0x80]), (256, 1))
    table[
        tuple(zip(*(chr(code).encode()[-2:] for code in code_points if code >= 0x80)))
    ] = True
    return table.ravel()


_MAY_START_CHUNK = _table(WHITESPACE_BYTES + _PUNCTUATION)
_MAY_START_WHITESPACE = _table(
    [*range(ord(" ") + 1), *(chr(code).encode()[0] for code in _UNICODE_WHITESPACE)]
)
_ENDS_WHITESPACE = _build_suffix_table([*range(ord(" ") + 1), *_UNICODE_WHITESPACE])
# Latin, Greek and Cyrillic letters, which can be identified from two bytes in every Unicode version.
_ENDS_LETTER = _build_suffix_table(
    [code for code in range(0x500) if chr(code).isalpha()]
)


def find_chunk_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that are guaranteed to be pre-token boundaries.

    These fall at the start and end of each text, at the start of a whitespace run, after a single whitespace
    character other than a space, and between a letter and punctuation.
    """
    candidates = np.flatnonzero(_MAY_START_CHUNK.take(data[2:-1])) + 2
    prev_pairs = data.take(candidates - 2).astype(np.intp) << 8 | data.take(
        candidates - 1
    )
    current = data.take(candidates)
    starts_whitespace = IS_WHITESPACE.take(current) & ~_ENDS_WHITESPACE.take(prev_pairs)
    after_whitespace = candidates[starts_whitespace & (current != ord(" "))] + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates[starts_whitespace | _ENDS_LETTER.take(prev_pairs)]] = (
        is_boundary[text_offsets]
    ) = True
    is_boundary[after_whitespace[~_MAY_START_WHITESPACE[data[after_whitespace]]]] = True
    return np.flatnonzero(is_boundary)


def one_by_one(
    encode: Callable[[str], Sequence[int]], chunks: Iterable[str]
) -> list[int]:
    """Encode chunks individually and concatenate their token IDs, with ``END_OF_CHUNK`` after each chunk."""
    return [id_ for chunk in chunks for id_ in (*encode(chunk), END_OF_CHUNK)]


def _build_cache_keys(data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Build the chunks' cache keys, one row per 64-bit word. Keys of oversized chunks are never stored."""
    padded = np.concatenate([data, np.zeros(_KEY_BYTES, np.uint8)])
    words = np.ndarray(len(padded) - 7, "<i8", padded, strides=(1,))
    lengths = np.minimum(np.diff(boundaries), _KEY_BYTES + 1)
    keys = np.stack(
        [
            words[boundaries[:-1] + 8 * n] & _KEY_MASKS[:, n].take(lengths, mode="clip")
            for n in range(3)
        ]
    )
    keys[2] |= lengths << 56
    return keys


class ChunkedEncoder:
    """Encodes texts chunk by chunk, caching the token IDs of each chunk.

    Most chunks are plain words: an optional space followed by letters, forming a single pre-token. ``encode_words``
    takes a list of these and returns their IDs with ``END_OF_CHUNK`` after each word. ``encode_chunk`` handles any
    other chunk.

    The cache is an array-backed, two-way set-associative hash table, so lookups are vectorized over a whole batch.
    Each slot holds a key and the span of its IDs in a shared pool, packed as start * 2 ** 32 + count.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], Sequence[int]],
        encode_chunk: Callable[[str], Sequence[int]],
    ) -> None:
        self._encode_words = encode_words
        self._encode_chunk = encode_chunk
        self._slots = np.zeros((1 << _SLOT_BITS, 4), np.int64)
        self._pool = array("i")

    def _places(self, keys: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Look up each key in its slot and return the packed span, or 0 on a cache miss."""
        entries = self._slots.take(slots, axis=0).T
        return entries[3] * (
            (entries[0] ^ keys[0] | entries[1] ^ keys[1] | entries[2] ^ keys[2]) == 0
        )

    def _pooled(self, delimited_ids: Sequence[int]) -> np.ndarray:
        """Append the chunks' token IDs to the pool and return the packed span of each chunk."""
        ids = np.asarray(delimited_ids, np.int32)
        start = len(self._pool)
        self._pool.frombytes(ids[ids != END_OF_CHUNK].tobytes())
        counts = np.diff(np.flatnonzero(ids == END_OF_CHUNK), prepend=-1) - 1
        return (start + ragged.lengths_to_offsets(counts)[:-1]) << 32 | counts

    def _learn(
        self, chunks: pa.Array, keys: np.ndarray, slots: np.ndarray
    ) -> np.ndarray:
        dict_encoded = chunks.dictionary_encode()
        texts = [
            chunk.decode(errors="replace")
            for chunk in dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        is_word = np.array([text.removeprefix(" ").isalpha() for text in texts], bool)
        spans = np.zeros(len(texts), np.int64)
        spans[is_word] = self._pooled(
            self._encode_words(list(compress(texts, is_word)))
        )
        spans[~is_word] = self._pooled(
            one_by_one(self._encode_chunk, compress(texts, ~is_word))
        )
        spans = spans[dict_encoded.indices.to_numpy()]
        # Frequent chunks tend to appear early, so don't evict the entry in the first slot of a pair.
        is_cacheable = keys[2] >> 56 <= _KEY_BYTES
        self._slots[(slots + (self._slots[slots, 3] != 0))[is_cacheable]] = np.vstack(
            [keys, spans]
        ).T[is_cacheable]
        return spans

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._pool) > _REMEMBERED_IDS:
            self._slots[:], self._pool = 0, array("i")
        data, text_offsets = ragged.from_binary(texts)
        boundaries = find_chunk_boundaries(data, text_offsets)
        keys = _build_cache_keys(data, boundaries)
        slots = reduce(chained, [*keys, 0]) >> 32 & len(self._slots) - 2
        spans = self._places(keys, slots)
        misses = np.flatnonzero(spans == 0)
        spans[misses] = self._places(keys[:, misses], slots[misses] + 1)
        misses = misses[spans[misses] == 0]
        spans[misses] = self._learn(
            ragged.to_binary(data, boundaries).take(misses),
            keys[:, misses],
            slots[misses],
        )

        counts = spans & 0xFFFFFFFF
        ids = np.frombuffer(self._pool, np.int32).take(
            ragged.concat_ranges(spans >> 32, counts)
        )
        return ids, np.diff(
            ragged.lengths_to_offsets(counts)[np.searchsorted(boundaries, text_offsets)]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a non-empty array of UTF-8 texts, returning the flattened token IDs and per-text offsets."""
        batches = ragged.slice_by_size(ragged.row_lengths(texts), _BYTES_PER_LOOKUP)
        ids, counts = map(
            np.concatenate, zip(*(self._encode(texts[batch]) for batch in batches))
        )
        return ids, ragged.lengths_to_offsets(counts)
