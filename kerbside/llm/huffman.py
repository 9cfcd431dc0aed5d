"""Canonical, length-limited Huffman coding of token ids, vectorized across sequences."""

from functools import cached_property
from typing import NamedTuple

import numpy as np

from kerbside.llm import ragged

# The decoder reads 32 bits from a byte boundary, of which up to 7 belong to the previous code.
MAX_CODE_LENGTH = 25


def compute_code_lengths(counts: np.ndarray, max_length: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_length`` bits by package-merge (Larmore and Hirschberg, 1990).

    Ids that never occur get length 0. If only one id occurs, it gets length 1.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_length <= MAX_CODE_LENGTH or len(used_ids) > 1 << max_length:
        raise ValueError(
            f"Cannot code {len(used_ids)} ids with a limit of {max_length} bits"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[used_ids].astype(np.int64)
    packages, leaf_masks = leaves[:0], []
    for _ in range(max_length):
        items = np.concatenate([leaves, packages])
        order = np.argsort(items, kind="stable")
        leaf_masks.append(order < len(leaves))
        packages = items[order][: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.int64)
    n_selected = max(1, 2 * len(leaves) - 2)
    for is_leaf in reversed(leaf_masks):
        n_selected_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[used_ids[:n_selected_leaves]] += 1
        n_selected = 2 * (n_selected - n_selected_leaves)
    return lengths


class EncodedSequences(NamedTuple):
    """Byte-aligned encoded sequences. Each checkpoint is the bit offset of a block within its sequence."""

    data: np.ndarray
    byte_offsets: np.ndarray
    checkpoints: np.ndarray
    block_offsets: np.ndarray


class HuffmanCode:
    """A canonical Huffman code built from per-id code lengths. Codes are assigned in order of length, then id."""

    def __init__(self, lengths: np.ndarray, block_tokens: int) -> None:
        self.lengths = lengths.astype(np.int64)
        self.block_tokens = block_tokens
        self._width = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._in_order = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        self._slots = 1 << (self._width - self.lengths[self._in_order])

    @cached_property
    def _codes(self) -> np.ndarray:
        """The code for each id, left-aligned in 64 bits."""
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._in_order] = ragged.lengths_to_offsets(self._slots)[:-1].astype(
            np.uint64
        ) << np.uint64(64 - self._width)
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        """The decoding table, which maps each lookahead bit pattern to ``id * 32 + code length`` for its first code."""
        entries = np.repeat(
            self._in_order << 5 | self.lengths[self._in_order], self._slots
        )
        return np.resize(entries, 1 << self._width).astype(np.int32)

    def encode(self, ids: np.ndarray, offsets: np.ndarray) -> EncodedSequences:
        lengths = self.lengths[ids]
        if not lengths.all():
            raise ValueError("The code was built without some of these ids")
        n_tokens = np.diff(offsets)
        bit_offsets = ragged.lengths_to_offsets(lengths)
        byte_offsets = ragged.lengths_to_offsets(
            (np.diff(bit_offsets[offsets]) + 7) // 8
        )
        bit_positions = bit_offsets[:-1] + np.repeat(
            8 * byte_offsets[:-1] - bit_offsets[offsets[:-1]], n_tokens
        )

        # A code spans at most two consecutive 32-bit words.
        word_starts = ragged.run_offsets(bit_positions >> 5)[:-1]
        packed = np.add.reduceat(
            self._codes[ids] >> (bit_positions & 31).view(np.uint64), word_starts
        )
        words = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        word_indices = bit_positions[word_starts] >> 5
        words[word_indices] = packed >> np.uint64(32)
        words[word_indices + 1] |= packed.astype(np.uint32)

        n_blocks = -(-n_tokens // self.block_tokens)
        seq_starts = np.repeat(offsets[:-1], n_blocks)
        block_starts = (
            seq_starts
            + ragged.concat_ranges(np.zeros_like(n_blocks), n_blocks)
            * self.block_tokens
        )
        data = words.astype(">u4").view(np.uint8)[: byte_offsets[-1]]
        return EncodedSequences(
            data,
            byte_offsets,
            bit_offsets[block_starts] - bit_offsets[seq_starts],
            ragged.lengths_to_offsets(n_blocks),
        )

    def decode(
        self, encoded: EncodedSequences, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Decode the ``[start, stop)`` range of each sequence and return the concatenated ids.

        Only blocks that overlap the ranges are read. Blocks are independent, so they are decoded in lockstep, with
        one table lookup per id.
        """
        block_size = self.block_tokens
        n_blocks = -(-stops // block_size) - starts // block_size
        sequence = np.repeat(np.arange(len(starts)), n_blocks)
        block = ragged.concat_ranges(starts // block_size, n_blocks)
        bit_positions = (
            8 * encoded.byte_offsets[sequence]
            + encoded.checkpoints[encoded.block_offsets[sequence] + block]
        )
        local_starts = starts[sequence] - block * block_size
        local_stops = stops[sequence] - block * block_size

        # Decoding reads past the end of a partial block. The extra ids are dropped below.
        padded = np.concatenate(
            [encoded.data, np.zeros(block_size * self._width // 8 + 8, np.uint8)]
        )
        word_at_byte = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        steps = np.arange(min(block_size, local_stops.max(initial=0)))
        ids = np.empty((len(steps), len(bit_positions)), np.int32)
        for row in ids:
            lookahead = word_at_byte[bit_positions >> 3] >> (
                32 - self._width - (bit_positions & 7)
            )
            entries = self._table[lookahead & ((1 << self._width) - 1)]
            row[:] = entries >> 5
            bit_positions += entries & 31
        return ids.T[(steps >= local_starts[:, None]) & (steps < local_stops[:, None])]
