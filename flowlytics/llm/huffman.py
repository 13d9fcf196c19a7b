"""Canonical, length-limited Huffman coding of token ids, vectorized across documents.

A canonical code is fully defined by its code lengths, so a file only needs to store those. The
length limit lets a single table lookup decode an id. A checkpoint records the bit offset of each
block of ids, so blocks decode independently: a reader can start at any block, and this decoder
processes them all in parallel.
"""

import numpy as np

from flowlytics.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    sliding_byte_windows,
)

IDS_PER_BLOCK = 256

# A code, plus up to seven preceding bits in its first byte, must fit in 32 bits.
MAX_CODE_BITS = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal prefix code lengths of at most ``max_bits`` using package-merge.

    See Larmore and Hirschberg, "A fast algorithm for optimal length-limited Huffman codes" (1990).
    """
    if not 1 <= max_bits <= MAX_CODE_BITS or len(counts) > 2**max_bits:
        raise ValueError(
            f"{len(counts)} ids can't have codes of at most {max_bits} bits."
        )
    if len(counts) < 2:
        return np.ones(len(counts), np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = counts[order]
    items = counts[:0]
    levels = []
    for _ in range(max_bits):
        merged = np.concatenate([leaves, items[:-1:2] + items[1::2]])
        weight_order = np.argsort(merged, kind="stable")
        items = merged[weight_order]
        levels.append(weight_order < len(leaves))

    lengths = np.zeros(len(counts), np.int64)
    num_selected = 2 * len(counts) - 2
    for is_leaf in reversed(levels):
        num_selected_leaves = int(is_leaf[:num_selected].sum())
        lengths[order[:num_selected_leaves]] += 1
        num_selected = 2 * (num_selected - num_selected_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code, with codewords assigned in order of length and then id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self.ids = ids[order].astype(np.uint32)
        self.lengths = lengths[order].astype(np.uint8)
        self.width = int(lengths.max(initial=1))
        # Decode table entries per code: the number of ``width``-bit strings that start with it.
        self.shares = 1 << (self.width - self.lengths.astype(np.int64))


class HuffmanEncoder:
    """Encodes documents as byte-aligned bit streams, most significant bit first."""

    def __init__(self, code: HuffmanCode):
        size = int(code.ids.max(initial=0)) + 1
        self.length_of = np.zeros(size, np.uint8)
        self.bits_of = np.zeros(size, np.uint64)
        self.length_of[code.ids] = code.lengths
        self.bits_of[code.ids] = lengths_to_offsets(code.shares)[:-1].view(
            np.uint64
        ) << (64 - code.width)

    def __call__(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[tuple, tuple]:
        """Return the encoded bytes and the block checkpoints, each with per-document offsets."""
        counts = np.diff(offsets)
        bit_offsets = lengths_to_offsets(self.length_of.take(ids))
        byte_offsets = lengths_to_offsets((np.diff(bit_offsets[offsets]) + 7) >> 3)
        doc_starts = bit_offsets[offsets[:-1]]
        positions = bit_offsets[:-1] + np.repeat(
            8 * byte_offsets[:-1] - doc_starts, counts
        )

        # Codes don't overlap, so summing those that start in a 32-bit word packs it and the next.
        shifted = self.bits_of.take(ids) >> (positions & 31).view(np.uint64)
        run_starts = run_offsets(positions >> 5)[:-1]
        word_pairs = np.zeros(byte_offsets[-1] // 4 + 2, np.uint64)
        word_pairs[positions[run_starts] >> 5] = np.add.reduceat(shifted, run_starts)
        words = (word_pairs >> 32 | np.roll(word_pairs, 1) & 0xFFFFFFFF).astype(">u4")

        num_blocks = -(-counts // IDS_PER_BLOCK)
        block_starts = np.repeat(
            offsets[:-1], num_blocks
        ) + IDS_PER_BLOCK * concat_ranges(0, num_blocks)
        checkpoints = bit_offsets[block_starts] - np.repeat(doc_starts, num_blocks)
        return (words.view(np.uint8), byte_offsets), (
            checkpoints,
            lengths_to_offsets(num_blocks),
        )


class HuffmanDecoder:
    """Decodes blocks with a table that maps the next ``width`` bits to an id and code length."""

    def __init__(self, code: HuffmanCode):
        self.width = code.width
        self.id_at, self.length_at = (
            np.resize(np.repeat(values, code.shares), 2**code.width)
            for values in (code.ids, code.lengths)
        )

    def __call__(
        self, data: np.ndarray, positions: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Decode ``counts`` ids from the blocks starting at the bit ``positions`` in ``data``."""
        windows = sliding_byte_windows(data, ">u4").astype(np.uint32)
        table_indices = np.empty((counts.max(initial=0), len(counts)), np.int64)
        for step_indices in table_indices:
            # Short blocks read past their end; the extra ids are masked out below.
            aligned = windows.take(positions >> 3, mode="clip") << (positions & 7)
            step_indices[:] = (aligned & 0xFFFFFFFF) >> (32 - self.width)
            positions = positions + self.length_at.take(step_indices)
        return self.id_at.take(table_indices).T[
            np.arange(len(table_indices)) < counts[:, None]
        ]
