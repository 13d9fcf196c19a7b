"""Vectorized word splitting and 64-bit hashing. Words are delimited by ASCII whitespace."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowlytics.llm.arrays import (
    lengths_to_offsets,
    pack,
    concat_ranges,
    segment_sums,
    unpack,
    sliding_byte_windows,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def to_newline_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' bytes and offsets, with a newline appended to each text as a delimiter."""
    return unpack(pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n"))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts as binary values, along with per-text offsets."""
    data, text_offsets = to_newline_terminated_bytes(texts)
    boundaries = _find_word_boundaries(data)
    words_and_separators = pack(data, np.append(boundaries, len(data)))
    words = words_and_separators.take(np.arange(0, len(boundaries), 2))
    return words, np.searchsorted(boundaries[::2], text_offsets)


def hash_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and starting byte offset of every word in ``data``."""
    boundaries = _find_word_boundaries(data)
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    # Read words in 8-byte blocks; left-shifting the last block drops any bytes past the word's end.
    block_counts = (lengths + 7) >> 3
    offsets = lengths_to_offsets(block_counts)
    block_indices = concat_ranges(0, block_counts)
    blocks = sliding_byte_windows(data, "<u8")[
        np.repeat(starts, block_counts) + 8 * block_indices
    ]
    blocks[offsets[1:] - 1] <<= (8 * (-lengths & 7)).view(np.uint64)
    hashes = segment_sums(
        mix64(blocks + block_indices.view(np.uint64) * GOLDEN_GAMMA), offsets
    )
    return hashes + lengths.view(np.uint64) * GOLDEN_GAMMA, starts


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct hashes of ``shingle_size``-word shingles, with offsets.

    ASCII letters are lowercased. A text with fewer words yields a single shingle of all its words.
    """
    data, text_offsets = to_newline_terminated_bytes(texts)
    is_uppercase = data - np.uint8(ord("A")) < 26
    word_hashes, starts = hash_words(data + is_uppercase * np.uint8(32))
    word_offsets = np.searchsorted(starts, text_offsets)
    word_counts = np.diff(word_offsets)

    padding = shingle_size - 1
    padded = np.insert(word_hashes, np.repeat(word_offsets[1:], padding), 0)
    rolling_hashes = padded[: len(padded) - padding]
    for i in range(1, shingle_size):
        rolling_hashes = (
            rolling_hashes * GOLDEN_GAMMA + padded[i : i + len(rolling_hashes)]
        )
    counts = np.maximum(word_counts - padding, word_counts > 0)
    shingles = rolling_hashes[
        concat_ranges(lengths_to_offsets(word_counts + padding)[:-1], counts)
    ]

    offsets = lengths_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets] = True
    unique_indices = np.flatnonzero(is_first_occurrence[:-1])
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the start and end offsets of each word, interleaved."""
    in_word = (data != 0x20) & (data - np.uint8(0x09) > 4)
    return np.flatnonzero(np.diff(in_word, prepend=False, append=False))
