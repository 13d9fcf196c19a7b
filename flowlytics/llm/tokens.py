"""Tokenize full texts, using a cache to avoid re-encoding repeated words.

Token ids are passed between tasks as binary values of little-endian unsigned 32-bit integers, which
Spark moves without per-id processing and which training loaders can memory-map directly.
"""

import json
import os
import pickle
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from flowlytics.llm.arrays import lengths_to_offsets, pack, unpack, sliding_byte_windows
from flowlytics.llm.words import GOLDEN_GAMMA, to_newline_terminated_bytes

ID_TYPE = "<u4"

_CLAUSE_PUNCTUATION = b".,;:!?"
_KEY_BYTES = 15

# A space followed by Latin or Cyrillic letters, which the byte-level pre-tokenizer never splits.
_PLAIN_WORD_PATTERN = (
    r"^ [A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}\x{400}-\x{47F}]+$"
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a JSON tokenizer with truncation and padding disabled. The file is only read locally."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    for token in tokenizer.get_added_tokens_decoder().values():
        words, _ = pretokenize(pa.array([token.content.encode()]))
        if (
            len(words) > 1
            or token.lstrip
            or token.rstrip
            or token.single_word
            or token.normalized
        ):
            raise ValueError(
                f"The added token {token.content!r} is not a plain, single word."
            )
    return tokenizer


def byte_alphabet() -> dict[str, int]:
    """Map each character of a byte-level vocabulary to the byte it represents.

    Visible Latin-1 characters map to themselves; the other bytes are assigned in order from U+0100.
    """
    visible = [byte for byte in range(0x21, 0x100) if chr(byte).isprintable()]
    remapped = sorted(set(range(0x100)) - set(visible))
    return {chr(byte): byte for byte in visible} | dict(
        zip(map(chr, range(0x100, 0x200)), remapped)
    )


def vocabulary_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Return the raw bytes of each token of a byte-level tokenizer, indexed by token id."""
    vocabulary = tokenizer.get_vocab()
    alphabet = byte_alphabet()
    added_tokens = tokenizer.get_added_tokens_decoder()
    token_bytes = [b""] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        is_added = token_id in added_tokens
        token_bytes[token_id] = (
            token.encode() if is_added else bytes(map(alphabet.get, token))
        )
    return pa.array(token_bytes, pa.binary())


def encode_sequentially(tokenizer: Tokenizer, texts: Sequence[str]) -> list[list[int]]:
    """Return each text's token ids. Parallelism is off by default, since a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words that can be encoded independently; also return per-text offsets.

    Splits occur where BPE pre-tokenizers always split: before a space or newline that follows a
    visible character, and between an ASCII letter and clause punctuation. No bytes are dropped.
    """
    data, offsets = unpack(texts)
    ends_visible = data - np.uint8(0x21) < 0x5E
    # Two-byte characters from U+00C0 and three-byte characters from U+4000 are never whitespace.
    ends_visible[1:] |= data[:-1] - np.uint8(0xC3) < 0x1D
    ends_visible[2:] |= data[:-2] - np.uint8(0xE4) < 0x0C
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_punctuation = reduce(
        np.logical_or, (data == byte for byte in _CLAUSE_PUNCTUATION)
    )
    is_separator = (data == ord(" ")) | (data == ord("\n"))

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (ends_visible[:-1] & is_separator[1:]) | (
        is_letter[:-1] & is_punctuation[1:]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pack(data, boundaries), np.searchsorted(boundaries, offsets)


class CachedWordEncoder:
    """Text encoder that calls ``encode_words`` only on cache misses.

    ``encode_words`` maps binary words to binary ids. The cache is direct-mapped: each slot holds
    the last word of up to 15 bytes that hashed to it. It resets once its ids exceed 16 bytes per
    slot.
    """

    def __init__(
        self, encode_words: Callable[[pa.Array], pa.Array], slot_bits: int = 20
    ):
        self.encode_words = encode_words
        self.slot_bits = slot_bits
        self.max_bytes = 16 << slot_bits
        self.table = self.ids = None

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self.ids is None or self.ids.nbytes > self.max_bytes:
            self.table = np.zeros((2**self.slot_bits, 3), np.uint64)
            self.ids = pa.array([], pa.binary())
        words, word_offsets = pretokenize(texts)
        low, high, is_too_long = _cache_keys(words)
        slots = (
            ((low ^ low >> 32) * GOLDEN_GAMMA + high) * GOLDEN_GAMMA
            >> 64 - self.slot_bits
        ).view(np.int64)
        cached_low, cached_high, entry_indices = self.table.take(slots, axis=0).T

        misses = np.flatnonzero(
            (cached_low != low) | (cached_high != high) | is_too_long
        )
        if len(misses):
            uncached_words = words.take(misses).dictionary_encode()
            entry_indices[misses] = len(self.ids) + uncached_words.indices.to_numpy()
            self.ids = pa.concat_arrays(
                [self.ids, self.encode_words(uncached_words.dictionary)]
            )
            self.table[slots[misses]] = np.stack(
                [column[misses] for column in (low, high, entry_indices)], 1
            )
        ids, offsets = unpack(self.ids.take(entry_indices))
        return pack(ids, offsets[word_offsets])


def broadcast_encoder(spark: SparkSession, encoder: CachedWordEncoder) -> Broadcast:
    """Broadcast a fresh encoder. Each Python worker loads it once, so its cache spans tasks."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(encoder),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def byte_level_encoder(path: str) -> CachedWordEncoder:
    """Build an encoder from texts to binary ids using ``tokenizers``. It adds no special tokens."""
    tokenizer = load_tokenizer(path)
    pre_tokenizer = json.loads(tokenizer.to_str())["pre_tokenizer"] or {}
    only_splits = pre_tokenizer.get("use_regex") and not pre_tokenizer.get(
        "add_prefix_space"
    )
    if (
        tokenizer.normalizer
        or pre_tokenizer.get("type") != "ByteLevel"
        or not only_splits
    ):
        raise ValueError(
            f"{path} is not a byte-level tokenizer that leaves the text as it is."
        )
    token_lengths = pc.binary_length(vocabulary_bytes(tokenizer)).to_numpy()
    byte_to_char = {
        byte: character
        for character, byte in byte_alphabet().items()
        if byte != ord("\n")
    }

    def encode_words(words: pa.Array) -> pa.Array:
        """Encode words. Plain ones go directly to the model, at half the full pipeline's cost."""
        texts = _decode_utf8(words)
        is_plain = pc.match_substring_regex(texts, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        lines, _ = to_newline_terminated_bytes(texts.filter(is_plain))
        plain_words = (
            lines.tobytes().decode("latin-1").translate(byte_to_char).split("\n")[:-1]
        )
        plain_ids = [
            token.id
            for tokens in map(tokenizer.model.tokenize, plain_words)
            for token in tokens
        ]
        other_ids = encode_sequentially(tokenizer, texts.filter(~is_plain).to_pylist())
        ids = np.array([*plain_ids, *chain.from_iterable(other_ids)], ID_TYPE)

        # Use the tokens' byte lengths to find where each word's ids end.
        order = np.argsort(~is_plain, kind="stable")
        word_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy()[order])
        ids_by_word = pack(
            ids, np.searchsorted(lengths_to_offsets(token_lengths[ids]), word_offsets)
        )
        return ids_by_word.take(np.argsort(order))

    return CachedWordEncoder(encode_words, slot_bits=21)


def _cache_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack each word's bytes and length into two uint64 values, and flag words too long to fit."""
    data, offsets = unpack(words)
    starts = offsets[:-1]
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES + 1)
    masks = [
        divmod(256 ** min(length, _KEY_BYTES) - 1, 2**64)
        for length in range(_KEY_BYTES + 2)
    ]
    high_masks, low_masks = np.array(masks, np.uint64).T
    byte_windows = sliding_byte_windows(data, "<u8")
    low = byte_windows[starts] & low_masks[lengths]
    high = byte_windows[np.minimum(starts + 8, len(data))] & high_masks[lengths]
    return low, high | lengths.view(np.uint64) << 56, lengths > _KEY_BYTES


def _decode_utf8(words: pa.Array) -> pa.Array:
    try:
        return words.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([word.decode(errors="replace") for word in words.to_pylist()])
