"""Byte-pair encoding (BPE) and decoding, with merges vectorized across words in NumPy.

The symbols of all words are stored in one flat array. Each iteration looks up the rank of every new
adjacent pair by binary search over the sorted pair keys and merges each word's lowest-ranked pairs.
Fully merged words are removed from the array. Words are split by the tokenizer file's normalizer
and pre-tokenizer, so Unicode handling exactly matches the tokenizers library.
"""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlytics.llm.arrays import (
    as_lists,
    map_bytes,
    lengths_to_offsets,
    pack,
    concat_ranges,
    run_offsets,
    unpack,
)
from flowlytics.llm.frames import unique_column_name
from flowlytics.llm.tokens import (
    ID_TYPE,
    CachedWordEncoder,
    byte_alphabet,
    load_tokenizer,
)

# Use smaller slices because merging needs far more memory per byte than most text operations.
_ENCODING_SLICE_BYTES = 2**19


class MergeTable:
    """Lookup table for merge rules ``(left id, right id, merged id)``, given in rank order.

    ``reach`` is the maximum number of symbols in a single token.
    """

    def __init__(self, rules: np.ndarray, reach: int):
        left, right, self.merged = rules.T
        self.no_rank, self.reach = len(rules), reach
        creation_ranks = np.full(rules.max(initial=0) + 1, -1)
        np.maximum.at(creation_ranks, self.merged, np.arange(len(rules)))
        if (
            np.maximum(creation_ranks[left], creation_ranks[right])
            >= np.arange(len(rules))
        ).any():
            raise ValueError(
                "A merge ranks before another that makes one of its parts."
            )
        keys = left << 32 | right
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.ranks = np.append(order, self.no_rank)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges and return the merged symbols with their new word offsets."""
        symbols = symbols.astype(np.int64)
        word_ids = np.arange(len(offsets) - 1).repeat(np.diff(offsets))
        ranks = self._pair_ranks(symbols, word_ids, np.arange(len(symbols)))
        finished = [(symbols[:0], word_ids[:0])]
        while len(symbols):
            runs = run_offsets(word_ids)
            is_done = (np.minimum.reduceat(ranks, runs[:-1]) == self.no_rank).repeat(
                np.diff(runs)
            )
            finished.append((symbols[is_done], word_ids[is_done]))

            merge_idx = self._lowest_pairs(ranks, runs)
            symbols[merge_idx] = self.merged[ranks[merge_idx]]
            is_active = ~is_done
            is_stale = np.zeros(len(symbols), bool)
            is_active[merge_idx + 1] = False
            is_stale[merge_idx] = is_stale[merge_idx - 1] = True
            symbols = symbols[is_active]
            word_ids = word_ids[is_active]
            ranks = ranks[is_active]
            stale_idx = np.flatnonzero(is_stale[is_active])
            ranks[stale_idx] = self._pair_ranks(symbols, word_ids, stale_idx)

        symbols, word_ids = map(np.concatenate, zip(*finished, strict=True))
        counts = np.bincount(word_ids, minlength=len(offsets) - 1)
        return symbols[np.argsort(word_ids, kind="stable")], lengths_to_offsets(counts)

    def _pair_ranks(
        self, symbols: np.ndarray, word_ids: np.ndarray, idx: np.ndarray
    ) -> np.ndarray:
        next_idx = np.minimum(idx + 1, len(symbols) - 1)
        keys = symbols[idx] << 32 | symbols[next_idx]
        key_idx = np.searchsorted(self.keys, keys)
        is_mergeable = (
            (next_idx > idx)
            & (word_ids[idx] == word_ids[next_idx])
            & (self.keys[key_idx] == keys)
        )
        return np.where(is_mergeable, self.ranks[key_idx], self.no_rank)

    def _lowest_pairs(self, ranks: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        """Return the indices of the pairs to merge in this iteration.

        A merge more than ``reach`` symbols away can't consume a pair's symbols first. Long words
        are therefore processed in chunks of that size and need no more iterations than short ones.
        """
        chunk_counts = -(-np.diff(word_offsets) // self.reach)
        chunk_numbers = concat_ranges(0, chunk_counts)
        starts = np.repeat(word_offsets[:-1], chunk_counts) + chunk_numbers * self.reach
        chunk_mins = np.minimum.reduceat(ranks, starts)
        min_ranks = chunk_mins.copy()
        non_first_idx = np.flatnonzero(chunk_numbers)
        min_ranks[non_first_idx] = np.minimum(
            min_ranks[non_first_idx], chunk_mins[non_first_idx - 1]
        )
        min_ranks[non_first_idx - 1] = np.minimum(
            min_ranks[non_first_idx - 1], chunk_mins[non_first_idx]
        )
        min_ranks[min_ranks == self.no_rank] = -1
        idx = np.flatnonzero(
            ranks == np.repeat(min_ranks, np.diff(starts, append=len(ranks)))
        )

        # Pairs overlap in a run of identical symbols, so merge every other pair from its start.
        runs = run_offsets(idx - np.arange(len(idx)))
        run_starts = np.repeat(idx[runs[:-1]], np.diff(runs))
        return idx[
            ((idx - run_starts) % 2 == 0) & (ranks[run_starts - 1] != ranks[run_starts])
        ]


class BytePairEncoder:
    """Byte-level BPE encoder from binary words to packed ids, with optional end-of-word suffix."""

    def __init__(self, path: str):
        tokenizer = load_tokenizer(path)
        model = json.loads(tokenizer.to_str())["model"]
        unsupported = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(model.get(option) for option in unsupported):
            raise ValueError(f"{path} is not a plain BPE model.")
        if "ByteLevel" not in repr(tokenizer.pre_tokenizer):
            raise ValueError(f"{path} is not a byte-level tokenizer.")
        self.normalizer = tokenizer.normalizer
        self.pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder()
        self.added = {
            token.content: token_id for token_id, token in added_tokens.items()
        }
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        vocab = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        rules = [
            (vocab[left], vocab[right], vocab[left + right])
            for left, right in model["merges"]
        ]
        self.merges = MergeTable(
            np.array(rules, np.int64).reshape(-1, 3), max(map(len, vocab))
        )
        self.inner_ids, self.final_ids = np.zeros((2, 0x200), np.int64)
        for character in byte_alphabet():
            self.inner_ids[ord(character)] = vocab[character]
            self.final_ids[ord(character)] = vocab[character + word_suffix]

    def __call__(self, words: pa.Array) -> pa.Array:
        pieces, piece_offsets, added_ids_by_index = [], [0], {}
        for word in words.to_pylist():
            for part in self.added_pattern.split(word.decode(errors="replace")):
                if part in self.added:
                    # Use an arbitrary single character as a placeholder for the added token.
                    added_ids_by_index[len(pieces)] = self.added[part]
                    pieces.append("_")
                    continue
                normalized = (
                    self.normalizer.normalize_str(part) if self.normalizer else part
                )
                pieces += [
                    piece
                    for piece, _ in self.pre_tokenizer.pre_tokenize_str(normalized)
                ]
            piece_offsets.append(len(pieces))

        offsets = lengths_to_offsets([len(piece) for piece in pieces])
        code_points = np.frombuffer("".join(pieces).encode("utf-16-le"), "<u2")
        symbols = self.inner_ids[code_points]
        symbols[offsets[1:] - 1] = self.final_ids[code_points[offsets[1:] - 1]]
        symbols[offsets[list(added_ids_by_index)]] = list(added_ids_by_index.values())
        ids, offsets = self.merges.apply(symbols, offsets)
        return pack(ids.astype(ID_TYPE), offsets[piece_offsets])


class BytePairDecoder:
    """Decoder from packed token ids to text.

    Concatenates token bytes if the tokenizer has a byte-level decoder, or joins tokens with spaces
    if it has no decoder.
    """

    def __init__(self, path: str):
        tokenizer = load_tokenizer(path)
        tokens = [
            tokenizer.id_to_token(token_id)
            for token_id in range(tokenizer.get_vocab_size())
        ]
        if tokenizer.decoder is None:
            self.separator = b" "
            token_bytes = [token.encode() for token in tokens]
        elif repr(tokenizer.decoder).startswith("ByteLevel"):
            char_to_byte = byte_alphabet()
            self.separator = b""
            token_bytes = [_token_bytes(token, char_to_byte) for token in tokens]
        else:
            raise ValueError(f"{path} has a decoder that is not byte-level.")
        self.tokens = pa.array(token_bytes, pa.binary())

    def __call__(self, documents: pa.Array) -> pa.Array:
        ids, offsets = unpack(documents, ID_TYPE)
        valid_idx = np.flatnonzero(ids < len(self.tokens))
        tokens = as_lists(
            self.tokens.take(ids[valid_idx]), np.searchsorted(valid_idx, offsets)
        )
        texts = pc.binary_join(tokens, self.separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def encode_documents(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize ``text`` without truncation, adding ``ids`` (little-endian uint32) and ``n_tokens``.

    No special tokens are added, but any that appear in the text are encoded as their ids. All rows
    are kept, null is encoded as an empty string, and existing columns with these names are
    overwritten. Empty input returns an empty DataFrame.
    """
    encode = CachedWordEncoder(BytePairEncoder(tokenizer_path))
    encoded_df = docs_df.withColumn(
        "ids", map_bytes("text", encode, "binary", _ENCODING_SLICE_BYTES)
    )
    return encoded_df.withColumn("n_tokens", _token_count())


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, including special tokens.

    Null decodes to an empty string, and out-of-vocabulary ids are skipped.
    """
    decode = BytePairDecoder(tokenizer_path)
    return encoded_df.withColumn("decoded", map_bytes("ids", decode, "string"))


def round_trip(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Combine ``encode_documents`` and ``decode_documents``, using one Python worker per task."""
    encode = CachedWordEncoder(BytePairEncoder(tokenizer_path))
    decode = BytePairDecoder(tokenizer_path)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encode(texts)
        return pa.StructArray.from_arrays([ids, decode(ids)], ["ids", "decoded"])

    temp_col = unique_column_name(docs_df, "coded")
    return (
        docs_df.withColumn(
            temp_col, map_bytes("text", encode_and_decode, "ids binary, decoded string")
        )
        .withColumns({name: F.col(temp_col)[name] for name in ("ids", "decoded")})
        .withColumn("n_tokens", _token_count())
        .drop(temp_col)
    )


def _token_count() -> Column:
    return F.expr("length(ids) div 4")


def _token_bytes(token: str, char_to_byte: dict[str, int]) -> bytes:
    if all(character in char_to_byte for character in token):
        return bytes(char_to_byte[character] for character in token)
    return token.encode()
