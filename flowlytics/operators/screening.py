"""Bloom filter prefiltering, to avoid shuffling wide rows when only a few can match.

A Bloom filter of the relevant keys rules out most rows before the shuffle. Only the remaining
*candidates* go on to the exact join or window. The filter's size is bounded, so it can be broadcast
for any number of keys: more keys raise the false positive rate but never change the result.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlytics.operators.skew import is_small, join_lookup

# The filter stores one row per 64-bit word, and each key sets bits in a single word.
_WORDS = 2**19
_BITS_PER_KEY = 3


def split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``keys`` may be in ``lookup`` and definite non-matches.

    Each output re-evaluates ``rows``, so the keys must be deterministic.
    """
    word_index, bit_mask = _place(
        [F.col(key).cast(rows.schema[key].dataType) for key in keys]
    )
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    joined = rows.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    is_candidate = F.col("_bits").bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    return tuple(
        joined.where(predicate).drop("_word", "_bits")
        for predicate in (is_candidate, ~is_candidate)
    )


def bloom_anti_join(
    rows: DataFrame,
    exclusions: DataFrame,
    keys: Sequence[str],
    rebalance_by: str | None = None,
) -> DataFrame:
    """Anti join, shuffling only candidate rows even if ``exclusions`` can't be broadcast.

    If the input is clustered by a column, pass it as ``rebalance_by`` so that the retained
    candidates aren't left scattered across all partitions.
    """
    if is_small(exclusions):
        return join_lookup(rows, exclusions, keys, "anti")
    candidates, non_matches = split_by_bloom_filter(rows, exclusions, keys)
    retained = join_lookup(candidates, exclusions, keys, "anti")
    return (
        retained.hint("rebalance", rebalance_by) if rebalance_by else retained
    ).unionByName(non_matches)


def bloom_semi_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi join, shuffling only candidate rows even if ``lookup`` can't be broadcast."""
    candidates = (
        rows if is_small(lookup) else split_by_bloom_filter(rows, lookup, keys)[0]
    )
    return join_lookup(candidates, lookup, keys, "semi")


def _place(keys: Sequence[Column]) -> tuple[Column, Column]:
    """Return a key's word index and bit mask, derived from different bits of a single hash."""
    key_hash = F.xxhash64(*keys)
    offsets = (
        F.shiftright(key_hash, 32 + 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), offset.cast("int"))
        for offset in offsets
    )
    return key_hash.bitwiseAND(_WORDS - 1), reduce(
        lambda acc, bit: acc.bitwiseOR(bit), bits
    )
