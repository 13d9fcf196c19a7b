"""Prefix filtering: find each document's rarest shingles using exact corpus-wide counts.

With shingles sorted globally by ascending frequency, two sets with a Jaccard similarity of at least
t must share a shingle in their *prefixes*, the first ``size - ceil(t * size) + 1`` of each. A
shingle that occurs only once can't be shared, so this step prunes most documents.

Shingles are shuffled in packed binary blocks, at a few bytes per shingle, rather than as rows. They
are hash-partitioned into buckets for counting, and only those that occur at least twice are joined
back to their documents. Hot shingles are detected up front and spread over all buckets to avoid
skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlytics.llm.arrays import (
    as_lists,
    lengths_to_offsets,
    pack,
    concat_ranges,
    run_offsets,
    iter_slices,
    segment_sums,
    unpack,
)
from flowlytics.llm.words import GOLDEN_GAMMA, mix64, hash_shingles
from flowlytics.operators.skew import get_hot_key_threshold
from flowlytics.session import shuffle_partitions
from flowlytics.storage import materialize

_NUM_COUNTERS = 2**20
_BUCKET_BITS = 24
_MIN_BUCKETS = 256
_SHINGLES_PER_BUCKET = 1_000_000
_SCATTER_SLICE_BYTES = 2**22

# Modulus and multiplier of the MINSTD generator, used to hash ids identically in Spark and NumPy.
_MODULUS, _MULTIPLIER = 2**31 - 1, 48271

_STATS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "digest": pa.binary(),
        "counter": pa.int64(),
        "size": pa.int64(),
    }
)


def prefix_length(size, threshold_pct: int):
    """Return how many leading shingles of a set the prefix filter must check."""
    return size * (100 - threshold_pct) // 100 + 1


@dataclass(frozen=True)
class ShingleStats:
    """Shingle statistics from a first pass over the corpus.

    ``sets`` has each document's ``doc_id``, ``size`` and a 128-bit ``digest`` of its shingles.
    ``hot_levels`` holds the frequency level of each hot hash counter, and zero for all others.
    """

    sets: DataFrame
    hot_levels: np.ndarray
    buckets: int


def compute_shingle_stats(texts: DataFrame, shingle_words: int) -> ShingleStats:
    """Compute shingle statistics for ``(doc_id, text)`` rows with unique ids and binary text."""
    partition_stats = materialize(
        texts.mapInArrow(
            lambda batches: _compute_partition_stats(batches, shingle_words),
            "doc_id long, digest binary, counter long, size long",
        )
    )
    # At most one row per counter is collected. The null-counter row holds the sum of all set sizes.
    totals = partition_stats.groupBy("counter").agg(F.sum("size").alias("size"))
    is_hot = F.col("size") > get_hot_key_threshold(texts.sparkSession)
    counts = dict(totals.where(is_hot | F.isnull("counter")).collect())
    required_buckets = ceil(counts.pop(None, 0) / _SHINGLES_PER_BUCKET)
    num_buckets = max(
        required_buckets, shuffle_partitions(texts.sparkSession), _MIN_BUCKETS
    )
    hot_levels = np.zeros(_NUM_COUNTERS, np.uint8)
    hot_levels[list(counts)] = _frequency_level(
        np.array(list(counts.values()), np.int64)
    )
    sets = partition_stats.where(F.isnull("counter")).drop("counter")
    return ShingleStats(sets, hot_levels, min(num_buckets, 2**_BUCKET_BITS))


def shared_prefixes(
    texts: DataFrame,
    stats: ShingleStats,
    selected_sets: DataFrame,
    shingle_words: int,
    threshold_pct: int,
    variant_bit: int = 0,
) -> DataFrame:
    """Return ``(doc_id, size, lonely, prefix)`` for the ``selected_sets`` that could have a match.

    ``lonely`` counts the leading prefix shingles that are unique to the document. ``prefix`` lists
    the rest in order, encoded as integers that sort by frequency. Rare hash collisions can add a
    false candidate but never drop a true one. Ids that differ only in ``variant_bit`` are two text
    variants of one document, so shingles shared only between them also count as unique.
    """
    hot_levels = stats.hot_levels
    num_buckets = stats.buckets

    def count_shingles(blocks: pa.Table) -> pa.Table:
        return _count_bucket(blocks, hot_levels, num_buckets, variant_bit)

    def build_bucket_prefixes(sets: pa.Table, blocks: pa.Table) -> pa.Table:
        return _build_prefixes(sets, blocks, hot_levels, threshold_pct)

    block_schema = "bucket long, owners binary, features binary"
    shared_shingles = (
        texts.mapInArrow(
            lambda batches: _scatter_shingles(
                batches, shingle_words, hot_levels, num_buckets
            ),
            block_schema,
        )
        .groupBy("bucket")
        .applyInArrow(count_shingles, f"{block_schema}, levels binary, origin long")
    )
    doc_bucket = (
        F.pmod("doc_id", F.lit(_MODULUS)) * _MULTIPLIER % _MODULUS % num_buckets
    )
    sets_by_bucket = selected_sets.select(
        doc_bucket.alias("bucket"), "doc_id", "size"
    ).groupBy("bucket")
    prefix_schema = "doc_id long, size long, lonely long, prefix array<long>"
    return sets_by_bucket.cogroup(shared_shingles.groupBy("bucket")).applyInArrow(
        build_bucket_prefixes, prefix_schema
    )


def _compute_partition_stats(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_NUM_COUNTERS, np.int64)
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            shingles, offsets = hash_shingles(batch["text"][row_slice], shingle_words)
            np.add.at(counts, _counter_index(shingles), 1)
            digest_halves = np.stack(
                [
                    segment_sums(mix64(hashes), offsets)
                    for hashes in (shingles, shingles ^ GOLDEN_GAMMA)
                ],
                1,
            )
            digests = pack(digest_halves.ravel(), 2 * np.arange(len(offsets)))
            columns = [
                batch["doc_id"][row_slice],
                digests,
                pa.nulls(len(digests)),
                np.diff(offsets),
            ]
            yield pa.record_batch(columns, _STATS_SCHEMA)
    heavy_hitters = np.flatnonzero(counts > 2 * counts.mean() + 16)
    nulls = pa.nulls(len(heavy_hitters))
    yield pa.record_batch(
        [nulls, nulls, heavy_hitters, counts[heavy_hitters]], _STATS_SCHEMA
    )


def _scatter_shingles(
    batches: Iterator[pa.RecordBatch],
    shingle_words: int,
    hot_levels: np.ndarray,
    num_buckets: int,
) -> Iterator[pa.RecordBatch]:
    """Bucket shingles by their upper 32 hash bits, keeping the lower 32 as the *feature*."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"], _SCATTER_SLICE_BYTES):
            shingles, offsets = hash_shingles(batch["text"][row_slice], shingle_words)
            doc_ids = np.repeat(batch["doc_id"][row_slice].to_numpy(), np.diff(offsets))
            bucket_ids = (shingles >> 32) * np.uint64(num_buckets) >> 32
            hot_indices = np.flatnonzero(hot_levels.take(_counter_index(shingles)))
            bucket_ids[hot_indices] = _doc_bucket(doc_ids[hot_indices], num_buckets)
            features = shingles.astype(np.uint32)
            yield pa.record_batch(
                _pack_by_bucket(
                    bucket_ids, num_buckets, owners=doc_ids, features=features
                )
            )


def _count_bucket(
    blocks: pa.Table, hot_levels: np.ndarray, num_buckets: int, variant_bit: int
) -> pa.Table:
    """Count a bucket's shingles and rebucket the shared ones by document, with frequency levels."""
    doc_ids = unpack(blocks["owners"], "<i8")[0]
    features = unpack(blocks["features"], "<u4")[0]
    # Sorting each feature packed together with its index is much faster than argsort.
    keys = np.sort(
        features.astype(np.uint64) << 32 | np.arange(len(features), dtype=np.uint64)
    )
    sorted_features = keys >> 32
    order = keys.astype(np.uint32)
    offsets = run_offsets(sorted_features)
    run_hot_levels = hot_levels.take(_counter_index(sorted_features[offsets[:-1]]))
    doc_counts = np.diff(offsets)
    pair_starts = offsets[:-1][doc_counts == 2]
    doc_counts[doc_counts == 2] -= (
        doc_ids[order[pair_starts]] ^ doc_ids[order[pair_starts + 1]]
    ) == variant_bit
    levels = np.empty(len(features), np.uint8)
    levels[order] = np.repeat(
        np.where(run_hot_levels, run_hot_levels, _frequency_level(doc_counts)),
        np.diff(offsets),
    )

    shared_indices = np.flatnonzero(levels)
    columns = {
        "owners": doc_ids[shared_indices],
        "features": features[shared_indices],
        "levels": levels[shared_indices],
    }
    packed = _pack_by_bucket(
        _doc_bucket(columns["owners"], num_buckets), num_buckets, **columns
    )
    return pa.table(
        packed | {"origin": pa.repeat(blocks["bucket"][0], len(packed["bucket"]))}
    )


def _build_prefixes(
    sets: pa.Table, blocks: pa.Table, hot_levels: np.ndarray, threshold_pct: int
) -> pa.Table:
    sets = sets.sort_by("doc_id")
    doc_ids = sets["doc_id"].to_numpy()
    sizes = sets["size"].to_numpy()
    shingle_doc_ids, offsets = unpack(blocks["owners"], "<i8")
    features = unpack(blocks["features"], "<u4")[0]
    levels = unpack(blocks["levels"])[0]
    origin_buckets = np.repeat(blocks["origin"].to_numpy(), np.diff(offsets))
    origin_buckets[hot_levels.take(_counter_index(features)) > 0] = 0
    tokens = (levels.astype(np.int64) << 32 | features) << _BUCKET_BITS | origin_buckets

    doc_indices = np.searchsorted(doc_ids, shingle_doc_ids)
    is_selected = (doc_indices < len(doc_ids)) & (
        np.append(doc_ids, 0)[doc_indices] == shingle_doc_ids
    )
    doc_indices = doc_indices[is_selected]
    tokens = tokens[is_selected]
    shared_counts = np.bincount(doc_indices, minlength=len(doc_ids))
    lengths = prefix_length(sizes, threshold_pct) - (sizes - shared_counts)
    is_candidate = lengths > 0

    doc_indices, tokens = (
        doc_indices[is_candidate[doc_indices]],
        tokens[is_candidate[doc_indices]],
    )
    prefix_indices = concat_ranges(
        lengths_to_offsets(shared_counts[is_candidate])[:-1], lengths[is_candidate]
    )
    prefixes = as_lists(
        tokens[np.lexsort((tokens, doc_indices))[prefix_indices]],
        lengths_to_offsets(lengths[is_candidate]),
    )
    doc_stats = pa.table(
        {"doc_id": doc_ids, "size": sizes, "lonely": sizes - shared_counts}
    )
    return doc_stats.filter(is_candidate).append_column("prefix", prefixes)


def _pack_by_bucket(
    bucket_ids: np.ndarray, num_buckets: int, **columns: np.ndarray
) -> dict:
    """Return one row per target bucket, with each column's values packed as binary."""
    bucket_ids = bucket_ids.astype(np.min_scalar_type(num_buckets - 1))
    order = np.argsort(bucket_ids, kind="stable")
    offsets = run_offsets(bucket_ids[order])
    packed = {name: pack(values[order], offsets) for name, values in columns.items()}
    return {"bucket": bucket_ids[order[offsets[:-1]]].astype(np.int64), **packed}


def _doc_bucket(doc_ids: np.ndarray, num_buckets: int) -> np.ndarray:
    return doc_ids % _MODULUS * _MULTIPLIER % _MODULUS % num_buckets


def _counter_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes & (_NUM_COUNTERS - 1)).astype(np.intp)


def _frequency_level(counts: np.ndarray) -> np.ndarray:
    """Quantize counts to a 7-bit log scale on which only a count of 1 maps to 0."""
    return np.minimum(3 * np.log2(counts, dtype=np.float32), 127).astype(np.uint8)
