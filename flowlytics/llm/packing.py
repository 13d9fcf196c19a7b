"""Pack tokenized documents into training sequences with multiple context lengths.

Each document is split into windows of the longest context, and its remainder goes to the *tier*
with the shortest context that fits it. Tiers are bin-packed from longest to shortest. A sequence is
filled greedily with the longest pieces that fit, first from its own tier and then from shorter
ones. The shortest pending piece is split only when nothing fits the remaining space. This keeps
most documents intact, avoids long-context attention costs for short ones, and fills the sequences.

An exhausted tier draws pieces from shorter tiers until its sequences form complete training
*steps*, each with the same token count. Sequences are then assigned to steps and devices so that
attention cost is roughly balanced across devices, which avoids stragglers.

Token ids are shuffled once, using the smallest dtype that fits, into *pools* of bounded size. Each
pool is a random sample of the corpus, regardless of source, and is packed by a single task.
"""

from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlytics.llm.arrays import (
    as_bytes,
    as_lists,
    lengths_to_offsets,
    pack,
    concat_ranges,
    run_offsets,
    iter_slices,
    segment_sums,
    unpack,
)
from flowlytics.llm.tokens import (
    ID_TYPE,
    CachedWordEncoder,
    broadcast_encoder,
    byte_level_encoder,
    load_tokenizer,
)
from flowlytics.session import shuffle_partitions

_WINDOWS_SCHEMA = "doc_id long, start long, doc_tokens long, repeat long, ids binary"
_SEQUENCES_SCHEMA = (
    "sequence_id long, context long, step long, device long, n_tokens long, ids binary, pieces"
    " array<struct<doc_id:long,start:long,length:long,doc_tokens:long,offset:long>>"
)

# Each pool's sequence and step ids start at its pool id times this stride.
_POOL_ID_STRIDE = 2**32
_SEQUENCES_PER_BATCH = 256
_POOLS_PER_TASK = 16

# Per-document overhead added to the text size, so pools of empty documents are also bounded.
_DOCUMENT_BYTES = 64


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequence packing.

    ``contexts`` lists the context length of each tier. A step assigns ``device_tokens`` tokens to
    each of the ``devices``. ``end_id`` is appended to every document. Each pool holds the tokens
    for about ``pool_bytes`` of text.
    """

    contexts: tuple[int, ...] = (256, 512, 1024, 2048)
    devices: int = 8
    device_tokens: int = 8192
    end_id: int = 1
    pad_id: int = 0
    pool_bytes: int = 2**24

    def __post_init__(self):
        if not self.contexts or sorted({0, *self.contexts}) != [0, *self.contexts]:
            raise ValueError(f"Contexts must be positive and ascend: {self.contexts}")
        if any(self.device_tokens % context for context in self.contexts):
            raise ValueError("Every context must divide the tokens of a device.")
        if min(self.devices, self.device_tokens, self.pool_bytes) < 1:
            raise ValueError(
                "Devices, their tokens and the size of a pool must be positive."
            )

    @property
    def step_tokens(self) -> int:
        return self.devices * self.device_tokens


DEFAULT_PACKING = PackingConfig()


def pack_documents(
    docs: DataFrame, tokenizer_path: str, config: PackingConfig = DEFAULT_PACKING
) -> DataFrame:
    """Tokenize each ``text`` without truncation and return one row per packed sequence.

    Each row contains a unique ``sequence_id``, its ``context`` length, the assigned ``step`` and
    ``device``, ``n_tokens``, and the token ``ids`` as little-endian unsigned 32-bit integers. Only
    a pool's last sequence can be underfilled, and it is padded to its context length. At most one
    step per pool is incomplete. Each entry in ``pieces`` describes ``length`` tokens at ``offset``
    in the sequence, taken from position ``start`` of ``doc_id``, which has ``doc_tokens`` in total.

    Every token belongs to exactly one piece. Null text is treated as empty and yields only the end
    id. Rows with null or duplicate document ids are packed too; if ids are unique, the result is
    independent of partitioning. Other columns are ignored, and empty input yields no sequences.
    """
    max_token_id = max(
        load_tokenizer(tokenizer_path).get_vocab_size() - 1, config.end_id
    )
    token_dtype = np.min_scalar_type(max_token_id).newbyteorder("<")
    encoder = broadcast_encoder(docs.sparkSession, byte_level_encoder(tokenizer_path))
    texts = docs.select(F.col("doc_id").cast("long"), as_bytes("text").alias("text"))
    [total_bytes] = texts.agg(
        F.sum(F.length("text").cast("long") + _DOCUMENT_BYTES)
    ).first()
    num_pools = ceil((total_bytes or 1) / config.pool_bytes)
    num_partitions = max(
        min(num_pools, shuffle_partitions(docs.sparkSession)),
        ceil(num_pools / _POOLS_PER_TASK),
    )
    return (
        texts.mapInArrow(
            lambda batches: _split_into_windows(
                batches, encoder.value, config, token_dtype
            ),
            _WINDOWS_SCHEMA,
        )
        .withColumn(
            "pool", F.pmod(F.xxhash64("doc_id", "start", "repeat"), F.lit(num_pools))
        )
        .repartitionById(num_partitions, (F.col("pool") % num_partitions).cast("int"))
        .sortWithinPartitions("pool", "doc_id", "start", "doc_tokens", "ids")
        .mapInArrow(
            lambda batches: _pack_pools(batches, config, token_dtype), _SEQUENCES_SCHEMA
        )
    )


def fill_sequences(
    lengths: np.ndarray, contexts: tuple[int, ...], step_tokens: int = 1
) -> np.ndarray:
    """Bin-pack items by length and return ``sequence, item, start, length`` for each piece.

    The token count of every tier except the last one used is a multiple of ``step_tokens``.
    """
    tiers = [_Tier() for _ in contexts]
    pieces = []
    sequence_id = 0
    allocated_tokens = 0

    def add_to_tier(item: int, start: int, length: int) -> None:
        tiers[bisect_right(contexts, length - 1)].put(item, start, length)

    for item, length in enumerate(lengths.tolist()):
        add_to_tier(item, 0, length)
    for level, context in reversed(list(enumerate(contexts))):
        while tiers[level].lengths or (
            allocated_tokens % step_tokens and any(t.lengths for t in tiers)
        ):
            remaining = context
            for tier in tiers[level::-1]:
                while piece := tier.take_longest(remaining):
                    pieces.append((sequence_id, *piece))
                    remaining -= piece[-1]
            if remaining and (
                shortest_tier := next((tier for tier in tiers if tier.lengths), None)
            ):
                item, start, length = shortest_tier.take_longest(
                    shortest_tier.lengths[0]
                )
                pieces.append((sequence_id, item, start, remaining))
                add_to_tier(item, start + remaining, length - remaining)
            sequence_id = sequence_id + 1
            allocated_tokens = allocated_tokens + context
    return np.array(pieces, np.int64).reshape(-1, 4).T


def balance_steps(
    contexts: np.ndarray, costs: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Assign a step and device to each sequence, using a single context length per step.

    A tier's sequences are assigned in rounds, in descending order of cost. In each round, the least
    loaded (step, device) slot gets the most expensive sequence. If the sequences don't divide into
    full steps, the cheapest form a separate partial step. Steps from all tiers are then interleaved
    evenly.
    """
    slots, step_positions, groups = np.zeros(len(costs), np.int64), [], []
    for context in np.unique(contexts):
        indices = np.flatnonzero(contexts == context)
        indices = indices[np.argsort(-costs[indices], kind="stable")]
        num_steps, remainder = divmod(len(indices), config.step_tokens // context)
        groups += zip(
            np.split(indices, [len(indices) - remainder]), (num_steps, 1), strict=True
        )
    for indices, num_steps in (group for group in groups if len(group[0])):
        loads = np.zeros(num_steps * config.devices, np.int64)
        for start in range(0, len(indices), len(loads)):
            round_indices = indices[start : start + len(loads)]
            least_loaded = np.argsort(loads, kind="stable")[: len(round_indices)]
            loads[least_loaded] += costs[round_indices]
            slots[round_indices] = least_loaded
        # Put slots with similar loads in the same step, since the slowest device sets step time.
        load_ranks = np.argsort(np.argsort(loads, kind="stable"))
        slots[indices] = (
            len(step_positions) * config.devices + load_ranks[slots[indices]]
        )
        step_positions.extend((np.arange(num_steps) + 0.5) / num_steps)
    step_ranks = np.argsort(np.argsort(step_positions, kind="stable"))
    return step_ranks[slots // config.devices], slots % config.devices


class _Tier:
    """Pending pieces for one context length, indexed by piece length."""

    def __init__(self):
        self.lengths: list[int] = []
        self.waiting: dict[int, list[tuple[int, int]]] = {}

    def put(self, item: int, start: int, length: int) -> None:
        if length not in self.waiting:
            insort(self.lengths, length)
        self.waiting.setdefault(length, []).append((item, start))

    def take_longest(self, max_length: int) -> tuple[int, int, int] | None:
        """Pop the longest ``(item, start, length)`` that fits in ``max_length``, or return None."""
        index = bisect_right(self.lengths, max_length) - 1
        if index < 0:
            return None
        length = self.lengths[index]
        item, start = self.waiting[length].pop()
        if not self.waiting[length]:
            del self.waiting[length], self.lengths[index]
        return item, start, length


def _split_into_windows(
    batches: Iterator[pa.RecordBatch],
    encoder: CachedWordEncoder,
    config: PackingConfig,
    token_dtype: np.dtype,
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents into windows of the longest context. ``repeat`` salts skewed doc ids."""
    max_context = config.contexts[-1]
    id_counts = Counter()

    def next_salt(doc_id: int | None) -> int:
        id_counts[doc_id] += 1
        return id_counts[doc_id]

    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    ):
        ids, offsets = unpack(encoder(rows["text"]), ID_TYPE)
        ids = np.insert(ids.astype(token_dtype), offsets[1:], config.end_id)
        lengths = np.diff(offsets)
        window_counts = lengths // max_context + 1
        row_indices = np.repeat(np.arange(len(rows)), window_counts)
        starts = concat_ranges(0, window_counts) * max_context
        doc_tokens = lengths[row_indices] + 1
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"].take(row_indices),
                "start": starts,
                "doc_tokens": doc_tokens,
                "repeat": np.array(
                    [next_salt(doc_id) for doc_id in rows["doc_id"].to_pylist()]
                )[row_indices],
                "ids": pack(
                    ids,
                    lengths_to_offsets(np.minimum(doc_tokens - starts, max_context)),
                ),
            }
        )


def _pack_pools(
    batches: Iterator[pa.RecordBatch], config: PackingConfig, token_dtype: np.dtype
) -> Iterator[pa.RecordBatch]:
    for pool_id, pool_batches in groupby(
        _split_by_pool(batches), lambda batch: batch["pool"][0].as_py()
    ):
        first_sequence = first_step = pool_id * _POOL_ID_STRIDE
        # Each token covers at least one byte of text, so only heavily oversized pools are split.
        for windows in _coalesce_batches(
            pool_batches, 2 * token_dtype.itemsize * config.pool_bytes
        ):
            packed = _PackedPool(windows, config, token_dtype)
            yield from packed.as_batches(first_sequence, first_step)
            first_sequence += len(packed.steps)
            first_step += packed.steps.max() + 1


def _split_by_pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets = run_offsets(batch["pool"].to_numpy())
        yield from (
            batch[start:end] for start, end in zip(offsets, offsets[1:], strict=False)
        )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) > target_bytes:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


class _PackedPool:
    """Packing layout for a pool's windows. Token ids are copied only when batches are emitted."""

    def __init__(
        self, windows: pa.RecordBatch, config: PackingConfig, token_dtype: np.dtype
    ):
        self.pad_id = config.pad_id
        self.ids, id_offsets = unpack(windows["ids"], token_dtype)
        sequence_ids, window_indices, starts, lengths = fill_sequences(
            np.diff(id_offsets), config.contexts, config.step_tokens
        )
        self.offsets = run_offsets(sequence_ids)
        self.lengths = lengths
        self.sources = id_offsets[window_indices] + starts

        self.n_tokens = segment_sums(lengths, self.offsets)
        self.contexts = np.take(
            config.contexts, np.searchsorted(config.contexts, self.n_tokens)
        )
        if self.contexts[:-1].sum() % config.step_tokens:
            # Add the last sequence to the incomplete step, even if it would fit a shorter context.
            self.contexts[-1] = self.contexts[-2]
        costs = segment_sums(lengths**2, self.offsets)
        self.steps, self.devices = balance_steps(self.contexts, costs, config)
        pieces = {
            "doc_id": windows["doc_id"].take(window_indices),
            "start": windows["start"].to_numpy()[window_indices] + starts,
            "length": lengths,
            "doc_tokens": windows["doc_tokens"].take(window_indices),
            "offset": lengths_to_offsets(lengths)[:-1]
            - lengths_to_offsets(self.n_tokens)[sequence_ids],
        }
        self.pieces = pa.record_batch(pieces).to_struct_array()

    def as_batches(
        self, first_sequence: int, first_step: int
    ) -> Iterator[pa.RecordBatch]:
        indices = np.arange(len(self.contexts))
        for batch_indices in np.array_split(
            indices, ceil(len(indices) / _SEQUENCES_PER_BATCH)
        ):
            offsets = self.offsets[batch_indices[0] : batch_indices[-1] + 2]
            piece_slice = slice(offsets[0], offsets[-1])
            token_offsets = lengths_to_offsets(self.contexts[batch_indices])
            tokens = self.ids[
                concat_ranges(self.sources[piece_slice], self.lengths[piece_slice])
            ]
            padding = np.full(token_offsets[-1] - len(tokens), self.pad_id, ID_TYPE)
            yield pa.record_batch(
                {
                    "sequence_id": first_sequence + batch_indices,
                    "context": self.contexts[batch_indices],
                    "step": first_step + self.steps[batch_indices],
                    "device": self.devices[batch_indices],
                    "n_tokens": self.n_tokens[batch_indices],
                    "ids": pack(
                        np.concatenate([tokens, padding], dtype=ID_TYPE), token_offsets
                    ),
                    "pieces": as_lists(self.pieces[piece_slice], offsets - offsets[0]),
                }
            )
