"""Score document quality with a small byte-level convolutional network.

Each text is split into overlapping chunks that cover it completely. Convolution filters are applied
to each chunk and max-pooled, and a hidden layer maps the pooled features to a logit. The document's
probability is computed from the mean logit of its chunks, so length alone doesn't affect the score.

Narrow filters can't detect repeated words, so bytes that continue a repeat of recent content are
replaced with a dedicated symbol before the convolution.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlytics.llm.arrays import (
    as_bytes,
    map_bytes,
    lengths_to_offsets,
    concat_ranges,
    unpack,
)

CHUNK_BYTES = 256
CHUNK_STRIDE = 240
FILTER_WIDTH = 4
NUM_FILTERS = 32
HIDDEN_UNITS = 32

# Special symbols outside the byte range. _PADDING fills the chunk of a short text. _REPEAT replaces
# the last byte of an eight-byte sequence that also occurred up to _REPEAT_DISTANCE bytes earlier.
_PADDING, _REPEAT = 256, 257
_REPEAT_BYTES, _REPEAT_DISTANCE = 8, 24

_INFERENCE_BATCH_SIZE = 16
_TRAINING_BATCH_SIZE = 64
_TRUNCATION_RATE = 0.15
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.1


@dataclass(frozen=True)
class ByteNetwork:
    """Byte-level CNN weights. ``filters[offset, symbol]`` holds one weight per filter."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text has label 1. Null is scored as empty text."""
        return map_bytes(text, self._probabilities, "double")

    def responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution output, indexed by position, chunk and filter."""
        symbols = np.ascontiguousarray(chunks.T, np.intp)
        num_positions = CHUNK_BYTES - FILTER_WIDTH + 1
        feature_maps = self.filters[0].take(symbols[:num_positions], axis=0)
        for offset in range(1, FILTER_WIDTH):
            feature_maps += self.filters[offset].take(
                symbols[offset : offset + num_positions], axis=0
            )
        return feature_maps

    def head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute each chunk's hidden activations and logit from its pooled features."""
        activations = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        return activations, activations @ self.output + self.output_bias

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        chunks, offsets = _split_into_chunks(texts)
        batches = np.array_split(
            _mark_repeats(chunks), ceil(len(chunks) / _INFERENCE_BATCH_SIZE)
        )
        pooled = np.concatenate(
            [self.responses(batch).max(axis=0) for batch in batches]
        )
        _, logits = self.head(pooled.astype(np.float64))
        return pa.array(
            _sigmoid(np.add.reduceat(logits, offsets[:-1]) / np.diff(offsets))
        )


def train_network(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4096,
    max_bytes: int = 2**25,
    steps: int = 600,
) -> ByteNetwork:
    """Train a network on ``(doc_id, label)`` rows with a matching document and a label of 0 or 1.

    Training uses a bounded sample of complete labelled documents, taken in id hash order until
    ``max_documents`` or ``max_bytes`` is reached. Any of their chunks can be sampled. Training is
    deterministic for the same inputs. Conflicting labels resolve to the lower value, and texts are
    deduplicated by id. If either class has no examples, every text is scored with the smoothed
    prior probability of label 1.
    """
    sampled_labels = (
        labels.where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    texts = docs.select("doc_id", as_bytes("text").alias("bytes"))
    grouped_docs = texts.join(F.broadcast(sampled_labels), "doc_id").groupBy(
        "doc_id", "label"
    )
    doc_sizes = grouped_docs.agg(
        F.max(F.length("bytes")).alias("size"), F.xxhash64("doc_id").alias("hash")
    )
    doc_sizes = doc_sizes.toArrow().sort_by("hash")
    selected_docs = doc_sizes.filter(
        lengths_to_offsets(doc_sizes["size"].to_numpy())[:-1] < max_bytes
    )
    sample = (
        texts.join(
            F.broadcast(docs.sparkSession.createDataFrame(selected_docs)), "doc_id"
        )
        .groupBy("doc_id", "label")
        .agg(F.max("bytes").alias("bytes"))
        .toArrow()
        .sort_by("doc_id")
    )
    return _fit(*_split_into_chunks(sample["bytes"]), sample["label"].to_numpy(), steps)


def score_quality(
    docs: DataFrame, network: ByteNetwork, threshold: float = 0.7
) -> DataFrame:
    """Add a quality ``score`` and a ``predicted`` label (1 if ``score >= threshold``, else 0).

    All rows are preserved and scored independently on their full text. Existing columns with these
    names are replaced.
    """
    scored = docs.withColumn("score", network.score("text"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, network: ByteNetwork, threshold: float = 0.7
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their columns unchanged."""
    return docs.where(network.score("text") >= threshold)


def _split_into_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all chunks and their per-text offsets. Each text's last chunk aligns with its end."""
    data, offsets = unpack(texts)
    lengths = np.diff(offsets)
    max_starts = np.maximum(lengths - CHUNK_BYTES, 0)
    chunk_counts = 1 - (-max_starts // CHUNK_STRIDE)
    starts = np.minimum(
        concat_ranges(0, chunk_counts) * CHUNK_STRIDE,
        np.repeat(max_starts, chunk_counts),
    )
    symbols = np.concatenate([data, np.zeros(CHUNK_BYTES, np.uint16)])
    windows = np.lib.stride_tricks.sliding_window_view(symbols, CHUNK_BYTES)
    chunks = windows[np.repeat(offsets[:-1], chunk_counts) + starts]
    return _truncate_chunks(
        chunks, np.repeat(lengths, chunk_counts)
    ), lengths_to_offsets(chunk_counts)


def _mark_repeats(chunks: np.ndarray) -> np.ndarray:
    hashes = np.ascontiguousarray(chunks.T, np.uint32)
    width = 1
    while width < _REPEAT_BYTES:
        hashes = hashes[:-width] * pow(263, width, 2**32) + hashes[width:]
        width = 2 * width
    is_repeat = np.zeros(chunks.T.shape, bool)
    for distance in range(1, _REPEAT_DISTANCE + 1):
        is_repeat[width - 1 + distance :] |= hashes[distance:] == hashes[:-distance]
    return np.where(is_repeat.T & (chunks != _PADDING), _REPEAT, chunks)


def _truncate_chunks(chunks: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.where(np.arange(CHUNK_BYTES) < lengths[:, None], chunks, _PADDING)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit(
    chunks: np.ndarray, offsets: np.ndarray, labels: np.ndarray, steps: int
) -> ByteNetwork:
    """Train with Adam on class-balanced batches, sampling one random chunk per document.

    After training, the output bias is adjusted to restore the class prior.
    """
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        filters=0.1
        * rng.standard_normal((FILTER_WIDTH, _REPEAT + 1, NUM_FILTERS), np.float32),
        hidden=0.2 * rng.standard_normal((NUM_FILTERS, HIDDEN_UNITS), np.float32),
        hidden_bias=np.zeros(HIDDEN_UNITS, np.float32),
        output=np.zeros(HIDDEN_UNITS, np.float32),
        output_bias=np.zeros(1, np.float32),
    )
    weights = vars(network)
    negatives, positives = (np.flatnonzero(labels == label) for label in (0, 1))
    first_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, steps + 1) if len(negatives) and len(positives) else ():
        batch = np.concatenate(
            [
                rng.choice(indices, _TRAINING_BATCH_SIZE // 2)
                for indices in (negatives, positives)
            ]
        )
        batch_chunks = _mark_repeats(
            chunks[rng.integers(offsets[batch], offsets[batch + 1])]
        )
        # Randomly truncate chunks of both classes so short text isn't mistaken for repetitive text.
        lengths = rng.integers(CHUNK_BYTES / _TRUNCATION_RATE, size=len(batch))
        gradients = _gradients(
            network, _truncate_chunks(batch_chunks, lengths), labels[batch]
        )
        learning_rate = _LEARNING_RATE * (1 - step / (steps + 1))
        for name, gradient in gradients.items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            grad_rms = np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-8
            update = first_moments[name] / (1 - 0.9**step) / grad_rms
            weights[name] -= learning_rate * (update + _WEIGHT_DECAY * weights[name])
    weights["output_bias"] += np.log((len(positives) + 1) / (len(negatives) + 1))
    return network


def _gradients(network: ByteNetwork, chunks: np.ndarray, labels: np.ndarray) -> dict:
    """Compute mean cross-entropy gradients. Max pooling backpropagates only through the argmax."""
    feature_maps = network.responses(chunks)
    pooled = feature_maps.max(axis=0)
    max_positions = feature_maps.argmax(axis=0)
    activations, logits = network.head(pooled)
    grad_logits = (_sigmoid(logits) - labels) / len(labels)
    grad_hidden = np.outer(grad_logits, network.output) * (activations > 0)
    grad_pooled = grad_hidden @ network.hidden.T
    grad_filters = np.zeros(network.filters.shape)
    for offset in range(FILTER_WIDTH):
        symbols = np.take_along_axis(chunks, max_positions + offset, axis=1)
        np.add.at(grad_filters[offset], (symbols, np.arange(NUM_FILTERS)), grad_pooled)
    return {
        "filters": grad_filters,
        "hidden": pooled.T @ grad_hidden,
        "hidden_bias": grad_hidden.sum(axis=0),
        "output": activations.T @ grad_logits,
        "output_bias": grad_logits.sum(keepdims=True),
    }
