"""Detect and collapse consecutively repeated word sequences in text.

A *run* is a maximal span of words that repeats with some smallest period. If a run repeats four
times, each of its words occurs at least four times. A word that occurs less often in its segment
(initially the whole text) cannot be part of a run, so the segment is split there. Counting and
splitting continue until the segments are stable, which prunes almost all ordinary prose.

The remaining segments are scanned at each lag. A run of period q contains three equal blocks
starting at a multiple of q, so only those positions are probed: about n log n probes for a segment
of n words. Probes compare hashes; run boundaries are then determined from the actual words.

Documents are independent, so they stream through Arrow batches without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlytics.llm.arrays import (
    as_lists,
    map_bytes,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from flowlytics.llm.frames import unique_column_name
from flowlytics.llm.words import GOLDEN_GAMMA, mix64, split_words

_RESULT_TYPE = (
    "struct<runs:array<struct<start:long,length:long,period:long>>,collapsed:binary>"
)

# A subsegment is stable if it retains more than this fraction of its parent. Otherwise, text that
# loses only a word or two per pass, such as rolling captions, would need one pass per word.
_STABLE_SHARE = 0.99


@dataclass(frozen=True)
class RunThresholds:
    """Thresholds for a run: at least ``min_words`` words and ``min_repeats`` complete periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self):
        if self.min_repeats < 3:
            raise ValueError("A run must repeat at least three times.")

    def examine(self, texts: pa.Array) -> pa.Array:
        """Return the ``runs`` and ``collapsed`` form of each binary text."""
        words, offsets = split_words(texts)
        word_ids = words.dictionary_encode().indices.to_numpy()
        unsorted_runs = self.scan(word_ids, *self.stable_segments(word_ids, offsets))
        starts, ends, periods = unsorted_runs[
            :, np.lexsort((unsorted_runs[2], unsorted_runs[0]))
        ]

        text_starts = offsets[np.searchsorted(offsets, starts, "right") - 1]
        columns = starts - text_starts, ends - starts, periods
        runs = pa.StructArray.from_arrays(columns, ["start", "length", "period"])

        num_boundaries = len(word_ids) + 1
        coverage_deltas = np.bincount(
            starts + periods, minlength=num_boundaries
        ) - np.bincount(ends, minlength=num_boundaries)
        keep_mask = np.cumsum(coverage_deltas)[:-1] == 0
        kept_words = as_lists(
            words.filter(keep_mask), lengths_to_offsets(keep_mask)[offsets]
        )
        return pa.StructArray.from_arrays(
            [
                as_lists(runs, np.searchsorted(starts, offsets)),
                pc.binary_join(kept_words, b" "),
            ],
            ["runs", "collapsed"],
        )

    def stable_segments(self, word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Split segments at infrequent words until stable, and return their starts and lengths."""
        starts, lengths = offsets[:-1], np.diff(offsets)
        stable = [np.empty((2, 0), np.int64)]
        while len(starts):
            positions = concat_ranges(starts, lengths)
            segment_ids = np.repeat(np.arange(len(starts)), lengths)
            keys = (
                pa.array(segment_ids << 32 | word_ids[positions])
                .dictionary_encode()
                .indices.to_numpy()
            )
            is_frequent = np.bincount(keys)[keys] >= self.min_repeats
            positions = positions[is_frequent]
            segment_ids = segment_ids[is_frequent]

            split_offsets = run_offsets(
                positions + segment_ids - np.arange(len(positions))
            )
            parent_lengths = lengths[segment_ids[split_offsets[:-1]]]
            starts = positions[split_offsets[:-1]]
            lengths = np.diff(split_offsets)
            is_long = lengths >= self.min_words
            is_stable = lengths > _STABLE_SHARE * parent_lengths
            stable.append(np.stack([starts, lengths])[:, is_long & is_stable])
            starts = starts[is_long & ~is_stable]
            lengths = lengths[is_long & ~is_stable]
        return np.concatenate(stable, axis=1)

    def scan(
        self, word_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the starts, ends and periods of the runs in the given segments.

        Lags are processed in octaves (power-of-two ranges). A span whose lag is not its smallest
        period is rejected because a run from an earlier octave already covers it completely.
        """
        positions = concat_ranges(starts, lengths)
        scanner = _LagScanner(word_ids[positions], lengths_to_offsets(lengths), self)
        runs, min_lag = np.empty((3, 0), np.int64), 1
        while min_lag * self.min_repeats <= lengths.max(initial=0):
            runs = np.concatenate([runs, scanner.runs_of_octave(min_lag, runs)], axis=1)
            min_lag *= 2
        return np.stack([positions[runs[0]], positions[runs[1] - 1] + 1, runs[2]])


DEFAULT_THRESHOLDS = RunThresholds()


def find_runs(
    docs: DataFrame, thresholds: RunThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add ``runs`` and ``collapsed`` columns computed from each full ``text``.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. Each run has a
    ``start``, a ``length`` and its smallest ``period``. Runs are sorted by start, then period, and
    may overlap. ``collapsed`` drops the words in each run after its first period and joins the
    remaining words with single spaces.

    All rows, including duplicates, are preserved and processed independently. Empty input returns
    an empty DataFrame. Null text is treated as empty: it has no runs and collapses to ''. Existing
    columns with either output name are replaced.
    """
    result_col = unique_column_name(docs, "found")
    output_cols = {
        "runs": F.col(result_col)["runs"],
        "collapsed": F.col(result_col)["collapsed"].cast("string"),
    }
    scanned_docs = docs.withColumn(
        result_col, map_bytes("text", thresholds.examine, _RESULT_TYPE)
    )
    return scanned_docs.withColumns(output_cols).drop(result_col)


class _LagScanner:
    """Finds runs in concatenated segments using polynomial prefix hashes of their words."""

    def __init__(
        self, word_ids: np.ndarray, offsets: np.ndarray, thresholds: RunThresholds
    ):
        self.words = word_ids
        self.offsets = offsets
        self.rule = thresholds
        self.powers = np.cumprod(
            np.append(np.uint64(1), np.full(len(word_ids), GOLDEN_GAMMA))
        )
        terms = mix64(word_ids.astype(np.uint64) + GOLDEN_GAMMA) * self.powers[:-1]
        self.hashes = np.cumsum(np.append(np.uint64(0), terms))

    def runs_of_octave(self, min_lag: int, previous_runs: np.ndarray) -> np.ndarray:
        """Find runs with periods in ``[min_lag, 2 * min_lag)``, given all shorter-period runs."""
        covered_until = np.zeros(len(self.words), np.int64)
        np.maximum.at(covered_until, previous_runs[0], previous_runs[1])
        covered_until = np.maximum.accumulate(covered_until)

        positions, lags = self._probes(min_lag)
        ends = positions + (self.rule.min_repeats - 1) * lags
        shifted_hashes = (
            self.hashes[ends - lags] - self.hashes[positions]
        ) * self.powers[lags]
        is_hit = (
            shifted_hashes == self.hashes[ends] - self.hashes[positions + lags]
        ) & (covered_until[positions] < ends)

        starts, ends, lags = spans = self._stretches_around(
            positions[is_hit], lags[is_hit]
        )
        is_long = ends - starts >= np.maximum(
            self.rule.min_words, self.rule.min_repeats * lags
        )
        return spans[:, is_long & (covered_until[starts] < ends)]

    def _probes(self, min_lag: int) -> tuple[np.ndarray, np.ndarray]:
        """Return probe positions and lags, at multiples of each octave lag that fits a segment."""
        lengths = np.diff(self.offsets)
        min_repeats = self.rule.min_repeats
        lag_counts = np.clip(lengths // min_repeats - min_lag + 1, 0, min_lag)
        lags = concat_ranges(min_lag, lag_counts)
        probe_counts = np.repeat(lengths, lag_counts) // lags - (min_repeats - 2)
        segment_starts = np.repeat(self.offsets[:-1], lag_counts)
        lags = np.repeat(lags, probe_counts)
        return (
            np.repeat(segment_starts, probe_counts)
            + concat_ranges(0, probe_counts) * lags,
            lags,
        )

    def _stretches_around(self, positions: np.ndarray, lags: np.ndarray) -> np.ndarray:
        """Return the maximal periodic spans within one block of each group of consecutive hits."""
        is_boundary = np.ones(len(positions) + 1, bool)
        is_boundary[1:-1] = (np.diff(lags) != 0) | (np.diff(positions) != lags[1:])
        first_indices = positions[is_boundary[:-1]]
        last_indices = positions[is_boundary[1:]]
        lags = lags[is_boundary[:-1]]
        next_segments = np.searchsorted(self.offsets, first_indices, "right")
        starts = np.maximum(first_indices - lags, self.offsets[next_segments - 1])
        ends = (
            np.minimum(
                last_indices + self.rule.min_repeats * lags, self.offsets[next_segments]
            )
            - lags
        )

        positions = concat_ranges(starts, ends - starts)
        lags = np.repeat(lags, ends - starts)
        is_match = self.words[positions] == self.words[positions + lags]
        group_ids = np.repeat(np.arange(len(starts)), ends - starts)
        span_offsets = run_offsets(2 * group_ids + is_match)
        first_indices, last_indices = (
            bounds[is_match[span_offsets[:-1]]]
            for bounds in (span_offsets[:-1], span_offsets[1:] - 1)
        )
        return np.stack(
            [
                positions[first_indices],
                positions[last_indices] + lags[last_indices] + 1,
                lags[first_indices],
            ]
        )
