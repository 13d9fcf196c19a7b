"""In-memory grouped prefix join of a bounded number of shingle sets, within one task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from flowlytics.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    unpack,
)


class Tile:
    """Rows ``(doc_id, size, lonely, prefix, shingles)``, grouped by their size and prefix."""

    def __init__(self, rows: pa.Table, percent: int):
        self.percent = percent
        self.ids = rows["doc_id"].to_numpy()
        self.sizes = rows["size"].to_numpy()
        self.shingles, self.offsets = unpack(rows["shingles"], "<u8")
        self.unmatched = self.sizes - rows["lonely"].to_numpy()
        prefixes = rows["prefix"].combine_chunks()
        split_indices = lengths_to_offsets(prefixes.value_lengths().to_numpy())[1:-1]
        self.prefixes = np.split(prefixes.flatten().to_numpy(), split_indices)

        # A group's id is the index of its first row.
        group_ids: dict[tuple, int] = {}
        keys = (
            (size, prefix.tobytes()) for size, prefix in zip(self.sizes, self.prefixes)
        )
        self.groups = np.array(
            [group_ids.setdefault(key, row) for row, key in enumerate(keys)]
        )

    def candidates(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each row with its candidate matches, emitting every pair once.

        The filters are applied to pairs of groups, which are then expanded to their members. Two
        groups need a common prefix shingle, and enough remaining shingles for the required overlap.
        """
        group_ids = np.unique(self.groups)
        lengths = np.array([len(self.prefixes[group]) for group in group_ids])
        tokens = np.concatenate([self.prefixes[group] for group in group_ids])
        order = np.argsort(tokens)
        tokens = tokens[order]
        token_groups = np.repeat(group_ids, lengths)[order]
        remaining = self.unmatched[token_groups] - concat_ranges(0, lengths)[order]

        for group in group_ids:
            prefix = self.prefixes[group]
            starts = np.searchsorted(tokens, prefix)
            counts = np.searchsorted(tokens, prefix, "right") - starts
            hits = concat_ranges(starts, counts)
            probe_remaining = np.repeat(
                self.unmatched[group] - np.arange(len(prefix)), counts
            )
            max_overlaps = np.minimum(probe_remaining, remaining[hits])
            is_candidate_group = np.zeros(len(self.ids), bool)
            is_candidate_group[
                token_groups[hits][
                    self.is_enough(group, token_groups[hits], max_overlaps)
                ]
            ] = True
            is_candidate_group[:group] = False

            is_candidate = is_candidate_group[self.groups]
            for member in np.flatnonzero(self.groups == group):
                is_candidate[member] = False
                if is_candidate.any():
                    yield member, np.flatnonzero(is_candidate)

    def overlaps(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the exact number of shingles that ``row`` shares with each candidate."""
        row_shingles = self.shingles[self.offsets[row] : self.offsets[row + 1]]
        candidate_shingles = self.shingles[
            concat_ranges(self.offsets[candidates], self.sizes[candidates])
        ]
        is_common = (
            row_shingles.take(
                np.searchsorted(row_shingles, candidate_shingles), mode="clip"
            )
            == candidate_shingles
        )
        return segment_sums(
            is_common.astype(np.int64), lengths_to_offsets(self.sizes[candidates])
        )

    def is_enough(
        self, row: int, candidates: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        """Return whether each overlap meets the Jaccard similarity threshold."""
        unions = self.sizes[row] + self.sizes[candidates] - overlaps
        return 100 * overlaps >= self.percent * unions

    def classes(self) -> np.ndarray:
        """Map each row to the first row of its component, skipping pairs already connected."""
        roots = np.arange(len(self.ids))
        for row, candidates in self.candidates():
            candidates = candidates[roots[candidates] != roots[row]]
            matches = candidates[
                self.is_enough(row, candidates, self.overlaps(row, candidates))
            ]
            if len(matches):
                roots_to_merge = roots[np.append(matches, row)]
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
                if not roots.any():
                    break
        return roots

    def links(self) -> np.ndarray:
        """Return each matching pair as a row of (smaller id, larger id, overlap, union)."""
        results = [np.empty((0, 4), np.int64)]
        for row, candidates in self.candidates():
            overlaps = self.overlaps(row, candidates)
            unions = self.sizes[row] + self.sizes[candidates] - overlaps
            pair_ids = (
                op(self.ids[row], self.ids[candidates])
                for op in (np.minimum, np.maximum)
            )
            pairs = np.stack([*pair_ids, overlaps, unions], axis=1)
            results.append(pairs[self.is_enough(row, candidates, overlaps)])
        return np.concatenate(results)
