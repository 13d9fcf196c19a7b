"""Log-style template mining for lines of text, using a fixed-depth parse tree.

The first level is a line's token count and the next ones are its leading tokens. See He et al.,
"Drain: an online log parsing approach with fixed depth tree" (2017). Fields that differ between
the lines of a leaf become wildcards, which yields a template: ``Posted by <*> in the forum``.

A log parser processes each leaf's lines sequentially. Here the distinct wordings (masked token
sequences) of a leaf vote on each field instead. Votes are additive, so a leaf can be processed in
blocks, and the templates are independent of both line order and duplicate lines.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowlytics.llm.arrays import (
    as_lists,
    lengths_to_offsets,
    pack,
    concat_ranges,
    segment_sums,
    unpack,
)
from flowlytics.llm.words import (
    GOLDEN_GAMMA,
    to_newline_terminated_bytes,
    hash_words,
    mix64,
)

# At least two distinct wordings are needed to distinguish a constant from a variable.
MIN_VOTES = 2

# The columns that describe a template.
TEMPLATE_COLUMNS = ["template", "anchor", "constants"]


@dataclass(frozen=True)
class TemplateTree:
    """Rules for routing lines to leaves, extracting templates and detecting recurring lines.

    A line's *wording* is its token sequence with digit-containing tokens masked as variables,
    unless they make up most of the line, as in a numeric table. Its leaf is determined by its token
    count and its first ``depth`` tokens. Every token is a field, regardless of line length.

    Each wording proposes its best-supported fields as a template. Beyond the leading fields, these
    must cover at least ``constant_percent`` percent and number at least ``min_constants``, so that
    short sentences don't match by chance. A template is valid if two wordings propose it. A line is
    matched on its own wording, its own proposal, and the most proposed template whose constants it
    contains; the last is needed when one value of a variable is frequent. Each of these counts as
    recurring if it appears in ``min_documents`` distinct texts.

    A line of more than ``passage_tokens`` tokens is a passage, too long to be shared by chance.
    It also counts as recurring if it appears verbatim in just two distinct texts.

    Each task processes about ``block_tokens`` tokens. This bounds memory without affecting results.
    """

    depth: int = 2
    constant_percent: int = 60
    min_documents: int = 3
    passage_tokens: int = 50
    min_constants: int = 3
    block_tokens: int = 2**20

    def route(self, texts: pa.Array) -> pa.Array:
        """Return ``leaf``, ``wording``, ``verbatim`` and ``n_tokens`` for each text's lines."""
        tokens, masked, offsets, text_offsets = _hash_tokens(texts)
        columns = {
            "leaf": self._leaves(masked, offsets),
            "wording": _line_hashes(masked, offsets),
            "verbatim": _line_hashes(tokens, offsets),
            "n_tokens": np.diff(offsets),
        }
        return as_lists(pa.record_batch(columns).to_struct_array(), text_offsets)

    def voters(self, texts: pa.Array) -> pa.RecordBatch:
        """Return the distinct ``(leaf, wording, tokens)`` rows long enough to have a variable."""
        _, masked, offsets, _ = _hash_tokens(texts)
        counts = np.diff(offsets)
        wordings = _line_hashes(masked, offsets)
        _, first_indices = np.unique(wordings, return_index=True)
        columns = {
            "leaf": self._leaves(masked, offsets),
            "wording": wordings,
            "tokens": pack(masked.astype("<u4"), offsets),
        }
        allows_variable = self.constants_needed(counts) < counts
        return pa.record_batch(columns).take(
            first_indices[allows_variable[first_indices]]
        )

    def constants_needed(self, counts: np.ndarray) -> np.ndarray:
        """Return the minimum number of constants in a template with variables, per line length."""
        min_by_percent = -((self.depth - counts) * self.constant_percent // 100)
        return self.depth + np.maximum(min_by_percent, self.min_constants)

    def _leaves(self, masked: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        counts = np.diff(offsets)
        depths = np.minimum(counts, self.depth)
        prefix_hashes = _line_hashes(
            masked[concat_ranges(offsets[:-1], depths)], lengths_to_offsets(depths)
        )
        return mix64((prefix_hashes + counts).view(np.uint64)).view(np.int64)


class TemplateVoting:
    """Voting over ``voters`` deduplicated by wording. A field hashes token, position and leaf."""

    def __init__(self, voters: pa.Table, has_whole_leaves: bool = False):
        _, row_indices = np.unique(voters["wording"].to_numpy(), return_index=True)
        leaves = voters["leaf"].to_numpy()
        if has_whole_leaves:
            # Skip leaves with a single wording, since their fields can't reach MIN_VOTES.
            _, leaf_indices, leaf_sizes = np.unique(
                leaves[row_indices], return_inverse=True, return_counts=True
            )
            row_indices = row_indices[leaf_sizes[leaf_indices] >= MIN_VOTES]
        self.wordings = voters["wording"].to_numpy()[row_indices]
        tokens, self.offsets = unpack(voters["tokens"].take(row_indices), "<u4")
        counts = np.diff(self.offsets)
        self.owners = np.repeat(np.arange(len(row_indices)), counts)
        self.fields = (
            _positional_hashes(tokens, counts).view(np.int64)
            + leaves[row_indices][self.owners]
        )

    def votes(self) -> pa.Table:
        """Count the ``votes`` for each ``field`` across these wordings."""
        return pa.table(np.unique(self.fields, return_counts=True), ["field", "votes"])

    def proposals(self, vote_totals: pa.Table, tree: TemplateTree) -> pa.Table:
        """Return the ``template`` each ``wording`` proposes, if any, given total votes per field.

        ``constants`` holds its fields with 0 for a variable; ``anchor`` is its rarest constant.
        """
        field_indices = pc.index_in(self.fields, vote_totals["field"].combine_chunks())
        votes = vote_totals["votes"].take(field_indices).fill_null(1).to_numpy()
        counts = np.diff(self.offsets)
        ranked = np.lexsort((-votes, self.owners))
        anchors = ranked[self.offsets[:-1] + tree.constants_needed(counts) - 1]
        constants = self.fields * (votes >= votes[anchors][self.owners])
        templates = _line_hashes(constants.view(np.uint64), self.offsets)

        columns = (
            self.wordings,
            templates,
            self.fields[anchors],
            pack(constants, self.offsets),
        )
        candidates = pa.table(columns, ["wording", *TEMPLATE_COLUMNS])
        return candidates.filter(votes[anchors] >= MIN_VOTES)

    def holders(self, templates: pa.Table) -> pa.Table:
        """Assign each ``wording`` the matching ``template`` with the most ``proposers``, if any.

        Ties go to the template with a variable at the first position where their shapes differ.
        """
        all_constants, offsets = unpack(templates["constants"], np.int64)
        with_shape = templates.append_column("shape", pack(all_constants != 0, offsets))
        priority_order = pc.sort_indices(
            with_shape, [("proposers", "descending"), ("shape", "ascending")]
        )
        field_order = np.argsort(self.fields)
        anchors = templates["anchor"].to_numpy()
        sorted_fields = self.fields[field_order]
        starts, ends = (
            np.searchsorted(sorted_fields, anchors, side) for side in ("left", "right")
        )

        assignments = np.full(len(self.wordings), -1)
        for i in priority_order.to_pylist():
            constants = all_constants[offsets[i] : offsets[i + 1]]
            positions = np.flatnonzero(constants)
            candidates = self.owners[field_order[starts[i] : ends[i]]]
            candidates = candidates[assignments[candidates] < 0]
            matches = (
                self.fields[self.offsets[candidates, None] + positions]
                == constants[positions]
            )
            assignments[candidates[matches.all(axis=1)]] = i
        matched_templates = templates["template"].take(assignments[assignments >= 0])
        return pa.table(
            {"wording": self.wordings[assignments >= 0], "template": matched_templates}
        )


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return token hashes, a copy with variables masked to 0, line offsets and text offsets."""
    data, text_offsets = to_newline_terminated_bytes(texts)
    tokens, starts = hash_words(data)
    line_offsets = np.append(0, np.flatnonzero(data == ord("\n")) + 1)
    offsets = np.searchsorted(starts, line_offsets)
    counts = np.diff(offsets)

    has_digit = np.zeros(len(tokens), np.int64)
    digit_positions = np.flatnonzero(data - np.uint8(ord("0")) < 10)
    has_digit[np.searchsorted(starts, digit_positions, "right") - 1] = 1
    is_mostly_text = 2 * segment_sums(has_digit, offsets) <= counts
    masked = tokens * ~((has_digit > 0) & np.repeat(is_mostly_text, counts))
    return tokens, masked, offsets, np.searchsorted(line_offsets, text_offsets)


def _positional_hashes(tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Hash each token together with its position in the line."""
    return mix64(tokens + concat_ranges(1, counts).view(np.uint64) * GOLDEN_GAMMA)


def _line_hashes(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return segment_sums(_positional_hashes(tokens, np.diff(offsets)), offsets).view(
        np.int64
    )
