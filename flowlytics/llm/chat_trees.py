"""Format conversations for training, deduplicating shared prefixes.

Conversations with a common prefix form a prefix tree with one turn per node. The tree is flattened
depth-first into one token sequence. Each token keeps the position it would have in its own
conversation, and each node lists the intervals of its ancestors. A token attends to those intervals
and to the earlier tokens in its node, so its context is exactly its own conversation.

Sorting conversations by their turns puts them in depth-first order. Range partitioning also spreads
a very common prefix across partitions, which avoids skew and lets each task stream its sorted rows
into trees.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from flowlytics.llm.arrays import concat_ranges, unpack
from flowlytics.llm.tokens import (
    CachedWordEncoder,
    broadcast_encoder,
    byte_level_encoder,
    load_tokenizer,
    vocabulary_bytes,
)

_TURN = pa.struct({"role": pa.string(), "text": pa.string()})
_INTERVAL = pa.struct({"start": pa.int32(), "end": pa.int32()})
_NODE = pa.struct(
    [*_INTERVAL, ("ancestors", pa.list_(_INTERVAL)), ("n_conversations", pa.int32())]
)
_TREES = pa.schema(
    {
        "token_ids": pa.list_(pa.int32()),
        "position_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "nodes": pa.list_(_NODE),
        "conversations": pa.list_(
            pa.struct({"conv_id": pa.int64(), "last_node": pa.int32()})
        ),
    }
)
_CONVERSATIONS = pa.schema(
    {
        "conv_id": pa.int64(),
        "formatted": pa.string(),
        "turns": pa.list_(_TURN),
        "loss_text": pa.string(),
    }
)
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``opening``, role, ``separator``, text and ``closing``.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character
    of each control string. This is reversible and prevents content from being parsed as a marker.
    """

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>\n"
    controls: tuple[str, ...] = ("###", "</turn>", "<|endoftext|>")
    trained_role: str = "assistant"

    def __post_init__(self):
        if any(
            len(text) < 2 or "\\" in text for text in (*self.controls, self.separator)
        ):
            raise ValueError(
                "Control strings need two characters or more, and no backslash."
            )
        if not any(self.closing.startswith(control) for control in self.controls):
            raise ValueError("The closing marker must start with a control string.")

    def parts(self, role: str, text: str) -> tuple[str, str, str]:
        """Format a turn and return its header, escaped text and closing marker."""
        header = (
            self.opening
            + _escape(role, (*self.controls, self.separator))
            + self.separator
        )
        return header, _escape(text, self.controls), self.closing

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into ``(role, text)`` turns."""
        return [
            (unescape(role), unescape(text))
            for role, text in self._turn.findall(formatted)
        ]

    @cached_property
    def _turn(self) -> re.Pattern:
        markers = map(re.escape, (self.opening, self.separator, self.closing))
        return re.compile("(.*?)".join(markers), re.DOTALL)


DEFAULT_TEMPLATE = ChatTemplate()


def unescape(text: str) -> str:
    """Remove the template's backslash escaping from a role or text."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def build_prefix_trees(
    turns_df: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    max_tokens: int = 16384,
    max_conversations: int = 1024,
) -> DataFrame:
    """Build one row per tree from ``(conv_id, turn, role, text)`` rows with a byte-level tokenizer.

    ``token_ids``, ``position_ids`` and ``loss_mask`` have one entry per token; the mask covers the
    trained role's text. Each entry in ``nodes`` has ``start`` and ``end`` offsets, its
    ``ancestors`` as intervals, and ``n_conversations`` for loss weighting. ``conversations``
    holds the index of each conversation's last node.

    When a tree is full it is emitted and the next one repeats the shared prefix, as also happens
    across partitions. Conversations are never truncated: one over ``max_tokens`` gets its own tree.

    A null role or text is treated as empty, and a null ``conv_id`` is a valid grouping key. Turns
    are not deduplicated; they are ordered by ``turn`` (nulls last), then by role and text. Other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    encoder_bc = broadcast_encoder(
        turns_df.sparkSession, byte_level_encoder(tokenizer_path)
    )
    message = F.struct(
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", message.alias("said")))
    )
    conversations_df = (
        turns_df.groupBy(F.col("conv_id").cast("long").alias("conv_id"))
        .agg(sorted_turns["said"].alias("turns"))
        .withColumn("path", F.transform("turns", lambda turn: F.xxhash64(turn)))
        .repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
    )

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        tree = _PrefixTree()
        for conv_id, conv_turns in _tokenize_conversations(
            batches, encoder_bc.value, template
        ):
            prefix_len = tree.shared_turns(conv_turns)
            new_size = tree.size + sum(
                len(turn.ids) for turn in conv_turns[prefix_len:]
            )
            is_full = (
                new_size > max_tokens or len(tree.conversations) >= max_conversations
            )
            if tree.conversations and (is_full or not prefix_len):
                yield tree.as_row()
                tree, prefix_len = _PrefixTree(), 0
            tree.add(conv_id, prefix_len, conv_turns[prefix_len:])
        if tree.conversations:
            yield tree.as_row()

    return _map_to_rows(conversations_df.drop("path"), build_trees, _TREES)


def read_conversations(
    trees_df: DataFrame, tokenizer_path: str, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Decode each conversation as the model sees it by following its attention intervals.

    Each row contains the ``conv_id``, the ``formatted`` text, the ``turns`` parsed from it, and
    ``loss_text``, the unescaped text selected by the loss mask.
    """
    token_bytes = vocabulary_bytes(load_tokenizer(tokenizer_path))

    def decode(ids: np.ndarray) -> str:
        return unpack(token_bytes.take(ids))[0].tobytes().decode(errors="replace")

    def decode_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for tree in (row for batch in batches for row in batch.to_struct_array()):
            ids = tree["token_ids"].values.to_numpy()
            nodes = tree["nodes"].as_py()
            loss_mask = tree["loss_mask"].values.to_numpy(zero_copy_only=False)
            for conversation in tree["conversations"].as_py():
                last_node = nodes[conversation["last_node"]]
                spans = (*last_node["ancestors"], last_node)
                token_idx = np.concatenate(
                    [np.arange(span["start"], span["end"]) for span in spans]
                )
                formatted = decode(ids[token_idx])
                yield {
                    "conv_id": conversation["conv_id"],
                    "formatted": formatted,
                    "turns": template.parse(formatted),
                    "loss_text": unescape(decode(ids[token_idx[loss_mask[token_idx]]])),
                }

    projected_df = trees_df.select("token_ids", "loss_mask", "nodes", "conversations")
    return _map_to_rows(projected_df, decode_trees, _CONVERSATIONS)


@dataclass(frozen=True)
class _Turn:
    said: tuple[str, str]
    ids: np.ndarray
    loss_mask: np.ndarray


@dataclass
class _PrefixTree:
    """Prefix tree built depth-first. ``path`` holds the node indices of the latest conversation."""

    turns: list[_Turn] = field(default_factory=list)
    nodes: list[dict] = field(default_factory=list)
    conversations: list[tuple[int | None, int]] = field(default_factory=list)
    path: list[int] = field(default_factory=list)
    size: int = 0

    def shared_turns(self, turns: list[_Turn]) -> int:
        """Return the length, in turns, of the prefix shared with the latest conversation."""
        pairs = zip(self.path, turns, strict=False)
        return [
            *(self.turns[node].said == turn.said for node, turn in pairs),
            False,
        ].index(False)

    def add(self, conv_id: int | None, prefix_len: int, new_turns: list[_Turn]) -> None:
        del self.path[prefix_len:]
        for turn in new_turns:
            ancestors = (
                _attention_intervals(self.nodes[self.path[-1]]) if self.path else []
            )
            start, self.size = self.size, self.size + len(turn.ids)
            self.path.append(len(self.nodes))
            self.turns.append(turn)
            self.nodes.append(
                {
                    "start": start,
                    "end": self.size,
                    "ancestors": ancestors,
                    "n_conversations": 0,
                }
            )
        for node in self.path:
            self.nodes[node]["n_conversations"] += 1
        self.conversations.append((conv_id, self.path[-1]))

    def as_row(self) -> dict:
        start_positions = [
            sum(end - start for start, end in node["ancestors"]) for node in self.nodes
        ]
        lengths = np.array([len(turn.ids) for turn in self.turns])
        return {
            "token_ids": np.concatenate([turn.ids for turn in self.turns]),
            "position_ids": concat_ranges(np.array(start_positions), lengths).astype(
                np.int32
            ),
            "loss_mask": np.concatenate([turn.loss_mask for turn in self.turns]),
            "nodes": self.nodes,
            "conversations": self.conversations,
        }


def _attention_intervals(node: dict) -> list[tuple[int, int]]:
    """Return the token intervals of a node and its ancestors, merging adjacent intervals."""
    ancestors = node["ancestors"]
    if ancestors and ancestors[-1][1] == node["start"]:
        return [*ancestors[:-1], (ancestors[-1][0], node["end"])]
    return [*ancestors, (node["start"], node["end"])]


def _tokenize_conversations(
    batches: Iterator[pa.RecordBatch], encode: CachedWordEncoder, template: ChatTemplate
) -> Iterator[tuple[int | None, list[_Turn]]]:
    """Yield each conversation's id and tokenized turns, encoding distinct turns in batches.

    A turn's parts are encoded separately so that no token crosses a loss mask boundary.
    """
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            rows = batch.slice(start, _ROWS_PER_BATCH).to_pydict()
            conversations = [
                [(turn["role"], turn["text"]) for turn in turns]
                for turns in rows["turns"]
            ]
            unique_turns = dict.fromkeys(
                turn for turns in conversations for turn in turns
            )
            parts = [part for turn in unique_turns for part in template.parts(*turn)]
            ids, offsets = unpack(encode(pa.array(parts, pa.binary())), "<i4")
            for i, turn in enumerate(unique_turns):
                bounds = offsets[3 * i : 3 * i + 4]
                mask = np.repeat(
                    [False, turn[0] == template.trained_role, False], np.diff(bounds)
                )
                unique_turns[turn] = _Turn(turn, ids[bounds[0] : bounds[-1]], mask)
            for conv_id, turns in zip(rows["conv_id"], conversations, strict=True):
                yield conv_id, [unique_turns[turn] for turn in turns]


def _escape(text: str, controls: tuple[str, ...]) -> str:
    pattern = "|".join(
        f"{re.escape(control[0])}(?={re.escape(control[1:])})" for control in controls
    )
    return re.sub(rf"\\|{pattern}", r"\g<0>\\", text)


def _map_to_rows(
    df: DataFrame,
    make_rows: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema: pa.Schema,
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = make_rows(batches)
        while batch := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch, schema)

    return df.mapInArrow(map_batches, from_arrow_schema(schema))
