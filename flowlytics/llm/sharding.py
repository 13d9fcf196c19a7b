"""Assign rows to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child draws an exponential arrival time from a hash of the row's key and its
own name, with its weight as the rate, and the child with the lowest time is selected. A child's
draw doesn't depend on its siblings, so rows only move into or out of subtrees whose weight changes.
See Weil et al., "CRUSH: controlled, scalable, decentralized placement of replicated data" (2006).

A shard can be in the layout but closed. Its subtree's arrival time is then delayed by the gap
between its earliest draw and the earliest draw of an open shard. Opening or closing a shard
therefore moves only that shard's rows.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from math import ceil
from operator import attrgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlytics.llm.frames import LookupTable, select_columns_like, unique_column_name
from flowlytics.session import shuffle_partitions

_LEVELS = ("region", "rack", "number")
_NODE_FIELDS = "name: string, weight: double, is_open: boolean"
_SHARDS_TYPE = f"array<struct<{_NODE_FIELDS}, number: int>>"
_RACKS_TYPE = f"array<struct<{_NODE_FIELDS}, children: {_SHARDS_TYPE}>>"
_REGIONS_TYPE = f"array<struct<{_NODE_FIELDS}, children: {_RACKS_TYPE}>>"


@dataclass(frozen=True)
class Shard:
    """A leaf of the placement tree. An open shard receives rows in proportion to its weight."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    is_open: bool = True


def uniform_layout(
    num_shards: int, racks_per_region: int = 2, shards_per_rack: int = 4
) -> list[Shard]:
    """Build ``num_shards`` open shards of equal weight. Adding a shard only moves rows into it."""
    shards_per_region = racks_per_region * shards_per_rack
    return [
        Shard(
            i,
            f"region{i // shards_per_region}",
            f"rack{i // shards_per_rack}",
            is_open=i < num_shards,
        )
        for i in range(ceil(num_shards / shards_per_region) * shards_per_region)
    ]


def shard_for_key(key: Column, layout: Sequence[Shard]) -> Column:
    """Return the shard number for ``key``. Null is hashed like any other key."""
    if not any(shard.is_open for shard in layout) or any(
        shard.weight <= 0 for shard in layout
    ):
        raise ValueError("A layout needs an open shard, and weights above zero.")
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("Shard numbers must be distinct.")
    regions = F.from_json(F.lit(json.dumps(_build_nodes(layout, 0, ""))), _REGIONS_TYPE)
    return _select_shard(F.xxhash64(key.cast("string")), regions, level=0)


def assign_shards(
    df: DataFrame,
    layout: Sequence[Shard],
    key: str = "doc_id",
    tie_breaks: Sequence[str] = (),
) -> DataFrame:
    """Add ``shard``, derived from ``key``, and ``slot``, a contiguous 0-based index in the shard.

    Slots are ordered by a hash of ``doc_id``, so each shard is shuffled deterministically. No rows
    are dropped: those with a null or duplicate ``doc_id`` get adjacent slots, ordered by the
    ``tie_breaks`` columns. Existing ``shard`` or ``slot`` columns are replaced. Empty input returns
    an empty DataFrame.

    To avoid processing a whole shard in one task, each shard is split into hash ranges. Range sizes
    are computed from the keys alone, and each range is then numbered independently.
    """
    range_col = unique_column_name(df, "stretch")
    offset_col = unique_column_name(df, "rows_before")
    range_bits = ceil(
        16 * shuffle_partitions(df.sparkSession) / len(layout)
    ).bit_length()
    slot_hash = F.xxhash64("doc_id", F.lit("slot"))
    sharded = df.withColumn("shard", shard_for_key(F.col(key), layout))
    with_ranges = sharded.withColumn(
        range_col, F.shiftright(slot_hash, 64 - range_bits)
    )

    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy(range_col))
    counts = with_ranges.select("shard", range_col).groupBy("shard", range_col).count()
    offsets = LookupTable(
        counts.select(
            "shard", range_col, (running_total - F.col("count")).alias(offset_col)
        )
    )
    range_window = Window.partitionBy("shard", range_col).orderBy(
        slot_hash, "doc_id", *tie_breaks
    )
    with_slots = offsets.join_to(with_ranges, ["shard", range_col], "left").withColumn(
        "slot", F.col(offset_col) + F.row_number().over(range_window) - 1
    )
    return select_columns_like(with_slots, sharded.withColumn("slot", F.lit(0)))


def write_shards(sharded: DataFrame, out_dir: str) -> None:
    """Write the result of ``assign_shards`` as Parquet, partitioned by shard and sorted by slot."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(out_dir)


def _build_nodes(shards: Sequence[Shard], level: int, path: str) -> list[dict]:
    get_label = attrgetter(_LEVELS[level])
    nodes = []
    for label, group in groupby(sorted(shards, key=get_label), get_label):
        subtree_shards, name = list(group), f"{path}/{label}"
        node = {
            "name": name,
            "weight": sum(shard.weight for shard in subtree_shards),
            "is_open": all(shard.is_open for shard in subtree_shards),
        }
        if _is_leaf(level):
            nodes.append(node | {"number": label})
        else:
            nodes.append(
                node | {"children": _build_nodes(subtree_shards, level + 1, name)}
            )
    return nodes


def _is_leaf(level: int) -> bool:
    return level == len(_LEVELS) - 1


def _select_shard(key: Column, nodes: Column, level: int) -> Column:
    def build_sort_key(node: Column, index: Column) -> Column:
        time = F.coalesce(_arrival_time(key, node, level), F.lit(float("inf")))
        return F.struct(time.alias("time"), index.alias("index"))

    selected = F.slice(
        nodes, F.array_min(F.transform(nodes, build_sort_key))["index"] + 1, 1
    )
    if _is_leaf(level):
        return selected[0]["number"]
    # Bind the node to a lambda argument so it is evaluated once, not per use in the next level.
    return F.transform(
        selected, lambda node: _select_shard(key, node["children"], level + 1)
    )[0]


def _arrival_time(key: Column, node: Column, level: int) -> Column:
    """Return the arrival time of a subtree's earliest open shard, or null if all are closed."""
    if _is_leaf(level):
        return F.when(node["is_open"], _exponential_draw(key, node))
    children = node["children"]
    min_open_time = F.array_min(
        F.transform(children, lambda child: _arrival_time(key, child, level + 1))
    )
    min_time = F.array_min(
        F.transform(children, lambda child: _exponential_draw(key, child))
    )
    return _exponential_draw(key, node) + F.when(node["is_open"], 0.0).otherwise(
        min_open_time - min_time
    )


def _exponential_draw(key: Column, node: Column) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64(key, node["name"]), 12) + 0.5) / 2.0**52
    return -F.log(uniform) / node["weight"]
