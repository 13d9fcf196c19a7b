"""Tests for hierarchical hash sharding: load balance, bounded data movement and slot assignment."""

import math
import re
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from flowlytics.llm.sharding import (
    Shard,
    assign_shards,
    uniform_layout,
    shard_for_key,
    write_shards,
)
from flowlytics.session import temporary_settings
from tests.llm.support import (
    LARGE_SCALE_CONFIG,
    documents,
    get_physical_plan,
    add_conflicting_columns,
)
from tests.support import read_parquet_records, collect_sorted_rows

NUM_KEYS = 30_000


def get_shard_assignments(spark, *layouts) -> list[np.ndarray]:
    columns = (
        shard_for_key(F.col("id"), layout).alias(f"_{i}")
        for i, layout in enumerate(layouts)
    )
    return [
        column.to_numpy()
        for column in spark.range(NUM_KEYS).select(*columns).toArrow().columns
    ]


def assert_proportional_to_weights(
    assignments: np.ndarray, layout: list[Shard]
) -> None:
    weights = {shard.number: shard.weight for shard in layout if shard.is_open}
    counts = Counter(assignments.tolist())
    assert counts.keys() == weights.keys()
    for shard_number, weight in weights.items():
        expected = NUM_KEYS * weight / sum(weights.values())
        assert abs(counts[shard_number] - expected) < 4.5 * expected**0.5


def get_reference_shard(key: int, shards: list[Shard]) -> int:
    seed = xxh64_intdigest(
        xxh64_intdigest(str(key).encode(), 42).to_bytes(8, "little"), 42
    )

    def get_children(subtree: list[Shard], level: int) -> dict[str, list[Shard]]:
        nodes = defaultdict(list)
        for shard in subtree:
            nodes[
                "/".join(["", shard.region, shard.rack, str(shard.number)][: level + 2])
            ].append(shard)
        return nodes

    def draw_exponential(path: str, subtree: list[Shard]) -> float:
        uniform = ((xxh64_intdigest(path.encode(), seed) >> 12) + 0.5) / 2**52
        return -math.log(uniform) / sum(shard.weight for shard in subtree)

    def get_arrival_time(path: str, subtree: list[Shard]) -> float:
        if len({shard.is_open for shard in subtree}) == 1:
            return draw_exponential(path, subtree) if subtree[0].is_open else math.inf
        nodes = get_children(subtree, path.count("/")).items()
        min_open_time, min_time = (
            min(time_fn(*node) for node in nodes)
            for time_fn in (get_arrival_time, draw_exponential)
        )
        return draw_exponential(path, subtree) + min_open_time - min_time

    for level in range(3):
        _, shards = min(
            get_children(shards, level).items(),
            key=lambda node: get_arrival_time(*node),
        )
    return shards[0].number


def test_assignments_match_reference_tree_traversal(spark):
    layout = [
        replace(shard, weight=1.0 + shard.number % 3) for shard in uniform_layout(19)
    ]
    [assignments] = get_shard_assignments(spark, layout)
    assert assignments[:2000].tolist() == [
        get_reference_shard(key, layout) for key in range(2000)
    ]


@pytest.mark.parametrize("count", [1, 3, 4, 13, 24, 25])
def test_adding_shard_rebalances_rows_only_to_new_shard(spark, count):
    before, after = get_shard_assignments(
        spark, uniform_layout(count), uniform_layout(count + 1)
    )
    assert set(after[before != after]) == {count}
    assert_proportional_to_weights(after, uniform_layout(count + 1))


def test_rows_move_only_into_subtree_with_increased_weight(spark):
    layout = uniform_layout(24)
    reweighted_layout = [
        replace(shard, weight=3.0) if shard.number == 9 else shard for shard in layout
    ]
    before, after = get_shard_assignments(spark, layout, reweighted_layout)
    moved = before != after

    assert set(after[moved] // 8) == {1}
    assert set(after[moved & (before // 8 == 1)] // 4) == {2}
    assert set(after[moved & (before // 4 == 2)]) == {9}
    assert_proportional_to_weights(after, reweighted_layout)


def test_redistributing_weight_within_rack_does_not_affect_other_racks(spark):
    layout = uniform_layout(24)
    reweighted_layout = [
        replace(shard, weight={4: 0.5, 5: 1.5}.get(shard.number, 1.0))
        for shard in layout
    ]
    before, after = get_shard_assignments(spark, layout, reweighted_layout[::-1])
    assert {*before[before != after], *after[before != after]} == {4, 5, 6, 7}


def test_closing_shard_moves_only_its_rows(spark):
    layout = uniform_layout(24)
    drained_layout = [replace(shard, is_open=shard.number != 2) for shard in layout]
    before, after = get_shard_assignments(spark, layout, drained_layout)
    assert set(before[before != after]) == {2}
    assert_proportional_to_weights(after, drained_layout)


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    ids = [*range(500), 7, 7, None, None]
    docs_df = documents(spark, [None, "", "x" * 10**6, *map(str, range(501))], ids)
    docs_df = add_conflicting_columns(
        docs_df, "stretch", "rows_before", "count", "slot"
    )

    def run_sharding():
        return assign_shards(docs_df, uniform_layout(5), tie_breaks=["text"])

    slots_by_shard = defaultdict(list)
    for shard, slot in collect_sorted_rows(run_sharding(), "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert sum(map(len, slots_by_shard.values())) == len(ids)
    assert run_sharding().columns == [*docs_df.columns, "shard"]
    assert not re.search("Python|Arrow|Cartesian", get_physical_plan(run_sharding()))

    expected = collect_sorted_rows(run_sharding())
    with temporary_settings(
        spark, LARGE_SCALE_CONFIG | {"spark.sql.shuffle.partitions": "11"}
    ):
        assert collect_sorted_rows(run_sharding()) == expected


def test_hot_key_maps_to_one_shard_but_multiple_partitions(spark):
    skewed_df = spark.range(3000).selectExpr("id AS doc_id", "'hot' AS source")
    sharded_df = assign_shards(skewed_df, uniform_layout(4), key="source")
    partition_sizes = Counter(
        collect_sorted_rows(sharded_df, "shard", F.spark_partition_id())
    )
    assert (
        len({shard for shard, _ in partition_sizes}) == 1
        and max(partition_sizes.values()) < 2000
    )


def test_shards_are_written_in_slot_order(spark, out):
    write_shards(
        assign_shards(documents(spark, ["a"] * 60), uniform_layout(2)), str(out)
    )
    written_slots = [
        [row["slot"] for row in read_parquet_records(out / f"shard={shard}")]
        for shard in (0, 1)
    ]
    assert [list(range(len(slots))) for slots in written_slots] == written_slots
    assert sum(map(len, written_slots)) == 60


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(assign_shards(documents(spark, []), uniform_layout(3)))
        == []
    )


@pytest.mark.parametrize(
    "layout", [[], [Shard(0, "a", "b", 0)], [Shard(0, "a", "b")] * 2]
)
def test_rejects_invalid_layout(spark, layout):
    with pytest.raises(ValueError):
        shard_for_key(F.lit(1), layout)
