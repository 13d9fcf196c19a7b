"""Tests that skew-aware operators match a plain window, join or brute-force search."""

import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from flowlytics.operators import ordering
from flowlytics.operators.components import connected_components
from flowlytics.operators.intervals import join_latest_covering_interval
from flowlytics.operators.skew import HOT_KEY_SETTING, join_salted
from flowlytics.session import temporary_settings
from tests.support import at, sort_rows, collect_sorted_rows

KEYS = ["hot"] * 12 + [None] * 3 + list("abcdefghi")
NUM_TASKS = 12


@pytest.fixture
def many_tasks(spark):
    """Disable broadcast joins and use enough shuffle partitions for one key to fill several."""
    settings = {
        "spark.sql.shuffle.partitions": str(NUM_TASKS),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        HOT_KEY_SETTING: "10",
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture
def skewed(spark, many_tasks):
    """Return a DataFrame in which half the rows share one key.

    The `rare` column is sparse enough that its values must propagate across several partitions.
    """
    rng = random.Random(1)
    rows = [
        (id, rng.choice(KEYS), rng.randrange(50), id if rng.random() < 0.02 else None)
        for id in range(600)
    ]
    return spark.createDataFrame(rows, "id int, key string, score int, rare int")


def get_max_task_share(df) -> float:
    partition_sizes = Counter(
        row[-1] for row in collect_sorted_rows(df, "*", F.spark_partition_id())
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_number_rows_matches_window_row_number(skewed, keys):
    order_by = [F.desc("score"), "id"]
    expected_df = skewed.withColumn(
        "n", F.row_number().over(Window.partitionBy(keys).orderBy(order_by))
    )
    assert collect_sorted_rows(
        ordering.number_rows(skewed, keys, order_by, "n")
    ) == collect_sorted_rows(expected_df)


def test_lag_and_lead_propagate_across_partition_boundaries(skewed):
    window = Window.partitionBy("key").orderBy("id")
    expected_df = skewed.select(
        "id",
        F.last("rare", ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.first("rare", ignorenulls=True).over(
            window.rowsBetween(1, Window.unboundedFollowing)
        ),
        F.row_number().over(window),
    )
    actual_df = ordering.with_lag_lead(
        skewed, ["key"], ["id"], {"a": F.col("rare")}, {"b": F.col("rare")}
    )

    assert collect_sorted_rows(
        actual_df, "id", "a", "b", "place"
    ) == collect_sorted_rows(expected_df)
    assert get_max_task_share(actual_df) < 1.5 / NUM_TASKS


@pytest.mark.parametrize("hot_from", ["100", "1000"])
def test_lag_and_lead_are_independent_of_hot_key_threshold(spark, skewed, hot_from):
    def collect_lag_lead():
        sparse_col = F.col("rare")
        return collect_sorted_rows(
            ordering.with_lag_lead(
                skewed, ["key"], ["id"], {"a": sparse_col}, {"b": sparse_col}
            )
        )

    low_threshold_rows = collect_lag_lead()
    with temporary_settings(spark, {HOT_KEY_SETTING: hot_from}):
        assert collect_lag_lead() == low_threshold_rows


def test_medians_are_exact(skewed):
    scores_by_key = defaultdict(list)
    for key, score in collect_sorted_rows(skewed, "key", "score"):
        scores_by_key[key].append(score)
    expected = {key: statistics.median(scores) for key, scores in scores_by_key.items()}
    assert (
        dict(
            collect_sorted_rows(ordering.exact_medians(skewed, ["key"], "score", "id"))
        )
        == expected
    )


def test_top_and_bottom_n_overlap_on_small_input(spark):
    actual_df = ordering.top_and_bottom_n(spark.range(3), {"id": False}, count=2)
    assert collect_sorted_rows(actual_df) == [
        ("first", 1, 2),
        ("first", 2, 1),
        ("last", 1, 1),
        ("last", 2, 0),
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_salted_on_both_sides_matches_unsalted_join(skewed, how):
    right_df = skewed.where("id < 60 AND key IS DISTINCT FROM 'a'").selectExpr(
        "key", "id AS r"
    )
    joined_df = join_salted(
        skewed, right_df, ["key"], how, split_left_by="id", split_right_by="r"
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(right_df, "key", how)
    )


def test_empty_salt_bucket_does_not_produce_unmatched_row(spark, many_tasks):
    left_df = spark.createDataFrame([("hot",), ("lonely",)], "key string")
    right_df = spark.createDataFrame([("hot", 1)] * 50, "key string, r int")
    joined_df = join_salted(left_df, right_df, ["key"], "left", split_right_by="r")
    assert Counter(collect_sorted_rows(joined_df)) == {
        ("hot", 1): 50,
        ("lonely", None): 1,
    }


def test_salting_reduces_skew_in_join_with_aggregate(skewed):
    counts_df = skewed.groupBy("key").count()
    assert get_max_task_share(skewed.join(counts_df, "key")) > 0.5
    assert (
        get_max_task_share(join_salted(skewed, counts_df, ["key"], split_left_by="id"))
        < 0.25
    )


@pytest.mark.parametrize("cell_size", [1, 5, 64])
def test_interval_join_matches_brute_force_search(spark, many_tasks, cell_size):
    rng = random.Random(cell_size)
    events = [(id, rng.choice(KEYS), at(rng.randrange(400))) for id in range(500)]
    intervals = []
    for id in range(120):
        start, duration = rng.randrange(400), rng.choice(
            [-1, 0, 1, 2, 3, 5, 8, 40, 150]
        )
        end = None if id % 40 == 0 else at(start + duration)
        intervals.append((id, rng.choice(KEYS), at(start), end, f"label {id}"))

    def find_latest_interval(key, time):
        matches = [
            (start, id, label)
            for id, interval_key, start, end, label in intervals
            if key is not None
            and interval_key == key
            and start <= time <= (end or time)
        ]
        return max(matches, default=(None, None, None))[1:]

    actual_df = join_latest_covering_interval(
        spark.createDataFrame(events, "id long, key string, time timestamp"),
        spark.createDataFrame(
            intervals,
            "id long, key string, start timestamp, end timestamp, label string",
        ),
        "key",
        cell_size,
    )
    assert collect_sorted_rows(actual_df) == sort_rows(
        (id, key, *find_latest_interval(key, time)) for id, key, time in events
    )


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = [f"chain {n}" for n in range(500)]
    star = [f"star {n}" for n in range(300)]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((leaf, star[0]) for leaf in star),
        ("x", "y"),
    ]

    with temporary_settings(spark, {HOT_KEY_SETTING: "250"}):
        assignments = collect_sorted_rows(
            connected_components(spark.createDataFrame(edges, "a string, b string"))
        )

    components = defaultdict(set)
    for node, component in assignments:
        components[component].add(node)
    assert sorted(components.values(), key=len) == [{"x", "y"}, set(star), set(chain)]
    assert len(assignments) == 802
