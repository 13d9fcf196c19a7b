"""Tests that completion probabilities satisfy the absorbing Markov chain equations."""

from collections import defaultdict

import pytest

from flowlytics.analytics.flows import completion_probability
from flowlytics.operators.absorption import compute_success_probabilities
from flowlytics.plain_sql import plain_sql
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

TRANSITIONS_SCHEMA = (
    "chain string, node string, target string, moves long, successes long"
)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_node_probability_equals_mean_over_outgoing_transitions(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(completion_probability(spark, data_dir))
    }

    target_probs_by_node = defaultdict(list)
    for run in run_sql(data_dir, plain_sql("latest_runs")).to_pylist():
        visits = [visit["node"] for visit in run["path"] or [] if visit]
        nodes = [(run["flow_uuid"], node) for node in visits if node is not None]
        if None not in (run["exit_type"], run["flow_uuid"]):
            target_probs = [actual[node][1] for node in nodes[1:]] + [
                run["exit_type"] == "completed"
            ]
            for node, prob in zip(nodes, target_probs, strict=False):
                target_probs_by_node[node].append(prob)

    assert actual.keys() == target_probs_by_node.keys()
    for node, probs in target_probs_by_node.items():
        assert actual[node] == pytest.approx(
            (len(probs), sum(probs) / len(probs)), abs=1e-12
        )


@pytest.mark.parametrize("most_nodes_per_task", [2, 100])
def test_large_and_small_chains_match_closed_form_solution(spark, most_nodes_per_task):
    # Gambler's ruin: a symmetric random walk on 1..7 that fails below 1 and succeeds above 7
    # has success probability n / 8 from node n.
    walk = [
        ("walk", str(n), str(n + step), 1, 0) for n in range(1, 8) for step in (-1, 1)
    ][1:-1]
    walk += [("walk", "1", None, 1, 0), ("walk", "7", None, 1, 1)]
    dead_end = [
        ("walk", "x", "y", 3, 0),
        ("walk", "y", "x", 2, 0),
        ("walk", "y", None, 1, 0),
    ]
    self_loop = [("loop", "a", "a", 996, 0), ("loop", "a", None, 4, 1)]

    transitions_df = spark.createDataFrame(
        walk + dead_end + self_loop, TRANSITIONS_SCHEMA
    )
    actual = collect_sorted_rows(
        compute_success_probabilities(transitions_df, most_nodes_per_task)
    )

    expected = [
        ("loop", "a", 1000, 0.25),
        *(("walk", str(n), 2, n / 8) for n in range(1, 8)),
    ]
    assert_same_rows(actual[:-2], expected)
    assert actual[-2:] == [("walk", "x", 3, 0.0), ("walk", "y", 3, 0.0)]
