"""Tests for expanding runs into steps, checked against hand-traced paths."""

import pytest

from flowlytics.operators.definitions import get_action_nodes, compute_node_depths
from flowlytics.operators.steps import expand_steps, with_durations
from flowlytics.operators.versions import get_latest_runs_for_flow
from flowlytics.sources.schemas import STEP_SCHEMA
from tests.support import (
    at,
    make_flow_definition,
    make_df,
    collect_sorted_rows,
    make_run,
)

RUNS = {
    "retries": make_run(1, "AQEQEQZ", {"q": ("Q", 6)}),
    "three in a row": make_run(2, "QQQ", {"q": ("Q", 3)}),
    "two in a row": make_run(3, "QQ", {"q": ("Q", 2)}),
    "answer off the path": make_run(4, "A", {"q": ("Q", 2)}),
    "two labels": make_run(5, "Q", {"x": ("Q", 1), "y": ("Q", 1)}),
    "empty path": make_run(6),
    "unknown flow": make_run(7, "AQ", {"q": ("Q", 2)}, flow="unknown"),
    "unknown flow unanswered": make_run(8, "A", flow="unknown"),
    "untimed answer and tie": make_run(9, "QZB", {"q": ("Q", None), "b": ("B", 2)}),
}


@pytest.fixture(scope="module")
def definitions(spark):
    return make_df(
        spark,
        "flow_definitions",
        [make_flow_definition(A='{"spa": "Hola", "eng": "Hi"}', Q="?")],
    )


@pytest.fixture(scope="module")
def steps_of(spark, definitions):
    """Return a function that selects columns from the steps of a ``RUNS`` case, in step order."""
    steps_df = with_durations(
        expand_steps(make_df(spark, "flow_runs", RUNS.values()), definitions)
    )
    rows = steps_df.orderBy("order").toArrow().to_pylist()
    return lambda case, *columns: [
        tuple(row[name] for name in columns)
        for row in rows
        if row["id"] == RUNS[case]["id"]
    ]


def test_node_visits_deduplicate_to_first_visit_or_answer(steps_of):
    assert steps_of("retries", "order", "node", "origin", "time", "mistakes") == [
        (1, "A", "steps", at(1), 0),
        (2, "E", "steps", at(3), 0),
        (3, "Q", "values", at(6), 2),
        (4, "Z", "steps", at(7), 0),
    ]


def test_only_unanswered_steps_include_prompt(steps_of):
    assert steps_of("retries", "label", "value", "category", "type", "text")[:3] == [
        ("0", "", None, "reply", "Hola"),
        ("0", "", None, None, None),
        ("q", "si", "Si", None, None),
    ]


def test_step_durations_sum_to_run_time(steps_of):
    assert steps_of("retries", "step_time", "run_time") == [
        (2, 6),
        (3, 6),
        (1, 6),
        (None, 6),
    ]


def test_node_repeated_two_visits_later_counts_as_mistake(steps_of):
    assert steps_of("three in a row", "mistakes") == [(1,)]
    assert steps_of("two in a row", "mistakes") == [(0,)]


def test_excludes_answers_for_unvisited_nodes(steps_of):
    assert steps_of("answer off the path", "node") == [("A",)]


def test_keeps_last_label_per_node(steps_of):
    assert steps_of("two labels", "label") == [("y",)]


def test_step_order_breaks_ties_by_node_and_sorts_null_times_last(steps_of):
    expected = [("B", at(2)), ("Z", at(2)), ("Q", None)]
    assert steps_of("untimed answer and tie", "node", "time") == expected


def test_unknown_flow_keeps_only_answered_steps(steps_of):
    assert steps_of("unknown flow", "node", "order") == [("Q", 1)]


@pytest.mark.parametrize("case", ["empty path", "unknown flow unanswered"])
def test_run_without_steps_yields_one_row_with_null_step_columns(steps_of, case):
    assert steps_of(case, *STEP_SCHEMA.names[10:]) == [(None,) * 10]


def test_keep_unknown_retains_steps_of_unknown_flows(spark, definitions):
    runs_df = make_df(spark, "flow_runs", [RUNS["unknown flow"]])
    steps_df = expand_steps(runs_df, definitions, keep_unknown=True)
    assert collect_sorted_rows(steps_df, "order", "node", "text") == [
        (1, "A", "unknown flow"),
        (2, "Q", None),
    ]


def test_merges_answers_into_path_with_many_distinct_nodes(spark, definitions):
    nodes = [f"node {index}" for index in range(60_000)]
    path = [visit for node in nodes for visit in (node, "error", node)]
    answers = {
        node: (node, 3 * index + 3) for index, node in enumerate(nodes) if index % 2
    }
    steps_df = expand_steps(
        make_df(spark, "flow_runs", [make_run(1, path, answers)]), definitions
    )

    expected = [(node, index % 2) for index, node in enumerate(nodes)]
    expected.insert(1, ("error", 0))
    assert [
        row[1:] for row in collect_sorted_rows(steps_df, "order", "node", "mistakes")
    ] == expected


def test_prompts_use_requested_language(definitions):
    assert collect_sorted_rows(
        get_action_nodes(definitions, "eng"), "node", "text"
    ) == [("A", "Hi"), ("Q", "?")]


def test_flow_filter_uses_latest_run_version(spark):
    moved_out = [make_run(1), make_run(1, flow="other", modified_on=at(61))]
    moved_in = [make_run(2, flow="other"), make_run(2, modified_on=at(61))]
    runs_df = make_df(spark, "flow_runs", moved_out + moved_in)
    assert collect_sorted_rows(get_latest_runs_for_flow(runs_df, "known"), "id") == [
        (2,)
    ]


def test_node_depth_is_unbounded_and_handles_cycles(spark):
    length = 300
    cycle = [
        {"uuid": f"n{n}", "destination": f"n{(n + 1) % length}"} for n in range(length)
    ]
    flow = {
        "metadata": {"uuid": "f"},
        "entry": "n0",
        "action_sets": [*cycle, {"uuid": "island"}],
    }
    depths_df = compute_node_depths(
        make_df(spark, "flow_definitions", [{"fetch_no": 1, "flows": [flow]}])
    )
    expected = {f"n{n}": n for n in range(length)} | {"island": None}
    assert dict(collect_sorted_rows(depths_df, "node", "depth")) == expected
