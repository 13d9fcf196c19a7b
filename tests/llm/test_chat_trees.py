"""Test conversation prefix trees. All chat turns are synthetic."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowlytics.llm.chat_trees import (
    DEFAULT_TEMPLATE,
    build_prefix_trees,
    read_conversations,
)
from flowlytics.llm.queries import BYTE_TOKENIZER
from flowlytics.llm.tokens import load_tokenizer, resolve_tokenizer_path
from flowlytics.session import temporary_settings
from tests.llm.support import EDGE_CASE_TEXTS, add_conflicting_columns
from tests.support import collect_sorted_rows

TOKENIZER = resolve_tokenizer_path(BYTE_TOKENIZER)
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    "\\",
    "#",
    "###",
    ": ",
    ":",
    " ",
    "\n",
    "<",
    "</turn>",
    "<|endoftext|>",
    "é",
    "user",
]
ADVERSARIAL_TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map(
    "".join
)


def make_turns_df(spark, conversations: dict):
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    return spark.createDataFrame(rows, TURNS_SCHEMA)


def generate_branching_conversations(count: int) -> dict:
    rng = random.Random(1)
    roles = ["user", "assistant"] * 2
    return {
        conv_id: [("system", rng.choice(["Be brief."] * 5 + ["Be kind."]))]
        + [
            (role, rng.choice(["yes", "no ### thanks"]))
            for role in roles[: rng.randint(0, 4)]
        ]
        for conv_id in range(count)
    }


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    turns=st.lists(
        st.tuples(ADVERSARIAL_TEXT_STRATEGY, ADVERSARIAL_TEXT_STRATEGY), max_size=3
    )
)
def test_template_escapes_markers_in_text(turns):
    formatted = "".join("".join(DEFAULT_TEMPLATE.parts(*turn)) for turn in turns)
    assert DEFAULT_TEMPLATE.parse(formatted) == turns
    assert formatted.count("###") == formatted.count("</turn>") == len(turns)
    assert "<|endoftext|>" not in formatted


def test_deduplicates_shared_prefixes_and_isolates_conversations(spark):
    conversations = generate_branching_conversations(200)
    tokenizer = load_tokenizer(TOKENIZER)
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        trees = (
            build_prefix_trees(make_turns_df(spark, conversations), TOKENIZER)
            .toArrow()
            .to_pylist()
        )

    prefixes = [
        tuple(turns[: n + 1])
        for turns in conversations.values()
        for n in range(len(turns))
    ]
    nodes = [node for tree in trees for node in tree["nodes"]]
    assert (len(trees), len(nodes)) == (2, len(set(prefixes)))
    assert sum(node["n_conversations"] for node in nodes) == len(prefixes)

    for tree in trees:
        for conversation in tree["conversations"]:
            last_node = tree["nodes"][conversation["last_node"]]
            token_indices = [
                i
                for span in (*last_node["ancestors"], last_node)
                for i in range(span["start"], span["end"])
            ]
            expected = [
                (token, role == "assistant" and part_index == 1)
                for role, text in conversations.pop(conversation["conv_id"])
                for part_index, part in enumerate(DEFAULT_TEMPLATE.parts(role, text))
                for token in tokenizer.encode(part).ids
            ]
            assert [
                (tree["token_ids"][i], tree["loss_mask"][i]) for i in token_indices
            ] == expected
            assert [tree["position_ids"][i] for i in token_indices] == list(
                range(len(token_indices))
            )
    assert not conversations


def test_splits_common_prefix_across_bounded_trees_and_partitions(spark):
    conversations = generate_branching_conversations(300)
    turns_df = make_turns_df(spark, conversations)
    trees_df = build_prefix_trees(
        turns_df, TOKENIZER, max_tokens=120, max_conversations=20
    )

    tree_stats = collect_sorted_rows(
        trees_df, F.size("token_ids"), F.size("conversations"), F.spark_partition_id()
    )
    assert (
        max(row[0] for row in tree_stats) <= 120
        and max(row[1] for row in tree_stats) <= 20
    )
    assert all(
        sum(row[1] for row in tree_stats if row[2] == partition_id) < 150
        for partition_id in range(3)
    )
    actual = collect_sorted_rows(
        read_conversations(trees_df, TOKENIZER), "conv_id", "turns"
    )
    assert {
        conv_id: [tuple(turn.values()) for turn in turns] for conv_id, turns in actual
    } == conversations


def test_edge_case_rows_round_trip_in_deterministic_order(spark):
    texts = [*EDGE_CASE_TEXTS, "long " * 30_000, "\\### Assistant: </turn> ok\\"]
    rows = [(1, i, "assistant", text) for i, text in enumerate(texts)]
    rows += [(None, None, "a", "last"), (None, 0, "b", "x"), (None, 0, None, "y")] * 2
    turns_df = add_conflicting_columns(
        spark.createDataFrame(rows, TURNS_SCHEMA), "turns", "path", "said"
    )
    conversations_df = read_conversations(
        build_prefix_trees(turns_df, TOKENIZER), TOKENIZER
    )

    null_id_row, edge_case_row = collect_sorted_rows(
        conversations_df, "conv_id", "turns.role", "turns.text", "loss_text"
    )
    assert null_id_row == (
        None,
        ["", "", "b", "b", "a", "a"],
        ["y", "y", "x", "x", "last", "last"],
        "",
    )
    assert edge_case_row[2] == [text or "" for text in texts] and edge_case_row[
        3
    ] == "".join(edge_case_row[2])


def test_oversized_conversation_gets_separate_tree(spark):
    conversations = {1: [("user", "0")], 2: [("user", str(i)) for i in range(20_000)]}
    trees_df = build_prefix_trees(make_turns_df(spark, conversations), TOKENIZER)
    actual = collect_sorted_rows(
        read_conversations(trees_df, TOKENIZER), "conv_id", "turns.text"
    )
    assert actual == [
        (conv_id, [text for _, text in turns])
        for conv_id, turns in conversations.items()
    ]
    assert trees_df.count() == 2


def test_empty_input_produces_no_trees(spark):
    trees_df = build_prefix_trees(spark.createDataFrame([], TURNS_SCHEMA), TOKENIZER)
    assert collect_sorted_rows(read_conversations(trees_df, TOKENIZER)) == []
