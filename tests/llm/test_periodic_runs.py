"""Tests for periodic run detection against a scan of every period and offset, on synthetic texts."""

import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowlytics.llm.periodic_runs import DEFAULT_THRESHOLDS, RunThresholds, find_runs
from flowlytics.llm.queries import periodic_run_digests
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    prose,
    sha256,
    add_conflicting_columns,
    words,
)
from tests.support import sort_rows, collect_sorted_rows

# Repeat recursively to produce nested and overlapping runs.
PERIODIC_TEXT_STRATEGY = st.recursive(
    st.text("abc", max_size=4),
    lambda inner: st.builds(
        lambda unit, suffix, repeats: unit * repeats + suffix,
        inner,
        inner,
        st.integers(1, 7),
    ),
    max_leaves=5,
)


def brute_force_periodic_runs(
    text: str | None, thresholds: RunThresholds = DEFAULT_THRESHOLDS
) -> tuple[list[tuple], str]:
    tokens = (text or "").encode().split()
    min_period_by_span = {}
    for period in range(1, len(tokens) // thresholds.min_repeats + 1):
        start = 0
        for is_match, group in groupby(
            a == b for a, b in zip(tokens, tokens[period:], strict=False)
        ):
            size = len(list(group))
            if is_match and size + period >= max(
                thresholds.min_words, thresholds.min_repeats * period
            ):
                min_period_by_span.setdefault((start, size + period), period)
            start += size
    runs = sorted(
        ((*span, period) for span, period in min_period_by_span.items()),
        key=lambda run: run[::2],
    )
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return (
        runs,
        b" ".join(
            word for i, word in enumerate(tokens) if i not in dropped_positions
        ).decode(),
    )


def detect_periodic_runs(
    texts: list[str], thresholds: RunThresholds = DEFAULT_THRESHOLDS
) -> list[tuple]:
    results = thresholds.examine(
        pa.array([text.encode() for text in texts], pa.binary())
    ).to_pylist()
    return [
        ([tuple(run.values()) for run in result["runs"]], result["collapsed"].decode())
        for result in results
    ]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(PERIODIC_TEXT_STRATEGY.map(" ".join), max_size=5),
    st.sampled_from([DEFAULT_THRESHOLDS, RunThresholds(1, 3)]),
)
def test_matches_brute_force_on_nested_repeats(texts, rule):
    assert detect_periodic_runs(texts, rule) == [
        brute_force_periodic_runs(text, rule) for text in texts
    ]


@pytest.mark.parametrize(
    "rule", [DEFAULT_THRESHOLDS, RunThresholds(3, 3), RunThresholds(20, 5)]
)
def test_matches_brute_force_on_random_texts_with_small_vocabulary(rule):
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices("abcdef", [40, 30, 1, 1, 1, 1], k=n))
        for n in range(0, 400, 3)
    ]
    assert detect_periodic_runs(texts, rule) == [
        brute_force_periodic_runs(text, rule) for text in texts
    ]


def test_hash_collisions_do_not_produce_false_positives():
    # A Thue-Morse block and its complement have the same polynomial hash modulo 2**64.
    block, complement = (
        ["ab"[(i.bit_count() + flip) % 2] for i in range(1024)] for flip in (0, 1)
    )
    text = " ".join(block + complement + complement + block + complement)
    assert detect_periodic_runs([text]) == [([], text)]


def test_splitting_on_rare_words_isolates_periodic_segment():
    token_ids = np.array([1, 9, 1, 2, 3, 2, 3, 2, 3, 2, 3, 1, 1, 8, 2])
    assert DEFAULT_THRESHOLDS.stable_segments(
        token_ids, np.array([0, len(token_ids)])
    ).tolist() == [[3], [8]]


def test_detects_very_long_runs_in_full():
    phrase = prose(50_000, 1)
    assert detect_periodic_runs(["la " * 400_000, f"{phrase} " * 5]) == [
        ([(0, 400_000, 1)], "la"),
        ([(0, 250_000, 50_000)], phrase),
    ]


def test_avoids_repeated_counting_when_few_words_are_pruned_per_pass():
    tokens = words(60_000, 2)
    captions = " ".join(word for i in range(len(tokens)) for word in tokens[i : i + 4])
    assert detect_periodic_runs([captions]) == [([], captions)]


def test_edge_case_rows_are_processed_independently(spark):
    texts = [*EDGE_CASE_TEXTS, "ja ja ja", "ja ja\tja\nja  ja ja Ja", "sí no " * 4] * 2
    docs_df = add_conflicting_columns(
        documents(spark, texts, [None, 1] * (len(texts) // 2)), "found", "runs"
    )
    result_df = find_runs(docs_df)

    assert result_df.columns == [*docs_df.columns, "collapsed"]
    expected = [(text, brute_force_periodic_runs(text)[1], "mine") for text in texts]
    assert collect_sorted_rows(result_df, "text", "collapsed", "found") == sort_rows(
        expected
    )
    assert get_physical_plan(result_df).count("ArrowEvalPython") == 1
    assert collect_sorted_rows(find_runs(documents(spark, []))) == []


def test_digests_report_first_longest_run(spark):
    text = "a a a a a a x b c b c b c b c b y d d d d d d d d d"
    assert collect_sorted_rows(
        periodic_run_digests(documents(spark, [text, None]))
    ) == [
        (0, 3, 7, 9, 2, 4500, sha256("0,6,1\n7,9,2\n17,9,1\n"), sha256("a x b c y d")),
        (1, 0, None, None, None, None, sha256(""), sha256("")),
    ]
